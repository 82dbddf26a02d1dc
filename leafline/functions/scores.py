"""SQL expressions over numeric arrays, such as class scores.

Operations on short arrays are unrolled, because Spark interprets higher-order functions instead
of generating code for them.
"""

from collections.abc import Callable

from leafline.domain import HEALTH_CLASSES, N_CLASSES
from leafline.functions.scalars import INFINITY, double, string_array_literal


def has_finite_values(array: str, length: int) -> str:
    """Check whether the array has exactly ``length`` elements, all finite. Never returns null.

    Arrays with null elements fail because ``array_contains`` returns null for them on no match.
    """
    return (
        f"coalesce(size({array}) = {length} AND array_max({array}) < {INFINITY} "
        f"AND NOT array_contains({array}, float('-infinity')), false)"
    )


def per_class_array(score_fn: Callable[[int], str]) -> str:
    """Build an array of ``score_fn(class_id)`` for every health class."""
    return f"array({', '.join(score_fn(class_id) for class_id in range(N_CLASSES))})"


def argmax(array: str) -> str:
    """Return the zero-based index of the first maximum element."""
    return f"int(array_position({array}, array_max({array})) - 1)"


def argmax_class(scores: str, tolerance: float = 1e-9) -> str:
    """Return the lowest class id with the top score, allowing ``tolerance`` for rounding error."""
    threshold = f"array_max({scores}) - {double(tolerance)}"
    cases = (
        f"WHEN get({scores}, {i}) >= {threshold} THEN {i}" for i in range(N_CLASSES)
    )
    return f"CASE {' '.join(cases)} END"


def is_valid_class_id(class_id: str) -> str:
    """Check whether the value is a valid health class id."""
    return f"({class_id} >= 0 AND {class_id} < {N_CLASSES})"


def class_name(class_id: str) -> str:
    """Look up the name of a health class, returning null for an unknown id."""
    return f"get({string_array_literal(HEALTH_CLASSES)}, {class_id})"


def softmax(logits: str) -> str:
    """Compute class probabilities in double precision. Numerically stable for large logits."""
    return per_class_array(
        lambda i: f"exp({_shifted_logit(logits, i)}) / {_exp_sum(logits)}"
    )


def cross_entropy(logits: str, label: str) -> str:
    """Compute the negative log-probability of ``label``. Numerically stable for large logits."""
    return f"(ln({_exp_sum(logits)}) - {_shifted_logit(logits, label)})"


def _shifted_logit(logits: str, index: int | str) -> str:
    return f"(double(get({logits}, {index})) - double(array_max({logits})))"


def _exp_sum(logits: str) -> str:
    return (
        f"({' + '.join(f'exp({_shifted_logit(logits, i)})' for i in range(N_CLASSES))})"
    )
