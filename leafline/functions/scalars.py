"""SQL expressions over numbers, strings and timestamps."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = "double('infinity')"


def exprs(*sql: str) -> list[Column]:
    """Parse SQL expressions into columns, for methods such as ``agg`` that don't accept strings."""
    return [F.expr(text) for text in sql]


def double(value: float) -> str:
    """Build a double literal with the full precision of ``value``."""
    return f"double('{float(value)!r}')"


def is_finite(expr: str) -> str:
    """Check whether a value is finite. NaN fails because Spark orders it above infinity."""
    return f"(abs({expr}) < {INFINITY})"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(expr)}, {expr}, NULL)"


def text_or_null(text: str) -> str:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return f"if({text} = '', NULL, {text})"


def clip(expr: str, low: str, high: str) -> str:
    """Clip a value to ``[low, high]``. Unlike ``least``, this propagates nulls."""
    return (
        f"CASE WHEN {expr} < {low} THEN {low} "
        f"WHEN {expr} > {high} THEN {high} ELSE {expr} END"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def floor_time(timestamp: str, seconds: int) -> str:
    """Floor a timestamp to a UTC-aligned interval, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {seconds * 1_000_000}L))"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"


def random_key(row_key: str, seed: int) -> str:
    """Hash a row key and seed to a uniform 64-bit value that is deterministic across retries."""
    return f"xxhash64({seed}L, {row_key})"


def string_array_literal(strings: Iterable[str]) -> str:
    """Build an array literal from simple strings that need no SQL escaping."""
    return f"array({', '.join(map(repr, strings))})"


def unpivot_variables(names: Iterable[str], fields: Callable[[str], str]) -> str:
    """Build a generator that emits one row per name: ``variable``, followed by ``fields(name)``."""
    structs = (f"struct('{name}' AS variable, {fields(name)})" for name in names)
    return f"inline(array({', '.join(structs)}))"
