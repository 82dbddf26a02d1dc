"""SQL expressions over the columns of a sensor reading."""

from leafline.domain import GROWING_LIMITS, HEALTH_CLASSES, VALID_RANGES
from leafline.functions.scalars import double

# The variable that indicates each deficiency when it is below its lower growing limit.
_DEFICIENCIES = {
    "Nitrogen Deficiency": "n",
    "Phosphorus Deficiency": "p",
    "Potassium Deficiency": "k",
}
# The variable that causes each stress when it is above or below its growing limits.
_IMBALANCES = {"Temperature Stress": "temperature", "pH Imbalance": "ph"}


def is_valid(variable: str) -> str:
    """Check whether the value is within the sensor's valid range. NaN is always out of range."""
    low, high = VALID_RANGES[variable]
    return f"({variable} >= {low} AND {variable} <= {high})"


def valid_or_null(variable: str) -> str:
    """Replace out-of-range measurements with null."""
    return f"if({is_valid(variable)}, {variable}, NULL)"


def limit_fields(variable: str) -> str:
    """Return the variable's growing limits as the fields ``lo`` and ``hi``."""
    low, high = GROWING_LIMITS[variable]
    return f"{double(low)} AS lo, {double(high)} AS hi"


def breach(class_id: int) -> str:
    """Return 1 if the health class has a sensor rule and a valid reading triggers it, else 0."""
    name = HEALTH_CLASSES[class_id]
    variable = _DEFICIENCIES.get(name) or _IMBALANCES.get(name)
    if variable is None:
        return "0"
    low, high = GROWING_LIMITS[variable]
    breach_condition = f"{variable} < {low}"
    if name in _IMBALANCES:
        breach_condition += f" OR {variable} > {high}"
    return f"if({is_valid(variable)} AND ({breach_condition}), 1, 0)"
