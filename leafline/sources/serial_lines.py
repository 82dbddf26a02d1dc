"""The JSON lines that tray controllers send, parsed strictly and without leaving the JVM.

Left to itself, ``from_json`` ignores whatever follows the first value and can't tell a quoted
number from a real one. Two edits to the text close both gaps:

* The line is put into an array, followed by a marker object. Only a line that is exactly one
  value leaves the marker in second place.
* A space is inserted after every quote. Valid JSON stays valid and invalid JSON invalid, but all
  names and strings now begin with a space. That exposes quoted numbers, and no line can forge the
  marker.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json

from leafline.domain import JSON_NAMES, MEASUREMENTS
from leafline.functions.sensors import valid_or_null

_JSON_FIELDS = {name: f"` {JSON_NAMES[name]}`" for name in MEASUREMENTS}
_LINE_SCHEMA = ", ".join(f"{member} string" for member in _JSON_FIELDS.values())
_ENVELOPE_SCHEMA = (
    f"items array<struct<{_LINE_SCHEMA}, marker boolean>>, corrupt string"
)
_ENVELOPE = (
    """concat('{"items":[', replace(payload, '"', '" '), ',{"marker":true}]}')"""
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_IS_SINGLE_JSON_VALUE = (
    "parsed.corrupt IS NULL AND size(parsed.items) = 2 AND get(parsed.items, 1).marker"
)
_ID_COLUMNS = ("line_id", "tray_id", "ts")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Give each line, of a table or a stream, a ``status`` and its twelve validated values.

    A line is 'ok' if it is one JSON object, else 'malformed'; only then is its ``payload`` kept.
    A member that is missing, no number or out of range becomes null without spoiling the others.
    """
    parsed = from_json(expr(_ENVELOPE), _ENVELOPE_SCHEMA, _STRICT_JSON)
    return (
        lines.withColumn("parsed", parsed)
        .selectExpr(
            *_ID_COLUMNS,
            "payload",
            f"if({_IS_SINGLE_JSON_VALUE}, get(parsed.items, 0), NULL) AS line",
        )
        .selectExpr(
            *_ID_COLUMNS,
            "if(line IS NULL, 'malformed', 'ok') AS status",
            *(
                f"{_parse_number(f'line.{member}')} AS {name}"
                for name, member in _JSON_FIELDS.items()
            ),
            "if(line IS NULL, payload, NULL) AS payload",
        )
        .selectExpr(
            *_ID_COLUMNS,
            "status",
            *(f"{valid_or_null(name)} AS {name}" for name in MEASUREMENTS),
            "payload",
        )
    )


def select_accepted_readings(parsed: DataFrame) -> DataFrame:
    """The typed readings among parsed lines."""
    return parsed.filter("status = 'ok'").drop("status", "payload")


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    """The lines to quarantine, with their payload as received."""
    return parsed.filter("status = 'malformed'").select(*_ID_COLUMNS, "payload")


def _parse_number(member: str) -> str:
    return f"if(startswith({member}, ' '), NULL, try_cast({member} AS double))"
