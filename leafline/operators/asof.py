"""As-of join: look up a tray's latest feed values at or before each event."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from leafline.functions.scalars import double, seconds_between
from leafline.operators.ordered import OrderedGroups, previous_non_null


def asof_join(
    events: DataFrame,
    event_id_col: str,
    feed: DataFrame,
    feed_id_col: str,
    lookups: Mapping[str, str],
    max_age_seconds: float = math.inf,
    join_keys: Sequence[str] = ("tray_id",),
) -> DataFrame:
    """Return one row per distinct event, with the latest non-null value of each lookup.

    ``lookups`` maps new column names to expressions over the feed. The value comes from the feed
    row with the greatest ``(ts, feed_id_col)`` at or before the event's ``ts`` for which the
    expression is non-null, and ``<name>_ts`` is that row's timestamp. Both are null if there is no
    such row or if it is older than ``max_age_seconds``. Neither ID column may contain nulls.

    Both inputs are unioned into one timeline and the values are forward-filled. This takes a
    single shuffle and never pairs an event with more than one feed row, however dense the feed.
    """
    lookup_exprs = (f"{expr} AS _fed_{name}" for name, expr in lookups.items())
    lookup_df = feed.selectExpr(
        *join_keys, "ts", f"{feed_id_col} AS _feed_id", *lookup_exprs
    )
    timeline = events.unionByName(lookup_df, allowMissingColumns=True)

    scans, output_exprs = {}, []
    for name in lookups:
        scans[name] = previous_non_null(f"_fed_{name}")
        scans[f"{name}_ts"] = previous_non_null(f"if(_fed_{name} IS NULL, NULL, ts)")
        is_recent = (
            f"{seconds_between(f'{name}_ts', 'ts')} <= {double(max_age_seconds)}"
        )
        for column in (name, f"{name}_ts"):
            output_exprs.append(f"if({is_recent}, {column}, NULL) AS {column}")

    # Feed rows have a null event ID, so they sort before events with the same timestamp.
    groups = OrderedGroups(timeline, join_keys, ["ts", event_id_col, "_feed_id"])
    filled_df = groups.scan(timeline, drop_copies=True, **scans)
    return filled_df.filter(f"{event_id_col} IS NOT NULL").selectExpr(
        *events.columns, *output_exprs
    )
