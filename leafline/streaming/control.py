"""Streaming controllers that track the current set-points or follow crop advice in a closed loop.

Readings are pre-aggregated per tray before the join with set-points, so hot keys don't skew it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct

from leafline.domain import GROWING_CONDITIONS
from leafline.functions.scalars import exprs, floor_time, unpivot_variables
from leafline.functions.sensors import valid_or_null
from leafline.operators.asof import asof_join
from leafline.operators.control import get_published_setpoints, response
from leafline.operators.latest import get_latest_per_key
from leafline.operators.ordered import OrderedGroups, running_sum
from leafline.operators.readings import READING_ORDER
from leafline.operators.selections import POLL_ORDER, filter_crop_selections
from leafline.sources.versioned import HourlyTable, KeyedTable, hours_from_earliest
from leafline.streaming.selections import POLL_COLUMNS, Adviser
from leafline.streaming.service import FeedDeduplicator, Service, filter_rows_since
from leafline.workspace import cached

_HOUR = floor_time("ts", 3600)
_PERIOD_KEY = ["tray_id", "opened_by"]
_OVER_EARLIER_HOURS = (
    "OVER (PARTITION BY tray_id, opened_by ORDER BY hour_start NULLS FIRST "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def run_controller(
    readings_df: DataFrame,
    read_states: Callable[[], DataFrame],
    folder: str,
    lateness: str | None = None,
) -> Service:
    """Maintain the controller's response per tray and condition in the ``responses`` table.

    ``read_states`` is called for every batch. Errors accumulate incrementally, so new set-points
    apply only to readings that arrive afterwards; earlier errors are not recomputed.
    """
    keys = ["tray_id", "variable"]
    table = KeyedTable(readings_df.sparkSession, f"{folder}/responses", keys)
    deduplicator = FeedDeduplicator(
        _select_valid_values(readings_df), "reading_id", folder, lateness
    )
    unpivot_expr = unpivot_variables(
        GROWING_CONDITIONS, lambda name: f"setpoints.{name} AS setpoint, {name} AS seen"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregates_df = (
            deduplicator.among(batch_df, batch_id)
            .groupBy("tray_id")
            .agg(*_build_partial_aggregates())
        )
        errors_df = (
            aggregates_df.join(get_published_setpoints(read_states()), "tray_id")
            .selectExpr("tray_id", unpivot_expr)
            .filter("setpoint IS NOT NULL AND seen.n_steps > 0")
            .selectExpr(
                *keys,
                "setpoint",
                "seen.n_steps",
                "seen.last.ts",
                "seen.last.reading_id",
                "setpoint - seen.last.value AS error",
                "setpoint * seen.n_steps - seen.total AS error_sum",
                "true AS is_new",
            )
        )
        if table.exists(before=batch_id):
            stored_df = table.read(batch_id, batch_df.select("tray_id")).drop(
                "response"
            )
            errors_df = errors_df.unionByName(
                stored_df.withColumn("is_new", lit(False))
            )
        totals_df = errors_df.groupBy(*keys).agg(
            *exprs(
                "max_by(setpoint, is_new) AS setpoint",
                "sum(n_steps) AS n_steps",
                "max(struct(ts, reading_id, error)) AS last",
                "sum(error_sum) AS error_sum",
            )
        )
        state_df = totals_df.select(*keys, "setpoint", "n_steps", "last.*", "error_sum")
        table.upsert(
            state_df.selectExpr("*", f"{response('error')} AS response"), batch_id
        )

    return Service(
        deduplicator.stream,
        folder,
        process_batch,
        lambda: table.read().drop("reading_id"),
    )


def close_the_loop(
    selections_df: DataFrame,
    readings_df: DataFrame,
    adviser: Adviser,
    initial_states_df: DataFrame,
    folder: str,
) -> Service:
    """Run the controller, applying the ``adviser``'s set-points from each accepted crop change.

    Each change starts a period; the set-points in ``initial_states_df`` apply before the first.
    Results go to the ``responses`` table, keyed by tray, period and condition. Readings are
    aggregated per hour and period, and a late reading or poll triggers a recomputation of the
    tray's aggregates from that hour onwards. Each aggregate also stores its period's prior running
    totals in ``before``, so earlier partitions don't need to be read.
    """
    spark = readings_df.sparkSession
    validated_df = _select_valid_values(readings_df)
    hour_keys = [*_PERIOD_KEY, "hour_start"]
    readings_table = HourlyTable(spark, f"{folder}/readings")
    periods_table = KeyedTable(spark, f"{folder}/periods", ["tray_id", "poll_id"])
    aggregates_table = HourlyTable(
        spark, f"{folder}/tallies", hour_keys, time="hour_start"
    )
    totals_table = KeyedTable(spark, f"{folder}/totals", _PERIOD_KEY)
    responses_table = KeyedTable(
        spark, f"{folder}/responses", ["tray_id", "period", "variable"]
    )

    def update_aggregates(
        hourly_df: DataFrame, since_df: DataFrame, hour_range: range, batch_id: int
    ) -> None:
        if totals_table.exists(before=batch_id):
            trays_df = since_df.select("tray_id")
            stale_df = filter_rows_since(
                aggregates_table.read(hour_range, batch_id, trays_df),
                since_df,
                "hour_start",
            )
            # Reset any aggregate whose readings have all been reassigned to another period.
            for extra_df in (
                stale_df.select(*hour_keys),
                _compute_carried_totals(
                    stale_df, totals_table.read(batch_id, trays_df)
                ),
            ):
                hourly_df = hourly_df.unionByName(extra_df, allowMissingColumns=True)
            hourly_df = hourly_df.groupBy(*hour_keys).agg(
                *exprs(*_merge_partial_aggregates())
            )
        prior_totals_expr = f"struct({', '.join(_merge_partial_aggregates(_OVER_EARLIER_HOURS))}) AS before"
        with cached(hourly_df.selectExpr("*", prior_totals_expr)) as recomputed_df:
            aggregates_table.upsert(
                recomputed_df.filter("hour_start IS NOT NULL"), batch_id
            )
            totals_table.upsert(
                recomputed_df.groupBy(*_PERIOD_KEY).agg(
                    *exprs(*_merge_partial_aggregates())
                ),
                batch_id,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        advice_df = adviser.publish(
            batch_df.filter("poll_id IS NOT NULL").select(*POLL_COLUMNS), batch_id
        )
        setpoints_col = struct(*GROWING_CONDITIONS).alias("setpoints")
        periods_table.upsert(
            advice_df.select(*POLL_COLUMNS, "holds", setpoints_col), batch_id
        )
        readings_table.upsert(
            batch_df.filter("poll_id IS NULL").select(*validated_df.columns), batch_id
        )

        since_df = batch_df.groupBy("tray_id").agg(expr(f"min({_HOUR}) AS since"))
        hour_range = hours_from_earliest(readings_table.hours_of(batch_df))
        trays_df = (
            since_df.select("tray_id")
            if responses_table.exists(before=batch_id)
            else None
        )
        with cached(
            periods_table.read(matching=trays_df).filter("holds").drop("holds")
        ) as periods_df:
            affected_df = filter_rows_since(readings_table.read(hour_range), since_df)
            joined_df = asof_join(
                affected_df,
                "reading_id",
                periods_df,
                "poll_id",
                {"opened_by": "poll_id"},
            )
            hourly_groups = joined_df.withColumn("hour_start", expr(_HOUR)).groupBy(
                *hour_keys
            )
            update_aggregates(
                hourly_groups.agg(*_build_partial_aggregates()),
                since_df,
                hour_range,
                batch_id,
            )

            initial_setpoints_df = get_published_setpoints(initial_states_df)
            if trays_df is not None:
                initial_setpoints_df = initial_setpoints_df.join(
                    trays_df, "tray_id", "left_semi"
                )
            timeline_df = periods_df.unionByName(
                initial_setpoints_df, allowMissingColumns=True
            )
            responses_table.upsert(
                _compute_period_states(
                    timeline_df, totals_table.read(matching=trays_df)
                ),
                batch_id,
            )

    combined_df = filter_crop_selections(selections_df).unionByName(
        validated_df, allowMissingColumns=True
    )
    return Service(combined_df, folder, process_batch, responses_table.read)


def _select_valid_values(readings_df: DataFrame) -> DataFrame:
    value_exprs = (f"{valid_or_null(name)} AS {name}" for name in GROWING_CONDITIONS)
    return readings_df.selectExpr("tray_id", *READING_ORDER, *value_exprs)


def _build_partial_aggregates() -> list[Column]:
    """Build aggregate columns for the count, sum and latest value of each condition."""

    def build_aggregate_expr(name: str) -> str:
        latest_expr = (
            f"max(if({name} IS NULL, NULL, struct(ts, reading_id, {name} AS value)))"
        )
        return f"struct(count({name}) AS n_steps, sum({name}) AS total, {latest_expr} AS last) AS {name}"

    return exprs(*map(build_aggregate_expr, GROWING_CONDITIONS))


def _merge_partial_aggregates(window: str = "") -> list[str]:
    """Build SQL to merge each condition's partial aggregates over a group or ``window``."""
    return [
        f"struct(sum({name}.n_steps) {window} AS n_steps, sum({name}.total) {window} AS total, "
        f"max({name}.last) {window} AS last) AS {name}"
        for name in GROWING_CONDITIONS
    ]


def _compute_carried_totals(stale_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return each period's totals before its first stale hour, or its full totals if it has none."""
    prior_totals_df = stale_df.selectExpr(
        *_PERIOD_KEY, "before.*", "-unix_seconds(hour_start) AS age"
    )
    combined_df = prior_totals_df.unionByName(totals_df, allowMissingColumns=True)
    return get_latest_per_key(combined_df, _PERIOD_KEY, ["age"]).drop("age")


def _compute_period_states(periods_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Compute the controller's state at the last step of each period."""

    def build_state_expr(name: str) -> str:
        return (
            "tray_id, int(period) AS period, poll_id, crop, "
            f"setpoints.{name} AS setpoint, coalesce({name}.n_steps, 0) AS n_steps, "
            f"setpoints.{name} - {name}.last.value AS error, "
            f"if({name}.n_steps > 0, {name}_sum, NULL) AS error_sum"
        )

    # Wrap the join key in a struct for a null-safe join: a tray's first period has no poll ID.
    totals_df = totals_df.selectExpr(
        "tray_id", "struct(opened_by AS poll_id) AS opening", *GROWING_CONDITIONS
    )
    keyed_df = periods_df.selectExpr("*", "struct(poll_id) AS opening")
    joined_df = keyed_df.join(totals_df, ["tray_id", "opening"], "left")
    error_sums = {
        f"{name}_sum": running_sum(f"setpoints.{name} * {name}.n_steps - {name}.total")
        for name in GROWING_CONDITIONS
    }
    tray_groups = OrderedGroups(periods_df, ["tray_id"], POLL_ORDER)
    return (
        tray_groups.scan(
            joined_df, period=running_sum("int(poll_id IS NOT NULL)"), **error_sums
        )
        .selectExpr(unpivot_variables(GROWING_CONDITIONS, build_state_expr))
        .filter("setpoint IS NOT NULL")
        .selectExpr("tray_id", "period", "* EXCEPT (tray_id, period)")
        .selectExpr("*", f"{response('error')} AS response")
    )
