"""Data quality checks on sensor history: invalid values, limit breaches, packet loss and gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leafline.domain import GROWING_CONDITIONS, CYCLE_SECONDS, MEASUREMENTS
from leafline.functions.scalars import (
    exprs,
    floor_time,
    unpivot_variables,
    seconds_between,
)
from leafline.functions.sensors import is_valid, limit_fields, valid_or_null
from leafline.operators.latest import get_latest_per_key

READING_ORDER = ("ts", "reading_id")
MAX_GAP_SECONDS = 90

_HOUR_START = f"{floor_time('ts', 3600)} AS hour_start"


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate redelivered readings by ``reading_id``."""
    return readings.dropDuplicates(["reading_id"])


def get_latest_readings(
    readings: DataFrame, variables: Sequence[str] = GROWING_CONDITIONS
) -> DataFrame:
    """Return each tray's latest reading by event time, without validating its values."""
    selected = readings.select("tray_id", "reading_id", "ts", *variables)
    return get_latest_per_key(selected, ["tray_id"], READING_ORDER)


def nullify_invalid_values(readings: DataFrame) -> DataFrame:
    """Replace invalid values with null and count them in ``n_invalid``."""
    n_invalid = " + ".join(f"if(NOT {is_valid(name)}, 1, 0)" for name in MEASUREMENTS)
    return deduplicate_readings(readings).selectExpr(
        "reading_id",
        "tray_id",
        "ts",
        *(f"{valid_or_null(name)} AS {name}" for name in MEASUREMENTS),
        f"{n_invalid} AS n_invalid",
    )


def count_hourly_breaches(readings: DataFrame) -> DataFrame:
    """Count valid values below and above the limits per tray, hour and growing condition."""
    unpivot_expr = unpivot_variables(
        GROWING_CONDITIONS,
        lambda name: f"{limit_fields(name)}, {valid_or_null(name)} AS value",
    )
    return (
        deduplicate_readings(readings)
        .selectExpr("tray_id", _HOUR_START, unpivot_expr)
        .filter("value IS NOT NULL")
        .groupBy("tray_id", "hour_start", "variable", "lo", "hi")
        .agg(
            *exprs(
                "count(*) AS n_values",
                "count_if(value < lo) AS n_below",
                "count_if(value > hi) AS n_above",
                "min(value) AS min_value",
                "max(value) AS max_value",
            )
        )
    )


def filter_sequenced_packets(readings: DataFrame) -> DataFrame:
    """Return the readings that have both a boot number and a packet sequence number."""
    return readings.filter("boot_no IS NOT NULL AND seq IS NOT NULL")


def compute_hourly_packet_loss(readings: DataFrame) -> DataFrame:
    """Compute expected and received packet counts and the loss rate per node and hour.

    Counts come from sequence numbers, which are packed into 64-bit bitmaps before the shuffle.
    This also deduplicates retransmitted packets.
    """
    bitmap_stats = (
        filter_sequenced_packets(readings)
        .selectExpr(
            "node_id", _HOUR_START, "boot_no", "shiftright(seq, 6) AS word", "seq"
        )
        .groupBy("node_id", "hour_start", "boot_no", "word")
        .agg(
            *exprs(
                "bit_count(bit_or(shiftleft(1L, seq & 63))) AS received",
                "min(seq) AS lowest",
                "max(seq) AS highest",
            )
        )
    )
    boot_stats = bitmap_stats.groupBy("node_id", "hour_start", "boot_no").agg(
        *exprs(
            "bigint(max(highest)) - min(lowest) + 1 AS expected",
            "sum(received) AS received",
        )
    )
    hourly_stats = boot_stats.groupBy("node_id", "hour_start").agg(
        *exprs(
            "count(*) AS n_boots",
            "sum(expected) AS expected",
            "sum(received) AS received",
        )
    )
    return hourly_stats.selectExpr("*", "(expected - received) / expected AS loss_rate")


def find_feed_gaps(events: DataFrame, max_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Find gaps in ``ts`` longer than ``max_seconds`` for each ``tray_id`` and ``feed``.

    Such a gap can't fit within a time bucket of that length, so each bucket is pre-aggregated to
    its first and last timestamp before sorting. The window then processes one row per bucket,
    regardless of how many rows a tray sends.
    """
    buckets = events.groupBy(
        *exprs("tray_id", "feed", floor_time("ts", max_seconds))
    ).agg(*exprs("min(ts) AS first_ts", "max(ts) AS last_ts"))
    return (
        buckets.selectExpr(
            "tray_id",
            "feed",
            "lag(last_ts) OVER (PARTITION BY tray_id, feed ORDER BY first_ts) AS silent_from",
            "first_ts AS silent_until",
        )
        .selectExpr(
            "*", f"{seconds_between('silent_from', 'silent_until')} AS silent_seconds"
        )
        .filter(f"silent_seconds > {max_seconds}")
    )


def compute_hourly_latency(
    arrivals: DataFrame, deadline_seconds: int = CYCLE_SECONDS
) -> DataFrame:
    """Compute ingestion latency from ``ts`` to ``received_at`` per ``feed`` and hour.

    A row is late if it missed the deadline. Duplicate deliveries of a ``row_id`` count once.
    """
    delay_expr = f"{seconds_between('ts', 'received_at')} AS delay"
    return (
        arrivals.selectExpr("feed", "row_id", _HOUR_START, delay_expr)
        .distinct()
        .groupBy("feed", "hour_start")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                f"count_if(delay > {deadline_seconds}) AS n_late",
                "avg(delay) AS mean_delay_seconds",
                "max(delay) AS max_delay_seconds",
            )
        )
    )
