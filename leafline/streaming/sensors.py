"""Streaming sensor services: ingestion, latest state, staleness detection and packet loss."""

from pyspark.sql import DataFrame

from leafline.domain import GROWING_CONDITIONS, CYCLE_SECONDS, MEASUREMENTS
from leafline.functions.scalars import exprs, floor_time, seconds_between
from leafline.operators.diagnosis import MAX_READING_AGE_SECONDS
from leafline.operators.latest import get_latest_per_key
from leafline.operators.readings import (
    READING_ORDER,
    get_latest_readings,
    filter_sequenced_packets,
)
from leafline.sources.serial_lines import (
    select_accepted_readings,
    select_malformed_lines,
    parse_lines,
)
from leafline.sources.versioned import HourlyTable, KeyedTable, VersionedTable
from leafline.streaming.service import (
    FeedDeduplicator,
    Service,
    deduplicate_within_watermark,
)
from leafline.workspace import cached

CACHE_TTL_SECONDS = 600
# A link misses its target when its packet loss rate is at least 1 / LOSS_TARGET.
LOSS_TARGET = 200


def ingest_lines(lines: DataFrame, folder: str, lateness: str | None = None) -> Service:
    """Parse serial lines into the ``readings`` and ``quarantine`` tables.

    The result is the ``current`` table, which holds each tray's line counts and latest valid line.
    """
    spark = lines.sparkSession
    readings = VersionedTable(spark, f"{folder}/readings")
    quarantine = VersionedTable(spark, f"{folder}/quarantine")
    current = KeyedTable(spark, f"{folder}/current", ["tray_id"])
    deduplicator = FeedDeduplicator(lines, "line_id", folder, lateness)
    line_expr = f"struct(line_id, ts, {', '.join(MEASUREMENTS)})"

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(deduplicator.among(batch, batch_id))) as parsed:
            readings.append(select_accepted_readings(parsed), batch_id)
            quarantine.append(select_malformed_lines(parsed), batch_id)
            counts = parsed.selectExpr(
                "tray_id",
                "bigint(status = 'ok') AS n_ok",
                "bigint(status <> 'ok') AS n_malformed",
                f"{line_expr} AS line",
            )
            if current.exists(before=batch_id):
                stored = current.read(
                    before=batch_id, matching=parsed.select("tray_id")
                )
                counts = counts.union(
                    stored.selectExpr("tray_id", "n_ok", "n_malformed", line_expr)
                )
            totals = counts.groupBy("tray_id").agg(
                *exprs(
                    "sum(n_ok) AS n_ok",
                    "sum(n_malformed) AS n_malformed",
                    "max_by(line, if(n_ok > 0, struct(line.ts, line.line_id), NULL)) AS line",
                )
            )
            current.upsert(totals.selectExpr("* EXCEPT (line)", "line.*"), batch_id)

    return Service(deduplicator.stream, folder, handle_batch, current.read)


def upsert_latest_readings(readings: DataFrame, folder: str) -> Service:
    """Upsert each tray's latest reading, by event time, into the ``latest`` table."""
    table = KeyedTable(
        readings.sparkSession, f"{folder}/latest", ["tray_id"], READING_ORDER
    )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(get_latest_readings(batch, MEASUREMENTS), batch_id)

    return Service(readings, folder, handle_batch, table.read)


def serve_cached_readings(readings: DataFrame, folder: str) -> Service:
    """Maintain the last known reading per tray and cycle in the ``windows`` table.

    A reading is forward-filled for ten minutes or until a newer one supersedes it, and is flagged
    ``stale`` after the first minute. The table acts as the cache, so it survives restarts.
    """
    spark = readings.sparkSession
    keys = ["tray_id", "window_start"]
    table = HourlyTable(
        spark, f"{folder}/windows", keys, READING_ORDER, time="window_start"
    )
    interval = f"INTERVAL {CYCLE_SECONDS} SECONDS"
    # Stopping at the next reading is only an optimisation; cross-hour overlaps are deduplicated below.
    hourly_window = f"PARTITION BY tray_id, {floor_time('cycle', 3600)} ORDER BY cycle"
    expiry = f"least(lead(cycle) OVER ({hourly_window}), cycle + INTERVAL {CACHE_TTL_SECONDS} SECONDS)"
    age = seconds_between("ts", f"window_start + {interval}")

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        cycle_readings = batch.selectExpr(
            "tray_id",
            f"{floor_time('ts', CYCLE_SECONDS)} AS cycle",
            *READING_ORDER,
            *GROWING_CONDITIONS,
        )
        forward_filled = (
            get_latest_per_key(cycle_readings, ["tray_id", "cycle"], READING_ORDER)
            .selectExpr("*", f"{expiry} - {interval} AS last_cycle")
            .selectExpr(
                "*", f"explode(sequence(cycle, last_cycle, {interval})) AS window_start"
            )
            .selectExpr(
                *keys,
                *READING_ORDER,
                f"{age} AS age_seconds",
                f"{age} > {MAX_READING_AGE_SECONDS} AS stale",
                *GROWING_CONDITIONS,
            )
        )
        table.upsert(get_latest_per_key(forward_filled, keys, READING_ORDER), batch_id)

    return Service(readings, folder, handle_batch, lambda: table.read().drop("ts"))


def track_packet_loss(
    readings: DataFrame, folder: str, lateness: str | None = None
) -> Service:
    """Track packet loss per node and boot in the ``links`` table.

    The streaming state holds one bit per packet, in one bitmap per span of 32,768 sequence numbers.
    This also deduplicates retransmitted packets map-side.
    """
    spark = readings.sparkSession
    keys = ["node_id", "boot_no"]
    spans = KeyedTable(spark, f"{folder}/spans", [*keys, "span"])
    links = KeyedTable(spark, f"{folder}/links", keys)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Repartition because Spark can't reuse a cached batch that retains its aggregate's sort order.
        with cached(batch.repartition(*keys)) as updated_spans:
            spans.upsert(updated_spans, batch_id)
            expected_expr = "bigint(max(highest)) - min(lowest) + 1 AS expected"
            spans_by_link = spans.read(matching=updated_spans.select(*keys)).groupBy(
                *keys
            )
            totals = spans_by_link.agg(
                *exprs(expected_expr, "sum(received) AS received")
            ).selectExpr(
                "*",
                "(expected - received) / expected AS loss_rate",
                f"{LOSS_TARGET} * (expected - received) >= expected AS over_target",
            )
            links.upsert(totals, batch_id)

    packets = filter_sequenced_packets(readings).select(*keys, "seq", "ts")
    received_expr = (
        "bitmap_count(bitmap_construct_agg(bigint(seq & 32767))) AS received"
    )
    span_counts = (
        deduplicate_within_watermark(packets, [*keys, "seq"], lateness)
        .groupBy(*exprs(*keys, "shiftright(seq, 15) AS span"))
        .agg(*exprs(received_expr, "min(seq) AS lowest", "max(seq) AS highest"))
    )
    return Service(span_counts, folder, handle_batch, links.read, "update")
