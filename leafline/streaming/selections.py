"""Streaming services for crop polls: change tracking, set-point enrichment and advice publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from leafline.domain import GROWING_CONDITIONS
from leafline.operators.latest import get_latest_per_key
from leafline.operators.selections import (
    POLL_ORDER,
    filter_crop_selections,
    detect_crop_changes,
)
from leafline.operators.small_tables import materialise_lookup
from leafline.operators.tray_states import with_advice
from leafline.sources.versioned import (
    HourlyTable,
    KeyedTable,
    VersionedTable,
    hours_from_earliest,
)
from leafline.streaming.service import FeedDeduplicator, Service, filter_rows_since
from leafline.workspace import cached

POLL_COLUMNS = ("poll_id", "tray_id", "ts", "crop")


class ChangeLog:
    """Tracks crop changes incrementally in the ``polls``, ``changes`` and ``crops`` tables.

    A late poll can add, update or invalidate a change, but only from its own timestamp onwards.
    Each batch therefore recomputes a tray's changes from its earliest new poll, without reading
    earlier partitions. Invalidated changes are soft-deleted by setting ``holds`` to false.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._polls = HourlyTable(spark, f"{folder}/polls")
        self._changes = HourlyTable(spark, f"{folder}/changes", ["tray_id", "poll_id"])
        self._crops = KeyedTable(spark, f"{folder}/crops", ["tray_id"], POLL_ORDER)

    def changes(self) -> DataFrame:
        """Return the crop changes that are still valid."""
        return self._changes.read().filter("holds").drop("holds")

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch of ``filter_crop_selections`` output and return the recomputed changes."""
        polls_df, hours = self._polls.upsert(batch_df, batch_id)
        self._crops.upsert(
            get_latest_per_key(polls_df, ["tray_id"], POLL_ORDER), batch_id
        )
        if not self._crops.exists(before=batch_id):
            return self._changes.upsert(
                _mark_valid(detect_crop_changes(polls_df)), batch_id
            ).rows

        since_df = polls_df.groupBy("tray_id").agg(F.min("ts").alias("since"))
        trays_df = since_df.select("tray_id")
        hour_range = hours_from_earliest(hours)
        stale_changes_df = filter_rows_since(
            self._changes.read(hour_range, batch_id, trays_df).filter("holds"), since_df
        )
        prior_crops_df = _get_prior_crops(
            stale_changes_df, self._crops.read(batch_id, trays_df)
        )
        recent_polls_df = filter_rows_since(self._polls.read(hour_range), since_df)
        with cached(
            recent_polls_df.unionByName(prior_crops_df, allowMissingColumns=True)
        ) as timeline_df:
            changes_df = _mark_valid(detect_crop_changes(timeline_df)).filter(
                "poll_id IS NOT NULL"
            )
            combined_df = changes_df.unionByName(
                stale_changes_df.withColumn("holds", lit(False))
            )
            return self._changes.upsert(
                get_latest_per_key(combined_df, ["poll_id"], ["holds"]), batch_id
            ).rows


class Adviser:
    """Writes the new crop's growing conditions to a tray's state document on each crop change.

    The ``advice`` table stores each tray's latest accepted change. Changes to a crop with no known
    conditions go to the ``rejected`` table. Neither rejected changes nor polls with an unchanged
    crop update the document, so manually entered set-points are preserved.
    """

    def __init__(
        self, conditions_df: DataFrame, states_table: KeyedTable, folder: str
    ) -> None:
        spark = conditions_df.sparkSession
        self.advice = KeyedTable(spark, f"{folder}/advice", ["tray_id"])
        self._rejected = HourlyTable(spark, f"{folder}/rejected", ["poll_id"])
        self._log = ChangeLog(spark, folder)
        self._by_crop = materialise_lookup(
            conditions_df.select("crop", *GROWING_CONDITIONS)
        )
        self._states = states_table

    def publish(self, polls_df: DataFrame, batch_id: int) -> DataFrame:
        """Publish advice for a ``filter_crop_selections`` batch and return the accepted changes."""
        changes_df = self._log.record(polls_df, batch_id)
        rejected_df = changes_df.join(self._by_crop, "crop", "left_anti").select(
            *changes_df.columns
        )
        if self._rejected.exists():
            already_rejected_df = self._rejected.read(
                self._rejected.hours_of(rejected_df), batch_id
            )
            rejected_df = rejected_df.subtract(already_rejected_df)
        self._rejected.upsert(rejected_df, batch_id)

        # An invalidated change is always replaced by one with the same crop, so advice never has
        # to revert to an older change.
        accepted_df = changes_df.join(self._by_crop, "crop")
        updates_df = get_latest_per_key(
            accepted_df.filter("holds"), ["tray_id"], POLL_ORDER
        )
        if self.advice.exists(before=batch_id):
            stored_advice_df = self.advice.read(batch_id, changes_df.select("tray_id"))
            updates_df = updates_df.join(
                stored_advice_df, ["tray_id", "poll_id"], "left_anti"
            )
        with cached(
            updates_df.select("tray_id", "poll_id", "crop", *GROWING_CONDITIONS)
        ) as advice_df:
            self.advice.upsert(advice_df, batch_id)
            if not advice_df.isEmpty():
                documents_df = self._states.read(matching=advice_df.select("tray_id"))
                self._states.upsert(with_advice(documents_df, advice_df))
        return accepted_df


def track_changes(selections_df: DataFrame, folder: str) -> Service:
    """Track changes to each tray's selected crop in a ``ChangeLog``."""
    change_log = ChangeLog(selections_df.sparkSession, folder)
    return Service(
        filter_crop_selections(selections_df),
        folder,
        change_log.record,
        change_log.changes,
    )


def enrich_with_setpoints(
    selections_df: DataFrame,
    setpoints_df: DataFrame,
    folder: str,
    lateness: str | None = None,
) -> Service:
    """Enrich each poll from its crop's ``setpoints`` struct and append it to the ``answers`` table."""
    table = VersionedTable(selections_df.sparkSession, f"{folder}/answers")
    deduplicator = FeedDeduplicator(
        filter_crop_selections(selections_df), "poll_id", folder, lateness
    )
    lookup_df = materialise_lookup(setpoints_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = deduplicator.among(batch_df, batch_id).join(
            lookup_df, "crop", "left"
        )
        output_exprs = (
            "poll_id",
            "tray_id",
            "crop",
            "setpoints IS NOT NULL AS known",
            "setpoints.*",
        )
        table.append(enriched_df.selectExpr(*output_exprs), batch_id)

    return Service(deduplicator.stream, folder, process_batch, table.read)


def publish_advice(selections_df: DataFrame, adviser: Adviser, folder: str) -> Service:
    """Run an ``Adviser`` on the poll stream, exposing its ``advice`` table as the result."""
    return Service(
        filter_crop_selections(selections_df),
        folder,
        adviser.publish,
        adviser.advice.read,
    )


def _get_prior_crops(
    stale_changes_df: DataFrame, latest_crops_df: DataFrame
) -> DataFrame:
    """Return each tray's crop before its first stale change, or its latest crop if it has none."""
    first_change_col = expr(
        f"min(struct({', '.join(POLL_ORDER)}, previous_crop)) AS first"
    )
    crops_df = latest_crops_df.join(
        stale_changes_df.groupBy("tray_id").agg(first_change_col), "tray_id", "left"
    )
    prior_crops_df = crops_df.selectExpr(
        "tray_id", "if(first IS NULL, crop, first.previous_crop) AS crop"
    )
    return prior_crops_df.filter("crop IS NOT NULL")


def _mark_valid(changes_df: DataFrame) -> DataFrame:
    return changes_df.selectExpr(*POLL_COLUMNS, "previous_crop", "true AS holds")
