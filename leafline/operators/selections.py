"""Filtering and change detection for the crop selections made by farm operators."""

from pyspark.sql import DataFrame

from leafline.operators.latest import get_latest_per_key
from leafline.operators.ordered import OrderedGroups, next_non_null, previous_non_null
from leafline.workspace import checkpoint

POLL_ORDER = ("ts", "poll_id")


def filter_crop_selections(selections: DataFrame) -> DataFrame:
    """Return the polls with a non-empty ``crop``, keeping its text exactly as entered."""
    non_empty = selections.filter("selected_crop <> ''")
    return non_empty.selectExpr("poll_id", "tray_id", "ts", "selected_crop AS crop")


def get_latest_selections(selections: DataFrame) -> DataFrame:
    """Return the latest poll with a non-empty crop for each tray."""
    return get_latest_per_key(
        filter_crop_selections(selections), ["tray_id"], POLL_ORDER
    )


def detect_crop_changes(polls: DataFrame) -> DataFrame:
    """Return the polls whose crop differs from the tray's previous poll, with ``previous_crop``.

    ``polls`` is the output of ``filter_crop_selections``.
    """
    return _changes(polls, OrderedGroups(polls, ["tray_id"], POLL_ORDER))


def build_crop_periods(polls: DataFrame) -> DataFrame:
    """Return ``detect_crop_changes`` rows with ``valid_until``, the tray's next change time."""
    tray_groups = OrderedGroups(polls, ["tray_id"], POLL_ORDER)
    changes = _changes(polls, tray_groups)
    if tray_groups.is_split:
        # A sliced scan reads its input twice, and there are far fewer changes than polls.
        changes = checkpoint(changes)
    return tray_groups.scan(changes, valid_until=next_non_null("ts"))


def _changes(polls: DataFrame, tray_groups: OrderedGroups) -> DataFrame:
    with_previous = tray_groups.scan(
        polls, drop_copies=True, previous_crop=previous_non_null("crop")
    )
    return with_previous.filter("crop IS DISTINCT FROM previous_crop")
