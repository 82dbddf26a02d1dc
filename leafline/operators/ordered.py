"""Window functions that stay parallel under key skew.

A plain window sends all rows of a key to one task. Here a sample identifies the hot keys and
selects range boundaries that split them into slices. The window runs per slice, and a small table
of slice aggregates carries state between slices.
Sampling only affects load balancing: any boundaries give exactly the result of the plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from leafline.domain import SEED
from leafline.functions.scalars import exprs

SLICE_ROWS_SETTING = "spark.leafline.sliceRows"
_SLICE_ROWS = 25_000
# Below the minimum slice count, sampling isn't worthwhile; above the maximum, slices grow instead.
_FEWEST_SLICES, _MOST_SLICES = 4, 1 << 15
_SAMPLES_PER_SLICE = 16

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Scan:
    """A window function and the expressions that merge its results across slices.

    ``function`` runs over ``value`` in a slice's rows (``row_frame``) and over ``summary`` in a
    key's slices (``slice_frame``). ``combine`` merges the two results.
    """

    value: str
    function: str
    summary: str
    combine: str
    row_frame: str = _PRECEDING_FRAME
    slice_frame: str = _PRECEDING_FRAME
    direction: str = "ASC"

    @property
    def counts_copies(self) -> bool:
        """Whether a duplicate row would change a slice's summary."""
        return self.function.startswith("sum")


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sorted slice boundaries of each large group, and the maximum boundary count per group.

    ``has_flood`` means one row has more duplicates than fit in a slice; no boundary can split them.
    """

    by_group: DataFrame
    most: int
    has_flood: bool


def previous_non_null(value: str) -> Scan:
    """Build a scan for the nearest non-null value in the preceding rows."""
    summary = f"max_by({value}, if(({value}) IS NULL, NULL, _position))"
    return Scan(value, "last({}, true)", summary, "coalesce({rows}, {slices})")


def next_non_null(value: str) -> Scan:
    """Build a scan for the nearest non-null value in the following rows."""
    summary = f"min_by({value}, if(({value}) IS NULL, NULL, _position))"
    return Scan(
        value, "last({}, true)", summary, "coalesce({rows}, {slices})", direction="DESC"
    )


def preceding_max(value: str) -> Scan:
    """Build a scan for the maximum value in the preceding rows."""
    return Scan(value, "max({})", f"max({value})", "greatest({rows}, {slices})")


def running_sum(value: str) -> Scan:
    """Build a scan for the cumulative sum, including the current row."""
    combine = "coalesce({slices} + {rows}, {rows}, {slices})"
    return Scan(value, "sum({})", f"sum({value})", combine, row_frame=_CUMULATIVE_FRAME)


def group_aggregate(function: str, value: str) -> Scan:
    """Build a scan for the ``sum``, ``min`` or ``max`` over all rows of the key."""
    combine = "coalesce({slices}, {rows})"
    return Scan(
        value,
        function + "({})",
        f"{function}({value})",
        combine,
        _UNBOUNDED_FRAME,
        _UNBOUNDED_FRAME,
    )


class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``, with large groups split into slices.

    ``rows`` is only used to estimate the key distribution, so pass something cheap to read;
    ``scan`` accepts any DataFrame with the same key and order columns.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        # Wrap the key and order columns in structs for null-safe comparison.
        self._group = f"struct({', '.join(keys)})"
        self._position = f"struct({', '.join(order)})"
        self._cuts = self._choose_cuts(rows)

    @property
    def is_split(self) -> bool:
        """Whether any group was large enough to be split."""
        return self._cuts is not None

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``_slice`` index and an ``_is_cut`` flag marking split groups."""
        if self._cuts is None:
            return rows.selectExpr("*", "false AS _is_cut", "0 AS _slice")
        return self._with_slices(rows, self._cuts).drop("_group", "_position")

    def scan(
        self,
        rows: DataFrame,
        drop_copies: bool = False,
        per_key: DataFrame | None = None,
        **scans: Scan,
    ) -> DataFrame:
        """Add one column per scan, named by its keyword.

        ``drop_copies`` deduplicates on the key and order columns. ``per_key``, a table of one row
        per key, is inner-joined first. Both normally share the window's shuffle.
        """
        joined = rows if per_key is None else rows.join(per_key, self._keys)
        if self._cuts is None:
            return self._over_rows(joined, self._keys, drop_copies, scans)

        dedup_key = [*self._keys, *self._order]
        slice_key = [*self._keys, "_slice"]
        if drop_copies and self._cuts.has_flood:
            rows = rows.dropDuplicates(dedup_key)
            drop_copies = False
        sliced = self._with_slices(rows, self._cuts)
        if per_key is not None:
            sliced = sliced.join(self._for_every_slice(per_key, self._cuts), slice_key)
        hot_key_rows = sliced.filter("_is_cut")
        if drop_copies and any(scan.counts_copies for scan in scans.values()):
            hot_key_rows = hot_key_rows.dropDuplicates(dedup_key)

        # Repartition, or Spark would reuse an earlier shuffle by key with a hot key in one task.
        windowed = self._over_rows(
            sliced.repartition(*slice_key), slice_key, drop_copies, scans
        )
        combine_exprs = (
            f"{scan.combine.format(rows=name, slices=f'_slices_{name}')} AS {name}"
            for name, scan in scans.items()
        )
        return (
            windowed.selectExpr("*", f"{self._group} AS _group")
            .join(
                _compute_slice_carries(hot_key_rows, scans),
                ["_group", "_slice"],
                "left",
            )
            .selectExpr(*joined.columns, *combine_exprs)
        )

    def _over_rows(
        self,
        rows: DataFrame,
        partition_by: list[str],
        drop_copies: bool,
        scans: dict[str, Scan],
    ) -> DataFrame:
        if drop_copies:
            prev_position = f"lag({self._position}) OVER ({_build_window_spec(partition_by, self._order, 'ASC')})"
            flagged = rows.selectExpr(
                "*", f"{prev_position} <=> {self._position} AS _is_copy"
            )
            rows = flagged.filter("NOT _is_copy").drop("_is_copy")
        window_exprs = (
            f"{scan.function.format(scan.value)} "
            f"OVER ({_build_window_spec(partition_by, self._order, scan.direction)} {scan.row_frame}) AS {name}"
            for name, scan in scans.items()
        )
        return rows.selectExpr("*", *window_exprs)

    def _choose_cuts(self, rows: DataFrame) -> _SliceBoundaries | None:
        spark = rows.sparkSession
        n_rows = rows.count()
        rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(_SLICE_ROWS)))
        n_slices = min(n_rows // rows_per_slice, _MOST_SLICES)
        if n_slices < _FEWEST_SLICES:
            return None
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        # Collect to the driver so that every use and every retry sees the same boundaries.
        boundaries = (
            rows.selectExpr(
                f"{self._group} AS _group", f"{self._position} AS _position"
            )
            .sample(n_slices * samples_per_slice / n_rows, SEED)
            .limit(2 * n_slices * samples_per_slice)
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY _group ORDER BY _position) AS _rank",
            )
            .filter(f"_rank % {samples_per_slice} = 0")
            .groupBy("_group")
            .agg(
                *exprs(
                    "sort_array(collect_set(_position)) AS _cuts", "count(*) AS _wanted"
                )
            )
            .toArrow()
        )
        if not boundaries.num_rows:
            return None
        counts = [len(positions) for positions in boundaries["_cuts"]]
        lookup = broadcast(spark.createDataFrame(boundaries.drop_columns("_wanted")))
        return _SliceBoundaries(
            lookup, max(counts), has_flood=counts != boundaries["_wanted"].to_pylist()
        )

    def _with_slices(self, rows: DataFrame, boundaries: _SliceBoundaries) -> DataFrame:
        """Assign each row a slice index by binary search over its group's boundaries."""
        search_exprs = (
            f"{self._group} AS _group",
            f"{self._position} AS _position",
            "0 AS _slice",
        )
        sliced = rows.selectExpr("*", *search_exprs).join(
            boundaries.by_group, "_group", "left"
        )
        for power in reversed(range(boundaries.most.bit_length())):
            candidate = f"_slice + {1 << power}"
            step_expr = (
                f"if(get(_cuts, {candidate} - 1) < _position, {candidate}, _slice)"
            )
            sliced = sliced.withColumn("_slice", expr(step_expr))
        # The optimiser traces join keys back through projections, which would expand the search
        # steps exponentially. A single-row generator acts as an optimisation barrier.
        output_exprs = (
            "_cuts IS NOT NULL AS _is_cut",
            "explode(array(_slice)) AS _found",
        )
        flagged = sliced.selectExpr("* EXCEPT (_cuts, _slice)", *output_exprs)
        return flagged.withColumnRenamed("_found", "_slice")

    def _for_every_slice(
        self, per_key: DataFrame, boundaries: _SliceBoundaries
    ) -> DataFrame:
        """Replicate each key's row across its slices for a salted join."""
        grouped = per_key.selectExpr("*", f"{self._group} AS _group")
        slice_expr = "explode(sequence(0, coalesce(array_size(_cuts), 0))) AS _slice"
        return grouped.join(boundaries.by_group, "_group", "left").selectExpr(
            *per_key.columns, slice_expr
        )


def _compute_slice_carries(
    hot_key_rows: DataFrame, scans: dict[str, Scan]
) -> DataFrame:
    """Compute the values carried into each slice from the other slices of its group."""
    summaries = hot_key_rows.groupBy("_group", "_slice").agg(
        *exprs(*(f"{scan.summary} AS {name}" for name, scan in scans.items()))
    )
    window_exprs = (
        f"{scan.function.format(name)} "
        f"OVER ({_build_window_spec(['_group'], ['_slice'], scan.direction)} {scan.slice_frame}) "
        f"AS _slices_{name}"
        for name, scan in scans.items()
    )
    # Safe to broadcast: at most two rows per boundary, and the number of boundaries is capped.
    return broadcast(summaries.selectExpr("_group", "_slice", *window_exprs))


def _build_window_spec(
    partition_by: list[str], order: list[str], direction: str
) -> str:
    ordering = ", ".join(f"{name} {direction}" for name in order)
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {ordering}"
