"""Versioned tables that support repeated updates from batch or streaming jobs.

Spark can't overwrite a table that it is reading, and a failed overwrite would lose data. Each
change is therefore written to its own folder and committed with a small marker file. Readers never
see partial writes, micro-batch replays are idempotent, and nothing is ever deleted. A table
supports one writer at a time, and the cost of a write is independent of the length of its history.
"""

import uuid
from collections.abc import Container, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from leafline.operators.latest import get_latest_per_key
from leafline.sources.folders import Folder

MAX_PENDING = 16
_COMMITS_FOLDER = "_commits"


class _Commit(NamedTuple):
    """Metadata for a committed data folder, which is read with its parent commit ``extends``."""

    number: int
    version: int
    folder: str
    extends: int | None
    schema: dict


class _CommitLog:
    """Commit markers, numbered consecutively so the latest can be found without listing files."""

    def __init__(self, folder: Folder, name: str) -> None:
        self._folder = folder
        self._name = name
        self._length = 0

    def last(self, before: int | None = None) -> _Commit | None:
        for number in reversed(range(self._measure())):
            commit = self._read(number)
            if before is None or commit.version < before:
                return commit
        return None

    def in_force(self, before: int | None = None) -> list[_Commit]:
        """Return the commits that make up the table snapshot, newest first."""
        commits = [last_commit] if (last_commit := self.last(before)) else []
        while commits and commits[-1].extends is not None:
            commits.append(self._read(commits[-1].extends))
        return commits

    def add(
        self, version: int, folder: str, schema: StructType, is_whole: bool
    ) -> None:
        parent = None if is_whole else self.last(before=version)
        number = self._measure()
        commit = _Commit(
            number, version, folder, parent and parent.number, schema.jsonValue()
        )
        self._folder.write_json(f"{self._name}/{number}", commit._asdict())

    def _read(self, number: int) -> _Commit:
        return _Commit(**self._folder.read_json(f"{self._name}/{number}"))

    def _measure(self) -> int:
        step = 1
        while step:
            found = self._folder.exists(f"{self._name}/{self._length + step - 1}")
            self._length += step * found
            step = 2 * step if found else step // 2
        return self._length


class _Table:
    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._path = path
        self._format = file_format
        self._folder = Folder.at(spark, path)

    def _write(self, rows: DataFrame, version: int, *partition_by: str) -> str:
        folder_name = f"{version:012d}-{uuid.uuid4().hex}"
        rows.write.format(self._format).partitionBy(*partition_by).save(
            f"{self._path}/{folder_name}"
        )
        return folder_name

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self._path}/{name}" for name in folders]
        return self._spark.read.load(paths, self._format, schema).selectExpr(
            *schema.names
        )


class VersionedTable(_Table):
    """A table in which each append or overwrite commits a numbered version."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        super().__init__(spark, path, file_format)
        self._log = _CommitLog(self._folder, _COMMITS_FOLDER)

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version (earlier than ``before``, if given) has been committed."""
        return self._log.last(before) is not None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return self._rows(self._log.in_force(before))

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows. Streams pass their batch ID as ``version`` to make replays idempotent."""
        self._commit(rows, self._or_next(version), is_whole=False)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(rows, self._or_next(None), is_whole=True)

    def current_folders(self) -> list[str]:
        """Return the current snapshot's data folders, for tools that read the files directly."""
        return [f"{self._path}/{commit.folder}" for commit in self._log.in_force()]

    def _or_next(self, version: int | None) -> int:
        if version is not None:
            return version
        return last_commit.version + 1 if (last_commit := self._log.last()) else 0

    def _commit(self, rows: DataFrame, version: int, is_whole: bool) -> None:
        self._log.add(version, self._write(rows, version), rows.schema, is_whole)

    def _rows(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self._path}")
        schema = StructType.fromJson(commits[0].schema)
        return self._scan((commit.folder for commit in commits), schema)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    For each key, the row with the greatest ``newest_by`` values is kept, or the most recently
    upserted row if no such columns are given. Once ``max_pending`` commits accumulate, the next
    upsert compacts them into a full snapshot to keep reads cheap.
    Use an ``HourlyTable`` if the number of keys keeps growing over time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_pending: int = MAX_PENDING,
        file_format: str = "parquet",
    ) -> None:
        super().__init__(spark, path, file_format)
        self._keys = list(keys)
        self._order = [*newest_by, "_version"]
        self._max_pending = max_pending

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally from the snapshot preceding version ``before``.

        ``matching`` is a DataFrame of some or all key columns, used to filter rows before the
        deduplication shuffle.
        """
        commits = self._log.in_force(before)
        rows = _semi_join(self._rows(commits), matching)
        if len(commits) > 1:
            rows = get_latest_per_key(rows, self._keys, self._order)
        return rows.drop("_version")

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or update ``rows``, which must have unique keys."""
        version = self._or_next(version)
        rows = rows.withColumn("_version", expr(f"{version}L"))
        pending_commits = self._log.in_force(before=version)
        should_compact = len(pending_commits) >= self._max_pending
        if should_compact:
            rows = get_latest_per_key(
                self._rows(pending_commits).unionByName(rows), self._keys, self._order
            )
        self._commit(rows, version, is_whole=should_compact)


class WriteResult(NamedTuple):
    """The written rows, read back from storage, and the hourly partitions they belong to."""

    rows: DataFrame
    hours: set[int]


class HourlyTable(_Table):
    """A table partitioned by hour, where each partition behaves like a ``KeyedTable``.

    Partitions are numbered in hours since the Unix epoch, derived from the ``time`` column, which
    must not change for a given key. A write reads and compacts only the affected partitions.
    Without ``keys``, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        newest_by: Sequence[str] = (),
        time: str = "ts",
    ) -> None:
        super().__init__(spark, path)
        self._keys = list(keys)
        self._order = [*newest_by, "_version"]
        self._time = time

    def exists(self) -> bool:
        """Return whether the table has been written to, even with an empty batch."""
        return self._folder.exists("_schema.json")

    def hours_of(self, rows: DataFrame) -> set[int]:
        """Return the hourly partitions that ``rows`` belong to."""
        return {row[0] for row in rows.selectExpr(self._hour).distinct().collect()}

    def read(
        self,
        hours: Container[int] | None = None,
        before: int | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the given hourly partitions, or all by default. See ``KeyedTable.read``."""
        stored_hours = (
            int(name.split("/")[-1])
            for name, _ in self._folder.entries(_COMMITS_FOLDER)
        )
        partition_commits = [
            self._log(h).in_force(before)
            for h in stored_hours
            if hours is None or h in hours
        ]
        schema = StructType.fromJson(self._folder.read_json("_schema.json"))
        rows = self._scan(
            (commit.folder for commits in partition_commits for commit in commits),
            schema,
        )
        rows = _semi_join(rows, matching)
        is_compacted = all(len(commits) <= 1 for commits in partition_commits)
        return (rows if is_compacted else self._resolved(rows)).drop("_version")

    def upsert(self, rows: DataFrame, version: int) -> WriteResult:
        """Insert or update ``rows``, which must have unique keys."""
        rows = rows.withColumn("_version", expr(f"{version}L"))
        if not self.exists():
            self._folder.write_json("_schema.json", rows.schema.jsonValue())
        folder_name = self._write(
            rows.selectExpr("*", f"{self._hour} AS _hour"), version, "_hour"
        )
        folders_by_hour = {
            int(path.split("=")[1]): path
            for path, _ in self._folder.entries(folder_name)
            if "=" in path
        }
        for hour, folder in folders_by_hour.items():
            commit_log = self._log(hour)
            pending_folders = [
                commit.folder for commit in commit_log.in_force(before=version)
            ]
            should_compact = len(pending_folders) >= MAX_PENDING
            if should_compact:
                compacted_df = self._resolved(
                    self._scan([folder, *pending_folders], rows.schema)
                )
                folder = self._write(compacted_df.hint("rebalance"), version)
            commit_log.add(version, folder, rows.schema, is_whole=should_compact)
        return WriteResult(
            self._scan(folders_by_hour.values(), rows.schema).drop("_version"),
            set(folders_by_hour),
        )

    @property
    def _hour(self) -> str:
        return f"floor(unix_seconds({self._time}) / 3600)"

    def _log(self, hour: int) -> _CommitLog:
        return _CommitLog(self._folder, f"{_COMMITS_FOLDER}/{hour}")

    def _resolved(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self._keys, self._order) if self._keys else rows


def hours_from_earliest(hours: Iterable[int]) -> range:
    """Return an effectively unbounded range starting at the earliest of ``hours``."""
    upper_bound = 1 << 62
    return range(min(hours, default=upper_bound), upper_bound)


def _semi_join(rows: DataFrame, matching: DataFrame | None) -> DataFrame:
    if matching is None:
        return rows
    return rows.join(matching.distinct(), matching.columns, "left_semi").selectExpr(
        *rows.columns
    )
