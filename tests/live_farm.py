"""Test harness that feeds streaming services their input in multiple batches."""

from pathlib import Path

import pyarrow.parquet as pq

from leafline.sources.tables import SCHEMAS
from tests.support import make_arrow_table, read_stored_rows


class LiveFarm:
    """A data folder whose feeds are appended to in batches while its other tables stay static."""

    def __init__(self, folder: Path, source_dir: str, feeds: list[str]) -> None:
        self.data_dir = str(folder)
        self.output = str(folder / "output")
        self._feeds = {name: read_stored_rows(source_dir, name) for name in feeds}
        for name in SCHEMAS.keys() - feeds:
            (folder / f"{name}.parquet").symlink_to(f"{source_dir}/{name}.parquet")

    def deliver(self, name: str, rows: list[dict]) -> None:
        folder = Path(self.data_dir, f"{name}.parquet")
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )

    def run_in_parts(self, spark, job, n_batches: int = 2):
        """Batch each feed round-robin, so many rows arrive late, and run the job after each batch."""
        for batch_index in range(n_batches):
            for name, rows in self._feeds.items():
                self.deliver(name, rows[batch_index::n_batches])
            result = job(spark, self.data_dir, self.output)
        return result

    def crash_before_last_commit(self) -> None:
        """Simulate a crash after the last batch is written but before its checkpoint commit."""
        last_commit = max(Path(self.output, "checkpoint/commits").glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
