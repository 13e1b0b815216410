"""Incremental tables whose write cost scales with the batch size rather than the table size.

Each batch writes only its own rows to a Parquet directory ``batches-<first>-<last>``, and the
directories are merged on read. Every eighth batch is compacted with the previous seven, every 64th
with the previous 63, and so on, so both the directory count and the write amplification grow
logarithmically with the number of batches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mixfacts.errors import StorageError
from mixfacts.sources.files import Folder
from mixfacts.sources.tables import Notes, StoredTable

FOLDERS_PER_MERGE = 8

Merge = Callable[[DataFrame], DataFrame]


class BatchTable:
    """A snapshot of the batches committed at open time, plus those added by this instance.

    ``merge`` reduces the union of several batches to their combined result, and must give the same
    result if some of them were already merged. By default, rows are simply appended.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge: Merge = lambda df: df
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.full_path
        self._merge = merge
        self._made_here: set[range] = set()
        self._current: list[range] = []
        for batch_range in self._listed():
            if batch_range.start >= self.batches and self._part(batch_range).exists:
                self._current.append(batch_range)

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return self._current[-1].stop if self._current else 0

    @property
    def notes(self) -> Notes:
        """The metadata committed atomically with the latest batch."""
        return self._part(self._current[-1]).notes if self._current else {}

    def read(self) -> DataFrame:
        """Read and merge all batches."""
        if not self._current:
            raise StorageError(f"{self.path} holds no complete batch")
        return self._merge(self._rows(self._current))

    def add(self, df: DataFrame, notes: Notes | None = None) -> None:
        """Write ``df`` as the next batch, compacting earlier batches when due."""
        stop, length = self.batches + 1, 1
        while stop % (length * FOLDERS_PER_MERGE) == 0:
            length *= FOLDERS_PER_MERGE
        batch_range = range(stop - length, stop)
        if to_compact := [r for r in self._current if r.start in batch_range]:
            self._reclaim()
            df = self._merge(df.unionByName(self._rows(to_compact)))
        self._part(batch_range).replace(df, notes)
        self._made_here.add(batch_range)
        self._current = [
            *(r for r in self._current if r not in to_compact),
            batch_range,
        ]

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories for a retention policy to clean up."""
        return [self._part(r).path for r in self._listed() if r not in self._current]

    def _reclaim(self) -> None:
        """Delete directories written by this instance and superseded by an earlier compaction.

        Deletion is deferred until the next compaction to give readers time to finish.
        """
        for batch_range in self._made_here.difference(self._current):
            Folder(self.spark, self._part(batch_range).path).remove()
            self._made_here.remove(batch_range)

    def _listed(self) -> list[range]:
        bounds = (name.split("-")[1:] for name in self._folder.names("batches-*-*"))
        batch_ranges = (range(int(first), int(last) + 1) for first, last in bounds)
        return sorted(batch_ranges, key=lambda r: (r.start, -r.stop))

    def _part(self, batch_ids: range) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/batches-{batch_ids[0]:08d}-{batch_ids[-1]:08d}"
        )

    def _rows(self, batch_ranges: Sequence[range]) -> DataFrame:
        parts = [self._part(r) for r in batch_ranges]
        return self.spark.read.schema(parts[-1].read().schema).parquet(
            *(p.path for p in parts)
        )
