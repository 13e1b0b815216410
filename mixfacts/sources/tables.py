"""Output tables stored as plain Spark output directories that stay intact if a write fails.

Spark's overwrite mode deletes a table before writing the new data. This module instead writes to a
staging directory and then swaps it in. The previous version moves to a sibling ``_replaced``
directory and is never deleted. Any tool can read a table, but each assumes one writer at a time.
"""

import json
from collections.abc import Callable, Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mixfacts.errors import ConfigurationError, StorageError
from mixfacts.sources.files import Folder
from mixfacts.sources.formats import read_options, write_options

# Written last. Stores the writer's metadata, such as the inputs the table was built from.
_COMPLETION_MARKER = "_COMPLETE"

Notes = Mapping[str, Any]


class StoredTable:
    """A directory of output files, treated as a table once its completion marker exists."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.full_path
        self._format = file_format

    @property
    def exists(self) -> bool:
        """Whether a write has been committed."""
        return self._folder.has(_COMPLETION_MARKER)

    @property
    def notes(self) -> Notes:
        """The metadata committed with the table's data."""
        return self._marker()["notes"] if self.exists else {}

    def read(self) -> DataFrame:
        """Read the table with its original schema, even if the file format does not store types."""
        marker = self._marker()
        schema = StructType.fromJson(marker["schema"])
        return self.spark.read.load(
            self.path, schema=schema, **read_options(marker["format"])
        )

    def replace(
        self, df: DataFrame, notes: Notes | None = None, partition_by: str | None = None
    ) -> "StoredTable":
        """Overwrite the entire table with ``df``."""
        commit = self.prepare(df, notes, partition_by)
        commit()
        return self

    def prepare(
        self, df: DataFrame, notes: Notes | None = None, partition_by: str | None = None
    ) -> Callable[[], None]:
        """Write ``df`` to a staging directory and return a callback that commits it."""
        parent, _, name = self.path.rpartition("/")
        attempt_id = f"{name}-{uuid4().hex}"
        staging = Folder(self.spark, f"{parent}/_staging/{attempt_id}")
        df.write.save(
            staging.full_path, partitionBy=partition_by, **write_options(self._format)
        )
        marker = {
            "format": self._format,
            "schema": df.schema.jsonValue(),
            "notes": notes or {},
        }

        def commit() -> None:
            if self._folder.exists():
                self._folder.move_to(f"{parent}/_replaced/{attempt_id}")
            staging.move_to(self.path)
            self._folder.create_text(_COMPLETION_MARKER, json.dumps(marker, indent=1))

        return commit

    def create_view(self, name: str) -> None:
        """Create or replace a catalog view over the table, for tools that query tables by name."""
        file_format = self._marker()["format"]
        if file_format not in ("parquet", "orc"):
            raise ConfigurationError(
                "a view needs files that carry their schema: Parquet or ORC"
            )
        source = f"{file_format}.`{self.path.replace('`', '``')}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {source}")

    def _marker(self) -> dict[str, Any]:
        if not self.exists:
            raise StorageError(f"{self.path} holds no complete table")
        return json.loads(self._folder.read_text(_COMPLETION_MARKER))


def overwrite_table(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    return StoredTable(df.sparkSession, path, file_format).replace(df).read()
