"""Load input tables by logical name from their configured locations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from mixfacts.concurrency import concurrently
from mixfacts.errors import ConfigurationError, InputError
from mixfacts.operators.frames import union_all
from mixfacts.sources.deliveries import CATALOG, Delivery, Location
from mixfacts.sources.schemas import SCHEMAS


class Inputs:
    """The input tables of a single run.

    A table's files are listed and its columns validated once, on first access, so every step of
    the run sees the same snapshot even if new files arrive in the meantime.
    """

    def __init__(self, spark: SparkSession, locations: Iterable[Location]) -> None:
        self.spark = spark
        self._locations = tuple(locations)
        self._deliveries = [
            d for location in self._locations for d in location.deliveries()
        ]
        self._given: Mapping[str, DataFrame] = {}
        self._loaded: dict[Delivery, DataFrame] = {}
        if len(set(self._deliveries)) < len(self._deliveries):
            raise ConfigurationError(
                "a delivery is listed twice, which would double its rows"
            )

    @classmethod
    def from_folder(cls, spark: SparkSession, input_dir: str) -> "Inputs":
        """Create inputs from a directory that contains every table as ``<table>.parquet``."""
        return cls(spark, [Location(input_dir, tables=tuple(SCHEMAS))])

    @classmethod
    def from_frames(
        cls, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> "Inputs":
        """Create inputs from DataFrames, which are validated and cast like any other input."""
        inputs = cls(spark, [Location("given", CATALOG, tuple(tables))])
        inputs._given = tables
        return inputs

    def reopened(self) -> "Inputs":
        """Return inputs for the same locations, picking up any newly arrived files."""
        return self if self._given else Inputs(self.spark, self._locations)

    def __getitem__(self, table: str) -> DataFrame:
        """Return the table with its declared schema."""
        dfs = map(self._rows, self._deliveries_of(table))
        return union_all(_select_declared_columns(df, table) for df in dfs)

    def with_extras(
        self, table: str, required_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the table including undeclared columns; ``required_columns`` must be present."""
        dfs = {
            delivery.path: self._rows(delivery)
            for delivery in self._deliveries_of(table)
        }
        for path, df in dfs.items():
            if missing := [name for name in required_columns if name not in df.columns]:
                raise InputError(
                    f"{path} lacks declared dimensions: {', '.join(missing)}"
                )
        return union_all(dfs.values())

    def named(self, *tables: str) -> dict[str, DataFrame]:
        """Return the tables keyed by name, listing their files concurrently."""
        unloaded = (
            d for t in tables for d in self._deliveries_of(t) if d not in self._loaded
        )
        concurrently(
            self.spark, *(partial(self._rows, delivery) for delivery in unloaded)
        )
        return {table: self[table] for table in tables}

    def stream(self, table: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over all of the table's locations."""
        dfs = (
            d.stream(self.spark, max_files_per_batch)
            for d in self._deliveries_of(table)
        )
        return union_all(_select_declared_columns(df, table) for df in dfs)

    def fingerprint(self, tables: Iterable[str]) -> str:
        """Hash the tables' file paths, sizes and modification times without reading any content.

        Call this before loading the tables. Once loaded, the files may differ from the cached
        listing, so a unique value that matches no other fingerprint is returned. The same applies
        to Spark catalog tables.
        """
        deliveries = [d for table in tables for d in self._deliveries_of(table)]
        if any(d in self._loaded or d.format == CATALOG for d in deliveries):
            return f"unknown:{uuid4().hex}"
        paths = [delivery.path for delivery in deliveries]
        try:
            files_df = self.spark.read.load(
                paths, format="binaryFile", recursiveFileLookup="true"
            )
        except AnalysisException as error:
            raise InputError(f"cannot list the inputs: {error}") from error
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return "{}:{}".format(*files_df.agg(count("*"), F.hex(digest)).first())

    def _deliveries_of(self, table: str) -> list[Delivery]:
        if table not in SCHEMAS:
            raise InputError(
                f"unknown input {table!r}; the inputs are {', '.join(SCHEMAS)}"
            )
        deliveries = [
            delivery for delivery in self._deliveries if delivery.table == table
        ]
        if not deliveries:
            raise InputError(f"no location is configured for input {table!r}")
        return deliveries

    def _rows(self, delivery: Delivery) -> DataFrame:
        if delivery not in self._loaded:
            source_df = self._given.get(delivery.table)
            df = (
                delivery.read(self.spark)
                if source_df is None
                else delivery.as_declared(source_df)
            )
            self._loaded.setdefault(delivery, df)
        return self._loaded[delivery]


def _select_declared_columns(df: DataFrame, table: str) -> DataFrame:
    declared_columns = SCHEMAS[table].names
    return df if df.columns == declared_columns else df.select(*declared_columns)
