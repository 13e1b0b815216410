"""Input locations, and readers that conform each delivery to its declared schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, explode, json_object_keys, lit
from pyspark.sql.types import (
    DataType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from mixfacts.errors import ConfigurationError, InputError
from mixfacts.functions.numbers import nan_to_null
from mixfacts.operators.frames import quoted
from mixfacts.sources.files import Folder
from mixfacts.sources.formats import read_options, require_format
from mixfacts.sources.schemas import SCHEMAS

# Format name for deliveries that are Spark catalog tables rather than files.
CATALOG = "table"


@dataclass(frozen=True)
class Delivery:
    """A file, directory or catalog table that contains an input table or one of its feeds."""

    table: str
    path: str
    format: str
    feed: str | None = None

    @property
    def schema(self) -> StructType:
        """The expected source schema, which omits ``feed`` for a single-feed delivery."""
        declared_schema = SCHEMAS[self.table]
        return StructType(
            [f for f in declared_schema if self.feed is None or f.name != "feed"]
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read and cast to the declared types, keeping extra columns and failing on missing ones."""
        try:
            if self.format == CATALOG:
                return self.as_declared(spark.read.table(self.path))
            if self.format == "json":
                return self.as_declared(self._read_json(spark))
            return self.as_declared(
                spark.read.load(self.path, **read_options(self.format))
            )
        except AnalysisException as error:
            reason = str(error).splitlines()[0]
            raise InputError(
                f"cannot load {self.table!r} from {self.path}: {reason}"
            ) from error

    def stream(self, spark: SparkSession, max_files_per_batch: int | None) -> DataFrame:
        """Read as a stream. Files must match the declared types and, for CSV, the column order."""
        reader = spark.readStream
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        if self.format == CATALOG:
            return self.as_declared(reader.table(self.path))
        if not Folder(spark, self.path).exists():
            raise InputError(f"to stream {self.table!r}, {self.path} must be a folder")
        options = read_options(self.format)
        return self.as_declared(reader.load(self.path, schema=self.schema, **options))

    def as_declared(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared schema, keeping any extra columns at the end."""
        self._require_columns(df.columns)
        schema = SCHEMAS[self.table]
        if self.feed is not None:
            df = df.withColumn("feed", lit(self.feed))
        if df.schema == schema:
            return df
        extras = (quoted(name) for name in df.columns if name not in schema.names)
        return df.select(
            *(_cast(f, df.schema[f.name].dataType) for f in schema), *extras
        )

    def _read_json(self, spark: SparkSession) -> DataFrame:
        # JSON has no header, so infer the columns from one line and fall back to a full scan.
        # Field-force records are deduplicated on all columns, so they always need the full scan.
        lines_df = spark.read.text(self.path)
        keys = explode(json_object_keys("value")).alias("key")
        for df in (
            [lines_df]
            if self.table == "field_activity"
            else [lines_df.limit(1), lines_df]
        ):
            columns = [row.key for row in df.select(keys).distinct().collect()]
            if set(columns) >= set(self.schema.names):
                break
        if columns or not lines_df.isEmpty():
            self._require_columns(columns)
        extras = sorted(set(columns) - set(self.schema.names))
        schema = StructType(
            [*self.schema, *(StructField(name, StringType()) for name in extras)]
        )
        return spark.read.load(self.path, schema=schema, **read_options("json"))

    def _require_columns(self, columns: Sequence[str]) -> None:
        if missing := [name for name in self.schema.names if name not in columns]:
            raise InputError(
                f"{self.path} lacks declared columns: {', '.join(missing)}"
            )


@dataclass(frozen=True)
class Location:
    """A directory of deliveries in a single format, each named ``<table or feed>.<format>``.

    With the format ``"table"``, the path is a Spark catalog database instead. ``tables`` lists the
    inputs delivered as whole tables. ``feeds`` maps an input to the feeds that are delivered
    separately and unioned on load.
    """

    path: str
    format: str = "parquet"
    tables: Sequence[str] = ()
    feeds: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format != CATALOG:
            require_format(self.format)
        if unknown := sorted({*self.tables, *self.feeds} - set(SCHEMAS)):
            raise ConfigurationError(
                f"{self.path} lists unknown tables: {', '.join(unknown)}"
            )
        if invalid := [
            table for table in self.feeds if "feed" not in SCHEMAS[table].names
        ]:
            raise ConfigurationError(
                f"these tables do not consist of feeds: {', '.join(invalid)}"
            )

    def deliveries(self) -> list[Delivery]:
        """Return all deliveries expected at this location."""
        sources = [(table, None) for table in self.tables]
        sources += [
            (table, feed) for table, feeds in self.feeds.items() for feed in feeds
        ]
        return [
            Delivery(t, self._path_of(feed or t), self.format, feed)
            for t, feed in sources
        ]

    def _path_of(self, name: str) -> str:
        if self.format == CATALOG:
            return f"{self.path}.{name}"
        return f"{self.path}/{name}.{self.format}"


def _cast(target: StructField, source_type: DataType) -> Column:
    if isinstance(target.dataType, StringType) and isinstance(
        source_type, FractionalType
    ):
        # A cast would use scientific notation (1.0E7 for ten million), which is not a valid amount.
        formatted = call_function(
            "format_number", nan_to_null(target.name), lit("0.#########")
        )
        return formatted.alias(target.name)
    return col(target.name).cast(target.dataType)
