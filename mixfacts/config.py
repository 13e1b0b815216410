"""Run configuration, loaded from a TOML file such as ``examples/job.toml``."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from mixfacts.errors import ConfigurationError
from mixfacts.plans.model import DataModel
from mixfacts.rules import Rules
from mixfacts.sources.catalog import Inputs
from mixfacts.sources.deliveries import Location
from mixfacts.sources.formats import require_format


@dataclass(frozen=True)
class Config:
    """Input locations, output settings, business rules and Spark options for a run."""

    locations: Sequence[Location]
    output: str
    output_format: str = "parquet"
    database: str | None = None
    rules: Rules = field(default_factory=Rules)
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_format(self.output_format)

    @classmethod
    def from_file(cls, path: str | Path) -> "Config":
        """Load a TOML config, raising `ConfigurationError` on unknown or missing required keys."""
        try:
            settings = tomllib.loads(Path(path).read_text())
            locations = [
                Location(**location) for location in settings.pop("locations", [])
            ]
            return cls(locations, rules=Rules(**settings.pop("rules", {})), **settings)
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise ConfigurationError(f"cannot use {path}: {error}") from error

    def open(self, spark: SparkSession) -> DataModel:
        """Create a `DataModel` from this configuration."""
        return DataModel(Inputs(spark, self.locations), self.rules, self.output)
