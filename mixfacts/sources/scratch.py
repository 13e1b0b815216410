"""The cluster's shared scratch directory, used to truncate lineage and for default output paths."""

import tempfile
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from mixfacts.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum row count for a table to be inlined in the query plan instead of written to files.
SMALL_ROWS = 10_000

_materialized: WeakSet[DataFrame] = WeakSet()
_sized: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs in a single process falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mixfacts-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/mixfacts-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it is computed once and survives executor loss.

    A DataFrame already materialized by this module is returned unchanged.
    """
    if df in _materialized or df in _sized:
        return df
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    checkpointed_df = df.checkpoint()
    _materialized.add(checkpointed_df)
    return checkpointed_df


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, enabling pruning and giving the optimizer size statistics."""
    if df in _sized:
        return df
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _sized.add(staged_df)
    return staged_df


def stage_small_table(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame into a local relation, which needs no files or Spark job to read.

    Falls back to `stage` if it has more than ``SMALL_ROWS`` rows.
    """
    if df in _sized:
        return df
    arrow_table = df.limit(SMALL_ROWS + 1).toArrow()
    if len(arrow_table) > SMALL_ROWS:
        return stage(df)
    local_df = df.sparkSession.createDataFrame(arrow_table.combine_chunks(), df.schema)
    _sized.add(local_df)
    return local_df
