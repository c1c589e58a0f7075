"""Scratch directories and materialized intermediate results under the cluster's shared ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwatch-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint directory on shared storage is set, so Spark's iterative algorithms can truncate lineage."""
    root = _get_checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the rows to Parquet on shared storage and read them back, so they are computed once and survive executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute the named SQL aggregates during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr(sql).alias(name) for name, sql in metric_exprs.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows that match a SQL condition during the write."""
    materialized_df, metrics = materialize_with_metrics(
        rows, n=f"count_if({condition})"
    )
    return materialized_df, metrics["n"]
