"""Batch logs: idempotent per-batch outputs and the current table they describe."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(df: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one micro-batch's output as partition ``batch_id`` (replaces it on replay)."""
    df.write.mode("overwrite").parquet(f"{log_path}/batch_id={int(batch_id)}")


def read_log(spark: SparkSession, log_path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All batch outputs (with ``batch_id``), optionally only those of batches before ``before``."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        df = spark.read.schema(full).option("basePath", log_path).parquet(log_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    return df if before is None else df.filter(F.col("batch_id") < before)


def latest(log: DataFrame, key: list[str]) -> DataFrame:
    """The row of the newest batch for every key."""
    newest = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    return log.withColumn("__r", F.row_number().over(newest)).filter("__r = 1").drop("__r", "batch_id")
