"""Writers: label tables, submissions and a keyed score store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.functions.labels import format_labels


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write a Parquet table (optionally partitioned) and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, columns: list[str]) -> str:
    """Write a headed CSV with a fixed column order; empty strings stay empty fields and values keep
    their leading and trailing blanks (the CSV writer trims them by default)."""
    (df.select(*columns).write.mode("overwrite").option("header", True).option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def submission_rows(template: DataFrame, predictions: DataFrame, id_col: str = "image_id",
                    labels_col: str = "labels", pred_id_col: str = "image_id") -> DataFrame:
    """One row per template id, matched by id (never by position): ``image_id, labels`` as a string.

    ``predictions`` holds ``labels`` as an array; a template id without a prediction gets ''.
    A predicted id that is not in the template makes the job fail.
    """
    preds = predictions.select(F.col(pred_id_col).alias("__pid"), F.col(labels_col).alias("__labels"))
    ids = template.select(F.col(id_col).alias("__tid"), F.lit(True).alias("__in_template"))
    joined = ids.join(preds, F.col("__tid") == F.col("__pid"), "full_outer")
    checked = joined.withColumn(
        "__tid",
        F.when(F.col("__in_template").isNull(),
               F.raise_error(F.concat(F.lit("predicted id not in template: "), F.col("__pid"))))
        .otherwise(F.col("__tid")))
    return checked.select(F.col("__tid").alias("image_id"), format_labels(F.col("__labels")).alias("labels"))


def write_submission(rows: DataFrame, path: str) -> str:
    """Write ``image_id,labels`` with a header; empty labels are written as empty fields."""
    return write_csv(rows, path, ["image_id", "labels"])


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a written submission back; empty fields become ''."""
    from labelkit.sources.schemas import SUBMISSION_CSV

    # Label strings may hold quoted line breaks; each written part file is read by one task.
    df = spark.read.schema(SUBMISSION_CSV).option("header", True).option("multiLine", True).csv(path)
    return df.select("image_id", F.coalesce(F.col("labels"), F.lit("")).alias("labels"))


class ScoreStore:
    """Per-model score tables under one folder, partitioned by ``model_id``.

    Storing a model replaces exactly that model's partition (dynamic partition overwrite), so a
    rerun never leaves a key twice; ``load`` reads back a list of models.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def store(self, scores: DataFrame, model_col: str = "model_id") -> None:
        (scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(model_col).parquet(self.path))

    def load(self, models: list[str] | None = None, model_col: str = "model_id") -> DataFrame:
        df = self.spark.read.parquet(self.path)
        if models is not None:
            df = df.filter(F.col(model_col).isin(list(models)))
        return df
