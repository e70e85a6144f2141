"""Reading the input tables of a data set.

All readers pass an explicit ``StructType``; column selection and filters written after a read are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.functions.labels import parse_labels
from labelkit.sources import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class DataSet:
    """The tables of one data set folder, read lazily with explicit schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_csv(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """Read a CSV file with a fixed schema (never inferred). Empty fields come back as null."""
    return (spark.read.schema(schema).option("header", header).option("mode", "FAILFAST")
            .option("multiLine", True).csv(path))


def read_label_sets(spark: SparkSession, path: str) -> DataFrame:
    """Read a header-less ``id,labels`` file and split each label string into an array of codes."""
    raw = read_csv(spark, path, schemas.TUNING_LABELS, header=False)
    return raw.select("id", parse_labels(F.col("labels")).alias("labels"))


def read_item_ids(template: DataFrame, id_col: str = "image_id") -> DataFrame:
    """The ids to score, taken from a submission template."""
    return template.select(id_col)
