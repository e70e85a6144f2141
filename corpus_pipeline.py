"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and works on everything that its predecessor kept. ``run`` writes
every stage's result as a table and reads it back, so a failure repeats one stage only. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.exact_dedup import exact_duplicates
from labelkit.llm.near_dedup import near_duplicates
from labelkit.llm.packing import pack_pieces, token_pieces
from labelkit.llm.personal_data import mask_personal_data
from labelkit.llm.queries import id_remainder, read_documents, tokenizer_path
from labelkit.llm.toxicity import drop_toxic, fit_toxicity
from labelkit.session import run_folder


BATCH_BYTES = 8 << 20  # text that a Python worker receives at once


def with_small_batches(spark: SparkSession) -> None:
    """Make the session hand texts to Python in small batches: executors hold several, and on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with a toxicity of 0.3 or more, under a model of the labels outside the held-out quarter."""
    with_small_batches(spark)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return drop_toxic(docs, fit_toxicity(docs, labels.where(id_remainder(4) != 2)), threshold=0.3)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows with a unique ``row_key``, as a written table, so that every read sees the same keys."""
    path = run_folder(spark, "keyed-rows")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_first(keyed: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """One row of each group: the first by ``order``, then by id, where rows without id come last.

    ``groups`` has a ``row_key`` and the ``group`` of every row.
    """
    place = F.struct(*order, F.col("doc_id").isNull(), "doc_id", "row_key")
    first = keyed.select("row_key", place.alias("place")).join(groups, "row_key").groupBy("group").agg(F.min("place")["row_key"].alias("row_key"))
    return keyed.join(first, "row_key", "left_semi").drop("row_key")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row, the one with the longest text, of each group of texts that are equal up to blanks."""
    keyed = with_row_keys(spark, docs)
    groups = exact_duplicates(keyed, id_col="row_key").select("row_key", F.col("keep_id").alias("group"))
    return keep_first(keyed, groups, -F.length(F.coalesce("text", F.lit(""))))


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row, the one with the smallest id, of each group of nearly equal texts."""
    with_small_batches(spark)
    keyed = with_row_keys(spark, docs)
    groups = near_duplicates(keyed, id_col="row_key").select("row_key", F.col("component_id").alias("group"))
    return keep_first(keyed, groups)


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind and bring the lengths up to date."""
    with_small_batches(spark)
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents into token pieces and place them in sequences of 4,096 ids."""
    with_small_batches(spark)
    path = run_folder(spark, "pipeline-pieces")
    token_pieces(docs, tokenizer_path("word_bpe_49k.json"), window=4096).withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    return pack_pieces(spark.read.parquet(path), window=4096)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        path = run_folder(spark, f"stage-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
