"""Jobs of the text operators over a folder of Parquet tables, each ``job(spark, root) -> DataFrame``.

Every job runs its operator over the whole table with production settings. Where an operator returns
texts, spans or files, the job reports them as lengths, counts and digests, which are cheap to compare
between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.alignment import align_tokenizers
from labelkit.llm.byte_pairs import decode_texts, encode_texts
from labelkit.llm.exact_dedup import exact_duplicates
from labelkit.llm.language_model import score_documents
from labelkit.llm.lattice import encode_documents
from labelkit.llm.near_dedup import near_duplicates
from labelkit.llm.nearest import nearest_vectors, scaled_vector
from labelkit.llm.packing import pack_pieces, token_pieces
from labelkit.llm.personal_data import find_personal_data
from labelkit.llm.sharding import interleaved_shards
from labelkit.llm.source_divergence import source_divergence
from labelkit.llm.toxicity import fit_toxicity, score_toxicity
from labelkit.llm.warc import base32_digest, read_archives, write_archives
from labelkit.session import run_folder


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def id_remainder(divisor: int) -> Column:
    """crc32 of the document id as text, modulo ``divisor``: a fixed fold for held-out rows."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others, on whole-number vectors."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    vectors = table.select("vec_id", scaled_vector(F.col("embedding")).alias("vector"))
    return nearest_vectors(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat a text up to blanks, and which row of each group stays."""
    return exact_duplicates(read_documents(spark, root))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the four basic kinds and the positions of all spans."""
    found = find_personal_data(read_documents(spark, root))
    basic = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *[count(k) for k in basic],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_probability(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document under a word model and a subword lattice, learned from six sevenths of them."""
    docs = read_documents(spark, root)
    scored = score_documents(docs, id_remainder(7) != 2, tokenizer_path("piece_bpe_32k.model"))
    return scored.select("doc_id", (id_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def best_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """The 3 best segmentations of every document into subword pieces, each checked by decoding it."""
    return encode_documents(read_documents(spark, root), tokenizer_path("piece_bpe_32k.model"), n=3).select(
        "doc_id", "rank", "score", "n_pieces", F.crc32("ids").alias("ids_crc32"), "round_trip")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 80 percent of their 5-word shingles."""
    return near_duplicates(read_documents(spark, root), percent=80)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside a held-out quarter."""
    docs = read_documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_toxicity(docs, labels.where(id_remainder(4) != 2))
    return score_toxicity(docs, model).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mixture_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 8 shards with the same mixture of sources and the same number of rows."""
    text = F.coalesce("text", F.lit(""))
    return interleaved_shards(read_documents(spark, root), shards=8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4,096 ids with little padding."""
    pieces = token_pieces(read_documents(spark, root), tokenizer_path("word_bpe_49k.json"), window=4096)
    path = run_folder(spark, "token-pieces")
    pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    return pack_pieces(spark.read.parquet(path), window=4096).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives with revisit records, read them back and report each record."""
    path = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    records = read_archives(spark, path).select(
        "record_id", "capture_id", "record_type", "refers_to", "payload_digest",
        F.octet_length("payload").cast("long").alias("stored_bytes"), base32_digest(F.sha1("payload")).alias("stored_digest"))
    table = run_folder(spark, "archive-records")
    records.write.parquet(table)
    records = spark.read.parquet(table)
    responses = records.where("record_type = 'response'")
    originals = responses.select("record_id", F.col("capture_id").alias("original"), "stored_bytes", "stored_digest").dropDuplicates(["record_id"])
    own = responses.select(F.col("capture_id").alias("page_id"), F.col("stored_bytes").alias("payload_bytes"), F.col("stored_digest").alias("payload_digest"),
                           "record_type", F.lit(None).cast("long").alias("refers_to"))
    # Only revisits name another record, so only they are joined.
    revisits = records.where("record_type = 'revisit'").select("capture_id", "record_type", F.col("refers_to").alias("record_id"))
    return own.unionByName(revisits.join(originals, "record_id", "left").select(
        F.col("capture_id").alias("page_id"), F.col("stored_bytes").alias("payload_bytes"), F.col("stored_digest").alias("payload_digest"),
        "record_type", F.col("original").alias("refers_to")))


def source_word_use(spark: SparkSession, root: str) -> DataFrame:
    """Which sources of a language differ most in their words, and which words mark each source."""
    return source_divergence(read_documents(spark, root))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how usual its pairs of overlapping tokens are."""
    aligned = align_tokenizers(read_documents(spark, root), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def byte_level_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with a byte-level vocabulary and decoded again, as digests."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = decode_texts(encode_texts(read_documents(spark, root), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
