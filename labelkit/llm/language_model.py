"""Document probabilities from a subword lattice, beside a plain word model.

Both models learn from the corpus. The word model is a smoothed count of every word. The subword
model gives each piece of an existing vocabulary its share of the training text; the probability of
a document is summed over all ways to cut it into pieces, by forward recursion in log space, so rare
and unseen words get a probability from their parts.

Work is done once per distinct word of the corpus. The most frequent words' values then go to every
task, a table of fixed size; all other words of a document meet theirs in a join.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.llm.frequent import most_frequent
from labelkit.llm.lattice import PieceLattice
from labelkit.llm.words import row_runs, text_bytes, word_hashes, word_spans
from labelkit.session import run_folder


def _slices(batch: pa.RecordBatch):
    """The batch in runs of rows by the text in the first column."""
    data, bounds = text_bytes(batch.column(0))
    for at, end in row_runs(bounds):
        yield at, end, data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]


def count_words(docs: DataFrame, path: str) -> None:
    """Write every distinct lower-case word of ``text`` with its count in rows where ``train`` holds."""

    def count(batches):
        for batch in batches:
            train = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for at, end, data, bounds in _slices(batch):
                starts, ends, first = word_spans(data, bounds)
                _, where, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
                seen = np.bincount(which, np.repeat(train[at:end], np.diff(first)), len(where)).astype(np.int64)
                raw = data.tobytes()
                words = [raw[s:e].lower() for s, e in zip(starts[where].tolist(), ends[where].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(seen)], names=["word", "n"])

    counted = docs.select("text", "train").mapInArrow(count, "word string, n long")
    counted.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)


def piece_scores(words: DataFrame, model_file: str, end_tokens: int) -> tuple[dict[int, float], float]:
    """log10 shares of the vocabulary's pieces in the training words, and that of the end of a text.

    Every piece counts once more than it was seen, so none is impossible.
    """

    def count(batches):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        total = np.zeros(model.vocab_size())
        for batch in batches:
            cut = model.encode(batch.column(0).to_pylist(), num_threads=1)
            flat = np.fromiter((i for ids in cut for i in ids), np.int64)
            total += np.bincount(flat, np.repeat(batch.column(1).to_numpy(), [len(ids) for ids in cut]), len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["piece", "n"])

    seen = words.where("n > 0").mapInArrow(count, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    seen = {r["piece"]: r["n"] + 1 for r in seen.collect()}  # a row per piece of the vocabulary
    if not seen:
        import sentencepiece

        seen = dict.fromkeys(range(sentencepiece.SentencePieceProcessor(model_file=model_file).vocab_size()), 1.0)
    total = sum(seen.values()) + end_tokens + 1
    return {i: math.log10(n / total) for i, n in seen.items()}, math.log10((end_tokens + 1) / total)


def score_documents(docs: DataFrame, train: Column, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                    frequent: int = 1 << 18) -> DataFrame:
    """Per document: n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the lower-case words and one end. ``base_score`` sums log10((c + 1) / (N + V + 1)) with
    a token's count c in the rows where ``train`` holds, N tokens and V different ones there; n_known
    counts tokens with c > 0. ``score`` is the log10 probability of the text under the subword model.

    Null texts count as empty: one end token. Rows that repeat an id, or have none, are each scored. ``frequent`` only sets how many words travel with the tasks, not the result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    counts = run_folder(spark, "word-counts")
    count_words(texts, counts)
    words = spark.read.parquet(counts)
    ends = texts.where("train").count()
    seen = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    train_tokens, different = seen["n"] + ends, seen["v"] + (ends > 0)
    unseen = -math.log10(train_tokens + different + 1)
    scores, end_score = piece_scores(words, model_file, ends)

    def value(batches):
        lattice = PieceLattice.load(model_file, scores)
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            keys = word_hashes(data, bounds[:-1], bounds[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(1), pa.array([lattice.marginal(" " + w) for w in batch.column(0).to_pylist()], pa.float64())],
                                             names=["word", "n", "score"])

    values = run_folder(spark, "word-scores")
    words.mapInArrow(value, "word long, n long, score double").write.parquet(values)
    values = spark.read.parquet(values)
    top = values.where(most_frequent(values, "n", frequent)).toPandas().sort_values("word")  # ``frequent`` rows at most
    top_words, top_n, top_score = (top[c].to_numpy() for c in ("word", "n", "score"))

    def look_up(batches):
        # Rows are numbered as they are written, so that all later reads see the same numbers.
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at, end, data, bounds in _slices(batch.select(["text", "id"])):
                starts, ends_at, first = word_spans(data, bounds)
                keys = word_hashes(data, starts, ends_at).view(np.int64)
                rows = np.repeat(np.arange(end - at), np.diff(first))
                place = np.minimum(np.searchsorted(top_words, keys), max(len(top_words) - 1, 0))
                here = top_words[place] == keys if len(top_words) else np.zeros(len(keys), bool)
                place, owner = place[here], rows[here]
                total = lambda weights: np.bincount(owner, weights, end - at)
                keys_of = pa.array(np.arange(row, row + end - at))
                row += end - at
                none = pa.nulls(end - at, pa.int64())
                yield pa.RecordBatch.from_arrays([
                    keys_of, batch.column(1).slice(at, end - at), none, pa.array(np.diff(first) + 1), pa.array((total(top_n[place] > 0) + (ends > 0)).astype(np.int64)),
                    pa.array(total(np.log10(top_n[place] + 1.0)) + math.log10(ends + 1)), pa.array(total(top_score[place]) + end_score)],
                    names=["row", "id", "word", "n_tokens", "n_known", "base", "score"])
                pairs = np.stack([rows[~here], keys[~here]])
                pairs = pairs[:, np.lexsort(pairs)]
                new = np.ones(pairs.shape[1], bool)
                new[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
                begin = np.flatnonzero(new)
                zero = pa.array(np.zeros(len(begin)))
                yield pa.RecordBatch.from_arrays([
                    keys_of.take(pa.array(pairs[0, begin])), pa.nulls(len(begin), pa.int64()), pa.array(pairs[1, begin]), pa.array(np.diff(np.append(begin, len(new)))),
                    pa.array(np.zeros(len(begin), np.int64)), zero, zero], names=["row", "id", "word", "n_tokens", "n_known", "base", "score"])

    found = run_folder(spark, "word-uses")
    texts.select("text", "id").mapInArrow(look_up, "row long, id long, word long, n_tokens long, n_known long, base double, score double").write.parquet(found)
    found = spark.read.parquet(found)
    used = found.where("word IS NOT NULL").select("row", "word", F.col("n_tokens").alias("uses"))
    rest = used.join(values, "word").select(
        "row", F.lit(None).cast("long").alias("id"), F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("n") > 0, F.col("uses")).otherwise(0).cast("long").alias("n_known"),
        (F.col("uses") * F.log10(F.col("n") + 1.0)).alias("base"), (F.col("uses") * F.col("score")).alias("score"))
    return (found.where("word IS NULL").drop("word").unionByName(rest).groupBy("row")
            .agg(F.max("id").alias("id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("base").alias("base"), F.sum("score").alias("score"))
            .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + F.col("n_tokens") * unseen).alias("base_score"), "score"))
