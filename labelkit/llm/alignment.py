"""How the tokens of a byte-level vocabulary and of a piece vocabulary lie over each other.

Equal texts are brought together by a shuffle on the full text, and each different text is encoded by
both tokenizers and aligned once. How many documents hold a pair of overlapping tokens follows from
the texts' pairs, weighted by how often each text occurs. Every text's measures under these counts
are then joined to the ids of its documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.llm.frequent import most_frequent
from labelkit.llm.words import gather, row_runs, text_bytes
from labelkit.session import run_folder

# Bytes of text whose words are collected and aligned together, and of text that is then put together from
# them at once; both bound the working memory, never the result.
_RUN, _PART = 6 << 20, 2 << 20
PIECE_BITS = 20  # a pair is one number: the id in the byte-level vocabulary, then this many bits for the piece
_ALIGNED = ("digest string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs array<long>, times array<int>")


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the signs from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The different values of both arrays in ascending order."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return both[np.append(True, both[1:] != both[:-1])] if len(both) else both


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where both tokenizers begin a new token, whatever stands before: texts' starts and blanks between words.

    A blank after a sign whose bytes may mean white space is left out, which only makes a part longer,
    and so is one that ends a text, as the piece tokenizer has no piece for a blank alone.
    """
    at = np.setdiff1d(np.flatnonzero(data == 32), bounds - 1, assume_unique=True)
    at = at[at > 2]
    before, lead = data[at - 1], data[at - 3]
    wide = (before >= 0x80) & (data[at - 2] != 0xC2) & (lead != 0xE1) & (lead != 0xE2) & (lead != 0xE3)
    return merged(bounds[:-1], at[((before > 32) & (before < 0x7F)) | wide])


class Aligner:
    """Both tokenizers. A word that occurs more than once in a column of texts is encoded and aligned once."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("a piece goes on after a blank, so texts can't be aligned word by word")
        signs = _byte_of_sign()
        spelled = [bytes(signs.get(c, 63) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        self.a_bytes = self._table(spelled)
        self.b_bytes = self._table([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.decimals = np.arange(max(len(spelled), len(pieces))).astype(bytes)

    @staticmethod
    def _table(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = np.array([len(t) for t in tokens], np.int64)
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size, size

    def _spells(self, table: tuple, ids: np.ndarray, counts: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Whether each word is what its tokens spell."""
        data, begin, size = table
        ends = np.append(0, np.cumsum(size[ids]))[np.append(0, np.cumsum(counts))]
        spelled = data[gather(begin[ids], size[ids])].tobytes()
        return np.array([spelled[x:y] == w for w, x, y in zip(words, ends[:-1].tolist(), ends[1:].tolist())], bool)

    def _align(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of both kinds, groups and links of every word; whether its tokens spell it; all pairs; and all groups' tokens.

        A pair is one number. A group's tokens are its A and then its B ids, each with the sign that
        follows it in the upper byte. Words that are not spelled whole have none of these.
        """
        ids = [[e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)], self.b.encode([w[1:] for w in words], num_threads=1)]
        raw = [w.encode() for w in words]
        counts = [np.fromiter(map(len, side), np.int64, len(words)) for side in ids]
        flat = [np.fromiter(chain.from_iterable(side), np.int64, c.sum()) for side, c in zip(ids, counts)]
        whole = self._spells(self.a_bytes, flat[0], counts[0], raw) & self._spells(self.b_bytes, flat[1], counts[1], raw)
        flat = [f[np.repeat(whole, c)] for f, c in zip(flat, counts)]
        ends = [np.cumsum(table[2][f]) for f, table in zip(flat, (self.a_bytes, self.b_bytes))]
        word_ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) * whole)
        # Between two neighbouring ends of either kind lie one token of each: a link.
        edges = merged(*ends)
        pairs = flat[0][np.searchsorted(ends[0], edges)] * (1 << PIECE_BITS) + flat[1][np.searchsorted(ends[1], edges)]
        common = ends[0][np.isin(ends[0], ends[1], assume_unique=True, kind="sort")]
        measures = np.stack([counts[0] * whole, counts[1] * whole, *[np.diff(np.searchsorted(x, word_ends, side="right"), prepend=0) for x in (common, edges)]], axis=1)
        # In the groups' order, a token stands behind all earlier groups' tokens of the other kind, B also behind its own group's A.
        a, b = [np.searchsorted(e, common, side="right") for e in ends]
        written = np.empty(len(flat[0]) + len(flat[1]), np.int64)
        written[np.arange(len(flat[0])) + np.repeat(np.append(0, b)[:-1], np.diff(a, prepend=0))] = flat[0] | ord(",") << 24
        written[np.arange(len(flat[1])) + np.repeat(a, np.diff(b, prepend=0))] = flat[1] | ord(",") << 24
        written[a + np.append(0, b)[:-1] - 1] += (ord("|") - ord(",")) << 24
        written[a + b - 1] += (ord(";") - ord(",")) << 24
        return measures, whole, pairs, written

    def align(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of texts (first, end) with each text's tokens, groups and links; its groups' digest; and the
        different pairs, how often each occurs, and pairs per text."""
        data, bounds = text_bytes(pc.binary_join_element_wise(" ", texts, ""))
        starts = word_starts(data, bounds)
        edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, edges, pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        aligned = self._align(words.dictionary.to_pylist())
        which = words.indices.to_numpy(zero_copy_only=False)
        first = np.searchsorted(starts, bounds)
        for x, y in row_runs(bounds, _PART):
            yield x, y, *self._measure(which[first[x]:first[y]], np.diff(first[x:y + 1]), *aligned)

    def _measure(self, which: np.ndarray, n_words: np.ndarray, measures: np.ndarray, whole: np.ndarray, pairs: np.ndarray,
                 written: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Put texts together from their words."""
        n = len(n_words)
        owner = np.repeat(np.arange(n), n_words)
        good = np.bincount(owner, ~whole[which], n) == 0
        which, owner = which[good[owner]], owner[good[owner]]

        def of_texts(values: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return values[gather((np.cumsum(size) - size)[which], size[which])], np.repeat(owner, size[which])

        tokens, text = of_texts(written, measures[:, 0] + measures[:, 1])
        numbers = self.decimals[tokens & 0xFFFFFF].view(np.uint8).reshape(len(tokens), self.decimals.itemsize)
        line = np.hstack([numbers, (tokens >> 24).astype(np.uint8)[:, None]]).tobytes()
        cuts = (np.searchsorted(text, np.arange(n + 1)) * (self.decimals.itemsize + 1)).tolist()
        digests = [sha256(line[x:y].translate(None, b"\0")[:-1]).hexdigest() if y > x else "" for x, y in zip(cuts, cuts[1:])]

        pairs, text = of_texts(pairs, measures[:, 3])
        span = len(self.a_bytes[2]) << PIECE_BITS
        keys = np.sort(text * span + pairs)
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        totals = np.stack([np.bincount(owner, m, n) for m in measures[which].T], axis=1).astype(np.int64)
        return totals, digests, keys[heads] % span, np.diff(np.append(heads, len(keys))), np.bincount(keys[heads] // span, minlength=n)


@cache
def load_aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def _aligned_texts(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per text (``text, copies``) with its digest, its measures and its pairs."""
    def align(batches):
        aligner = load_aligner(byte_file, piece_file)
        for batch in batches:
            for first, last in row_runs(text_bytes(batch.column(0))[1], _RUN):
                part = batch.slice(first, last - first)
                for x, y, measures, groups, pairs, times, sizes in aligner.align(part.column(0)):
                    lists = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                    keys = [sha256(t.as_buffer() if t.is_valid else b"").hexdigest() for t in part.column(0).slice(x, y - x)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), part.column(1).slice(x, y - x), *map(pa.array, measures.T), pa.array(groups, pa.string()),
                         pa.ListArray.from_arrays(lists, pa.array(pairs)), pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32)))],
                        names=["digest", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return texts.select("text", "copies").mapInArrow(align, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per pair, how many documents hold it (``docs``), and whether no other pair of its A token has more (``best``)."""
    counts = (aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("docs"))
              .withColumn("a", F.shiftright("pair", PIECE_BITS)))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))  # one row per token of the vocabulary at most
    return counts.join(F.broadcast(most), "a").select("pair", "docs", (F.col("docs") == F.col("most")).cast("int").alias("best"))


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                     frequent_pairs: int = 1 << 18) -> DataFrame:
    """Per document, how the tokens of two vocabularies overlap in a blank followed by its text.

    Columns: the id; ``n_a`` and ``n_b``, tokens of the byte-level and of the piece vocabulary;
    ``n_groups``, parts between places where tokens of both end; ``groups_sha256``, a digest of the
    groups' ids; ``n_links``, overlapping tokens; ``count_sum``, the links' counts, where a count is the
    number of documents with that pair of ids linked; ``n_best``, links whose count is the highest of
    their first id. Null and empty texts, and texts that one vocabulary can't spell, have 0 and ''.
    Repeated rows and null ids stay, each counted as a document; other columns are ignored.

    The links of the most frequent pairs meet their counts in the task that reads them; those of the
    others are shuffled by pair, where no pair is frequent enough to fill a task.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string")
    texts = docs.select(text.alias("text")).where(F.col("text") != "").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    path = run_folder(spark, "aligned-texts")
    _aligned_texts(texts, byte_file, piece_file).withColumn("text_no", F.monotonically_increasing_id()).write.parquet(f"{path}/texts")
    aligned = spark.read.parquet(f"{path}/texts")
    pair_counts(aligned).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    frequent = most_frequent(counts, "docs", frequent_pairs)
    near = F.broadcast(counts.where(frequent))  # frequent_pairs rows at most
    links = aligned.select("text_no", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("text_no", "l.pairs", "l.times").toDF("text_no", "pair", "times")
    sums = [F.sum(F.col("times") * F.col(c)).alias(c) for c in ("docs", "best")]
    measured = (links.join(near, "pair").groupBy("text_no").agg(*sums)
                .unionByName(links.join(near, "pair", "left_anti").join(counts.where(~frequent), "pair").groupBy("text_no").agg(*sums))
                .groupBy("text_no").agg(F.sum("docs").alias("count_sum"), F.sum("best").alias("n_best")))
    results = aligned.drop("pairs", "times", "copies").join(measured, "text_no", "left")
    # A text without tokens gets a key that no digest equals and that differs from row to row.
    key = F.when(text != "", F.sha2(text.cast("binary"), 256)).otherwise(F.xxhash64(id_col).cast("string"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (docs.select(F.col(id_col), key.alias("digest")).join(results, "digest", "left")
            .select(id_col, *[zero(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")],
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))
