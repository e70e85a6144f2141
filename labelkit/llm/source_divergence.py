"""How far each source's word use is from its language's and from every other source's.

The corpus is indexed in a single pass. A task gathers postings (term, source, occurrences) of its
documents in memory and, when they fill it, passes them on as a run in term order. The runs are dealt
by a hash of the term, and sorting a shard merges them into frequencies. Distances between two sources
are sums over all terms of their language, but few terms occur in both: the sum for sources without any
term is known at once, and each term adds a correction for the sources that do hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.llm.words import gather, row_runs, text_bytes, word_spans
from labelkit.operators.common import BoundedLookup
from labelkit.session import run_folder

_PARTS_IN_ONE = 1_000_000_000  # shares are whole numbers of billionths
_RUN = 4 << 20  # bytes of text indexed at once
_BLOCK = 64 << 20  # bytes of postings that a task holds before it passes them on
_PAIRS = 1 << 20  # pairs of sources corrected at once
_KEY = ["lang", "term", "source"]

_in_term = np.zeros(256, bool)
_in_term[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A"):ord("Z") + 1] += 32


def _postings(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> pa.Table:
    """Occurrences of every term and documents with it, per language and source."""
    data, bounds = text_bytes(texts)
    starts, ends, first = word_spans(data, bounds, _in_term)
    letters = _lower[data[_in_term[data]]]
    edges = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    terms = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(letters)]).dictionary_encode()
    langs, sources = langs.dictionary_encode(), sources.dictionary_encode()
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    width = max(1, len(terms.dictionary))
    in_text = np.sort(np.repeat(np.arange(len(texts)), np.diff(first)) * width + terms.indices.to_numpy())
    heads = np.flatnonzero(np.append(True, in_text[1:] != in_text[:-1])[:len(in_text)])
    key = group[in_text[heads] // width] * width + in_text[heads] % width
    order = np.argsort(key, kind="stable")
    key, count = key[order], np.diff(np.append(heads, len(in_text)))[order]
    heads = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    held = key[heads]
    return pa.table({"lang": langs.dictionary.take(pa.array(held // width // len(sources.dictionary) if len(held) else held)),
                     "term": terms.dictionary.take(pa.array(held % width)),
                     "source": sources.dictionary.take(pa.array(held // width % len(sources.dictionary) if len(held) else held)),
                     "count": np.add.reduceat(count, heads) if len(held) else held, "docs": np.diff(np.append(heads, len(key)))})


def _in_term_order(block: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    summed = pa.concat_tables(block).group_by(_KEY, use_threads=False).aggregate([("count", "sum"), ("docs", "sum")])
    run = summed.rename_columns([*_KEY, "count", "docs"]).sort_by([(c, "ascending") for c in _KEY])
    yield from run.to_batches(max_chunksize=1 << 16)


def term_runs(docs: DataFrame) -> DataFrame:
    """Runs of postings in term order from ``lang, source, text`` without nulls: ``lang, term, source, count, docs``."""
    def index(batches):
        block: list[pa.Table] = []
        for batch in batches:
            for first, last in row_runs(text_bytes(batch.column(2))[1], _RUN):
                block.append(_postings(*batch.slice(first, last - first).columns))
                if sum(t.nbytes for t in block) > _BLOCK:
                    yield from _in_term_order(block)
                    block = []
        if block:
            yield from _in_term_order(block)

    return docs.select("lang", "source", "text").mapInArrow(index, "lang string, term string, source string, count long, docs long")


def term_frequencies(runs: DataFrame, least_documents: int = 3) -> DataFrame:
    """Merge runs into ``lang, term, held``: terms in enough documents of their language, with (source, count) of each source that has them."""
    merged = runs.repartition("lang", "term").sortWithinPartitions(*_KEY).groupBy(*_KEY).agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    return (merged.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("held"))
            .where(F.col("docs") >= least_documents).drop("docs"))


def _share(count: Column, total: Column) -> Column:
    """Smoothed share in billionths: 1 + floor(10^9 (count + 1) / total), exact for any 64-bit count."""
    wide = (F.lit(_PARTS_IN_ONE).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")).alias("wide")
    return F.lit(1) + F.call_function("div", wide, F.greatest(total, F.lit(1)).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def pair_corrections(terms: DataFrame) -> DataFrame:
    """What terms that both of two sources hold add to their distance: ``lang, source, item, value``, summed per task.

    ``terms`` has ``lang`` and ``shares``: per source its name, its share ``p`` of the term and the share ``none``
    that it gives a term it does not have.
    """
    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def correct(batches):
        for batch in batches:
            lists = batch.column(1)
            size, entries = np.diff(lists.offsets.to_numpy()), lists.flatten()
            langs = batch.column(0).dictionary_encode()
            name, p, none = entries.field(0).dictionary_encode(), entries.field(1).to_numpy(), entries.field(2).to_numpy()
            source, width = name.indices.to_numpy().astype(np.int64), len(name.dictionary)
            lang = np.repeat(langs.indices.to_numpy().astype(np.int64), size)
            begin, partners = np.repeat(np.cumsum(size) - size, size), np.repeat(size, size)
            # Each entry meets all entries of its term, some entries at a time.
            for x, y in row_runs(np.append(0, np.cumsum(partners)), _PAIRS):
                i, j = np.repeat(np.arange(x, y), partners[x:y]), gather(begin[x:y], partners[x:y])
                value = distance(p[i], p[j]) - distance(p[i], none[j]) - distance(none[i], p[j]) + distance(none[i], none[j])
                key = (lang[i] * width + source[i]) * width + source[j]
                order = np.argsort(key, kind="stable")
                key, value = key[order], value[order]
                heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
                held = key[heads]
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(held // width // width)), name.dictionary.take(pa.array(held // width % width)),
                                                  name.dictionary.take(pa.array(held % width)), pa.array(np.add.reduceat(value, heads))],
                                                 names=["lang", "source", "item", "value"])

    return terms.select("lang", "shares").mapInArrow(correct, "lang string, source string, item string, value long").where("source <> item")


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Ranked distances of every source of a language: ``lang, source, part, item, value, rank``.

    Part ``pair`` ranks the language's other sources by the distance of their word use from the source's. Part
    ``term`` ranks the terms that the source uses more than its language as a whole, ``top_terms`` at most. A
    share p has the distance floor((p - q)^2 / q) from a share q. Terms are runs of letters A-Z, in lower
    case, and of characters beyond ASCII; those in fewer than ``least_documents`` documents of a language
    are left out. Null texts, languages and sources count as empty. Repeated rows count as documents;
    other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    path = run_folder(spark, "source-divergence")
    term_frequencies(term_runs(docs), least_documents).write.parquet(f"{path}/terms")
    terms = spark.read.parquet(f"{path}/terms")

    everywhere = F.aggregate("held", F.lit(0).cast("long"), lambda n, h: n + h["count"])
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum(everywhere).alias("lang_n"))
    held = terms.select("lang", F.explode("held").alias("h")).groupBy("lang", "h.source").agg(F.sum("h.count").alias("n"))
    number = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    (docs.select("lang", "source").distinct().join(held, ["lang", "source"], "left").join(kept, "lang", "left")
     .select("lang", "source", number("v").alias("v"), (number("lang_n") + number("v")).alias("lang_total"), (number("n") + number("v")).alias("total"))
     .withColumn("none", _share(F.lit(0), F.col("total"))).coalesce(1).write.parquet(f"{path}/sources"))
    sources = BoundedLookup(spark.read.parquet(f"{path}/sources"))

    uses = (terms.select("lang", "term", everywhere.alias("lang_count"), F.explode("held").alias("h")).select("lang", "term", "lang_count", "h.source", "h.count")
            .join(sources.side(), ["lang", "source"])
            .select("lang", "term", "source", "none", _share(F.col("count"), F.col("total")).alias("p"), _share(F.col("lang_count"), F.col("lang_total")).alias("q")))
    uses.write.parquet(f"{path}/uses")
    uses = spark.read.parquet(f"{path}/uses")
    typical = uses.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))

    other = sources.side().select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    p, none, other_none = F.col("p"), F.col("none"), F.col("other_none")
    apart = sources.df.join(other, "lang").where("source <> item")
    base = apart.select("lang", "source", "item", (F.col("v") * _distance(none, other_none)).alias("value"))
    # Terms with the same share in a source add the same, whichever they are.
    alike = uses.groupBy("lang", "source", "p", "none").agg(F.count(F.lit(1)).alias("terms")).join(other, "lang").where("source <> item")
    one = alike.select("lang", "source", "item", (F.col("terms") * (_distance(p, other_none) - _distance(none, other_none))).alias("value"))
    two = alike.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("terms") * (_distance(other_none, p) - _distance(other_none, none))).alias("value"))
    both = pair_corrections(uses.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("shares")))
    pairs = base.unionByName(one).unionByName(two).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", rank)
    return ranked.unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top_terms))
