"""Training sequences with little padding: minimum bin slack over the corpus' length counts.

Documents become token ids, each closed by an end id, and are cut into pieces of at most one window.
How many pieces there are of each length is a table of at most ``window`` rows, whatever the corpus
size, and that is all the planner needs. For one window it starts from the longest piece left and
finds, with a bitset of reachable sums, the set of lengths that leaves the least slack. The same set
is used again as long as the counts allow, so the plan is a short list of patterns with repeats.
Spark then deals the pieces to the places that the plan names.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from labelkit.llm.words import gather, row_runs, text_bytes
from labelkit.operators.common import prefix_positions

_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
_CACHED_WORDS = 1_000_000
_RUN = 16 << 20  # bytes of text encoded together
_WORDS = 4096  # words given to the tokenizer at once, as its results are far larger than their ids
_loaded: dict[str, tuple] = {}


def _encoder(path: str) -> tuple:
    if path not in _loaded:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        _loaded[path] = (Tokenizer.from_file(path), {})
    return _loaded[path]


def encode(texts: pa.Array, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit ids of all texts in a row, without special tokens, and where each text begins (one more at the end).

    The tokenizer drops white space and never looks across it, so each different word is encoded once
    per process; the texts' ids are then gathered from the table of their words.
    """
    tokenizer, known = _encoder(tokenizer_file)
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    different = words.dictionary.to_pylist()
    codes = list(map(known.get, different))
    if len(known) > _CACHED_WORDS:  # frequent words are among these and stay
        known.clear()
        known.update((w, c) for w, c in zip(different, codes) if c)
    new = [i for i, c in enumerate(codes) if c is None]
    for at in range(0, len(new), _WORDS):
        some = new[at:at + _WORDS]
        for i, code in zip(some, tokenizer.encode_batch_fast([different[i] for i in some], add_special_tokens=False)):
            codes[i] = known[different[i]] = array("I", code.ids).tobytes()
    table = np.frombuffer(b"".join(codes), "<u4")
    size = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
    which = words.indices.to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(size[which]))
    return table[gather((np.cumsum(size) - size)[which], size[which])], ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and the end id, cut into pieces of at most ``window`` ids.

    ``start`` is the piece's place in its document, ``doc_tokens`` the document's ids with the end id,
    ``ids`` the piece as little-endian 32-bit numbers. Null texts count as empty: one piece with the
    end id alone.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def cut(batches):
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("")
            for first, last in row_runs(text_bytes(texts)[1], _RUN):
                ids, bounds = encode(texts.slice(first, last - first), tokenizer_file)
                rows = []
                for key, a, b in zip(keys[first:last], bounds[:-1].tolist(), bounds[1:].tolist()):
                    closed = np.append(ids[a:b], np.array(end_id, "<u4"))
                    for at in range(0, len(closed), window):
                        piece = closed[at:at + window]
                        rows.append((key, at, len(piece), len(closed), piece.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(cut, _PIECES)


def fullest_set(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` with the least slack, never more than there are.

    Bit s of the running number tells whether lengths seen so far can sum to s. Lengths come in
    groups of 1, 2, 4, ... copies; walking back through the groups gives the counts.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left > 0:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << (length * copies)) & mask
            left -= copies
            copies *= 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + copies
            total -= length * copies
    return used


def plan_windows(counts: dict[int, int], window: int) -> Iterator[tuple[dict[int, int], int]]:
    """Patterns (pieces of each length in one window) and how many windows follow each.

    A pattern is repeated until a length runs short, which at least halves that length's count, so
    there are at most window * log2(pieces) patterns.
    """
    counts = {length: n for length, n in counts.items() if n}
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        used = fullest_set({length: n for length, n in counts.items() if n and length <= window - longest}, window - longest)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        repeats = min(counts[length] // n for length, n in used.items())
        yield used, repeats
        for length, n in used.items():
            counts[length] -= n * repeats
            if not counts[length]:
                del counts[length]


def pack_pieces(pieces: DataFrame, window: int = 4096, bits: int = 8) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence of ``window`` ids.

    ``pieces`` needs doc_id, start and length (1 .. window) and may carry more columns. It is read
    three times, so pass a written table. Offsets in a sequence are gapless from 0; what is left at
    its end is padding. Sequence ids are gapless from 0. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    taken, first, places = dict.fromkeys(counts, 0), 0, []
    for used, repeats in plan_windows(counts, window):
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            places.append((length, taken[length], taken[length] + n * repeats, n, first, offset))
            taken[length] += n * repeats
            offset += n * length
        first += repeats
    names = ["length", "from_rank", "to_rank", "in_window", "first_sequence", "first_offset"]
    plan = spark.createDataFrame(places, StructType([StructField(n, LongType()) for n in names]))
    ranked = prefix_positions(pieces.withColumn("__key", F.xxhash64("doc_id", "start")), "__key", "doc_id",
                              pos_col="__rank", group_cols=["length"], bits=bits)
    # The plan has a few rows per length, so every task can hold it.
    nth = F.col("__rank") - F.col("from_rank")
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & F.col("__rank").between(F.col("from_rank"), F.col("to_rank") - 1)).drop(plan["length"])
    return (placed.withColumn("sequence_id", (F.col("first_sequence") + F.floor(nth / F.col("in_window"))).cast("long"))
            .withColumn("offset", (F.col("first_offset") + nth % F.col("in_window") * F.col("length")).cast("long"))
            .drop("__key", "__rank", *names[1:]))
