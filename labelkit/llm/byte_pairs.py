"""Byte-level BPE encoding and decoding without a regular expression.

A text is first cut into slices, which the vocabulary never merges across: contractions, words and
numbers with the blank before them, runs of other signs, and runs of white space. The rules are an
automaton over classes of characters. What a class does to the automaton's state is a function, and
functions compose associatively, so a whole column of texts is cut at once: long runs of characters
are composed side by side, and the states between them follow from the runs' results. Each different
slice is then merged into tokens once, and the tokens keep their byte offsets for decoding.
"""

from __future__ import annotations

import base64
import heapq
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.llm.words import gather, row_runs, text_bytes

_RUN = 2 << 20  # bytes of text cut and merged together; bounds the working memory, never the result
_CACHED_SLICES = 200_000
_LONG = 256  # longer slices are merged one by one

# What the automaton has just read. A token begins at the next character unless a rule goes on.
FRESH, LETTERS, DIGITS, SIGNS, SPACES, BLANK, ONE_LETTER, TWO_LETTERS = range(8)
# Classes of characters. An apostrophe may open a contraction that has one or two letters ('s, 're);
# white space is apart by what follows it: more of it, or something that a single blank belongs to.
LETTER, DIGIT, SIGN, SHORT_FORM, LONG_FORM, SPACE, LAST_SPACE, LAST_BLANK = range(8)
CLASSES = 8


def _rules() -> tuple[np.ndarray, np.ndarray]:
    """For each state and class: the next state, and whether a token begins at the character."""
    after, begins = np.empty((8, CLASSES), np.uint8), np.ones((8, CLASSES), bool)
    after[:] = [LETTERS, DIGITS, SIGNS, ONE_LETTER, TWO_LETTERS, SPACES, FRESH, BLANK]
    for kind, run in ((LETTER, LETTERS), (DIGIT, DIGITS), (SIGN, SIGNS), (SPACE, SPACES)):
        begins[run, kind] = False
    begins[BLANK, [LETTER, DIGIT, SIGN]] = False
    for state in (SIGNS, BLANK):  # an apostrophe inside or after these is an ordinary sign
        after[state, [SHORT_FORM, LONG_FORM]] = SIGNS
        begins[state, [SHORT_FORM, LONG_FORM]] = False
    after[TWO_LETTERS, LETTER], after[ONE_LETTER, LETTER] = ONE_LETTER, FRESH
    begins[[TWO_LETTERS, ONE_LETTER], LETTER] = False
    return after, begins


@cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions on states that compositions of the classes' functions can give.

    The first ``CLASSES`` are the classes' own, the next the same for a text's first character, where
    the state before does not matter, and then comes the identity. Returns what each function does to
    each state, and the number of "first i, then j" for all i and j.
    """
    after, _ = _rules()
    known = [tuple(after[:, c].tolist()) for c in range(CLASSES)]
    known += [(f[FRESH],) * 8 for f in known] + [tuple(range(8))]
    number = {f: i for i, f in reversed(list(enumerate(known)))}
    composed: dict[tuple[int, int], int] = {}
    i = 0
    while i < len(known):
        for a, b in [(i, j) for j in range(i + 1)] + [(j, i) for j in range(i)]:
            f = tuple(known[b][s] for s in known[a])
            if f not in number:
                number[f] = len(known)
                known.append(f)
            composed[a, b] = number[f]
        i += 1
    table = np.zeros((len(known), len(known)), np.uint16)
    for (a, b), f in composed.items():
        table[a, b] = f
    return np.array(known, np.uint8), table


@cache
def _character_classes() -> np.ndarray:
    """Letter, digit, sign, other white space or blank of every code point, by the tokenizer library's own tables."""
    import tiktoken

    codes = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    every = codes.astype("<u4").tobytes().decode("utf-32-le")
    single = {bytes([i]): i for i in range(256)}
    table = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (SPACE, r"\s")):
        found = bytes(tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every))
        table[np.frombuffer(found.decode().encode("utf-32-le"), "<u4")] = kind
    return table


def _classes(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The class of every character; ``first`` are the places where texts begin."""
    kinds = _character_classes()[codes]
    last = np.zeros(len(codes), bool)
    last[first[1:] - 1] = last[-1:] = True
    space = kinds == SPACE
    ends = space & ~last
    ends[:-1] &= ~space[1:]
    kinds[ends] = LAST_SPACE
    kinds[ends & (codes == 32)] = LAST_BLANK
    at = np.flatnonzero((codes == 39) & ~last)
    one, two = codes[at + 1], codes[np.minimum(at + 2, len(codes) - 1)]
    kinds[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_FORM
    pairs = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
    kinds[at[np.isin(one.astype(np.int64) << 32 | two, pairs) & ~last[at + 1]]] = LONG_FORM
    return kinds


def slice_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The byte at which each slice begins, for texts that lie one after the other in ``data``."""
    if not len(data):
        return np.zeros(0, np.int64)
    place = np.flatnonzero((data & 0xC0) != 0x80)  # where characters begin
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), "<u4")
    first = np.searchsorted(place, bounds[:-1][np.diff(bounds) > 0])
    kinds = _classes(codes, first)
    acts, compose = _functions()
    # Runs of characters lie in columns, so that each step works on one character of every run.
    steps = max(1, int(len(codes) ** 0.5))
    runs = -(-len(codes) // steps)
    read = np.full(runs * steps, 2 * CLASSES, np.uint8)
    read[:len(codes)] = kinds
    read[first] += CLASSES
    read = np.ascontiguousarray(read.reshape(runs, steps).T).astype(np.intp)
    compose, width = compose.astype(np.intp).ravel(), len(compose)
    whole = read[0]
    for row in read[1:]:
        whole = compose.take(whole * width + row)
    state = np.array(list(accumulate(whole[:-1].tolist(), lambda s, f: int(acts[f, s]), initial=FRESH)), np.intp)
    begins = np.hstack([_rules()[1], np.ones((8, CLASSES + 1), bool)]).ravel()
    after = acts[:2 * CLASSES + 1].T.astype(np.intp).ravel()
    starts = np.empty(read.shape, bool)
    for row, start in zip(read, starts):
        row += state * (2 * CLASSES + 1)
        begins.take(row, out=start)
        state = after.take(row)
    return place[np.flatnonzero(starts.T.reshape(-1)[:len(codes)])]


class BytePairs:
    """A byte-level vocabulary: tokens as bytes, numbered by the order in which they were merged."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[bytes, bytes] = {}
        tokens = sorted(ranks, key=ranks.get)
        ids = np.array([ranks[t] for t in tokens])
        self.size = np.zeros(ids.max() + 1, np.int64)
        self.size[ids] = [len(t) for t in tokens]
        self.begin = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([ranks[bytes([i])] for i in range(256)])
        self.none = len(self.size)  # a rank that no pair has
        pairs = {ranks[t[:i]] << 32 | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or ``none``."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], self.none)

    def _merge_short(self, slices: list[bytes]) -> list[bytes]:
        """Merge many slices side by side: each round takes every slice's lowest pair, wherever it stands in the slice."""
        token = self.single[np.frombuffer(b"".join(slices), np.uint8)]
        owner = np.repeat(np.arange(len(slices)), [len(s) for s in slices])
        rank = np.full(len(token), self.none)  # of the pair that begins at the token
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._rank(token[inner], token[inner + 1])
        out: list[bytes] = [b""] * len(slices)
        while len(token):
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(heads, len(token)))
            lowest = np.minimum.reduceat(rank, heads)
            done = lowest == self.none
            if done.any():
                ready = np.repeat(done, sizes)
                ids, ends = token[ready].astype("<u4").tobytes(), np.cumsum(sizes[done]) * 4
                for i, a, b in zip(owner[heads[done]].tolist(), [0, *ends.tolist()], ends.tolist()):
                    out[i] = ids[a:b]
                token, owner, rank = token[~ready], owner[~ready], rank[~ready]
                lowest, sizes = lowest[~done], sizes[~done]
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            if not len(at):
                continue
            # In "aaa" the pair stands twice but merges once, from the left.
            new_run = np.append(True, np.diff(at) > 1)
            at = at[(at - at[new_run][np.cumsum(new_run) - 1]) % 2 == 0]
            token[at] = rank[at]
            keep = np.ones(len(token), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            token, owner, rank = token[keep], owner[keep], rank[keep]
            for left in (at, at[at > 0] - 1):
                pair = left[left < len(token) - 1]
                same = owner[pair] == owner[pair + 1]
                rank[left] = self.none
                rank[pair[same]] = self._rank(token[pair[same]], token[pair[same] + 1])
        return out

    def _merge_long(self, text: bytes) -> bytes:
        """Merge one slice with a queue of its pairs, in time that hardly grows faster than the slice."""
        end = list(range(1, len(text) + 1))  # of the token that begins here; 0 if none does
        before = list(range(-1, len(text)))
        queue: list[tuple[int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and end[a] < len(text) and (rank := self.ranks.get(text[a:end[end[a]]])) is not None:
                heapq.heappush(queue, (rank, a, end[end[a]]))

        for a in range(len(text)):
            offer(a)
        while queue:
            _, a, to = heapq.heappop(queue)
            b = end[a]
            if not b or b >= len(text) or end[b] != to:
                continue  # one of the two has been merged since
            end[a], end[b], before[to] = to, 0, a
            offer(before[a])
            offer(a)
        ids, a = [], 0
        while a < len(text):
            ids.append(self.ranks[text[a:end[a]]])
            a = end[a]
        return np.array(ids, "<u4").tobytes()

    def merge(self, slices: list[bytes]) -> list[bytes]:
        """The token ids of each slice as little-endian 32-bit numbers; slices met before are looked up."""
        found = list(map(self.known.get, slices))
        if len(self.known) > _CACHED_SLICES:  # frequent slices are among these and stay
            self.known = {s: f for s, f in zip(slices, found) if f is not None}
        new = [i for i, f in enumerate(found) if f is None]
        short = [i for i in new if len(slices[i]) <= _LONG]
        for i, ids in zip(short, self._merge_short([slices[i] for i in short])):
            found[i] = self.known[slices[i]] = ids
        for i in new:
            if found[i] is None:
                found[i] = self._merge_long(slices[i])
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts' ids in a row, the byte at which each token begins in its text, and where each text's ids begin (one more at the end)."""
        data, bounds = text_bytes(texts)
        starts = slice_starts(data, bounds)
        edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        slices = pa.Array.from_buffers(pa.binary(), len(starts), [None, edges, pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        codes = self.merge(slices.dictionary.to_pylist())
        table = np.frombuffer(b"".join(codes), "<u4")
        size = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        which = slices.indices.to_numpy(zero_copy_only=False)
        ids = table[gather((np.cumsum(size) - size)[which], size[which])]
        ends = np.append(0, np.cumsum(size[which]))[np.searchsorted(starts, bounds)]
        length = self.size[ids]
        return ids, np.cumsum(length) - length - np.repeat(bounds[:-1], np.diff(ends)), ends

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> bytes:
        """The bytes of all tokens in a row; ``lengths`` are the distances between their offsets."""
        return self.data[gather(self.begin[ids], lengths)].tobytes()


@cache
def load_ranks(path: str) -> BytePairs:
    """A vocabulary file with a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``ids`` and ``offsets``: the text's tokens and the byte at which each begins.

    Both are little-endian 32-bit numbers; ``offsets`` has one more, the text's length. Strings of
    special tokens are ordinary text. Null texts count as empty and have no tokens. Repeated rows and
    null ids stay as they are; other columns are ignored.
    """
    def encode(batches):
        vocabulary = load_ranks(rank_file)
        for batch in batches:
            for first, last in row_runs(text_bytes(batch.column(1))[1], _RUN):
                texts = batch.column(1).slice(first, last - first)
                ids, offsets, ends = vocabulary.encode(texts)
                length = np.diff(text_bytes(texts)[1])
                offsets = np.insert(offsets, ends[1:], length).astype("<u4")
                numbers = lambda values, ends: pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), numbers(ids, ends), numbers(offsets, ends + np.arange(len(ends)))],
                                                 names=["id", "ids", "offsets"])

    kind = dict(docs.dtypes)[id_col]
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(encode, f"id {kind}, ids binary, offsets binary").withColumnRenamed("id", id_col))


def decode_texts(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the bytes that their ids stand for."""
    columns = encoded.columns

    def decode(batches):
        vocabulary = load_ranks(rank_file)
        for batch in batches:
            ids, offsets = (batch.column(columns.index(c)) for c in ("ids", "offsets"))
            for first, last in row_runs(text_bytes(ids)[1], _RUN):
                decoded = [vocabulary.decode(np.frombuffer(i, "<u4"), np.diff(np.frombuffer(o, "<u4").astype(np.int64)))
                           for i, o in zip(ids.slice(first, last - first).to_pylist(), offsets.slice(first, last - first).to_pylist())]
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], names=[*columns, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{kinds}, decoded binary")
