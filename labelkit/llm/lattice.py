"""The lattice of all ways to cut a text into the pieces of an existing vocabulary.

A piece may begin with blanks but holds none further in, so the lattice of a text is a chain of the
lattices of its units: blanks and the word behind them. Two jobs use it: encoding into the n best
segmentations, and the probability of a text summed over all segmentations.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.llm.words import gather, row_runs, text_bytes

_CACHED_UNITS = 400_000
_loaded: dict[tuple, "PieceLattice"] = {}


class PieceLattice:
    """Pieces with their scores; a character outside the vocabulary is spelled in byte pieces."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_pieces: dict[int, tuple[int, float]]):
        self.pieces, self.byte_pieces = pieces, byte_pieces
        self.finder = ahocorasick.Automaton()
        for piece, (i, score) in pieces.items():
            self.finder.add_word(piece, (len(piece), score, (i,)))
        self.finder.make_automaton()
        content = {i: p.encode("utf-8") for p, (i, _) in pieces.items()} | {i: bytes([b]) for b, (i, _) in byte_pieces.items()}
        spelled = [content.get(i, b"") for i in range(max(content, default=-1) + 1)]
        size = np.array([len(c) for c in spelled], np.int64)
        self.spelling = np.cumsum(size) - size, size, np.frombuffer(b"".join(spelled), np.uint8)
        self.known: dict[str, tuple] = {}

    @classmethod
    def load(cls, model_file: str, scores: dict[int, float] | None = None) -> "PieceLattice":
        """Read a SentencePiece model; ``scores`` replaces the scores stored in it."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces, spelled = {}, {}
        for i in range(model.vocab_size()):
            piece, score = model.id_to_piece(i), model.get_score(i) if scores is None else scores[i]
            if model.is_byte(i):
                spelled[int(piece[3:5], 16)] = (i, score)
            elif not (model.is_control(i) or model.is_unknown(i)):
                pieces[piece.replace("▁", " ")] = (i, score)
        return cls(pieces, spelled)

    def _arcs(self, unit: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For every position the (start, score, ids) of everything that can end there, longest first."""
        arcs = [[] for _ in range(len(unit) + 1)]
        if self.pieces:
            for last, (length, score, ids) in self.finder.iter(unit):
                arcs[last + 1].append((last + 1 - length, score, ids))
        for end in range(1, len(unit) + 1):
            if not arcs[end] or arcs[end][-1][0] != end - 1:
                spelled = [self.byte_pieces[b] for b in unit[end - 1].encode("utf-8")]
                arcs[end].append((end - 1, sum(s for _, s in spelled), tuple(i for i, _ in spelled)))
        return arcs

    def marginal(self, unit: str) -> float:
        """log10 of the summed probability of all segmentations, when scores are log10 probabilities."""
        reached = [0.0]
        for arcs in self._arcs(unit)[1:]:
            ways = [reached[start] + score for start, score, _ in arcs]
            top = max(ways)
            reached.append(top if len(ways) == 1 else top + math.log10(sum(10 ** (w - top) for w in ways)))
        return reached[-1]

    def best_cut(self, unit: str) -> tuple[float, tuple[int, ...], float]:
        """Score and ids of a unit's best segmentation, and how much the second best scores less.

        One forward pass keeps the two best scores to every position, so most units need no search.
        """
        best, second, last = [0.0], [-math.inf], [None]
        for ends in self._arcs(unit)[1:]:
            top, next_best, used = -math.inf, -math.inf, None
            for arc in ends:
                score = best[arc[0]] + arc[1]
                if score > top:
                    top, next_best, used = score, top, arc
                elif score > next_best:
                    next_best = score
                score = second[arc[0]] + arc[1]
                if score > next_best:
                    next_best = score
            best.append(top)
            second.append(next_best)
            last.append(used)
        at, parts = len(unit), []
        while at:
            at, _, ids = last[at]
            parts.append(ids)
        return best[-1], tuple(i for ids in reversed(parts) for i in ids), best[-1] - second[-1]

    def best_cuts(self, unit: str, n: int) -> tuple[tuple[float, tuple[int, ...]], ...]:
        """The n best (score, ids) of a unit, best first.

        The forward pass keeps the best score to every position. The search then runs backward from
        the end; that score is exactly what the rest of a path can still gain, so complete paths
        leave the queue in order.
        """
        arcs, best = self._arcs(unit), [0.0]
        for ends in arcs[1:]:
            best.append(max([best[start] + score for start, score, _ in ends]))
        queue, made, found = [(-best[-1], len(unit), 0, 0.0, (), None)], 0, []
        while queue and len(found) < n:
            _, at, _, score, ids, path = heapq.heappop(queue)
            path = (ids, path)
            if at == 0:
                whole = []
                while path:
                    whole += path[0]
                    path = path[1]
                found.append((score, tuple(whole)))
                continue
            for start, gain, ids in arcs[at]:
                made += 1
                reached = score + gain
                heapq.heappush(queue, (-(reached + best[start]), start, made, reached, ids, path))
        return tuple(found)  # the garbage collector stops tracking tuples of plain values, and there are many

    def encode(self, texts: pa.Array, n: int = 1) -> Iterator[list[tuple[float, np.ndarray]]]:
        """For each text its n best (score, ids), best first; an empty or null text has one, without ids.

        A text gets a blank in front, as the vocabulary's words have one. Each different unit is cut
        once, and a text's best result joins the best cuts of its units. A worse one changes some
        units, and only the n - 1 units that lose least can be among them: those alone are searched.
        """
        data, bounds = text_bytes(pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise("", texts, " ")))
        # A unit begins at a blank that no blank precedes; every text begins with one.
        blank = data == 32
        first = blank.copy()
        first[1:] &= ~blank[:-1]
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(first)
        offsets = np.append(starts, len(data)).astype(np.int32)
        units = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        different = units.dictionary.to_pylist()
        if len(self.known) > _CACHED_UNITS:  # frequent units are among these and stay
            self.known = {u: self.known[u] for u in different if u in self.known}
        for unit in different:
            if unit not in self.known:
                self.known[unit] = self.best_cut(unit)
        cuts = [self.known[unit] for unit in different]
        table = np.fromiter((i for c in cuts for i in c[1]), np.uint32)
        size = np.fromiter((len(c[1]) for c in cuts), np.int64, len(cuts))
        top = np.fromiter((c[0] for c in cuts), np.float64, len(cuts))
        loss = np.fromiter((c[2] for c in cuts), np.float64, len(cuts))
        which = units.indices.to_numpy(zero_copy_only=False)
        ids = table[gather((np.cumsum(size) - size)[which], size[which])]
        ends = np.append(0, np.cumsum(size[which]))
        rows = np.searchsorted(starts, bounds)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            used, best = which[a:b], ids[ends[a]:ends[b]]
            results, others = [(0.0, ())], {}
            if n > 1 and b > a:
                losses = loss[used]
                least = np.flatnonzero(losses <= np.partition(losses, min(n, b - a) - 1)[min(n, b - a) - 1])
                least = least[np.argsort(losses[least], kind="stable")][:n - 1]
                for i in least[np.isfinite(losses[least])].tolist():
                    score, ids_of, _ = cuts[used[i]]
                    own = others[i] = [(score, ids_of), *[c for c in self.best_cuts(different[used[i]], n) if c[1] != ids_of][:n - 1]]
                    results = heapq.nsmallest(n, ((lost + own[0][0] - score, changed + ((i, k),) if k else changed)
                                                  for lost, changed in results for k, (score, _) in enumerate(own)))
            total, found = float(top[used].sum()), []
            for lost, changed in results:
                parts, at = [], 0
                for i, k in sorted(changed):
                    parts += [best[at:ends[a + i] - ends[a]], np.array(others[i][k][1], np.uint32)]
                    at = ends[a + i + 1] - ends[a]
                found.append((total - lost, np.concatenate([*parts, best[at:]])))
            yield found

    def decode(self, ids: np.ndarray) -> bytes:
        """The exact text that was encoded, in UTF-8."""
        begin, size, content = self.spelling
        return content[gather(begin[ids], size[ids])].tobytes()[1:]


def lattice_of(model_file: str) -> PieceLattice:
    """The lattice of a model file with its own scores, loaded once per process."""
    if (model_file,) not in _loaded:
        _loaded[(model_file,)] = PieceLattice.load(model_file)
    return _loaded[(model_file,)]


def encode_documents(docs: DataFrame, model_file: str, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The n best segmentations of every text: id, rank (from 1), score, n_pieces, ids, round_trip.

    ``ids`` holds little-endian 32-bit numbers; ``round_trip`` tells whether they decode to the exact
    text. Short texts can have fewer than n segmentations; null and empty texts have one, without
    pieces. Equal scores keep a fixed order. Other columns are ignored.
    """
    schema = pa.schema([("id", pa.int64()), ("rank", pa.int32()), ("score", pa.float64()), ("n_pieces", pa.int64()),
                        ("ids", pa.binary()), ("round_trip", pa.bool_())])

    def encode(batches):
        lattice = lattice_of(model_file)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("")
            for first, last in row_runs(text_bytes(texts)[1]):
                part, rows, held = texts.slice(first, last - first), [], 0
                for key, text, found in zip(keys[first:last], part, lattice.encode(part, n)):
                    plain = text.as_buffer().to_pybytes() if len(text.as_buffer() or b"") else b""
                    for rank, (score, ids) in enumerate(found, 1):
                        rows.append((key, rank, score, len(ids), ids.astype("<u4").tobytes(), lattice.decode(ids) == plain))
                        held += 4 * len(ids)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        encode, "id long, rank int, score double, n_pieces long, ids binary, round_trip boolean").withColumnRenamed("id", id_col)
