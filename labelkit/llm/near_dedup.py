"""Texts with nearly the same 5-word shingles: an exact Jaccard join that never lists all pairs.

1. Equal shingle sets become one set.
2. A set can only have a partner if enough of its shingles occur in another set. A first pass counts
   that on the lowest-hashed part of every set and drops the sets without a chance.
3. The sets left that share a shingle among their rarest fifth form groups. Two sets with a
   similarity of 0.8 always do, so every link lies within a group.
4. Groups are joined block by block with inverted lists. Lists are ordered by set size, so blocks
   of sets that are too small or too large are skipped by position. A set that closely resembles an
   answered one gets its overlaps from that answer, corrected by the few shingles that differ.

Each block returns a spanning set of its links, at most one per set.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.llm.components import connected_components
from labelkit.llm.words import mix, row_runs, text_bytes, word_hashes, word_spans
from labelkit.session import run_folder

_SHARE = 0.35  # part of a set that the first pass looks at; any value over 0.2 gives the same result
_BLOCK_SHINGLES = 2_000_000  # shingles in a block of a group
_STEP = np.uint64(0x2545F4914F6CDD1D)


def shingle_sets(texts: pa.Array, words: int = 5):
    """The sorted distinct shingle hashes of each text, in order; a short text is one shingle, an empty one none."""
    data, bounds = text_bytes(texts)
    for at, end in row_runs(bounds):
        part = data[bounds[at]:bounds[end]]
        starts, ends, first = word_spans(part, bounds[at:end + 1] - bounds[at])
        h = word_hashes(part, starts, ends)
        rolled = np.zeros(max(len(h) - words + 1, 0), np.uint64)
        for k in range(words):
            rolled = rolled * _STEP + h[k:k + len(rolled)]
        rolled = mix(rolled)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                found = np.sort(rolled[a:b - words + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                short = np.uint64(b - a)
                for value in h[a:b]:
                    short = mix(np.array([short], np.uint64))[0] ^ value
                yield mix(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _prints(texts: DataFrame) -> DataFrame:
    """(id, n, a, b): size and 128-bit fingerprint of every text's set."""

    def measure(batches):
        for batch in batches:
            rows = [(len(s), int(mix(s).sum(dtype=np.uint64).view(np.int64)), int(mix(s ^ _STEP).sum(dtype=np.uint64).view(np.int64)))
                    for s in shingle_sets(batch.column(0))]
            n, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                             names=["id", "n", "a", "b"])

    return texts.select("text", "id").mapInArrow(measure, "id long, n long, a long, b long")


def _looked_at(n: int, similarity: float) -> int:
    return min(n, math.ceil((_SHARE + 0.8 - similarity) * n) + 1)


def _least_hits(n: Column, similarity: float) -> Column:
    """How many looked-at shingles of a set of ``n`` occur in every partner's looked-at part.

    The part that ends at the lower hash lies wholly in the other's reach, so it misses only the
    shingles that its set has alone. If that is the set's own part, at most ``(1 - similarity) * n``
    are missing. If it is the partner's, fewest are left for a partner of ``n / similarity`` shingles.
    """
    looked_at = F.least(n, F.ceil(n * (_SHARE + 0.8 - similarity)) + 1)
    return F.least(looked_at - F.floor(n * (1 - similarity) + 1e-9), F.ceil(n * ((_SHARE - 0.2) / similarity) - 1e-9) + 1)


def _repeated(texts: DataFrame, parts: int, owner_parts: int, similarity: float) -> DataFrame:
    """(a, hits): how many looked-at shingles of the set with fingerprint ``a`` occur in another set.

    Shingles travel packed by hash bucket. A task sends a shingle that several of its own sets hold
    only once, with owner 0, so a shingle of every text costs one entry per two million looked at.
    """
    schema = pa.schema([("bucket", pa.int32()), ("shingles", pa.binary()), ("owners", pa.binary())])

    def send(batches):
        known, shingles, owners, held = set(), [], [], 0

        def pack():
            values, owner = np.concatenate(shingles), np.repeat(np.array([o for o, _ in owners], np.int64), [n for _, n in owners])
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            begin = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
            times = np.diff(np.append(begin, len(values)))
            own, hits = np.unique(owner[np.repeat(times > 1, times)], return_counts=True)
            values, owner = values[begin], np.where(times > 1, 0, owner[begin])
            bucket = (values % np.uint64(parts)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            values, owner = values[order], owner[order]
            cuts = np.searchsorted(bucket[order], np.arange(parts + 1))
            rows = [(i, values[x:y].tobytes(), owner[x:y].tobytes()) for i, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])) if y > x]
            rows.append((-1 - int(values[0] % np.uint64(parts)), hits.astype(np.int64).tobytes(), own.tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for found in shingle_sets(batch.column(0)):
                owner = int(mix(found).sum(dtype=np.uint64).view(np.int64))
                if len(found) and owner not in known:
                    known.add(owner)
                    part = found[:_looked_at(len(found), similarity)].copy()
                    shingles.append(part)
                    owners.append((owner, len(part)))
                    held += len(part)
                if held > 2_000_000:
                    yield pack()
                    known, shingles, owners, held = set(), [], [], 0
        if held:
            yield pack()

    def meet(batches):
        shingles, owners, own, hits = [], [], [], []
        for batch in batches:
            for bucket, first, second in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket < 0:
                    hits.append(np.frombuffer(first, np.int64))
                    own.append(np.frombuffer(second, np.int64))
                else:
                    shingles.append(np.frombuffer(first, np.uint64))
                    owners.append(np.frombuffer(second, np.int64))
        if shingles:
            values, owner = np.concatenate(shingles), np.concatenate(owners)
            order = np.lexsort((owner, values))
            values, owner = values[order], owner[order]
            begin = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
            last = np.append(begin[1:], len(values)) - 1
            # A copy of one set in several batches is no other set.
            several = (np.minimum.reduceat(owner, begin) != np.maximum.reduceat(owner, begin)) & (last > begin)
            marked = np.repeat(several, last - begin + 1)
            marked[1:] &= (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
            found, times = np.unique(owner[marked & (owner != 0)], return_counts=True)
            own.append(found)
            hits.append(times)
        if own:
            found, which = np.unique(np.concatenate(own), return_inverse=True)
            total = np.bincount(which, np.concatenate(hits), len(found)).astype(np.int64)
            bucket = found % owner_parts
            order = np.argsort(bucket, kind="stable")
            found, total = found[order], total[order]
            cuts = np.searchsorted(bucket[order], np.arange(owner_parts + 1))
            rows = [(i, found[x:y].tobytes(), total[x:y].tobytes()) for i, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])) if y > x]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], names=["bucket", "owners", "hits"])

    def total_hits(batches):
        owners, hits = [], []
        for batch in batches:
            owners += [np.frombuffer(x, np.int64) for x in batch.column(1).to_pylist()]
            hits += [np.frombuffer(x, np.int64) for x in batch.column(2).to_pylist()]
        if owners:
            found, which = np.unique(np.concatenate(owners), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(which, np.concatenate(hits)).astype(np.int64))], names=["a", "hits"])

    sent = texts.select("text").mapInArrow(send, "bucket int, shingles binary, owners binary")
    met = sent.repartition(parts, "bucket").mapInArrow(meet, "bucket int, owners binary, hits binary")
    return met.repartition(owner_parts, "bucket").mapInArrow(total_hits, "a long, hits long")


def _frequent_shingles(sets: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most sets hold, with their counts; ``limit`` of them at most.

    They come last in the order that decides which shingles are a set's rarest. Any fixed order finds
    all links; this one keeps widely shared passages from forming groups.
    """

    def count(batches):
        for batch in batches:
            values, n = np.unique(np.concatenate([np.frombuffer(s, np.uint64) for s in batch.column(0).to_pylist()] or [np.zeros(0, np.uint64)]), return_counts=True)
            often = n > 2
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(n[often], pa.int64())], names=["shingle", "n"])

    top = (sets.select("shingles").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(limit).toPandas())
    values = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], top["n"].to_numpy(np.int64)[order]


def rarest(found: np.ndarray, often: np.ndarray, counts: np.ndarray, similarity: float) -> np.ndarray:
    """The shingles of which one is shared with every set of at least this similarity."""
    size = len(found) - math.ceil(similarity * len(found) - 1e-9) + 1
    if len(often):
        place = np.minimum(np.searchsorted(often, found), len(often) - 1)
        found = found[np.lexsort((found, np.where(often[place] == found, counts[place], 0)))]
    return found[:size]


def entries_between(places: np.ndarray, of: np.ndarray, low: int, high: int, n: int) -> np.ndarray:
    """The sets low .. high - 1 in the lists ``of``, found by position without reading other entries.

    ``places`` has list number * ``n`` + set number of every entry, in order.
    """
    first = np.searchsorted(places, of * n + low)
    length = np.searchsorted(places, of * n + high) - first
    steps = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return places[np.repeat(first, length) + steps] - np.repeat(of * n, length)


def block_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(id, smaller id) pairs that connect all sets of a block whose similarity is ``percent`` or more."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sizes, sets = ids[order], sizes[order], [sets[i] for i in order]
    _, which = np.unique(np.concatenate(sets), return_inverse=True)
    cuts = np.append(0, np.cumsum(sizes))
    shingles = [which[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    places = np.sort(which * len(sets) + np.repeat(np.arange(len(sets)), sizes))  # inverted lists, each by set size

    def overlaps(of: np.ndarray, low: int, high: int) -> np.ndarray:
        """Sets low .. high - 1: how many of these shingles each holds."""
        return np.bincount(entries_between(places, of, low, high, len(sets)) - low, minlength=high - low)

    root = np.arange(len(sets))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def window(i: int) -> tuple[int, int]:
        return (int(np.searchsorted(sizes, math.ceil(sizes[i] * percent / 100 - 1e-9))),
                int(np.searchsorted(sizes, math.floor(sizes[i] * 100 / percent + 1e-9), side="right")))

    def similar(i: int, answer: np.ndarray, low: int) -> np.ndarray:
        return low + np.flatnonzero(100 * answer >= percent * (sizes[i] + sizes[low:low + len(answer)] - answer))

    done = np.zeros(len(sets), bool)
    for pivot in range(len(sets)):
        if done[pivot]:
            continue
        done[pivot] = True
        # Wide enough for the partners of the pivot's partners, which reuse this answer.
        low, high = window(window(pivot)[0])[0], window(window(pivot)[1] - 1)[1]
        answer = overlaps(shingles[pivot], low, high)
        partners = similar(pivot, answer, low)
        for i in partners:
            if find(i) != find(pivot):
                root[find(i)] = find(pivot)
            if done[i]:
                continue
            done[i] = True
            own = answer + overlaps(np.setdiff1d(shingles[i], shingles[pivot], assume_unique=True), low, high)
            own -= overlaps(np.setdiff1d(shingles[pivot], shingles[i], assume_unique=True), low, high)
            for j in similar(i, own, low):
                if find(i) != find(j):
                    root[find(j)] = find(i)
    roots = np.array([find(i) for i in range(len(sets))])
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, roots, ids)
    return [(int(i), int(r)) for i, r in zip(ids, least[roots]) if i != r]


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", frequent: int = 1 << 17) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents are linked when the Jaccard similarity of their shingle sets is ``percent`` or more
    (over 65). Null, empty and blank texts have no shingles and no links. Rows with a null id take no
    part in links. Rows that repeat an id count as one document with several texts. ``frequent``
    bounds a helper table and never changes the result.
    """
    spark, similarity = docs.sparkSession, percent / 100
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    path = run_folder(spark, "shingle-prints")
    _prints(texts).write.parquet(path)
    prints = spark.read.parquet(path)
    total, rows = prints.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    parts, owner_parts = max(12, math.ceil(total * _SHARE / 1_000_000)), max(12, math.ceil(rows / 500_000))

    sets = prints.where("n > 0 AND id IS NOT NULL").groupBy("n", "a", "b").agg(F.min("id").alias("set_id"))
    chance = _repeated(texts, parts, owner_parts, similarity).join(sets, "a").where(F.col("hits") >= _least_hits(F.col("n"), similarity))
    path = run_folder(spark, "shingle-sets")

    def build(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([s.tobytes() for s in shingle_sets(batch.column(0))], pa.binary())], names=["id", "shingles"])

    (texts.join(chance.select(F.col("set_id").alias("id")), "id", "left_semi").select("text", "id")
     .mapInArrow(build, "id long, shingles binary").write.parquet(path))
    left = spark.read.parquet(path)

    often, counts = _frequent_shingles(left, frequent)

    def choose(batches):
        for batch in batches:
            chosen = [rarest(np.frombuffer(s, np.uint64), often, counts, similarity) for s in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(1).take(pa.array(np.repeat(np.arange(len(chosen)), [len(c) for c in chosen]))),
                pa.array(np.concatenate(chosen or [np.zeros(0, np.uint64)]).view(np.int64))], names=["id", "shingle"])

    uses = left.select("shingles", "id").mapInArrow(choose, "id long, shingle long")
    # All sets of a list meet at its smallest id. A set goes once to each such hub, however many lists lead there.
    hubs = uses.groupBy("shingle").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub <> last").drop("last")
    groups = uses.join(hubs, "shingle").select("id", "hub").distinct().join(left.select("id", (F.length("shingles") / 8).alias("size")), "id")
    path = run_folder(spark, "shingle-groups")
    groups.write.parquet(path)
    groups = spark.read.parquet(path)
    sized = groups.groupBy("hub").agg(F.sum("size").alias("size")).withColumn("blocks", F.ceil(F.col("size") / _BLOCK_SHINGLES).cast("int"))
    bins = math.ceil((groups.agg(F.sum("size")).first()[0] or 0) / _BLOCK_SHINGLES) + 1
    # Small groups share a bin; of a large one, every two blocks meet in a task.
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = (groups.drop("size").join(sized.drop("size"), "hub").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("other", other)
             .select(F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("hub"), F.lit(bins))).otherwise(F.col("hub")).alias("bin"),
                     F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id").distinct().join(left, "id"))

    def link(table: pa.Table) -> pa.Table:
        links = block_links(table["id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    linked = connected_components(dealt.groupBy("bin", "i", "j").applyInArrow(link, "a long, b long"))
    named = sets.join(linked, sets["set_id"] == linked["node"]).select("n", "a", "b", "component")
    first = sets.join(named, ["n", "a", "b"], "left").select("n", "a", "b", F.coalesce("component", "set_id").alias("component"))
    return (prints.join(first, ["n", "a", "b"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce(F.when(F.col("id").isNotNull(), F.col("component")), F.col("id")).alias("component_id")))
