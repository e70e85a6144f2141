"""Class-balanced sampling by greedy shuffled passes, computed exactly in parallel.

The greedy rule visits the items of a pass one at a time: an item is skipped if any of its classes
already holds ``cap`` admitted labels, otherwise it is admitted and adds one per label. A full class
stays full, so every decision follows from one number per class, its fill time: an item is admitted
if it comes no later than the fill time of each of its classes.

Fill times are searched between two bounds that all classes tighten together. An item that may still
be admitted by its other classes can fill a class, which gives the earliest possible time; an item
that its other classes admit for certain gives the latest one. A round adds up both kinds of labels
per class and range of positions, so its shuffle holds classes x ranges, not items, and however large
a class is, no task sees it whole. The ranges get finer towards the earliest possible time. Items
behind the latest time of one of their classes are rejected and leave the search, which soon leaves
little more than ``cap`` labels per class.

The first pass reads the whole pool. An item that may return in a later pass has no full class, so the
first pass admitted it: at most ``cap`` labels per class are left for all later passes, and they are
decided together, as one long pass.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.functions.randomness import seeded_hash
from labelkit.operators.common import prefix_positions
from labelkit.sources.sinks import write_table

RANGE_BITS = 8  # a range of positions is at most 1/128 of its distance from the earliest possible time


def _known_labels(label_sets: DataFrame, classes: DataFrame) -> DataFrame:
    """``ImageID, known``: the classes to balance that an item lists, ``c``, and how often, ``m``."""
    labels = label_sets.select("ImageID", F.explode_outer("labels").alias("label_code"))
    listed = (labels.join(F.broadcast(classes.select("label_code", "class_idx")), "label_code", "left")
              .groupBy("ImageID").agg(F.collect_list("class_idx").alias("listed")))
    return listed.select("ImageID", F.transform(F.array_distinct("listed"), lambda c: F.struct(
        c.alias("c"), F.size(F.filter("listed", lambda x: x == c)).cast("long").alias("m"))).alias("known"))


def _in_order(items: DataFrame, passes: range, seed: int) -> DataFrame:
    """Each item once per pass, with its place ``at`` in the shuffled order of its pass (from 0)."""
    number = F.explode(F.array(*[F.lit(p) for p in passes]))
    drawn = items.withColumn("pass", number).withColumn(
        "__h", seeded_hash(seed, F.lit("balanced"), F.col("pass"), F.col("ImageID")))
    return prefix_positions(drawn, "__h", "ImageID", "at", group_cols=["pass"])


def _constants(values: list[int]) -> Column:
    """An array of longs as one constant of the plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_width(offset):
    """Number of positions in the range that starts ``offset`` behind the earliest possible time."""
    if isinstance(offset, Column):
        return F.pow(F.lit(2.0), F.greatest(F.length(F.bin(offset)) - RANGE_BITS, F.lit(0))).cast("long")
    return 1 << max(offset.bit_length() - RANGE_BITS, 0)


def _admit(events: DataFrame, end: int, carried: list[int], cap: int, folder: str) -> DataFrame:
    """The rows of ``events`` (``at, known`` and others; positions below ``end``) that the greedy rule admits.

    ``carried`` holds the labels that each class has from earlier passes. The driver keeps two numbers
    per class. Bounds meet after finitely many rounds: of the open classes, the one with the earliest
    bound either moves it or is settled there.
    """
    spark = events.sparkSession
    low = [0 if n < cap else -1 for n in carried]
    high = [end if n < cap else -1 for n in carried]
    for r in itertools.count():
        latest = _constants(high)
        kept = events.filter(F.forall("known", lambda k: F.col("at") <= F.get(latest, k["c"])))
        events = spark.read.parquet(write_table(kept, f"{folder}/round={r}"))
        if low == high:
            return events
        earliest = _constants(low)

        def by_others(k: Column, bound: Column) -> Column:
            return F.forall("known", lambda o: (o["c"] == k["c"]) | (F.col("at") <= F.get(bound, o["c"])))

        labels = events.select("at", F.inline(F.transform("known", lambda k: F.struct(
            k["c"].alias("c"), k["m"].alias("m"), by_others(k, earliest).alias("certain")))))
        offset = F.greatest(F.col("at") - F.get(earliest, F.col("c")), F.lit(0))
        sums = (labels.filter(F.get(earliest, F.col("c")) < F.get(latest, F.col("c")))
                .withColumn("offset", offset)
                .withColumn("offset", F.col("offset") - F.col("offset") % _range_width(F.col("offset")))
                .groupBy("c", "offset").agg(F.sum("m").alias("possible"),
                                            F.sum(F.when(F.col("certain"), F.col("m")).otherwise(0)).alias("certain")))
        so_far = Window.partitionBy("c").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
        missing = F.lit(cap) - F.get(_constants(carried), F.col("c"))
        fills = (sums.select("c", "offset", (F.sum("possible").over(so_far) >= missing).alias("possible"),
                             (F.sum("certain").over(so_far) >= missing).alias("certain"))
                 .groupBy("c").agg(F.min(F.when(F.col("possible"), F.col("offset"))).alias("possible"),
                                   F.min(F.when(F.col("certain"), F.col("offset"))).alias("certain")))
        found = {row["c"]: row for row in fills.collect()}
        for c, start in enumerate(low):
            if start == high[c]:
                continue
            row = found.get(c)
            if row is not None and row["certain"] is not None:
                high[c] = min(high[c], start + row["certain"] + _range_width(row["certain"]) - 1)
            low[c] = high[c] if row is None or row["possible"] is None else start + row["possible"]


def _labels_per_class(admitted: DataFrame, n_classes: int) -> list[int]:
    counts = {r["c"]: r["m"] for r in admitted.select(F.inline("known")).groupBy("c").agg(F.sum("m").alias("m")).collect()}
    return [int(counts.get(c, 0)) for c in range(n_classes)]


def balanced_sample(label_sets: DataFrame, classes: DataFrame, folder: str, minimum: int = 500, cap: int = 800,
                    unlabeled_per_class: int = 10, max_passes: int = 21, seed: int = 1234) -> DataFrame:
    """Admissions of the balanced sampler: ``seq, ImageID, pass``.

    ``label_sets``: ``ImageID, labels`` (codes, repeats kept); ``classes``: ``label_code, class_idx``
    of the classes to balance, numbered from 0 without gaps. Sampling stops with the admission that
    gives every class ``minimum`` labels (at least 1), or after ``max_passes`` passes. Items without any
    of the classes are admitted as they come, up to ``unlabeled_per_class`` times the number of classes.
    The result has at most about ``cap + unlabeled_per_class`` rows per class, whatever the size of the pool.
    """
    spark = label_sets.sparkSession
    n_classes = classes.count()
    items = spark.read.parquet(write_table(_known_labels(label_sets, classes), f"{folder}/items"))
    labelled, unlabelled = items.filter(F.size("known") > 0), items.filter(F.size("known") == 0)

    n_labelled = labelled.count()
    first = _admit(_in_order(labelled, range(1), seed), n_labelled, [0] * n_classes, cap, f"{folder}/first")
    counts = _labels_per_class(first, n_classes)
    admitted = first
    if max_passes > 1 and min(counts, default=minimum) < minimum:
        full = _constants([int(n >= cap) for n in counts])
        pool = first.filter(F.forall("known", lambda k: F.get(full, k["c"]) == 0)).select("ImageID", "known")
        n_pool = pool.count()
        later = _in_order(pool, range(1, max_passes), seed).withColumn("at", F.col("at") + (F.col("pass") - 1) * F.lit(n_pool))
        admitted = first.unionByName(_admit(later, n_pool * (max_passes - 1), counts, cap, f"{folder}/later"))

    # Items without known classes: every pass takes the next ones of its order until the quota is used up.
    quota, n_unlabelled = unlabeled_per_class * n_classes, unlabelled.count()
    passes = min(max_passes, -(-quota // n_unlabelled)) if n_unlabelled else 0
    if passes:
        others = _in_order(unlabelled, range(passes), seed).filter(
            F.col("at") + F.col("pass").cast("long") * F.lit(n_unlabelled) < quota)
        admitted = admitted.unionByName(others)
    admitted = admitted.select("pass", "__h", "ImageID", "known")

    # The stop: the last class to reach its minimum. A class has little more than ``cap`` rows here.
    place = F.struct("pass", "__h", "ImageID")
    in_class = Window.partitionBy("c").orderBy("pass", "__h", "ImageID").rowsBetween(Window.unboundedPreceding, 0)
    reached = (admitted.select("pass", "__h", "ImageID", F.inline("known"))
               .withColumn("total", F.sum("m").over(in_class)).filter(F.col("total") >= minimum)
               .groupBy("c").agg(F.min(place).alias("place"))
               .agg(F.count(F.lit(1)).alias("classes"), F.max("place").alias("place")).first())
    if n_classes and reached["classes"] == n_classes:
        stop = reached["place"]
        admitted = admitted.filter(place <= F.struct(F.lit(stop["pass"]), F.lit(stop["__h"]).cast("long"), F.lit(stop["ImageID"])))

    numbered = prefix_positions(admitted, "__h", "ImageID", "place", group_cols=["pass"])
    before = Window.orderBy("pass").rowsBetween(Window.unboundedPreceding, -1)
    starts = admitted.groupBy("pass").count().select(  # one row per pass
        "pass", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    result = numbered.join(F.broadcast(starts), "pass").select(
        (F.col("start") + F.col("place")).alias("seq"), "ImageID", F.col("pass").cast("int").alias("pass"))
    return spark.read.parquet(write_table(result, f"{folder}/admissions"))
