"""The parallel balanced sampler against a one-item-at-a-time model of the greedy passes."""

import random

import pytest
from pyspark.sql import functions as F

from labelkit.functions.randomness import seeded_hash
from labelkit.operators.balanced import balanced_sample


def greedy_model(sets, order_of_pass, classes, minimum, cap, unlabeled_per_class, max_passes):
    counts = {c: 0 for c in classes}
    unlabeled = 0
    out = []
    for p in range(max_passes):
        admitted = 0
        for image in order_of_pass(p):
            known = [c for c in sets[image] if c in counts]
            if any(counts[c] >= cap for c in known):
                continue
            if not known:
                if unlabeled >= unlabeled_per_class * len(classes):
                    continue
                unlabeled += 1
            for c in known:
                counts[c] += 1
            out.append((len(out), image, p))
            admitted += 1
            if all(v >= minimum for v in counts.values()):
                return out
        if admitted == 0:
            break
    return out


def run_case(spark, scratch, rows, classes, minimum, cap, quota, passes, seed=7):
    sets = spark.createDataFrame(rows, "ImageID string, labels array<string>")
    cls = spark.createDataFrame([(c, i) for i, c in enumerate(classes)], "label_code string, class_idx int")
    got = balanced_sample(sets, cls, scratch, minimum, cap, quota, passes, seed).orderBy("seq").collect()
    hashes = {}
    for p in range(passes):
        h = sets.select("ImageID", seeded_hash(seed, F.lit("balanced"), F.lit(p), F.col("ImageID")).alias("h")).collect()
        hashes[p] = [r.ImageID for r in sorted(h, key=lambda r: (r.h, r.ImageID))]
    want = greedy_model(dict(rows), hashes.__getitem__, classes, minimum, cap, quota, passes)
    return [(r.seq, r.ImageID, r["pass"]) for r in got], want


def test_caps_and_repeats(spark, scratch):
    rows = [(f"i{i:03d}", [["a", "b", "c", "d"][i % 4]] * (1 + i % 3) + (["a"] if i % 5 == 0 else []))
            for i in range(60)] + [(f"u{i}", ["zz"]) for i in range(5)]
    got, want = run_case(spark, scratch, rows, ["a", "b", "c", "d"], minimum=1000, cap=12, quota=1, passes=4)
    assert got == want


def test_stops_when_every_class_has_its_minimum(spark, scratch):
    rows = [(f"i{i:03d}", [["a", "b", "c"][i % 3], ["a", "b", "c"][(i + 1) % 3]]) for i in range(40)]
    got, want = run_case(spark, scratch, rows, ["a", "b", "c"], minimum=9, cap=30, quota=2, passes=5)
    assert got == want
    assert len(got) < 40


def test_classes_that_fill_up_in_different_passes(spark, scratch):
    rows = [(f"i{i:03d}", ["a"] * (1 + i % 2) if i % 2 else (["b"] if i % 3 else ["b", "c"])) for i in range(48)]
    rows += [(f"j{i:03d}", ["c", "d"] if i % 4 else ["d"]) for i in range(12)]
    got, want = run_case(spark, scratch, rows, ["a", "b", "c", "d"], minimum=1000, cap=40, quota=1, passes=7)
    assert got == want
    assert len({p for _, _, p in want}) > 3


def test_more_labels_than_a_pass_can_take(spark, scratch):
    rows = [(f"i{i:03d}", [["a", "b", "c", "d"][i % 4]] * (1 + i % 3) + (["a"] if i % 5 == 0 else [])) for i in range(60)]
    rows += [(f"u{i}", ["zz"]) for i in range(7)]
    got, want = run_case(spark, scratch, rows, ["a", "b", "c", "d"], minimum=1000, cap=50, quota=1, passes=4)
    assert got == want


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_many_classes_that_share_items(spark, scratch, seed):
    """Fill times that depend on each other: a class in a third of all items, and items of up to five classes."""
    rng = random.Random(seed)
    names = [f"c{i}" for i in range(25)]
    rows = [(f"i{i:05d}", (["c0"] if rng.random() < 0.33 else []) + rng.choices(names, [1 / (n + 1) for n in range(25)], k=rng.randrange(5)))
            for i in range(3000)]
    got, want = run_case(spark, scratch, rows, names, minimum=150, cap=170, quota=3, passes=6, seed=seed)
    assert got == want
    assert len({p for _, _, p in want}) > 1


def test_empty_pool(spark, scratch):
    got, want = run_case(spark, scratch, [], ["a", "b"], minimum=5, cap=8, quota=1, passes=3)
    assert got == want == []
