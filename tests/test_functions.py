"""Column helpers and metric formulas on small hand-made rows, including golden F2 cases."""

import pytest
from pyspark.sql import functions as F

from labelkit.functions.labels import format_labels, parse_labels
from labelkit.functions.weights import inverse_frequency_weight
from labelkit.operators.metrics import fbeta_mean
from labelkit.operators.scores import passes


def test_parse_labels_edges(spark):
    df = spark.createDataFrame([("a", " a  b "), ("b", ""), ("c", None), ("d", "\tx\ny  x"), ("e", "   ")],
                               "id string, labels string")
    got = {r.id: r.l for r in df.select("id", parse_labels(F.col("labels")).alias("l")).collect()}
    assert got == {"a": ["a", "b"], "b": [], "c": [], "d": ["x", "y", "x"], "e": []}


def test_format_round_trip(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "l array<string>")
    out = [r.s for r in df.select(format_labels(F.col("l")).alias("s")).collect()]
    assert out == ["a b", "", ""]
    back = df.select(parse_labels(format_labels(F.col("l"))).alias("x")).collect()
    assert [r.x for r in back] == [["a", "b"], [], []]


def test_inverse_frequency_weight_clips(spark):
    df = spark.createDataFrame([(c,) for c in (1, 50, 100, 10000, 50000)], "c long")
    assert [r.w for r in df.select(inverse_frequency_weight(F.col("c")).alias("w")).collect()] == [200, 200, 100, 1, 1]


def test_strict_threshold(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,)], "p double")
    assert [r.k for r in df.select(passes(F.col("p"), 0.5).alias("k")).collect()] == [False, True]


def _mean_f2(spark, rows):
    df = spark.createDataFrame(rows, "item_id int, predicted array<int>, truth array<int>")
    return fbeta_mean(df).collect()[0].f


def test_golden_f2_case_a(spark):
    rows = [(0, [2, 8, 10, 12, 15], [2, 8, 10, 12, 15]), (1, [0, 5, 12, 13], [0, 5, 9, 13]),
            (2, [0, 5, 8, 12, 16], [0, 5, 8, 12, 16]), (3, [5, 12, 13, 14], [5, 12, 13]), (4, [2, 5, 12], [3, 5, 12])]
    assert _mean_f2(spark, rows) == pytest.approx(0.870833, abs=1e-6)
    assert _mean_f2(spark, [rows[1]]) == pytest.approx(0.75, abs=1e-6)


def test_golden_f2_case_b_and_empty(spark):
    assert _mean_f2(spark, [(0, [0, 1, 2, 3, 4, 8, 9, 10, 11, 14, 15], [2, 8, 10, 12, 15])]) == pytest.approx(0.645161, abs=1e-6)
    assert _mean_f2(spark, [(0, [], []), (1, [1], [1])]) == pytest.approx(0.5, abs=1e-6)


def test_entry_picks_and_multi_hot(spark):
    from labelkit.functions.randomness import pick_cyclic_entry, pick_random_entry
    from labelkit.operators.scores import multi_hot
    df = spark.createDataFrame([(["a", "b", "c"], [0, 2]), ([], [])], "v array<string>, t array<int>")
    out = df.select(pick_cyclic_entry(F.col("v"), F.lit(4)).alias("c"), pick_random_entry(F.col("v"), 1, F.lit(1)).alias("r"),
                    multi_hot(F.col("t"), 3).alias("m")).collect()
    assert out[0].c == "b" and out[0].r in ("a", "b", "c") and out[0].m == [1.0, 0.0, 1.0]
    assert out[1].c is None and out[1].r is None and out[1].m == [0.0, 0.0, 0.0]
