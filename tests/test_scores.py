"""Score-row helpers: tie-breaking of ranks and top-k, and decoding that keeps empty images."""

from pyspark.sql import functions as F

from labelkit.operators import scores as sc

CELLS = "array<struct<position:int,label_code:string,logit:float,class_idx:int>>"


def test_rank_and_top_k_break_ties_by_class_index(spark):
    cells = [(0, "x", 1.0, 5), (1, "y", 2.0, 9), (2, "z", 1.0, 2), (3, "u", 1.0, None)]
    df = spark.createDataFrame([(cells,)], f"cells {CELLS}")
    out = df.select(sc.target_rank(F.col("cells"), F.lit("x")).alias("rx"),
                    sc.target_rank(F.col("cells"), F.lit("u")).alias("ru"),
                    sc.target_rank(F.col("cells"), F.lit("missing")).alias("rm"),
                    sc.top_k_cells(F.col("cells"), 3).alias("top")).collect()[0]
    assert (out.rx, out.ru, out.rm) == (3, 4, None)
    assert [c.label_code for c in out.top] == ["y", "z", "x"]


def test_decode_keeps_images_without_labels(spark):
    long = spark.createDataFrame([("i1", "b", 0.9), ("i1", "a", 0.8), ("i2", "a", 0.1), ("i3", "zz", 0.99)],
                                 "image_id string, label_code string, probability double")
    ranking = spark.createDataFrame([("a", 0), ("b", 1)], "label_code string, class_idx int")
    got = {r.image_id: r.labels for r in
           sc.decode_labels(long, ranking, sc.passes(F.col("probability"), 0.5), ["image_id"]).collect()}
    assert got == {"i1": ["a", "b"], "i2": [], "i3": []}


def test_view_average_counts_views_that_list_no_class(spark):
    rows = spark.createDataFrame([("i", "m", 0, ["a"], [0.0]), ("i", "m", 1, [], []), ("j", "m", 0, [], [])],
                                 "image_id string, model_id string, view int, label_codes array<string>, logits array<float>")
    got = [(r.image_id, r.label_code, r.probability) for r in sc.average_views(sc.long_scores(rows, keep_empty=True)).collect()]
    assert got == [("i", "a", 0.25)]


def test_view_average_counts_missing_as_zero(spark):
    long = spark.createDataFrame([("i", "m", 0, "a", 0.6), ("i", "m", 1, "a", 0.2), ("i", "m", 1, "b", 0.4)],
                                 "image_id string, model_id string, view int, label_code string, probability double")
    got = {r.label_code: r.probability for r in sc.average_views(long).collect()}
    assert abs(got["a"] - 0.4) < 1e-12 and abs(got["b"] - 0.2) < 1e-12


def test_row_without_listed_classes_keeps_its_image(spark):
    rows = spark.createDataFrame([("i1", "m", 0, ["a"], [3.0]), ("i2", "m", 0, [], [])],
                                 "image_id string, model_id string, view int, label_codes array<string>, logits array<float>")
    ranking = spark.createDataFrame([("a", 0)], "label_code string, class_idx int")
    long = sc.long_scores(rows, "sigmoid", keep_empty=True)
    got = {r.image_id: r.labels for r in sc.decode_labels(long, ranking, sc.passes(F.col("probability"), 0.5), ["image_id"]).collect()}
    assert got == {"i1": ["a"], "i2": []}
    assert sc.long_scores(rows, "sigmoid").count() == 1
