"""Readers and the score store: header-less label files and per-model replacement."""

from labelkit.sources.sinks import ScoreStore
from labelkit.sources.tables import read_label_sets


def test_header_less_label_file(spark, scratch):
    path = f"{scratch}/labels.csv"
    with open(path, "w") as f:
        f.write('0000000000000123,/a/x  /a/y\n00ff00000000abcd,\n0000000000000456,"\t/a/z "\n')
    got = {r.id: r.labels for r in read_label_sets(spark, path).collect()}
    assert got == {"0000000000000123": ["/a/x", "/a/y"], "00ff00000000abcd": [], "0000000000000456": ["/a/z"]}


def test_rewriting_a_model_replaces_only_its_rows(spark, scratch):
    store = ScoreStore(spark, f"{scratch}/scores")
    first = spark.createDataFrame([("i1", "m1", 0, 0.1), ("i1", "m2", 0, 0.2), ("i2", "m2", 0, 0.3)],
                                  "image_id string, model_id string, view int, p double")
    store.store(first)
    store.store(spark.createDataFrame([("i1", "m2", 0, 0.9)], "image_id string, model_id string, view int, p double"))
    rows = sorted((r.image_id, r.model_id, r.p) for r in store.load().collect())
    assert rows == [("i1", "m1", 0.1), ("i1", "m2", 0.9)]
    assert [r.model_id for r in store.load(["m1"]).collect()] == ["m1"]
