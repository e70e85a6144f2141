"""Per-class coordinate ascent against a direct one-class-at-a-time search on random scores."""

import numpy as np

from labelkit.operators.thresholds import CANDIDATES, per_class_thresholds


def direct_search(cells, n_true, classes):
    th = {c: 0.15 for c in classes}
    ids = list(n_true)

    def objective():
        tp = {i: 0 for i in ids}
        pred = {i: 0 for i in ids}
        for i, c, p, t in cells:
            if np.float32(p) > np.float32(th[c]):
                pred[i] += 1
                tp[i] += int(t)
        s = 0.0
        for i in ids:
            P, R = tp[i] / (pred[i] + 1e-9), tp[i] / (n_true[i] + 1e-9)
            s += 5 * P * R / (4 * P + R + 1e-9)
        return s / len(ids)

    for c in classes:
        best, best_t = round(objective(), 9), 0.15
        for t in CANDIDATES:
            th[c] = t
            v = round(objective(), 9)
            if v > best:
                best, best_t = v, t
        th[c] = best_t
    return th


def test_matches_direct_search(spark, scratch):
    rng = np.random.default_rng(9)
    classes = list(range(12))
    cells = []
    n_true = {}
    for i in range(40):
        listed = rng.choice(classes, size=5, replace=False)
        truth = set(rng.choice(classes, size=rng.integers(0, 4), replace=False).tolist())
        n_true[f"i{i}"] = len(truth)
        for c in listed:
            cells.append((f"i{i}", int(c), float(rng.random()), int(c) in truth))
    df = spark.createDataFrame(cells, "id string, class_idx int, probability double, is_true boolean")
    items = spark.createDataFrame(list(n_true.items()), "id string, n_true long")
    rounds = []
    got = per_class_thresholds(df, items, classes, scratch, block=5, rounds=rounds)
    want = direct_search(cells, n_true, classes)
    assert got == want
    assert sum(k for _, k in rounds) == len(classes)


def test_few_rounds_when_all_classes_share_items(spark, scratch):
    """Many classes leave their threshold and share items with later ones; rounds stay far below the number of classes."""
    rng = np.random.default_rng(3)
    classes = list(range(25))
    cells, n_true = [], {}
    for i in range(60):
        truth = set(rng.choice(classes, size=3, replace=False).tolist())
        n_true[f"i{i}"] = len(truth)
        for c in rng.choice(classes, size=6, replace=False):
            cells.append((f"i{i}", int(c), float(np.clip(0.3 * (int(c) in truth) + rng.random() * 0.6, 0, 1)), int(c) in truth))
    df = spark.createDataFrame(cells, "id string, class_idx int, probability double, is_true boolean")
    items = spark.createDataFrame(list(n_true.items()), "id string, n_true long")
    rounds = []
    got = per_class_thresholds(df, items, classes, scratch, rounds=rounds)
    assert got == direct_search(cells, n_true, classes)
    assert sum(t != 0.15 for t in got.values()) > 10
    assert len(rounds) <= 8


def test_jobs_on_real_tables(spark, small):
    from pyspark.sql import functions as F

    from labelkit.plans import evaluation as ev
    from tests.sqlcheck import connect

    e = ev.Evaluation(spark, small)
    cells = (e.cells("sigmoid").filter(F.col("model_id") == "sx50_f0")
             .join(e.ranked.select("label_code", "class_idx"), "label_code"))
    rows = [(r.id, r.class_idx, r.probability, r.is_true) for r in cells.collect()]
    n_true = {r.id: r.n_true for r in e.items.collect()}
    classes = [r.class_idx for r in e.ranking().orderBy("class_idx").collect()]
    want = direct_search(rows, n_true, classes)
    got = {r.class_idx: r.threshold for r in ev.per_class_thresholds(spark, small).collect()}
    assert got == want
    con = connect(small)
    con.execute("CREATE TABLE th AS SELECT * FROM (VALUES " +
                ", ".join(f"({c}, {t!r}::DOUBLE)" for c, t in want.items()) + ") v(class_idx, threshold)")
    sql = "WITH " + ev._BASE + ev._cells_sql("1 / (1 + exp(-s.logit::DOUBLE))") + """
    , hits AS (
      SELECT count(*) FILTER (WHERE c.p::FLOAT > th.threshold::FLOAT AND c.is_true) AS tp,
             count(*) FILTER (WHERE c.p::FLOAT > th.threshold::FLOAT AND NOT c.is_true) AS fp
      FROM cells c JOIN ranked r ON r.label_code = c.label_code JOIN th ON th.class_idx = r.class_idx
      WHERE c.model_id = 'sx50_f0')
    SELECT tp, fp, round_even(tp / (fp + 1), 3), (SELECT sum(n_true) FROM items) FROM hits"""
    expected = con.execute(sql).fetchall()[0]
    row = ev.per_class_threshold_hits(spark, small).collect()[0]
    assert (row.tp, row.fp, row.positives) == (expected[0], expected[1], expected[3])
    assert abs(row.ratio - expected[2]) < 1e-12
