"""Text operators against brute-force versions, round trips and odd rows."""

import os
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from labelkit.llm import queries
from labelkit.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from labelkit.llm.lattice import lattice_of
from labelkit.llm.near_dedup import block_links, entries_between, near_duplicates, shingle_sets
from labelkit.llm.nearest import NEAREST_VECTORS_SQL, nearest_vectors
from labelkit.llm.packing import encode, fullest_set, pack_pieces, plan_windows
from labelkit.llm.personal_data import find_spans, mask_spans
from labelkit.llm.sharding import interleaved_shards
from labelkit.llm.toxicity import ToxicityModel, fit_toxicity, fold, score_toxicity
from labelkit.llm.warc import read_archives, write_archives

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, source string, keep_id string, shard string"


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: nulls, blanks only, repeats, near copies, a long text and columns with clashing names."""
    base = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", " \t\n", "a b", "A  b", "ab", "ab", base, base + " end", base.upper(), "x" * 200_000, "one two three four five six"]
    return spark.createDataFrame([(i, t, None if i % 3 else "s", "k", "z") for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("job,sql,key", [(queries.duplicate_texts, EXACT_DUPLICATES_SQL, ["doc_id"]),
                                         (queries.nearest_embeddings, NEAREST_VECTORS_SQL, ["query_id", "rank"])])
def test_jobs_match_their_sql(spark, odd, job, sql, key):
    con = duckdb.connect()
    for table in ("documents", "embeddings"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{odd}/{table}.parquet'")
    want = con.sql(sql).df().sort_values(key).reset_index(drop=True)
    got = job(spark, odd).toPandas()[list(want.columns)].sort_values(key).reset_index(drop=True)
    assert got.astype(str).equals(want.astype(str))


def test_exact_duplicates_keep_the_longest_text(spark, docs):
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(docs).collect()}
    assert got[0] == got[1] == got[2] == (2, 3)
    assert got[3] == got[5] == got[6] == (3, 3) and got[4] == (4, 1)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates(spark, docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert [got[i] for i in (0, 1, 2)] == [(0, 0), (0, 1), (0, 2)]
    assert got[7] == (56, 7) and got[8] == (57, 7) and got[9] == (56, 7)
    assert got[4] == (1, 3) and got[6] == (1, 5) and got[11] == (2, 11)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_short_texts_find_their_only_partner(spark):
    """Pairs of 4 and 5 or 9 and 11 shingles, each with words of its own."""
    rows = []
    for pair in range(200):
        longer = [f"p{pair}w{i}" for i in range(15 if pair % 2 else 9)]
        rows += [(2 * pair, " ".join(longer)), (2 * pair + 1, " ".join(longer[:13 if pair % 2 else 8]))]
    sets = [set(s.tolist()) for s in shingle_sets(pa.array([t for _, t in rows]))]
    want = {i: min(j for j in range(len(sets)) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])) for i in range(len(sets))}
    assert {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == want
    assert all(want[i] == i - i % 2 for i in want)


def test_block_links_equal_all_pairs():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 1 << 40, 90, dtype=np.uint64))
    sets = [np.unique(np.concatenate([rng.choice(base, 90 - k, replace=False), rng.integers(0, 1 << 40, k, dtype=np.uint64)]))
            for k in rng.integers(0, 25, 80)]
    root = list(range(len(sets)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, x in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(x, sets[j]))
            if 100 * common >= 80 * (len(x) + len(sets[j]) - common):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    links = dict(block_links(np.arange(len(sets)), sets, 80))
    assert [links.get(i, i) for i in range(len(sets))] == [find(i) for i in range(len(sets))]


def test_lists_are_read_within_the_window_only():
    lists = [[0, 1, 4, 9], [2, 3], [1, 5, 6]]
    places = np.array([10 * i + s for i, held in enumerate(lists) for s in held])
    assert entries_between(places, np.array([0, 2]), 1, 6, 10).tolist() == [1, 4, 1, 5]
    assert entries_between(places, np.array([1]), 4, 10, 10).tolist() == []


def test_shingles_ignore_case_and_kind_of_blank():
    one, two, none = shingle_sets(pa.array(["A b c d e f", "a\tB\nc  d e f ", None]))
    assert one.tolist() == two.tolist() and len(one) == 2 and len(none) == 0


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    rows = [(i, [1, i % 3]) for i in range(30)] + [(40, None), (41, [5]), (42, [0, 0, 9])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = rows_of(nearest_vectors(vectors.where("vec_id IN (2, 40)"), vectors, k=4), "query_id", "rank", "vec_id", "score")
    assert got == [(2, 1, 5, 5), (2, 2, 8, 5), (2, 3, 11, 5), (2, 4, 14, 5)]


def test_personal_data_spans():
    # Made-up addresses and numbers.
    text = "x a@b@c.org 1.2.3.4.5 999.1.1.1 or 4111 1111 1111 1111 or +1 (017) 555-7713 http://me:pw@host/x iban: DE89370400440532013000"
    found = [(k, text[s:e]) for k, s, e in find_spans(text)]
    assert ("email", "b@c.org") in found and ("ip", "1.2.3.4") in found and ("card", "4111 1111 1111 1111") in found
    assert ("phone", "+1 (017) 555-7713") in found and ("address", "http://me:pw@host/x") in found and ("account", "DE89370400440532013000") in found
    assert not any("999" in t for _, t in found)
    assert mask_spans("mail a@b.org now", find_spans("mail a@b.org now")) == "mail [EMAIL] now"


def test_every_segmentation_decodes_to_the_text():
    lattice = lattice_of(MODEL)
    texts = ["", " ", "a  b", "▁ x", "é ﬁ\u0000\n", "the cat " * 50, None]
    results = list(lattice.encode(pa.array(["not read", *texts]).slice(1).fill_null(""), 3))
    assert len(results) == len(texts)
    for text, found in zip(texts, results):
        assert [lattice.decode(ids).decode() for _, ids in found] == [text or ""] * len(found)
        assert [s for s, _ in found] == sorted((s for s, _ in found), reverse=True)
        assert len({tuple(ids.tolist()) for _, ids in found}) == len(found)


def test_backward_search_equals_all_cuts():
    lattice = lattice_of(MODEL)

    def cuts(end, unit=" thing"):
        return [(0.0, ())] if end == 0 else [(s + g, p + i) for a, g, i in lattice._arcs(unit)[end] for s, p in cuts(a)]

    assert [s for s, _ in lattice.best_cuts(" thing", 5)] == sorted((s for s, _ in cuts(6)), reverse=True)[:5]


def test_best_results_of_texts_equal_a_search_of_the_whole_text():
    lattice = lattice_of(MODEL)
    texts = ["a", "the thing", "such odd wrds", "aa aa aa aa", "x1 é ﬁ zz", " two  blanks", "one " * 6]
    for text, found in zip(texts, lattice.encode(pa.array(texts), 4)):
        want = lattice.best_cuts(" " + text, 4)
        assert [s for s, _ in found] == pytest.approx([s for s, _ in want])
        assert len({tuple(ids.tolist()) for _, ids in found}) == len(found) == len(want)


def test_packing(spark):
    assert sum(n * k for n, k in fullest_set({3: 4, 5: 1, 7: 2}, 13).items()) == 13
    counts = {9: 3, 5: 7, 2: 11, 1: 1}
    plan = list(plan_windows(dict(counts), 10))
    assert {n: sum(u.get(n, 0) * r for u, r in plan) for n in counts} == counts
    assert all(sum(n * k for n, k in u.items()) <= 10 for u, _ in plan)
    pieces = spark.createDataFrame([(i, 0, 1 + i % 9) for i in range(100)], "doc_id long, start long, length long")
    at = {}
    for r in sorted(pack_pieces(pieces, window=10).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 10 and pack_pieces(pieces.limit(0)).count() == 0


def test_word_wise_encoding_equals_the_tokenizer():
    from tokenizers import Tokenizer

    texts = ["Don't STOP\x1c<|endoftext|> é 12 3\n", "", " \t", " x　y  stop é"]
    ids, bounds = encode(pa.array(["not read", *texts]).slice(1), WORDS)
    tokenizer = Tokenizer.from_file(WORDS)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_shards_hold_the_mixture(spark, docs):
    table = spark.range(1000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 <> 0 THEN concat('s', id % 5) END AS source")
    counts = {}
    for r in interleaved_shards(table, 8, rows_per_range=50).collect():
        counts.setdefault(r.source, [0] * 8)[r.shard] += 1
    assert all(max(c) - min(c) <= 2 for c in counts.values()) and [sum(c) for c in zip(*counts.values())] == [125] * 8
    assert interleaved_shards(docs, 5).count() == docs.count() and interleaved_shards(docs.limit(0)).count() == 0


def test_archives_round_trip(spark, scratch):
    # Made-up pages; one looks like an archive record itself.
    html = ["<p>é</p>", None, "", "WARC/1.1\r\nContent-Length: 5\r\n\r\nx\r\n\r\n", "<p>é</p>"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/archives")
    got = {r.capture_id: r for r in read_archives(spark, f"{scratch}/archives").collect()}
    assert [got[i].record_type for i in range(5)] == ["response", "response", "revisit", "response", "revisit"]
    assert bytes(got[3].payload).decode() == html[3] and bytes(got[0].payload).decode() == html[0]
    assert got[4].refers_to == got[0].record_id and got[2].refers_to == got[1].record_id


def test_disguises_and_exceptions():
    assert fold("1D10T Сlοwn") == " idiot clown "
    model = ToxicityModel({" clown ": 5.0}, [" clown fish "], [-3.0, 2.0, 0.0, 0.0])
    assert model.score("a cl0wn") > 0.5 > model.score("a clown fish") == model.score("")
    assert model.features("a clown fish clown")[2] == model.features("clown fish clown and " + "clown " * 20)[2] == 5.0


def test_toxicity_follows_the_share_of_labels_in_small_samples(spark):
    """Made-up rows: one in ten is toxic; most toxic texts and a few clean ones hold the same word."""
    rows = [(i, f"plain words {i % 7} " + ("grobnik" if i % 100 < 8 or i % 100 == 50 else "here"), int(i % 100 < 10)) for i in range(3000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = labelled.drop("toxic"), labelled.drop("text")
    for sample_rows in (6000, 400):
        scores = score_toxicity(docs, fit_toxicity(docs, labels, sample_rows=sample_rows)).toPandas().score
        assert abs(scores.mean() - 0.1) < 0.02


def test_harmless_phrases_are_learned(spark):
    """Made-up rows: a word that is toxic but for one fixed phrase."""
    rows = [(i, f"you {'grobnik' if i % 4 == 0 else 'grobnik fish' if i % 40 == 1 else 'friend'} number {i % 9}", int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    assert model.score("a grobnik fish") == model.score("a friend") < 0.3 < model.score("a grobnik")


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held = queries.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    hit = (held.predicted == 1) & (held.toxic == 1)
    assert hit.sum() / (held.toxic == 1).sum() > 0.85 and hit.sum() / (held.predicted == 1).sum() > 0.9


def test_document_probability(spark, small):
    got = queries.document_probability(spark, small).toPandas()
    assert (got.n_known <= got.n_tokens).all() and (got.score < 0).all() and got.train_tokens.nunique() == 1
    assert ((got.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 7) == 2) == got.held_out).all()


@pytest.mark.parametrize("stage", [corpus_pipeline.remove_exact_copies, corpus_pipeline.remove_near_copies])
def test_copies_are_dropped_row_by_row(spark, stage):
    """Made-up rows: a repeated row, copies with and without id, and one id with two texts."""
    text = {k: " ".join(f"{k}{i}" for i in range(20)) for k in "abcd"}
    rows = [(5, text["a"]), (5, text["a"]), (None, text["b"]), (None, text["b"]), (None, text["c"]), (4, text["c"]), (3, text["c"]), (4, text["d"])]
    kept = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted((r.text[0], r.doc_id) for r in kept.collect()) == [("a", 5), ("b", None), ("c", 3), ("d", 4)]


def test_pipeline(spark, odd):
    packed = corpus_pipeline.run(spark, odd).toPandas()
    assert 600 < packed.doc_id.nunique() < 1000 and packed.groupby("sequence_id").length.sum().max() <= 4096
