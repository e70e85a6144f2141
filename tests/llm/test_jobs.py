"""Whole jobs against plain versions of what they return."""

import base64
import gzip
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timezone
from hashlib import sha1

import numpy as np
import pytest

import corpus_pipeline
from labelkit.llm import queries
from labelkit.llm.language_model import score_documents
from labelkit.llm.nearest import nearest_vectors
from labelkit.llm.toxicity import ToxicityModel, drop_toxic, phrases_of, terms_of
from labelkit.llm.warc import write_archives

FOLDER = os.environ["TOKENIZER_DIR"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def test_word_model(spark, odd, texts):
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t.translate(LOWER)), None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    counts = Counter(w for i, of in words.items() if not held_out[i] for w in of)
    total = sum(counts.values())
    got = queries.document_probability(spark, odd).collect()
    assert len(got) == len(texts)
    for r in got:
        of = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(of), sum(w in counts for w in of), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in of))


def test_rows_that_share_an_id_are_scored_apart(spark):
    """Made-up rows: one id with two texts, repeats, null ids, and null, empty and very long texts."""
    rows = [(1, "a b"), (1, "a b c"), (1, "a b"), (None, "a"), (None, None), (2, ""), (3, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    from pyspark.sql import functions as F

    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    for frequent in (1 << 18, 1):
        got = score_documents(docs, F.lit(True), model, frequent=frequent).collect()
        assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (0, 2), (1, 3), (1, 3), (1, 4), (2, 1), (3, 2)]
    assert score_documents(docs.limit(0), F.lit(True), model).count() == 0


def test_shards_are_whole(spark, odd, texts):
    got = queries.mixture_shards(spark, odd).collect()
    places = defaultdict(list)
    for r in got:
        raw = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law) == (len(raw) + 1, zlib.crc32(raw), "rows")
        places[r.shard].append(r.slot)
    assert len(got) == len(texts) and sorted(places) == list(range(8))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1


def test_packed_pieces_are_the_tokenizers(spark, odd, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, odd).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [a for a, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 4096


def test_archived_pages(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    digest = lambda raw: base64.b32encode(sha1(raw).digest()).decode()
    got = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, odd).collect()}
    assert got == {i: (len(raw), digest(raw), *(("response", None) if first[raw] == i else ("revisit", first[raw]))) for i, raw in pages.items()}


def test_archive_dates_are_utc(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        write_archives(spark.createDataFrame([(1, "http://h/", "x")], "page_id long, url string, html string"), f"{scratch}/archives")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    path = next(f"{scratch}/archives/{f}" for f in os.listdir(f"{scratch}/archives") if f.endswith(".gz") and not f.startswith("."))
    date = re.search(r"WARC-Date: (\S+)Z", gzip.open(path, "rt").read())[1]
    assert abs((datetime.fromisoformat(date).replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)).total_seconds()) < 600


def test_repeated_queries_and_empty_vectors(spark):
    vectors = spark.createDataFrame([(i, [i]) for i in range(6)], "vec_id long, vector array<long>")
    twice = vectors.where("vec_id = 1")
    got = nearest_vectors(twice.unionByName(twice), vectors, k=3).collect()
    assert sorted((r.rank, r.vec_id) for r in got) == [(1, 5), (2, 4), (3, 3)]
    empty = spark.createDataFrame([(i, []) for i in range(3)], "vec_id long, vector array<long>")
    assert sorted((r.query_id, r.vec_id, r.score) for r in nearest_vectors(empty, empty, k=1).collect()) == [(0, 1, 0), (1, 0, 0), (2, 0, 0)]
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_toxic_rows_go_and_all_columns_stay(spark):
    """Made-up rows with a made-up long word in the lexicon."""
    word = "grobnik" * 8
    assert f" {word} " in terms_of(f" a {word} b ") and phrases_of(f" a {word} ", {f" {word} "}) == {f" a {word} "}
    model = ToxicityModel({f" {word} ": 5.0}, [], [-3.0, 2.0, 0.0, 0.0])
    rows = [(1, "plain", "x"), (2, f"you {word}", "x"), (3, None, None), (None, "", "x"), (1, "plain", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    assert sorted(map(repr, map(tuple, drop_toxic(docs, model).collect()))) == sorted(map(repr, rows[:1] + rows[2:]))


def test_masking_stage_keeps_rows_and_counts_letters(spark):
    """Made-up addresses."""
    docs = spark.createDataFrame([(1, "mail a@b.org now", 16), (1, None, None), (2, "", 0)], "doc_id long, text string, n_chars long")
    got = sorted((tuple(r) for r in corpus_pipeline.remove_personal_data(spark, docs, "").collect()), key=repr)
    assert got == [(1, "mail [EMAIL] now", 16), (1, None, None), (2, "", 0)]
