"""Byte-level encoding and the alignment of two tokenizers, against the tokenizers' own libraries."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from labelkit.llm import alignment, queries
from labelkit.llm.byte_pairs import decode_texts, encode_texts, load_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, BYTES, PIECES = (os.path.join(FOLDER, n) for n in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts of signs at which the rules differ.
SIGNS = " '  \n\tsstrevmldab19.,é漢　\xa0\x1c"


@pytest.fixture(scope="module")
def library():
    import tiktoken

    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=load_ranks(RANKS).ranks, special_tokens={})


def made_up(n, signs=SIGNS, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(signs) for _ in range(rng.randint(0, 16))) for _ in range(n)]


def test_ids_and_offsets_equal_the_library(library):
    rng = random.Random(2)
    long = ["x" * 5000, "aB" * 3000, "".join(rng.choice("abcdefghijklmnop") for _ in range(3000)), "Don't we'll 'tis ''s <|endoftext|>"]
    texts = [None, "", *made_up(20_000), *long]
    ids, offsets, ends = load_ranks(RANKS).encode(pa.array(["not read", *texts]).slice(1))
    for text, a, b in zip(texts, ends[:-1], ends[1:]):
        raw = (text or "").encode()
        assert ids[a:b].tolist() == library.encode_ordinary(text or "")
        cuts = [*offsets[a:b].tolist(), len(raw)]
        assert [raw[x:y] for x, y in zip(cuts, cuts[1:])] == [library.decode_single_token_bytes(i) for i in ids[a:b].tolist()]


def test_encoded_table_decodes(spark, library):
    """Made-up rows: null and empty texts, a very long one, repeats, null ids and a column with a clashing name."""
    texts = [None, "", " ", "a b" * 200_000, "same", "same"]
    docs = spark.createDataFrame([(None if i == 5 else i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = decode_texts(encode_texts(docs, RANKS), RANKS).collect()
    assert sorted((bytes(r.decoded).decode() for r in got)) == sorted(t or "" for t in texts)
    assert {bytes(r.ids) for r in got if r.decoded == b"same"} == {np.array(library.encode_ordinary("same"), "<u4").tobytes()}
    assert decode_texts(encode_texts(docs.limit(0), RANKS), RANKS).count() == 0


def test_byte_level_job(spark, odd, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = queries.byte_level_tokens(spark, odd).collect()
    assert len(got) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in got:
        ids = library.encode_ordinary(docs[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == sha256(docs[r.doc_id].encode()).hexdigest()


def plain_alignment(texts):
    """Token by token: (tokens, tokens, groups, links as id pairs, groups' digest) of every text."""
    both = alignment.load_aligner(BYTES, PIECES)
    spell = lambda table, i: table[0][table[1][i]:table[1][i] + table[2][i]].tobytes()
    for text in texts:
        raw = (" " + (text or "")).encode()
        sides = []
        if text:
            for table, ids in ((both.a_bytes, both.a.encode(" " + text, add_special_tokens=False).ids), (both.b_bytes, both.b.encode(text))):
                tokens = [spell(table, i) for i in ids]
                if b"".join(tokens) == raw:
                    sides.append(list(zip(ids, np.cumsum([len(t) for t in tokens]).tolist())))
        if len(sides) < 2:
            yield 0, 0, 0, [], ""
            continue
        a, b = sides
        links, groups, i, j, start = [], [], 0, 0, (0, 0)
        while i < len(a):
            links.append((a[i][0], b[j][0]))
            x, y = a[i][1], b[j][1]
            i, j = i + (x <= y), j + (y <= x)
            if x == y:
                groups.append("|".join(",".join(str(t) for t, _ in side[s:e]) for side, s, e in ((a, start[0], i), (b, start[1], j))))
                start = i, j
        yield len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest()


def expected(texts):
    aligned = list(plain_alignment(texts))
    counts = Counter(pair for *_, links, _ in aligned for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(n_a, n_b, groups, len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), digest)
            for n_a, n_b, groups, links, digest in aligned]


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.mark.parametrize("frequent_pairs", [1 << 18, 40])
def test_alignment_of_odd_texts(spark, frequent_pairs):
    """Made-up rows: signs that only one tokenizer keeps, nulls, repeats, a long text; few or all pairs count as frequent."""
    texts = [None, "", " ", "a ", "▁ x", "<s> </s> <|endoftext|>", "same text", "same text", "word " * 30_000, *made_up(3000, SIGNS + "▁\x00ﬁ\r", 4)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, copies long")
    got = alignment.align_tokenizers(docs, BYTES, PIECES, frequent_pairs=frequent_pairs).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in COLUMNS) for r in got] == expected(texts)
    assert alignment.align_tokenizers(docs.limit(0), BYTES, PIECES).count() == 0


def test_alignment_job(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").orderBy("doc_id").collect()
    got = queries.tokenizer_alignment(spark, odd).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == [d.doc_id for d in docs]
    assert [tuple(r[c] for c in COLUMNS) for r in got] == expected([d.text for d in docs])
