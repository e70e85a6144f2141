"""Divergence of sources against a plain count of every term in every source."""

import re
from collections import Counter, defaultdict

from labelkit.llm import queries, source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, top=200):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = Counter(t.translate(LOWER) for t in TERM.findall(text or ""))
        counts[lang or "", source or ""] += found
        documents[lang or ""].update(found.keys())
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def share(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        of = {s: share(c) for (name, s), c in counts.items() if name == lang}
        whole = share(sum((c for (name, _), c in counts.items() if name == lang), Counter()))
        for source, p in of.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), item.encode()) for item, q in of.items() if item != source]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_job_equals_plain_counts(spark, odd):
    rows = [(r.lang, r.source, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert sorted(map(tuple, queries.source_word_use(spark, odd).collect())) == expected(rows)


def test_odd_rows_and_small_blocks(spark, monkeypatch):
    """Made-up rows: nulls, sources without terms, a language without kept terms, repeats, ties and a long text."""
    rows = [("en", "a", "The the cat"), ("en", "a", "The the cat"), ("en", "b", "the dog É é"), (None, "a", "one"), (None, None, None), ("en", "c", None),
            ("en", "d", " 12 -- "), ("de", "a", "die 1 Katze"), ("de", "b", "die"), ("de", None, "die x2x x"), ("en", "b", "cat " * 100_000), ("en", None, "dog dog")]
    monkeypatch.setattr(sd, "_BLOCK", 1)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, count int")
    assert sorted(map(tuple, sd.source_divergence(docs).collect())) == expected(rows)
    assert sorted(map(tuple, sd.source_divergence(docs, top_terms=1).collect())) == expected(rows, 1)
    assert sd.source_divergence(docs.limit(0)).count() == 0
