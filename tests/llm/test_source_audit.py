"""The comparison of sources against a plain one, over made-up texts with odd rows among them."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import source_audit


def plain(rows, top):
    texts, found = defaultdict(list), []
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        texts[lang or ""].append((source or "", Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))))
    for lang, docs in texts.items():
        kept = [t for t, n in Counter(t for _, c in docs for t in c).items() if n >= 3]
        count = {s: {t: sum(c[t] for source, c in docs if source == s) for t in kept} for s in {s for s, _ in docs}}

        def share(counts):
            total = sum(counts.values()) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p = {s: share(c) for s, c in count.items()}
        q = share({t: sum(c[t] for c in count.values()) for t in kept})
        far = lambda a, b: (a - b) ** 2 // b
        for s in p:
            parts = {"pair": [(o, sum(far(p[s][t], p[o][t]) for t in kept)) for o in p if o != s],
                     "term": [(t, far(p[s][t], q[t])) for t in kept if count[s][t] and p[s][t] > q[t]]}
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found += [(lang, s, part, item, value, k) for k, (item, value) in enumerate(items, 1) if part == "pair" or k <= top]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [a + b for a in "bcdfg" for b in ("a", "É", "ß", "aB", "o", "u", "日本")]
    made = [(" ".join(rng.choices(words[k % 7:], k=rng.randint(0, 60))) + "-x1y", rng.choice(["en", "de"]),
             f"s{min(rng.randint(0, 14), rng.randint(0, 14))}") for k in range(300)]
    odd = [(None, "en", "silent"), ("", None, None), ("# 12 .", "xx", "a"), ("only once", "xx", "b"), ("a" * 30_000, "en", "s1")]
    return made + odd + made[:5]


@pytest.mark.parametrize("block", [source_audit.BLOCK_TERMS, 10])
def test_audit_equals_plain_comparison(spark, rows, block, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", block)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    got = source_audit.audit_sources(docs.repartition(3), top_terms=5).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 5)


def test_quadtree_walk_equals_dense_comparison():
    """Sparse matrices, so that many quadrants are empty."""
    rng = np.random.default_rng(2)
    for n_rows, n_columns in ((1, 1), (3, 700), (90, 130), (33, 1)):
        row, column = rng.integers(0, n_rows, 60), rng.integers(0, n_columns, 60)
        cells = np.unique(np.stack((row, column)), axis=1)
        count = rng.integers(1, 50, cells.shape[1])
        totals = rng.integers(2000, 10**6, n_rows)
        dense = np.zeros((n_rows, n_columns), np.int64)
        dense[cells[0], cells[1]] = count
        p = 1 + 10**9 * (dense + 1) // totals[:, None]
        expected = ((p[:, None] - p[None]) ** 2 // p[None]).sum(axis=2)
        assert (source_audit.compare_sources(*cells, count, totals, n_columns) == expected).all()


def test_no_documents(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
