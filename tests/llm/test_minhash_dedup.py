"""MinHash deduplication against all pairs compared in full."""

import random

import numpy as np
import pytest

from shoplens.llm import minhash_dedup
from shoplens.llm.jaccard_join import verified_pairs
from tests.conftest import data_dir


def brute_force(texts: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts:
        w = (text or "").encode("utf-8").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holding = {}
    for i, s in sets.items():
        shared = {}
        for shingle in s:
            for j in holding.setdefault(shingle, []):
                shared[j] = shared.get(j, 0) + 1
            holding[shingle].append(i)
        for j, n in shared.items():
            if 100 * n >= 85 * (len(s) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up(rng: random.Random) -> list[tuple[int, str | None]]:
    """Copies, near copies in chains, many texts around one passage, short, empty and null texts; all made up."""
    words = [a + b for a in "bcdfghklmn" for b in ("a", "é", "i", "o", "u", "an", "er")]
    say = lambda n: rng.choices(words, k=n)
    base, passage = say(300), say(160)
    texts = []
    for k in range(60):  # each changes one more word than the last: neighbours link, the ends don't
        base = base[:4 * k] + ["new"] + base[4 * k + 1:]
        texts.append(" ".join(base))
    texts += [" ".join(passage + say(50)) for _ in range(150)]
    texts += [texts[3]] * 20 + ["a b c", "A  b\tc", "one", None, "", " \n"] + [" ".join(say(20_000))]
    return list(enumerate(texts))


@pytest.mark.parametrize("few", [minhash_dedup.FEW, 3])
def test_groups_equal_brute_force(spark, few, monkeypatch):
    """With few comparisons allowed, buckets around the common passage are split further."""
    monkeypatch.setattr(minhash_dedup, "FEW", few)
    texts = made_up(random.Random(4))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, name string, band int")
    got = minhash_dedup.deduplicate(docs.repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts) and len(got) == len(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_documents_equal_brute_force(spark):
    docs = spark.read.parquet(f"{data_dir()}/sf0.01/documents.parquet")
    got = minhash_dedup.deduplicated_documents(spark, f"{data_dir()}/sf0.01").collect()
    expected = brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_no_documents_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert minhash_dedup.deduplicate(spark.createDataFrame([], schema)).count() == 0
    got = minhash_dedup.deduplicate(spark.createDataFrame([(None, "a b"), (2, "A b"), (2, "A b"), (None, "c")], schema))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(
        map(repr, [(None, 1, 2, False), (2, 1, 2, True), (2, 1, 2, True), (None, 1, None, True)]))


def test_short_texts_below_the_threshold_are_told_apart_early(spark, monkeypatch):
    """Made-up texts at a similarity of 0.74 to the first one: none of their sets has to be compared in full."""
    base = [f"w{i}" for i in range(104)]
    changed = [[f"x{k}" if i in (10 + k, 40 + k, 70 + k) else w for i, w in enumerate(base)] for k in range(12)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([base, *changed])], "doc_id long, text string")
    low = [minhash_dedup.signature(minhash_dedup.minima(minhash_dedup.shingle_set(" ".join(t)))) for t in (base, *changed)]
    assert any(np.bitwise_count(low[0] ^ other).sum() <= minhash_dedup.MOST_BITS for other in low[1:])
    compared = []

    def counted(texts, classes, pairs, *args):
        compared.append(pairs.count())
        return verified_pairs(texts, classes, pairs, *args)

    monkeypatch.setattr(minhash_dedup, "verified_pairs", counted)
    assert all(r.component_id == r.doc_id for r in minhash_dedup.deduplicate(docs).collect())
    assert compared == [0, 0]


def test_some_hundred_texts_around_a_passage_are_compared_without_splitting_their_buckets(spark, monkeypatch):
    """Made-up texts at a similarity of 0.83 to each other: no bucket entry is written again for each later band."""
    passage = [f"w{i}" for i in range(204)]
    docs = spark.createDataFrame([(i, " ".join([*passage, *(f"x{i}-{k}" for k in range(20))])) for i in range(400)],
                                 "doc_id long, text string")
    written = []
    shared = minhash_dedup._shared

    def counted(entries):
        written.append(entries.count())
        return shared(entries)

    monkeypatch.setattr(minhash_dedup, "_shared", counted)
    assert all(r.component_id == r.doc_id for r in minhash_dedup.deduplicate(docs).collect())
    assert written == [400 * minhash_dedup.N_BANDS]
