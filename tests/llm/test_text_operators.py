"""Operators on documents against plain versions, over small made-up texts with odd rows among them."""

import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplens.llm import decontamination, jaccard_join, licences, lm_scoring, packing, quality_model, quality_rules, tokens

COLUMNS = "doc_id long, text string, lang string, source string, score string, n_words string"
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu") for b in ("n", "r", "st", "lé", "m", "x", "t.")]


def sentence(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies at and around the threshold, a shared passage, a long text, empty and null ones."""
    base, shared = sentence(1, 120), sentence(2, 40)
    near = [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in (30, 60, 90)]
    far = [" ".join("odd" if k % 9 == 0 else w for k, w in enumerate(base))]
    small = ["a b c d e f g h", "a b c d e f g h i", "a b c d", "A B c  d", "a b c d e f g x"]
    common = [" ".join(shared + sentence(100 + k, 30 + k)) for k in range(12)]
    long = [" ".join(sentence(3, 30_000))]
    odd = [None, "", " \n\t ", "\x0b", "one", "# * $ | <b>", "one\n\none\none", "ü" * 50]
    found = [" ".join(base), " ".join(base), *near, *far, *small, *common, *long, *odd]
    rows = list(enumerate(found))
    return [*rows, rows[3], (None, "a row without an id")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last two columns clash with names that operators add.
    return spark.createDataFrame([(i, t, ["en", "de", None][k % 3], ["s1", "s1", "s2", None][(i or 0) % 4], "x", "y")
                                  for k, (i, t) in enumerate(texts)], COLUMNS).repartition(3)


def plain_words(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_equal_brute_force(docs, texts):
    def shingles(text):
        w = plain_words(text)
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    with_id = [(i, shingles(t)) for i, t in texts if i is not None]
    root = {i: i for i, _ in with_id}
    for _ in with_id:
        for i, a in with_id:
            for j, b in with_id:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = [tuple(r) for r in jaccard_join.near_duplicate_components(docs).collect() if r.doc_id is not None]
    assert sorted(got) == sorted((i, len(s), root[i]) for i, s in with_id)


@pytest.mark.parametrize("n", [0, 1, 5, 3000])
def test_packed_sets_round_trip(n):
    shingles = np.unique(np.random.default_rng(n).integers(0, 1 << 64, n, dtype=np.uint64))
    assert np.array_equal(jaccard_join.unpack_set(jaccard_join.pack_set(shingles)), shingles)


@pytest.mark.parametrize("seed", range(30))
def test_linked_sets_share_a_signature(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 400))
    a = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
    costs = rng.integers(0, 200, jaccard_join.COST_CELLS).astype(np.uint8)
    for _ in range(10):
        kept = a[rng.random(len(a)) > rng.random() / 4]
        b = np.unique(np.append(kept, rng.integers(0, 1 << 63, int(rng.integers(0, n // 6 + 2)), dtype=np.uint64)))
        shared = len(np.intersect1d(a, b))
        if len(b) and 100 * shared >= 75 * (len(a) + len(b) - shared) and not np.array_equal(a, b):
            one, other = (set(jaccard_join.segment_signatures(x, costs).tolist()) for x in (a, b))
            assert one & other


def test_sets_are_made_a_portion_at_a_time():
    # Made-up documents; a batch from Spark holds up to 10,000, of any length.
    texts = [" ".join(sentence(k, 12)) for k in range(1300)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1300)), pa.array(texts)], ["id", "text"])
    rows = [b for b in jaccard_join._summaries(iter([batch]), 5) if b.column("block").null_count]
    assert [b.num_rows for b in rows] == [512, 512, 276]
    costs = SimpleNamespace(value=np.zeros(jaccard_join.COST_CELLS, np.uint8))
    index = list(jaccard_join._index(iter([batch.select(["text"])]), 5, costs))
    assert len(index) == 3
    found = {name for b in index for name in b.column("name").to_pylist()}
    assert found == {jaccard_join.set_name(jaccard_join.shingle_set(t)) for t in texts}


@pytest.mark.parametrize("sizes", [(300, 300), (2000, 2000), (1500, 2000), (5000, 7000)])
def test_sketches_bound_the_difference_of_large_sets(sizes):
    rng = np.random.default_rng(sum(sizes))
    pool = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    for shared in (0, min(sizes) // 2, min(sizes) - 20):
        a, b = np.sort(pool[:sizes[0]]), np.sort(pool[sizes[0] - shared:sizes[0] - shared + sizes[1]])
        differing = sum(sizes) - 2 * shared
        bits = jaccard_join.differing_bits(jaccard_join.sketch(a), jaccard_join.sketch(b))
        assert bits <= differing
        assert (bits * 175 > sum(sizes) * 25) == (shared < min(sizes) - 20 or sizes[0] * 100 < sizes[1] * 75)


def test_sets_sharing_many_buckets_meet_once(spark):
    """Thirty sets without a link share most of forty buckets, and each has some with one other set."""
    rng = np.random.default_rng(5)
    held = [(b, n) for b in range(40) for n in range(30) if b == 0 or rng.random() < 0.9]
    held += [(100 + n // 2, n) for n in range(30)]
    buckets = spark.createDataFrame([(b, n, n) for b, n in held], "signature long, name long, root long")
    classes = spark.range(30).selectExpr("id as name", "id", "100L as n_shingles", *(f"0L as bits{i}" for i in range(8)),
                                         "cast(null as binary) as sketch")
    pairs = [tuple(r) for r in jaccard_join._unmet_pairs(buckets, classes).collect()]
    assert set(pairs) == {(a, b) for b in range(30) for a in range(b)}
    assert len(pairs) < 1.1 * len(set(pairs))


@pytest.mark.parametrize("pass_bytes", [1 << 20, 60])
def test_benchmark_passages_equal_brute_force(spark, docs, texts, pass_bytes):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, " ".join(sentence(2, 20))), (2, "One"), (3, None), (4, ""), (5, " ".join(sentence(1, 50)[10:40])), (5, "b c")]
    got = {}
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"),
                                          max_pass_bytes=pass_bytes)
    assert set(docs.columns) < set(found.columns)
    for r in found.collect():
        hit = {k for s in r.benchmark_hits.spans for k in range(s.first, s.end)}
        got[r.doc_id] = (r.benchmark_hits.n_words, hit, r.benchmark_hits.item_ids)
    for i, text in texts:
        w, hit, ids = words(text), set(), set()
        for item, t in items:
            v = words(t)
            size = min(13, len(v))
            tests = {tuple(v[k:k + size]) for k in range(len(v) - size + 1)} if v else set()
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in tests:
                    hit |= set(range(k, k + size))
                    ids.add(item)
        assert got[i] == (len(w), hit, sorted(ids))


def test_quality_measures_equal_plain_counts(docs, texts):
    got = {r.doc_id: r for r in quality_rules.judge(quality_rules.measure(docs)).collect()}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        again = {j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in (k, k + 1, k + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or 2 * len(again) > len(w)) and not (r.kept and r.base_failed)


def test_sketches_merge_to_the_same_cutoffs(docs):
    measured = quality_rules.measure(docs).cache()
    whole = quality_rules.sketches(measured)
    parts = quality_rules.sketches(measured.where("doc_id % 2 = 0")).union(quality_rules.sketches(measured.where("doc_id % 2 = 1 or doc_id is null")))
    rows = lambda df: sorted(map(repr, quality_rules.cutoffs(df).collect()))
    assert rows(whole) == rows(parts)


def test_junk_does_not_set_its_own_cutoff(spark):
    # Made-up measures: a group of two junk documents, and one with a third of junk.
    rows = [(k, "en", "good", 0) for k in range(200)] + [(k, "de", "tiny", 100) for k in range(200, 202)]
    rows += [(k, "en", "mixed", 100 if k % 3 == 0 else 0) for k in range(300, 360)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_symbols long").selectExpr(
        "*", "100L n_words", "500L word_chars", "0L n_dup_lines", "0L n_repeat_words", "10L n_lines")
    assert all(r.kept == (r.n_symbols == 0) for r in quality_rules.judge(measured).collect())


def test_language_model_base_is_exact_and_probabilities_add_up(docs, texts, monkeypatch):
    from pyspark.sql import functions as F

    results = []
    for frequent, pass_bytes in ((1_000_000, 1 << 20), (10, 1)):
        monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent)
        monkeypatch.setattr(lm_scoring, "MAX_PASS_BYTES", pass_bytes)
        results.append(lm_scoring.score_documents(docs, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))).collect())
    tokens = {i: [*plain_words(t), None] for i, t in texts}
    train = Counter(w for i, t in texts if i is None or i % 5 for w in [*plain_words(t), None])
    total, distinct = sum(train.values()), len(train)
    for rows in results:
        assert len(rows) == len(texts)
        for r in rows:
            base = sum(np.log10((train[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (
                len(tokens[r.doc_id]), sum(train[w] > 0 for w in tokens[r.doc_id]), total)
            assert r.base_score == pytest.approx(base) and r.score < 0


def test_count_filter_never_reads_less_than_it_holds():
    keys = lm_scoring.mix(np.arange(1, 5001, dtype=np.uint64))
    counts = np.random.default_rng(1).geometric(0.02, 5000)
    low, high = keys >> np.uint64(63) == 0, keys >> np.uint64(63) == 1
    parts = [lm_scoring.build_part(keys[x], counts[x]).tobytes() for x in (low, high)]
    found = lm_scoring.CountFilter(enumerate(parts), sum(map(len, parts)), 1)
    steps = found.steps(keys)
    assert (steps >= lm_scoring.steps_of(counts)).all()
    assert (steps == lm_scoring.steps_of(counts)).mean() > 0.9
    assert (found.steps(lm_scoring.mix(np.arange(10_000, 20_000, dtype=np.uint64))) == 0).mean() > 0.9


def test_texts_scored_together_look_up_each_word_and_pair_once():
    texts = ["a b a b c a b", "b a b a", "a b a b c a b", None, "", "unseen b a", " ".join(sentence(5, 300))]
    trained = [lm_scoring._tokens(t) for t in texts[:5]]
    words, counts = np.unique(np.concatenate(trained), return_counts=True)
    pairs, pair_counts = np.unique(np.concatenate([lm_scoring._pairs(t) for t in trained]), return_counts=True)
    part = lm_scoring.build_part(np.concatenate((words, pairs)), np.concatenate((counts, pair_counts))).tobytes()
    held = lm_scoring.CountFilter([(0, part)], len(part), 1)
    held.sizes[1], held.starts[1] = held.sizes[0], held.starts[0]
    asked = []
    probe = SimpleNamespace(steps=lambda keys: (asked.append(keys), held.steps(keys))[1])
    frequent = counts > 2
    model = lm_scoring.Model(int(counts.sum()), len(words), words[frequent], counts[frequent], probe)

    def score(chosen):
        rows = pa.RecordBatch.from_pydict({"id": pa.array([7] * len(chosen)), "held_out": pa.array([False] * len(chosen)),
                                           "text": pa.array(chosen, pa.string()), "steps": pa.nulls(len(chosen), pa.binary())})
        return lm_scoring._score_chunk(rows, [lm_scoring._tokens(t) for t in chosen], 0, model, 5, True).to_pylist()

    together = score(texts)
    assert len(asked) == 2 and all(len(np.unique(keys)) == len(keys) for keys in asked)
    for row, text in zip(together, texts):
        alone = score([text])[0]
        assert [row[c] for c in ("id", "n_tokens", "n_known", "rare")] == [alone[c] for c in ("id", "n_tokens", "n_known", "rare")]
        assert (row["base"], row["score"]) == pytest.approx((alone["base"], alone["score"]))


def test_classifier_separates_held_out_texts(spark, docs):
    good = [(k, " ".join(sentence(k, 80)), 1) for k in range(60)]
    bad = [(k, " ".join(w + "$$$" for w in sentence(k, 80)), 0) for k in range(60, 120)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    labels = rows.select("doc_id", "quality").where(~quality_model.held_out()).union(
        spark.createDataFrame([(None, 1), (3, None), (5, 7)], "doc_id long, quality int"))
    model = quality_model.train(rows.drop("quality"), labels)
    scored = quality_model.score(rows, model).where(quality_model.held_out()).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored) and len(scored) > 20
    assert all(0 <= r.score <= 1 for r in quality_model.score(docs, model).collect())
    assert quality_model.train(rows.drop("quality"), labels.where("quality = 1")) is None


def test_packing_fills_sequences_without_conflicts(docs, texts):
    rows = packing.pack_documents(docs, packing.text_length(), packing.text_cluster(), capacity=256, group_rows=10).collect()
    about = {i: (s, c) for i, s, c in docs.select("doc_id", "source", packing.text_cluster()).collect()}
    lengths = Counter()
    for i, text in texts:
        lengths[i] += len(plain_words(text)) + 1
    packed = Counter()
    held: dict[int, list] = {}
    for r in rows:
        packed[r.doc_id] += r.length
        held.setdefault(r.sequence_id, []).append(r)
    assert packed == lengths
    for pieces in held.values():
        pieces.sort(key=lambda r: r.offset)
        assert all(a.offset + a.length == b.offset for a, b in zip(pieces, pieces[1:]))
        assert pieces[0].offset == 0 and pieces[-1].offset + pieces[-1].length <= 256
        sources = [about[r.doc_id][0] for r in pieces]
        clusters = [about[r.doc_id][1] for r in pieces if about[r.doc_id][1] is not None]
        assert len(set(sources)) == len(sources) and len(set(clusters)) == len(clusters)


def test_packed_table_counts_tokens_and_parts_near_copies(spark, tmp_path):
    # Made-up documents: near copies under different sources.
    base = sentence(7, 150)
    rows = [(k, " ".join(base[:9 * k] + ["new"] + base[9 * k + 1:]), f"s{k}") for k in range(8)] + [(8, None, "s8")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = packing.packed_documents(spark, str(tmp_path)).collect()
    plain = Tokenizer.from_file(tokens.tokenizer_path())
    assert {r.doc_id: r.length for r in packed} == {
        i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t, _ in rows}
    assert len({r.sequence_id for r in packed if r.doc_id < 8}) == 8


def test_licence_notices_are_found(spark):
    # Made-up documents around the usual wording of notices.
    rows = [(1, "Some text.\nReleased under the MIT  license\nMore."), (2, "licensed under the\nApache License, version 2.0!"),
            (3, "The licence of poets is not a licence at all."), (4, None), (5, "")]
    got = {r.doc_id: [m.licence for m in r.licences]
           for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: []}


@pytest.mark.parametrize("text, names", [
    ("Copyright 2020 Jane Doe. Released under the MIT License.", ["MIT"]),
    ("We wrote this for fun, and it is licensed under the Apache License, Version 2.0, as all our work.", ["Apache-2.0"]),
    ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
    ("The MIT License (MIT)", ["MIT"]),
    ("Licensed under Apache 2.0.", ["Apache-2.0"]),
    ("BSD 3-Clause License", ["BSD-3-Clause"]),
    ("BSD 2-Clause License", ["BSD-2-Clause"]),
    ("This is not released under the MIT License.", []),
    ("It isn't licensed under the Apache License, Version 2.0.", []),
    *((licences.known_templates()[name][3], [name]) for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")),
    *((" ".join(texts[-2].split()), [name]) for name, texts in licences.known_templates().items() if len(texts[-2]) > 600),
])
def test_licences_are_told_apart_wherever_they_stand(text, names):
    # Made-up surroundings of real licence wording.
    scan = licences.LicenceScan(licences.known_templates())
    assert [m["licence"] for m in scan.scan(f"Some words before. {text} And some more.")] == names


def test_empty_tables(docs):
    from pyspark.sql import functions as F

    none = docs.where("false")
    assert jaccard_join.near_duplicate_components(none).count() == 0
    assert lm_scoring.score_documents(none, F.lit(False)).count() == 0
    assert quality_rules.judge(quality_rules.measure(none)).count() == 0
    assert packing.pack_documents(none, packing.text_length(), packing.text_cluster()).count() == 0
    assert decontamination.find_passages(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
