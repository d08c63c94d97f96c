"""Language-model scores of documents from word-pair counts in a log-frequency Bloom filter.

Counts of words and word pairs are rounded down to steps of a geometric scale,
and the filter holds one member for each step that a count reaches.  Asking for
step after step until one is missing reads a count back, so the filter needs a
few bits per pair and no keys.  Probabilities mix the pair's share of its first
word's count with the second word's share of the corpus.

Words are compared by 64-bit hashes.  Counts travel as arrays, one row for each
task and slice of the hash range, and every slice is added up and turned into
its part of the filter on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.store import keep
from shoplens.llm.words import encode, mix, windows, word_hashes

START, END = np.uint64(1), np.uint64(2)
PROBES = 5
BITS_PER_MEMBER = 8
STEP = 2 ** 0.5
# Weight of the corpus-wide word shares, in occurrences of the first word.
SMOOTHING = 200.0
# Counts of the most frequent words go to the workers exactly; there are at most this many.
FREQUENT_WORDS = 1_000_000
# Filter sent to the workers at once; a larger one is probed in several passes over the texts.
MAX_PASS_BYTES = 128 << 20
# What the driver fetches of the filter at a time.
FETCH_BYTES = 8 << 20
SLICE_TEXT_BYTES = 4 << 20
_FLUSH = 1 << 22
_CHUNK_TOKENS = 1 << 19


def _tokens(text: str | None) -> np.ndarray:
    return np.append(word_hashes(encode(text)), END)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return windows(np.append(START, tokens), 2)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first, dtype=counts.dtype) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of this task's words (kind 1) and word pairs (kind 2), cut by the top bits of their hashes."""
    held: list[np.ndarray] = []
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for kind, keys_of in ((1, np.asarray), (2, _pairs)):
            keys, counts = np.unique(np.concatenate([keys_of(t) for t in held]), return_counts=True)
            counts = counts.astype(np.uint32)
            cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(1, 1 << bits, dtype=np.uint64))
            rows = [(k, x, n) for k, (x, n) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))) if len(x)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([kind] * len(rows), pa.int64()),
                 pa.array([r[1].tobytes() for r in rows]), pa.array([r[2].tobytes() for r in rows])],
                ["slice", "kind", "keys", "counts"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            held.append(_tokens(text))
            size += len(held[-1])
            if size > _FLUSH:
                yield from flush()
                held, size = [], 0
    if held:
        yield from flush()


def steps_of(counts: np.ndarray) -> np.ndarray:
    """How many steps of the scale 1, STEP, STEP**2, ... each positive count reaches."""
    return (np.floor(np.log(counts) / np.log(STEP) + 1e-9) + 1).astype(np.int64)


def _places(keys: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """For each (key, step): where its first probe looks, and how far the next one is, modulo the part's size."""
    first = mix(keys + mix(np.array([step], np.uint64)))
    return first, mix(first) | np.uint64(1)


def build_part(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter's bits for some keys, as bytes."""
    reached = steps_of(counts)
    size = max(64, int(reached.sum()) * BITS_PER_MEMBER // 8 * 8)
    bits = np.zeros(size, bool)
    for step in range(1, int(reached.max(initial=0)) + 1):
        place, stride = _places(keys[reached >= step], step)
        for _ in range(PROBES):
            bits[(place % np.uint64(size)).astype(np.int64)] = True
            place = place + stride
    return np.packbits(bits)


class CountFilter:
    """Some slices of the filter, ready to be probed."""

    def __init__(self, parts: Iterable[tuple[int, bytes]], size: int, bits: int):
        """``parts`` are taken one by one, so that ``size``, the bytes of all of them, are held only once."""
        self.bits = bits
        self.sizes = np.zeros(1 << bits, np.uint64)
        self.starts = np.zeros(1 << bits, np.int64)
        self.data = np.empty(size, np.uint8)
        at = 0
        for k, part in parts:
            self.starts[k], self.sizes[k] = at * 8, len(part) * 8
            self.data[at:at + len(part)] = np.frombuffer(part, np.uint8)
            at += len(part)

    def steps(self, keys: np.ndarray) -> np.ndarray:
        """The steps that each key's count reaches, as far as these slices tell; 0 for unknown keys."""
        found = np.zeros(len(keys), np.uint8)
        part = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        left = np.flatnonzero(self.sizes[part])
        step = 1
        while len(left) and step < 255:
            place, stride = _places(keys[left], step)
            for _ in range(PROBES):
                bit = (place % self.sizes[part[left]]).astype(np.int64) + self.starts[part[left]]
                held = self.data[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 == 1
                left, place, stride = left[held], (place + stride)[held], stride[held]
            found[left] = step
            step += 1
        return found


def _merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One slice: exact word counts, and the filter part for its words and pairs."""
    held: dict[int, list] = {1: [], 2: []}
    for frame in parts:
        for kind, keys, counts in zip(frame["kind"], frame["keys"], frame["counts"]):
            held[kind].append((np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32)))
    both = {kind: add_up(np.concatenate([np.empty(0, np.uint64), *(k for k, _ in rows)]),
                         np.concatenate([np.empty(0, np.int64), *(c for _, c in rows)])) for kind, rows in held.items()}
    (words, n), (pairs, m) = both[1], both[2]
    part = build_part(np.concatenate((words, pairs)), np.concatenate((n, m)))
    yield pd.DataFrame({"slice": [key[0]], "words": [words.tobytes()], "counts": [n.astype(np.int64).tobytes()],
                        "bytes": [len(part)], "part": [part.tobytes()]})


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(words, np.int64)), pa.array(np.frombuffer(counts, np.int64))],
                                             ["word", "n"])


def _frequent(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The words of each slice that occur at least ``least`` times, with their counts."""
    for batch in batches:
        rows = [(np.frombuffer(words, np.uint64), np.frombuffer(counts, np.int64)) for words, counts in
                zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array([words[counts >= least].tobytes() for words, counts in rows], pa.binary()),
                                          pa.array([counts[counts >= least].tobytes() for _, counts in rows], pa.binary())],
                                         ["words", "counts"])


class Model:
    """What the workers need: totals, exact counts of frequent words and a share of the filter."""

    def __init__(self, tokens: int, distinct: int, words: np.ndarray, counts: np.ndarray, part: CountFilter):
        self.tokens, self.distinct, self.words, self.counts, self.filter = tokens, distinct, words, counts, part

    def exact(self, keys: np.ndarray) -> np.ndarray:
        """Counts of frequent words; 0 for all others."""
        if not len(self.words):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, self.counts[at], 0)

    def share(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))

    def log_probabilities(self, exact: np.ndarray, word_steps: np.ndarray, pair_steps: np.ndarray, first: np.ndarray,
                          n_docs: int) -> np.ndarray:
        """log10 of each token's probability after the one before; ``first`` are the places where texts start.

        Rounded counts are taken so that the shares of all next words never exceed 1.
        """
        low = np.where(exact > 0, exact, np.where(word_steps > 0, np.ceil(STEP ** (word_steps - 1.0) - 1e-9), 0))
        high = np.where(exact > 0, exact, np.where(word_steps > 0, np.floor(STEP ** word_steps.astype(float)), 0))
        pair = np.where(pair_steps > 0, np.ceil(STEP ** (pair_steps - 1.0) - 1e-9), 0)
        before = np.roll(high, 1)
        before[first] = n_docs
        return np.log10((pair + SMOOTHING * self.share(low)) / (np.maximum(before, pair) + SMOOTHING))


def _score(batches: Iterator[pa.RecordBatch], model, n_docs: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Probe this pass's share of the filter; the last pass turns what all have found into scores."""
    model, number = model.value, TaskContext.get().partitionId() << 33
    for whole in batches:
        done = 0
        while done < len(whole):
            tokens, size = [], 0
            for text in whole.column("text")[done:]:
                tokens.append(_tokens(text.as_py()))
                size += len(tokens[-1])
                if size >= _CHUNK_TOKENS:
                    break
            batch = whole.slice(done, len(tokens))
            done += len(tokens)
            yield _score_chunk(batch, tokens, number, model, n_docs, last)
            number += len(tokens)


def _score_chunk(batch: pa.RecordBatch, tokens: list[np.ndarray], number: int, model: Model, n_docs: int,
                 last: bool) -> pa.RecordBatch:
    pairs = np.concatenate([_pairs(t) for t in tokens])
    lengths = np.array([len(t) for t in tokens])
    first = np.cumsum(lengths) - lengths
    tokens = np.concatenate(tokens)
    # Each distinct word and pair is looked up once; the most frequent ones take the most probes.
    words, places = np.unique(tokens, return_inverse=True)
    exact = model.exact(words)
    word_steps = np.zeros(len(words), np.uint8)
    word_steps[exact == 0] = model.filter.steps(words[exact == 0])
    exact, word_steps = exact[places], word_steps[places]
    rare = exact == 0
    pairs, places = np.unique(pairs, return_inverse=True)
    steps = np.stack((word_steps, model.filter.steps(pairs)[places]))
    if batch.column("steps").null_count < len(batch):
        earlier = np.frombuffer(b"".join(batch.column("steps").to_pylist()), np.uint8)
        ends = np.cumsum(2 * lengths)
        for a, n, end in zip(first, lengths, ends):
            steps[:, a:a + n] = np.maximum(steps[:, a:a + n], earlier[end - 2 * n:end].reshape(2, n))
    cuts = np.append(first, len(tokens))
    none = pa.nulls(len(batch))
    found = {"id": batch.column("id"), "held_out": batch.column("held_out"),
             "row": pa.array(np.arange(number, number + len(batch)))}
    if not last:
        found |= {"text": batch.column("text"), "n_tokens": none.cast(pa.int64()), "n_known": none.cast(pa.int64()),
                  "base": none.cast(pa.float64()), "score": none.cast(pa.float64()), "rare": none.cast(pa.list_(pa.int64())),
                  "steps": pa.array([steps[:, a:b].tobytes() for a, b in zip(cuts, cuts[1:])])}
    else:
        base = np.where(rare, 0.0, np.log10(model.share(exact)))
        score = model.log_probabilities(exact, *steps, first, n_docs)
        ends = np.append(0, np.cumsum(rare))[cuts].astype(np.int32)
        found |= {"text": none.cast(pa.string()), "n_tokens": pa.array(lengths), "n_known": pa.array(lengths - np.diff(ends)),
                  "base": pa.array(np.add.reduceat(base, first)), "score": pa.array(np.add.reduceat(score, first)),
                  "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[rare].view(np.int64))),
                  "steps": none.cast(pa.binary())}
    return pa.RecordBatch.from_pydict(found)


def score_documents(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts with a word-pair model learnt from the rows that are not ``held_out``.

    A text's tokens are its words and one end mark.  Returns per input row the
    id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by exact single-word
    counts, with a tenth added to each) and ``score``, that of the model.

    A null text is an empty one and has only its end mark.  Rows repeating an
    id, or without one, are scored like any other.  Without training rows every
    token is unknown.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), held_out.alias("held_out"),
                        F.col(text_column).cast("string").alias("text"))
    train = texts.where("not held_out")
    n_docs, size = train.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    bits = max(1, (size // SLICE_TEXT_BYTES).bit_length())
    slices = keep(train.select("text").mapInArrow(partial(_count, bits=bits), "slice long, kind long, keys binary, counts binary")
                  .groupBy("slice").applyInPandas(_merge, "slice long, words binary, counts binary, bytes long, part binary"))
    words = keep(slices.select("words", "counts").mapInArrow(_word_rows, "word long, n long"))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # The lowest count above which at most FREQUENT_WORDS words lie.
    least, above = 1, 0
    for row in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        above += row["count"]
        if above > FREQUENT_WORDS:
            least = row["n"] + 1
            break
    # They come as arrays; a row for each would take many times the memory.
    frequent = slices.select("words", "counts").mapInArrow(
        partial(_frequent, least=least), "words binary, counts binary").collect()
    keys = np.frombuffer(b"".join(r["words"] for r in frequent), np.uint64)
    order = np.argsort(keys)
    keys, counts = keys[order], np.frombuffer(b"".join(r["counts"] for r in frequent), np.int64)[order]
    del frequent

    passes: list[dict[int, int]] = [{}]
    for row in slices.select("slice", "bytes").orderBy("slice").toLocalIterator():
        if passes[-1] and sum(passes[-1].values()) + row["bytes"] > MAX_PASS_BYTES:
            passes.append({})
        passes[-1][row["slice"]] = row["bytes"]
    rows = texts.withColumn("steps", F.lit(None).cast("binary"))
    for k, chosen in enumerate(passes):
        # Fetched in portions of a few MB, as each is held several times on its way.
        fetches = 1 + sum(chosen.values()) // FETCH_BYTES
        parts = (slices.where(F.col("slice").isin(list(chosen))).select("slice", "part")
                 .repartition(fetches, "slice").toLocalIterator())
        model = spark.sparkContext.broadcast(
            Model(tokens, distinct, keys, counts, CountFilter(parts, sum(chosen.values()), bits)))
        rows = keep(rows.select("id", "held_out", "text", "steps").mapInArrow(
            partial(_score, model=model, n_docs=n_docs, last=k == len(passes) - 1),
            "id long, held_out boolean, row long, text string, n_tokens long, n_known long, base double, score double, "
            "rare array<long>, steps binary"))
        model.destroy()

    # Counts of rarer words come by a join.
    rare = (rows.select("row", F.explode("rare").alias("word")).join(words.where(F.col("n") < least), "word", "left")
            .groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(
                (F.coalesce("n", F.lit(0)) + 0.1) / (tokens + 0.1 * (distinct + 1)))).alias("more")))
    return rows.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")


def document_log_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Scores for every row of the ``documents`` table; a tenth of the ids is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_documents(spark.read.parquet(f"{base}/documents.parquet"), held_out)
