"""Near-duplicate removal by MinHash: bands of universal hash minima, signature checks, exact confirmation.

Every distinct set of shingles gets 512 minima.  Eight of them in a row make a
band, and sets that agree in a band meet in its bucket: two sets at the
threshold miss each other in all 64 bands with odds below 1 in 10**8.  One bit
of each minimum stays as a signature, whose differing bits tell most unlike sets
apart, and parities of the shingles give an exact bound on their difference;
what passes is confirmed on the full sets.

A bucket is never expanded into all pairs.  Its members are first compared with
one of them.  Members that are then outside the bucket's largest component are
compared with the others, if they are few; if they are many, they share a common
passage rather than a common text, and the bucket is split by each later band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.jaccard_join import (
    PARITY_BITS, can_link, parity, placed_documents, set_name, shingle_set, sketch, verified_pairs,
)
from shoplens.llm.words import mix
from shoplens.sources.interim import keep

SHINGLE_WORDS = 5
THRESHOLD = 85
N_BANDS, BAND_ROWS = 64, 8
N_HASHES = N_BANDS * BAND_ROWS
# Members outside a bucket's largest component that are compared with all others.  Splitting a bucket by each later band
# writes up to 63 rows for every member instead, each as dear as dozens of comparisons, and pays only beyond that.
FEW = 2048
# Differing signature bits up to which two sets may reach the threshold: the expected number and six deviations.
_CHANCE = (1 - THRESHOLD / 100) / 2
MOST_BITS = int(N_HASHES * _CHANCE + 6 * (N_HASHES * _CHANCE * (1 - _CHANCE)) ** 0.5)
_SIGNATURE = [f"sig{i}" for i in range(N_HASHES // 64)]
_CHECKS = [*_SIGNATURE, *PARITY_BITS]
_COLUMNS = 128

# The universal hashes x -> (a * x + b) mod 2**32, a odd, from a fixed sequence.
_DRAWN = mix(np.arange(1, 2 * N_HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_A, _B = _DRAWN[:N_HASHES] | np.uint32(1), _DRAWN[N_HASHES:]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value that each hash gives to any shingle of a set."""
    values = mix(shingles).astype(np.uint32)
    low = np.full(N_HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(values), _COLUMNS):
        hashed = values[at:at + _COLUMNS, None] * _A
        hashed += _B
        np.minimum(low, hashed.min(axis=0), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """A 64-bit name for each band of minima; different bands never share one but by chance."""
    rows = low.reshape(N_BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(N_BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(BAND_ROWS) + rows[:, k])
    return keys.view(np.int64)


def signature(low: np.ndarray) -> np.ndarray:
    """One well-mixed bit of each minimum, in 64-bit words."""
    return np.packbits((low * np.uint32(0x9E3779B1) >> np.uint32(31)).astype(np.uint8)).view(np.int64)


def _summaries(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A row per document; the first of equal ones in a task has the bands, signature and parities of its set."""
    seen: set[int] = set()
    for batch in batches:
        names, sizes, checks, sketches, bands = [], [], [], [], []
        for text in batch.column(1).to_pylist():
            shingles = shingle_set(text, size)
            names.append(set_name(shingles))
            sizes.append(len(shingles))
            new = len(shingles) > 0 and names[-1] not in seen
            if new:
                seen.add(names[-1])
                low = minima(shingles)
            checks.append([*signature(low).tolist(), *parity(shingles).tolist()] if new else [None] * len(_CHECKS))
            sketches.append(sketch(shingles) if new else None)
            bands.append(band_keys(low) if new else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
             pa.array(sketches, pa.binary()), *(pa.array([c[k] for c in checks], pa.int64()) for k in range(len(_CHECKS)))],
            ["id", "n_shingles", "name", "bands", "sketch", *_CHECKS])


def _may_link() -> F.Column:
    """Whether the sizes, signatures and parities of sets x and y allow the threshold."""
    differing = sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in _SIGNATURE), F.lit(0))
    return can_link("x", "y", THRESHOLD) & (differing <= MOST_BITS)


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) of set names that may link."""
    sets = classes.select("name", "n_shingles", *_CHECKS)
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.name")).join(sets.alias("y"), F.col("b") == F.col("y.name"))
            .where(_may_link()).select("a", "b"))


def _rest_pairs(entries: DataFrame, roots: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of sets that may link and share a bucket but no component yet, for buckets (key, band, name) of any size."""
    found = []
    while True:
        placed = keep(entries.join(roots, F.col("name") == F.col("node"), "left").select(
            "key", "band", "name", F.coalesce("root", "name").alias("root")))
        parts = placed.groupBy("key", "root").agg(F.count("*").alias("n"))
        buckets = parts.groupBy("key").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n")).select(
            "key", F.col("main.root").alias("main"), (F.col("n") - F.col("main.n")).alias("others")).where("others > 0")
        mixed = keep(placed.join(buckets, "key"))
        last = F.col("band") == N_BANDS - 1
        few = keep(mixed.where((F.col("others") <= FEW) | last).select("key", "name", "root", "main").join(
            classes.select("name", "n_shingles", *_CHECKS), "name"))
        found.append(few.where("root != main").alias("x").join(few.alias("y"), F.col("x.key") == F.col("y.key"))
                     .where(F.expr("x.root != y.root and (y.root = y.main or y.name < x.name)") & _may_link())
                     .select(F.least("x.name", "y.name").alias("a"), F.greatest("x.name", "y.name").alias("b")).distinct())
        many = mixed.where((F.col("others") > FEW) & ~last).select("key", "band", "name")
        if many.isEmpty():
            break
        finer = many.join(classes.select("name", "bands"), "name").select(
            "key", "band", "name", F.posexplode("bands").alias("next", "value")).where("next > band")
        entries = _shared(finer.select(F.xxhash64("key", "value").alias("key"), F.col("next").alias("band"), "name"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.distinct()


def _shared(entries: DataFrame) -> DataFrame:
    """The entries of buckets with at least two sets, with ``pivot``, the smallest set there."""
    entries = keep(entries)
    shared = entries.groupBy("key").agg(F.min("name").alias("pivot"), F.max("name").alias("last")).where("pivot < last")
    return keep(entries.join(shared.drop("last"), "key"))


def deduplicate(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents linked, directly or through others, by a Jaccard similarity of 0.85 or more; keep one of each group.

    A document's set holds its distinct shingles of ``shingle_words`` words; a
    shorter text is one shingle.  Returns one row per input row: the id,
    ``n_shingles``, ``component_id``, the smallest id reachable by links, and
    ``kept``, whether that is the row's own.

    A text that is null or has no words links with nothing and is kept.  Rows
    repeating an id stay separate rows.  A row without an id gets the component
    of its text and is not kept, unless no row with an id is in it.  Other
    columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = keep(texts.mapInArrow(
        partial(_summaries, size=shingle_words),
        "id long, n_shingles long, name long, bands array<long>, sketch binary, " + ", ".join(f"{c} long" for c in _CHECKS)))
    classes = keep(rows.where("n_shingles > 0").groupBy("name").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.max("bands").alias("bands"),
        F.max("sketch").alias("sketch"), *(F.max(c).alias(c) for c in _CHECKS)))

    buckets = _shared(classes.select("name", F.posexplode("bands").alias("band", "key")).select("key", "band", "name"))
    stars = keep(_likely(buckets.where("name != pivot").select(F.col("pivot").alias("a"), F.col("name").alias("b")).distinct(),
                         classes))
    links = verified_pairs(texts, classes, stars, shingle_words, THRESHOLD)
    rest = _rest_pairs(buckets.drop("pivot"), keep(connected_components(links)), classes).join(stars, ["a", "b"], "left_anti")
    links = links.union(verified_pairs(texts, classes, rest, shingle_words, THRESHOLD))
    return placed_documents(rows, classes, links).select(
        F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def deduplicated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table under ``base``, and which document of each stays."""
    return deduplicate(spark.read.parquet(f"{base}/documents.parquet"))
