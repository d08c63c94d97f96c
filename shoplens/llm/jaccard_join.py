"""Near-duplicate documents by an exact Jaccard join over word shingles.

Two sets that reach the similarity threshold differ in a bounded number of
members.  Each size band cuts the universe of shingles into segments, so a set
becomes one sub-set per segment, and a difference spoils at most one segment
each.  With ``h`` differences allowed, two linked sets therefore agree on all
but ``h`` segments, and share one of the ``h + 1`` segments that either of them
ranks first, as long as both rank by the same order.  That order is by cost:
segments whose rarest shingle is rarest in the corpus come first, which spends
the tolerance on passages that many documents share.  Sets so small that only
one difference is possible use a single segment and its one-deletion
neighbourhood instead, as their segments would hold a shingle or two.

Candidates sharing a segment are never expanded into all pairs.  Each is first
compared with one member of its bucket; only members left in different
components then meet, in the largest bucket they share, behind exact bounds on
size and on differing bits of two small parity bitmaps.  Large sets have a
larger bitmap besides.  Whatever passes is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.store import keep
from shoplens.llm.words import encode, mix, windows, word_hashes
from shoplens.operators.common import bounded_broadcast

SHINGLE_WORDS = 5
THRESHOLD = 75
COST_CELLS = 1 << 20
_BLOCK = 1 << 14
# Documents whose sets a task holds at a time.
_PORTION = 512
PARITY_BITS = [f"bits{i}" for i in range(8)]
_SEGMENTS_PER_SHINGLE = 0.6
# Buckets by which two sets know where they have met; beyond them, a pair may come up more than once.
_LARGEST = 8


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingle hashes of a whole text; empty without words."""
    return np.unique(windows(word_hashes(encode(text)), size))


def parity(shingles: np.ndarray) -> np.ndarray:
    """512 bits, each the parity of the shingles that fall on it.

    Every differing shingle flips one bit, so two sets differ in at least as
    many shingles as their bitmaps differ in bits.
    """
    cells = np.bincount(((shingles >> np.uint64(20)) % np.uint64(512)).astype(np.int64), minlength=512)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def sketch(shingles: np.ndarray) -> bytes | None:
    """Parities as above, on at least two bits for each shingle; none for a set that the 512 bits describe as well."""
    if len(shingles) <= 256:
        return None
    size = 1 << (2 * len(shingles) - 1).bit_length()
    cells = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits((cells & 1).astype(np.uint8), bitorder="little").tobytes()


def differing_bits(a: bytes | None, b: bytes | None) -> int:
    """How many shingles two sets differ in at least, by their sketches."""
    if not a or not b:
        return 0
    x, y = (np.frombuffer(s, np.uint8).reshape(-1, min(len(a), len(b))) for s in (a, b))
    return int(np.bitwise_count(np.bitwise_xor.reduce(x, axis=0) ^ np.bitwise_xor.reduce(y, axis=0)).sum())


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name of a set (two unequal ones among n share it with odds of about n**2 / 2**65)."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total])).view(np.int64)[0])


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _PORTION):
            yield batch.slice(at, _PORTION)


def _summaries(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A row per document, then the task's counts of shingles by cell, in blocks."""
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("name", pa.int64()),
                        *((b, pa.int64()) for b in PARITY_BITS), ("sketch", pa.binary()), ("block", pa.int32()),
                        ("counts", pa.binary())])
    counts = np.zeros(COST_CELLS, np.uint32)
    for batch in _portions(batches):
        sets = [shingle_set(t, size) for t in batch.column(1).to_pylist()]
        cells = (np.concatenate(sets) % np.uint64(COST_CELLS)).astype(np.int64)
        counts += np.bincount(cells, minlength=COST_CELLS).astype(np.uint32)
        bits = np.array([parity(s) for s in sets], np.int64).reshape(-1, 8)
        none = pa.nulls(len(sets))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([set_name(s) for s in sets], pa.int64()), *(pa.array(bits[:, i]) for i in range(8)),
             pa.array([sketch(s) for s in sets], pa.binary()), none.cast(pa.int32()), none.cast(pa.binary())], schema=schema)
    for block in np.flatnonzero(counts.reshape(-1, _BLOCK).any(axis=1)):
        part = counts[block * _BLOCK:(block + 1) * _BLOCK].tobytes()
        yield pa.RecordBatch.from_arrays(
            [*(pa.nulls(1, pa.int64()) for _ in range(11)), pa.nulls(1, pa.binary()), pa.array([block], pa.int32()), pa.array([part])],
            schema=schema)


def _add_blocks(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(_BLOCK, np.uint64)
    for part in parts:
        for counts in part["counts"]:
            total += np.frombuffer(counts, np.uint32)
    steps = np.minimum(254, 8 * np.log2(np.maximum(total, 1))).astype(np.uint8)
    yield pd.DataFrame({"block": [key[0]], "steps": [steps.tobytes()]})


def _bands(n: int) -> Iterator[tuple[int, int]]:
    """The size bands in which a set of ``n`` shingles can meet a partner, and the largest partner there.

    Band 0 holds sizes up to 6, band b from 3 on the sizes below 2**b.
    """
    largest = n * 100 // THRESHOLD
    own = 0 if n <= 6 else n.bit_length()
    yield own, min(largest, (1 << own) - 1)
    upper = 0 if largest <= 6 else largest.bit_length()
    if upper > own:
        yield upper, largest


def segment_signatures(shingles: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """The signatures under which a set is indexed; any two linked sets share one.

    ``costs`` holds a rarity step for each cell of shingle hashes.  The top
    byte of a segment's signature is its cost, so the smallest signatures are
    the cheapest segments.
    """
    found = []
    n = len(shingles)
    spread = mix(shingles)
    for band, partner in _bands(n):
        if not band:
            whole = spread.sum(dtype=np.uint64)
            found.append(np.append(whole - spread, whole))
            continue
        # Sets of n and p shingles reaching the threshold differ in at most (n + p) * (100 - t) / (100 + t).
        wanted = (n + partner) * (100 - THRESHOLD) // (100 + THRESHOLD) + 1
        n_segments = max(wanted, int(_SEGMENTS_PER_SHINGLE * (1 << band)))
        segment = ((shingles >> np.uint64(32)) * np.uint64(n_segments)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        content = np.add.reduceat(spread, starts)
        cost = np.minimum.reduceat(costs[(shingles % np.uint64(COST_CELLS)).astype(np.int64)], starts)
        held = segment[starts]
        if len(held) < wanted:  # then empty segments count too, as the dearest ones
            empty = np.setdiff1d(np.arange(n_segments, dtype=np.uint64), held)
            held = np.append(held, empty)
            content = np.append(content, np.zeros(len(empty), np.uint64))
            cost = np.append(cost, np.full(len(empty), 255, np.uint8))
        place = held * np.uint64(64) + np.uint64(band)
        keys = (cost.astype(np.uint64) << np.uint64(56)) | (mix(content + mix(place)) >> np.uint64(8))
        found.append(np.partition(keys, wanted - 1)[:wanted] if len(keys) > wanted else keys)
    return np.concatenate(found)


def _index(batches: Iterator[pa.RecordBatch], size: int, costs) -> Iterator[pa.RecordBatch]:
    """(signature, set name) rows; a task indexes equal sets once."""
    seen: set[int] = set()
    for batch in _portions(batches):
        names, keys = [], []
        for text in batch.column(0).to_pylist():
            shingles = shingle_set(text, size)
            name = set_name(shingles)
            if len(shingles) and name not in seen:
                seen.add(name)
                names.append(name)
                keys.append(segment_signatures(shingles, costs.value).view(np.int64))
        if keys:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.repeat(np.array(names, np.int64), [len(k) for k in keys]))],
                ["signature", "name"])


def pack_set(shingles: np.ndarray) -> bytes:
    """A sorted set as the steps between its members, like bytes together: the high ones are zeros, which compress well."""
    return np.diff(shingles, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in _portions(batches):
        sets = [shingle_set(t, size) for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([set_name(s) for s in sets], pa.int64()),
                                          pa.array([pack_set(s) for s in sets], pa.binary())], ["name", "shingles"])


def _close(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passed = [differing_bits(x, y) * (100 + threshold) <= n * (100 - threshold)
                  for n, x, y in zip(*(c.to_pylist() for c in batch.columns[2:]))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(passed, pa.bool_()))


def _verify(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            x, y = unpack_set(a), unpack_set(b)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * shared >= threshold * (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def can_link(a: str, b: str, threshold: int = THRESHOLD) -> F.Column:
    """Whether sizes and bitmaps of two sets allow the threshold; true for every linked pair."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in PARITY_BITS), F.lit(0))
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * threshold)
            & (differing * (100 + threshold) <= (n + m) * (100 - threshold)))


def verified_pairs(texts: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, threshold: int = THRESHOLD) -> DataFrame:
    """The pairs (a, b) of set names whose full sets reach the threshold.

    ``classes`` has the ``n_shingles`` and ``sketch`` of each set; only sets of pairs that these allow are compared.
    """
    sketches = [classes.select(F.col("name").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
                for c in ("a", "b")]
    pairs = keep(pairs.join(sketches[0], "a").join(sketches[1], "b").select(
        "a", "b", F.col("n_a") + F.col("n_b"), "sketch_a", "sketch_b").mapInArrow(
        partial(_close, threshold=threshold), "a long, b long"))
    names = pairs.select(F.col("a").alias("name")).union(pairs.select("b")).distinct()
    wanted = bounded_broadcast(keep(classes.join(names, "name").select("id")).distinct())
    sets = texts.join(wanted, "id").select("text").mapInArrow(
        partial(_sets, size=size), "name long, shingles binary")
    sets = keep(sets).groupBy("name").agg(F.first("shingles").alias("shingles"))
    both = (pairs.join(sets.select(F.col("name").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("name").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y"))
    return keep(both.mapInArrow(partial(_verify, threshold=threshold), "a long, b long"))


def _unmet_pairs(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that share a bucket (signature, name, root) but no root, and may reach the threshold.

    Sets alike share many buckets, whose members are much the same.  A pair is
    taken in the largest bucket that both sets have among their own largest.
    """
    bucket = Window.partitionBy("signature")
    mixed = keep(
        buckets.withColumn("main", F.mode("root").over(bucket)).withColumn("size", F.count("*").over(bucket))
        .withColumn("others", F.max(F.col("root") != F.col("main")).over(bucket)).where("others").drop("others"))
    by_size = Window.partitionBy("name").orderBy(F.desc("size"), "signature")
    placed = mixed.select("signature", "name", "root", "main", F.row_number().over(by_size).alias("place"),
                          F.first("signature").over(by_size).alias("first"))
    largest = placed.where(F.col("place") <= _LARGEST).groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("place", "signature")))["signature"].alias("largest"))
    # Members of a bucket that have all met in one larger bucket have nothing left to compare.
    met = F.when(F.col("first") != F.col("signature"), F.col("first")).otherwise(F.col("name"))
    unmet = placed.withColumn("met", met).withColumn("unmet", F.min("met").over(bucket) != F.max("met").over(bucket)).where("unmet")
    sets = keep(unmet.select("signature", "name", "root", "main").join(
        classes.drop("id", "sketch").join(largest, "name"), "name"))
    meeting = F.coalesce(F.get(F.array_intersect("x.largest", "y.largest"), F.lit(0)), F.col("x.signature"))
    return (sets.where("root != main").alias("x").join(sets.alias("y"), F.col("x.signature") == F.col("y.signature"))
            .where((F.col("x.root") != F.col("y.root"))
                   & ((F.col("y.root") == F.col("y.main")) | (F.col("x.name") < F.col("y.name"))) & can_link("x", "y")
                   & (meeting == F.col("x.signature")))
            .select(F.least("x.name", "y.name").alias("a"), F.greatest("x.name", "y.name").alias("b")))


def placed_documents(rows: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """Give each document (id, n_shingles, name of its set) the smallest id that its set reaches by links.

    ``classes`` has the smallest ``id`` of each set's documents.
    """
    roots = connected_components(links)
    members = classes.join(roots, F.col("name") == F.col("node"), "left").select(
        "name", "id", F.coalesce("root", "name").alias("root"))
    smallest = members.groupBy("root").agg(F.min("id").alias("component_id"))
    found = members.join(smallest, "root").select("name", "component_id")
    return rows.join(found, "name", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents that are linked, directly or through others, by Jaccard similarity of 0.75 or more.

    A document's set holds its distinct shingles of ``shingle_words`` words; a
    shorter text is one shingle.  Returns one row per input row: the id,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    A text that is null or has no words has no shingles, links with nothing and
    keeps its own id.  Rows repeating an id stay separate rows.  A row without
    an id gets the component of its text, or null if no row with an id is in it.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    summaries = keep(texts.mapInArrow(
        partial(_summaries, size=shingle_words),
        "id long, n_shingles long, name long, " + "".join(f"{b} long, " for b in PARITY_BITS) + "sketch binary, block int, counts binary"))
    rows = summaries.where("block is null")
    costs = np.zeros(COST_CELLS, np.uint8)
    for block, steps in summaries.where("block is not null").select("block", "counts").groupBy("block").applyInPandas(
            _add_blocks, "block int, steps binary").collect():
        costs[block * _BLOCK:(block + 1) * _BLOCK] = np.frombuffer(steps, np.uint8)
    costs = spark.sparkContext.broadcast(costs)

    classes = keep(rows.where("n_shingles > 0").groupBy("name").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), *(F.first(b).alias(b) for b in (*PARITY_BITS, "sketch"))))
    bucket = Window.partitionBy("signature")
    # Sets alike share many signatures.  Buckets with the same members become one, named by them; should two others get
    # the same name, their members only meet as well.
    members = [f("name").over(bucket) for f in (F.bit_xor, F.count)]
    buckets = keep(
        texts.select("text").mapInArrow(partial(_index, size=shingle_words, costs=costs), "signature long, name long")
        .select("name", F.min("name").over(bucket).alias("pivot"), F.max("name").over(bucket).alias("last"),
                F.xxhash64(*members).alias("members"))
        .where("pivot < last").select(F.xxhash64("pivot", "last", "members").alias("signature"), "name", "pivot").distinct())

    # Every member against one member of its bucket.
    stars = buckets.where("name != pivot").select(F.col("pivot").alias("a"), F.col("name").alias("b")).distinct()
    stars = keep(stars.join(classes.alias("x"), F.col("a") == F.col("x.name"))
                 .join(classes.alias("y"), F.col("b") == F.col("y.name")).where(can_link("x", "y")).select("a", "b"))
    links = verified_pairs(texts, classes, stars, shingle_words)

    # Then members whose components still differ: those outside the bucket's main component against all others.
    roots = connected_components(links)
    placed = (buckets.select("signature", "name").distinct().join(roots, F.col("name") == F.col("node"), "left")
              .select("signature", "name", F.coalesce("root", "name").alias("root")))
    pairs = _unmet_pairs(placed, classes).distinct().join(stars, ["a", "b"], "left_anti")
    links = links.union(verified_pairs(texts, classes, pairs, shingle_words))

    return placed_documents(rows, classes, links).withColumnRenamed("id", id_column)


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table under ``base``."""
    return near_duplicate_components(spark.read.parquet(f"{base}/documents.parquet"))
