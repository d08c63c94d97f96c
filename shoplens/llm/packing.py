"""Pack documents into fixed-length training sequences by best fit, keeping alike documents apart."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.jaccard_join import near_duplicate_components
from shoplens.llm.store import keep
from shoplens.llm.tokens import TextEncoder, tokenizer_path

CAPACITY = 2048
# Documents packed together in one task; larger tables make more such groups.
GROUP_ROWS = 20_000


class Bins:
    """Open sequences ordered by the room left in them.

    Each carries a bitmap of the sources and one of the duplicate clusters it
    holds.  For every source, another bitmap marks the amounts of room at which
    all sequences hold it already; the search for the tightest fit steps over
    those, so a source with a third of all documents costs no long walks.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self.by_room: dict[int, dict[int, None]] = defaultdict(dict)
        self.occupied = 0
        self.holding: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        self.closed: dict[int, int] = defaultdict(int)

    def _update(self, room: int, sources: int) -> None:
        """Renew the marks of ``room`` for the sources in a bitmap."""
        size = len(self.by_room[room])
        self.occupied = self.occupied | 1 << room if size else self.occupied & ~(1 << room)
        for source in _bits(sources):
            full = self.holding[source][room] == size > 0
            self.closed[source] = self.closed[source] | 1 << room if full else self.closed[source] & ~(1 << room)

    def _move(self, number: int, room: int, step: int) -> None:
        if step > 0:
            self.by_room[room][number] = None
        else:
            del self.by_room[room][number]
        for source in _bits(self.sources[number]):
            self.holding[source][room] += step
        # A sequence without some source opens its room to that source, and may close it by leaving.
        self._update(room, self.sources[number] | self._marked(room))

    def _marked(self, room: int) -> int:
        return sum(1 << s for s, rooms in self.holding.items() if rooms.get(room))

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a document into the tightest sequence it may join, or a new one; returns its number and offset."""
        rooms = (self.occupied & ~self.closed[source]) >> length << length
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            for number in self.by_room[room]:
                if not (self.sources[number] >> source & 1 or self.clusters[number] >> cluster & 1 and cluster):
                    self._move(number, room, -1)
                    return self._fill(number, room, length, source, cluster)
            rooms &= rooms - 1
        self.sources.append(0)
        self.clusters.append(0)
        return self._fill(len(self.sources) - 1, self.capacity, length, source, cluster)

    def _fill(self, number: int, room: int, length: int, source: int, cluster: int) -> tuple[int, int]:
        self.sources[number] |= 1 << source
        self.clusters[number] |= 1 << cluster if cluster else 0
        if room > length:
            self._move(number, room - length, 1)
        return number, self.capacity - room


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        yield (bitmap & -bitmap).bit_length() - 1
        bitmap &= bitmap - 1


def pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Best-fit-decreasing packing of one group: a row per piece with its sequence and place in it."""
    rows = rows.sort_values(["length", "id", "cluster"], ascending=[False, True, True], kind="stable")
    sources = pd.factorize(rows["source"], use_na_sentinel=False)[0]
    # Only clusters with several documents here can conflict; the others share number 0, which never does.
    shared = rows["cluster"].where(rows["cluster"].duplicated(keep=False))
    clusters = pd.factorize(shared)[0] + 1
    bins, full, out = Bins(capacity), 0, []
    pieces = []
    for row, (doc, length) in enumerate(zip(rows["id"], rows["length"])):
        whole = int(length) // capacity * capacity
        for start in range(0, whole, capacity):
            out.append((doc, start, capacity, -1 - full, 0))
            full += 1
        if length > whole:
            pieces.append((int(length) - whole, whole, row, doc))
    for length, start, row, doc in sorted(pieces, key=lambda p: -p[0]):
        number, offset = bins.place(length, int(sources[row]), int(clusters[row]))
        out.append((doc, start, length, number, offset))
    found = pd.DataFrame(out, columns=["id", "start", "length", "sequence", "offset"])
    found["sequence"] = found["sequence"].where(found["sequence"] >= 0, len(bins.sources) - 1 - found["sequence"])
    return found


def pack_documents(docs: DataFrame, length: Column, cluster: Column, capacity: int = CAPACITY, id_column: str = "doc_id",
                   source_column: str = "source", group_rows: int = GROUP_ROWS) -> DataFrame:
    """Assign whole documents to training sequences of ``capacity`` tokens.

    No sequence holds two documents of one source or one duplicate cluster, so
    that a model never reads alike texts in one context.  A document longer
    than a sequence fills as many as it can on its own; the rest is packed.

    ``length`` gives a document's tokens and ``cluster`` the name of its group
    of duplicates; a null cluster is in none, a null source is a source of its
    own, and a null or non-positive length needs no place and gives no row.

    Returns a row per piece: the document, ``start`` and ``length`` in its
    tokens, ``sequence_id`` and ``offset`` there.  Documents are dealt by hash
    into groups of about ``group_rows``, each packed in one task, so neither a
    frequent source nor a large cluster gathers anywhere.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("source"),
                       length.cast("long").alias("length"), cluster.cast("long").alias("cluster")).where("length > 0")
    groups = max(1, -(-docs.count() // group_rows))
    dealt = rows.withColumn("deal", F.pmod(F.xxhash64("id", "length", "cluster"), F.lit(groups)))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        packed = pack_group(group, capacity)
        return packed.assign(sequence_id=packed["sequence"] * groups + key[0])[
            ["id", "start", "length", "sequence_id", "offset"]]

    return dealt.groupBy("deal").applyInPandas(
        pack, "id long, start long, length long, sequence_id long, offset long").withColumnRenamed("id", id_column)


def token_length(text_column: str = "text", tokenizer: str | None = None) -> Column:
    """The tokens of a text and one end mark, as token files hold them.

    Each task has an encoder of its own, so that worker processes do not hold
    one, with all words it has seen, through the steps that follow.
    """
    path = tokenizer_path(tokenizer)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(path)
        for texts in batches:
            yield pa.array([n + 1 for n in encoder.count(text.as_py() for text in texts)], pa.int64())

    return count(F.col(text_column).cast("string"))


def text_length(text_column: str = "text") -> Column:
    """The words of a text and one end mark, for callers without exact token counts."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")) + 1


def text_cluster(text_column: str = "text") -> Column:
    """A name shared by texts that differ only in case and white space; null for a null text."""
    return F.xxhash64(F.regexp_replace(F.lower(F.btrim(F.col(text_column).cast("string"))), r"\s+", " "))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The whole ``documents`` table packed into training sequences, with near duplicates kept apart."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    row = F.xxhash64("doc_id", "text").alias("row")  # tells rows that repeat an id apart
    sized = keep(docs.select("doc_id", "source", row, token_length().alias("n_tokens")))
    alike = near_duplicate_components(docs.select(row, "text"), "row").groupBy("row").agg(
        F.min("component_id").alias("cluster"))
    return pack_documents(keep(sized.join(alike, "row", "left")), F.col("n_tokens"), F.col("cluster"))
