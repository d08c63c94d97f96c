"""Token-id files: Huffman-coded ids of whole documents, in order of their ids.

A file starts with ``MAGIC`` and six little-endian unsigned 64-bit numbers: the
byte length of the code and the numbers of documents, segments and payload
bytes, then two zeros.  There follow, without gaps: the code length of every
token id (one byte each, compressed by zlib); per document its id (signed 64
bit) and its number of tokens (unsigned 64 bit); per segment its number of bits
(unsigned 16 bit); and the coded ids.  A segment holds 256 ids of one document,
or what is left of them.  Each document starts on a whole byte, so the running
sum of segment lengths gives a bit offset from which any segment can be decoded
on its own.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.files import read_file, write_file
from shoplens.llm.huffman import SEGMENT, Decoder, Encoder, code_lengths
from shoplens.llm.store import keep
from shoplens.llm.tokens import text_encoder, tokenizer_path
from shoplens.session import fresh_path

MAGIC = b"TOKENS1\n"
END_ID = 0
TOKENS_PER_TASK = 8 << 20
FILE_BYTES = 16 << 20
RUN_TOKENS = 1 << 20


def _tokenise(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = text_encoder(path), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        ids = [np.frombuffer(x + end, np.uint32) for x in encoder.encode(batch.column(1).to_pylist())]
        # Two bytes each where they suffice; the flag tells.
        small = [len(x) == 0 or x.max() < 1 << 16 for x in ids]
        packed = [(x.astype(np.uint16) if s else x).tobytes() for x, s in zip(ids, small)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(small), pa.array(packed, pa.binary())],
                                         ["id", "small", "tokens"])


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16 if s else np.uint32) for s, x in
            zip(batch.column("small").to_pylist(), batch.column("tokens").to_pylist())]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(np.concatenate([np.zeros(0, np.uint16), *_ids(batch)]), minlength=len(total))
        counts[:len(total)] += total
        total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])


def _encode(batches: Iterator[pa.RecordBatch], lengths) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(lengths.value)
    for batch in batches:
        ids = _ids(batch)
        coded = [encoder.encode(x) for x in ids]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(x) for x in ids], pa.int64()),
             pa.array([bits.tobytes() for _, bits in coded], pa.binary()), pa.array([c for c, _ in coded], pa.binary())],
            ["id", "n_tokens", "segments", "payload"])


def _write(batches: Iterator[pa.RecordBatch], folder: str, lengths) -> Iterator[pa.RecordBatch]:
    code = zlib.compress(lengths.value.tobytes())
    task, number = TaskContext.get().partitionId(), 0
    rows: list[tuple] = []

    def flush() -> pa.RecordBatch:
        nonlocal rows, number
        segments = b"".join(r[2] for r in rows)
        payload = [r[3] for r in rows]
        head = struct.pack("<6Q", len(code), len(rows), len(segments) // 2, sum(map(len, payload)), 0, 0)
        name = write_file(folder, ".tokens", MAGIC, head, code, np.array([r[0] for r in rows], "<i8").tobytes(),
                          np.array([r[1] for r in rows], "<u8").tobytes(), segments, *payload)
        result = pa.RecordBatch.from_pydict({"task": [task], "number": [number], "name": [name],
                                             "tokens": [sum(r[1] for r in rows)]})
        rows, number = [], number + 1
        return result

    size = 0
    for batch in _encode(batches, lengths):
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append(row)
            size += len(row[3])
            if size >= FILE_BYTES:
                yield flush()
                size = 0
    if rows:
        yield flush()


def read_token_file(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A file's documents in order, in runs of about a million tokens: their ids, numbers of tokens, and token ids."""
    if content[:len(MAGIC)] != MAGIC:
        raise ValueError("not a token file")
    at = len(MAGIC) + 48
    n_code, n_docs, n_segments, n_payload = struct.unpack_from("<4Q", content, len(MAGIC))
    decoder = Decoder(np.frombuffer(zlib.decompress(content[at:at + n_code]), np.uint8))
    at += n_code
    ids = np.frombuffer(content, "<i8", n_docs, at)
    counts = np.frombuffer(content, "<u8", n_docs, at + 8 * n_docs).astype(np.int64)
    bits = np.frombuffer(content, "<u2", n_segments, at + 16 * n_docs).astype(np.int64)
    payload = np.frombuffer(content, np.uint8, n_payload, at + 16 * n_docs + 2 * n_segments)
    per_doc = -(-counts // SEGMENT)
    after = np.cumsum(per_doc)
    sizes = np.full(n_segments, SEGMENT)
    sizes[after - 1] = counts - (per_doc - 1) * SEGMENT
    # A document ends on a whole byte: the padding belongs to its last segment.
    used = np.diff(np.append(0, np.cumsum(bits)[after - 1]))
    bits[after - 1] += -used % 8
    starts = np.append(0, np.cumsum(bits))
    run = (np.cumsum(counts) - counts) // RUN_TOKENS
    cuts = [*np.flatnonzero(np.append(True, run[1:] != run[:-1])).tolist(), n_docs]
    for a, b in zip(cuts, cuts[1:]):
        first, last = after[a] - per_doc[a], after[b - 1]
        here = starts[first:last + 1] - starts[first]
        yield ids[a:b], counts[a:b], decoder.decode(
            payload[starts[first] // 8:starts[last] // 8], here[:-1], sizes[first:last])


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch.column(0).to_pylist()):
        before = 0
        for ids, counts, tokens in read_token_file(read_file(folder, name)):
            ends = np.cumsum(counts)
            data = memoryview(tokens.astype("<u4", copy=False)).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(ids)), pa.array(ids), pa.array(before + ends - counts),
                                              pa.array(counts), pa.array(crc, pa.int64())],
                                             ["name", "id", "offset", "n_tokens", "ids_crc32"])
            before += int(ends[-1])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Write the token ids of whole texts to ``folder``, documents in ascending order of their ids.

    Each document ends in ``end_id``; one without text is that id alone.  Rows
    repeating an id are all written, next to each other.  A null id counts as
    the smallest possible one.  Other columns are ignored.

    Returns a row per file: its name, ``tokens`` and ``start``, the number of
    tokens in all files before it.  An empty table makes no file.
    """
    spark = docs.sparkSession
    smallest = F.lit(-(1 << 63)).cast("long")
    tokens = keep(docs.select(F.coalesce(F.col(id_column).cast("long"), smallest).alias("id"),
                              F.col(text_column).cast("string").alias("text")).mapInArrow(
        partial(_tokenise, path=tokenizer_path(tokenizer), end_id=end_id), "id long, small boolean, tokens binary"))
    # At most one row for each id of the vocabulary.
    counts = tokens.select("small", "tokens").mapInArrow(_count, "token long, n long").groupBy("token").agg(
        F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["token"]] = counts["n"]
    lengths = spark.sparkContext.broadcast(code_lengths(total))
    tasks = max(1, int(total.sum()) // TOKENS_PER_TASK)
    # Dealt out before they are coded: range partitioning reads its input twice.
    ordered = tokens.repartitionByRange(tasks, "id").sortWithinPartitions("id", "tokens")
    files = keep(ordered.mapInArrow(partial(_write, folder=folder, lengths=lengths),
                                    "task long, number long, name string, tokens long"))
    earlier = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("name", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Decode files: a row per document with its ``start`` among all ids, number of ids and their CRC-32."""
    # Tasks open the files themselves, one after the other, so that none holds several.
    names = files.select("name").repartition(max(1, files.count()), "name")
    rows = names.mapInArrow(
        partial(_read, folder=folder), "name string, id long, offset long, n_tokens long, ids_crc32 long")
    return rows.join(files, "name").select("id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_file_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write the ``documents`` table as token files and report each document from what the files hold."""
    folder = fresh_path(spark, "token-files")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    files = write_token_files(docs, folder)
    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read_token_files(spark, folder, files).withColumnRenamed("id", "doc_id")
