"""Find passages of benchmark texts in documents by a Wu-Manber search over words.

Every run of 13 benchmark words is a test string.  The search looks at the last
words of the next possible position: a table says how far it can move on when
no test string ends there, which is usually the full length, so most words are
never compared.  Where a test string may end, those words select a bucket, and
a direct comparison decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.store import keep

WINDOW_WORDS = 13
BLOCK_WORDS = 3
# Benchmark text sent to the workers at once; more than this is searched in several passes.
MAX_PASS_BYTES = 16 << 20

# Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
_TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def benchmark_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split() if text else []


class PassageSearch:
    """Test strings of one length, searched for in sequences of words."""

    def __init__(self, length: int, tests: dict[tuple[bytes, ...], set]):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set]] = defaultdict(dict)
        for test, items in tests.items():
            for end in range(self.block, length + 1):
                block = test[end - self.block:end]
                self.shifts[block] = min(length - end, self.shifts.get(block, self.longest_shift))
            self.buckets[test[-self.block:]][test] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """The end of each occurrence and the items it belongs to."""
        end, n = self.length, len(words)
        while end <= n:
            block = tuple(words[end - self.block:end])
            shift = self.shifts.get(block, self.longest_shift)
            if not shift:
                items = self.buckets[block].get(tuple(words[end - self.length:end]))
                if items:
                    yield end, items
                shift = 1
            end += shift


def build_searches(items: Iterable[tuple[int, str | None]], window: int = WINDOW_WORDS) -> list[PassageSearch]:
    """A search for each length of test string; an item shorter than a window is one test string."""
    tests: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = benchmark_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            tests[length][tuple(words[start:start + length])].add(item)
    return [PassageSearch(length, dict(found)) for length, found in sorted(tests.items())]


def find_passages(docs: DataFrame, items: DataFrame, text_column: str = "text", result: str = "benchmark_hits",
                  item_column: str = "item_id", item_text_column: str = "text",
                  max_pass_bytes: int = MAX_PASS_BYTES) -> DataFrame:
    """Add what each document shares with the benchmark items, as a struct column ``result``.

    Its fields: ``n_words``; ``spans``, the merged word ranges [first, end) that
    lie in an occurring window; ``item_ids``, the distinct items with occurring
    windows, in ascending order.  A document without text has no words and no
    hits; items without words, or without an id, match nothing.  An input column
    already named ``result`` is replaced; all other columns and rows stay.

    The benchmark goes to the workers in parts of at most ``max_pass_bytes`` of
    text (or one item), each searched in a pass of its own.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).cast("string").alias("text"))
    items = items.where("id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / max_pass_bytes))
    none = F.expr("named_struct('n_words', 0L, 'spans', cast(array() as array<struct<first:int,end:int>>), "
                  "'item_ids', cast(array() as array<bigint>))")
    docs = docs.withColumn(result, none)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        searches = spark.sparkContext.broadcast(build_searches((r.id, r.text) for r in part))

        @F.pandas_udf("n_words long, spans array<struct<first:int,end:int>>, item_ids array<bigint>")
        def search(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame([_search(t, searches.value, s, i) for t, s, i in
                                 zip(texts, earlier["spans"], earlier["item_ids"])],
                                columns=["n_words", "spans", "item_ids"])

        docs = docs.withColumn(result, search(F.col(text_column).cast("string"), F.col(result)))
        if passes > 1:
            docs = keep(docs)
    return docs


def _search(text: str | None, searches: list[PassageSearch], spans, item_ids) -> tuple[int, list, list]:
    words = benchmark_words(text)
    found = {int(i) for i in item_ids}
    hits = [(int(s["first"]), int(s["end"])) for s in spans]
    for search in searches:
        for end, items in search.occurrences(words):
            found |= items
            if hits and hits[-1][0] <= end - search.length <= hits[-1][1]:
                hits[-1] = (hits[-1][0], max(end, hits[-1][1]))
            else:
                hits.append((end - search.length, end))
    merged: list[list[int]] = []
    for first, end in sorted(hits):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([first, end])
    return len(words), [{"first": a, "end": b} for a, b in merged], sorted(found)


def is_contaminated(result: str = "benchmark_hits") -> F.Column:
    """Whether at least a twentieth of a document's words lie in benchmark passages."""
    return (hit_words(result) > 0) & (20 * hit_words(result) >= F.col(f"{result}.n_words"))


def hit_words(result: str = "benchmark_hits") -> F.Column:
    return F.aggregate(f"{result}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: words in all and in benchmark passages, the items hit, and the verdict."""
    hits = find_passages(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"),
                         spark.read.parquet(f"{base}/benchmark.parquet"))
    ids = F.transform("benchmark_hits.item_ids", lambda i: i.cast("string"))
    return hits.select(
        "doc_id", "benchmark_hits.n_words", hit_words().alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(ids), ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
