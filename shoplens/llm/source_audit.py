"""How far the sources of each language differ in the words they use.

A language's counts form a matrix with a row per source and a column per term.
Most of it is zero, so each stretch of columns is read as a quadtree: a quadrant
is either all zero or split into four until it is small.  Two sources are
compared by walking both trees together.  Where both hold nothing, every term
adds the same amount, which is priced once for the whole quadrant; only the
leaves where either holds something are compared term by term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.interim import keep

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Shares are whole numbers of this many parts.
PARTS = 1_000_000_000
# Columns of the count matrix that one task takes, and the cells of a leaf of its quadtree.
BLOCK_TERMS = 1 << 12
LEAF_CELLS = 1 << 8
_HELD_TERMS = 1 << 18

_SMALL = bytes(range(97, 123))
_LETTERS = b" " * 65 + _SMALL + b" " * 6 + _SMALL + b" " * 5 + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """Runs of letters in UTF-8, A-Z as a-z; every character beyond ASCII counts as a letter."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split() if text else []


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs): occurrences and documents with the term, as far as one task has seen them."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            found = list(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()), pa.array(found, pa.binary()),
                 pa.array(n.values(), pa.int64()), pa.array(map(docs.__getitem__, found), pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            n, docs = held.setdefault((lang, source), (Counter(), Counter()))
            words = terms(text)
            n.update(words)
            docs.update(set(words))
            if len(n) > _HELD_TERMS:
                yield from rows()
        if sum(len(n) for n, _ in held.values()) > _HELD_TERMS:
            yield from rows()
    yield from rows()


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(PARTS * (count + 1) / total) by long division, exact for totals up to 9e15."""
    rest, found = counts.astype(np.int64) + 1, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // totals
        rest = rest % totals
    return found + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)**2 / q) for shares; both squares and quotients fit 64 bits."""
    return (p - q) * (p - q) // q


class QuadTree:
    """Which quadrants of a count matrix hold anything.

    Level 0 is the whole matrix.  Each further level halves the longer side, or
    both once they are equal, so a quadrant has two or four below it.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, n_rows: int, n_columns: int):
        sides = [(n - 1).bit_length() for n in (n_rows, n_columns)]
        self.sides, self.held = [], []
        for left in range(max(sides), -1, -1):
            height, width = (min(side, left) for side in sides)
            self.sides.append((height, width))
            self.held.append(set(((row >> height) << 32 | column >> width).tolist()))

    def filled(self, level: int, row: int, column: int) -> bool:
        return row << 32 | column in self.held[level]


def compare_sources(row: np.ndarray, column: np.ndarray, count: np.ndarray, totals: np.ndarray, n_columns: int) -> np.ndarray:
    """For each ordered pair of rows, the sum over all columns of how far the first's share is from the second's.

    The matrix comes as its nonzero cells; ``totals`` are what each row's shares divide by.
    """
    n_rows = len(totals)
    # Terms of the same sources stand together, so that empty quadrants are large.
    first = np.full(n_columns, n_rows)
    np.minimum.at(first, column, row)
    place = np.empty(n_columns, np.int64)
    place[np.lexsort((first, -np.bincount(column, minlength=n_columns)))] = np.arange(n_columns)
    column = place[column]
    order = np.argsort(column, kind="stable")
    row, column, count = row[order], column[order], count[order]

    tree = QuadTree(row, column, n_rows, n_columns)
    nothing = shares(np.zeros(n_rows, np.int64), totals)
    empty = divergence(nothing[:, None], nothing[None, :])
    found = np.zeros((n_rows, n_rows), np.int64)

    def leaf(rows: slice, columns: slice) -> np.ndarray:
        a, b = np.searchsorted(column, (columns.start, columns.stop))
        here = (row[a:b] >= rows.start) & (row[a:b] < rows.stop)
        cells = np.zeros((rows.stop - rows.start, columns.stop - columns.start), np.int64)
        cells[row[a:b][here] - rows.start, column[a:b][here] - columns.start] = count[a:b][here]
        return shares(cells, totals[rows, None])

    def walk(level: int, one: int, other: int, at: int) -> None:
        height, width = tree.sides[level]
        a, b = (slice(r << height, min(n_rows, r + 1 << height)) for r in (one, other))
        columns = slice(at << width, min(n_columns, at + 1 << width))
        if a.start >= n_rows or b.start >= n_rows or columns.start >= n_columns:
            return
        if not tree.filled(level, one, at) and not tree.filled(level, other, at):
            found[a, b] += empty[a, b] * (columns.stop - columns.start)
        elif 1 << height + width <= LEAF_CELLS:
            found[a, b] += divergence(leaf(a, columns)[:, None, :], leaf(b, columns)[None, :, :]).sum(axis=2)
        else:
            rows, parts = (1 + (now > then) for now, then in zip(tree.sides[level], tree.sides[level + 1]))
            for i in range(rows):
                for j in range(rows):
                    for k in range(parts):
                        walk(level + 1, one * rows + i, other * rows + j, at * parts + k)

    walk(0, 0, 0, 0)
    return found


def _compare_block(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """One stretch of a language's columns; rows without a term say which sources there are, and their totals."""
    sources = cells[cells["term"].isna()].sort_values("source")
    cells = cells[cells["term"].notna()]
    names = sources["source"].to_numpy()
    row = pd.Index(names).get_indexer(cells["source"])
    column, distinct = pd.factorize(cells["term"])
    found = compare_sources(row, column, cells["n"].to_numpy(np.int64), sources["n"].to_numpy(np.int64), len(distinct))
    one, other = (~np.eye(len(names), dtype=bool)).nonzero()
    return pd.DataFrame({"lang": key[0], "source": names[one], "item": names[other], "value": found[one, other]})


def audit_sources(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                  least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by their terms, and name the terms that set each one apart.

    Terms in at least ``least_documents`` documents of a language count.  A
    term's share in a source is its occurrences there, plus one, in billionths
    of all counted ones, so that no share is zero; two shares p and q differ by
    (p - q)**2 / q, rounded down.

    Returns (lang, source, part, item, value, rank).  Part ``pair`` compares a
    source with each other one of its language, over all terms; part ``term``
    holds the ``top_terms`` terms whose share is furthest above the language's.
    Ranks count from the largest value, ties in order of ``item``.

    Null texts, languages and sources count as empty.  A source without terms
    is compared like any other; a language without terms differs by 0.
    """
    plain = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_column, "lang"), (source_column, "source"), (text_column, "text"))))
    group = ["lang", "source"]
    counts = keep(plain.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
                  .groupBy(*group, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    of_lang = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
               .where(F.col("docs") >= least_documents).drop("docs"))
    cells = keep(counts.drop("docs").join(of_lang, ["lang", "term"]))

    sizes = of_lang.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = keep(plain.select(*group).distinct().join(cells.groupBy(*group).agg(F.sum("n").alias("total")), group, "left")
                  .join(sizes, "lang", "left").fillna(0)
                  .select(*group, "n_terms", (F.col("total") + F.col("n_terms")).alias("total"),
                          (F.col("lang_total") + F.col("n_terms")).alias("lang_total")))

    # Every task gets some of a language's terms, and all of its sources.
    blocks = F.floor((F.col("n_terms") - 1) / BLOCK_TERMS).cast("long")
    marks = totals.where("n_terms > 0").select(
        *group, F.lit(None).cast("binary").alias("term"), F.col("total").alias("n"), F.explode(F.sequence(F.lit(0), blocks)).alias("block"))
    dealt = cells.join(totals.select(*group, "n_terms"), group).select(
        *group, "term", "n", F.pmod(F.xxhash64("term"), blocks + 1).alias("block"))
    compared = dealt.union(marks).groupBy("lang", "block").applyInPandas(
        _compare_block, "lang string, source string, item string, value long")
    others = totals.select("lang", F.col("source").alias("item"))
    pairs = (compared.union(totals.where("n_terms = 0").join(others, "lang").where("source != item")
                            .select("lang", "source", "item", F.lit(0).cast("long")))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    def share(count: str, total: str) -> F.Column:
        return F.expr(f"1 + ({PARTS} * (cast({count} AS decimal(20, 0)) + 1)) div {total}")

    apart = (cells.join(totals, group).select(*group, F.col("term").cast("string").alias("item"),
                                              share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))
             .where("p > q").select(*group, "item", F.expr("(p - q) * (p - q) div q").alias("value")))

    in_order = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked_pairs = pairs.withColumn("rank", F.row_number().over(in_order)).withColumn("part", F.lit("pair"))
    ranked_terms = (apart.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top_terms)
                    .withColumn("part", F.lit("term")))
    return ranked_pairs.select(*columns).union(ranked_terms.select(*columns))


def document_source_audit(spark: SparkSession, base: str) -> DataFrame:
    """Sources of the ``documents`` table under ``base``, compared within each language."""
    return audit_sources(spark.read.parquet(f"{base}/documents.parquet"))
