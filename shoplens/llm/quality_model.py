"""Quality classifier for documents: a factorisation machine over hashed words and text statistics.

Every feature has a weight and a short vector; each pair of features present in
a document adds the product of their vectors.  The sum over all pairs follows
from the square of the sum and the sum of squares, so scoring takes time in
proportion to the number of features.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.store import keep
from shoplens.llm.words import encode, windows, word_hashes
from shoplens.operators.common import bounded_broadcast

WORD_FEATURES = 1 << 12
STATISTICS = 7
# The model learns from about this many labelled documents, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
FACTORS = 4
ROUNDS = 80
# Each round of fitting looks at about this many of them, drawn anew.
ROUND_ROWS = 2_000

_UPPER, _LOWER, _HIGH = slice(65, 91), slice(97, 123), slice(192, 256)  # the last: first bytes of longer characters
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'()-"]


def _statistics(text: str, words: np.ndarray, distinct: int) -> list[float]:
    """How a text is built, each figure of the order of 1."""
    counts = np.zeros(256, np.int64)
    data = text.encode("utf-8", "surrogatepass")
    for at in range(0, len(data), 1 << 20):
        counts += np.bincount(np.frombuffer(data[at:at + (1 << 20)], np.uint8), minlength=256)
    n = max(1, len(words))
    letters = counts[_UPPER].sum() + counts[_LOWER].sum() + counts[_HIGH].sum()
    return [np.log10(len(text) + 1) / 3, float(len(words) < 50), min(len(text) / n / 6, 3.0),
            min(counts[_MARKS].sum() / n, 3.0), counts[_UPPER].sum() / max(1, letters), distinct / n,
            1 - len(np.unique(windows(words, 2))) / n]


def features(text: str | None, about: list[str] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The places and values of a text's non-zero features; a null text is an empty one.

    First come the statistics, then the cells of the distinct words, which
    share a weight of 1.  ``about`` holds metadata, each entry one more word.
    """
    words = word_hashes(encode(text))
    distinct = np.unique(words)
    cells = np.concatenate((distinct % np.uint64(WORD_FEATURES), [zlib.crc32(a.encode()) % WORD_FEATURES for a in about]))
    cells = np.unique(cells.astype(np.int64))
    values = np.concatenate((_statistics(text or "", words, len(distinct)), np.full(len(cells), 1 / max(1, len(cells)))))
    places = np.concatenate((np.arange(STATISTICS), STATISTICS + cells))
    return places[values != 0], values[values != 0]


def _about(metadata: tuple[str, ...]) -> Column:
    """Metadata columns as words such as ``lang=en``; a null counts as a value of its own."""
    return F.array(*(F.coalesce(F.concat(F.lit(f"{name}="), F.col(name).cast("string")), F.lit(name))
                     for name in metadata)).cast("array<string>")


@F.udf(VectorUDT())
def _vector(text, about):
    return SparseVector(STATISTICS + WORD_FEATURES, *features(text, about))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
          text_column: str = "text", metadata: tuple[str, ...] = (), rows: int = TRAINING_ROWS) -> FMClassificationModel | None:
    """Fit the machine on about ``rows`` labelled documents; null if there is none of either class.

    Labels other than 0 and 1, and labels or documents without an id, are left out.
    """
    labels = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("_label")).dropDuplicates(["_id"])
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.join(bounded_broadcast(chosen), F.col(id_column) == F.col("_id"))
    sample = keep(texts.select(_vector(F.col(text_column).cast("string"), _about(metadata)).alias("_features"), "_label"))
    classes = [r["count"] for r in sample.groupBy("_label").count().collect()]
    if len(classes) < 2:
        return None
    return FMClassifier(featuresCol="_features", labelCol="_label", factorSize=FACTORS, maxIter=ROUNDS, stepSize=0.1,
                        regParam=1e-5, seed=7, miniBatchFraction=min(1.0, ROUND_ROWS / sum(classes))).fit(sample)


def score(docs: DataFrame, model: FMClassificationModel | None, text_column: str = "text",
          metadata: tuple[str, ...] = (), result: str = "score") -> DataFrame:
    """Add the probability that a document is good; 0.5 throughout without a model.

    An input column named ``result`` is replaced; all other columns stay.
    """
    if model is None:
        return docs.withColumn(result, F.lit(0.5))
    intercept, weights, factors = model.intercept, model.linear.toArray(), model.factors.toArray()

    @F.pandas_udf("double")
    def probability(texts: pd.Series, about: pd.Series) -> pd.Series:
        sums = np.empty(len(texts))
        for k, (text, words) in enumerate(zip(texts, about)):
            places, values = features(text, words)
            parts = factors[places] * values[:, None]
            # Twice the sum over all pairs is the square of the sum less the sum of squares.
            pairs = (parts.sum(axis=0) ** 2 - (parts ** 2).sum(axis=0)).sum() / 2
            sums[k] = intercept + weights[places] @ values + pairs
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -500, 500))))

    return docs.withColumn(result, probability(F.col(text_column).cast("string"), _about(metadata)))


def held_out(id_column: str = "doc_id") -> Column:
    """A third of all ids, whose labels no model of this library learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores for every row of the ``documents`` table, learnt from its ``labels``."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{base}/labels.parquet").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
