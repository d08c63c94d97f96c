"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages to the ``documents`` table of a folder.  Every stage
takes the documents that the one before kept, and all but the last return them
with the columns they came with, whatever those are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import find_passages, is_contaminated
from shoplens.llm.jaccard_join import near_duplicate_components
from shoplens.llm.packing import pack_documents, text_cluster, token_length
from shoplens.llm.quality_model import held_out, score, train
from shoplens.llm.quality_rules import judge, measure
from shoplens.llm.store import keep
from shoplens.operators.common import bounded_broadcast


def _boxed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` next to a struct ``document`` with the whole row, which no column added later can overwrite."""
    return docs.select(F.struct(*docs.columns).alias("document"), *columns)


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the base rules or stand out in their language and source."""
    measured = keep(measure(_boxed(docs, "lang", "source", "text")).drop("text"))
    return judge(measured).where("kept").select("document.*")


def quality_classifier(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the classifier takes for bad ones.

    It learns from the labelled rows of the whole ``documents`` table, since
    most of the bad examples are gone from ``docs`` by now.
    """
    examples = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    model = train(examples, spark.read.parquet(f"{base}/labels.parquet").where(~held_out()))
    return score(_boxed(docs, "text"), model).where("score >= 0.5").select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows repeating an id count as copies of one document; rows without an id stay.
    """
    groups = keep(near_duplicate_components(docs))
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = keep(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    docs = docs.join(bounded_broadcast(others), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return docs
    repeated = bounded_broadcast(repeated)
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    hits = find_passages(_boxed(docs, "text"), spark.read.parquet(f"{base}/benchmark.parquet"))
    return hits.where(~is_contaminated()).select("document.*")


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Assign the remaining documents to training sequences."""
    sized = keep(docs.select("doc_id", "source", token_length().alias("n_tokens"), text_cluster().alias("cluster")))
    return pack_documents(sized, F.col("n_tokens"), F.col("cluster"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``base``; each but the last is written and read again."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, base))
    return STAGES[-1][1](spark, docs, base)
