"""Quality rules for documents whose cutoffs follow each language and source.

All of it is SQL expressions over whole texts.  A first pass measures every
document; the ratios that the rules look at go into quantile sketches, one per
language, source and rule.  A sketch counts documents by logarithmic bucket, so
sketches of any parts of the corpus merge by adding counts, in any order and
with the same result.  The cutoffs read off them are joined back to the
measures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.store import keep

_SPACE = " \t\n\x0b\x0c\r"
_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

# Buckets grow by this factor, so a quantile is off by at most a tenth.
GROWTH = 1.2
# A ratio below this counts as zero: no rule looks at finer differences.
SMALLEST = 0.001
# A cutoff lies this many times the spread above the third quartile, and never below the rule's floor: the
# ratio up to which a text is ordinary whatever its peers are like.
SPREADS = 3.0
FLOORS = {"symbols_per_word": 0.3, "dup_lines_per_line": 0.5, "repeated_words": 0.3, "odd_word_length": 0.5}
# A group's cutoff is at most this many times its parent's.  The parent of a source is its language, that of a language
# the whole table, and that of the whole table the floor.
MOST_OVER_PARENT = 1.5
# Documents at which a group's own cutoff counts as much as its parent's.
EVEN_WEIGHT = 100
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))

    def covered(found: Column) -> Column:
        def again(x: Column, k: Column) -> Column:
            same = F.coalesce(F.get(found, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
                F.get(found, k + 1)["h"] == x["h"], F.lit(False))
            return F.when(same, F.array(x["i"], x["i"] + 1, x["i"] + 2)).otherwise(F.array().cast("array<int>"))
        return F.size(F.array_distinct(F.flatten(F.transform(found, again))))
    return _with(F.sort_array(windows), covered)


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts that the rules use; input columns of the same names are replaced.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line) and
    ``n_repeat_words`` (words in three-word windows that occur twice or more).
    A null text counts as empty.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    in_words = F.char_length(F.translate(text, _SPACE, ""))
    found = _with(F.regexp_extract_all(text, F.lit(_WORD), 0), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeat_words(words).cast("long").alias("n_repeat_words")))
    docs = docs.withColumn("_lines", _with(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))))
    return (docs.withColumn("_words", found)
            .withColumns({"n_words": F.col("_words.n_words"), "word_chars": in_words.cast("long"),
                          "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, _SYMBOLS, ""))).cast("long"),
                          "n_dup_lines": F.col("_lines.dup"), "n_repeat_words": F.col("_words.n_repeat_words"),
                          "n_lines": F.col("_lines.n")}).drop("_words", "_lines"))


def _ratios() -> dict[str, Column]:
    """What the adaptive rules look at, by name; higher is worse."""
    words = F.greatest("n_words", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "dup_lines_per_line": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeated_words": F.col("n_repeat_words") / words,
            "odd_word_length": F.abs(F.log2(F.greatest("word_chars", F.lit(1)) / words / 5))}


def sketches(measured: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Quantile sketches: documents per group, rule and logarithmic bucket of the rule's ratio."""
    ratio = F.explode(F.create_map(*(x for name, r in _ratios().items() for x in (F.lit(name), r.cast("double")))))
    bucket = F.when(F.col("value") < SMALLEST, 0).otherwise(
        F.ceil(F.log(F.col("value") / SMALLEST) / F.log(F.lit(GROWTH))) + 1).cast("int")
    return (measured.select(*groups, ratio.alias("rule", "value")).groupBy(*groups, "rule", bucket.alias("bucket"))
            .agg(F.count("*").alias("n")))


def _floor() -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for pair in FLOORS.items() for x in pair)), F.col("rule"))


def _own_cutoffs(found: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """What each group's own sketches suggest, with its number of documents."""
    group = Window.partitionBy(*groups, "rule")
    upto = F.sum("n").over(group.orderBy("bucket"))
    ranked = found.groupBy(*groups, "rule", "bucket").agg(F.sum("n").alias("n")).select(
        *groups, "rule", "bucket", upto.alias("upto"), F.sum("n").over(group).alias("total"))
    value = F.when(F.col("bucket") == 0, 0.0).otherwise(SMALLEST * F.pow(F.lit(GROWTH), F.col("bucket") - 1))
    quantile = {q: F.min(F.when(F.col("upto") >= q * F.col("total"), value)) for q in (0.5, 0.75)}
    return (ranked.groupBy(*groups, "rule").agg(quantile[0.5].alias("mid"), quantile[0.75].alias("high"),
                                                F.first("total").alias("total"))
            .select(*groups, "rule", "total",
                    F.greatest(_floor(), F.col("high") + SPREADS * (F.col("high") - F.col("mid"))).alias("own")))


def cutoffs(found: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The highest ratio allowed per group and rule, read off merged sketches.

    Sketches merge upwards, from all ``groups`` to the first and to the whole
    table.  Each cutoff is bounded by its parent's and drawn towards it, the more
    so the fewer documents the group has; so neither a small group nor one with
    much junk makes its own junk ordinary.
    """
    found = keep(found)
    above = None
    for level in (groups[:k] for k in range(len(groups) + 1)):
        own = _own_cutoffs(found, level)
        if above is None:
            own = own.withColumn("parent", _floor())
        else:
            shared = [*level[:-1], "rule"]
            parents = above.select(*(F.col(c).alias(f"_{c}") for c in shared), F.col("most").alias("parent"))
            own = own.join(parents, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in shared])
        weight = F.col("total") / (F.col("total") + EVEN_WEIGHT)
        bounded = F.least("own", MOST_OVER_PARENT * F.col("parent"))
        above = own.select(*level, "rule", F.greatest(
            _floor(), F.pow(bounded, weight) * F.pow("parent", 1 - weight)).alias("most"))
    return above


def base_failed() -> Column:
    """The rules that hold everywhere: at least 50 words, of which at most half are repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(measured: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A document is kept if it passes the base rules and none of its ratios
    exceeds the cutoff of its language and source (see ``cutoffs``).  Documents with a null
    language or source form groups of their own.
    """
    limits = cutoffs(sketches(measured, groups), groups).groupBy(*(F.col(g).alias(f"_{g}") for g in groups)).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "most"))).alias("_most"))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
    ok = ~base_failed()
    for rule, ratio in _ratios().items():
        ok = ok & (ratio <= F.col("_most")[rule])
    return (measured.join(limits, same, "left").withColumn("base_failed", base_failed())
            .withColumn("kept", F.coalesce(ok, F.lit(False))).drop("_most", *(f"_{g}" for g in groups)))


def document_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict for every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang", "source", "text")
    judged = judge(keep(measure(docs).drop("text")))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")
