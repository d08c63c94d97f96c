"""How an action row is read: its kind, its category and product ids.

The log has no action-type column; the kind shows in which fields are set.
A row is a click when ``click_category_id`` is neither null nor -1, else an
order when ``order_category_ids`` is set, else a payment when
``pay_category_ids`` is set.  Id lists are comma-joined text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK, ORDER, PAY, SEARCH, OTHER = "click", "order", "pay", "search", "other"

# Leading/trailing white space of a list token (Java regex classes).
_EDGE_BLANKS = r"(?U)^\s+|\s+$"


def is_click() -> Column:
    """A click: ``click_category_id`` neither null nor -1."""
    c = F.col("click_category_id")
    return c.isNotNull() & (c != F.lit(-1))


def is_ranked_click() -> Column:
    """The stricter click test of the per-area rankings: id above -1."""
    return F.coalesce(F.col("click_category_id") > F.lit(-1), F.lit(False))


def action_kind(with_search: bool = False) -> Column:
    """``click``, ``order`` or ``pay`` (first that applies), else null.

    With ``with_search`` the remaining rows holding a search keyword are
    ``search`` and all others ``other``.
    """
    kind = (
        F.when(is_click(), F.lit(CLICK))
        .when(F.col("order_category_ids").isNotNull(), F.lit(ORDER))
        .when(F.col("pay_category_ids").isNotNull(), F.lit(PAY))
    )
    if with_search:
        kind = kind.when(F.col("search_keyword").isNotNull(), F.lit(SEARCH)).otherwise(F.lit(OTHER))
    return kind


def id_tokens(column: str | Column) -> Column:
    """Tokens of a comma list, untrimmed, with empty tokens dropped.

    Repeats stay.  A null list gives null, which ``explode`` turns into no row.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.array_remove(F.split(c, ",", -1), "")


def trimmed_id_set(column: str | Column) -> Column:
    """Distinct tokens of a comma list, each trimmed of white space, none empty."""
    c = F.col(column) if isinstance(column, str) else column
    trimmed = F.transform(F.split(c, ",", -1), lambda t: F.regexp_replace(t, _EDGE_BLANKS, ""))
    return F.array_distinct(F.filter(trimmed, lambda t: t != F.lit("")))


def category_tokens(kind: Column) -> Column:
    """The category ids a row counts for, as text, given its ``kind``."""
    return (
        F.when(kind == CLICK, F.array(F.col("click_category_id").cast("string")))
        .when(kind == ORDER, id_tokens("order_category_ids"))
        .when(kind == PAY, id_tokens("pay_category_ids"))
    )


def product_tokens(kind: Column) -> Column:
    """The product ids a row counts for, as text, given its ``kind``."""
    return (
        F.when(kind == CLICK, F.array(F.col("click_product_id").cast("string")))
        .when(kind == ORDER, id_tokens("order_product_ids"))
        .when(kind == PAY, id_tokens("pay_product_ids"))
    )


def kind_counts(kind: Column, prefix: str = "") -> list[Column]:
    """``click_count``, ``order_count`` and ``pay_count`` aggregates over ``kind``."""
    return [
        F.count_if(kind == CLICK).alias(f"{prefix}click_count"),
        F.count_if(kind == ORDER).alias(f"{prefix}order_count"),
        F.count_if(kind == PAY).alias(f"{prefix}pay_count"),
    ]
