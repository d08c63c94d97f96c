"""Page flow within sessions: moves, conversion rates, funnels, dwell, PageRank.

A session is all rows sharing ``session_id``, ordered by ``action_time`` as
text, then ``page_id`` (then ``date`` so that the order is total).  Every
row but the last makes a *move* to the next row's page, same-page moves and
repeated rows included.

A session holds at most a few thousand rows, so finding the next rows is one
window over ``session_id``.

Session starts and ends (landing and exit pages, bounces) need no ordering
at all: they are ``min``/``max`` of ``(action_time, page_id)`` structs, which
Spark aggregates map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from shoplens.functions.text import percent_text
from shoplens.functions.times import clock_seconds, valid_time
from shoplens.session import ensure_checkpoint_dir

def session_lookahead(rows: DataFrame, steps: int = 1, tiebreak: Sequence[str] = ("date",),
                      fields: Sequence[str] = ()) -> DataFrame:
    """Add ``ahead``: the next ``steps`` rows of the session as (action_time, page_id, *fields).

    ``rows`` needs ``session_id``, ``action_time``, ``page_id``, the
    ``tiebreak`` columns and ``fields``; all its columns are kept.  ``ahead``
    is shorter than ``steps`` only at the end of a session.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    session = Window.partitionBy("session_id").orderBy("action_time", "page_id", *tiebreak)
    step = F.struct("action_time", "page_id", *fields)
    return rows.withColumn("ahead", F.array_compact(F.array(*[F.lead(step, i).over(session) for i in range(1, steps + 1)])))


def session_moves(actions: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every move of every session: ``from_page``, ``to_page`` and ``carry`` columns.

    Also keeps ``action_time`` and ``next_time`` (the clock text of both rows).
    """
    cols = ["session_id", "action_time", "page_id", "date", *[c for c in carry if c != "date"]]
    ahead = session_lookahead(actions.select(*cols), 1)
    return ahead.where(F.size("ahead") == 1).select(
        *[c for c in carry], "action_time",
        F.col("page_id").alias("from_page"),
        F.get("ahead", 0)["page_id"].alias("to_page"),
        F.get("ahead", 0)["action_time"].alias("next_time"))


def page_transition_matrix(actions: DataFrame) -> DataFrame:
    """Counts and shares of every page-to-next-page move."""
    counts = session_moves(actions).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))
    leaving = F.sum("moves").over(Window.partitionBy("from_page"))
    return counts.select("from_page", "to_page", "moves", (F.col("moves") / leaving).cast("double").alias("share"))


def page_next_top3(actions: DataFrame, k: int = 3) -> DataFrame:
    """For each page, the ``k`` pages most often visited directly after it."""
    counts = session_moves(actions).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))
    w = Window.partitionBy("from_page").orderBy(F.desc("moves"), F.asc("to_page"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("from_page", "to_page", "moves", F.col("rank").cast("int").alias("rank")))


def flow_pairs(flow: Sequence[int]) -> list[tuple[int, int]]:
    """Distinct adjacent pairs of a page flow, in flow order."""
    seen: list[tuple[int, int]] = []
    for a, b in zip(flow, flow[1:]):
        if (a, b) not in seen:
            seen.append((int(a), int(b)))
    return seen


def flow_pair_predicate(pairs: list[tuple[int, int]], src: Column, dst: Column) -> Column:
    return reduce(lambda x, y: x | y, [(src == a) & (dst == b) for a, b in pairs])


def flow_counts(log: DataFrame, flow: Sequence[int], keys: Sequence[str]) -> DataFrame | None:
    """Moves and visits per flow pair (and ``keys``) in one aggregation.

    Rows on a first page of some pair are grouped by their page and their
    next page (null at a session's end): the group sizes summed per page are
    the visits, the group of (a, b) is the number of moves a -> b.
    """
    pairs = flow_pairs(flow)
    if not pairs:
        return None
    firsts = sorted({a for a, _ in pairs})
    cols = ["session_id", "action_time", "page_id", "date"]
    ahead = session_lookahead(log.select(*cols), 1)
    nxt = F.when(F.size("ahead") == 1, F.get("ahead", 0)["page_id"])
    grouped = (ahead.where(F.col("page_id").isin(firsts))
               .groupBy(*keys, "page_id", nxt.alias("next_page"))
               .agg(F.count(F.lit(1)).alias("n")))
    visits = F.sum("n").over(Window.partitionBy(*keys, "page_id"))
    with_visits = grouped.withColumn("visits", visits)
    return with_visits.where(flow_pair_predicate(pairs, F.col("page_id"), F.col("next_page"))).select(
        *keys,
        F.concat_ws("->", F.col("page_id").cast("string"), F.col("next_page").cast("string")).alias("page_jump"),
        F.col("n").alias("moves"), F.col("visits").cast("long").alias("visits"))


def page_conversion_rate(log: DataFrame, flow: Sequence[int], task_id: str) -> DataFrame:
    """Per adjacent flow pair (a, b): moves a -> b divided by rows on page a.

    Pairs are independent, so this is not a cumulative funnel; a pair with
    no move gives no row, and a flow shorter than two pages gives none.
    """
    counts = flow_counts(log, flow, [])
    if counts is None:
        return log.sparkSession.createDataFrame(
            [], "task_id string, page_jump string, conversion_rate string")
    return counts.select(F.lit(task_id).alias("task_id"), "page_jump",
                         percent_text((F.col("moves") / F.col("visits")).cast("double")).alias("conversion_rate"))


def page_conversion_rate_by_day(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Flow-pair conversion per filing day; a move belongs to its first row's day."""
    counts = flow_counts(actions, flow, ["date"])
    if counts is None:
        return actions.sparkSession.createDataFrame(
            [], "date string, page_jump string, moves bigint, visits bigint, conversion_rate double")
    return counts.select("date", "page_jump", "moves", "visits",
                         (F.col("moves") / F.col("visits")).cast("double").alias("conversion_rate"))


def page_dwell_time(actions: DataFrame) -> DataFrame:
    """Per page: how long a user stays before the next action of the session.

    Rows with an invalid clock time are left out before ordering; dwell is
    whole seconds between the two clock times, read without a time zone.
    """
    valid = actions.where(valid_time("action_time"))
    moves = session_moves(valid)
    dwell = clock_seconds("next_time") - clock_seconds("action_time")
    return (moves.select(F.col("from_page").alias("page_id"), dwell.alias("dwell"))
            .groupBy("page_id").agg(F.count(F.lit(1)).alias("views"),
                                    F.avg("dwell").cast("double").alias("avg_dwell_seconds"),
                                    F.max("dwell").cast("long").alias("max_dwell_seconds")))


def page_flow_funnel(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Sessions that contain pages f1..fk as k consecutive rows, for each k.

    Each row starting on f1 looks ahead ``len(flow) - 1`` rows; its match
    length is how far the flow's prefix holds.  A session's best match
    length decides every step it reaches, so one aggregation per session
    and one final row of counts give all steps (zero counts included).
    """
    spark = actions.sparkSession
    schema = "step int, page_id bigint, sessions bigint"
    flow = [int(p) for p in flow]
    if not flow:
        return spark.createDataFrame([], schema)
    cols = ["session_id", "action_time", "page_id", "date"]
    if len(flow) > 1:
        rows = session_lookahead(actions.select(*cols), len(flow) - 1)
    else:
        rows = actions.select(*cols).withColumn("ahead", F.array().cast("array<struct<action_time:string,page_id:bigint>>"))
    matched = F.col("page_id") == F.lit(flow[0])
    length = F.when(matched, F.lit(1)).otherwise(F.lit(0))
    for i, page in enumerate(flow[1:]):
        matched = matched & F.coalesce(F.get(F.col("ahead"), i)["page_id"] == F.lit(page), F.lit(False))
        length = length + F.when(matched, F.lit(1)).otherwise(F.lit(0))
    best = rows.groupBy("session_id").agg(F.max(length).alias("best"))
    per_step = best.agg(*[F.count_if(F.col("best") >= k).alias(f"s{k}") for k in range(1, len(flow) + 1)])
    stacked = ", ".join(f"{k}, CAST({page} AS BIGINT), s{k}" for k, page in enumerate(flow, start=1))
    return per_step.select(F.expr(f"stack({len(flow)}, {stacked}) AS (step, page_id, sessions)")).select(
        F.col("step").cast("int"), "page_id", F.col("sessions").cast("long"))


def _session_ends(actions: DataFrame) -> DataFrame:
    """Per session: first and last (action_time, page_id) and row count."""
    key = F.struct("action_time", "page_id")
    return actions.groupBy("session_id").agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("rows"))


def landing_page_counts(actions: DataFrame) -> DataFrame:
    """How many sessions start on each page."""
    return (_session_ends(actions).groupBy(F.col("first.page_id").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def exit_page_counts(actions: DataFrame) -> DataFrame:
    """How many sessions end on each page."""
    return (_session_ends(actions).groupBy(F.col("last.page_id").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def session_bounce_rate(actions: DataFrame) -> DataFrame:
    """Per landing page: sessions, single-row sessions and their share."""
    ends = _session_ends(actions)
    return (ends.groupBy(F.col("first.page_id").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("rows") == 1).alias("bounces"))
            .withColumn("bounce_rate", (F.col("bounces") / F.col("sessions")).cast("double")))


def page_rank(actions: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
              max_iterations: int = 200) -> DataFrame:
    """PageRank of pages in the graph of moves, edges weighted by move counts.

    The graph is small next to the log (one edge per page pair seen), so
    the log is read once to build it and the power iteration runs over the
    edge table only.  Each iteration is a join and a sum, cut from its
    lineage with ``checkpoint`` in the shared folder; pages without moves
    out spread their rank evenly, which enters as one scalar per iteration.
    Iteration stops when the L1 change falls below ``tolerance``; if it has
    not after ``max_iterations``, that is an error.
    """
    spark = actions.sparkSession
    ensure_checkpoint_dir(spark)
    edges = (session_moves(actions).groupBy(F.col("from_page").alias("src"), F.col("to_page").alias("dst"))
             .agg(F.count(F.lit(1)).alias("w")))
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    transitions = (edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
                   .checkpoint())
    nodes = actions.select("page_id").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "page_id bigint, rank double")
    has_out = out.select(F.col("src").alias("page_id"), F.lit(True).alias("has_out")).checkpoint()
    ranks = nodes.select("page_id", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_rank = F.sum(F.when(F.col("has_out").isNull(), F.col("rank")))
    dangling = ranks.join(has_out, "page_id", "left").agg(dangling_rank).first()[0] or 0.0
    for _ in range(max_iterations):
        contrib = (ranks.join(transitions, ranks.page_id == transitions.src)
                   .groupBy(F.col("dst").alias("page_id")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (nodes.join(contrib, "page_id", "left")
               .select("page_id", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"))
               .checkpoint())
        # One pass gives both the change since the last iteration and the next dangling mass.
        delta, dangling = (new.join(ranks.withColumnRenamed("rank", "old"), "page_id")
                           .join(has_out, "page_id", "left")
                           .agg(F.sum(F.abs(F.col("rank") - F.col("old"))), dangling_rank).first())
        dangling = dangling or 0.0
        ranks = new
        if delta is not None and delta < tolerance:
            return ranks.select("page_id", F.col("rank").cast(DoubleType()))
    raise RuntimeError(f"ranks still change by {delta} after {max_iterations} iterations (tolerance {tolerance})")


_MOVES_SQL = """
ordered AS (
  SELECT *, lead(page_id) OVER w AS to_page, lead(action_time) OVER w AS next_time
  FROM {source} WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id, date)),
moves AS (SELECT date, page_id AS from_page, to_page, action_time, next_time FROM ordered
          WHERE to_page IS NOT NULL)"""

PAGE_TRANSITION_MATRIX_SQL = f"""
WITH {_MOVES_SQL.format(source='user_visit_action').strip()},
counts AS (SELECT from_page, to_page, count(*) AS moves FROM moves GROUP BY 1, 2)
SELECT from_page, to_page, moves, moves / sum(moves) OVER (PARTITION BY from_page) AS share FROM counts
"""

PAGE_NEXT_TOP3_SQL = f"""
WITH {_MOVES_SQL.format(source='user_visit_action').strip()},
counts AS (SELECT from_page, to_page, count(*) AS moves FROM moves GROUP BY 1, 2)
SELECT from_page, to_page, moves, CAST(rn AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY from_page ORDER BY moves DESC, to_page) AS rn FROM counts)
WHERE rn <= 3
"""

PAGE_CONVERSION_RATE_SQL = f"""
WITH conditioned AS (
  SELECT a.* FROM user_visit_action a JOIN user_info u
    ON a.user_id = u.user_id AND u.age >= 20 AND u.age <= 50),
{_MOVES_SQL.format(source='conditioned').strip()},
pairs AS (SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) p(a, b)),
visits AS (SELECT page_id, count(*) AS v FROM conditioned GROUP BY 1),
hits AS (SELECT p.a, p.b, count(*) AS m FROM moves JOIN pairs p ON from_page = p.a AND to_page = p.b
         GROUP BY 1, 2)
SELECT 'standard-run' AS task_id, CAST(a AS VARCHAR) || '->' || CAST(b AS VARCHAR) AS page_jump,
       printf('%.2f%%', (m / v) * 100) AS conversion_rate
FROM hits JOIN visits ON hits.a = visits.page_id
"""

PAGE_CONVERSION_RATE_BY_DAY_SQL = f"""
WITH {_MOVES_SQL.format(source='user_visit_action').strip()},
pairs AS (SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) p(a, b)),
visits AS (SELECT date, page_id, count(*) AS v FROM user_visit_action GROUP BY 1, 2),
hits AS (SELECT date, p.a, p.b, count(*) AS m FROM moves JOIN pairs p ON from_page = p.a AND to_page = p.b
         GROUP BY 1, 2, 3)
SELECT hits.date, CAST(a AS VARCHAR) || '->' || CAST(b AS VARCHAR) AS page_jump,
       CAST(m AS BIGINT) AS moves, CAST(v AS BIGINT) AS visits, m / v AS conversion_rate
FROM hits JOIN visits ON hits.a = visits.page_id AND hits.date = visits.date
"""

PAGE_DWELL_TIME_SQL = f"""
WITH valid AS (
  SELECT * FROM user_visit_action
  WHERE regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
{_MOVES_SQL.format(source='valid').strip()}
SELECT from_page AS page_id, count(*) AS views,
       avg(epoch(strptime(next_time, '%Y-%m-%d %H:%M:%S')) - epoch(strptime(action_time, '%Y-%m-%d %H:%M:%S')))
         AS avg_dwell_seconds,
       CAST(max(epoch(strptime(next_time, '%Y-%m-%d %H:%M:%S'))
                - epoch(strptime(action_time, '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS max_dwell_seconds
FROM moves GROUP BY 1
"""

PAGE_FLOW_FUNNEL_SQL = """
WITH ordered AS (
  SELECT session_id, page_id AS p1,
         lead(page_id, 1) OVER w AS p2, lead(page_id, 2) OVER w AS p3, lead(page_id, 3) OVER w AS p4,
         lead(page_id, 4) OVER w AS p5, lead(page_id, 5) OVER w AS p6, lead(page_id, 6) OVER w AS p7
  FROM user_visit_action WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id, date)),
best AS (
  SELECT session_id, max(CASE WHEN p1 = 1 THEN
           CASE WHEN p2 IS DISTINCT FROM 2 THEN 1 WHEN p3 IS DISTINCT FROM 3 THEN 2
                WHEN p4 IS DISTINCT FROM 4 THEN 3 WHEN p5 IS DISTINCT FROM 5 THEN 4
                WHEN p6 IS DISTINCT FROM 6 THEN 5 WHEN p7 IS DISTINCT FROM 7 THEN 6 ELSE 7 END
           ELSE 0 END) AS b
  FROM ordered GROUP BY 1),
steps AS (SELECT * FROM (VALUES (1), (2), (3), (4), (5), (6), (7)) s(k))
SELECT CAST(k AS INTEGER) AS step, CAST(k AS BIGINT) AS page_id,
       CAST((SELECT count(*) FROM best WHERE b >= k) AS BIGINT) AS sessions
FROM steps
"""

LANDING_PAGE_COUNTS_SQL = """
SELECT page_id, count(*) AS sessions FROM (
  SELECT session_id, arg_min(page_id, (action_time, page_id)) AS page_id FROM user_visit_action GROUP BY 1)
GROUP BY 1
"""

EXIT_PAGE_COUNTS_SQL = """
SELECT page_id, count(*) AS sessions FROM (
  SELECT session_id, arg_max(page_id, (action_time, page_id)) AS page_id FROM user_visit_action GROUP BY 1)
GROUP BY 1
"""

SESSION_BOUNCE_RATE_SQL = """
SELECT page_id, count(*) AS sessions, count_if(n = 1) AS bounces, count_if(n = 1) / count(*) AS bounce_rate
FROM (SELECT session_id, arg_min(page_id, (action_time, page_id)) AS page_id, count(*) AS n
      FROM user_visit_action GROUP BY 1)
GROUP BY 1
"""
