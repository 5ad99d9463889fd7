"""Contract earnings: consolidate unpaid captures per planter and term, price
them with the tiered rule, and stamp the captures with the earnings id.

Plan shape: the eligible captures are a filtered scan of ``trees`` semi-joined
to the eligible planters (a broadcast of a checked size), matched to contract
terms by a broadcast range join against disjoint *term pieces* (so each
capture meets at most one piece and no per-capture regrouping is needed),
then aggregated once per ``(term, planter)`` with map-side partial
aggregation.  A planter holding a large share of all captures only feeds
partial aggregates into the shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import ts_literal
from ..functions.ids import key_uuid, key_uuid_sql
from ..functions.money import CURRENCY, payout_tiers, tiered_amount
from ..functions.status import is_true
from ..operators.changes import update_from
from ..operators.hierarchy import in_scope, org_scope
from ..operators.ordered import bucketed_rank
from ..operators.sizing import broadcast_if_small
from ..sources.tables import Tables

DEFAULT_ROOT = 100
DEFAULT_AS_OF = "2025-01-01T00:00:00Z"
# Terms are looked up by blocks of so many days, and by day at their ends.
BLOCK_DAYS = 256


def unpaid_eligible(trees: DataFrame) -> DataFrame:
    """Active, approved captures with no earnings yet (NULL flags fail)."""
    return trees.where(
        is_true(F.col("active")) & is_true(F.col("approved")) & F.col("earnings_id").isNull()
    )


def linked_planters(planter: DataFrame, entity: DataFrame) -> DataFrame:
    """Planters whose ``person_id`` names an entity, with that entity's UUID."""
    persons = entity.select(
        F.col("id").alias("person_id"), F.col("stakeholder_uuid").alias("worker_id")
    )
    return planter.select(F.col("id").alias("planter_id"), "person_id", "organization_id").join(
        persons, "person_id"
    )


# ---------------------------------------------------------------- term matching


def term_pieces(terms: DataFrame) -> DataFrame:
    """Cut the time axis at every boundary of the active terms.

    Each piece ``[piece_start, piece_end)`` lies inside the same set of terms,
    so it carries the earliest covering term by ``(start_date, end_date, id)``
    and how many active terms cover it.  Pieces are disjoint and their number
    is at most twice the number of terms.
    """
    active = terms.where(is_true(F.col("active"))).select("id", "start_date", "end_date")
    bounds = (
        active.select(F.col("start_date").alias("b"))
        .union(active.select(F.col("end_date").alias("b")))
        .distinct()
    )
    # Consecutive boundaries form the pieces; the boundary list has at most
    # two rows per term, so one ordered window over it is cheap.
    nxt = bounds.select(
        F.col("b").alias("piece_start"), F.lead("b").over(Window.orderBy("b")).alias("piece_end")
    ).where(F.col("piece_end").isNotNull())
    cover = nxt.join(
        active,
        (active["start_date"] <= nxt["piece_start"]) & (active["end_date"] >= nxt["piece_end"]),
    )
    return cover.groupBy("piece_start", "piece_end").agg(
        F.min(F.struct("start_date", "end_date", "id")).alias("_first"),
        F.count("*").cast("int").alias("terms_matched"),
    ).select(
        "piece_start",
        "piece_end",
        F.col("_first.id").alias("term_id"),
        F.col("_first.start_date").alias("term_start"),
        "terms_matched",
    )


def _utc_day_number(ts) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("long")


def _block(day: F.Column) -> F.Column:
    return F.floor(day / F.lit(BLOCK_DAYS)).cast("long")


def match_terms(captures: DataFrame, terms: DataFrame, time_col: str = "time_created") -> DataFrame:
    """Captures inside an active term, with the earliest such term.

    ``start_date <= t < end_date``; a capture in several terms is paid to the
    earliest by ``(start_date, end_date, id)``; ``terms_matched`` counts them.
    Captures in no active term drop out.

    A piece is listed under each block of ``BLOCK_DAYS`` days that it covers, and
    under the single days of the blocks it begins and ends in.  A capture looks
    up its day and its block (hash lookups in tables sized by the terms, not the
    captures); as pieces are disjoint, at most one of the two finds a piece.
    A term without a real end thus costs a row per block, not per day.
    """
    first = _utc_day_number(F.col("piece_start"))
    last = _utc_day_number(F.col("piece_end") - F.expr("INTERVAL 1 MICROSECOND"))
    blocks = F.sequence(_block(first) + 1, _block(last) - 1)
    pieces = term_pieces(terms).withColumns({"_first": first, "_last": last})
    by_block = pieces.where(_block(F.col("_last")) - _block(F.col("_first")) > 1).withColumn("_block", F.explode(blocks))
    head_end = F.least("_last", (_block(F.col("_first")) + 1) * BLOCK_DAYS - 1)
    tail_start = F.greatest(head_end + 1, _block(F.col("_last")) * BLOCK_DAYS)
    tail = F.when(tail_start <= F.col("_last"), F.sequence(tail_start, F.col("_last"))).otherwise(F.array().cast("array<bigint>"))
    by_day = pieces.withColumn("_day", F.explode(F.concat(F.sequence("_first", head_end), tail)))

    t = F.col(time_col)
    found = F.struct("term_id", "terms_matched")
    days = broadcast_if_small(by_day.select("_day", "piece_start", "piece_end", found.alias("_near")))
    whole = broadcast_if_small(by_block.select("_block", found.alias("_wide")))
    located = captures.withColumn("_at", _utc_day_number(t))
    inside = (F.col("_at") == F.col("_day")) & (t >= F.col("piece_start")) & (t < F.col("piece_end"))
    return (
        located.join(days, inside, "left")
        .join(whole, _block(F.col("_at")) == F.col("_block"), "left")
        .withColumn("_term", F.coalesce("_near", "_wide"))
        .where("_term is not null")
        .select(*[F.col(c) for c in captures.columns], "_term.term_id", "_term.terms_matched")
    )


# ---------------------------------------------------------------- aggregates


def consolidate_captures(captures: DataFrame, keys: list[str]) -> DataFrame:
    """Count, first and last time and sorted capture ids per group."""
    return captures.groupBy(*keys).agg(
        F.count("*").alias("captures_count"),
        F.min("time_created").alias("first_capture"),
        F.max("time_created").alias("last_capture"),
        F.min("id").alias("first_capture_id"),
        F.sort_array(F.collect_list("id")).alias("capture_ids"),
    )


def sub_org_per_planter(trees: DataFrame, entity: DataFrame) -> DataFrame:
    """Lowest non-NULL planting organization over all of a planter's captures,
    and that organization's stakeholder UUID (NULL when no entity has the id).
    """
    lowest = (
        trees.where(F.col("planter_id").isNotNull() & F.col("planting_organization_id").isNotNull())
        .groupBy("planter_id")
        .agg(F.min("planting_organization_id").alias("organization_id"))
    )
    orgs = entity.select(
        F.col("id").alias("organization_id"), F.col("stakeholder_uuid").alias("sub_organization")
    )
    return lowest.join(orgs, "organization_id", "left").select(
        "planter_id", "organization_id", "sub_organization"
    )


def rank_captures(trees: DataFrame, planter: DataFrame) -> DataFrame:
    """Rank of each linked capture among its person's captures by time.

    Equal times share a rank and leave gaps (``1 +`` the number of strictly
    earlier captures).  A person may hold a large share of all captures, so
    the rank is computed per ``(person, hour)`` window plus the person's
    count on earlier days (see ``bucketed_rank``); no window holds more than
    one person-hour.
    """
    persons = broadcast_if_small(
        planter.where(F.col("person_id").isNotNull()).select(
            F.col("id").alias("planter_id"), "person_id"
        )
    )
    linked = trees.select(F.col("id").alias("tree_id"), "planter_id", "time_created").join(persons, "planter_id")
    return bucketed_rank(linked, "person_id", "time_created", "capture_rank").select(
        "tree_id", "person_id", "capture_rank"
    )


# ---------------------------------------------------------------- the job


class EarningsResult(NamedTuple):
    earnings: DataFrame
    trees: DataFrame


def contract_earnings(
    trees: DataFrame,
    planter: DataFrame,
    entity: DataFrame,
    org_edges: DataFrame,
    contract_terms: DataFrame,
    root: int = DEFAULT_ROOT,
    as_of: str = DEFAULT_AS_OF,
) -> EarningsResult:
    """One earnings row per ``(term, planter)`` with eligible captures.

    Eligible: active and approved, unpaid, planter in the subtree of ``root``
    and linked to a person entity, inside an active term (earliest term wins).
    Returns the earnings rows and ``trees`` with ``earnings_id`` stamped on
    every counted capture, so a rerun on the updated tables adds nothing.
    """
    scope = org_scope(org_edges, root)
    owners = broadcast_if_small(in_scope(linked_planters(planter, entity), "organization_id", scope))
    eligible = unpaid_eligible(trees).select("id", "planter_id", "time_created").join(
        owners, "planter_id"
    )
    matched = match_terms(eligible, contract_terms)
    grouped = (
        matched.groupBy("term_id", "planter_id", "person_id", "worker_id")
        .agg(
            F.count("*").alias("captures_count"),
            F.min("time_created").alias("consolidation_period_start"),
            F.max("time_created").alias("consolidation_period_end"),
            F.min("id").alias("_first_id"),
        )
    )
    subs = sub_org_per_planter(trees, entity).select("planter_id", "sub_organization")
    earnings = grouped.join(subs, "planter_id", "left").select(
        "term_id",
        "planter_id",
        "person_id",
        "worker_id",
        "captures_count",
        tiered_amount(F.col("captures_count")).alias("amount"),
        F.lit(CURRENCY).alias("currency"),
        "consolidation_period_start",
        "consolidation_period_end",
        ts_literal(as_of).alias("calculated_at"),
        F.lit("calculated").alias("status"),
        "sub_organization",
        key_uuid("earnings", F.col("planter_id"), F.col("_first_id")).alias("earnings_id"),
    )
    # Stamp by joining on the group key, not through an id array.
    stamps = matched.select(F.col("id"), "term_id", "planter_id").join(
        earnings.select("term_id", "planter_id", F.col("earnings_id").alias("_new_earnings_id")),
        ["term_id", "planter_id"],
    ).select("id", "_new_earnings_id")
    stamped = update_from(trees, stamps, "id", {"earnings_id": "_new_earnings_id"})
    return EarningsResult(earnings, stamped)


def tiered_payout(trees: DataFrame) -> DataFrame:
    """Tiers and amount per planter from its active, approved captures."""
    counts = (
        trees.where(
            F.col("planter_id").isNotNull() & is_true(F.col("active")) & is_true(F.col("approved"))
        )
        .groupBy("planter_id")
        .agg(F.count("*").alias("captures_count"))
    )
    return counts.select(
        "planter_id",
        "captures_count",
        payout_tiers(F.col("captures_count")).alias("tiers"),
        tiered_amount(F.col("captures_count")).alias("amount"),
    )


# ---------------------------------------------------------------- runners


def run_contract_earnings(spark: SparkSession, root_dir: str) -> DataFrame:
    t = Tables(spark, root_dir)
    return contract_earnings(t.trees, t.planter, t.entity, t.org_edges, t.contract_terms).earnings


def run_match_terms(spark: SparkSession, root_dir: str) -> DataFrame:
    t = Tables(spark, root_dir)
    caps = t.trees.select(F.col("id").alias("tree_id"), "time_created")
    return match_terms(caps, t.contract_terms).select("tree_id", "term_id", "terms_matched")


def run_consolidate_captures(
    spark: SparkSession, root_dir: str, start: str = "2021-07-01", end: str = "2023-07-01"
) -> DataFrame:
    """Unpaid eligible captures of one period ``[start, end)`` per planter."""
    t = Tables(spark, root_dir)
    owners = broadcast_if_small(linked_planters(t.planter, t.entity))
    caps = unpaid_eligible(t.trees).where(
        (F.col("time_created") >= ts_literal(start)) & (F.col("time_created") < ts_literal(end))
    ).select("id", "planter_id", "time_created").join(owners, "planter_id")
    out = consolidate_captures(caps, ["planter_id", "person_id", "worker_id"])
    return out.select(
        "planter_id",
        "person_id",
        F.col("worker_id").alias("stakeholder_uuid"),
        "captures_count",
        "first_capture",
        "last_capture",
        "capture_ids",
    )


def run_tiered_payout(spark: SparkSession, root_dir: str) -> DataFrame:
    return tiered_payout(Tables(spark, root_dir).trees)


def run_sub_org_per_planter(spark: SparkSession, root_dir: str) -> DataFrame:
    t = Tables(spark, root_dir)
    return sub_org_per_planter(t.trees, t.entity)


def run_rank_captures(spark: SparkSession, root_dir: str) -> DataFrame:
    t = Tables(spark, root_dir)
    return rank_captures(t.trees, t.planter)


# ---------------------------------------------------------------- reference SQL

_SCOPE = """
WITH RECURSIVE scope(org_id) AS (
  SELECT 100::BIGINT
  UNION
  SELECT e.child_id FROM org_edges e JOIN scope s ON e.parent_id = s.org_id
)"""

CONTRACT_EARNINGS_SQL = _SCOPE + f""",
elig AS (
  SELECT t.id, t.planter_id, t.time_created, p.person_id, e.stakeholder_uuid AS worker_id
  FROM trees t JOIN planter p ON p.id = t.planter_id JOIN entity e ON e.id = p.person_id
  WHERE t.active AND t.approved AND t.earnings_id IS NULL
    AND p.organization_id IN (SELECT org_id FROM scope)
),
m AS (
  SELECT el.*, c.id AS term_id,
         row_number() OVER (PARTITION BY el.id ORDER BY c.start_date, c.end_date, c.id) AS rn
  FROM elig el JOIN contract_terms c
    ON c.active AND el.time_created >= c.start_date AND el.time_created < c.end_date
),
g AS (
  SELECT term_id, planter_id, person_id, worker_id, count(*) AS n,
         min(time_created) AS s, max(time_created) AS e, min(id) AS first_id
  FROM m WHERE rn = 1 GROUP BY ALL
),
sub AS (
  SELECT planter_id, min(planting_organization_id) AS org FROM trees
  WHERE planter_id IS NOT NULL AND planting_organization_id IS NOT NULL GROUP BY planter_id
)
SELECT g.term_id, g.planter_id, g.person_id, g.worker_id, g.n AS captures_count,
       (least(g.n // 100, 10) * 120000)::DECIMAL(18, 2) AS amount, 'SLL' AS currency,
       g.s AS consolidation_period_start, g.e AS consolidation_period_end,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculated_at, 'calculated' AS status,
       o.stakeholder_uuid AS sub_organization,
       {key_uuid_sql("earnings", "g.planter_id", "g.first_id")} AS earnings_id
FROM g LEFT JOIN sub ON sub.planter_id = g.planter_id LEFT JOIN entity o ON o.id = sub.org
"""

CONSOLIDATE_CAPTURES_SQL = """
SELECT t.planter_id, p.person_id, e.stakeholder_uuid, count(*) AS captures_count,
       min(t.time_created) AS first_capture, max(t.time_created) AS last_capture,
       list_sort(list(t.id)) AS capture_ids
FROM trees t JOIN planter p ON p.id = t.planter_id JOIN entity e ON e.id = p.person_id
WHERE t.active AND t.approved AND t.earnings_id IS NULL
  AND t.time_created >= TIMESTAMPTZ '2021-07-01 00:00:00+00'
  AND t.time_created < TIMESTAMPTZ '2023-07-01 00:00:00+00'
GROUP BY t.planter_id, p.person_id, e.stakeholder_uuid
"""

TIERED_PAYOUT_SQL = """
SELECT planter_id, count(*) AS captures_count, least(count(*) // 100, 10)::INTEGER AS tiers,
       (least(count(*) // 100, 10) * 120000)::DECIMAL(18, 2) AS amount
FROM trees WHERE planter_id IS NOT NULL AND active AND approved GROUP BY planter_id
"""

MATCH_TERMS_SQL = """
WITH m AS (
  SELECT t.id AS tree_id, c.id AS term_id,
         row_number() OVER (PARTITION BY t.id ORDER BY c.start_date, c.end_date, c.id) AS rn,
         count(*) OVER (PARTITION BY t.id) AS n
  FROM trees t JOIN contract_terms c
    ON c.active AND t.time_created >= c.start_date AND t.time_created < c.end_date
)
SELECT tree_id, term_id, n::INTEGER AS terms_matched FROM m WHERE rn = 1
"""

RANK_CAPTURES_SQL = """
SELECT t.id AS tree_id, p.person_id,
       (rank() OVER (PARTITION BY p.person_id ORDER BY t.time_created))::INTEGER AS capture_rank
FROM trees t JOIN planter p ON p.id = t.planter_id
WHERE p.person_id IS NOT NULL
"""

SUB_ORG_PER_PLANTER_SQL = """
WITH s AS (
  SELECT planter_id, min(planting_organization_id) AS organization_id FROM trees
  WHERE planter_id IS NOT NULL AND planting_organization_id IS NOT NULL GROUP BY planter_id
)
SELECT s.planter_id, s.organization_id, e.stakeholder_uuid AS sub_organization
FROM s LEFT JOIN entity e ON e.id = s.organization_id
"""
