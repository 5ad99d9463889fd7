"""Reporting tables and CSV exports.

Reports are denormalized joins of the capture table to small dimension
tables (planters, organizations, species, catchments).  The dimensions are
broadcast behind size checks and the scope test is a semi-join, so a report
over all captures is one pass over ``trees`` with no shuffle of the fact
rows.  Exports share the sinks of ``sources.sinks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_end, month_label, month_start, ts_literal, utc_day
from ..functions.status import is_true, verification_status
from ..functions.text import contact
from ..operators.hierarchy import in_scope, org_scope
from ..operators.sizing import broadcast_if_small
from ..operators.spatial import with_regions_left
from ..sources.tables import Tables
from .regions_sql import containment_sql

DEFAULT_ROOT = 100
CATCHMENT = 3


def scoped_planters(planter: DataFrame, org_edges: DataFrame, root: int) -> DataFrame:
    return in_scope(planter, "organization_id", org_scope(org_edges, root))


# ---------------------------------------------------------------- reports


def catchment_regions(geo_regions: DataFrame) -> DataFrame:
    return geo_regions.where(F.col("type_id") == CATCHMENT).select("id", "geom", F.col("name").alias("catchment"))


def reported_captures(trees: DataFrame, planter: DataFrame, org_edges: DataFrame, root: int = DEFAULT_ROOT) -> DataFrame:
    """Active captures of planters in scope, with the planter's columns.

    The filter on the stored ``planter_identifier`` runs at the scan.
    """
    planters = broadcast_if_small(
        scoped_planters(planter, org_edges, root).select(
            F.col("id").alias("planter_id"),
            F.col("first_name").alias("planter_first_name"),
            F.col("last_name").alias("planter_last_name"),
            contact(F.col("phone"), F.col("email")).alias("_contact"),
            "gender",
            F.col("organization_id").alias("_org"),
        )
    )
    return trees.where(is_true(F.col("active")) & F.col("planter_identifier").isNotNull()).select(
        F.col("id").alias("_tid"),
        "uuid",
        "planter_id",
        "time_created",
        "lat",
        "lon",
        "note",
        "approved",
        "planting_organization_id",
        "species_id",
        "estimated_geometric_location",
    ).join(planters, "planter_id")


def capture_report(
    trees: DataFrame,
    planter: DataFrame,
    entity: DataFrame,
    tree_species: DataFrame,
    geo_regions: DataFrame,
    org_edges: DataFrame,
    root: int = DEFAULT_ROOT,
) -> DataFrame:
    """One row per active in-scope capture and containing catchment.

    A capture in no catchment keeps one row with a NULL catchment.  The output
    identifier is the planter's phone, else email.
    """
    caps = reported_captures(trees, planter, org_edges, root)
    orgs = broadcast_if_small(entity.select(F.col("id").alias("_eid"), "stakeholder_uuid", "name"))
    species = broadcast_if_small(tree_species.select(F.col("id").alias("_sid"), F.col("name").alias("species")))
    with_catch = with_regions_left(caps, catchment_regions(geo_regions), "_tid", "estimated_geometric_location")
    po = orgs.select(
        F.col("_eid").alias("_po"),
        F.col("stakeholder_uuid").alias("planting_organization_uuid"),
        F.col("name").alias("planting_organization_name"),
    )
    to = orgs.select(F.col("_eid").alias("_to"), F.col("stakeholder_uuid").alias("tree_organization_uuid"))
    out = (
        with_catch.join(po, with_catch["_org"] == po["_po"], "left")
        .join(to, with_catch["planting_organization_id"] == to["_to"], "left")
        .join(species, with_catch["species_id"] == species["_sid"], "left")
    )
    return out.select(
        F.col("uuid").alias("capture_uuid"),
        "planter_first_name",
        "planter_last_name",
        F.col("_contact").alias("planter_identifier"),
        F.col("time_created").alias("capture_created_at"),
        "lat",
        "lon",
        "note",
        "approved",
        "planting_organization_uuid",
        "planting_organization_name",
        "species",
        "catchment",
        "gender",
        "tree_organization_uuid",
        F.lit(None).cast("string").alias("tree_id"),
    )


def verification_status_counts(trees: DataFrame) -> DataFrame:
    return (
        trees.select(
            "planting_organization_id", verification_status(F.col("active"), F.col("approved")).alias("status")
        )
        .groupBy("planting_organization_id", "status")
        .agg(F.count("*").alias("capture_count"))
    )


def month_bounds(trees: DataFrame) -> DataFrame:
    """Bounds and label of the previous month for each capture date."""
    days = trees.select(utc_day(F.col("time_created")).alias("day")).distinct()
    return days.select(
        "day",
        month_start(F.col("day")).alias("month_start"),
        month_end(F.col("day")).alias("month_end"),
        month_label(F.col("day")).alias("label"),
    )


def dense_rank_desc(counts: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """``1 + number of rows with a larger value``, without a global window.

    Rows are first reduced to a histogram of distinct values (small next to
    the rows), the histogram is ranked in one partition, and the rank is
    broadcast back by value.  So the ranking never funnels all rows through
    one task.
    """
    hist = counts.groupBy(value).agg(F.count("*").alias("_k"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.coalesce(F.sum("_k").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    return counts.join(broadcast_if_small(ranks), value)


def captures_per_planter(trees: DataFrame, planter: DataFrame) -> DataFrame:
    """Captures (all statuses) and active captures per known planter, with
    the competition rank by count."""
    per = (
        trees.where(F.col("planter_id").isNotNull())
        .groupBy("planter_id")
        .agg(F.count("*").alias("capture_count"), F.count(F.when(is_true(F.col("active")), 1)).alias("active_count"))
        .join(planter.select(F.col("id").alias("planter_id")), "planter_id", "left_semi")
    )
    return dense_rank_desc(per, "capture_count").select("planter_id", "capture_count", "active_count", "rank")


# ---------------------------------------------------------------- exports


def export_captures(
    trees: DataFrame,
    planter: DataFrame,
    org_edges: DataFrame,
    date: str = "2024-06-30",
    root: int = DEFAULT_ROOT,
) -> DataFrame:
    """In-scope captures up to the cut-off with their verification status."""
    planters = broadcast_if_small(scoped_planters(planter, org_edges, root).select(F.col("id").alias("planter_id")))
    return (
        trees.where(F.col("time_created") <= ts_literal(date))
        .join(planters, "planter_id", "left_semi")
        .select(
            "id",
            "planter_id",
            "device_identifier",
            "planter_identifier",
            verification_status(F.col("active"), F.col("approved")).alias("verification_status"),
            "species_id",
            "token_id",
            "time_created",
        )
    )


def export_growers(
    planter_registrations: DataFrame,
    planter: DataFrame,
    org_edges: DataFrame,
    date: str = "2024-01-01",
    root: int = DEFAULT_ROOT,
    k: int = 20,
) -> DataFrame:
    """The ``k`` registrations with the highest planter id before ``date``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    small merge, so the whole registration table is never sorted.
    """
    planters = broadcast_if_small(
        scoped_planters(planter, org_edges, root).select(
            "id", "first_name", "last_name", "email", "phone", "image_url"
        )
    )
    regs = planter_registrations.where(F.col("created_at") < ts_literal(date)).select(
        F.col("planter_id").alias("id"), F.col("created_at").alias("registered_at")
    )
    return (
        regs.join(planters, "id")
        .orderBy(F.col("id").desc(), F.col("registered_at").asc())
        .limit(k)
        .select("id", "first_name", "last_name", "email", "phone", "image_url", "registered_at")
    )


def export_planter_totals(
    trees: DataFrame, planter: DataFrame, entity: DataFrame, org_edges: DataFrame, root: int = DEFAULT_ROOT
) -> DataFrame:
    """Capture count per in-scope planter with its organization's name,
    largest first, ties by lower id.  Counting happens before the joins."""
    planters = scoped_planters(planter, org_edges, root).select(
        "id", "first_name", "last_name", "organization_id", "image_url"
    )
    counts = trees.where(F.col("planter_id").isNotNull()).groupBy("planter_id").agg(
        F.count("*").alias("tree_count")
    )
    names = broadcast_if_small(entity.select(F.col("id").alias("_eid"), "name"))
    out = counts.join(planters, counts["planter_id"] == planters["id"]).join(
        names, F.col("organization_id") == names["_eid"], "left"
    )
    return out.select(
        "id", "first_name", "last_name", "tree_count", "name", "organization_id", "image_url"
    ).orderBy(F.col("tree_count").desc(), F.col("id").asc())


def tree_report(
    tree: DataFrame, trees: DataFrame, grower_account: DataFrame, entity: DataFrame, tree_species: DataFrame
) -> DataFrame:
    """One reporting row per active tree, with its latest capture and that one's grower.

    ``trees`` holds the captures.  A tree needs its capture and an account of the
    capture's planter, of several the one with the lowest id; organization and species
    may be missing. 
    """
    named = grower_account.select(
        F.col("planter_id"),
        F.struct(
            "id",
            F.col("first_name").alias("planter_first_name"),
            F.col("last_name").alias("planter_last_name"),
            F.col("wallet").alias("planter_identifier"),
            F.col("organization_id").alias("_org"),
        ).alias("_account"),
    )
    accounts = named.where(F.col("planter_id").isNotNull()).groupBy("planter_id").agg(F.min("_account").alias("_account"))
    organizations = entity.select(
        F.col("id").alias("_org"),
        F.col("stakeholder_uuid").alias("planting_organization_uuid"),
        F.col("name").alias("planting_organization_name"),
    )
    species = tree_species.select(F.col("id").alias("species_id"), F.col("name").alias("species"))
    captures = trees.select(F.col("id").alias("latest_capture_id"), "planter_id", "note")
    return (
        tree.where(F.col("status") == "active")
        .select("uuid", "created_at", "lat", "lon", "latest_capture_id", "species_id")
        .join(captures, "latest_capture_id")
        .join(accounts.select("planter_id", "_account.*"), "planter_id")
        .join(organizations, "_org", "left")
        .join(species, "species_id", "left")
        .select(
            F.col("uuid").alias("tree_uuid"),
            F.col("created_at").alias("tree_created_at"),
            "planter_first_name",
            "planter_last_name",
            "planter_identifier",
            "lat",
            "lon",
            "note",
            "planting_organization_uuid",
            "planting_organization_name",
            "species",
        )
    )


# The earnings export's columns, in file order.
EARNINGS_EXPORT_COLUMNS = [
    "id",
    "worker_id",
    "contract_id",
    "funder_id",
    "amount",
    "currency",
    "calculated_at",
    "consolidation_rule_id",
    "consolidation_period_start",
    "consolidation_period_end",
    "payment_confirmation_id",
    "payment_system",
    "payment_confirmed_by",
    "payment_confirmation_method",
    "paid_at",
    "payment_confirmed_at",
    "status",
    "batch_id",
]


def export_earnings(earnings: DataFrame, day: str) -> tuple[str, DataFrame]:
    """Earnings paid in the calendar month before ``day``, and the export's
    file name ``earning-YYYY-MM.csv``.

    The period is ``[first day of that month, first day of the next)`` in
    UTC, applied to ``paid_at`` and pushed to the scan.
    """
    import datetime as dt

    d = dt.date.fromisoformat(day[:10])
    first_this = d.replace(day=1)
    last_prev = first_this - dt.timedelta(days=1)
    first_prev = last_prev.replace(day=1)
    rows = earnings.where(
        (F.col("paid_at") >= ts_literal(first_prev.isoformat())) & (F.col("paid_at") < ts_literal(first_this.isoformat()))
    ).select(*EARNINGS_EXPORT_COLUMNS)
    return f"earning-{first_prev:%Y-%m}.csv", rows


# ---------------------------------------------------------------- runners


def run_capture_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capture_report(t.trees, t.planter, t.entity, t.tree_species, t.geo_regions, t.org_edges)


def run_tree_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tree_report(t.tree, t.trees, t.grower_account, t.entity, t.tree_species)


def run_export_earnings(spark: SparkSession, root: str) -> DataFrame:
    return export_earnings(Tables(spark, root).earnings, "2024-07-15")[1]


def run_verification_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return verification_status_counts(Tables(spark, root).trees)


def run_month_bounds(spark: SparkSession, root: str) -> DataFrame:
    return month_bounds(Tables(spark, root).trees)


def run_captures_per_planter(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return captures_per_planter(t.trees, t.planter)


def run_export_captures(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return export_captures(t.trees, t.planter, t.org_edges)


def run_export_growers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return export_growers(t.planter_registrations, t.planter, t.org_edges)


def run_export_planter_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return export_planter_totals(t.trees, t.planter, t.entity, t.org_edges)


# ---------------------------------------------------------------- reference SQL

_SCOPE = """
WITH RECURSIVE scope(org_id) AS (
  SELECT 100::BIGINT
  UNION
  SELECT e.child_id FROM org_edges e JOIN scope s ON e.parent_id = s.org_id
)"""

VERIFICATION_STATUS_COUNTS_SQL = """
SELECT planting_organization_id,
       CASE WHEN active AND approved THEN 'Approved'
            WHEN active AND NOT approved THEN 'Awaiting'
            WHEN NOT active AND NOT approved THEN 'Rejected' END AS status,
       count(*) AS capture_count
FROM trees GROUP BY ALL
"""

MONTH_BOUNDS_SQL = """
WITH d AS (SELECT DISTINCT (time_created AT TIME ZONE 'UTC')::DATE AS day FROM trees)
SELECT day,
       (date_trunc('month', day) - INTERVAL 1 MONTH)::DATE AS month_start,
       (date_trunc('month', day) - INTERVAL 1 DAY)::DATE AS month_end,
       strftime(date_trunc('month', day) - INTERVAL 1 MONTH, '%Y-%m') AS label
FROM d
"""

CAPTURES_PER_PLANTER_SQL = """
WITH per AS (
  SELECT t.planter_id, count(*) AS capture_count, count(*) FILTER (WHERE t.active) AS active_count
  FROM trees t WHERE t.planter_id IN (SELECT id FROM planter) GROUP BY t.planter_id
)
SELECT planter_id, capture_count, active_count,
       (rank() OVER (ORDER BY capture_count DESC))::INTEGER AS rank
FROM per
"""

EXPORT_CAPTURES_SQL = _SCOPE + """
SELECT t.id, t.planter_id, t.device_identifier, t.planter_identifier,
       CASE WHEN t.active AND t.approved THEN 'Approved'
            WHEN t.active AND NOT t.approved THEN 'Awaiting'
            WHEN NOT t.active AND NOT t.approved THEN 'Rejected' END AS verification_status,
       t.species_id, t.token_id, t.time_created
FROM trees t JOIN planter p ON p.id = t.planter_id
WHERE t.time_created <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
  AND p.organization_id IN (SELECT org_id FROM scope)
"""

EXPORT_GROWERS_SQL = _SCOPE + """
SELECT p.id, p.first_name, p.last_name, p.email, p.phone, p.image_url, r.created_at AS registered_at
FROM planter_registrations r JOIN planter p ON p.id = r.planter_id
WHERE r.created_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND p.organization_id IN (SELECT org_id FROM scope)
ORDER BY p.id DESC, r.created_at ASC
LIMIT 20
"""

CAPTURE_REPORT_SQL = """
WITH RECURSIVE scope(org_id) AS (
  SELECT 100::BIGINT
  UNION
  SELECT e.child_id FROM org_edges e JOIN scope s ON e.parent_id = s.org_id
),
caps AS (
  SELECT t.*, p.first_name AS p_first, p.last_name AS p_last, coalesce(p.phone, p.email) AS p_contact,
         p.gender AS p_gender, p.organization_id AS p_org
  FROM trees t JOIN planter p ON p.id = t.planter_id
  WHERE t.active AND t.planter_identifier IS NOT NULL AND p.organization_id IN (SELECT org_id FROM scope)
),
pts AS (
  SELECT id AS key, estimated_geometric_location.lon AS px, estimated_geometric_location.lat AS py
  FROM caps
  WHERE estimated_geometric_location.lon IS NOT NULL AND estimated_geometric_location.lat IS NOT NULL
),""" + containment_sql("type_id = 3") + """
SELECT c.uuid AS capture_uuid, c.p_first AS planter_first_name, c.p_last AS planter_last_name,
       c.p_contact AS planter_identifier, c.time_created AS capture_created_at, c.lat, c.lon, c.note,
       c.approved, po.stakeholder_uuid AS planting_organization_uuid, po.name AS planting_organization_name,
       s.name AS species, g.name AS catchment, c.p_gender AS gender, tor.stakeholder_uuid AS tree_organization_uuid,
       NULL::VARCHAR AS tree_id
FROM caps c
LEFT JOIN contains k ON k.key = c.id
LEFT JOIN geo_regions g ON g.id = k.region_id
LEFT JOIN entity po ON po.id = c.p_org
LEFT JOIN entity tor ON tor.id = c.planting_organization_id
LEFT JOIN tree_species s ON s.id = c.species_id
"""

EXPORT_PLANTER_TOTALS_SQL = _SCOPE + """
SELECT p.id, p.first_name, p.last_name, count(*) AS tree_count, e.name, p.organization_id, p.image_url
FROM trees t JOIN planter p ON p.id = t.planter_id
LEFT JOIN entity e ON e.id = p.organization_id
WHERE p.organization_id IN (SELECT org_id FROM scope)
GROUP BY ALL
ORDER BY tree_count DESC, p.id
"""

EXPORT_EARNINGS_SQL = f"""
SELECT {", ".join(EARNINGS_EXPORT_COLUMNS)} FROM earnings
WHERE paid_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND paid_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""

TREE_REPORT_SQL = """
WITH account AS (SELECT * FROM grower_account QUALIFY row_number() OVER (PARTITION BY planter_id ORDER BY id) = 1)
SELECT t.uuid AS tree_uuid, t.created_at AS tree_created_at, g.first_name AS planter_first_name,
       g.last_name AS planter_last_name, g.wallet AS planter_identifier, t.lat, t.lon, c.note,
       e.stakeholder_uuid AS planting_organization_uuid, e.name AS planting_organization_name, s.name AS species
FROM tree t JOIN trees c ON c.id = t.latest_capture_id JOIN account g ON g.planter_id = c.planter_id
LEFT JOIN entity e ON e.id = g.organization_id LEFT JOIN tree_species s ON s.id = t.species_id
WHERE t.status = 'active'
"""
