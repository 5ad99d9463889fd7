"""Identity jobs: name keys, person linking, stakeholder sync and the
organization hierarchy reports.

Every job first reduces the organization hierarchy to the set of
organizations in scope (a small frame, broadcast behind a size check) and
then semi-joins the large tables against it, so planters and captures are
scanned once and never shuffled for the scope test.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import key_uuid, key_uuid_sql
from ..functions.status import is_true
from ..functions.text import contact, name_key
from ..operators.changes import insert_if_absent, update_from
from ..operators.hierarchy import in_scope, org_closure, org_descendants, org_scope, roots_frame
from ..operators.sizing import broadcast_if_small
from ..sources.tables import Tables

DEFAULT_ROOT = 100


def planter_name_keys(planter: DataFrame) -> DataFrame:
    """``(planter_id, name_key, person_id, organization_id)`` per planter."""
    return planter.select(
        F.col("id").alias("planter_id"),
        name_key(F.col("first_name"), F.col("last_name")).alias("name_key"),
        "person_id",
        "organization_id",
    )


def scoped(planter: DataFrame, org_edges: DataFrame, root: int) -> DataFrame:
    """Planters whose organization is the root or below it."""
    return in_scope(planter, "organization_id", org_scope(org_edges, root))


def unique_name_keys(planter: DataFrame, org_edges: DataFrame, root: int = DEFAULT_ROOT) -> DataFrame:
    """Keys held by exactly one in-scope planter, linked or not.

    One grouped aggregate with map-side combine; the single member is picked
    by a minimum over ``(planter_id, person_id)``, so no second join is
    needed to recover it.
    """
    keys = planter_name_keys(scoped(planter, org_edges, root)).where(F.col("name_key").isNotNull())
    g = keys.groupBy("name_key").agg(
        F.count("*").alias("_n"), F.min(F.struct("planter_id", "person_id")).alias("_m")
    )
    return g.where(F.col("_n") == 1).select(
        "name_key",
        F.col("_m.planter_id").alias("planter_id"),
        F.col("_m.person_id").isNull().alias("unlinked"),
    )


def namesake_groups(planter: DataFrame, org_edges: DataFrame, root: int = DEFAULT_ROOT) -> DataFrame:
    """Keys shared by two or more in-scope planters, with their sorted ids."""
    keys = planter_name_keys(scoped(planter, org_edges, root)).where(F.col("name_key").isNotNull())
    g = keys.groupBy("name_key").agg(
        F.count("*").alias("planter_count"), F.sort_array(F.collect_list("planter_id")).alias("planter_ids")
    )
    return g.where(F.col("planter_count") >= 2)


class LinkResult(NamedTuple):
    entities: DataFrame
    planter: DataFrame


def link_persons(
    planter: DataFrame, entity: DataFrame, org_edges: DataFrame, root: int = DEFAULT_ROOT
) -> LinkResult:
    """New person entities for unlinked in-scope planters with a unique key.

    ``entity_id`` is the highest existing entity id plus one plus the
    planter id, and ``stakeholder_uuid`` is derived from the planter id, so
    a rerun on the same tables gives the same rows; after the planters are
    linked a second run finds no unlinked unique key and adds nothing.
    """
    uniq = unique_name_keys(planter, org_edges, root).where(F.col("unlinked"))
    base = entity.select(F.max("id")).scalar()
    new = (
        planter.join(uniq.select(F.col("planter_id").alias("id")), "id", "left_semi")
        .select(
            (base + 1 + F.col("id")).alias("entity_id"),
            F.col("id").alias("planter_id"),
            F.lit("p").alias("type"),
            "first_name",
            "last_name",
            "email",
            "phone",
            key_uuid("person", F.col("id")).alias("stakeholder_uuid"),
        )
    )
    linked = update_from(
        planter,
        new.select(F.col("planter_id").alias("id"), F.col("entity_id").alias("_pid")),
        "id",
        {"person_id": "_pid"},
    )
    return LinkResult(new, linked)


def new_entity_rows(link: DataFrame) -> DataFrame:
    """Rows of ``link_persons`` shaped as ``entity`` rows for an append."""
    return link.select(
        F.col("entity_id").alias("id"),
        "type",
        F.lit(None).cast("string").alias("name"),
        "first_name",
        "last_name",
        "email",
        "phone",
        "stakeholder_uuid",
    )


def missing_stakeholders(entity: DataFrame, stakeholders: DataFrame | None = None) -> DataFrame:
    """Person entities with a UUID that is not yet a stakeholder.

    ``stakeholders`` has a column ``stakeholder_id``; by default the store is
    the UUIDs of organization entities (organizations already synced).
    """
    if stakeholders is None:
        stakeholders = entity.where(F.col("type") == "o").where(F.col("stakeholder_uuid").isNotNull()).select(
            F.col("stakeholder_uuid").alias("stakeholder_id")
        )
    persons = entity.where((F.col("type") == "p") & F.col("stakeholder_uuid").isNotNull()).select(
        F.col("id").alias("entity_id"), "stakeholder_uuid"
    )
    return persons.join(
        stakeholders.select(F.col("stakeholder_id").alias("stakeholder_uuid")).distinct(),
        "stakeholder_uuid",
        "left_anti",
    ).select("entity_id", "stakeholder_uuid")


def person_org_violations(planter: DataFrame, entity: DataFrame) -> DataFrame:
    """Persons with zero or several planters, with those planters' orgs."""
    per = planter.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.count("*").alias("planter_count"),
        F.sort_array(F.collect_set("organization_id")).alias("organization_ids"),
    )
    persons = entity.where(F.col("type") == "p").select(F.col("id").alias("person_id"))
    return (
        persons.join(per, "person_id", "left")
        .select(
            "person_id",
            F.coalesce(F.col("planter_count"), F.lit(0)).alias("planter_count"),
            F.coalesce(F.col("organization_ids"), F.array().cast("array<bigint>")).alias("organization_ids"),
        )
        .where(F.col("planter_count") != 1)
    )


class SyncResult(NamedTuple):
    rows: DataFrame
    stakeholders: DataFrame
    relations: DataFrame


def sync_stakeholders(
    entity: DataFrame,
    planter: DataFrame,
    org_edges: DataFrame,
    root: int = DEFAULT_ROOT,
    existing: DataFrame | None = None,
) -> SyncResult:
    """Person stakeholders and organization-to-person relations.

    Candidates are person entities with a UUID that link at least one
    in-scope planter and are not yet in ``existing`` (a frame with
    ``stakeholder_id``; empty by default).  Details come from the person's
    planter with the lowest id.  ``rows`` doubles as the validation report:
    ``write_stakeholders`` refuses to write when any ``planter_count`` is not
    exactly one.
    """
    in_scope_persons = (
        scoped(planter, org_edges, root).where(F.col("person_id").isNotNull()).select("person_id").distinct()
    )
    per_person = planter.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.count("*").alias("planter_count"),
        F.min(
            F.struct(
                F.col("id"),
                "first_name",
                "last_name",
                "email",
                "phone",
                "image_url",
                "organization_id",
            )
        ).alias("_p"),
    )
    persons = entity.where((F.col("type") == "p") & F.col("stakeholder_uuid").isNotNull()).select(
        F.col("id").alias("person_id"), F.col("stakeholder_uuid").alias("stakeholder_id")
    )
    if existing is not None:
        persons = persons.join(existing.select("stakeholder_id"), "stakeholder_id", "left_anti")
    orgs = broadcast_if_small(
        entity.select(F.col("id").alias("_org"), F.col("stakeholder_uuid").alias("parent_stakeholder_id"))
    )
    rows = (
        persons.join(in_scope_persons, "person_id", "left_semi")
        .join(per_person, "person_id")
        .join(orgs, F.col("_p.organization_id") == orgs["_org"], "left")
        .select(
            "person_id",
            "stakeholder_id",
            F.lit("Person").alias("type"),
            F.col("_p.first_name").alias("first_name"),
            F.col("_p.last_name").alias("last_name"),
            F.col("_p.email").alias("email"),
            F.col("_p.phone").alias("phone"),
            F.col("_p.image_url").alias("logo_url"),
            F.lit("").alias("org_name"),
            "parent_stakeholder_id",
            "planter_count",
        )
    )
    stakeholders = rows.select(
        F.col("stakeholder_id").alias("id"),
        "type",
        "first_name",
        "last_name",
        "email",
        "phone",
        "logo_url",
        "org_name",
    )
    relations = rows.where(F.col("parent_stakeholder_id").isNotNull()).select(
        F.col("parent_stakeholder_id").alias("parent_id"), F.col("stakeholder_id").alias("child_id")
    )
    return SyncResult(rows, stakeholders, relations)


class StakeholderSyncError(RuntimeError):
    """A person's organization could not be found exactly once."""


def write_stakeholders(result: SyncResult, stakeholder_path: str, relation_path: str) -> int:
    """Validate, then append stakeholders and relations; nothing is written
    when any person has other than exactly one planter.  Returns the number
    of stakeholders written."""
    bad = result.rows.where(F.col("planter_count") != 1).limit(1).count()
    if bad:
        raise StakeholderSyncError("persons without exactly one planter; see the rows of sync_stakeholders")
    rows = result.stakeholders.cache()
    try:
        rows.write.mode("append").parquet(stakeholder_path)
        result.relations.write.mode("append").parquet(relation_path)
        return rows.count()
    finally:
        rows.unpersist()


#: Organizations whose growers get messaging author handles.
APPROVED_ROOTS = [103, 106, 107, 112, 140, 170]


def provision_authors(
    growers: DataFrame,
    org_edges: DataFrame,
    roots: DataFrame | None,
    authors: DataFrame | None = None,
) -> DataFrame:
    """New messaging author handles: each grower's ``wallet``.

    ``growers`` has ``wallet`` and ``organization_id``; ``roots`` has
    ``root_id`` (the approved organizations, whose subtrees are included),
    or is ``None`` to take every grower.  Handles already in ``authors``
    (column ``handle``) and repeats are skipped, so a rerun adds nothing.
    """
    g = growers.where(F.col("wallet").isNotNull())
    if roots is not None:
        scope = org_descendants(org_edges, roots).select("org_id").distinct()
        g = in_scope(g, "organization_id", scope)
    handles = g.select(F.col("wallet").alias("handle"))
    if authors is None:
        return handles.distinct()
    return insert_if_absent(authors.select("handle"), handles, ["handle"])


def planter_contact(planter: DataFrame) -> DataFrame:
    return planter.select(F.col("id").alias("planter_id"), contact(F.col("phone"), F.col("email")).alias("contact"))


def org_scope_captures(trees: DataFrame, planter: DataFrame, org_edges: DataFrame, root: int = DEFAULT_ROOT) -> DataFrame:
    """Captures whose planter's organization is in the subtree of ``root``."""
    p = broadcast_if_small(
        scoped(planter, org_edges, root).select(F.col("id").alias("planter_id"), "organization_id")
    )
    return trees.select(F.col("id").alias("tree_id"), "planter_id").join(p, "planter_id").select(
        "tree_id", "planter_id", "organization_id"
    )


def org_rollup_counts(trees: DataFrame, planter: DataFrame, entity: DataFrame, org_edges: DataFrame) -> DataFrame:
    """Own and subtree capture counts for every organization entity.

    Captures are first counted per organization (map-side combine, one row
    per organization), and only those small counts are rolled up over the
    closure of the hierarchy, so the closure never meets the captures.
    """
    p = broadcast_if_small(planter.select(F.col("id").alias("planter_id"), "organization_id"))
    per_org = (
        trees.select("planter_id", "active")
        .join(p, "planter_id")
        .where(F.col("organization_id").isNotNull())
        .groupBy("organization_id")
        .agg(
            F.count("*").alias("n"),
            F.count(F.when(is_true(F.col("active")), 1)).alias("n_active"),
        )
    )
    orgs = entity.where(F.col("type") == "o").select(F.col("id").alias("organization_id"))
    closure = org_closure(org_edges).select(F.col("anc").alias("organization_id"), F.col("desc").alias("member"))
    pairs = orgs.select("organization_id", F.col("organization_id").alias("member")).unionByName(
        closure.join(orgs, "organization_id", "left_semi").where(F.col("organization_id") != F.col("member"))
    ).distinct()
    counts = per_org.select(F.col("organization_id").alias("member"), "n", "n_active")
    sub = pairs.join(counts, "member").groupBy("organization_id").agg(
        F.sum("n").alias("subtree_count"), F.sum("n_active").alias("subtree_active")
    )
    own = per_org.select("organization_id", F.col("n").alias("own_count"))
    return (
        orgs.join(own, "organization_id", "left")
        .join(sub, "organization_id", "left")
        .select(
            "organization_id",
            F.coalesce("own_count", F.lit(0)).cast("long").alias("own_count"),
            F.coalesce("subtree_count", F.lit(0)).cast("long").alias("subtree_count"),
            F.coalesce("subtree_active", F.lit(0)).cast("long").alias("subtree_active"),
        )
    )


# ---------------------------------------------------------------- runners


def run_name_keys(spark: SparkSession, root: str) -> DataFrame:
    return planter_name_keys(Tables(spark, root).planter).select("planter_id", "name_key")


def run_unique_name_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unique_name_keys(t.planter, t.org_edges)


def run_namesake_groups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return namesake_groups(t.planter, t.org_edges)


def run_link_persons(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return link_persons(t.planter, t.entity, t.org_edges).entities


def run_missing_stakeholders(spark: SparkSession, root: str) -> DataFrame:
    return missing_stakeholders(Tables(spark, root).entity)


def run_person_org_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return person_org_violations(t.planter, t.entity)


def run_sync_stakeholders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sync_stakeholders(t.entity, t.planter, t.org_edges).rows


def run_planter_contact(spark: SparkSession, root: str) -> DataFrame:
    return planter_contact(Tables(spark, root).planter)


def run_org_descendants(spark: SparkSession, root: str, roots: tuple[int, ...] = (100, 101, 113)) -> DataFrame:
    t = Tables(spark, root)
    return org_descendants(t.org_edges, roots_frame(spark, roots))


def run_provision_authors(spark: SparkSession, root: str) -> DataFrame:
    """New handles for growers under the approved organizations; a handle that
    any account holds already exists."""
    t = Tables(spark, root)
    growers = t.grower_account
    taken = growers.select(F.col("author_handle").alias("handle"))
    return provision_authors(growers, t.org_edges, roots_frame(spark, APPROVED_ROOTS), taken)


def run_org_scope_captures(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return org_scope_captures(t.trees, t.planter, t.org_edges)


def run_org_rollup_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return org_rollup_counts(t.trees, t.planter, t.entity, t.org_edges)


# ---------------------------------------------------------------- reference SQL

# Scope of organization 100: the root and everything reachable below it.
SCOPE_100_CTE = """
scope(org_id) AS (
  SELECT 100::BIGINT
  UNION
  SELECT e.child_id FROM org_edges e JOIN scope s ON e.parent_id = s.org_id
)"""

NAME_KEY_SQL_EXPR = (
    "regexp_replace(lower(trim(first_name)) || lower(trim(last_name)), '[ .\\-]', '', 'g')"
)

NAME_KEYS_SQL = f"""
SELECT id AS planter_id, {NAME_KEY_SQL_EXPR} AS name_key FROM planter
"""

UNIQUE_NAME_KEYS_SQL = f"""
WITH RECURSIVE {SCOPE_100_CTE},
keys AS (
  SELECT id AS planter_id, person_id, {NAME_KEY_SQL_EXPR} AS name_key
  FROM planter WHERE organization_id IN (SELECT org_id FROM scope)
)
SELECT name_key, min(planter_id) AS planter_id, bool_and(person_id IS NULL) AS unlinked
FROM keys WHERE name_key IS NOT NULL
GROUP BY name_key HAVING count(*) = 1
"""

NAMESAKE_GROUPS_SQL = f"""
WITH RECURSIVE {SCOPE_100_CTE},
keys AS (
  SELECT id AS planter_id, {NAME_KEY_SQL_EXPR} AS name_key
  FROM planter WHERE organization_id IN (SELECT org_id FROM scope)
)
SELECT name_key, count(*) AS planter_count, list_sort(list(planter_id)) AS planter_ids
FROM keys WHERE name_key IS NOT NULL
GROUP BY name_key HAVING count(*) >= 2
"""

LINK_PERSONS_SQL = f"""
WITH RECURSIVE {SCOPE_100_CTE},
keys AS (
  SELECT id AS planter_id, person_id, {NAME_KEY_SQL_EXPR} AS name_key
  FROM planter WHERE organization_id IN (SELECT org_id FROM scope)
),
uniq AS (
  SELECT min(planter_id) AS planter_id FROM keys WHERE name_key IS NOT NULL
  GROUP BY name_key HAVING count(*) = 1
)
SELECT (SELECT max(id) FROM entity) + 1 + p.id AS entity_id, p.id AS planter_id, 'p' AS type,
       p.first_name, p.last_name, p.email, p.phone, {key_uuid_sql("person", "p.id")} AS stakeholder_uuid
FROM planter p JOIN uniq u ON u.planter_id = p.id
WHERE p.person_id IS NULL
"""

MISSING_STAKEHOLDERS_SQL = """
SELECT id AS entity_id, stakeholder_uuid FROM entity
WHERE type = 'p' AND stakeholder_uuid IS NOT NULL
  AND stakeholder_uuid NOT IN (
    SELECT stakeholder_uuid FROM entity WHERE type = 'o' AND stakeholder_uuid IS NOT NULL)
"""

PERSON_ORG_VIOLATIONS_SQL = """
WITH per AS (
  SELECT person_id, count(*) AS n,
         list_sort(list(DISTINCT organization_id) FILTER (WHERE organization_id IS NOT NULL)) AS orgs
  FROM planter WHERE person_id IS NOT NULL GROUP BY person_id
)
SELECT e.id AS person_id, coalesce(per.n, 0) AS planter_count,
       coalesce(per.orgs, []::BIGINT[]) AS organization_ids
FROM entity e LEFT JOIN per ON per.person_id = e.id
WHERE e.type = 'p' AND coalesce(per.n, 0) <> 1
"""

SYNC_STAKEHOLDERS_SQL = f"""
WITH RECURSIVE {SCOPE_100_CTE},
per AS (
  SELECT person_id, count(*) AS planter_count, min(id) AS first_planter
  FROM planter WHERE person_id IS NOT NULL GROUP BY person_id
)
SELECT e.id AS person_id, e.stakeholder_uuid AS stakeholder_id, 'Person' AS type,
       p.first_name, p.last_name, p.email, p.phone, p.image_url AS logo_url, '' AS org_name,
       o.stakeholder_uuid AS parent_stakeholder_id, per.planter_count
FROM entity e
JOIN per ON per.person_id = e.id
JOIN planter p ON p.id = per.first_planter
LEFT JOIN entity o ON o.id = p.organization_id
WHERE e.type = 'p' AND e.stakeholder_uuid IS NOT NULL
  AND e.id IN (SELECT person_id FROM planter WHERE organization_id IN (SELECT org_id FROM scope))
"""

PLANTER_CONTACT_SQL = """
SELECT id AS planter_id, coalesce(phone, email) AS contact FROM planter
"""

ORG_DESCENDANTS_SQL = """
WITH RECURSIVE reach(root_id, org_id, depth) AS (
  SELECT r, r, 0 FROM (VALUES (100::BIGINT), (101::BIGINT), (113::BIGINT)) v(r)
  UNION
  SELECT reach.root_id, e.child_id, reach.depth + 1
  FROM reach JOIN org_edges e ON e.parent_id = reach.org_id
  WHERE reach.depth < 64
)
SELECT root_id, org_id, min(depth)::INTEGER AS depth FROM reach GROUP BY root_id, org_id
"""

ORG_SCOPE_CAPTURES_SQL = f"""
WITH RECURSIVE {SCOPE_100_CTE}
SELECT t.id AS tree_id, t.planter_id, p.organization_id
FROM trees t JOIN planter p ON p.id = t.planter_id
WHERE p.organization_id IN (SELECT org_id FROM scope)
"""

ORG_ROLLUP_COUNTS_SQL = """
WITH RECURSIVE reach(root_id, org_id) AS (
  SELECT id, id FROM entity WHERE type = 'o'
  UNION
  SELECT reach.root_id, e.child_id FROM reach JOIN org_edges e ON e.parent_id = reach.org_id
),
caps AS (
  SELECT p.organization_id, t.active FROM trees t JOIN planter p ON p.id = t.planter_id
)
SELECT e.id AS organization_id,
  (SELECT count(*) FROM caps WHERE caps.organization_id = e.id) AS own_count,
  (SELECT count(*) FROM caps WHERE caps.organization_id IN (SELECT org_id FROM reach WHERE root_id = e.id)) AS subtree_count,
  (SELECT count(*) FROM caps WHERE caps.active AND caps.organization_id IN (SELECT org_id FROM reach WHERE root_id = e.id)) AS subtree_active
FROM entity e WHERE e.type = 'o'
"""

PROVISION_AUTHORS_SQL = f"""
WITH RECURSIVE scope(org_id) AS (
  SELECT unnest({APPROVED_ROOTS})::BIGINT
  UNION
  SELECT e.child_id FROM org_edges e JOIN scope s ON e.parent_id = s.org_id
)
SELECT DISTINCT wallet AS handle FROM grower_account
WHERE organization_id IN (SELECT org_id FROM scope)
  AND wallet NOT IN (SELECT author_handle FROM grower_account WHERE author_handle IS NOT NULL)
"""
