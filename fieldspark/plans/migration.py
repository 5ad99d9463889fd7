"""Moving growers and captures of the older app into the newer schema.

Ids derive from the rows that they stand for, so a repeated run gives the same rows,
and the write steps skip what is there.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.status import is_true
from ..functions.text import contact
from ..sources.sinks import append_absent
from ..sources.tables import Tables


class CaptureMigration(NamedTuple):
    captures: DataFrame
    quarantine: DataFrame


def first_accounts(grower_account: DataFrame) -> DataFrame:
    """For each planter with accounts, the lowest account id: planter_id, account_id."""
    linked = grower_account.where(F.col("planter_id").isNotNull())
    return linked.groupBy("planter_id").agg(F.min("id").alias("account_id"))


def migrate_captures(trees: DataFrame, grower_account: DataFrame) -> CaptureMigration:
    """Active, approved captures as rows of the newer capture table.

    A capture keeps its number as id.  Captures whose planter is unknown or has no
    account go to quarantine as they are, until ``migrate_growers`` made the account.
    """
    eligible = trees.where(is_true(F.col("active")) & is_true(F.col("approved")))
    owned = eligible.join(first_accounts(grower_account), "planter_id", "left")
    captures = owned.where(F.col("account_id").isNotNull()).select(
        "id",
        "uuid",
        F.col("account_id").alias("grower_account_id"),
        "planting_organization_id",
        F.col("time_created").alias("captured_at"),
        "lat",
        "lon",
        "note",
        "image_url",
    )
    return CaptureMigration(captures, owned.where(F.col("account_id").isNull()).select(*trees.columns))


def migrate_growers(planter: DataFrame, planter_registrations: DataFrame, grower_account: DataFrame) -> DataFrame:
    """An account for each planter without one, with the time of the first registration.

    Ids continue after the highest account id, in the order of planter ids.
    """
    registered = planter_registrations.groupBy("planter_id").agg(F.min("created_at").alias("registered_at"))
    last = grower_account.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    lowest = planter.agg(F.min("id")).scalar()
    missing = planter.withColumnRenamed("id", "planter_id").join(grower_account.select("planter_id"), "planter_id", "left_anti")
    return missing.join(registered, "planter_id", "left").select(
        (last + 1 + F.col("planter_id") - lowest).alias("id"),
        "planter_id",
        contact(F.col("phone"), F.col("email")).alias("wallet"),
        "first_name",
        "last_name",
        "organization_id",
        "image_url",
        "registered_at",
    )


def publish_captures(result: CaptureMigration, captures_path: str, quarantine_path: str) -> None:
    """Append captures that the table lacks, and quarantined ones not listed yet."""
    append_absent(result.captures, captures_path, ["uuid"])
    append_absent(result.quarantine, quarantine_path, ["id"])


def publish_growers(accounts: DataFrame, path: str) -> None:
    """Append accounts of planters that have none in the table at ``path``."""
    append_absent(accounts, path, ["planter_id"])


def run_migrate_captures(spark: SparkSession, root: str) -> DataFrame:
    """The rows for the newer capture table."""
    t = Tables(spark, root)
    return migrate_captures(t.trees, t.grower_account).captures


def run_migrate_growers(spark: SparkSession, root: str) -> DataFrame:
    """The rows for the grower account table."""
    t = Tables(spark, root)
    return migrate_growers(t.planter, t.planter_registrations, t.grower_account)


MIGRATE_CAPTURES_SQL = """
SELECT t.id, t.uuid, g.id AS grower_account_id, t.planting_organization_id, t.time_created AS captured_at,
       t.lat, t.lon, t.note, t.image_url
FROM trees t JOIN (SELECT planter_id, min(id) AS id FROM grower_account GROUP BY planter_id) g USING (planter_id)
WHERE t.active AND t.approved
"""

MIGRATE_GROWERS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM grower_account) + 1 + p.id - (SELECT min(id) FROM planter) AS id,
       p.id AS planter_id, coalesce(p.phone, p.email) AS wallet, p.first_name, p.last_name, p.organization_id,
       p.image_url, (SELECT min(r.created_at) FROM planter_registrations r WHERE r.planter_id = p.id) AS registered_at
FROM planter p WHERE p.id NOT IN (SELECT planter_id FROM grower_account WHERE planter_id IS NOT NULL)
"""
