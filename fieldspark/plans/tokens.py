"""Token minting: one token per eligible capture into a given wallet.

A token's id is derived from the capture's UUID, so a rerun, a retried task
or a replayed stream batch issues the very same token and a capture can
never hold two.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import key_uuid, key_uuid_sql
from ..functions.status import is_true
from ..operators.changes import update_from
from ..operators.hierarchy import in_scope, org_scope
from ..operators.sizing import broadcast_if_small
from ..sources.tables import Tables

DEFAULT_ROOT = 100
DEFAULT_WALLET = "f00dcafe-0000-4000-8000-000000000001"


def token_id(capture_uuid) -> F.Column:
    """Token UUID fixed by the capture alone."""
    return key_uuid("token", capture_uuid)


def eligible_for_tokens(trees: DataFrame, scoped_planters: DataFrame) -> DataFrame:
    """Active, approved, tokenless captures of the given planters."""
    ids = broadcast_if_small(scoped_planters.select(F.col("id").alias("planter_id")))
    return trees.where(
        is_true(F.col("active")) & is_true(F.col("approved")) & F.col("token_id").isNull()
    ).join(ids, "planter_id", "left_semi")


def tokens_for(captures: DataFrame, wallet_id: str | None) -> DataFrame:
    """Token rows for captures; a NULL wallet gives no rows."""
    rows = captures.select(
        F.col("id").alias("tree_id"),
        F.col("uuid").alias("capture_id"),
        F.lit(wallet_id).cast("string").alias("wallet_id"),
        token_id(F.col("uuid")).alias("token_id"),
    )
    return rows.where(F.col("wallet_id").isNotNull())


class MintResult(NamedTuple):
    tokens: DataFrame
    trees: DataFrame


def mint_tokens(
    trees: DataFrame,
    planter: DataFrame,
    org_edges: DataFrame,
    wallet_id: str | None = DEFAULT_WALLET,
    root: int = DEFAULT_ROOT,
) -> MintResult:
    """Tokens for eligible in-scope captures, and ``trees`` with the token
    stamped on each minted capture."""
    planters = in_scope(planter, "organization_id", org_scope(org_edges, root))
    tokens = tokens_for(eligible_for_tokens(trees, planters), wallet_id)
    stamped = update_from(
        trees,
        tokens.select(F.col("tree_id").alias("id"), F.col("token_id").alias("_tok")),
        "id",
        {"token_id": "_tok"},
    )
    return MintResult(tokens, stamped)


def run_mint_tokens(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mint_tokens(t.trees, t.planter, t.org_edges).tokens


MINT_TOKENS_SQL = f"""
WITH RECURSIVE scope(org_id) AS (
  SELECT 100::BIGINT
  UNION
  SELECT e.child_id FROM org_edges e JOIN scope s ON e.parent_id = s.org_id
)
SELECT t.id AS tree_id, t.uuid AS capture_id, 'f00dcafe-0000-4000-8000-000000000001' AS wallet_id,
       {key_uuid_sql("token", "t.uuid")} AS token_id
FROM trees t JOIN planter p ON p.id = t.planter_id
WHERE t.active AND t.approved AND t.token_id IS NULL
  AND p.organization_id IN (SELECT org_id FROM scope)
"""
