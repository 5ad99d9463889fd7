"""Earnings held against the captures that they pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import CURRENCY, tiered_amount
from ..functions.status import is_true
from ..sources.tables import Tables


def reconcile_earnings(earnings: DataFrame, trees: DataFrame) -> DataFrame:
    """One row per earnings id, recorded or stamped on captures, with a finding.

    The finding is the first that applies: ``no earning`` (only captures carry the
    id), ``repeated earning``, ``no captures``, ``other currency``, ``wrong amount``
    (not the tiered payout of the captures), ``ineligible captures`` (inactive or not
    approved) or ``ok``.  Both tables are reduced to one row per id before they meet.
    """
    stamped = trees.where("earnings_id is not null").groupBy("earnings_id").agg(
        F.count("*").alias("captures"),
        F.count_if(~(is_true(F.col("active")) & is_true(F.col("approved")))).alias("ineligible"),
    )
    recorded = earnings.groupBy(F.col("uuid").alias("earnings_id")).agg(
        F.count("*").alias("rows"), F.max("amount").alias("amount"), F.max("currency").alias("currency")
    )
    single = F.col("earning_rows") == 1
    count = {name: F.coalesce(c, F.lit(0)).cast("long") for name, c in (
        ("earning_rows", "rows"), ("captures_count", "captures"), ("ineligible_count", "ineligible"))}
    both = recorded.join(stamped, "earnings_id", "full").withColumns(count)
    checked = both.select(
        "earnings_id", *count,
        tiered_amount(F.col("captures_count")).alias("expected_amount"),
        F.when(single, F.col("amount")).alias("recorded_amount"),
        F.when(single, F.col("currency")).alias("currency"),
    )
    finding = (
        F.when(F.col("earning_rows") == 0, "no earning")
        .when(F.col("earning_rows") > 1, "repeated earning")
        .when(F.col("captures_count") == 0, "no captures")
        .when(~F.col("currency").eqNullSafe(CURRENCY), "other currency")
        .when(~F.col("recorded_amount").eqNullSafe(F.col("expected_amount")), "wrong amount")
        .when(F.col("ineligible_count") > 0, "ineligible captures")
        .otherwise("ok")
    )
    return checked.withColumn("finding", finding)


def run_reconcile_earnings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile_earnings(t.earnings, t.trees)


RECONCILE_EARNINGS_SQL = """
WITH ids AS (SELECT uuid AS id FROM earnings UNION SELECT earnings_id FROM trees WHERE earnings_id IS NOT NULL),
e AS (SELECT uuid AS id, count(*) AS n, any_value(amount) AS amount, any_value(currency) AS currency FROM earnings GROUP BY uuid),
c AS (
  SELECT earnings_id AS id, count(*) AS n, count(*) FILTER (WHERE (active AND approved) IS NOT TRUE) AS bad
  FROM trees GROUP BY earnings_id
),
r AS (
  SELECT ids.id AS earnings_id, coalesce(e.n, 0) AS earning_rows, coalesce(c.n, 0) AS captures_count,
         coalesce(c.bad, 0) AS ineligible_count,
         (least(coalesce(c.n, 0) // 100, 10) * 120000)::DECIMAL(18, 2) AS expected_amount,
         CASE WHEN e.n = 1 THEN e.amount END AS recorded_amount, CASE WHEN e.n = 1 THEN e.currency END AS currency
  FROM ids LEFT JOIN e ON e.id = ids.id LEFT JOIN c ON c.id = ids.id
)
SELECT *, CASE
  WHEN earning_rows = 0 THEN 'no earning'
  WHEN earning_rows > 1 THEN 'repeated earning'
  WHEN captures_count = 0 THEN 'no captures'
  WHEN currency IS DISTINCT FROM 'SLL' THEN 'other currency'
  WHEN recorded_amount IS DISTINCT FROM expected_amount THEN 'wrong amount'
  WHEN ineligible_count > 0 THEN 'ineligible captures'
  ELSE 'ok' END AS finding
FROM r
"""
