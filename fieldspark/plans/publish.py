"""Write steps of the jobs: where each result goes and how it replaces or
extends what is there.

Jobs compute new DataFrames; these functions put them in place.  Tables
that a job both reads and changes are written to a new location (a Parquet
path that a plan is reading must not be overwritten), so every function
takes its destinations as arguments and callers swap locations after a
successful run.  Appends skip rows that are there already, so a job whose later
write failed can run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.changes import update_from
from ..sources.sinks import append_absent, refuse_if_published, replace_slice, replace_table, write_csv, write_csv_parts
from .earnings import EarningsResult
from .identity import LinkResult, new_entity_rows
from .leaderboard import CONFIG_NAME, board_document
from .maps import AssignResult
from .sessions import SegmentResult
from .species import quarantined_predictions
from .tokens import MintResult


def publish_table(df: DataFrame, path: str) -> None:
    """Full refresh of a reporting or web-map table (capture report, tree
    report, organization and planter locations, species statistics, active
    tree regions)."""
    replace_table(df, path)


def publish_clusters(clusters: DataFrame, path: str, zoom_level: int = 14) -> None:
    """Replace only one zoom level of the cluster table; other zooms stay and
    an empty result clears that level."""
    replace_slice(clusters.where(F.col("zoom_level") == zoom_level), path, "zoom_level", zoom_level)


def publish_leaderboard(boards: DataFrame, config_path: str) -> None:
    """Write the leaderboard config row, replacing only its own config name."""
    replace_slice(board_document(boards), config_path, "name", CONFIG_NAME)


def publish_export(
    df: DataFrame, path: str, name: str, published: DataFrame | None = None, order: list | None = None
) -> None:
    """One CSV export, refused when ``name`` is already in ``published``."""
    refuse_if_published(name, published)
    write_csv(df, path, order)


def publish_export_parts(
    df: DataFrame,
    path: str,
    name: str,
    order_col: str,
    max_bytes: int = 1 << 20,
    published: DataFrame | None = None,
) -> None:
    """A CSV export in size-bounded parts, refused when already published."""
    refuse_if_published(name, published)
    write_csv_parts(df, path, order_col, max_bytes)


def publish_earnings(result: EarningsResult, earnings_path: str, trees_path: str) -> None:
    """Append the earnings rows and write ``trees`` with the stamps."""
    append_absent(result.earnings, earnings_path, ["earnings_id"])
    result.trees.write.mode("errorifexists").parquet(trees_path)


def publish_tokens(result: MintResult, tokens_path: str, trees_path: str) -> None:
    """Append the tokens and write ``trees`` with each minted token id."""
    append_absent(result.tokens, tokens_path, ["tree_id"])
    result.trees.write.mode("errorifexists").parquet(trees_path)


def publish_links(result: LinkResult, entity_path: str, planter_path: str) -> None:
    """Append the new person entities and write the linked planters.

    Planters are linked to the entities as stored: when an earlier attempt has
    already written them, a new attempt computes other ids.
    """
    rows = new_entity_rows(result.entities)
    append_absent(rows, entity_path, ["stakeholder_uuid"])
    stored = rows.sparkSession.read.schema(rows.schema).parquet(entity_path)
    links = result.entities.select("stakeholder_uuid", "planter_id").join(stored, "stakeholder_uuid")
    links = links.select(F.col("planter_id").alias("id"), F.col("id").alias("_stored"))
    update_from(result.planter, links, "id", {"person_id": "_stored"}).write.mode("errorifexists").parquet(planter_path)


def publish_assignment(result: AssignResult, tree_region_path: str, trees_path: str) -> None:
    """Append the region rows and write ``trees`` with the assigned flags."""
    append_absent(result.tree_region, tree_region_path, ["tree_id", "zoom_level"])
    result.trees.write.mode("errorifexists").parquet(trees_path)


def publish_segments(
    result: SegmentResult, segments_path: str, raw_capture_path: str, sessions_path: str, quarantine_path: str
) -> None:
    """Append the segments and quarantined rows; write the stamped captures
    and the marked sessions."""
    append_absent(result.segments, segments_path, ["segment_id"])
    append_absent(result.quarantine, quarantine_path, ["id"])
    result.raw_capture.write.mode("errorifexists").parquet(raw_capture_path)
    result.field_sessions.write.mode("errorifexists").parquet(sessions_path)


def publish_authors(handles: DataFrame, path: str) -> None:
    """Append new messaging author handles; a handle is never added twice."""
    append_absent(handles, path, ["handle"])


def quarantine_predictions(species_predictions: DataFrame, path: str) -> None:
    """Append the prediction files that do not parse, each file once."""
    append_absent(quarantined_predictions(species_predictions), path, ["file_name"])
