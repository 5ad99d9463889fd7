"""Verification status of a capture from its two flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def verification_status(active: Column, approved: Column) -> Column:
    """'Approved', 'Awaiting' or 'Rejected'; NULL for any other combination.

    Approved but inactive, or a NULL flag, gives NULL: the chain has no
    ``otherwise``.
    """
    return (
        F.when(active & approved, "Approved")
        .when(active & ~approved, "Awaiting")
        .when(~active & ~approved, "Rejected")
    )


def is_true(c: Column) -> Column:
    """True only for a true flag; NULL counts as not true."""
    return F.coalesce(c, F.lit(False))


def is_false(c: Column) -> Column:
    """True only for a false flag; NULL counts as not false."""
    return F.coalesce(~c, F.lit(False))
