"""Deterministic identifiers.

Jobs derive every new id from a natural key, so a rerun on the same input
produces the same rows and an already-issued id is never issued twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_uuid(namespace: str, *parts: Column) -> Column:
    """A name-based UUID (version 5 layout) from ``namespace`` and key parts.

    The SHA-1 of the namespace and the parts, joined by a unit separator, is
    laid out as ``8-4-4-4-12`` hex digits with the version nibble set to 5 and
    the RFC 4122 variant bits set.  NULL parts give NULL.
    """
    text = F.concat(
        F.lit(namespace), *[F.concat(F.lit("\u001f"), p.cast("string")) for p in parts]
    )
    h = F.sha1(text.cast("binary"))
    variant = F.lower(
        F.conv(
            ((F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 8).cast("string"),
            10,
            16,
        )
    )
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-5"),
        F.substring(h, 14, 3),
        F.lit("-"),
        variant,
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )


def key_uuid_sql(namespace: str, *parts: str) -> str:
    """The same UUID as ``key_uuid`` written as DuckDB SQL over the given
    part expressions, for reference queries."""
    text = "'" + namespace + "'" + "".join(f" || chr(31) || CAST({p} AS VARCHAR)" for p in parts)
    h = f"sha1({text})"
    variant = f"lower(printf('%x', ((('0x' || substr({h}, 17, 1))::INTEGER % 4) + 8)))"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
        f"{variant} || substr({h}, 18, 3) || '-' || substr({h}, 21, 12))"
    )
