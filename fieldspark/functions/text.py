"""Name keys and contact values of growers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(first_name: Column, last_name: Column) -> Column:
    """Lower-cased, trimmed first and last name joined, without spaces, dots
    or hyphens.

    NULL when either name is NULL (``concat``, not ``concat_ws``).  Case,
    padding, dots and hyphens do not matter; accents do.
    """
    joined = F.concat(F.lower(F.trim(first_name)), F.lower(F.trim(last_name)))
    return F.regexp_replace(joined, r"[ .\-]", "")


def contact(phone: Column, email: Column) -> Column:
    """Phone, else email; an empty phone is kept."""
    return F.coalesce(phone, email)
