"""Cleaning of raw text fields: barcodes, prices, health profiles, whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_barcode(col: Column | str) -> Column:
    """Text before the first '.', undoing float formatting such as '123.0'."""
    return F.substring_index(_c(col).cast("string"), ".", 1)


def parse_price(col: Column | str) -> Column:
    """Dinar amount from raw price text.

    Every character other than 0-9 and '.' is deleted; what remains must be
    digits with at most one '.', otherwise (empty, 'N/A', '270.00.00') null.
    """
    kept = F.regexp_replace(_c(col), r"[^0-9.]", "")
    ok = kept.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(ok, kept.try_cast("double"))


def strip_ws(col: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace (tabs, NBSP included)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def primary_profile(raw: Column | str) -> Column:
    """First listed condition of a free-text health profile.

    Null or exactly 'None' gives 'Standard'; otherwise cut at the first '.',
    strip, cut at the first ',', strip.  Case is kept.
    """
    r = _c(raw)
    first = strip_ws(F.substring_index(strip_ws(F.substring_index(r, ".", 1)), ",", 1))
    return F.when(r.isNull() | (r == "None"), F.lit("Standard")).otherwise(first)
