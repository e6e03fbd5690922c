"""Rupiah display text: dots group thousands, a minus sign follows 'Rp'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kedai.functions.text import as_col


def _grouped(whole: Column) -> Column:
    return F.translate(F.format_number(whole, 0), ",", ".")


def rupiah_compact(c) -> Column:
    """'Rp1.234': half-to-even rounding, null as 'Rp0'."""
    v = F.coalesce(F.bround(as_col(c), 0), F.lit(0))
    return F.concat(F.lit("Rp"), _grouped(v))


def rupiah_spaced(c, rounding: str = "truncate") -> Column:
    """'Rp 1.234' with truncation, 'half_up' or 'half_even' rounding; null stays null."""
    x = as_col(c)
    if rounding == "truncate":
        v = x.cast("decimal(38,6)").cast("bigint")
    elif rounding == "half_up":
        v = F.round(x, 0)
    elif rounding == "half_even":
        v = F.bround(x, 0)
    else:
        raise ValueError(rounding)
    return F.when(x.isNotNull(), F.concat(F.lit("Rp "), _grouped(v)))


def parse_rupiah(c) -> Column:
    """Rupiah text back to a whole number: drop 'Rp', spaces and dots; 0 on failure."""
    s = F.regexp_replace(F.regexp_replace(as_col(c), "Rp", ""), r"[ .]", "")
    return F.coalesce(s.try_cast("bigint"), F.lit(0).cast("bigint"))
