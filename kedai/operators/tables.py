"""Table-shape helpers shared by the masters: union, conform and report order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_exports(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; columns a frame lacks become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def conform_schema(df: DataFrame, mapping: dict[str, str], order: list[str],
                   defaults: dict[str, object] | None = None, keep_extra: bool = False) -> DataFrame:
    """Rename by ``mapping`` (matching source names ignoring case and spaces), add missing
    columns with their default ('' unless given), and order them; extra columns may follow.
    """
    defaults = defaults or {}
    norm = {c.strip().lower(): c for c in df.columns}
    renamed = {}
    for src, dst in mapping.items():
        hit = norm.get(src.strip().lower())
        if hit is not None:
            renamed[dst] = F.col(f"`{hit}`")
    for c in df.columns:
        if c in order and c not in renamed:
            renamed[c] = F.col(f"`{c}`")
    cols = [renamed[c].alias(c) if c in renamed else F.lit(defaults.get(c, "")).alias(c) for c in order]
    if keep_extra:
        used = {norm.get(s.strip().lower()) for s in mapping} | set(order)
        cols += [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*cols)


def sort_report(df: DataFrame, merchant: str = "merchant", time: str | None = None,
                month: str | None = None) -> DataFrame:
    """Order a report by merchant, then time (if given) or month; nulls last."""
    keys = [F.asc_nulls_last(merchant)]
    if time and time in df.columns:
        keys.append(F.asc_nulls_last(time))
    elif month and month in df.columns:
        keys.append(F.asc_nulls_last(month))
    return df.orderBy(*keys)
