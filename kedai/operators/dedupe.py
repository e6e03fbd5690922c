"""Keep-the-first-row dedupes.

"First" is always an explicit order (file name, then row number), never the
arbitrary row ``dropDuplicates`` would keep.  The dedupe is an aggregation of
``min(struct(order..., payload...))`` per key rather than a window: the
partial aggregate runs before the shuffle, so a key holding a large share of
the rows (for example every row without an ID) is reduced to one row per
input partition instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list, order: list[str], keep: list[str] | None = None) -> DataFrame:
    """The first row per key by ``order``; null keys form one group.

    ``keys`` are column names or named Columns; ``keep`` lists the payload
    columns to return (default: all columns).
    """
    keep = keep if keep is not None else df.columns
    payload = [c for c in keep if c not in order]
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [k if isinstance(k, str) else f"_k{i}" for i, k in enumerate(keys)]
    key_exprs = [c.alias(n) for c, n in zip(key_cols, key_names)]
    firsts = df.groupBy(*key_exprs).agg(F.min(F.struct(*order, *payload)).alias("_first"))
    return firsts.select(*[F.col(f"_first.{c}").alias(c) for c in keep])


def usable_transaction_id(c: str = "transaction_id") -> Column:
    """Not null, not blank after trimming and not 'nan' in any case."""
    t = F.trim(F.col(c))
    return t.isNotNull() & (t != "") & (F.lower(t) != "nan")


def dedupe_transactions(df: DataFrame, order: list[str] | None = None, partition_by: list[str] | None = None,
                        keep: list[str] | None = None) -> DataFrame:
    """Ledger rows without transaction duplicates.

    Rows with a usable transaction ID keep the first row per exact ID; the
    others keep the first row per long order ID, with all null order IDs in
    one group.  ``partition_by`` dedupes within each group of those columns
    (for example one report range) only.
    """
    order = order or ["source_file", "source_row"]
    has_id = usable_transaction_id()
    chosen = F.when(has_id, F.col("transaction_id")).otherwise(F.col("long_order_id"))
    keys = [*(partition_by or []), has_id.alias("_has_id"), chosen.alias("_dedupe_key")]
    return first_per_key(df, keys, order, keep)
