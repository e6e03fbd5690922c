"""Order-validity profiles.

IDs are trimmed; status and category are trimmed and lower-cased.  A *plain*
ID matches ``^[A-Za-z0-9-]+$``; a *separator* ID contains a character outside
``[A-Za-z0-9]``.  Null IDs are neither; a null status is not cancelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.functions.text import has_separator, is_plain_id

GRAB_PROFILES = ("grab_strict", "grab_created", "grab_range", "unfiltered", "grab_baseline", "brand_grab")
PROFILES = GRAB_PROFILES + ("shopee_baseline", "wallet")


def _lower(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def not_cancelled(status: str = "status") -> Column:
    return F.coalesce(_lower(status) != "cancelled", F.lit(True))


def not_batal(status: str = "status") -> Column:
    s = F.lower(F.col(status))
    return F.coalesce(~(s.contains("batal") | s.contains("cancel")), F.lit(True))


def payment_or_adjustment(category: str = "category") -> Column:
    return F.coalesce(_lower(category).isin("payment", "adjustment"), F.lit(False))


def profile_condition(profile: str, id_col: str, status: str = "status", category: str = "category") -> Column:
    """Row filter of one validity profile."""
    if profile in ("grab_strict", "grab_created"):
        return is_plain_id(id_col) & payment_or_adjustment(category) & not_cancelled(status)
    if profile == "grab_range":
        return is_plain_id(id_col) & not_cancelled(status)
    if profile == "unfiltered":
        return F.lit(True)
    if profile == "grab_baseline":
        return has_separator(id_col) & not_cancelled(status)
    if profile == "brand_grab":
        return has_separator(id_col)
    if profile == "shopee_baseline":
        return is_plain_id(id_col) & not_batal(status)
    if profile == "wallet":
        return is_plain_id(id_col)
    raise ValueError(f"unknown profile {profile!r}")


def valid_orders(df: DataFrame, profile: str, id_col: str, status: str = "status",
                 category: str = "category") -> DataFrame:
    """Rows that the named profile keeps."""
    return df.where(profile_condition(profile, id_col, status, category))
