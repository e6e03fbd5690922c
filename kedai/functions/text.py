"""Text keys, names, identifiers and contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File-name markers of earlier outputs that sit among landed exports.
EARLIER_OUTPUT_MARKERS = ("MASTER", "0Master", "CUSTOM_", "Merged_", "_Analyzed")

# Unicode white space, including tabs and no-break spaces that trim() keeps.
_WS = r"(?U)\s"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim Unicode white space (no-break spaces included) from both ends."""
    return F.regexp_replace(as_col(c), rf"^{_WS}+|{_WS}+$", "")


def usable(c) -> Column:
    """Not null and, trimmed, neither empty nor '-'."""
    t = F.trim(as_col(c))
    return t.isNotNull() & (t != "") & (t != "-")


def nullif_unusable(c) -> Column:
    """The trimmed value when :func:`usable`, else null."""
    return F.when(usable(c), F.trim(as_col(c)))


def file_name(c) -> Column:
    """Last path component of a file path."""
    return F.substring_index(as_col(c), "/", -1)


def file_stem(c, ext: str = "csv") -> Column:
    """File name without folders and without the ``.<ext>`` suffix."""
    return F.regexp_replace(file_name(c), rf"\.{ext}$", "")


def is_earlier_output(c) -> Column:
    """True when the file name marks an earlier output rather than an export."""
    name = file_name(c)
    cond = F.lit(False)
    for marker in EARLIER_OUTPUT_MARKERS:
        cond = cond | name.contains(marker)
    return cond


def norm_key(c) -> Column:
    """Join key: null as '', trimmed, lower-cased."""
    return F.lower(F.trim(F.coalesce(as_col(c), F.lit(""))))


def merchant_key(c) -> Column:
    """Merchant key: :func:`norm_key` without trailing underscores."""
    return F.regexp_replace(norm_key(c), "_+$", "")


def name_key(c) -> Column:
    """Outlet-name key: no-break spaces and white-space runs become one space."""
    s = F.regexp_replace(F.coalesce(as_col(c), F.lit("")), "\u00a0", " ")
    s = F.regexp_replace(s, rf"{_WS}+", " ")
    return norm_key(s)


def clean_order_id(c) -> Column:
    """Keep the ID as text and drop one trailing '.0' left by spreadsheets."""
    return F.regexp_replace(as_col(c), r"\.0$", "")


def is_plain_id(c) -> Column:
    """Trimmed ID made only of ASCII letters, digits and '-'."""
    return F.coalesce(F.trim(as_col(c)).rlike(r"^[A-Za-z0-9-]+$"), F.lit(False))


def has_separator(c) -> Column:
    """Trimmed ID containing at least one character outside [A-Za-z0-9]."""
    return F.coalesce(F.trim(as_col(c)).rlike(r"[^A-Za-z0-9]"), F.lit(False))


def normalize_email(c) -> Column:
    return F.lower(F.trim(as_col(c)))


def normalize_phone(c) -> Column:
    """Digits only, without a leading country code 62; empty becomes null."""
    digits = F.regexp_replace(as_col(c), r"[^0-9]", "")
    local = F.when(digits.startswith("62"), F.substring(digits, 3, 1 << 20)).otherwise(digits)
    return F.when(digits != "", local)


def normalize_keys(df: DataFrame) -> DataFrame:
    """Roster join keys: ``merchant_key`` and ``name_key``."""
    return df.withColumns({
        "merchant_key": merchant_key("merchant_name"),
        "name_key": name_key("nama_outlet"),
    })


def normalize_contacts(df: DataFrame, email: str = "email", phone: str = "phone") -> DataFrame:
    return df.withColumns({email: normalize_email(email), phone: normalize_phone(phone)})


def partition_label(outlet, branch, prefix: str = "BASELINE_CUSTOM_",
                    fallback: str = "BASELINE_CUSTOM_MULTIPLE_OUTLETS",
                    max_len: int = 50) -> Column:
    """Output label ``prefix + outlet + '_' + branch`` with a fixed fallback."""
    def part(c):
        return F.translate(F.trim(F.coalesce(as_col(c), F.lit(""))), " /\\|", "____")
    label = F.concat(F.lit(prefix), part(outlet), F.lit("_"), part(branch))
    return F.when(F.length(label) > max_len, F.lit(fallback)).otherwise(label)
