"""Money text to numbers.

Platforms export money in mixed locales per file: ``12500``, ``12.500``,
``12,500``, ``Rp 12.500``, ``1.234,56`` and dirt such as ``-``, ``nan`` or
blank.  These expressions turn such text into whole rupiah or decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.functions.text import as_col



def _last_index(s: Column, ch: str) -> Column:
    """1-based position of the last ``ch`` in ``s`` (0 when absent)."""
    rev = F.instr(F.reverse(s), ch)
    return F.when(rev > 0, F.length(s) - rev + 1).otherwise(F.lit(0))


# A number with one mark; what follows the mark is cut off.
_FRACTION = r"^(-?[0-9]*)[.,][0-9]*$"


def money_chars(c) -> Column:
    """Money text reduced to digits, '.', ',' and '-'."""
    return F.regexp_replace(as_col(c), r"[^0-9.,\-]", "")


def money_from_chars(s: Column) -> Column:
    """Whole rupiah from text already reduced by :func:`money_chars` (rules 2-5)."""
    has_dot = F.instr(s, ".") > 0
    has_comma = F.instr(s, ",") > 0
    last_dot = _last_index(s, ".")
    last_comma = _last_index(s, ",")
    both = has_dot & has_comma
    # Both kinds: the later one is the decimal mark.
    both_text = F.when(
        last_dot > last_comma,
        F.regexp_replace(F.substring_index(s, ".", 1), ",", ""),
    ).otherwise(F.regexp_replace(F.substring_index(s, ",", 1), r"\.", ""))
    last_one = F.when(has_dot, last_dot).otherwise(last_comma)
    grouped = (F.length(s) - last_one) == 3
    # Only a lone decimal mark needs a decimal parse; every other branch is
    # whole-number text and parses straight to bigint.
    decimal_mark = ~both & (has_dot | has_comma) & ~grouped
    whole_text = (F.when(both, both_text)
                  .when(has_dot | has_comma, F.regexp_replace(s, r"[.,]", ""))
                  .otherwise(s))
    parsed = F.when(decimal_mark, F.regexp_replace(s, _FRACTION, "$1").try_cast("bigint")) \
        .otherwise(whole_text.try_cast("bigint"))
    whole = F.coalesce(parsed, F.lit(0).cast("bigint"))
    return F.when(s.isNull() | (s == "") | (s == "-"), F.lit(0).cast("bigint")).otherwise(whole)


def locale_money(c) -> Column:
    """Mixed-locale money text to whole rupiah (bigint); unparsable gives 0.

    1. Keep only digits, '.', ',' and '-'; empty or a lone '-' gives 0.
    2. With both separators, the one occurring last is the decimal mark: cut
       at its first occurrence and delete the other separator.
    3. With one kind and exactly three characters after its last occurrence,
       the separators group thousands and are deleted.
    4. With one kind otherwise it is a decimal mark; truncate toward zero.
    5. Whatever still fails to parse gives 0.
    """
    return money_from_chars(money_chars(c))


def with_locale_money(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace money columns by whole rupiah (rules of :func:`locale_money`) in small steps.

    Each step is its own projection over the previous step's columns, so
    the generated code grows linearly with the number of columns and stays
    inside whole-stage code generation even for many money columns.
    """
    t = {c: f"__m_{c}" for c in cols}
    out = df.withColumns({f"{t[c]}_s": money_chars(c) for c in cols})
    out = out.withColumns({
        **{f"{t[c]}_ld": _last_index(F.col(f"{t[c]}_s"), ".") for c in cols},
        **{f"{t[c]}_lc": _last_index(F.col(f"{t[c]}_s"), ",") for c in cols},
    })
    steps = {}
    for c in cols:
        s, ld, lc = F.col(f"{t[c]}_s"), F.col(f"{t[c]}_ld"), F.col(f"{t[c]}_lc")
        both = (ld > 0) & (lc > 0)
        one = (ld > 0) != (lc > 0)
        grouped = one & ((F.length(s) - F.greatest(ld, lc)) == 3)
        steps[f"{t[c]}_w"] = (
            F.when(both & (ld > lc), F.regexp_replace(F.substring_index(s, ".", 1), ",", ""))
            .when(both, F.regexp_replace(F.substring_index(s, ",", 1), r"\.", ""))
            .when(grouped, F.regexp_replace(s, r"[.,]", ""))
            .when(one, F.lit(None))
            .otherwise(s))
        steps[f"{t[c]}_d"] = F.when(one & ~grouped, F.regexp_replace(s, _FRACTION, "$1"))
    out = out.withColumns(steps)
    final = {}
    for c in cols:
        s, w, d = F.col(f"{t[c]}_s"), F.col(f"{t[c]}_w"), F.col(f"{t[c]}_d")
        parsed = F.coalesce(w.try_cast("bigint"), d.try_cast("bigint"), F.lit(0).cast("bigint"))
        final[c] = F.when(s.isNull() | (s == "") | (s == "-"), F.lit(0).cast("bigint")).otherwise(parsed)
    helpers = [f"{t[c]}_{x}" for c in cols for x in ("s", "ld", "lc", "w", "d")]
    return out.withColumns(final).drop(*helpers)


def digits_number(c) -> Column:
    """Digits mode: remove every '.' and ',' and read a whole number, else 0.

    Known effect of the rule: ``125000.0`` reads as 1250000.
    """
    s = F.trim(F.regexp_replace(as_col(c), r"[.,]", ""))
    return F.coalesce(s.try_cast("bigint"), F.lit(0).cast("bigint"))


def decimal_or_null(c, precision: int = 18, scale: int = 2) -> Column:
    """Plain signed decimal text to ``decimal(p,s)``; anything else is null."""
    text = F.trim(as_col(c))
    return F.when(text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), text.try_cast(f"decimal({precision},{scale})"))


def decimal_or_zero(c, precision: int = 18, scale: int = 2) -> Column:
    """Like :func:`decimal_or_null` with bad or missing values as 0."""
    return F.coalesce(decimal_or_null(c, precision, scale),
                      F.lit(0).cast(f"decimal({precision},{scale})"))


def is_zero_or_blank(c) -> Column:
    """True for null, blank text, or text that parses to the number 0."""
    s = F.trim(as_col(c))
    num = s.try_cast("double")
    return s.isNull() | (s == "") | (num.isNotNull() & (num == 0))


def clean_money(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each money column by whole rupiah per :func:`locale_money`."""
    return with_locale_money(df, cols)


def clean_money_variants(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each column by its digits-mode number (:func:`digits_number`)."""
    return df.withColumns({c: digits_number(c) for c in cols})


def coerce_numbers(df: DataFrame, cols: list[str], integer: bool = False) -> DataFrame:
    """Parse numbers with bad or null values as 0, optionally truncating."""
    out = {}
    for c in cols:
        d = decimal_or_zero(c, 38, 6)
        out[c] = d.try_cast("bigint") if integer else d
    return df.withColumns(out)
