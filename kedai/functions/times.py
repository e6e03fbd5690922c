"""Time text in platform formats to typed timestamps, dates and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.functions.text import as_col

JAKARTA = "Asia/Jakarta"

# Ledger export forms: '7 May 2026 1:05 PM', ISO text, and the form our
# masters write back ('2026-05-07 at 13:05').
EXPORT_FORMATS = ("d MMM yyyy h:mm a", "yyyy-MM-dd HH:mm:ss")
EXPORT_FORMATS_ROUND_TRIP = EXPORT_FORMATS + ("yyyy-MM-dd 'at' HH:mm",)

# Indonesian month tokens and their English abbreviations; replacement runs
# longest token first and ignores case.
INDONESIAN_MONTHS = {
    "Januari": "Jan", "Februari": "Feb", "Maret": "Mar", "April": "Apr",
    "Mei": "May", "Juni": "Jun", "Juli": "Jul", "Agustus": "Aug",
    "September": "Sep", "Oktober": "Oct", "November": "Nov", "Desember": "Dec",
    "Jan": "Jan", "Feb": "Feb", "Mar": "Mar", "Apr": "Apr", "Jun": "Jun",
    "Jul": "Jul", "Ags": "Aug", "Agu": "Aug", "Agt": "Aug", "Sep": "Sep",
    "Sept": "Sep", "Okt": "Oct", "Nov": "Nov", "Des": "Dec",
}
# Shopee completion-time forms tried after month translation.
INDONESIAN_FORMATS = ("d MMM yyyy H:mm", "d/M/yyyy H:mm", "d-M-yyyy H:mm", "yyyy-M-d H:mm:ss")

# Day-first and year-first date forms of insights exports, in trial order.
DATE_FORMATS = ("d-M-yyyy", "yyyy-M-d", "d/M/yyyy", "yyyy/M/d")

# Indonesian month names for report dates.
INDONESIAN_MONTH_NAMES = ("Januari", "Februari", "Maret", "April", "Mei", "Juni", "Juli",
                          "Agustus", "September", "Oktober", "November", "Desember")

OUTPUT_TEXT = "yyyy-MM-dd 'at' HH:mm"


def parse_wall_clock(c, fmt: str) -> Column:
    """Parse text to a zone-less timestamp, or null when it does not fit ``fmt``.

    The text is parsed in the session time zone and read back as wall-clock
    time, which returns the written time exactly in zones without daylight
    saving (UTC, Asia/Jakarta).  The text is referenced once, so a costly
    input expression is not repeated.
    """
    return F.try_to_timestamp(as_col(c), F.lit(fmt)).cast("timestamp_ntz")


def parse_first(c, formats) -> Column:
    """The first of ``formats`` that parses ``c``; null when none does."""
    return F.coalesce(*[parse_wall_clock(c, f) for f in formats])


def export_time(c) -> Column:
    """Ledger time ('7 May 2026 1:05 PM' or ISO) to a wall-clock timestamp."""
    return parse_first(c, EXPORT_FORMATS)


def _replace_all_tokens(s: Column) -> Column:
    """Replace month tokens as substrings, ignoring case, one pass per English month.

    Within a pass the alternatives are tried longest first, so 'September'
    wins over 'Sept' and 'Sep'.
    """
    by_target: dict[str, list[str]] = {}
    for token, target in INDONESIAN_MONTHS.items():
        by_target.setdefault(target, []).append(token)
    for target, tokens in by_target.items():
        alternatives = "|".join(sorted(tokens, key=len, reverse=True))
        s = F.regexp_replace(s, f"(?i)({alternatives})", target)
    return s


def translate_months(c) -> Column:
    """Replace Indonesian month tokens by English abbreviations.

    Text with no letters is left as is, and text whose only word is a known
    token has that word mapped directly.  Other text has every token replaced
    as a substring, ignoring case.
    """
    s = as_col(c)
    lookup = F.create_map(*[F.lit(x) for k, v in INDONESIAN_MONTHS.items() for x in (k.lower(), v)])
    word = F.regexp_extract(s, "[A-Za-z]+", 0)
    mapped = F.element_at(lookup, F.lower(word))
    one_word = s.rlike("^[^A-Za-z]*[A-Za-z]+[^A-Za-z]*$")
    return (F.when(~s.rlike("[A-Za-z]"), s)
            .when(one_word & mapped.isNotNull(), F.regexp_replace(s, F.lit("[A-Za-z]+"), mapped))
            .otherwise(_replace_all_tokens(s)))


def indonesian_time(c) -> Column:
    """Shopee completion time ('07 Mei 2026 23:16' and fallbacks) to a timestamp."""
    return parse_first(translate_months(as_col(c)), INDONESIAN_FORMATS)


def with_indonesian_time(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``, the parsed Shopee completion time of ``col``, in two projections.

    The month translation is materialised first and the format trials read
    it, which keeps the generated code small when several columns are built.
    """
    tmp = f"__en_{out}"
    staged = df.withColumn(tmp, translate_months(col))
    return staged.withColumn(out, parse_first(tmp, INDONESIAN_FORMATS)).drop(tmp)


def render_or_keep(ts: Column, original) -> Column:
    """'yyyy-MM-dd at HH:mm' when parsed, else the original text."""
    return F.when(ts.isNotNull(), F.date_format(ts, OUTPUT_TEXT)).otherwise(as_col(original))


def parse_export_times(df: DataFrame, cols=("updated_on", "created_on", "transfer_date")) -> DataFrame:
    """Add ``<col>_ts`` and ``<col>_text`` for each ledger time column.

    The text form parses back to the same timestamp, so the step is lossless
    when applied to its own output.
    """
    out = {}
    for c in cols:
        ts = parse_first(c, EXPORT_FORMATS_ROUND_TRIP)
        out[f"{c}_ts"] = ts
        out[f"{c}_text"] = render_or_keep(ts, c)
    return df.withColumns(out)


def parse_indonesian_times(df: DataFrame, col: str = "complete_time") -> DataFrame:
    """Add ``parsed`` and ``text`` for a Shopee completion-time column."""
    return with_indonesian_time(df, col, "parsed").withColumn("text", render_or_keep(F.col("parsed"), col))


def iso_date(c) -> Column:
    """Day-first or year-first date text to a date; null when none fits."""
    s = F.trim(as_col(c))
    return F.coalesce(*[F.to_date(parse_wall_clock(s, f)) for f in DATE_FORMATS])


def normalize_dates(df: DataFrame, col: str = "date") -> DataFrame:
    """Add ``iso`` ('yyyy-MM-dd') and ``rejected`` for a date-text column."""
    d = iso_date(col)
    return df.withColumns({"iso": F.date_format(d, "yyyy-MM-dd"), "rejected": d.isNull()})


def month_name_padded(d) -> Column:
    """English month name right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(as_col(d), "MMMM"), 9, " ")


def iso_week_label(d) -> Column:
    """ISO week-numbering year, '-W' and the two-digit ISO week."""
    d = as_col(d)
    return F.concat(F.extract(F.lit("YEAROFWEEK"), d).cast("string"), F.lit("-W"),
                    F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def add_calendar(df: DataFrame, ts_col: str) -> DataFrame:
    """Calendar fields of a timestamp column: day, year, month name, ISO week, month start."""
    d = F.to_date(F.col(ts_col))
    return df.withColumns({
        "day": d,
        "year": F.year(d),
        "month_name": month_name_padded(d),
        "iso_week": iso_week_label(d),
        "month_start": F.trunc(d, "month"),
    })


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_literal(text: str) -> Column:
    """A zone-less timestamp literal from 'yyyy-MM-dd[ HH:mm:ss]' text."""
    return F.lit(text).cast("timestamp_ntz")


def utc_wall_clock(epoch_ms) -> Column:
    """UTC wall-clock time (zone-less) of an epoch-milliseconds instant."""
    return F.timestamp_add("MILLISECOND", as_col(epoch_ms), F.expr(_EPOCH))


def jakarta_wall_clock(epoch_ms) -> Column:
    """Asia/Jakarta wall-clock time (zone-less) of an epoch-milliseconds instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(JAKARTA), utc_wall_clock(epoch_ms))


def jakarta_day(epoch_ms) -> Column:
    """Calendar date in Asia/Jakarta of an epoch-milliseconds instant."""
    return F.to_date(jakarta_wall_clock(epoch_ms))


def jakarta_epoch_ms(wall) -> Column:
    """Epoch milliseconds of a Jakarta wall-clock time (or a date's midnight)."""
    utc = F.convert_timezone(F.lit(JAKARTA), F.lit("UTC"), as_col(wall).cast("timestamp_ntz"))
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH), utc)


def epoch_seconds_jakarta(epoch_s) -> Column:
    """Asia/Jakarta wall-clock time of an epoch-seconds instant."""
    return jakarta_wall_clock(as_col(epoch_s) * 1000)


def report_windows(run_date) -> dict[str, tuple[Column, Column]]:
    """Report date windows a run on ``run_date`` downloads.

    last_week: the Monday-to-Sunday week before the week holding the run date;
    monday_to_monday: the same Monday to the following Monday;
    last_7_days: six days before the run date to the run date;
    last_3_months: the three whole months before the run date's month.
    """
    t = as_col(run_date)
    this_monday = F.date_sub(t, F.weekday(t))
    prev_monday = F.date_sub(this_monday, 7)
    first_this_month = F.trunc(t, "month")
    return {
        "last_week": (prev_monday, F.date_add(prev_monday, 6)),
        "monday_to_monday": (prev_monday, F.date_add(prev_monday, 7)),
        "last_7_days": (F.date_sub(t, 6), t),
        "last_3_months": (F.add_months(first_this_month, -3), F.date_sub(first_this_month, 1)),
    }


def in_range(ts, start: str | None, end: str | None) -> Column:
    """Inclusive date range on a timestamp; the end covers its whole day; null is outside.

    The timestamp is referenced once, so a costly parse pushed into the scan
    filter is not repeated for each bound.
    """
    ts = as_col(ts)
    lo = ntz_literal(f"{start or '0001-01-01'} 00:00:00")
    nxt = (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat() if end else "9999-12-31"
    hi = ntz_literal(f"{nxt} 00:00:00")
    span = F.timestamp_diff("MICROSECOND", lo, hi).cast("double")
    offset = F.timestamp_diff("MICROSECOND", lo, ts).cast("double")
    return F.coalesce(F.floor(offset / span) == 0, F.lit(False))


def indonesian_long_date(d) -> Column:
    """'d MMMM yyyy' with Indonesian month names, e.g. '10 Januari 2027'."""
    d = as_col(d)
    names = F.array(*[F.lit(n) for n in INDONESIAN_MONTH_NAMES])
    return F.concat_ws(" ", F.dayofmonth(d).cast("string"),
                       F.element_at(names, F.month(d)), F.year(d).cast("string"))
