"""CSV exports whose rows may carry unquoted commas.

Lines arrive as a table of (line number, text).  Each line is split on commas
outside double quotes; a row with more fields than the header keeps the
leading fields and joins the surplus into the overflow field, and a shorter
row is padded with ''.  Quoted fields spanning lines are not supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A comma followed by an even number of double quotes up to the end of the
# line lies outside any quoted field.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, with quotes removed and doubled quotes unescaped."""
    raw = F.split(line, _SPLIT)
    return F.transform(raw, lambda f: F.when(
        f.rlike(r'^".*"$'), F.regexp_replace(F.regexp_replace(f, r'^"|"$', ""), '""', '"')).otherwise(f))


def repair_fields(fields: Column, width: int, overflow_at: int) -> Column:
    """Exactly ``width`` fields: surplus joined with ', ' at ``overflow_at``, short rows padded."""
    n = F.size(fields)
    head = F.slice(fields, 1, overflow_at)
    tail = F.array_join(F.slice(fields, overflow_at + 1, 1 << 20), ", ")
    joined = F.concat(head, F.array(tail))
    padded = F.concat(fields, F.array_repeat(F.lit(""), F.greatest(F.lit(width) - n, F.lit(0))))
    return F.when(n > width, joined).otherwise(F.slice(padded, 1, width))


def scan_ragged_csv(lines: DataFrame, width: int | None = None, overflow_at: int | None = None,
                    line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Rows of a ragged CSV held as lines; the first line is the header.

    Only the header line reaches the driver, to name the columns.  Exactly
    empty lines are skipped; a line of spaces is a row.  Values are not trimmed.
    """
    header_row = lines.orderBy(line_no).select(line).limit(1).collect()
    if not header_row:
        raise ValueError("no header line")
    header_text = header_row[0][0]
    names = [h.strip().strip('"').strip().lower() for h in header_text.split(",")]
    width = width or len(names)
    overflow_at = overflow_at if overflow_at is not None else width - 1
    first_no = lines.agg(F.min(line_no)).collect()[0][0]
    data = lines.where((F.col(line_no) != F.lit(first_no)) & (F.col(line) != ""))
    fixed = data.select(line_no, repair_fields(csv_fields(F.col(line)), width, overflow_at).alias("_f"))
    return fixed.select(line_no, *[F.col("_f")[i].alias(names[i]) for i in range(width)])
