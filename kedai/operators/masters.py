"""Masters: the cleaned, merged table of each platform's landed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.functions.times import EXPORT_FORMATS, parse_first, render_or_keep
from kedai.operators.dedupe import dedupe_transactions
from kedai.sources.reports import report_range, scan_report_folder

GRAB_TIME_COLUMNS = ("updated_on", "created_on", "transfer_date")


def grab_range_master(ledger: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landed Grab exports per date range: tagged, merged, deduped, times normalised.

    Earlier outputs are skipped, each row is tagged with its file stem as
    ``merchant``, transaction duplicates are removed within each range (an
    account export copied to each of its outlets repeats its rows), and the
    three time columns are rewritten as 'yyyy-MM-dd at HH:mm' where they parse.
    No validity filter is applied.  ``keep`` names the columns to return, by
    default all; others are not carried through the dedupe.
    """
    rows = scan_report_folder(ledger).withColumn("range", report_range())
    master = dedupe_transactions(rows, partition_by=["range"], keep=keep or rows.columns)
    return master.withColumns({c: render_or_keep(parse_first(c, EXPORT_FORMATS), c) for c in GRAB_TIME_COLUMNS if c in master.columns})
