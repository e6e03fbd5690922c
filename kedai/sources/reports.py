"""Report folders: landed export files mixed with earlier outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.session import run_dir

from kedai.functions.text import file_name, file_stem, is_earlier_output


def scan_report_folder(rows: DataFrame, path_col: str = "source_file", ext: str = "csv") -> DataFrame:
    """Rows of landed exports only, tagged with names taken from their file.

    Earlier outputs (masters, merged or analysed files) that sit in the same
    folders are skipped.  ``merchant`` is the file stem and
    ``merchant_filter_name`` the file name without folders.
    """
    return (rows.where(~is_earlier_output(path_col))
            .withColumns({"merchant": file_stem(path_col, ext),
                          "merchant_filter_name": file_name(path_col)}))


def report_range(path_col: str = "source_file"):
    """The date-range folder of a landed file, e.g. '2026-02-02_2026-02-08'."""
    return F.regexp_extract(F.col(path_col), r"(\d{4}-\d{2}-\d{2}_\d{4}-\d{2}-\d{2})", 1)


def missing_columns(exports: DataFrame, required: list[str], path_col: str = "source_file") -> DataFrame:
    """Files lacking required columns, with the sorted list of what is missing.

    A column is lacking from a file when it is null on every row of the file.
    Files that have all required columns produce no row.
    """
    present = exports.groupBy(path_col).agg(
        *[F.max(F.col(c).isNotNull()).alias(c) for c in required])
    missing = F.array_compact(F.array(*[F.when(~F.col(c), F.lit(c)) for c in sorted(required)]))
    return (present.select(path_col, missing.alias("missing"))
            .where(F.size("missing") > 0))


class MissingColumnsError(ValueError):
    """Raised when landed exports lack required columns."""


def require_columns(exports: DataFrame, required: list[str], path_col: str = "source_file") -> DataFrame:
    """Fail the run where files lack columns; else return ``exports``.

    All failing files are written to a table that the error names, along with
    the columns that any of them lacks.
    """
    path = run_dir(exports.sparkSession, "missing_columns")
    missing_columns(exports, required, path_col).write.parquet(path)
    bad = exports.sparkSession.read.parquet(path)
    lacking = bad.agg(F.count("*").alias("n"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("missing")))).alias("c")).first()
    if lacking["n"]:
        raise MissingColumnsError(f"{lacking['n']} exports lack required columns ({', '.join(lacking['c'])}); {path} lists them")
    return exports


def latest_export(exports: DataFrame, account_col: str = "merchant", path_col: str = "source_file",
                  landed_col: str = "landed_at") -> DataFrame:
    """Per account, the most recently landed file (ties: largest file name) and its row count."""
    files = exports.groupBy(account_col, path_col).agg(
        F.max(landed_col).alias(landed_col), F.count(F.lit(1)).alias("rows"))
    best = files.groupBy(account_col).agg(
        F.max(F.struct(landed_col, path_col, "rows")).alias("b"))
    return best.select(account_col, F.col(f"b.{path_col}").alias(path_col),
                       F.col(f"b.{landed_col}").alias(landed_col), F.col("b.rows").alias("rows"))


def read_csv_exports(spark: SparkSession, path: str, glob: str = "*.csv",
                     name: Callable[[Column], Column] = lambda path: path) -> DataFrame:
    """Landed CSV exports as (source_file, source_row, cells), each read by its own header.

    Files differ in column order and in which columns they carry.  All are read at
    once by the native CSV reader into as many text fields as the widest line may
    have; each file's first record then names the fields.  Quoted fields keep their
    commas, quotes and line breaks.  ``name`` turns a file's path into the export's
    name; earlier outputs are skipped.  ``source_row`` numbers a file's data records
    from 1.  Of columns with one name the first counts, and empty cells are null.
    The files are read at once; their records are kept in the shared folder.
    """
    reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    commas = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))
    width = 1 + (reader.text(path).agg(F.max(commas)).first()[0] or 0)
    fields = reader.schema(", ".join(f"f{i} string" for i in range(width))).options(multiLine=True, quote='"', escape='"').csv(path)
    records = fields.select(name(F.col("_metadata.file_path")).alias("source_file"), F.monotonically_increasing_id().alias("_at"),
                            F.array(*fields.columns).alias("_fields")).where(~is_earlier_output("source_file"))
    # Opening many small files takes longer than reading them, so their records are kept in a few large ones.
    kept = run_dir(spark, "csv_records")
    records.write.parquet(kept)
    records = spark.read.schema(records.schema).parquet(kept)
    first = records.groupBy("source_file").agg(F.min("_at").alias("_first"), F.min_by("_fields", "_at").alias("_names"))
    named = F.transform("_names", lambda h: F.trim(F.regexp_replace(h, "^\ufeff", "")))
    rows = records.join(first.select("source_file", "_first", named.alias("_names")), "source_file").where(F.col("_at") > F.col("_first"))
    pairs = F.transform("_names", lambda h, i: F.struct(h.alias("name"), F.nullif(F.get("_fields", i), F.lit("")).alias("value")))
    own = F.filter(pairs, lambda x, i: x["name"].isNotNull() & (F.array_position("_names", x["name"]) == i + 1))
    return rows.select("source_file", (F.col("_at") - F.col("_first")).alias("source_row"), F.map_from_entries(own).alias("cells"))


def load_csv_exports(exports: DataFrame, required: list[str], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of complete exports with ``columns`` by name, and the rejected files with what each lacks.

    ``exports`` comes from :func:`read_csv_exports`.  A file without all of
    ``required`` is rejected whole; other columns that a file lacks are null.
    """
    files = exports.groupBy("source_file").agg(F.min_by(F.map_keys("cells"), "source_row").alias("names"))
    files = files.withColumn("missing", F.array_except(F.array(*map(F.lit, sorted(required))), "names")).drop("names")
    rows = exports.join(files.where(F.size("missing") == 0), "source_file", "left_semi")
    loaded = rows.select("source_file", "source_row", *[F.col("cells")[c].alias(c) for c in columns if c not in ("source_file", "source_row")])
    return loaded, files.where(F.size("missing") > 0)
