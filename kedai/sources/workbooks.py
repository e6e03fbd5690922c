"""XLSX workbooks (and ZIP archives holding them) read as string cells.

A workbook cannot be split, so parallelism is one task per file: Spark lists
and loads the files (``binaryFile``), and a small Arrow-batched helper opens
each workbook with ``zipfile`` and ``xml.etree`` and emits one row per sheet
row.  Everything after the scan is ordinary DataFrame work.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = ("path string, member string, sheet string, row_number long, "
              "cells map<string,string>, status string")
ROW_TYPES = {"path": pa.string(), "member": pa.string(), "sheet": pa.string(), "row_number": pa.int64(),
             "cells": pa.map_(pa.string(), pa.string()), "status": pa.string()}
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_COL = re.compile(r"([A-Z]+)(\d+)")


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.findall("m:si", _NS)]


def _sheet_paths(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    out = []
    for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        target = targets[s.get(f"{{{_NS['r']}}}id")].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        is_el = c.find("m:is", _NS)
        return _text(is_el) if is_el is not None else None
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return v.text


def unique_headers(cells: dict[str, str | None]) -> dict[str, str]:
    """Header text per column letter; a repeated header gets '.1', '.2', ... suffixes."""
    seen: dict[str, int] = {}
    out = {}
    for col in sorted(cells, key=lambda c: (len(c), c)):
        name = (cells[col] or "").strip()
        n = seen.get(name, 0)
        seen[name] = n + 1
        out[col] = name if n == 0 else f"{name}.{n}"
    return out


def read_workbook(data: bytes, sheets: list[str] | None = None, first_only: bool = True):
    """Yield (sheet, row_number, {header: text}) for the chosen sheets of one workbook.

    The first row of a sheet is its header; row numbers are the sheet's own.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = _shared_strings(z)
        chosen = _sheet_paths(z)
        if sheets:
            chosen = [s for s in chosen if s[0] in sheets]
        elif first_only:
            chosen = chosen[:1]
        for name, path in chosen:
            root = ET.fromstring(z.read(path))
            header: dict[str, str] | None = None
            for row in root.iter(f"{{{_NS['m']}}}row"):
                cells = {}
                for c in row.findall("m:c", _NS):
                    m = _COL.match(c.get("r", ""))
                    if m:
                        cells[m.group(1)] = _cell_value(c, shared)
                if header is None:
                    header = unique_headers(cells)
                    continue
                yield name, int(row.get("r")), {header.get(k, k): v for k, v in cells.items() if k in header}


def first_xlsx_member(data: bytes) -> tuple[str | None, bytes | None]:
    """Name and bytes of the first '.xlsx' member of a ZIP archive, or (None, None)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        for info in z.infolist():
            if info.filename.lower().endswith(".xlsx"):
                return info.filename, z.read(info)
    return None, None


def _scan_file(content: bytes, sheets, required, zipped) -> list[tuple]:
    """``(member, sheet, row_number, cells, status)`` of each row of one file, or of its reject row."""
    member = None
    try:
        if zipped:
            member, content = first_xlsx_member(content)
            if content is None:
                return [(None, None, None, None, "no_workbook")]
        rows = list(read_workbook(content, sheets))
    except Exception:
        return [(member, None, None, None, "unreadable")]
    if not rows:
        return [(member, None, None, None, "empty")]
    headers = set().union(*(cells for _, _, cells in rows))
    if required and not all(any(req in headers for req in alt) for alt in required):
        return [(member, None, None, None, "missing_columns")]
    return [(member, sheet, number, list(cells.items()), "ok") for sheet, number, cells in rows]


def _scan_batches(batches, sheets, required, zipped):
    """One batch of rows per file, so that no more than one file stands in memory as Python objects."""
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            rows = _scan_file(content.as_py(), sheets, required, zipped)
            columns = [[path.as_py()] * len(rows), *zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ROW_TYPES.values(), strict=True)], list(ROW_TYPES))


def scan_workbooks(spark: SparkSession, path: str, sheets: list[str] | None = None,
                   required: list[tuple[str, ...]] | None = None, zipped: bool = False,
                   glob: str | None = None) -> DataFrame:
    """Rows of every workbook under ``path`` as string cells, plus one reject row per bad file.

    ``status`` is 'ok' for sheet rows and 'empty', 'unreadable',
    'missing_columns' (a required header, given as alternatives, is absent)
    or 'no_workbook' (a ZIP without an '.xlsx' member) for rejected files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    reader = reader.option("pathGlobFilter", glob or ("*.zip" if zipped else "*.xlsx"))
    files = reader.load(path).select("path", "content")
    return files.mapInArrow(lambda it: _scan_batches(it, sheets, required, zipped), ROW_SCHEMA)


def accepted(scan: DataFrame) -> DataFrame:
    return scan.where(F.col("status") == "ok")


def rejected(scan: DataFrame) -> DataFrame:
    return scan.where(F.col("status") != "ok").select("path", "member", "status")


def resolve_header(headers: list[str], aliases: list[str]) -> str | None:
    """The header for the first alias matching exactly (trimmed, lower-case), else by substring."""
    keyed = [(h, h.strip().lower()) for h in headers]
    for a in aliases:
        for h, k in keyed:
            if k == a.strip().lower():
                return h
    for a in aliases:
        for h, k in keyed:
            if a.strip().lower() in k:
                return h
    return None


def resolve_headers(cells: str, aliases: dict[str, list[str]]) -> dict:
    """Columns named by ``aliases`` taken from a cell map column, resolved per row.

    For each target, the first alias (in order) equal to a trimmed,
    lower-cased header wins; failing that, the first alias contained in a
    header.  The resolution is per row, so files with different headers mix
    freely.
    """
    folded = F.transform(F.map_keys(F.col(cells)), lambda k: F.lower(F.trim(k)))

    def resolved(names: list[str]) -> Column:
        names = [a.strip().lower() for a in names]

        def contains(alias: str) -> Callable[[Column], Column]:
            return lambda k: k.contains(alias)

        def place(keys: Column) -> Column:
            exact = [F.array_position(keys, a) for a in names]
            within = [F.array_position(F.transform(keys, contains(a)), True) for a in names]
            return F.coalesce(*(F.nullif(p, F.lit(0)) for p in exact + within))
        # The one-element array folds the headers once, however many aliases there are.
        return F.get(F.map_values(F.col(cells)), (F.transform(F.array(folded), place)[0] - 1).cast("int"))
    return {target: resolved(names) for target, names in aliases.items()}
