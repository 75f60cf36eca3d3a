"""Stopped and repeated runs, files in any order, and workbook cells of every kind.

All people, companies, dates and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pyarrow as pa

from scolaria.plans import profiles
from scolaria.schema import RECORD_COLUMNS
from scolaria.storage import new_run_dir

RAW_DDL = "row_id long, file_id long, sheet_row int, loaded_at timestamp, " + ", ".join(
    f"{c} string" for c in RECORD_COLUMNS
)


def sheet_lines(spark, rows):
    """Lines from (row_id, file_id, loaded_at, cells)."""
    full = [(i, f, i, at, *[cells.get(c) for c in RECORD_COLUMNS]) for i, f, at, cells in rows]
    return spark.createDataFrame(full, RAW_DDL)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_rows_with_odd_years_and_another_time_zone(spark):
    run = new_run_dir(spark, "t_late")
    at = dt.datetime(2020, 1, 1, 2, tzinfo=dt.timezone.utc)
    years = ["2015", "999999", "2147483647", "-5", None]
    sheet_lines(spark, [(i, 1, at, {"annee": y}) for i, y in enumerate(years)]).write.parquet(f"{run}/sheet_rows.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.annee: r.load_year for r in profiles.late_rows_by_year(spark, run).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got[2015] == 2020 and 999999 not in got and 2147483647 not in got


def workbook(rows: str) -> bytes:
    """A small workbook; style 1 shows dates, style 2 a day in a custom format, style 3 money."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {main}><numFmts><numFmt numFmtId="164" formatCode="[$-40C]dd/mm/yy"/>'
        '<numFmt numFmtId="165" formatCode="0.00 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
        '<xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()
