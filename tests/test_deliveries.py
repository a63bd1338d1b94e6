"""Delivered CSV files and workbooks, with files made up for the tests, good and deliberately damaged."""

import datetime as dt
import io
import os
import zipfile

import pytest

from presswear import jobs
from presswear.operators import cleaning
from presswear.plans import models, tracking
from presswear.sources.tables import SCHEMAS

NOW = dt.datetime(2025, 1, 1, 12)


def workbook(rows: str, shared: tuple[str, ...] = ()) -> bytes:
    """A workbook with the given row elements in its first sheet, which isn't the first by name."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} {rel}><sheets><sheet name="a" sheetId="2" r:id="r2"/>'
                                      '<sheet name="b" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
                                                 '<Relationship Id="r2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>")
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {main}>" + "".join(f"<si><t>{t}</t></si>" for t in shared) + "</sst>")
    return out.getvalue()


def text(value: str, ref: str = "") -> str:
    return f'<c {ref and f"r={chr(34)}{ref}{chr(34)}"} t="inlineStr"><is><t>{value}</t></is></c>'


def delivered(spark, files: dict[str, bytes]):
    return spark.createDataFrame([(f"/in/{path}", NOW, bytearray(content)) for path, content in files.items()],
                                 SCHEMAS["raw_files"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_tables(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    bookings = jobs.ingest_booking_files(spark, data_dir)
    assert bookings.columns == cleaning.BOOKING_COLUMNS
    n = bookings.count()
    assert n > 0 and bookings.select(*cleaning.BOOKING_KEY).distinct().count() == n
    assert bookings.where("equipment IS NULL OR prod_date IS NULL").count() == 0
    assert bookings.groupBy("source_kind").count().count() == 2
    surveys = jobs.ingest_survey_files(spark, data_dir)
    assert surveys.count() > 0 and surveys.where("last_swap IS NOT NULL").count() > 0


def test_file_manifest_hashes_every_file(spark):
    files = delivered(spark, {"production/a.csv": b"abc", "snapshots/b.xlsx": b"abc"})
    got = {r["path"]: r for r in tracking.build_file_manifest(files).collect()}
    changed = tracking.build_file_manifest(delivered(spark, {"production/a.csv": b"abd"})).first()  # same path, size and time
    before = got["/in/production/a.csv"]
    assert (changed["size"], changed["modified"]) == (before["size"], before["modified"]) and changed["hash"] != before["hash"]
    assert got["/in/snapshots/b.xlsx"]["hash"] == "900150983cd24fb0d6963f7d28e17f72"
    assert got["/in/snapshots/b.xlsx"]["category"] == "snapshots"


def test_band_edges(spark):
    scored = spark.createDataFrame(
        [("m", 100, 100.01), ("m", 101, 200.0), ("m", 200, 200.5), ("m", 5, -3.0), ("n", 201, 300.0)],
        f"model string, {models.LABEL} int, prediction double")
    rows = models.band_confusion(scored).collect()
    got = {(r["model"], r["actual"], r["predicted"]): r["count"] for r in rows if r["count"]}
    assert len(rows) == 18 and {r["accuracy"] for r in rows} == {0.5, 1.0}
    assert got == {("m", "short", "medium"): 1, ("m", "medium", "medium"): 1, ("m", "medium", "long"): 1,
                   ("m", "short", "short"): 1, ("n", "long", "long"): 1}


def test_stored_machine_ids_stay_text(spark, tmp_path):
    files = delivered(spark, {"production/0012.csv": b"prod_date\n2024-01-05\n", "production/0013.csv": b"prod_date\n2024-01-05\n"})
    files.write.parquet(str(tmp_path / "raw_files.parquet"))
    bookings = jobs.ingest_booking_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert {r["equipment"] for r in bookings.collect()} == {"0012", "0013"}
