"""Reports and run history on a few rows made up for the tests."""

import datetime as dt
import math

from presswear.operators import lives, reports
from presswear.plans import categories, tracking

DAY = dt.date


def test_every_change_needs_a_rerun(spark):
    scans = [(dt.datetime(2024, 1, d), "production", name, content) for d, name, content in
             [(1, "a", "x"), (1, "b", "x"), (2, "a", "y"), (2, "c", "x"), (3, "a", "y"), (3, "c", "x")]]
    found = tracking.detect_input_changes(spark.createDataFrame(scans, "scan_ts timestamp, category string, name string, hash string"))
    assert sorted((r["name"], r["status"], r["rerun"]) for r in found.collect()) == [
        ("a", "modified", True), ("b", "removed", True), ("c", "new", True)]


def test_empty_month_has_no_pieces(spark):
    bookings = spark.createDataFrame([("M", DAY(2024, 1, 5)), ("M", DAY(2024, 3, 5))], "equipment string, prod_date date")
    share = spark.createDataFrame([("M", DAY(2024, 1, 1), "rubber", 0.0), ("M", DAY(2024, 3, 1), None, 7.0)],
                                  "equipment string, month date, compound string, pieces double")
    events = spark.createDataFrame([("M", DAY(2024, 2, 9), "last_swap"), ("M", DAY(2024, 4, 1), "preventive")],
                                   "equipment string, event_date date, kind string")
    got = reports.monthly_timeline(share, events, bookings).orderBy("month", "position").collect()
    assert [(r["month"].month, r["position"], r["kind"], r["compound"], r["pieces"]) for r in got] == [
        (1, 1, "production", "rubber", 0.0), (2, 1, "no_production", None, 0.0), (2, 2, "event", None, None), (3, 1, "production", None, 7.0)]


def test_explanation_names_both_components(spark):
    parts = spark.createDataFrame([
        ("M", 400.0, 0.3, 0.2, None, 1.0, 0.8, 50.0, 40.0, 1.1, 3), ("N", 450.0, None, 0.2, None, None, 1.0, 50.0, None, 1.0, None)],
        "equipment string, baseline_days double, cyl_latest double, cyl_median double, screw_latest double, screw_median double, "
        "wear_factor double, current_kg double, median_kg double, mass_factor double, idle_days int")
    assert [tuple(r) for r in reports.explain_prescription(parts).collect()] == [
        ("M", "baseline", 400.0, None, None, None, None, "neutral"), ("M", "wear", 0.3, 0.2, None, 1.0, 0.8, "shortens"),
        ("M", "mass", 50.0, 40.0, None, None, 1.1, "extends"), ("M", "idle", 3.0, None, None, None, None, "extends"),
        ("N", "baseline", 450.0, None, None, None, None, "neutral"), ("N", "wear", None, 0.2, None, None, 1.0, "no_data"),
        ("N", "mass", 50.0, None, None, None, 1.0, "no_data"), ("N", "idle", None, None, None, None, None, "no_data")]


def test_report_numbers_are_read_back(spark):
    text = [("M", "1.234.567", "-12", " 3,46 %", "2025-SET"), ("N", "-", "", "-1.234,5%", "-"), ("O", None, "n/a", "x", "2025-xyz"),
            ("P", " 45 ", "0", "100%", "1999-jan")]
    got = reports.read_report_numbers(spark.createDataFrame(text, "equipment string, produced string, scrapped string, scrap_pct string, first_month string"))
    assert [tuple(r) for r in got.collect()] == [
        ("M", 1234567, -12, 3.46, DAY(2025, 9, 1)), ("N", 0, 0, -1234.5, None), ("O", 0, 0, 0.0, None), ("P", 45, 0, 100.0, DAY(1999, 1, 1))]


def test_categories_come_back_exactly(spark):
    rows = [(1, "Ção A"), (2, "ção a"), (3, " x  y "), (4, ""), (5, None), (6, "Ção A")]
    table = spark.createDataFrame(rows, "n int, compound string")
    levels = categories.category_levels(table, ["compound"])
    new = table.union(spark.createDataFrame([(7, "never seen")], table.schema))
    encoded = categories.encode_categories(new, ["compound"], levels).cache()
    assert {len(r["compound"]["ones"]) for r in encoded.where("n NOT IN (5, 7)").collect()} == {1}
    back = categories.recover_categories(encoded, ["compound"], levels)
    assert dict(map(tuple, back.select("n", "compound").collect())) == {**dict(rows), 5: "other", 7: "other"}


def test_survival_counts_running_parts(spark):
    ages = spark.createDataFrame([(300, DAY(2024, 1, 1)), (350, None), (400, DAY(2024, 1, 1))], "days int, end date")
    assert [(r[0], r[1], r[2], round(r[3], 4)) for r in lives.part_survival(ages).orderBy("days").collect()] == [(300, 3, 1, 0.6667), (400, 1, 1, 0.0)]
