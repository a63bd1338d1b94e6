"""Hand-computed cases on small tables built here, including awkward rows."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from presswear.functions.columns import excel_or_text_date, iso_or_dayfirst_date, urgency
from presswear.operators import cleaning, cycles, profiling, state, windows
from presswear.sources.tables import SCHEMAS

D = dt.date


def raw_snapshots(spark, rows):
    """rows: dicts with equipment, ts (datetime), last_swap/prev_swap text, days and gauges."""
    fields = SCHEMAS["snapshots"].fieldNames()
    out = []
    for i, r in enumerate(rows):
        base = {f: None for f in fields}
        base.update({"source_file": f"survey_{i}.xlsx", "snapshot_ts": r.pop("ts"), "row_in_sheet": 3})
        base.update(r)
        out.append(tuple(base[f] for f in fields))
    return spark.createDataFrame(out, SCHEMAS["snapshots"])


def raw_bookings(spark, rows):
    """rows: (machine, date text, qty, kg_per_100) plus optional extras."""
    fields = SCHEMAS["production"].fieldNames()
    out = []
    for i, (eq, day, qty, rate) in enumerate(rows):
        base = {f: None for f in fields}
        base.update({"source_file": f"{eq}.csv", "row_in_file": i + 2, "source_kind": "machine",
                     "loaded_at": dt.datetime(2025, 1, 1), "prod_date": day, "order_id": 1000 + i,
                     "resource": eq, "product": "P1", "qty_produced": qty, "qty_scrapped": 0.0,
                     "qty_reworked": 0.0, "unit_factor": 1.0, "unit": "PC", "compound": "C1", "kg_per_100": rate})
        out.append(tuple(base[f] for f in fields))
    return spark.createDataFrame(out, SCHEMAS["production"])


def ts(y, m, d, ms=0):
    return dt.datetime(y, m, d, 12, 0, 0, ms * 1000)


def test_preventive_features_as_of_strictly_before(spark):
    events = spark.createDataFrame(
        [("RX-1", D(2024, 1, 1), 1, None), ("RX-1", D(2024, 1, 11), 2, None), ("RX-1", D(2024, 1, 31), 3, None),
         ("RX-1", D(2024, 3, 1), 4, None)], "equipment string, event_date date, request_no int, order_id bigint")
    stats = state.preventive_gap_stats(events)
    days = spark.createDataFrame([("RX-1", D(2024, 1, 1)), ("RX-1", D(2024, 1, 12)), ("RX-1", D(2024, 3, 1)),
                                  ("RX-1", D(2024, 3, 2)), ("RX-2", D(2024, 3, 2))], "equipment string, prod_date date")
    got = {(r["equipment"], r["prod_date"]): r for r in state.preventive_features(days, stats).collect()}
    first = got[("RX-1", D(2024, 1, 1))]
    assert (first["event_count"], first["days_since_preventive"], first["mean_gap"], first["trend"]) == (0, None, None, 0.0)
    r = got[("RX-1", D(2024, 1, 12))]
    assert (r["event_count"], r["days_since_preventive"], r["mean_gap"], r["last_gap"], r["gap_std"], r["trend"]) == (
        2, 1, 10.0, 10, None, 0.0)
    r = got[("RX-1", D(2024, 3, 1))]
    assert (r["event_count"], r["days_since_preventive"], r["mean_gap"], r["last_gap"], r["trend"]) == (3, 30, 15.0, 20, 10.0)
    assert r["gap_std"] == pytest.approx(5.0)
    r = got[("RX-1", D(2024, 3, 2))]
    assert (r["event_count"], r["mean_gap"], r["last_gap"], r["trend"]) == (4, 20.0, 30, 10.0)
    assert r["gap_std"] == pytest.approx(8.1650, abs=1e-4)
    assert got[("RX-2", D(2024, 3, 2))]["event_count"] == 0


def test_label_boundaries(spark):
    st = spark.createDataFrame([("RX-1", D(2024, 3, 10), 20)], "equipment string, swap_date date, interval_days int")
    bookings = spark.createDataFrame([("RX-1", D(2024, 3, d)) for d in (5, 10, 11, 30, 31)],
                                     "equipment string, prod_date date")
    got = {r["prod_date"].day: r["days_to_maintenance"] for r in state.label_days_to_maintenance(bookings, st).collect()}
    assert got == {5: 5, 10: 0, 11: 19, 30: 0}


def test_date_parsing(spark):
    df = spark.createDataFrame([("2024-02-03",), ("3/2/2024",), ("31/02/2024",), ("2024-02-03 00:00:00",), ("n/d",),
                                (None,)], "s string")
    got = [r[0] for r in df.select(iso_or_dayfirst_date("s")).collect()]
    assert got == [D(2024, 2, 3), D(2024, 2, 3), None, D(2024, 2, 3), None, None]
    serial = spark.createDataFrame([("45000",), ("0",), ("text",), ("45361",), ("-",)], "s string")
    got = [r[0] for r in serial.select(excel_or_text_date("s")).collect()]
    assert got == [D(2023, 3, 15), None, None, D(2024, 3, 10), None]


def test_wear_index_and_urgency(spark):
    st = spark.createDataFrame(
        [("A", 20.15, 20.0, 20.0, 19.0, 100), ("B", None, None, None, None, 100), ("C", 20.9, 20.0, 20.0, 17.0, 0)],
        "equipment string, cyl_max double, cyl_min double, screw_max double, screw_min double, interval_days int")
    got = {r["equipment"]: r for r in state.machine_wear_measures(st).collect()}
    assert got["A"]["wear_index"] == pytest.approx(35.0) and got["B"]["wear_index"] == 0.0
    assert got["C"]["wear_index"] == pytest.approx(100.0) and got["C"]["cyl_rate"] == 0.0
    days = spark.createDataFrame([(x,) for x in (-1, 0, 29, 30, 89, 90, None)], "d int")
    assert [r[0] for r in days.select(urgency("d")).collect()] == [
        "OVERDUE", "URGENT", "URGENT", "ATTENTION", "ATTENTION", "OK", "UNDEFINED"]


def test_running_totals_and_daily_max(spark):
    bookings = cleaning.ingest_production(raw_bookings(spark, [("RX-1", "2024-01-01", 10.0, 1.0),
                                                               ("RX-1", "2024-01-01", -3.0, None),
                                                               ("RX-1", "2024-01-02", 5.0, 2.0)]))
    totals = windows.running_totals(bookings)
    cum = [r["cum_produced"] for r in totals.orderBy("prod_date", "row_in_file").collect()]
    assert cum == [10.0, 7.0, 12.0]
    day = windows.daily_rollup(totals).where(F.col("prod_date") == D(2024, 1, 1)).first()
    assert (day["produced"], day["max_cum_produced"], day["bookings"]) == (7.0, 10.0, 2)


def test_blocked_running_sum_matches_plain_window_with_a_hot_key(spark):
    from pyspark.sql import Window
    rows = [("hot" if i % 3 else f"m{i % 7}", i // 5, i, float(i % 11) if i % 13 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, day int, line int, v double")
    got = windows.running_sums(df, ["k"], {"__d": F.col("day"), "__b": F.floor(F.col("line") / 64)},
                               [F.col("line")], {"v": "cum"})
    w = Window.partitionBy("k").orderBy("day", "line").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum2", F.when(F.col("v").isNotNull(), F.sum("v").over(w)))
    bad = got.join(want, ["k", "day", "line"]).where(~F.col("cum").eqNullSafe(F.col("cum2"))).count()
    assert bad == 0


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r["a"], r["b"]): r["r"] for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] == pytest.approx(1.0)


def test_cycles_keep_empty_windows_and_last_swap_day_is_current(spark):
    latest = spark.createDataFrame([Row(equipment="RX-1", last_swap=D(2024, 3, 10), prev_swap=D(2024, 1, 1))])
    bookings = cleaning.ingest_production(raw_bookings(spark, [("RX-1", "2024-03-10", 4.0, 50.0),
                                                               ("RX-1", "2023-12-01", 2.0, None)]))
    wins = cycles.maintenance_cycles(latest, bookings)
    assigned = {r["cycle"] for r in cycles.assign_cycles(bookings, wins).where(
        F.col("prod_date") == D(2024, 3, 10)).collect()}
    assert assigned == {"current"}
    totals = {r["cycle"]: r for r in cycles.cycle_totals(wins, bookings).collect()}
    assert totals["between"]["produced"] == 0.0 and totals["between"]["compounds"] == ""
    assert totals["current"]["mass_kg"] == 2.0 and totals["before_prev"]["mass_kg"] == 0.0
