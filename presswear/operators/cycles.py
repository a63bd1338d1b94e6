"""Maintenance windows of each machine and what was produced inside them.

A machine's latest wear survey gives two swap dates; together with its first and last
booking they bound three windows: ``before_prev``, ``between`` and ``current``. Bookings
are first rolled up per machine and day (the only information a window needs), so the
join with the windows works on machine-days, never on raw bookings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswear.functions.columns import day, mass_kg
from presswear.operators.cleaning import CLEAN_BOOKINGS_CTE, CLEAN_SNAPSHOTS_CTE

CYCLE_NAMES = ("before_prev", "between", "current")


def latest_snapshot(snaps: DataFrame) -> DataFrame:
    """Newest survey row per machine (ties: smallest file, then line) with the machine's row count.

    Surveys hold one row per machine per workbook, so a window per machine stays small.
    """
    order = Window.partitionBy("equipment").orderBy(F.desc("snapshot_ts"), F.asc("source_file"),
                                                    F.asc("row_in_sheet"))
    return (snaps.withColumn("__rn", F.row_number().over(order))
            .withColumn("snapshots", F.count(F.lit(1)).over(Window.partitionBy("equipment")))
            .where(F.col("__rn") == 1).drop("__rn"))


def booking_days(bookings: DataFrame) -> DataFrame:
    """Bookings rolled up to machine x day: quantities (nulls as 0), kg and the day's compounds.

    This is the pre-aggregate every window computation starts from; partial aggregation
    combines a busy machine's rows map-side.
    """
    return bookings.groupBy("equipment", "prod_date").agg(
        F.sum(F.coalesce("qty_produced", F.lit(0.0))).alias("produced"),
        F.sum(F.coalesce("qty_scrapped", F.lit(0.0))).alias("scrapped"),
        F.sum(F.coalesce("qty_reworked", F.lit(0.0))).alias("reworked"),
        F.sum(F.coalesce(mass_kg(), F.lit(0.0))).alias("mass_kg"),
        F.collect_set("compound").alias("compounds"),
    )


def production_span(bookings: DataFrame) -> DataFrame:
    """First and last booking date per machine."""
    return bookings.groupBy("equipment").agg(F.min("prod_date").alias("first_date"),
                                             F.max("prod_date").alias("last_date"))


def maintenance_cycles(latest: DataFrame, bookings: DataFrame) -> DataFrame:
    """Three half-open windows per machine having both a survey and bookings; null bounds are open."""
    span = production_span(bookings)
    joined = latest.select("equipment", "last_swap", "prev_swap").join(span, "equipment", "inner")
    windows = F.array(
        F.struct(F.lit("before_prev").alias("cycle"), F.col("first_date").alias("start"),
                 F.col("prev_swap").alias("end")),
        F.struct(F.lit("between").alias("cycle"), F.col("prev_swap").alias("start"),
                 F.col("last_swap").alias("end")),
        F.struct(F.lit("current").alias("cycle"), F.col("last_swap").alias("start"),
                 F.date_add("last_date", 1).alias("end")),
    )
    return (joined.select("equipment", F.inline(windows))
            .withColumn("calendar_days", F.datediff("end", "start")))


def _in_window(day_col: str = "prod_date") -> F.Column:
    d = F.col(day_col)
    return ((F.col("c.start").isNull() | (d >= F.col("c.start")))
            & (F.col("c.end").isNull() | (d < F.col("c.end"))))


def assign_cycles(bookings: DataFrame, cycles: DataFrame) -> DataFrame:
    """Each booking once per window of its machine that contains its date (range join on machine).

    The window table has three rows per machine; AQE broadcasts it when its measured size
    allows, otherwise the skew-join split handles a machine with very many bookings.
    """
    b = bookings.alias("b")
    c = cycles.select("equipment", "cycle", "start", "end").alias("c")
    cond = (F.col("b.equipment") == F.col("c.equipment")) & _in_window("b.prod_date")
    return b.join(c, cond, "inner").select(F.col("b.equipment").alias("equipment"), F.col("c.cycle").alias("cycle"),
                                           *[F.col(f"b.{x}") for x in bookings.columns if x != "equipment"])


def cycle_totals_from_days(cycles: DataFrame, days: DataFrame) -> DataFrame:
    """Totals per window from the machine-day rollup; empty windows keep zeros and ''."""
    c = cycles.alias("c")
    d = days.alias("d")
    cond = (F.col("c.equipment") == F.col("d.equipment")) & _in_window("d.prod_date")
    joined = c.join(d, cond, "left")
    agg = joined.groupBy("c.equipment", "c.cycle", "c.start", "c.end", "c.calendar_days").agg(
        F.coalesce(F.sum("d.produced"), F.lit(0.0)).alias("produced"),
        F.coalesce(F.sum("d.scrapped"), F.lit(0.0)).alias("scrapped"),
        F.coalesce(F.sum("d.reworked"), F.lit(0.0)).alias("reworked"),
        F.coalesce(F.sum("d.mass_kg"), F.lit(0.0)).alias("mass_kg"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("d.compounds")))), ";")
        .alias("compounds"),
        F.count("d.prod_date").alias("production_days"),
    )
    return agg.select("equipment", "cycle", "start", "end", "calendar_days", "produced", "scrapped",
                      "reworked", "mass_kg", "compounds", "production_days")


def cycle_totals(cycles: DataFrame, bookings: DataFrame) -> DataFrame:
    """Production, scrap, rework, kg, compounds and production days within each window."""
    return cycle_totals_from_days(cycles, booking_days(bookings))


def idle_days(latest: DataFrame, bookings: DataFrame, as_of: str | dt.date | Column) -> DataFrame:
    """Days since each surveyed machine's last booking as of ``as_of``; null without bookings."""
    last = bookings.groupBy("equipment").agg(F.max("prod_date").alias("last_production"))
    return (latest.select("equipment").join(last, "equipment", "left")
            .withColumn("idle_days", F.datediff(day(as_of), "last_production")))


# --- reference SQL (DuckDB) -----------------------------------------------------------

# Latest survey per machine, production span, the three windows and their totals.
CYCLES_CTE = (CLEAN_BOOKINGS_CTE + "," + CLEAN_SNAPSHOTS_CTE + r""",
latest AS (
  SELECT * EXCLUDE (rn, n), n AS snapshots FROM (
    SELECT *, row_number() OVER (PARTITION BY equipment ORDER BY snapshot_ts DESC, source_file, row_in_sheet) AS rn,
           count(*) OVER (PARTITION BY equipment) AS n
    FROM clean_snaps) WHERE rn = 1),
span AS (SELECT equipment, min(prod_date) AS first_date, max(prod_date) AS last_date FROM bookings GROUP BY equipment),
cyc AS (
  SELECT l.equipment, 'before_prev' AS cycle, s.first_date AS start_d, l.prev_swap AS end_d
  FROM latest l JOIN span s USING (equipment)
  UNION ALL SELECT l.equipment, 'between', l.prev_swap, l.last_swap FROM latest l JOIN span s USING (equipment)
  UNION ALL SELECT l.equipment, 'current', l.last_swap, CAST(s.last_date + 1 AS DATE)
  FROM latest l JOIN span s USING (equipment)),
cycles AS (SELECT equipment, cycle, start_d AS start, end_d AS "end",
                  CAST(end_d - start_d AS INTEGER) AS calendar_days FROM cyc),
assigned AS (
  SELECT c.cycle, b.* FROM cycles c JOIN bookings b ON b.equipment = c.equipment
    AND (c.start IS NULL OR b.prod_date >= c.start) AND (c."end" IS NULL OR b.prod_date < c."end")),
totals AS (
  SELECT c.equipment, c.cycle, c.start, c."end", c.calendar_days,
         coalesce(sum(coalesce(a.qty_produced, 0)), 0) AS produced,
         coalesce(sum(coalesce(a.qty_scrapped, 0)), 0) AS scrapped,
         coalesce(sum(coalesce(a.qty_reworked, 0)), 0) AS reworked,
         coalesce(sum(coalesce(a.qty_produced * a.kg_per_100 / 100, 0)), 0) AS mass_kg,
         coalesce(string_agg(DISTINCT a.compound, ';' ORDER BY a.compound), '') AS compounds,
         count(DISTINCT a.prod_date) AS production_days
  FROM cycles c LEFT JOIN assigned a ON a.equipment = c.equipment AND a.cycle = c.cycle
  GROUP BY c.equipment, c.cycle, c.start, c."end", c.calendar_days)""")

LATEST_SNAPSHOT_SQL = ("WITH " + CYCLES_CTE + r"""
SELECT equipment, source_file, snapshot_ts, row_in_sheet, last_swap, prev_swap, days_in_operation, cyl_max, cyl_min,
       screw_max, screw_min, cyl_amplitude, screw_amplitude, snapshots FROM latest""")

MAINTENANCE_CYCLES_SQL = "WITH " + CYCLES_CTE + "\nSELECT * FROM cycles"

ASSIGN_CYCLES_SQL = ("WITH " + CYCLES_CTE + r"""
SELECT equipment, cycle, prod_date, order_id, product, qty_produced FROM assigned""")

CYCLE_TOTALS_SQL = "WITH " + CYCLES_CTE + "\nSELECT * FROM totals"

IDLE_DAYS_SQL = ("WITH " + CYCLES_CTE + r"""
SELECT l.equipment, s.last_date AS last_production, CAST(DATE '2025-01-01' - s.last_date AS INTEGER) AS idle_days
FROM latest l LEFT JOIN span s USING (equipment)""")
