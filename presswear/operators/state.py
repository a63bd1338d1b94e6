"""Per-machine maintenance state and the booking-level features derived from it.

The state (label swap date, interval and latest gauges) is one row per machine, so joining
it to bookings is a dimension join. Preventive history is attached with an as-of join on
machine: each booking takes the latest event strictly before its date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswear.functions.learned import Keep, as_is
from presswear.operators.cleaning import BOOKING_KEY
from presswear.operators.cycles import latest_snapshot

DEFAULT_INTERVAL_DAYS = 365
FALLBACK_SWAP_DATE = "2024-06-01"
NOMINAL_MM = 20.0
CYL_FULL_WEAR_MM = 0.6
SCREW_FULL_WEAR_MM = 2.0
WEAR_WEIGHTS = (0.6, 0.4)


def maintenance_state(snaps: DataFrame, defaults: DataFrame) -> DataFrame:
    """Label swap date and interval per machine (newest non-null survey value, else the site
    default) plus the latest survey's swap dates and gauges as they are."""
    newest_first = Window.partitionBy("equipment").orderBy(F.desc("snapshot_ts"), F.asc("source_file"),
                                                           F.asc("row_in_sheet"))
    whole = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = snaps.select(
        "equipment", "last_swap", "prev_swap", "cyl_max", "cyl_min", "screw_max", "screw_min",
        F.row_number().over(newest_first).alias("__rn"),
        F.first("last_swap", ignorenulls=True).over(whole).alias("snap_swap"),
        F.first("days_in_operation", ignorenulls=True).over(whole).alias("snap_interval"),
    ).where(F.col("__rn") == 1).drop("__rn")
    d = defaults.select("equipment", F.col("swap_date").alias("default_swap"),
                        F.col("interval_days").alias("default_interval"))
    joined = ranked.join(d, "equipment", "full_outer")
    return joined.select(
        "equipment",
        F.coalesce("snap_swap", "default_swap").alias("swap_date"),
        F.coalesce("snap_interval", "default_interval").alias("interval_days"),
        (F.col("snap_swap").isNull() & F.col("default_swap").isNotNull()).alias("from_defaults"),
        "last_swap", "prev_swap", "cyl_max", "cyl_min", "screw_max", "screw_min",
    )


def label_days_to_maintenance(bookings: DataFrame, state: DataFrame,
                              fallback: str | dt.date = FALLBACK_SWAP_DATE,
                              default_interval: int = DEFAULT_INTERVAL_DAYS) -> DataFrame:
    """Days from each booking to its machine's next swap; negative labels are dropped.

    Before the label swap date the label counts down to it; after it, to swap + interval.
    Machines without a known swap count down to ``fallback``.
    """
    s = state.select("equipment", "swap_date", "interval_days")
    d, m = F.col("prod_date"), F.col("swap_date")
    label = (F.when(m.isNull(), F.datediff(F.lit(str(fallback)).cast("date"), d))
             .when(d <= m, F.datediff(m, d))
             .otherwise(F.datediff(m, d) + F.coalesce(F.col("interval_days"), F.lit(default_interval))))
    return (bookings.join(s, "equipment", "left").withColumn("days_to_maintenance", label)
            .where(F.col("days_to_maintenance") >= 0).drop("swap_date", "interval_days"))


def signed_wear() -> tuple[Column, Column]:
    """Wear in mm of cylinder and screw; null without both readings, 0 if the reading used is 0."""
    both_cyl = F.col("cyl_max").isNotNull() & F.col("cyl_min").isNotNull()
    both_screw = F.col("screw_max").isNotNull() & F.col("screw_min").isNotNull()
    return (F.when(both_cyl, F.when(F.col("cyl_max") == 0, F.lit(0.0)).otherwise(F.col("cyl_max") - F.lit(NOMINAL_MM))),
            F.when(both_screw, F.when(F.col("screw_min") == 0, F.lit(0.0))
                   .otherwise(F.lit(NOMINAL_MM) - F.col("screw_min"))))


def machine_wear_measures(state: DataFrame) -> DataFrame:
    """Signed wear, amplitudes, wear rates and the combined 0-100 wear index per machine."""
    cyl_wear, screw_wear = signed_wear()
    interval = F.col("interval_days")

    def rate(w):
        return F.when(w.isNull() | interval.isNull() | (interval <= 0), F.lit(0.0)).otherwise(w / interval)

    def score(w, full):
        return F.when(w.isNotNull(), F.least(F.lit(100.0), w / F.lit(full) * F.lit(100.0))).otherwise(F.lit(0.0))

    out = state.select(
        "equipment", "interval_days",
        cyl_wear.alias("cyl_wear"), screw_wear.alias("screw_wear"),
        (F.col("cyl_max") - F.col("cyl_min")).alias("cyl_amplitude"),
        (F.col("screw_max") - F.col("screw_min")).alias("screw_amplitude"),
    )
    return out.select(
        "equipment", "cyl_wear", "screw_wear", "cyl_amplitude", "screw_amplitude",
        rate(F.col("cyl_wear")).alias("cyl_rate"), rate(F.col("screw_wear")).alias("screw_rate"),
        (F.lit(WEAR_WEIGHTS[0]) * score(F.col("cyl_wear"), CYL_FULL_WEAR_MM)
         + F.lit(WEAR_WEIGHTS[1]) * score(F.col("screw_wear"), SCREW_FULL_WEAR_MM)).alias("wear_index"),
    )


def wear_limit_forecast(latest: DataFrame) -> DataFrame:
    """When cylinder and screw reach their critical wear at the mean rate since the last swap.

    ``latest`` is the newest survey row of each machine. A part without wear or running days has no forecast.
    """
    run_days = F.datediff(F.to_date("snapshot_ts"), "last_swap")
    parts = [F.struct(F.lit(name).alias("component"), wear.alias("wear_mm"), F.lit(limit).alias("limit_mm"),
                      F.when((wear > 0) & (run_days > 0), F.lit(limit) * run_days / wear).alias("limit_days"))
             for name, wear, limit in zip(("cylinder", "screw"), signed_wear(), (CYL_FULL_WEAR_MM, SCREW_FULL_WEAR_MM))]
    both = latest.select("equipment", "last_swap", run_days.alias("run_days"), F.array(*parts).alias("parts"))
    first = F.array_min(F.filter("parts.limit_days", lambda d: d.isNotNull()))
    rows = both.select("equipment", "last_swap", "run_days", first.alias("first"),
                       (F.col("parts")[0]["limit_days"] == first).alias("cylinder_first"), F.explode("parts").alias("p"))
    days = F.round("p.limit_days")
    in_calendar = days <= F.datediff(F.lit("9999-12-31").cast("date"), "last_swap")
    is_first = F.when(F.col("p.component") == "cylinder", F.col("cylinder_first")).otherwise(
        ~F.coalesce("cylinder_first", F.lit(False)) & F.col("first").isNotNull())
    return rows.select(
        "equipment", "p.component", "p.wear_mm", "p.limit_mm", "run_days", "p.limit_days",
        F.when(in_calendar, F.date_add("last_swap", days.cast("int"))).alias("limit_date"),
        (F.col("p.wear_mm") >= F.col("p.limit_mm")).alias("at_limit"), F.coalesce(is_first, F.lit(False)).alias("comes_first"))


def fill_with_median(df: DataFrame, cols: list[str], as_int: bool = False, keep: Keep = as_is) -> DataFrame:
    """Replace nulls by the column's exact median over all rows (0 if all null).

    The medians are one aggregate row, broadcast to every task.
    """
    stats = keep(f"medians-{cols[0]}", df.agg(*[F.median(c).alias(f"__med_{c}") for c in cols]))
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        med = F.coalesce(F.col(f"__med_{c}"), F.lit(0.0))
        if as_int:
            med = med.cast("int")
        out = out.withColumn(c, F.coalesce(F.col(c), med))
    return out.drop(*[f"__med_{c}" for c in cols])


def booking_wear_features(labelled: DataFrame, measures: DataFrame, keep: Keep = as_is) -> DataFrame:
    """Machine wear measures on each labelled booking, wear per 1000 pieces, gaps median-filled."""
    joined = labelled.join(measures, "equipment", "left")
    qty = F.col("qty_produced")
    per_1000 = F.when(qty.isNull() | (qty <= 0), F.lit(0.0)).otherwise(
        (F.coalesce("cyl_wear", F.lit(0.0)) + F.coalesce("screw_wear", F.lit(0.0))) / qty * F.lit(1000.0))
    joined = (joined.withColumn("wear_per_1000", per_1000)
              .withColumn("cyl_rate", F.coalesce("cyl_rate", F.lit(0.0)))
              .withColumn("screw_rate", F.coalesce("screw_rate", F.lit(0.0)))
              .withColumn("wear_index", F.coalesce("wear_index", F.lit(0.0))))
    return fill_with_median(joined, ["cyl_wear", "screw_wear", "cyl_amplitude", "screw_amplitude"], keep=keep)


def days_since_swaps(labelled: DataFrame, state: DataFrame, keep: Keep = as_is) -> DataFrame:
    """Days since the machine's last and previous swap; unknowns take the truncated median."""
    s = state.select("equipment", "last_swap", "prev_swap")
    joined = (labelled.join(s, "equipment", "left")
              .withColumn("days_since_last_swap", F.datediff("prod_date", "last_swap"))
              .withColumn("days_since_prev_swap", F.datediff("prod_date", "prev_swap"))
              .drop("last_swap", "prev_swap"))
    return fill_with_median(joined, ["days_since_last_swap", "days_since_prev_swap"], as_int=True, keep=keep)


def preventive_gap_stats(events: DataFrame) -> DataFrame:
    """Running gap statistics at every preventive event of a machine (schedules are short)."""
    order = Window.partitionBy("equipment").orderBy("event_date", "request_no", "order_id")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_gap = events.withColumn("event_count", F.row_number().over(order)).withColumn(
        "gap", F.datediff("event_date", F.lag("event_date").over(order)))
    g1 = F.lag("gap", 1).over(order)
    g2 = F.lag("gap", 2).over(order)
    n_gaps = F.count("gap").over(running)
    trend = (F.when(n_gaps >= 3, (F.col("gap") - g2) / F.lit(2.0))
             .when(n_gaps == 2, (F.col("gap") - g1).cast("double"))
             .otherwise(F.lit(0.0)))
    return with_gap.select(
        "equipment", "event_date", "request_no", F.col("event_count").cast("int").alias("event_count"),
        F.col("gap").alias("last_gap"),
        F.avg("gap").over(running).alias("mean_gap"),
        F.when(n_gaps >= 2, F.stddev_pop("gap").over(running)).alias("gap_std"),
        trend.alias("trend"),
    )


def preventive_intervals(stats: DataFrame) -> DataFrame:
    """Per machine and distinct event date, the last event's statistics valid until the next date."""
    per_date = stats.groupBy("equipment", "event_date").agg(
        F.max_by(F.struct("event_count", "last_gap", "mean_gap", "gap_std", "trend"), F.col("event_count")).alias("s"))
    nxt = Window.partitionBy("equipment").orderBy("event_date")
    return per_date.select("equipment", "event_date", F.lead("event_date").over(nxt).alias("next_date"), "s.*")


def preventive_features(labelled: DataFrame, stats: DataFrame) -> DataFrame:
    """As-of join: each booking gets the latest preventive strictly before its date."""
    iv = preventive_intervals(stats).alias("p")
    b = labelled.alias("b")
    cond = ((F.col("b.equipment") == F.col("p.equipment")) & (F.col("p.event_date") < F.col("b.prod_date"))
            & (F.col("p.next_date").isNull() | (F.col("b.prod_date") <= F.col("p.next_date"))))
    joined = b.join(iv, cond, "left")
    return joined.select(
        *[F.col(f"b.{c}") for c in labelled.columns],
        F.coalesce(F.col("p.event_count"), F.lit(0)).alias("event_count"),
        F.datediff(F.col("b.prod_date"), F.col("p.event_date")).alias("days_since_preventive"),
        F.col("p.last_gap").alias("last_gap"), F.col("p.mean_gap").alias("mean_gap"),
        F.col("p.gap_std").alias("gap_std"),
        F.coalesce(F.col("p.trend"), F.lit(0.0)).alias("trend"),
    )


def next_scheduled_preventive(events: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Earliest preventive on or after ``as_of`` per machine, smallest request number on that date."""
    as_of_col = F.lit(str(as_of)).cast("date")
    first = (events.where(F.col("event_date") >= as_of_col).groupBy("equipment")
             .agg(F.min(F.struct("event_date", "request_no")).alias("n")))
    return first.select("equipment", F.col("n.event_date").alias("next_date"), F.col("n.request_no").alias("request_no"),
                        F.datediff(F.col("n.event_date"), as_of_col).alias("days_until"))


LABEL_COLUMNS = BOOKING_KEY + ["days_to_maintenance"]


# --- reference SQL (DuckDB) -----------------------------------------------------------

def _state_cte() -> str:
    from presswear.operators.cleaning import CLEAN_DEFAULTS_CTE, CLEAN_PREVENTIVES_CTE
    from presswear.operators.cycles import CYCLES_CTE
    return CYCLES_CTE + "," + CLEAN_DEFAULTS_CTE + "," + CLEAN_PREVENTIVES_CTE + STATE_FEATURES_CTE


# Label state, wear measures, swap-day counts and preventive as-of features.
STATE_FEATURES_CTE = r""",
snap_swap AS (SELECT equipment, last_swap AS snap_swap FROM (
    SELECT equipment, last_swap, row_number() OVER (PARTITION BY equipment
      ORDER BY snapshot_ts DESC, source_file, row_in_sheet) AS r FROM clean_snaps WHERE last_swap IS NOT NULL) WHERE r = 1),
snap_int AS (SELECT equipment, days_in_operation AS snap_interval FROM (
    SELECT equipment, days_in_operation, row_number() OVER (PARTITION BY equipment
      ORDER BY snapshot_ts DESC, source_file, row_in_sheet) AS r FROM clean_snaps
    WHERE days_in_operation IS NOT NULL) WHERE r = 1),
machines AS (SELECT equipment FROM latest UNION SELECT equipment FROM defaults),
state AS (
  SELECT m.equipment, coalesce(ss.snap_swap, d.swap_date) AS swap_date,
         coalesce(si.snap_interval, d.interval_days) AS interval_days,
         (ss.snap_swap IS NULL AND d.swap_date IS NOT NULL) AS from_defaults,
         l.last_swap, l.prev_swap, l.cyl_max, l.cyl_min, l.screw_max, l.screw_min
  FROM machines m LEFT JOIN latest l USING (equipment) LEFT JOIN defaults d USING (equipment)
       LEFT JOIN snap_swap ss USING (equipment) LEFT JOIN snap_int si USING (equipment)),
labelled_all AS (
  SELECT b.*, CAST(CASE WHEN s.swap_date IS NULL THEN DATE '2024-06-01' - b.prod_date
                   WHEN b.prod_date <= s.swap_date THEN s.swap_date - b.prod_date
                   ELSE (s.swap_date - b.prod_date) + coalesce(s.interval_days, 365) END AS INTEGER) AS days_to_maintenance
  FROM bookings b LEFT JOIN state s USING (equipment)),
labelled AS (SELECT * FROM labelled_all WHERE days_to_maintenance >= 0),
wear_raw AS (
  SELECT equipment, interval_days,
    CASE WHEN cyl_max IS NOT NULL AND cyl_min IS NOT NULL THEN CASE WHEN cyl_max = 0 THEN 0.0 ELSE cyl_max - 20 END END AS cyl_wear,
    CASE WHEN screw_max IS NOT NULL AND screw_min IS NOT NULL THEN CASE WHEN screw_min = 0 THEN 0.0 ELSE 20 - screw_min END END AS screw_wear,
    CASE WHEN cyl_max IS NOT NULL AND cyl_min IS NOT NULL THEN cyl_max - cyl_min END AS cyl_amplitude,
    CASE WHEN screw_max IS NOT NULL AND screw_min IS NOT NULL THEN screw_max - screw_min END AS screw_amplitude
  FROM state),
measures AS (
  SELECT equipment, cyl_wear, screw_wear, cyl_amplitude, screw_amplitude,
    CASE WHEN cyl_wear IS NULL OR interval_days IS NULL OR interval_days <= 0 THEN 0.0 ELSE cyl_wear / interval_days END AS cyl_rate,
    CASE WHEN screw_wear IS NULL OR interval_days IS NULL OR interval_days <= 0 THEN 0.0 ELSE screw_wear / interval_days END AS screw_rate,
    0.6 * CASE WHEN cyl_wear IS NULL THEN 0.0 ELSE least(100.0, cyl_wear / 0.6 * 100) END
    + 0.4 * CASE WHEN screw_wear IS NULL THEN 0.0 ELSE least(100.0, screw_wear / 2.0 * 100) END AS wear_index
  FROM wear_raw),
bw_raw AS (
  SELECT l.equipment, l.prod_date, l.order_id, l.product, l.qty_produced, m.cyl_wear, m.screw_wear,
         m.cyl_amplitude, m.screw_amplitude, coalesce(m.cyl_rate, 0.0) AS cyl_rate,
         coalesce(m.screw_rate, 0.0) AS screw_rate, coalesce(m.wear_index, 0.0) AS wear_index,
         CASE WHEN l.qty_produced IS NULL OR l.qty_produced <= 0 THEN 0.0
              ELSE (coalesce(m.cyl_wear, 0) + coalesce(m.screw_wear, 0)) / l.qty_produced * 1000 END AS wear_per_1000
  FROM labelled l LEFT JOIN measures m USING (equipment)),
bw_med AS (SELECT coalesce(median(cyl_wear), 0) AS m1, coalesce(median(screw_wear), 0) AS m2,
                  coalesce(median(cyl_amplitude), 0) AS m3, coalesce(median(screw_amplitude), 0) AS m4 FROM bw_raw),
booking_wear AS (
  SELECT equipment, prod_date, order_id, product, qty_produced, coalesce(cyl_wear, m1) AS cyl_wear,
         coalesce(screw_wear, m2) AS screw_wear, coalesce(cyl_amplitude, m3) AS cyl_amplitude,
         coalesce(screw_amplitude, m4) AS screw_amplitude, cyl_rate, screw_rate, wear_index, wear_per_1000
  FROM bw_raw, bw_med),
ds_raw AS (
  SELECT l.equipment, l.prod_date, l.order_id, l.product, l.qty_produced,
         CAST(l.prod_date - s.last_swap AS INTEGER) AS dl, CAST(l.prod_date - s.prev_swap AS INTEGER) AS dp
  FROM labelled l LEFT JOIN state s USING (equipment)),
ds_med AS (SELECT CAST(trunc(coalesce(median(dl), 0)) AS INTEGER) AS m1,
                  CAST(trunc(coalesce(median(dp), 0)) AS INTEGER) AS m2 FROM ds_raw),
days_since AS (
  SELECT equipment, prod_date, order_id, product, qty_produced, coalesce(dl, m1) AS days_since_last_swap,
         coalesce(dp, m2) AS days_since_prev_swap FROM ds_raw, ds_med),
ev_ordered AS (
  SELECT equipment, event_date, request_no,
         row_number() OVER w AS event_count,
         CAST(event_date - lag(event_date) OVER w AS INTEGER) AS gap
  FROM events WINDOW w AS (PARTITION BY equipment ORDER BY event_date, request_no, order_id)),
gap_stats AS (
  SELECT equipment, event_date, request_no, CAST(event_count AS INTEGER) AS event_count, gap AS last_gap,
         avg(gap) OVER w AS mean_gap,
         CASE WHEN count(gap) OVER w >= 2 THEN stddev_pop(gap) OVER w END AS gap_std,
         CASE WHEN count(gap) OVER w >= 3 THEN (gap - lag(gap, 2) OVER w2) / 2.0
              WHEN count(gap) OVER w = 2 THEN CAST(gap - lag(gap, 1) OVER w2 AS DOUBLE) ELSE 0.0 END AS trend
  FROM ev_ordered
  WINDOW w AS (PARTITION BY equipment ORDER BY event_count ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY equipment ORDER BY event_count)),
prev_feat AS (
  SELECT l.equipment, l.prod_date, l.order_id, l.product, l.qty_produced,
         coalesce(g.event_count, 0) AS event_count, CAST(l.prod_date - g.event_date AS INTEGER) AS days_since_preventive,
         g.last_gap, g.mean_gap, g.gap_std, coalesce(g.trend, 0.0) AS trend
  FROM labelled l LEFT JOIN LATERAL (
    SELECT * FROM gap_stats g WHERE g.equipment = l.equipment AND g.event_date < l.prod_date
    ORDER BY g.event_count DESC LIMIT 1) g ON TRUE)"""

MAINTENANCE_STATE_SQL = "WITH " + _state_cte() + "\nSELECT * FROM state"

LABEL_DAYS_TO_MAINTENANCE_SQL = ("WITH " + _state_cte() + r"""
SELECT equipment, prod_date, order_id, product, qty_produced, days_to_maintenance FROM labelled""")

MACHINE_WEAR_MEASURES_SQL = "WITH " + _state_cte() + "\nSELECT * FROM measures"

WEAR_LIMIT_FORECAST_SQL = ("WITH " + _state_cte() + r""",
parts AS (
  SELECT equipment, last_swap, CAST(CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) - last_swap AS INTEGER) AS run_days,
         'cylinder' AS component, 0.6::DOUBLE AS limit_mm,
         CASE WHEN cyl_min IS NOT NULL THEN CASE WHEN cyl_max = 0 THEN 0 ELSE cyl_max - 20 END END AS wear_mm
  FROM latest
  UNION ALL
  SELECT equipment, last_swap, CAST(CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) - last_swap AS INTEGER),
         'screw', 2, CASE WHEN screw_max IS NOT NULL THEN CASE WHEN screw_min = 0 THEN 0 ELSE 20 - screw_min END END
  FROM latest),
timed AS (SELECT *, CASE WHEN wear_mm > 0 AND run_days > 0 THEN limit_mm * run_days / wear_mm END AS limit_days FROM parts)
SELECT equipment, component, wear_mm, limit_mm, run_days, limit_days,
       CASE WHEN round(limit_days) <= DATE '9999-12-31' - last_swap
            THEN last_swap + CAST(round(limit_days) AS INTEGER) END AS limit_date,
       wear_mm >= limit_mm AS at_limit,
       limit_days IS NOT NULL AND row_number() OVER (PARTITION BY equipment ORDER BY limit_days NULLS LAST, component) = 1
         AS comes_first
FROM timed""")

BOOKING_WEAR_FEATURES_SQL = "WITH " + _state_cte() + "\nSELECT * FROM booking_wear"

DAYS_SINCE_SWAPS_SQL = "WITH " + _state_cte() + "\nSELECT * FROM days_since"

PREVENTIVE_GAP_STATS_SQL = "WITH " + _state_cte() + "\nSELECT * FROM gap_stats"

PREVENTIVE_FEATURES_SQL = "WITH " + _state_cte() + "\nSELECT * FROM prev_feat"

NEXT_SCHEDULED_PREVENTIVE_SQL = ("WITH " + _state_cte() + r"""
SELECT equipment, min(event_date) AS next_date,
       arg_min(request_no, (event_date, request_no)) AS request_no,
       CAST(min(event_date) - DATE '2025-01-01' AS INTEGER) AS days_until
FROM events WHERE event_date >= DATE '2025-01-01' GROUP BY equipment""")
