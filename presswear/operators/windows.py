"""Ordered, running computations over bookings.

A running total over a machine's whole history is the classic skewed window: one window
partition per machine, and a busy machine can hold a large share of all rows. Here it is a
blocked prefix sum instead: rows are cut into bounded blocks that follow the order (machine,
day, source family, file, line bucket), block totals are prefix-summed on the small block
table, and each block adds its offset to a window over its own rows only. Every step is a
hash aggregate, a window over bounded partitions or an equi-join on a well-spread key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswear.functions.columns import TIE_BREAK_COLUMNS, booking_order, kind_rank
from presswear.functions.learned import Keep, as_is
from presswear.operators.cleaning import BOOKING_KEY

# rows per block of the blocked prefix sum (within one machine, day and file)
BLOCK_ROWS = 1 << 20

RUNNING_COLUMNS = {"qty_produced": "cum_produced", "qty_scrapped": "cum_scrapped",
                   "qty_reworked": "cum_reworked", "kg_per_100": "cum_kg_per_100"}


def running_sums(df: DataFrame, partition_by: list[str], blocks: dict[str, Column], within: list[Column],
                 values: dict[str, str]) -> DataFrame:
    """Cumulative sums of ``values`` (source -> output name) per ``partition_by``.

    Rows are ordered by the ``blocks`` expressions and then by ``within``. A row whose own value
    is null gets a null total; nulls never contribute.
    """
    block_names = list(blocks)
    tagged = df.withColumns(blocks)
    totals = tagged.groupBy(*partition_by, *block_names).agg(
        *[F.sum(src).alias(f"__bt_{i}") for i, src in enumerate(values)])
    before = (Window.partitionBy(*partition_by).orderBy(*block_names)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*partition_by, *block_names, *[
        F.coalesce(F.sum(f"__bt_{i}").over(before), F.lit(0.0)).alias(f"__off_{i}") for i in range(len(values))])
    joined = tagged.join(offsets, partition_by + block_names, "inner")
    inside = (Window.partitionBy(*partition_by, *block_names).orderBy(*within)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined
    for i, (src, name) in enumerate(values.items()):
        out = out.withColumn(name, F.when(F.col(src).isNotNull(),
                                          F.col(f"__off_{i}") + F.sum(src).over(inside)))
    return out.drop(*block_names, *[f"__off_{i}" for i in range(len(values))])


def booking_order_blocks() -> dict[str, Column]:
    """Blocks following the booking order: machine day, source family, file, line bucket."""
    return {
        "__b_day": F.col("prod_date"),
        "__b_kind": kind_rank("source_kind"),
        "__b_file": F.col("source_file"),
        "__b_line": F.floor(F.col("row_in_file") / F.lit(BLOCK_ROWS)),
    }


def running_totals(bookings: DataFrame) -> DataFrame:
    """Cumulative produced, scrapped, reworked and mass rate per machine in booking order; never reset."""
    within = [F.col("row_in_file")] + [F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS]
    return running_sums(bookings, ["equipment"], booking_order_blocks(), within, RUNNING_COLUMNS)


def running_quality_rates(totals: DataFrame) -> DataFrame:
    """Running scrap and rework rates (% of running production)."""
    cp = F.col("cum_produced")
    ok = cp.isNotNull() & (cp != 0)
    return totals.select(
        *BOOKING_KEY,
        F.when(ok & F.col("cum_scrapped").isNotNull(), F.col("cum_scrapped") / cp * 100).alias("scrap_rate"),
        F.when(ok & F.col("cum_reworked").isNotNull(), F.col("cum_reworked") / cp * 100).alias("rework_rate"),
    )


def _order_struct() -> Column:
    return booking_order()


def daily_rollup(totals: DataFrame) -> DataFrame:
    """One row per machine and day: sums, means, the day's highest running total, first compound."""
    first_compound = F.min_by("compound", F.when(F.col("compound").isNotNull(), _order_struct()))
    return totals.groupBy("equipment", "prod_date").agg(
        F.coalesce(F.sum("qty_produced"), F.lit(0.0)).alias("produced"),
        F.coalesce(F.sum("qty_scrapped"), F.lit(0.0)).alias("scrapped"),
        F.coalesce(F.sum("qty_reworked"), F.lit(0.0)).alias("reworked"),
        F.avg("unit_factor").alias("unit_factor"),
        F.avg("kg_per_100").alias("kg_per_100"),
        F.max("cum_produced").alias("max_cum_produced"),
        first_compound.alias("compound"),
        F.count(F.lit(1)).alias("bookings"),
    )


def countdown_daily(bookings: DataFrame, defaults: DataFrame) -> DataFrame:
    """Per machine and days-to-target: summed measures and the day's last non-null attributes."""
    d = defaults.select("equipment", "target_date")
    joined = bookings.join(d, "equipment", "inner").withColumn(
        "days_to_target", F.datediff("target_date", "prod_date"))

    def last_non_null(c: str) -> Column:
        return F.max_by(c, F.when(F.col(c).isNotNull(), _order_struct()))

    return joined.groupBy("equipment", "days_to_target").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(n) for c, n in
          [("qty_produced", "produced"), ("qty_scrapped", "scrapped"), ("qty_reworked", "reworked"),
           ("unit_factor", "unit_factor"), ("kg_per_100", "kg_per_100")]],
        last_non_null("product").alias("product"),
        last_non_null("order_id").alias("order_id"),
        last_non_null("compound").alias("compound"),
    )


def countdown_totals(daily: DataFrame) -> DataFrame:
    """Running totals of the countdown measures from the furthest day toward the target.

    The countdown table is already one row per machine-day, so a window per machine is small.
    """
    w = (Window.partitionBy("equipment").orderBy(F.desc("days_to_target"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("equipment", "days_to_target", *[
        F.sum(c).over(w).alias(f"cum_{c}") for c in ("produced", "scrapped", "reworked", "unit_factor", "kg_per_100")])


def calendar_features(bookings: DataFrame, keep: Keep = as_is) -> DataFrame:
    """Days since the table's first booking date, month, weekday (Monday = 0) and day of year."""
    first = keep("first-date", bookings.agg(F.min("prod_date").alias("__first")))
    return (bookings.crossJoin(F.broadcast(first))
            .withColumn("day_index", F.datediff("prod_date", "__first"))
            .withColumn("month", F.month("prod_date"))
            .withColumn("weekday", F.weekday("prod_date"))
            .withColumn("day_of_year", F.dayofyear("prod_date"))
            .drop("__first"))


# --- reference SQL (DuckDB) -----------------------------------------------------------

def _windows_cte() -> str:
    from presswear.operators.cleaning import CLEAN_BOOKINGS_CTE, CLEAN_DEFAULTS_CTE
    return CLEAN_BOOKINGS_CTE + "," + CLEAN_DEFAULTS_CTE + WINDOWS_CTE


# Booking order within a machine day: source family, file, line, then each data column (nulls last).
BOOKING_ORDER_SQL = ("kind_rank, source_file, row_in_file, order_id NULLS LAST, product NULLS LAST, "
                     "qty_produced NULLS LAST, qty_scrapped NULLS LAST, qty_reworked NULLS LAST, "
                     "unit_factor NULLS LAST, unit NULLS LAST, compound NULLS LAST, kg_per_100 NULLS LAST")

# Running totals in booking order, the daily rollup and the countdown tables.
WINDOWS_CTE = r""",
ranked_kinds AS (
  SELECT *, CASE source_kind WHEN 'machine' THEN 1 WHEN 'extended' THEN 2 WHEN 'consolidated' THEN 3 ELSE 4 END AS kind_rank
  FROM bookings),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY equipment, prod_date ORDER BY """ + BOOKING_ORDER_SQL + r""") AS day_pos
  FROM ranked_kinds),
running AS (
  SELECT *,
    CASE WHEN qty_produced IS NOT NULL THEN sum(qty_produced) OVER w END AS cum_produced,
    CASE WHEN qty_scrapped IS NOT NULL THEN sum(qty_scrapped) OVER w END AS cum_scrapped,
    CASE WHEN qty_reworked IS NOT NULL THEN sum(qty_reworked) OVER w END AS cum_reworked,
    CASE WHEN kg_per_100 IS NOT NULL THEN sum(kg_per_100) OVER w END AS cum_kg_per_100
  FROM ordered
  WINDOW w AS (PARTITION BY equipment ORDER BY prod_date, kind_rank, source_file, row_in_file, order_id NULLS LAST,
               product NULLS LAST, qty_produced NULLS LAST, qty_scrapped NULLS LAST, qty_reworked NULLS LAST,
               unit_factor NULLS LAST, unit NULLS LAST, compound NULLS LAST, kg_per_100 NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
daily AS (
  SELECT equipment, prod_date, coalesce(sum(qty_produced), 0) AS produced, coalesce(sum(qty_scrapped), 0) AS scrapped,
         coalesce(sum(qty_reworked), 0) AS reworked, avg(unit_factor) AS unit_factor, avg(kg_per_100) AS kg_per_100,
         max(cum_produced) AS max_cum_produced,
         arg_min(compound, day_pos) FILTER (WHERE compound IS NOT NULL) AS compound,
         count(*) AS bookings
  FROM running GROUP BY equipment, prod_date),
countdown AS (
  SELECT o.equipment, CAST(d.target_date - o.prod_date AS INTEGER) AS days_to_target,
         coalesce(sum(qty_produced), 0) AS produced, coalesce(sum(qty_scrapped), 0) AS scrapped,
         coalesce(sum(qty_reworked), 0) AS reworked, coalesce(sum(unit_factor), 0) AS unit_factor,
         coalesce(sum(kg_per_100), 0) AS kg_per_100,
         arg_max(product, day_pos) FILTER (WHERE product IS NOT NULL) AS product,
         arg_max(order_id, day_pos) FILTER (WHERE order_id IS NOT NULL) AS order_id,
         arg_max(compound, day_pos) FILTER (WHERE compound IS NOT NULL) AS compound
  FROM ordered o JOIN defaults d USING (equipment) GROUP BY o.equipment, days_to_target)"""

RUNNING_TOTALS_SQL = ("WITH " + _windows_cte() + r"""
SELECT equipment, prod_date, order_id, product, qty_produced, cum_produced, cum_scrapped, cum_reworked, cum_kg_per_100
FROM running""")

RUNNING_QUALITY_RATES_SQL = ("WITH " + _windows_cte() + r"""
SELECT equipment, prod_date, order_id, product, qty_produced,
       CASE WHEN cum_produced IS NOT NULL AND cum_produced <> 0 AND cum_scrapped IS NOT NULL
            THEN cum_scrapped / cum_produced * 100 END AS scrap_rate,
       CASE WHEN cum_produced IS NOT NULL AND cum_produced <> 0 AND cum_reworked IS NOT NULL
            THEN cum_reworked / cum_produced * 100 END AS rework_rate
FROM running""")

DAILY_ROLLUP_SQL = "WITH " + _windows_cte() + "\nSELECT * FROM daily"

COUNTDOWN_DAILY_SQL = "WITH " + _windows_cte() + "\nSELECT * FROM countdown"

COUNTDOWN_TOTALS_SQL = ("WITH " + _windows_cte() + r"""
SELECT equipment, days_to_target, sum(produced) OVER w AS cum_produced, sum(scrapped) OVER w AS cum_scrapped,
       sum(reworked) OVER w AS cum_reworked, sum(unit_factor) OVER w AS cum_unit_factor,
       sum(kg_per_100) OVER w AS cum_kg_per_100
FROM countdown
WINDOW w AS (PARTITION BY equipment ORDER BY days_to_target DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

CALENDAR_FEATURES_SQL = ("WITH " + _windows_cte() + r"""
SELECT equipment, prod_date, order_id, product, qty_produced,
       CAST(prod_date - (SELECT min(prod_date) FROM bookings) AS INTEGER) AS day_index,
       CAST(month(prod_date) AS INTEGER) AS month, CAST(isodow(prod_date) - 1 AS INTEGER) AS weekday,
       CAST(dayofyear(prod_date) AS INTEGER) AS day_of_year
FROM bookings""")
