"""Lives of cylinders and screws: from swap to swap, and how many last how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswear.operators.cycles import CYCLES_CTE, booking_days
from presswear.operators.state import signed_wear


def part_lifetimes(snaps: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every life of a machine's cylinder and screw, from one recorded swap to the next.

    The newest life has no end; it counts up to the day when the machine was last surveyed. Wear is that
    of the newest survey in which the part was in use since ``start``.
    """
    day = F.to_date("snapshot_ts")
    seen = snaps.groupBy("equipment").agg(F.max(day).alias("seen"))
    swaps = (snaps.select("equipment", F.explode(F.array("last_swap", "prev_swap")).alias("start")).distinct()
             .join(seen, "equipment").where(F.col("start") <= F.col("seen")))
    lives = swaps.withColumn("end", F.lead("start").over(Window.partitionBy("equipment").orderBy("start")))
    until = F.coalesce("end", "seen")

    cylinder, screw = signed_wear()
    newest = F.struct(-F.unix_micros("snapshot_ts"), "source_file", "row_in_sheet")
    wear = snaps.groupBy("equipment", F.col("last_swap").alias("start")).agg(
        F.min_by(cylinder, F.when(cylinder.isNotNull(), newest)).alias("cyl_wear"),
        F.min_by(screw, F.when(screw.isNotNull(), newest)).alias("screw_wear"))
    made = lives.alias("l").join(booking_days(bookings).alias("d"), (F.col("l.equipment") == F.col("d.equipment"))
                                 & (F.col("prod_date") >= F.col("start")) & (F.col("prod_date") < until))
    made = made.groupBy("l.equipment", "start").agg(F.sum("produced").alias("produced"), F.sum("mass_kg").alias("mass_kg"))
    return lives.join(made, ["equipment", "start"], "left").join(wear, ["equipment", "start"], "left").select(
        "equipment", "start", "end", F.datediff(until, "start").alias("days"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("produced", "mass_kg")], "cyl_wear", "screw_wear")


def part_survival(lives: DataFrame) -> DataFrame:
    """Share of parts still in use after so many days (Kaplan-Meier), for each age at which one was replaced.

    Lives without an end are only known to have lasted their days so far.
    """
    ages = lives.groupBy("days").agg(F.count("*").alias("lives"), F.count("end").alias("replaced"))
    older = Window.orderBy(F.desc("days"))  # one row per age in days
    at_risk = ages.withColumn("at_risk", F.sum("lives").over(older)).where("replaced > 0")
    so_far, left = Window.orderBy("days"), 1 - F.col("replaced") / F.col("at_risk")
    survival = F.when(F.min(left).over(so_far) <= 0, F.lit(0.0)).otherwise(F.exp(F.sum(F.ln(left)).over(so_far)))
    return at_risk.select("days", "at_risk", "replaced", survival.alias("survival"))


# --- reference SQL (DuckDB) -----------------------------------------------------------

PART_LIVES_CTE = (CYCLES_CTE + r""",
seen AS (SELECT equipment, max(CAST(snapshot_ts AS DATE)) AS seen FROM clean_snaps GROUP BY equipment),
swaps AS (SELECT DISTINCT equipment, start FROM (
            SELECT equipment, last_swap AS start FROM clean_snaps UNION SELECT equipment, prev_swap FROM clean_snaps)
          JOIN seen USING (equipment) WHERE start <= seen),
lives AS (SELECT equipment, start, lead(start) OVER (PARTITION BY equipment ORDER BY start) AS "end", seen
          FROM swaps JOIN seen USING (equipment)),
part_lives AS (
  SELECT equipment, start, "end", CAST(coalesce("end", seen) - start AS INTEGER) AS days,
         coalesce((SELECT sum(coalesce(qty_produced, 0)) FROM bookings b WHERE b.equipment = l.equipment
                   AND b.prod_date >= l.start AND b.prod_date < coalesce(l."end", l.seen)), 0) AS produced,
         coalesce((SELECT sum(coalesce(qty_produced * kg_per_100 / 100, 0)) FROM bookings b WHERE b.equipment = l.equipment
                   AND b.prod_date >= l.start AND b.prod_date < coalesce(l."end", l.seen)), 0) AS mass_kg,
         (SELECT arg_max(CASE WHEN cyl_max = 0 THEN 0 ELSE cyl_max - 20 END, snapshot_ts) FROM clean_snaps s
          WHERE s.equipment = l.equipment AND s.last_swap = l.start AND cyl_max IS NOT NULL AND cyl_min IS NOT NULL) AS cyl_wear,
         (SELECT arg_max(CASE WHEN screw_min = 0 THEN 0 ELSE 20 - screw_min END, snapshot_ts) FROM clean_snaps s
          WHERE s.equipment = l.equipment AND s.last_swap = l.start AND screw_max IS NOT NULL AND screw_min IS NOT NULL) AS screw_wear
  FROM lives l)""")

PART_LIFETIMES_SQL = "WITH " + PART_LIVES_CTE + "\nSELECT * FROM part_lives"

PART_SURVIVAL_SQL = ("WITH " + PART_LIVES_CTE + r""",
ages AS (SELECT days, count("end") AS replaced, (SELECT count(*) FROM part_lives o WHERE o.days >= p.days) AS at_risk
         FROM part_lives p GROUP BY days HAVING count("end") > 0)
SELECT days, at_risk, replaced, product(1 - replaced / at_risk) OVER (ORDER BY days) AS survival FROM ages""")
