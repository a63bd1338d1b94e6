"""Report tables: per-machine statistics, compound consumption, monthly views and the
maintenance report (events, timeline, dossier, forecasts, explanation).

Every table here is built from aggregates whose size follows machines x months x compounds,
not bookings: bookings are aggregated first (partial aggregation combines a busy machine's
rows map-side) and the small results are joined and windowed afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswear.functions.columns import mass_kg, urgency_rank

NO_COMPOUND = "(no compound)"
TOTAL_LABEL = "TOTAL"
CYCLE_NAMES = ("before_prev", "between", "current")
# Portuguese three-letter month abbreviations, January to December, as used in the plant's reports
PT_MONTHS = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def _month(c: str = "prod_date") -> Column:
    return F.trunc(F.col(c), "month")


def equipment_stats(booking_wear: DataFrame, state: DataFrame) -> DataFrame:
    """Per machine over labelled bookings: production, scrap, rework, mass rate, label and wear."""
    agg = booking_wear.groupBy("equipment").agg(
        F.sum("qty_produced").alias("produced_sum"), F.avg("qty_produced").alias("produced_mean"),
        F.max("qty_produced").alias("produced_max"), F.count(F.lit(1)).alias("bookings"),
        F.sum("qty_scrapped").alias("scrapped_sum"), F.sum("qty_reworked").alias("reworked_sum"),
        F.sum("kg_per_100").alias("mass_rate_sum"), F.avg("kg_per_100").alias("mass_rate_mean"),
        F.avg("days_to_maintenance").alias("label_mean"), F.min("days_to_maintenance").alias("label_min"),
        F.max("days_to_maintenance").alias("label_max"), F.avg("wear_index").alias("wear_index_mean"),
    )
    ps = F.col("produced_sum")
    return (agg.join(state.select("equipment", "swap_date", "interval_days"), "equipment", "left")
            .withColumn("scrap_pct", F.when(ps != 0, F.bround(F.col("scrapped_sum") / ps * 100, 2))))


def fleet_comparison(daily: DataFrame, labelled: DataFrame) -> DataFrame:
    """Machines against unweighted fleet means of mean label and scrap percentage."""
    day_labels = labelled.groupBy("equipment", "prod_date").agg(F.avg("days_to_maintenance").alias("day_label"))
    per = daily.join(day_labels, ["equipment", "prod_date"], "inner").groupBy("equipment").agg(
        F.sum("produced").alias("produced"), F.sum("scrapped").alias("scrapped"),
        F.avg("day_label").alias("label_mean"))
    per = per.withColumn("scrap_pct", F.when(F.col("produced") == 0, F.lit(0.0))
                         .otherwise(F.col("scrapped") / F.col("produced") * 100))
    fleet = per.agg(F.avg("label_mean").alias("fleet_label_mean"), F.avg("scrap_pct").alias("fleet_scrap_pct"))
    return per.crossJoin(F.broadcast(fleet))


def compound_consumption(complete: DataFrame) -> DataFrame:
    """Pieces and kg per machine and compound, heaviest first."""
    return (complete.groupBy("equipment", "compound")
            .agg(F.sum("qty_produced").alias("pieces"), F.sum(mass_kg()).alias("mass_kg"))
            .orderBy(F.desc("mass_kg")))


def compound_matrix(consumption: DataFrame) -> DataFrame:
    """Zero-filled machine x compound kg matrix in long form, compounds ranked by fleet kg.

    The ranked compound list is a one-row aggregate (bounded by the compound vocabulary),
    broadcast and expanded against each machine's compound map.
    """
    ranked = (consumption.groupBy("compound").agg(F.sum("mass_kg").alias("t"))
              .agg(F.array_sort(F.collect_list(F.struct((-F.col("t")).alias("neg"), F.col("compound").alias("c"))))
                   .alias("order")))
    per_machine = consumption.groupBy("equipment").agg(
        F.map_from_entries(F.collect_list(F.struct("compound", "mass_kg"))).alias("m"))
    cells = F.transform("order", lambda o, i: F.struct(
        o["c"].alias("compound"), F.coalesce(F.element_at(F.col("m"), o["c"]), F.lit(0.0)).alias("mass_kg"),
        (i + 1).alias("compound_rank")))
    return per_machine.crossJoin(F.broadcast(ranked)).select("equipment", F.inline(cells))


def _with_compound_label(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("compound", F.coalesce("compound", F.lit(NO_COMPOUND)))


def compound_summary(bookings: DataFrame) -> DataFrame:
    """Per machine and compound: pieces, scrap, months used and share; plus a TOTAL row per machine."""
    b = _with_compound_label(bookings).withColumn("month", _month())
    agg = (b.rollup("equipment", "compound")
           .agg(F.sum(_z("qty_produced")).alias("pieces"), F.sum(_z("qty_scrapped")).alias("scrapped"),
                F.countDistinct("month").alias("months"), F.grouping("compound").alias("g"),
                F.grouping("equipment").alias("ge"))
           .where(F.col("ge") == 0))
    total = F.max(F.when(F.col("g") == 1, F.col("pieces"))).over(Window.partitionBy("equipment"))
    agg = agg.withColumn("__total", total)
    share = (F.when(F.col("g") == 1, F.when(F.col("__total") != 0, F.lit(100.0)).otherwise(F.lit(0.0)))
             .otherwise(F.col("pieces") / F.when(F.col("__total") == 0, F.lit(1.0)).otherwise(F.col("__total")) * 100))
    return agg.select("equipment",
                      F.when(F.col("g") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("compound")).alias("compound"),
                      "pieces", "scrapped", "months", share.alias("share_pct"))


def monthly_production(bookings: DataFrame, latest: DataFrame, n: int = 6) -> DataFrame:
    """Last ``n`` calendar months of the table (clipped at its first month), per active machine."""
    bounds = bookings.agg(F.trunc(F.max("prod_date"), "month").alias("hi"), F.trunc(F.min("prod_date"), "month").alias("lo"))
    bounds = bounds.select("hi", F.greatest("lo", F.add_months("hi", -(n - 1))).alias("lo"))
    m = bookings.withColumn("month", _month()).crossJoin(F.broadcast(bounds)).where(
        (F.col("month") >= F.col("lo")) & (F.col("month") <= F.col("hi")))
    sums = m.groupBy("equipment", "month").agg(
        F.sum(_z("qty_produced")).alias("produced"), F.sum(_z("qty_scrapped")).alias("scrapped"),
        F.sum(_z("qty_reworked")).alias("reworked"))
    spine = (sums.select("equipment").distinct().crossJoin(F.broadcast(bounds))
             .select("equipment", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    swaps = latest.select("equipment", F.trunc("last_swap", "month").alias("ls"), F.trunc("prev_swap", "month").alias("ps"))
    out = spine.join(sums, ["equipment", "month"], "left").join(swaps, "equipment", "left")
    return out.select(
        "equipment", "month", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("produced", "scrapped", "reworked")],
        (F.coalesce(F.col("ls") == F.col("month"), F.lit(False))
         | F.coalesce(F.col("ps") == F.col("month"), F.lit(False))).alias("has_swap"))


def production_overview(bookings: DataFrame) -> DataFrame:
    """Headline figures per machine: span, bookings, totals, scrap and approved shares, compounds."""
    agg = bookings.groupBy("equipment").agg(
        F.min("prod_date").alias("first_date"), F.max("prod_date").alias("last_date"),
        F.count(F.lit(1)).alias("bookings"), F.sum(_z("qty_produced")).alias("produced"),
        F.sum(_z("qty_scrapped")).alias("scrapped"), F.countDistinct("compound").alias("compounds"))
    p = F.col("produced")
    return agg.select(
        "equipment", "first_date", "last_date", F.datediff("last_date", "first_date").alias("span_days"),
        F.floor(F.datediff("last_date", "first_date") / 30).cast("int").alias("months"), "bookings", "produced",
        "scrapped",
        F.when(p == 0, F.lit(0.0)).otherwise(F.col("scrapped") / p * 100).alias("scrap_pct"),
        F.when(p == 0, F.lit(0.0)).otherwise((p - F.col("scrapped")) / p * 100).alias("approved_pct"),
        "compounds")


def monthly_compound_share(bookings: DataFrame) -> DataFrame:
    """Per machine, month and compound: pieces, scrap, days and shares of the month and of the machine."""
    agg = (_with_compound_label(bookings).withColumn("month", _month())
           .groupBy("equipment", "month", "compound")
           .agg(F.sum(_z("qty_produced")).alias("pieces"), F.sum(_z("qty_scrapped")).alias("scrapped"),
                F.countDistinct("prod_date").alias("days")))
    month_total = F.sum("pieces").over(Window.partitionBy("equipment", "month"))
    machine_total = F.sum("pieces").over(Window.partitionBy("equipment"))
    return agg.select(
        "equipment", "month", "compound", "pieces", "scrapped", "days",
        F.when(month_total != 0, F.col("pieces") / month_total * 100).alias("month_pct"),
        (F.col("pieces") / F.when(machine_total == 0, F.lit(1.0)).otherwise(machine_total) * 100).alias("total_pct"))


def maintenance_events(events: DataFrame, latest: DataFrame, bookings: DataFrame) -> DataFrame:
    """Preventives and recorded swaps per machine, flagged when inside the production span."""
    prev = events.select("equipment", "event_date", F.lit("preventive").alias("kind"))
    swaps = latest.select("equipment", F.inline(F.array(
        F.struct(F.col("last_swap").alias("event_date"), F.lit("last_swap").alias("kind")),
        F.struct(F.col("prev_swap").alias("event_date"), F.lit("prev_swap").alias("kind")))))
    all_events = prev.unionByName(swaps).where(F.col("event_date").isNotNull()).distinct()
    span = bookings.groupBy("equipment").agg(F.min("prod_date").alias("f"), F.max("prod_date").alias("l"))
    return (all_events.join(span, "equipment", "left")
            .select("equipment", "event_date", "kind",
                    F.coalesce(F.col("event_date").between(F.col("f"), F.col("l")), F.lit(False)).alias("in_span")))


def _machine_months(bookings: DataFrame) -> DataFrame:
    span = bookings.groupBy("equipment").agg(F.trunc(F.min("prod_date"), "month").alias("f"),
                                             F.trunc(F.max("prod_date"), "month").alias("l"))
    return span.select("equipment", F.explode(F.sequence("f", "l", F.expr("INTERVAL 1 MONTH"))).alias("month"))


def monthly_timeline(share: DataFrame, events: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every month of each machine's span: compounds by pieces (or no production), then its events."""
    months = _machine_months(bookings)
    prod = share.select("equipment", "month", F.lit(1).alias("__o"), F.lit("production").alias("kind"), "compound",
                        "pieces", F.lit(None).cast("date").alias("event_date"),
                        F.lit(None).cast("string").alias("event_kind"))
    empty = (months.join(share.select("equipment", "month").distinct(), ["equipment", "month"], "left_anti")
             .select("equipment", "month", F.lit(1).alias("__o"), F.lit("no_production").alias("kind"),
                     F.lit(None).cast("string").alias("compound"), F.lit(0.0).alias("pieces"),
                     F.lit(None).cast("date").alias("event_date"), F.lit(None).cast("string").alias("event_kind")))
    ev = (events.withColumn("month", _month("event_date")).join(months, ["equipment", "month"], "inner")
          .select("equipment", "month", F.lit(2).alias("__o"), F.lit("event").alias("kind"),
                  F.lit(None).cast("string").alias("compound"), F.lit(None).cast("double").alias("pieces"),
                  "event_date", F.col("kind").alias("event_kind")))
    rows = prod.unionByName(empty).unionByName(ev)
    order = Window.partitionBy("equipment", "month").orderBy(
        "__o", F.desc_nulls_last("pieces"), F.asc_nulls_last("compound"), "event_date", "event_kind")
    return rows.withColumn("position", F.row_number().over(order)).select(
        "equipment", "month", "position", "kind", "compound", "pieces", "event_date", "event_kind")


def monthly_highlights(share: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per machine over its whole span: months, mean, peak and lowest month, leading compound."""
    months = _machine_months(bookings)
    per_month = share.groupBy("equipment", "month").agg(F.sum("pieces").alias("p"))
    full = months.join(per_month, ["equipment", "month"], "left").withColumn("p", _z("p"))
    stats = full.groupBy("equipment").agg(
        F.count(F.lit(1)).alias("months"), F.avg("p").alias("mean_pieces"),
        F.min_by(F.struct("month", "p"), F.struct((-F.col("p")).alias("np"), F.col("month"))).alias("peak"),
        F.min_by(F.struct("month", "p"), F.struct(F.col("p"), F.col("month"))).alias("low"))
    lead = (share.groupBy("equipment", "compound").agg(F.sum("pieces").alias("cp"))
            .groupBy("equipment").agg(F.min_by("compound", F.struct((-F.col("cp")).alias("n"), F.col("compound")))
                                      .alias("leading_compound")))
    return stats.join(lead, "equipment", "left").select(
        "equipment", "months", "mean_pieces", F.col("peak.month").alias("peak_month"),
        F.col("peak.p").alias("peak_pieces"), F.col("low.month").alias("low_month"),
        F.col("low.p").alias("low_pieces"), "leading_compound")


def quality_flags(summary: DataFrame) -> DataFrame:
    """Scrap hot spots per machine and compound: tiers, rate thresholds, worst and cleanest leader."""
    s = summary.where(F.col("compound") != TOTAL_LABEL)
    w = Window.partitionBy("equipment")
    rate = F.when(F.col("pieces") > 0, F.col("scrapped") / F.col("pieces") * 100)
    max_scrap = F.max("scrapped").over(w)
    worst = F.min_by("compound", F.struct((-F.col("scrapped")).alias("n"), F.col("compound"))).over(w)
    clean = F.min_by("compound", F.when(F.col("scrapped") == 0,
                                        F.struct((-F.col("pieces")).alias("n"), F.col("compound")))).over(w)
    out = s.select("equipment", "compound", "scrapped", "share_pct", rate.alias("scrap_rate"),
                   max_scrap.alias("__max"), worst.alias("__worst"), clean.alias("__clean"))
    tier = (F.when(F.col("__max") == 0, F.lit("low"))
            .when(F.col("scrapped") >= F.col("__max") * 0.8, F.lit("high"))
            .when(F.col("scrapped") >= F.col("__max") * 0.4, F.lit("medium")).otherwise(F.lit("low")))
    return out.select(
        "equipment", "compound", "scrap_rate", tier.alias("scrap_tier"), (F.col("share_pct") >= 5).alias("major"),
        (F.col("scrap_rate") < 2).alias("below_2pct"), (F.col("scrap_rate") < 1.5).alias("below_1_5pct"),
        F.coalesce(F.col("compound") == F.col("__worst"), F.lit(False)).alias("worst"),
        F.coalesce(F.col("compound") == F.col("__clean"), F.lit(False)).alias("clean_leader"))


CONSUMPTION_KEYS = ["product", "compound", "days_in_service", "build_year", "model", "family", "gun_position"]


def consumption_by_attributes(bookings: DataFrame, master: DataFrame) -> DataFrame:
    """Mass and pieces by product, compound, machine age and register attributes."""
    j = (bookings.join(master, "equipment", "inner")
         .withColumn("days_in_service", F.datediff("prod_date", "in_service"))
         .withColumn("mass_kg", mass_kg())
         .dropna(subset=CONSUMPTION_KEYS))
    return j.groupBy(*CONSUMPTION_KEYS).agg(F.sum("mass_kg").alias("mass_kg"), F.sum("qty_produced").alias("pieces"))


WEAR_POINTS = ([("cylinder", p.upper() if len(p) == 1 else p, f"cyl_{p}") for p in ("a", "b", "c", "d", "e", "max", "min")]
               + [("screw", p.upper() if len(p) == 1 else p, f"screw_{p}") for p in ("a", "b", "c", "d", "max", "min")])


def wear_profile(latest: DataFrame, nominal: float = 20.0) -> DataFrame:
    """Latest gauge readings in long form against the nominal bore; null readings dropped."""
    cells = F.array(*[F.struct(F.lit(comp).alias("component"), F.lit(point).alias("point"),
                               F.col(col).alias("mm")) for comp, point, col in WEAR_POINTS])
    return (latest.select("equipment", F.inline(cells)).where(F.col("mm").isNotNull())
            .withColumn("deviation", F.col("mm") - F.lit(nominal)))


def equipment_dossier(latest: DataFrame, rx: DataFrame, idle: DataFrame, totals: DataFrame,
                      bookings: DataFrame) -> DataFrame:
    """One summary line per surveyed machine: swaps, production span, idle days, prescription, window totals."""
    first = bookings.groupBy("equipment").agg(F.min("prod_date").alias("first_production"))
    piv = totals.groupBy("equipment").pivot("cycle", list(CYCLE_NAMES)).agg(
        F.first("produced").alias("produced"), F.first("mass_kg").alias("mass_kg"))
    return (latest.select("equipment", "last_swap", "prev_swap")
            .join(rx.select("equipment", "prescribed_date", "urgency"), "equipment", "inner")
            .join(first, "equipment", "left")
            .join(idle.select("equipment", "last_production", "idle_days"), "equipment", "left")
            .join(piv, "equipment", "left")
            .select("equipment", "first_production", "last_swap", "prev_swap", "last_production", "idle_days",
                    "prescribed_date", "urgency",
                    *[F.col(f"{c}_{m}").alias(f"{c}_{m}") for c in CYCLE_NAMES for m in ("produced", "mass_kg")]))


def consolidated_forecast(machines: DataFrame, bookings: DataFrame, state: DataFrame, next_sched: DataFrame,
                          rx: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Prescribed date beside the preventive schedule, last production and last swap per machine."""
    as_of_col = F.lit(str(as_of)).cast("date")
    last = bookings.groupBy("equipment").agg(F.max("prod_date").alias("last_production"))
    j = (machines.select("equipment").join(last, "equipment", "left")
         .join(state.select("equipment", F.col("swap_date").alias("last_swap"), "prev_swap"), "equipment", "left")
         .join(next_sched.select("equipment", F.col("next_date").alias("next_scheduled")), "equipment", "left")
         .join(rx.select("equipment", "prescribed_date"), "equipment", "left"))
    return j.select(
        "equipment", "last_production", "last_swap", F.datediff("last_swap", "prev_swap").alias("swap_gap_days"),
        "next_scheduled", F.datediff("next_scheduled", "last_swap").alias("days_swap_to_scheduled"),
        F.datediff("next_scheduled", as_of_col).alias("days_to_scheduled"), "prescribed_date",
        F.datediff("prescribed_date", "next_scheduled").alias("prescribed_minus_scheduled"))


def explain_prescription(components: DataFrame) -> DataFrame:
    """Four rows per machine (baseline, wear, mass, idle): value, reference, factor and effect.

    Wear sets the cylinder's latest amplitude (value) against its median (reference), and the screw's in
    columns of its own. What a signal doesn't have is null.
    """
    def effect(factor: str, missing: Column) -> Column:
        return (F.when(missing, F.lit("no_data")).when(F.col(factor) < 1, F.lit("shortens"))
                .when(F.col(factor) > 1, F.lit("extends")).otherwise(F.lit("neutral")))

    def signal(name: str, shown: Column, value: str, reference: str | None = None, factor: str | None = None,
               screw: tuple[str | None, str | None] = (None, None)) -> Column:
        parts = {"value": value, "reference": reference, "screw_value": screw[0], "screw_reference": screw[1], "factor": factor}
        return F.struct(F.lit(name).alias("signal"), *[
            (F.col(c) if c else F.lit(None)).cast("double").alias(part) for part, c in parts.items()], shown.alias("effect"))

    idle = F.col("idle_days")
    return components.select("equipment", F.inline(F.array(
        signal("baseline", F.lit("neutral"), "baseline_days"),
        signal("wear", effect("wear_factor", F.col("cyl_latest").isNull() & F.col("screw_latest").isNull()),
               "cyl_latest", "cyl_median", "wear_factor", ("screw_latest", "screw_median")),
        signal("mass", effect("mass_factor", F.col("current_kg").isNull() | F.col("median_kg").isNull()),
               "current_kg", "median_kg", "mass_factor"),
        signal("idle", F.when(idle.isNull(), F.lit("no_data")).when(idle > 0, F.lit("extends")).otherwise(F.lit("neutral")),
               "idle_days"))))


def maintenance_queue(rx: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` machines most in need: urgency class, then days remaining (nulls last), then id."""
    top = rx.orderBy(urgency_rank("urgency"), F.asc_nulls_last("days_remaining"), "equipment").limit(k)
    w = Window.orderBy(urgency_rank("urgency"), F.asc_nulls_last("days_remaining"), "equipment")
    return top.select(F.row_number().over(w).alias("position"), "equipment", "urgency", "days_remaining",
                      "prescribed_date")


def top_current_compounds(bookings: DataFrame, cycles: DataFrame, k: int = 10) -> DataFrame:
    """Per machine, the ``k`` compounds produced most in the current window."""
    daily = (bookings.where(F.col("compound").isNotNull())
             .groupBy("equipment", "prod_date", "compound")
             .agg(F.sum(_z("qty_produced")).alias("p"), F.sum(_z("qty_scrapped")).alias("s"),
                  F.sum(_z("qty_reworked")).alias("r"))).alias("d")
    cur = cycles.where(F.col("cycle") == "current").select("equipment", "start", "end").alias("c")
    cond = ((F.col("d.equipment") == F.col("c.equipment"))
            & (F.col("c.start").isNull() | (F.col("d.prod_date") >= F.col("c.start")))
            & (F.col("c.end").isNull() | (F.col("d.prod_date") < F.col("c.end"))))
    agg = (daily.join(cur, cond, "inner").groupBy("d.equipment", "d.compound")
           .agg(F.sum("p").alias("produced"), F.sum("s").alias("scrapped"), F.sum("r").alias("reworked")))
    w = Window.partitionBy("equipment").orderBy(F.desc("produced"), "compound")
    return (agg.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("equipment", "position", "compound", "produced", "scrapped", "reworked"))


def historical_forecast(state: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Next swap as last swap plus the historical interval."""
    due = F.date_add("swap_date", F.col("interval_days"))
    return state.select("equipment", "swap_date", "interval_days", due.alias("due_date"),
                        F.datediff(due, F.lit(str(as_of)).cast("date")).alias("days_remaining"))


def compare_forecasts(rx: DataFrame, next_sched: DataFrame, hist: DataFrame, tolerance: int = 30) -> DataFrame:
    """Prescription against the preventive schedule and the historical forecast."""
    a = rx.select("equipment", "prescribed_date")
    sched = next_sched.select("equipment", F.lit("schedule").alias("basis"), F.col("next_date").alias("other_date"))
    hist_b = hist.select("equipment", F.lit("history").alias("basis"), F.col("due_date").alias("other_date"))
    j = a.join(sched.unionByName(hist_b), "equipment", "inner").where(
        F.col("prescribed_date").isNotNull() & F.col("other_date").isNotNull())
    diff = F.datediff("prescribed_date", "other_date")
    return j.select("equipment", "basis", "prescribed_date", "other_date", diff.alias("difference"),
                    F.when(diff < -tolerance, F.lit("bring_forward")).when(diff > tolerance, F.lit("may_defer"))
                    .otherwise(F.lit("aligned")).alias("advice"))


def format_report_numbers(overview: DataFrame) -> DataFrame:
    """Production overview in the plant's notation: 1.234.567, 3,46%, 2025-set, '-' for nulls."""
    def thousands(c: str) -> Column:
        return F.coalesce(F.translate(F.format_number(F.bround(F.col(c), 0), 0), ",", "."), F.lit("-"))

    pct = F.concat(F.translate(F.format_number(F.bround("scrap_pct", 2), 2), ",.", ".,"), F.lit("%"))
    names = F.array(*[F.lit(m) for m in PT_MONTHS])
    first_month = F.concat(F.year("first_date").cast("string"), F.lit("-"),
                           F.element_at(names, F.month("first_date")))
    return overview.select("equipment", thousands("produced").alias("produced"),
                           thousands("scrapped").alias("scrapped"), F.coalesce(pct, F.lit("-")).alias("scrap_pct"),
                           F.coalesce(first_month, F.lit("-")).alias("first_month"))


def read_report_numbers(report: DataFrame) -> DataFrame:
    """Figures in the plant's notation back as numbers: 1.234.567, 3,46% and 2025-set (the month's first day).

    White space around a value doesn't matter. A dash or any text that is no number gives 0, or no month.
    """
    def text(c: str) -> Column:
        return F.regexp_replace(F.lower(c), r"^\s+|\s+$", "")

    def whole(c: str) -> Column:
        plain = F.when(text(c).rlike(r"^-?\d+(\.\d{3})*$"), F.translate(text(c), ".", ""))
        return F.coalesce(plain.try_cast("bigint"), F.lit(0)).alias(c)

    share = F.regexp_replace(text("scrap_pct"), r"\s*%$", "")
    share = F.when(share.rlike(r"^-?\d+(\.\d{3})*(,\d+)?$"), F.translate(share, ",.", "."))
    names = F.array(*[F.lit(m) for m in PT_MONTHS])
    year, month = F.split_part(text("first_month"), F.lit("-"), F.lit(1)), F.split_part(text("first_month"), F.lit("-"), F.lit(2))
    first_day = F.when(text("first_month").rlike(f"^\\d{{4}}-({'|'.join(PT_MONTHS)})$"),
                       F.make_date(year.try_cast("int"), F.array_position(names, month).cast("int"), F.lit(1)))
    return report.select("equipment", whole("produced"), whole("scrapped"),
                         F.coalesce(share.try_cast("double"), F.lit(0.0)).alias("scrap_pct"), first_day.alias("first_month"))


def compare_rubber_use(bookings: DataFrame) -> DataFrame:
    """Rubber that each machine used for a product against the fleet's usual (median) rate for it.

    A ratio above 1 means more rubber than usual; it is null without pieces or a usual rate above 0.
    """
    known = bookings.where("qty_produced IS NOT NULL AND kg_per_100 IS NOT NULL")
    usual = known.groupBy("product").agg(F.median("kg_per_100").alias("usual_rate"))
    per_machine = known.groupBy("equipment", "product").agg(
        F.count("*").alias("bookings"), F.sum("qty_produced").alias("produced"), F.sum(mass_kg()).alias("mass_kg"))
    ratio = F.when((F.col("produced") > 0) & (F.col("usual_rate") > 0),
                   F.col("mass_kg") / (F.col("produced") * F.col("usual_rate") / 100))
    return per_machine.join(usual, "product").select(
        "equipment", "product", "bookings", "produced", "mass_kg", "usual_rate", ratio.alias("use_ratio"))


def monthly_component_report(overview: DataFrame, summary: DataFrame, events: DataFrame, timeline: DataFrame,
                             explanation: DataFrame) -> DataFrame:
    """Per machine, the sections of its monthly component report as ordered lines.

    Each line carries one row of a section (overview, compound summary, events, timeline,
    prescription explanation) as JSON, so one table holds the whole report of every machine.
    """
    sections = [
        ("1_overview", overview, [F.col("equipment")]),
        ("2_compounds", summary, [F.col("compound") == TOTAL_LABEL, F.desc("pieces"), F.col("compound")]),
        ("3_events", events, [F.col("event_date"), F.col("kind")]),
        ("4_timeline", timeline, [F.col("month"), F.col("position")]),
        ("5_prescription", explanation, [F.col("signal")]),
    ]
    parts = []
    for name, df, order in sections:
        body = [c for c in df.columns if c != "equipment"]
        w = Window.partitionBy("equipment").orderBy(*order)
        parts.append(df.select("equipment", F.lit(name).alias("section"), F.row_number().over(w).alias("position"),
                               F.to_json(F.struct(*body)).alias("line")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL (DuckDB) -----------------------------------------------------------

def _report_cte() -> str:
    from presswear.operators.cleaning import CONFORM_EQUIPMENT_MASTER_SQL
    from presswear.operators.state import STATE_FEATURES_CTE
    from presswear.operators.windows import WINDOWS_CTE
    from presswear.operators.cleaning import CLEAN_DEFAULTS_CTE, CLEAN_PREVENTIVES_CTE
    from presswear.plans.prescription import PRESCRIPTION_CTE
    return (PRESCRIPTION_CTE + "," + CLEAN_DEFAULTS_CTE + "," + CLEAN_PREVENTIVES_CTE + STATE_FEATURES_CTE
            + WINDOWS_CTE + ",\nmaster AS (" + CONFORM_EQUIPMENT_MASTER_SQL + ")" + REPORTS_CTE)


_PT_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in PT_MONTHS) + "]"

_WEAR_UNION = "\n  UNION ALL ".join(
    f"SELECT equipment, '{comp}' AS component, '{point}' AS point, {col} AS mm FROM latest"
    for comp, point, col in WEAR_POINTS)

# Report tables over the cleaned inputs, in the same order as the functions above.
REPORTS_CTE = r""",
complete AS (SELECT * FROM bookings WHERE compound IS NOT NULL AND kg_per_100 IS NOT NULL
             AND qty_produced IS NOT NULL AND qty_scrapped IS NOT NULL),
consumption AS (SELECT equipment, compound, sum(qty_produced) AS pieces,
                       sum(qty_produced * kg_per_100 / 100) AS mass_kg FROM complete GROUP BY equipment, compound),
cs_b AS (SELECT equipment, coalesce(compound, '(no compound)') AS compound, coalesce(qty_produced, 0) AS q,
                coalesce(qty_scrapped, 0) AS s, date_trunc('month', prod_date) AS m FROM bookings),
cs_c AS (SELECT equipment, compound, sum(q) AS pieces, sum(s) AS scrapped, count(DISTINCT m) AS months
         FROM cs_b GROUP BY equipment, compound),
cs_t AS (SELECT equipment, sum(q) AS pieces, sum(s) AS scrapped, count(DISTINCT m) AS months FROM cs_b GROUP BY equipment),
csum AS (
  SELECT c.equipment, c.compound, c.pieces, c.scrapped, c.months,
         c.pieces / CASE WHEN t.pieces = 0 THEN 1 ELSE t.pieces END * 100 AS share_pct
  FROM cs_c c JOIN cs_t t USING (equipment)
  UNION ALL
  SELECT equipment, 'TOTAL', pieces, scrapped, months, CASE WHEN pieces <> 0 THEN 100.0 ELSE 0.0 END FROM cs_t),
mcs_a AS (SELECT equipment, CAST(date_trunc('month', prod_date) AS DATE) AS month,
                 coalesce(compound, '(no compound)') AS compound, sum(coalesce(qty_produced, 0)) AS pieces,
                 sum(coalesce(qty_scrapped, 0)) AS scrapped, count(DISTINCT prod_date) AS days
          FROM bookings GROUP BY ALL),
share AS (SELECT *,
    CASE WHEN sum(pieces) OVER (PARTITION BY equipment, month) <> 0
         THEN pieces / sum(pieces) OVER (PARTITION BY equipment, month) * 100 END AS month_pct,
    pieces / CASE WHEN sum(pieces) OVER (PARTITION BY equipment) = 0 THEN 1
                  ELSE sum(pieces) OVER (PARTITION BY equipment) END * 100 AS total_pct
  FROM mcs_a),
all_events AS (
  SELECT DISTINCT equipment, event_date, kind FROM (
    SELECT equipment, event_date, 'preventive' AS kind FROM events
    UNION ALL SELECT equipment, last_swap, 'last_swap' FROM latest
    UNION ALL SELECT equipment, prev_swap, 'prev_swap' FROM latest) WHERE event_date IS NOT NULL),
mevents AS (SELECT e.equipment, e.event_date, e.kind,
                   coalesce(e.event_date BETWEEN s.first_date AND s.last_date, false) AS in_span
            FROM all_events e LEFT JOIN span s USING (equipment)),
mm AS (SELECT equipment, CAST(date_trunc('month', first_date) + to_months(CAST(i AS INTEGER)) AS DATE) AS month
       FROM (SELECT equipment, first_date,
                    unnest(range(0, datediff('month', first_date, last_date) + 1)) AS i FROM span)),
nsp AS (SELECT equipment, min(event_date) AS next_date, arg_min(request_no, (event_date, request_no)) AS request_no
        FROM events WHERE event_date >= DATE '2025-01-01' GROUP BY equipment),
hf AS (SELECT equipment, swap_date, interval_days, CAST(swap_date + interval_days AS DATE) AS due_date,
              CAST(swap_date + interval_days - DATE '2025-01-01' AS INTEGER) AS days_remaining FROM state),
overview AS (
  SELECT equipment, min(prod_date) AS first_date, max(prod_date) AS last_date,
         CAST(max(prod_date) - min(prod_date) AS INTEGER) AS span_days,
         CAST(floor((max(prod_date) - min(prod_date)) / 30) AS INTEGER) AS months, count(*) AS bookings,
         sum(coalesce(qty_produced, 0)) AS produced, sum(coalesce(qty_scrapped, 0)) AS scrapped,
         CASE WHEN sum(coalesce(qty_produced, 0)) = 0 THEN 0.0
              ELSE sum(coalesce(qty_scrapped, 0)) / sum(coalesce(qty_produced, 0)) * 100 END AS scrap_pct,
         CASE WHEN sum(coalesce(qty_produced, 0)) = 0 THEN 0.0
              ELSE (sum(coalesce(qty_produced, 0)) - sum(coalesce(qty_scrapped, 0)))
                   / sum(coalesce(qty_produced, 0)) * 100 END AS approved_pct,
         count(DISTINCT compound) AS compounds
  FROM bookings GROUP BY equipment)"""

EQUIPMENT_STATS_SQL = ("WITH " + _report_cte() + r"""
SELECT l.equipment, sum(l.qty_produced) AS produced_sum, avg(l.qty_produced) AS produced_mean,
       max(l.qty_produced) AS produced_max, count(*) AS bookings, sum(l.qty_scrapped) AS scrapped_sum,
       sum(l.qty_reworked) AS reworked_sum, sum(l.kg_per_100) AS mass_rate_sum, avg(l.kg_per_100) AS mass_rate_mean,
       avg(l.days_to_maintenance) AS label_mean, min(l.days_to_maintenance) AS label_min,
       max(l.days_to_maintenance) AS label_max, avg(coalesce(m.wear_index, 0.0)) AS wear_index_mean,
       s.swap_date, s.interval_days,
       CASE WHEN sum(l.qty_produced) <> 0 THEN round_even(sum(l.qty_scrapped) / sum(l.qty_produced) * 100, 2) END
         AS scrap_pct
FROM labelled l LEFT JOIN measures m USING (equipment) LEFT JOIN state s USING (equipment)
GROUP BY l.equipment, s.swap_date, s.interval_days""")

FLEET_COMPARISON_SQL = ("WITH " + _report_cte() + r""",
dl AS (SELECT equipment, prod_date, avg(days_to_maintenance) AS day_label FROM labelled GROUP BY ALL),
fc AS (SELECT d.equipment, sum(d.produced) AS produced, sum(d.scrapped) AS scrapped, avg(dl.day_label) AS label_mean
       FROM daily d JOIN dl USING (equipment, prod_date) GROUP BY d.equipment),
fc2 AS (SELECT *, CASE WHEN produced = 0 THEN 0.0 ELSE scrapped / produced * 100 END AS scrap_pct FROM fc)
SELECT *, avg(label_mean) OVER () AS fleet_label_mean, avg(scrap_pct) OVER () AS fleet_scrap_pct FROM fc2""")

COMPOUND_CONSUMPTION_SQL = "WITH " + _report_cte() + "\nSELECT * FROM consumption"

COMPOUND_MATRIX_SQL = ("WITH " + _report_cte() + r""",
ranks AS (SELECT compound, row_number() OVER (ORDER BY sum(mass_kg) DESC, compound) AS compound_rank
          FROM consumption GROUP BY compound)
SELECT m.equipment, r.compound, coalesce(c.mass_kg, 0.0) AS mass_kg, CAST(r.compound_rank AS INTEGER) AS compound_rank
FROM (SELECT DISTINCT equipment FROM consumption) m CROSS JOIN ranks r
LEFT JOIN consumption c ON c.equipment = m.equipment AND c.compound = r.compound""")

COMPOUND_SUMMARY_SQL = "WITH " + _report_cte() + "\nSELECT * FROM csum"

MONTHLY_PRODUCTION_SQL = ("WITH " + _report_cte() + r""",
mp_bounds AS (SELECT CAST(date_trunc('month', max(prod_date)) AS DATE) AS hi,
                     greatest(CAST(date_trunc('month', min(prod_date)) AS DATE),
                              CAST(date_trunc('month', max(prod_date)) - INTERVAL 5 MONTH AS DATE)) AS lo FROM bookings),
mp_sums AS (SELECT b.equipment, CAST(date_trunc('month', b.prod_date) AS DATE) AS month,
                   sum(coalesce(qty_produced, 0)) AS produced, sum(coalesce(qty_scrapped, 0)) AS scrapped,
                   sum(coalesce(qty_reworked, 0)) AS reworked
            FROM bookings b, mp_bounds WHERE CAST(date_trunc('month', b.prod_date) AS DATE) BETWEEN lo AND hi
            GROUP BY ALL),
mp_spine AS (SELECT m.equipment, CAST(lo + to_months(CAST(t.i AS INTEGER)) AS DATE) AS month
             FROM (SELECT DISTINCT equipment FROM mp_sums) m, mp_bounds, range(0, 6) t(i)
             WHERE CAST(lo + to_months(CAST(t.i AS INTEGER)) AS DATE) <= hi)
SELECT p.equipment, p.month, coalesce(s.produced, 0.0) AS produced, coalesce(s.scrapped, 0.0) AS scrapped,
       coalesce(s.reworked, 0.0) AS reworked,
       coalesce(CAST(date_trunc('month', l.last_swap) AS DATE) = p.month, false)
       OR coalesce(CAST(date_trunc('month', l.prev_swap) AS DATE) = p.month, false) AS has_swap
FROM mp_spine p LEFT JOIN mp_sums s USING (equipment, month) LEFT JOIN latest l USING (equipment)""")

PRODUCTION_OVERVIEW_SQL = "WITH " + _report_cte() + "\nSELECT * FROM overview"

MONTHLY_COMPOUND_SHARE_SQL = "WITH " + _report_cte() + "\nSELECT * FROM share"

MAINTENANCE_EVENTS_SQL = "WITH " + _report_cte() + "\nSELECT * FROM mevents"

MONTHLY_TIMELINE_SQL = ("WITH " + _report_cte() + r""",
tl_rows AS (
  SELECT equipment, month, 1 AS o, 'production' AS kind, compound, pieces, CAST(NULL AS DATE) AS event_date,
         CAST(NULL AS VARCHAR) AS event_kind FROM share
  UNION ALL
  SELECT mm.equipment, mm.month, 1, 'no_production', NULL, 0, NULL, NULL FROM mm
  WHERE NOT EXISTS (SELECT 1 FROM share s WHERE s.equipment = mm.equipment AND s.month = mm.month)
  UNION ALL
  SELECT e.equipment, mm.month, 2, 'event', NULL, NULL, e.event_date, e.kind
  FROM mevents e JOIN mm ON mm.equipment = e.equipment AND mm.month = CAST(date_trunc('month', e.event_date) AS DATE))
SELECT equipment, month,
       CAST(row_number() OVER (PARTITION BY equipment, month ORDER BY o, pieces DESC NULLS LAST,
                               compound ASC NULLS LAST, event_date, event_kind) AS INTEGER) AS position,
       kind, compound, pieces, event_date, event_kind
FROM tl_rows""")

MONTHLY_HIGHLIGHTS_SQL = ("WITH " + _report_cte() + r""",
mh_full AS (SELECT mm.equipment, mm.month, coalesce(sum(s.pieces), 0.0) AS p
            FROM mm LEFT JOIN share s USING (equipment, month) GROUP BY mm.equipment, mm.month),
mh AS (SELECT equipment, count(*) AS months, avg(p) AS mean_pieces, arg_min(month, (-p, month)) AS peak_month,
              max(p) AS peak_pieces, arg_min(month, (p, month)) AS low_month, min(p) AS low_pieces
       FROM mh_full GROUP BY equipment),
lead_c AS (SELECT equipment, arg_min(compound, (-cp, compound)) AS leading_compound
           FROM (SELECT equipment, compound, sum(pieces) AS cp FROM share GROUP BY ALL) GROUP BY equipment)
SELECT mh.*, lead_c.leading_compound FROM mh LEFT JOIN lead_c USING (equipment)""")

QUALITY_FLAGS_SQL = ("WITH " + _report_cte() + r""",
qs AS (SELECT * FROM csum WHERE compound <> 'TOTAL'),
qm AS (SELECT equipment, max(scrapped) AS mx, arg_min(compound, (-scrapped, compound)) AS worst_c FROM qs GROUP BY equipment),
qc AS (SELECT equipment, arg_min(compound, (-pieces, compound)) AS clean_c FROM qs WHERE scrapped = 0 GROUP BY equipment)
SELECT q.equipment, q.compound, CASE WHEN q.pieces > 0 THEN q.scrapped / q.pieces * 100 END AS scrap_rate,
       CASE WHEN m.mx = 0 THEN 'low' WHEN q.scrapped >= m.mx * 0.8 THEN 'high'
            WHEN q.scrapped >= m.mx * 0.4 THEN 'medium' ELSE 'low' END AS scrap_tier,
       q.share_pct >= 5 AS major,
       CASE WHEN q.pieces > 0 THEN q.scrapped / q.pieces * 100 END < 2 AS below_2pct,
       CASE WHEN q.pieces > 0 THEN q.scrapped / q.pieces * 100 END < 1.5 AS below_1_5pct,
       coalesce(q.compound = m.worst_c, false) AS worst, coalesce(q.compound = c.clean_c, false) AS clean_leader
FROM qs q JOIN qm m USING (equipment) LEFT JOIN qc c USING (equipment)""")

CONSUMPTION_BY_ATTRIBUTES_SQL = ("WITH " + _report_cte() + r"""
SELECT product, compound, CAST(b.prod_date - m.in_service AS INTEGER) AS days_in_service, build_year, model, family,
       gun_position, sum(qty_produced * kg_per_100 / 100) AS mass_kg, sum(qty_produced) AS pieces
FROM bookings b JOIN master m USING (equipment)
WHERE product IS NOT NULL AND compound IS NOT NULL AND m.in_service IS NOT NULL AND build_year IS NOT NULL
  AND model IS NOT NULL AND family IS NOT NULL AND gun_position IS NOT NULL
GROUP BY ALL""")

WEAR_PROFILE_SQL = ("WITH " + _report_cte() + """
SELECT equipment, component, point, mm, mm - 20 AS deviation FROM (
  """ + _WEAR_UNION + """) WHERE mm IS NOT NULL""")

EQUIPMENT_DOSSIER_SQL = ("WITH " + _report_cte() + r"""
SELECT l.equipment, s.first_date AS first_production, l.last_swap, l.prev_swap, i.last_production, i.idle_days,
       r.prescribed_date, r.urgency,
       (SELECT t.produced FROM totals t WHERE t.equipment = l.equipment AND t.cycle = 'before_prev') AS before_prev_produced,
       (SELECT t.mass_kg FROM totals t WHERE t.equipment = l.equipment AND t.cycle = 'before_prev') AS before_prev_mass_kg,
       (SELECT t.produced FROM totals t WHERE t.equipment = l.equipment AND t.cycle = 'between') AS between_produced,
       (SELECT t.mass_kg FROM totals t WHERE t.equipment = l.equipment AND t.cycle = 'between') AS between_mass_kg,
       (SELECT t.produced FROM totals t WHERE t.equipment = l.equipment AND t.cycle = 'current') AS current_produced,
       (SELECT t.mass_kg FROM totals t WHERE t.equipment = l.equipment AND t.cycle = 'current') AS current_mass_kg
FROM latest l JOIN rx r USING (equipment) LEFT JOIN span s USING (equipment) LEFT JOIN idle i USING (equipment)""")

CONSOLIDATED_FORECAST_SQL = ("WITH " + _report_cte() + r"""
SELECT m.equipment, sp.last_date AS last_production, st.swap_date AS last_swap,
       CAST(st.swap_date - st.prev_swap AS INTEGER) AS swap_gap_days, n.next_date AS next_scheduled,
       CAST(n.next_date - st.swap_date AS INTEGER) AS days_swap_to_scheduled,
       CAST(n.next_date - DATE '2025-01-01' AS INTEGER) AS days_to_scheduled, r.prescribed_date,
       CAST(r.prescribed_date - n.next_date AS INTEGER) AS prescribed_minus_scheduled
FROM (SELECT DISTINCT equipment FROM labelled) m LEFT JOIN span sp USING (equipment)
LEFT JOIN state st USING (equipment) LEFT JOIN nsp n USING (equipment) LEFT JOIN rx r USING (equipment)""")

EXPLAIN_PRESCRIPTION_SQL = ("WITH " + _report_cte() + r"""
SELECT equipment, 'baseline' AS signal, baseline_days AS value, CAST(NULL AS DOUBLE) AS reference, CAST(NULL AS DOUBLE) AS screw_value,
       CAST(NULL AS DOUBLE) AS screw_reference, CAST(NULL AS DOUBLE) AS factor, 'neutral' AS effect FROM rx
UNION ALL
SELECT equipment, 'wear', cyl_latest, cyl_median, screw_latest, screw_median, wear_factor,
       CASE WHEN cyl_latest IS NULL AND screw_latest IS NULL THEN 'no_data' WHEN wear_factor < 1 THEN 'shortens'
            WHEN wear_factor > 1 THEN 'extends' ELSE 'neutral' END FROM rx
UNION ALL
SELECT equipment, 'mass', current_kg, median_kg, NULL, NULL, mass_factor,
       CASE WHEN current_kg IS NULL OR median_kg IS NULL THEN 'no_data' WHEN mass_factor < 1 THEN 'shortens'
            WHEN mass_factor > 1 THEN 'extends' ELSE 'neutral' END FROM rx
UNION ALL
SELECT equipment, 'idle', idle_days, NULL, NULL, NULL, NULL,
       CASE WHEN idle_days IS NULL THEN 'no_data' WHEN idle_days > 0 THEN 'extends' ELSE 'neutral' END FROM rx""")

COMPARE_RUBBER_USE_SQL = ("WITH " + _report_cte() + r""",
known AS (SELECT * FROM bookings WHERE qty_produced IS NOT NULL AND kg_per_100 IS NOT NULL),
usual AS (SELECT product, median(kg_per_100) AS usual_rate FROM known GROUP BY product)
SELECT equipment, product, count(*) AS bookings, sum(qty_produced) AS produced, sum(qty_produced * kg_per_100 / 100) AS mass_kg,
       usual_rate, CASE WHEN sum(qty_produced) > 0 AND usual_rate > 0
                        THEN sum(qty_produced * kg_per_100 / 100) / (sum(qty_produced) * usual_rate / 100) END AS use_ratio
FROM known JOIN usual USING (product) GROUP BY equipment, product, usual_rate""")

MAINTENANCE_QUEUE_SQL = ("WITH " + _report_cte() + r"""
SELECT CAST(row_number() OVER (ORDER BY CASE urgency WHEN 'OVERDUE' THEN 1 WHEN 'URGENT' THEN 2 WHEN 'ATTENTION' THEN 3
                                        WHEN 'OK' THEN 4 WHEN 'UNDEFINED' THEN 5 ELSE 6 END,
                               days_remaining ASC NULLS LAST, equipment) AS INTEGER) AS position,
       equipment, urgency, days_remaining, prescribed_date
FROM rx ORDER BY position LIMIT 5""")

TOP_CURRENT_COMPOUNDS_SQL = ("WITH " + _report_cte() + r""",
tc AS (SELECT equipment, compound, sum(coalesce(qty_produced, 0)) AS produced, sum(coalesce(qty_scrapped, 0)) AS scrapped,
              sum(coalesce(qty_reworked, 0)) AS reworked
       FROM assigned WHERE cycle = 'current' AND compound IS NOT NULL GROUP BY equipment, compound)
SELECT * FROM (SELECT equipment,
                      CAST(row_number() OVER (PARTITION BY equipment ORDER BY produced DESC, compound) AS INTEGER) AS position,
                      compound, produced, scrapped, reworked FROM tc) WHERE position <= 10""")

HISTORICAL_FORECAST_SQL = "WITH " + _report_cte() + "\nSELECT * FROM hf"

COMPARE_FORECASTS_SQL = ("WITH " + _report_cte() + r""",
cmp AS (SELECT r.equipment, b.basis, r.prescribed_date, b.other_date,
               CAST(r.prescribed_date - b.other_date AS INTEGER) AS difference
        FROM rx r JOIN (SELECT equipment, 'schedule' AS basis, next_date AS other_date FROM nsp
                        UNION ALL SELECT equipment, 'history', due_date FROM hf) b USING (equipment)
        WHERE r.prescribed_date IS NOT NULL AND b.other_date IS NOT NULL)
SELECT *, CASE WHEN difference < -30 THEN 'bring_forward' WHEN difference > 30 THEN 'may_defer' ELSE 'aligned' END AS advice
FROM cmp""")

FORMAT_REPORT_NUMBERS_SQL = ("WITH " + _report_cte() + r"""
SELECT equipment,
       coalesce(replace(format('{:,.0f}', round_even(produced, 0)), ',', '.'), '-') AS produced,
       coalesce(replace(format('{:,.0f}', round_even(scrapped, 0)), ',', '.'), '-') AS scrapped,
       coalesce(replace(replace(replace(format('{:,.2f}', round_even(scrap_pct, 2)), ',', '#'), '.', ','), '#', '.')
                || '%', '-') AS scrap_pct,
       coalesce(CAST(year(first_date) AS VARCHAR) || '-' || """ + _PT_MONTH_LIST + r"""[month(first_date)], '-')
         AS first_month
FROM overview""")
