"""The machine-by-day feature table behind training and profiling, and its encodings.

Build order: clean bookings -> impute -> label (drops bookings past their horizon) ->
calendar -> running totals -> wear measures -> days since swaps -> preventive history ->
daily rollup -> indicators of all levels. Later statistics (medians) see only the
labelled survivors, as the label step intends.
"""

from __future__ import annotations

import logging
import sys
from functools import reduce

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswear.functions.learned import Keep, as_is
from presswear.operators import cleaning, state, windows
from presswear.operators.percentiles import exact_percentiles
from presswear.session import cut_lineage

ONE_HOT_CANDIDATES = ["unit", "compound", "source_kind", "equipment"]
MAX_LEVELS = 50
PREVENTIVE_FILL = ["days_since_preventive", "last_gap", "mean_gap", "gap_std"]
LABEL = "days_to_maintenance"
INDICATORS = "indicators"


def one_hot_levels(df: DataFrame, cols: list[str] = ONE_HOT_CANDIDATES, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Fitted one-hot encoding: one row per level of each column with at most ``max_levels`` levels.

    A column with more levels gives one row with a null level and ``encoded`` false.
    """
    per = reduce(lambda a, b: a.unionByName(b), [
        df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("level"))
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(c).alias("column"), "level", "rows") for c in cols])
    n_levels = per.groupBy("column").agg(F.count(F.lit(1)).alias("__levels"))
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column"))
    sizes = names.join(n_levels, "column", "left").withColumn("__levels", F.coalesce("__levels", F.lit(0)))
    small = sizes.where(F.col("__levels") <= max_levels).select("column")
    w = Window.partitionBy("column").orderBy("level")
    encoded = (per.join(small, "column", "left_semi")
               .select("column", "level", F.row_number().over(w).alias("position"),
                       F.concat(F.col("column"), F.lit("_"), F.col("level")).alias("dummy"), "rows",
                       F.lit(True).alias("encoded")))
    wide = sizes.where(F.col("__levels") > max_levels).select(
        "column", F.lit(None).cast("string").alias("level"), F.lit(1).alias("position"),
        F.lit(None).cast("string").alias("dummy"), F.lit(None).cast("long").alias("rows"), F.lit(False).alias("encoded"))
    return encoded.unionByName(wide)


def sanitize_name(c: Column) -> Column:
    """Space, / and - become _; ., ( and ) are removed; everything else stays."""
    return F.regexp_replace(F.regexp_replace(c, r"[ /\-]", "_"), r"[.()]", "")


def sanitize_feature_names(levels: DataFrame) -> DataFrame:
    """Safe column names for the dummies, with collisions flagged."""
    d = levels.where(F.col("encoded")).select("column", F.col("dummy").alias("original"))
    d = d.withColumn("sanitized", sanitize_name(F.col("original")))
    return d.withColumn("collision", F.count(F.lit(1)).over(Window.partitionBy("sanitized")) > 1)


def report_collisions(names: DataFrame) -> bool:
    """Log an error that names up to 20 of the dummies with equal safe names; True if there are none."""
    clashes = [tuple(r) for r in names.where("collision").select("original", "sanitized").limit(20).collect()]
    if clashes:
        logging.getLogger(__name__).error("feature names collide once they are made safe: %s", clashes)
    return not clashes


def _indicator_places(levels: DataFrame) -> DataFrame:
    """Dummy and safe name of every encoded level; dummies whose safe names would be equal keep their own."""
    names = sanitize_feature_names(levels)
    return names.select("column", "original", F.when(F.col("collision"), F.col("original")).otherwise(F.col("sanitized")).alias("name"))


def add_indicators(days: DataFrame, names: dict[str, str]) -> DataFrame:
    """Turn the array of dummies in ``INDICATORS`` into a sparse 0/1 vector with a named place for each of ``names``."""
    if not names:
        return days.drop(INDICATORS)
    places = [{"idx": i, "name": name} for i, name in enumerate(names.values())]
    model = CountVectorizerModel.from_vocabulary(list(names), INDICATORS, "__vector", minTF=1.0, binary=True)
    named = F.col("__vector").alias(INDICATORS, metadata={"ml_attr": {"attrs": {"numeric": places}, "num_attrs": len(places)}})
    return model.transform(days).select(*[c for c in days.columns if c != INDICATORS], named)


def indicator_names(features: DataFrame) -> list[str]:
    """Names of the places in the indicator vector."""
    if INDICATORS not in features.columns:
        return []
    return [a["name"] for a in features.schema[INDICATORS].metadata["ml_attr"]["attrs"]["numeric"]]


def input_names(features: DataFrame, cols: list[str]) -> list[str]:
    """Names of the model inputs that the feature columns ``cols`` give: one for each indicator."""
    return [name for c in cols for name in (indicator_names(features) if c == INDICATORS else [c])]


def _indicator_counts(features: DataFrame, by: list[str], *aggs: Column) -> DataFrame:
    """``aggs`` over the rows in which an indicator is 1, by its place ``at`` and ``by``."""
    at = F.explode(F.unwrap_udt(F.col(INDICATORS))["indices"]).alias("at")
    return features.select("*", at).groupBy("at", *by).agg(*aggs)


def _named_places(features: DataFrame) -> DataFrame:
    return features.sparkSession.createDataFrame(list(enumerate(indicator_names(features))), "at int, column string")


def build_feature_table(bookings: DataFrame, snaps: DataFrame, events: DataFrame, defaults: DataFrame,
                        one_hot: list[str] = ONE_HOT_CANDIDATES, keep: Keep = as_is, labelled: bool = True) -> DataFrame:
    """Machine x day feature table with the days-to-maintenance label.

    The vector ``indicators`` tells which levels of the ``one_hot`` columns the day's bookings have,
    however many levels there are. Tables prepared with the same ``Learned`` as ``keep`` fill gaps, count days
    and place levels alike; a level that the first of them didn't have has no indicator. Without ``labelled``
    the label is null and all bookings stay, also those past their machine's horizon.
    """
    st = state.maintenance_state(snaps, defaults)
    imputed = cleaning.impute_bookings(bookings, keep=keep)
    if labelled:
        lab = state.label_days_to_maintenance(imputed, st)
    else:
        lab = imputed.withColumn(LABEL, F.lit(None).cast("int"))
    lab = windows.calendar_features(lab, keep)
    lab = cut_lineage(windows.running_totals(lab))
    lab = state.booking_wear_features(lab, state.machine_wear_measures(st), keep)
    lab = state.days_since_swaps(lab, st, keep)
    lab = state.preventive_features(lab, state.preventive_gap_stats(events))
    lab = state.fill_with_median(lab, PREVENTIVE_FILL, keep=keep)
    lab = cut_lineage(lab.join(st.select("equipment", "interval_days"), "equipment", "left"))
    places = keep("indicators", _indicator_places(one_hot_levels(lab, one_hot, max_levels=sys.maxsize)))
    names = {r["original"]: r["name"] for r in places.orderBy("column", "original").collect()}
    dummies = [F.collect_set(F.concat(F.lit(f"{c}_"), F.col(c).cast("string"))) for c in one_hot]
    sums = ["qty_produced", "qty_scrapped", "qty_reworked"]
    means = ["unit_factor", "kg_per_100", "wear_per_1000"]
    maxes = ["cum_produced", "cum_scrapped", "cum_reworked", "cum_kg_per_100"]
    firsts = [LABEL, "day_index", "month", "weekday", "day_of_year", "cyl_wear", "screw_wear", "cyl_amplitude",
              "screw_amplitude", "cyl_rate", "screw_rate", "wear_index", "days_since_last_swap",
              "days_since_prev_swap", "event_count", "days_since_preventive", "last_gap", "mean_gap", "gap_std",
              "trend", "interval_days"]
    order = F.struct(F.col("source_kind"), F.col("source_file"), F.col("row_in_file"))
    days = lab.groupBy("equipment", "prod_date").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.avg(c).alias(c) for c in means],
        *[F.max(c).alias(c) for c in maxes], F.min_by(F.struct(*firsts), order).alias("first"),
        F.count(F.lit(1)).alias("bookings"), F.concat(F.array().cast("array<string>"), *dummies).alias(INDICATORS))
    days = days.select("equipment", "prod_date", *sums, *means, *maxes, "first.*", "bookings", INDICATORS)
    return add_indicators(days, names)


EXCLUDED_FEATURES = {LABEL, "interval_days"}
WEAR_FEATURES = ["cyl_wear", "screw_wear", "cyl_amplitude", "screw_amplitude", "cyl_rate", "screw_rate", "wear_index"]


def _numeric_columns(features: DataFrame) -> list[str]:
    return [f.name for f in features.schema.fields
            if f.dataType.typeName() in ("double", "integer", "long", "float", "short")]


def _decide(counts: DataFrame, label: str, exclude: set[str]) -> DataFrame:
    """Add why a column or indicator doesn't feed the model, if so, to its number of values."""
    reason = (F.when(F.col("column") == label, F.lit("label"))
              .when(F.col("column").isin(*sorted(exclude)), F.lit("excluded"))
              .when(F.col("non_null") == 0, F.lit("all_null"))
              .when(F.col("column").isin(WEAR_FEATURES) & (F.col("max_distinct_per_machine") <= 1),
                    F.lit("constant_per_machine")))
    return counts.withColumn("reason", reason).withColumn("selected", F.col("reason").isNull())


def select_model_features(features: DataFrame, label: str = LABEL,
                          exclude: set[str] = EXCLUDED_FEATURES) -> DataFrame:
    """Decide per column and indicator whether it feeds the model: numeric, not the label or the interval,
    not all null and not a wear measure that is constant within every machine."""
    numeric = _numeric_columns(features)
    per_machine = features.groupBy("equipment").agg(
        *[F.countDistinct(c).alias(f"d{i}") for i, c in enumerate(numeric)],
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(numeric)])
    fleet = per_machine.agg(*[F.max(f"d{i}").alias(f"d{i}") for i in range(len(numeric))],
                            *[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(numeric))])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("non_null"),
                              F.col(f"d{i}").alias("max_distinct_per_machine")) for i, c in enumerate(numeric)])
    out = fleet.select(F.inline(rows))
    if indicator_names(features):
        machines = features.groupBy("equipment").agg(F.count("*").alias("rows"))
        varied = (_indicator_counts(features, ["equipment"], F.count("*").alias("ones")).join(machines, "equipment")
                  .groupBy("at").agg(F.max(F.when(F.col("ones") < F.col("rows"), 2).otherwise(1)).alias("distinct")))
        out = out.unionByName(
            _named_places(features).join(varied, "at", "left")
            .crossJoin(F.broadcast(features.agg(F.count("*").alias("non_null"))))  # one row
            .select("column", "non_null", F.coalesce("distinct", F.lit(1)).cast("long").alias("max_distinct_per_machine")))
    return _decide(out, label, exclude)


def selected_features(features: DataFrame, label: str = LABEL) -> list[str]:
    """Names of the feature columns that ``select_model_features`` selects; all indicators are one column.

    Whether a wear measure changes within a machine shows in its extremes, so no distinct values are counted.
    """
    numeric = _numeric_columns(features)
    wear = [c for c in numeric if c in WEAR_FEATURES]
    per_machine = features.groupBy("equipment").agg(
        *[F.count(c).alias(f"n_{c}") for c in numeric], *[(F.min(c) < F.max(c)).alias(f"varies_{c}") for c in wear])
    fleet = per_machine.agg(*[F.sum(f"n_{c}").alias(f"n_{c}") for c in numeric],
                            *[F.max(f"varies_{c}").alias(f"varies_{c}") for c in wear])
    rows = F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"n_{c}").alias("non_null"),
        (F.when(F.col(f"varies_{c}"), 2).otherwise(1) if c in wear else F.lit(2)).alias("max_distinct_per_machine"))
        for c in numeric])
    single = _decide(fleet.select(F.inline(rows)), label, EXCLUDED_FEATURES).where("selected").orderBy("column").collect()
    return [r["column"] for r in single] + [c for c in features.columns if c == INDICATORS]


def scale_features(daily: DataFrame, cols: list[str] = ("produced", "scrapped", "kg_per_100"),
                   train_before: str = "2024-07-01") -> DataFrame:
    """Standard (population deviation) and min-max scaling fitted on the training period only."""
    cols = list(cols)
    train = daily.where(F.col("prod_date") < F.lit(train_before).cast("date"))
    stats = train.agg(*[x for c in cols for x in (F.avg(c).alias(f"__mean_{c}"), F.stddev_pop(c).alias(f"__sd_{c}"),
                                                  F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"))])
    j = daily.crossJoin(F.broadcast(stats))
    out = [F.col("equipment"), F.col("prod_date")]
    for c in cols:
        x, sd = F.col(c), F.col(f"__sd_{c}")
        rng = F.col(f"__max_{c}") - F.col(f"__min_{c}")
        out.append(F.when(x.isNull(), None).when(sd == 0, F.lit(0.0)).otherwise((x - F.col(f"__mean_{c}")) / sd)
                   .alias(f"{c}_z"))
    for c in cols:
        x = F.col(c)
        rng = F.col(f"__max_{c}") - F.col(f"__min_{c}")
        out.append(F.when(x.isNull(), None).when(rng == 0, F.lit(0.0)).otherwise((x - F.col(f"__min_{c}")) / rng)
                   .alias(f"{c}_mm"))
    return j.select(*out)


def profile_features(features: DataFrame, label: str = LABEL) -> DataFrame:
    """Profile of the feature table: per numeric column and indicator its statistics, correlation with
    the label and whether it is constant."""
    features = cut_lineage(features)
    numeric = _numeric_columns(features)
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.regr_sxy(y, x).alias(f"sxy{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}")]
    quartiles = exact_percentiles(features, {f"q{i}": F.col(c) for i, c in enumerate(numeric)}, [0.25, 0.5, 0.75])
    wide = features.agg(*aggs).crossJoin(F.broadcast(quartiles))  # one row
    rows = []
    for i, c in enumerate(numeric):
        q = F.col(f"q{i}")
        r = F.when((F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0),
                   F.col(f"sxy{i}") / F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}")))
        rows.append(F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"),
                             (F.col("__rows") - F.col(f"n{i}")).alias("nulls"), F.col(f"m{i}").alias("mean"),
                             F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), q[0].alias("q1"),
                             q[1].alias("median"), q[2].alias("q3"), F.col(f"hi{i}").alias("max"),
                             r.alias("r_label"), (F.col(f"lo{i}") == F.col(f"hi{i}")).alias("constant")))
    out = wide.select(F.inline(F.array(*rows)))
    return out.unionByName(_profile_indicators(features, y)) if indicator_names(features) else out


def _profile_indicators(features: DataFrame, y: Column) -> DataFrame:
    """The profile of every indicator, from the number of its ones and the labels there."""
    whole = features.agg(F.count("*").alias("rows"), F.count(y).alias("labels"), F.avg(y).alias("mean_y"),
                         F.var_pop(y).alias("var_y")).where("rows > 0")
    ones = _indicator_counts(features, [], F.count("*").alias("k"), F.count(y).alias("k_y"), F.sum(y).alias("sum_y"))
    found = (_named_places(features).join(ones, "at", "left").fillna(0, ["k", "k_y", "sum_y"])
             .crossJoin(F.broadcast(whole)))  # one row
    n, k, k_y = F.col("rows"), F.col("k"), F.col("k_y")
    sxx = k_y * (F.col("labels") - k_y)  # times the number of labels, as is the product below
    r = F.when((sxx > 0) & (F.col("var_y") > 0),
               (F.col("sum_y") - k_y * F.col("mean_y")) / F.sqrt(sxx * F.col("var_y")))

    def quantile(share: float) -> Column:  # zeros come first; between the last zero and the first one it rises to 1
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(share) * (n - 1) - (n - k - 1)))

    return found.select(
        "column", n.alias("count"), F.lit(0).cast("long").alias("nulls"), (k / n).alias("mean"),
        F.when(n > 1, F.sqrt(k * (n - k) / n / F.greatest(n - 1, F.lit(1)))).alias("std"),
        (k == n).cast("double").alias("min"), quantile(0.25).alias("q1"), quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"), (k > 0).cast("double").alias("max"), r.alias("r_label"),
        ((k == 0) | (k == n)).alias("constant"))


# --- reference SQL (DuckDB) -----------------------------------------------------------

def _features_cte() -> str:
    from presswear.operators.reports import _report_cte
    return _report_cte()


ONE_HOT_LEVELS_SQL_BODY = r""",
oh_levels AS (
  SELECT 'unit' AS "column", unit AS level, count(*) AS rows FROM bookings WHERE unit IS NOT NULL GROUP BY unit
  UNION ALL SELECT 'compound', compound, count(*) FROM bookings WHERE compound IS NOT NULL GROUP BY compound
  UNION ALL SELECT 'source_kind', source_kind, count(*) FROM bookings WHERE source_kind IS NOT NULL GROUP BY source_kind
  UNION ALL SELECT 'equipment', equipment, count(*) FROM bookings WHERE equipment IS NOT NULL GROUP BY equipment),
oh_n AS (SELECT c."column", coalesce(n, 0) AS n FROM (VALUES ('unit'), ('compound'), ('source_kind'), ('equipment')) c("column")
         LEFT JOIN (SELECT "column", count(*) AS n FROM oh_levels GROUP BY "column") USING ("column")),
oh AS (
  SELECT l."column", l.level, CAST(row_number() OVER (PARTITION BY l."column" ORDER BY l.level) AS INTEGER) AS position,
         l."column" || '_' || l.level AS dummy, l.rows, true AS encoded
  FROM oh_levels l JOIN oh_n USING ("column") WHERE oh_n.n <= 50
  UNION ALL
  SELECT "column", NULL, 1, NULL, NULL, false FROM oh_n WHERE n > 50)"""

ONE_HOT_LEVELS_SQL = "WITH " + _features_cte() + ONE_HOT_LEVELS_SQL_BODY + "\nSELECT * FROM oh"

SANITIZE_FEATURE_NAMES_SQL = ("WITH " + _features_cte() + ONE_HOT_LEVELS_SQL_BODY + r""",
sn AS (SELECT "column", dummy AS original,
              regexp_replace(regexp_replace(dummy, '[ /\-]', '_', 'g'), '[.()]', '', 'g') AS sanitized
       FROM oh WHERE encoded)
SELECT "column", original, sanitized, count(*) OVER (PARTITION BY sanitized) > 1 AS collision FROM sn""")

SCALE_FEATURES_SQL = ("WITH " + _features_cte() + r""",
sf_stats AS (SELECT avg(produced) AS m1, stddev_pop(produced) AS s1, min(produced) AS lo1, max(produced) AS hi1,
                    avg(scrapped) AS m2, stddev_pop(scrapped) AS s2, min(scrapped) AS lo2, max(scrapped) AS hi2,
                    avg(kg_per_100) AS m3, stddev_pop(kg_per_100) AS s3, min(kg_per_100) AS lo3, max(kg_per_100) AS hi3
             FROM daily WHERE prod_date < DATE '2024-07-01')
SELECT equipment, prod_date,
  CASE WHEN produced IS NULL THEN NULL WHEN s1 = 0 THEN 0.0 ELSE (produced - m1) / s1 END AS produced_z,
  CASE WHEN scrapped IS NULL THEN NULL WHEN s2 = 0 THEN 0.0 ELSE (scrapped - m2) / s2 END AS scrapped_z,
  CASE WHEN kg_per_100 IS NULL THEN NULL WHEN s3 = 0 THEN 0.0 ELSE (kg_per_100 - m3) / s3 END AS kg_per_100_z,
  CASE WHEN produced IS NULL THEN NULL WHEN hi1 = lo1 THEN 0.0 ELSE (produced - lo1) / (hi1 - lo1) END AS produced_mm,
  CASE WHEN scrapped IS NULL THEN NULL WHEN hi2 = lo2 THEN 0.0 ELSE (scrapped - lo2) / (hi2 - lo2) END AS scrapped_mm,
  CASE WHEN kg_per_100 IS NULL THEN NULL WHEN hi3 = lo3 THEN 0.0 ELSE (kg_per_100 - lo3) / (hi3 - lo3) END AS kg_per_100_mm
FROM daily, sf_stats""")
