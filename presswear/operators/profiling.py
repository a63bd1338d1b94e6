"""Profiling statistics over bookings and features: the tables behind the profiling charts.

Column statistics are computed as one wide aggregate per table (a single pass with partial
aggregation, no row expansion); per-value statistics read one column at a time so Parquet
column pruning keeps each pass narrow. Quantiles are exact and interpolate at p x (n - 1) like
the plant's reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswear.functions.columns import mass_kg
from presswear.operators.percentiles import exact_percentiles

NUMERIC_COLUMNS = ["qty_produced", "qty_scrapped", "qty_reworked", "unit_factor", "kg_per_100"]
TEXT_COLUMNS = ["equipment", "product", "unit", "compound", "source_kind"]
CORRELATION_COLUMNS = ["qty_produced", "qty_scrapped", "kg_per_100", "cyl_wear", "screw_wear", "wear_index",
                       "wear_per_1000", "days_to_maintenance"]
QUARTILES = [0.25, 0.5, 0.75]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stat_fields(c: str, i: int) -> list[Column]:
    x = F.col(c).cast("double")
    return [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]


def _quartiles(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    return exact_percentiles(df, {f"q{i}": F.col(c) for i, c in enumerate(cols)}, QUARTILES, by)


def _stat_struct(c: str, i: int) -> Column:
    q = F.col(f"q{i}")
    return F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
                    F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"), q[0].alias("q1"),
                    q[1].alias("median"), q[2].alias("q3"), F.col(f"max{i}").alias("max"))


def describe_numeric(df: DataFrame, cols: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, max and null count per numeric column."""
    fields = [f for i, c in enumerate(cols) for f in _stat_fields(c, i)]
    wide = df.agg(*fields, *[F.count_if(F.col(c).isNull()).alias(f"nulls{i}") for i, c in enumerate(cols)])
    wide = wide.crossJoin(F.broadcast(_quartiles(df, cols)))  # one row
    rows = F.array(*[F.struct(*[_stat_struct(c, i)[k] for k in
                                ("column", "count", "mean", "std", "min", "q1", "median", "q3", "max")],
                              F.col(f"nulls{i}").alias("nulls")) for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def describe_by_machine(df: DataFrame, cols: list[str] = ("qty_produced", "kg_per_100")) -> DataFrame:
    """The same statistics per machine for the given columns."""
    cols = list(cols)
    wide = df.groupBy("equipment").agg(*[f for i, c in enumerate(cols) for f in _stat_fields(c, i)])
    wide = wide.join(_quartiles(df, cols, ["equipment"]), "equipment", "left")
    return wide.select("equipment", F.inline(F.array(*[_stat_struct(c, i) for i, c in enumerate(cols)])))


def profile_columns(raw: DataFrame) -> DataFrame:
    """Type, non-null, null and exact distinct counts per column, plus the repeated-row count."""
    counts = raw.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(c).alias(f"nn{i}") for i, c in enumerate(raw.columns)],
                     *[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(raw.columns)])
    whole = raw.distinct().agg(F.count(F.lit(1)).alias("__distinct_rows"))
    meta = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                              F.lit(f.dataType.simpleString()).alias("type"), F.col(f"nn{i}").alias("non_null"),
                              (F.col("__rows") - F.col(f"nn{i}")).alias("nulls"), F.col(f"d{i}").alias("distinct"),
                              (F.col("__rows") - F.col("__distinct_rows")).alias("repeated_rows"))
                     for i, f in enumerate(raw.schema.fields)])
    return counts.crossJoin(F.broadcast(whole)).select(F.inline(meta))  # one row each


def value_counts(df: DataFrame, cols: list[str] = TEXT_COLUMNS, k: int = 50) -> DataFrame:
    """Most frequent values per text column (null counted as a value), at most ``k`` per column."""
    per = _union([df.groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
                  .select(F.lit(c).alias("column"), "value", "count") for c in cols])
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.asc_nulls_last("value"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column", "rank", "value", "count"))


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return _union([df.where(F.col(c).isNotNull()).select(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"))
                   for c in cols])


def histogram(df: DataFrame, cols: list[str] = NUMERIC_COLUMNS, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column, the last bin closed; empty bins kept."""
    stats = _union([df.agg(F.min(c).cast("double").alias("lo0"), F.max(c).cast("double").alias("hi0"))
                    .select(F.lit(c).alias("column"), "lo0", "hi0") for c in cols]).where(F.col("lo0").isNotNull())
    width = (F.col("hi0") - F.col("lo0")) / F.lit(float(bins))
    binned = (_long_values(df, cols).join(F.broadcast(stats), "column")
              .select("column", F.when(F.col("hi0") == F.col("lo0"), F.lit(1)).otherwise(
                  F.least(F.floor((F.col("x") - F.col("lo0")) / width) + 1, F.lit(bins)).cast("int")).alias("bin")))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    spine = stats.select("column", "lo0", "hi0", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    const = F.col("hi0") == F.col("lo0")
    lo = F.when(const, F.col("lo0")).otherwise(F.col("lo0") + (F.col("bin") - 1) * width)
    hi = F.when(const & (F.col("bin") == 1), F.col("hi0")).when(const, F.col("lo0")).otherwise(
        F.col("lo0") + F.col("bin") * width)
    return (spine.join(counts, ["column", "bin"], "left")
            .select("column", "bin", lo.alias("lo"), hi.alias("hi"), F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, col: str = "qty_produced", by: str = "equipment") -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count per group."""
    x = F.col(col)
    vals = df.where(x.isNotNull())
    q = exact_percentiles(vals, {"q": x}, QUARTILES, [by])
    q = q.select(by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_f = F.col("q3") + F.lit(1.5) * F.col("iqr")
    j = vals.select(by, col).join(q, by)
    agg = j.groupBy(by, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(x >= lo_f, x)).alias("lower_whisker"), F.max(F.when(x <= hi_f, x)).alias("upper_whisker"),
        F.count_if((x < lo_f) | (x > hi_f)).alias("outliers"))
    return agg


def cumulative_distribution(df: DataFrame, col: str = "kg_per_100", block_scale: float = 64.0) -> DataFrame:
    """Each distinct value with its count, cumulative count and cumulative share.

    The running count over sorted values is a blocked prefix sum: values are grouped into
    monotone buckets of width 1/``block_scale``, so no task holds all distinct values.
    """
    from presswear.operators.windows import running_sums
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("__one", F.lit(1))
    cum = running_sums(counts, ["__one"], {"__blk": F.floor(F.col("value") * F.lit(block_scale))},
                       [F.col("value")], {"count": "cum_count"})
    total = df.agg(F.count(col).alias("__n"))
    return (cum.crossJoin(F.broadcast(total))
            .select("value", "count", F.col("cum_count").cast("long").alias("cum_count"),
                    (F.col("cum_count") / F.col("__n")).alias("cum_share")))


def outlier_columns(df: DataFrame, cols: list[str] = NUMERIC_COLUMNS, threshold: float = 0.05) -> DataFrame:
    """Values strictly outside the 1.5 IQR fences per column; flag columns above ``threshold`` of rows."""
    qs = df.agg(F.count(F.lit(1)).alias("__rows")).crossJoin(F.broadcast(_quartiles(df, cols)))
    fences = qs.select("__rows", *[x for i, _ in enumerate(cols) for x in (
        (F.col(f"q{i}")[0] - F.lit(1.5) * (F.col(f"q{i}")[2] - F.col(f"q{i}")[0])).alias(f"lo{i}"),
        (F.col(f"q{i}")[2] + F.lit(1.5) * (F.col(f"q{i}")[2] - F.col(f"q{i}")[0])).alias(f"hi{i}"))])
    j = df.crossJoin(F.broadcast(fences))
    counted = j.groupBy("__rows", *[f"{p}{i}" for i in range(len(cols)) for p in ("lo", "hi")]).agg(
        *[F.count_if((F.col(c) < F.col(f"lo{i}")) | (F.col(c) > F.col(f"hi{i}"))).alias(f"o{i}")
          for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"lo{i}").alias("lower_fence"),
                              F.col(f"hi{i}").alias("upper_fence"), F.col(f"o{i}").alias("outliers"),
                              (F.col(f"o{i}") / F.col("__rows")).alias("share")) for i, c in enumerate(cols)])
    return (counted.select(F.inline(rows))
            .withColumn("flagged", F.col("share") > F.lit(threshold)))


def imbalanced_columns(df: DataFrame, cols: list[str] = TEXT_COLUMNS, threshold: float = 0.8) -> DataFrame:
    """Text columns whose most frequent value exceeds ``threshold`` of the non-null rows."""
    per = _union([df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value"))
                  .agg(F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("column"), "value", "n") for c in cols])
    top = per.groupBy("column").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top_value"),
        F.max("n").alias("top_n"), F.sum("n").alias("non_null"))
    names = F.array(*[F.lit(c) for c in cols])
    spine = df.sparkSession.range(1).select(F.explode(names).alias("column"))
    out = spine.join(top, "column", "left")
    share = F.col("top_n") / F.col("non_null")
    return out.select("column", "top_value", share.alias("top_share"),
                      F.coalesce(share > F.lit(threshold), F.lit(False)).alias("imbalanced"))


def correlation_matrix(df: DataFrame, cols: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for every ordered column pair over pairwise-complete rows; null for a constant side."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(ya, xb).alias(f"n{k}"), F.regr_sxy(ya, xb).alias(f"sxy{k}"),
                 F.regr_sxx(ya, xb).alias(f"sxx{k}"), F.regr_syy(ya, xb).alias(f"syy{k}")]
    wide = df.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        n, sxy, sxx, syy = (F.col(f"{p}{k}") for p in ("n", "sxy", "sxx", "syy"))
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r"), n.alias("rows")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), r.alias("r"), n.alias("rows")))
    return wide.select(F.inline(F.array(*structs)))


def target_correlations(corr: DataFrame, label: str = "days_to_maintenance", k: int = 10,
                        strong: float = 0.5) -> DataFrame:
    """Features ranked by |r| with the label; the top ``k``."""
    c = corr.where((F.col("b") == label) & (F.col("a") != label) & F.col("r").isNotNull())
    top = c.orderBy(F.desc(F.abs("r")), "a").limit(k)
    w = Window.orderBy(F.desc(F.abs("r")), "a")
    return top.select(F.row_number().over(w).alias("rank"), F.col("a").alias("feature"), "r",
                      F.abs("r").alias("abs_r"), (F.abs("r") > strong).alias("strong"))


def top_correlated_pairs(corr: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most strongly correlated distinct column pairs."""
    c = corr.where((F.col("a") < F.col("b")) & F.col("r").isNotNull())
    top = c.orderBy(F.desc(F.abs("r")), "a", "b").limit(k)
    w = Window.orderBy(F.desc(F.abs("r")), "a", "b")
    return top.select(F.row_number().over(w).alias("rank"), "a", "b", "r")


def linear_trend(df: DataFrame, min_rows: int = 10) -> DataFrame:
    """Least-squares line of rubber mass against pieces per machine (needs more than ``min_rows``)."""
    v = df.where(F.col("qty_produced").isNotNull() & F.col("kg_per_100").isNotNull()).withColumn("y", mass_kg())
    agg = v.groupBy("equipment").agg(F.count(F.lit(1)).alias("rows"),
                                     F.regr_slope("y", "qty_produced").alias("s"),
                                     F.regr_intercept("y", "qty_produced").alias("i"),
                                     F.regr_sxx("y", "qty_produced").alias("sxx"))
    ok = (F.col("rows") > min_rows) & (F.col("sxx") > 0)
    return agg.select("equipment", "rows", F.when(ok, F.col("s")).alias("slope"),
                      F.when(ok, F.col("i")).alias("intercept"))


def quantile_bands(df: DataFrame, q: int = 4) -> DataFrame:
    """Right-closed quantile bands of pieces produced, with the mass consumption of each band."""
    v = df.where(F.col("qty_produced").isNotNull() & F.col("kg_per_100").isNotNull()).withColumn("mass", mass_kg())
    probs = [i / q for i in range(q + 1)]
    edges = exact_percentiles(v, {"e": F.col("qty_produced")}, probs)
    x = F.col("qty_produced")
    band = F.lit(q)
    for i in range(q - 1, 0, -1):
        band = F.when(x <= F.col("e")[i], F.lit(i)).otherwise(band)
    banded = v.crossJoin(F.broadcast(edges)).withColumn("band", band)
    medians = exact_percentiles(banded, {"m": F.col("mass")}, [0.5], ["band"])
    agg = (banded.groupBy("band").agg(F.count(F.lit(1)).alias("rows"), F.avg("mass").alias("mass_mean"))
           .join(medians.select("band", F.col("m")[0].alias("mass_median")), "band", "left"))
    spine = edges.select(F.posexplode(F.slice("e", 1, q)).alias("p", "lo"), "e").select(
        (F.col("p") + 1).alias("band"), "lo", F.element_at("e", F.col("p") + 2).alias("hi"))
    return (spine.join(agg, "band", "left")
            .select(F.col("band").cast("int").alias("band"), "lo", "hi", F.coalesce("rows", F.lit(0)).alias("rows"),
                    "mass_mean", "mass_median"))


def horizon_distribution(labelled: DataFrame, label: str = "days_to_maintenance") -> DataFrame:
    """Share of labelled bookings in short / medium / long horizons cut at the label's terciles."""
    p = labelled.agg(F.percentile(F.col(label).cast("double"), [0.33, 0.66]).alias("p"), F.count(F.lit(1)).alias("__n"))
    p = p.select(F.col("p")[0].alias("p33"), F.col("p")[1].alias("p66"), "__n")
    y = F.col(label)
    h = (F.when(y.isNull(), F.lit("undefined")).when(y <= F.col("p33"), F.lit("short"))
         .when(y <= F.col("p66"), F.lit("medium")).otherwise(F.lit("long")))
    return (labelled.crossJoin(F.broadcast(p)).withColumn("horizon", h)
            .groupBy("horizon", "p33", "p66", "__n").agg(F.count(F.lit(1)).alias("rows"))
            .select("horizon", "rows", (F.col("rows") / F.col("__n")).alias("share"), "p33", "p66"))


def horizon_labels(labelled: DataFrame, label: str = "days_to_maintenance") -> DataFrame:
    """Each labelled row with its horizon class (same cut points as the distribution)."""
    p = labelled.agg(F.percentile(F.col(label).cast("double"), [0.33, 0.66]).alias("p"))
    y = F.col(label)
    h = (F.when(y.isNull(), F.lit("undefined")).when(y <= F.col("p")[0], F.lit("short"))
         .when(y <= F.col("p")[1], F.lit("medium")).otherwise(F.lit("long")))
    return labelled.crossJoin(F.broadcast(p)).withColumn("horizon", h).drop("p")


def keep_frequent_groups(df: DataFrame, keys: list[str] = ("product", "compound"), n: int = 5) -> DataFrame:
    """Rows whose key group (nulls forming their own group) has at least ``n`` rows (semi join)."""
    keys = list(keys)
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= n).drop("__n")
    g = groups.alias("g")
    d = df.alias("d")
    cond = reduce(lambda a, b: a & b, [F.col(f"d.{k}").eqNullSafe(F.col(f"g.{k}")) for k in keys])
    return d.join(g, cond, "left_semi")


# --- reference SQL (DuckDB) -----------------------------------------------------------

def _profiling_cte() -> str:
    from presswear.operators.reports import _report_cte
    return _report_cte() + PROFILING_CTE


def _q(x: str, p: float) -> str:
    return f"quantile_cont({x}, {p})"


# Inputs of the correlation matrix: labelled bookings with their median-filled wear measures.
PROFILING_CTE = r""",
cm_raw AS (
  SELECT l.qty_produced, l.qty_scrapped, l.kg_per_100, l.days_to_maintenance, m.cyl_wear, m.screw_wear,
         coalesce(m.wear_index, 0.0) AS wear_index,
         CASE WHEN l.qty_produced IS NULL OR l.qty_produced <= 0 THEN 0.0
              ELSE (coalesce(m.cyl_wear, 0) + coalesce(m.screw_wear, 0)) / l.qty_produced * 1000 END AS wear_per_1000
  FROM labelled l LEFT JOIN measures m USING (equipment)),
cm_in AS (
  SELECT qty_produced, qty_scrapped, kg_per_100, days_to_maintenance, coalesce(cyl_wear, m1) AS cyl_wear,
         coalesce(screw_wear, m2) AS screw_wear, wear_index, wear_per_1000 FROM cm_raw, bw_med)"""

DESCRIBE_NUMERIC_SQL = "WITH " + _profiling_cte() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
    f"{_q(c, 0.25)} AS q1, {_q(c, 0.5)} AS median, {_q(c, 0.75)} AS q3, max({c}) AS max, "
    f"count(*) - count({c}) AS nulls FROM bookings" for c in NUMERIC_COLUMNS)

DESCRIBE_BY_MACHINE_SQL = "WITH " + _profiling_cte() + "\n" + "\nUNION ALL\n".join(
    f"SELECT equipment, '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, {_q(c, 0.25)} AS q1, {_q(c, 0.5)} AS median, {_q(c, 0.75)} AS q3, max({c}) AS max "
    f"FROM bookings GROUP BY equipment" for c in ("qty_produced", "kg_per_100"))


def _profile_columns_sql() -> str:
    from presswear.sources.tables import SCHEMAS
    parts = [f"SELECT {i + 1} AS position, '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS type, "
             f"count({f.name}) AS non_null, count(*) - count({f.name}) AS nulls, "
             f"count(DISTINCT {f.name}) AS \"distinct\" FROM production"
             for i, f in enumerate(SCHEMAS["production"].fields)]
    return ("WITH pc AS (" + "\nUNION ALL\n".join(parts) + "),\n"
            "rep AS (SELECT (SELECT count(*) FROM production) - (SELECT count(*) FROM (SELECT DISTINCT * FROM production))"
            " AS repeated_rows)\nSELECT pc.*, rep.repeated_rows FROM pc, rep")


PROFILE_COLUMNS_SQL = _profile_columns_sql()

VALUE_COUNTS_SQL = ("WITH " + _profiling_cte() + ",\nvc AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS count FROM bookings GROUP BY {c}" for c in TEXT_COLUMNS)
    + ")\nSELECT * FROM (SELECT \"column\", CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY count DESC, "
      "value ASC NULLS LAST) AS INTEGER) AS rank, value, count FROM vc) WHERE rank <= 50")

HISTOGRAM_SQL = ("WITH " + _profiling_cte() + ",\nhv AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS x FROM bookings WHERE {c} IS NOT NULL" for c in NUMERIC_COLUMNS)
    + r"""),
hs AS (SELECT "column", min(x) AS lo0, max(x) AS hi0 FROM hv GROUP BY "column"),
hb AS (SELECT v."column", CASE WHEN hs.hi0 = hs.lo0 THEN 1
                 ELSE least(CAST(floor((v.x - hs.lo0) / ((hs.hi0 - hs.lo0) / 30.0)) AS INTEGER) + 1, 30) END AS bin
       FROM hv v JOIN hs USING ("column")),
hc AS (SELECT "column", bin, count(*) AS c FROM hb GROUP BY "column", bin)
SELECT hs."column", CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN hi0 = lo0 THEN lo0 ELSE lo0 + (b.bin - 1) * ((hi0 - lo0) / 30.0) END AS lo,
       CASE WHEN hi0 = lo0 AND b.bin = 1 THEN hi0 WHEN hi0 = lo0 THEN lo0 ELSE lo0 + b.bin * ((hi0 - lo0) / 30.0) END AS hi,
       coalesce(hc.c, 0) AS count
FROM hs CROSS JOIN range(1, 31) b(bin) LEFT JOIN hc ON hc."column" = hs."column" AND hc.bin = b.bin""")

BOX_STATS_SQL = ("WITH " + _profiling_cte() + r""",
bq AS (SELECT equipment, quantile_cont(qty_produced, 0.25) AS q1, quantile_cont(qty_produced, 0.5) AS median,
              quantile_cont(qty_produced, 0.75) AS q3 FROM bookings WHERE qty_produced IS NOT NULL GROUP BY equipment)
SELECT b.equipment, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(b.qty_produced) FILTER (WHERE b.qty_produced >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(b.qty_produced) FILTER (WHERE b.qty_produced <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE b.qty_produced < q.q1 - 1.5 * (q.q3 - q.q1)
                        OR b.qty_produced > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM bookings b JOIN bq q USING (equipment) WHERE b.qty_produced IS NOT NULL
GROUP BY b.equipment, q.q1, q.median, q.q3""")

CUMULATIVE_DISTRIBUTION_SQL = ("WITH " + _profiling_cte() + r""",
cd AS (SELECT kg_per_100 AS value, count(*) AS count FROM bookings WHERE kg_per_100 IS NOT NULL GROUP BY kg_per_100)
SELECT value, count, CAST(sum(count) OVER (ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cum_count,
       sum(count) OVER (ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / (SELECT count(kg_per_100) FROM bookings) AS cum_share
FROM cd""")

OUTLIER_COLUMNS_SQL = ("WITH " + _profiling_cte() + ",\noq AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {_q(c, 0.25)} - 1.5 * ({_q(c, 0.75)} - {_q(c, 0.25)}) AS lower_fence, "
    f"{_q(c, 0.75)} + 1.5 * ({_q(c, 0.75)} - {_q(c, 0.25)}) AS upper_fence FROM bookings" for c in NUMERIC_COLUMNS)
    + "),\noc AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} < oq.lower_fence OR {c} > oq.upper_fence) AS outliers "
    f"FROM bookings, oq WHERE oq.\"column\" = '{c}'" for c in NUMERIC_COLUMNS)
    + """)
SELECT oq."column", lower_fence, upper_fence, outliers, outliers / (SELECT count(*) FROM bookings) AS share,
       outliers / (SELECT count(*) FROM bookings) > 0.05 AS flagged
FROM oq JOIN oc USING ("column")""")

IMBALANCED_COLUMNS_SQL = ("WITH " + _profiling_cte() + ",\nic AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS n FROM bookings WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in TEXT_COLUMNS)
    + "),\nit AS (SELECT \"column\", arg_min(value, (-n, value)) AS top_value, max(n) / sum(n) AS top_share "
      "FROM ic GROUP BY \"column\")\n"
      "SELECT c.\"column\", it.top_value, it.top_share, coalesce(it.top_share > 0.8, false) AS imbalanced FROM (VALUES "
    + ", ".join(f"('{c}')" for c in TEXT_COLUMNS) + ") c(\"column\") LEFT JOIN it USING (\"column\")")


def _corr_sql() -> str:
    cols = CORRELATION_COLUMNS
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            r = (f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
                 f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")
            parts.append(f"SELECT '{a}' AS a, '{b}' AS b, {r} AS r, regr_count({a}, {b}) AS rows FROM cm_in")
            if a != b:
                parts.append(f"SELECT '{b}' AS a, '{a}' AS b, {r} AS r, regr_count({a}, {b}) AS rows FROM cm_in")
    return "WITH " + _profiling_cte() + ",\ncm AS (" + "\nUNION ALL\n".join(parts) + ")"


CORRELATION_MATRIX_SQL = _corr_sql() + "\nSELECT * FROM cm"

TARGET_CORRELATIONS_SQL = (_corr_sql() + r"""
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, a) AS INTEGER) AS rank, a AS feature, r, abs(r) AS abs_r,
       abs(r) > 0.5 AS strong
FROM cm WHERE b = 'days_to_maintenance' AND a <> b AND r IS NOT NULL ORDER BY rank LIMIT 10""")

TOP_CORRELATED_PAIRS_SQL = (_corr_sql() + r"""
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, a, b) AS INTEGER) AS rank, a, b, r
FROM cm WHERE a < b AND r IS NOT NULL ORDER BY rank LIMIT 5""")

LINEAR_TREND_SQL = ("WITH " + _profiling_cte() + r"""
SELECT equipment, count(*) AS rows,
       CASE WHEN count(*) > 10 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) > 10 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM (SELECT equipment, qty_produced AS x, qty_produced * kg_per_100 / 100 AS y FROM bookings
      WHERE qty_produced IS NOT NULL AND kg_per_100 IS NOT NULL) GROUP BY equipment""")

QUANTILE_BANDS_SQL = ("WITH " + _profiling_cte() + r""",
qb_v AS (SELECT qty_produced AS x, qty_produced * kg_per_100 / 100 AS mass FROM bookings
         WHERE qty_produced IS NOT NULL AND kg_per_100 IS NOT NULL),
qb_e AS (SELECT quantile_cont(x, 0.0) AS e0, quantile_cont(x, 0.25) AS e1, quantile_cont(x, 0.5) AS e2,
                quantile_cont(x, 0.75) AS e3, quantile_cont(x, 1.0) AS e4 FROM qb_v),
qb_b AS (SELECT CASE WHEN x <= e1 THEN 1 WHEN x <= e2 THEN 2 WHEN x <= e3 THEN 3 ELSE 4 END AS band, mass FROM qb_v, qb_e),
qb_a AS (SELECT band, count(*) AS rows, avg(mass) AS mass_mean, median(mass) AS mass_median FROM qb_b GROUP BY band),
qb_s AS (SELECT 1 AS band, e0 AS lo, e1 AS hi FROM qb_e UNION ALL SELECT 2, e1, e2 FROM qb_e
         UNION ALL SELECT 3, e2, e3 FROM qb_e UNION ALL SELECT 4, e3, e4 FROM qb_e)
SELECT CAST(s.band AS INTEGER) AS band, s.lo, s.hi, coalesce(a.rows, 0) AS rows, a.mass_mean, a.mass_median
FROM qb_s s LEFT JOIN qb_a a USING (band)""")

HORIZON_DISTRIBUTION_SQL = ("WITH " + _profiling_cte() + r""",
hd_p AS (SELECT quantile_cont(days_to_maintenance, 0.33) AS p33, quantile_cont(days_to_maintenance, 0.66) AS p66,
                count(*) AS n FROM labelled)
SELECT horizon, count(*) AS rows, count(*) / n AS share, p33, p66 FROM (
  SELECT CASE WHEN days_to_maintenance IS NULL THEN 'undefined' WHEN days_to_maintenance <= p33 THEN 'short'
              WHEN days_to_maintenance <= p66 THEN 'medium' ELSE 'long' END AS horizon, p33, p66, n
  FROM labelled, hd_p) GROUP BY horizon, p33, p66, n""")

KEEP_FREQUENT_GROUPS_SQL = ("WITH " + _profiling_cte() + r""",
kf AS (SELECT product, compound FROM bookings GROUP BY product, compound HAVING count(*) >= 5)
SELECT b.equipment, b.prod_date, b.order_id, b.product, b.qty_produced, b.compound, b.kg_per_100
FROM bookings b WHERE EXISTS (SELECT 1 FROM kf WHERE kf.product IS NOT DISTINCT FROM b.product
                              AND kf.compound IS NOT DISTINCT FROM b.compound)""")
