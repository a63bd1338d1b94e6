"""Cleaning and conforming of the raw inputs.

Bookings arrive from three file families (per-machine CSV, extended history workbooks and
monthly inbox workbooks), so the same booking can appear more than once. Everything here
is a narrow projection or one hash aggregation, so it partitions by the data and not by a
machine: a machine holding a large share of all bookings is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswear.functions.columns import (
    clean_id,
    dayfirst_date,
    TIE_BREAK_COLUMNS,
    WHITE_SPACE,
    excel_or_text_date,
    iso_date,
    iso_or_dayfirst_date,
    kind_rank,
)
from presswear.functions.learned import Keep, as_is
from presswear.operators.percentiles import exact_percentiles
from presswear.operators.sifting import sift
from presswear.session import cut_lineage

MACHINE_PREFIX = "RX-"

BOOKING_KEY = ["equipment", "prod_date", "order_id", "product", "qty_produced"]

BOOKING_COLUMNS = [
    "equipment", "prod_date", "order_id", "product", "qty_produced", "qty_scrapped",
    "qty_reworked", "unit_factor", "unit", "compound", "kg_per_100", "source_kind",
    "source_file", "row_in_file",
]

NUMERIC_BOOKING_COLUMNS = ["qty_produced", "qty_scrapped", "qty_reworked", "unit_factor", "kg_per_100"]
TEXT_BOOKING_COLUMNS = ["equipment", "product", "unit", "compound", "source_kind"]

RAW_PRODUCTION_COLUMNS = [
    "source_file", "row_in_file", "source_kind", "loaded_at", "prod_date", "order_id", "resource",
    "product", "qty_produced", "qty_scrapped", "qty_reworked", "unit_factor", "unit", "compound",
    "kg_per_100",
]

SNAPSHOT_GAUGES = (
    [f"cyl_{p}" for p in ("a", "b", "c", "d", "e", "max", "min")]
    + [f"screw_{p}" for p in ("a", "b", "c", "d", "max", "min")]
)


def _trim_text(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITE_SPACE))


def conform_bookings(raw: DataFrame) -> DataFrame:
    """Typed bookings with machine id and date, before any row is dropped."""
    return raw.select(
        clean_id("resource").alias("equipment"),
        iso_or_dayfirst_date("prod_date").alias("prod_date"),
        "order_id", "product", "qty_produced", "qty_scrapped", "qty_reworked", "unit_factor",
        "unit", _trim_text("compound").alias("compound"), "kg_per_100", "source_kind",
        "source_file", "row_in_file", "loaded_at", F.col("prod_date").alias("prod_date_text"),
    )


def ingest_production(raw: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row per distinct booking, keeping the first copy by source priority.

    Bookings equal in (equipment, prod_date, order_id, product, qty_produced) - nulls equal -
    keep the copy of the per-machine file over the extended history over the inbox, then the
    smallest file name and line. Exact repeats collapse with it. Most bookings come once. Hashes of
    their keys are counted first, and only rows whose hash occurs again are sorted and shuffled.
    """
    conformed = conform_bookings(raw).where(F.col("equipment").isNotNull() & F.col("prod_date").isNotNull())
    if start:
        conformed = conformed.where(F.col("prod_date") >= F.lit(start).cast("date"))
    if end:
        conformed = conformed.where(F.col("prod_date") <= F.lit(end).cast("date"))
    if not raw.sparkSession.conf.get("spark.checkpoint.dir", None):
        return _first_copies(conformed)  # nowhere to keep the repeated hashes
    # adding 0 makes -0.0 the 0.0 that it is equal to
    hashed = conformed.withColumn("key_hash", F.xxhash64(*BOOKING_KEY[:-1], F.col(BOOKING_KEY[-1]) + F.lit(0.0)))
    repeated = cut_lineage(hashed.groupBy("key_hash").agg(F.count("*").alias("rows")).where("rows > 1").select("key_hash"))
    single, others = sift(hashed, repeated, "key_hash")
    return single.select(*BOOKING_COLUMNS).unionByName(_first_copies(others))


def _first_copies(conformed: DataFrame) -> DataFrame:
    """One aggregation: the least struct of a booking holds the order as well as the columns to keep."""
    rest = [c for c in BOOKING_COLUMNS if c not in BOOKING_KEY]
    ties = [c for c in ("loaded_at", *TIE_BREAK_COLUMNS) if c not in BOOKING_KEY]
    nulls_last = [part for c in ties for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    kept = conformed.groupBy(*BOOKING_KEY).agg(F.min(F.struct(
        kind_rank("source_kind").alias("rank"), "source_file", "row_in_file", *nulls_last, "source_kind")).alias("first"))
    return kept.select(*BOOKING_KEY, *[F.col(f"first.{c}").alias(c) for c in rest]).select(*BOOKING_COLUMNS)


def quarantine_bookings(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot become bookings, with the reason."""
    conformed = conform_bookings(raw)
    reason = (F.when(F.col("equipment").isNull(), F.lit("missing_machine"))
              .when(F.col("prod_date").isNull(), F.lit("unparsable_date")))
    return (conformed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source_file", "row_in_file", "source_kind", "loaded_at", "equipment",
                    "prod_date_text", "order_id", "product", "qty_produced", "reason"))


def ingest_report(raw: DataFrame, bookings: DataFrame | None = None) -> DataFrame:
    """Per machine: raw rows, quarantined, exact repeats and key duplicates dropped, bookings kept.

    ``bookings`` may be what ``ingest_production`` has made of all of ``raw``, if that is stored already.
    """
    conformed = conform_bookings(raw)
    data_cols = [c for c in conformed.columns]
    per_row = conformed.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("copies"))
    valid = F.col("equipment").isNotNull() & F.col("prod_date").isNotNull()
    exact = per_row.groupBy("equipment").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(F.when(~valid, F.col("copies")).otherwise(0)).alias("quarantined"),
        F.sum(F.when(valid, F.col("copies") - 1).otherwise(0)).alias("repeated_rows"),
        F.count(F.when(valid, F.lit(1))).alias("distinct_rows"),
    )
    bookings = bookings if bookings is not None else ingest_production(raw)
    kept = bookings.groupBy("equipment").agg(F.count(F.lit(1)).alias("bookings"))
    return (exact.join(kept, "equipment", "left")
            .withColumn("bookings", F.coalesce("bookings", F.lit(0)))
            .withColumn("duplicate_key_rows", F.col("distinct_rows") - F.col("bookings")))


def write_bookings(bookings: DataFrame, path: str) -> None:
    """Write the unified booking table partitioned by machine.

    Each task gets a range of machines and days. A machine with a large share of all bookings is
    written by many tasks, and any other gives one file or two.
    """
    (bookings.repartitionByRange("equipment", "prod_date", "order_id")
     .write.mode("errorifexists").partitionBy("equipment").parquet(path))


def conform_extended(raw: DataFrame) -> DataFrame:
    """Extended history rows projected onto the booking columns; machine from the file stem."""
    return (raw.where(F.col("source_kind") == "extended").select(
        F.upper(F.substring_index("source_file", ".", 1)).alias("equipment"),
        dayfirst_date("prod_date").alias("prod_date"),
        "order_id", "product", "qty_produced", "qty_scrapped", "qty_reworked", "unit_factor", "unit",
        F.coalesce("compound", F.lit("N/A")).alias("compound"),
        F.coalesce("kg_per_100", F.lit(0.0)).alias("kg_per_100"),
        "source_file", "row_in_file"))


def parse_production_dates(raw: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per source file: ISO failure share, the chosen parse mode and rows parsed under it."""
    iso_fail = iso_date("prod_date").isNull()
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(iso_fail, F.lit(1))).alias("iso_fail"),
        F.count(F.when(iso_or_dayfirst_date("prod_date").isNotNull(), F.lit(1))).alias("parsed_iso"),
        F.count(F.when(dayfirst_date("prod_date").isNotNull(), F.lit(1))).alias("parsed_dayfirst"),
    )
    share = F.col("iso_fail") / F.col("rows")
    return (per_file.withColumn("fail_share", share)
            .withColumn("mode", F.when(F.col("fail_share") > threshold, F.lit("day_first")).otherwise(F.lit("iso")))
            .withColumn("parsed", F.when(F.col("mode") == "day_first", F.col("parsed_dayfirst"))
                        .otherwise(F.col("parsed_iso")))
            .withColumn("unparsed", F.col("rows") - F.col("parsed"))
            .select("source_file", "rows", "iso_fail", "fail_share", "mode", "parsed", "unparsed"))


def parse_dates_by_file_mode(raw: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Raw rows with ``prod_date`` parsed under their file's mode (day-first for mostly day-first files)."""
    modes = parse_production_dates(raw, threshold).select("source_file", "mode")
    return (raw.join(modes, "source_file", "left")
            .withColumn("parsed_date", F.when(F.col("mode") == "day_first", dayfirst_date("prod_date"))
                        .otherwise(iso_or_dayfirst_date("prod_date"))))


def count_repeated_rows(raw: DataFrame) -> DataFrame:
    """Whole-row repeats per machine: rows, distinct rows and the share a dedup removes."""
    cols = [c for c in raw.columns]
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (distinct.groupBy(clean_id("resource").alias("equipment"))
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated", F.col("rows") - F.col("distinct_rows")))


def impute_bookings(bookings: DataFrame, numeric: list[str] | None = None,
                    text: list[str] | None = None, unknown: str = "unknown", keep: Keep = as_is) -> DataFrame:
    """Fill numeric nulls with the exact table-wide median, text nulls with the most frequent value.

    The statistics are one aggregate row (the modes keep one entry per distinct unit or compound,
    not per row) broadcast to every task. ``keep`` may put those of other data in their place.
    """
    numeric = numeric or ["qty_produced", "qty_scrapped", "qty_reworked", "unit_factor", "kg_per_100"]
    text = text or ["unit", "compound"]
    medians = exact_percentiles(bookings, {c: F.col(c) for c in numeric}, [0.5])
    stats = bookings.agg(*[F.mode(c, True).alias(f"__m_{c}") for c in text]).crossJoin(
        F.broadcast(medians.select(*[F.col(c)[0].alias(f"__m_{c}") for c in numeric])))
    filled = bookings.crossJoin(F.broadcast(keep("bookings", stats)))
    out = []
    for c in bookings.columns:
        if c in numeric:
            out.append(F.coalesce(F.col(c), F.col(f"__m_{c}"), F.lit(0.0)).alias(c))
        elif c in text:
            out.append(F.coalesce(F.col(c), F.col(f"__m_{c}"), F.lit(unknown)).alias(c))
        else:
            out.append(F.col(c))
    return filled.select(*out)


def filter_period(bookings: DataFrame, start: str | None = None, end: str | None = None,
                  equipment: str | None = None, compound: str | None = None) -> DataFrame:
    """Bookings within inclusive date bounds, optionally for one machine or compound."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("prod_date") >= F.lit(start).cast("date"))
    if end:
        cond = cond & (F.col("prod_date") <= F.lit(end).cast("date"))
    if equipment is not None:
        cond = cond & (F.col("equipment") == F.lit(equipment))
    if compound is not None:
        cond = cond & (F.col("compound") == F.lit(compound))
    return bookings.where(cond)


def drop_incomplete(df: DataFrame, cols: list[str] | None = ("compound", "kg_per_100", "qty_produced",
                                                             "qty_scrapped")) -> DataFrame:
    """Rows with every listed column present; ``cols=None`` requires every column."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def clean_snapshots(raw: DataFrame, prefix: str = MACHINE_PREFIX) -> DataFrame:
    """Typed machine lines of the wear surveys, one per survey row; totals and notes left out."""
    eq = clean_id("equipment")
    return (raw.where(eq.startswith(prefix)).select(
        eq.alias("equipment"), "source_file", "snapshot_ts", "row_in_sheet",
        excel_or_text_date("last_swap").alias("last_swap"),
        excel_or_text_date("prev_swap").alias("prev_swap"),
        "days_in_operation",
        *SNAPSHOT_GAUGES,
        (F.col("cyl_max") - F.col("cyl_min")).alias("cyl_amplitude"),
        (F.col("screw_max") - F.col("screw_min")).alias("screw_amplitude"),
        "notes",
    ))


def snapshot_read_report(raw: DataFrame, prefix: str = MACHINE_PREFIX) -> DataFrame:
    """Per workbook: rows read, machine rows kept and swap-date cells that did not parse."""
    kept = clean_id("equipment").startswith(prefix)

    def bad(c: str) -> Column:
        return F.when(kept & F.col(c).isNotNull() & excel_or_text_date(c).isNull(), 1).otherwise(0)

    return raw.groupBy("source_file", "snapshot_ts").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(kept, F.lit(1))).alias("rows_kept"),
        F.sum(bad("last_swap") + bad("prev_swap")).alias("unparsable_dates"),
    )


def clean_preventives(raw: DataFrame) -> DataFrame:
    """Scheduled preventive events with parsed start date; invalid dates dropped, repeats kept."""
    dotted = F.when(F.col("event_date").rlike(r"^\d{1,2}\.\d{1,2}\.\d{4}$"),
                    F.try_to_date("event_date", "d.M.yyyy"))
    parsed = F.coalesce(dotted, iso_date("event_date"))
    return (raw.select(clean_id("equipment").alias("equipment"), parsed.alias("event_date"),
                       "request_no", "order_id")
            .where(F.col("event_date").isNotNull()))


def conform_equipment_master(raw: DataFrame, prefix: str = MACHINE_PREFIX) -> DataFrame:
    """Asset register rows of real machines with clean ids; blank and footnote rows dropped."""
    eq = clean_id("equipment")
    attrs = ["description", "gun_position", "model", "family", "build_year", "in_service"]
    rows = raw.where(eq.startswith(prefix)).select(eq.alias("equipment"), F.col("equipment").alias("raw_id"), *attrs)
    first = rows.groupBy("equipment").agg(F.min_by(F.struct(*attrs), F.col("raw_id")).alias("a"))
    return first.select("equipment", *[F.col(f"a.{c}").alias(c) for c in attrs])


def clean_swap_defaults(raw: DataFrame) -> DataFrame:
    """Site default swap dates and intervals keyed by clean machine id."""
    return raw.select(clean_id("equipment").alias("equipment"), "swap_date", "interval_days", "target_date")


# --- reference SQL (DuckDB) over the raw tables, used by the tests -------------------

# Clean-id, date-parse and keep-first rules written as DuckDB CTEs.
CLEAN_BOOKINGS_CTE = r"""
conformed_bookings AS (
  SELECT upper(regexp_replace(resource, '^\s+|\s+$', '', 'g')) AS equipment,
         coalesce(
           CASE WHEN regexp_matches(prod_date, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
                THEN CAST(try_strptime(substr(prod_date, 1, 10), '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_matches(prod_date, '^\d{1,2}/\d{1,2}/\d{4}$')
                THEN CAST(try_strptime(prod_date, '%d/%m/%Y') AS DATE) END) AS prod_date,
         order_id, product, qty_produced, qty_scrapped, qty_reworked, unit_factor, unit,
         regexp_replace(compound, '^\s+|\s+$', '', 'g') AS compound, kg_per_100,
         source_kind, source_file, row_in_file, loaded_at,
         CASE source_kind WHEN 'machine' THEN 1 WHEN 'extended' THEN 2 WHEN 'consolidated' THEN 3 ELSE 4 END AS kind_rank
  FROM production),
bookings AS (
  SELECT equipment, prod_date, order_id, product, qty_produced, qty_scrapped, qty_reworked,
         unit_factor, unit, compound, kg_per_100, source_kind, source_file, row_in_file
  FROM (SELECT *, row_number() OVER (
          PARTITION BY equipment, prod_date, order_id, product, qty_produced
          ORDER BY kind_rank, source_file, row_in_file, loaded_at NULLS LAST, order_id NULLS LAST,
                   product NULLS LAST, qty_produced NULLS LAST, qty_scrapped NULLS LAST, qty_reworked NULLS LAST,
                   unit_factor NULLS LAST, unit NULLS LAST, compound NULLS LAST, kg_per_100 NULLS LAST) AS rn
        FROM conformed_bookings WHERE equipment IS NOT NULL AND prod_date IS NOT NULL)
  WHERE rn = 1)"""

CLEAN_SNAPSHOTS_CTE = r"""
snap_cells AS (
  SELECT upper(regexp_replace(equipment, '^\s+|\s+$', '', 'g')) AS equipment, source_file, snapshot_ts,
         row_in_sheet, last_swap AS last_swap_text, prev_swap AS prev_swap_text, days_in_operation,
         cyl_a, cyl_b, cyl_c, cyl_d, cyl_e, cyl_max, cyl_min, screw_a, screw_b, screw_c, screw_d, screw_max, screw_min
  FROM snapshots),
clean_snaps AS (
  SELECT equipment, source_file, snapshot_ts, row_in_sheet,
    CASE WHEN regexp_matches(last_swap_text, '^\d+$') THEN
           CASE WHEN length(last_swap_text) <= 7 AND CAST(last_swap_text AS INTEGER) > 0
                THEN CAST(DATE '1899-12-30' + CAST(last_swap_text AS INTEGER) AS DATE) END
         WHEN regexp_matches(last_swap_text, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
           THEN CAST(try_strptime(substr(last_swap_text, 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(last_swap_text, '^\d{1,2}/\d{1,2}/\d{4}$')
           THEN CAST(try_strptime(last_swap_text, '%d/%m/%Y') AS DATE) END AS last_swap,
    CASE WHEN regexp_matches(prev_swap_text, '^\d+$') THEN
           CASE WHEN length(prev_swap_text) <= 7 AND CAST(prev_swap_text AS INTEGER) > 0
                THEN CAST(DATE '1899-12-30' + CAST(prev_swap_text AS INTEGER) AS DATE) END
         WHEN regexp_matches(prev_swap_text, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
           THEN CAST(try_strptime(substr(prev_swap_text, 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(prev_swap_text, '^\d{1,2}/\d{1,2}/\d{4}$')
           THEN CAST(try_strptime(prev_swap_text, '%d/%m/%Y') AS DATE) END AS prev_swap,
    days_in_operation, cyl_a, cyl_b, cyl_c, cyl_d, cyl_e, cyl_max, cyl_min,
    screw_a, screw_b, screw_c, screw_d, screw_max, screw_min,
    cyl_max - cyl_min AS cyl_amplitude, screw_max - screw_min AS screw_amplitude
  FROM snap_cells WHERE starts_with(equipment, 'RX-'))"""

CLEAN_PREVENTIVES_CTE = r"""
clean_prev AS (
  SELECT upper(regexp_replace(equipment, '^\s+|\s+$', '', 'g')) AS equipment,
         coalesce(
           CASE WHEN regexp_matches(event_date, '^\d{1,2}\.\d{1,2}\.\d{4}$')
                THEN CAST(try_strptime(event_date, '%d.%m.%Y') AS DATE) END,
           CASE WHEN regexp_matches(event_date, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
                THEN CAST(try_strptime(substr(event_date, 1, 10), '%Y-%m-%d') AS DATE) END) AS event_date,
         request_no, order_id
  FROM preventives),
events AS (SELECT * FROM clean_prev WHERE event_date IS NOT NULL)"""

CLEAN_DEFAULTS_CTE = r"""
defaults AS (
  SELECT upper(regexp_replace(equipment, '^\s+|\s+$', '', 'g')) AS equipment, swap_date, interval_days, target_date
  FROM swap_defaults)"""

INGEST_PRODUCTION_SQL = "WITH " + CLEAN_BOOKINGS_CTE + "\nSELECT * FROM bookings"

CLEAN_SNAPSHOTS_SQL = ("WITH " + CLEAN_SNAPSHOTS_CTE + """
SELECT equipment, source_file, snapshot_ts, row_in_sheet, last_swap, prev_swap, days_in_operation,
       cyl_max, cyl_min, screw_max, screw_min, cyl_amplitude, screw_amplitude FROM clean_snaps""")

CLEAN_PREVENTIVES_SQL = "WITH " + CLEAN_PREVENTIVES_CTE + "\nSELECT * FROM events"

CONFORM_EQUIPMENT_MASTER_SQL = r"""
SELECT upper(regexp_replace(equipment, '^\s+|\s+$', '', 'g')) AS equipment, description, gun_position, model,
       family, build_year, in_service
FROM equipment WHERE starts_with(upper(regexp_replace(equipment, '^\s+|\s+$', '', 'g')), 'RX-')"""

CONFORM_EXTENDED_SQL = r"""
SELECT upper(split_part(source_file, '.', 1)) AS equipment,
       CASE WHEN regexp_matches(prod_date, '^\d{1,2}/\d{1,2}/\d{4}$')
            THEN CAST(try_strptime(prod_date, '%d/%m/%Y') AS DATE) END AS prod_date,
       order_id, product, qty_produced, qty_scrapped, qty_reworked, unit_factor, unit,
       coalesce(compound, 'N/A') AS compound, coalesce(kg_per_100, 0) AS kg_per_100, source_file, row_in_file
FROM production WHERE source_kind = 'extended'"""

PARSE_PRODUCTION_DATES_SQL = r"""
WITH flags AS (
  SELECT source_file,
         CASE WHEN regexp_matches(prod_date, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
              THEN CAST(try_strptime(substr(prod_date, 1, 10), '%Y-%m-%d') AS DATE) END AS iso,
         CASE WHEN regexp_matches(prod_date, '^\d{1,2}/\d{1,2}/\d{4}$')
              THEN CAST(try_strptime(prod_date, '%d/%m/%Y') AS DATE) END AS dmy
  FROM production),
per_file AS (
  SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE iso IS NULL) AS iso_fail,
         count(*) FILTER (WHERE coalesce(iso, dmy) IS NOT NULL) AS parsed_iso,
         count(*) FILTER (WHERE dmy IS NOT NULL) AS parsed_dmy
  FROM flags GROUP BY source_file)
SELECT source_file, rows, iso_fail, iso_fail / rows AS fail_share,
       CASE WHEN iso_fail / rows > 0.5 THEN 'day_first' ELSE 'iso' END AS mode,
       CASE WHEN iso_fail / rows > 0.5 THEN parsed_dmy ELSE parsed_iso END AS parsed,
       rows - CASE WHEN iso_fail / rows > 0.5 THEN parsed_dmy ELSE parsed_iso END AS unparsed
FROM per_file"""

COUNT_REPEATED_ROWS_SQL = r"""
WITH d AS (SELECT upper(regexp_replace(resource, '^\s+|\s+$', '', 'g')) AS equipment, count(*) AS copies
           FROM production GROUP BY source_file, row_in_file, source_kind, loaded_at, prod_date, order_id,
                resource, product, qty_produced, qty_scrapped, qty_reworked, unit_factor, unit, compound, kg_per_100)
SELECT equipment, sum(copies) AS rows, count(*) AS distinct_rows, sum(copies) - count(*) AS repeated
FROM d GROUP BY equipment"""

IMPUTE_BOOKINGS_SQL = ("WITH " + CLEAN_BOOKINGS_CTE + r""",
stats AS (
  SELECT median(qty_produced) AS m1, median(qty_scrapped) AS m2, median(qty_reworked) AS m3,
         median(unit_factor) AS m4, median(kg_per_100) AS m5,
         (SELECT unit FROM bookings WHERE unit IS NOT NULL GROUP BY unit ORDER BY count(*) DESC, unit LIMIT 1) AS mu,
         (SELECT compound FROM bookings WHERE compound IS NOT NULL GROUP BY compound
          ORDER BY count(*) DESC, compound LIMIT 1) AS mc
  FROM bookings)
SELECT equipment, prod_date, order_id, product,
       coalesce(qty_produced, m1, 0) AS qty_produced, coalesce(qty_scrapped, m2, 0) AS qty_scrapped,
       coalesce(qty_reworked, m3, 0) AS qty_reworked, coalesce(unit_factor, m4, 0) AS unit_factor,
       coalesce(unit, mu, 'unknown') AS unit, coalesce(compound, mc, 'unknown') AS compound,
       coalesce(kg_per_100, m5, 0) AS kg_per_100, source_file, row_in_file
FROM bookings, stats""")

FILTER_PERIOD_SQL = ("WITH " + CLEAN_BOOKINGS_CTE + r"""
SELECT equipment, prod_date, order_id, product, qty_produced, qty_scrapped, qty_reworked, unit_factor, unit,
       compound, kg_per_100, source_file, row_in_file
FROM bookings WHERE prod_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'""")

DROP_INCOMPLETE_BOOKINGS_SQL = ("WITH " + CLEAN_BOOKINGS_CTE + r"""
SELECT equipment, prod_date, order_id, product, qty_produced, qty_scrapped, qty_reworked, unit_factor, unit,
       compound, kg_per_100, source_file, row_in_file
FROM bookings
WHERE compound IS NOT NULL AND kg_per_100 IS NOT NULL AND qty_produced IS NOT NULL AND qty_scrapped IS NOT NULL""")

# Raw rows conformed (clean id, parsed date, trimmed compound) with their raw date text kept.
CONFORMED_RAW_CTE = r"""
conformed_raw AS (
  SELECT upper(regexp_replace(resource, '^\s+|\s+$', '', 'g')) AS equipment,
         coalesce(
           CASE WHEN regexp_matches(prod_date, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
                THEN CAST(try_strptime(substr(prod_date, 1, 10), '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_matches(prod_date, '^\d{1,2}/\d{1,2}/\d{4}$')
                THEN CAST(try_strptime(prod_date, '%d/%m/%Y') AS DATE) END) AS prod_date,
         order_id, product, qty_produced, qty_scrapped, qty_reworked, unit_factor, unit,
         regexp_replace(compound, '^\s+|\s+$', '', 'g') AS compound, kg_per_100, source_kind, source_file,
         row_in_file, loaded_at, prod_date AS prod_date_text
  FROM production)"""

QUARANTINE_BOOKINGS_SQL = ("WITH " + CONFORMED_RAW_CTE + r"""
SELECT source_file, row_in_file, source_kind, loaded_at, equipment, prod_date_text, order_id, product, qty_produced,
       CASE WHEN equipment IS NULL THEN 'missing_machine' ELSE 'unparsable_date' END AS reason
FROM conformed_raw WHERE equipment IS NULL OR prod_date IS NULL""")

INGEST_REPORT_SQL = ("WITH " + CLEAN_BOOKINGS_CTE + "," + CONFORMED_RAW_CTE + r""",
per_row AS (SELECT *, count(*) AS copies FROM conformed_raw GROUP BY ALL),
exact AS (
  SELECT equipment, sum(copies) AS raw_rows,
         sum(CASE WHEN equipment IS NULL OR prod_date IS NULL THEN copies ELSE 0 END) AS quarantined,
         sum(CASE WHEN equipment IS NOT NULL AND prod_date IS NOT NULL THEN copies - 1 ELSE 0 END) AS repeated_rows,
         count(*) FILTER (WHERE equipment IS NOT NULL AND prod_date IS NOT NULL) AS distinct_rows
  FROM per_row GROUP BY equipment),
kept AS (SELECT equipment, count(*) AS bookings FROM bookings GROUP BY equipment)
SELECT e.equipment, e.raw_rows, e.quarantined, e.repeated_rows, e.distinct_rows, coalesce(k.bookings, 0) AS bookings,
       e.distinct_rows - coalesce(k.bookings, 0) AS duplicate_key_rows
FROM exact e LEFT JOIN kept k ON k.equipment = e.equipment""")
