"""Input tracking: file manifests, change detection between scans, source resolution and the
per-machine booking store that takes deliveries idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswear.functions.columns import clean_id
from presswear.sources import storage

MACHINE_PREFIX = "RX-"


def build_file_manifest(files: DataFrame, scan_ts: str | None = None) -> DataFrame:
    """Category (the folder), name, path, size, time and MD5 of every file in ``files`` (path, modified, content).

    Every file is hashed, as new content can have the size and time of the old.
    """
    ts = F.lit(scan_ts).cast("timestamp") if scan_ts else F.current_timestamp()
    return files.select(
        ts.alias("scan_ts"), F.element_at(F.split("path", "/"), -2).alias("category"),
        F.substring_index("path", "/", -1).alias("name"), "path",
        F.md5("content").alias("hash"), F.octet_length("content").cast("long").alias("size"), "modified")


def detect_input_changes(manifest: DataFrame) -> DataFrame:
    """Files new, removed or modified (hash changed) between each scan and the one before it.

    Any change needs a rerun, so ``rerun`` is true on every row; a scan without changes has no rows.
    """
    m = manifest.select("scan_ts", "category", "name", "hash").dropDuplicates(["scan_ts", "category", "name"])
    scans = m.select("scan_ts").distinct()
    scans = scans.withColumn("prev_ts", F.lag("scan_ts").over(Window.orderBy("scan_ts")))
    cur = m.join(scans.where(F.col("prev_ts").isNotNull()), "scan_ts").select(
        "scan_ts", "category", "name", F.col("hash").alias("new_hash"))
    old = (m.withColumnRenamed("scan_ts", "prev_ts").join(scans.where(F.col("prev_ts").isNotNull()), "prev_ts")
           .select("scan_ts", "category", "name", F.col("hash").alias("old_hash")))
    j = cur.join(old, ["scan_ts", "category", "name"], "full_outer")
    status = (F.when(F.col("old_hash").isNull(), F.lit("new")).when(F.col("new_hash").isNull(), F.lit("removed"))
              .when(F.col("old_hash") != F.col("new_hash"), F.lit("modified")))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select("scan_ts", "category", "name", "status", "old_hash", "new_hash", F.lit(True).alias("rerun")))


def rerun_needed(changes: DataFrame) -> bool:
    """True when any scan shows a change."""
    return changes.limit(1).count() > 0


def commit_manifest(scan: DataFrame, path: str, rerun_succeeded: bool) -> bool:
    """Store the new scan as the reference manifest, but only after the rerun it triggered succeeded."""
    if not rerun_succeeded:
        return False
    scan.write.mode("append").parquet(path)
    return True


def resolve_sources(manifest: DataFrame, master: DataFrame, prefix: str = MACHINE_PREFIX) -> DataFrame:
    """Choose one production file per machine stem (CSV over XLSX) and flag register machines without one."""
    latest = manifest.where(F.col("category") == "production").agg(F.max("scan_ts").alias("scan_ts"))
    files = (manifest.where(F.col("category") == "production").join(latest, "scan_ts", "left_semi")
             .select("name").distinct())
    stem = F.substring_index("name", ".", 1)
    dots = F.length("name") - F.length(F.regexp_replace("name", r"\.", ""))
    kind = (F.when(stem.startswith(prefix) & (dots >= 2), F.lit("extended"))
            .when(stem.startswith(prefix), F.lit("machine")).otherwise(F.lit("consolidated")))
    ext = F.lower(F.regexp_extract("name", r"\.([^.]+)$", 1))
    classified = files.select("name", stem.alias("stem"), kind.alias("kind"),
                              F.when(ext == "csv", 0).otherwise(1).alias("pref"))
    chosen = classified.groupBy("stem", "kind").agg(F.min_by("name", F.struct("pref", "name")).alias("name"))
    found = chosen.select("stem", "name", "kind", F.lit("found").alias("status"))
    machines = master.select(clean_id("equipment").alias("stem")).where(F.col("stem").startswith(prefix)).distinct()
    missing = (machines.join(chosen.where(F.col("kind") == "machine"), "stem", "left_anti")
               .select("stem", F.lit(None).cast("string").alias("name"), F.lit("machine").alias("kind"),
                       F.lit("not_found").alias("status")))
    return found.unionByName(missing)


STORE_DROP = ["loaded_at", "source_file", "row_in_file"]


def stored_rows(raw: DataFrame) -> DataFrame:
    """Inbox bookings as the per-machine store keeps them: machine added, delivery fields dropped,
    rows without a machine left out."""
    eq = clean_id("resource")
    return (raw.where(F.col("source_kind") == "consolidated")
            .withColumn("equipment", eq).where(F.col("equipment").isNotNull() & (F.col("equipment") != ""))
            .withColumn("batch_date", F.to_date("loaded_at")))


def split_by_machine_append(raw: DataFrame) -> DataFrame:
    """Per machine and delivery date: rows delivered, distinct rows new to the store, store size after.

    Equivalent to appending the deliveries in date order to an idempotent per-machine store:
    a stored row's first delivery is the one that adds it.
    """
    rows = stored_rows(raw)
    data_cols = [c for c in rows.columns if c not in STORE_DROP + ["batch_date"]]
    first = rows.groupBy(*data_cols).agg(F.min("batch_date").alias("batch_date"))
    new = first.groupBy("equipment", "batch_date").agg(F.count(F.lit(1)).alias("new_rows"))
    batches = rows.groupBy("equipment", "batch_date").agg(F.count(F.lit(1)).alias("batch_rows"))
    w = (Window.partitionBy("equipment").orderBy("batch_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (batches.join(new, ["equipment", "batch_date"], "left")
            .withColumn("new_rows", F.coalesce("new_rows", F.lit(0)).cast("long"))
            .withColumn("total_rows", F.sum("new_rows").over(w).cast("long"))
            .select("equipment", "batch_date", "batch_rows", "new_rows", "total_rows"))


class MachineStore:
    """Parquet store of bookings partitioned by machine, appended idempotently.

    ``append`` reads only the partitions of the machines in the delivery, keeps the rows not
    stored yet (nulls equal to nulls) and appends them. A partition that cannot be read stops
    the append instead of being overwritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame | None:
        if not storage.exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path)

    def append(self, delivery: DataFrame) -> DataFrame:
        """Append a delivery (rows with ``equipment``); returns per-machine delivered / new / total counts."""
        batch = delivery.drop(*[c for c in STORE_DROP + ["batch_date"] if c in delivery.columns]).cache()
        cols = batch.columns
        distinct = batch.dropDuplicates(cols)
        stored = self.read()
        if stored is not None:
            touched = [r["equipment"] for r in batch.select("equipment").distinct().collect()]
            existing = stored.where(F.col("equipment").isin(touched)).select(*cols)
            existing.limit(1).count()  # fails here if a touched partition cannot be read
            cond = None
            for c in cols:
                e = distinct[c].eqNullSafe(existing[c])
                cond = e if cond is None else cond & e
            new = distinct.join(existing, cond, "left_anti")
        else:
            new = distinct
        new = new.cache()
        report = batch.groupBy("equipment").agg(F.count(F.lit(1)).alias("batch_rows")).join(
            new.groupBy("equipment").agg(F.count(F.lit(1)).alias("new_rows")), "equipment", "left")
        report = report.withColumn("new_rows", F.coalesce("new_rows", F.lit(0))).collect()
        if new.limit(1).count():
            new.repartition("equipment").write.mode("append").partitionBy("equipment").parquet(self.path)
        totals = {r["equipment"]: r["n"] for r in self.read().groupBy("equipment")
                  .agg(F.count(F.lit(1)).alias("n")).collect()} if self.read() is not None else {}
        batch.unpersist()
        new.unpersist()
        rows = [(r["equipment"], r["batch_rows"], r["new_rows"], totals.get(r["equipment"], 0)) for r in report]
        return self.spark.createDataFrame(rows, "equipment string, batch_rows bigint, new_rows bigint, total_rows bigint")


# --- reference SQL (DuckDB) -----------------------------------------------------------

DETECT_INPUT_CHANGES_SQL = r"""
WITH ms AS (SELECT DISTINCT scan_ts, category, name, hash FROM file_manifest),
scans AS (SELECT scan_ts, lag(scan_ts) OVER (ORDER BY scan_ts) AS prev_ts FROM (SELECT DISTINCT scan_ts FROM ms)),
cur AS (SELECT s.scan_ts, m.category, m.name, m.hash FROM scans s JOIN ms m USING (scan_ts) WHERE s.prev_ts IS NOT NULL),
old AS (SELECT s.scan_ts, m.category, m.name, m.hash FROM scans s JOIN ms m ON m.scan_ts = s.prev_ts),
ch AS (SELECT coalesce(c.scan_ts, o.scan_ts) AS scan_ts, coalesce(c.category, o.category) AS category,
              coalesce(c.name, o.name) AS name,
              CASE WHEN o.name IS NULL THEN 'new' WHEN c.name IS NULL THEN 'removed'
                   WHEN c.hash <> o.hash THEN 'modified' END AS status, o.hash AS old_hash, c.hash AS new_hash
       FROM cur c FULL OUTER JOIN old o ON c.scan_ts = o.scan_ts AND c.category = o.category AND c.name = o.name)
SELECT *, true AS rerun FROM ch WHERE status IS NOT NULL"""

RESOLVE_SOURCES_SQL = r"""
WITH lm AS (SELECT DISTINCT name FROM file_manifest WHERE category = 'production'
            AND scan_ts = (SELECT max(scan_ts) FROM file_manifest WHERE category = 'production')),
f AS (SELECT name, split_part(name, '.', 1) AS stem, lower(regexp_extract(name, '\.([^.]+)$', 1)) AS ext,
             length(name) - length(replace(name, '.', '')) AS dots FROM lm),
c AS (SELECT name, stem, CASE WHEN starts_with(stem, 'RX-') AND dots >= 2 THEN 'extended'
                              WHEN starts_with(stem, 'RX-') THEN 'machine' ELSE 'consolidated' END AS kind,
             CASE WHEN ext = 'csv' THEN 0 ELSE 1 END AS pref FROM f),
chosen AS (SELECT stem, kind, arg_min(name, (pref, name)) AS name FROM c GROUP BY stem, kind),
m AS (SELECT DISTINCT upper(regexp_replace(equipment, '^\s+|\s+$', '', 'g')) AS stem FROM equipment
      WHERE starts_with(upper(regexp_replace(equipment, '^\s+|\s+$', '', 'g')), 'RX-'))
SELECT stem, name, kind, 'found' AS status FROM chosen
UNION ALL
SELECT stem, NULL, 'machine', 'not_found' FROM m WHERE stem NOT IN (SELECT stem FROM chosen WHERE kind = 'machine')"""

SPLIT_BY_MACHINE_APPEND_SQL = r"""
WITH sb AS (
  SELECT upper(regexp_replace(resource, '^\s+|\s+$', '', 'g')) AS equipment, CAST(loaded_at AS DATE) AS batch_date,
         source_kind, prod_date, order_id, resource, product, qty_produced, qty_scrapped, qty_reworked, unit_factor,
         unit, compound, kg_per_100
  FROM production WHERE source_kind = 'consolidated'),
sb2 AS (SELECT * FROM sb WHERE equipment IS NOT NULL AND equipment <> ''),
firsts AS (SELECT equipment, min(batch_date) AS batch_date FROM sb2
           GROUP BY equipment, source_kind, prod_date, order_id, resource, product, qty_produced, qty_scrapped,
                    qty_reworked, unit_factor, unit, compound, kg_per_100),
newc AS (SELECT equipment, batch_date, count(*) AS new_rows FROM firsts GROUP BY ALL),
batches AS (SELECT equipment, batch_date, count(*) AS batch_rows FROM sb2 GROUP BY ALL)
SELECT b.equipment, b.batch_date, b.batch_rows, coalesce(n.new_rows, 0) AS new_rows,
       CAST(sum(coalesce(n.new_rows, 0)) OVER (PARTITION BY b.equipment ORDER BY b.batch_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_rows
FROM batches b LEFT JOIN newc n USING (equipment, batch_date)"""
