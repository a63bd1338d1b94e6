"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the raw tables it needs with their declared schemas, runs the operators and
returns a DataFrame with the documented columns. Parameters that a plant would change
(reporting date, period, k) are keyword arguments with the plant's defaults.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswear.functions.learned import Keep, Learned, as_is
from presswear.operators import cleaning, cycles, lives, profiling, reports, state, windows
from presswear.plans import features, group_trees, learners, models, prescription, runs, tracking
from presswear.session import checkpoint_dir, cut_lineage
from presswear.sources import deliveries, sinks, storage, workbooks
from presswear.sources.tables import read_table

AS_OF = "2025-01-01"
# raised whenever cleaning gives other bookings for the same raw table
BOOKINGS_FORMAT = 1
SNAPSHOT_COLUMNS = ["equipment", "source_file", "snapshot_ts", "row_in_sheet", "last_swap", "prev_swap",
                    "days_in_operation", "cyl_max", "cyl_min", "screw_max", "screw_min", "cyl_amplitude",
                    "screw_amplitude"]


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _shared_path(spark: SparkSession, data_dir: str, kind: str, names: list[str]) -> str:
    """Where to keep what is derived from the named tables: it changes when one of them does."""
    ident = [data_dir]
    for name in names:
        path = os.path.join(data_dir, f"{name}.parquet")
        if storage.exists(spark, path):
            ident.append(f"{name}:{storage.stamp(spark, path)}")
    return os.path.join(checkpoint_dir(spark), kind, hashlib.sha1("|".join(ident).encode()).hexdigest()[:16])


def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified booking table, cleaned once for each state of the raw table and then read as stored.

    Without a shared checkpoint folder there is nowhere to keep it, and every job cleans the raw table.
    """
    if not spark.conf.get("spark.checkpoint.dir", None):
        return cleaning.ingest_production(_raw(spark, data_dir, "production"))
    path = _shared_path(spark, data_dir, f"presswear-bookings-{BOOKINGS_FORMAT}", ["production"])
    if not storage.exists(spark, path):
        written = f"{path}.tmp-{uuid.uuid4().hex}"
        cleaning.ingest_production(_raw(spark, data_dir, "production")).write.parquet(written)
        storage.publish(spark, written, path)
    return spark.read.parquet(path)


def _snaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_snapshots(_raw(spark, data_dir, "snapshots"))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycles.latest_snapshot(_snaps(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_preventives(_raw(spark, data_dir, "preventives"))


def _defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_swap_defaults(_raw(spark, data_dir, "swap_defaults"))


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.maintenance_state(_snaps(spark, data_dir), _defaults(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str, bookings: DataFrame | None = None,
              st: DataFrame | None = None) -> DataFrame:
    bookings = bookings if bookings is not None else _bookings(spark, data_dir)
    st = st if st is not None else _state(spark, data_dir)
    return state.label_days_to_maintenance(bookings, st)


def _booking_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _state(spark, data_dir)
    return state.booking_wear_features(_labelled(spark, data_dir, st=st), state.machine_wear_measures(st))


# --- cleaning ------------------------------------------------------------------------

def _stored_bookings(bookings: DataFrame, path: str) -> DataFrame:
    """Write the booking table partitioned by machine and read it back with the same types."""
    cleaning.write_bookings(bookings, path)
    stored = bookings.sparkSession.read.schema(bookings.schema).parquet(path)
    # A partition's name can't be the empty text; it reads back as null, which no booking has.
    return stored.withColumn("equipment", F.coalesce("equipment", F.lit(""))).select(*cleaning.BOOKING_COLUMNS)


def ingest_production(spark: SparkSession, data_dir: str, start: str | None = None,
                      end: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Unified booking table, written to ``out_dir`` partitioned by machine, next to the quarantined rows
    and the per-machine ingest report. Without ``out_dir`` that is a new folder in the shared checkpoint
    location, if the session has one."""
    raw = _raw(spark, data_dir, "production")
    bookings = cleaning.ingest_production(raw, start, end)
    out_dir = out_dir or _own_folder(spark, "ingest")
    if out_dir:
        cleaning.quarantine_bookings(raw).write.parquet(os.path.join(out_dir, "quarantine"))
        stored = _stored_bookings(bookings, os.path.join(out_dir, "bookings"))
        cleaning.ingest_report(raw, None if start or end else stored).write.parquet(os.path.join(out_dir, "report"))
        return stored
    return bookings


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _own_folder(spark: SparkSession, name: str) -> str | None:
    """A new folder for what a job writes, or none in a session without a shared checkpoint location."""
    return _new_folder(spark, name) if spark.conf.get("spark.checkpoint.dir", None) else None


def ingest_booking_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The unified booking table of all delivered CSV files and inbox workbooks.

    ``out_dir`` (a new folder in the shared checkpoint location if not given) receives the decoded
    ``records``, the ``files`` with their rows, columns or error, the ``quarantine`` of rows without machine
    or valid date, and the ``bookings`` partitioned by machine.
    """
    out = out_dir or _new_folder(spark, "booking-files")
    deliveries.read_booking_files(_raw(spark, data_dir, "raw_files")).write.parquet(f"{out}/records")
    records = spark.read.schema(workbooks.RECORDS).parquet(f"{out}/records")
    workbooks.file_status(records).write.parquet(f"{out}/files")
    raw = deliveries.delivered_bookings(records)
    cleaning.quarantine_bookings(raw).write.parquet(f"{out}/quarantine")
    bookings = cleaning.ingest_production(raw)
    return _stored_bookings(bookings, f"{out}/bookings")


def ingest_survey_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed machine snapshots of all delivered wear-survey workbooks.

    ``out_dir`` (a new folder in the shared checkpoint location if not given) receives the decoded ``records``
    and the ``files`` with the rows read, rows kept and unparsable dates, or the error.
    """
    out = out_dir or _new_folder(spark, "survey-files")
    deliveries.read_survey_files(_raw(spark, data_dir, "raw_files")).write.parquet(f"{out}/records")
    records = spark.read.schema(workbooks.RECORDS).parquet(f"{out}/records")
    raw = deliveries.delivered_snapshots(records)
    files = records.where("row_in_file IS NULL").select(
        F.substring_index("path", "/", -1).alias("source_file"), F.col("modified").alias("snapshot_ts"), "error")
    files.join(cleaning.snapshot_read_report(raw), ["source_file", "snapshot_ts"], "left").write.parquet(f"{out}/files")
    return cleaning.clean_snapshots(raw).select(*SNAPSHOT_COLUMNS)


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of every row of all delivered workbooks, and one row per workbook with its size or error."""
    files = _raw(spark, data_dir, "raw_files").where(F.lower("path").endswith(".xlsx"))
    return workbooks.decode_files(files)


def quarantine_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw booking rows that cannot be ingested, with the reason (missing machine, unparsable date)."""
    return cleaning.quarantine_bookings(_raw(spark, data_dir, "production"))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: raw rows, quarantined, exact repeats, duplicate-key rows dropped, bookings kept."""
    return cleaning.ingest_report(_raw(spark, data_dir, "production")).select(
        "equipment", "raw_rows", "quarantined", "repeated_rows", "distinct_rows", "bookings", "duplicate_key_rows")


def clean_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed survey rows; ``out_dir`` gets the rows read, rows kept and unparsable dates of each workbook."""
    raw = _raw(spark, data_dir, "snapshots")
    out_dir = out_dir or _own_folder(spark, "survey-report")
    if out_dir:
        cleaning.snapshot_read_report(raw).write.parquet(out_dir)
    return cleaning.clean_snapshots(raw).select(*SNAPSHOT_COLUMNS)


def clean_preventives(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_preventives(_raw(spark, data_dir, "preventives"))


def conform_equipment_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.conform_equipment_master(_raw(spark, data_dir, "equipment"))


def conform_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.conform_extended(_raw(spark, data_dir, "production"))


def parse_production_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_production_dates(_raw(spark, data_dir, "production"))


def count_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.count_repeated_rows(_raw(spark, data_dir, "production"))


def impute_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.impute_bookings(_bookings(spark, data_dir)).drop("source_kind")


def filter_period(spark: SparkSession, data_dir: str, start: str | None = "2023-01-01",
                  end: str | None = "2023-12-31", equipment: str | None = None,
                  compound: str | None = None) -> DataFrame:
    return cleaning.filter_period(_bookings(spark, data_dir), start, end, equipment, compound).drop("source_kind")


def drop_incomplete_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(_bookings(spark, data_dir)).drop("source_kind")


# --- windows and prescription ---------------------------------------------------------

def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir).select(
        "equipment", "source_file", "snapshot_ts", "row_in_sheet", "last_swap", "prev_swap", "days_in_operation",
        "cyl_max", "cyl_min", "screw_max", "screw_min", "cyl_amplitude", "screw_amplitude", "snapshots")


def maintenance_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycles.maintenance_cycles(_latest(spark, data_dir), _bookings(spark, data_dir))


def assign_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings = _bookings(spark, data_dir)
    windows = cycles.maintenance_cycles(_latest(spark, data_dir), bookings)
    return cycles.assign_cycles(bookings, windows).select(
        "equipment", "cycle", "prod_date", "order_id", "product", "qty_produced")


def cycle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    days = cycles.booking_days(_bookings(spark, data_dir))
    return cycles.cycle_totals_from_days(cycles.maintenance_cycles(_latest(spark, data_dir), days), days)


def idle_days(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return cycles.idle_days(_latest(spark, data_dir), _bookings(spark, data_dir), as_of)


def baseline_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return prescription.baseline_interval(_snaps(spark, data_dir))


def wear_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = _snaps(spark, data_dir)
    return prescription.wear_factor(snaps, cycles.latest_snapshot(snaps))


def mass_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = _latest(spark, data_dir)
    days = cycles.booking_days(_bookings(spark, data_dir))
    totals = cycles.cycle_totals_from_days(cycles.maintenance_cycles(latest, days), days)
    return prescription.mass_factor(latest, totals)


def prescribe_maintenance(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Prescriptions. Each run is written as a new version folder in ``out_dir`` plus a CSV export with
    dd/MM/yyyy dates and empty nulls; without ``out_dir`` into the shared checkpoint location, if there is one."""
    out_dir = out_dir or _own_folder(spark, "prescriptions")
    rx = prescription.prescribe_maintenance(_snaps(spark, data_dir), _bookings(spark, data_dir), as_of)
    if out_dir:
        version = sinks.write_versioned(rx, out_dir, label=f"as_of-{as_of}")
        sinks.export_csv(spark.read.parquet(os.path.join(version, "data")), os.path.join(version, "csv"))
        return spark.read.parquet(os.path.join(version, "data"))
    return rx


# --- maintenance state and booking features --------------------------------------------

KEY = ["equipment", "prod_date", "order_id", "product", "qty_produced"]


def backtest_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prescription as it would have been at every past survey, beside the swap that followed."""
    return prescription.backtest_prescriptions(_snaps(spark, data_dir), _bookings(spark, data_dir))


def part_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lives.part_lifetimes(_snaps(spark, data_dir), _bookings(spark, data_dir))


def part_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return lives.part_survival(part_lifetimes(spark, data_dir))


def maintenance_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _state(spark, data_dir)


def label_days_to_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).select(*KEY, "days_to_maintenance")


def machine_wear_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.machine_wear_measures(_state(spark, data_dir))


def wear_limit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each machine's cylinder and screw reach their critical wear, so that parts can be ordered in time."""
    return state.wear_limit_forecast(_latest(spark, data_dir))


def booking_wear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _booking_wear(spark, data_dir).select(
        *KEY, "cyl_wear", "screw_wear", "cyl_amplitude", "screw_amplitude", "cyl_rate", "screw_rate",
        "wear_index", "wear_per_1000")


def days_since_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _state(spark, data_dir)
    return state.days_since_swaps(_labelled(spark, data_dir, st=st), st).select(
        *KEY, "days_since_last_swap", "days_since_prev_swap")


def preventive_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.preventive_gap_stats(_events(spark, data_dir))


def preventive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = state.preventive_gap_stats(_events(spark, data_dir))
    return state.preventive_features(_labelled(spark, data_dir), stats).select(
        *KEY, "event_count", "days_since_preventive", "last_gap", "mean_gap", "gap_std", "trend")


def next_scheduled_preventive(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return state.next_scheduled_preventive(_events(spark, data_dir), as_of)


# --- running windows -------------------------------------------------------------------

def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.running_totals(_bookings(spark, data_dir)).select(
        *KEY, "cum_produced", "cum_scrapped", "cum_reworked", "cum_kg_per_100")


def running_quality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.running_quality_rates(windows.running_totals(_bookings(spark, data_dir)))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.daily_rollup(windows.running_totals(_bookings(spark, data_dir)))


def countdown_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.countdown_daily(_bookings(spark, data_dir), _defaults(spark, data_dir))


def countdown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.countdown_totals(windows.countdown_daily(_bookings(spark, data_dir), _defaults(spark, data_dir)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.calendar_features(_bookings(spark, data_dir)).select(
        *KEY, "day_index", "month", "weekday", "day_of_year")


# --- report tables ---------------------------------------------------------------------

def _rx_components(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                   bookings: DataFrame | None = None) -> DataFrame:
    bookings = bookings if bookings is not None else _bookings(spark, data_dir)
    return prescription.prescription_components(_snaps(spark, data_dir), bookings, as_of)


def equipment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.equipment_stats(_booking_wear(spark, data_dir), _state(spark, data_dir)).select(
        "equipment", "produced_sum", "produced_mean", "produced_max", "bookings", "scrapped_sum", "reworked_sum",
        "mass_rate_sum", "mass_rate_mean", "label_mean", "label_min", "label_max", "wear_index_mean", "swap_date",
        "interval_days", "scrap_pct")


def fleet_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings = _bookings(spark, data_dir)
    daily = windows.daily_rollup(windows.running_totals(bookings))
    return reports.fleet_comparison(daily, _labelled(spark, data_dir, bookings=bookings)).select(
        "equipment", "produced", "scrapped", "label_mean", "scrap_pct", "fleet_label_mean", "fleet_scrap_pct")


def _consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compound_consumption(cleaning.drop_incomplete(_bookings(spark, data_dir)))


def compound_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return _consumption(spark, data_dir)


def compound_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compound_matrix(_consumption(spark, data_dir))


def compound_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compound_summary(_bookings(spark, data_dir))


def monthly_production(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    return reports.monthly_production(_bookings(spark, data_dir), _latest(spark, data_dir), n)


def production_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.production_overview(_bookings(spark, data_dir))


def monthly_compound_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_compound_share(_bookings(spark, data_dir))


def _events_report(spark: SparkSession, data_dir: str, bookings: DataFrame) -> DataFrame:
    return reports.maintenance_events(_events(spark, data_dir), _latest(spark, data_dir), bookings)


def maintenance_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events_report(spark, data_dir, _bookings(spark, data_dir))


def monthly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings = _bookings(spark, data_dir)
    return reports.monthly_timeline(reports.monthly_compound_share(bookings),
                                    _events_report(spark, data_dir, bookings), bookings)


def monthly_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings = _bookings(spark, data_dir)
    return reports.monthly_highlights(reports.monthly_compound_share(bookings), bookings)


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quality_flags(reports.compound_summary(_bookings(spark, data_dir)))


def consumption_by_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    master = cleaning.conform_equipment_master(_raw(spark, data_dir, "equipment"))
    return reports.consumption_by_attributes(_bookings(spark, data_dir), master)


def compare_rubber_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compare_rubber_use(_bookings(spark, data_dir))


def wear_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wear_profile(_latest(spark, data_dir))


def equipment_dossier(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    bookings = _bookings(spark, data_dir)
    latest = _latest(spark, data_dir)
    days = cycles.booking_days(bookings)
    totals = cycles.cycle_totals_from_days(cycles.maintenance_cycles(latest, days), days)
    rx = prescription.prescribe_maintenance(_snaps(spark, data_dir), bookings, as_of)
    return reports.equipment_dossier(latest, rx, cycles.idle_days(latest, days, as_of), totals, days)


def consolidated_forecast(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    bookings = _bookings(spark, data_dir)
    st = _state(spark, data_dir)
    machines = _labelled(spark, data_dir, bookings=bookings, st=st).select("equipment").distinct()
    nxt = state.next_scheduled_preventive(_events(spark, data_dir), as_of)
    rx = prescription.prescribe_maintenance(_snaps(spark, data_dir), bookings, as_of)
    return reports.consolidated_forecast(machines, bookings, st, nxt, rx, as_of)


def explain_prescription(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return reports.explain_prescription(_rx_components(spark, data_dir, as_of))


def maintenance_queue(spark: SparkSession, data_dir: str, k: int = 5, as_of: str = AS_OF) -> DataFrame:
    return reports.maintenance_queue(prescribe_maintenance(spark, data_dir, as_of), k)


def top_current_compounds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    bookings = _bookings(spark, data_dir)
    return reports.top_current_compounds(bookings, cycles.maintenance_cycles(_latest(spark, data_dir), bookings), k)


def historical_forecast(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return reports.historical_forecast(_state(spark, data_dir), as_of)


def compare_forecasts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    rx = prescribe_maintenance(spark, data_dir, as_of)
    nxt = state.next_scheduled_preventive(_events(spark, data_dir), as_of)
    return reports.compare_forecasts(rx, nxt, reports.historical_forecast(_state(spark, data_dir), as_of))


def format_report_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.format_report_numbers(reports.production_overview(_bookings(spark, data_dir)))


# --- profiling -------------------------------------------------------------------------

def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(_bookings(spark, data_dir))


def describe_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_by_machine(_bookings(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_columns(_raw(spark, data_dir, "production"))


def value_counts(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return profiling.value_counts(_bookings(spark, data_dir), k=k)


def histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return profiling.histogram(_bookings(spark, data_dir), bins=bins)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(_bookings(spark, data_dir))


def cumulative_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cumulative_distribution(_bookings(spark, data_dir))


def outlier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.outlier_columns(_bookings(spark, data_dir))


def imbalanced_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.imbalanced_columns(_bookings(spark, data_dir))


def _correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(_booking_wear(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _correlations(spark, data_dir)


def target_correlations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return profiling.target_correlations(_correlations(spark, data_dir), k=k)


def top_correlated_pairs(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return profiling.top_correlated_pairs(_correlations(spark, data_dir), k=k)


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.linear_trend(_bookings(spark, data_dir))


def quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quantile_bands(_bookings(spark, data_dir))


def horizon_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.horizon_distribution(_labelled(spark, data_dir))


def keep_frequent_groups(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return profiling.keep_frequent_groups(_bookings(spark, data_dir), n=n).select(
        "equipment", "prod_date", "order_id", "product", "qty_produced", "compound", "kg_per_100")


# --- feature table and encodings ---------------------------------------------------------

def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.one_hot_levels(_bookings(spark, data_dir))


def sanitize_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe names of all dummies. Names that collide are flagged, and an error is logged."""
    names = features.sanitize_feature_names(features.one_hot_levels(_bookings(spark, data_dir)))
    features.report_collisions(names)
    return names


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.scale_features(windows.daily_rollup(windows.running_totals(_bookings(spark, data_dir))))


def _feature_table(spark: SparkSession, data_dir: str, keep: Keep = as_is) -> DataFrame:
    return features.build_feature_table(_bookings(spark, data_dir), _snaps(spark, data_dir),
                                        _events(spark, data_dir), _defaults(spark, data_dir), keep=keep)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_table(spark, data_dir)


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.select_model_features(_feature_table(spark, data_dir))


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.profile_features(_feature_table(spark, data_dir))


# --- models ----------------------------------------------------------------------------

MODEL_INPUTS = ["production", "snapshots", "preventives", "swap_defaults"]


def _store_path(spark: SparkSession, data_dir: str) -> str:
    return _shared_path(spark, data_dir, f"presswear-models-{models.STORE_FORMAT}", MODEL_INPUTS)


def _trained(spark: SparkSession, data_dir: str) -> tuple[models.ModelStore, DataFrame]:
    """A model store for the inputs (trained now if not stored yet) and its stored feature table."""
    store = models.ModelStore(spark, _store_path(spark, data_dir))
    if not store.exists():
        learned = Learned()
        ft = cut_lineage(_feature_table(spark, data_dir, learned))
        models.train_and_store(ft, features.selected_features(ft), store.path, learned=learned.tables)
    return store, store.features(spark)


def train_maintenance_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test and training quality of the four regressors; the run is added to the run history."""
    record_training_run(spark, data_dir)
    store, _ = _trained(spark, data_dir)
    return store.metrics(spark).select("model", "split", "r2", "mse", "mae", "rmse", "rows")


def record_training_run(spark: SparkSession, data_dir: str, run_id: str = "run_current",
                        run_ts: str = "2025-01-01 00:00:00", history_path: str | None = None) -> DataFrame:
    """Train the models, add the run and its best model to the run history and return the grown history.

    New runs are appended to ``history_path`` (in the shared checkpoint location if not given), and a
    ``run_id`` that the history already has is not added again.
    """
    path = history_path or _shared_path(spark, data_dir, "presswear-runs", ["run_history", *MODEL_INPUTS])
    store, _ = _trained(spark, data_dir)
    test = store.metrics(spark).where(F.col("split") == "test").select("model", "mse", "r2").collect()
    record = runs.training_record(spark, test, _best_model_name(spark, data_dir), run_id, run_ts)
    history = _raw(spark, data_dir, "run_history")
    runs.append_run_records(record.join(history.select("run_id"), "run_id", "left_anti").select(*record.columns), path)
    if storage.exists(spark, path):
        history = history.unionByName(spark.read.schema(history.schema).parquet(path))
    return runs.flatten_run_history(history)


def _test_scores(spark: SparkSession, data_dir: str) -> tuple[models.ModelStore, DataFrame]:
    store, ft = _trained(spark, data_dir)
    test = models.stored_test_rows(store, ft)
    return store, models.score(store.models(), test, models.KEYS + [models.LABEL])


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored models ranked on the held-out rows; the best one is recorded in the run history."""
    record_training_run(spark, data_dir)
    _, scored = _test_scores(spark, data_dir)
    return models.evaluate_models(models.regression_metrics(scored, ["model"]))


def _best_model_name(spark: SparkSession, data_dir: str) -> str:
    """Best model by the held-out metrics recorded when the store was trained."""
    store, _ = _trained(spark, data_dir)
    test = store.metrics(spark).where(F.col("split") == "test")
    return models.evaluate_models(test).where("is_best").first()["model"]


def feature_importance(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    store, ft = _trained(spark, data_dir)
    return models.feature_importance(store.models(), features.input_names(ft, store.meta()["features"]), spark, k)


def model_forecast(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    store, ft = _trained(spark, data_dir)
    best = _best_model_name(spark, data_dir)
    return models.model_forecast(store.model(best), ft, store.meta()["features"], as_of)


def score_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to maintenance for every machine and day of the delivered booking files, by the best stored model.

    The model isn't trained again: gaps, dates and categories of the new data are treated as they were in
    training, also those of machines that the model has never seen.
    """
    store, trained = _trained(spark, data_dir)
    rows = features.build_feature_table(
        ingest_booking_files(spark, data_dir), ingest_survey_files(spark, data_dir), _events(spark, data_dir),
        _defaults(spark, data_dir), keep=Learned(store.learned(spark)), labelled=False)
    return models.score_days(store.model(_best_model_name(spark, data_dir)), rows, store.meta()["features"], trained)


def train_models_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a tree fitted on a machine's own days forecasts them better than the fleet's tree does."""
    store, ft = _trained(spark, data_dir)
    return group_trees.compare_machine_models(ft, store.split(spark), store.meta()["features"], store.model("tree"))


def sample_predictions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    _, scored = _test_scores(spark, data_dir)
    best = _best_model_name(spark, data_dir)
    return models.sample_predictions(scored.where(F.col("model") == best), n)


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = _test_scores(spark, data_dir)
    return models.residuals(scored)


def forecast_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model's forecast falls into the right horizon band on the held-out rows."""
    _, scored = _test_scores(spark, data_dir)
    return models.band_confusion(scored)


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = cut_lineage(_feature_table(spark, data_dir))
    chosen = features.selected_features(ft)
    return models.design_matrix(ft, chosen).select(*models.KEYS, models.LABEL, *models.model_inputs(chosen))


def cross_validate_models(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    est = {n: e for n, e in models.regressors().items() if n in ("tree", "forest", "boosted")}
    return models.cross_validate(est, _model_rows(spark, data_dir), k)


def _tuning(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    rows = _model_rows(spark, data_dir)
    train = models.split_train_test(rows).where(F.col("split") == "train").drop("split")
    return models.tune(train, **kwargs)


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tuning(spark, data_dir).select("model", "search", "params", "mean_mse", "rank")


def tuning_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest grid's cross-validated surface (only the forest grid is searched)."""
    return models.tuning_surface(_tuning(spark, data_dir, model_names=("forest",), searches=("grid",)))


# --- run history and input tracking -------------------------------------------------------

def flatten_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.flatten_run_history(_raw(spark, data_dir, "run_history"))


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.best_runs(runs.flatten_run_history(_raw(spark, data_dir, "run_history")))


def compare_runs(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return runs.compare_runs(_raw(spark, data_dir, "run_history"), n)


def detect_input_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Files that changed between scans. On a change the bookings are cleaned again; once that has succeeded,
    the newest scan is stored in ``out_dir`` as the one that later scans are compared with."""
    manifest = _raw(spark, data_dir, "file_manifest")
    changes = tracking.detect_input_changes(manifest)
    out_dir = out_dir or _own_folder(spark, "manifest")
    if out_dir and tracking.rerun_needed(changes):
        _bookings(spark, data_dir)  # an error here leaves the old manifest in place
        newest = manifest.agg(F.max("scan_ts").alias("scan_ts"))
        tracking.commit_manifest(manifest.join(F.broadcast(newest), "scan_ts"), out_dir, True)
    return changes


def resolve_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.resolve_sources(_raw(spark, data_dir, "file_manifest"), _raw(spark, data_dir, "equipment"))


def build_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of all delivered files with their content hash, the change detector's input."""
    return tracking.build_file_manifest(_raw(spark, data_dir, "raw_files"))


def split_by_machine_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per machine and delivery; the distinct rows go to ``out_dir``, one partition for each machine."""
    raw = _raw(spark, data_dir, "production")
    out_dir = out_dir or _own_folder(spark, "machines")
    if out_dir:
        rows = tracking.stored_rows(raw)
        rows.drop(*tracking.STORE_DROP, "batch_date").distinct().repartitionByRange(
            "equipment", "prod_date", "order_id").write.partitionBy("equipment").parquet(out_dir)
    return tracking.split_by_machine_append(raw)


# --- further learners ----------------------------------------------------------------------

def fit_regularized_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.fit_regularized_regressions(_bookings(spark, data_dir))


def fit_kernel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.fit_kernel_regression(_booking_wear(spark, data_dir))


def classify_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.classify_products(profiling.keep_frequent_groups(_bookings(spark, data_dir)))


def _horizon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = profiling.horizon_labels(_booking_wear(spark, data_dir))
    return learners.horizon_forest(rows).cache()


def classify_horizon_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.confusion_report(_horizon_scores(spark, data_dir))


def horizon_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.roc_curve(_horizon_scores(spark, data_dir))


def monthly_component_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    bookings = _bookings(spark, data_dir)
    share = reports.monthly_compound_share(bookings)
    events = _events_report(spark, data_dir, bookings)
    return reports.monthly_component_report(
        reports.production_overview(bookings), reports.compound_summary(bookings), events,
        reports.monthly_timeline(share, events, bookings),
        reports.explain_prescription(prescription.prescription_components(_snaps(spark, data_dir), bookings, as_of)))
