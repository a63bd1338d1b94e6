"""Idempotent storage and model building blocks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from presswear.plans import models, tracking


def test_machine_store_append_is_idempotent(spark, tmp_path):
    rows = [("RX-1", "2024-01-01", 1, None), ("RX-1", "2024-01-01", 1, None), ("RX-2", None, 2, 3.0)]
    batch = spark.createDataFrame(rows, "equipment string, prod_date string, order_id int, qty double")
    store = tracking.MachineStore(spark, str(tmp_path / "store"))
    first = {r["equipment"]: r for r in store.append(batch).collect()}
    assert first["RX-1"]["new_rows"] == 1 and first["RX-1"]["batch_rows"] == 2
    again = {r["equipment"]: r for r in store.append(batch).collect()}
    assert again["RX-1"]["new_rows"] == 0 and again["RX-2"]["new_rows"] == 0
    assert again["RX-1"]["total_rows"] == 1 and again["RX-2"]["total_rows"] == 1


def test_split_is_reproducible_and_independent_of_partitioning(spark):
    df = spark.range(5000).select(F.lit("RX-1").alias("equipment"),
                                  F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int")).alias("prod_date"))
    a = models.split_train_test(df).where("split = 'test'").select("prod_date")
    b = models.split_train_test(df.repartition(7)).where("split = 'test'").select("prod_date")
    assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0
    share = a.count() / 5000
    assert 0.17 < share < 0.23


def test_folds_are_balanced(spark):
    df = spark.range(1003).select(F.concat(F.lit("RX-"), (F.col("id") % 3).cast("string")).alias("equipment"),
                                  F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int")).alias("prod_date"))
    sizes = [r["count"] for r in models.assign_folds(df, 5).groupBy("fold").count().collect()]
    assert sorted(sizes) == [200, 200, 201, 201, 201]


def test_linear_model_recovers_planted_coefficients(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    df = spark.range(2000).select((F.col("id") % 97).cast("double").alias("a"),
                                  (F.col("id") % 31).cast("double").alias("b"))
    df = df.withColumn("y", 3.0 * F.col("a") - 2.0 * F.col("b") + 7.0)
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    m = LinearRegression(labelCol="y", solver="normal").fit(data)
    assert m.coefficients[0] == pytest.approx(3.0, abs=1e-6) and m.coefficients[1] == pytest.approx(-2.0, abs=1e-6)
    assert m.intercept == pytest.approx(7.0, abs=1e-5)


def test_regression_metrics_match_definition(spark):
    df = spark.createDataFrame([("m", 1.0, 2.0), ("m", 3.0, 3.0), ("m", 5.0, 4.0)],
                               "model string, days_to_maintenance double, prediction double")
    r = models.regression_metrics(df, ["model"]).first()
    assert r["mse"] == pytest.approx(2 / 3) and r["mae"] == pytest.approx(2 / 3)
    assert r["r2"] == pytest.approx(1 - 2 / 8) and r["rmse"] == pytest.approx((2 / 3) ** 0.5)


def test_prescription_versions_and_csv_export(spark, small_dir, tmp_path):
    import glob

    from presswear import jobs
    out = str(tmp_path / "rx")
    first = jobs.prescribe_maintenance(spark, small_dir, out_dir=out)
    second = jobs.prescribe_maintenance(spark, small_dir, out_dir=out)
    assert first.count() == second.count() > 0
    versions = sorted(glob.glob(out + "/version=*"))
    assert len(versions) == 2
    lines = open(glob.glob(versions[0] + "/csv/*.csv")[0]).read().splitlines()
    assert lines[0].startswith("equipment,last_swap")
    dated = [line.split(",")[1] for line in lines[1:] if line.split(",")[1]]
    assert all(len(d) == 10 and d[2] == "/" and d[5] == "/" for d in dated)


def test_ingest_writes_partitioned_table(spark, small_dir, tmp_path):
    import os

    from presswear import jobs
    out = str(tmp_path / "ingest")
    stored = jobs.ingest_production(spark, small_dir, out_dir=out)
    assert stored.count() == jobs.ingest_production(spark, small_dir).count()
    assert any(p.startswith("equipment=") for p in os.listdir(os.path.join(out, "bookings")))


def test_booking_table_has_few_files_and_spreads_a_busy_machine(spark, tmp_path):
    import glob

    from presswear.operators import cleaning
    day = F.date_add(F.lit(dt.date(2015, 1, 1)), (F.col("id") % 3000).cast("int"))
    machine = F.when(F.col("id") % 2 == 0, "RX-BUSY").otherwise(F.concat(F.lit("RX-"), F.col("id") % 7))
    rows = spark.range(20000).select(machine.alias("equipment"), day.alias("prod_date"), F.col("id").alias("order_id"))
    cleaning.write_bookings(rows, str(tmp_path / "bookings"))
    files = {m: len(glob.glob(f"{tmp_path}/bookings/equipment={m}/*.parquet")) for m in ("RX-BUSY", *[f"RX-{i}" for i in range(7)])}
    assert sum(files.values()) <= len(files) + 8 and spark.read.parquet(str(tmp_path / "bookings")).count() == 20000


def test_ingest_stores_redelivered_rows_once(spark, small_dir, tmp_path):
    from presswear.sources.tables import read_table
    from presswear.streaming import ingest
    store, batch = f"file://{tmp_path}/store", read_table(spark, small_dir, "production").limit(300).cache()
    distinct = batch.distinct().count()
    ingest.process_batch(batch, 0, store)
    # A run that stopped after storing batch 1 and before logging it, then a replay of that batch.
    ingest.store_batch(spark.createDataFrame([], batch.schema).withColumn("equipment", F.lit("RX-1")), f"{store}/rows", 1, ["equipment"])
    ingest.process_batch(batch, 1, store)
    log = {r["batch_id"]: r["new_rows"] for r in ingest.batch_log(spark, store).collect()}
    assert log == {0: distinct, 1: 0}
    assert ingest.stored_raw(spark, store).count() == distinct
