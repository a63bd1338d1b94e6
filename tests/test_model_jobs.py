"""Laws that the model jobs keep on the smallest tables; the models are trained once and shared."""

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from presswear import jobs
from presswear.functions.learned import Learned
from presswear.plans import features, models
from presswear.session import cut_lineage


@pytest.fixture(scope="module")
def quality(spark, small_dir):
    return {(r["model"], r["split"]): r for r in jobs.train_maintenance_models(spark, small_dir).collect()}


def test_training_quality(quality):
    assert {m for m, _ in quality} == {"linear", "tree", "forest", "boosted"} and len(quality) == 8
    assert all(r["mse"] >= 0 and r["rmse"] == pytest.approx(math.sqrt(r["mse"])) for r in quality.values())
    test = {m: r["r2"] for (m, split), r in quality.items() if split == "test"}
    assert max(test.values()) >= test["linear"] and min(test["tree"], test["forest"], test["boosted"]) > 0


def test_evaluation_agrees_with_training(spark, small_dir, quality):
    ranked = jobs.evaluate_models(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4] and [r["is_best"] for r in ranked] == [True, False, False, False]
    assert all(r["mse"] == pytest.approx(quality[r["model"], "test"]["mse"]) for r in ranked)


def test_residuals_and_bands_cover_the_test_rows(spark, small_dir, quality):
    found = {}
    for r in jobs.regression_residuals(spark, small_dir).collect():
        found.setdefault(r["model"], []).append(r["residual"])
    for model, errors in found.items():
        assert len(errors) == quality[model, "test"]["rows"]
        assert sum(e * e for e in errors) / len(errors) == pytest.approx(quality[model, "test"]["mse"])
    bands = jobs.forecast_band_confusion(spark, small_dir).groupBy("model").sum("count").collect()
    assert {r[0]: r[1] for r in bands} == {model: len(errors) for model, errors in found.items()}


def test_features_keep_machines_and_leave_the_label_out(spark, small_dir, quality):
    chosen = {r["column"]: r["reason"] for r in jobs.select_model_features(spark, small_dir).collect()}
    assert chosen["days_to_maintenance"] == "label" and chosen["interval_days"] == "excluded"
    machines = [reason for column, reason in chosen.items() if column.startswith("equipment_")]
    assert machines and set(machines) == {None} and chosen["bookings"] is None


def test_models_take_wear_that_changes_within_a_machine(spark):
    rows = spark.createDataFrame(
        [("A", 1, 0.1, 0.2, None, 3.0), ("A", 2, 0.1, 0.3, None, 3.0), ("B", 3, 0.5, None, None, None)],
        "equipment string, days_to_maintenance int, cyl_wear double, screw_wear double, cyl_rate double, kg_per_100 double")
    assert features.selected_features(rows) == ["kg_per_100", "screw_wear"]
    assert {r["column"] for r in features.select_model_features(rows).where("selected").collect()} == {"kg_per_100", "screw_wear"}


def test_stored_steps_read_only_the_columns_in_use(spark):
    stored = cut_lineage(spark.range(10).selectExpr("id", "id * 2 AS twice", "array(id) AS ids"))
    assert stored.inputFiles() and sorted(r["twice"] for r in stored.select("twice").collect()) == list(range(0, 20, 2))


def test_large_fleets_keep_machines_and_compounds(spark, small_dir):
    def enlarged(df):
        return df.crossJoin(spark.range(11)).withColumn("equipment", F.concat("equipment", F.lit("x"), "id")).drop("id")

    fleet = [enlarged(part(spark, small_dir)) for part in (jobs._bookings, jobs._snaps, jobs._events)]
    table = features.build_feature_table(*fleet, jobs._defaults(spark, small_dir)).cache()
    machines = {f"equipment_{r[0]}".replace("-", "_") for r in table.select("equipment").distinct().collect()}
    names = features.indicator_names(table)
    assert len(machines) > 50 and machines == {n for n in names if n.startswith("equipment_")}
    assert any(n.startswith("compound_") for n in names) and features.INDICATORS in features.selected_features(table)

    # Every indicator as a column of its own has the same profile.
    some = [names.index(min(machines)), *[i for i, n in enumerate(names) if n.startswith(("compound_", "unit_"))][:4]]
    values = vector_to_array(features.INDICATORS)
    wide = table.select("equipment", "days_to_maintenance", *[values[i].alias(f"at {i}") for i in some])
    for job in (features.profile_features, features.select_model_features):
        got = {r["column"]: r.asDict() for r in job(table.select("equipment", "days_to_maintenance", features.INDICATORS)).collect()}
        for row in job(wide).collect():
            same = got[names[int(row["column"][3:])] if row["column"].startswith("at ") else row["column"]]
            for key in set(same) - {"column"}:
                assert same[key] == (pytest.approx(row[key], abs=1e-9) if isinstance(row[key], float) else row[key])


def test_forecasts_and_importance(spark, small_dir, quality):
    forecast = jobs.model_forecast(spark, small_dir).collect()
    assert forecast and all(r["predicted_days"] >= 0 for r in forecast)
    assert jobs.sample_predictions(spark, small_dir).count() == 10
    assert {r["model"] for r in jobs.feature_importance(spark, small_dir).collect()} == {m for m, _ in quality}


def test_inputs_of_trees_do_not_grow_with_the_fleet(spark, small_dir, quality):
    store, table = jobs._trained(spark, small_dir)
    chosen = store.meta()["features"]
    assert features.INDICATORS in chosen  # the linear model takes each, trees take one number for all
    assert {store.model(m).stages[-1].numFeatures for m in ("tree", "forest", "boosted")} == {len(chosen)}
    assert store.model("linear").stages[-1].numFeatures == len(features.input_names(table, chosen)) > len(chosen)


def test_machines_have_trees_of_their_own(spark, small_dir, quality):
    rows = jobs.train_models_by_machine(spark, small_dir).collect()
    tested = sum(r["test_rows"] for r in rows)
    assert tested == quality["tree", "test"]["rows"]
    assert sum(r["fleet_mse"] * r["test_rows"] for r in rows) / tested == pytest.approx(quality["tree", "test"]["mse"])
    spread = quality["tree", "test"]["mse"] / (1 - quality["tree", "test"]["r2"])
    assert sum(r["own_mse"] * r["test_rows"] for r in rows if r["train_rows"]) / tested < spread
    assert all(r["own_is_better"] == (r["own_mse"] < r["fleet_mse"]) for r in rows if r["train_rows"])


def test_new_deliveries_are_scored_by_the_stored_model(spark, small_dir, quality):
    scored = jobs.score_new_deliveries(spark, small_dir).cache()
    bookings = jobs.ingest_booking_files(spark, small_dir).cache()
    assert scored.count() == bookings.select("equipment", "prod_date").distinct().count() > 0
    assert scored.where("predicted_days < 0 OR due_date != date_add(prod_date, predicted_days)").count() == 0

    # Alone with an unknown machine of the same bookings, a machine gets the same forecasts.
    store, trained = jobs._trained(spark, small_dir)
    name = scored.where("known_machine").agg(F.min("equipment")).first()[0]
    own = bookings.where(F.col("equipment") == name)
    rows = features.build_feature_table(
        own.union(own.withColumn("equipment", F.lit("RX-UNKNOWN")).select(own.columns)), jobs.ingest_survey_files(spark, small_dir),
        jobs._events(spark, small_dir), jobs._defaults(spark, small_dir), keep=Learned(store.learned(spark)), labelled=False)
    again = models.score_days(store.model(jobs._best_model_name(spark, small_dir)), rows, store.meta()["features"], trained).cache()
    assert again.where("known_machine").exceptAll(scored).count() == 0
    assert again.where("known_machine").count() == again.where("equipment = 'RX-UNKNOWN' AND NOT known_machine").count() > 0
