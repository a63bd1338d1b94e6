"""Laws and least quality of the further learners on the smallest tables."""

import pytest

from presswear import jobs


def test_penalties_move_the_mass_regression_little(spark, small_dir):
    rows = jobs.fit_regularized_regressions(spark, small_dir).collect()
    found = {m: {r["term"]: r["coefficient"] for r in rows if r["model"] == m} for m in ("linear", "ridge", "lasso")}
    assert len(rows) == 12 and all(r["test_r2"] >= 0.5 for r in rows if r["model"] == "linear")
    assert found["ridge"] == pytest.approx(found["linear"], rel=0.01)
    assert any(value for term, value in found["lasso"].items() if term != "intercept")


def test_rbf_kernel_keeps_up_with_the_linear_one(spark, small_dir):
    r2 = {r["kernel"]: r["r2"] for r in jobs.fit_kernel_regression(spark, small_dir).collect()}
    assert set(r2) == {"rbf", "linear", "polynomial"} and r2["rbf"] >= r2["linear"] - 0.05


@pytest.mark.parametrize("job, stored", [
    (jobs.fit_regularized_regressions, {"mass_kg", "features", "split"})])
def test_regressions_store_only_what_they_read_again(spark, small_dir, monkeypatch, job, stored):
    frame, persisted = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: persisted.append(set(self.columns)) or persist(self, *level))
    job(spark, small_dir)
    assert persisted == [stored]


def test_horizon_bands(spark, small_dir):
    cells = jobs.classify_horizon_bands(spark, small_dir).collect()
    rows = sum(c["count"] for c in cells)
    for band in ("short", "medium", "long"):
        own = [c for c in cells if c["actual"] == band]
        assert len(own) == 3 and {c["support"] for c in own} == {sum(c["count"] for c in own)}
        hit = next(c["count"] for c in own if c["predicted"] == band)
        assert own[0]["recall"] == pytest.approx(hit / own[0]["support"] if own[0]["support"] else 0)
    assert cells[0]["accuracy"] > max(c["support"] for c in cells) / rows


def test_roc_curve_rises(spark, small_dir):
    points = sorted(jobs.horizon_roc(spark, small_dir).collect(), key=lambda p: -p["threshold"])
    for before, after in zip(points, points[1:]):
        assert before["tpr"] <= after["tpr"] and before["fpr"] <= after["fpr"]
    area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(points, points[1:]))
    assert (points[0]["tpr"], points[-1]["tpr"], points[-1]["fpr"]) == (0, 1, 1) and 0.5 < points[0]["auc"] == pytest.approx(area)
