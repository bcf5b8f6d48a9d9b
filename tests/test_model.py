"""Invariants of the fitted duration tree (fitted trees have no SQL statement to compare with)."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabflow.model import duration as D
from cabflow.operators.search import nearest_k, within_radius
from cabflow.plans import models


def test_tree_invariants_and_reload(spark, small, scratch):
    rows = models.training_rows(spark, small).cache()
    n, total, lo, hi = rows.agg(F.count("*"), F.sum("label"), F.min("label"), F.max("label")).first()
    model = D.fit(rows)
    leaves = D.describe_leaves(spark, model, rows).collect()
    assert max(r.depth for r in leaves) <= D.MAX_DEPTH and len(leaves) <= 2 ** D.MAX_DEPTH
    assert sum(r.rows for r in leaves) == n
    assert abs(sum(r.rows * r.prediction for r in leaves) - total) <= 1e-9 * abs(total)
    assert all(lo <= r.prediction <= hi for r in leaves)
    assert len({r.leaf_id for r in leaves}) == len(leaves)
    D.save(model, f"{scratch}/model")
    again = D.load(f"{scratch}/model")
    a = D.predict(model, rows).select("prediction").collect()
    b = D.predict(again, rows).select("prediction").collect()
    assert a == b
    rows.unpersist()


def test_split_is_disjoint_and_complete(spark, small):
    parts = models.train_test_split(spark, small).cache()
    n = models.training_set(spark, small).count()
    counts = {r.split: r["count"] for r in parts.groupBy("split").count().collect()}
    assert sum(counts.values()) == n
    assert abs(counts["train"] - 0.6 * n) <= 3 * (0.24 * n) ** 0.5
    again = models.train_test_split(spark, small)
    assert parts.exceptAll(again).count() == 0
    parts.unpersist()


def test_validation_metrics(spark, small):
    metrics, test = models.validation_run(spark, small)
    got = {r.split: r for r in metrics.collect()}
    assert set(got) == {"train", "test"}
    assert got["train"].rows + got["test"].rows == models.training_set(spark, small).count()
    assert got["test"].rows == test.count()
    assert all(r.r2 is None or r.r2 <= 1 for r in got.values())


def test_r2_is_null_for_constant_labels(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "label double, prediction double")
    assert df.agg(D.r2().alias("r2")).first().r2 is None


def test_published_predictions_can_be_searched(spark, small):
    published = models.history_batch_predictions(spark, small)
    docs = models.current_predictions(spark, small)
    assert docs.count() == docs.select("doc_id").distinct().count() == published.count() > 0
    assert docs.where("version <= 0").count() == 0
    again = models.prediction_documents(spark.read.parquet(*reversed(published.inputFiles())), 1)
    assert again.select("doc_id", "pick_location").exceptAll(docs.select("doc_id", "pick_location")).count() == 0
    near = nearest_k(within_radius(docs, 40.752731, -73.977602, 1000.0), 3)
    assert near.join(docs, "doc_id").where("predicted_timedelta > 0").count() == 3


def test_chosen_model_gives_its_score_again(spark, small):
    from cabflow.session import latest_run
    rows = models.select_duration_model(spark, small).collect()
    chosen = [r for r in rows if r.chosen]
    assert {r.model for r in rows} == {"tree", "forest", "boosted"} and len(chosen) == 1
    assert chosen[0].r2_test == max(r.r2_test for r in rows)
    run = latest_run(spark, "select_duration_model", small)
    test = D.feature_columns(spark.read.parquet(f"{run}/split").where("split = 'test'"))
    again = D.predict(D.load(f"{run}/model"), test).agg(D.r2().alias("r2")).first().r2
    assert abs(again - chosen[0].r2_test) < 1e-9


def test_half_written_runs_disturb_no_reader(spark, small):
    from cabflow.session import run_dir
    published = models.history_batch_predictions(spark, small)
    path = models.saved_model_path(spark, small)
    for job in (models.MODEL_JOB, models.PREDICTION_JOB):
        # Made up for the test: runs that have started and not ended.
        spark.range(1).write.parquet(run_dir(spark, job, small).replace("/run-", "/run-9") + "/model/metadata")
    assert models.saved_model_path(spark, small) == path
    assert models.current_predictions(spark, small).count() == published.count()


def test_predicted_trips_near_a_point_carry_their_prediction(spark, small):
    published = models.history_batch_predictions(spark, small)
    found = models.search_predicted_trips(spark, small, 40.752731, -73.977602, 2000.0)
    near = within_radius(published.selectExpr("*", "struct(pickup_latitude as lat, pickup_longitude as lon) as pick_location"),
                         40.752731, -73.977602, 2000.0)
    columns = ["pick_up_hour", "prediction_mins", "distance_m"]
    assert found.count() > 0
    assert found.select(columns).exceptAll(near.select(columns)).count() == near.select(columns).exceptAll(found.select(columns)).count() == 0


def test_summaries_by_hour_equal_their_rows(spark, small):
    hours = {r.pick_up_hour: r for r in models.predicted_minutes_by_hour(spark, small).collect()}
    rows = models.history_batch_predictions(spark, small).toPandas()
    for hour, part in rows.groupby("pick_up_hour"):
        got = hours[hour]
        assert got.trips == len(part) and abs(got.mean_minutes - part.prediction_mins.astype(float).mean()) < 1e-6
        assert (got.min_minutes, got.max_minutes) == (part.prediction_mins.min(), part.prediction_mins.max())
    errors = models.validation_error_by_hour(spark, small).collect()
    assert sum(r.rows for r in errors) > 0 and all(r.mae >= 0 and (r.r2 is None or r.r2 <= 1) for r in errors)
