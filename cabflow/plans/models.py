"""Jobs of the trip-duration model: training set, split, fit, validation and scoring."""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.storagelevel import StorageLevel

from cabflow.model import duration as D
from cabflow.operators.documents import point
from cabflow.operators.requests import distinct_requests
from cabflow.operators.search import within_radius
from cabflow.operators.trips import clean_trips
from cabflow.plans.history import clean_history, ingest_lines
from cabflow.plans.serving import SAMPLE_LAT, SAMPLE_LON, SAMPLE_RADIUS_M
from cabflow.session import latest_run, mark_complete, run_dir
from cabflow.sources import serving, topics
from cabflow.sources.tables import ride_requests
from cabflow.sources.trip_csv import read_lines

#: Job whose runs hold the duration model that later jobs and streams load.
MODEL_JOB = "predict_ride_requests"
#: Job whose runs hold the published predictions.
PREDICTION_JOB = "history_predictions"


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips with the feature columns and label."""
    return clean_history(spark, folder).withColumnRenamed("time_delta", "label")


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled training set: label and a list of five features."""
    return D.training_set(clean_history(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The training set split at random 60/40 (seed 0) into train and test."""
    return D.split(training_set(spark, folder))


def save_model(spark: SparkSession, folder: str, model: PipelineModel, job: str = MODEL_JOB) -> str:
    """Save a fitted model in a new run folder of ``job``; returns its path."""
    run = run_dir(spark, job, folder)
    D.save(model, f"{run}/model")
    mark_complete(spark, run)
    return f"{run}/model"


def saved_model_path(spark: SparkSession, folder: str, job: str = MODEL_JOB) -> str:
    """The newest completely saved model of ``job`` for an input folder.

    Models that are still being saved are passed over.  If there is none yet, the
    duration tree is fitted and saved first.
    """
    run = latest_run(spark, job, folder)
    return f"{run}/model" if run else save_model(spark, folder, D.fit(training_rows(spark, folder)), job)


def fit_duration_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the tree on all clean trips, save it, and describe its leaves."""
    rows = training_rows(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = D.fit(rows, persist=False)
        save_model(spark, folder, model, "fit_duration_tree")
        return D.describe_leaves(spark, model, rows).checkpoint()
    finally:
        rows.unpersist()


def score_history(rows: DataFrame) -> DataFrame:
    """Fit on all given clean trips and score the same trips (nothing published)."""
    model = D.fit(rows, persist=False)
    scored = D.predict(model, rows)
    return scored.select(F.col("prediction").cast("float").alias("prediction_mins"),
                         *D.FEATURES)


def prediction_documents(predictions: DataFrame, version: int) -> DataFrame:
    """Geo documents of predictions read from their published Parquet table.

    The id is ``predictions:file:row``, the place of the prediction in that table, so it
    stays the same however the table is split into tasks.
    """
    file = F.regexp_replace("_metadata.file_name", r"^part-(\d+)-.*-(c\d+)\..*$", "$1-$2")
    return predictions.select(
        F.lit("predictions").alias("topic"),
        F.concat_ws(":", F.lit("predictions"), file, F.col("_metadata.row_index").cast("string")).alias("doc_id"),
        F.lit(version).cast("bigint").alias("version"),
        F.lit("prediction").alias("doc_type"),
        point("pickup_latitude", "pickup_longitude").alias("pick_location"),
        point("dropoff_latitude", "dropoff_longitude").alias("drop_location"),
        F.col("prediction_mins").cast("float").alias("predicted_timedelta"),
        F.col("pick_up_hour").cast("int").alias("@hour"))


def current_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents of the predictions table that was published last.

    A run that is still writing is passed over, so the table stays readable meanwhile.
    """
    run = latest_run(spark, PREDICTION_JOB, folder)
    if run is None:
        raise ValueError(f"no predictions are published for {folder}")
    return serving.read_current(spark, f"{run}/serving/predictions")


def publish_predictions(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Fit the tree on clean trips, score the same trips and publish the predictions in run folder ``out``.

    The predictions are written once as a table; the JSON messages of topic
    ``predictions`` and the prediction documents are derived from that table on
    the executors, so no row passes through the driver.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        score_history(rows).write.parquet(f"{out}/predictions")
    finally:
        rows.unpersist()
    published = spark.read.parquet(f"{out}/predictions")
    value = F.to_json(F.struct(*published.columns), {"ignoreNullFields": "false"})
    topics.write_messages(published.select(F.lit("predictions").alias("topic"), value.alias("value")),
                          f"{out}/topics")
    serving.write_batch(prediction_documents(published, int(time.time() * 1000)), f"{out}/serving/predictions", "predictions", 0)
    mark_complete(spark, out)
    return published


def history_batch_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job: fit on all clean trips, score them and publish the predictions."""
    return publish_predictions(spark, training_rows(spark, folder), run_dir(spark, PREDICTION_JOB, folder))


def search_predicted_trips(spark: SparkSession, folder: str, lat: float = SAMPLE_LAT, lon: float = SAMPLE_LON,
                           radius_m: float = SAMPLE_RADIUS_M) -> DataFrame:
    """Published predictions of trips that start within a radius of a point, with their distance.

    Predictions are published first if there are none yet.
    """
    if latest_run(spark, PREDICTION_JOB, folder) is None:
        history_batch_predictions(spark, folder)
    found = within_radius(current_predictions(spark, folder), lat, lon, radius_m)
    return found.select("doc_id", F.col("@hour").alias("pick_up_hour"), F.col("predicted_timedelta").alias("prediction_mins"),
                        "distance_m")


def predict_from_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole batch job from trip CSV files: ingest them leniently, clean, fit, score and publish.

    ``path`` is a folder of CSV files, a file or a glob pattern.  Bad lines go to the
    quarantine table of the ingest with their reason.
    """
    out = run_dir(spark, "predict_from_csv_files", path)
    trips, _ = ingest_lines(read_lines(spark, path), out)
    return publish_predictions(spark, clean_trips(trips).withColumnRenamed("time_delta", "label"), out)


def validation_run(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Split 60/40, fit on train, score both parts.

    Returns (metrics per split: split, rows, r2; scored test rows: prediction,
    label, features).
    """
    out = run_dir(spark, "history_validation", folder)
    D.split(training_set(spark, folder)).write.parquet(f"{out}/split")
    parts = D.feature_columns(spark.read.parquet(f"{out}/split"))
    model = D.fit(parts.where(F.col("split") == "train"))
    scored = D.predict(model, parts)
    scored.select("split", "prediction", "label", "features").write.parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    names = spark.createDataFrame([("train",), ("test",)], "split string")
    metrics = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), D.r2().alias("r2"))
    metrics = (names.join(metrics, "split", "left")
               .select("split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "r2"))
    test = scored.where(F.col("split") == "test").select("prediction", "label", "features")
    return metrics, test


def history_model_validation(spark: SparkSession, folder: str) -> DataFrame:
    """R-squared of the tree on its 60% training part and its 40% test part."""
    return validation_run(spark, folder)[0]


def validation_error_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the validation run per pickup hour: rows, MAE and R-squared."""
    test = validation_run(spark, folder)[1]
    hour = F.col("features")[0].cast("int")
    return (test.groupBy(hour.alias("pick_up_hour"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"), D.r2().alias("r2")))


def predicted_minutes_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Published predictions per pickup hour: trips and mean, lowest and highest minutes."""
    preds = history_batch_predictions(spark, folder)
    m = F.col("prediction_mins").cast("double")
    return (preds.groupBy("pick_up_hour")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(m).alias("mean_minutes"),
                 F.min(m).alias("min_minutes"), F.max(m).alias("max_minutes")))


def request_features(requests: DataFrame) -> DataFrame:
    """Distinct requests with all four coordinates, as model features."""
    coords = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    req = requests.dropna(subset=coords)
    return req.select("request_id", F.hour("requested_at").alias("pick_up_hour"), *coords)


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Predicted minutes for rider requests (features from start, goal and hour)."""
    scored = D.predict(model, request_features(requests))
    return scored.select("request_id", "pick_up_hour", F.col("prediction").alias("predicted_minutes"))


def predict_ride_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on all clean trips, save the model, load it back and score rider requests."""
    model = D.load(save_model(spark, folder, D.fit(training_rows(spark, folder))))
    return score_requests(model, distinct_requests(ride_requests(spark, folder)))


def select_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a tree, a forest and boosted trees on the train part, compare them and save the best.

    The chosen model has the greatest R-squared on the test part (nulls last, ties by
    name).  It is saved beside the split, so it can be loaded and checked again.
    """
    out = run_dir(spark, "select_duration_model", folder)
    D.split(training_set(spark, folder)).write.parquet(f"{out}/split")
    parts = D.feature_columns(spark.read.parquet(f"{out}/split")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = parts.where(F.col("split") == "train")
        sizes = {r["split"]: r["count"] for r in parts.groupBy("split").count().collect()}
        rows, models = [], {}
        for name, regressor in D.CANDIDATES.items():
            if not sizes.get("train"):
                rows.append((name, 0, sizes.get("test", 0), None, None))
                continue
            models[name] = D.fit(train, persist=False, regressor=regressor())
            r2 = {r["split"]: r["r2"] for r in D.predict(models[name], parts).groupBy("split").agg(D.r2().alias("r2")).collect()}
            rows.append((name, sizes["train"], sizes.get("test", 0), r2.get("train"), r2.get("test")))
    finally:
        parts.unpersist()
    best = min(rows, key=lambda r: (r[4] is None, -(r[4] or 0.0), r[0]))[0]
    if best in models:
        D.save(models[best], f"{out}/model")
        mark_complete(spark, out)
    return spark.createDataFrame([(*r, r[0] == best) for r in rows],
                                 "model string, train_rows bigint, test_rows bigint, r2_train double, r2_test double, chosen boolean")
