"""Trip-duration regression tree.

The model predicts trip minutes from the pickup hour and the pickup and
drop-off coordinates.  It is an MLlib pipeline (vector assembly, then a
regression tree), so fitting is distributed (per-level split statistics are
aggregated on the executors) and the fitted pipeline scores batch and
streaming frames alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressionModel, DecisionTreeRegressor, GBTRegressor,
                                   RandomForestRegressor)
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.storagelevel import StorageLevel

#: Model features, in order.  Passenger count and distance are not features.
FEATURES = ["pick_up_hour", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
            "dropoff_latitude"]
#: Tree settings: variance impurity, depth 12, 25 bins per feature; others default.
MAX_DEPTH = 12
MAX_BINS = 25
SEED = 0
#: Trees and depth of the forest and of the boosted trees.
FOREST_TREES, FOREST_DEPTH = 20, 10
BOOSTED_TREES, BOOSTED_DEPTH = 20, 5
#: Train share and seed of the validation split.
TRAIN_WEIGHT = 0.6
SPLIT_SEED = 0


def training_set(clean: DataFrame) -> DataFrame:
    """Labelled rows: label (minutes) and features, a list of five doubles."""
    feats = F.array(*[F.col(c).cast("double") for c in FEATURES])
    return clean.select(F.col("time_delta").alias("label"), feats.alias("features"))


def feature_columns(training: DataFrame) -> DataFrame:
    """Spread the features list back into named columns (keeping the rest)."""
    return training.withColumns({c: F.col("features")[i] for i, c in enumerate(FEATURES)})


def split(training: DataFrame, weight: float = TRAIN_WEIGHT, seed: int = SPLIT_SEED) -> DataFrame:
    """Tag every row 'train' with probability ``weight``, else 'test'.

    One seeded uniform draw per row, in a single projection: each row lands in
    exactly one part, and the same input layout gives the same parts.
    """
    draw = F.rand(seed)
    return training.select(F.when(draw < weight, "train").otherwise("test").alias("split"), "*")


COLUMNS = {"featuresCol": "_features", "labelCol": "label", "predictionCol": "prediction"}


def tree_regressor() -> DecisionTreeRegressor:
    """The published tree: depth 12, 25 bins, variance impurity."""
    return DecisionTreeRegressor(**COLUMNS, maxDepth=MAX_DEPTH, maxBins=MAX_BINS, impurity="variance", seed=SEED)


def forest_regressor() -> RandomForestRegressor:
    """The mean of trees that are each fitted on their own draw of the rows."""
    return RandomForestRegressor(**COLUMNS, numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, maxBins=MAX_BINS,
                                 featureSubsetStrategy="all", seed=SEED)


def boosted_regressor() -> GBTRegressor:
    """A sum of small trees, each fitted to the errors of those before it."""
    return GBTRegressor(**COLUMNS, maxIter=BOOSTED_TREES, maxDepth=BOOSTED_DEPTH, maxBins=MAX_BINS, seed=SEED)


#: Models to choose from, by name.
CANDIDATES = {"tree": tree_regressor, "forest": forest_regressor, "boosted": boosted_regressor}


def fit(rows: DataFrame, persist: bool = True, regressor=None) -> PipelineModel:
    """Fit the duration pipeline on rows holding the FEATURES columns and label.

    The input is persisted for the fit's passes and released afterwards, unless
    ``persist`` is false because the caller already holds it persisted.  ``regressor``
    replaces the published tree.
    """
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="_features"), regressor or tree_regressor()]
    data = rows.select(*FEATURES, "label")
    if not persist:
        return Pipeline(stages=stages).fit(data)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=stages).fit(data)
    finally:
        data.unpersist()


def tree(model: PipelineModel) -> DecisionTreeRegressionModel:
    return model.stages[-1]


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows holding the FEATURES columns; adds ``prediction`` (minutes, double)."""
    return model.transform(rows).drop("_features")


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def r2(label: Column | str = "label", prediction: Column | str = "prediction") -> Column:
    """R-squared aggregate: 1 - SSE / SST, null for no rows or a constant label.

    SST comes from the numerically stable population variance.
    """
    l = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    sst = F.var_pop(l) * F.count(l)
    sse = F.sum(F.pow(l - p, 2))
    return F.when(sst > 0, 1 - sse / sst)


def leaf_depths(model: PipelineModel) -> list[tuple[int, int, float]]:
    """(leaf index, depth, prediction) of every leaf, in the tree's leaf order.

    Read from the fitted tree's description, whose size is bounded by the model
    (at most 2^depth leaves), never by the data.
    """
    leaves = []
    for line in tree(model).toDebugString.splitlines()[1:]:
        text = line.lstrip(" ")
        if text.startswith("Predict:"):
            depth = len(line) - len(text) - 2
            leaves.append((len(leaves), depth, float(text.split(":", 1)[1])))
    return leaves


def describe_leaves(spark: SparkSession, model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row per leaf: leaf_id, depth, training rows in it and its prediction."""
    fitted = tree(model)
    leaf_model = fitted.copy()
    leaf_model.setLeafCol("_leaf")
    assembled = model.stages[0].transform(rows.select(*FEATURES, "label"))
    counts = (leaf_model.transform(assembled).groupBy(F.col("_leaf").cast("int").alias("leaf_id"))
              .agg(F.count(F.lit(1)).alias("rows"), F.first("prediction").alias("prediction")))
    depths = spark.createDataFrame([(i, d) for i, d, _ in leaf_depths(model)], "leaf_id int, depth int")
    return counts.join(F.broadcast(depths), "leaf_id").select("leaf_id", "depth", "rows", "prediction")
