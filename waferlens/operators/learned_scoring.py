"""Score runs by a model learned from engineers' labels.

The model estimates the chance that an engineer would find no defect pattern on
a map. It is a Spark ML pipeline over the spatial features of ``patterns``,
stored once and then applied to any number of maps without training again.
Trees average a 0/1 mark, so their mean is a chance, also when all labels agree.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferlens.config import LEARNED_MODEL_VERSION, RUN_KEY
from waferlens.operators.maps import stamp
from waferlens.operators.patterns import FEATURES, PatternQuality, held_out, labeled_runs

#: The label of a map without a defect.
FLAWLESS = "none"
#: From this chance (in percent) on a run passes.
PASS_SCORE = 50.0


def train_scoring_model(features: DataFrame, annotations: DataFrame, seed: int = 7, num_trees: int = 200, max_depth: int = 6) -> PipelineModel:
    """Learn from the labeled runs outside the held-out set.

    ``features`` is the stored result of ``map_features``. Without any such run
    the model knows nothing and gives every run a chance of one half.
    """
    known = labeled_runs(features, annotations).where(~held_out(F.col("MeasurementSession")))
    train = known.select(*FEATURES, (F.col("label") == FLAWLESS).cast("double").alias("flawless"))
    if train.isEmpty():
        train = features.sparkSession.createDataFrame([(0.0,) * len(FEATURES) + (mark,) for mark in (0.0, 1.0)], train.schema)
        num_trees, max_depth = 1, 0
    forest = RandomForestRegressor(labelCol="flawless", featuresCol="features", predictionCol="chance", numTrees=num_trees,
                                   maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(train)


def score_runs(features: DataFrame, model: PipelineModel, model_version: str = LEARNED_MODEL_VERSION, as_of=None) -> DataFrame:
    """The predictions row of every run in ``features``, scored at ``as_of`` (by default now)."""
    score = F.col("chance") * 100
    scored = model.transform(features).select(
        *RUN_KEY, F.when(score >= PASS_SCORE, "PASS").otherwise("FAIL").alias("wafer_status"), score.alias("quality_score"),
        F.lit(model_version).alias("model_version"))
    return stamp(scored, "gold", "prediction_timestamp", as_of)


def scoring_quality(predictions: DataFrame, annotations: DataFrame) -> PatternQuality:
    """On how many held-out runs PASS and the label ``none`` go together."""
    labeled = labeled_runs(predictions, annotations, ["wafer_status"])
    unseen = held_out(F.col("MeasurementSession"))
    right = (F.col("wafer_status") == "PASS") == (F.col("label") == FLAWLESS)
    row = labeled.agg(F.count_if(~unseen), F.count_if(unseen), F.avg(F.when(unseen, right.cast("double")))).first()
    return PatternQuality(*row)
