"""Model training, scoring and evaluation with ``pyspark.ml``.

Every metric is an aggregate over the scored rows; labels and predictions are
paired by id in one DataFrame, never by position. ROC area uses exact running
sums over distinct scores, so it does not sort all rows on one task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.operators.prefix import running_sums
from featurelake.sources import fs

FEATURES_FILE = "features.json"


def holdout_flag(id_column: str, holdout_percent: int = 20, salt: str = "") -> Column:
    """True for ids in the holdout: a deterministic hash of the id alone."""
    return F.pmod(F.xxhash64(F.concat(F.lit(salt), F.col(id_column))), F.lit(100)) < F.lit(holdout_percent)


@dataclass
class TrainedModel:
    """A fitted pipeline, the feature columns it reads, in order, and the share of class 1 among its training rows.

    The forest is fitted as if both classes were equally common; ``positive_share`` turns its probabilities back.
    """

    pipeline: PipelineModel
    features: list[str]
    label: str
    positive_share: float = 0.5

    @staticmethod
    def load(spark, path: str) -> "TrainedModel":
        meta = json.loads(fs.read_text(spark, f"{path}/{FEATURES_FILE}"))
        return TrainedModel(PipelineModel.load(f"{path}/pipeline"), meta["features"], meta["label"], meta["positive_share"])


def save_model(spark, model: TrainedModel, path: str) -> None:
    """Store the fitted pipeline with its feature list."""
    model.pipeline.write().overwrite().save(f"{path}/pipeline")
    fs.write_text(spark, f"{path}/{FEATURES_FILE}", json.dumps({"features": model.features, "label": model.label, "positive_share": model.positive_share}))


def load_model(spark, path: str) -> TrainedModel:
    return TrainedModel.load(spark, path)


def train_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str = "label",
    seed: int = 42,
    num_trees: int = 20,
    max_depth: int = 5,
    max_evals: int = 1,
) -> TrainedModel:
    """Fit ``VectorAssembler`` + random forest. With ``max_evals`` > 1, tuning tries
    that many depths on a seeded train/validation split and refits the best on
    all of ``train``. Both classes get the same total weight, so that a rare class
    still shapes the trees."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="__features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="__features", labelCol=label, weightCol="__weight", seed=seed, numTrees=num_trees, maxDepth=max_depth
    )
    pipeline = Pipeline(stages=[assembler, forest])
    share = train.agg(F.avg(F.col(label).cast("double"))).first()[0]
    if not share or share == 1:
        share = 0.5  # one class only: nothing to balance
    weight = F.when(F.col(label) == 1, 0.5 / share).otherwise(0.5 / (1 - share))
    data = train.withColumns({label: F.col(label).cast("double"), "__weight": weight})
    if max_evals <= 1:
        # A single setting leaves nothing to choose: fit it on all training rows.
        return TrainedModel(pipeline.fit(data), list(features), label, share)
    grid = ParamGridBuilder()
    depths = [max_depth + 2 * i for i in range(max_evals)]
    grid = grid.addGrid(forest.maxDepth, depths)
    tuner = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=grid.build(),
        evaluator=BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction"),
        trainRatio=0.8,
        seed=seed,
    )
    fitted = tuner.fit(data)
    return TrainedModel(fitted.bestModel, list(features), label, share)


def score(model: TrainedModel, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``prediction`` (int) and ``probability`` of class 1, at
    the training rows' share of class 1; above 0.5 the prediction is 1.
    Missing feature values count as 0, as in training."""
    filled = rows.select(
        *keep, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in model.features]
    )
    scored = model.pipeline.transform(filled)
    balanced = vector_to_array("probability")[1]
    one, zero = balanced * model.positive_share, (1 - balanced) * (1 - model.positive_share)
    probability = one / (one + zero)
    return scored.select(*keep, (probability > 0.5).cast("int").alias("prediction"), probability.alias("probability"))


# -- metrics ------------------------------------------------------------------
def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: pairs scored and the share whose prediction equals the label."""
    return df.agg(
        F.count("*").alias("rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    )


def evaluate(df: DataFrame, metric: Callable[[Column, Column], Column], name: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Score predictions with a user metric: a function of the label and
    prediction columns returning an aggregate column."""
    return df.agg(F.lit(name).alias("metric"), metric(F.col(label), F.col(prediction)).cast("double").alias("value"))


def false_negative_rate(label: Column, prediction: Column) -> Column:
    """Among rows labelled 1, the share predicted 0; null without positives."""
    return F.try_divide(F.count_if((label == 1) & (prediction == 0)), F.count_if(label == 1))


def roc_auc(df: DataFrame, label: str = "label", score_column: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """``roc_auc``, in one row or one for each group ``by``: probability that a random positive scores
    higher than a random negative, ties counting one half; null without both classes."""
    counts = df.groupBy(*by, F.col(score_column).cast("double").alias("__s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    cum = running_sums(counts, by, "__s", ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    won = F.sum(F.col("pos") * (below + F.lit(0.5) * F.col("neg")))
    stats = cum.groupBy(*by).agg(won.alias("won"), F.sum("pos").alias("P"), F.max("total_neg").alias("N"))
    return stats.select(*by, F.try_divide(F.col("won"), F.col("P") * F.col("N")).alias("roc_auc"))


def metrics(df: DataFrame, label: str = "label", prediction: str = "prediction", score_column: str = "score") -> DataFrame:
    """Rows (metric, value): accuracy, precision, recall, f1 and roc_auc for class 1;
    each null when its denominator is 0."""
    y, p = F.col(label), F.col(prediction)
    conf = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    f1 = F.try_divide(F.lit(2.0) * precision * recall, precision + recall)
    auc = roc_auc(df, label, score_column).first()["roc_auc"]
    table = conf.select(
        F.try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        F.lit(auc).cast("double").alias("roc_auc"),
    )
    return table.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("accuracy", "precision", "recall", "f1", "roc_auc")]
            )
        ).alias("m")
    ).select("m.*")


def compare(scored: DataFrame, label: str, champion: str | None, challenger: str) -> DataFrame:
    """Accuracy of both models on the same rows; the challenger wins ties and
    wins when there is no champion."""
    y = F.col(label)
    champion_acc = F.avg((y == F.col(champion)).cast("double")) if champion else F.lit(None).cast("double")
    stats = scored.agg(
        champion_acc.alias("champion_accuracy"),
        F.avg((y == F.col(challenger)).cast("double")).alias("challenger_accuracy"),
    )
    wins = F.col("champion_accuracy").isNull() | (F.col("challenger_accuracy") >= F.col("champion_accuracy"))
    return stats.withColumn("winner", F.when(wins, F.lit("challenger")).otherwise(F.lit("champion")))
