"""Census preparation as pipeline stages: fitted once, stored together, judged by cross-validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.plans.census import FeatureLayout, census, clean, fit_layout
from ridgeline.session import written

Score = Callable[[Column, Column], Column]


class CensusCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Raw survey rows to cleaned ones; they need no income column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean(dataset)


class CategoryEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the levels of all categories, most frequent first."""

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        return CategoryEncoderModel(fit_layout(dataset).levels)


class CategoryEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the vector ``features``; a value that was not learned sets no slot."""

    levels = Param(Params._dummy(), "levels", "the levels of each category in order")

    def __init__(self, levels: dict[str, list[str]] | None = None):
        super().__init__()
        if levels is not None:
            self._set(levels=levels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layout = FeatureLayout(self.getOrDefault(self.levels))
        return dataset.withColumn("features", array_to_vector(layout.array()))


def store_preparation(raw: DataFrame, folder: str) -> None:
    """Learn cleaning and encoding from one delivery and store both in ``folder``."""
    Pipeline(stages=[CensusCleaner(), CategoryEncoder()]).fit(raw).write().overwrite().save(folder)


def prepare(raw: DataFrame, folder: str) -> DataFrame:
    """Prepare raw rows of any delivery as the stored stages say."""
    return PipelineModel.load(folder).transform(raw).select("person_id", vector_to_array("features").alias("features"))


def accuracy(label: Column, prediction: Column) -> Column:
    """The share of right predictions."""
    return F.avg((label == prediction).cast("double"))


def balanced_accuracy(label: Column, prediction: Column) -> Column:
    """The mean over both labels of the share predicted right; null when a label is absent."""
    right = (label == prediction).cast("double")
    return (F.avg(F.when(label == 1, right)) + F.avg(F.when(label == 0, right))) / 2


class FoldScores(Evaluator):
    """Evaluates any number of scores on each held-out fold and keeps them by fold."""

    def __init__(self, scores: Mapping[str, Score]):
        super().__init__()
        self.scores, self.found = dict(scores), []

    def _evaluate(self, dataset: DataFrame) -> float:
        prediction = F.when(vector_to_array("probability")[1] >= 0.5, 1.0).otherwise(0.0)
        values = [score(F.col("label"), prediction).cast("double").alias(f"s{i}") for i, score in enumerate(self.scores.values())]
        fold, rows, *values = dataset.agg(F.first("fold"), F.count(F.lit(1)), *values).first()
        self.found += [(name, fold + 1, rows, value) for name, value in zip(self.scores, values, strict=True)]
        return float("nan") if values[0] is None else values[0]


def census_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5, scores: Mapping[str, Score] | None = None, seed: int = 7) -> DataFrame:
    """Scores of the income model on each fold of people, none of whom it has seen.

    ``scores`` maps names to functions of the label and prediction columns that
    return an aggregate; by default accuracy and balanced accuracy.
    """
    people = census(spark, data_dir).withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "person_id"), F.lit(folds)).cast("int"))
    people = written(people, "census-folds")
    evaluator = FoldScores(scores or {"accuracy": accuracy, "balanced_accuracy": balanced_accuracy})
    model = Pipeline(stages=[CategoryEncoder(), LogisticRegression(maxIter=10)])
    CrossValidator(estimator=model, estimatorParamMaps=ParamGridBuilder().build(), evaluator=evaluator, numFolds=folds, foldCol="fold").fit(people)
    return spark.createDataFrame(evaluator.found, "score string, fold int, test_rows bigint, value double")
