"""The listing preparations and the descent model as ``pyspark.ml`` stages.

A pipeline of them trains on raw listings, scores raw listings, and is saved and
loaded with everything it learned:

    model = scoring_pipeline().fit(listings)
    model.write().save(path)
    PipelineModel.load(path).transform(new_listings).select("id", "probability")
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_tabular.functions.columns import logistic_probability
from spark_tabular.operators.models import LogisticGD
from spark_tabular.plans import listings as L
from spark_tabular.plans.recipes import Preparation, PreparedModel


class ListingPreparation(Estimator, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns a preparation's statistics from raw listings."""

    recipe = Param(Params._dummy(), "recipe", "name of the preparation: full, compact, baseline or baseline_filled", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, recipe: str = "full", featuresCol: str = "features"):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(recipe="full")

    def _fit(self, dataset: DataFrame) -> ListingFeatures:
        learned = Preparation(self.getOrDefault("recipe")).fit(dataset)
        return ListingFeatures(learned=learned.to_json(), featuresCol=self.getFeaturesCol())


class ListingFeatures(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the standardized features of each raw listing as a vector; all other columns stay as they are."""

    learned = Param(Params._dummy(), "learned", "the fitted statistics as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, learned: str | None = None, featuresCol: str = "features"):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def prepared(self) -> PreparedModel:
        return PreparedModel.from_json(self.getOrDefault("learned"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prepared = self.prepared
        # Features bear the names of raw columns, so the raw row travels in a column of its own.
        features = prepared.transform(dataset.withColumn("__row", F.struct(*dataset.columns)), keep=["__row"])
        vectors = VectorAssembler(inputCols=prepared.features, outputCol=self.getFeaturesCol(), handleInvalid="keep").transform(features)
        return vectors.select("__row.*", self.getFeaturesCol())


class DescentClassifier(Estimator, HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Logistic regression by a fixed number of full-batch gradient steps from zero."""

    rate = Param(Params._dummy(), "rate", "step size", TypeConverters.toFloat)
    steps = Param(Params._dummy(), "steps", "number of steps", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, rate: float = 0.1, steps: int = 1000, featuresCol: str = "features", labelCol: str = L.LABEL):
        super().__init__()
        self._setDefault(rate=0.1, steps=1000, labelCol=L.LABEL)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> DescentModel:
        column, label = self.getFeaturesCol(), self.getLabelCol()
        names = [a["name"] for kind in dataset.schema[column].metadata["ml_attr"]["attrs"].values() for a in sorted(kind, key=lambda a: a["idx"])]
        rows = dataset.select(vector_to_array(column).alias("x"), label)
        rows = rows.select(*[F.col("x")[i].alias(f"x{i}") for i in range(len(names))], label)
        model = LogisticGD(self.getOrDefault("rate"), self.getOrDefault("steps")).fit(rows, rows.columns[:-1], label)
        return DescentModel(names=names, weights=model.weights, intercept=model.intercept, featuresCol=column)


class DescentModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, the logistic score of each row's feature vector."""

    names = Param(Params._dummy(), "names", "names of the features", TypeConverters.toListString)
    weights = Param(Params._dummy(), "weights", "weight of each feature", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "the bias", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, names: list[str] | None = None, weights: list[float] | None = None, intercept: float | None = None,
                 featuresCol: str = "features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def contributions(self) -> Column:
        """What each feature adds to the log odds, in the order of ``names``."""
        weights = F.array(*map(F.lit, self.getOrDefault("weights")))
        return F.zip_with(vector_to_array(self.getFeaturesCol()), weights, lambda x, w: x * w)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = F.aggregate(self.contributions(), F.lit(self.getOrDefault("intercept")), lambda total, x: total + x)
        return dataset.withColumn("probability", logistic_probability(score))


def scoring_pipeline(recipe: str = "full", rate: float = 0.1, steps: int = 1000) -> Pipeline:
    """Raw listings to the probability that each is expensive."""
    return Pipeline(stages=[ListingPreparation(recipe=recipe), DescentClassifier(rate=rate, steps=steps)])
