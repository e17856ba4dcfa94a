"""Logistic regression over named feature columns, fitted with Spark ML and scored as a column expression."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit

from shoptide.storage import Location, cached

# Round away floating-point noise from summation order, so the same training data gives the same model.
_WEIGHT_DECIMALS = 7


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        reg_param: float = 0.01,
    ) -> "LogisticModel":
        """Fit a model for the boolean ``label`` column. Return an intercept-only model if either class is missing."""
        vector = array_to_vector(array(*features)).alias("features")
        with cached(
            examples.select(vector, col(label).cast("double").alias("label"))
        ) as data:
            n_positive, n_negative = data.agg(
                count_if(col("label") == 1), count_if(col("label") == 0)
            ).first()
            if not n_positive or not n_negative:
                return cls(math.log((n_positive + 1) / (n_negative + 1)), {})
            # With so few features, Newton's method needs far fewer passes over the data than gradient descent.
            glm = GeneralizedLinearRegression(
                family="binomial", regParam=reg_param, tol=1e-3
            ).fit(data)
        weights = glm.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        return cls(
            round(glm.intercept, _WEIGHT_DECIMALS),
            dict(zip(features, weights, strict=True)),
        )

    @classmethod
    def load(cls, file: Location) -> "LogisticModel":
        return cls(**json.loads(file.read_text()))

    def save(self, file: Location) -> None:
        file.write_once(json.dumps(asdict(self), indent=2))

    def score(self) -> Column:
        """Return the predicted probability as a ``score`` column. Requires the model's feature columns."""
        margin = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return (1 / (1 + exp(-margin))).alias("score")


def evaluate_auc(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row with the class counts and the ROC AUC, which is null if either class is missing."""
    n_positive, n_negative = predictions.agg(
        count_if(label), count_if(~col(label))
    ).first()
    auc = None
    if n_positive and n_negative:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        auc = evaluator.evaluate(
            predictions.select("score", col(label).cast("double").alias("label"))
        )
    return predictions.sparkSession.range(1, numPartitions=1).select(
        lit(n_positive).cast("bigint").alias("positives"),
        lit(n_negative).cast("bigint").alias("negatives"),
        lit(auc).cast("double").alias("roc_area"),
    )
