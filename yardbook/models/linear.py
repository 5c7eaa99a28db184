"""Linear models over named feature expressions.

Models are fitted with Spark ML, but only the coefficients are persisted, keyed by feature name.
Scoring is a column expression, so it benefits from codegen in both batch and streaming queries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.journal import Journal
from yardbook.sources.scratch import staged

CURRENT_SEASON = 2025

# A small L2 penalty keeps weights finite under collinearity or perfect separation.
_REG_PARAM = 1e-3

# An intercept and one weight per feature.
Equation = tuple[float, Sequence[float]]


def known(column: str, default: float) -> Column:
    """Cast a column to double and impute null and NaN values with ``default``."""
    return F.coalesce(
        F.nanvl(F.col(column).cast("double"), F.lit(None)), F.lit(float(default))
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a feature to ``[low, high]`` so that data entry errors cannot dominate the fit."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _round_weight(weight: float) -> float:
    """Round to 7 significant digits, since later digits vary with task completion order."""
    return float(f"{weight:.7g}")


@dataclass(frozen=True)
class Model(ABC):
    """Base class for models that predict ``label`` from ``features`` into the ``output`` column.

    A feature is any numeric or boolean expression; nulls are treated as 0.
    """

    features: Callable[[], Mapping[str, Column]]
    label: str
    output: str

    @abstractmethod
    def _target(self) -> tuple[Column, Sequence[float]]:
        """Return the encoded label and the label values that the training data must contain."""

    @abstractmethod
    def _fit(self, examples: DataFrame) -> list[Equation]:
        """Fit the estimator on the ``label`` and ``features`` columns."""

    @abstractmethod
    def _estimate(self, scores: list[Column]) -> Column:
        """Compute the prediction from the raw score of each fitted equation."""

    def _values(self) -> dict[str, Column]:
        features = self.features()
        return {
            name: F.coalesce(features[name].cast("double"), F.lit(0.0))
            for name in features
        }

    def train(
        self, examples: DataFrame, path: str, before: int = CURRENT_SEASON
    ) -> None:
        """Train on seasons earlier than ``before`` and save as the latest model at ``path``."""
        spark, values, (target, required_labels) = (
            examples.sparkSession,
            self._values(),
            self._target(),
        )
        feature_cols = [f"_{name}" for name in values]
        # Feature values are repetitive, so separate columns compress far better than arrays.
        history = (
            examples.filter((F.col("season") < before) & F.col(self.label).isNotNull())
            .select(target.cast("double"), *values.values())
            .toDF("label", *feature_cols)
        )
        # Add an all-zero example per required label so fitting works on empty or single-class data.
        prior = create_local_dataframe(
            spark, [(y, *[0.0] * len(values)) for y in required_labels], history.schema
        )
        with staged(history.union(prior)) as training_df:
            features = array_to_vector(F.array(*feature_cols)).alias("features")
            fitted = self._fit(training_df.select("label", features))
        equations = [
            {
                "intercept": _round_weight(intercept),
                "weights": dict(zip(values, map(_round_weight, weights))),
            }
            for intercept, weights in fitted
        ]
        Journal(spark, path).add({"before": before, "equations": equations})

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add the ``output`` column using the latest model at ``path``. No label is required."""
        saved_model = Journal(df.sparkSession, path).latest()
        values = self._values()
        if saved_model is None:
            raise FileNotFoundError(f"no model has been stored at {path}")
        scores = {}
        for index, equation in enumerate(saved_model["equations"]):
            if equation["weights"].keys() != values.keys():
                raise ValueError(
                    f"the model at {path} has other features; train it again"
                )
            terms = (
                F.col(f"_{name}") * weight
                for name, weight in equation["weights"].items()
            )
            scores[f"_score_{index}"] = sum(terms, F.lit(equation["intercept"]))
        return (
            df.withColumns({f"_{name}": value for name, value in values.items()})
            .withColumns(scores)
            .select(
                *df.columns, self._estimate(list(map(F.col, scores))).alias(self.output)
            )
        )

    def train_and_score(
        self, examples: DataFrame, path: str, current_season: int = CURRENT_SEASON
    ) -> DataFrame:
        """Train on earlier seasons, then score the examples from ``current_season`` onward."""
        self.train(examples, path, before=current_season)
        return self.score(examples.filter(F.col("season") >= current_season), path)


class Regression(Model):
    """Least-squares linear regression for a continuous label."""

    def _target(self) -> tuple[Column, Sequence[float]]:
        return F.col(self.label), [0]

    def _fit(self, examples: DataFrame) -> list[Equation]:
        model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(examples)
        return [(model.intercept, model.coefficients.toArray())]

    def _estimate(self, scores: list[Column]) -> Column:
        return scores[0]


@dataclass(frozen=True)
class Classification(Model):
    """Logistic regression over the integer classes listed in ``outcomes``.

    The prediction is the label's expected value, which is a probability for outcomes 0 and 1.
    """

    outcomes: Sequence[int] = (0, 1)

    def _target(self) -> tuple[Column, Sequence[float]]:
        class_index = (
            F.array_position(F.lit(list(self.outcomes)), F.col(self.label)) - 1
        )
        return class_index, range(len(self.outcomes))

    def _fit(self, examples: DataFrame) -> list[Equation]:
        model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(examples)
        equations = list(
            zip(model.interceptVector.toArray(), model.coefficientMatrix.toArray())
        )
        # A binary model has a single equation: the log-odds of the second class versus the first.
        baseline = [(0.0, [0.0] * model.numFeatures)] if len(self.outcomes) == 2 else []
        return baseline + equations

    def _estimate(self, scores: list[Column]) -> Column:
        odds = [F.exp(score - F.greatest(*scores)) for score in scores]
        return sum(
            weight * outcome for weight, outcome in zip(odds, self.outcomes)
        ) / sum(odds)
