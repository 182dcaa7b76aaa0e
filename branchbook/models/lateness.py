"""Predict the probability that a fact arrives after its event day is published."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.functions.amounts import finite_notional
from branchbook.functions.times import days_late
from branchbook.models.smoothing import smoothed_means
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint

# Late-arriving facts are rare, so a node needs many facts before its own rate outweighs its branch's.
_SMOOTHING_WEIGHT = 200

# Round the features to bound the number of distinct feature vectors, regardless of input size.
_FEATURES = (
    "round(coalesce(ln((late_rate + 0.001) / (1.001 - late_rate)), 0), 1)",
    "hour(event_time) / 24",
    "round(coalesce(log1p(abs(amount)), 0))",
    "double(amount IS NULL)",
)


@dataclass(frozen=True)
class LatenessModel:
    """A logistic regression on the node's smoothed late rate, the hour of day and the magnitude of the amount."""

    late_rates: MeasuredFrame
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, history: DataFrame, nodes: DataFrame) -> LatenessModel:
        """Fit on clean facts, pre-aggregated into weighted samples so the solver never scans individual facts."""
        labelled = history.select(
            "pk",
            "notional",
            "event_time",
            (days_late() > 0).cast("double").alias("value"),
        )
        late_rates = smoothed_means(labelled, nodes, _SMOOTHING_WEIGHT).select(
            "pk", "mean AS late_rate"
        )
        samples = (
            _with_feature_inputs(labelled, late_rates)
            .groupBy("value", *_feature_columns())
            .count()
        )
        # Add one late and one on-time pseudo-observation so the fit is defined when either class is missing.
        prior = history.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id)", *["0D"] * len(_FEATURES), "1L"
        )
        samples = checkpoint(samples.union(prior)).rows
        training = samples.select(
            "value",
            "count",
            array_to_vector(F.array(samples.columns[1:-1])).alias("features"),
        )
        model = LogisticRegression(
            labelCol="value", weightCol="count", regParam=1e-4, tol=1e-4
        ).fit(training)
        return cls(late_rates, model.intercept, tuple(map(float, model.coefficients)))

    def score(self, facts: DataFrame) -> DataFrame:
        """Return the facts of reachable nodes with a ``risk`` column. Load times are not used."""
        terms = [
            f"{weight!r}D * {feature}"
            for weight, feature in zip(self.weights, _FEATURES)
        ]
        risk_expr = (
            f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(terms)}))) AS risk"
        )
        return _with_feature_inputs(facts, self.late_rates).selectExpr(
            *facts.columns, risk_expr
        )


def _with_feature_inputs(facts: DataFrame, late_rates: MeasuredFrame) -> DataFrame:
    return join_lookup(facts, late_rates).withColumn("amount", finite_notional())


def _feature_columns() -> list:
    return [F.expr(f"{feature} AS feature_{i}") for i, feature in enumerate(_FEATURES)]
