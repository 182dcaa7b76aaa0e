"""Estimate the typical amount for each node in the tree."""

from __future__ import annotations

from pyspark.sql import DataFrame

from branchbook.functions.amounts import finite_notional
from branchbook.models.smoothing import smoothed_means
from branchbook.sources.checkpoints import MeasuredFrame

# Amounts vary widely between nodes, so even a few facts are informative and light smoothing is enough.
_SMOOTHING_WEIGHT = 6


def estimate_typical_amounts(history: DataFrame, nodes: DataFrame) -> MeasuredFrame:
    """Return each reachable node's ``estimate``: a smoothed geometric mean of positive amounts, robust to outliers."""
    log_amounts = history.where(finite_notional() > 0).selectExpr(
        "pk", "ln(notional) AS value"
    )
    return smoothed_means(log_amounts, nodes, _SMOOTHING_WEIGHT).select(
        "pk", "exp(mean) AS estimate"
    )
