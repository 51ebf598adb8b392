"""Student's t tail probabilities, for significance tests on aggregated statistics."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def t_two_sided_p(spark: SparkSession, t: float | None, df: float) -> float | None:
    """Two-sided tail probability of Student's t, from the mathematics library that Spark brings along.

    ``None`` for a missing ``t`` or without degrees of freedom. Meant for the few numbers of a test's result.
    """
    if t is None or math.isnan(t) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return 2 * spark._jvm.org.apache.commons.math3.distribution.TDistribution(float(df)).cumulativeProbability(-abs(t))
