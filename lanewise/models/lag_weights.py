"""Ridge regression on lagged counts, to estimate how strongly each signal predicts a target series at each lag."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import MINUTE, bucket_number


def build_lag_features(
    aligned: DataFrame, target: str, signals: Sequence[str], lags: int, grain: timedelta
) -> DataFrame:
    """Build a `values` array for each bucket of an aligned series that has `lags` preceding buckets. The array holds
    every signal at every lag, followed by the bucket's `target` value.
    """
    lag_col = F.col("lag")
    exploded = aligned.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lags))))
    column_lags = [
        (signal, lag) for signal in signals for lag in range(1, lags + 1)
    ] + [(target, 0)]
    values = F.array(
        *(F.max(F.when(lag_col == lag, F.col(column))) for column, lag in column_lags)
    )
    lagged = exploded.groupBy(bucket_number("bucket", grain) + lag_col).agg(
        values.alias("values"), F.count("*").alias("seen")
    )
    return lagged.where(F.col("seen") == lags + 1).select("values")


def fit_lag_weights(
    aligned: DataFrame,
    target: str,
    signals: Sequence[str],
    lags: int,
    grain: timedelta,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a linear forecast of `target` and return the `weight` per `feature` and `lag_minutes`, plus the 'intercept'.

    Minimizes the squared residuals with an L2 `penalty` on the weights. The intercept is not regularized.
    Spark computes the means and co-moments, so only the small system of normal equations is solved on the driver.
    """
    n_cols = len(signals) * lags + 1
    entries = build_lag_features(aligned, target, signals, lags, grain).select(
        "values", F.posexplode("values").alias("i", "x")
    )
    moments = (
        entries.select("i", "x", F.posexplode("values").alias("j", "y"))
        .groupBy("i", "j")
        .agg(F.regr_sxy("y", "x"), F.avg("x"))
    )
    scatter = np.zeros((n_cols, n_cols))
    means = np.zeros(n_cols)
    for i, j, co_moment, mean in moments.collect():
        scatter[i, j], means[i] = co_moment, mean
    weights = np.linalg.solve(
        scatter[:-1, :-1] + penalty * np.eye(n_cols - 1), scatter[:-1, -1]
    )
    lag_minutes = [lag * grain // MINUTE for lag in range(1, lags + 1)]
    coefficients = {
        "feature": [signal for signal in signals for _ in lag_minutes] + ["intercept"],
        "lag_minutes": pa.array(lag_minutes * len(signals) + [0], pa.int32()),
        "weight": [*weights, means[-1] - means[:-1] @ weights],
    }
    return aligned.sparkSession.createDataFrame(pa.table(coefficients))
