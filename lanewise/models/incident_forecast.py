"""Predict the probability of an upcoming incident from a service's recent errors, alerts and deploys.

Each example is a (service, five-minute bucket) pair with at least one of these signals. Features use only the current
and earlier buckets. The label indicates whether an incident is declared in the 30 minutes after the bucket.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import as_utc, floor_to_bucket, timestamp_lit
from lanewise.operators.dimensions import (
    is_error_log,
    is_create_event,
    is_type,
    with_required_payload_fields,
)
from lanewise.operators.series import sum_between
from lanewise.session import truncate_lineage
from lanewise.warehouse import Warehouse

log = logging.getLogger(__name__)

NAME = "incident_forecast"
BUCKET = timedelta(minutes=5)
HORIZON = timedelta(minutes=30)
SERIES = ("errors", "alerts", "raised_alerts", "deploys", "incidents")
# Lookback windows as (oldest, newest) offsets, in buckets before the example. Each series has one feature per window.
LOOKBACKS = ((0, 0), (2, 1), (6, 3), (24, 7), (288, 25))
FEATURES = [
    f"{series}_{oldest}_{newest}" for series in SERIES for oldest, newest in LOOKBACKS
]

_BANDS_PER_DOUBLING = 256


def build_examples(parsed: DataFrame) -> DataFrame:
    """Return `signals`, `label` and the `FEATURES` for each service and `t_bucket` with at least one signal."""
    relevant_events = parsed.where(
        is_error_log() | is_type("alert", "deploy") | is_create_event("incident")
    )
    conditions = (
        is_type("log"),
        is_type("alert"),
        is_create_event("alert"),
        is_type("deploy"),
        is_type("incident"),
    )
    bucket_counts = (
        with_required_payload_fields(relevant_events, "service")
        .groupBy("service", floor_to_bucket("ts_event", BUCKET).alias("t_bucket"))
        .agg(
            *(
                F.count_if(condition).alias(series)
                for series, condition in zip(SERIES, conditions)
            )
        )
    )
    feature_cols = [
        F.log1p(
            sum_between(
                series, ["service"], "t_bucket", -oldest * BUCKET, -newest * BUCKET
            )
        )
        for series in SERIES
        for oldest, newest in LOOKBACKS
    ]
    return bucket_counts.select(
        "service",
        "t_bucket",
        (F.col("errors") + F.col("alerts") + F.col("deploys")).alias("signals"),
        (sum_between("incidents", ["service"], "t_bucket", BUCKET, HORIZON) > 0).alias(
            "label"
        ),
        *(feature.alias(name) for name, feature in zip(FEATURES, feature_cols)),
    ).where(F.col("signals") > 0)


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression pipeline on the training examples."""
    regression = LogisticRegression(
        labelCol="target",
        probabilityCol="odds",
        family="binomial",
        regParam=0.01,
        tol=1e-4,
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    )
    return pipeline.fit(train_df.withColumn("target", F.col("label").cast("double")))


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score the examples, replacing their features with the predicted incident `probability`."""
    probability = vector_to_array(F.col("odds"))[1].alias("probability")
    return model.transform(examples).select(
        "service", "t_bucket", "signals", "label", probability
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC for the 'model' and the 'signals' count baseline, or null if only one class is present.

    The result is exact. Examples are aggregated by score and ranked within score bands to avoid a single-task sort.
    """
    rankings = scored.select(
        "label", F.col("probability").alias("model"), F.col("signals").cast("double")
    )
    score_counts = (
        rankings.unpivot("label", None, "ranking", "score")
        .groupBy("ranking", "score")
        .agg(
            F.count_if("label").cast("double").alias("hits"),
            F.count_if(~F.col("label")).alias("misses"),
        )
        .withColumn(
            "band", F.floor(F.log2(F.col("score") + 1e-30) * _BANDS_PER_DOUBLING)
        )
    )
    offset = F.sum("misses").over(
        Window.partitionBy("ranking").orderBy("band")
    ) - F.col("misses")
    bands = score_counts.groupBy("ranking", "band").agg(F.sum("misses").alias("misses"))
    score_counts = score_counts.join(
        bands.select("ranking", "band", offset.alias("in_lower_bands")),
        ["ranking", "band"],
    )
    in_band = (
        F.sum("misses").over(Window.partitionBy("ranking", "band").orderBy("score"))
        - F.col("misses") / 2
    )
    negatives_below = F.col("in_lower_bands") + in_band
    concordant_pairs = score_counts.withColumn(
        "in_order", F.col("hits") * negatives_below
    )
    return concordant_pairs.groupBy("ranking").agg(
        F.try_divide(F.sum("in_order"), F.sum("hits") * F.sum("misses")).alias(
            "roc_auc"
        )
    )


def train_and_score(
    warehouse: Warehouse, parsed: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on data before `cutoff`, save the model, and score the held-out examples with the saved model.

    The held-out ROC AUC is logged and saved. If the training set is empty, every probability defaults to 0.5.
    """
    examples = truncate_lineage(build_examples(parsed))
    # An example whose label window extends past the cutoff would leak held-out incidents into training.
    train_df = examples.where(
        F.col("t_bucket") <= timestamp_lit(as_utc(cutoff) - BUCKET - HORIZON)
    )
    test_df = examples.where(F.col("t_bucket") >= timestamp_lit(cutoff))
    if train_df.isEmpty():
        log.warning("no examples before %s to train on", cutoff)
        return test_df.drop(*FEATURES).withColumn("probability", F.lit(0.5))
    model_path = warehouse.output("models", NAME).replace(fit(train_df).save)
    scored = score(PipelineModel.load(model_path), test_df)
    report = warehouse.save(f"{NAME}_quality", roc_auc(scored))
    log.info("held-out ROC AUC: %s", dict(report.collect()))
    return scored
