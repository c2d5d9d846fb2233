"""Predict at handover whether a parcel will be delivered on time.

The model is a logistic regression on features available at handover: the delivery service, the
time of day, and the parcel's statuses so far.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    sort_array,
    struct,
    substring,
    timestamp_micros,
    transform,
    unix_micros,
)

from eventfold.functions.times import shifted, utc_hour
from eventfold.parcels.delivery import get_first_handovers
from eventfold.parcels.entries import StatusCodes
from eventfold.sources.versions import VersionedFolder, write_next_version

logger = logging.getLogger(__name__)

_NUM_FEATURES = 1024
_HOURS_PER_SHIFT = 3


@dataclass(frozen=True)
class BacktestResult:
    """Predictions for the holdout set, and the mean squared error of the model and the baseline.

    The baseline always predicts the on-time rate of the training set.
    """

    predictions: DataFrame
    report: DataFrame


def build_training_examples(
    entries: DataFrame, deadline: timedelta, codes: StatusCodes = StatusCodes()
) -> DataFrame:
    """Build one example per first handover: the `on_time` label and the features (`traits`) as of `handed_over_at`."""
    first_occurrences = (
        entries.filter(col("status") != codes.delivered)
        .groupBy("code", "status")
        .agg(F.min("status_time").alias("since"))
        .groupBy("code")
        .agg(collect_list(struct("status", "since")).alias("firsts"))
    )
    seen_statuses = F.filter(
        "firsts", lambda occurrence: occurrence.since <= col("handed_over_at")
    )
    feature_tokens = concat(
        array(
            concat(lit("service="), substring("code", 1, 2)),
            concat(
                lit("shift="),
                floor(utc_hour("handed_over_at") / _HOURS_PER_SHIFT).cast("string"),
            ),
        ),
        transform(
            seen_statuses, lambda occurrence: concat(lit("seen="), occurrence.status)
        ),
    )
    on_time = coalesce(
        col("delivered_at") <= shifted("handed_over_at", deadline), lit(False)
    )
    return (
        get_first_handovers(entries, codes)
        .join(first_occurrences, "code")
        .select(
            "code",
            "handed_over_at",
            on_time.alias("on_time"),
            sort_array(feature_tokens).alias("traits"),
        )
    )


def train_model(examples: DataFrame, model_path: str) -> None:
    """Fit the model and save it to `model_path`, which must not already exist.

    Identical examples are first aggregated into weighted rows, so the optimizer iterates over a small table.
    """
    weighted_examples = examples.groupBy("traits", "on_time").agg(
        count("*").cast("double").alias("weight")
    )
    # A pseudocount of 0.5 per class keeps the fit well defined when one class is missing from the data.
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        array().cast("array<string>").alias("traits"),
        (col("id") == 1).alias("on_time"),
        lit(0.5).alias("weight"),
    )
    train_df = _with_features(weighted_examples.unionByName(prior)).withColumn(
        "label", col("on_time").cast("double")
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.002, standardization=False, tol=1e-5, maxIter=50
    )
    estimator.fit(train_df).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Score examples with the saved model, replacing `traits` with the `probability` of on-time delivery."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_features(examples)
    )
    passthrough_columns = [name for name in examples.columns if name != "traits"]
    return scored.select(
        *passthrough_columns, vector_to_array("probability")[1].alias("probability")
    )


def run_backtest(
    entries: DataFrame,
    folder: str,
    deadline: timedelta = timedelta(hours=24),
    holdout_period: timedelta = timedelta(days=4),
    codes: StatusCodes = StatusCodes(),
) -> BacktestResult:
    """Train on older handovers and score those in the final `holdout_period` whose deadline has passed.

    Each run writes its examples, model, predictions and report as a new version in `folder`.
    """
    example_store = VersionedFolder(entries.sparkSession, f"{folder}/examples")
    examples = example_store.add(build_training_examples(entries, deadline, codes))
    model_path = f"{folder}/model/version={example_store.newest()}"
    max_event_time = timestamp_micros(
        lit(entries.agg(unix_micros(F.max("status_time"))).first()[0]).cast("bigint")
    )
    split_time = shifted(max_event_time, -holdout_period)
    handover_time = col("handed_over_at")

    train_df = examples.filter(handover_time < split_time)
    train_model(train_df, model_path)
    test_df = examples.filter(
        handover_time.between(split_time, shifted(max_event_time, -deadline))
    )
    predictions = write_next_version(
        score(test_df, model_path), f"{folder}/predictions"
    )

    label = col("on_time").cast("double")
    baseline_rate = lit(train_df.agg(avg(label)).first()[0]).cast("double")
    metrics = predictions.agg(
        count("*").alias("parcels"),
        avg(F.pow(col("probability") - label, 2)).alias("model_error"),
        avg(F.pow(baseline_rate - label, 2)).alias("baseline_error"),
    )
    report = write_next_version(metrics, f"{folder}/report")
    logger.info("Delivery model %s: %s", model_path, report.first().asDict())
    return BacktestResult(predictions, report)


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(df)
