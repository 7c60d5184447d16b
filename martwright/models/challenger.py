"""Challenger model for the screening risk score: logistic regression on historical payment features."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.times import Period
from martwright.models.traits import PAYMENT_FEATURES, build_payment_features
from martwright.plans.events import RECEIVED_AT
from martwright.plans.outcomes import with_fraud
from martwright.sources.files import Folder
from martwright.sources.inputs import Inputs, Source
from martwright.sources.scratch import materialise, create_scratch_folder

FEATURES = (*PAYMENT_FEATURES, "customer_type")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChallengerResult:
    """Fraud ``scores`` for payments after the training period, and the area under their ROC curve."""

    scores: DataFrame
    area_under_roc: float


def train(labelled_df: DataFrame, model_path: str) -> None:
    """Fit the model on payments with ``FEATURES`` and ``is_fraud`` columns, and save it to a new folder.

    Feature hashing needs no vocabulary, so null and unseen values never cause errors. Identical examples are
    aggregated into one weighted row, so iteration cost scales with distinct examples rather than total payments.
    """
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.002, maxIter=30, tol=1e-4
    )
    examples_df = labelled_df.groupBy(
        *FEATURES, F.col("is_fraud").cast("double").alias("label")
    ).count()
    Pipeline(stages=[hasher, regression]).fit(examples_df).save(model_path)


def score(payments_df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``fraud_probability`` to payments that have the ``FEATURES`` columns."""
    scored_df = PipelineModel.load(model_path).transform(payments_df)
    return scored_df.select(
        *payments_df.columns,
        vector_to_array(F.col("probability"))[1].alias("fraud_probability"),
    )


def train_and_score(
    inputs: Inputs, folder: Folder, training_end: date
) -> ChallengerResult:
    """Train on data available before ``training_end`` and score payments from that date onwards.

    Writes the ``model`` and ``metrics.json`` to ``folder``. Evaluation uses all fraud claims received so far.
    """
    claims_df = inputs.read("fraud_claims")
    training_period = Period(end=training_end)
    features_df = build_payment_features(inputs.read("event_store")).select(
        "lifecycle_id", RECEIVED_AT, *FEATURES
    )
    is_training = training_period.holds_ms(RECEIVED_AT)
    payments = materialise(features_df, past=F.count_if(is_training))
    if not payments.measures["past"]:
        raise ValueError(f"there are no payments before {training_end} to train on")
    train_df = payments.rows.where(is_training)
    test_df = payments.rows.where(~is_training)
    train(
        with_fraud(train_df, claims_df.where(training_period.holds("ingest_ts"))),
        folder.path_of("model"),
    )

    scores_df = materialise(
        score(test_df, folder.path_of("model")).select(
            "lifecycle_id", "fraud_probability"
        )
    ).rows
    labelled_df = with_fraud(scores_df, claims_df).withColumn(
        "label", F.col("is_fraud").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability").evaluate(
        labelled_df
    )
    folder.write_text(
        "metrics.json",
        json.dumps({"training_end": str(training_end), "area_under_roc": auc}),
    )
    logger.info("area under the ROC curve from %s on: %.3f", training_end, auc)
    return ChallengerResult(scores_df, auc)


def fraud_probability_model(
    spark: SparkSession,
    source: Source,
    training_end: date = defaults.TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a model, then return the fraud probability of each payment after the training period."""
    folder = (
        Folder(spark, model_dir)
        if model_dir
        else create_scratch_folder(spark, "fraud-model")
    )
    return train_and_score(Inputs.of(spark, source), folder, training_end).scores
