"""Segment customers by payment behaviour using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import safe_divide
from martwright.plans.events import payments
from martwright.sources.inputs import Inputs, Source
from martwright.sources.scratch import materialise

# A standard deviation below this is treated as rounding error in a constant feature.
MIN_SPREAD = 1e-9


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return the behavioural features and assigned segment of each customer who has made a payment."""
    features = {
        "activity": F.ln("payments"),
        "reach": F.log1p("beneficiaries"),
        "abroad": F.col("international_share"),
        "digital": F.col("digital_share"),
    }
    customers = materialise(
        _build_customer_features(
            payments(Inputs.of(spark, source).read("event_store"))
        ),
        **{f"mean_{name}": F.avg(feature) for name, feature in features.items()},
        **{
            f"spread_{name}": F.stddev_pop(feature)
            for name, feature in features.items()
        },
    )
    if not customers.count:
        return customers.rows.withColumn("segment", F.lit(0))

    standardised = []
    for name, feature in features.items():
        mean = customers.measures[f"mean_{name}"]
        stddev = customers.measures[f"spread_{name}"]
        standardised.append(
            (feature - mean) / stddev if stddev > MIN_SPREAD else F.lit(0.0)
        )
    features_df = customers.rows.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _build_customer_features(payments_df: DataFrame) -> DataFrame:
    count = F.count("*")
    return (
        payments_df.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count.alias("payments"),
            F.count_distinct("beneficiary_id").alias("beneficiaries"),
            safe_divide(
                F.count_if(F.col("payment_class") == "international"), count
            ).alias("international_share"),
            safe_divide(F.count_if(F.col("risk_channel") == "digital"), count).alias(
                "digital_share"
            ),
        )
    )
