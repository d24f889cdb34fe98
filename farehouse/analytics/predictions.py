"""Models that train on trips picked up before a cutoff and score the remaining trips.

All are linear models on hashed features. Feature hashing needs no vocabulary, so null and unseen values need no
special handling, and model size does not grow with the data.
"""

import math
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    when,
)

from farehouse.functions.codes import CARD, CARD_AND_CASH_CODES
from farehouse.functions.measures import non_negative_or_null, duration_seconds
from farehouse.functions.times import timestamp_ntz_literal, is_weekend
from farehouse.operators.scratch import materialize, materialized
from farehouse.schemas import TRIP_KEY

SHORTEST_SECONDS = 60
LONGEST_SECONDS = 10_800
LONGEST_MILES = 100
# Fallback prediction when there is no training data.
DEFAULT_DURATION_SECONDS = 800

_NUM_FEATURES = 2**14
_OPTIMISER_PARAMS = {"weightCol": "weight", "standardization": False, "tol": 1e-4}
# Training usually converges within a few dozen iterations. Reaching this limit is treated as a failure.
MOST_ITERATIONS = 2000
# Ridge penalty as a pseudo-count: a rare zone's coefficient shrinks towards zero as if by this many zero-effect trips.
_PRIOR_ROWS = 3.0


def _log_bucket(name: str) -> Column:
    """Bucket a measure into log-scale categories so that outliers cannot dominate a model."""
    return floor(2 * log1p(non_negative_or_null(name))).cast("string")


def _context_features() -> dict[str, Column]:
    """Return the vendor, location and time features. String features are treated as categorical."""
    return {
        "vendor": col("vendor_id").cast("string"),
        "origin": col("pickup_location_id").cast("string"),
        "destination": col("dropoff_location_id").cast("string"),
        "hour": hour("pickup_datetime").cast("string"),
        "weekend": is_weekend("pickup_datetime"),
    }


def _aggregate_training_rows(
    training_df: DataFrame, features: list[str], is_classification: bool
) -> DataFrame:
    """Aggregate trips with identical features into weighted rows without changing the fit.

    Features have low cardinality, so the data scanned per optimiser iteration stays bounded as trip volume grows.
    """
    label = col("label").cast("double")
    weight = count("*").alias("weight")
    if is_classification:
        return training_df.groupBy(*features, label.alias("label")).agg(weight)
    return training_df.groupBy(*features).agg(avg(label).alias("label"), weight)


def _fit_and_score(
    trips: DataFrame,
    label: Column,
    features: dict[str, Column],
    learns: Column,
    output: Column,
    default: float,
) -> DataFrame:
    """Fit `label` on trips where `learns` is true; return the key, `output` and `score` of those where it is false.

    The score is a probability for a boolean label and an expected value for a numeric label. If the training
    set is empty, the score is `default`.
    """
    feature_columns = {f"feature_{name}": value for name, value in features.items()}
    columns = feature_columns | {"output": output, "label": label, "learns": learns}
    df = materialize(
        trips.select(*TRIP_KEY, *(value.alias(name) for name, value in columns.items()))
    )
    training_df = df.where("learns")
    scoring_df = df.where("NOT learns").drop("label")
    training_count = training_df.count()
    if training_count == 0:
        return scoring_df.select(*TRIP_KEY, "output", lit(default).alias("score"))

    is_classification = dict(df.dtypes)["label"] == "boolean"
    params = _OPTIMISER_PARAMS | {
        "regParam": _PRIOR_ROWS / training_count,
        "maxIter": MOST_ITERATIONS,
    }
    if is_classification:
        estimator = LogisticRegression(family="binomial", **params)
        score = vector_to_array(col("probability"))[1]
    else:
        estimator = LinearRegression(solver="l-bfgs", **params)
        score = col("prediction")
    hasher = FeatureHasher(
        numFeatures=_NUM_FEATURES, inputCols=list(feature_columns), outputCol="features"
    )
    with materialized(
        _aggregate_training_rows(training_df, list(feature_columns), is_classification)
    ) as weighted_df:
        model = Pipeline(stages=[hasher, estimator]).fit(weighted_df)
    if model.stages[-1].summary.totalIterations >= MOST_ITERATIONS:
        raise RuntimeError(
            f"the model did not converge within {MOST_ITERATIONS} iterations"
        )
    return model.transform(scoring_df).select(*TRIP_KEY, "output", score.alias("score"))


def predict_durations(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual and predicted duration in seconds for plausible silver trips picked up at or after `cutoff`.

    The model fits log duration, so hour and zones have multiplicative effects.
    """
    seconds = duration_seconds()
    miles = col("trip_distance")
    eligible = trips.where(
        seconds.between(SHORTEST_SECONDS, LONGEST_SECONDS)
        & (miles > 0)
        & (miles <= LONGEST_MILES)
    )
    features = _context_features() | {
        "weekend_hour": when(
            is_weekend("pickup_datetime"), hour("pickup_datetime").cast("string")
        ),
        "distance": F.round(log(miles + 0.1) * 20) / 20,
        "distance_band": _log_bucket("trip_distance"),
    }
    is_training = col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    scored = _fit_and_score(
        eligible,
        log(seconds),
        features,
        is_training,
        seconds,
        math.log(DEFAULT_DURATION_SECONDS),
    )
    predicted = least(
        greatest(exp("score"), lit(SHORTEST_SECONDS)), lit(LONGEST_SECONDS)
    )
    return scored.select(
        *TRIP_KEY,
        col("output").alias("actual_seconds"),
        predicted.alias("predicted_seconds"),
    )


def predict_tip_probabilities(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict tip probability for silver card trips picked up at or after `cutoff`, using only pre-payment features."""
    eligible = trips.where(
        (col("payment_type") == CARD) & non_negative_or_null("tip_amount").isNotNull()
    )
    features = _context_features() | {
        "trip_type": col("trip_type"),
        "rate": col("rate_code"),
        "passengers": _log_bucket("passenger_count"),
        "distance": _log_bucket("trip_distance"),
        "fare": _log_bucket("fare_amount"),
        "extra": _log_bucket("extra"),
        "congestion": _log_bucket("congestion_surcharge"),
    }
    tipped = col("tip_amount") > 0
    scored = _fit_and_score(
        eligible,
        tipped,
        features,
        col("pickup_datetime") < timestamp_ntz_literal(cutoff),
        tipped,
        0.5,
    )
    return scored.withColumnsRenamed({"output": "tipped", "score": "tip_probability"})


def predict_card_probabilities(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of card versus cash payment for trips with a null payment type and for a holdout set
    of labelled trips picked up at or after `cutoff`.

    Pass `silver.current_records` as `records`: silver's Unknown label conflates missing and unrecognised codes.
    """
    payment = col("payment_type")
    eligible = records.where(payment.isNull() | payment.isin(CARD_AND_CASH_CODES))
    features = _context_features() | {
        "tipped": non_negative_or_null("tip_amount") > 0,
        "distance": _log_bucket("trip_distance"),
        "fare": _log_bucket("fare_amount"),
    }
    is_card = payment == CARD_AND_CASH_CODES[0]
    is_training = payment.isNotNull() & (
        col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    )
    scored = _fit_and_score(eligible, is_card, features, is_training, is_card, 0.5)
    return scored.withColumnsRenamed({"output": "is_card", "score": "card_probability"})
