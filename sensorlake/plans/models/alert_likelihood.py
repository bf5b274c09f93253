"""Predict the alert probability of each event, to detect missing or spurious alerts.

The model is a logistic regression on device type and binned temperature, battery and signal.
Events with identical features are aggregated into one weighted example, so the cost of fitting is
independent of the number of events.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    concat,
    exp,
    get,
    lit,
    log,
    when,
    width_bucket,
    zeroifnull,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.operators.joins import lookup
from sensorlake.plans.models.evaluation import EvaluationResult, record_evaluation
from sensorlake.rules import DEFAULT_LIMITS, DEVICE_TYPES
from sensorlake.schemas import READING_COLUMNS
from sensorlake.sources.scratch import materialise

# The same width applies to degrees, percentage points and dBm.
_BIN_WIDTH = 5
_FEATURES = [*READING_COLUMNS, "device_type"]
_ID_COLUMNS = ["event_id", "event_ts", "device_id", "is_alert"]


def _num_bins(reading: str) -> int:
    low, high = getattr(DEFAULT_LIMITS, reading)
    return round((high - low) / _BIN_WIDTH)


# One-hot vector length per feature: the bins, plus null, underflow and overflow.
_ONE_HOT_SIZE = max(map(_num_bins, READING_COLUMNS)) + 3


def _bin_index(reading: str) -> Column:
    low, high = map(lit, getattr(DEFAULT_LIMITS, reading))
    return width_bucket(reading, low, high, _num_bins(reading)) + 1


def _build_features(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Encode each event's features as integer indices, using 0 for missing values."""
    type_index = array_position(lit(list(DEVICE_TYPES)), col("device_type"))
    indices = zip(
        _FEATURES, [*map(_bin_index, READING_COLUMNS), type_index], strict=True
    )
    feature_cols = [
        zeroifnull(index).cast("int").alias(name) for name, index in indices
    ]
    return (
        lookup(events, devices.select("device_id", "device_type"), ["device_id"])
        .withColumn("is_alert", col("alert_flag").eqNullSafe(True))
        .select(*_ID_COLUMNS, "event_date", *feature_cols)
    )


def _one_hot(feature: str) -> Column:
    zero, index = lit(0.0), col(feature)
    before = array_repeat(zero, index)
    after = array_repeat(zero, _ONE_HOT_SIZE - 1 - index)
    return concat(before, lit([1.0]), after)


def _fit_probability_model(training: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so scoring avoids building vectors."""
    label = col("is_alert").cast("double").alias("label")
    examples = materialise(
        training.groupBy(*_FEATURES, label).count(), "alert-examples"
    )
    event_count, alert_count = examples.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.sum(col("count") * col("label")))
    ).first()
    if alert_count in (0, event_count):
        # With fewer than two classes, fall back to the Laplace-smoothed alert rate.
        return lit((alert_count + 1) / (event_count + 2))

    one_hot = concat(*map(_one_hot, _FEATURES))
    regression = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
    )
    model = regression.fit(examples.withColumn("features", array_to_vector(one_hot)))
    weights = zip(
        _FEATURES, model.coefficients.toArray().reshape(-1, _ONE_HOT_SIZE), strict=True
    )
    log_odds = sum(get(lit(coefs), name) for name, coefs in weights) + model.intercept
    return 1 / (1 + exp(-log_odds))


def _scores(predictions: DataFrame) -> dict[str, float | None]:
    label = col("is_alert").cast("double").alias("label")
    probability = col("probability")
    outcomes = materialise(
        predictions.groupBy(probability, label).count(), "alert-outcomes"
    )
    loss = -log(when(col("label") == 1, probability).otherwise(1 - probability))
    totals = outcomes.agg(
        *alias_columns(
            log_loss=F.sum(loss * col("count")) / F.sum("count"),
            both_outcomes=F.min("label") < F.max("label"),
        )
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="count", numBins=0
    )
    auc = evaluator.evaluate(outcomes) if totals.both_outcomes else None
    return {"auc": auc, "log_loss": totals.log_loss}


def score_recent_events(
    events: DataFrame, devices: DataFrame, test_days: int = 3
) -> EvaluationResult:
    """Predict the alert ``probability`` of each event in the last ``test_days`` days.

    The model is trained on all earlier events and scored by ``auc`` and ``log_loss`` on the test
    set.
    """
    examples = materialise(_build_features(events, devices), "alert-features")
    latest_date = examples.agg(F.max("event_date")).first()[0] or date.max
    is_test = col("event_date") > latest_date - timedelta(days=test_days)
    probability = _fit_probability_model(examples.filter(~is_test))
    predictions = examples.filter(is_test).select(
        *_ID_COLUMNS, probability.alias("probability")
    )
    return record_evaluation("Alert likelihood", predictions, **_scores(predictions))
