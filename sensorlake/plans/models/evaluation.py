"""Model evaluation results and score logging."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and holdout scores. A score is None if there are no held-out rows."""

    predictions: DataFrame
    scores: dict[str, float | None]


def record_evaluation(
    model_name: str, predictions: DataFrame, **scores: float | None
) -> EvaluationResult:
    """Log a model's scores and return them with its predictions."""
    log.info(
        "%s: %s",
        model_name,
        ", ".join(f"{name} = {value}" for name, value in scores.items()),
    )
    return EvaluationResult(predictions, scores)
