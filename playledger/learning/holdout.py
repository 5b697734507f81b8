"""Model evaluation on a holdout set of games."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.scratch import materialize_observed

log = logging.getLogger(__name__)

HELD_OUT_KEY_DIGITS = ("0", "1", "2")


def is_held_out() -> Column:
    """Flag 3/16 of games as held out, by hashed key so that all platforms of a game are in the same split."""
    return F.substring("game_id", 1, 1).isin(*HELD_OUT_KEY_DIGITS)


@dataclass(frozen=True)
class Predictions:
    """Predictions for all rows, with a holdout metric for both the model and its baseline."""

    rows: DataFrame
    metric: str
    model: float | None
    baseline: float | None


def root_mean_squared_error(actual: Column, predicted: Column) -> Column:
    return F.sqrt(F.avg(F.when(F.col("held_out"), F.pow(actual - predicted, 2))))


def accuracy(actual: Column, predicted: Column) -> Column:
    return F.avg(F.when(F.col("held_out"), (actual == predicted).cast("double")))


def evaluate_predictions(
    df: DataFrame,
    metric: Callable[[Column, Column], Column],
    actual: str,
    predicted: str,
) -> Predictions:
    """Compute and log a metric for the `predicted` and `baseline` columns, then drop `baseline`."""
    df, observed = materialize_observed(
        df,
        model=metric(F.col(actual), F.col(predicted)),
        baseline=metric(F.col(actual), F.col("baseline")),
    )
    result = Predictions(
        df.drop("baseline"), metric.__name__, observed["model"], observed["baseline"]
    )
    log.info(
        "Held-out %s of %s: %s; of its baseline: %s",
        result.metric,
        predicted,
        result.model,
        result.baseline,
    )
    return result
