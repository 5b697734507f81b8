"""Predict sales, and impute the critic scores and age ratings missing from the exports.

Categorical columns are hashed into a fixed number of features, so model size does not grow with the data, and
null or unseen values contribute nothing to a prediction. Regressions are fitted from moments computed in one pass.
Age ratings are predicted from grouped counts, so the number of classes is not limited.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.numbers import null_outside
from playledger.functions.text import blank_to_null
from playledger.functions.titles import series_key
from playledger.learning.holdout import (
    Predictions,
    accuracy,
    evaluate_predictions,
    is_held_out,
    root_mean_squared_error,
)
from playledger.operators.joins import lookup
from playledger.operators.ranking import mode_per_group
from playledger.plans.enriched import LAST_SALES_YEAR, most_rated_games, with_match_name
from playledger.plans.sales import GRAIN
from playledger.scratch import materialize, materialize_observed

NUM_HASHED_FEATURES = 2**10
# Pseudo-count: each effect is shrunk towards zero as if this many additional rows had shown no effect.
SHRINKAGE_ROWS = 20
# Candidate grouping keys whose most common age rating may be a better predictor than the genre's.
AGE_RATING_GROUPINGS = {
    "in_series": ("series",),
    "at_publisher": ("genre_id", "publisher_id"),
    "on_platform": ("genre_id", "platform_code"),
    "in_year": ("genre_id", "release_year"),
}

_EXAMPLE_COLUMNS = (*GRAIN, "held_out", "label", "features")


def _with_features(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_features: Mapping[str, Column],
) -> DataFrame:
    """Add a `features` vector of zero-filled numeric features, their non-null indicators and hashed categoricals."""
    inputs = {
        f"_{name}": F.ifnull(feature, F.lit(0.0))
        for name, feature in numeric_features.items()
    }
    inputs |= {
        f"_has_{name}": feature.isNotNull()
        for name, feature in numeric_features.items()
    }
    hasher = FeatureHasher(
        inputCols=categorical_cols,
        categoricalCols=categorical_cols,
        outputCol="_hashed",
        numFeatures=NUM_HASHED_FEATURES,
    )
    assembler = VectorAssembler(inputCols=[*inputs, "_hashed"], outputCol="features")
    return assembler.transform(hasher.transform(df.withColumns(inputs)))


def _reception_features() -> dict[str, Column]:
    """Return the user score and review count features, centred on typical values. Excludes the critic score."""
    return {
        "user_score": null_outside("user_score", 0, 10) - 7,
        "user_count": F.log1p(null_outside("user_count", low=0)) - 3,
        "critic_count": F.log1p(null_outside("critic_count", low=0)) - 3,
    }


def _scale_critic_score(score_col: str) -> Column:
    return (null_outside(score_col, 0, 100) - 70) / 10


def _with_ridge_prediction(
    df: DataFrame, num_examples: int, default: float
) -> DataFrame:
    """Fit a ridge regression on the labelled rows and add its `prediction`, or `default` if there are none."""
    if not num_examples:
        return df.withColumn("prediction", F.lit(default))
    regression = LinearRegression(
        regParam=SHRINKAGE_ROWS / num_examples, standardization=False, solver="normal"
    )
    return regression.fit(df.where(F.isnotnull("label"))).transform(df)


def _with_residual_correction(predictions: DataFrame, group_col: str) -> DataFrame:
    """Adjust `prediction` by the shrunk mean residual per group, for a column with too many distinct values to hash."""
    predictions = materialize(predictions)
    residual = F.col("label") - F.col("prediction")
    effects = predictions.groupBy(group_col).agg(
        (F.sum(residual) / (F.count(residual) + SHRINKAGE_ROWS)).alias("effect")
    )
    with_effects = lookup(predictions, effects, group_col)
    return with_effects.withColumn(
        "prediction", F.col("prediction") + F.ifnull("effect", F.lit(0.0))
    )


def _with_holdout_and_label(sales: DataFrame, target: Column) -> DataFrame:
    """Add the `held_out` flag and a `label` that is the target for training rows and null otherwise."""
    return sales.withColumns(
        {"held_out": is_held_out(), "label": F.when(~is_held_out(), target)}
    )


def predict_sales(sales: DataFrame) -> Predictions:
    """Predict log unit sales for each row with positive sales, from its scores and categorical features.

    The baseline is a simple linear regression on the critic score.
    """
    positive_sales = sales.where(F.col("global_sales") > 0).withColumn(
        "log_units", F.ln("global_sales")
    )
    categorical_cols = ["platform_code", "genre_id", "release_year", "esrb_rating"]
    features_df = _with_features(
        positive_sales,
        categorical_cols,
        {"press": _scale_critic_score("critic_score"), **_reception_features()},
    )
    df, train_stats = materialize_observed(
        _with_holdout_and_label(features_df, F.col("log_units")).select(
            *_EXAMPLE_COLUMNS, "log_units", "critic_score", "publisher_id"
        ),
        examples=F.count("label"),
        mean=F.coalesce(F.avg("label"), F.lit(0.0)),
        intercept=F.regr_intercept("label", "critic_score"),
        slope=F.regr_slope("label", "critic_score"),
    )
    predictions = _with_residual_correction(
        _with_ridge_prediction(df, train_stats["examples"], train_stats["mean"]).drop(
            "features"
        ),
        "publisher_id",
    )
    linear_baseline = F.lit(train_stats["intercept"]) + F.lit(
        train_stats["slope"]
    ) * F.col("critic_score")
    result = predictions.select(
        *GRAIN,
        "held_out",
        "log_units",
        F.col("prediction").alias("predicted_log_units"),
        F.coalesce(linear_baseline, F.lit(train_stats["mean"])).alias("baseline"),
    )
    return evaluate_predictions(
        result, root_mean_squared_error, "log_units", "predicted_log_units"
    )


def estimate_critic_scores(sales: DataFrame, catalog: DataFrame) -> Predictions:
    """Estimate a critic score for every row from its reception, its sales and its best catalogue match.

    The baseline is the catalogue's Metacritic score, falling back to the training mean.
    """
    games = most_rated_games(catalog).withColumn("is_covered", F.lit(True))
    keyed_sales = with_match_name(sales).withColumn(
        "is_covered", F.col("release_year") <= LAST_SALES_YEAR
    )
    base_features = {
        "units": F.ln("global_sales") + 1,
        "user_rating": null_outside("user_rating", 0, 5) - 3.5,
        **_reception_features(),
    }
    # Interaction terms let the other features carry more weight when the Metacritic score is missing.
    interactions = {
        f"{name}_alone": F.when(F.isnull("metacritic_score"), feature)
        for name, feature in base_features.items()
    }
    features_df = _with_features(
        lookup(keyed_sales, games, "match_name", "is_covered"),
        ["platform_code", "genre_id", "release_year"],
        {
            "catalog_press": _scale_critic_score("metacritic_score"),
            **base_features,
            **interactions,
        },
    )
    df, train_stats = materialize_observed(
        _with_holdout_and_label(features_df, F.col("critic_score")).select(
            *_EXAMPLE_COLUMNS, "critic_score", "metacritic_score"
        ),
        examples=F.count("label"),
        mean=F.coalesce(F.avg("label"), F.lit(50.0)),
    )
    result = _with_ridge_prediction(
        df, train_stats["examples"], train_stats["mean"]
    ).select(
        *GRAIN,
        "held_out",
        "critic_score",
        F.greatest(F.least("prediction", F.lit(100.0)), F.lit(0.0)).alias(
            "estimated_score"
        ),
        F.coalesce("metacritic_score", F.lit(train_stats["mean"])).alias("baseline"),
    )
    return evaluate_predictions(
        result, root_mean_squared_error, "critic_score", "estimated_score"
    )


def _with_majority_labels(
    df: DataFrame, train_df: DataFrame, groupings: Iterable[str]
) -> DataFrame:
    """Add the training label mode for each named `AGE_RATING_GROUPINGS` entry, and the genre or global mode as `baseline`."""
    for name, keys in {
        "baseline": ("genre_id",),
        **{name: AGE_RATING_GROUPINGS[name] for name in groupings},
    }.items():
        df = lookup(df, mode_per_group(train_df, keys, "label", name), *keys)
    global_mode = (
        train_df.groupBy("label")
        .count()
        .agg(F.min_by("label", F.struct(-F.col("count"), "label")))
    )
    return df.withColumn("baseline", F.coalesce("baseline", global_mode.scalar()))


def _select_predictive_groupings(train_df: DataFrame) -> list[str]:
    """Return the groupings that beat the baseline by two standard errors on a 25% validation split of games, best first."""
    is_validation = F.pmod(F.xxhash64("game_id"), F.lit(4)) == 0
    validation_df = _with_majority_labels(
        train_df.where(is_validation),
        train_df.where(~is_validation),
        AGE_RATING_GROUPINGS,
    )

    def margin_over_baseline(name: str) -> Column:
        gain = (F.col(name) == F.col("label")).cast("int") - (
            F.col("baseline") == F.col("label")
        ).cast("int")
        return (F.sum(gain) - 2 * F.sqrt(F.sum(F.abs(gain)))).alias(name)

    margins = (
        validation_df.agg(*map(margin_over_baseline, AGE_RATING_GROUPINGS))
        .first()
        .asDict()
    )
    significant = {
        name: value for name, value in margins.items() if value and value > 0
    }
    return sorted(significant, key=significant.get, reverse=True)


def predict_age_ratings(sales: DataFrame) -> Predictions:
    """Predict an age rating for every row with a decision list: the first non-null mode among the predictive groupings.

    The baseline, which is also the final fallback, is the most common rating in the row's genre.
    """
    columns = ["game_id", *GRAIN, "genre_id", "publisher_id", "release_year"]
    ratings = sales.select(*columns, blank_to_null("esrb_rating").alias("known_rating"))
    df = materialize(
        _with_holdout_and_label(ratings, F.col("known_rating")).withColumn(
            "series", series_key("game_name")
        )
    )
    train_df = df.where(F.isnotnull("label"))
    groupings = _select_predictive_groupings(train_df)
    result = _with_majority_labels(df, train_df, groupings).select(
        *GRAIN,
        "held_out",
        "known_rating",
        F.coalesce(*groupings, "baseline").alias("predicted_rating"),
        "baseline",
    )
    return evaluate_predictions(result, accuracy, "known_rating", "predicted_rating")
