import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playledger.learning import clusters, effects, predictions
from playledger.learning.holdout import is_held_out
from playledger.plans.dataset import Dataset
from playledger.plans.sales import GRAIN, REGIONS
from playledger.reports import create_report_df
from playledger.scratch import materialize


@pytest.fixture(scope="module")
def data(spark, medium_dir) -> Dataset:
    return Dataset(spark, medium_dir)


@pytest.fixture(scope="module")
def sales(data):
    return materialize(data.sales)


@pytest.fixture(scope="module")
def fitters(data):
    """Map each target column to its fit function and a corrupt label that would distort the fit if leaked."""
    return {
        "global_sales": (predictions.predict_sales, 99.0),
        "critic_score": (
            lambda sales_df: predictions.estimate_critic_scores(sales_df, data.catalog),
            1,
        ),
        "esrb_rating": (predictions.predict_age_ratings, "X18"),
    }


def predicted(result: predictions.Predictions) -> list:
    return [row[-1] for row in result.rows.orderBy(*GRAIN).collect()]


@pytest.mark.parametrize("target", ["global_sales", "critic_score", "esrb_rating"])
def test_models_beat_baselines_without_holdout_leakage(sales, fitters, target):
    fit, corrupt_label = fitters[target]
    result = fit(sales)
    if target == "esrb_rating":
        assert result.model > result.baseline
    else:
        assert result.model <= 0.95 * result.baseline

    should_corrupt = is_held_out() & (F.col("global_sales") > 0)
    corrupted_result = fit(
        sales.withColumn(
            target, F.when(should_corrupt, corrupt_label).otherwise(F.col(target))
        )
    )
    assert None not in predicted(result)
    assert predicted(corrupted_result) == pytest.approx(predicted(result), abs=1e-6)


@pytest.mark.parametrize(
    ("target", "fallback"),
    [("global_sales", 0.0), ("critic_score", 50.0), ("esrb_rating", None)],
)
def test_models_use_fallback_when_training_set_is_empty(
    sales, fitters, target, fallback
):
    fit, _ = fitters[target]
    assert set(predicted(fit(sales.where(is_held_out())))) == {fallback}


def test_age_rating_model_matches_genre_baseline_with_many_classes(sales):
    genre = F.pmod(F.xxhash64("game_id"), F.lit(24)).cast("string")
    result = predictions.predict_age_ratings(
        sales.withColumns({"genre_id": genre, "esrb_rating": genre})
    )
    assert result.model == result.baseline == 1


def compute_ridge_lifts(sales_pdf: pd.DataFrame) -> dict[tuple[str, str], float]:
    factors = sales_pdf[list(effects.FACTORS.values())].set_axis(
        list(effects.FACTORS), axis="columns"
    )
    design = pd.get_dummies(factors, prefix_sep="=", dtype=float)
    y = np.log(sales_pdf.global_sales)
    coefficients = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ (y - y.mean())
    )
    return {
        tuple(level.split("=", 1)): lift
        for level, lift in zip(design.columns, np.exp(coefficients), strict=True)
    }


def collect_lifts(effects_df) -> dict[tuple[str, str], float]:
    return {(row.factor, row.level_name): row.lift for row in effects_df.collect()}


def test_effects_match_closed_form_ridge_solution(sales):
    sales_pdf = (
        sales.where("global_sales > 0")
        .select(*effects.FACTORS.values(), "global_sales")
        .dropna()
        .toPandas()
    )
    assert collect_lifts(effects.fit_sales_effects(sales)) == pytest.approx(
        compute_ridge_lifts(sales_pdf), rel=1e-9
    )


def test_effects_match_ridge_solution_above_max_dense_levels(spark):
    rows = [
        (f"g{i % 2}", f"p{i % 3}", f"c{i % 4 // 3}", 0.1 + i % 7) for i in range(60)
    ]
    schema = "genre_name string, platform_code string, publisher_name string, global_sales double"
    sales_df = create_report_df(spark, rows, schema)
    effects_df = effects.fit_sales_effects(sales_df, max_dense_levels=0)
    assert collect_lifts(effects_df) == pytest.approx(
        compute_ridge_lifts(sales_df.toPandas()), rel=1e-8
    )


def test_clusters_converge_with_lower_inertia_than_top_region_baseline(sales):
    games_df, fitted_clusters = clusters.cluster_by_regional_share(sales)
    games_pdf = games_df.toPandas()
    shares = games_pdf[list(clusters.SHARE_COLUMNS)]

    def compute_inertia(labels) -> float:
        return (
            ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = shares.groupby(games_pdf.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2)
    assert (
        np.allclose(centroids, [cluster.centre for cluster in fitted_clusters])
        and len(fitted_clusters) == 4
    )
    assert (
        distances[games_pdf.index, games_pdf.cluster_no] - distances.min(axis=1)
    ).max() <= 0.02
    assert compute_inertia(games_pdf.cluster_no) <= compute_inertia(
        shares.to_numpy().argmax(axis=1)
    )


@pytest.mark.parametrize("tastes", [0, 2, 5])
def test_no_empty_clusters_given_enough_distinct_share_profiles(spark, tastes):
    rows = [
        (f"{profile}/{scale}", 9.0 * scale, 1.0 * profile * scale, None, -1.0)
        for profile in range(tastes)
        for scale in (1, 2)
    ]
    schema = "game_name string, " + ", ".join(
        f"{column} double" for column in REGIONS.values()
    )
    games_df, _ = clusters.cluster_by_regional_share(
        create_report_df(spark, rows, schema)
    )
    assignments = {(row.eu_share, row.cluster_no) for row in games_df.collect()}
    assert len(assignments) == tastes
    assert {cluster_no for _, cluster_no in assignments} == set(range(min(tastes, 4)))
