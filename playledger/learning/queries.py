"""Query entry points for the models. Each takes a SparkSession and the directory of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from playledger.learning import clusters, effects, predictions
from playledger.plans.dataset import Dataset


def adjusted_sales_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sales lift of each genre, platform and publisher, controlling for the other factors."""
    return effects.fit_sales_effects(Dataset(spark, data_dir).unit_sales)


def sales_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual sales, to identify games that over- or underperformed."""
    return predictions.predict_sales(Dataset(spark, data_dir).sales).rows


def critic_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a critic score for every sales row."""
    dataset = Dataset(spark, data_dir)
    return predictions.estimate_critic_scores(dataset.sales, dataset.catalog).rows


def age_rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an age rating for every sales row."""
    return predictions.predict_age_ratings(Dataset(spark, data_dir).unit_sales).rows


def regional_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group games into four clusters by regional sales share."""
    games, _ = clusters.cluster_by_regional_share(Dataset(spark, data_dir).unit_sales)
    return games
