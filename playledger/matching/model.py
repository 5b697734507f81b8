"""Probabilistic record linkage between sales rows and catalogue games.

Candidates are generated by title and scored on the other attributes. There are no labelled matches, so training
uses pseudo-labels: a sales row paired with its only same-name game is a positive example, and the same row paired
with an unrelated game is a negative one. From these a classifier learns the log odds of a match (`evidence`) based
on the agreement of years, scores, platforms, genres and age ratings. The prior odds of each match type
(`resemblance`) are then estimated from the log odds of its candidates.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.nested import array_or_empty
from playledger.functions.text import extract_digits, match_key
from playledger.functions.titles import title_key
from playledger.learning.holdout import is_held_out
from playledger.matching.titles import MAX_TYPOS
from playledger.operators.edit_distance import edit_distance_join
from playledger.operators.joins import salted_join
from playledger.operators.key_filter import split_by_keys, split_by_duplicate_keys
from playledger.operators.rows import first_matching_label
from playledger.plans.sales import GRAIN
from playledger.scratch import materialize, materialize_observed
from playledger.session import shuffle_partitions

log = logging.getLogger(__name__)

MIN_EXAMPLES = 50
MAX_LOG_ODDS = 20
MATCH_TYPES = ("same_name", "variant", "misspelt")

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class TitleMatches:
    """The best candidate for each sales row, and the classifier's accuracy on held-out examples."""

    rows: DataFrame
    held_out_accuracy: float | None


def match_titles(
    sales: DataFrame, catalog: DataFrame, genres: DataFrame, platforms: DataFrame
) -> TitleMatches:
    """Return the most likely game, its probability and an `accepted` flag for each sales row with a candidate.

    `sales` must include `genre_name`, and `catalog` must include the raw `id`.
    """
    rows = _prepare_sales(sales)
    games = _prepare_games(catalog, genres, platforms)
    candidates = materialize(_find_candidate_pairs(rows, games))
    ambiguous, unique = split_by_duplicate_keys(candidates, GRAIN)
    examples, counts = materialize_observed(
        _build_training_examples(candidates, ambiguous),
        training=F.count_if(~F.col("held_out")),
    )
    model = _train(examples) if counts["training"] >= MIN_EXAMPLES else None

    is_correct = (F.col("evidence") > 0) == (F.col("label") == 1)
    accuracy = (
        _with_log_odds(examples.where("held_out"), model)
        .agg(F.avg(is_correct.cast("double")))
        .first()[0]
    )
    log.info("Held-out accuracy of the title classifier: %s", accuracy)
    flagged = ambiguous.withColumn("contested", F.lit(True)).unionByName(
        unique.withColumn("contested", F.lit(False))
    )
    predictions = _with_log_odds(flagged.withColumn("clues", _match_features()), model)
    scored = materialize(
        predictions.select(
            *GRAIN,
            "contested",
            "game.game_id",
            "game.title",
            "games",
            "resemblance",
            "evidence",
        )
    )
    return TitleMatches(
        _select_best_candidates(scored, _estimate_prior_odds(scored)), accuracy
    )


def _prepare_sales(sales: DataFrame) -> DataFrame:
    sale = F.struct(
        "release_year",
        "critic_score",
        "user_score",
        "manufacturer",
        "genre_name",
        "esrb_rating",
    )
    join_key = title_key("game_name").alias("text")
    return materialize(
        sales.select(
            *GRAIN, join_key, is_held_out().alias("held_out"), sale.alias("sale")
        )
    )


def _prepare_games(
    catalog: DataFrame, genres: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Return each deduplicated `game` with its title key and the number of `games` it represents.

    Games with the same name and feature attributes are indistinguishable, so the one with the most ratings is kept.
    """
    enriched = catalog
    for child_df, column in ((genres, "genre"), (platforms, "platform")):
        values = child_df.groupBy("id").agg(
            F.sort_array(F.collect_set(column)).alias(f"{column}s")
        )
        enriched = enriched.join(values, "id", "left")
    attributes = [
        "release_year",
        "metacritic_score",
        "user_rating",
        "esrb_rating",
        "genres",
        "platforms",
    ]
    game = F.struct("game_id", F.col("game_name").alias("title"), *attributes)
    dedup_keys = [match_key("game_name"), *attributes]
    enriched = materialize(
        enriched.select("game_id", "game_name", "ratings_count", *attributes)
    )
    duplicates, unique = split_by_duplicate_keys(enriched, dedup_keys)
    representatives = duplicates.groupBy(*dedup_keys).agg(
        F.max_by(game, F.struct("ratings_count", "game_id")).alias("game"),
        F.count("*").alias("games"),
    )
    deduplicated = representatives.select("game", "games").union(
        unique.select(game, F.lit(1))
    )
    return materialize(
        deduplicated.select(title_key("game.title").alias("text"), "game", "games")
    )


def _find_candidate_pairs(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Pair each sales row with games that share its title key, falling back to keys within `MAX_TYPOS` edits.

    Fuzzy matches must have identical digits, so different instalments of a series do not match.
    """
    catalog_keys = materialize(games.select("text").distinct())
    unmatched_keys = materialize(
        rows.select("text").distinct().join(catalog_keys, "text", "left_anti")
    )
    fuzzy_matches = edit_distance_join(
        unmatched_keys, catalog_keys, MAX_TYPOS, same=extract_digits("text")
    )
    corrections = materialize(fuzzy_matches.toDF("text", "meant", "typos"))
    fuzzy_games, _ = split_by_keys(
        games.withColumnRenamed("text", "meant"), corrections, ["meant"]
    )
    # Key games by their misspellings too, so the much larger sales table is joined only once.
    game_aliases = salted_join(fuzzy_games, corrections, ["meant"], "game.game_id")
    game_lookup = games.unionByName(
        materialize(game_aliases.drop("meant")), allowMissingColumns=True
    )
    candidate_sales, _ = split_by_keys(rows, game_lookup, ["text"])
    match_type = first_matching_label(
        {
            "same_name": match_key("game_name") == match_key("game.title"),
            "variant": F.isnull("typos"),
        },
        otherwise="misspelt",
    )
    pairs = salted_join(
        game_lookup, candidate_sales, ["text"], spread_by="game.game_id"
    )
    return pairs.select(
        *GRAIN, "held_out", "sale", "game", "games", match_type.alias("resemblance")
    )


def _build_training_examples(candidates: DataFrame, ambiguous: DataFrame) -> DataFrame:
    """Build a balanced set of positive and negative examples, with their features in `clues`.

    Only `ambiguous` candidates can compete with another candidate for the same sales row.
    """
    is_same_name = F.col("resemblance") == "same_name"
    same_name_counts = (
        ambiguous.where(is_same_name)
        .groupBy(*GRAIN)
        .agg(F.sum("games").alias("rivals"))
    )
    ambiguous_keys = materialize(same_name_counts.where("rivals > 1"))
    maybe_ambiguous, unique = split_by_keys(
        candidates.where(is_same_name & (F.col("games") == 1)), ambiguous_keys, GRAIN
    )
    matches = unique.unionByName(
        maybe_ambiguous.join(ambiguous_keys, list(GRAIN), "left_anti")
    )
    # Negative sampling: ordering by hash makes the next row's game a pseudo-random choice.
    row_hash = F.col("shuffled")
    game_attributes = F.col("game").dropFields("game_id", "title").alias("game")
    matches = matches.select(
        F.xxhash64(*GRAIN).alias("shuffled"), "held_out", "sale", game_attributes
    )
    window = Window.partitionBy(
        F.pmod(row_hash, shuffle_partitions(candidates.sparkSession))
    ).orderBy(row_hash)
    with_negatives = matches.withColumn("stranger", F.lead("game").over(window))
    labelled = with_negatives.where(F.isnotnull("stranger")).select(
        "held_out",
        "sale",
        F.posexplode(F.array("stranger", "game")).alias("label", "game"),
    )
    return labelled.select("held_out", "label", _match_features().alias("clues"))


def _match_features() -> Column:
    """Build comparison features for a `sale` and a `game`, as string tokens for the classifier."""
    sale, game = F.col("sale"), F.col("game")

    def bucket_difference(name: str, difference: Column) -> Column:
        log2_bucket = F.ceil(F.log2(F.abs(difference) + 1))
        return F.concat(F.lit(f"{name} "), log2_bucket.cast("string"))

    def cross_features(name: str, sale_value: Column, game_values: Column) -> Column:
        return F.transform(
            array_or_empty(game_values),
            lambda value: F.concat(F.lit(f"{name} "), sale_value, F.lit("|"), value),
        )

    difference_features = F.array(
        bucket_difference(
            "years", sale.release_year.cast("double") - game.release_year
        ),
        bucket_difference("press", sale.critic_score - game.metacritic_score),
        bucket_difference("players", 10 * sale.user_score - 20 * game.user_rating),
    )
    return F.array_compact(
        F.concat(
            difference_features,
            cross_features("platform", sale.manufacturer, game.platforms),
            cross_features("genre", sale.genre_name, game.genres),
            cross_features("age", sale.esrb_rating, F.array(game.esrb_rating)),
        )
    )


def _train(examples: DataFrame) -> PipelineModel:
    """Fit naive Bayes in one pass, weighting features by their match/non-match frequency ratio (Fellegi-Sunter)."""
    stages = [
        HashingTF(
            inputCol="clues", outputCol="features", numFeatures=2**15, binary=True
        ),
        NaiveBayes(),
    ]
    return Pipeline(stages=stages).fit(examples.where(~F.col("held_out")))


def _with_log_odds(pairs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the clipped log odds of a match as `evidence`, or 0 if there were too few examples to train a model."""
    if model is None:
        return pairs.withColumn("evidence", F.lit(0.0))
    log_likelihoods = vector_to_array(F.col("rawPrediction"))
    log_odds = log_likelihoods[1] - log_likelihoods[0]
    clipped = F.greatest(F.least(log_odds, F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS))
    return model.transform(pairs).withColumn("evidence", clipped)


def _aggregate_candidates(
    scored: DataFrame,
    keys: Sequence[str],
    build_aggs: Callable[[Aggregate, Aggregate], list[Column]],
) -> DataFrame:
    """Aggregate candidates by `keys`, which must include the sales grain.

    `build_aggs` takes a sum function and a max function and returns the output columns. Sales rows with a single
    candidate use the identity function for both, which avoids shuffling them.
    """

    def identity(value: Column) -> Column:
        return value

    is_ambiguous = F.col("contested")
    grouped = scored.where(is_ambiguous).groupBy(*keys).agg(*build_aggs(F.sum, F.max))
    return grouped.unionByName(
        scored.where(~is_ambiguous).select(*keys, *build_aggs(identity, identity))
    )


def _mean_likelihood_ratio(games: Column, total: Aggregate) -> Column:
    """Return an aggregate expression for the mean likelihood ratio, weighted by each candidate's `games` count."""
    return total(F.exp("evidence") * games) / total(games)


def _estimate_prior_odds(scored: DataFrame) -> dict[str, float]:
    """Estimate, per match type, the odds that a sales row's true match is among its candidates of that type.

    The match rate is fitted by expectation-maximization on a histogram of fewer than 1,500 bins.
    """

    def aggregate_log_odds(total: Aggregate, _: Aggregate) -> list[Column]:
        return [
            F.round(F.ln(_mean_likelihood_ratio(F.col("games"), total)), 1).alias(
                "evidence"
            )
        ]

    row_log_odds = _aggregate_candidates(
        scored, [*GRAIN, "resemblance"], aggregate_log_odds
    )
    odds = {}
    for match_type, bins in (
        row_log_odds.groupBy("resemblance", "evidence")
        .count()
        .toPandas()
        .groupby("resemblance")
    ):
        ratios = np.exp(bins["evidence"].to_numpy())
        counts = bins["count"].to_numpy()
        match_rate = 0.5
        for _ in range(100):
            expected_matches = counts @ (
                match_rate * ratios / (match_rate * ratios + 1 - match_rate)
            )
            # Pseudocounts (two matches, one non-match) keep the rate away from 0 and 1 and favour the name match.
            match_rate = (expected_matches + 2) / (counts.sum() + 3)
        odds[match_type] = float(match_rate / (1 - match_rate))
    return odds


def _select_best_candidates(
    scored: DataFrame, prior_odds: dict[str, float]
) -> DataFrame:
    def aggregate_match_type(
        match_type: str, total: Aggregate, maximum: Aggregate
    ) -> Column:
        """Aggregate one match type into its best candidate and combined odds, or null if it has no candidates."""
        is_type = F.col("resemblance") == match_type
        prior = prior_odds.get(match_type, 1.0)
        games = F.when(is_type, F.col("games"))
        game = maximum(
            F.when(
                is_type, F.struct(F.exp("evidence").alias("ratio"), "game_id", "title")
            )
        )
        summary = F.struct(
            (prior * game.ratio / total(games)).alias("best_odds"),
            F.lit(match_type).alias("resemblance"),
            game.alias("game"),
            (prior * _mean_likelihood_ratio(games, total)).alias("all_odds"),
        )
        return F.when(game.isNotNull(), summary).alias(match_type)

    def aggregate_all_match_types(total: Aggregate, maximum: Aggregate) -> list[Column]:
        count = total(F.col("games")).alias("candidate_count")
        return [
            *(
                aggregate_match_type(match_type, total, maximum)
                for match_type in MATCH_TYPES
            ),
            count,
        ]

    # Candidates share their match type's prior. Probabilities are normalized over all candidates plus "no match".
    summaries = _aggregate_candidates(scored, GRAIN, aggregate_all_match_types)
    best = F.greatest(*MATCH_TYPES)
    probability = best.best_odds / (
        1
        + sum(
            F.ifnull(f"{match_type}.all_odds", F.lit(0.0)) for match_type in MATCH_TYPES
        )
    )
    return summaries.select(
        *GRAIN,
        best.game.game_id.alias("catalog_game_id"),
        best.game.title.alias("catalog_name"),
        best.resemblance.alias("resemblance"),
        "candidate_count",
        probability.alias("probability"),
        (probability >= 0.5).alias("accepted"),
    )
