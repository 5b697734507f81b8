"""Tests for title, publisher and franchise matching. All titles and typos are synthetic."""

import random
import re
from collections import Counter

from playledger.matching import franchises, model, queries
from playledger.operators.joins import salted_join
from playledger.plans.catalog import catalog_fact, stage_catalog
from playledger.plans.dataset import Dataset
from playledger.plans.sales import sales_with_dimension_names, stage_sales
from tests import brute_force
from tests.compare import assert_same_rows, rows_of
from tests.rows import PLATFORMS, create_df, game, sale
from tests.shuffles import count_shuffled_rows


def build_labelled_sales(spark, rows):
    return sales_with_dimension_names(
        stage_sales(create_df(spark, "raw_sales", rows)),
        create_df(spark, "platform_mapping", PLATFORMS),
    )


def build_catalog_fact(spark, rows):
    return catalog_fact(stage_catalog(create_df(spark, "raw_games", rows), keep=["id"]))


def get_unmatched_and_catalog_names(spark, data_dir) -> tuple[set[str], set[str]]:
    data = Dataset(spark, data_dir)
    sales_names, catalog_names = (
        {row.game_name.lower() for row in df.collect()}
        for df in (data.sales, data.catalog)
    )
    return sales_names - catalog_names, catalog_names


def test_publisher_aliases_match_brute_force(spark, odd_dir):
    row_counts, units = Counter(), Counter()
    for row in Dataset(spark, odd_dir).sales.dropna(subset="publisher_name").collect():
        row_counts[row.publisher_name] += 1
        units[row.publisher_name] += row.global_sales or 0.0
    edges = [
        (a, b)
        for a in row_counts
        for b in row_counts
        if brute_force.edit_distance(a.lower(), b.lower(), 1) <= 1
    ]
    expected = [
        (
            name,
            min(group, key=lambda alias: (-row_counts[alias], alias)),
            len(group),
            sum(map(units.get, group)),
        )
        for name, group in brute_force.components(row_counts, edges).items()
    ]
    assert any(size > 1 for _, _, size, _ in expected)
    assert_same_rows(rows_of(queries.publisher_alias_groups(spark, odd_dir)), expected)


def test_franchises_group_sequels_editions_and_spin_offs(spark):
    franchise_titles = [
        "Sky Yard",
        "Sky Yard 2",
        "SKY-YARD III: Night",
        "The Sky Yard HD",
    ]
    franchise_titles += ["Sky Yárd - Origins", "Sky Yard Racing 2"]
    unrelated_titles = ["Sky", "Gold", "1942", "Sky Vivid", "?!"]
    sales_rows = [sale(name) for name in franchise_titles + unrelated_titles]
    sales_rows += [sale("Sky Yard 2", "0640"), sale("Sky Yard Sale", publisher="Other")]
    catalog_rows = [
        game(1, "Sky Yard Plus", metacritic=70),
        game(2, "Sky Yard Racing!"),
        game(3, "Unsold"),
    ]

    ranked_df = franchises.franchise_sales(
        build_labelled_sales(spark, sales_rows), build_catalog_fact(spark, catalog_rows)
    )

    by_franchise = {row.franchise_name: row for row in ranked_df.collect()}
    assert by_franchise.keys() == {"Sky Yard", "Sky Yard Sale", *unrelated_titles}
    top = by_franchise["Sky Yard"]
    assert (top.place, top.units, top.title_count, top.best_seller) == (
        1,
        12.6,
        6,
        "Sky Yard 2",
    )
    assert (top.catalog_games, top.mean_press_score, by_franchise["Gold"].place) == (
        2,
        75.0,
        2,
    )


def test_sequels_are_compared_with_immediate_predecessor(spark):
    units = {
        "Sky": 1.0,
        "Sky HD": 1.0,
        "Sky II: Night": 16.0,
        "Sky 4": 9.0,
        "Dive": 4.0,
        "Dive 2": 2.0,
        "DIVE 3": 2.0,
    }
    units |= {
        "Sky: Origins": 5.0,
        "Sky 2006": 5.0,
        "Flop": 0.0,
        "Flop 2": 1.0,
        "Unknown": None,
        "Unknown 2": 1.0,
    }
    sales_rows = [
        sale(name, na_sales=na, eu_sales=0.0, jp_sales=0.0, other_sales=0.0)
        for name, na in units.items()
    ]
    sequels_df = franchises.sequel_sales(
        build_labelled_sales(spark, [*sales_rows, sale(None)])
    )
    assert_same_rows(
        rows_of(sequels_df), [(2, 2, 18.0, 50.0, 2.0), (3, 1, 2.0, 0.0, 1.0)]
    )


def test_model_disambiguates_remakes_and_rejects_unrelated_similar_titles(spark):
    rng = random.Random(5)
    sales_rows, catalog_rows, expected = [], [], {}
    for i in range(600):
        name = " ".join(
            "".join(rng.choices("bcdfgaeiou", k=7)).title() for _ in range(2)
        )
        year = rng.randrange(1985, 2005)
        score = rng.randrange(30, 70)
        sales_rows.append(
            sale(name, year_of_release=float(year), critic_score=float(score))
        )
        original_fields = {
            "released": f"{year}-03-01",
            "metacritic": score + rng.randrange(-2, 3),
        }
        unrelated_fields = {"released": f"{year + 12}-03-01", "metacritic": score + 25}
        scenario = i % 10
        expected[name] = {0: None, 1: name[:3] + name[4:], 2: f"The {name} HD"}.get(
            scenario, name
        )
        if expected[name]:
            catalog_rows.append(game(2 * i, expected[name], **original_fields))
        if scenario in (0, 3):
            catalog_rows.append(
                game(
                    2 * i + 1,
                    name[:-1] + "z" if scenario == 0 else name.upper(),
                    **unrelated_fields,
                )
            )
    child_dfs = (
        create_df(spark, table, [])
        for table in ("raw_game_genres", "raw_game_platforms")
    )

    matches = model.match_titles(
        build_labelled_sales(spark, sales_rows),
        build_catalog_fact(spark, catalog_rows),
        *child_dfs,
    )

    accepted = {
        row.game_name: row.catalog_name
        for row in matches.rows.where("accepted").collect()
    }
    assert sum(
        accepted.get(name) == title for name, title in expected.items()
    ) >= 0.99 * len(expected)
    assert matches.held_out_accuracy > 0.9


def test_platform_and_genre_disambiguate_duplicate_titles_with_similar_year_and_score(
    spark,
):
    profiles = [
        ("P1", "Puzzle", "Pico", "Logic"),
        ("0640", "Racing", "Nano", "Cars"),
    ] * 200
    sales_rows = [
        sale(f"Game {i}", code, genre=genre)
        for i, (code, genre, _, _) in enumerate(profiles)
    ]
    catalog_rows = [game(i, f"Game {i}") for i in range(399)]
    catalog_rows.append(game(399, "GAME 0", metacritic=81, ratings_count=9_999))
    genres_df, platforms_df = (
        create_df(
            spark,
            f"raw_game_{column}s",
            [
                {"id": i, "list_pos": 0, column: profile[index]}
                for i, profile in enumerate(profiles)
            ],
        )
        for column, index in (("genre", 3), ("platform", 2))
    )
    matches_df = model.match_titles(
        build_labelled_sales(spark, sales_rows),
        build_catalog_fact(spark, catalog_rows),
        genres_df,
        platforms_df,
    ).rows
    match = matches_df.where("game_name = 'Game 0'").first()
    assert (match.catalog_name, match.candidate_count, match.accepted) == (
        "Game 0",
        2,
        True,
    )


def test_roman_numerals_are_treated_as_sequel_numbers_not_typos(spark):
    sales_df = build_labelled_sales(spark, [sale("Sky Yard II"), sale("Deep Dive IV")])
    catalog_df = build_catalog_fact(
        spark, [game(1, "Sky Yard"), game(2, "Sky Yard III"), game(3, "Deep Dive 4")]
    )
    child_dfs = (
        create_df(spark, table, [])
        for table in ("raw_game_genres", "raw_game_platforms")
    )
    matches_df = model.match_titles(sales_df, catalog_df, *child_dfs).rows
    assert rows_of(matches_df.select("game_name", "catalog_name")) == [
        ("Deep Dive IV", "Deep Dive 4")
    ]


def test_highly_ambiguous_title_counts_all_candidates_and_accepts_none(spark):
    catalog_df = build_catalog_fact(
        spark, [game(i, "Untitled", ratings_count=i) for i in range(500)]
    )
    child_dfs = (
        create_df(spark, table, [])
        for table in ("raw_game_genres", "raw_game_platforms")
    )
    (match,) = model.match_titles(
        build_labelled_sales(spark, [sale("Untitled")]), catalog_df, *child_dfs
    ).rows.collect()
    most_rated_id = catalog_df.where("id = 499").first().game_id
    assert (match.catalog_game_id, match.candidate_count, match.accepted) == (
        most_rated_id,
        500,
        False,
    )


def test_sales_rows_without_candidates_are_not_shuffled(spark, at_scale):
    sales_rows = [
        sale("Sky Yard"),
        sale("Sky Yarn"),
        *(sale("Deep Dive", f"P{i}") for i in range(3_000)),
    ]
    child_dfs = (
        create_df(spark, table, [])
        for table in ("raw_game_genres", "raw_game_platforms")
    )
    games_df = model._prepare_games(build_catalog_fact(spark, [game(1)]), *child_dfs)
    candidates_df = model._find_candidate_pairs(
        model._prepare_sales(build_labelled_sales(spark, sales_rows)), games_df
    )
    assert 0 < count_shuffled_rows(candidates_df) < 100
    actual = sorted((row.game_name, row.resemblance) for row in candidates_df.collect())
    assert actual == [("Sky Yard", "same_name"), ("Sky Yarn", "misspelt")]


def test_match_selection_does_not_shuffle_single_candidate_rows(spark):
    sales_df = build_labelled_sales(spark, [sale(f"Game {i}") for i in range(300)])
    catalog_rows = [game(i, f"Game {i}") for i in range(300)] + [
        game(300, "GAME 0", metacritic=10)
    ]
    child_dfs = (
        create_df(spark, table, [])
        for table in ("raw_game_genres", "raw_game_platforms")
    )
    matches_df = model.match_titles(
        sales_df, build_catalog_fact(spark, catalog_rows), *child_dfs
    ).rows
    assert 0 < count_shuffled_rows(matches_df) < 10
    assert Counter(row.candidate_count for row in matches_df.collect()) == {
        1: 299,
        2: 1,
    }


def test_fuzzy_match_join_does_not_shuffle_unmatched_games(
    spark, at_scale, monkeypatch
):
    joined_dfs = []

    def salted_join_spy(*args, **kwargs):
        joined_dfs.append(salted_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(model, "salted_join", salted_join_spy)
    catalog_df = build_catalog_fact(
        spark, [game(0), *(game(i, f"Game {i}") for i in range(1, 300))]
    )
    child_dfs = (
        create_df(spark, table, [])
        for table in ("raw_game_genres", "raw_game_platforms")
    )
    sales_df = model._prepare_sales(build_labelled_sales(spark, [sale("Sky Yarn")]))
    model._find_candidate_pairs(sales_df, model._prepare_games(catalog_df, *child_dfs))
    assert 0 < count_shuffled_rows(joined_dfs[0]) < 10
    assert rows_of(joined_dfs[0].select("text", "game.title")) == [
        ("skyyarn", "Sky Yard")
    ]


def test_in_place_staging_matches_default_and_shuffles_only_duplicate_keys(spark):
    extra_rows = [
        sale(" Game 1 ", global_sales=99.0),
        sale("Game 2"),
        sale("Game 3", global_sales=None),
        sale(None),
    ]
    raw_df = create_df(
        spark, "raw_sales", [*(sale(f"Game {i}") for i in range(300)), *extra_rows]
    )
    staged_df = stage_sales(raw_df, in_place=True)
    assert 0 < count_shuffled_rows(staged_df) < 10
    assert_same_rows(rows_of(staged_df), rows_of(stage_sales(raw_df)))
