from collections import Counter, defaultdict

import pytest

from playledger.analytics import queries
from playledger.plans.dataset import Dataset


@pytest.fixture(scope="module")
def data(spark, medium_dir) -> Dataset:
    return Dataset(spark, medium_dir)


def test_distinct_counts_are_within_five_percent(spark, medium_dir, data):
    groups = defaultdict(list)
    for row in data.sales.collect():
        groups[row.manufacturer, row.release_year, False].append(row)
        groups[row.manufacturer, None, True].append(row)
    results = {
        row[:3]: row[3:]
        for row in queries.approx_distinct_titles(spark, medium_dir).collect()
    }
    assert results.keys() == groups.keys()
    for group_key, rows in groups.items():
        exact = len({row.game_name for row in rows}), len(
            {row.publisher_id for row in rows} - {None}
        )
        assert results[group_key][0] == len(rows)
        assert results[group_key][1:] == pytest.approx(exact, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, medium_dir, data):
    sales_by_genre = defaultdict(list)
    for row in data.sales.dropna(subset="global_sales").collect():
        sales_by_genre[row.genre_name].append(row.global_sales)
    results = queries.approx_sales_quantiles(spark, medium_dir).collect()
    assert {row.genre_name: row.sales_rows for row in results} == {
        genre: len(sales) for genre, sales in sales_by_genre.items()
    }
    for genre, count, *estimates in results:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in sales_by_genre[genre]
            assert (
                sum(units < estimate for units in sales_by_genre[genre])
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(units <= estimate for units in sales_by_genre[genre])
                >= (quantile - 0.005) * count - 1
            )


def test_finds_all_heavy_hitter_publishers(spark, medium_dir, data):
    counts = Counter(
        (row.publisher or "").strip(" ") for row in data.table("raw_sales").collect()
    )
    del counts[""]
    total = counts.total()
    results = queries.approx_heavy_publishers(spark, medium_dir).collect()
    assert {name for name, count in counts.items() if count >= 0.01 * total} <= {
        row.publisher_name for row in results
    }
    for name, estimate, total_rows in results:
        assert counts[name] >= 0.008 * total
        assert (estimate, total_rows) == (
            pytest.approx(counts[name], abs=0.002 * total),
            total,
        )


def test_overlap_error_is_within_three_percent_of_union_size(spark, medium_dir, data):
    sales_titles, catalog_titles = (
        {(row.name or "").strip(" ").lower() for row in data.table(table).collect()}
        - {""}
        for table in ("raw_sales", "raw_games")
    )
    exact = (
        len(sales_titles),
        len(catalog_titles),
        len(sales_titles | catalog_titles),
        len(sales_titles & catalog_titles),
    )
    (result,) = queries.approx_source_overlap(spark, medium_dir).collect()
    assert tuple(result) == pytest.approx(
        exact, abs=0.03 * len(sales_titles | catalog_titles)
    )
