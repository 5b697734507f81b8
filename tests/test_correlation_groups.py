import pandas as pd
import pytest
from pyspark.sql import functions as F

from playledger.operators import statistics
from playledger.reports import create_report_df
from playledger.scratch import materialize
from tests.shuffles import count_shuffled_rows


@pytest.mark.parametrize("method", [statistics.pearson, statistics.spearman])
def test_unpaired_groups_are_not_aggregated(spark, monkeypatch, method):
    shuffled_row_counts = []

    def materialize_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(statistics, "materialize", materialize_spy)
    xs = [(-1, 1.0), (-1, 4.0), (-2, 2.0), (-3, 3.0)]
    ys = [(-1, 5.0), (-2, 7.0), (-2, 90.0)]
    observations = [(key, x, None) for key, x in xs] + [(key, None, y) for key, y in ys]
    unpaired_df = spark.range(20_000).select("id", F.lit(None), F.lit(6.0))
    input_df = create_report_df(
        spark, observations, "name bigint, x double, y double"
    ).union(unpaired_df)
    result = method(
        input_df.withColumns({"series": F.lit("a"), "weight": F.lit(1)}),
        "series",
        "name",
    ).first()

    pairs = pd.DataFrame(
        [(x, y) for x_key, x in xs for y_key, y in ys if x_key == y_key]
    )
    expected = (
        (pairs.rank() if method is statistics.spearman else pairs).corr().iloc[0, 1]
    )
    assert (result.pair_count, result.correlation) == (4, pytest.approx(expected))
    assert 0 < max(shuffled_row_counts) < 1_000
