"""Test that key filtering keeps unmatched rows out of shuffles without dropping matching rows."""

import pytest
from pyspark.sql import functions as F

from playledger.operators import key_filter
from playledger.operators.joins import join_on_name
from playledger.sources.warehouse import Warehouse
from tests.shuffles import count_shuffled_rows


def create_tagged_df(spark, *bounds):
    return spark.range(*bounds).withColumn("tag", F.md5(F.col("id").cast("string")))


@pytest.mark.parametrize("words", [1, key_filter.FILTER_WORDS])
def test_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch, words):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    df = spark.range(600).select(F.nullif(F.col("id") % 300, F.lit(1)).alias("id"))
    keys_df = spark.range(0, 300, 3).select(F.col("id").cast("double"))
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in key_filter.split_by_keys(df, keys_df, ["id"])
    )
    assert len(candidate_ids) + len(unmatched_ids) == 600
    assert all(candidate_ids.count(key) == 2 for key in range(0, 300, 3))


def test_join_on_name_does_not_shuffle_unmatched_rows(spark, at_scale):
    right_df = create_tagged_df(spark, 100).select(
        F.col("id").alias("key"), F.upper("tag").alias("name")
    )
    joined_df = join_on_name(
        create_tagged_df(spark, 20_000), right_df, "tag", "name", "key"
    )
    assert 0 < count_shuffled_rows(joined_df) < 1_000
    assert sorted((row.id, row.key) for row in joined_df.collect()) == [
        (i, i) for i in range(100)
    ]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_merge_does_not_shuffle_unchanged_rows(
    spark, settings, monkeypatch, tmp_path, broadcast_bytes
):
    monkeypatch.setattr("playledger.sources.warehouse.MIN_FILE_BYTES", 100)
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    shuffled_row_counts = []

    class ShuffleTrackingWarehouse(Warehouse):
        def _write_partitions(self, table, df, keys, count):
            shuffled_row_counts.append(count_shuffled_rows(df))
            return super()._write_partitions(table, df, keys, count)

    warehouse = ShuffleTrackingWarehouse(spark, str(tmp_path), partition_bytes=120_000)
    warehouse.replace("t", create_tagged_df(spark, 20_000))
    expected = dict(warehouse.read("t").collect())
    for start in (0, 19_950):
        warehouse.merge(
            "t", spark.range(start, start + 100).withColumn("tag", F.lit("new")), ["id"]
        )
        expected |= dict.fromkeys(range(start, start + 100), "new")
    assert sorted(warehouse.read("t").collect()) == sorted(expected.items())
    assert warehouse.read_matching("t", spark.range(500, 501)).collect() == [
        (500, expected[500])
    ]
    assert 0 < max(shuffled_row_counts) < 1_000
