from pyspark.sql import functions as F

from playledger.operators import checks
from tests.shuffles import shuffled_bytes

UNIQUE_KEY_CHECK = checks.unique("t", "key")


def test_unique_check_passes_without_shuffling_full_keys(spark, monkeypatch):
    df = spark.range(1_000).select(
        F.lpad(F.col("id").cast("string"), 1_000, "k").alias("key")
    )
    df = df.union(spark.range(1).select(F.lit(None)))
    not_null_check = checks.not_null("t", "key")
    original_collect = type(df).collect
    collected_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(df),
            "collect",
            lambda self: collected_dfs.append(self) or original_collect(self),
        )
        assert checks.count_failures(
            {"t": df}.get, [UNIQUE_KEY_CHECK, not_null_check]
        ) == {UNIQUE_KEY_CHECK: 0, not_null_check: 1}
    assert 0 < sum(map(shuffled_bytes, collected_dfs)) < 100_000


def test_unique_check_distinguishes_duplicates_from_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    df = spark.range(200).union(spark.range(1)).toDF("key")
    assert checks.count_failures({"t": df}.get, [UNIQUE_KEY_CHECK]) == {
        UNIQUE_KEY_CHECK: 1
    }
