"""Helpers for building and checking small document DataFrames. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playledger.reports import create_report_df
from playledger.statements import load_statements

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def generate_prose(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "tu"),
) -> str:
    """Generate sentences of synthetic words from random syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "?!",
    "x",
    "One two THREE",
    "İSTANBUL ıi ΟΔΟΣ Kelvin STRAẞE é ́a",
    "no break line\u0085next\u001cfile　wide​zero\x00nul",
    "日本語のテキスト。😀👍🏽 ١٢٣ ½",
    "a" * 20_000,
    "again " * 3_000,
    generate_prose(0, 30_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a document DataFrame with sequential IDs starting at 0."""
    return create_report_df(spark, enumerate(texts), DOCUMENT_SCHEMA).coalesce(2)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def assert_only_adds_columns(
    spark: SparkSession, transform: Callable[[DataFrame], DataFrame], text: str
) -> None:
    """Assert that the transform sets its output columns per row and preserves all rows and other columns.

    Covers duplicate rows, nulls, conflicting or unusual column names and empty input.
    """
    baseline = (
        transform(documents(spark, [text])).drop("doc_id", "text").first().asDict()
    )
    df = create_report_df(
        spark, [(7, text), (7, text), (None, text)], DOCUMENT_SCHEMA
    ).coalesce(1)
    extra_columns = dict.fromkeys(["words", "_row", "col", "a.b"], "untouched")
    wide_df = df.withColumns(
        {name: F.lit("untouched") for name in [*baseline, *extra_columns]}
    )
    result = [row.asDict() for row in transform(wide_df).collect()]
    assert result == [
        {"doc_id": doc_id, "text": text, **extra_columns, **baseline}
        for doc_id in (7, 7, None)
    ]
    assert transform(df.where("doc_id < 0")).collect() == []
    assert len(transform(documents(spark, [None])).collect()) == 1


def load_statement_for_folder(folder: str, query_name: str) -> str:
    """Return a query's DuckDB statement, with its text tables read from the given folder."""
    ctes = ", ".join(
        f"{table} AS (FROM '{folder}/{table}.parquet')"
        for table in ("documents", "benchmark")
    )
    return f"WITH {ctes} FROM ({load_statements()[query_name]})"


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))
