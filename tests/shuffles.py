"""Helpers for reading shuffle metrics from an executed query plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

_STAGE_PATTERN = re.compile(
    r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)"
)
_UNITS = {"B": 1, "KiB": 2**10, "MiB": 2**20}


def get_final_plan(rows: DataFrame) -> str:
    rows.collect()
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    return plan.getvalue()


def count_shuffled_rows(rows: DataFrame) -> float:
    return sum(
        float(count) for _, _, count in _STAGE_PATTERN.findall(get_final_plan(rows))
    )


def shuffled_bytes(rows: DataFrame) -> float:
    return sum(
        float(size) * _UNITS[unit]
        for size, unit, _ in _STAGE_PATTERN.findall(get_final_plan(rows))
    )
