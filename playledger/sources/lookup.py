"""Reader for the manually maintained platform lookup table."""

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.tables import schema_of


def read_platform_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with platform_code, platform_name and manufacturer columns.

    Codes are read as strings to preserve leading zeros (e.g. 0640). A header mismatch or malformed line fails the read.
    """
    return spark.read.csv(
        path,
        schema_of("platform_mapping"),
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
