"""Reader for the text tables.

- `documents`: doc_id, text, lang, source, n_chars
- `labels`: doc_id, quality and toxic (each 0 or 1), for a subset of the documents
- `benchmark`: item_id, text
- `conversations`: conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.tables import table_path


def read_text_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` (a file or directory), including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table))
