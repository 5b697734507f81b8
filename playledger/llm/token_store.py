"""Storage for a tokenized corpus as Parquet list columns, optimized for selective reads.

`<folder>/tokens` has one file per shard and one row per document, sorted by `doc_id`. Row groups and pages are kept
small so that readers can skip data using the statistics and page indexes of the sorted columns.
`<folder>/shards` records each shard's global token offset. It is written last, so its presence marks the store as
complete.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers.models import Model

from playledger.functions import ColumnOrName
from playledger.llm.batches import sizes_to_offsets, broadcast_model, slice_texts
from playledger.llm.chunk_cache import ChunkCache, load_tokenizer, pack_ids
from playledger.llm.columns import text_or_empty

# A document's tokens occupy the range [`shard_start`, `shard_end`) within its shard.
_TOKEN_COLUMNS = (
    "shard_start bigint, shard_end bigint, n_tokens bigint, token_ids array<int>"
)
# Each slice requires a pass over the cache, so slices are larger here than elsewhere.
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet writer settings. Dictionary encoding suits unordered ids; delta encoding suits ids close in value."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": {"dictionary": True, "delta": False}[
                self.encoding
            ],
            **{
                f"parquet.enable.dictionary#{sorted_col}": False
                for sorted_col in ("doc_id", "shard_start", "shard_end")
            },
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large, so check sizes far more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 64,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a directory written by `write_tokens`."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Return one row per shard with its `doc_id` range, document and token counts, and `start` offset."""
        return self.spark.read.parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, metadata, `n_tokens`, `token_ids` and global `start` offset.

        Filtering on `doc_id` skips row groups and pages. No token data is read unless `token_ids` is selected.
        """
        return self._placed(self._rows())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the `documents` overlapping the token range [`start`, `stop`), with `token_ids` trimmed to it."""
        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        shard_offset = F.struct("shard", "start")
        low, high = (
            self.shards()
            .where(overlaps)
            .agg(F.min(shard_offset), F.max(shard_offset))
            .first()
        )
        if low is None or start >= stop:
            return self.documents().limit(0)
        shard = F.col("shard")
        after_start = (shard > low.shard) | (shard == low.shard) & (
            F.col("shard_end") > start - low.start
        )
        before_stop = (shard < high.shard) | (shard == high.shard) & (
            F.col("shard_start") < stop - high.start
        )
        slice_start = F.greatest("start", F.lit(start))
        count = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        sliced_ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            count.cast("int"),
        )
        docs = self._placed(self._rows().where(after_start & before_stop))
        return docs.withColumns(
            {"start": slice_start, "n_tokens": count, "token_ids": sliced_ids}
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/tokens")

    def _placed(self, df: DataFrame) -> DataFrame:
        # Safe to broadcast: the shard count is bounded by the writing session's shuffle partition count.
        joined = df.join(F.broadcast(self.shards().select("shard", "start")), "shard")
        start = F.col("start") + F.col("shard_start")
        return joined.withColumn("start", start).drop(
            "shard", "shard_start", "shard_end"
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    metadata: Sequence[str] = (),
    layout: ParquetLayout = ParquetLayout(),
) -> TokenStore:
    """Encode each text in full with the `tokenizers` library, append `eos_id`, and write the ids to a new directory.

    Only `doc_id` and the `metadata` columns are stored alongside the tokens. A reserved column name in `metadata`
    raises `ValueError`. Null or empty text is encoded as just `eos_id`. Null ids sort first, and rows with duplicate
    ids are all written, ordered by text hash. Empty input produces an empty store. The texts are shuffled once.
    """
    token_columns = StructType.fromDDL(_TOKEN_COLUMNS)
    if reserved := {name.lower() for name in metadata} & {
        "doc_id",
        "text",
        "shard",
        "start",
        *token_columns.names,
    }:
        raise ValueError(f"The store has its own columns {sorted(reserved)}.")
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_docs = (
        docs.select("doc_id", *metadata, text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
    )
    tokenizer = load_tokenizer(tokenizer_file)
    encoder = broadcast_model(
        docs.sparkSession,
        ChunkCache(partial(_encode_words, tokenizer.model), tokenizer),
    )
    schema = StructType([*sorted_docs.drop("text").schema, *token_columns])
    encoded = sorted_docs.mapInArrow(
        lambda batches: _encode_shard(batches, encoder.value, eos_id), schema
    )
    encoded.write.options(**layout.options()).parquet(f"{folder}/tokens")

    store = TokenStore(docs.sparkSession, folder)
    shards = (
        store._rows()
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{folder}/shards")
    return store


def ids_crc32(token_ids: ColumnOrName) -> Column:
    """Compute the CRC-32 of token ids as little-endian 32-bit integers, for verifying a data loader's output."""

    @F.arrow_udf("bigint")
    def checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )

    return checksums(token_ids)


def _encode_words(model: Model, words: list[str]) -> Iterator[bytes]:
    return (pack_ids([token.id for token in model.tokenize(word)]) for word in words)


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: ChunkCache, eos_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        remaining = batch.drop_columns("text")
        for texts in slice_texts(batch["text"], _SLICE_BYTES):
            id_lists = encoder(texts)
            sizes = id_lists.value_lengths().to_numpy().astype(np.int64) + 1
            offsets = sizes_to_offsets(sizes)
            ids = np.insert(
                id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:], eos_id
            )
            rows = remaining.slice(0, len(texts))
            remaining = remaining.slice(len(texts))
            yield (
                rows.append_column(
                    "shard_start", pa.array(tokens_written + offsets[:-1])
                )
                .append_column("shard_end", pa.array(tokens_written + offsets[1:]))
                .append_column("n_tokens", pa.array(sizes))
                .append_column("token_ids", pa.ListArray.from_arrays(offsets, ids))
            )
            tokens_written += len(ids)
