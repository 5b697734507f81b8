import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playledger.llm import queries
from playledger.llm.chunk_cache import word_tokenizer_file
from playledger.llm.token_store import ParquetLayout, write_tokens
from playledger.reports import create_report_df
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)

END_TOKEN_ID = 1


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_TOKEN_ID,
    ]


def test_documents_and_token_ranges_round_trip(spark, at_scale, tmp_path, ids_of):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(seed, seed) for seed in range(60))]
    docs = documents(spark, texts).withColumns(
        {"source": F.lit("made up"), "shard": F.lit("x"), "start": F.lit("x")}
    )
    store = write_tokens(
        docs.repartition(3),
        str(tmp_path),
        word_tokenizer_file(),
        END_TOKEN_ID,
        metadata=["source"],
    )
    expected = list(map(ids_of, texts))
    offsets = [0, *accumulate(map(len, expected))]
    assert store.shards().count() > 1
    assert [
        (row.start, row.n_tokens, row.token_ids, row.source)
        for row in collect_sorted_by_id(store.documents())
    ] == [(start, len(ids), ids, "made up") for start, ids in zip(offsets, expected)]
    stream = [token for ids in expected for token in ids]
    for start, stop in [
        (0, 1),
        (3, 40),
        (offsets[20], offsets[21]),
        (offsets[15] + 1, len(stream) + 9),
        (9, 9),
        (-5, 0),
    ]:
        segments = collect_sorted_by_id(store.token_range(start, stop))
        assert [token for segment in segments for token in segment.token_ids] == stream[
            max(start, 0) : stop
        ]
        assert all(
            segment.token_ids
            == stream[segment.start : segment.start + segment.n_tokens]
            for segment in segments
        )

    metadata_plan = (
        store.documents()
        .select("doc_id", "source")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "token_ids" not in metadata_plan
    assert (
        "PushedFilters: [Or(GreaterThan(shard,"
        in store.token_range(3, 40)._jdf.queryExecution().toString()
    )


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_requested_layout(spark, tmp_path, encoding, name):
    docs = documents(spark, (generate_prose(seed, 100) for seed in range(400)))
    write_tokens(
        docs,
        str(tmp_path),
        word_tokenizer_file(),
        END_TOKEN_ID,
        layout=ParquetLayout(encoding, row_group_bytes=16_000),
    )
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(tmp_path, "tokens").glob("*.parquet"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(400))
    row_groups = [
        file.metadata.row_group(index)
        for file in files
        for index in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files)
    for row_group in row_groups:
        id_column = row_group.column(0)
        token_column = row_group.column(row_group.num_columns - 1)
        assert (
            name in token_column.encodings
            and token_column.has_offset_index
            and id_column.has_column_index
        )


def test_writes_null_and_duplicate_ids(spark, tmp_path):
    docs = create_report_df(
        spark, [(5, "b"), (None, "a"), (5, "b"), (-1, None)], DOCUMENT_SCHEMA
    )
    stored_df = (
        write_tokens(docs, str(tmp_path), word_tokenizer_file(), END_TOKEN_ID)
        .documents()
        .orderBy("start")
    )
    assert stored_df.select("doc_id", "start").collect() == [
        (None, 0),
        (-1, 2),
        (5, 3),
        (5, 5),
    ]


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = write_tokens(
        documents(spark, []), str(tmp_path), word_tokenizer_file(), END_TOKEN_ID
    )
    assert store.documents().collect() == store.token_range(0, 5).collect() == []


def test_rejects_metadata_with_reserved_column_names(spark, tmp_path):
    with pytest.raises(ValueError, match="start"):
        write_tokens(
            documents(spark, []),
            str(tmp_path),
            word_tokenizer_file(),
            END_TOKEN_ID,
            metadata=["Start"],
        )


def test_stored_token_checksums_match_reference(spark, small_dir, ids_of):
    docs = collect_sorted_by_id(spark.read.parquet(f"{small_dir}/documents.parquet"))
    start = 0
    for doc, row in zip(
        docs,
        collect_sorted_by_id(queries.stored_token_checksums(spark, small_dir)),
        strict=True,
    ):
        ids = ids_of(doc.text)
        assert row == (
            doc.doc_id,
            start,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        start += len(ids)
