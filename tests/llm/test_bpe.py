import hashlib
import json
import os
import random
from array import array

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playledger.llm import chunk_cache, queries
from playledger.llm.bpe import MergeTable, decode_tokens, encode_texts
from playledger.llm.chunk_cache import word_tokenizer_file
from playledger.reports import create_report_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_only_adds_columns,
    collect_sorted_by_id,
    documents,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def merges(library) -> MergeTable:
    return MergeTable(json.loads(library.to_str())["model"])


@settings(deadline=None, database=None)
@given(words=st.lists(st.text("aehlnost!.", min_size=1, max_size=24), max_size=30))
def test_shared_prefixes_do_not_affect_encoding(library, merges, words):
    words += [word[:length] for word in words for length in range(1, len(word))]
    expected = [
        array("i", (token.id for token in library.model.tokenize(word))).tobytes()
        for word in words
    ]
    assert merges.encode(words) == expected


def test_encoding_and_decoding_match_reference_tokenizer(spark, path, library):
    rng = random.Random(2)
    random_texts = [
        "".join(chr(rng.randrange(limit)) for _ in range(400))
        for limit in (0x80, 0x400, 0xD800) * 5
    ]
    special_token_text = (
        "It's we'LL<|endoftext|>a <|startoftext|><|ENDOFTEXT|> </w> 2024!?<|endoftext|>"
    )
    texts = [*EDGE_CASE_TEXTS, *random_texts, special_token_text]
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            encode_texts(documents(spark, texts), path, with_decoded=True)
        ),
        strict=True,
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            library.decode(ids, False),
        )


def test_decoding_skips_invalid_token_ids(spark, path, library):
    token_id_lists = [[500, None, -1, 999_999, 158], [], None, [None], [49_406, 7]]
    tokens_df = create_report_df(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    ).coalesce(1)
    expected = [
        library.decode(ids, skip_special_tokens=False)
        for ids in ([500, 158], [], [], [], [49_406, 7])
    ]
    assert [
        row.decoded for row in collect_sorted_by_id(decode_tokens(tokens_df, path))
    ] == expected


def test_full_cache_evicts_newest_entries(monkeypatch):
    cache_misses = []
    encoder = chunk_cache.MemoizedEncoder(
        lambda texts: [cache_misses.append(text) or text.encode() for text in texts]
    )
    monkeypatch.setattr(chunk_cache, "MEMO_BYTES", 60)
    for texts in (["a", "b", "c", "d"], ["d", "a", "long" * 50], ["b", "a"]):
        assert encoder(pa.array(texts, pa.large_string())).to_pylist() == [
            text.encode() for text in texts
        ]
    assert cache_misses == ["a", "b", "c", "d", "d", "long" * 50]


def test_rejects_non_byte_level_models():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable({"type": "BPE", "vocab": {"a": 0}, "merges": []})


def test_encode_texts_only_adds_columns(spark):
    assert_only_adds_columns(
        spark,
        lambda docs_df: encode_texts(docs_df, word_tokenizer_file(), True),
        "Some text.",
    )


def test_sample_document_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for row in queries.bpe_token_digests(spark, small_dir).collect():
        ids = tokenizer.encode(texts.pop(row.doc_id), add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs)
        assert row == (row.doc_id, len(ids), *digests)
    assert not texts
