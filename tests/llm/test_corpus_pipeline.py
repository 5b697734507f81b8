from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from playledger.llm.chunk_cache import word_tokenizer_file
from playledger.reports import create_report_df
from playledger.scratch import materialize
from tests.llm.texts import collect_sorted_by_id, generate_prose

TEXTS = {
    **{doc_id: generate_prose(doc_id, 80) for doc_id in range(20)},
    20: None,
    21: "",
    22: "spam " * 50,
    23: generate_prose(23, 200).replace(" ", " | "),
    24: generate_prose(1, 80),
    25: f"{generate_prose(2, 80)} kalo",
    26: f"{generate_prose(26, 40)} {generate_prose(99, 12)}",
    # Fake password for testing.
    27: f"{generate_prose(27, 80)} password=made-up-for-the-test",
    28: generate_prose(28, 20_000),
}
EXTRA_COLUMNS = [
    "kept",
    "n_words",
    "contaminated",
    "secrets",
    "component_id",
    "_row",
    "n_tokens",
]


def write_tables(spark, output_dir, texts: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, "made up", text and len(text) or 0)
        for doc_id, text in texts
    ]
    docs_df = create_report_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    tables = {
        "documents": docs_df.withColumns(
            dict.fromkeys(EXTRA_COLUMNS, F.lit("untouched"))
        ),
        "labels": create_report_df(
            spark,
            [(doc_id, 1) for doc_id in (0, 1, 2, 28)],
            "doc_id bigint, quality int",
        ),
        "benchmark": create_report_df(
            spark, [(1, generate_prose(99, 30))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [*TEXTS.items(), (0, TEXTS[0])])
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows = collect_sorted_by_id(docs_df)
        assert docs_df.dtypes == input_df.dtypes
        assert {row[column] for row in rows for column in EXTRA_COLUMNS} == {
            "untouched"
        }
        ids_by_stage[name] = [row.doc_id for row in rows]
    assert ids_by_stage == {
        "quality": [0, *range(20), 24, 25, 26, 27, 28],
        "near_duplicates": [*range(20), 26, 27, 28],
        "decontamination": [*range(20), 27, 28],
        "secrets": [*range(20), 27, 28],
    }
    expected_texts = TEXTS | {27: f"{generate_prose(27, 80)} password=[SECRET]"}
    assert all(
        (row.text, row.n_chars)
        == (expected_texts[row.doc_id], len(expected_texts[row.doc_id]))
        for row in rows
    )
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    encoded_rows = collect_sorted_by_id(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    )
    expected_token_ids = [
        tokenizer.encode(row.text, add_special_tokens=False).ids for row in rows
    ]
    assert [row.token_ids for row in encoded_rows] == expected_token_ids


def test_pipeline_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert "token_ids" in result_df.columns and result_df.collect() == []
