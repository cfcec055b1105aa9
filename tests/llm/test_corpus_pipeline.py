"""End-to-end pipeline tests on a corpus that exercises every stage. All PII is synthetic."""

import pytest

import corpus_pipeline
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_labelled_rows,
    make_edge_case_rows,
    generate_prose,
)
from touchline.llm.pieces import decode_pieces, load_vocabulary
from touchline.llm.tables import materialize
from touchline.session import create_local_dataframe

ROWS = make_labelled_rows(160)
BENCHMARK_ITEM = generate_prose(30, 5_000)
INJECTED_DOCS = {
    "copy": (1_001, ROWS[21][1]),
    "near copy": (1_002, f"{ROWS[22][1]} kalo"),
    "leak": (
        1_003,
        f"{generate_prose(60, 5_001)} {BENCHMARK_ITEM} {generate_prose(30, 5_002)}",
    ),
    "contact": (1_004, f"{generate_prose(150, 5_003)} kim@mail.example"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [*(row[:2] for row in ROWS), *INJECTED_DOCS.values()]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    tables = {
        "documents": docs,
        "labels": create_local_dataframe(
            spark,
            [(doc_id, quality) for doc_id, _, quality in ROWS],
            "doc_id long, quality int",
        ),
        "benchmark": create_local_dataframe(
            spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, folder, own_shared_folder
):
    encoded_df = corpus_pipeline.run(spark, folder)
    expected = {doc_id: text for doc_id, text, quality in ROWS if quality}
    expected[1_004] = INJECTED_DOCS["contact"][1].replace("kim@mail.example", "[EMAIL]")
    assert sorted(
        encoded_df.select("doc_id", decode_pieces("ids", load_vocabulary())).collect()
    ) == sorted(expected.items())
    assert [path.name.partition("-")[0] for path in own_shared_folder.iterdir()] == [
        "sentencepiece"
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    for rows in (make_edge_case_rows(3_000), []):
        docs = materialize(
            documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
        )
        result_df = materialize(stage(spark, docs, folder))
        assert result_df.isEmpty() == (not rows)
        assert name == "sentencepiece" or (
            result_df.dtypes == docs.dtypes and result_df.exceptAll(docs).isEmpty()
        )
        if name != "quality_classifier":
            expected_rows = set(rows) if name == "ngram_jaccard_join" else rows
            assert collect_sorted_rows(result_df, "doc_id") == sort_rows(
                row[:1] for row in expected_rows
            )
