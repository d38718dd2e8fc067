from pathlib import Path

import pytest

import corpus_pipeline
from remanso.llm.corpus import stored
from remanso.sources.workspace import get_checkpoint_dir
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_rows, make_df

BENCHMARK_TEXT = generate_text(100, 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    make_df(
        spark, "item_id long, text string", [(0, BENCHMARK_TEXT), (1, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, data_dir):
    footer = "Subscribe to our newsletter, issue {}"
    injected_texts = {
        20: f"{generate_text(20, 200)}\n{footer.format(1)}",
        21: f"{generate_text(21, 200)}\n{footer.format(2)}",
        22: f"{generate_text(20, 200)} and four more words",
        23: f"{generate_text(23, 50)} {BENCHMARK_TEXT}",
    }
    docs = make_edge_case_corpus(
        spark,
        EDGE_CASE_ROWS
        + [(doc_id, text, "en", "web") for doc_id, text in injected_texts.items()],
    )
    removed_by_stage, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        input_df, docs = docs, stored(stage(spark, docs, data_dir))
        removed_by_stage[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .subtract(docs.select("doc_id"))
            .collect()
        }
    assert removed_by_stage == {
        "language_id": {1, 2, 3, -(2**63)},
        "line_dedup": {2**63 - 1},
        "near_duplicates": {22},
        "decontamination": {23},
        "packing": set(),
    }
    assert input_df.filter("doc_id = 21").first().text == generate_text(21, 200)


def test_empty_corpus_produces_empty_output(spark, data_dir):
    make_edge_case_corpus(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_materializing_stage_output_deletes_intermediate_tables(
    spark, data_dir, monkeypatch
):
    def list_table_dirs():
        return set(Path(get_checkpoint_dir(spark)).glob("table-*"))

    def drop_first(spark, docs, sf_dir):
        table_counts.append(len(list_table_dirs() - initial_dirs))
        return stored(docs).filter(f"doc_id >= {len(table_counts)}")

    corpus(spark, ["a", "b", "c", "d", "e"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_first", drop_first)] * 4)
    table_counts, initial_dirs = [], list_table_dirs()
    assert_rows(corpus_pipeline.run(spark, data_dir), [(4, "e")])
    assert table_counts == [0, 1, 1, 1] and len(list_table_dirs() - initial_dirs) == 1
    assert spark.read.parquet(f"{data_dir}/documents.parquet").count() == 5
