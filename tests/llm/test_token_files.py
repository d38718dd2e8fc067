import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from remanso.llm.encoding import resolve_tokenizer_path
from remanso.llm.queries import WORD_TOKENIZER, read_table, token_files
from remanso.llm.token_files import TokenLayout, read_token_files, write_token_files
from remanso.session import session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    get_reference_token_ids,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_rows


def get_expected_token_ids(text):
    return [*get_reference_token_ids(WORD_TOKENIZER, text), 1]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_round_trip_returns_all_rows_in_doc_id_order(spark, path, rows):
    write_token_files(
        make_edge_case_corpus(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER), path
    )
    actual = read_token_files(spark, path).orderBy("start").collect()
    assert Counter((row.doc_id, *row.token_ids) for row in actual) == Counter(
        (row[0], *get_expected_token_ids(row[1])) for row in rows
    )
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.token_ids) for row in actual)
    )
    assert [row.doc_id for row in actual[1:]] == sorted(
        row[0] for row in rows if row[0] is not None
    )


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_use_configured_layout_and_support_pushdown(spark, path, encoding, name):
    texts = [generate_text(seed, 200) for seed in range(600)]
    layout = TokenLayout(
        encoding, row_group_bytes=64 << 10, page_bytes=8 << 10, page_documents=16
    )
    write_token_files(
        corpus(spark, texts),
        resolve_tokenizer_path(WORD_TOKENIZER),
        path,
        layout=layout,
    )
    footer = pq.read_metadata(min(Path(path, "tokens").glob("*.parquet")))
    assert footer.num_row_groups > 1
    doc_id_chunk, *_, token_ids_chunk = map(
        footer.row_group(0).column, range(footer.num_columns)
    )
    assert (
        name in token_ids_chunk.encodings
        and "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
    )
    assert doc_id_chunk.has_column_index and token_ids_chunk.has_offset_index

    tokens_df = read_token_files(spark, path)
    filtered_rows = (
        tokens_df.filter("doc_id BETWEEN 333 AND 350").orderBy("doc_id").collect()
    )
    assert [row.token_ids for row in filtered_rows] == [
        get_expected_token_ids(text) for text in texts[333:351]
    ]
    plan = (
        tokens_df.filter("doc_id = 5")
        .select("start")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,5)" in plan and "token_ids" not in plan


def test_token_files_query_matches_reference_tokenizer_across_shards(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected, start = [], 0
    for row in read_table(spark, data_dir).orderBy("doc_id").collect():
        token_ids = np.array(get_expected_token_ids(row.text), "<u4")
        expected.append((row.doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(token_files(spark, data_dir), expected)
