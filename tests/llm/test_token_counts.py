import pytest
from pyspark.sql import functions as F

from remanso.llm.encoding import resolve_tokenizer_path
from remanso.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, read_table, token_counts
from remanso.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    get_reference_token_ids,
    make_edge_case_corpus,
)
from tests.support import assert_rows, data_files


def compute_expected_counts(tokenizer_name, rows):
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(get_reference_token_ids(tokenizer_name, text)),
        )
        for doc_id, text, *_ in rows
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, path, large_tables, rows):
    counts_df = count_tokens(
        make_edge_case_corpus(spark, rows), resolve_tokenizer_path(BYTE_TOKENIZER), path
    )
    assert_rows(counts_df, compute_expected_counts(BYTE_TOKENIZER, rows))


def test_appends_only_distinct_cache_misses(spark, path):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    count_tokens(corpus(spark, ["a b", "c d e", "a b"]), tokenizer_path, path)
    assert spark.read.parquet(path).count() == 2
    second_batch = ["c d e", "new", "new"]
    assert_rows(
        count_tokens(corpus(spark, second_batch), tokenizer_path, path),
        compute_expected_counts(BYTE_TOKENIZER, enumerate(second_batch)),
    )
    assert spark.read.parquet(path).count() == 3
    cache_files = data_files(path)
    count_tokens(corpus(spark, second_batch), tokenizer_path, path)
    assert data_files(path) == cache_files


def test_texts_share_cache_entry_only_if_tokenized_identically(spark, path):
    texts = [
        "Hello  World",
        "hello\nworld",
        "x <|endoftext|>",
        "x <|ENDOFTEXT|>",
        "J\u030c",
        "j\u030c",
    ]
    for tokenizer_name, expected_entries in (
        (WORD_TOKENIZER, 5),
        (BYTE_TOKENIZER, 5 + 6),
    ):
        assert_rows(
            count_tokens(
                corpus(spark, texts), resolve_tokenizer_path(tokenizer_name), path
            ),
            compute_expected_counts(tokenizer_name, enumerate(texts)),
        )
        assert spark.read.parquet(path).count() == expected_entries


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, path):
    # The text intentionally contains invalid UTF-8.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff").cast("string").alias("text")
    )
    assert_rows(
        count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER), path),
        compute_expected_counts(BYTE_TOKENIZER, [(0, "a�")]),
    )


def test_token_counts_query_matches_reference_tokenizer(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected_counts = compute_expected_counts(
        BYTE_TOKENIZER, read_table(spark, data_dir).collect()
    )
    assert_rows(
        token_counts(spark, data_dir), [(*row, row[2] > 512) for row in expected_counts]
    )
