import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remanso.llm.bm25 import K1, B, Bm25Index, CollectionStats
from remanso.llm.decontamination import (
    LeakRules,
    build_contamination_report,
    decontaminate,
    find_leaks,
)
from remanso.llm.queries import benchmark_leaks, read_table
from remanso.llm.ragged import Ragged
from remanso.llm.words import mix64
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_rows, make_df

ITEM_SCHEMA = "item_id long, question string, answer string"
TERMS = st.lists(st.integers(1, 12), min_size=1, max_size=8)


def hash_terms(rows):
    return Ragged.of_lengths(
        mix64(np.array([term for row in rows for term in row], np.uint64)),
        list(map(len, rows)),
    )


def compute_relative_score(query, item, items):
    weights = {}
    mean_length = sum(map(len, items)) / len(items)
    for term, term_freq in Counter(item).items():
        doc_freq = sum(term in other for other in items)
        idf = math.log(1 + (len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
        weights[term] = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * len(item) / mean_length))
        )
    return sum(weight for term, weight in weights.items() if term in query) / sum(
        weights.values()
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(TERMS, min_size=1, max_size=40),
    st.lists(TERMS, max_size=10),
    st.floats(0.05, 1),
    st.integers(1, 5),
)
def test_block_max_wand_matches_brute_force_scoring(
    items, queries, threshold, block_size
):
    item_terms = hash_terms(items)
    query_terms = hash_terms(queries)
    stats = CollectionStats(
        len(items),
        item_terms.lengths.mean(),
        np.unique_counts(item_terms.distinct().values).counts,
    )
    index = Bm25Index.build(
        item_terms, np.ones(len(item_terms.values), bool), stats, block_size
    )
    positions, term_ids = index.terms.find(query_terms.values)
    hits = {
        (query, item): score
        for query, item, score in index.search(
            query_terms.rows[positions], term_ids, threshold
        )
    }
    for pair in np.ndindex(len(queries), len(items)):
        score = compute_relative_score(queries[pair[0]], items[pair[1]], items)
        assert hits.get(pair, score) == pytest.approx(score, abs=1e-6)
        assert (pair in hits) == (
            score >= threshold
        ) or threshold - 1e-6 < score < threshold


def leaks(spark, texts, items, *args, **kwargs):
    return find_leaks(
        corpus(spark, texts), make_df(spark, ITEM_SCHEMA, items), *args, **kwargs
    )


def test_detects_item_at_any_offset(spark):
    items = [(1, generate_text(1, 45), generate_text(2, 15))]
    texts = [
        f"{generate_text(3, offset)} {items[0][1]} {items[0][2]} {generate_text(4, 70)}"
        for offset in [*range(200), 90_000]
    ]
    actual = leaks(spark, texts, items).select(
        "document.doc_id", "question_overlap", "answer_overlap"
    )
    assert_rows(actual, [(doc_id, 1.0, 1.0) for doc_id in range(201)])


def test_verifies_question_and_answer_overlap(spark):
    question = generate_text(1, 30)
    words = generate_text(1, 30).split()
    texts = [
        f"Q: “{question.upper().replace(' ', ',\n')}”? The answer is Paris.",
        f"{question} Nobody knows.",
        " ".join([*words[:12], "changed", *words[13:], "paris"]),
        " and ".join(f"{word} {next_word}" for word, next_word in zip(words, words[1:]))
        + " paris",
        " ".join(words[:9]),
        " ".join(words[9:20]),
    ]
    items = [(7, question, "Paris")]
    actual = leaks(spark, texts, items).select(
        "document.doc_id", "question_overlap", "answer_overlap"
    )
    assert_rows(actual, [(0, 1.0, 1.0), (1, 1.0, 0.0), (2, 25 / 28, 1.0)])
    assert_rows(
        leaks(spark, texts, items, LeakRules(require_answer=True)).select(
            "document.doc_id"
        ),
        [(0,), (2,)],
    )


def test_sharded_index_matches_single_index_leaks_and_scores(spark):
    items = [
        (item_id, generate_text(item_id, 20 + item_id**2, vocabulary=60), None)
        for item_id in range(20)
    ]
    texts = [
        f"{generate_text(99, 300)} {question[len(question) // 4 :]}"
        for _, question, _ in items
    ]
    actual = leaks(spark, texts, items, index_terms=1000)
    assert_rows(
        actual.select("document.doc_id", "item_id", "answer_overlap"),
        [(n, n, None) for n in range(20)],
    )
    assert sorted(actual.collect()) == sorted(leaks(spark, texts, items).collect())


def test_handles_edge_case_documents_and_items(spark, large_tables):
    docs = make_edge_case_corpus(spark)
    leaked_item = (1, generate_text(8, 40), None)
    items = make_df(
        spark,
        ITEM_SCHEMA,
        [
            leaked_item,
            leaked_item,
            (None, generate_text(10, 40), ""),
            (3, None, None),
            (4, "one", "one"),
        ],
    )
    report = {
        row.doc_id: row.item_ids
        for row in build_contamination_report(docs, items).collect()
    }
    assert report == {8: [1], 9: [], 2**63 - 1: [1]}
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns
    expected = [
        row[:2]
        for row in EDGE_CASE_ROWS
        if row[1] not in (generate_text(8, 40), generate_text(10, 40))
    ]
    assert_rows(clean_docs.select("doc_id", "text"), expected)


def test_empty_inputs_produce_no_leaks(spark):
    assert (
        leaks(spark, [], [(1, generate_text(1, 20), None)]).isEmpty()
        and leaks(spark, [generate_text(1, 20)], []).isEmpty()
    )


def test_benchmark_leaks_reports_documents_containing_items(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    items, docs = (
        read_table(spark, data_dir, name).collect()
        for name in ("benchmark", "documents")
    )
    doc_texts = {doc.doc_id: " ".join(doc.text.lower().split()) for doc in docs}
    item_texts = {item.item_id: " ".join(item.text.lower().split()) for item in items}
    expected = {
        (doc, item)
        for doc in doc_texts
        for item in item_texts
        if item_texts[item] in doc_texts[doc]
    }
    actual = {
        (row.doc_id, item)
        for row in benchmark_leaks(spark, data_dir).collect()
        for item in row.item_ids
    }
    assert expected and actual == expected
