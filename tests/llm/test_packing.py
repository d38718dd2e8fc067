import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from remanso.llm import packing
from remanso.llm.corpus import sanitize_text
from remanso.llm.encoding import resolve_tokenizer_path
from remanso.llm.packing import assemble_sequences, pack_mixture
from remanso.llm.queries import BYTE_TOKENIZER, mixture_packing, read_table
from remanso.llm.ragged import concat_ranges
from remanso.llm.round_robin import RUN_COST, RoundRobin
from remanso.session import session_settings
from remanso.sources.workspace import get_checkpoint_dir, temporary_tables
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    get_reference_token_ids,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import make_df, collect_rows, shuffle_writes


def pack(docs, **options):
    return pack_mixture(docs, resolve_tokenizer_path(BYTE_TOKENIZER), **options)


def compute_reference_queue_order(schedule):
    """Return the queue index of each token, using a sequential deficit round-robin scheduler."""
    remaining = schedule.sizes.tolist()
    deficits = [0] * len(schedule.sizes)
    order = []
    while any(remaining):
        for queue, quantum in enumerate(schedule.quanta):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= RUN_COST:
                run_length = min(schedule.run, remaining[queue])
                order += [queue] * run_length
                remaining[queue] -= run_length
                deficits[queue] -= RUN_COST
    return order


@settings(max_examples=150, deadline=None)
@given(
    queues=st.lists(
        st.tuples(st.integers(0, 200), st.integers(1, 30)), min_size=1, max_size=5
    ),
    window=st.integers(1, 50),
    run=st.integers(1, 60),
)
def test_window_allocations_match_sequential_scheduler(queues, window, run):
    schedule = RoundRobin.of(*zip(*queues), window, run)
    order = compute_reference_queue_order(schedule)
    for queue in set(order):
        expected = []
        for start in range(0, len(order), window):
            window_queues = sorted(order[start : start + window])
            if queue in window_queues:
                expected.append(
                    (
                        start // window,
                        order[:start].count(queue),
                        window_queues.index(queue),
                    )
                )
        assert list(zip(*schedule.turns(queue, 0, queues[queue][0]))) == expected


def compute_reference_positions(schedule):
    """Return the global output position of each token, grouped by queue."""
    order = compute_reference_queue_order(schedule)
    positions = defaultdict(list)
    for start in range(0, len(order), schedule.window):
        for position, queue in enumerate(
            sorted(order[start : start + schedule.window]), start
        ):
            positions[queue].append(position)
    return positions


@settings(max_examples=150, deadline=None)
@given(
    queues=st.lists(
        st.tuples(st.integers(1, 200), st.integers(1, 30)), min_size=1, max_size=5
    ),
    window=st.integers(1, 50),
    run=st.integers(1, 60),
    chance=st.randoms(),
)
def test_splits_arbitrary_spans_from_multiple_queues_in_one_batch(
    queues, window, run, chance
):
    schedule = RoundRobin.of(*zip(*queues), window, run)
    positions = compute_reference_positions(schedule)
    sampled_queues = chance.choices(range(len(queues)), k=6)
    spans = [
        (queue, *sorted(chance.sample(range(queues[queue][0] + 1), 2)))
        for queue in sampled_queues
    ]
    expected = [
        position
        for queue, start, end in spans
        for position in positions[queue][start:end]
    ]
    windows, split_points, offsets = schedule.turns(*np.transpose(spans))
    assert (
        concat_ranges(
            windows * window + offsets, np.diff(split_points, append=len(expected))
        ).tolist()
        == expected
    )


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def assert_contiguous(pieces, window):
    sequences = group_pieces(pieces, "sequence_id", "offset")
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, sequence_pieces in sequences.items():
        ends = list(accumulate(piece.length for piece in sequence_pieces))
        assert [piece.offset for piece in sequence_pieces] == [0, *ends[:-1]]
        assert ends[-1] == window or (
            sequence_id == len(sequences) - 1 and ends[-1] < window
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_packs_every_token_exactly_once(spark, rows):
    pieces = pack(make_edge_case_corpus(spark, rows), end_id=70_000).collect()
    assert_contiguous(pieces, 2048)
    packed_tokens = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    )
    assert packed_tokens == Counter(
        (row[0], *token)
        for row in rows
        for token in enumerate(
            [*get_reference_token_ids(BYTE_TOKENIZER, row[1]), 70_000]
        )
    )


def test_edge_case_rows_are_packed_in_hash_order(spark, large_tables, monkeypatch):
    monkeypatch.setattr(packing, "_STARTS_PER_LIST", 3)
    docs = make_edge_case_corpus(spark).coalesce(2)
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", sanitize_text()), 1)
    queues = {source: [] for source in ("books", "code", "web", None)}
    for row in docs.orderBy(sort_key).collect():
        queues[row.source] += [
            (row.doc_id, token)
            for token in [*get_reference_token_ids(BYTE_TOKENIZER, row.text), 1]
        ]
    sizes = [len(tokens) for tokens in queues.values()]
    positions = compute_reference_positions(RoundRobin.of(sizes, sizes, 2048, 32))
    expected = {
        position: token
        for queue, queue_tokens in enumerate(queues.values())
        for position, token in zip(positions[queue], queue_tokens)
    }
    assert expected == {
        position: (piece.doc_id, token)
        for piece in pack(docs).collect()
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4"), 2048 * piece.sequence_id + piece.offset
        )
    }


def test_token_ids_are_not_shuffled_or_broadcast(spark, monkeypatch):
    # Mimic a large corpus, which is not repartitioned across cores before tokenization.
    monkeypatch.setattr("remanso.llm.corpus.spread_for_parsing", lambda df: df)
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (seed, generate_text(seed, 2_000), "en", "ab"[seed % 2])
            for seed in range(100)
        ],
    )
    with shuffle_writes(spark) as shuffle_metrics:
        pieces_df = pack(docs)
        num_tokens = sum(piece.length for piece in pieces_df.collect())
    assert shuffle_metrics["bytes"] < num_tokens / 5
    assert "Broadcast" not in pieces_df._jdf.queryExecution().executedPlan().toString()


def test_packing_leaves_no_catalog_entries_or_temporary_tables(spark):
    def list_table_dirs():
        return set(Path(get_checkpoint_dir(spark)).glob("table-*"))

    initial_catalog = spark.catalog.listTables("default")
    initial_dirs = list_table_dirs()
    with temporary_tables():
        pieces_df = pack(make_edge_case_corpus(spark))
        assert (
            spark.catalog.listTables("default") == initial_catalog
            and not pieces_df.isEmpty()
        )
    assert list_table_dirs() == initial_dirs


@pytest.fixture(scope="module")
def three_sources(spark):
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (seed, generate_text(seed, 20 + seed), "en", "abc"[seed % 3])
            for seed in range(240)
        ],
    )


def test_sequences_match_target_mixture_until_source_is_exhausted(three_sources):
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    pieces = pack(three_sources, window=512, weights=weights, run=4).collect()
    assert_contiguous(pieces, 512)
    sequences = group_pieces(pieces, "sequence_id", "offset")
    cumulative_tokens = Counter()
    exhausted_at = max(piece.sequence_id for piece in pieces if piece.source == "a")
    assert exhausted_at > 50
    for sequence_id in range(exhausted_at):
        for source, weight in weights.items():
            num_tokens = sum(
                piece.length
                for piece in sequences[sequence_id]
                if piece.source == source
            )
            cumulative_tokens[source] += num_tokens
            assert (
                abs(num_tokens - 512 * weight) <= 8
                and abs(cumulative_tokens[source] - 512 * weight * (sequence_id + 1))
                <= 8
            )


def test_result_is_independent_of_partitioning(spark, three_sources):
    baseline = collect_rows(pack(three_sources, window=256))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        assert collect_rows(pack(three_sources.repartition(5), window=256)) == baseline


def test_small_sources_share_queue_without_losing_tokens(spark, monkeypatch):
    monkeypatch.setattr(packing, "MOST_QUEUES", 3)
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(seed, generate_text(seed, 30), "en", f"site{seed}") for seed in range(20)],
    )
    pieces = pack(docs, window=128).collect()
    assert_contiguous(pieces, 128)
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    assert len(pieces_by_doc) == 20
    assert all(
        sum(piece.length for piece in doc_pieces) == doc_pieces[0].doc_tokens
        for doc_pieces in pieces_by_doc.values()
    )


def test_sequences_are_assembled_and_padded(spark):
    docs = make_df(
        spark, DOCUMENT_SCHEMA, [(1, "one two three four five", "en", "web")]
    )
    sequences = (
        assemble_sequences(pack(docs, window=4), window=4, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    token_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert token_ids == [
        *get_reference_token_ids(BYTE_TOKENIZER, "one two three four five"),
        1,
        7,
        7,
    ]
    assert [row.n_tokens for row in sequences] == [4, 2]


def test_packing_query_checksums_match_reference_tokenizer(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pieces = mixture_packing(spark, data_dir).collect()
    assert_contiguous(pieces, 2048)
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for row in read_table(spark, data_dir).collect():
        token_ids, doc_pieces = (
            np.array([*get_reference_token_ids(BYTE_TOKENIZER, row.text), 1], "<u4"),
            pieces_by_doc[row.doc_id],
        )
        assert [*(piece.start for piece in doc_pieces), len(token_ids)] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
        assert all(
            piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
            for piece in doc_pieces
        )
