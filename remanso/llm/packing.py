"""Pack documents into training sequences that each match a target mixture of sources."""

from collections.abc import Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.llm.corpus import stored, materialize_bucketed, select_texts
from remanso.llm.encoding import EOS_TOKEN_ID, TokenEncoder
from remanso.llm.ragged import Ragged, lengths_to_offsets
from remanso.llm.round_robin import RoundRobin
from remanso.llm.tasks import map_chunks
from remanso.operators.ordering import add_preceding_aggregate
from remanso.session import session_settings, get_shuffle_partitions

MOST_QUEUES = 256
_SLICES_PER_PARTITION = 4
_STARTS_PER_LIST = 16_384
# Sorting rows without token IDs takes several times their shuffle size in memory, so use smaller partitions.
_PLACING_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"}
_ID_TYPE = np.dtype("<u4")
_PIECES = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


def pack_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    other_weight: float | None = None,
    run: int = 32,
    end_id: int = EOS_TOKEN_ID,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the tokens into pieces that fill sequences of `window` tokens.

    Each `source` is a queue of documents, shuffled by `seed`. Deficit round-robin takes `run` tokens at a
    time from the queues, so every sequence matches the target mixture to within a few runs, and the error
    does not accumulate. A larger `run` splits documents less often; at `window`, the mixture holds across
    sequences instead of within them. Every token is packed exactly once: when a queue is exhausted, its share
    goes to the others. Only the last sequence can be incomplete. The result does not depend on partitioning.

    Without `weights`, the targets are proportional to each source's token count, so all queues finish together,
    and the 255 largest sources each get a queue. All other sources, including null, share a fallback queue.
    With `weights`, the fallback queue uses `other_weight`, which defaults to the smallest weight.

    Returns one row per piece with `doc_id`, `source`, `doc_tokens`, `start` and `length` within the document,
    `sequence_id`, `offset` within the sequence, and `ids` as little-endian unsigned 32-bit integers.
    A null or empty text produces only `end_id`; duplicate rows are each packed once.
    """
    all_weights = [
        *(weights or {}).values(),
        *([] if other_weight is None else [other_weight]),
    ]
    if window < 1 or run < 1 or any(weight <= 0 for weight in all_weights):
        raise ValueError("the window, the run and all weights must be positive")
    spark = docs.sparkSession
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    encoded_docs = materialize_bucketed(
        _add_file_row_numbers(_encode_documents(docs, tokenizer_path, end_id, seed)),
        "file",
        num_buckets,
    )
    sources = sorted(weights) if weights else _get_largest_sources(encoded_docs)
    queued_docs = encoded_docs.withColumn("queue", _get_queue_index(sources))
    tokens_by_queue = dict(
        queued_docs.groupBy("queue").agg(F.sum("doc_tokens")).collect()
    )
    queue_sizes = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    queue_weights = (
        [*map(weights.get, sources), other_weight or min(all_weights)]
        if weights
        else [max(size, 1) for size in queue_sizes]
    )
    schedule = RoundRobin.of(queue_sizes, queue_weights, window, run)
    return map_chunks(
        _join_queue_offsets(queued_docs, queue_sizes, num_buckets),
        lambda chunk: _split_into_pieces(chunk, schedule),
        _PIECES,
        sized_by="ids",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `ids` padded to `window`, unpadded `n_tokens` and `piece_offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padding = np.array(pad_id, _ID_TYPE).tobytes()
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, window * _ID_TYPE.itemsize, F.lit(padding)).alias(
                "ids"
            ),
            "n_tokens",
            F.col("pieces.offset").alias("piece_offsets"),
        )
    )


def _encode_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, seed: int
) -> DataFrame:
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        TokenEncoder.read(tokenizer_path)
    )

    def encode(chunk: pa.RecordBatch):
        ids = broadcast_encoder.value.encode(chunk["text"], end_id)
        # Downcast token IDs to uint16 when they fit, to reduce storage and shuffle size.
        downcast_ids = Ragged(
            ids.values.astype("<u2" if ids.values.max() < 2**16 else _ID_TYPE),
            ids.offsets,
        )
        return [
            chunk["doc_id"],
            chunk["source"],
            chunk["ticket"],
            ids.lengths,
            downcast_ids.to_binaries(),
        ]

    sort_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    texts = select_texts(
        docs, F.make_valid_utf8(F.col("source").cast("string")).alias("source")
    ).withColumn("ticket", sort_hash)
    return map_chunks(
        texts,
        encode,
        "doc_id long, source string, ticket long, doc_tokens long, ids binary",
        "text",
    )


def _add_file_row_numbers(rows: DataFrame) -> DataFrame:
    """Add the output `file` index (the partition ID) and a row `number` that is consecutive within that file."""
    return rows.withColumns(
        {"file": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
    )


def _get_largest_sources(encoded_docs: DataFrame) -> list[str]:
    token_counts = (
        encoded_docs.filter(F.isnotnull("source"))
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    return sorted(
        row.source
        for row in token_counts.orderBy(F.desc("tokens"), "source").take(
            MOST_QUEUES - 1
        )
    )


def _get_queue_index(sources: list[str]) -> Column:
    if not sources:
        return F.lit(0)
    queue_by_source = F.create_map(
        *map(
            F.lit,
            chain.from_iterable(
                (source, queue) for queue, source in enumerate(sources)
            ),
        )
    )
    return F.coalesce(
        F.try_element_at(queue_by_source, F.col("source")), F.lit(len(sources))
    )


def _join_queue_offsets(
    queued_docs: DataFrame, queue_sizes: list[int], num_buckets: int
) -> DataFrame:
    """Join `queue_start` onto the materialized documents. Token IDs are excluded from the sort and never shuffled."""
    with session_settings(queued_docs.sparkSession, _PLACING_SETTINGS):
        offsets = stored(
            _add_queue_offsets(queued_docs.drop("ids"), queue_sizes).select(
                "file", "number", "queue_start"
            )
        )
    # Spark uses bucketing only when joining on the bucket key alone, so collect each file's offsets into row-ordered lists.
    sorted_offsets = F.sort_array(F.collect_list(F.struct("number", "queue_start")))
    offset_lists = (
        offsets.repartition(num_buckets, "file")
        .groupBy("file", F.expr(f"number DIV {_STARTS_PER_LIST}"))
        .agg(
            F.min("number").alias("first"),
            sorted_offsets["queue_start"].alias("starts"),
        )
    )
    queue_start = F.get("starts", (F.col("number") - F.col("first")).cast("int"))
    return (
        queued_docs.join(offset_lists.hint("shuffle_hash"), "file")
        .filter(queue_start.isNotNull())
        .select(
            "doc_id",
            "source",
            "doc_tokens",
            "ids",
            "queue",
            queue_start.alias("queue_start"),
        )
    )


def _add_queue_offsets(queued_docs: DataFrame, queue_sizes: list[int]) -> DataFrame:
    """Add `queue_start`, each document's token offset in its queue. Large queues are prefix-summed in slices."""
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(
        queued_docs.sparkSession
    )
    slices_per_queue = F.lit(
        [
            float(num_slices * size // max(sum(queue_sizes), 1) + 1)
            for size in queue_sizes
        ]
    )[F.col("queue")]
    slice_index = F.floor(F.col("ticket") / 2.0**63 * slices_per_queue)
    sort_key = F.struct("ticket", "doc_id")
    with_offsets = add_preceding_aggregate(
        queued_docs,
        "queue_start",
        F.sum,
        F.col("doc_tokens"),
        sort_key,
        slice_index,
        ["queue"],
    )
    return with_offsets.withColumn("queue_start", F.zeroifnull("queue_start")).drop(
        "ticket"
    )


def _split_into_pieces(docs: pa.RecordBatch, schedule: RoundRobin) -> list:
    """Split documents into pieces using their queue offsets and the round-robin schedule."""
    queues, queue_starts, token_counts = (
        docs[name].to_numpy() for name in ("queue", "queue_start", "doc_tokens")
    )
    sequence_ids, split_points, offsets = schedule.turns(
        queues, queue_starts, queue_starts + token_counts
    )
    doc_offsets = lengths_to_offsets(token_counts)
    doc_indices = np.searchsorted(doc_offsets, split_points, "right") - 1
    starts = split_points - doc_offsets[doc_indices]
    lengths = np.diff(split_points, append=doc_offsets[-1])
    ids = Ragged.of_lengths(
        _upcast_token_ids(Ragged.of_bytes(docs["ids"]), token_counts), lengths
    ).to_binaries()
    return [
        docs["doc_id"].take(doc_indices),
        docs["source"].take(doc_indices),
        token_counts[doc_indices],
        starts,
        lengths,
        sequence_ids,
        offsets,
        ids,
    ]


def _upcast_token_ids(stored_ids: Ragged, token_counts: np.ndarray) -> np.ndarray:
    byte_widths = stored_ids.lengths // token_counts
    return np.concatenate(
        [stored_ids[row].view(f"<u{width}") for row, width in enumerate(byte_widths)],
        dtype=_ID_TYPE,
    )
