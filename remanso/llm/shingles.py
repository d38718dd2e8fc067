"""Build word shingle sets and find the shingles that occur in more than one set."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.llm.ragged import Ragged, find_run_starts
from remanso.llm.tasks import map_chunks, map_groups
from remanso.llm.words import Vocabulary, mix64, hash_ngrams, hash_whitespace_tokens
from remanso.session import get_shuffle_partitions

_POSTING_DTYPE = np.dtype([("shingle", np.uint64), ("set_id", np.int64)])
_POSTINGS_PER_BUCKET = 1 << 20
# A shingle is a hot key if it would fill a quarter of a bucket. Hot key detection affects skew, not correctness.
_SAMPLES_PER_BUCKET = 64
_MIN_HOT_SAMPLES = 16
_MAX_HOT_SHINGLES = 1 << 20
_UNBOUNDED_COUNT = 2**62


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles as 64-bit hashes in ascending order."""
    return hash_ngrams(hash_whitespace_tokens(texts), shingle_size).distinct()


def find_shared_shingles(sets: DataFrame) -> DataFrame:
    """Find shingles that occur in multiple sets, given materialized `set_id`, `shingles` and `size` (shingle count).

    Shingles with identical posting lists are interchangeable, so they are aggregated: `count` of a set's
    shingles share a posting list of length `holders`, and `label` is a negative hash of that list. A label can span
    several rows. Postings are shuffled as packed arrays into buckets of bounded size. Hot shingles skip the shuffle
    because they are already known to be shared; each gets its own label and an unbounded `holders` count.
    """
    num_sets, num_postings = sets.select(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    num_partitions = get_shuffle_partitions(sets.sparkSession)
    num_buckets = num_partitions * max(
        1, math.ceil(num_postings / num_partitions / _POSTINGS_PER_BUCKET)
    )
    hot_shingles = _find_hot_shingles(
        sets,
        num_sets,
        min(1.0, _SAMPLES_PER_BUCKET * num_buckets / max(num_postings, 1)),
    )
    hot_broadcast = sets.sparkSession.sparkContext.broadcast(hot_shingles)

    def pack_postings(chunk: pa.RecordBatch):
        postings = _build_postings(chunk)
        postings = np.delete(postings, hot_broadcast.value.find(postings["shingle"])[0])
        bucket_ids = (postings["shingle"] % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts = find_run_starts(bucket_ids[order])
        return [
            bucket_ids[order[starts]],
            Ragged(postings.take(order), np.append(starts, len(order))).to_binaries(),
        ]

    def emit_hot_shingles(chunk: pa.RecordBatch):
        postings = _build_postings(chunk)
        matches = postings[hot_broadcast.value.find(postings["shingle"])[0]]
        return [
            matches["set_id"],
            _set_sign_bit(matches["shingle"]),
            np.full(len(matches), _UNBOUNDED_COUNT),
            np.full(len(matches), 1),
        ]

    schema = "set_id long, label long, holders long, count long"
    sets = sets.select("set_id", "shingles")
    packed = map_chunks(
        sets, pack_postings, "bucket int, postings binary", sized_by="shingles"
    )
    aggregated = map_groups(
        packed.repartitionById(num_partitions, "bucket"),
        "bucket",
        _aggregate_shared_shingles,
        schema,
    )
    return (
        aggregated.union(
            map_chunks(sets, emit_hot_shingles, schema, sized_by="shingles")
        )
        if len(hot_shingles)
        else aggregated
    )


def _find_hot_shingles(sets: DataFrame, num_sets: int, fraction: float) -> Vocabulary:
    if num_sets * fraction < _MIN_HOT_SAMPLES:
        return Vocabulary.of([])
    counts = (
        sets.sample(fraction, seed=0)
        .select(F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_shingles = (
        counts.filter(F.col("count") >= _MIN_HOT_SAMPLES)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_SHINGLES)
    )
    return Vocabulary.of(hot_shingles.toArrow()["shingle"].to_numpy().view(np.uint64))


def _build_postings(chunk: pa.RecordBatch) -> np.ndarray:
    shingles = Ragged.of_hashes(chunk["shingles"])
    postings = np.empty(len(shingles.values), _POSTING_DTYPE)
    postings["shingle"], postings["set_id"] = shingles.values, np.repeat(
        chunk["set_id"].to_numpy(), shingles.lengths
    )
    return postings


def _aggregate_shared_shingles(bucket: pa.Table) -> list[np.ndarray]:
    postings = Ragged.of_bytes(bucket["postings"].combine_chunks()).values.view(
        _POSTING_DTYPE
    )
    shingles = np.sort(postings["shingle"])
    postings = postings[
        Vocabulary.of(shingles[1:][shingles[1:] == shingles[:-1]]).find(
            postings["shingle"]
        )[0]
    ]
    postings = postings[np.lexsort([postings["set_id"], postings["shingle"]])]
    postings = postings[find_run_starts(postings["shingle"], postings["set_id"])]

    run_starts = find_run_starts(postings["shingle"])
    posting_lists = Ragged(
        mix64(~postings["set_id"].view(np.uint64)), np.append(run_starts, len(postings))
    )
    rows = np.stack(
        [
            postings["set_id"],
            _set_sign_bit(posting_lists.sums())[posting_lists.rows],
            posting_lists.lengths[posting_lists.rows],
        ]
    )
    rows = rows[:, rows[2] > 1]
    rows = rows[:, np.lexsort(rows[:2])]
    run_starts = find_run_starts(*rows)
    return [*rows[:, run_starts], np.diff(run_starts, append=rows.shape[1])]


def _set_sign_bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes | np.uint64(1 << 63)).view(np.int64)
