"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

Three lossless filters determine which sets are compared in a signature tree:

1. Deduplication: documents with identical shingle sets are collapsed into one set.
2. Prefix filtering: a set that has a match shares a fixed fraction of its smallest shingle hashes (its probe).
   Counting this overlap needs a third of the shingles and prunes most of a corpus.
3. Blocking: similar sets share one of their rarest shingles. Sets connected this way form a block, and each block
   gets its own tree. Boilerplate is seldom among the rarest shingles, so it does not merge unrelated blocks.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remanso.llm.components import components
from remanso.llm.corpus import (
    build_document_key,
    key_by_document,
    stored,
    stores_result,
    select_texts,
    sanitize_text,
)
from remanso.llm.shingles import find_shared_shingles, build_shingle_sets
from remanso.llm.signature_forest import find_similar_components, find_similarity_edges
from remanso.llm.tasks import chunked_udf
from remanso.operators.joins import lookup
from remanso.operators.ordering import get_top_n_per_group

_PREFIX_EXTENSION_PERCENT = 10


def find_jaccard_components(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Texts are split on ASCII whitespace, with A to Z lowercased. Shingles are distinct n-grams of `words`
    words, compared as 64-bit hashes; a shorter text is one shingle. Two rows match if the Jaccard similarity
    of their shingle sets is at least `percent` percent. Texts without words, including nulls, never match.
    Rows with a null id are matched normally; a component containing only such rows has a null id.
    """
    return _find_component_roots(docs, words, percent).select(
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component. Rows with the same id and text are deduplicated."""
    representatives = _find_component_roots(docs, words, percent).filter(
        F.col("document") == F.col("first")
    )
    representative_rows = key_by_document(docs).join(
        representatives.select("document"), "document", "semi"
    )
    return get_top_n_per_group(
        representative_rows, ["document"], [F.xxhash64(F.col("row").cast("string"))], 1
    ).select("row.*")


@stores_result
def jaccard_links(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return all similarity edges as `doc_id`, `earlier_id` and whether their shingle sets are `equal`.

    Documents with identical sets link only to the first one, which represents the group. Every edge between
    distinct sets is listed, so n near-duplicates can produce n² rows; `find_jaccard_components` avoids this.
    """
    summaries, distinct_sets, sets = _find_candidate_sets(docs, words, percent)
    edges = find_similarity_edges(_assign_blocks(sets, percent), percent)
    set_documents = sets.select("set_id", "document")
    document_pairs = edges.join(set_documents.toDF("one", "this"), "one").join(
        set_documents.toDF("other", "that"), "other"
    )
    near_matches = document_pairs.select(
        F.greatest("this", "that").doc_id, F.least("this", "that").doc_id, F.lit(False)
    )
    representatives = distinct_sets.select("digest", F.col("document").alias("first"))
    members = lookup(summaries.select("document", "digest"), representatives, "digest")
    exact_matches = members.filter(F.col("document") > F.col("first")).select(
        "document.doc_id", "first.doc_id", F.lit(True)
    )
    return near_matches.union(exact_matches).toDF("doc_id", "earlier_id", "equal")


def _find_candidate_sets(
    docs: DataFrame, words: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row summaries, one row per distinct set, and the full shingles of sets that pass the prefix filter."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word at least, and the percentage must be from 1 to 100"
        )
    summaries = stored(_summarize_shingle_sets(docs, words, percent))
    distinct_sets = stored(
        summaries.filter(F.col("size") > 0)
        .groupBy("digest", "size", "needed")
        .agg(F.min("document").alias("document"))
    )
    return (
        summaries,
        distinct_sets,
        stored(
            _build_full_shingle_sets(
                docs, _apply_prefix_filter(distinct_sets, summaries), words
            )
        ),
    )


@stores_result
def _find_component_roots(docs: DataFrame, words: int, percent: int) -> DataFrame:
    summaries, distinct_sets, sets = _find_candidate_sets(docs, words, percent)
    roots = find_similar_components(_assign_blocks(sets, percent), percent).toDF(
        "set_id", "root"
    )

    sets_with_roots = sets.join(roots, "set_id", "left").select(
        "digest", "document", F.coalesce("root", "set_id").alias("root")
    )
    representatives = lookup(
        sets_with_roots,
        stored(sets_with_roots.groupBy("root").agg(F.min("document").alias("first"))),
        "root",
    )
    representative_col = F.coalesce("first", "document").alias("first")
    representative_by_digest = distinct_sets.join(
        representatives.select("digest", "first"), "digest", "left"
    ).select("digest", representative_col)
    return lookup(
        summaries.select("document", "size", "digest"),
        representative_by_digest,
        "digest",
    ).select("document", "size", representative_col)


def _summarize_shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compute each row's shingle set `digest`, `size`, `probe` prefix and the probe overlap `needed` for a match.

    A probe covers as many shingles as a matching set may lack, plus 10% of the set's size. The smallest
    shingles shared by two similar sets, up to 10% of the smaller set, therefore appear in both probes.
    """

    def summarize_chunk(chunk: pa.Array):
        sets = build_shingle_sets(chunk, words)
        sizes = sets.lengths
        min_match_sizes = _ceil_percent(sizes, percent)
        probe_sizes = np.minimum(
            sizes - min_match_sizes + _ceil_percent(sizes, _PREFIX_EXTENSION_PERCENT),
            sizes,
        )
        probes = sets.slices(sets.offsets[:-1], probe_sizes).to_signed_lists()
        digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        return [
            digests,
            sizes,
            probe_sizes,
            probes,
            _ceil_percent(min_match_sizes, _PREFIX_EXTENSION_PERCENT),
        ]

    summary_schema = "struct<digest: binary, size: long, probe_size: long, probe: array<long>, needed: long>"
    summary = chunked_udf(summarize_chunk, summary_schema)("text").alias("summary")
    return (
        select_texts(docs)
        .select(build_document_key(), summary)
        .select("document", "summary.*")
    )


def _ceil_percent(counts: np.ndarray, percent: int) -> np.ndarray:
    """Return the given percentage of each count, rounded up."""
    return -(-counts * percent // 100)


def _apply_prefix_filter(distinct_sets: DataFrame, summaries: DataFrame) -> DataFrame:
    set_id = F.xxhash64("digest").alias("set_id")
    probes = summaries.select(
        set_id, F.col("probe").alias("shingles"), F.col("probe_size").alias("size")
    )
    shared_counts = (
        find_shared_shingles(probes)
        .groupBy("set_id")
        .agg(F.sum("count").alias("shared"))
    )
    candidates = (
        distinct_sets.select("*", set_id)
        .join(shared_counts, "set_id")
        .filter(F.col("shared") >= F.col("needed"))
    )
    return stored(candidates.select("document", "digest", "size"))


def _build_full_shingle_sets(
    docs: DataFrame, distinct_sets: DataFrame, words: int
) -> DataFrame:
    """Build each distinct set's shingles from its first document. `set_id` is stable only once materialized."""
    shingle_udf = chunked_udf(
        lambda chunk: build_shingle_sets(chunk, words).to_signed_lists(), "array<long>"
    )
    representative_docs = docs.select(
        build_document_key(), sanitize_text().alias("text")
    ).join(distinct_sets, "document")
    return representative_docs.dropDuplicates(["document"]).select(
        *distinct_sets.columns,
        shingle_udf("text").alias("shingles"),
        F.monotonically_increasing_id().alias("set_id")
    )


@stores_result
def _assign_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets that may have a match, with their `block` and count of `shareable` shingles."""
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("label")
    )
    prefixes = stored(
        find_shared_shingles(sets)
        .join(sets.select("set_id", "size"), "set_id")
        .withColumn("shareable", F.sum("count").over(frequency_window))
        .filter(_is_in_prefix(F.col("shareable"), percent))
        .groupBy("set_id", "label")
        .agg(F.max("shareable").alias("shareable"))
    )
    blocks = components(prefixes.select("set_id", "label")).toDF("set_id", "block")
    shareable_counts = prefixes.groupBy("set_id").agg(
        F.max("shareable").alias("shareable")
    )
    return (
        sets.select("set_id", "size", "shingles")
        .join(shareable_counts, "set_id")
        .join(blocks, "set_id")
    )


def _is_in_prefix(cumulative_count: Column, percent: int) -> Column:
    """Check if a shingle can be the rarest shared with a match: enough of the set must be at least as frequent."""
    return 100 * cumulative_count >= percent * F.col("size")
