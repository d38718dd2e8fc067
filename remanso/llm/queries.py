"""End-to-end corpus queries over a directory containing `documents`, `labels` and `benchmark` tables."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remanso.llm.decontamination import (
    build_contamination_report,
    build_continuation_items,
)
from remanso.llm.encoding import resolve_tokenizer_path
from remanso.llm.jaccard_join import find_jaccard_components
from remanso.llm.language import identify_languages, train_language_model
from remanso.llm.line_dedup import build_line_dedup_report
from remanso.llm.packing import pack_mixture
from remanso.llm.ragged import Ragged
from remanso.llm.tasks import map_chunks
from remanso.llm.token_counts import count_tokens
from remanso.llm.token_files import read_token_files, write_token_files
from remanso.llm.toxicity import score_toxicity, train_toxicity_model
from remanso.sources.workspace import Workspace

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag documents in the 25% holdout split, which is excluded from model training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    ).alias("held_out")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with the matching benchmark items and their question and answer overlap."""
    benchmark_items = build_continuation_items(read_table(spark, data_dir, "benchmark"))
    return build_contamination_report(read_table(spark, data_dir), benchmark_items)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Positive examples and the class prior come from the training split's labels."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    num_toxic, num_labeled = labels.select(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    toxic_docs = docs.join(
        labels.filter(F.col("toxic") == 1).select("doc_id"), "doc_id", "semi"
    )
    model = train_toxicity_model(
        toxic_docs,
        docs.filter(~held_out()),
        prior=(num_toxic + 0.1) / (num_labeled + 1),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out(), "score", predicted)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network fitted on the training split."""
    docs = read_table(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% Jaccard threshold on five-word shingles."""
    return find_jaccard_components(read_table(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return build_line_dedup_report(read_table(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document using a fresh cache, and flag documents over 512 tokens."""
    cache_path = Workspace(spark, "token-counts").path("cache")
    counts = count_tokens(
        read_table(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER), cache_path
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids, and read back each document's offset, length and checksum."""
    path = Workspace(spark, "token-files").path("corpus")
    write_token_files(
        read_table(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER), path
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_chunks(
        read_token_files(spark, path),
        _compute_chunk_checksums,
        schema,
        sized_by="token_ids",
    )


def _compute_chunk_checksums(chunk: pa.RecordBatch) -> list:
    token_ids = Ragged.of_lists(chunk["token_ids"])
    checksums = [
        zlib.crc32(token_ids[row].astype("<u4")) for row in range(len(token_ids))
    ]
    return [chunk["doc_id"], chunk["start"], token_ids.lengths, checksums]


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return compute_piece_checksums(
        pack_mixture(
            read_table(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
        )
    )


def compute_piece_checksums(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's position and the CRC-32 of its token ids, followed by `extra_cols`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        *extra_cols,
    )
