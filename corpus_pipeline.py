"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables. Its output is written
as Parquet and passed to the next stage as `docs`. Every stage except the last preserves the input columns,
regardless of their names.

The first two stages drop null and blank texts; the others keep them, and packing emits an EOS token for each.
The third stage also deduplicates rows with the same id and text. Ties are broken by ascending id, with nulls
last. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remanso.llm.corpus import stores_result
from remanso.llm.decontamination import build_continuation_items, decontaminate
from remanso.llm.encoding import resolve_tokenizer_path
from remanso.llm.jaccard_join import drop_near_duplicates
from remanso.llm.language import filter_by_language, train_language_model
from remanso.llm.line_dedup import drop_repeated_lines
from remanso.llm.packing import pack_mixture
from remanso.llm.queries import BYTE_TOKENIZER, compute_piece_checksums, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language the model cannot confidently identify."""
    return filter_by_language(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, then drop documents left blank."""
    deduped_df = drop_repeated_lines(docs).filter(F.col("text").rlike(r"\S"))
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontaminate(
        docs, build_continuation_items(read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of 2,048-token sequences, preserving the corpus's source mix in each sequence."""
    return compute_piece_checksums(
        pack_mixture(docs, resolve_tokenizer_path(BYTE_TOKENIZER)), "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, storing each result under `spark.checkpoint.dir`.

    Once a stage's result is stored, its working tables and its predecessor's result are discarded, so the
    folder never holds more than two stages' results.
    """
    return _run_stage(len(STAGES) - 1, spark, sf_dir)


@stores_result
def _run_stage(number: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = (
        _run_stage(number - 1, spark, sf_dir) if number else read_table(spark, sf_dir)
    )
    _, stage = STAGES[number]
    return stage(spark, docs, sf_dir)
