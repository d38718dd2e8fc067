"""Command-line interface for the corpus operators: `python -m remanso.llm <job> --help`.

`docs` is a Parquet dataset with `doc_id` and `text`. The path for an `output` or a new model must not exist yet.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from remanso.commands import CommandLine
from remanso.llm import (
    decontamination,
    fingerprints,
    jaccard_join,
    language,
    licenses,
    line_dedup,
    model_files,
    packing,
    token_counts,
    token_files,
    toxicity,
)
from remanso.llm.corpus import select_texts
from remanso.llm.encoding import EOS_TOKEN_ID

_CLI = CommandLine(
    "remanso.llm", "Prepare a text corpus for the training of language models."
)
job, main = _CLI.job, _CLI.main


@job
def train_language(
    spark: SparkSession, docs: str, model: str, sample_size: int = 8000
) -> None:
    """Train a language identification model on documents with a `lang` label, and save it."""
    model_files.save_language_model(
        spark,
        language.train_language_model(spark.read.parquet(docs), sample_size),
        model,
    )


@job
def identify_languages(spark: SparkSession, docs: str, model: str) -> DataFrame:
    """Predict each document's language and its probability using a saved model."""
    return language.identify_languages(
        spark.read.parquet(docs), model_files.load_language_model(spark, model)
    )


@job
def keep_languages(
    spark: SparkSession,
    docs: str,
    model: str,
    output: str,
    languages: str | None = None,
    min_score: float = 0.4,
) -> None:
    """Keep documents with a confidently identified language, optionally limited to a comma-separated list."""
    language_model = model_files.load_language_model(spark, model)
    allowlist = languages.split(",") if languages else None
    language.filter_by_language(
        spark.read.parquet(docs), language_model, min_score, allowlist
    ).write.parquet(output)


@job
def train_toxicity(
    spark: SparkSession, toxic: str, unlabelled: str, prior: float, model: str
) -> None:
    """Train and save a positive-unlabelled toxicity model. `prior` is the toxic fraction of the unlabelled data."""
    toxicity_model = toxicity.train_toxicity_model(
        spark.read.parquet(toxic), spark.read.parquet(unlabelled), prior
    )
    model_files.save_toxicity_model(spark, toxicity_model, model)


@job
def score_toxicity(spark: SparkSession, docs: str, model: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1 using a saved model."""
    return toxicity.score_toxicity(
        spark.read.parquet(docs), model_files.load_toxicity_model(spark, model)
    )


@job
def measure_rarity(spark: SparkSession, docs: str, rarity: str) -> None:
    """Compute and save the rarity of each byte-window entropy value in a corpus, so fingerprints are comparable."""
    model_files.save_rarity(
        spark, fingerprints.Rarity.measure(spark.read.parquet(docs)), rarity
    )


@job
def fingerprint(spark: SparkSession, docs: str, rarity: str, output: str) -> None:
    """Write a fingerprint for each document, computed from its rarest byte windows."""
    digest = fingerprints.fingerprint("text", model_files.load_rarity(spark, rarity))
    select_texts(spark.read.parquet(docs)).select(
        "doc_id", digest.alias("fingerprint")
    ).write.parquet(output)


@job
def scan_licenses(
    spark: SparkSession,
    docs: str,
    templates: str | None = None,
    min_cosine: float = 0.7,
) -> DataFrame:
    """Detect the declared or inherited license of documents with a `path`. Templates need `license` and `text`."""
    templates_df = spark.read.parquet(templates) if templates else None
    return licenses.scan_licenses(spark.read.parquet(docs), templates_df, min_cosine)


@job
def drop_repeated_lines(
    spark: SparkSession, docs: str, output: str, max_edits: int = 1
) -> None:
    """Remove lines within edit distance `--max-edits` (0 or 1) of an earlier line in the corpus."""
    line_dedup.drop_repeated_lines(spark.read.parquet(docs), max_edits).write.parquet(
        output
    )


@job
def drop_near_duplicates(
    spark: SparkSession, docs: str, output: str, words: int = 5, percent: int = 80
) -> None:
    """Deduplicate documents by Jaccard similarity of word shingles, keeping the first in each cluster."""
    jaccard_join.drop_near_duplicates(
        spark.read.parquet(docs), words, percent
    ).write.parquet(output)


@job
def decontaminate(
    spark: SparkSession,
    docs: str,
    items: str,
    output: str,
    require_answer: bool = False,
) -> None:
    """Drop documents that contain a benchmark item. Items have `item_id`, `question` and `answer` columns."""
    rules = decontamination.LeakRules(require_answer=require_answer)
    decontamination.decontaminate(
        spark.read.parquet(docs), spark.read.parquet(items), rules
    ).write.parquet(output)


@job
def count_tokens(
    spark: SparkSession, docs: str, tokenizer: str, cache: str
) -> DataFrame:
    """Count tokens per document, tokenizing only texts that are not already in the cache directory."""
    return token_counts.count_tokens(spark.read.parquet(docs), tokenizer, cache)


@job
def write_tokens(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    output: str,
    end_id: int = EOS_TOKEN_ID,
    encoding: str = "dictionary",
) -> None:
    """Write the corpus as token ids in `doc_id` order, with `dictionary` or `delta` encoding."""
    layout = token_files.TokenLayout(encoding)
    token_files.write_token_files(
        spark.read.parquet(docs), tokenizer, output, end_id, layout
    )


@job
def pack(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    output: str,
    window: int = 2048,
    weights: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    pad_id: int = 0,
) -> None:
    """Write packed training sequences, weighting each `source` by its corpus share or by a JSON object of weights."""
    source_weights = json.loads(weights) if weights else None
    pieces_df = packing.pack_mixture(
        spark.read.parquet(docs), tokenizer, window, source_weights, end_id=end_id
    )
    packing.assemble_sequences(pieces_df, window, pad_id).write.parquet(output)
