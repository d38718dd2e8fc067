"""License detection for a file tree, using each file's own notice or else the nearest license file.

Passages and templates are sparse TF-IDF vectors, stored as one row per word, and their dot products are computed
by joining on the word. Only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remanso.functions.frames import prevent_filter_pushdown
from remanso.llm.corpus import (
    doc_id,
    build_document_key,
    stored,
    stores_result,
    select_texts,
    sanitize_text,
)
from remanso.llm.license_templates import load_standard_templates
from remanso.operators.joins import lookup

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
_WORD_PATTERN = r"\p{N}++(?:\.\p{N}++)*+|[\p{L}\p{N}]++"
_COMMENT_BLOCK_PATTERN = r"(?md)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\n?){2,}+"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.7
) -> DataFrame:
    """Return `doc_id`, `path`, `license`, `cosine` and `stated_in` for each row of `doc_id`, `path` and `text`.

    Every line and comment block is searched for notices. License files (LICENSE, COPYING, etc.) are also
    matched by paragraph and by full text. Each passage is matched to the most similar of the `templates` (rows
    of `license` and `text`) with a cosine similarity of at least `min_cosine`. Each file uses the passage with
    the most matching text, so "All rights reserved" above a BSD notice resolves to BSD.

    A file without a notice, including a null or empty one, inherits from the license file in the nearest
    ancestor directory, whose path is reported in `stated_in`. An unmatched license file is `NOASSERTION` and
    still shadows those higher in the tree. Ties are broken by license name, then path. Files with a null path
    are excluded from inheritance in both directions. If no license applies, the last three columns are null.
    """
    templates = (
        load_standard_templates(files.sparkSession) if templates is None else templates
    )
    keyed_files = files.select(
        doc_id(), F.col("path").cast("string"), _build_file_key()
    )
    fallback_license = F.when(F.col("file.is_license"), UNRECOGNISED)
    detections = stored(
        keyed_files.join(
            _match_license_notices(files, templates, min_cosine), "file", "left"
        ).select(
            "doc_id",
            "path",
            "file.is_license",
            F.coalesce("license", fallback_license).alias("license"),
            "cosine",
        )
    ).withColumn("directory", _split_parent_path(F.col("path")))
    declared_license = F.when(
        F.isnotnull("license"),
        F.struct("license", "cosine", F.col("path").alias("stated_in")),
    )
    resolved = lookup(
        detections, stored(_resolve_inherited_licenses(detections)), "directory"
    ).withColumn("found", F.coalesce(declared_license, "inherited"))
    return resolved.select("doc_id", "path", "found.*")


def _build_file_key() -> Column:
    is_license = F.coalesce(
        F.col("path").cast("string").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    return F.struct(build_document_key(), is_license.alias("is_license")).alias("file")


def _split_parent_path(path: Column) -> Column:
    """Split a file's parent path into components, ignoring empty components and `.`."""
    parts = F.split(path, "/")
    return F.filter(
        F.slice(parts, 1, F.size(parts) - 1), lambda name: ~name.isin("", ".")
    )


def _resolve_inherited_licenses(detections: DataFrame) -> DataFrame:
    """Return the license that each `directory` inherits from the nearest license file at or above it, if any."""
    directory = F.col("directory")
    license_info = F.struct("license", "cosine", F.col("path").alias("stated_in"))
    directory_licenses = (
        detections.filter("is_license")
        .groupBy(directory.alias("ancestor"))
        .agg(
            F.min_by(
                license_info, F.struct(-F.zeroifnull("cosine"), "license", "path")
            ).alias("finding")
        )
    )
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size(directory)),
        lambda depth: F.slice(directory, 1, depth),
    )
    directory_ancestors = (
        detections.select(directory)
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    return (
        lookup(directory_ancestors, stored(directory_licenses), "ancestor", "inner")
        .groupBy(directory)
        .agg(F.max_by("finding", F.size("ancestor")).alias("inherited"))
    )


@stores_result
def _match_license_notices(
    files: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best-matching `license` and its `cosine` for each `file` that contains a notice."""
    templates = (
        templates.filter(F.isnotnull("license"))
        .select("license", sanitize_text().alias("text"))
        .distinct()
    )
    template_tf = _count_words(
        templates.select(
            "license",
            F.xxhash64("license", "text").alias("template"),
            _tokenize("text"),
        )
    )
    template_count = templates.count()
    doc_freqs = stored(template_tf.groupBy("word").agg(F.count("*").alias("templates")))
    template_vectors = stored(
        _build_tfidf_vectors(template_tf, doc_freqs, template_count, "template")
    )

    passages = stored(
        _extract_candidate_passages(
            files, _compute_cosine_upper_bound(doc_freqs, template_count) >= min_cosine
        )
    )
    # Deduplicate passages so that a notice repeated across millions of files is scored only once.
    passage_tf = _count_words(
        passages.select("passage", "words").dropDuplicates(["passage"])
    )
    template_weights = template_vectors.selectExpr(
        "word", "license", "template", "weight AS other", "norm AS length"
    )
    cosine = F.col("cosine")
    matches = (
        lookup(
            _build_tfidf_vectors(passage_tf, doc_freqs, template_count, "passage"),
            template_weights,
            "word",
            "inner",
        )
        .groupBy("passage", "license", "template", "length")
        .agg(F.round(F.sum(F.col("weight") * F.col("other")), 9).alias("cosine"))
        .filter(cosine >= min_cosine)
    )
    best_matches = stored(_select_best_match(matches, "passage", cosine))
    return _select_best_match(
        lookup(passages.drop("words"), best_matches, "passage", "inner"),
        "file",
        cosine * F.col("length"),
    )


def _select_best_match(matches: DataFrame, key: str, score: Column) -> DataFrame:
    best_match = F.min_by(
        F.struct("license", "cosine", "length"), F.struct(-score, "license", "length")
    )
    return matches.groupBy(key).agg(best_match.alias("best")).select(key, "best.*")


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0).alias("words")


def _count_words(df: DataFrame) -> DataFrame:
    words = df.withColumn("word", F.explode("words")).drop("words")
    return words.groupBy(*words.columns).count()


def _compute_idf(template_count: int) -> Column:
    """Compute smoothed IDF from the document frequency in `templates`. Out-of-vocabulary words get the maximum."""
    return 1 + F.log((1 + template_count) / (1 + F.zeroifnull("templates")))


def _build_tfidf_vectors(
    term_freqs: DataFrame, doc_freqs: DataFrame, template_count: int, key: str
) -> DataFrame:
    """Add each word's L2-normalized TF-IDF `weight` and the vector's `norm` before normalization."""
    return (
        lookup(term_freqs, doc_freqs, "word")
        .withColumn("weight", (1 + F.log("count")) * _compute_idf(template_count))
        .withColumn(
            "norm",
            F.round(
                F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(key))), 12
            ),
        )
        .withColumn("weight", F.col("weight") / F.col("norm"))
    )


def _compute_cosine_upper_bound(doc_freqs: DataFrame, template_count: int) -> Column:
    """Return an upper bound on the cosine similarity between `words` and any template.

    The bound holds because out-of-vocabulary words only increase a vector's norm. The expression embeds the
    template vocabulary and needs no join, so it can filter out ordinary text before anything is materialized.
    """
    idf_buckets = (
        doc_freqs.groupBy(F.ceil(_compute_idf(template_count)).alias("rarity"))
        .agg(F.collect_list("word"))
        .collect()
    )

    def is_in_vocab(word: Column) -> Column:
        return word.isin(
            [vocab_word for _, words in idf_buckets for vocab_word in words]
        )

    def add_squared_idf(acc: Column, word: Column) -> Column:
        return acc + F.coalesce(
            *(F.when(word.isin(words), idf**2) for idf, words in sorted(idf_buckets)),
            F.lit(0)
        )

    # Bound the squared term frequency using (1 + ln(count))^2 <= 4/e * count.
    squared_norm_bound = (
        4
        / math.e
        * F.aggregate(F.filter("words", is_in_vocab), F.lit(0.0), add_squared_idf)
    )
    oov_count = F.size(
        F.array_distinct(F.filter("words", lambda word: ~is_in_vocab(word)))
    )
    return F.pow(
        1
        + F.try_divide(
            oov_count * (1 + math.log(1 + template_count)) ** 2, squared_norm_bound
        ),
        -0.5,
    )


def _extract_candidate_passages(files: DataFrame, is_candidate: Column) -> DataFrame:
    """Return `file`, `words` and a hash of the words as `passage` for each passage that could match a template."""
    text = F.col("text")
    license_file_parts = F.when(
        F.col("file.is_license"), F.array_append(F.split(text, r"\n[ \t\r]*+\n"), text)
    )
    parts = F.concat(
        F.split(text, "\n"),
        F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK_PATTERN), 0),
        license_file_parts.otherwise(F.array().cast("array<string>")),
    )
    passages = (
        select_texts(files, "path")
        .select(_build_file_key(), text)
        .select("file", F.explode(parts).alias("part"))
    )
    return (
        prevent_filter_pushdown(passages.select("file", _tokenize("part")))
        .filter(is_candidate)
        .withColumn("passage", F.xxhash64("words"))
    )
