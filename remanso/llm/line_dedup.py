"""Corpus-wide line deduplication for exact duplicates and near duplicates at edit distance 1.

Two lines are one edit apart if deleting the same position from both makes them equal, or deleting one
character from the longer gives the shorter. Candidates are therefore matched on hashed deletion variants and
then verified by edit distance. Variants outnumber the corpus's characters, so they are generated only where
a match is possible: a single edit leaves one half of a line unchanged, and affects only one segment.

Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.functions.frames import prevent_filter_pushdown
from remanso.llm.corpus import (
    build_document_key,
    key_by_document,
    stored,
    stores_result,
    select_texts,
    sanitize_text,
)
from remanso.operators.joins import lookup

# Round lengths down to a multiple of this before halving, so lines of similar length usually get equal-sized halves.
_LENGTH_STEP = 8


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 20
) -> DataFrame:
    """Remove duplicate lines from each row's `text`; see `repeated_lines`. A null text stays null."""
    deduped = _remove_duplicate_lines(docs, max_edits, min_near_chars)
    return deduped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def build_line_dedup_report(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 20
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text` and removed line counts (`exact_repeats`, `near_repeats`)."""
    deduped = _remove_duplicate_lines(
        docs.select("doc_id", "text"), max_edits, min_near_chars
    )
    counts = [
        F.zeroifnull(name).alias(name) for name in ("exact_repeats", "near_repeats")
    ]
    return deduped.select("document.doc_id", "text", *counts)


@stores_result
def repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 20
) -> DataFrame:
    """Return the `document` key, zero-based line `number` and `edits` of every duplicate of an earlier line.

    Lines are split on line feeds, trimmed of spaces, tabs and carriage returns for comparison, and ordered by
    `doc_id` (nulls last), then line number. A line is a duplicate if any earlier line, even a removed one, is
    within `max_edits` (0 or 1) character insertions, deletions or substitutions. Lines shorter than
    `min_near_chars` only match exactly, and blank lines are never duplicates. Rows with the same ID are
    ordered by text hash; if that also matches, they are treated as one document and get the same result.
    """
    if max_edits not in (0, 1) or min_near_chars < 1:
        raise ValueError("the edit bound must be 0 or 1, and the least length positive")
    line = F.col("line")
    digest = F.struct(
        F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
    ).alias("digest")
    half_hashes = F.when(
        F.lit(max_edits > 0) & (F.col("chars") >= min_near_chars),
        _hash_line_halves(line, F.col("chars")),
    )
    lines = stored(
        _explode_lines(docs).select("place", digest, half_hashes.alias("halves"))
    )
    distinct_lines = stored(
        lines.groupBy("digest").agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.any_value("halves").alias("halves"),
        )
    )
    duplicate_digests = stored(
        distinct_lines.filter(F.col("copies") > 1).select("digest", "first")
    )
    exact_matches = lookup(
        lines.drop("halves"), duplicate_digests, "digest", "inner"
    ).filter(F.col("first") < F.col("place"))
    exact_duplicates = exact_matches.select("place.*", F.lit(0).alias("edits"))
    if max_edits == 0:
        return exact_duplicates
    candidates = _fetch_lines(
        docs,
        _filter_shared_keys(
            distinct_lines.select("first", F.explode("halves").alias("key"))
        ).select("first.*"),
    )
    segments = _filter_shared_keys(
        stored(_split_into_segments(candidates, min_near_chars)),
        F.min("is_longer") == F.lit(False),
    )
    return exact_duplicates.union(
        _find_near_duplicates(stored(_generate_deletion_variants(segments))).select(
            "place.*", F.lit(1).alias("edits")
        )
    )


def _remove_duplicate_lines(
    docs: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    near_duplicate_count = F.size(
        F.collect_set(F.when(F.col("edits") > 0, F.col("number")))
    )
    duplicates = (
        repeated_lines(docs, max_edits, min_near_chars)
        .groupBy("document")
        .agg(
            F.collect_set("number").alias("dropped"),
            near_duplicate_count.alias("near_repeats"),
        )
        .withColumn("exact_repeats", F.size("dropped") - F.col("near_repeats"))
    )
    lines = F.col("lines")
    deduped_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped"),
        lambda i: lines[i],
    )
    split_lines = F.when(
        F.isnotnull("dropped"), F.split(sanitize_text("row.text"), "\n")
    )
    # Block pushdown, or a downstream filter on the text would repeat the split for every retained line.
    joined = prevent_filter_pushdown(
        key_by_document(docs)
        .join(duplicates, "document", "left")
        .withColumn("lines", split_lines)
    )
    return joined.withColumn(
        "text",
        F.when(lines.isNotNull(), F.array_join(deduped_lines, "\n")).otherwise(
            F.col("row.text")
        ),
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position (`place`), trimmed `line` and length (`chars`)."""
    keyed_docs = select_texts(docs).select(build_document_key(), "text")
    lines = keyed_docs.select(
        "document",
        F.posexplode(F.transform(F.split("text", "\n"), _trim_line)).alias(
            "number", "line"
        ),
    )
    return _add_line_positions(lines.filter(F.col("line") != ""))


def _add_line_positions(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.struct("document", "number").alias("place"),
        "line",
        F.length("line").alias("chars"),
    )


def _fetch_lines(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Fetch the lines at the given (`document`, `number`) positions, with the same schema as `_explode_lines`."""
    line_numbers = stored(
        positions.groupBy("document").agg(F.collect_set("number").alias("numbers"))
    )
    matched_docs = docs.select(
        build_document_key(), sanitize_text().alias("text")
    ).join(line_numbers, "document")
    split_docs = matched_docs.dropDuplicates(["document"]).select(
        "document", "numbers", F.split("text", "\n").alias("lines")
    )
    exploded = prevent_filter_pushdown(split_docs).select(
        "document", "lines", F.explode("numbers").alias("number")
    )
    return _add_line_positions(
        exploded.withColumn("line", _trim_line(F.col("lines")[F.col("number")]))
    )


def _filter_shared_keys(
    df: DataFrame, group_condition: Column | bool = True
) -> DataFrame:
    """Keep rows whose `key` occurs more than once and satisfies the aggregate predicate `group_condition`."""
    shared_keys = (
        df.groupBy("key")
        .agg(((F.count("*") > 1) & group_condition).alias("shared"))
        .filter("shared")
    )
    return lookup(df, stored(shared_keys.select("key")), "key", "semi")


def _hash_line_halves(line: Column, num_chars: Column) -> Column:
    """Hash a line's prefix and suffix as blocking keys for lines of the same length or one character shorter."""

    def hash_halves(length: Column) -> Column:
        half_length = (F.floor(length / _LENGTH_STEP) * (_LENGTH_STEP // 2)).cast("int")
        return F.array(
            F.xxhash64(F.lit(0), F.left(line, half_length)),
            F.xxhash64(F.lit(1), F.right(line, half_length)),
        )

    return F.when(
        num_chars % _LENGTH_STEP == 0,
        F.concat(hash_halves(num_chars), hash_halves(num_chars - 1)),
    ).otherwise(hash_halves(num_chars))


def _split_into_segments(lines: DataFrame, min_near_chars: int) -> DataFrame:
    """Split lines into about sqrt(n) segments, each with a `key` that hashes the rest of the line.

    Each line is split twice: once to match lines of equal or greater length, and once as the longer line of a
    pair, where each segment is one character longer than its counterpart.
    """
    line = F.col("line")
    start = F.col("start")
    extra_chars = F.col("is_longer").cast("int")
    length = F.col("chars") - extra_chars
    width = F.ceil(F.sqrt(length)).cast("int")
    key = F.xxhash64(
        length,
        start,
        F.left(line, start),
        F.substr(line, start + width + extra_chars + 1),
    )
    return (
        lines.withColumn("is_longer", F.explode(F.lit([False, True])))
        .filter(length >= min_near_chars)
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1, width)))
        .select(
            "place",
            "is_longer",
            key.alias("key"),
            F.substr(line, start + 1, width + extra_chars).alias("segment"),
        )
    )


def _generate_deletion_variants(segments: DataFrame) -> DataFrame:
    """Hash the line once per single-character deletion in the segment. Position 0 is the unmodified line.

    Substitution variants include the position in the hash, so all lines that share one are a single edit
    apart and each only needs to be compared with the earliest.
    """
    segment = F.col("segment")
    position = F.col("position")
    is_longer = F.col("is_longer")
    variant = F.concat(F.left(segment, position - 1), F.substr(segment, position + 1))
    variant_hash = F.xxhash64("key", F.when(is_longer, 0).otherwise(position), variant)
    deletions = segments.withColumn(
        "position", F.explode(F.sequence(is_longer.cast("int"), F.length(segment)))
    )
    return deletions.select(
        variant_hash.alias("key"),
        "place",
        "is_longer",
        "segment",
        F.col("key").alias("surroundings"),
    )


def _find_near_duplicates(variants: DataFrame) -> DataFrame:
    """Return the positions of lines at edit distance 1 from an earlier line.

    Two `is_longer` rows that share a variant may be two edits apart, so they are never paired.
    """
    candidates = stored(
        _filter_shared_keys(variants, F.min("is_longer") == F.lit(False))
    )
    occurrence = F.struct("place", "segment", "surroundings")
    is_longer = F.col("is_longer")
    reference = F.col("partner")
    earliest = candidates.groupBy("key").agg(
        F.min(occurrence).alias("any"),
        F.min(F.when(~is_longer, occurrence)).alias("shorter"),
    )
    is_one_edit_apart = (reference.surroundings == F.col("surroundings")) & (
        F.levenshtein(reference.segment, "segment", 1) == 1
    )
    return (
        lookup(candidates, stored(earliest), "key")
        .withColumn(
            "partner", F.when(is_longer, F.col("shorter")).otherwise(F.col("any"))
        )
        .filter((reference.place < F.col("place")) & is_one_edit_apart)
        .select("place")
        .distinct()
    )
