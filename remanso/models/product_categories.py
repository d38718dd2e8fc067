"""Product category classification from names and descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.operators.joins import lookup
from remanso.sources.workspace import materialize


def predict_categories(products: DataFrame, examples: DataFrame) -> DataFrame:
    """Add a `predicted` column with the most likely `categoria`, or null if there are no labelled examples.

    Features are case-insensitive, binary bag-of-words indicators over the name and description.
    The classifier is complement naive Bayes, which is robust to class imbalance and tolerates some
    label noise (Rennie, Shih, Teevan and Karger, 2003). Weights are stored as one row per observed
    word-category pair, so neither the vocabulary nor the number of categories is capped. Only categories
    that share a word with the product are considered, with the most frequent category as the fallback.
    """
    examples = examples.dropna(subset="categoria").select(
        F.col("categoria").alias("label"), _extract_distinct_words().alias("words")
    )
    majority_class = (
        examples.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    )
    if majority_class is None:
        return products.withColumn("predicted", F.lit(None).cast("string"))

    with_text_hash = products.withColumn(
        "_wording", F.sha2(F.array_join(_extract_distinct_words(), " "), 256)
    )
    distinct_texts = with_text_hash.select(
        "_wording", _extract_distinct_words().alias("words")
    ).dropDuplicates(["_wording"])
    predictions = _predict_labels(
        distinct_texts.select("_wording", F.explode("words").alias("word")), examples
    )
    predicted = F.coalesce("_label", F.lit(majority_class.label)).alias("predicted")
    return lookup(with_text_hash, materialize(predictions), "_wording").select(
        *products.columns, predicted
    )


def _extract_distinct_words() -> Column:
    text = F.lower(F.upper(F.concat_ws(" ", "nome", "descricao")))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def _predict_labels(words: DataFrame, examples: DataFrame) -> DataFrame:
    """Return the `_label` with the lowest complement-class likelihood for each text hash (`_wording`)."""
    word_label_counts = materialize(
        examples.select("label", F.explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    vocabulary = materialize(
        word_label_counts.groupBy("word").agg(F.sum("count").alias("uses"))
    )
    smoothed_total = vocabulary.select(F.zeroifnull(F.sum(F.col("uses") + 1))).first()[
        0
    ]
    # Sum the logarithms as decimals so that row order cannot affect tie-breaking.
    log_ratio = F.log((F.col("uses") + 1) / (F.col("uses") - F.col("count") + 1)).cast(
        "decimal(18,12)"
    )
    weights = materialize(
        lookup(word_label_counts, vocabulary, "word").select(
            "word", "label", log_ratio.alias("gain")
        )
    )
    label_normalizers = word_label_counts.groupBy("label").agg(
        F.log(smoothed_total - F.sum("count")).alias("gain_per_word")
    )

    in_vocab_words = materialize(lookup(words, vocabulary, "word", "semi"))
    weight_sums = (
        lookup(in_vocab_words, weights, "word")
        .groupBy("_wording", "label")
        .agg(F.sum("gain").alias("gain"))
    )
    with_word_counts = weight_sums.join(
        in_vocab_words.groupBy("_wording").count(), "_wording"
    )
    scored = lookup(
        with_word_counts, materialize(label_normalizers), "label", keys_like=examples
    )
    score = F.col("gain") + F.col("count") * F.col("gain_per_word")
    return scored.groupBy("_wording").agg(
        F.min_by("label", F.struct(-score, "label")).alias("_label")
    )
