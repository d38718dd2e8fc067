"""Token counting backed by a persistent cache, so that each text is encoded only once per tokenizer."""

import operator
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remanso.functions.sizing import spread_for_parsing
from remanso.llm.corpus import WRITE_SETTINGS, doc_id, stored, sanitize_text
from remanso.llm.encoding import TokenEncoder
from remanso.llm.tasks import map_chunks
from remanso.operators.joins import lookup
from remanso.session import session_settings
from remanso.sources.files import FileStore

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row; both counts are 0 for null or empty text.

    The cache is a Parquet dataset partitioned by tokenizer version that maps the SHA-256 of a normalised
    text to its token count. Cache misses are deduplicated by digest, encoded and appended to the cache.
    A failed run appends nothing, and duplicate entries from concurrent runs are harmless.
    """
    spark = docs.sparkSession
    encoder = TokenEncoder.read(tokenizer_path)
    partition_path = f"{cache_path}/tokenizer={encoder.digest}"
    FileStore(spark, partition_path).make_folder(partition_path)

    digest = F.unhex(F.sha2(normalise_text(encoder), 256)).alias("digest")
    doc_id_hash = F.xxhash64(doc_id()).alias("holder")
    digests = stored(
        docs.select(
            doc_id(),
            F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
            digest,
        )
    )
    cache_misses = stored(
        digests.groupBy("digest")
        .agg(F.min(doc_id_hash).alias("holder"))
        .join(_read_cache_entries(spark, partition_path), "digest", "anti")
    )
    if not cache_misses.isEmpty():
        # Including the doc id hash in the join key avoids skew from duplicate texts.
        # When there are few misses, they are broadcast and the join shuffles no text.
        uncached_docs = docs.select(
            digest, doc_id_hash, sanitize_text().alias("text")
        ).join(cache_misses, ["digest", "holder"], "semi")
        _append_counts(
            uncached_docs.dropDuplicates(["digest", "holder"]), encoder, partition_path
        )
    counts = _read_cache_entries(spark, partition_path).dropDuplicates(["digest"])
    return lookup(digests, counts, "digest").drop("digest")


def normalise_text(encoder: TokenEncoder) -> Column:
    """Normalise whitespace and case where the tokenizer ignores them, to improve the cache hit rate."""
    text = sanitize_text()
    if encoder.ignores_spacing:
        text = F.regexp_replace(text, r"[ \t\n\r]+", " ")
    if encoder.ignores_case:
        # The tokenizer matches special tokens and composes accents before lowercasing, so such texts keep their case.
        case_sensitive_checks = [
            sanitize_text().rlike(r"\p{M}"),
            *map(sanitize_text().contains, encoder.special_strings),
        ]
        lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
        text = F.when(
            reduce(operator.or_, case_sensitive_checks), F.concat(F.lit("A"), text)
        ).otherwise(F.concat(F.lit("a"), lowercased))
    return text


def _read_cache_entries(spark: SparkSession, partition_path: str) -> DataFrame:
    return spark.read.schema(_CACHE_SCHEMA).parquet(partition_path)


def _append_counts(
    uncached_docs: DataFrame, encoder: TokenEncoder, partition_path: str
) -> None:
    encoder_broadcast = uncached_docs.sparkSession.sparkContext.broadcast(encoder)
    counts = map_chunks(
        spread_for_parsing(uncached_docs.select("digest", "text")),
        lambda chunk: [
            chunk["digest"],
            encoder_broadcast.value.encode(chunk["text"]).lengths,
        ],
        _CACHE_SCHEMA,
        sized_by="text",
    )
    with session_settings(uncached_docs.sparkSession, WRITE_SETTINGS):
        counts.write.mode("append").parquet(partition_path)
