"""Store a tokenized corpus in Parquet files that a training job can read selectively.

`tokens/` contains one row per document in ascending `doc_id` order: `doc_id`, `shard`, `shard_start`,
`n_tokens` and the list column `token_ids`. `shards/` contains each shard's offset in the corpus and is
written last, so it also serves as a completion marker. Because the rows are sorted, row group statistics
and page indexes let a reader skip to a `doc_id` range. Token counts can be read without scanning
`token_ids`.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remanso.llm.corpus import WRITE_SETTINGS, doc_id, sanitize_text
from remanso.llm.encoding import EOS_TOKEN_ID, TokenEncoder
from remanso.llm.tasks import map_chunks
from remanso.session import session_settings

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, documents long, tokens long, first_token long"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet encoding, row group and page settings. A page is the smallest unit a reader must decompress."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256

    def options(self) -> dict[str, str]:
        """Return the Parquet writer options. The v2 writer delta-encodes integers when dictionary encoding is off."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.column.statistics.enabled#token_ids.list.element": "false",
            "parquet.size.statistics.enabled": "false",
            "parquet.dictionary.page.size": str(2 << 20),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            "parquet.page.size.row.check.min": "8",
        }


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    eos_id: int = EOS_TOKEN_ID,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each row, append `eos_id`, and write the token ids to `path`, which must not contain existing output.

    Null or empty text produces only `eos_id`. Null doc ids sort first, and rows with the same doc id are ordered
    by a hash of their text. Text is shuffled once; token ids are written by the task that encodes them.
    """
    spark = docs.sparkSession
    encoder_broadcast = spark.sparkContext.broadcast(TokenEncoder.read(tokenizer_path))
    sort_keys = ["doc_id", F.xxhash64("text")]
    sharded_docs = (
        docs.select(doc_id(), sanitize_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
    )
    # Each task attempt gets its own copy of the closure, so the offset always starts at 0.
    token_offset = 0

    def encode_chunk(chunk):
        nonlocal token_offset
        token_ids = encoder_broadcast.value.encode(chunk["text"], eos_id)
        starts = token_offset + token_ids.offsets[:-1]
        token_offset += len(token_ids.values)
        return [
            chunk["doc_id"],
            chunk["shard"],
            starts,
            token_ids.lengths,
            token_ids.to_lists(),
        ]

    with session_settings(spark, WRITE_SETTINGS):
        tokens = map_chunks(sharded_docs, encode_chunk, _TOKENS_SCHEMA, sized_by="text")
        tokens.write.options(**layout.options()).parquet(f"{path}/tokens")
        _compute_shard_offsets(_read_tokens(spark, path)).write.parquet(
            f"{path}/shards"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the document's token offset in the corpus), `n_tokens` and `token_ids`.

    Supports column pruning and predicate pushdown on `doc_id` and `n_tokens`.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    start = (F.col("first_token") + F.col("shard_start")).alias("start")
    return (
        _read_tokens(spark, path)
        .join(shards, "shard")
        .select("doc_id", start, "n_tokens", "token_ids")
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _compute_shard_offsets(tokens: DataFrame) -> DataFrame:
    # An unpartitioned window is safe here because there is only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        tokens.groupBy("shard")
        .agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
        .withColumn("first_token", F.zeroifnull(F.sum("tokens").over(preceding_shards)))
    )
