"""Storage for token ids in ORC files sorted by document id.

ORC stores the ids with integer run-length encoding, in stripes that are read in parallel. Each stripe has a row index
with min/max statistics and a Bloom filter on doc_id for every row group. A query for a few documents can therefore
skip files, stripes and row groups using metadata alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from wickwatch.functions.numeric import MEGABYTE
from wickwatch.llm.kernels.encoding import encode_shard
from wickwatch.llm.tables import WRITE_SETTINGS
from wickwatch.operators.joins import lookup_join
from wickwatch.session import default_settings
from wickwatch.sources.files import join_path

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, documents bigint, tokens bigint, first_doc_id bigint, last_doc_id bigint, shard_start bigint"


@dataclass(frozen=True)
class TokenStore:
    """A folder containing `tokens` (one ORC file per document id range) and `shards` (one metadata row per file)."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        end_id: int,
        stripe_bytes: int = 16 * MEGABYTE,
        index_stride: int = 1000,
    ) -> TokenStore:
        """Tokenize each text in `documents` (doc_id, text) without truncation, append `end_id` and write a new store.

        `tokenizer_file` is a local JSON file in the tokenizers library's format and is broadcast to the executors. No
        special tokens are added. Null text is treated as empty and produces only the end id. Every row is written,
        including duplicates. Ties on doc_id are ordered by text hash, and null ids sort last. Other columns are ignored.
        The shard table is written last and marks the store as complete. Raises an error if the store already exists.
        """
        tokenizer_bc = self.spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
        )
        df = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
        sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
        encoded = (
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(
                "doc_id",
                spark_partition_id().alias("shard"),
                make_valid_utf8("text").alias("text"),
            )
            .mapInArrow(
                lambda batches: encode_shard(batches, tokenizer_bc.value, end_id),
                _TOKENS_SCHEMA,
            )
        )
        options = {
            "compression": "zstd",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": index_stride,
            "orc.create.index": True,
            "orc.row.index.stride": index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
        with default_settings(self.spark, WRITE_SETTINGS):
            encoded.write.options(**options).orc(join_path(self.path, "tokens"))

        shards = self._tokens().groupBy("shard")
        shard_stats = shards.agg(
            count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
        # The unpartitioned window is safe because it only processes one row per file.
        shard_start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
        shard_stats.withColumn("shard_start", shard_start).write.orc(
            join_path(self.path, "shards")
        )
        return self

    def read(self) -> DataFrame:
        """Return doc_id, start (the global token offset), n_tokens and ids. Filters on doc_id are pushed down to ORC."""
        shards = (
            self.spark.read.schema(_SHARDS_SCHEMA)
            .orc(join_path(self.path, "shards"))
            .select("shard", "shard_start")
        )
        start = col("shard_start") + col("offset")
        joined = lookup_join(self._tokens(), shards, "shard", "offset", "inner")
        return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).orc(
            join_path(self.path, "tokens")
        )
