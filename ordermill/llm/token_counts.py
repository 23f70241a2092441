"""Cached token counting: each distinct text is encoded once per tokenizer, across duplicates and runs."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermill.llm.batches import Kernel, with_kernel_columns, to_python_list
from ordermill.llm.joins import with_keys, without_keys
from ordermill.llm.piece_model import MARKER, PieceModel, read_tokenizer_file
from ordermill.operators.combine import join_lookup
from ordermill.session import apply_defaults, checkpoint
from ordermill.storage import files

_CACHE_SCHEMA = "digest binary, n_tokens long"


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer file and the library that loads it. Counts tokens without special tokens, truncation or padding."""

    library: str
    content: bytes

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> "TokenCounter":
        libraries = {".model": "sentencepiece", ".json": "tokenizers"}
        suffix = os.path.splitext(name)[1]
        if suffix not in libraries:
            raise ValueError(f"{name} is neither a .model nor a .json file")
        return cls(libraries[suffix], read_tokenizer_file(name, directory))

    @cached_property
    def digest(self) -> str:
        """Hash of the tokenizer file and library version, so that changing either invalidates cached counts."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Replace null with an empty string, and space markers with spaces where this cannot change the token count."""
        text = F.coalesce(text, F.lit(""))
        if self.library == "sentencepiece":
            model = PieceModel.parse(self.content)
            if (
                model.marks_spaces
                and not model.squeezes_spaces
                and not model.character_map
            ):
                return F.replace(text, F.lit(MARKER), F.lit(" "))
        return text

    def kernel(self) -> Kernel:
        encode = self._encoder()
        return lambda texts: {
            "n_tokens": [len(encode(text)) for text in to_python_list(texts)]
        }

    def _encoder(self) -> Callable:
        if self.library == "sentencepiece":
            return SentencePieceProcessor(model_proto=self.content).encode
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False)


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, UTF-8 ``n_bytes``, ``n_tokens`` and cache hit flag ``cached`` for each row of ``docs``.

    The cache is a Parquet table of content digests and counts, partitioned by tokenizer digest. Each distinct
    uncached text is encoded and its count appended. Duplicate entries written by concurrent runs are harmless.

    Texts are not truncated; null or empty text has zero bytes and tokens. Null and duplicate ids pass through
    unchanged, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    apply_defaults(spark)
    partition_path = f"{cache_dir}/tokenizer={counter.digest}"
    files.make_dir(spark, partition_path)

    def read_cache() -> DataFrame:
        return spark.read.schema(_CACHE_SCHEMA).parquet(partition_path)

    contents = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        counter.normalised(F.col(text_col)).alias("content"),
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))
    doc_metadata = checkpoint(contents.drop("content"))
    cached_digests = (
        read_cache().select("digest", F.lit(True).alias("cached")).distinct()
    )
    digest_counts = doc_metadata.groupBy("digest").agg(F.count("*").alias("copies"))
    digests = checkpoint(
        digest_counts.join(cached_digests, "digest", "left").fillna({"cached": False})
    )

    if not digests.filter(~F.col("cached")).isEmpty():
        cache_misses = _get_distinct_cache_misses(
            contents.select("digest", "content"), digests
        )
        new_entries = with_kernel_columns(
            cache_misses, ["content"], counter.kernel, {"n_tokens": pa.int64()}
        )
        new_entries.drop("content").hint("rebalance").write.mode("append").parquet(
            partition_path
        )

    token_counts = (
        digests.join(read_cache(), "digest")
        .groupBy("digest", "cached")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return join_lookup(doc_metadata, token_counts, ["digest"]).select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", "cached"
    )


def _get_distinct_cache_misses(contents: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one row per uncached text. Only texts with duplicates are shuffled for deduplication.

    Unique texts are filtered by the smaller key set: keeping their digests or, on a cold cache, excluding all others.
    """
    digest = F.col("digest")
    is_miss = ~F.col("cached")
    is_unique_miss = is_miss & (F.col("copies") == 1)
    if digests.agg(F.avg(is_unique_miss.cast("int"))).first()[0] > 0.5:
        unique_misses = without_keys(
            contents, digest, digests.filter(~is_unique_miss).select(digest)
        )
    else:
        unique_misses = with_keys(
            contents, digest, digests.filter(is_unique_miss).select(digest)
        )
    return unique_misses.union(
        with_keys(
            contents, digest, digests.filter(is_miss & ~is_unique_miss).select(digest)
        ).distinct()
    )
