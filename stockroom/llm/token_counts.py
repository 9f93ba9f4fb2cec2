"""Token counts of texts, kept in a cache that later runs share.

A count is stored under two digests: of the text, with its white space normalised, and of
the tokenizer's file.  Texts that occur more than once, in one run or in several, are encoded
once; a changed tokenizer file starts a cache of its own.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import read_documents
from stockroom.sources.storage import run_folder

#: Words whose counts a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def tokenizer_path(name: str) -> str:
    """A tokenizer file by path, or by name in the folder that TOKENIZER_DIR names on this machine."""
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def file_digest(name: str) -> str:
    with open(tokenizer_path(name), "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


class WordCounts(dict):
    """Tokens by word, for a tokenizer that drops white space, so that words are encoded apart."""

    def __init__(self, name: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
        self.tokenizer = Tokenizer.from_file(tokenizer_path(name))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def count(self, text: str) -> int:
        words = text.split(" ")
        if new := [w for w in set(words) if w not in self]:
            if len(self) > REMEMBERED_WORDS:
                self.clear()
                new = list(set(words))
            self.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_counts(name: str) -> WordCounts:
    """One for each Python worker process; Spark reuses the processes."""
    return WordCounts(name)


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space and none at its ends; '' for a null."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t\\n\\r]+", " "))


def _stored(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("digest binary, n_tokens long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def count_tokens(docs: DataFrame, tokenizer: str, cache: str | None = None) -> DataFrame:
    """Add ``n_tokens`` to every document: its tokens, without special ones added.

    ``tokenizer`` names a JSON file of a tokenizer that drops white space.  ``cache`` is a
    folder that all executors reach, for this and later runs; without one the counts serve
    this run alone.  A null text has no tokens.  Only texts missing in the cache are encoded,
    each once however often it occurs, and their counts are appended.
    """
    spark = docs.sparkSession
    path = f"{(cache or run_folder(spark, 'token-counts')).rstrip('/')}/tokenizer={file_digest(tokenizer)}"
    digested = docs.drop("n_tokens").withColumn("_digest", F.unhex(F.sha2(normalised(F.col("text")), 256)))
    missing = digested.select(F.col("_digest").alias("digest"), normalised(F.col("text")).alias("text")).dropDuplicates(["digest"])
    stored = _stored(spark, path)
    if stored is not None:
        missing = missing.join(stored, "digest", "left_anti")

    def encode(batches):
        counts = word_counts(tokenizer)
        for batch in batches:
            tokens = [counts.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(tokens, pa.int64())], ["digest", "n_tokens"])

    missing.mapInArrow(encode, "digest binary, n_tokens long").write.mode("append").parquet(path)
    # Runs that end at the same time may both have added a text.
    counts = _stored(spark, path).groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens"))
    return digested.join(counts, "_digest", "left").drop("_digest")


def document_tokens(spark, folder: str, tokenizer: str = "word_bpe_49k.json", limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    # The length is taken first, so that only digests move to their counts, not the texts.
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = count_tokens(read_documents(spark, folder).select("doc_id", "text", n_bytes), tokenizer)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
