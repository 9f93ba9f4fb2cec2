"""Preparing a training corpus: from raw documents to shuffled shards of token ids.

Each stage reads what the one before it kept.  ``run`` writes every stage's result to the
shared work folder before the next begins, so a stage that fails can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import read_documents
from stockroom.llm.decontamination import match_items, remove_spans, with_coverage
from stockroom.llm.mixing import mix_documents
from stockroom.llm.near_duplicates import keep_first
from stockroom.llm.quality import judge_documents, text_measures
from stockroom.llm.token_output import training_shards
from stockroom.sources.storage import run_folder, write_table

#: Words of a test item's passage from which on it is cut out of a document that stays.
LONG_PASSAGE = 50


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, with all others in one, where no name that the stage adds can meet theirs."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _restored(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The rows with the columns that ``docs`` had before some were set aside."""
    return rows.select(*[F.col(c) if c in used else F.col("_others").getField(c).alias(c) for c in docs.columns])


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    used = ("text", "lang")
    return _restored(judge_documents(text_measures(_set_aside(docs, *used))).where("kept"), docs, *used)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents of which test items make up a twentieth or more, and cut long passages out of the others.

    ``n_chars``, where there is such a column, shrinks with the text.
    """
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    matched = with_coverage(match_items(_set_aside(docs, "text"), items)).where("not contaminated")
    kept = remove_spans(matched.withColumn("_length", F.length("text")), LONG_PASSAGE, F.lit(True))
    if "n_chars" in docs.columns:
        cut = F.coalesce(F.col("_length") - F.length("text"), F.lit(0))
        n_chars = (F.col("_others.n_chars") - cut).cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("_others", F.col("_others").withField("n_chars", n_chars))
    return _restored(kept, docs, "text")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their weights: some documents drop out, others come up to three times."""
    used = ("doc_id", "source", "text")
    mixed = mix_documents(_set_aside(docs, *used)).where("copies > 0")
    return _restored(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), docs, *used)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and lay their sequences out in training order."""
    return training_shards(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_untested),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; the result is the table of shards."""
    out = run_folder(spark, "corpus")
    docs = read_documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{out}/{number}")
    return docs
