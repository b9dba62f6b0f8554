"""Corpus preprocessing pipeline: language ID, near-duplicate removal, source mixing and BPE.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Every stage accepts nulls in any column, duplicate
rows, extra columns and empty input; see the operators' docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession

from spokewise.llm.languages import fit_languages, filter_by_language_score
from spokewise.llm.mixing import MixPlan
from spokewise.llm.queries import (
    NEAR_DUPLICATE_SIMHASH,
    TRAINING_MIX,
    is_held_out,
    tokenize_documents,
)
from spokewise.llm.simhash import drop_near_duplicates
from spokewise.llm.tables import read_corpus
from spokewise.sources.scratch import create_scratch_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have a low-confidence language prediction."""
    return filter_by_language_score(docs, fit_languages(docs.filter(~is_held_out())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights and shuffle. Documents may be repeated or dropped."""
    return MixPlan(docs, TRAINING_MIX).documents(with_placement=False)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids, with digests of the ids and the decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage is written to a new Parquet table under `output_dir` and read back, so losing an
    executor recomputes at most one stage. `output_dir` defaults to shared scratch space.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
