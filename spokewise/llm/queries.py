"""Queries that run each corpus operator on its full table with production settings."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.bpe import encode_and_decode
from spokewise.llm.languages import fit_languages, with_language
from spokewise.llm.licence_notices import MENTIONS
from spokewise.llm.licences import with_licences
from spokewise.llm.mixing import MixPlan, MixConfig
from spokewise.llm.neighbours import NeighbourIndex
from spokewise.llm.sharding import Topology, with_shard, with_shard_and_slot
from spokewise.llm.simhash import SimHash, near_duplicate_groups
from spokewise.llm.tables import read_corpus, read_embeddings, read_pages
from spokewise.llm.texts import text_or_empty
from spokewise.llm.token_counts import with_token_counts
from spokewise.llm.urls import create_rule_table, with_verdicts
from spokewise.llm.vocabularies import tokenizer_path

QUERY_STRIDE = 20
TRAINING_MIX = MixConfig(
    weights=lambda sources: list(islice(cycle((3, 1, 2)), len(sources))),
    size_factor=1.5,
    max_epochs=2,
)
SHARDS = Topology.even(40)
RECORD_HEADER_BYTES = 16
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, radius=3, seed=42)
TRAINING_TOKENIZER = "byte_bpe_50k.json"


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_embeddings(spark, data_dir)
    return NeighbourIndex(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return MixPlan(read_corpus(spark, data_dir), TRAINING_MIX).tally()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's record size, checksum, shard, slot, and shard after adding a shard.

    `law` names the placement guarantee: 'key' means that placement depends only on the id and shard
    count, and that adding a shard moves documents only to the new shard. Null text has zero bytes.
    """
    content = text_or_empty("text").cast("binary")
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return with_shard(
        with_shard_and_slot(records, SHARDS), SHARDS.grown(), name="grown_shard"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return with_token_counts(read_corpus(spark, data_dir), tokenizer).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _join_labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's bare licence mentions (base matches), all labels and top score."""
    mention_labels = [notice.label for notice in MENTIONS]
    base_matches = F.filter(
        "licences", lambda match: match["label"].isin(mention_labels)
    )
    return with_licences(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _join_labels(base_matches).alias("base_labels"),
        _join_labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    pages = read_pages(spark, data_dir).select("page_id", "url")
    return with_verdicts(pages, create_rule_table(spark, URL_RULES))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out of language classifier training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out of training."""
    documents = read_corpus(spark, data_dir)
    predictions = with_language(
        documents, fit_languages(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir), NEAR_DUPLICATE_SIMHASH)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's token count, token id and decoded text digests, and `packed_ids`."""
    encoded_df = encode_and_decode(
        documents, tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    )
    return encoded_df.select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_corpus(spark, data_dir), tokenizer_dir).drop(
        "packed_ids"
    )
