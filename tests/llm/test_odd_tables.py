"""Test every operator on nulls, duplicate rows, conflicting column names and empty input."""

import pytest
from pyspark.sql import functions as F

from spokewise.llm.bpe import decode, encode, encode_and_decode
from spokewise.llm.languages import fit_languages, with_language
from spokewise.llm.licences import with_licences
from spokewise.llm.mixing import MixPlan, MixConfig
from spokewise.llm.queries import (
    COUNTING_TOKENIZER,
    SHARDS,
    TRAINING_TOKENIZER,
    URL_RULES,
)
from spokewise.llm.sharding import with_shard_and_slot
from spokewise.llm.simhash import drop_near_duplicates, near_duplicate_groups
from spokewise.llm.syncmers import with_anchors, with_comparisons
from spokewise.llm.token_counts import with_token_counts
from spokewise.llm.urls import create_rule_table, with_verdicts
from spokewise.llm.vocabularies import tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import make_corpus_df, make_document, generate_text

EDGE_CASE_ROWS = [
    make_document(None, None, None, None),
    make_document(None, generate_text(1), "de"),
    make_document(1, "", "de", None),
    *[
        make_document(
            2,
            f"http://example.net/ CC BY {generate_text(2, language='es')}",
            "es",
            None,
        )
    ]
    * 2,
]
# The operators' output and intermediate column names, plus a name that requires escaping.
CONFLICTING_COLUMNS = (
    "row key size offset block epoch shard Slot delay scan url host rule place draw language "
    "fingerprint component SCORE n_tokens n_words token_ids decoded anchors _salt _order a.`b"
).split()
TWO_EPOCH_RECIPE = MixConfig({"web": 1, None: 1}, size_factor=2, max_epochs=2)


def there_and_back(rows):
    path = tokenizer_path(TRAINING_TOKENIZER)
    return decode(encode(rows, path), path)


def url_verdicts(rows):
    rules = create_rule_table(rows.sparkSession, URL_RULES)
    return with_verdicts(rows, rules, id_column="doc_id", url_column="text")


# Each operator and its expected output row count for the five edge-case rows.
OPERATORS = {
    "mix": (lambda rows: MixPlan(rows, TWO_EPOCH_RECIPE).documents(), 6),
    "tally": (lambda rows: MixPlan(rows, TWO_EPOCH_RECIPE).tally(), 5),
    "shards": (lambda rows: with_shard_and_slot(rows, SHARDS), 5),
    "token counts": (
        lambda rows: with_token_counts(rows, tokenizer_path(COUNTING_TOKENIZER)),
        5,
    ),
    "licences": (with_licences, 5),
    "urls": (url_verdicts, 5),
    "languages": (lambda rows: with_language(rows, fit_languages(rows)), 5),
    "groups": (near_duplicate_groups, 5),
    "deduplication": (drop_near_duplicates, 3),
    "anchors": (with_anchors, 5),
    "comparisons": (lambda rows: with_comparisons(rows, ["lang", "text"]), 5),
    "bpe": (there_and_back, 5),
    "packed bpe": (
        lambda rows: encode_and_decode(rows, tokenizer_path(TRAINING_TOKENIZER)),
        5,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_columns_do_not_change_output_for_nulls_and_duplicates(spark, name):
    operator, expected_count = OPERATORS[name]
    df = make_corpus_df(spark, EDGE_CASE_ROWS)
    baseline = operator(df).toArrow()
    result = operator(
        df.select("*", *[F.lit("own").alias(c) for c in CONFLICTING_COLUMNS])
    ).toArrow()
    assert len(baseline) == expected_count
    assert_same_rows(result.select(baseline.column_names), baseline)
    passthrough = result.drop_columns(baseline.column_names)
    assert all(
        column.to_pylist() == ["own"] * expected_count for column in passthrough.columns
    )
    assert len({name.lower() for name in result.column_names}) == result.num_columns


@pytest.mark.parametrize("name", ["token counts", "languages", "packed bpe"])
def test_invalid_utf8_is_treated_as_replacement_character(spark, name):
    operator, _ = OPERATORS[name]
    df = make_corpus_df(spark, [make_document(1, "a\N{REPLACEMENT CHARACTER}b", "de")])
    # The invalid UTF-8 byte is synthetic test data.
    malformed_df = df.withColumn("text", F.lit(b"a\xffb").cast("string"))
    assert_same_rows(operator(malformed_df).drop("text"), operator(df).drop("text"))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, _ = OPERATORS[name]
    assert len(operator(make_corpus_df(spark, [])).toArrow()) == 0
