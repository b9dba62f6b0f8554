"""End-to-end corpus pipeline tests: each stage's output and its propagation downstream."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from spokewise.llm.queries import TRAINING_TOKENIZER
from spokewise.llm.vocabularies import tokenizer_path
from tests.compare import collect_records
from tests.llm.corpus import SCHEMA, make_document, generate_text, write_corpus


def test_stage_results_propagate_to_tokenized_output(spark, tmp_path, target):
    clean_docs = [
        make_document(
            n, generate_text(n, 200, language), language, ["books", "web", None][n % 3]
        )
        for n, language in enumerate(["de", "es"] * 45)
    ]
    clean_docs += [
        make_document(90, generate_text(90, 30_000)),
        make_document(None, generate_text(91), None, "books"),
    ]
    duplicate_docs = [
        clean_docs[0],
        make_document(100, clean_docs[1]["text"]),
        make_document(101, clean_docs[90]["text"] + " er"),
    ]
    non_alpha_docs = [
        make_document(102, None),
        make_document(103, ""),
        make_document(104, "1 2 3", "de"),
    ]
    input_table = pa.Table.from_pylist(
        clean_docs + duplicate_docs + non_alpha_docs, SCHEMA
    )
    for name in ("score", "key", "shard", "packed_ids"):
        input_table = input_table.append_column(name, [["own"] * len(input_table)])
    pq.write_table(input_table, tmp_path / "documents.parquet")

    tokenized_rows = collect_records(run(spark, str(tmp_path), target))
    stage_tables = [pq.read_table(f"{target}/{name}") for name, _ in STAGES[:-1]]
    filtered_counts, deduplicated_counts, mixed_counts = (
        Counter(table["doc_id"].to_pylist()) for table in stage_tables
    )
    assert all(table.column_names == input_table.column_names for table in stage_tables)
    assert filtered_counts == Counter(
        row["doc_id"] for row in clean_docs + duplicate_docs
    )
    assert deduplicated_counts == Counter(row["doc_id"] for row in clean_docs)
    assert mixed_counts.keys() <= deduplicated_counts.keys() and set(
        mixed_counts.values()
    ) == {1, 2}
    assert Counter(row["doc_id"] for row in tokenized_rows) == mixed_counts

    reference_tokenizer = Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER))
    texts = {row["doc_id"]: row["text"] for row in clean_docs}
    for row in tokenized_rows:
        ids = np.frombuffer(row["packed_ids"], "<u4").tolist()
        assert (
            ids == reference_tokenizer.encode(texts[row["doc_id"]]).ids
            and len(ids) == row["n_tokens"]
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [])).count() == 0
