"""Test ingestion of landed documents into the landing table: parsing, enrichment, validation and safe appends."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from spokewise.ingestion.archive import archive_documents, read_archive
from spokewise.ingestion.extract import extract_snapshots
from spokewise.ingestion.responses import record_invalid_files, start_landing
from spokewise.schemas import (
    ARRIVAL_DATE_COL,
    SNAPSHOT_COLUMNS,
)
from spokewise.sources.folders import Location
from spokewise.sources.tables import STATUS_FEED, read_table
from tests.compare import assert_same_rows, values
from tests.made_up import (
    BASE_TIME,
    at,
    make_feed_document,
    make_df,
    information_entry,
    make_status_entry,
)


@pytest.fixture
def landed(spark):
    return lambda *documents: make_df(spark, list(documents), STATUS_FEED)


@pytest.fixture
def feeds(landed):
    """Return status and information feeds: a healthy, an empty and an unlisted station, plus a fake error response."""
    status_entries = [
        make_status_entry("b"),
        make_status_entry("a", 0, 20),
        make_status_entry("unlisted"),
    ]
    information_entries = [information_entry("a"), information_entry("b")]
    return (
        landed(
            make_feed_document(1, BASE_TIME, status_entries),
            make_feed_document(2, at(15), "<h1>503</h1>"),
        ),
        landed(make_feed_document(1, at(-60), information_entries)),
    )


def inject_move_failures(monkeypatch, failing_attempts: set[int]) -> list:
    """Fail the given file move attempts (1-based), and return a list that records every attempted source path."""
    original_move = Location.move_to
    attempted_paths = []

    def move_or_fail(source, destination):
        attempted_paths.append(source.path)
        if len(attempted_paths) in failing_attempts:
            raise OSError("storage is away")
        original_move(source, destination)

    monkeypatch.setattr(Location, "move_to", move_or_fail)
    return attempted_paths


def test_extract_saves_each_poll_to_named_partition(feeds, target):
    expected_summary = [("snapshot_20230131T140000Z", 2, 0, 1, 0, 1)]
    dry_run_df = extract_snapshots(*feeds, target, save=False)
    assert values(dry_run_df, *dry_run_df.columns) == expected_summary
    assert not Path(target).exists()

    assert (
        values(extract_snapshots(*feeds, target), *dry_run_df.columns)
        == expected_summary
    )
    (output_file,) = Path(target).glob("snapshots/*=snapshot_20230131T140000Z/part-*")
    assert pq.read_schema(output_file).names == list(SNAPSHOT_COLUMNS)


def test_archive_round_trip_is_lossless_and_deduplicates_documents(
    spark, landed, target
):
    # Synthetic payloads. The last one is replaced below with invalid UTF-8 bytes.
    payloads = [None, "", " ", '{"a":\r\n "\\u00f1 ñ 🚲"}\n', "\x00 ", "not UTF-8"]
    documents_df = landed(
        *[make_feed_document(n, at(n / 7), text) for n, text in enumerate(payloads)]
    )
    raw_bytes = F.expr("if(doc_id = 5, cast(X'7BFFFE' AS string), payload)")
    documents_df = documents_df.withColumn("payload", raw_bytes)
    archive_documents({STATUS_FEED: documents_df.filter("doc_id < 3")}, target)
    archive_documents({STATUS_FEED: documents_df}, target)
    restored_df = read_archive(spark, target).drop("feed")
    assert_same_rows(
        *[
            df.withColumn("payload", F.hex("payload"))
            for df in (restored_df, documents_df)
        ]
    )


def test_saved_responses_are_ingested_exactly_once(spark, tmp_path, target):
    def write_and_ingest(files: dict[str, str]) -> dict:
        for name, text in files.items():
            path = tmp_path / "responses" / STATUS_FEED / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text, encoding="utf-8")
        invalid_file_counts = record_invalid_files(
            spark, str(tmp_path / "responses"), target
        )
        for query in start_landing(spark, str(tmp_path / "responses"), target):
            query.awaitTermination()
        return invalid_file_counts

    write_and_ingest(
        {"raw_20230131T140000Z.json": '{\n  "ñ": 1\n}', "raw_notes.json": "{}"}
    )
    write_and_ingest(
        {"7/raw_20230131T141500Z.json": "{", "7/raw_20230131T143000Z.json.part": "{"}
    )
    assert (
        write_and_ingest({"7/raw_20230131T144500Z.json": ""})
        == write_and_ingest({})
        == {STATUS_FEED: (1, 1)}
    )
    documents_df = read_table(spark, target, STATUS_FEED)
    assert ARRIVAL_DATE_COL in documents_df.columns
    assert values(documents_df, "doc_id", "group_id", "fetched_at_utc", "payload") == [
        (1_675_173_600, 0, BASE_TIME, '{\n  "ñ": 1\n}'),
        (71_675_174_500, 7, at(15), "{"),
        (71_675_176_300, 7, at(45), ""),
    ]
