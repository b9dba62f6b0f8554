"""Prevent double counting after a replay or table maintenance rewrites source partitions.

Spark's file source treats every unseen file as new data. Jobs that count rows therefore record
the landing table's rewrite count and check it before each micro-batch.
"""

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spokewise.errors import RewrittenSourceError
from spokewise.sources.folders import Location
from spokewise.sources.journal import Journal
from spokewise.sources.tables import SNAPSHOTS, stream_table

_SOURCE_STATE_FILE = "_stream_source.json"


def stream_append_only_snapshots(
    spark: SparkSession, data_dir: str, target: str
) -> DataFrame:
    """Stream the landing table, saving its rewrite count in `target` to detect later rewrites."""
    snapshots = stream_table(spark, data_dir, SNAPSHOTS)
    state_file = Location(spark, target) / _SOURCE_STATE_FILE
    if not state_file.exists():
        source_uri = Location(spark, data_dir).uri()
        rewrite_count = Journal(spark, data_dir).rewrites()
        temp_file = Location(spark, f"{state_file.path}.{uuid4().hex}")
        temp_file.write_text(
            json.dumps({"data_dir": source_uri, "rewrites": rewrite_count})
        )
        temp_file.move_to(state_file)
    return snapshots


def check_source_not_rewritten(spark: SparkSession, target: str) -> None:
    """Raise if the job in `target` has an append-only source that was rewritten after it began."""
    state_file = Location(spark, target) / _SOURCE_STATE_FILE
    if not state_file.exists():
        return
    source = json.loads(state_file.read_text())
    if Journal(spark, source["data_dir"]).rewrites() > source["rewrites"]:
        raise RewrittenSourceError(
            f"days of {source['data_dir']} were rewritten after the stream in {target} began; "
            "start it with a new target"
        )
