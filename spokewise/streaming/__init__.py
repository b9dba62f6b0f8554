"""Structured Streaming jobs that update tables as documents and snapshots arrive.

Data can arrive more than a day late and must still be processed, so no job uses a watermark. Small
state, such as one row per station, is kept in Spark's state store. State that grows with the input
is kept in date-partitioned tables, and each micro-batch reads only the affected partitions. Every
sink is idempotent, so a job can restart without losing or duplicating data.

`start_...` starts a job on a streaming DataFrame, and `read_...` reads its table. `stream_...`
processes all available input in a data directory and returns the table; if a trigger interval is
passed as `every`, it keeps watching the directory instead.
"""
