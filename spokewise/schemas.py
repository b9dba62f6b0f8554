"""Schemas of the stored tables, and constants for commonly used column names."""

STATION_COL = "station_id"
POLL_TIME_COL = "ingested_at_utc"
BIKES_COL = "num_bikes_available"
DOCKS_COL = "num_docks_available"
TOTAL_CAPACITY_COL = "total_operational_capacity"
LOW_BIKES_COL = "is_critically_low_bikes"
LOW_DOCKS_COL = "is_critically_low_docks"
LAST_REPORTED_COL = "station_last_reported_utc"
VELOCITY_COL = "depletion_velocity_per_min"
MINUTES_TO_EMPTY_COL = "est_minutes_to_empty"
ZONE_COL = "neighborhood_cluster"
FETCHED_AT_COL = "fetched_at_utc"

# Partition column of day-partitioned tables: the UTC date of the poll.
INGEST_DATE_COL = "ingest_date"

# The landing table, one row per station and poll, in its fixed column order.
SNAPSHOT_TYPES = {
    "station_id": "string",
    "short_name": "string",
    "name": "string",
    "lat": "double",
    "lon": "double",
    "capacity": "bigint",
    "num_bikes_available": "bigint",
    "num_bikes_disabled": "bigint",
    "num_docks_available": "bigint",
    "num_docks_disabled": "bigint",
    "total_operational_capacity": "bigint",
    "availability_pct": "double",
    "dock_pct": "double",
    "is_critically_low_bikes": "boolean",
    "is_critically_low_docks": "boolean",
    "is_installed": "boolean",
    "is_renting": "boolean",
    "is_returning": "boolean",
    "station_last_reported_utc": "timestamp",
    "feed_last_updated_utc": "timestamp",
    "ingested_at_utc": "timestamp",
}
SNAPSHOT_COLUMNS = tuple(SNAPSHOT_TYPES)

# A raw feed response. Status, information and manifest documents share this schema.
DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "group_id": "bigint",
    "fetched_at_utc": "timestamp",
    "landed_at_utc": "timestamp",
    "payload": "string",
}

# Partition column of the document tables written by the landing job: the UTC date of the run.
ARRIVAL_DATE_COL = "arrival_date"

# The rental log, one row per trip.
TRIP_TYPES = {
    "trip_id": "bigint",
    "start_station_id": "string",
    "started_at_utc": "timestamp",
    "end_station_id": "string",
    "ended_at_utc": "timestamp",
}

# The rebalancing fleet, one row per truck. Shift hours are in local time and repeat daily.
TRUCK_TYPES = {
    "truck_id": "bigint",
    "depot_lat": "double",
    "depot_lon": "double",
    "capacity": "bigint",
    "shift_hours": "array<bigint>",
}

SERVICE_AREA_TYPES = {
    "area_id": "bigint",
    "area_name": "string",
    "priority": "bigint",
    "lat_min": "double",
    "lat_max": "double",
    "lon_min": "double",
    "lon_max": "double",
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
