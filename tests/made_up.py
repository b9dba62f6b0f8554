"""Factories for test rows and documents. All stations, URLs and corrupt payloads are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokewise.sources.tables import SNAPSHOTS, TABLE_TYPES, TRIPS, TRUCKS, table_path

# A Tuesday, 08:00 in Mexico City.
BASE_TIME = datetime(2023, 1, 31, 14, 0, tzinfo=timezone.utc)
MINUTES_PER_DAY = 24 * 60

_trip_ids = count(1)
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "array<bigint>": pa.list_(pa.int64()),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def make_snapshot(
    station: str, poll_time: datetime, bikes: int = 10, docks: int = 10, **changes
) -> dict:
    """Build a valid landing table row, then apply the column overrides in `changes`."""
    total = bikes + docks
    ratios = [
        round(available / total, 4) if total else None for available in (bikes, docks)
    ]
    return {
        "station_id": station,
        "short_name": f"S{station}",
        "name": f"Plaza {station}",
        "lat": 19.41,
        "lon": -99.18,
        "capacity": total,
        "num_bikes_available": bikes,
        "num_bikes_disabled": 0,
        "num_docks_available": docks,
        "num_docks_disabled": 0,
        "total_operational_capacity": total,
        "availability_pct": ratios[0],
        "dock_pct": ratios[1],
        "is_critically_low_bikes": bool(total) and ratios[0] < 0.1,
        "is_critically_low_docks": bool(total) and ratios[1] < 0.1,
        "is_installed": True,
        "is_renting": True,
        "is_returning": True,
        "station_last_reported_utc": poll_time,
        "feed_last_updated_utc": poll_time,
        "ingested_at_utc": poll_time,
        **changes,
    }


def make_trip(
    origin: str | None,
    start_minute: float | None,
    destination: str | None,
    end_minute: float | None,
) -> dict:
    """Build a trip row, with start and end times given in minutes from `BASE_TIME`."""
    started_at, ended_at = (
        None if minutes is None else at(minutes)
        for minutes in (start_minute, end_minute)
    )
    return dict(
        zip(
            TABLE_TYPES[TRIPS],
            (next(_trip_ids), origin, started_at, destination, ended_at),
        )
    )


def make_truck(
    truck_id: int, depot: tuple, capacity: int | None, shift_hours: list | None
) -> dict:
    return dict(zip(TABLE_TYPES[TRUCKS], (truck_id, *depot, capacity, shift_hours)))


def make_status_entry(station, bikes=10, docks=10, **changes) -> dict:
    return {
        "station_id": station,
        "num_bikes_available": bikes,
        "num_bikes_disabled": 0,
        "num_docks_available": docks,
        "num_docks_disabled": 0,
        "is_installed": 1,
        "is_renting": 1,
        "is_returning": 1,
        "last_reported": int(BASE_TIME.timestamp()),
        **changes,
    }


def information_entry(station, **changes) -> dict:
    names = {"name": f"Plaza {station}", "short_name": f"S{station}"}
    return {
        "station_id": station,
        **names,
        "lat": 19.41,
        "lon": -99.18,
        "capacity": 20,
        **changes,
    }


def make_feed_document(
    doc_id: int, fetched_at: datetime, payload: list | str | None, group_id: int = 1
) -> dict:
    """Build a landed document. A list of entries is wrapped in the feed envelope; text is used as is."""
    if isinstance(payload, list):
        envelope = {
            "last_updated": int(fetched_at.timestamp()),
            "data": {"stations": payload},
        }
        payload = json.dumps(envelope, ensure_ascii=False)
    timestamps = {"fetched_at_utc": fetched_at, "landed_at_utc": fetched_at}
    return {"doc_id": doc_id, "group_id": group_id, **timestamps, "payload": payload}


def as_arrow(table: str, rows: list[dict]) -> pa.Table:
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_TYPES[table].items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark: SparkSession, rows: list[dict], table: str = SNAPSHOTS) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, rows))


def append_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Write the rows as a new Parquet file in the table's directory."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table, rows), table_dir / f"part-{uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table in TABLE_TYPES:
        append_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


_STATION_IDS = [
    "0",
    "1",
    "01",
    "1 ",
    "",
    "ñ",
    "\uffff",
    "🚲",
    "all",
    *map(str, range(2, 30)),
]
# Zone boundaries, a zone overlap, duplicate positions, a pole, both sides of the antimeridian, missing and invalid values.
_POSITIONS = [
    (19.4, -99.19),
    (19.43, -99.16),
    (19.445, -99.12),
    (19.41, -99.165),
    (19.41, -99.165),
    (19.41, -99.165),
    (0.0, 0.0),
    (90.0, 10.0),
    (10.0, 179.999),
    (10.0, -179.999),
    (-99.17, 19.41),
    (math.nan, -99.17),
    (None, None),
]
# Seconds between polls: mostly 15 minutes, plus boundary values around the jobs' thresholds.
_POLL_GAPS_SECONDS = [900] * 14 + [
    0.000001,
    59.999999,
    60,
    1799.999999,
    1800,
    1859.999999,
    1860,
    3600,
    3600.5,
]
_NULLABLE_COLUMNS = [
    name
    for name, dtype in TABLE_TYPES[SNAPSHOTS].items()
    if dtype != "boolean"
    and name not in ("station_id", "feed_last_updated_utc", "ingested_at_utc")
]


def _generate_poll_times(rng: random.Random) -> list[datetime]:
    """Generate three days of polls spanning a weekend and the end of DST, plus two about 90 days earlier."""
    poll_times = [datetime(2022, 10, 29, 11, 0, tzinfo=timezone.utc)]
    while poll_times[-1] < datetime(2022, 11, 1, 14, 0, tzinfo=timezone.utc):
        poll_times.append(
            poll_times[-1] + timedelta(seconds=rng.choice(_POLL_GAPS_SECONDS))
        )
    poll_times.append(poll_times[-1] + timedelta(minutes=10))
    return [
        poll_times[-1] - timedelta(days=91),
        poll_times[-1] - timedelta(days=90),
        *poll_times,
    ]


def _corrupt_snapshot(row: dict, rng: random.Random) -> dict:
    lag = timedelta(seconds=rng.choice([0, 0, 30, 959.999999, 960, 960, -45.5, 10**8]))
    faults = [
        {rng.choice(_NULLABLE_COLUMNS): None},
        {
            rng.choice(["availability_pct", "dock_pct"]): rng.choice(
                [math.nan, -0.5, 1.25]
            )
        },
        {rng.choice(["num_bikes_available", "num_docks_available", "capacity"]): -1},
        {rng.choice(["is_installed", "is_renting", "is_returning"]): False},
        {rng.choice(["num_bikes_disabled", "num_docks_disabled"]): 2},
        {"lat": 19.45, "lon": -99.13, "name": ' Glorieta\n"Río"  🚲 '},
        {"is_critically_low_bikes": True, "is_critically_low_docks": True},
    ]
    fault = rng.choice(faults) if rng.random() < 0.2 else {}
    return {**row, "station_last_reported_utc": row["ingested_at_utc"] - lag, **fault}


def _generate_snapshots(poll_times: list[datetime], rng: random.Random) -> list[dict]:
    rows = []
    for i, station in enumerate(_STATION_IDS):
        near_centre = (19.41 + rng.random() / 50, -99.17 + rng.random() / 50)
        lat, lon = _POSITIONS[i] if i < len(_POSITIONS) else near_centre
        capacity = rng.choice([0, 10, 16, 20, 20, 32, 32, 40]) if i else 32
        bikes = capacity // 2
        for poll_time in poll_times:
            for _ in range(
                12 if station == "0" else rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2])
            ):
                bikes = min(
                    max(bikes + rng.choice([-14, -7, -1, 0, 0, 0, 1, 7, 14]), 0),
                    capacity,
                )
                row = make_snapshot(
                    station, poll_time, bikes, capacity - bikes, lat=lat, lon=lon
                )
                rows += [_corrupt_snapshot(row, rng)] * rng.choice([1] * 9 + [2])
    rng.shuffle(rows)
    return rows


def _generate_payload(
    entries: list[dict], fetched_at: datetime, rng: random.Random
) -> str | None:
    """Serialize the entries, randomly corrupting individual fields or the whole payload."""
    for entry in entries:
        field = rng.choice(list(entry))
        if rng.random() < 0.15:
            entry[field] = rng.choice(
                [None, "n/a", "7", -3, 2.5, True, False, [1], {"a": 1}]
            )
        elif rng.random() < 0.05:
            entry[field.upper()] = entry.pop(field)
    entries = entries + rng.choice([[], [], entries[:1], [None], [{}]])
    body = {
        "last_updated": int(fetched_at.timestamp()),
        "ttl": 10,
        "data": {"stations": entries},
    }
    text = json.dumps(
        body, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    corrupt_payloads = [
        None,
        "",
        " \n",
        "<h1>503</h1>",
        "null",
        "[]",
        '{"error": 1}',
        text[:-1],
        text + "x",
    ]
    corrupt_payloads += [
        json.dumps({**body, **override})
        for override in (
            {"last_updated": "now"},
            {"last_updated": 1.5},
            {"data": {"stations": []}},
            {"data": {"stations": {}}},
            {"data": {"stations": [{"station_id": "unlisted"}]}},
        )
    ]
    return rng.choice(corrupt_payloads) if rng.random() < 0.25 else text


def _generate_manifest(rng: random.Random) -> str | None:
    names = rng.choices(
        ["station_status", "station_information", "Station_Status"], k=3
    )
    feeds = [
        {"name": name, "url": f"https://feeds.example/{rng.random()}"} for name in names
    ]
    feeds = rng.choice(
        [feeds] * 5 + [[], [*feeds, {"name": "x"}], [{"name": 1, "url": "x"}]]
    )
    text = json.dumps({"data": {rng.choice(["en"] * 5 + ["es"]): {"feeds": feeds}}})
    return rng.choice([text] * 6 + [None, text[:20]])


def _generate_feeds(
    poll_times: list[datetime], rng: random.Random
) -> dict[str, list[dict]]:
    feeds = {"status_feed": [], "information_feed": [], "feed_manifests": []}
    doc_ids = count(1)

    def add_document(
        feed: str, group_id: int, fetched_at: datetime, payload: str | None
    ) -> None:
        delay = timedelta(seconds=rng.choice([2, 2, 2, -1.5, 1800.9, 1801, 40_000]))
        document = make_feed_document(next(doc_ids), fetched_at, payload, group_id)
        feeds[feed].append({**document, "landed_at_utc": fetched_at + delay})

    pending_times = [
        poll_times[-1] + timedelta(minutes=15 * n, microseconds=n) for n in range(1, 7)
    ]
    for group_id in range(4):
        stations = ["0", *_STATION_IDS[1 + group_id :: 4]]
        for poll_time in [*poll_times[10:100:30], *pending_times, *pending_times[-3:]]:
            availability = [
                (s, rng.choice([0, 1, 5, 31]), rng.choice([0, 1, 31])) for s in stations
            ]
            entries = [make_status_entry(*counts) for counts in availability]
            add_document(
                "status_feed",
                group_id,
                poll_time,
                _generate_payload(entries, poll_time, rng),
            )
        for poll_time in [
            poll_times[0],
            *poll_times[40::30],
            pending_times[2],
            pending_times[2],
        ][group_id % 2 :]:
            listed_stations = stations[:-1]
            entries = [
                information_entry(s, capacity=rng.choice([20, 32]))
                for s in listed_stations
            ]
            add_document(
                "information_feed",
                group_id,
                poll_time,
                _generate_payload(entries, poll_time, rng),
            )
            add_document("feed_manifests", group_id, poll_time, _generate_manifest(rng))
    return feeds


def _generate_service_areas(rng: random.Random) -> list[dict]:
    bounding_boxes = [
        (19.41, 19.41, -99.165, -99.165),
        (0.0, math.inf, -math.inf, 0.0),
        (19.5, 19.3, -99.2, -99.1),
        (None, 19.5, -99.2, -99.1),
        (19.3, math.nan, -99.2, -99.1),
    ]
    for _ in range(40):
        lat = 19.39 + rng.random() / 20
        lon = -99.19 + rng.random() / 20
        bounding_boxes.append(
            (lat, lat + rng.random() / 30, lon, lon + rng.random() / 30)
        )
    columns = TABLE_TYPES["service_areas"]
    return [
        dict(zip(columns, (n, f"Area {n % 7}", n * 5 % 3, *b)))
        for n, b in enumerate(bounding_boxes)
    ]


def _generate_trips(poll_times: list[datetime], rng: random.Random) -> list[dict]:
    stations = [*_STATION_IDS, *["0"] * 15, "never polled", None]
    trips = []
    for _ in range(4000):
        offset = rng.choice([0, 0, 1e-6, -1e-6, 200.5, 700, 10**6])
        started_at = rng.choice(poll_times) + timedelta(seconds=offset)
        ended_at = started_at + timedelta(
            seconds=rng.choice([0, -5, 59.9, 600, 901, 1800, 10**5])
        )
        timestamps = {"started_at_utc": started_at, "ended_at_utc": ended_at}
        timestamps = {
            name: time for name, time in timestamps.items() if rng.random() < 0.97
        }
        trips.append(
            make_trip(rng.choice(stations), None, rng.choice(stations), None)
            | timestamps
        )
    return trips


def _generate_trucks(rng: random.Random) -> list[dict]:
    shifts = [
        None,
        [],
        [8, 8, None, 24, -1],
        [22, 23, 0, 1],
        list(range(5, 14)),
        list(range(24)),
    ]
    capacities = [None, 0, -5, 24, 40, 60]
    return [
        make_truck(truck_id, *map(rng.choice, (_POSITIONS, capacities, shifts)))
        for truck_id in range(60)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small input tables with nulls, duplicates, invalid values and boundary cases."""
    rng = random.Random(seed)
    poll_times = _generate_poll_times(rng)
    return {
        SNAPSHOTS: _generate_snapshots(poll_times, rng),
        "service_areas": _generate_service_areas(rng),
        **_generate_feeds(poll_times, rng),
        TRIPS: _generate_trips(poll_times, rng),
        TRUCKS: _generate_trucks(rng),
    }
