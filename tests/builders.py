"""Builders for small test tables. All data is synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clickvalue.schemas import (
    FLAT_SESSIONS_SCHEMA,
    PLAYBOOK_SCHEMA,
    RAW_SESSIONS_SCHEMA,
    SESSION_MEASURES,
)

START_DATE = date(2022, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _to_arrow_table(
    rows: Iterable[Mapping], column_types: Mapping[str, str]
) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"name string, amount bigint"``."""
    column_types = dict(field.split() for field in schema.split(","))
    return spark.createDataFrame(
        _to_arrow_table((dict(zip(column_types, row)) for row in rows), column_types)
    )


def save_table(
    data_dir: Path, name: str, rows: Iterable[Mapping], column_types: Mapping[str, str]
) -> str:
    """Write ``<name>.parquet`` to ``data_dir`` and return the directory path."""
    pq.write_table(_to_arrow_table(rows, column_types), data_dir / f"{name}.parquet")
    return str(data_dir)


def session(visitor: str = "1", day: int = 0, hour: float = 12, **overrides) -> dict:
    """Build a flattened session ``day`` days after ``START_DATE``; string attributes default to null."""
    start_time = datetime(2022, 1, 1, tzinfo=UTC) + timedelta(days=day, hours=hour)
    return {
        "visitor_id": visitor,
        "visit_id": int(start_time.timestamp()),
        "visit_number": 1,
        "start_time": start_time,
        "visit_date": START_DATE + timedelta(days=day),
        **dict.fromkeys(SESSION_MEASURES, 0),
        "visits": 1,
        "hits": 3,
        "pageviews": 2,
        "time_on_site": 30,
        **overrides,
    }


def sessions(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of flattened sessions."""
    return spark.createDataFrame(_to_arrow_table(rows, FLAT_SESSIONS_SCHEMA))


def generate_sessions(count: int = 700, days: int = 450, seed: int = 1) -> list[dict]:
    """Generate random sessions with refunds, nulls, duplicates, ties and skew.

    About a third of the rows share a single visitor id.
    """
    rng = random.Random(seed)
    rows = [session("first", 0), session("last", days)]
    for _ in range(count):
        visitor = "shared" if rng.random() < 1 / 3 else f"{rng.randrange(60):03d}"
        rows.append(
            session(
                visitor,
                rng.randrange(days),
                rng.choice([1, 12, 21]),
                visit_number=rng.randint(1, 9),
                hits=rng.randint(1, 40),
                pageviews=rng.randint(2, 20),
                quality=rng.randrange(100),
                revenue=rng.choice([0, 0, 0, 0, -1, 1, 1]) * rng.randint(5, 90) * 10**6,
                is_mobile=rng.choice([True, False, None]),
                channel=rng.choice(["Direct", "Social", None]),
                medium=rng.choice(["none", "cpc"]),
                city=rng.choice(
                    [None, None, "Ash", "Elm", "Other", f"Hamlet {rng.randrange(99)}"]
                ),
            )
        )
    return rows + rows[-20:]


def make_raw_session(visitor: str = "1", **overrides) -> dict:
    """Build a raw export row, serializing dicts as JSON and lists as Python literals like real exports."""
    row = {
        "visitor_id": visitor,
        "visit_id": 1,
        "visit_number": 1,
        "visit_start_time": 1_700_000_000,
        "visit_date": "20231114",
        "channel": "Direct",
        **overrides,
    }
    serializers = {dict: json.dumps, list: repr}
    return {
        name: serializers.get(type(value), lambda v: v)(value)
        for name, value in row.items()
    }


def raw_sessions(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of raw export rows."""
    return spark.createDataFrame(_to_arrow_table(rows, RAW_SESSIONS_SCHEMA))


def actions(*action_types) -> list[dict]:
    """Build a hit list with one e-commerce action per hit."""
    return [
        {"type": "PAGE", "eCommerceAction": {"action_type": str(action_type)}}
        for action_type in action_types
    ]


def save_sample_dataset(data_dir: Path) -> str:
    """Write sample sessions and a playbook to ``data_dir`` and return the directory path.

    The sessions cover returning and one-time visitors, invalid traffic, and undated and malformed rows.
    """
    rng = random.Random(2)
    one_time_sessions = [
        session(
            str(i),
            rng.randrange(450),
            hits=rng.randint(1, 9),
            bounces=rng.randint(0, 1),
            quality=rng.randrange(20),
            time_on_site=rng.randrange(300),
        )
        for i in range(400)
    ]
    edge_cases = [
        session("staff", 30, city="Mountain View", revenue=10**9),
        session("undated", visit_date=None),
    ]
    raw_rows = [
        make_raw_session(
            f"{i:03d}",
            visit_date=f"2023{rng.randint(4, 9):02d}{rng.randint(1, 28):02d}",
            totals={
                "hits": str(rng.randint(1, 40)),
                "pageviews": rng.randint(2, 20),
                "transactionRevenue": rng.choice([None, "n/a", "25000000"]),
            },
        )
        for i in [*range(30, 90), *(rng.randrange(30, 45) for _ in range(60))]
    ]
    # The truncated JSON is intentionally malformed.
    raw_rows += [
        make_raw_session("cut", totals='{"hits": "3'),
        make_raw_session("undated", visit_date="never"),
    ]
    playbook_rows = [
        {"segment_name": name, "objective": 'Say "hello",\nthen wait', "avoid": ""}
        for name in (
            "High-Value Engaged Buyers",
            "General Non-Buyers",
            "Warm Prospects",
            "Nobody",
        )
    ]
    returning_sessions = [
        row
        | {"revenue": 10 * row["revenue"], "transaction_count": int(row["revenue"] > 0)}
        for row in generate_sessions()
    ]
    save_table(
        data_dir,
        "flat_sessions",
        [*returning_sessions, *one_time_sessions, *edge_cases],
        FLAT_SESSIONS_SCHEMA,
    )
    save_table(data_dir, "raw_sessions", raw_rows, RAW_SESSIONS_SCHEMA)
    return save_table(data_dir, "playbook", playbook_rows, PLAYBOOK_SCHEMA)
