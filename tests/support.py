"""Helpers for building small test inputs and comparing results. All people and lots are fictional."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lotflow.schemas import MESSAGE, RECEIVED_EVENT
from lotflow.sources.dataset import SCHEMAS

ABSENT = object()
STAGE_POSITIONS = {"PICKING": 0, "FATURAMENTO": 2}

_event_counter = count()


def at(time: str | datetime) -> datetime:
    """Convert to a datetime, defaulting the date to 2025-04-01 for time-only strings such as "08:30"."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(time if "-" in time else f"2025-04-01 {time}")


def make_event(
    lot_id: str, stage: str, status: int, time: str | datetime, **overrides
) -> dict:
    time = at(time)
    row = {
        "event_id": f"e{next(_event_counter):07d}",
        "origin": 0,
        "process": "Seriado",
        "channel": "Atacado",
        "stage": stage,
        "lot_id": lot_id,
        "status": status,
        "operator_id": "op-1",
        "operator_name": "Operator 1",
        "item_count": 10,
        "stage_position": STAGE_POSITIONS.get(stage, 1),
        "event_ts": time,
        "event_date": time.date(),
        "event_hour": time.hour,
        "event_month": time.month,
        "event_year": time.year,
    }
    return row | overrides | {"received_at": at(overrides.get("received_at", time))}


def body(**overrides) -> str:
    """Build a JSON message body from valid defaults and overrides. Set a key to `ABSENT` to omit it."""
    defaults = {
        "id": "k-01",
        "Origem": 0,
        "Processo": "Seriado",
        "Canal": "Atacado",
        "Etapa": "PICKING",
        "IdentificadorExterno": "1000",
        "Status": 1,
        "Operador": {"Id": "op-1", "Nome": "Operator 1"},
        "QuantidadeItens": 10,
        "TipoEtapaNoCliclo": 0,
        "DataHoraEvento": "2025-04-01T08:00:00",
    }
    payload = {
        key: value
        for key, value in (defaults | overrides).items()
        if value is not ABSENT
    }
    return json.dumps(payload, ensure_ascii=False, separators=(",", ":"))


def to_message_body(event: dict, **overrides) -> str:
    """Convert an event from `make_event` to a JSON message body."""
    fields = {
        "id": event["event_id"],
        "Etapa": event["stage"],
        "IdentificadorExterno": event["lot_id"],
        "Status": event["status"],
        "QuantidadeItens": event["item_count"],
        "TipoEtapaNoCliclo": event["stage_position"],
        "DataHoraEvento": event["event_ts"].isoformat(),
    }
    return body(**fields | overrides)


def to_arrow_table(rows: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows: list[dict], schema=RECEIVED_EVENT) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def make_messages_df(spark, bodies: list[str | None], first_id: int = 0) -> DataFrame:
    """Build a DataFrame of messages with the same arrival time and sequential IDs in list order."""
    rows = [
        {"message_id": n, "received_at": at("12:00"), "body": text}
        for n, text in enumerate(bodies, first_id)
    ]
    return make_df(spark, rows, MESSAGE)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return conn.sql(query).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, ignoring floats so rounding cannot affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = collect_tuples(actual)
    expected_rows = collect_tuples(expected)
    assert [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(values_match, a, b))
    ][:3] == []
    assert len(actual_rows) == len(expected_rows)


def normal(text: str) -> str:
    return text.rstrip(" ").upper()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, key: str, value):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
