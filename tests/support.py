"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from parcelcast.runtime import session_builder
from parcelcast.schema import EXPORT_HEADER, TABLES

HEADER = ",".join(EXPORT_HEADER)
FORM_DEFAULTS = {
    "warehouse_block": "A",
    "shipment_mode": "Flight",
    "care_calls": 4,
    "rating": 3,
    "cost": 200,
    "prior_purchases": 3,
    "importance": "low",
    "gender": "M",
    "discount": 10,
    "weight_g": 3000,
}


def local_session(partitions: int = 4) -> SparkSession:
    """Create a local session with AQE coalescing disabled, so even tiny inputs span multiple partitions."""
    spark = (
        session_builder("parcelcast tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.default.parallelism", partitions)
        .config("spark.sql.shuffle.partitions", partitions)
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_shipment(id: int, label: int | None = 1, **attributes) -> dict:
    return {"id": id, **FORM_DEFAULTS, **attributes, "label": label}


def make_request(request_id: int, **fields) -> dict:
    return {
        "request_id": request_id,
        "submitted_at": None,
        "shipment_id": 0,
        **FORM_DEFAULTS,
        **fields,
    }


def add_rows(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file of rows to each named input table and return the data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name])), part_path
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            if Path(f"{data_dir}/{name}.parquet").exists():
                connection.from_arrow(
                    pq.read_table(f"{data_dir}/{name}.parquet")
                ).create(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles to nine digits."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def area_under_curve(labels: Iterable[int], scores: Iterable[float]) -> float:
    labels = np.array(list(labels))
    ranks = pd.Series(list(scores)).rank().to_numpy()
    return (ranks[labels == 1].mean() - (labels.sum() + 1) / 2) / (labels == 0).sum()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _columns(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[list]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    rows = [
        [row[field.name] for field in fields_floats_last] for row in table.to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
