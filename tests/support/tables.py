"""Helpers for building source tables and DataFrames from plain Python rows."""

import uuid
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.sources.schemas import SCHEMAS

Tables = dict[str, list[dict]]


def write_tables(folder: Path, tables: Tables) -> str:
    """Append one Parquet file to every source table in the folder. Columns missing from a row are null."""
    for name, schema in SCHEMAS.items():
        table_folder = folder / f"{name}.parquet"
        table_folder.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename: streaming queries skip hidden files, so they never read a partial write.
        pq.write_table(
            _arrow_table(schema, tables.get(name, [])), table_folder / ".draft"
        )
        (table_folder / ".draft").rename(table_folder / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def create_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _arrow_table(schema, [dict(zip(columns, row, strict=True)) for row in rows])
    )


def _arrow_table(ddl: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def coerce_value(name, value):
        return (
            Decimal(str(value))
            if pa.types.is_decimal(schema.field(name).type) and value is not None
            else value
        )

    return pa.Table.from_pylist(
        [
            {name: coerce_value(name, value) for name, value in row.items()}
            for row in rows
        ],
        schema,
    )
