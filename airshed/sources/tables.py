"""Declared raw schemas and readers.

Columns are always bound **by name** and cast to the declared type, so files
with extra or reordered columns load the same way.  Parquet binds by name
natively; for CSV every column is read as text and cast with ``try_cast`` so
a malformed number becomes NULL instead of failing the job.  CSV files are
read as RFC 4180 (a quote inside a quoted field is doubled, fields may span
lines); CSV has no separate empty text, so an empty field reads as NULL.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


AQI_RAW = _schema(
    ("date", StringType()),
    ("state", StringType()),
    ("area", StringType()),
    ("number_of_monitoring_stations", IntegerType()),
    ("prominent_pollutants", StringType()),
    ("aqi_value", DoubleType()),
    ("air_quality_status", StringType()),
    ("note", StringType()),
    ("received_at", TimestampType()),
)

IDSP_RAW = _schema(
    ("outbreak_id", StringType()),
    ("year", IntegerType()),
    ("week", IntegerType()),
    ("outbreak_starting_date", StringType()),
    ("reporting_date", StringType()),
    ("state", StringType()),
    ("district", StringType()),
    ("disease_illness_name", StringType()),
    ("status", StringType()),
    ("cases", LongType()),
    ("deaths", LongType()),
)

VAHAN_RAW = _schema(
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("state", StringType()),
    ("rto", StringType()),
    ("vehicle_class", StringType()),
    ("fuel", StringType()),
    ("value", LongType()),
)

POPULATION_RAW = _schema(
    ("year", IntegerType()),
    ("state", StringType()),
    ("gender", StringType()),
    ("value", DoubleType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "aqi": AQI_RAW,
    "idsp": IDSP_RAW,
    "vahan": VAHAN_RAW,
    "population_projection": POPULATION_RAW,
}

TABLES = tuple(RAW_SCHEMAS)


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a table inside a folder of tables (``<dir>/<name>.<fmt>``)."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and cast them; missing ones are NULL."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        elif df.schema[src].dataType == StringType() and field.dataType in (IntegerType(), LongType()):
            # Exported files often write whole numbers as "12.0".
            number = F.col(src).try_cast("decimal(38,6)")
            cols.append(F.when(number == F.floor(number), number).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _values_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value of these CSV files holds a line break; some line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_raw(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``path`` with its declared schema.

    ``fmt`` is ``parquet`` (columns bound by name) or ``csv`` (header row,
    all text, then bound by name and cast).  Large CSV files are read by many
    tasks; only where a quoted value spans lines does each file need one task,
    and a first pass over the lines finds that out.
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("multiLine", _values_span_lines(spark, path))
            .option("escape", '"')
            .csv(path)
        )
        return bind_by_name(raw, schema)
    if fmt == "parquet":
        return bind_by_name(spark.read.parquet(path), schema)
    return bind_by_name(spark.read.format(fmt).load(path), schema)


def load_tables(
    spark: SparkSession,
    base_dir: str,
    names: Iterable[str] = TABLES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read the named raw tables from a folder holding ``<name>.<fmt>`` each."""
    return {n: read_raw(spark, table_path(base_dir, n, fmt), n, fmt) for n in names}


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames as session temporary views for ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
