"""Reading input tables and writing stored tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import SPECS, TableSpec


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema (columns pruned by later selects)."""
    spec = SPECS.get(name)
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names: list[str] | tuple[str, ...]) -> None:
    """Register input tables as temporary views under their own names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def stored_path(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}"


def replace_table(df: DataFrame, store_dir: str, spec: TableSpec) -> str:
    """Write a table in place of any earlier version (a reload never duplicates)."""
    path = stored_path(store_dir, spec.name)
    df.select(*spec.columns).write.mode("overwrite").parquet(path)
    return path


def append_table(df: DataFrame, store_dir: str, spec: TableSpec) -> str:
    """Append a batch to a stored table; appends never deduplicate."""
    path = stored_path(store_dir, spec.name)
    df.select(*spec.columns).write.mode("append").parquet(path)
    return path


def read_stored(spark: SparkSession, store_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(stored_path(store_dir, spec.name))


def create_empty(spark: SparkSession, store_dir: str, spec: TableSpec) -> str:
    """Create a stored table with no rows, replacing any earlier one."""
    return replace_table(spark.createDataFrame([], spec.schema), store_dir, spec)
