"""Shared helpers of the job entry points."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelstack.operators.ratings import valid_ratings
from reelstack.sources import tables

SQL_DIR = Path(__file__).parent / "sql"


def load_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_ratings(tables.read_ratings(spark, tables_dir))


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what the named job returns, over views
    named after the raw tables."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table, replacing a previous run's output at the same path."""
    df.write.mode("overwrite").format(fmt).save(path)
