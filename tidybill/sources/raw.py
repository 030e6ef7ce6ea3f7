"""Raw usage export tables: reading them and applying the reader's null markers."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidybill import schema as S
from tidybill.functions.text import READER_MARKERS


@lru_cache(maxsize=4)
def _nulled(context: SparkContext) -> dict[str, Column]:
    """``reader_nulls`` of each export column. Columns only name their inputs, so they are built once, from SQL text in a single call each."""
    markers = ", ".join(f"'{marker}'" for marker in READER_MARKERS)
    return {name: F.expr(f"CASE WHEN {name} NOT IN ({markers}) THEN {name} END").alias(name) for name in S.EXPORT_COLUMNS}


def with_reader_nulls(df: DataFrame) -> DataFrame:
    """Turn reader markers into nulls in the export columns; other columns are untouched."""
    nulled = _nulled(df.sparkSession.sparkContext)
    return df.select(*[nulled.get(c, F.col(c)) for c in df.columns])


def read_usage_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A usage export stored as parquet, values as stored, with a physical copy id.

    The copy id breaks ties between verbatim copies of one line: it is derived from the
    file and row index of the parquet row, so it is stable when a task is re-run.
    Apply ``with_reader_nulls`` before cleaning.
    """
    df = spark.read.parquet(path)
    copy_id = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias(S.COPY_ID)
    return df.select(*df.columns, copy_id)


def distinct_lines(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per distinct (Export_File, Sheet_Row) line, keeping ``columns``.

    Copies of a line are equal in every column, so a keys-only distinct over the requested columns collapses them.
    Few lines have copies: rows are dealt out first, so that no task holds all lines of its piece of the input.
    """
    cols = list(dict.fromkeys([S.FILE, S.LINE, *columns]))
    return df.select(*cols).repartition(*cols).distinct()


def usage_path(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/usage_raw.parquet"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"
