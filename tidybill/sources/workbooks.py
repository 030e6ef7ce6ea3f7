"""Export workbooks (XLSX): the data sheet of every workbook read into raw text rows.

Spark has no workbook source, so each workbook is decoded inside an executor task by the
small reader in ``xlsx`` (``mapInArrow``): parallelism is per file, and no workbook
passes through the driver. Unreadable workbooks, and workbooks without the data sheet,
give one side-output row with the reason instead of data rows.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidybill import schema as S
from tidybill.sources import xlsx
from tidybill.sources.raw import with_reader_nulls

DATA_SHEET = "Raw_Dataset"
PATH = "path"
ROW = "sheet_row"
REASON = "skip_reason"

DECODED_SCHEMA = T.StructType(
    [T.StructField(PATH, T.StringType()), T.StructField(ROW, T.LongType())]
    + [T.StructField(c, T.StringType()) for c in S.EXPORT_COLUMNS]
    + [T.StructField(REASON, T.StringType())]
)

# The decoder runs on executors that need not have this package installed: ship the
# standard-library-only reader module by value.
cloudpickle.register_pickle_by_value(xlsx)


def decode_workbooks(files: DataFrame, tasks: int | None = None, sheet_name: str = DATA_SHEET) -> DataFrame:
    """Decode a frame of (path, content) workbooks into raw text rows plus skip rows.

    Files are spread over ``tasks`` tasks by path (default: twice the cluster's
    parallelism) so that decoding runs in parallel however the listing was stored.
    """
    spark = files.sparkSession
    n = tasks or max(2, spark.sparkContext.defaultParallelism * 2)
    spread = files.select(PATH, "content").repartition(n, PATH)
    decoder = xlsx.make_decoder(sheet_name, list(S.EXPORT_COLUMNS), PATH, ROW, REASON)
    return spread.mapInArrow(decoder, DECODED_SCHEMA)


def workbook_rows(decoded: DataFrame) -> DataFrame:
    """Data rows of decoded workbooks with reader markers applied, plus a copy id column."""
    rows = decoded.where(F.col(REASON).isNull()).drop(REASON)
    return with_reader_nulls(rows).withColumn(S.COPY_ID, F.lit(0).cast("bigint"))


def skipped_workbooks(decoded: DataFrame) -> DataFrame:
    """One row per workbook that gave no rows, with the reason."""
    return decoded.where(F.col(REASON).isNotNull()).select(PATH, F.col(REASON).alias("reason"))


def read_workbook_listing(spark: SparkSession, path: str) -> DataFrame:
    """Workbooks as a binary-file listing: a folder of workbooks or a stored listing table."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
