"""From a folder of fare workbooks to the prepared fare table, every row with its workbook and sheet row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerofare import schemas
from aerofare.plans import prepare
from aerofare.sources import workbooks
from aerofare.sources.tables import table_path


def prepare_workbooks(spark: SparkSession, folder: str, output: str, files_per_task: int = 1) -> DataFrame:
    """Decode, store and prepare the workbooks of ``folder``; returns the prepared rows as written.

    The stops fill and the price fences are learned over all workbooks together, and of rows that
    repeat each other the first by file name and sheet row stays. Writes under ``output``: the raw rows
    as a ``fares`` table, ``rejects/`` with the workbook, sheet row and reason of rows that don't parse,
    ``report`` and the prepared fares in ``sheets/``. Fails if the folder is missing or has no workbook.
    """
    rows, books = workbooks.number_sheet_rows(workbooks.stored_sheets(spark, folder, files_per_task))
    rows.select(schemas.RAW_FARE_SCHEMA.names).write.parquet(table_path(output, "fares"))
    prepare.run_prepare_fares(spark, output, output)
    workbooks.sheet_places(spark.read.parquet(f"{output}/prepared"), books).write.parquet(f"{output}/sheets")
    return spark.read.parquet(f"{output}/sheets")
