"""Queries over an extract's drop folder."""

from pyspark.sql import DataFrame, SparkSession

from schemewatch.sources.extract import Extract
from schemewatch.sources.inbox import list_workbooks


def scan_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks in the drop folder and flag the latest in each folder."""
    return list_workbooks(Extract(spark, data_dir).inbox)
