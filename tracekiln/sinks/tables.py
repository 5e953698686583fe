"""Write result tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracekiln.sources.tables import table_path
from tracekiln.storage.staging import staged


def write_table(df: DataFrame, folder: str, name: str, *partition_by: str) -> DataFrame:
    """Write `df` to `<folder>/<name>.parquet` and return a DataFrame that reads it back.

    An existing table stays in place until the write completes, then moves to `<folder>_replaced`.
    """
    path = table_path(folder, name)
    with staged(df.sparkSession, folder, [path.rpartition("/")[2]]) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(table_path(staging_dir, name))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
