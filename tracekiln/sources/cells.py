"""Read the live tables of the cell databases over JDBC or from a Parquet extract.

Each cell assigns its own ids, so an id is only unique in combination with `cell`.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracekiln.operators.joins import union_all
from tracekiln.sources.tables import SCHEMAS, read_table

# Maps logical table names to the physical names in a cell's database.
DATABASE_TABLES = {
    "instances": "instances",
    "actions": "instance_actions",
    "action_events": "instance_actions_events",
}


class CellTables(NamedTuple):
    """The three cell tables, each unioned across cells with a `cell` column."""

    instances: DataFrame
    actions: DataFrame
    action_events: DataFrame


def read_cell_extract(
    spark: SparkSession, folder: str, cells: Collection[str] | None = None
) -> CellTables:
    """Read the tables of an extract for the given `cells`, or for all cells if None."""
    tables = [read_table(spark, folder, f"cell_{name}") for name in CellTables._fields]
    if cells is not None:
        tables = [table.where(F.col("cell").isin(*cells)) for table in tables]
    return CellTables(*tables)


@dataclass(frozen=True)
class CellDatabase:
    """A database server that holds one schema per cell.

    Attributes:
        url: JDBC URL of the server.
        properties: connection properties such as `user` and `password`, which Spark redacts.
        max_connections: maximum number of JDBC partitions (id ranges) per table.
        rows_per_connection: target number of rows per JDBC partition.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 64
    rows_per_connection: int = 100_000

    def read(self, spark: SparkSession, cells: Collection[str]) -> CellTables:
        """Read the tables of all `cells`, partitioning each by `id` for parallel reads."""
        return CellTables(
            *(
                union_all(self._read_table(spark, cell, name) for cell in cells)
                for name in CellTables._fields
            )
        )

    def _read_table(self, spark: SparkSession, cell: str, name: str) -> DataFrame:
        table = f"{self._quote(cell)}.{self._quote(DATABASE_TABLES[name])}"
        id_col = self._quote("id")
        bounds_query = f"SELECT MIN({id_col}) AS low, MAX({id_col}) AS high, COUNT(*) AS total FROM {table}"
        min_id, max_id, row_count = (
            self._reader(spark).option("query", bounds_query).load().first()
        )

        reader = self._reader(spark).option("dbtable", table)
        num_partitions = min(
            self.max_connections, math.ceil(row_count / self.rows_per_connection)
        )
        if num_partitions > 1:
            # The first and last partitions are unbounded, so rows added since the count are read too.
            reader = reader.options(
                partitionColumn="id",
                lowerBound=min_id,
                upperBound=max_id,
                numPartitions=num_partitions,
            )
        schema = StructType.fromDDL(SCHEMAS[f"cell_{name}"])
        df = reader.load().withColumn("cell", F.lit(cell))
        return df.select(
            *(F.col(column.name).cast(column.dataType) for column in schema)
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return spark.read.format("jdbc").options(**options, url=self.url)

    def _quote(self, identifier: str) -> str:
        quote_char = (
            "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        )
        return quote_char + identifier.replace(quote_char, quote_char * 2) + quote_char
