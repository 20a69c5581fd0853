"""The layers as databases of Spark's catalog, each table with declared columns.

A ``prefix`` before the database names keeps several order flows apart in one
catalog. Tables are external Parquet tables below one root folder, so dropping
them from the catalog keeps their files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.schemas import CUSTOMERS, INVENTORY, LANDED_ORDER_EVENTS, SALES, STAGING_ORDERS, TYPED_ORDERS

LAYERS: dict[str, dict[str, T.StructType]] = {
    "raw": {"orders_events": LANDED_ORDER_EVENTS},
    "staging": {"orders_stg": STAGING_ORDERS},
    "prod": {"customers": CUSTOMERS, "inventory": INVENTORY, "orders": TYPED_ORDERS, "sales": SALES},
}


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create(spark: SparkSession, root: str, prefix: str, layer: str, table: str, columns: str, path: str | None) -> None:
    folder = f"{root.rstrip('/')}/{layer}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}` LOCATION {_quoted(folder)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{prefix}{layer}`.`{table}` {columns} USING parquet LOCATION {_quoted(path or f'{folder}/{table}')}")


def adopt_table(spark: SparkSession, root: str, layer: str, table: str, path: str, prefix: str = "") -> None:
    """Enter the Parquet files at ``path`` into the catalog as ``layer.table``, unless there is such a table."""
    _create(spark, root, prefix, layer, table, "", path)


def create_layers(spark: SparkSession, root: str, prefix: str = "") -> None:
    """Create the layers and tables that the catalog lacks, empty; existing ones are left as they are."""
    for layer, tables in LAYERS.items():
        for table, schema in tables.items():
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
            _create(spark, root, prefix, layer, table, f"({columns})", None)


def list_layers(spark: SparkSession, prefix: str = "") -> DataFrame:
    """``layer, table_name, column_names, row_count`` of every table in the layers."""
    found = []
    for layer in LAYERS:
        for table in spark.catalog.listTables(f"{prefix}{layer}"):
            if table.isTemporary:
                continue
            rows = spark.table(f"`{prefix}{layer}`.`{table.name}`")
            found.append(rows.agg(F.count("*").alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(table.name.lower()).alias("table_name"),
                F.array(*(F.lit(name.lower()) for name in rows.columns)).alias("column_names"), "row_count"))
    return reduce(DataFrame.union, found)
