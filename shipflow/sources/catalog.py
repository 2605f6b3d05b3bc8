"""The layer tables by name in SQL: raw.fact_shipments, bronze.dim_carriers, golden.obt_shipments and so on.

`expose` points every name at the latest published run of a store. A table that is one folder becomes an
external table; one that is a snapshot with later changes becomes a view that applies them. Both hold only
metadata, so pointing a name elsewhere neither copies nor removes files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shipflow.schemas import FACT_KEY, LAYER_TABLES
from shipflow.sources.store import LayerStore

DATABASES = {"raw": "raw", "bronze": "bronze", "silver": "silver", "gold": "golden"}
_MARK = "shipflow.layer"


def free_name(spark: SparkSession, name: str) -> None:
    """Remove a name that this module made from the catalog. Raises if someone else's table or view has it."""
    if not spark.catalog.tableExists(name):
        return
    marked = spark.sql(f"SHOW TBLPROPERTIES {name}").where(f"key = '{_MARK}'")
    if marked.isEmpty():
        raise ValueError(f"{name} exists and is not a layer table")
    is_view = spark.catalog.getTable(name).tableType == "VIEW"
    spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {name}")


def name_folder(spark: SparkSession, name: str, columns: str, path: str) -> None:
    """Make `name` an external table over the Parquet files of `path`, in place of what it named before."""
    free_name(spark, name)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}' TBLPROPERTIES ('{_MARK}' = 'table')")


def table_location(spark: SparkSession, name: str) -> str | None:
    """Where the files of a table lie; None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return row["data_type"] if row else None


def adopt_table(spark: SparkSession, table: str, name: str) -> None:
    """Give an external table the name of a layer table, in place of what had it before."""
    free_name(spark, name)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_MARK}' = 'table')")
    spark.sql(f"ALTER TABLE {table} RENAME TO {name}")


def name_query(spark: SparkSession, name: str, query: str) -> None:
    """Make `name` a view, in place of what it named before."""
    free_name(spark, name)
    spark.sql(f"CREATE VIEW {name} TBLPROPERTIES ('{_MARK}' = 'view') AS {query}")


def _with_changes(paths: list[str], columns: str) -> str:
    """SQL for a snapshot's rows with the changed rows of later folders in their place."""
    snapshot, *later = [f"parquet.`{path}`" for path in paths]
    changes = " UNION ALL ".join(f"SELECT *, {i} AS _part FROM {part}" for i, part in enumerate(later))
    return f"""SELECT {columns} FROM {snapshot} AS s LEFT ANTI JOIN ({changes}) AS c ON s.{FACT_KEY} = c.{FACT_KEY}
UNION ALL SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY _part DESC) AS _rank FROM ({changes}))
WHERE _rank = 1 AND NOT coalesce(_deleted, false)"""


def expose(store: LayerStore, raw: dict[str, str]) -> None:
    """Name all layer tables in the session's catalog; `raw` gives the path pattern of each raw table's files.

    Call it again after a run to move the names on; until then they show the run before.
    """
    spark = store.spark
    run = store.latest()
    for layer, tables in LAYER_TABLES.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASES[layer]}")
        for table, schema in tables.items():
            name, columns = f"{DATABASES[layer]}.{table}", ", ".join(f"`{c}`" for c in schema.names)
            if layer == "raw":
                name_query(spark, name, f"SELECT {columns} FROM parquet.`{raw[table]}`")
                continue
            parts = run.parts.get(f"{layer}.{table}", []) if run else []
            paths = [store.table_path(part, layer, table) for part in parts]
            if not paths:
                typed = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
                name_query(spark, name, f"SELECT {typed} WHERE false")
            elif len(paths) == 1:
                name_folder(spark, name, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), paths[0])
            else:
                name_query(spark, name, _with_changes(paths, columns))
