"""Explicit schemas of every table the engine reads or writes.

Landing tables are read with these schemas rather than inferred ones, so a feed that
changes its column types fails loudly instead of silently changing the plan.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw landing tables: text as sent plus the loader's batch number and arrival instant.
SHIPMENT_LANDING = _schema(
    ("shipment_id", StringType()),
    ("order_id", StringType()),
    ("carrier_id", StringType()),
    ("warehouse_id", StringType()),
    ("ship_date", StringType()),
    ("delivery_date", StringType()),
    ("status", StringType()),
    ("weight", DoubleType()),
    ("_batch", LongType()),
    ("_landed_at", TimestampNTZType()),
)
CARRIER_LANDING = _schema(
    ("carrier_id", StringType()),
    ("carrier_name", StringType()),
    ("_batch", LongType()),
    ("_landed_at", TimestampNTZType()),
)
WAREHOUSE_LANDING = _schema(
    ("warehouse_id", StringType()),
    ("region", StringType()),
    ("_batch", LongType()),
    ("_landed_at", TimestampNTZType()),
)

# The eight payload columns of a shipment record, in landing order.
SHIPMENT_PAYLOAD = [
    "shipment_id",
    "order_id",
    "carrier_id",
    "warehouse_id",
    "ship_date",
    "delivery_date",
    "status",
    "weight",
]

BRONZE_CARRIERS = _schema(("carrier_id", StringType()), ("carrier_name", StringType()))
BRONZE_WAREHOUSES = _schema(("warehouse_id", StringType()), ("region", StringType()))
BRONZE_SHIPMENTS = _schema(
    *[(f.name, f.dataType) for f in SHIPMENT_LANDING.fields if f.name in SHIPMENT_PAYLOAD],
    ("copied_at", TimestampNTZType()),
)
SILVER_CARRIERS = _schema(("carrier_name", StringType()), ("copied_at", TimestampNTZType()))
SILVER_WAREHOUSES = _schema(
    ("warehouse_id", StringType()), ("region", StringType()), ("copied_at", TimestampNTZType())
)
SILVER_SHIPMENTS = _schema(
    ("shipment_id", StringType()),
    ("order_id", StringType()),
    ("carrier_name", StringType()),
    ("warehouse_id", StringType()),
    ("ship_date", DateType()),
    ("delivery_date", DateType()),
    ("status", StringType()),
    ("weight", DoubleType()),
    ("copied_at", TimestampNTZType()),
)
GOLD_SHIPMENTS = _schema(
    ("shipment_id", StringType()),
    ("order_id", StringType()),
    ("warehouse_id", StringType()),
    ("ship_date", DateType()),
    ("delivery_date", DateType()),
    ("status", StringType()),
    ("weight", DoubleType()),
    ("carrier_name", StringType()),
    ("region", StringType()),
    ("copied_at", TimestampNTZType()),
)

# Layer -> table -> schema, as the refresh declares them.
LAYER_TABLES: dict[str, dict[str, StructType]] = {
    "raw": {
        "dim_carriers": CARRIER_LANDING,
        "dim_warehouses": WAREHOUSE_LANDING,
        "fact_shipments": SHIPMENT_LANDING,
    },
    "bronze": {
        "dim_carriers": BRONZE_CARRIERS,
        "dim_warehouses": BRONZE_WAREHOUSES,
        "fact_shipments": BRONZE_SHIPMENTS,
    },
    "silver": {
        "dim_carriers": SILVER_CARRIERS,
        "dim_warehouses": SILVER_WAREHOUSES,
        "fact_shipments": SILVER_SHIPMENTS,
    },
    "gold": {"obt_shipments": GOLD_SHIPMENTS},
}

# Columns that the store keeps beside a table's own: the landing version that a bronze row comes from,
# and the canonical name that a carrier's facts were last written with.
_VERSION = [("_batch", LongType()), ("_landed_at", TimestampNTZType())]
STORED_COLUMNS: dict[tuple[str, str], StructType] = {
    ("bronze", "dim_carriers"): _schema(*_VERSION, ("_canonical_name", StringType())),
    ("bronze", "dim_warehouses"): _schema(*_VERSION),
    ("bronze", "fact_shipments"): _schema(*_VERSION),
}
# Tables that grow with the shipments. A run adds only changed rows to them; `_deleted` marks a key that is gone.
FACT_KEY = "shipment_id"
FACT_TABLES = [("bronze", "fact_shipments"), ("silver", "fact_shipments"), ("gold", "obt_shipments")]


def stored_schema(layer: str, table: str) -> StructType:
    """The columns of a table's files: its own and those that the store adds."""
    extra = STORED_COLUMNS.get((layer, table), StructType([])).fields
    deleted = [StructField("_deleted", BooleanType(), True)] if (layer, table) in FACT_TABLES else []
    return StructType(LAYER_TABLES[layer][table].fields + extra + deleted)
