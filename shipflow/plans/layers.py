"""Layer transforms: landings -> bronze -> silver -> gold, as pure DataFrame plans.

Each builder takes the current target table (None on a first run) plus its inputs and
returns the new table state. Nothing here reads or writes storage; `plans.refresh` does.

Plan shape: the only shuffle of the fact table is the one on `shipment_id` that picks the
current version of each shipment. Carrier and warehouse dimensions are deduplicated on their
own (tiny) shuffles and joined with a checked broadcast, so the skewed carrier key never
drives a shuffle of the facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow import schemas
from shipflow.functions.cleanse import (
    DEFAULT_CARRIER_RULES,
    canonical_carrier,
    canonical_status,
    positive_or_null,
    repair_delivery_date,
    safe_date,
)
from shipflow.operators import merge
from shipflow.operators.joins import lookup, rows_at_most
from shipflow.operators.quality import guard_non_null_keys

Rules = Sequence[tuple[str, str]]

# Tie-break order for the current version of a shipment: latest batch, latest arrival, then
# the payload itself, so the winner never depends on file or task order.
SHIPMENT_VERSION_ORDER = [
    "_batch",
    "_landed_at",
    "status",
    "delivery_date",
    "ship_date",
    "weight",
    "order_id",
    "carrier_id",
    "warehouse_id",
]
SHIPMENT_COLUMNS = schemas.SHIPMENT_PAYLOAD


def current_carriers(carrier_landings: DataFrame) -> DataFrame:
    """One row per carrier_id with its latest landed name, plus the version's _batch/_landed_at."""
    latest = merge.latest_per_key(carrier_landings, ["carrier_id"], ["_batch", "_landed_at", "carrier_name"])
    return guard_non_null_keys(latest, ["carrier_id"], "carrier landings")


def bronze_carriers(carrier_landings: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Bronze carriers: one row per id, the latest landed name overwriting earlier ones.

    A later empty or NULL name still overwrites. Exact duplicates count once.
    """
    source = current_carriers(carrier_landings).select("carrier_id", "carrier_name")
    if target is None:
        return source
    return merge.upsert_overwrite(target, source, ["carrier_id"], ["carrier_name"], assume_unique=True)


def bronze_warehouses(warehouse_landings: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Bronze warehouses: one row per id, the first landed region kept forever (even NULL)."""
    first = merge.earliest_per_key(warehouse_landings, ["warehouse_id"], ["_batch", "_landed_at", "region"])
    source = guard_non_null_keys(first, ["warehouse_id"], "warehouse landings").select("warehouse_id", "region")
    if target is None:
        return source
    return merge.insert_if_absent(target, source, ["warehouse_id"], assume_unique=True)


def current_shipments(shipment_landings: DataFrame) -> DataFrame:
    """The winning landing row of every shipment, with its _batch and _landed_at kept.

    A NULL shipment id fails the job. The check runs after the deduplication, where all NULL
    ids have collapsed into one row, so it costs nothing per landing row.
    """
    latest = merge.latest_per_key(shipment_landings, ["shipment_id"], SHIPMENT_VERSION_ORDER)
    return guard_non_null_keys(latest, ["shipment_id"], "shipment landings")


def bronze_shipments(
    shipment_landings: DataFrame, run_ts: datetime, target: DataFrame | None = None
) -> DataFrame:
    """Bronze shipments: one current row per shipment, all payload columns overwritten, stamped."""
    source = merge.stamp_load_time(current_shipments(shipment_landings).select(*SHIPMENT_COLUMNS), run_ts)
    if target is None:
        return source
    return merge.replace_rows(target, source, ["shipment_id"], assume_unique=True)


def canonical_carrier_dimension(bronze_carriers_df: DataFrame, rules: Rules = DEFAULT_CARRIER_RULES) -> DataFrame:
    """carrier_id -> canonical carrier_name. Rules run once per carrier, not once per shipment."""
    return bronze_carriers_df.select("carrier_id", canonical_carrier("carrier_name", rules).alias("carrier_name"))


def silver_carriers(
    bronze_carriers_df: DataFrame,
    run_ts: datetime,
    target: DataFrame | None = None,
    rules: Rules = DEFAULT_CARRIER_RULES,
) -> DataFrame:
    """Silver carriers: the distinct canonical names, each keeping its first-seen stamp."""
    names = canonical_carrier_dimension(bronze_carriers_df, rules).select("carrier_name").distinct()
    names = guard_non_null_keys(names, ["carrier_name"], "canonical carrier names")
    source = merge.stamp_load_time(names, run_ts)
    if target is None:
        return source
    return merge.insert_if_absent(target, source, ["carrier_name"], assume_unique=True)


def silver_warehouses(
    bronze_warehouses_df: DataFrame, run_ts: datetime, target: DataFrame | None = None
) -> DataFrame:
    """Silver warehouses: new ids inserted and stamped; a stored NULL region takes the bronze one."""
    source = merge.stamp_load_time(bronze_warehouses_df.select("warehouse_id", "region").distinct(), run_ts)
    if target is None:
        return source
    return merge.upsert_fill_null(target, source, ["warehouse_id"], ["region"], assume_unique=True)


def stamp_warehouses(bronze_warehouses_df: DataFrame, run_ts: datetime, stored: DataFrame | None = None) -> DataFrame:
    """Silver warehouses with the regions that bronze has now; a stored id keeps its first-seen stamp."""
    if stored is None:
        return silver_warehouses(bronze_warehouses_df, run_ts)
    seen = stored.select("warehouse_id", F.col("copied_at").alias("_seen"))
    joined = bronze_warehouses_df.select("warehouse_id", "region").join(seen, "warehouse_id", "left")
    return joined.select("warehouse_id", "region", F.coalesce("_seen", merge.ntz_literal(run_ts)).alias("copied_at"))


def cleanse_shipments(
    bronze_shipments_df: DataFrame,
    bronze_carriers_df: DataFrame,
    run_ts: datetime,
    rules: Rules = DEFAULT_CARRIER_RULES,
    strict_names: bool = False,
    small_carriers: bool | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bronze shipments cleansed into silver rows: one row per bronze row, none dropped.

    carrier_name is the canonical name of the exactly matching bronze carrier (NULL when the
    id is unknown); dates are parsed and repaired; status is canonical; bad weights are NULL.
    With `strict_names`, a carrier whose canonical name is NULL fails the job, as it would
    fail the silver carrier table's key. Columns named in `keep` come along as they are.
    """
    carriers = canonical_carrier_dimension(bronze_carriers_df, rules)
    if strict_names:
        carriers = guard_non_null_keys(carriers.select("carrier_name", "carrier_id"), ["carrier_name"], "canonical carrier names")
    joined = lookup(bronze_shipments_df, carriers, "carrier_id", "carrier_id", ["carrier_name"], small_carriers)
    ship = safe_date("ship_date")
    delivery = safe_date("delivery_date")
    parsed = joined.select(
        "shipment_id",
        "order_id",
        "carrier_name",
        "warehouse_id",
        ship.alias("ship_date"),
        delivery.alias("delivery_date"),
        canonical_status("status").alias("status"),
        positive_or_null("weight").alias("weight"),
        *keep,
    )
    repaired = parsed.withColumn("delivery_date", repair_delivery_date("ship_date", "delivery_date"))
    return merge.stamp_load_time(repaired, run_ts)


def silver_shipments(
    bronze_shipments_df: DataFrame,
    bronze_carriers_df: DataFrame,
    run_ts: datetime,
    target: DataFrame | None = None,
    rules: Rules = DEFAULT_CARRIER_RULES,
    strict_names: bool = False,
    small_carriers: bool | None = None,
) -> DataFrame:
    """Silver shipments: every bronze row cleansed and restamped, replacing rows by key."""
    source = cleanse_shipments(bronze_shipments_df, bronze_carriers_df, run_ts, rules, strict_names, small_carriers)
    if target is None:
        return source
    return merge.replace_rows(target, source, ["shipment_id"], assume_unique=True)


GOLD_COLUMNS = [f.name for f in schemas.GOLD_SHIPMENTS.fields]


def gold_rows(
    silver_shipments_df: DataFrame, silver_warehouses_df: DataFrame, small_warehouses: bool | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Silver shipments widened with the warehouse region (NULL for an unknown warehouse), and with the columns in `keep`."""
    wide = lookup(silver_shipments_df, silver_warehouses_df, "warehouse_id", "warehouse_id", ["region"], small_warehouses)
    return wide.select(*GOLD_COLUMNS, *keep)


def gold_shipments(
    silver_shipments_df: DataFrame,
    silver_warehouses_df: DataFrame,
    target: DataFrame | None = None,
    small_warehouses: bool | None = None,
) -> DataFrame:
    """Gold: silver rows newer than gold's high-water mark, widened, replacing rows by id."""
    if target is None:
        # An empty gold has the epoch as its mark: every stamped silver row qualifies.
        taken = silver_shipments_df.where(F.col("copied_at") > merge.ntz_literal(merge.EPOCH))
        return gold_rows(taken, silver_warehouses_df, small_warehouses)
    taken = merge.rows_after_high_water(silver_shipments_df, target, "copied_at")
    widened = gold_rows(taken, silver_warehouses_df, small_warehouses)
    return merge.replace_rows(target, widened, ["shipment_id"], assume_unique=True)


def gold_from_landings(
    shipment_landings: DataFrame,
    carrier_landings: DataFrame,
    warehouse_landings: DataFrame,
    run_ts: datetime,
    rules: Rules = DEFAULT_CARRIER_RULES,
    small_carriers: bool | None = None,
    small_warehouses: bool | None = None,
) -> DataFrame:
    """Gold as a first full refresh produces it, as one lazy plan with no writes.

    Reports use this to read gold straight from the landings; the refresh job builds the same
    rows through written, published layer tables. Each dimension has at most as many rows as
    its landing table, so counting the landing tables (footer reads) proves whether the
    dimensions can be broadcast; callers that counted them already pass the answers.
    """
    if small_carriers is None:
        small_carriers = rows_at_most(carrier_landings)
    if small_warehouses is None:
        small_warehouses = rows_at_most(warehouse_landings)
    b_carriers = bronze_carriers(carrier_landings)
    b_warehouses = bronze_warehouses(warehouse_landings)
    b_shipments = bronze_shipments(shipment_landings, run_ts)
    s_shipments = silver_shipments(
        b_shipments, b_carriers, run_ts, rules=rules, strict_names=True, small_carriers=small_carriers
    )
    s_warehouses = silver_warehouses(b_warehouses, run_ts)
    return gold_shipments(s_shipments, s_warehouses, small_warehouses=small_warehouses)
