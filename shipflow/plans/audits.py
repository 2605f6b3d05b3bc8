"""Audits of the landing and bronze data: how rules apply, where keys and references break.

These answer "why does gold look like this?" questions: how each date text parses, which
carrier names the rules catch, which rows a key or reference check would reject. All are
aggregations or joins over the landing tables; dimensions are broadcast behind a row bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.cleanse import (
    DEFAULT_CARRIER_RULES,
    DEFAULT_REPAIR_DAYS,
    NOT_AVAILABLE,
    canonical_carrier,
    canonical_status,
    matches_any_rule,
    safe_date,
)
from shipflow.operators.joins import MAX_BROADCAST_ROWS, rows_at_most
from shipflow.schemas import SHIPMENT_PAYLOAD

LANDING_COLUMNS = SHIPMENT_PAYLOAD + ["_batch", "_landed_at"]
LATE_AFTER_DAYS = 7


def _known_ids(dim: DataFrame, key: str, alias: str) -> DataFrame:
    ids = dim.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()
    return F.broadcast(ids) if rows_at_most(dim, MAX_BROADCAST_ROWS) else ids


def with_known_flags(shipment_landings: DataFrame, carrier_landings: DataFrame, warehouse_landings: DataFrame) -> DataFrame:
    """Adds `_carrier_known` / `_warehouse_known`: does the id occur in the dimension landings?"""
    carriers = _known_ids(carrier_landings, "carrier_id", "_known_carrier").withColumn("_carrier_known", F.lit(True))
    warehouses = _known_ids(warehouse_landings, "warehouse_id", "_known_warehouse").withColumn(
        "_warehouse_known", F.lit(True)
    )
    out = shipment_landings.join(carriers, F.col("carrier_id") == F.col("_known_carrier"), "left")
    out = out.join(warehouses, F.col("warehouse_id") == F.col("_known_warehouse"), "left")
    return out.drop("_known_carrier", "_known_warehouse").fillna(False, ["_carrier_known", "_warehouse_known"])


def date_parse_audit(shipment_landings: DataFrame) -> DataFrame:
    """Every distinct ship or delivery date text, how it parses, and how often each column holds it.

    One scan: each row contributes its two texts through an inline array; the texts are
    grouped first and parsed once per distinct text.
    """
    texts = shipment_landings.select(
        F.inline(
            F.array(
                F.struct(F.col("ship_date").alias("raw_text"), F.lit(1).alias("in_ship"), F.lit(0).alias("in_delivery")),
                F.struct(F.col("delivery_date").alias("raw_text"), F.lit(0).alias("in_ship"), F.lit(1).alias("in_delivery")),
            )
        )
    ).where(F.col("raw_text").isNotNull())
    counted = texts.groupBy("raw_text").agg(
        F.sum("in_ship").cast("long").alias("ship_rows"), F.sum("in_delivery").cast("long").alias("delivery_rows")
    )
    return counted.select("raw_text", safe_date("raw_text").alias("parsed"), "ship_rows", "delivery_rows")


def carrier_name_mapping(carrier_landings: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_CARRIER_RULES) -> DataFrame:
    """Every distinct landed carrier name, its canonical name and how many ids carried it."""
    return (
        carrier_landings.where(F.col("carrier_name").isNotNull())
        .groupBy("carrier_name")
        .agg(F.count_distinct("carrier_id").alias("carrier_ids"))
        .select("carrier_name", canonical_carrier("carrier_name", rules).alias("canonical_name"), "carrier_ids")
    )


def status_mapping(shipment_landings: DataFrame) -> DataFrame:
    """Every distinct landed status text (NULL included), its canonical status and row count."""
    return (
        shipment_landings.groupBy(F.col("status").alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_status", canonical_status("raw_status").alias("canonical"), "rows")
    )


def delivery_date_repairs(bronze_shipments: DataFrame, days: int = DEFAULT_REPAIR_DAYS) -> DataFrame:
    """Current shipments whose parsed delivery date precedes the ship date, with the repair."""
    parsed = bronze_shipments.select(
        "shipment_id",
        safe_date("ship_date").alias("ship_date"),
        safe_date("delivery_date").alias("original_delivery_date"),
    )
    return parsed.where(F.col("original_delivery_date") < F.col("ship_date")).withColumn(
        "repaired_delivery_date", F.date_add("ship_date", days)
    )


def weight_nullified_rows(bronze_shipments: DataFrame) -> DataFrame:
    """Current shipments whose weight is blanked because it is zero or negative."""
    return bronze_shipments.where(F.col("weight") <= 0).select("shipment_id", F.col("weight").alias("raw_weight"))


def landing_key_report(shipment_landings: DataFrame) -> DataFrame:
    """Shipment ids that are NULL or landed more than once, with their versions and batch span.

    A version is told by 128 bits of hashes, so that payloads needn't be shuffled to count them.
    """
    # A hash passes over a NULL, so where the NULLs are is hashed too.
    payload = [part for c in SHIPMENT_PAYLOAD if c != "shipment_id" for part in (F.col(c).isNull(), F.col(c))]
    version = F.struct(F.xxhash64(*payload), F.xxhash64(F.lit(1), *payload))
    return (
        shipment_landings.groupBy("shipment_id")
        .agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count_distinct(version).alias("versions"),
            F.min("_batch").alias("first_batch"),
            F.max("_batch").alias("last_batch"),
        )
        .where((F.col("landed_rows") > 1) | F.col("shipment_id").isNull())
    )


def orphan_references(
    bronze_shipments: DataFrame, bronze_carriers: DataFrame, bronze_warehouses: DataFrame
) -> DataFrame:
    """(kind, id) of non-NULL references that match no dimension key, with shipment counts.

    References are counted per id first (partial aggregation), so the anti-joins see one row
    per distinct id rather than one per shipment.
    """

    def orphans(kind: str, key: str, dim: DataFrame) -> DataFrame:
        per_id = bronze_shipments.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("ref_id")).agg(
            F.count(F.lit(1)).alias("shipments")
        )
        known = dim.select(F.col(key).alias("ref_id")).distinct()
        return per_id.join(known, "ref_id", "left_anti").select(F.lit(kind).alias("ref_kind"), "ref_id", "shipments")

    return orphans("carrier", "carrier_id", bronze_carriers).unionByName(
        orphans("warehouse", "warehouse_id", bronze_warehouses)
    )


def _reason(cond: Column, name: str) -> Column:
    return F.when(cond, F.lit(name))


def quarantine_reasons(flagged: DataFrame) -> Column:
    """The sorted list of reasons a landing row is invalid (empty when it is clean).

    Expects the `_carrier_known` / `_warehouse_known` flags of `with_known_flags`.
    """
    reasons = [  # listed in ascending order, so the array needs no sort
        _reason(F.col("delivery_date").isNotNull() & safe_date("delivery_date").isNull(), "bad_delivery_date"),
        _reason(F.col("ship_date").isNotNull() & safe_date("ship_date").isNull(), "bad_ship_date"),
        _reason(canonical_status("status") == NOT_AVAILABLE, "bad_status"),
        _reason(F.col("weight") <= 0, "bad_weight"),
        _reason(F.col("shipment_id").isNull(), "null_id"),
        _reason(F.col("carrier_id").isNotNull() & ~F.col("_carrier_known"), "unknown_carrier"),
        _reason(F.col("warehouse_id").isNotNull() & ~F.col("_warehouse_known"), "unknown_warehouse"),
    ]
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def quarantine_checked(
    shipment_landings: DataFrame, carrier_landings: DataFrame, warehouse_landings: DataFrame
) -> DataFrame:
    """Every landing row with its `reasons` (empty when clean) and its `outcome`:
    "quarantine" when there is a reason, else "clean"."""
    flagged = with_known_flags(shipment_landings, carrier_landings, warehouse_landings)
    checked = flagged.select(*LANDING_COLUMNS, quarantine_reasons(flagged).alias("reasons"))
    return checked.withColumn("outcome", F.when(F.size("reasons") > 0, "quarantine").otherwise("clean"))


def write_quarantine(checked: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write quarantined and clean rows to separate folders in one pass over the input.

    The rows are written once, partitioned by outcome, so the landing table is scanned and
    checked a single time; returns the (quarantine, clean) folders.
    """
    checked.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    return f"{out_dir}/outcome=quarantine", f"{out_dir}/outcome=clean"


def resend_conflicts(shipment_landings: DataFrame) -> DataFrame:
    """Shipments whose latest landing instant holds more than one distinct version.

    rank() == 1 keeps every row tied at the latest (_batch, _landed_at); it plans as a
    WindowGroupLimit, so non-latest rows are dropped before the shuffle.
    """
    window = Window.partitionBy("shipment_id").orderBy(F.col("_batch").desc(), F.col("_landed_at").desc())
    latest = (
        shipment_landings.where(F.col("shipment_id").isNotNull())
        .withColumn("_r", F.rank().over(window))
        .where(F.col("_r") == 1)
    )
    payload = F.struct(*[F.col(c) for c in SHIPMENT_PAYLOAD])
    return (
        latest.groupBy("shipment_id", "_batch", "_landed_at")
        .agg(F.count_distinct(payload).alias("versions"), F.array_sort(F.collect_set("status")).alias("statuses"))
        .where(F.col("versions") > 1)
    )


def exact_duplicate_landings(shipment_landings: DataFrame) -> DataFrame:
    """Landing rows that arrived more than once identically, with their number of copies."""
    return (
        shipment_landings.groupBy(*LANDING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def is_late(ship_text: Column, landed_at: Column, days: int = LATE_AFTER_DAYS) -> Column:
    """The ship date parses and the landing's calendar date is more than `days` after it."""
    return F.datediff(F.to_date(landed_at), safe_date(ship_text)) > days


def landing_quality_by_batch(shipment_landings: DataFrame, carrier_landings: DataFrame) -> DataFrame:
    """Data-quality counts for every landing batch of shipments."""
    carriers = _known_ids(carrier_landings, "carrier_id", "_known_carrier")
    flagged = shipment_landings.join(carriers, F.col("carrier_id") == F.col("_known_carrier"), "left")
    return flagged.groupBy("_batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("shipment_id").alias("distinct_shipments"),
        F.count_if(F.col("ship_date").isNull()).alias("null_ship_dates"),
        F.count_if(F.col("ship_date").isNotNull() & safe_date("ship_date").isNull()).alias("bad_ship_dates"),
        F.count_if(F.col("delivery_date").isNotNull() & safe_date("delivery_date").isNull()).alias(
            "bad_delivery_dates"
        ),
        F.count_if(F.col("weight") <= 0).alias("non_positive_weights"),
        F.count_if(canonical_status("status") == NOT_AVAILABLE).alias("na_statuses"),
        F.count_if(F.col("carrier_id").isNotNull() & F.col("_known_carrier").isNull()).alias("unknown_carriers"),
        F.count_if(F.coalesce(is_late(F.col("ship_date"), F.col("_landed_at")), F.lit(False))).alias("late_rows"),
    )


def landing_column_profile(landings: DataFrame) -> DataFrame:
    """Per column: NULL count, exact distinct count, and min/max text length for strings.

    The table is unpivoted to (column, value) once and grouped on (column, value) first, so
    every distinct count is one partial-aggregated shuffle instead of one pass per column.
    """
    string_cols = {f.name for f in landings.schema.fields if f.dataType.simpleString() == "string"}
    float_cols = {f.name for f in landings.schema.fields if f.dataType.simpleString() in ("double", "float")}

    def as_text(c: str) -> Column:
        # Values are compared as text; -0.0 and 0.0 are one value, as in numeric grouping.
        value = F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if c in float_cols else F.col(c)
        return value.cast("string")

    cells = landings.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        as_text(c).alias("value"),
                        (F.length(c) if c in string_cols else F.lit(None).cast("int")).alias("len"),
                    )
                    for c in landings.columns
                ]
            )
        )
    )
    per_value = cells.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("len").alias("min_len"), F.max("len").alias("max_len")
    )
    profile = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("min_len").cast("int").alias("min_length"),
        F.max("max_len").cast("int").alias("max_length"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in landings.columns]), F.col("column_name"))
    return profile.orderBy(order).select("column_name", "null_count", "distinct_count", "min_length", "max_length")


def late_landing_report(current_with_first: DataFrame) -> DataFrame:
    """Per bronze carrier feed: current shipments, how many first landed > 7 days after shipping.

    Expects one row per shipment with the bronze `carrier_id`, `ship_date` and the first
    landing instant `_first_landed_at` (see `plans.history.current_and_first_landing`).
    """
    late = F.coalesce(is_late(F.col("ship_date"), F.col("_first_landed_at")), F.lit(False))
    return (
        current_with_first.groupBy("carrier_id")
        .agg(F.count(F.lit(1)).alias("shipments"), F.count_if(late).alias("late_shipments"))
        .withColumn("late_share", F.col("late_shipments") / F.col("shipments"))
    )


def unmatched_carrier_names(
    bronze_carriers: DataFrame, bronze_shipments: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_CARRIER_RULES
) -> DataFrame:
    """Current carrier names no rule recognises, with carrier and shipment counts."""
    unmatched = bronze_carriers.where(F.col("carrier_name").isNotNull() & ~matches_any_rule("carrier_name", rules))
    per_carrier = bronze_shipments.groupBy("carrier_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = unmatched.join(per_carrier, "carrier_id", "left")
    return joined.groupBy("carrier_name").agg(
        F.count(F.lit(1)).alias("carrier_ids"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("shipments")
    )


def warehouse_region_spellings(warehouse_landings: DataFrame) -> DataFrame:
    """Warehouses whose landed region texts disagree, with every spelling they landed with.

    Regions are compared exactly (case and spaces count), NULL included as a spelling, so a
    re-send with 'north' for 'North' or a region filled in later is listed for cleanup.
    """
    spellings = warehouse_landings.where(F.col("warehouse_id").isNotNull()).select("warehouse_id", "region").distinct()
    return (
        spellings.groupBy("warehouse_id")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.array_sort(F.collect_list(F.coalesce("region", F.lit("<NULL>")))).alias("regions"),
        )
        .where(F.col("spellings") > 1)
    )
