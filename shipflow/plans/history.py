"""History and change tracking: validity intervals, status traces and change feeds.

The layer tables keep only the current state; these plans recover how it came about from the
append-only landings, or compare two refreshes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.cleanse import DEFAULT_CARRIER_RULES, canonical_carrier, canonical_status
from shipflow.plans.layers import GOLD_COLUMNS, SHIPMENT_VERSION_ORDER
from shipflow.schemas import SHIPMENT_PAYLOAD


def current_and_first_landing(shipment_landings: DataFrame) -> DataFrame:
    """One row per non-NULL shipment: its current (bronze) payload and first landing instant.

    A single aggregate on shipment_id computes both: the greatest version struct (latest
    batch, arrival, then payload; NULL lowest) and the smallest (_batch, _landed_at). Partial
    aggregation keeps one row per shipment and task before the shuffle.
    """
    version = F.struct(*[F.col(c) for c in SHIPMENT_VERSION_ORDER], F.col("shipment_id"))
    grouped = (
        shipment_landings.where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(F.max(version).alias("_v"), F.min(F.struct("_batch", "_landed_at")).alias("_first"))
    )
    return grouped.select(
        *[F.col(f"_v.{c}").alias(c) for c in SHIPMENT_PAYLOAD],
        F.col("_v._batch").alias("_batch"),
        F.col("_first._batch").alias("_first_batch"),
        F.col("_first._landed_at").alias("_first_landed_at"),
    )


def carrier_name_history(
    carrier_landings: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_CARRIER_RULES
) -> DataFrame:
    """Every carrier's name versions as validity intervals [valid_from, valid_to).

    A version starts at each landing whose name differs from the previous landing's name
    (NULL equal to NULL); renaming back to an old name starts a new version.
    """
    rows = carrier_landings.dropDuplicates(["carrier_id", "carrier_name", "_batch", "_landed_at"])
    order = Window.partitionBy("carrier_id").orderBy(
        F.col("_batch").asc(), F.col("_landed_at").asc(), F.col("carrier_name").asc_nulls_first()
    )
    starts = rows.withColumn("_prev", F.lag("carrier_name").over(order)).withColumn(
        "_first", F.row_number().over(order) == 1
    )
    versions = starts.where(F.col("_first") | ~F.col("carrier_name").eqNullSafe(F.col("_prev")))
    next_start = Window.partitionBy("carrier_id").orderBy(F.col("_batch"), F.col("_landed_at"), F.col("carrier_name").asc_nulls_first())
    return versions.select(
        "carrier_id",
        F.col("_landed_at").alias("valid_from"),
        F.lead("_landed_at").over(next_start).alias("valid_to"),
        "carrier_name",
        canonical_carrier("carrier_name", rules).alias("canonical_name"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def shipment_status_history(shipment_landings: DataFrame) -> DataFrame:
    """Each shipment's canonical status changes across its landings, numbered 1, 2, ...

    Exact duplicate landings count once. The window is per shipment: a shipment lands a
    handful of times, so partitions stay small however large the table is.
    """
    rows = shipment_landings.where(F.col("shipment_id").isNotNull()).dropDuplicates()
    order = Window.partitionBy("shipment_id").orderBy(
        F.col("_batch").asc(), F.col("_landed_at").asc(), F.col("status").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in SHIPMENT_PAYLOAD if c not in ("shipment_id", "status")],
    )
    with_canon = rows.withColumn("_canon", canonical_status("status"))
    marked = with_canon.withColumn("_prev", F.lag("_canon").over(order)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("_canon"))
    )
    seq_order = Window.partitionBy("shipment_id").orderBy(
        F.col("_batch").asc(), F.col("_landed_at").asc(), F.col("status").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in SHIPMENT_PAYLOAD if c not in ("shipment_id", "status")],
    )
    return marked.select(
        "shipment_id",
        F.row_number().over(seq_order).cast("int").alias("seq"),
        F.col("_canon").alias("status"),
        F.col("status").alias("raw_status"),
        "_batch",
        "_landed_at",
    )


def differing_columns(columns: Sequence[str]) -> Column:
    """Names of the columns whose value differs from that of `_old_<name>`; NULL equals only NULL."""
    return F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in columns]))


def change_feed(old_gold: DataFrame, new_gold: DataFrame, key: str = "shipment_id") -> DataFrame:
    """Inserted and updated rows of `new_gold` relative to `old_gold`, ignoring copied_at.

    changed_columns lists the differing columns in ascending name order (NULL against a value
    is a difference; NULL against NULL is not). Nothing is deleted between refreshes, so rows
    only in the old table are not reported.
    """
    compared = sorted(c for c in GOLD_COLUMNS if c not in (key, "copied_at"))
    old = old_gold.select(F.col(key).alias("_old_key"), *[F.col(c).alias(f"_old_{c}") for c in compared])
    joined = new_gold.join(old, new_gold[key] == old["_old_key"], "left")
    diffs = differing_columns(compared)
    feed = joined.select(
        key,
        F.when(F.col("_old_key").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.when(F.col("_old_key").isNull(), F.array().cast("array<string>")).otherwise(diffs).alias("changed_columns"),
    )
    return feed.where((F.col("change") == "insert") | (F.size("changed_columns") > 0))


def dimension_change_propagation(
    old_gold: DataFrame, new_gold: DataFrame, latest_batches: DataFrame, cutoff_batch: int
) -> DataFrame:
    """Shipments unchanged since the cut-off whose carrier name or region still changed.

    `latest_batches` holds each shipment's latest landing batch (shipment_id, _batch); only
    shipments whose latest landing is at or before the cut-off qualify, so any difference
    comes from dimension rows that landed after it.
    """
    settled = latest_batches.where(F.col("_batch") <= cutoff_batch).select("shipment_id")
    old = old_gold.select(
        "shipment_id", F.col("carrier_name").alias("old_carrier_name"), F.col("region").alias("old_region")
    )
    new = new_gold.select(
        "shipment_id", F.col("carrier_name").alias("new_carrier_name"), F.col("region").alias("new_region")
    )
    joined = settled.join(old, "shipment_id").join(new, "shipment_id")
    changed = ~F.col("old_carrier_name").eqNullSafe(F.col("new_carrier_name")) | ~F.col("old_region").eqNullSafe(
        F.col("new_region")
    )
    return joined.where(changed).select(
        "shipment_id", "old_carrier_name", "new_carrier_name", "old_region", "new_region"
    )


def status_transitions(status_history: DataFrame) -> DataFrame:
    """How often a shipment's canonical status moved from one value to another.

    Takes the output of `shipment_status_history`; consecutive entries of a shipment form a
    transition, counted per (from_status, to_status). A feed that sends Delivered before
    Pending, or flips between outcomes, shows up here.
    """
    order = Window.partitionBy("shipment_id").orderBy("seq")
    steps = status_history.select(
        F.lag("status").over(order).alias("from_status"), F.col("status").alias("to_status")
    ).where(F.col("from_status").isNotNull())
    return steps.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
