"""The raw-to-gold refresh as one Spark job, run once or on a schedule.

A run checks its merge keys, works out which shipments its landings change, writes their new
bronze, silver and gold rows into a new run folder of the layer store, and publishes all layers
together. Stored shipments are written again only where a carrier's name or a warehouse's region
changed under them. A row that lands late never replaces a newer version: bronze keeps the landing
run of every row. Each layer is read back from its written files, so no step recomputes an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.functions.cleanse import DEFAULT_CARRIER_RULES, canonical_carrier
from shipflow.operators import merge
from shipflow.operators.joins import MAX_BROADCAST_ROWS, rows_at_most
from shipflow.operators.quality import KeyViolation
from shipflow.plans import layers
from shipflow.schemas import SHIPMENT_PAYLOAD
from shipflow.sources.landing import Landings
from shipflow.sources.store import LayerStore, PublishedRun, new_run_id

Rules = Sequence[tuple[str, str]]


class RunClockError(ValueError):
    """A run's clock is not later than the last published run's clock."""


@dataclass(frozen=True)
class RefreshResult:
    run: PublishedRun
    gold: DataFrame


@dataclass(frozen=True)
class Preflight:
    """What a refresh must know before writing: which checks failed, and dimension sizes."""

    problems: list[str]
    carrier_rows: int
    warehouse_rows: int

    def raise_problems(self) -> None:
        if self.problems:
            raise KeyViolation("NULL key in " + ", ".join(sorted(self.problems)))

    @property
    def small_carriers(self) -> bool:
        return self.carrier_rows <= MAX_BROADCAST_ROWS

    @property
    def small_warehouses(self) -> bool:
        return self.warehouse_rows <= MAX_BROADCAST_ROWS


def preflight(landings: Landings, rules: Rules = DEFAULT_CARRIER_RULES, check_names: bool = True) -> Preflight:
    """All pre-write checks and dimension counts in one Spark job.

    NULL ids in any landing table and, with `check_names`, carriers whose latest name is NULL
    (a NULL key of the silver carrier table). Each IS NULL probe stops at its first hit and is
    pushed to the Parquet reader, which skips row groups whose statistics show no NULLs.
    """

    def probe(df: DataFrame, condition, label: str) -> DataFrame:
        return df.where(condition).limit(1).select(F.lit(label).alias("check"), F.lit(1).cast("long").alias("n"))

    def count(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias("check"), "n")

    parts = [
        probe(landings.shipments, F.col("shipment_id").isNull(), "shipment landings (shipment_id)"),
        probe(landings.carriers, F.col("carrier_id").isNull(), "carrier landings (carrier_id)"),
        probe(landings.warehouses, F.col("warehouse_id").isNull(), "warehouse landings (warehouse_id)"),
        count(landings.carriers, "carrier rows"),
        count(landings.warehouses, "warehouse rows"),
    ]
    if check_names:
        known = landings.carriers.where(F.col("carrier_id").isNotNull())
        names = layers.canonical_carrier_dimension(layers.bronze_carriers(known), rules)
        parts.append(probe(names, F.col("carrier_name").isNull(), "canonical carrier names (carrier_name)"))
    found = {row["check"]: row["n"] for row in reduce(DataFrame.unionByName, parts).collect()}
    problems = [k for k in found if k not in ("carrier rows", "warehouse rows")]
    return Preflight(problems, found.get("carrier rows", 0), found.get("warehouse rows", 0))


def _rules_text(rules: Rules) -> str:
    return ";".join(f"{needle}={label}" for needle, label in rules)


CARRIER_VERSION = ["_batch", "_landed_at", "carrier_name"]
WAREHOUSE_VERSION = ["_batch", "_landed_at", "region"]
# Up to this many changed ids are stated in the filter on stored shipments, where Parquet can skip by them.
LISTED_IDS = 1000


def kept_landings(landings: Landings, withdrawn: Sequence[Sequence[int]]) -> Landings:
    """The landings without the rows of withdrawn landing runs, given as (first, last) pairs."""
    for first, last in withdrawn:
        kept = ~F.col("_batch").between(first, last)
        landings = Landings(landings.shipments.where(kept), landings.carriers.where(kept), landings.warehouses.where(kept))
    return landings


@dataclass(frozen=True)
class Changes:
    """What a run found new: bronze rows of the shipments it touched, and all carriers and warehouses.

    Rows carry the landing version that won (_batch, _landed_at). A shipment marked `_deleted` leaves every layer.
    """

    shipments: DataFrame
    carriers: DataFrame
    warehouses: DataFrame


def changed_ids(before: DataFrame, after: DataFrame, key: str, value: str) -> DataFrame:
    """Ids whose value differs between two keyed tables; an id that only one of them has counts as changed."""
    old = before.select(F.col(key).alias("_old_key"), F.col(value).alias("_old"))
    new = after.select(F.col(key).alias("_new_key"), F.col(value).alias("_new"))
    both = old.join(new, F.col("_old_key") == F.col("_new_key"), "full_outer")
    same = F.col("_old_key").isNotNull() & F.col("_new_key").isNotNull() & F.col("_old").eqNullSafe(F.col("_new"))
    return both.where(~same).select(F.coalesce("_old_key", "_new_key").alias(key))


def rows_with_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame | None:
    """Rows whose `key` is among `ids`, or None without ids.

    A few ids become a filter that reaches the scan: bronze files are sorted by carrier, so
    that only the stretches of the renamed carriers are read. Many ids become a semi-join.
    """
    few = [row[0] for row in ids.limit(LISTED_IDS + 1).collect()]
    if not few:
        return None
    return df.where(F.col(key).isin(few)) if len(few) <= LISTED_IDS else df.join(ids, key, "left_semi")


def publish_changes(
    store: LayerStore,
    previous: PublishedRun | None,
    changes: Changes,
    run_ts: datetime,
    rules: Rules = DEFAULT_CARRIER_RULES,
    rebuild: bool = False,
    keep_names: bool = True,
    before_publishing: Callable[[DataFrame], None] | None = None,
    **labels,
) -> PublishedRun:
    """Carry a run's changes through bronze, silver and gold, and publish the layers together.

    Silver and gold get the touched shipments and those whose carrier's canonical name or warehouse's
    region changed, all stamped `run_ts`; any other stored row stays as it is. Silver carriers keep names that
    no carrier has any more unless `keep_names` is off. With `rebuild`, silver and gold are written anew for every shipment.
    `before_publishing` gets the run's gold rows while readers still see the state before.
    """
    run_id = new_run_id()
    parts = {name: list(ids) for name, ids in previous.parts.items()} if previous else {}

    def add(df: DataFrame, layer: str, table: str, whole: bool = False) -> DataFrame:
        name = f"{layer}.{table}"
        parts[name] = [run_id] if whole else [*parts.get(name, []), run_id]
        return store.write(df, run_id, layer, table)

    named = changes.carriers.withColumn("_canonical_name", canonical_carrier("carrier_name", rules))
    carriers = add(named, "bronze", "dim_carriers", whole=True)
    if not carriers.where(F.col("_canonical_name").isNull()).isEmpty():
        raise KeyViolation("NULL key in canonical carrier names (carrier_name)")
    warehouses = add(changes.warehouses, "bronze", "dim_warehouses", whole=True)
    # The facts of one carrier lie together in every file, see rows_with_ids.
    touched = add(changes.shipments.sortWithinPartitions("carrier_id"), "bronze", "fact_shipments")

    def stored(layer: str, table: str) -> DataFrame | None:
        return store.read(layer, table, previous, stored=True) if previous else None

    names = stored("silver", "dim_carriers")
    if names is not None and not keep_names:
        names = names.join(carriers.select(F.col("_canonical_name").alias("carrier_name")), "carrier_name", "left_semi")
    add(layers.silver_carriers(carriers, run_ts, names, rules), "silver", "dim_carriers", whole=True)
    regions = layers.stamp_warehouses(warehouses, run_ts, stored("silver", "dim_warehouses"))
    regions = add(regions, "silver", "dim_warehouses", whole=True)

    gone = F.coalesce("_deleted", F.lit(False))
    facts = touched.where(~gone).select(*SHIPMENT_PAYLOAD)
    if previous:
        bronze = stored("bronze", "fact_shipments").select(*SHIPMENT_PAYLOAD)
        if rebuild:
            beneath = [bronze]
        else:
            renamed = changed_ids(stored("bronze", "dim_carriers"), carriers, "carrier_id", "_canonical_name")
            moved = changed_ids(stored("bronze", "dim_warehouses"), warehouses, "warehouse_id", "region")
            found = (rows_with_ids(bronze, renamed, "carrier_id"), rows_with_ids(bronze, moved, "warehouse_id"))
            beneath = [rows for rows in found if rows is not None]
        if beneath:
            others = reduce(DataFrame.unionByName, beneath).join(touched.select("shipment_id"), "shipment_id", "left_anti")
            facts = facts.unionByName(others.dropDuplicates(["shipment_id"]) if len(beneath) > 1 else others)
    deleted = touched.where(gone).select("shipment_id", "_deleted")
    small = rows_at_most(carriers), rows_at_most(warehouses)
    silver = layers.cleanse_shipments(facts, carriers, run_ts, rules, small_carriers=small[0])
    silver = add(silver.unionByName(deleted, allowMissingColumns=True), "silver", "fact_shipments", whole=rebuild)
    # Gold takes what silver stamped after the last run; only this run's files can hold such rows.
    newer = silver.where(F.col("copied_at") > merge.ntz_literal(previous.run_ts if previous else merge.EPOCH))
    gold = layers.gold_rows(newer, regions, small[1])
    gold = gold.unionByName(silver.where(gone).select("shipment_id", "_deleted"), allowMissingColumns=True)
    gold = add(gold, "gold", "obt_shipments", whole=rebuild)
    if before_publishing:
        before_publishing(gold)
    return store.publish(run_id, run_ts, parts, rules=_rules_text(rules), **labels)


def require_later(run_ts: datetime, previous: PublishedRun | None) -> None:
    if previous is not None and run_ts <= previous.run_ts:
        raise RunClockError(f"run clock {run_ts} is not later than the last run's {previous.run_ts}")


def refresh(
    spark: SparkSession,
    landings: Landings,
    store: LayerStore,
    run_ts: datetime,
    rules: Rules = DEFAULT_CARRIER_RULES,
    last_batch: int | None = None,
    rebuild: bool = False,
) -> RefreshResult:
    """Merge landed rows into the stored layers and publish the new state of all of them.

    The landings may hold every row ever landed or only what landed since the last run, in any order: of
    a shipment's or carrier's versions the latest landing wins, of a warehouse's the first, stored
    ones included. Rows of withdrawn landing runs are passed over. With `rebuild`, silver and gold are derived
    anew from all of bronze. Raises before anything is published when a merge key or a canonical
    carrier name is NULL, or when `run_ts` does not move forward.
    """
    store.declare()
    previous = store.latest()
    require_later(run_ts, previous)
    withdrawn = previous.withdrawn or [] if previous else []
    landings = kept_landings(landings, withdrawn)
    preflight(landings, rules, check_names=False).raise_problems()

    version = ["_batch", "_landed_at"]
    carriers = landings.carriers.select("carrier_id", "carrier_name", *version)
    warehouses = landings.warehouses.select("warehouse_id", "region", *version)
    shipments = landings.shipments.select(*SHIPMENT_PAYLOAD, *version)
    if previous:
        carriers = carriers.unionByName(store.read("bronze", "dim_carriers", previous, stored=True).select(*carriers.columns))
        warehouses = warehouses.unionByName(store.read("bronze", "dim_warehouses", previous, stored=True).select(*warehouses.columns))
        known = store.read("bronze", "fact_shipments", previous, stored=True).select(*shipments.columns)
        shipments = shipments.unionByName(known.join(shipments.select("shipment_id"), "shipment_id", "left_semi"))
    changes = Changes(
        merge.stamp_load_time(merge.latest_per_key(shipments, ["shipment_id"], layers.SHIPMENT_VERSION_ORDER), run_ts),
        merge.latest_per_key(carriers, ["carrier_id"], CARRIER_VERSION),
        merge.earliest_per_key(warehouses, ["warehouse_id"], WAREHOUSE_VERSION),
    )
    run = publish_changes(store, previous, changes, run_ts, rules, rebuild, keep_names=not rebuild, last_batch=last_batch, withdrawn=withdrawn)
    return RefreshResult(run, store.read("gold", "obt_shipments", run))


def withdraw_runs(
    spark: SparkSession,
    landings: Landings,
    store: LayerStore,
    first: int,
    last: int,
    run_ts: datetime,
    rules: Rules = DEFAULT_CARRIER_RULES,
) -> RefreshResult:
    """Take landing runs `first` to `last` back and repair every layer as if they had never landed.

    `landings` holds the whole landing history, from which shipments, carriers and warehouses get back the
    version that they had without those runs; one known from them alone disappears. Only shipments whose current
    version comes from a withdrawn run are looked up and written again. The withdrawal is published with
    the repaired layers, and later refreshes pass the runs over.
    """
    previous = store.latest()
    if previous is None:
        raise ValueError("nothing is published yet")
    require_later(run_ts, previous)
    withdrawn = previous.withdrawn or []
    if first <= last and [first, last] not in withdrawn:
        withdrawn = [*withdrawn, [first, last]]
    kept = kept_landings(landings, withdrawn)
    faulty = F.col("_batch").between(first, last)
    hit = store.read("bronze", "fact_shipments", previous, stored=True).where(faulty).select("shipment_id")
    rest = kept.shipments.join(hit, "shipment_id", "left_semi")
    rest = merge.latest_per_key(rest, ["shipment_id"], layers.SHIPMENT_VERSION_ORDER)
    gone = hit.join(rest.select("shipment_id"), "shipment_id", "left_anti").withColumn("_deleted", F.lit(True))

    def without(table: str, landed: DataFrame, key: str, one_per_key, version: list[str]) -> DataFrame:
        stored = store.read("bronze", table, previous, stored=True).select(*landed.columns)
        again = one_per_key(landed.join(stored.where(faulty).select(key), key, "left_semi"), [key], version)
        return stored.where(~faulty).unionByName(again)

    changes = Changes(
        merge.stamp_load_time(rest.unionByName(gone, allowMissingColumns=True), run_ts),
        without("dim_carriers", kept.carriers, "carrier_id", merge.latest_per_key, CARRIER_VERSION),
        without("dim_warehouses", kept.warehouses, "warehouse_id", merge.earliest_per_key, WAREHOUSE_VERSION),
    )
    run = publish_changes(store, previous, changes, run_ts, rules, keep_names=False, last_batch=previous.last_batch, withdrawn=withdrawn)
    return RefreshResult(run, store.read("gold", "obt_shipments", run))


def run_clock(first_run: datetime, interval: timedelta, batch: int) -> datetime:
    """The scheduled clock of landing run `batch` (batches count from 1)."""
    return first_run + interval * (batch - 1)


def scheduled_refresh(
    spark: SparkSession,
    landings: Landings,
    store: LayerStore,
    first_run: datetime,
    interval: timedelta,
    through_batch: int,
    rules: Rules = DEFAULT_CARRIER_RULES,
) -> PublishedRun | None:
    """Bring the store up to landing run `through_batch`, resuming after the last published run.

    Run b sees the landings with _batch <= b and refreshes with clock `run_clock(b)`. After a stop,
    every pending run is made, one by one. Returns the last published run.
    """
    last = store.latest()
    done = last.last_batch if last is not None and last.last_batch is not None else 0
    for batch in range(done + 1, through_batch + 1):
        refresh(
            spark,
            landings.through_batch(batch),
            store,
            run_clock(first_run, interval, batch),
            rules,
            last_batch=batch,
        )
    return store.latest()
