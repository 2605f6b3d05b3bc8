"""Shared inputs of the job entry points."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shipflow.functions.cleanse import DEFAULT_CARRIER_RULES
from shipflow.operators.quality import require_non_null_keys
from shipflow.plans.layers import gold_from_landings
from shipflow.plans.refresh import Preflight, preflight
from shipflow.sources.landing import Landings, read_landings

# The clock of the reproducible entry points: the run that follows the last landing run.
RUN_TS = datetime(2026, 7, 21, 0, 0, 0)
TODAY = date(2026, 7, 21)
# Cut-off landing run used by the "before and after" jobs (merges, change feeds).
CUTOFF_BATCH = 600


def landings(spark: SparkSession, source_dir: str) -> Landings:
    return read_landings(spark, source_dir)


def checked_landings(
    spark: SparkSession, source_dir: str, rules=DEFAULT_CARRIER_RULES, check_names: bool = True
) -> tuple[Landings, Preflight]:
    """The landings, after the checks a refresh makes before publishing anything.

    A NULL shipment, carrier or warehouse id, or a carrier whose latest name is NULL, raises
    KeyViolation, so every job built on gold fails the way a refresh would, whichever columns
    the job happens to read. All checks run as one job (see `plans.refresh.preflight`).
    """
    land = read_landings(spark, source_dir)
    checks = preflight(land, rules, check_names)
    checks.raise_problems()
    return land, checks


KEYS = {
    "shipments": ("shipment_id", "shipment landings"),
    "carriers": ("carrier_id", "carrier landings"),
    "warehouses": ("warehouse_id", "warehouse landings"),
}


def require_ids(land: Landings, *tables: str) -> Landings:
    """Raise KeyViolation when a named landing table ("shipments", ...) has a NULL id."""
    for table in tables:
        key, label = KEYS[table]
        require_non_null_keys(getattr(land, table), [key], label)
    return land


def gold(spark: SparkSession, source_dir: str, rules=DEFAULT_CARRIER_RULES, last_batch: int | None = None) -> DataFrame:
    """Gold as a full refresh over the source's landings produces it, as one lazy plan."""
    land, checks = checked_landings(spark, source_dir, rules)
    if last_batch is not None:
        land = land.through_batch(last_batch)
    return gold_from_landings(
        land.shipments,
        land.carriers,
        land.warehouses,
        RUN_TS,
        rules,
        small_carriers=checks.small_carriers,
        small_warehouses=checks.small_warehouses,
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the gold table holds, written independently of
# the DataFrame plans and used by the tests to check them. Views are named after the landing
# tables. Dates are validated by DuckDB's own calendar (TRY_CAST), not by our parser.


def duck_parse_date(column: str) -> str:
    t = f"trim({column})"
    spellings = [  # (pattern, year group, month group, day group)
        ("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", 1, 2, 3),
        ("([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", 1, 2, 3),
        ("([0-9]{4})([0-9]{2})([0-9]{2})", 1, 2, 3),
        ("([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", 3, 1, 2),
        ("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", 3, 1, 2),
        ("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])", 1, 2, 3),
    ]
    arms = []
    for pattern, y, m, d in spellings:
        def part(g: int) -> str:
            return f"CAST(regexp_extract({t}, '^{pattern}$', {g}) AS INTEGER)"

        arms.append(
            f"WHEN regexp_full_match({t}, '{pattern}') AND {part(y)} >= 1 THEN "
            f"TRY_CAST(printf('%04d-%02d-%02d', {part(y)}, {part(m)}, {part(d)}) AS DATE)"
        )
    return f"(CASE {' '.join(arms)} END)"


def duck_canonical_carrier(column: str, rules=None) -> str:
    arms = " ".join(
        f"WHEN contains(lower({column}), '{needle}') THEN '{label}'"
        for needle, label in (rules or DEFAULT_CARRIER_RULES)
    )
    return f"(CASE {arms} ELSE {column} END)"


def duck_canonical_status(column: str) -> str:
    s = f"lower({column})"
    return (
        f"(CASE WHEN starts_with({s}, 'd') THEN 'Delivered' "
        f"WHEN starts_with({s}, 'p') OR starts_with({s}, 'in') THEN 'Pending' "
        f"WHEN {s} = 'fail' THEN 'Failed' ELSE 'NA' END)"
    )


def duck_round_ratio(num: str, den: str) -> str:
    """num / den rounded half away from zero to one decimal, integer arithmetic, NULL if den = 0."""
    return (
        f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ((abs({num}) * 20 + ({den})) // (2 * ({den}))) / 10.0 END)"
    )


RUN_TS_SQL = "TIMESTAMP '2026-07-21 00:00:00'"


def gold_sql_ctes(
    prefix: str = "",
    last_batch: int | None = None,
    rules=None,
    run_ts_sql: str = RUN_TS_SQL,
    without: tuple[int, int] | None = None,
) -> str:
    """CTEs `<prefix>bronze_s`, `<prefix>bronze_c`, `<prefix>bronze_w`, `<prefix>silver_s` and
    `<prefix>gold`: the layers after a first full refresh over landings up to `last_batch`, `without` those of a range of runs."""
    p = prefix
    cut = "" if last_batch is None else f" WHERE _batch <= {last_batch}"
    if without:
        cut = " WHERE _batch NOT BETWEEN {} AND {}".format(*without)
    return f"""
{p}bronze_s AS (
  SELECT * FROM (SELECT * FROM shipment_landings{cut})
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY _batch DESC NULLS LAST,
    _landed_at DESC NULLS LAST, status DESC NULLS LAST, delivery_date DESC NULLS LAST,
    ship_date DESC NULLS LAST, weight DESC NULLS LAST, order_id DESC NULLS LAST,
    carrier_id DESC NULLS LAST, warehouse_id DESC NULLS LAST) = 1
),
{p}bronze_c AS (
  SELECT carrier_id, arg_max(carrier_name, (_batch, _landed_at, coalesce(carrier_name, ''),
    carrier_name IS NOT NULL)) AS carrier_name
  FROM (SELECT * FROM carrier_landings{cut}) GROUP BY carrier_id
),
{p}bronze_w AS (
  SELECT warehouse_id, region FROM (SELECT * FROM warehouse_landings{cut})
  QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY _batch, _landed_at, region NULLS FIRST) = 1
),
{p}silver_s AS (
  SELECT s.shipment_id, s.order_id, {duck_canonical_carrier('c.carrier_name', rules)} AS carrier_name,
         s.warehouse_id, {duck_parse_date('s.ship_date')} AS ship_date,
         {duck_parse_date('s.delivery_date')} AS delivery_raw,
         {duck_canonical_status('s.status')} AS status,
         CASE WHEN s.weight > 0 THEN s.weight END AS weight
  FROM {p}bronze_s s LEFT JOIN {p}bronze_c c ON s.carrier_id = c.carrier_id
),
{p}gold AS (
  SELECT shipment_id, order_id, s.warehouse_id, ship_date,
         CASE WHEN delivery_raw < ship_date THEN ship_date + 2 ELSE delivery_raw END AS delivery_date,
         status, weight, carrier_name, w.region,
         {run_ts_sql} AS copied_at
  FROM {p}silver_s s LEFT JOIN {p}bronze_w w ON s.warehouse_id = w.warehouse_id
)"""


# Gold after a first full refresh at 2026-07-21 00:00:00, as CTEs ending in `gold`.
GOLD_SQL_CTES = gold_sql_ctes()
GOLD_SQL = f"WITH {GOLD_SQL_CTES}\nSELECT * FROM gold"
