"""Cleansing rules as native Column expressions.

Every rule is a built-in Spark expression (regex, CASE, date arithmetic), so it runs inside
whole-stage codegen on the executors; no Python UDF is involved. Rules are parameters with
defaults, so a data team can change them without touching the pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Accepted date spellings, matched against the whole trimmed text: Y-M-D (optionally followed
# by a clock time h:m:s), Y/M/D, YYYYMMDD, M-D-Y and M/D/Y. Y is four digits other than 0000;
# M and D are one or two digits (two in the compact form); h <= 23, m and s <= 59.
_YEAR = "((?!0000)[0-9]{4})"
_MD = "([0-9]{1,2})"
_CLOCK = " (?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
ISO_DATE_PATTERN = rf"\A{_YEAR}-{_MD}-{_MD}\z"
DATE_PATTERN = (
    rf"\A(?:{_YEAR}-{_MD}-{_MD}(?:{_CLOCK})?|{_YEAR}/{_MD}/{_MD}|{_YEAR}([0-9]{{2}})([0-9]{{2}})"
    rf"|{_MD}-{_MD}-{_YEAR}|{_MD}/{_MD}/{_YEAR})\z"
)
# Rewrites any accepted spelling to Y-M-D: the groups of the alternative that matched are the
# only non-empty ones (year groups 1 4 7 12 15, month 2 5 8 10 13, day 3 6 9 11 14).
DATE_REWRITE = "$1$4$7$12$15-$2$5$8$10$13-$3$6$9$11$14"

# Carrier canonicalisation rules in priority order: (substring to find ignoring case, label).
# The first rule whose text occurs in the name wins; position in the name does not matter.
DEFAULT_CARRIER_RULES: list[tuple[str, str]] = [
    ("dhl", "DHL"),
    ("fed", "FedEx"),
    ("ups", "UPS"),
    ("usps", "USPS"),
    ("amazon", "Amazon"),
    ("maersk", "Maersk"),
    ("robinson", "C.H. Robinson"),
    ("xpo", "XPO Logistics"),
    ("hunt", "J.B. Hunt"),
    ("kintetsu", "Kintetsu World Express"),
    ("nippon", "Nippon Express"),
    ("schenker", "DB Schenker"),
    ("schneider", "Schneider National"),
    ("swift", "Knight-Swift"),
    ("landstar", "Landstar"),
    ("werner", "Werner Enterprises"),
    ("old", "Old Dominion"),
    ("estes", "Estes Express"),
    ("yrc", "YRC Freight"),
    ("dpd", "DPD"),
    ("royal", "Royal Mail"),
    ("canada", "Canada Post"),
    ("australia", "Australia Post"),
    ("japan", "Japan Post"),
    ("poste", "La Poste"),
]

# Canonical status values.
DELIVERED, PENDING, FAILED, NOT_AVAILABLE = "Delivered", "Pending", "Failed", "NA"
FAILED_CLASS = (FAILED, NOT_AVAILABLE)

# Days added to the ship date when a delivery date precedes it.
DEFAULT_REPAIR_DAYS = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_date(text: Column | str) -> Column:
    """Parse free-text dates into a date; anything not accepted gives NULL, never an error.

    Surrounding spaces are ignored. Each accepted spelling is rewritten to Y-M-D and cast with
    `try_cast`, which rejects dates missing from the calendar (2025-02-29, month 13, day 0);
    year 0000, words and trailing junk never match. The plain Y-M-D spelling, the common one,
    is cast directly after one cheap match.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date")).when(
        t.rlike(DATE_PATTERN), F.regexp_replace(t, DATE_PATTERN, DATE_REWRITE).try_cast("date")
    )


def canonical_carrier(name: Column | str, rules: Sequence[tuple[str, str]] = DEFAULT_CARRIER_RULES) -> Column:
    """Map a carrier name to the label of the first rule whose text it contains, ignoring case.

    Names that match no rule pass through unchanged (spaces and punctuation kept); NULL stays NULL.
    """
    name = _col(name)
    lowered = F.lower(name)
    expr = None
    for needle, label in rules:
        cond = lowered.contains(needle.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return name if expr is None else expr.otherwise(name)


def matches_any_rule(name: Column | str, rules: Sequence[tuple[str, str]] = DEFAULT_CARRIER_RULES) -> Column:
    """True when some rule's text occurs in the name ignoring case; NULL for a NULL name."""
    lowered = F.lower(_col(name))
    cond = F.lit(False)
    for needle, _ in rules:
        cond = cond | lowered.contains(needle.lower())
    return cond


def canonical_status(status: Column | str) -> Column:
    """Canonical status ignoring case: d... Delivered; p... or in... Pending; 'fail' Failed; else NA.

    No trimming, so a leading space or 'FAIL ' gives NA; NULL and the empty text give NA too.
    """
    s = F.lower(_col(status))
    return (
        F.when(s.startswith("d"), F.lit(DELIVERED))
        .when(s.startswith("p") | s.startswith("in"), F.lit(PENDING))
        .when(s == "fail", F.lit(FAILED))
        .otherwise(F.lit(NOT_AVAILABLE))
    )


def repair_delivery_date(ship: Column | str, delivery: Column | str, days: int = DEFAULT_REPAIR_DAYS) -> Column:
    """A delivery date before the ship date becomes ship date + days; otherwise unchanged."""
    ship, delivery = _col(ship), _col(delivery)
    return F.when(delivery < ship, F.date_add(ship, days)).otherwise(delivery)


def positive_or_null(weight: Column | str) -> Column:
    """Keep a weight above zero; zero, negative and NULL weights become NULL."""
    weight = _col(weight)
    return F.when(weight > 0, weight)


def _sql_quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_case_for_rules(arg: str, rules: Sequence[tuple[str, str]]) -> str:
    branches = " ".join(
        f"WHEN contains(lower({arg}), {_sql_quote(needle.lower())}) THEN {_sql_quote(label)}"
        for needle, label in rules
    )
    return f"CASE {branches} ELSE {arg} END" if branches else arg


def register_sql_functions(
    spark: SparkSession, rules: Sequence[tuple[str, str]] = DEFAULT_CARRIER_RULES
) -> list[str]:
    """Register safe_date, canonical_carrier and canonical_status as SQL functions of the session.

    They are SQL-bodied temporary functions, so they are inlined into the plan like any
    built-in expression and stay inside codegen. Returns the registered names.
    """
    iso, pattern, rewrite = _sql_quote(ISO_DATE_PATTERN), _sql_quote(DATE_PATTERN), _sql_quote(DATE_REWRITE)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION safe_date(s STRING) RETURNS DATE RETURN "
        f"CASE WHEN trim(s) RLIKE {iso} THEN try_cast(trim(s) AS DATE) "
        f"WHEN trim(s) RLIKE {pattern} THEN try_cast(regexp_replace(trim(s), {pattern}, {rewrite}) AS DATE) END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION canonical_carrier(name STRING) RETURNS STRING "
        f"RETURN {_sql_case_for_rules('name', rules)}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION canonical_status(status STRING) RETURNS STRING RETURN "
        "CASE WHEN startswith(lower(status), 'd') THEN 'Delivered' "
        "WHEN startswith(lower(status), 'p') OR startswith(lower(status), 'in') THEN 'Pending' "
        "WHEN lower(status) = 'fail' THEN 'Failed' ELSE 'NA' END"
    )
    return ["safe_date", "canonical_carrier", "canonical_status"]
