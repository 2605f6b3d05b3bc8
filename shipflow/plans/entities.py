"""Carrier entity resolution: alias groups of ids and clusters of near-identical names.

Both build a graph with Spark joins and solve it with `operators.graph.connected_components`.
Groups sharing one value (a canonical name, a normalised key) are linked
through a node for that value (a star) rather than by emitting every pair inside the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.cleanse import DEFAULT_CARRIER_RULES, canonical_carrier
from shipflow.operators.graph import connected_components

MIN_FUZZY_KEY_LENGTH = 6
MAX_EDITS = 2


def carrier_alias_groups(
    carrier_landings: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_CARRIER_RULES
) -> DataFrame:
    """Carrier ids linked transitively by sharing a canonical name among any of their names.

    Vertices are the ids (prefixed "0") and the canonical names (prefixed "1"); an id links to
    each non-empty canonical name it ever landed with. Every component holds an id, and "0"
    sorts first, so a component's smallest vertex is its smallest id.
    """
    ids = carrier_landings.where(F.col("carrier_id").isNotNull()).select("carrier_id").distinct()
    named = carrier_landings.where(F.col("carrier_id").isNotNull()).select(
        "carrier_id", canonical_carrier("carrier_name", rules).alias("canonical")
    )
    links = named.where(F.col("canonical").isNotNull() & (F.col("canonical") != "")).distinct()
    vertices = ids.select(F.concat(F.lit("0"), "carrier_id").alias("vertex")).unionByName(
        links.select(F.concat(F.lit("1"), "canonical").alias("vertex"))
    )
    edges = links.select(
        F.concat(F.lit("0"), "carrier_id").alias("src"), F.concat(F.lit("1"), "canonical").alias("dst")
    )
    components = connected_components(vertices, edges).where(F.col("vertex").startswith("0"))
    grouped = components.select(
        F.expr("substring(vertex, 2)").alias("carrier_id"), F.expr("substring(component, 2)").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("carrier_id", "group_id", "group_size")


def name_key(name: str = "carrier_name"):
    """Lower-cased name with every character that is not a letter or digit removed."""
    return F.regexp_replace(F.lower(F.col(name)), r"[^\p{L}\p{N}]", "")


def _segment_bounds(length: str, part: str) -> tuple[str, str]:
    """SQL for (start, length) of segment `part` (0..2) when a key of `length` is cut into
    MAX_EDITS + 1 near-equal segments, the longer ones last."""
    parts = MAX_EDITS + 1
    short = f"({length} div {parts})"
    n_short = f"({parts} - {length} % {parts})"
    seg_len = f"(CASE WHEN {part} < {n_short} THEN {short} ELSE {short} + 1 END)"
    start = f"({part} * {short} + greatest(0, {part} - {n_short}))"
    return start, seg_len


def _index_segments(key: str) -> str:
    """SQL: array of (len, part, segment) for the key's own cut into segments."""
    start, seg_len = _segment_bounds(f"length({key})", "p")
    return (
        f"transform(sequence(0, {MAX_EDITS}), p -> named_struct('len', length({key}), 'part', p, "
        f"'seg', substring({key}, {start} + 1, {seg_len})))"
    )


def _probe_segments(key: str) -> str:
    """SQL: array of (len, part, substring) probing every key length within MAX_EDITS of this
    key, every segment, at every start shifted by at most MAX_EDITS."""
    start, seg_len = _segment_bounds("l", "p")
    e = MAX_EDITS
    return (
        f"flatten(flatten(transform(sequence(greatest({MIN_FUZZY_KEY_LENGTH}, length({key}) - {e}), length({key}) + {e}), "
        f"l -> transform(sequence(0, {e}), p -> transform(sequence(-{e}, {e}), d -> named_struct('len', l, "
        f"'part', p, 'seg', CASE WHEN {start} + d >= 0 AND {start} + d + {seg_len} <= length({key}) "
        f"THEN substring({key}, {start} + d + 1, {seg_len}) END))))))"
    )


def carrier_name_clusters(carrier_landings: DataFrame) -> DataFrame:
    """Landed carrier names clustered transitively by equal keys or small edit distance.

    Two names link when their keys are equal, or when both keys have at least six characters
    and differ by at most two single-character edits. Candidates for the edit-distance links
    come from shared key segments (see below) and every candidate is verified with
    Levenshtein, so the links are exact without comparing all name pairs.
    """
    names = carrier_landings.where(F.col("carrier_name").isNotNull()).select("carrier_name").distinct()
    keyed = names.withColumn("key", name_key())

    # Equal keys: star through a key vertex.
    key_edges = keyed.select(F.concat(F.lit("0"), "carrier_name").alias("src"), F.concat(F.lit("1"), "key").alias("dst"))

    # Candidate pairs by the pigeonhole principle: cut a key into three segments; a key within
    # two edits leaves at least one segment intact, at most two positions away. Joining each
    # key's segments with every key's shifted substrings finds all such pairs, with a fixed
    # number of probes per key however long it is.
    long_keys = keyed.where(F.length("key") >= MIN_FUZZY_KEY_LENGTH).select("key").distinct()
    indexed = long_keys.select(F.col("key").alias("k1"), F.inline(F.expr(_index_segments("key"))))
    probes = long_keys.select(F.col("key").alias("k2"), F.inline(F.expr(_probe_segments("key")))).where(
        F.col("seg").isNotNull()
    )
    candidates = (
        indexed.join(probes, ["len", "part", "seg"])
        .where(F.col("k1") != F.col("k2"))
        .select(F.least("k1", "k2").alias("k1"), F.greatest("k1", "k2").alias("k2"))
        .distinct()
    )
    # With a threshold, levenshtein stops early and returns -1 beyond it.
    close = candidates.where(F.levenshtein("k1", "k2", MAX_EDITS) >= 0)
    fuzzy_edges = close.select(F.concat(F.lit("1"), "k1").alias("src"), F.concat(F.lit("1"), "k2").alias("dst"))

    vertices = keyed.select(F.concat(F.lit("0"), "carrier_name").alias("vertex")).unionByName(
        keyed.select(F.concat(F.lit("1"), "key").alias("vertex"))
    )
    components = connected_components(vertices, key_edges.unionByName(fuzzy_edges)).where(
        F.col("vertex").startswith("0")
    )
    clustered = components.select(
        F.expr("substring(vertex, 2)").alias("carrier_name"), F.expr("substring(component, 2)").alias("cluster_id")
    )
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select("carrier_name", "cluster_id", "cluster_size")
