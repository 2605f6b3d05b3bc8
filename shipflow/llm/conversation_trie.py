"""A trie of conversations: which turns many of them start with, and what storing those once would save.

Turns become 128-bit digests, so that a conversation is a short sequence. Distinct sequences are put in
order and cut into ranges, one for each task. A task numbers the digests of its range and inserts
the sequences into a ternary search tree, always the middle one of a stretch first, which keeps the tree's
branches even. One pass over the tree, without recursion, then adds up every node's members, leaves and savings.

A node whose conversations lie in several ranges is a prefix of the sequences on both sides of a border.
Each range counts such nodes as if it were alone; where two ranges meet, what they both counted is
taken off again, and the parts are summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipflow.operators.joins import MAX_BROADCAST_ROWS
from shipflow.sources.store import new_job_dir

#: Members of one sequence are listed in blocks of two to this power of ids.
ID_BITS = 16
_SPACES = " \t\n\x0b\x0c\r"
_FIGURES = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_NODES = f"{_FIGURES}, prefix binary, parent_prefix binary, first array<binary>, last array<binary>, words array<bigint>"
_NAMES = [part.split()[0] for part in _NODES.split(", ")]
_TYPES = dict.fromkeys(("first", "last"), pa.list_(pa.binary())) | {"words": pa.list_(pa.int64()), "ends_sha256": pa.string(), "prefix": pa.binary(), "parent_prefix": pa.binary()}
_SCHEMA = pa.schema([(name, _TYPES.get(name, pa.int64())) for name in _NAMES])
_NO_ENDS = hashlib.sha256(b"").hexdigest()
#: Nodes handed to Spark at a time.
_ROWS = 20_000


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct start of the conversations in `turns`, the empty one included.

    `turns` holds conv_id and role, text and position of every turn; other columns are left aside. Turns are equal if role and text
    are; null counts as empty there. Equal positions go by role and text. A row with a null position is no turn:
    it stands for a conversation that has none. An empty table has no nodes.

    conv_id is a node's smallest member and parent_conv_id that of the node one turn above it; n_convs
    counts members, n_children the different next turns, n_leaves the nodes below (or here) that nothing
    continues. saved_tokens adds up, over the node and all below it, the words of the node's last turn
    times the members beyond the first. ends_sha256 is the SHA-256 of the ids of members that end here, in
    numeric order with commas between them. One conversation's digests, 16 bytes a turn, must fit in a task.
    """
    spark = turns.sparkSession
    folder = new_job_dir(spark, "conversation_trie")
    _sequences(turns).repartitionByRange("keys").sortWithinPartitions("keys", "block").mapInArrow(_trees, _NODES).write.parquet(f"{folder}/nodes")
    return _merged(spark, spark.read.parquet(f"{folder}/nodes"))


def _sequences(turns: DataFrame) -> DataFrame:
    """(keys, words, block, ids): each distinct sequence, once for every block of ids among its members."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(_SPACES))
    n_words = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("bigint")
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("position", "role", "text"))
    placed = turns.select("conv_id", "position", role.alias("role"), text.alias("text"), digest.alias("key"), n_words.alias("n_words"))
    turn = F.when(F.col("position").isNotNull(), F.struct(place.alias("place"), "key", "n_words"))
    listed = placed.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    members = listed.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.n_words").alias("words"))
    # A sequence that a large share of all conversations have is joined up block by block, never as one list.
    groups = members.groupBy("keys", F.shiftright("conv_id", ID_BITS).alias("block"))
    return groups.agg(F.first("words").alias("words"), F.sort_array(F.collect_list("conv_id")).alias("ids")).select("keys", "words", "block", "ids")


class _Tree:
    """A ternary search tree over sequences of numbers. Node 0 is the root; `less`, `more` and `down` link nodes."""

    def __init__(self) -> None:
        self.code, self.less, self.more, self.down = [-1], [0], [0], [0]
        self.n_words = [0]

    def insert(self, codes: list[int], words: list[int]) -> int:
        """The node of the whole sequence."""
        code, less, more, down = self.code, self.less, self.more, self.down
        above = 0
        for value, n_words in zip(codes, words):
            link, at, node = down, above, down[above]
            while node and code[node] != value:
                link, at = (less if value < code[node] else more), node
                node = link[node]
            if not node:
                node = link[at] = len(code)
                code.append(value)
                less.append(0)
                more.append(0)
                down.append(0)
                self.n_words.append(n_words)
            above = node
        return above


def _by_median(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each stretch before its halves."""
    stretches = [(0, n)]
    while stretches:
        start, end = stretches.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            stretches += [(middle + 1, end), (start, middle)]


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range. Nodes that other ranges may share come with their prefix's digest."""
    codes: dict[bytes, int] = {}
    sequences: list[list[int]] = []
    all_words: list[list[int]] = []
    ends: list[tuple[int, int, str]] = []
    first: list[bytes] = []
    last: list[bytes] | None = None
    digest, count, least = hashlib.sha256(), 0, 0
    for batch in batches:
        for keys, words, ids in zip(*(batch.column(name).to_pylist() for name in ("keys", "words", "ids"))):
            if keys != last:
                if last is None:
                    first = keys
                else:
                    ends.append((count, least, digest.hexdigest()))
                sequences.append([codes.setdefault(key, len(codes)) for key in keys])
                all_words.append(words)
                last, digest, count, least = keys, hashlib.sha256(), 0, ids[0]
            digest.update((("," if count else "") + ",".join(map(str, ids))).encode())
            count += len(ids)
    if last is None:
        return
    ends.append((count, least, digest.hexdigest()))

    tree = _Tree()
    end_of = [0] * len(sequences)
    for i in _by_median(len(sequences)):
        end_of[i] = tree.insert(sequences[i], all_words[i])
    ended = dict(zip(end_of, ends))
    n_nodes = len(tree.code)
    border = {0: b""}
    for sequence, keys in ((sequences[0], first), (sequences[-1], last)):
        node, path = 0, hashlib.sha256()
        for value, key in zip(sequence, keys):
            node = tree.down[node]
            while tree.code[node] != value:
                node = tree.less[node] if value < tree.code[node] else tree.more[node]
            path.update(key)
            border[node] = path.digest()

    # Down the tree for parents and depths, then back up for the sums: a parent always comes before its children.
    parent, depth, order = [0] * n_nodes, [0] * n_nodes, [0]
    for node in order:
        branch = [tree.down[node]] if tree.down[node] else []
        while branch:
            child = branch.pop()
            parent[child], depth[child] = node, depth[node] + 1
            order.append(child)
            branch += [x for x in (tree.less[child], tree.more[child]) if x]
    members, smallest = [0] * n_nodes, [None] * n_nodes
    children, leaves, saved = [0] * n_nodes, [0] * n_nodes, [0] * n_nodes
    for node in reversed(order):
        if node in ended:
            count, least, _ = ended[node]
            members[node] += count
            smallest[node] = least if smallest[node] is None else min(least, smallest[node])
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * tree.n_words[node]
        if node:
            above = parent[node]
            members[above] += members[node]
            smallest[above] = smallest[node] if smallest[above] is None else min(smallest[node], smallest[above])
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]

    for start in range(0, n_nodes, _ROWS):
        part = order[start : start + _ROWS]
        columns = [
            [smallest[x] for x in part],
            [depth[x] for x in part],
            [smallest[parent[x]] if x else None for x in part],
            [members[x] for x in part],
            [children[x] for x in part],
            [leaves[x] for x in part],
            [saved[x] for x in part],
            [ended[x][2] if x in ended else None for x in part],
            [border.get(x) for x in part],
            [border.get(parent[x]) if x else None for x in part],
        ]
        yield _batch(columns + [[None] * len(part)] * 3)
    yield _batch([[None]] * 10 + [[first], [last], [all_words[0]]])


def _batch(columns: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, _SCHEMA)], schema=_SCHEMA)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What neighbouring ranges both counted for the prefixes that they share, to be added to the sums.

    Such a prefix was one child too many of the one above it, its words were deducted twice, and the
    last sequence of a range is no leaf if the next range continues it.
    """
    before: list[bytes] | None = None
    for batch in batches:
        for first, last, words in zip(*(batch.column(name).to_pylist() for name in ("first", "last", "words"))):
            if before is not None:
                shared = next((i for i, (a, b) in enumerate(zip(before, first)) if a != b), min(len(before), len(first)))
                path, prefixes = hashlib.sha256(), [b""]
                for key in first[:shared]:
                    path.update(key)
                    prefixes.append(path.digest())
                continued = int(shared == len(before))
                twice = sum(words[:shared])
                rows = []
                for depth, prefix in enumerate(prefixes):
                    twice -= words[depth - 2] if depth > 1 else 0
                    rows.append((depth, -int(depth < shared), -continued, twice, prefix, prefixes[depth - 1] if depth else None))
                for start in range(0, len(rows), _ROWS):
                    depths, children, leaves, saved, own, above = (list(c) for c in zip(*rows[start : start + _ROWS]))
                    none = [None] * len(depths)
                    yield _batch([none, depths, none, [0] * len(depths), children, leaves, saved, none, own, above, none, none, none])
            before = last


def _merged(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    figures = [part.split()[0] for part in _FIGURES.split(", ")]
    edges = nodes.where("first IS NOT NULL").repartition(1).sortWithinPartitions("first")  # one row for each range
    parts = nodes.where("prefix IS NOT NULL")
    few = parts.count() <= MAX_BROADCAST_ROWS
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = parts.unionByName(edges.mapInArrow(_counted_twice, _NODES)).groupBy("prefix", "parent_prefix", "depth")
    shared = whole.agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    parents = shared.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("prefix IS NULL AND parent_prefix IS NOT NULL").drop("parent_conv_id")
    below = below.unionByName(shared, allowMissingColumns=True).join(F.broadcast(parents) if few else parents, "parent_prefix", "left")
    inner = nodes.where("prefix IS NULL AND parent_prefix IS NULL AND first IS NULL")
    return inner.select(figures).unionByName(below.select(figures)).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
