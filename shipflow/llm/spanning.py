"""Replaces a dense graph by few edges that connect the same vertices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Edges that one task reads.
EDGES = 4_000_000


def smallest_of(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vertices of the edges a-b in ascending order, and the smallest vertex that each is connected with."""
    vertices, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    label = np.arange(len(vertices))
    a, b = ends[: len(a)], ends[len(a) :]
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return vertices, vertices[label]
        np.minimum.at(label, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while not np.array_equal(label, label[label]):
            label = label[label]


def spanning_edges(edges: DataFrame) -> DataFrame:
    """Edges (src, dst) between integers that connect what `edges` connects, at most one for each vertex and task.

    Tasks turn what they hold into stars. As long as that halves the number of edges, they are dealt out to fewer tasks again.
    """

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
        if held:
            src, dst = smallest_of(*(np.concatenate(side) for side in zip(*held)))
            inner = src != dst
            yield pa.RecordBatch.from_arrays([pa.array(src[inner]), pa.array(dst[inner])], ["src", "dst"])

    edges = edges.select("src", "dst").checkpoint()
    count = edges.count()
    while True:
        tasks = -(-count // EDGES) or 1
        edges = edges.repartition(tasks).mapInArrow(stars, "src bigint, dst bigint").checkpoint()
        left = edges.count()
        if tasks == 1 or 2 * left > count:
            return edges
        count = left
