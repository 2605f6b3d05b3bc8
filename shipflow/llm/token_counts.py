"""Count the tokens of each document in flat token files, which hold ids and separators and no index.

The files are cut into blocks of equal size that tasks read by themselves. A block finds its separators in
one vectorised comparison and reports the tokens before the first, between neighbours, and after the
last. A document that runs over block ends is put together from these by a running sum over the
blocks of its file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of a block; a multiple of any id size.
BLOCK = 8 << 20


def token_counts(spark: SparkSession, folder: str, separator: int, id_bytes: int = 2, block: int = BLOCK) -> DataFrame:
    """(file, position, n_tokens) of every document in the token files of `folder`.

    Files hold little-endian unsigned ids of `id_bytes` (2 or 4) bytes, each document followed by
    `separator`. position counts a file's documents from 0. Tokens after the last separator are a
    document too, if there are any. The folder must be on a file system that both Spark and Arrow read.
    """
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(block).cast("bigint")))
    blocks = files.select("file", starts.alias("start")).repartition("file", "start")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, path = fs.FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(block, start), f"<u{id_bytes}")
                found = np.flatnonzero(ids == separator)
                head, tail = (int(found[0]), len(ids) - 1 - int(found[-1])) if len(found) else (len(ids), 0)
                inner = (np.diff(found) - 1).tolist()
                yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "separators": len(found), "head": head, "tail": tail, "inner": inner}], schema)

    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("separators", pa.int64()), ("head", pa.int64()), ("tail", pa.int64()), ("inner", pa.list_(pa.int64()))])
    scanned = blocks.mapInArrow(scan, "file string, start bigint, separators bigint, head bigint, tail bigint, inner array<bigint>").checkpoint()

    # What blocks before this one leave open: their tokens since the last separator.
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    running = (
        scanned.drop("inner")
        .withColumn("position", F.coalesce(F.sum("separators").over(before), F.lit(0)))
        .withColumn("all", F.sum("head").over(before))
        .withColumn("open_since", F.max(F.when(F.col("separators") > 0, F.struct("start", "tail", (F.coalesce("all", F.lit(0)) + F.col("head")).alias("all")))).over(before))
        .withColumn("carried", F.coalesce("all", F.lit(0)) - F.coalesce("open_since.all", F.lit(0)) + F.coalesce("open_since.tail", F.lit(0)))
        .withColumn("is_last", F.col("start") == F.max("start").over(whole))
    )
    open_end = F.when(F.col("separators") > 0, F.col("tail")).otherwise(F.col("carried") + F.col("head"))
    edges = running.select(
        "file",
        F.explode(
            F.array(
                F.when(F.col("separators") > 0, F.struct("position", (F.col("carried") + F.col("head")).alias("n_tokens"))),
                F.when(F.col("is_last") & (open_end > 0), F.struct((F.col("position") + F.col("separators")).alias("position"), open_end.alias("n_tokens"))),
            )
        ).alias("document"),
    ).where("document IS NOT NULL")
    inside = scanned.join(running.select("file", "start", "position"), ["file", "start"]).select("file", "position", F.posexplode("inner").alias("i", "n_tokens"))
    return edges.select("file", "document.*").unionByName(inside.select("file", (F.col("position") + F.col("i") + 1).alias("position"), "n_tokens"))
