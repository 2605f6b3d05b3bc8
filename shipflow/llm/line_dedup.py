"""Remove lines that repeat an earlier line, exactly or nearly: an exact set-similarity join in Spark SQL.

A line is the set of its words. Sets of similarity t share an element among the rarest few of each: the
first n - ceil(t n) + 1 of n, when all lines order their elements by the same rarity. Only lines that meet in
such prefix elements, and whose sizes and parities still allow t, are compared in full. Sizes, parities and the
element's place travel with every element, so that pairs which they rule out are dropped where they meet.

Lines with equal sets are one set with one first place, so a line that half of the corpus holds
is compared once. Lines that are nearly equal are first compared with one line each, the earliest that
most of their few rarest elements lead to. Only lines that this leaves are compared with all others, so a
large group of near copies is not compared pair by pair.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipflow.sources.store import new_job_dir

from .words import free_name

#: Words are counted by hash in so many groups, and the groups ranked in 128 classes of rarity. Any order gives the same result.
COUNTED = 131_072
#: 64 parities tell large sets hardly apart. Sets of these sizes or more have 128 and 512.
LARGE, VERY_LARGE = 75, 200
#: A near copy shares some of so many rarest words with its leader, unless most of them are its own.
LEADING = 3
WORD = r"[^\x20\x09-\x0D]"


def lines_of(texts: DataFrame, *more: str) -> DataFrame:
    """(doc_id, line_no, line, ...) for every line of `texts`, in lower case and with spaces as the only white space."""
    text = F.lower("text")
    for space in "\t\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return texts.select("doc_id", *more, F.posexplode_outer(F.split(text, "\n", -1)).alias("line_no", "line"))


def _group(hashed: Column) -> Column:
    return hashed.bitwiseAND(COUNTED - 1).cast("int")


def rarity_classes(texts: DataFrame) -> Column:
    """The rarity class of each hash group, as an array, from counts over all words."""
    text = F.lower("text")
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    words = texts.select(F.explode(F.split(text, " ", -1)).alias("word")).where("word <> ''")
    counts = np.zeros(COUNTED, np.int64)
    for row in words.groupBy(_group(F.xxhash64("word")).alias("g")).count().collect():
        counts[row.g] = row["count"]
    classes = np.empty(COUNTED, np.int64)
    classes[np.argsort(counts, kind="stable")] = np.arange(COUNTED) * 128 // COUNTED
    return F.split(F.lit(",".join(map(str, classes))), ",").cast("array<bigint>")


def parity(words: Column | str) -> Column:
    """64 bits that tell for each of 64 groups of elements whether their number is odd."""
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda bits, x: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), x.bitwiseAND(63).cast("int"))))


def may_be_alike(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and parities of sets `a` and `b` allow `percent`.

    A group with an odd number in one set and an even one in the other holds an element that only one of them has.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    every = F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity"))
    some = F.col(f"{a}.half_parity").bitwiseXOR(F.col(f"{b}.half_parity"))
    eighths = (F.bit_count(F.col(f"{a}.eighths.p{i}").bitwiseXOR(F.col(f"{b}.eighths.p{i}"))) for i in range(8))
    differing = F.coalesce(F.bit_count(some) + F.bit_count(every.bitwiseXOR(some)), F.bit_count(every))
    needed = F.ceil((size_a + size_b) * percent / (100 + percent))
    allowed = size_a + size_b - 2 * needed
    sizes_allow = F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent
    return sizes_allow & (differing <= allowed) & F.coalesce(reduce(add, eighths) <= allowed, F.lit(True))


def meeting_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """(earlier, later) for lines that share an element and may be alike, where the later one has not been led to another.

    Both sides of the join are the same rows, which Spark then shuffles once. So each condition concerns
    both sides alike; one on a single side would be moved below the shuffle.
    """
    a, b = entries.alias("a"), entries.alias("b")
    in_order = (F.col("a.size") < F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.line") < F.col("b.line")))
    left_over = F.when(F.col("a.line") < F.col("b.line"), ~F.col("b.led")).otherwise(~F.col("a.led"))
    # The rarest common element has all other common ones behind it.
    behind = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    enough = behind * (100 + percent) >= (F.col("a.size") + F.col("b.size")) * percent
    met = a.join(b, "word").where(in_order & enough & left_over & may_be_alike("a", "b", percent))
    return met.select(F.least("a.line", "b.line").alias("earlier"), F.greatest("a.line", "b.line").alias("later")).distinct()


def dedup_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """`documents` without the lines whose set of words is at least `percent` / 100 alike that of an earlier line.

    Earlier means in a document with a smaller doc_id, or higher up in the same one; whether that line is
    removed itself makes no difference. Lines end at line feeds. Lines without words stay. Adds
    n_lines and n_removed_lines (in place of like-named columns); a null text stays null with 0 of both.
    doc_id must be an integer without repeats; a row without one keeps all its lines. A line's number and its
    doc_id share 64 bits: with texts of up to a megabyte, ids may go up to 2 ** 43.
    """
    documents = documents.drop("n_lines", "n_removed_lines")
    spark, folder = documents.sparkSession, new_job_dir(documents.sparkSession, "line_dedup")
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), "text")
    longest, furthest = texts.agg(F.max(F.octet_length("text")), F.max(F.abs("doc_id"))).first()
    bits = (longest or 0).bit_length()
    if (furthest or 0) >> (63 - bits):
        raise ValueError(f"doc_id {furthest} and line numbers of texts of {longest} bytes don't fit in 64 bits")
    classes = rarity_classes(texts)
    line_id = F.shiftleft("doc_id", bits).bitwiseOR(F.col("line_no").cast("bigint"))

    def written(frame: DataFrame, name: str) -> DataFrame:
        """Read again from files, whose size tells Spark how to join them."""
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def by_document(lines: DataFrame, name: str) -> DataFrame:
        """(doc_id, line_nos) of a column line."""
        number = F.col("line").bitwiseAND((1 << bits) - 1).cast("int")
        return written(lines.groupBy(F.shiftright("line", bits).alias("doc_id")).agg(F.collect_list(number).alias("line_nos")), name)

    def coded(hashed: Column) -> Column:
        """The class in the top byte over 56 bits of the hash: numbers in order of rarity."""
        return F.shiftleft(F.get(classes, _group(hashed)), 56).bitwiseOR(F.shiftrightunsigned(hashed, 8))

    def with_sets(lines: DataFrame) -> DataFrame:
        """(line, words) with the distinct words of each line, coded and in order of rarity."""
        words = F.transform(F.array_remove(F.split("line", " ", -1), ""), lambda word: coded(F.xxhash64(word)))
        return lines.select(line_id.alias("line"), F.sort_array(F.array_distinct(words)).alias("words"))

    size = F.size("words")
    profile = ["line", "size", "parity", "half_parity", "eighths"]
    # 32 bits of an element are enough to meet by; the few that meet by chance are told apart later.
    part = lambda mask, value: parity(F.filter("words", lambda x: x.bitwiseAND(mask) == value))
    eighths = [part(448, 64 * i).alias(f"p{i}") for i in range(8)]
    element = lambda x: F.shiftright(F.shiftleft(x, 32), 32).cast("int")
    sets = written(
        with_sets(lines_of(texts))
        .select(
            "line",
            F.xxhash64("words").alias("contents"),
            size.alias("size"),
            parity("words").alias("parity"),
            F.when(size >= LARGE, part(64, 0)).alias("half_parity"),
            F.when(size >= VERY_LARGE, F.struct(*eighths)).alias("eighths"),
            F.transform(F.slice("words", 1, size - F.ceil(size * percent / 100).cast("int") + 1), element).alias("prefix"),
        )
        .groupBy("contents", "size", "parity", "half_parity", "eighths", "prefix")
        .agg(F.min("line").alias("line"))
        .where("size > 0"),
        "sets",
    )

    def similar(candidates: DataFrame, name: str) -> DataFrame:
        """The later lines of those (earlier, later) that are alike."""
        likely = written(candidates, f"{name}_likely")
        ends = likely.select(F.explode(F.array("earlier", "later")).alias("line")).distinct()
        chosen = lines_of(texts.join(by_document(ends, f"{name}_lines"), "doc_id"), "line_nos")
        compared = written(with_sets(chosen.where(F.array_contains("line_nos", F.col("line_no")))), f"{name}_sets")
        common = F.size(F.array_intersect("a.words", "b.words"))
        alike = (
            likely.join(compared.alias("a"), F.col("earlier") == F.col("a.line"))
            .join(compared.alias("b"), F.col("later") == F.col("b.line"))
            .where(common * 100 >= (F.size("a.words") + F.size("b.words") - common) * percent)
        )
        return written(alike.select(F.col("later").alias("line")).distinct(), f"{name}_alike")

    leaders = (
        sets.select(F.struct(*profile).alias("own"), F.explode(F.slice("prefix", 1, LEADING)).alias("word"))
        .withColumn("first", F.min("own").over(Window.partitionBy("word")))
        .where((F.col("first.line") < F.col("own.line")) & may_be_alike("first", "own", percent))
        .groupBy(F.col("own.line").alias("later"))
        .agg(F.mode("first.line").alias("earlier"))
    )
    led = similar(leaders, "leaders")
    # What is left is compared with all earlier lines.
    entries = sets.join(led.withColumn("led", F.lit(True)), "line", "left").select(
        F.coalesce("line", F.lit(0)).alias("line"), *profile[1:], F.coalesce("led", F.lit(False)).alias("led"), F.posexplode("prefix").alias("place", "word")
    )
    others = similar(meeting_pairs(entries, percent), "others")

    kept_lines, left = free_name(documents, "line_nos"), free_name(documents, "remaining")
    kept = by_document(sets.select("line").join(led.union(others), "line", "left_anti"), "kept").withColumnRenamed("line_nos", kept_lines)
    split = F.split("text", "\n", -1)
    remaining = F.filter(split, lambda line, i: F.col("doc_id").isNull() | F.array_contains(F.coalesce(kept_lines, F.array().cast("array<int>")), i) | ~line.rlike(WORD))
    return (
        documents.join(kept, "doc_id", "left")
        .withColumn(left, remaining)
        .withColumns({"n_lines": F.coalesce(F.size(split), F.lit(0)).cast("bigint"), "text": F.array_join(left, "\n")})
        .withColumn("n_removed_lines", F.col("n_lines") - F.coalesce(F.size(left), F.lit(0)))
        .select(*documents.columns, "n_lines", "n_removed_lines")
    )
