"""Find personal data in texts, and terms that give a person away although they aren't personal data.

E-mail addresses, IP addresses, card numbers and telephone numbers are found by pattern. A term reveals such
an entity if documents with the term mostly hold the entity too: the pointwise mutual
information of both, as a share of the entity's own information content, is estimated from how often
they occur in the corpus, alone and together. Terms above the threshold become spans as well.
Everything runs in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.sources.store import new_job_dir

from .words import free_name

#: Possessive forms of the patterns, which don't backtrack, and what a text must hold to have any match.
PATTERNS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
TERM = "term"
#: What words, and so terms, consist of.
_LETTER = r"\p{L}\p{M}\p{N}"
_SPAN = "array<struct<kind:string,start:int,end:int,found:string>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(found: Column) -> Column:
    """Every second digit from the right is doubled, 9 taken off if over 9; the sum ends in 0."""
    digits = F.reverse(_digits(found))
    doubled = F.transform(F.split(digits, ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(_digits(found)).between(12, 19), _passes_luhn(found)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _is_valid(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["found"])


def _is_of(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def spans_of(text: Column, kind: str, pattern: Column) -> Column:
    """Leftmost non-overlapping matches as (kind, start, end, found), in code points, end exclusive."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(_SPAN).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda a, b: F.struct(a.alias("found"), b.alias("gap")))
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def find_entities(documents: DataFrame) -> DataFrame:
    """`documents` with spans: all valid e-mail and IP addresses, card and telephone numbers, by start. A null text has none."""
    none = F.array().cast(_SPAN)
    by_kind = {
        free_name(documents, f"{kind}_spans"): F.when(F.col("text").rlike(needs), F.filter(spans_of(F.col("text"), kind, F.lit(pattern)), _is_valid(kind))).otherwise(none)
        for kind, (pattern, needs) in PATTERNS.items()
    }
    return documents.withColumns(by_kind).withColumn("spans", in_order(F.concat(*by_kind))).drop(*by_kind)


def in_order(spans: Column) -> Column:
    """By start, then kind in the order of PATTERNS, terms last."""
    kinds = F.array(*map(F.lit, [*PATTERNS, TERM]))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.array_position(kinds, s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def words_outside(text: Column, spans: Column) -> Column:
    """The distinct words of a text, without what its spans hold."""
    rest = F.when(F.size(spans) > 0, _replaced(text, spans, lambda s: F.lit(" "))).otherwise(text)
    return F.array_distinct(F.array_remove(F.split(rest, f"[^{_LETTER}]++", -1), ""))


def revealing_terms(texts: DataFrame, share: float = 0.8, min_documents: int = 3) -> DataFrame:
    """(entity, term): terms that disclose at least `share` of an entity's information content.

    `texts` has a row for each different text: text_key, entities and words, both without repeats. A term is a word
    found together with the entity in `min_documents` texts or more, anywhere in them.
    """
    total = texts.count()
    entities = texts.select("text_key", F.explode("entities").alias("entity"))
    counted = entities.groupBy("entity").agg(F.count("*").alias("n_entity")).where((F.col("n_entity") >= min_documents) & (F.col("n_entity") < total))
    # Even a term that is in every text with the entity discloses too little if it is in more texts than this.
    most = lambda n_entity: F.pow(F.lit(float(total)), F.lit(1 - share)) * F.pow(n_entity, F.lit(share)) + 1e-6 * total
    largest = counted.agg(F.max("n_entity")).first()[0] or 0
    terms = texts.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("n_term")).where((F.col("n_term") >= min_documents) & (F.col("n_term") <= most(F.lit(largest))))
    together = (
        texts.where(F.size("entities") > 0)
        .select("text_key", F.explode("words").alias("term"))
        .join(terms, "term")
        .join(entities.join(counted, "entity"), "text_key")
        .where(F.col("n_term") <= most(F.col("n_entity")))
        .groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.count("*").alias("n_both"))
    )
    disclosed = F.log2(total * F.col("n_both") / (F.col("n_term") * F.col("n_entity"))) / F.log2(total / F.col("n_entity"))
    return together.where((F.col("n_both") >= min_documents) & (disclosed >= share)).select("entity", "term")


def find_personal_data(documents: DataFrame, share: float = 0.8, min_documents: int = 3) -> DataFrame:
    """`documents` with spans: personal data and the terms that reveal it, in place of a like-named column.

    Each span is (kind, start, end, found) with kind email, ip, card, phone or term, in code points, end
    exclusive, by start. Terms are marked in documents that hold the entity, outside its other spans.
    A null text has no spans. doc_id must be unique.
    """
    found = find_entities(documents.drop("spans"))
    spark, folder = documents.sparkSession, new_job_dir(documents.sparkSession, "personal_data")

    def written(frame: DataFrame, name: str) -> DataFrame:
        """Read again from files, whose size tells Spark how to join them."""
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known = written(
        found.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), F.array_distinct("spans.found").alias("entities"), words_outside(F.col("text"), F.col("spans")).alias("words")),
        "words",
    )
    copied = written(known.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied")
    texts = known.join(copied, "text_key", "left").where("first is null or first = doc_id")
    terms_of = written(revealing_terms(texts, share, min_documents).groupBy("entity").agg(F.collect_list("term").alias("terms")), "terms")
    all_terms = F.array_sort(F.array_distinct(F.flatten(F.collect_list("terms"))))
    revealed = written(
        known.select("doc_id", F.explode("entities").alias("entity"))
        .join(terms_of, "entity")
        .groupBy("doc_id")
        .agg(F.concat(F.lit(f"(?<![{_LETTER}])(?:"), F.array_join(all_terms, "|"), F.lit(f")(?![{_LETTER}])")).alias("terms")),
        "revealed",
    )
    clear = lambda spans, s: ~F.exists(spans, lambda x: (x["start"] < s["end"]) & (s["start"] < x["end"]))
    pattern, marked = free_name(found, "terms"), free_name(found, "term_spans")
    terms = F.when(F.col(pattern).isNotNull(), F.filter(spans_of(F.col("text"), TERM, F.coalesce(pattern, F.lit("$"))), lambda s: clear(F.col("spans"), s))).otherwise(F.array().cast(_SPAN))
    joined = found.join(revealed.withColumnRenamed("terms", pattern), "doc_id", "left").withColumn(marked, terms)
    return joined.withColumn("spans", F.when(F.size(marked) > 0, in_order(F.concat("spans", marked))).otherwise(F.col("spans"))).drop(pattern, marked)


def _replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(state: Column, s: Column) -> Column:
        more = F.concat(state["done"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), by(s))
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), more.alias("done"))).otherwise(state)

    return F.aggregate(spans, start, add, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    return _replaced(text, spans, lambda s: F.concat(F.lit("["), s["kind"], F.lit("]")))


def personal_data_report(found: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) with the spans written as kind:start:end, comma-joined."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("spans", _is_of(kind))).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written(F.filter("spans", lambda s: s["kind"] != TERM)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
