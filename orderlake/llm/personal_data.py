"""Personal data in whole texts: patterns with checks, and further spans chosen by boosted trees.

Everything runs as DataFrame expressions in the JVM.  Four patterns give the certain spans: email
and IP addresses, payment cards that pass the Luhn check and international phone numbers.
Two looser generators propose every digit group of seven or more digits and every address,
including those written with (at) and (dot).  Boosted trees score the proposals by the words
before them and by how they end, not by what the four patterns ask for.  They learn from all proposals of the corpus
itself, counted by their few distinct features: those that overlap a certain span are positive.  The others are not negative but unlabelled, as personal
data in other notations is among them.  So a score is the chance of being labelled.  Each half of the corpus grows trees of its own.
All positives are scored by the other half's trees, and their mean by kind is what personal data reaches; a proposal
is added if both halves' trees together give it ``THRESHOLD`` of that mean.
Numbers that have the shape of a card or an IP address but fail its check are never added.

Offsets count code points.  A null text counts as empty; rows with equal ids stay separate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import spans
from orderlake.llm.boosting import fit_calibrated_trees, in_calibration
from orderlake.llm.corpus import hash_fold, read_corpus

KINDS = ["email", "ip", "card", "phone"]
THRESHOLD = 0.9
CONTEXT = 24

#: Quantifiers are possessive, and a look-behind starts each attempt at the beginning of its
#: run, so that long runs take linear time and no stack.  Both leave the matches unchanged.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "address": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@| ?[\[(]at[\])] ?)"
                r"[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++"),
    "number": r"(?<![A-Za-z0-9.])[+(]{0,2}[0-9](?:[ ().-]{0,2}+[0-9]){6,18}+(?![0-9A-Za-z])",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Words that announce personal data, in some common languages.
_ANNOUNCES = r"(?i)(mail|phone|tel|call|fax|mobile|contact|card|visa|address|kontakt|karte|anruf|correo|tarjeta|courriel|carte)"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    backwards = F.reverse(_digits(match))
    doubled = F.transform(F.sequence(F.lit(1), F.length(backwards)), lambda k: (
        F.substring(backwards, k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return _luhn(match)
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern from left to right: ``start``, ``end``, ``match`` and the text just ``before``.

    The pieces between the matches give their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), match.alias("match"), F.right(gap, F.lit(CONTEXT)).alias("before")))

    def place(pieces: Column) -> Column:
        sizes = F.transform(pieces, lambda p: p["gap"] + F.length(p["match"]))
        return F.zip_with(pieces, spans.once(sizes, lambda own: spans.before_each(own, lambda a, b: a + b)), lambda p, at: F.struct(
            (at + p["gap"]).alias("start"), (at + p["gap"] + F.length(p["match"])).alias("end"),
            p["match"].alias("match"), p["before"].alias("before")))

    nothing = F.expr("cast(array() as array<struct<start:int, end:int, match:string, before:string>>)")
    return F.when(text.rlike(pattern), spans.once(pieces, place)).otherwise(nothing)


def _checked_spans(text: Column, kind: str) -> Column:
    valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["match"]))
    return F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), m["end"].alias("end")))


def certain_spans(text: Column) -> Column:
    """Array of checked spans (``start``, ``kind_no`` in ``KINDS``, ``end``)."""
    return F.concat(*[_checked_spans(text, kind) for kind in KINDS])


def _features(match: Column, before: Column) -> dict[str, Column]:
    groups = F.split(F.regexp_replace(match, "[^0-9]+$", ""), "[^0-9]+")
    address = match.rlike("[A-Za-z]")
    size = lambda k: F.when(address, 0).otherwise(F.coalesce(F.length(F.try_element_at(groups, F.lit(k))), F.lit(0)))
    return {
        "address": address.cast("int"), "last_group": size(-1), "group_before": size(-2),
        "announced": before.rlike(_ANNOUNCES).cast("int"), "assigned": before.rlike("[=:#/]\\s*$").cast("int"),
        "year": match.rlike("(?:19|20)[0-9]{2}[ .-]").cast("int"),
    }


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text_key, certain, added) per row of ``docs``; both are arrays of spans.

    ``text_key`` hashes id and text, so that the spans can be brought back to their row.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    proposed = F.array_sort(F.concat(*[matches(text, p) for p in PROPOSALS.values()]))
    found = docs.select(
        F.col(id_column).alias("doc_id"), text_key(F.col(id_column), F.col(text_column)).alias("text_key"),
        certain_spans(text).alias("certain"), proposed.alias("proposed"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def with_near(block: Column) -> Column:
        """Some neighbouring proposals with the certain spans around them: a long text has too many to try all."""
        reach = F.struct(block[0]["start"].alias("start"), F.array_max(F.transform(block, lambda p: p["end"])).alias("end"))
        return F.struct(block.alias("block"), spans.once(reach, lambda reach: F.filter(
            F.col("certain"), lambda c: overlap(c, reach))).alias("near"))

    each = (found.filter(F.size("proposed") > 0)
            .select("row", F.explode(F.transform(spans.in_blocks(F.col("proposed")), with_near)).alias("part"))
            .select("row", "part.near", F.explode("part.block").alias("p"))
            .select("row", F.exists("near", lambda c: overlap(c, F.col("p"))).cast("int").alias("label"), "p.*"))
    match = F.col("match")
    kind_no = F.when(match.rlike("[A-Za-z]"), 0).when(match.rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1).when(
        F.length(_digits(match)) >= 14, 2).otherwise(3)
    valid = F.when(kind_no == 1, _valid("ip", match)).when(kind_no == 2, _valid("card", match)).otherwise(True)
    features = _features(match, F.col("before"))
    each = each.select("row", "label", "start", "end", kind_no.alias("kind_no"), valid.alias("valid"),
                       *[c.alias(f"_{name}") for name, c in features.items()])
    names = [f"_{name}" for name in features]
    # Features have few values, so this table stays small however many proposals it counts.
    counted = (each.groupBy("label", "kind_no", *names, hash_fold("row", 2).alias("half"), in_calibration("row").alias("calibrates"))
               .agg(F.count("*").alias("proposals")).checkpoint())
    first, second = (fit_calibrated_trees(counted.filter(F.col("half") == half), names, F.col("calibrates"), weight="proposals")
                     for half in (0, 1))
    positive = counted.filter("label = 1")
    reached = {k: mean for k, mean in first(positive.filter("half = 1")).unionByName(second(positive.filter("half = 0"))).groupBy(
        "kind_no").agg(F.sum(F.col("score") * F.col("proposals")) / F.sum("proposals")).collect() if mean > 0}
    least = F.lit(None).cast("double")
    for k, mean in reached.items():
        least = F.when(F.col("kind_no") == k, THRESHOLD * mean).otherwise(least)
    scored = second(first(each.filter("label = 0 and valid")).withColumnRenamed("score", "_first"))
    added = (scored.filter((F.col("_first") + F.col("score")) / 2 >= least)
             .groupBy("row").agg(F.collect_list(F.struct("start", "kind_no", "end")).alias("added")))
    return found.join(added, "row", "left").select(
        "doc_id", "text_key", "certain", F.coalesce("added", F.expr(f"cast(array() as array<{spans.SPAN}>)")).alias("added"))


def text_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id.cast("string"), text.cast("string"))


def redacted(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans leave one mark each."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def pieces(found: Column) -> Column:
        reached = spans.once(F.transform(found, lambda s: s["end"]), lambda ends: spans.before_each(ends, F.greatest))
        return F.zip_with(found, reached, lambda s, at: F.struct(
            at.alias("start"), F.greatest(at, s["start"]).alias("end"), F.element_at(names, s["kind_no"] + 1).alias("mark")))

    def marked(block: Column) -> Column:
        """The text before and between some spans, cut from their part of the text alone."""
        first = block[0]["start"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["end"] - first)
        return spans.once(part, lambda part: F.array_join(F.transform(block, lambda p: F.concat(
            F.substring(part, p["start"] - first + 1, p["end"] - p["start"]), p["mark"])), ""))

    redacted = F.array_join(F.transform(spans.once(pieces(F.array_sort(found)), spans.in_blocks), marked), "")
    rest = F.substring(text, F.array_max(F.transform(found, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(found) > 0, F.concat(redacted, rest)).otherwise(text)


def scan_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document of the folder."""
    found = find_personal_data(read_corpus(spark, folder))
    return found.select(
        "doc_id", *[spans.number_of(F.col("certain"), k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        spans.digest(spans.joined(F.col("certain"), KINDS)).alias("base_sha256"),
        spans.joined(F.concat("certain", "added"), KINDS).alias("spans"), F.size("added").alias("n_added"))
