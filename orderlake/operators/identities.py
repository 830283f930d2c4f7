"""Accounts that belong to one person, found by equal and by nearly equal email addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import row_count
from orderlake.operators.components import connected_components
from orderlake.plans.customers import email_key

#: Addresses under one name that are compared one by one; more of them meet through shared patterns.
COMPARED_DIRECTLY = 32
#: Stands for a replaced character. White space is trimmed from addresses, and control characters don't occur in them.
_ANY = "\u0001"


def name_key(name: str = "customer_name") -> Column:
    """The parts of a name in lower case and sorted, so that 'LAST, First' equals 'First Last'; NULL without any part."""
    parts = F.filter(F.split(F.lower(F.col(name)), r"(?U)[\s,]+"), lambda part: part != "")
    return F.when(F.size(parts) > 0, F.array_join(F.array_sort(parts), " "))


def _compared(small: DataFrame) -> DataFrame:
    """Links between the addresses in each row's bounded array ``held`` that are at most two edits apart."""
    pair = F.explode(F.expr("""flatten(transform(held, (x, i) -> transform(
        filter(slice(held, i + 2, size(held)), y -> levenshtein(x.email_key, y.email_key, 2) >= 0),
        y -> struct(x.node AS a, y.node AS b))))"""))
    return small.select(pair.alias("pair")).select("pair.*")


def _patterns() -> Column:
    """The (form, role, pattern) triples under which an address meets all others at most two edits away.

    Addresses are never empty here.  With two edits between addresses s and t, both have a common pattern in one of four forms:

    ``both``   one character left out of each, or none: covers single edits, and an insertion with a removal
    ``pair``   the same two characters replaced
    ``mixed``  one character replaced in each, and one more left out of the longer (role 1)
    ``whole``  two characters left out of the longer (role 1), none of the shorter

    Whoever meets in ``both`` or ``pair`` is at most two edits apart.  In the other forms this holds between the roles.
    """
    cut = "concat(substr(email_key, 1, i - 1), {0}, substr(email_key, i + 1, j - i - 1), {1}, substr(email_key, j + 1))"
    places = "sequence(1, length(email_key))"
    two = f"flatten(transform({places}, i -> transform(filter({places}, j -> j > i), j -> {{0}})))"
    one = f"transform({places}, i -> {{0}})"
    gone, mark = "''", f"'{_ANY}'"

    def triple(form: str, role: int, pattern: str) -> str:
        return f"struct('{form}' AS form, {role} AS role, {pattern} AS pattern)"

    def single(kept: str) -> str:
        return f"concat(substr(email_key, 1, i - 1), {kept}, substr(email_key, i + 1))"

    return F.expr("concat(" + ", ".join([
        f"array({triple('both', 0, 'email_key')}, {triple('whole', 0, 'email_key')})",
        one.format(triple("both", 0, single(gone))),
        one.format(triple("mixed", 0, single(mark))),
        two.format(triple("pair", 0, cut.format(mark, mark))),
        two.format(triple("mixed", 1, cut.format(mark, gone))),
        two.format(triple("mixed", 1, cut.format(gone, mark))),
        two.format(triple("whole", 1, cut.format(gone, gone)))]) + ")")


def _met(large: DataFrame) -> DataFrame:
    """Links that connect all addresses under one name that are at most two edits apart, without listing pairs.

    Every pattern links its addresses to one of role 0, so links grow with the number of addresses only.
    """
    triples = (large.select("node", "name_key", F.explode(_patterns()).alias("t"))
               .select("node", "t.role", F.xxhash64("name_key", "t.form", "t.pattern").alias("low"),
                       F.hash("t.pattern", "t.form", "name_key").alias("high")))
    heads = (triples.groupBy("low", "high")
             .agg(F.min(F.when(F.col("role") == 0, F.col("node"))).alias("a"), row_count().alias("n"))
             .filter("a IS NOT NULL AND n > 1").drop("n"))
    return triples.join(heads, ["low", "high"]).select("a", F.col("node").alias("b")).filter("a <> b").distinct()


def customer_identities(customers: DataFrame, compared_directly: int = COMPARED_DIRECTLY) -> DataFrame:
    """Every account with its person's lowest account id and number of accounts.

    Accounts are linked if their email keys are equal, or if their names have equal parts and their email keys are at
    most two edits apart; links carry over.  An address or name that is NULL or empty links nothing.

    All accounts of one address are one node, so a shared address adds a single node however many accounts it has.
    Up to ``compared_directly`` addresses under one name are compared with each other; a more common name goes through
    patterns that addresses share, at a cost that grows with the number of addresses, not of pairs.
    """
    keyed = customers.select("customer_id", F.nullif(email_key(), F.lit("")).alias("email_key"), name_key().alias("name_key"))
    nodes = (keyed.filter("email_key IS NOT NULL").groupBy("email_key")
             .agg(F.min("customer_id").alias("node"), row_count().alias("held")).checkpoint())
    named = (keyed.filter("email_key IS NOT NULL AND name_key IS NOT NULL").select("name_key", "email_key").distinct()
             .join(nodes.select("email_key", "node"), "email_key"))
    sizes = named.groupBy("name_key").agg(row_count().alias("addresses")).filter("addresses > 1")
    shared = named.join(sizes, "name_key").checkpoint()
    small = (shared.filter(F.col("addresses") <= compared_directly).groupBy("name_key")
             .agg(F.collect_list(F.struct("email_key", "node")).alias("held")))
    links = _compared(small).unionByName(_met(shared.filter(F.col("addresses") > compared_directly)))
    labels = connected_components(links)
    people = nodes.join(labels, "node", "left").select(
        "email_key", "held", F.coalesce("component", "node").alias("person_id")).checkpoint()
    totals = people.groupBy("person_id").agg(F.sum("held").alias("accounts"))
    found = people.select("email_key", "person_id").join(totals, "person_id")
    return keyed.join(found, "email_key", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"),
        F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts"))
