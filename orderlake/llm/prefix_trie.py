"""The trie of shared conversation beginnings, built by peeling turns off the ends.

A node is a distinct sequence of first turns; its members are the conversations that start
with it.  The work descends from the longest conversation: nodes at the deepest level are
complete, so they are reported, lose their last turn, and are grouped anew together with the
conversations that end one level higher.  Every group is a node of that level with the sums
of its whole subtree, so nodes are discovered and summed up in the same pass.  Stretches in
which no two conversations meet are peeled in one step, so the number of steps follows the
depth of what conversations share, not the length of the longest one.

Turns travel as 16-byte digests, never as text.  Groups are combined before they are
shuffled, so a first turn that a third of all conversations share costs no task more than
another.  The digests of one conversation must fit in a task, 24 bytes a turn.

Null roles and texts count as empty.  Turns without a number come first; turns with equal
numbers, repeated rows among them, all count, in an arbitrary but fixed order.  Rows without
a conversation id are left out.  An empty table has no nodes, not even a root.  Other columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.corpus import look_up, prepare_session

#: Conversation ids written into one piece of the text whose hash names a node's conversations.
IDS_A_PIECE = 4096
NOTHING_ENDS = hashlib.sha256(b"").hexdigest()


def _digest(role: Column, text: Column) -> Column:
    """16 bytes that tell turns apart; the role's length keeps role and text from running together."""
    return F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)


def _paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Per conversation, the digest of each of its beginnings (the empty one first) and the characters up to there."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").alias("turn"), _digest(role, text).alias("digest"), F.length(text).alias("chars")).alias("own"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list(accumulate(digests, lambda a, b: hashlib.sha256(a + b).digest()[:16], initial=b""))
                    for digests in batch.column(1).to_pylist()]
            totals = [list(accumulate(chars, initial=0)) for chars in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([len(k) - 1 for k in keys], pa.int32()),
                                   pa.array(keys, pa.list_(pa.binary())), pa.array(totals, pa.list_(pa.int64()))],
                                  names=["conv_id", "depth", "keys", "totals"])

    return ordered.select("conv_id", "own.digest", "own.chars").mapInArrow(
        run, "conv_id long, depth int, keys array<binary>, totals array<long>")


def _ends(paths: DataFrame) -> DataFrame:
    """(key, ends_sha256): the hash of all ids that end at a node, ascending and joined by commas.

    Ids are joined in pieces first.  The hash itself has to read a node's pieces in order,
    so they stream through one task, which holds one piece at a time.
    """
    pieces = (paths.groupBy(F.element_at("keys", -1).alias("key"), F.floor(F.col("conv_id") / IDS_A_PIECE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_set("conv_id")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            keys, digests = [], []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is not None and own == key:
                    state.update(b"," + ids.encode())
                    continue
                if state is not None:
                    keys.append(key)
                    digests.append(state.hexdigest())
                key, state = own, hashlib.sha256(ids.encode())
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(digests, pa.string())],
                                  names=["key", "ends_sha256"])
        if state is not None:
            yield pa.record_batch([pa.array([key], pa.binary()), pa.array([state.hexdigest()])],
                                  names=["key", "ends_sha256"])

    return (pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids")
            .mapInArrow(run, "key binary, ends_sha256 string"))


def _grouped(rows: DataFrame) -> DataFrame:
    """Rows that stand for the same node, merged."""
    return rows.groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"),
        F.any_value("keys").alias("keys"), F.any_value("totals").alias("totals"))


def _at(array: str, depth: Column) -> Column:
    return F.element_at(array, depth + 1)


def _complete(rows: DataFrame) -> DataFrame:
    """Nodes whose subtree is summed up, with their own turn and, if childless, themselves as a leaf."""
    own = F.when(F.col("depth") > 0, _at("totals", F.col("depth")) - F.element_at("totals", F.greatest("depth", F.lit(1))))
    return rows.withColumns({
        "n_leaves": F.greatest("n_leaves", F.lit(1)),
        "saved": F.col("saved") + (F.col("n_convs") - 1) * F.coalesce(own, F.lit(0))})


def _unshared(rows: DataFrame, depth: int) -> bool:
    """Whether no two of the rows share their first ``depth`` turns."""
    return rows.groupBy(F.element_at("keys", depth + 1)).count().filter("count > 1").isEmpty()


def _peeled(complete: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """The nodes below ``level`` on the way of each complete node, and what is left of it at ``level``.

    No two of the given nodes meet below ``level``.
    """
    way = complete.withColumn("at", F.explode(F.sequence(F.lit(level), F.col("depth"))))
    above = F.col("at") < F.col("depth")
    saved = F.col("saved") + (F.col("n_convs") - 1) * (
        _at("totals", F.col("depth") - 1) - F.element_at("totals", F.greatest("at", F.lit(1))))
    nodes = way.filter(F.col("at") > level).select(
        _at("keys", F.col("at")).alias("key"), F.element_at("keys", F.col("at")).alias("parent"),
        F.col("at").alias("depth"), "conv_id", "n_convs", F.when(above, 1).otherwise(F.col("n_children")).alias("n_children"),
        "n_leaves", F.when(above, saved).otherwise(F.col("saved")).alias("saved"))
    below = F.col("saved") + (F.col("n_convs") - 1) * (_at("totals", F.col("depth") - 1) - _at("totals", F.lit(level)))
    rest = complete.select(
        _at("keys", F.lit(level)).alias("key"), F.lit(level).alias("depth"), "conv_id", "n_convs",
        F.lit(1).alias("n_children"), "n_leaves", below.alias("saved"),
        F.slice("keys", 1, level + 1).alias("keys"), F.slice("totals", 1, level + 1).alias("totals"))
    return nodes, rest


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``ids`` (conv_id) names conversations that may have no turn.  Columns: ``conv_id``, the
    smallest member; ``depth``; ``parent_conv_id``; ``n_convs``, ``n_children``, ``n_leaves``;
    ``saved_tokens``, the characters that need not be read again within the subtree if every
    node's last turn is read once; ``ends_sha256``, the hash of the members that end there.
    """
    prepare_session(turns.sparkSession)
    paths = _paths(turns, ids).checkpoint()
    ended = _grouped(paths.select(
        F.element_at("keys", -1).alias("key"), "depth", "conv_id", F.lit(1).alias("n_convs"), F.lit(0).alias("n_children"),
        F.lit(0).alias("n_leaves"), F.lit(0).alias("saved"), "keys", "totals")).checkpoint()
    level = ended.agg(F.max("depth")).first()[0] or 0
    open_nodes, found, stride = ended.filter(F.col("depth") == level), [], max(1, level // 2)
    while level:
        while True:
            target = level - stride
            rows = open_nodes.unionByName(ended.filter(F.col("depth").between(target + 1, level - 1)))
            if stride == 1 or _unshared(rows, target + 1):
                break
            stride //= 2
        nodes, rest = _peeled(_complete(rows), target)
        found.append(nodes)
        open_nodes = _grouped(rest.unionByName(ended.filter(F.col("depth") == target))).checkpoint()
        level, stride = target, min(target, 2 * stride)
    root = _complete(open_nodes).select(
        "key", F.lit(None).cast("binary").alias("parent"), "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved")
    nodes = reduce(DataFrame.unionByName, found, root).checkpoint()
    parents = nodes.filter("n_children > 0").select(
        F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("uses"))
    return look_up(nodes, parents, "parent", "uses").join(_ends(paths), "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.col("n_children").cast("long").alias("n_children"), "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NOTHING_ENDS)).alias("ends_sha256"))
