import hashlib
import random

from orderlake.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """Every node from the list of all beginnings; ``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for path, own in members.items():
        subtree = [p for p in members if p[:len(path)] == path]
        children = [p for p in subtree if len(p) == len(path) + 1]
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        rows.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children),
                     sum(not any(q[:len(p)] == p and len(q) == len(p) + 1 for q in subtree) for p in subtree),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def as_rows(spark, conversations):
    """Made-up chat turns, in shuffled order and beside a column that clashes with an inner one."""
    rows = [(c, k, role, text, b"x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth binary"), ids


def check(spark, conversations):
    found = prefix_trie(*as_rows(spark, conversations))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(conversations)


def test_same_as_listing_all_beginnings(spark):
    rng = random.Random(8)
    words = ["yes", "no", "", "a 🙂", "ask again"]
    conversations = {k * 37: [(rng.choice("ua"), rng.choice(words)) for _ in range(rng.randint(0, 6))] for k in range(150)}
    conversations |= {9000 + k: [("u", "hello"), ("a", "hello")] for k in range(60)}
    check(spark, conversations)


def test_long_conversations_that_part_late(spark):
    common = [("u", f"turn {k}") for k in range(40)]
    check(spark, {5: common, 3: common[:25] + [("a", "other")] * 9, 4: common[:2], 8: common[:39] + [("a", "end")],
                  7: [("u", "alone")] * 70, 1: []})


def test_role_and_text_do_not_run_together(spark):
    check(spark, {1: [("ab", "c")], 2: [("a", "bc")], 3: [("", "abc")], 4: [("1", "2:x")], 5: [("1:", "2x")]})


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 0, "u", "x"), (2, None, "", ""), (2, 4, "u", "x"), (2, 4, "u", "x"), (None, 1, "u", "lost")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in found) == [
        (0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 2, 1), (3, 2, 1, 0)]


def test_no_conversations(spark):
    assert prefix_trie(*as_rows(spark, {})).count() == 0
