"""The prefix trie of conversations, against a plain version with sets of prefixes."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import pytest

from playfacts.llm import conversation_trie, tree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth string, size long"


def plain_trie(rows):
    """All nodes from the rows ``conv_id, turn, role, text``."""
    own = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(turns)] for c, turns in own.items()}
    nodes, members, ends = {}, defaultdict(list), defaultdict(list)  # a node is a number; by its parent and last turn
    for c, turns in sorted(own.items()):
        h = zlib.crc32(str(c).encode()) % 6
        at = 0
        members[at].append(c)
        for turn in own.get(c - c % 100, [])[:h] + turns[h:]:
            at = nodes.setdefault((at, turn), len(nodes) + 1)
            members[at].append(c)
        ends[at].append(c)
    parent, last = [None] + [up for up, _ in nodes], [""] + [turn[1] for _, turn in nodes]
    children, depth, leaves = ([0] * len(parent) for _ in range(3))
    saved = [(len(members[n]) - 1) * len(last[n]) for n in range(len(parent))]
    for n in range(1, len(parent)):  # parents come before their children
        children[parent[n]] += 1
        depth[n] = depth[parent[n]] + 1
    for n in range(len(parent) - 1, -1, -1):
        leaves[n] += children[n] == 0
        if n:
            leaves[parent[n]] += leaves[n]
            saved[parent[n]] += saved[n]
    return sorted((members[n][0], depth[n], members[parent[n]][0] if n else -1, len(members[n]), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest()) for n in range(len(parent)))


def trie_rows(found):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found.collect())


def made_up_turns():
    """Short turns made up for the test, many of them shared."""
    rng, rows = random.Random(11), []
    for c in [*range(0, 40), *range(100, 160), 215, 216, 299, 12345]:
        for turn in range(rng.choice([1, 2, 5, 8, 30])):
            rows.append((c, turn if rng.random() < 0.95 else None, rng.choice(["user", "assistant", None]), rng.choice(["hi", "é漢🙂", "", None, "go on"])))
    rows += rows[:20] + [(None, 1, "user", "lost")]
    rows += [(c, t, "user", f"the same {t}") for c in (7, 8, 9) for t in range(100, 2700)]
    return rows


def test_trie_equals_a_plain_one(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    assert trie_rows(conversation_trie.prefix_trie(turns)) == plain_trie(rows)
    assert conversation_trie.prefix_trie(turns.where("false")).collect() == []


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_trie_of_sample_conversations(spark, table):
    turns = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, "conversations.parquet"))
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    assert trie_rows(conversation_trie.prefix_trie(turns)) == plain_trie(rows)


@pytest.mark.parametrize("shape", ["chain", "star", "random", "caterpillar"])
def test_subtree_totals_of_any_shape(spark, shape):
    rng, n = random.Random(2), 700
    parent = {"chain": lambda i: i - 1, "star": lambda i: 0, "random": lambda i: rng.randrange(i), "caterpillar": lambda i: i - 1 - i % 2 if i > 1 else 0}[shape]
    above = [None] + [max(0, parent(i)) for i in range(1, n)]
    depth = [0] * n
    for i in range(1, n):
        depth[i] = depth[above[i]] + 1
    want = [i % 7 for i in range(n)]
    tree = spark.createDataFrame([(i, above[i], depth[i], want[i]) for i in range(n)], "node long, parent long, depth long, weight long")
    for i in range(n - 1, 0, -1):
        want[above[i]] += want[i]
    assert dict(map(tuple, tree_totals.subtree_totals(tree, ["weight"]).collect())) == dict(enumerate(want))
