"""The trie against a plain one built turn by turn."""

import hashlib
import random

from tallyward.llm.prefix_trie import BLOCK, prefix_trie


def plain_trie(conversations):
    """Rows of :func:`prefix_trie` for ``{id: [(role, text), ...]}``, following every conversation from the root."""
    nodes = {}
    for conv in sorted(conversations):
        turns = conversations[conv]
        for depth in range(len(turns) + 1):
            node = nodes.setdefault(tuple(turns[:depth]), {"convs": [], "ends": [], "children": set()})
            node["convs"].append(conv)
            if depth:
                nodes[tuple(turns[:depth - 1])]["children"].add(turns[depth - 1])
        node["ends"].append(conv)
    rows = {}
    for path in sorted(nodes, key=len, reverse=True):
        node = nodes[path]
        below = [nodes[(*path, turn)] for turn in node["children"]]
        node["leaves"] = sum(b["leaves"] for b in below) + (not below)
        own = (len(node["convs"]) - 1) * len(path[-1][1]) if path else 0
        node["saved"] = own + sum(b["saved"] for b in below)
        rows[node["convs"][0], len(path)] = (
            nodes[path[:-1]]["convs"][0] if path else None, len(node["convs"]), len(below), node["leaves"],
            node["saved"], hashlib.sha256(",".join(map(str, node["ends"])).encode()).hexdigest())
    return rows


def found_trie(*tables):
    rows = prefix_trie(*tables).collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_trie_equals_plain_trie(spark):
    rng = random.Random(8)
    shared = [("user", "é" * 5), ("assistant", "b")] * (2 * BLOCK)
    talks = {}
    for conv in range(-40, 400):  # made-up turns; many beginnings are shared, some conversations are copies
        own = [(rng.choice(["user", "assistant", ""]), rng.choice("xyz") * rng.randrange(3)) for _ in range(rng.randrange(4))]
        talks[conv] = shared[:rng.choice([0, 1, 3, BLOCK, BLOCK + 1, 2 * BLOCK, 3 * BLOCK + 1])] + own
    talks[1000] = [("user", str(i)) for i in range(700)]
    talks |= dict.fromkeys(range(2000, 2600), talks[1000][:9])
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in talks.items()
            for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, Depth string")
    ids = spark.createDataFrame([(c,) for c in talks] * 2 + [(None,)], "conv_id long")
    assert found_trie(turns, ids) == plain_trie(talks)
    assert found_trie(turns) == plain_trie({c: t for c, t in talks.items() if t})


def test_trie_without_turns(spark):
    turns = spark.createDataFrame([(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    assert found_trie(turns) == {}
    ids = spark.createDataFrame([(3,), (12,)], "conv_id long")
    assert found_trie(turns, ids) == plain_trie({3: [], 12: []})
