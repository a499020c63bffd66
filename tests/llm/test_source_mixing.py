"""The mix against plain water filling, source by source, and its repeated texts."""

import re
from collections import defaultdict

import pytest

from tallyward.llm import source_mixing as mixing


def plain_targets(sizes, weights, most=3):
    """Targets by clamping one source at a time."""
    targets, total = {}, sum(sizes.values())
    while len(targets) < len(sizes):
        left = [s for s in sizes if s not in targets]
        share = {s: (total - sum(targets.values())) * weights[s] / sum(weights[x] for x in left) for s in left}
        above = [s for s in left if share[s] > most * sizes[s]]
        if not above:
            return targets | share
        targets[above[0]] = most * sizes[above[0]]
    return targets


def test_mix_follows_the_targets(spark):
    # Made-up sources: one large, some far too small for their weight, one without words, one without a name.
    counts = {"a": 3, "b": 400, "B": 40, "é": 2, "z": 0, None: 30}
    rows = [(i, " \n".join(["w"] * (1 + i % 7)) if s != "z" else None, s, 1.5)
            for i, s in enumerate([s for s, n in counts.items() for _ in range(n or 2)])]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, Target double") \
        .withColumn("size", mixing.word_count("text"))
    weights = mixing.repeating_weights(df, "source", [5, 2, 1])
    order = {r.source: r.weight for r in weights.collect()}
    assert order == {"B": 5.0, "a": 2.0, "b": 1.0, "z": 5.0, "é": 2.0, None: 1.0}
    mixed = mixing.mix_sources(df, weights)
    found = mixed.collect()
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"] + r.cut_words
        assert r.copies * r["size"] + r.cut_words <= 3 * r["size"] and (r.cut_words < r["size"] or not r["size"])
    expected = plain_targets(sizes, order)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in counts)
    assert sorted(map(tuple, mixing.mix_sources(df.repartition(3), weights).collect()), key=str) \
        == sorted(map(tuple, found), key=str)
    words = defaultdict(int)
    for r in mixing.mixed_texts(mixed).collect():
        words[r.source] += len(re.findall(r"\S+", r.text or ""))
    assert {s: n for s, n in words.items() if n} == {s: n for s, n in taken.items() if n}


def test_mix_with_equal_ids_and_without_rows(spark):
    df = spark.createDataFrame([(None, "s", 10)] * 6 + [(1, "t", None)], "doc_id long, source string, size int")
    weights = spark.createDataFrame([("s", 1.0), ("t", 1.0)], "source string, weight double")
    rows = mixing.mix_sources(df, weights).collect()
    assert sorted((r["size"] or 0, r.copies, r.cut_words) for r in rows) == [(0, 0, 0)] + [(10, 1, 0)] * 6
    half = mixing.mix_sources(df, weights, most=0.5).where("source = 's'").collect()
    assert {(r.copies, r.cut_words) for r in half} == {(0, 5)}
    assert mixing.mix_sources(df.limit(0), weights).count() == 0
    unknown = mixing.mix_sources(df, weights.limit(0))
    assert unknown.count() == 7 and unknown.where("copies > 0 OR cut_words > 0").count() == 0
