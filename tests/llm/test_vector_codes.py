"""Vector codes against plain rounds that compare every part with every entry."""

import hashlib
import math
import random

import numpy as np
import pytest

from tallyward.llm import vector_codes as vc


def plain_codes(rows, parts, entries, rounds):
    """``{id: (code, error)}`` and the codebooks, by trying every entry in order."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k)
                        for k, entry in enumerate(books[p])) for p, part in enumerate(own)] for i, own in cut.items()}

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                near = [cut[i][p] for i in cut if found[i][p][1] == k]
                if near:
                    books[p][k] = [sum(column) // len(near) for column in zip(*near, strict=True)]
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in assign().items()}, books


def test_codes_equal_a_full_search(spark):
    rng = random.Random(3)
    rows = [(i, [round(rng.gauss(0, 0.3), 1) for _ in range(12)]) for i in range(300)]  # rounded, so that many tie
    rows += [(i, rows[i - 300][1]) for i in range(300, 330)] + [(900, None), (901, [float("nan")] * 12),
                                                                (902, [None] + [0.0] * 11), (903, [math.inf] * 12)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "id long, v array<double>, Code string").repartition(5)
    codebooks = vc.fit_codebooks(df, "id", "v", parts=4, entries=20)
    found = {r.id: (r.code and bytes(r.code), r.error) for r in vc.encode(df, codebooks, "v").collect()}
    expected, books = plain_codes(rows, 4, 20, vc.ROUNDS)
    assert found == expected | dict.fromkeys(range(900, 904), (None, None))
    assert codebooks.entries.tolist() == books
    assert codebooks.digest() == hashlib.sha256(
        ",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    back = vc.decode([found[i][0] for i in range(300)], codebooks)
    steps = np.floor(256 * np.array([v for _, v in rows[:300]])) - 256 * back
    assert (steps ** 2).sum(axis=1).tolist() == [found[i][1] for i in range(300)]


def test_codes_of_few_or_odd_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, -1e30]), (2, [5.0]), (2, [5.0, 5.0])], "id long, v array<double>")
    codebooks = vc.fit_codebooks(df, "id", "v", parts=2)
    assert sorted((r.id, r.code and bytes(r.code), r.error) for r in vc.encode(df, codebooks, "v").collect()
                  if r.code) == [(1, b"\0\0", 0), (2, b"\1\1", 0)]
    empty = vc.fit_codebooks(df.limit(0), "id", "v", parts=2)
    assert [r.code for r in vc.encode(df, empty, "v").collect()] == [None] * 3
    with pytest.raises(ValueError):
        vc.fit_codebooks(df, "id", "v", parts=3)


def test_labels_share_their_error(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = {r.vec_id: r for r in vc.coded_embeddings(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    expected, books = plain_codes([(r.vec_id, r.embedding) for r in rows], 16, 64, 2)
    assert {i: (r.code, r.error) for i, r in found.items()} == {i: (c.hex(), e) for i, (c, e) in expected.items()}
    sums = {}
    for r in rows:
        sums[r.label] = sums.get(r.label, 0) + expected.get(r.vec_id, (b"", 0))[1]
    assert all(found[r.vec_id].label_error == sums[r.label] for r in rows if r.vec_id in found)
