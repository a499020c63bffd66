"""The training-data operators on small tables with nulls, ties, repeats and clashing columns."""

import bisect
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from tallyward.llm import chat_format, decontamination, language_id, minhash_dedup, packing, sharding
from tallyward.llm import topk_search, toxicity, url_filter, warc_derivatives
from tallyward.llm.components import components
from tallyward.llm.shingles import shingle_hashes

FOLDERS = ["sf0.01", "odd"]


def folder_of(data_dir, name):
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def tables(folder, *names):
    con = duck(folder)
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", FOLDERS)
def test_judged_pages(spark, data_dir, name):
    folder = folder_of(data_dir, name)
    assert_same_rows(url_filter.judged_pages(spark, folder), tables(folder, "pages"), url_filter.JUDGED_PAGES_SQL)


@pytest.mark.parametrize("name", FOLDERS)
def test_nearest_embeddings(spark, data_dir, name):
    folder = folder_of(data_dir, name)
    assert_same_rows(topk_search.nearest_embeddings(spark, folder), tables(folder, "embeddings"),
                     topk_search.NEAREST_EMBEDDINGS_SQL)


def test_url_rules_with_clashing_columns_and_no_rows(spark):
    df = spark.createDataFrame([(1, "http://a.b.org/x/1", "old"), (1, "http://a.b.org/x/1", "old"), (2, None, None)],
                               "id long, url string, Verdict string")
    rules = [url_filter.UrlRule("b.org/x", "allow"), url_filter.UrlRule("b.org/*", "block")]
    judged = url_filter.judge_urls(df, rules)
    assert judged.columns == ["id", "url", "host", "path", "rule", "verdict"]
    assert sorted((r.id, r.rule, r.verdict) for r in judged.collect()) == [
        (1, "b.org/*", "block"), (1, "b.org/*", "block"), (2, None, "allow")]
    assert [r.verdict for r in judged.where("id = 1").collect()] == ["block"] * 2
    assert url_filter.judge_urls(df.limit(0), rules).count() == 0


def test_languages_of_held_out_documents(spark, data_dir):
    folder = folder_of(data_dir, "sf0.01")
    found = language_id.document_languages(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    row = found.join(truth, "doc_id").where("held_out AND lang IS NOT NULL").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] > 0.97 and 0 <= row[1] <= row[2] <= 1
    assert found.count() == truth.count()


def test_language_model_without_labels(spark):
    df = spark.createDataFrame([(1, "text", None), (2, None, None)], "id long, text string, lang string")
    model = language_id.fit_language_model(df, "id", "text", "lang")
    assert [(r.lang_pred, r.score) for r in language_id.identify(df, model).collect()] == [("und", 0.0)] * 2


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = folder_of(data_dir, "sf0.1")
    scored = toxicity.document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    rates = {r[0]: r[1] for r in rows}
    assert rates[1] > 0.8 and rates[0] < 0.02


def test_toxicity_with_one_class_or_none(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, None, 0), (3, "c", None)], "id long, text string, toxic int")
    for rows in (df, df.where("toxic IS NULL")):
        model = toxicity.fit_toxicity(df, rows, "id")
        scored = toxicity.score_toxicity(df.withColumn("Score", F.lit("x")), model)
        assert {(r["score"], r["predicted"]) for r in scored.collect()} == {(0.0, 0)}


def test_toxicity_of_tiny_samples(spark):
    """A few rows teach something whichever of them the calibration takes; repeated ids count once."""
    for first in range(0, 40, 2):
        df = spark.createDataFrame([(first, "you fool", 1), (first + 1, "fine words", 0), (first + 1, "fine", 0)],
                                   "doc_id long, text string, toxic int")
        scores = toxicity.score_toxicity(df, toxicity.fit_toxicity(df, df)).collect()
        assert len(scores) == 3 and all(0 <= r.score <= 1 for r in scores)
        if first >= 6:
            break


def test_language_model_learns_from_every_labelled_row(spark):
    """One text in ten reads unlike the others (made up for the test), so the lowest hundredth of all fits is among these."""
    df = spark.range(12_000).selectExpr(
        "id", "'x' AS lang", "IF(id % 10 = 0, concat('zq', id), 'plain words') AS text")
    whole = language_id.fit_language_model(df, "id", "text", "lang")
    counts = np.exp(whole.log_prob[:, 0] - whole.log_prob[:, 0].min())
    grams = sum(len("plain words") - k for k in range(4)) * 10_800
    assert counts.sum() - len(counts) > grams
    fits = language_id.text_fits(whole, [r.text for r in df.collect()])[1]
    assert whole.least_fit == pytest.approx(np.quantile(fits, language_id.ODD_SHARE) - language_id.MARGIN, abs=2e-3)


def test_texts_in_no_learned_language_are_not_plausible(spark, data_dir):
    folder = folder_of(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = language_id.fit_language_model(docs, "doc_id", "text", "lang")
    rng = random.Random(6)
    # Made-up gibberish: random letters in words of random length.
    noise = [" ".join("".join(rng.choices("bcdfghjklmnpqrstvwxzqy", k=rng.randrange(2, 10))) for _ in range(30))
             for _ in range(50)]
    odd = language_id.identify(spark.createDataFrame([(t,) for t in [*noise, "42 ?!", None]], "text string"), model)
    assert odd.where("plausible").count() == 0
    clean = language_id.identify(docs.where("lang IS NOT NULL"), model).agg(F.avg(F.col("plausible").cast("int")))
    assert clean.first()[0] > 0.995


def test_derivatives_report_malformed_records(spark):
    record = warc_derivatives.write_record(
        {"WARC-Type": "response", "WARC-Record-ID": "<urn:1>", "Content-Length": "21"}, b"HTTP/1.1 200 OK\r\n\r\nhi")
    df = spark.createDataFrame([(1, bytearray(record), "x"), (2, bytearray(b"junk"), "x"), (3, None, "x")],
                               "id long, record binary, Refers_To string")
    rows = warc_derivatives.derivatives(df).collect()
    assert sorted((r.id, str(r.warc_type), r.problem is None) for r in rows) == [
        (1, "conversion", True), (1, "metadata", True), (2, "None", False)]
    assert warc_derivatives.derivatives(df.limit(0)).count() == 0


def test_conversations_with_ties_nulls_and_attachments(spark):
    parts = f"array<{chat_format.PART}>"
    image = ("image", None, "a.png", 9)
    df = spark.createDataFrame([
        (1, 0, "user", [("text", "hi", None, None), image]), (1, 1, "assistant", [("text", "yo", None, None)]),
        (1, 1, "assistant", [("text", "yo", None, None)]), (2, None, None, None)],
        f"conv_id long, turn long, role string, parts {parts}")
    turns = chat_format.format_turns(df)
    first = turns.where("turn = 0").first()
    assert first.formatted == "<|im_start|>user\nhi<|image|><|im_end|>\n" and first.attachment_tokens == 9
    assert [tuple(a) for a in first.attachments] == [(2, "image", "a.png", 9)]
    rows = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    assert (rows[1].n_turns, rows[1].loss_chars, rows[2].n_turns, rows[2].loss_chars) == (3, 4, 1, 0)
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_top_k_with_few_partners(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.0, 1.0]), (4, [1.0]), (5, None)],
                               "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in topk_search.top_k(df, df, 5).collect())
    assert found == [(1, 1, 2, 5), (1, 2, 3, 2), (2, 1, 1, 5), (2, 2, 3, 2), (3, 1, 1, 2), (3, 2, 2, 2)]
    assert topk_search.top_k(df.limit(0), df, 5).count() == 0


def test_equal_keys_share_a_shard(spark):
    df = spark.range(2000).selectExpr("IF(id % 50 = 0, NULL, id % 700) AS key", "'x' AS SHARD")
    placed = sharding.assign_shards(df, "key", ["a", "b", "c"], 1009)
    assert placed.count() == 2000 and placed.where("shard IS NULL").count() == 0
    assert placed.groupBy("key").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(1, 1), (3, 2), (2, 3)]
    rng.shuffle(links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]} | {2: 2, 3: 2}
    assert found == expected


def brute_groups(rows, words):
    """Groups by comparing every pair of texts that share a shingle."""
    sets, seen, parent = {i: set(shingle_hashes(t, words).tolist()) for i, t in rows}, defaultdict(list), {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i in sorted(sets):
        common = defaultdict(int)
        for gram in sets[i]:
            for j in seen[gram]:
                common[j] += 1
            seen[gram].append(i)
        for j, n in common.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"v{i}" for i in range(500)]
    texts = [None, "", " ", "one", "One", "one two", "a b c d", "A b c\nd"]
    for _ in range(12):  # groups whose members drift apart, so that some are linked only through others
        words = rng.choices(vocabulary, k=rng.randrange(20, 120))
        for _ in range(rng.randrange(1, 40)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, Bucket long")
    found = minhash_dedup.near_duplicates(df, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert minhash_dedup.near_duplicates(df.limit(0)).count() == 0
    assert minhash_dedup.near_duplicates(df.where("text = 'one'")).count() == 1


def test_pairs_formed_stay_in_proportion_to_a_group(spark, monkeypatch):
    """A large group of drifting near copies, and texts that share a long passage but are no copies."""
    rng = random.Random(7)
    vocabulary = [f"v{i}" for i in range(2000)]
    base, passage = rng.choices(vocabulary, k=150), rng.choices(vocabulary, k=60)
    texts = []
    for i in range(700):
        words = list(base)
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
        texts += [" ".join(words), " ".join(passage + rng.choices(vocabulary, k=50))]
    rows, formed = list(enumerate(texts)), []
    confirmed = minhash_dedup.confirmed
    monkeypatch.setattr(minhash_dedup, "confirmed", lambda pairs, *rest: formed.append(pairs.count()) or confirmed(pairs, *rest))
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, 4)
    assert sum(formed) < 5 * len(rows)


@pytest.mark.parametrize("percent", [50, 25])
def test_less_similar_pairs_are_linked_at_a_lower_percent(spark, percent):
    rows = []
    for pair in range(60):  # two texts of 100 words each, whose overlap is just the percentage asked for
        shared = math.ceil(200 * percent / (100 + percent))
        for side in "ab":
            own = [f"p{pair}{side}{i}" for i in range(100 - shared)]
            rows.append((len(rows), " ".join([f"p{pair}s{i}" for i in range(shared)] + own)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = minhash_dedup.near_duplicates(df, words=1, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}
    with pytest.raises(ValueError):
        minhash_dedup.near_duplicates(df, percent=0)


@pytest.mark.parametrize("sizes, most", [([400] * 300 + [130] * 40, 152), ([1], 1), ([], 0), ([600] * 20, 20),
                                         (list(range(1, 1024, 5)), 104),
                                         ([100] * 6400 + [60] * 6400, 1017)])
def test_best_fit_wastes_little(spark, sizes, most):
    items = spark.createDataFrame(list(enumerate(sizes)), "id long, size long")
    places = packing.best_fit(items).join(items, "id").collect()
    assert sorted(r.id for r in places) == list(range(len(sizes)))
    used = defaultdict(int)
    for r in places:
        used[r.sequence_id] += r["size"]
    assert max(used.values(), default=0) <= 1024
    assert math.ceil(sum(sizes) / 1024) <= len(used) <= most


def plain_best_fit(sizes, capacity=1024):
    """Sequences that best fit needs, taking the largest first and one at a time."""
    gaps = []
    for size in sorted(sizes, reverse=True):
        at = bisect.bisect_left(gaps, size)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        bisect.insort(gaps, gap - size)
    return len(gaps)


@pytest.mark.parametrize("spread", [(1, 1024), (1, 200), (300, 700)])
def test_best_fit_needs_no_more_than_one_at_a_time(spark, spread):
    rng = random.Random(spread[1])
    sizes = [rng.randint(*spread) for _ in range(3000)]
    places = packing.best_fit(spark.createDataFrame(list(enumerate(sizes)), "id long, size long"))
    assert places.select("sequence_id").distinct().count() <= 1.01 * plain_best_fit(sizes) + 1


def test_packed_pieces_are_gapless(spark):
    df = spark.createDataFrame([(1, "word " * 3000), (2, None), (2, None), (None, ""), (3, "a b c")],
                               "doc_id long, text string")
    rows = packing.pack(df).collect()
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert sum(r.doc_id == 2 for r in rows) == 2 and [r.length for r in rows if r.doc_id is None] == [1]
    assert packing.pack(df.limit(0)).count() == 0


def test_contaminated_passages(spark):
    item = "the quick brown fox jumps over the lazy dog near the old river bank"
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "short one")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"Before. {item.upper()}!"), (2, item.replace("fox", "cat")), (3, None), (4, ""),
                                  (1, f"Before. {item.upper()}!"), (8, "the quick brown bread")],
                                 "doc_id long, text string")
    found = decontamination.contaminated_passages(docs, benchmark)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 5, 1, 14, 0), (1, 5, 1, 14, 0), (2, 5, 0, 14, 1)]
    assert decontamination.contaminated_passages(docs, benchmark.limit(0)).count() == 0
    assert decontamination.contaminated_passages(docs.limit(0), benchmark).count() == 0
