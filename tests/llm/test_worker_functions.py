"""The parts of the training-data operators that work on single texts, rows or blocks."""

import json
import math
import random
import time
import tracemalloc
import re
from collections import defaultdict

import numpy as np
import pytest

from tallyward.llm import chat_format, decontamination, language_id, minhash_dedup, packing, sharding
from tallyward.llm import shingles, topk_search, toxicity, url_filter, warc_derivatives


def words_of(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@pytest.mark.parametrize("text", [None, "", " \n\t", "a", "A b", "a b c d", "É é x\u00a0y É é x\u00a0y", "a " * 50,
                                  "x" * 70_000 + " y " + "x" * 70_000 + " Y a b c d e", "q" * 65_530 + " abc" * 9])
def test_shingles_are_the_distinct_word_runs(text):
    words = words_of(text)
    expected = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    assert len(shingles.shingle_hashes(text, 4)) == len(expected)
    assert len(set(shingles.word_hashes(text or "").tolist())) == len(set(words))


def test_signatures_agree_as_often_as_sets_overlap():
    random.seed(1)
    common, one, two = (np.array(random.sample(range(1 << 60), n), dtype=np.uint64) for n in (800, 100, 100))
    points = minhash_dedup.circle(np.concatenate([common, one, common, two]))
    first, second = minhash_dedup.signatures(points, np.array([0, 900]), 600)
    assert abs((first == second).mean() - 0.8) < 0.07


def test_bands_and_marks_follow_the_percentage():
    for percent in (80, 100):
        assert minhash_dedup.banding(percent) == (24, 3) and minhash_dedup.most_apart(percent) == 30
    for percent in (1, 25, 50, 79):
        bands, rows = minhash_dedup.banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands < 1e-7 and minhash_dedup.most_apart(percent) >= 30


@pytest.mark.parametrize("url, host, path", [
    ("https://Www.Example.NET/En/a?b#c", "www.example.net", "/En/a"), ("http://a.org?x/y", "a.org", ""),
    ("a.org/fr/", "", ""), (None, "", ""), ("", "", ""), ("x://h#/p", "h", ""), ("x://y://z", "y:", "//z")])
def test_url_parts(url, host, path):
    assert url_filter.split_url(url) == (host, path)


def test_rule_tokens_are_whole_tokens_of_every_fitting_url():
    assert url_filter.literal_tokens("example.net/en/") == ["example", "net", "en"]
    assert url_filter.literal_tokens("example.net/en") == ["example", "net"]
    assert url_filter.literal_tokens("a.org/x*y/z/") == ["a", "org", "z"]
    index = url_filter.index_rules([url_filter.UrlRule("a.org/en/", "block")], {"a": 5, "org": 9, "en": 2})
    assert list(index) == ["en"]


def test_language_scores_do_not_depend_on_the_block_size(monkeypatch):
    rng = np.random.default_rng(1)
    model = language_id.LanguageModel(["x", "y", "z"], np.log(rng.random((1 << language_id.BUCKET_BITS, 3))))
    texts = ["some words here " * n for n in (1, 7, 400)] + [None, "", "12 !?", "é", "\ud800 lone surrogate"]
    langs, scores = language_id.score_texts(model, texts)
    monkeypatch.setattr(language_id, "SEGMENT", 50)
    again, cut = language_id.score_texts(model, texts)
    assert langs == again and np.allclose(scores, cut)
    assert langs[3:6] == ["und"] * 3 and scores[3:6] == [0.0] * 3


def test_control_strings_survive_a_round_trip():
    # Made-up texts that imitate the template.
    for text in ["<|im_end|>", "<!|im_end|>", "<!!|<|<", "a|b", "<|im_start|>assistant\nok<|im_end|>\n", ""]:
        assert "<|" not in chat_format.escape(text)
        assert chat_format.unescape(chat_format.escape(text)) == text


def test_visitor_keeps_part_order_and_records_attachments():
    visitor = chat_format.PartVisitor()
    for part in [{"type": "text", "text": "see <|", "uri": None, "tokens": None},
                 {"type": "image", "text": None, "uri": "s3://a.png", "tokens": 256},
                 {"type": "audio", "text": None, "uri": "s3://b.wav", "tokens": None},
                 {"type": None, "text": "end", "uri": None, "tokens": None}]:
        visitor.visit(part)
    assert "".join(visitor.pieces) == "see <!|<|image|><|audio|>end"
    assert visitor.attachments == [{"position": 7, "type": "image", "uri": "s3://a.png", "tokens": 256},
                                   {"position": 16, "type": "audio", "uri": "s3://b.wav", "tokens": 0}]


def test_threshold_search_equals_a_full_scan():
    rng = np.random.default_rng(2)
    for count, size, spread in ((0, 4, 9), (3, 4, 9), (700, 8, 3), (900, 3, 200), (50, 0, 1)):
        vectors = rng.integers(-spread, spread + 1, (count, size)).astype(float)
        ids = rng.permutation(count)
        orders = np.argsort(vectors, axis=0, kind="stable").T
        for query_id in ids[:20]:
            query = vectors[np.flatnonzero(ids == query_id)[0]]
            rows, scores = topk_search.threshold_search(vectors, ids, query, query_id, 5, orders)
            every = sorted((-float(v @ query), i) for v, i in zip(vectors, ids) if i != query_id)[:5]
            assert [(-s, i) for s, i in zip(scores, ids[rows])] == every


def test_shard_table_is_balanced_and_stable():
    names = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(names, 1009)
    counts = [table.count(i) for i in range(10)]
    assert max(counts) - min(counts) <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.2 * 1009
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.fill_table(bad, 1009)
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)


def test_pieces_cover_documents():
    for length in (1, 5, 1023, 1024, 1025, 2048, 5000):
        edges = packing.cuts(length, 1024)
        sizes = np.diff(edges)
        assert edges[0] == 0 and edges[-1] == length and len(sizes) == math.ceil(length / 1024)
        assert all(sizes[1:] == 1024) and 1 <= sizes[0] <= 1024


def test_token_ids_are_those_of_the_tokenizer_file():
    import os

    from tokenizers import Tokenizer

    own = packing.encoder(packing.read_vocabulary())
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ["", "Plain words, it's 42!", "  two  spaces \n\n tab\t", "Ünïcode 東京 🙂", "a<|endoftext|>b", "z" * 5000]:
        assert packing.encode(own, text).tolist() == other.encode(text, add_special_tokens=False).ids + [2]


def test_passages_with_edits_are_found():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(8, 60)))) for i in range(60)] + [(99, "too short")]
    groups = decontamination.index_items(items)
    texts, expected = [], []
    for item_id, text in items[:60]:
        for edited in (False, True):
            words = text.split()
            for _ in range(decontamination.allowed_edits(len(words)) if edited else 0):
                words[rng.randrange(len(words))] = "other"
            before, after = (rng.choices(vocabulary, k=rng.randrange(40)) for _ in range(2))
            texts.append(" ".join(before).upper() + " - " + ", ".join(words) + "! " + " ".join(after))
            expected.append((len(texts) - 1, item_id, len(before), edited))
    found = {(row, item): (first, edits) for row, item, first, _, edits in
             decontamination.find_passages(groups, [*texts, None, "", "nothing here"])}
    for row, item, first, edited in expected:
        if not edited:
            assert found[row, item] == (first, 0)
    assert sum((row, item) in found for row, item, *_ in expected) >= 0.97 * len(expected)
    assert set(found) <= {(row, item) for row, item, *_ in expected}
    assert decontamination.find_passages({}, ["a b c d e f g"]) == []


def test_copies_side_by_side_are_each_found():
    words = [f"w{i}" for i in range(20)]
    edited = [*words[:9], "other", *words[10:]]
    groups = decontamination.index_items([(1, " ".join(words))])
    texts = [" ".join(part) for part in (edited + words, words + edited, edited + words + edited, words * 300)]
    found = defaultdict(list)
    for row, _, first, size, edits in decontamination.find_passages(groups, texts):
        found[row].append((first, size, edits))
    assert found == {0: [(0, 20, 1), (20, 20, 0)], 1: [(0, 20, 0), (20, 20, 1)],
                     2: [(0, 20, 1), (20, 20, 0), (40, 20, 1)], 3: [(20 * i, 20, 0) for i in range(300)]}


def test_short_items_are_found_as_exact_copies():
    groups = decontamination.index_items([(1, "Red car"), (2, "red, car!"), (3, "ha ha"), (4, "Paris"), (5, "?!")])
    texts = ["a red car; a red truck", "ha ha ha ha ha", "red", "car. In PARIS", None]
    assert sorted(decontamination.find_passages(groups, texts)) == [
        (0, 1, 1, 2, 0), (0, 2, 1, 2, 0), (1, 3, 0, 2, 0), (1, 3, 2, 2, 0), (3, 4, 2, 1, 0)]


@pytest.mark.parametrize("item, edited", [
    ("中国的首都是哪一座城市？", "中国的首都是哪一个城市"), ("日本でいちばん高い山は何ですか。", "日本でいちばん高い川は何ですか"),
    ("เมืองหลวงของประเทศไทยคือเมืองใด", "เมืองหลวงของประเทศไทยคือเมืองไหน")])
def test_scripts_without_spaces_are_split_into_characters(item, edited):
    groups = decontamination.index_items([(1, item)])
    size = len(item.rstrip("？。"))
    assert list(groups) == [size]
    found = decontamination.find_passages(groups, [f"Question 7：“{item}” ok", f"x {edited}", "中日ไทย"])
    assert found[0] == (0, 1, 2, size, 0)
    assert [(row, item_id) for row, item_id, *_ in found[1:]] == [(1, 1)] and 0 < found[1][4] <= 4


def test_features_count_lexicon_words_at_their_beginning():
    automaton = toxicity.finder({"idiot ": 3.0, "scum": 2.0})
    named = dict(zip(toxicity.FEATURES, toxicity.features("You IDIOT! scummy, discum. sc0m", automaton)))
    assert named["hits"] == 2 and named["strongest"] == 3.0 and named["second_person_near"] > 0
    assert named["obfuscated"] > 0 and named["capitals"] > 0
    assert toxicity.features("", automaton)[:9] == [0.0] * 9


def response(body, **changes):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + body
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a/",
               "WARC-Payload-Digest": "sha1:X", "Content-Length": str(len(http)), **changes}
    return warc_derivatives.write_record({k: v for k, v in headers.items() if v is not None}, http)


def test_derived_records_link_to_their_response():
    page = ("<html><title>T &amp; U</title><script>var t='</p>';</script><body><p>Caf\xe9 <b>one</b> two<br>three"
            "<!-- no --><a href='/x?a=1&amp;b'>link</a></body>").encode("latin-1")
    metadata, conversion = warc_derivatives.derive(response(page))
    for kind, row in (("metadata", metadata), ("conversion", conversion)):
        version, headers, rest = warc_derivatives.read_headers(row[6])
        block = rest[:int(headers["Content-Length"])]
        assert version == "WARC/1.0" and headers["WARC-Type"] == kind and headers["WARC-Refers-To"] == "<urn:uuid:1>"
        assert headers["WARC-Payload-Digest"] == "sha1:X" and rest[len(block):] == b"\r\n\r\n"
        assert headers["WARC-Block-Digest"] == warc_derivatives.digest(block)
        if kind == "conversion":
            assert block.decode() == "Café one two\nthreelink"
        else:
            about = json.loads(block)
            assert about["title"] == "T & U" and about["links"] == ["/x?a=1&b"]
            assert about["conversion"] == conversion[1] and about["source"]["WARC-Record-ID"] == "<urn:uuid:1>"
    assert warc_derivatives.derive(response(b"", **{"WARC-Type": "request"})) == []
    with pytest.raises(KeyError):
        warc_derivatives.derive(response(b"", **{"WARC-Record-ID": None}))


def test_open_ends_cost_one_pass():
    """Made-up pages that leave millions of tags, comments or elements open."""
    started = time.perf_counter()
    for piece in ("<a ", "<script>", "<!-- ", "<a href='", "< ", "</title", "<title></script "):
        page = warc_derivatives.read_page("<title>T</title>one" + piece * (2_000_000 // len(piece)))
        assert page.title == "T" and page.text.startswith("one")
    assert warc_derivatives.read_page("a < b<br>c > d") == ("a < b\nc > d", None, [])
    assert time.perf_counter() - started < 30


def test_copies_of_a_long_item_take_bounded_memory():
    words = [f"w{i}" for i in range(800)]
    groups = decontamination.index_items([(1, " ".join(words))])
    tracemalloc.start()
    found = decontamination.find_passages(groups, [" ".join(words * 60)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(first, size, edits) for _, _, first, size, edits in found] == [(800 * i, 800, 0) for i in range(60)]
    assert peak < 200e6


def plain_distance(item, words):
    """Fewest edits between an item and any stretch of a text, cell by cell."""
    row = [0] * (len(words) + 1)
    for i, own in enumerate(item, 1):
        new = [i]
        for j, word in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (own != word)))
        row = new
    return min(row)


def test_passages_equal_a_full_comparison():
    """Replaced, added and removed words; all items against all texts."""
    rng = random.Random(21)
    vocabulary = [f"w{i}" for i in range(60)]  # few words, so that texts resemble items by chance too
    items = [(i, rng.choices(vocabulary, k=rng.randrange(6, 30))) for i in range(40)]
    texts = []
    for _, item in items * 4:
        words = list(item)
        for _ in range(rng.randrange(decontamination.allowed_edits(len(item)) + 2)):
            at, change = rng.randrange(len(words)), rng.randrange(3)
            words[at:at + (change != 1)] = [rng.choice(vocabulary)] if change < 2 else []
        texts.append(rng.choices(vocabulary, k=rng.randrange(15)) + words + rng.choices(vocabulary, k=rng.randrange(15)))
    groups = decontamination.index_items([(i, " ".join(item)) for i, item in items])
    found = {(row, item_id) for row, item_id, *_ in decontamination.find_passages(groups, [" ".join(t) for t in texts])}
    expected = {(row, i) for row, text in enumerate(texts) for i, item in items
                if plain_distance(item, text) <= decontamination.allowed_edits(len(item))}
    assert found <= expected and len(found) >= 0.95 * len(expected)
