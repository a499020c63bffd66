"""Benchmark passages in documents, also where words were changed, added or left out.

Windows as long as a benchmark item are embedded by a random walk: at each step the walk writes the word
it stands on and, by a random bit of that word and step, stays or moves on.  Texts a few edits apart fall back
into step, so few places of their walks differ.  Samples of a few places are hashed, many times over;
windows that share a sample with an item are candidates, and an exact alignment confirms them.

Only windows that can match are embedded: a passage within the allowed edits keeps a known number of the
item's three-word runs, so windows with fewer are passed over without loss.  Items too short to keep a run
through an edit are looked up as exact copies.

In scripts that are written without spaces, every character counts as a word.
"""

from __future__ import annotations

import heapq
import math
import re
import unicodedata
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.frames import free_name
from tallyward.llm.shingles import mix, word_hashes
from tallyward.sources.tables import read_table

RUN = 3
MIN_WORDS = 6
"""Items with fewer words have no run to spare for an edit, so only exact copies of them count."""
EDITS_PER_WORD = 0.2
WALKS, SAMPLES, PLACES = 4, 12, 3
"""48 samples of three places: a window a fifth of whose words changed shares one with its item almost surely."""
ITEMS_AT_ONCE = 20_000
"""Benchmark items searched for in one pass; larger benchmarks take several passes over the documents."""
BLOCK_WORDS = 1 << 20
WINDOW_WORDS = 1 << 21
"""Words in the windows that are embedded at a time, overlaps counted, which bounds a task's working memory."""
OUTPUT = ["item_id", "first_word", "n_words", "edits"]


class ItemGroup(NamedTuple):
    """Items of one length: their ids and words, sorted run hashes, and sorted sample keys with their items.

    Items of fewer than :data:`MIN_WORDS` words have no run hashes, and one key each, the hash of all their words.
    """

    ids: list
    words: np.ndarray
    runs: np.ndarray
    keys: np.ndarray
    owners: np.ndarray


SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
PUNCTUATION = re.compile("[" + "".join(chr(c) for c in range(0x80, 0x10000) if unicodedata.category(chr(c))[0] in "PZ")
                         + "]+")
"""Punctuation and spaces beyond ASCII."""
UNSPACED = re.compile(
    "[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u1950-\u19FF\u1A20-\u1AAF\uA9E0-\uA9FF\uAA60-\uAADF"
    "\u2E80-\u2FDF\u3005-\u3007\u3021-\u312F\u31A0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
    "\U0001AFF0-\U0001B16F\U00020000-\U0003FFFF]+")
"""Thai, Lao, Tibetan, Burmese, Khmer and Tai scripts, then Chinese characters, kana and bopomofo."""


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words without case and punctuation; scripts without spaces give a word per character."""
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(lambda run: f" {' '.join(run[0])} ", PUNCTUATION.sub(" ", text))
    return word_hashes(text, SEPARATORS)


def run_hashes(words: np.ndarray, size: int = RUN) -> np.ndarray:
    """A hash of the run of ``size`` words that begins at every word with enough words after it."""
    count = max(0, len(words) - size + 1)
    rolled = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        rolled = mix(rolled * np.uint64(3) + words[k:k + count])
    return rolled


def allowed_edits(length: int) -> int:
    """A fifth of the words, but so few that at least one three-word run must survive."""
    return min(int(length * EDITS_PER_WORD), (length - RUN) // RUN)


def sample_keys(windows: np.ndarray) -> np.ndarray:
    """The :data:`WALKS` x :data:`SAMPLES` hashed samples of every row of words, all of one length."""
    count, length = windows.shape
    padded = np.concatenate([windows, np.zeros((count, 1), dtype=np.uint64)], axis=1)
    every, keys = np.arange(count), []
    for walk in range(WALKS):
        places = np.random.default_rng([length, walk]).integers(0, 2 * length, (SAMPLES, PLACES))
        wanted = {int(p): None for p in places.ravel()}
        turns = mix(np.uint64(walk << 32) + np.arange(1, 2 * length + 1, dtype=np.uint64)) | np.uint64(1)
        at = np.zeros(count, dtype=np.intp)
        for step in range(max(wanted) + 1):
            word = padded[every, at]
            if step in wanted:
                wanted[step] = word
            moves = ((word ^ turns[step]) * turns[step - 1]) >> np.uint64(63)
            at = np.minimum(at + moves.astype(np.intp), length)
        for number, sample in enumerate(places):
            key = np.full(count, walk * SAMPLES + number + 1, dtype=np.uint64)
            for place in sample:
                key = mix(key * np.uint64(3) + wanted[int(place)])
            keys.append(key)
    return np.stack(keys, axis=1)


def index_items(items: list[tuple]) -> dict[int, ItemGroup]:
    """``(id, text)`` items by their number of words."""
    by_length = defaultdict(list)
    for item_id, text in items:
        words = plain_words(text)
        if len(words):
            by_length[len(words)].append((item_id, words))
    groups = {}
    for length, own in by_length.items():
        words = np.stack([w for _, w in own])
        if length < MIN_WORDS:
            runs, keys = np.empty(0, np.uint64), np.stack([run_hashes(w, length) for w in words])
        else:
            runs, keys = np.unique(np.concatenate([run_hashes(w) for w in words])), sample_keys(words)
        order = np.argsort(keys, axis=None, kind="stable")
        groups[length] = ItemGroup([i for i, _ in own], words, runs, keys.ravel()[order], order // keys.shape[1])
    return groups


def possible_starts(hits: np.ndarray, length: int) -> np.ndarray:
    """Starts of passages that may keep enough runs, given the sorted places of an item group's runs."""
    edits = allowed_edits(length)
    needed = length - RUN + 1 - RUN * edits
    if len(hits) < needed:
        return hits[:0]
    first, last = hits[:len(hits) - needed + 1], hits[needed - 1:]
    low, high = np.maximum(last - (length + edits - RUN), 0), first
    low = np.maximum(low, np.append(0, high[:-1] + 1))  # each place once, however many stretches cover it
    sizes = np.maximum(high - low + 1, 0)
    return np.repeat(high + 1 - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def end_costs(item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Fewest edits that turn ``item`` into a stretch of ``words``, for every place where that stretch may end."""
    steps = np.arange(len(words) + 1)
    cost = np.zeros(len(words) + 1, dtype=np.int64)
    for word in item:
        new = cost + 1
        new[1:] = np.minimum(new[1:], cost[:-1] + (words != word))
        cost = np.minimum.accumulate(new - steps) + steps
    return cost


def passages(item: np.ndarray, words: np.ndarray, edits: int) -> list[tuple[int, int, int]]:
    """``(first word, words, edits)`` of the copies of ``item`` in ``words`` that do not overlap, the closest first
    to take their place."""
    costs = end_costs(item, words)
    waiting = [(int(costs[end]), int(end)) for end in np.flatnonzero(costs <= edits)]
    heapq.heapify(waiting)
    found: list[tuple[int, int, int]] = []
    while waiting:
        cost, end = heapq.heappop(waiting)
        at = bisect_left(found, (end,))
        free = sum(found[at - 1][:2]) if at else 0
        if end - free < len(item) - edits:
            continue
        low = max(free, end - len(item) - edits)
        back = end_costs(item[::-1], words[low:end][::-1])
        size = int(back.argmin())
        if back[size] == cost:
            insort(found, (end - size, size, cost))
        elif back[size] <= edits:  # its best beginning is taken, a later one may do
            heapq.heappush(waiting, (int(back[size]), end))
    return found


def find_passages(groups: dict[int, ItemGroup], texts: list[str | None]) -> list[tuple]:
    """``(row, item id, first word, words, edits)`` for every passage in ``texts``."""
    found = []
    known = np.unique(np.concatenate([g.runs for g in groups.values()])) if groups else np.empty(0, np.uint64)
    docs, size = [], 0
    for row, text in enumerate(texts):
        words = plain_words(text)
        docs.append((row, words))
        size += len(words)
        if size >= BLOCK_WORDS or row == len(texts) - 1:
            found += _search_block(groups, known, docs)
            docs, size = [], 0
    return found


def _search_block(groups: dict[int, ItemGroup], known: np.ndarray, docs: list[tuple[int, np.ndarray]]) -> list[tuple]:
    if not groups:
        return []
    # Documents stand apart by one unknown word, so that runs across them match nothing.
    gap = np.zeros(1, dtype=np.uint64)
    words = np.concatenate([part for _, own in docs for part in (own, gap)])
    ends = np.cumsum([len(own) + 1 for _, own in docs])
    runs = run_hashes(words)
    at = np.flatnonzero(_among(known, runs))
    found = []
    for length, group in groups.items():
        if length < MIN_WORDS:
            found += _exact_copies(group, length, words, docs, ends)
            continue
        hits = at[_among(group.runs, runs[at])]
        starts = possible_starts(hits, length)
        if not len(starts):
            continue
        candidates = set()
        for some in np.array_split(starts, -(-len(starts) * length // WINDOW_WORDS)):
            reach = np.minimum(some[:, None] + np.arange(length), len(words) - 1)
            keys = sample_keys(words[reach])
            shared = _among(group.keys, keys)
            for start, key in zip(some[np.nonzero(shared)[0]], keys[shared], strict=True):
                own = slice(np.searchsorted(group.keys, key), np.searchsorted(group.keys, key, side="right"))
                candidates.update((int(owner), int(start)) for owner in group.owners[own])
        found += _confirm(group, length, sorted(candidates), words, docs, ends)
    return found


def _among(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted ``known``."""
    if not len(known):
        return np.zeros(values.shape, dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _exact_copies(group: ItemGroup, length: int, words: np.ndarray, docs: list, ends: np.ndarray) -> list[tuple]:
    """Copies of short items without an edit; of copies of one item that overlap, the first."""
    runs = run_hashes(words, length)
    starts = np.flatnonzero(_among(group.keys, runs))
    lows, highs = (np.searchsorted(group.keys, runs[starts], side=side) for side in ("left", "right"))
    places = np.searchsorted(ends, starts, side="right")
    found, free = [], {}
    for start, doc, low, high in zip(starts.tolist(), places.tolist(), lows.tolist(), highs.tolist(), strict=True):
        if start < free.get(low, 0):
            continue
        free[low] = start + length
        row, own = docs[doc]
        first = start - (int(ends[doc]) - len(own) - 1)
        found += [(row, group.ids[owner], first, length, 0) for owner in group.owners[low:high]]
    return found


def _confirm(group: ItemGroup, length: int, candidates: list[tuple[int, int]], words: np.ndarray, docs: list,
             ends: np.ndarray) -> list[tuple]:
    """Exact alignments in each stretch of candidate windows of an item; the best of those that overlap."""
    stretches: list[list[int]] = []
    edits = allowed_edits(length)
    for owner, start in candidates:
        doc = int(np.searchsorted(ends, start, side="right"))
        if stretches and stretches[-1][:2] == [owner, doc] and start < stretches[-1][3] + length + 2 * edits:
            stretches[-1][3] = start
        else:
            stretches.append([owner, doc, start, start])
    found = []
    for owner, doc, first, last in stretches:
        row, own = docs[doc]
        base = int(ends[doc]) - len(own) - 1
        low = max(0, first - base - edits)
        part = own[low:last - base + length + edits]
        found += [(row, group.ids[owner], low + first_word, size, cost)
                  for first_word, size, cost in passages(group.words[owner], part, edits)]
    return found


def contaminated_passages(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                          item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key, item_id, first_word, n_words, edits`` for each benchmark passage in the texts of ``df``.

    A passage may differ from its item by a fifth of the item's words; items of fewer than :data:`MIN_WORDS` words
    are found as exact copies only, wherever their words occur, however common.  Case and punctuation do not matter,
    and items without a word are found nowhere.  In scripts without spaces, each character is a word.
    Overlapping copies of one item count as one passage.  Null and empty texts hold none; repeated rows
    are reported each.  The benchmark is the query set: it is split into parts of bounded size, and each part is
    broadcast and searched for in all documents.  A key column named like an output comes back as ``key``.
    """
    key_type, id_type = (d.schema[c].dataType.simpleString() for d, c in ((df, key), (benchmark, item_key)))
    schema = f"key {key_type}, item_id {id_type}, first_word long, n_words long, edits long"

    def report(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
        rows, *columns = zip(*found, strict=True) if found else ((),) * 5
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns)]
            if found else [batch.column(0).slice(0, 0), *(pa.array([], pa.int64()) for _ in OUTPUT)],
            names=["key", *OUTPUT])

    result = None
    for shared in _item_parts(benchmark, item_key, item_text):
        found = df.select(key, text).mapInArrow(_searcher(shared, report), schema)
        result = found if result is None else result.unionByName(found)
    return result.withColumnRenamed("key", free_name(key, OUTPUT))


def without_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
                     item_text: str = "text") -> DataFrame:
    """The rows of ``df`` in whose text :func:`contaminated_passages` finds nothing.

    Rows are dropped where they are searched, so none of them moves.
    """
    def keep(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
        clean = np.ones(batch.num_rows, dtype=bool)
        clean[[row for row, *_ in found]] = False
        return batch.filter(pa.array(clean))

    whole = df.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    for shared in _item_parts(benchmark, item_key, item_text):
        whole = whole.mapInArrow(_searcher(shared, keep), whole.schema)
    return whole.select("row.*")


def _item_parts(benchmark: DataFrame, item_key: str, item_text: str) -> Iterator[Broadcast]:
    """The benchmark's items, indexed and broadcast in parts of bounded size."""
    items = benchmark.where(F.col(item_text).isNotNull()).select(item_key, item_text)
    parts = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64(item_text), F.lit(parts)) == part).collect()
        groups = {n: tuple(g) for n, g in index_items([tuple(r) for r in own]).items()}
        yield benchmark.sparkSession.sparkContext.broadcast(groups)


def _searcher(shared: Broadcast, result: Callable[[pa.RecordBatch, list[tuple]], pa.RecordBatch]):
    """A function for Arrow batches whose last column is the text; ``result`` turns what was found into rows."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = {n: ItemGroup(*g) for n, g in shared.value.items()}
        for batch in batches:
            yield result(batch, find_passages(groups, batch.column(1).to_pylist()))
    return search


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the benchmark found in the documents."""
    return contaminated_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                                 read_table(spark, folder, "benchmark"))
