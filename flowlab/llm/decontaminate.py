"""Find benchmark items in documents, word edits included."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.llm.common import as_strings

_WORD = re.compile(r"\w+")
MIN_WORDS = 6


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All integers of the ranges [low, high), once each."""
    size = (high - low).clip(min=0)
    return np.unique(np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum()))


def edits_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """(edits, end): the fewest word edits between ``item`` and any stretch of ``text``, and where it ends."""
    along = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, symbol in enumerate(item, 1):
        best = row + 1
        np.minimum(best[1:], row[:-1] + (text != symbol), out=best[1:])
        best[0] = k
        row = np.minimum.accumulate(best - along) + along
    return int(row.min()), int(row.argmin())


class ItemIndex:
    """Benchmark items embedded for a search by edit distance over words.

    A random walk copies a window's words and moves on, or stays, by a random bit
    for each step and word. Two windows a few edits apart soon walk in step
    again, so their copies agree in most places. Each repetition draws a walk and
    ``picks`` places; windows and items that agree there are candidates. Longer
    and shorter items are embedded apart, with places within their own length.
    """

    def __init__(self, items: list[tuple[int, list[str]]], share: float = 0.2, repetitions: int = 40, picks: int = 2,
                 seed: int = 11) -> None:
        self.share = share
        self.items = [(i, w) for i, w in items if len(w) >= MIN_WORDS]
        self.short: dict[int, dict[tuple[str, ...], list[int]]] = {}  # by length and words; these must stand in a text exactly
        for i, w in items:
            if 0 < len(w) < MIN_WORDS:
                self.short.setdefault(len(w), {}).setdefault(tuple(w), []).append(i)
        self.symbols = {w: k for k, w in enumerate(sorted({w for _, x in self.items for w in x}), 1)}
        self.coded = [np.array([self.symbols[w] for w in x], np.int64) for _, x in self.items]
        rng = np.random.default_rng(seed)
        odd = lambda *shape: rng.integers(0, 2**63, shape).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        self.mix, self.hits = odd(3), np.zeros(1 << 20, bool)
        for x in self.coded:
            self.hits[self.grams(x)] = True
        self.classes = []
        left = sorted(range(len(self.coded)), key=lambda k: len(self.coded[k]))
        while left:
            least = len(self.coded[left[0]])
            own = [k for k in left if len(self.coded[k]) <= 1.2 * least]
            left = left[len(own):]
            sizes = [len(self.coded[k]) for k in own]
            # A window within the budget keeps so many of the item's word triples, in so wide a span.
            need = min(n - 2 - 3 * int(share * n) for n in sizes)
            span = max(n + int(share * n) for n in sizes)
            steps = int(1.6 * least)
            packed = np.concatenate([np.r_[self.coded[k], np.zeros(steps, np.int64)] for k in own])
            starts = np.cumsum([0, *(len(self.coded[k]) + steps for k in own)])[:-1]
            tables = []
            for _ in range(repetitions):
                walk, at, mix = odd(steps), np.sort(rng.choice(steps, min(picks, steps), replace=False)), odd(picks)
                keys = self.embed(packed, starts, walk, at, mix)
                order = np.argsort(keys, kind="stable")
                tables.append((walk, at, mix, keys[order], np.array(own)[order]))
            self.classes.append((max(need, 1), span, steps, tables))

    def grams(self, text: np.ndarray) -> np.ndarray:
        x = text.astype(np.uint64)
        return ((x[:-2] * self.mix[0] + x[1:-1] * self.mix[1] + x[2:] * self.mix[2]) >> np.uint64(44)).astype(np.int64)

    @staticmethod
    def embed(text: np.ndarray, starts: np.ndarray, walk: np.ndarray, picks: np.ndarray, mix: np.ndarray) -> np.ndarray:
        """The hashed words that the walk from each start copies at the picked steps."""
        at, keys = starts.copy(), np.zeros(len(starts), np.uint64)
        places = dict(zip(picks.tolist(), mix))
        for step in range(int(picks[-1]) + 1):
            symbol = text[at].astype(np.uint64)
            if step in places:
                keys += (symbol + np.uint64(1)) * places[step]
                keys ^= keys >> np.uint64(29)
            at += ((symbol * walk[step]) >> np.uint64(63)).astype(np.int64)
        return keys

    def search_short(self, text: str) -> list[tuple[int, int, int, int]]:
        """Each item under ``MIN_WORDS`` words whose very words stand in the text, at their first place."""
        words, found = words_of(text) if self.short else [], {}
        for n, items in self.short.items():
            for at, run in enumerate(zip(*(words[k:] for k in range(n)))):
                for i in items.get(run, ()):
                    found.setdefault(i, (i, at, n, 0))
        return list(found.values())

    def search(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """For each text, (item_id, first word, item's words, edits) of each item that stands in it."""
        out = [self.search_short(t) for t in texts]
        if not self.items:
            return out
        blank = np.zeros(max(steps for _, _, steps, _ in self.classes) + 1, np.int64)
        coded = [np.fromiter(map(self.symbols.get, words_of(t), repeat(0)), np.int64) for t in texts]
        ends = np.cumsum([len(x) + len(blank) for x in coded])
        joined = np.concatenate([part for x in coded for part in (x, blank)])
        known = joined > 0
        hits = np.flatnonzero(self.hits[self.grams(joined)] & known[:-2] & known[1:-1] & known[2:])
        pairs: list[np.ndarray] = []
        for need, span, _, tables in self.classes:
            last = hits[need - 1:]
            first = hits[:len(last)]
            dense = last - first < span
            starts = _ranges((last[dense] - span + 1).clip(min=0), first[dense] + 1)
            for walk, picks, mix, keys, items in tables if len(starts) else ():
                own = self.embed(joined, starts, walk, picks, mix)
                low = np.searchsorted(keys, own)
                size = np.searchsorted(keys, own, side="right") - low
                at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
                pairs.append(np.stack([items[at], np.repeat(starts, size)]))
        if not pairs:
            return out
        item, start = np.unique(np.concatenate(pairs, axis=1), axis=1)
        text = np.searchsorted(ends, start, side="right")
        sizes = np.array([len(x) for x in self.coded])
        near = (np.diff(item) == 0) & (np.diff(text) == 0) & (np.diff(start) <= sizes[item[1:]])
        for group in np.split(np.arange(len(item)), np.flatnonzero(~near) + 1):
            k, t, symbols = int(item[group[0]]), int(text[group[0]]), self.coded[item[group[0]]]
            n, offset = len(symbols), int(ends[t]) - len(blank) - len(coded[t])
            low = max(int(start[group[0]]) - offset - n, 0)
            edits, end = edits_within(symbols, coded[t][low:int(start[group[-1]]) - offset + 2 * n])
            if edits <= int(self.share * n) and (not out[t] or out[t][-1][0] != self.items[k][0]):
                out[t].append((self.items[k][0], max(low + end - n, 0), n, edits))
        return out


def leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          share: float = 0.2, items_at_once: int = 5000) -> DataFrame:
    """(doc_id, item_id, first_word, item_words, edits): one row for each item found in a document.

    An item is found if some stretch of the document, in words without case and
    punctuation, is at most ``share`` of the item's words in edits away. Windows
    are embedded wherever enough of any item's word triples stand together,
    which no true match lacks; a candidate is then compared exactly. Items go to
    every task, ``items_at_once`` of them at a time, so a larger benchmark means
    more passes, not more memory. Items under six words must stand in the document
    exactly. Null and empty texts, and items without a word, match nothing. Repeated rows are searched like any others.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text")
    parts = 1 + items.count() // items_at_once
    out = None
    for k in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k) if parts > 1 else items
        index = ItemIndex([(r["item_id"], words_of(r["text"])) for r in own.orderBy("item_id").collect()], share)
        found = rows.select("doc_id", F.explode(_search_column(index)("text")).alias("x")).select("doc_id", "x.*")
        out = found if out is None else out.unionByName(found)
    return out


def _search_column(index: ItemIndex):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("item_words", pa.int32()),
                               ("edits", pa.int32())]))
    names = ("item_id", "first_word", "item_words", "edits")

    @F.arrow_udf("array<struct<item_id:long,first_word:int,item_words:int,edits:int>>")
    def search(texts: pa.Array) -> pa.Array:
        batch = as_strings(texts)
        found = [x for k in range(0, len(batch), 500) for x in index.search(batch[k:k + 500])]
        return pa.array([[dict(zip(names, x)) for x in own] for own in found], kind)

    return search


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", share: float = 0.2,
                least_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all others, null texts too, stay as they are.

    Items of fewer than ``least_words`` words drop no document: so few words in a
    row stand in many texts that never saw the benchmark. ``leaks`` reports them.
    """
    found = leaks(docs.where(F.col("doc_id").isNotNull()), benchmark, text_column=text_column, share=share)
    found = found.where(F.col("item_words") >= least_words)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
