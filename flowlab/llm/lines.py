"""Remove passages that repeat earlier text: winnowed fingerprints over line hashes."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowlab.llm.common import as_strings, free_names, stored

_UNIT = re.compile(r"[^.!?\n]+[.!?]*\s*|[.!?\n]+\s*")
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(max(n - 1, 0), base, np.uint64)], dtype=np.uint64)[:n]


def split_lines(text: str) -> list[str]:
    """The lines of a text, cut after each sentence too; joined they are the text again."""
    return _UNIT.findall(text)


def _runs(ends: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    """For each start, the end of the shortest run of lines with ``words`` words; past the last line if none."""
    return np.searchsorted(ends, starts + words) + 1


def _spans(sizes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(first line, line after the last) of every window over lines with so many words each, in order.

    A window is a run of whole lines with ``words`` words that is the shortest
    from its first line or the shortest up to its last one. So the windows within
    any longer run cover it to both its ends.
    """
    ends, n = np.cumsum(sizes, dtype=np.int64), len(sizes)
    wide = _runs(ends, np.r_[0, ends[:-1]], words)
    first = np.flatnonzero((wide <= n) & (sizes > 0))
    # Up to where the next line's window ends, this line's is the shortest.
    count = np.diff(np.r_[wide[first], n + 1]).clip(min=1)
    return np.repeat(first, count), np.repeat(wide[first] - np.cumsum(count) + count, count) + np.arange(count.sum())


def windows(text: str, window_words: int = 50, gram_words: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, window hash) of every window with ``window_words`` words, in the order of ``_spans``.

    A window's fingerprint is the least hash among the short runs of
    ``gram_words`` words within it, so equal windows have equal fingerprints
    wherever they stand, and neighbouring windows mostly share theirs.
    """
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    lines = [x.split() for x in split_lines(text)]
    sizes = np.array([len(x) for x in lines], np.int64)
    ends = np.cumsum(sizes)
    if not len(ends) or ends[-1] < window_words:
        return none
    n = len(lines)
    hashes = np.array([xxh64_intdigest(" ".join(x)) if x else 0 for x in lines], np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * _powers(_BASE, n), dtype=np.uint64)]
    back, starts = _powers(_BACK, n), np.r_[0, ends[:-1]]
    short = _runs(ends, starts, gram_words)
    first, to = _spans(sizes, window_words)

    def of(at: np.ndarray, to: np.ndarray) -> np.ndarray:
        x = (sums[to] - sums[at]) * back[at]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    grams = np.full(n, np.iinfo(np.uint64).max)
    fits = np.flatnonzero(short <= n)
    grams[fits] = of(fits, short[fits])
    last = np.searchsorted(short, to, side="right")  # the first line whose short run leaves the window
    least = grams[first]
    for k in range(1, int((last - first).max(initial=0))):
        inside = first + k < last
        least[inside] = np.minimum(least[inside], grams[first[inside] + k])
    return least, of(first, to)


def fingerprint_column(text: Column, window_words: int = 50) -> Column:
    """array<struct<mark, number, windows>>: each selected fingerprint once, with all windows in a row that select it.

    ``number`` is the first of these windows, counted from the start of the text.
    """
    @F.arrow_udf("array<struct<mark:long,number:int,windows:array<long>>>")
    def marks(texts: pa.Array) -> pa.Array:
        found = [windows(t, window_words) for t in as_strings(texts)]
        offsets = np.cumsum([0, *(len(x[0]) for x in found)])
        mark, window = (np.concatenate([x[k] for x in found]) for k in range(2))
        new = np.ones(len(mark) + 1, bool)
        new[1:-1] = mark[1:] != mark[:-1]
        new[offsets] = True
        heads = np.flatnonzero(new)
        of_text = np.searchsorted(offsets, heads[:-1], side="right") - 1
        of_mark = pa.ListArray.from_arrays(pa.array(heads, pa.int32()), pa.array(window.view(np.int64)))
        rows = pa.StructArray.from_arrays(
            [pa.array(mark[heads[:-1]].view(np.int64)), pa.array((heads[:-1] - offsets[of_text]).astype(np.int32)), of_mark],
            ["mark", "number", "windows"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(heads, offsets), pa.int32()), rows)

    return marks(text)


def cut_runs(text: str, numbers: list[int], window_words: int) -> str:
    """``text`` without the lines that the windows with these numbers cover."""
    lines = split_lines(text)
    first, to = _spans(np.array([len(x.split()) for x in lines], np.int64), window_words)
    change = np.zeros(len(lines) + 1, np.int64)
    np.add.at(change, first[numbers], 1)
    np.add.at(change, to[numbers], -1)
    return "".join(x for x, covered in zip(lines, np.cumsum(change)) if not covered).strip()


def repeated_windows(docs: DataFrame, id_column: str, text_column: str, window_words: int = 50) -> DataFrame:
    """(doc_id, number) of every window whose text stands earlier, by doc_id and number.

    First the positions of each fingerprint are joined: only where it stands
    twice do its windows go on. Then matches are extended in both directions:
    each fingerprint brings the windows on either side of it, and of these the
    ones that stand twice are repeats. Both lists of what repeats are stored
    before the join that uses them, so that Spark can split a join on a passage
    that very many documents share. Windows count as equal if both the window
    hash and the fingerprint are, 128 bits in all, so that no two of the many
    windows of a large corpus are taken for each other by chance.
    """
    marks = stored(docs.select(F.col(id_column).alias("doc_id"), F.explode(
        fingerprint_column(F.col(text_column), window_words)).alias("x")).select("doc_id", "x.*"))
    place = F.struct("doc_id", "number")
    loops = F.size(F.array_distinct("windows")) < F.size("windows")  # text that repeats right behind itself
    common = stored(marks.groupBy("mark").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max(loops).alias("loops"))
                    .where("a != b or loops").select("mark"))
    near = marks.join(common, "mark", "left_semi").select(
        "doc_id", "mark", F.col("number").alias("start"), F.posexplode("windows").alias("k", "window")).select(
        "doc_id", "mark", "window", (F.col("start") + F.col("k")).alias("number"))
    first = stored(near.groupBy("mark", "window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first != last").select("mark", "window", "first"))
    return near.join(first, ["mark", "window"]).where(place != F.col("first")).select("doc_id", "number")


def drop_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 window_words: int = 50) -> DataFrame:
    """``docs`` with later repeats cut from the texts, and ``cut_lines``, how many windows repeated.

    Runs of whole lines (cut at sentence ends too) with ``window_words`` words
    or more that stand verbatim, but for white space, in a smaller doc_id or
    earlier in the same text are removed; the first stays. All other texts are
    left exactly as they are, null and empty ones too. A text that is a repeat
    as a whole becomes empty; its row stays. Rows with a null id are left alone
    and are no source of repeats. Rows that share an id are cut alike.
    """
    docs = docs.drop("cut_lines")
    own_id, numbers = free_names(docs, "own_id", "numbers")
    known = docs.where(F.col(id_column).isNotNull())
    hits = repeated_windows(known, id_column, text_column, window_words).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("number"))).toDF(own_id, numbers)

    @F.arrow_udf("string")
    def cut(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array([t if t is None or not at else cut_runs(t, at, window_words)
                         for t, at in zip(texts.to_pylist(), numbers.to_pylist())], pa.string())

    joined = docs.join(hits, F.col(id_column) == F.col(own_id), "left")
    return joined.withColumn(text_column, cut(F.col(text_column), F.col(numbers))).select(
        *docs.columns, F.coalesce(F.size(numbers), F.lit(0)).alias("cut_lines"))
