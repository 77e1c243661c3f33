"""Pack tokenised documents into as few fixed-length sequences as best fit can."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from functools import cache
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlab.llm.common import as_strings, saved

CACHED_WORDS = 900_000  # per Python worker; beyond it the cache starts anew
_words: dict[tuple[str, str], bytes] = {}
_MARKS = punctuation.replace("'", "")


@cache
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


@cache
def _ends_word(path: str) -> np.ndarray:
    """For each token id, whether the token ends a word."""
    names = _tokenizer(path).get_vocab()
    out = np.zeros(max(names.values()) + 1, bool)
    out[[k for name, k in names.items() if name.endswith("</w>")]] = True
    return out


def _encode(path: str, parts: list[str]) -> dict[str, bytes]:
    """Ids of each distinct part; parts of letters only are encoded as one text and cut where words end."""
    letters, found = [p for p in parts if p.isalpha()], {}
    ids = np.array(_tokenizer(path).encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
    ends = np.flatnonzero(_ends_word(path)[ids]) + 1
    if len(ends) == len(letters):  # else some letter became several words
        data, at = ids.tobytes(), [0, *(ends * 4).tolist()]
        found = {p: data[a:b] for p, a, b in zip(letters, at, at[1:])}
    rest = [p for p in parts if p not in found]
    for p, x in zip(rest, _tokenizer(path).encode_batch_fast(rest, add_special_tokens=False)):
        found[p] = np.array(x.ids, "<u4").tobytes()
    return found


def token_ids(texts: list[str], path: str, known: dict[str, bytes]) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers.

    For a tokenizer that drops white space, the ids of a text are those of its
    words in a row, so each distinct word is encoded once and kept in ``known``.
    New words are looked up without their trailing punctuation marks first.
    """
    split = [t.replace("\n", " ").split(" ") for t in texts]
    parts = {}
    for w in set().union(*split).difference(known):
        stem = w.rstrip(_MARKS)
        parts[w] = (stem, w[len(stem):]) if stem.isalpha() and len(stem) < len(w) else (w, "")
    if parts:
        known.update(_encode(path, list({p for x in parts.values() for p in x if p and p not in known})))
        known[""] = b""
        known.update((w, known[a] + known[b]) for w, (a, b) in parts.items() if b)
    return [b"".join(map(known.__getitem__, words)) for words in split]


def pieces_column(text: Column, tokenizer_path: str, capacity: int, end_id: int) -> Column:
    """array<struct<length, ids_crc32>>: the token pieces of each text, ``end_id`` after its last token."""
    end, width = int(end_id).to_bytes(4, "little"), 4 * capacity

    @F.arrow_udf("array<struct<length:long,ids_crc32:long>>")
    def pieces(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("length", pa.int64()), ("ids_crc32", pa.int64())]))
        out, batch = [], as_strings(texts)
        for k in range(0, len(batch), 100):
            if len(_words) > CACHED_WORDS:
                _words.clear()
            for ids in token_ids(batch[k:k + 100], tokenizer_path, _words):
                ids += end
                cut = [ids[x:x + width] for x in range(0, len(ids), width)]
                out.append([{"length": len(x) // 4, "ids_crc32": crc32(x)} for x in cut])
        return pa.array(out, kind)

    return pieces(text)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Match size classes with gap classes: (size, first rank, end rank, first sequence, offset).

    Sizes go from large to small. All pieces of one size look for their
    successor, the smallest gap that takes them; the k-th piece gets the k-th
    sequence with that gap, and the gaps shrink. Only if no gap is wide enough
    do new sequences open. The work depends on the capacity, not on how many
    pieces there are.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []
    placed, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(order, gap)
            gaps[gap].append((first, n))

    for size in sorted(counts, reverse=True):
        rank, end = 0, counts[size]
        while rank < end:
            at = bisect_left(order, size)
            if at < len(order):
                gap = order[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], order[at]
            else:
                gap, first = capacity, opened
                n = -(-(end - rank) // (capacity // size))
                opened += n
            each = gap // size  # a sequence that took one piece is the tightest for the next of the same size
            full = min(n, (end - rank) // each)
            for k in range(each if full else 0):
                placed.append((size, rank, rank + full, first, capacity - gap + k * size))
                rank += full
            leave(gap - each * size, first, full)
            rest = min(end - rank, each - 1) if full < n else 0
            for k in range(rest):
                placed.append((size, rank, rank + 1, first + full, capacity - gap + k * size))
                rank += 1
            if full < n:
                leave(gap - rest * size, first + full, 1)
                leave(gap, first + full + 1, n - full - 1)
    return placed


def pack(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
         capacity: int = 2048, end_id: int = 0, rows_per_rank: int = 1000) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): where each piece of text goes.

    A document is its token ids and ``end_id``; only longer ones than
    ``capacity`` are cut. Null and empty texts are one token long. Repeated rows
    and null ids are packed like any others. No token leaves the task that made
    it: rows carry lengths and checksums.

    Pieces are sorted into size classes and ranked in each. Ranks come from
    parts of a class, so that no size, however frequent, is sorted in one task.
    What the driver matches is one count for each size, ``capacity`` at most.
    """
    cut = docs.select(F.col(id_column).alias("doc_id"), F.posexplode(
        pieces_column(F.col(text_column), tokenizer_path, capacity, end_id)).alias("piece", "x"))
    pieces = saved(cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "x.*"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    # One row for each size, as many as the capacity at most.
    parts = F.broadcast(docs.sparkSession.createDataFrame(
        [(size, 1 + n // rows_per_rank) for size, n in counts.items()], "length long, parts long"))
    pieces = pieces.join(parts, "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.col("parts"))).drop("parts")
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(order)).join(sizes, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before") - 1).drop("before", "part")
    # One row for each match of classes; a few for each size, so they fit every task.
    matches = F.broadcast(docs.sparkSession.createDataFrame(
        best_fit(counts, capacity), "size long, low long, high long, first long, offset long"))
    return ranked.join(matches, (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("low"))
                       & (F.col("rank") < F.col("high"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")
