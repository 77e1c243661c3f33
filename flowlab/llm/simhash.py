"""Near-duplicate documents by SimHash: fingerprints joined through binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowlab.llm.common import as_bytes, saved
from flowlab.llm.graph import components

SEED = 42
BLOCKS = 4  # of 16 bits: three differing bits leave at least one block equal
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of the lower-cased word shingles (repeats count); 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if size > 1 else words
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    # Eight bits of each hash are counted at once, in the eight bytes of a word; 255 hashes fill a byte.
    sums = np.add.reduceat((hashes >> _SHIFTS) & _LOW_BITS, np.arange(0, n, 255), axis=1)
    counts = sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return int(np.packbits(counts.T.ravel() * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed long; null counts as empty."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in as_bytes(texts)], np.uint64).view(np.int64))

    return prints(text)


def _flat(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if (up == parent).all():
            return parent
        parent = up


def trie_links(values: np.ndarray, max_bits: int, leaf_pairs: int = 256, chunk: int = 32768) -> np.ndarray:
    """Index pairs that connect all values linked by at most ``max_bits`` differing bits.

    ``values`` are sorted, distinct and unsigned; a range of them is a node of
    their binary trie. Only values with equal first 16 bits are compared. Pairs
    of nodes go down together, one bit at a time, and add up differing bits; a
    pair over the budget is dropped, and so is one whose values are all
    connected already. A dense group thus costs no pass over all its pairs.
    The result is a spanning forest: at most one pair for each value.
    """
    n = len(values)
    parent, links = np.arange(n), []
    starts = np.flatnonzero(np.r_[True, np.diff(values >> np.uint64(48)) != 0]) if n else np.zeros(0, np.int64)
    ends = np.r_[starts[1:], n].astype(np.int64)
    own = np.flatnonzero(ends - starts > 1)
    lo, hi = starts[own], ends[own]
    stack = [np.stack([lo, hi, lo, hi, np.full(len(own), 47), np.zeros(len(own), np.int64)])] if len(own) else []
    while stack:
        top = stack.pop()
        if top.shape[1] > chunk:
            stack.append(top[:, chunk:])
            top = top[:, :chunk]
        changes = np.r_[0, np.cumsum(np.diff(parent) != 0)]
        a, b, c, d, bit, off = top
        joined = (changes[b - 1] == changes[a]) & (changes[d - 1] == changes[c]) & (parent[a] == parent[c])
        top = top[:, ~joined]
        a, b, c, d, bit, off = top
        small = ((b - a) * (d - c) <= leaf_pairs) | (bit < 0)
        if small.any():
            a1, c1, wide = a[small], c[small], (d - c)[small]
            size = (b - a)[small] * wide
            at = np.repeat(np.arange(len(size)), size)
            k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            i, j = a1[at] + k // wide[at], c1[at] + k % wide[at]
            near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits) & (parent[i] != parent[j])
            i, j = i[near], j[near]
            if len(i):
                _, first = np.unique(np.stack([parent[i], parent[j]]), axis=1, return_index=True)
                for x, y in zip(i[first].tolist(), j[first].tolist()):
                    p, q = x, y
                    while parent[p] != p:
                        p = parent[p]
                    while parent[q] != q:
                        q = parent[q]
                    if p != q:
                        parent[max(p, q)] = min(p, q)
                        links.append((x, y))
                parent = _flat(parent)
        top = top[:, ~small]
        if top.shape[1]:
            a, b, c, d, bit, off = top
            unit = np.uint64(1) << bit.astype(np.uint64)
            cut = lambda x, y: np.clip(np.searchsorted(values, (values[x] & ~(unit | (unit - np.uint64(1)))) | unit), x, y)
            m, w, same = cut(a, b), cut(c, d), (a == c) & (b == d)
            down = np.concatenate([
                np.stack([a, m, w, d, bit - 1, off + 1]),
                np.stack([m, b, c, w, bit - 1, np.where(same, max_bits + 1, off + 1)]),
                np.stack([a, m, c, w, bit - 1, off]),
                np.stack([m, b, w, d, bit - 1, off]),
            ], axis=1)
            stack.append(down[:, (down[5] <= max_bits) & (down[1] > down[0]) & (down[3] > down[2])])
    return np.array(links, np.int64).reshape(-1, 2)


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values near each other.

    Each fingerprint goes to four tries, one for every 16-bit block put first;
    a pair within three bits has an equal block and meets in that block's trie.
    A task reads eight bytes for each distinct fingerprint of its blocks. Copies
    share a fingerprint, and near copies lie within few bits of each other, so a
    large group of either stays a small set here.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be below {BLOCKS}")
    turned = prints.select(F.explode(F.array(*(
        F.struct(F.lit(k).alias("turn"), (F.shiftleft("fingerprint", 16 * k) if k == 0 else F.shiftleft(
            "fingerprint", 16 * k).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - 16 * k))).alias("bits"))
        for k in range(BLOCKS)))).alias("x")).select("x.*")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        for k in range(BLOCKS) if parts else ():
            values = np.unique(np.concatenate([bits[turn == k] for turn, bits in parts]).view(np.uint64))
            pairs = values[trie_links(values, max_bits)]
            if k:
                pairs = (pairs >> np.uint64(16 * k)) | (pairs << np.uint64(64 - 16 * k))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, x].view(np.int64)) for x in (0, 1)], ["a", "b"])

    first = F.shiftrightunsigned("bits", 48)
    return turned.repartition("turn", first).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row for each row of ``docs``.

    Fingerprints with at most ``max_bits`` differing bits are linked, and a
    component holds all documents reachable over links; its id is its smallest
    doc_id. Null and empty texts have fingerprint 0, which links like any other.
    A null doc_id takes part in the links but never names a component, unless it
    is alone. Repeated rows are kept.
    """
    prints = saved(docs.select(F.col(id_column).alias("doc_id"),
                               fingerprint_column(F.col(text_column), shingle_words).alias("fingerprint")))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id.

    Of rows that share this id one stays. Rows with a null id always stay.
    """
    groups = near_duplicates(docs, id_column, text_column, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, docs[id_column] == first["_first"], "left_semi").dropDuplicates([id_column])
    return kept.unionByName(docs.where(F.col(id_column).isNull()))
