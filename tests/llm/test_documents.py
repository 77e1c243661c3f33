"""Operators on documents, against brute force, held-out labels and hand-written cases. All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from flowlab.llm import decontaminate, licences, lines, packing, quality, simhash, toxicity

SCHEMA = "doc_id long, text string, label string, score double, fingerprint string"  # names that operators use too


def word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 8)))


def prose(rng: random.Random, n: int) -> str:
    """Sentences of eight words, one on each line."""
    return "\n".join(" ".join(word(rng) for _ in range(8)).capitalize() + "." for _ in range(n // 8))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0.5, "y") for i, t in rows], SCHEMA)


ODD = [(900, None), (901, ""), (902, " \n\t "), (None, "no id at all"), (903, "one"), (903, "one"), (904, "long " * 30000)]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    rows = list(ODD)
    for k in range(12):
        words = prose(rng, 400).split()
        for j in range(5):
            rows.append((10 * k + j, " ".join(words)))
            words[rng.randrange(len(words))] = word(rng)

    def fingerprint(text):
        words = (text or "").lower().split()
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {f: {f} for f in {fingerprint(t) for _, t in rows}}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3 and prints[a] is not prints[b]:
                prints[a] |= prints[b]
                for f in prints[a]:
                    prints[f] = prints[a]
    least = lambda f: min((i for i, t in rows if i is not None and fingerprint(t) in prints[f]), default=None)
    want = sorted(((i, fingerprint(t), least(fingerprint(t))) for i, t in rows), key=str)
    found = simhash.near_duplicates(table(spark, rows)).collect()
    assert sorted(((r[0], r[1] % 2**64, r[2]) for r in found), key=str) == want
    kept = simhash.drop_near_duplicates(table(spark, rows)).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted({x[2] for x in want} - {None})
    assert sum(r["doc_id"] is None for r in kept) == 1
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_trie_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    top = np.uint64(5 << 48)
    values = np.unique(np.concatenate([top | np.uint64(x) ^ (np.uint64(1) << rng.integers(0, 40, 60).astype(np.uint64))
                                       for x in rng.integers(0, 2**40, 20)]))
    def groups(pairs):
        root = list(range(len(values)))
        for a, b in pairs:
            a, b = root[a], root[b]
            root = [min(a, b) if r in (a, b) else r for r in root]
        return root
    every = [(a, b) for a in range(len(values)) for b in range(a) if int(values[a] ^ values[b]).bit_count() <= 3]
    assert groups(simhash.trie_links(values, 3, leaf_pairs=4).tolist()) == groups(every)


def test_later_repeats_are_cut(spark):
    rng = random.Random(2)
    shared, own = prose(rng, 80), [prose(rng, 60) for _ in range(4)]
    rows = [(1, f"{own[0]}\n{shared}"), (2, f"{own[1]}\n{shared}\n{own[2]}"), (3, shared), (4, own[3]),
            (5, prose(rng, 40) + "\n" + shared[:150]), *ODD]
    out = {r["doc_id"]: r["text"] for r in lines.drop_repeats(table(spark, rows)).collect()}
    assert out[1] == rows[0][1] and out[4] == own[3] and out[5] == rows[4][1]
    assert out[2].split() == f"{own[1]} {own[2]}".split()
    assert out[3] == ""
    assert [out[i] for i in (900, 901, 902, None, 903)] == [None, "", " \n\t ", "no id at all", "one"]
    assert lines.drop_repeats(table(spark, [])).count() == 0


def test_repeats_are_cut_to_their_ends(spark):
    rng = random.Random(10)
    def mixed(n):
        return " ".join(" ".join(word(rng) for _ in range(rng.choice((1, 3, 9, 30, 45)))) + "." for _ in range(n))
    texts = [mixed(12) for _ in range(40)]
    own = [(mixed(2), mixed(2)) for _ in texts]
    rows = [(k, t) for k, t in enumerate(texts)] + [(100 + k, t) for k, t in enumerate(texts)]
    rows += [(200 + k, f"{a} {t} {b}") for k, (t, (a, b)) in enumerate(zip(texts, own))]
    out = {r["doc_id"]: r["text"] for r in lines.drop_repeats(table(spark, rows)).collect()}
    assert [out[k] for k in range(40)] == texts
    assert [out[100 + k] for k in range(40)] == [""] * 40
    assert [out[200 + k] for k in range(40)] == [f"{a} {b}" for a, b in own]


def test_text_repeating_within_itself_is_cut(spark):
    rng = random.Random(4)
    part = prose(rng, 64)
    out = lines.drop_repeats(table(spark, [(1, "\n".join([part] * 6)), (2, prose(rng, 64))])).collect()
    assert {r["doc_id"]: len(r["text"].split()) for r in out} == {1: 64, 2: 64}


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(3)
    items = [(k, " ".join(word(rng) for _ in range(rng.randrange(15, 60)))) for k in range(60)]
    rows = []
    for k, text in items:
        words = text.split()
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = word(rng)
        rows.append((k, f"{prose(rng, 80)} {' '.join(words).upper()}, {prose(rng, 40)}"))
    clean = [(100 + k, prose(rng, 200)) for k in range(60)]
    benchmark = spark.createDataFrame([*items, (200, None), (201, ""), (202, "too short")], "item_id long, text string")
    docs = table(spark, rows + clean + ODD)
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(docs, benchmark).collect()}
    assert found <= {(k, k) for k, _ in items} and len(found) >= 0.9 * len(items)
    kept = decontaminate.drop_leaked(docs, benchmark)
    assert kept.count() == docs.count() - len(found) and kept.columns == docs.columns
    assert decontaminate.leaks(docs, benchmark.limit(0)).count() == 0


def test_edits_within_matches_plain_edit_distance():
    rng = random.Random(5)
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]
    for _ in range(30):
        a, b = [rng.randrange(3) for _ in range(5)], [rng.randrange(3) for _ in range(9)]
        want = min(distance(a, b[i:j]) for i in range(10) for j in range(i, 10))
        assert decontaminate.edits_within(np.array(a), np.array(b))[0] == want


def _labelled(spark, rng, column, make):
    docs = [(k, make(k % 4 == 0)) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in docs] + [(None, 1), (5000, None)], f"doc_id long, {column} int")
    return table(spark, docs + ODD), labels, [k for k, _ in docs if zlib.crc32(str(k).encode()) % 5 == 0]


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(6)
    insults = ["zzfool", "zzpest", "zzrat"]
    make = lambda toxic: prose(rng, 120) + (" " + rng.choice(insults) + " " + word(rng) if toxic else "")
    docs, labels, held = _labelled(spark, rng, "toxic", make)
    model = toxicity.fit_toxicity(docs, labels)
    out = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_column(docs["text"], model)).collect()}
    assert np.mean([(out[k] >= 0.5) == (k % 4 == 0) for k in held]) > 0.95
    assert all(0 <= s <= 1 for s in out.values())
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert none.score("anything", {}) < 0.5


def test_quality_of_held_out_documents(spark):
    rng = random.Random(7)
    make = lambda good: prose(rng, 200) if good else " ".join(f"{word(rng).upper()}!! 77" for _ in range(100))
    docs, labels, held = _labelled(spark, rng, "quality", make)
    model = quality.fit_quality(docs, labels)
    out = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_column(docs["text"], model)).collect()}
    assert np.mean([(out[k] >= 0.5) == (k % 4 == 0) for k in held]) > 0.95
    assert all(0 <= s <= 1 for s in out.values())
    assert quality.fit_quality(docs.limit(0), labels).score([quality.passages("")])[0] > 0.5


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(8)
    rows = [(k, prose(rng, rng.randrange(8, 900)) + " It's 3.5%, Éa İx naïve-été!") for k in range(60)] + ODD
    found = packing.pack(table(spark, rows), path, capacity=512, rows_per_rank=7).collect()
    plain, want = Tokenizer.from_file(path), []
    for i, text in rows:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(i, k, s, len(ids[s:s + 512]), zlib.crc32(ids[s:s + 512].tobytes())) for k, s in enumerate(range(0, len(ids), 512))]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in found)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    total = sum(x[3] for x in want)
    assert len(sequences) <= 1.05 * total / 512 + 1
    assert packing.pack(table(spark, []), path).count() == 0


TITLES = [
    ("MIT License", "mit"), ("The MIT License (MIT)", "mit"), ("License: MIT", "mit"), ("Apache License 2.0", "apache"),
    ("SPDX-License-Identifier: Apache-2.0", "apache"), ("GNU General Public License v3.0", "gpl"), ("Licensed under the GPL", "gpl"),
    ("Distributed under the EUPL v1.2.", "unknown"), ("This file is subject to CDDL 1.0 terms.", "unknown"),
    ("The pupils need permission to leave the room.", None), ("It and this.", None)]


@pytest.fixture(scope="module")
def licence_rows(spark):
    rng = random.Random(9)
    rows = [(k, prose(rng, 60)) for k in range(80)]
    rows += [(100, prose(rng, 20) + "\nReleased under the MIT License.\n" + prose(rng, 20)),
             (101, "Licensed under the Apache License, Version 2.0."), (102, "Licensed under CC BY-NC 4.0."),
             (103, "You need a driving licence " + prose(rng, 20).replace("\n", " ")),
             (104, prose(rng, 20) + "\nAvailable under CC BY 4.0"), (105, "GPLv3 or later"), (106, "Dual MIT/Apache-2.0"),
             (107, 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
                   "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."),
             (108, "Es gilt eine eigene Lizenz " + prose(rng, 20).replace("\n", " ")), (109, "CC BY 4.0"), *ODD,
             *((200 + k, text) for k, (text, _) in enumerate(TITLES))]
    docs = table(spark, rows)
    return licences.licence_paragraphs(docs, licences.fit_licences(docs)).collect()


def test_licence_families(licence_rows):
    # A driving licence is none for a text; a licence that isn't named is unknown.
    found = {(r["doc_id"], r["paragraph"]): r["family"] for r in licence_rows if r["doc_id"] is None or r["doc_id"] < 200}
    assert found == {(100, 2): "mit", (101, 0): "apache", (102, 0): "cc-by-nc", (104, 2): "cc-by", (105, 0): "gpl", (106, 0): "mit-or-apache", (107, 0): "mit", (108, 0): "unknown", (109, 0): "cc-by"}


def test_licence_titles(licence_rows):
    found = {r["doc_id"]: r["family"] for r in licence_rows if r["doc_id"] is not None and r["doc_id"] >= 200 and r["doc_id"] < 900}
    assert found == {200 + k: family for k, (_, family) in enumerate(TITLES) if family}


def test_leaks_match_brute_force(spark):
    """Every pair of text and item against the plain edit distance to any stretch of the text."""
    rng = random.Random(12)
    items = [(k, prose(rng, n).split()) for k, n in enumerate([8, 16, 24, 40, 8, 16])]
    short = [(20, ["Baa", "cab?"]), (21, ["dab"]), (22, ["a", "b", "c", "d", "e"]), (23, ["?"])]
    rows = []
    for k in range(60):
        words = prose(rng, 64).split()
        own = list(items[k % 6][1])
        for _ in range(rng.randrange(8)):
            own[rng.randrange(len(own))] = word(rng)
        rows.append((k, " ".join(words[:30] + (own if k % 3 else []) + words[30:] + (["baa", "(cab)"] if k % 7 == 0 else []))))
    rows += [(70, "dab"), (71, "a b c d"), (72, "x a, b! c d e"), (73, "dabs"), *ODD]
    plain = lambda t: "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()

    def edits(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        return min(row)

    known = [(i, plain(" ".join(w))) for i, w in items + short]
    want = {(d, i) for d, t in rows for i, w in known if w and edits(w, plain(t)) <= (len(w) // 5 if len(w) > 5 else 0)}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items + short], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(table(spark, rows), benchmark).collect()}
    assert found <= want and len(found) >= 0.9 * len(want)
    assert {x for x in found if x[1] >= 20} == {x for x in want if x[1] >= 20} and {(70, 21), (72, 22), (0, 20)} <= found
    kept = {r["doc_id"] for r in decontaminate.drop_leaked(table(spark, rows), benchmark).collect()}
    assert {70, 71, 72, 73} <= kept  # short items drop nothing


def test_line_dedup_keeps_columns_of_any_name(spark):
    text = prose(random.Random(13), 80)
    rows = [(k, text, 1, 2, 3, 4) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, _windows int, own_id int, numbers int")
    out = lines.drop_repeats(docs)
    assert out.columns == [*docs.columns, "cut_lines"]
    assert sorted(tuple(r)[:6] for r in out.collect()) == [(0, text, 1, 2, 3, 4), (1, "", 1, 2, 3, 4)]
