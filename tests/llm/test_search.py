import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from salesops.llm import fingerprints, licenses, topk
from salesops.llm import text as T
from tests.llm.conftest import documents


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 50)
    rng = np.random.default_rng(1)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(rng.normal(0, 0.2, (180, 8)).astype(np.float32))]
    rows += [(k, rows[3][1]) for k in range(180, 240)]  # ties
    odd = [(300, None), (301, [1.0, None] * 4), (302, [math.nan] * 8), (303, [math.inf] * 8), (304, []), (305, [0.5, 0.5])]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    asked = [0, 3, 50, 185]
    got = topk.nearest(vectors(spark, rows + odd), vectors(spark, [r for r in rows + odd if r[0] in (*asked, 300, 302, 305)])).collect()
    want = []
    for q in asked:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == want


def test_search_stops_early_and_stays_exact():
    values = np.zeros((2000, 4))
    values[:6, 0] = [100, 90, 80, 70, 60, 50]
    values[:, 1] = np.arange(2000) % 3
    found = list(topk.search(np.array([9999]), np.array([[10.0, 1, 0, 0]]), np.arange(2000), values, 3))
    assert [x[1:] for x in found] == [(0, 1000), (1, 901), (2, 802)]
    big = np.full((3, 2), 2.0 ** 40)
    assert next(topk.search(np.array([9]), big[:1], np.arange(3), big, 1))[1:] == (0, 1 << 81)


def test_search_leaves_out_what_other_blocks_beat():
    rng = np.random.default_rng(2)
    values, queries, best = np.floor(rng.normal(0, 40, (900, 6))), np.floor(rng.normal(0, 40, (20, 6))), np.full((20, 4), -np.inf)
    ids, asked, found = np.arange(900), np.arange(5000, 5020), []
    for at in range(0, 900, 100):
        found += topk.search(asked, queries, ids[at:at + 100], values[at:at + 100], 4, best)
    for q, scores in zip(asked.tolist(), (queries @ values.T).tolist(), strict=True):
        want = sorted((-s, i) for i, s in enumerate(scores))[:4]
        assert sorted((-s, i) for of, i, s in found if of == q)[:4] == want
    assert len(found) < 20 * 4 * 9 / 2
    assert not list(topk.search(asked, queries, ids[:9], np.zeros((9, 6)), 4, best))


def test_few_or_no_vectors(spark):
    two = vectors(spark, [(1, [1.0]), (2, [2.0])])
    assert [tuple(r) for r in topk.nearest(two, two.where("vec_id = 1")).collect()] == [(1, 1, 2, 256 * 512)]
    assert topk.nearest(two.limit(0), two.limit(0)).count() == 0


def test_notices_with_spans(spark, odd_documents, no_documents):
    text = "é intro. LICENSED under the  Apache License,\nVersion 2.0. More; released under the MIT open License here."
    rows = [(1, text, "s"), (2, "The license of the version was released.", "s"), (3, text, "s")]
    got = {(r.doc_id, r.license): r for r in licenses.find_notices(documents(spark, rows)).collect()}
    assert sorted(got) == [(1, "Apache-2.0"), (1, "MIT"), (3, "Apache-2.0"), (3, "MIT")]
    one, other = got[1, "Apache-2.0"], got[1, "MIT"]
    assert one.coverage == 1 and text[one.start:one.end] == "LICENSED under the  Apache License,\nVersion 2.0"
    assert other.coverage == 1 and text[other.start:other.end] == "released under the MIT open License"
    assert licenses.find_notices(odd_documents).count() == licenses.find_notices(no_documents).count() == 0


GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
       "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
       "conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
       "the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of "
       "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n{}"
       "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"")


@pytest.mark.parametrize(("text", "names"), [
    (GNU.format("General Public License", 2), ["GPL-2.0"]),
    (GNU.format("General Public License", 3), ["GPL-3.0"]),
    (GNU.format("Lesser General Public License", "2.1"), ["LGPL-2.1"]),
    (GNU.format("Affero General Public License", 3), ["AGPL-3.0"]),
    (BSD.format(""), ["BSD-2-Clause"]),
    (BSD.format("3. Neither the name of Some Company nor the names of its contributors may be used to endorse or promote products "
                "derived from this software without specific prior written permission.\n"), ["BSD-3-Clause"]),
    ("Licensed under CC BY 3.0", ["CC-BY-3.0"]),
    ("This text is licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.  If a copy of the MPL was not distributed "
     "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
     "that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which "
     "accompanies this distribution", ["EPL-1.0"]),
    ("To the extent possible under law, the authors have waived all copyright and related or neighboring rights to this work.",
     ["CC0-1.0"]),
    ("// SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR MIT\nint x;", ["GPL-2.0-only", "MIT"]),
    ("Released under the new License of the town.", []),
])
def test_licenses_are_told_apart(text, names):
    index = licenses.Index(licenses.NOTICES)
    assert sorted(x[1] for t in T.slices(pa.array([text])) for x in index.matches(t)) == names


def test_fingerprints_of_neighbours(spark, odd_rows, odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE", 3)
    texts = [t or "" for _, t, _ in sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]
    want = sorted((len(a), hashlib.sha256((a[:len(a) - len(a) // 2] + b[:len(a) // 2]).encode()).hexdigest())
                  for a, b in zip(texts, texts[1:] + texts[:1], strict=True))
    got = fingerprints.compare_with_edits(odd_documents).collect()
    assert sorted((r.n_chars, r.edited_sha256) for r in got) == want
    equal = [r for r in got if r.doc_id in (3, 5)]
    assert len({r.fingerprint for r in equal}) == 1 and any(r.near_next == 1 for r in equal)
    assert fingerprints.compare_with_edits(no_documents).count() == 0


def test_likeness_follows_the_shared_part():
    rng = np.random.default_rng(2)
    one, two = (" ".join(rng.choice(["the", "of", *(f"{p}{k}" for k in range(500))], 800)) for p in "xy")
    a, b, c = fingerprints._spots_of([one, two, fingerprints.edited(one, two)])
    assert fingerprints.likeness(a, b) == 0 and 0.2 < fingerprints.likeness(a, c) < 0.5
    assert fingerprints.likeness(a[:10], a, least=0.9) == 0
    assert fingerprints.likeness(fingerprints.from_text(fingerprints.to_text(a)), a) == pytest.approx(1)


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_alike_equals_brute_force(spark, odd_rows, no_documents, monkeypatch, least):
    monkeypatch.setattr(fingerprints, "BLOCK", 7)
    rng = np.random.default_rng(3)
    words = np.array(["the", "of", "and", *(f"w{k}" for k in range(300))])
    rows = list(odd_rows)
    for _ in range(12):
        base = list(rng.choice(words, int(rng.integers(5, 150)), p=[0.15] * 3 + [0.55 / 300] * 300))
        for edits in rng.integers(0, 12, 8).tolist():
            copy = list(base)
            for at in rng.integers(0, len(copy), edits).tolist():
                copy[at] = f"x{rng.integers(50)}"
            rows.append((100 + len(rows), " ".join(copy[:len(copy) - edits % 3]), "s"))
    sets = [fingerprints._spots_of([t or ""])[0] for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if both and both >= least * (len(sets[i]) + len(sets[j]) - both) - 1e-9 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [r[0] for r in rows]
    least_id = {g: min((i for i, h in zip(ids, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = sorted((i is not None, i or 0, len(s), least_id[g] or 0) for i, s, g in zip(ids, sets, group, strict=True))
    got = fingerprints.alike(documents(spark, rows), least).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.n_spots, r.component_id or 0) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(set(group)) < len(rows) - 10
    assert fingerprints.alike(no_documents).count() == 0
