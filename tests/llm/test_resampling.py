import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from salesops.llm import resampling
from tests.llm.conftest import documents


def brute_force(rows, target, longest=1, percent=10, size=10_000):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % size for x in runs]

    have = [buckets(t) for _, t, _ in rows]
    s, t = Counter(b for _, x in have for b in x), Counter(b for x in target for b in buckets(x)[1])
    total, wanted = s.total(), t.total()
    out = []
    for (doc_id, _, _), (words, found) in zip(rows, have, strict=True):
        gains = [math.floor(1000 * math.log((t[b] + 1) * (total + size) / ((s[b] + 1) * (wanted + size)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None, words])
    fit = sorted((r for r in out if r[5] >= 20 and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_brute_force(spark, odd_rows, odd_documents, longest):
    target = ["The word3 of item3, été déjà", None, "", "other THING5"]
    got = resampling.resample(odd_documents, documents(spark, [(k, t, "x") for k, t in enumerate(target)]), 50, longest=longest)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(odd_rows, target, longest, 50)


def test_ranks_over_many_runs(spark, monkeypatch):
    # A third of the rows are equal in everything but their place.
    monkeypatch.setattr(resampling, "RUN", 100)
    monkeypatch.setattr(resampling, "SEGMENTS", 16)
    rows = [(k * 7919 % 50, k % 900, k, 1, 2) if k % 3 else (49, 5, k, 1, 2) for k in range(3000)]
    table = spark.createDataFrame(rows, "score long, doc_id long, place long, n_features long, weight long").repartition(7)
    got = resampling.ranked(table, len(rows), 2000).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert [r.place for r in sorted(got, key=lambda r: r.rank or 9999)[:2000]] == [r[2] for r in want[:2000]]
    assert sum(r.rank is None for r in got) == 1000


def test_checksums_of_long_and_short_words():
    data = np.frombuffer(("ab " + "x" * 100 + " é").encode(), np.uint8)
    start, end = np.array([0, 3, 104, 2, 3]), np.array([2, 103, 106, 2, 35])
    got = resampling.checksums(data, start, end, np.full(5, 77, np.uint32))
    assert got.tolist() == [zlib.crc32(data[a:b], 77) for a, b in zip(start, end, strict=True)]


def test_no_documents(no_documents, odd_documents):
    assert resampling.resample(no_documents, odd_documents).count() == 0
    assert resampling.resample(odd_documents, no_documents).count() == odd_documents.count()
