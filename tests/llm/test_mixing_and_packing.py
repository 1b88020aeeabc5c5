import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesops.llm import mixing, packing
from tests.llm.conftest import documents


def targets(sizes, share=1.5):
    """Brute force: deal out by weight, cap, and deal out what is left until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    got, open_, left = {}, set(order), share * sum(sizes.values())
    while open_:
        each = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if each[s] > 2 * sizes[s]}
        got |= {s: 2.0 * sizes[s] for s in full} if full else each
        open_ -= full or open_
        left = share * sum(sizes.values()) - sum(got.values())
    return got


def test_mix_meets_its_targets(spark):
    rows = [(k, "w " * (1 + k * 37 % 90), ["a", "a", "a", "b", "c", None][k % 6]) for k in range(300)] + [(999, "", "a"), (998, None, "zz")]
    got = mixing.mix(documents(spark, rows)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    want = targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for source, target in want.items():
        assert abs(taken[source] - target) <= 0.01 * target + 20
    again = mixing.mix(documents(spark, rows[::-1]).repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_small_sources_get_their_whole_target(spark):
    rows = [(k, "w " * 400, "large") for k in range(200)] + [(1000 + k, "w " * (1 + k % 9), f"small{k:02}") for k in range(60)]
    got = mixing.mix(documents(spark, rows)).collect()
    taken = {r.doc_id: r.taken for r in got if r.source != "large"}
    assert taken == {i: 2 * len(t.split()) for i, t, s in rows if s != "large"}
    large = [r for r in got if r.source == "large"]
    assert abs(sum(r.taken for r in large) - large[0].target) <= 0.5
    assert all(len(r.slots) == -(-r.taken // r.size) for r in got)


def test_the_schedule_keeps_every_source_near_its_share_all_along(spark):
    rows = [(k, "w " * (20 + k % 60), "ab"[k % 5 == 0] if k % 3 else "c") for k in range(4000)]
    got = mixing.mix(documents(spark, rows)).collect()
    taken = sorted((slot, r.source, r.size) for r in got for slot in r.slots)
    total, so_far = sum(n for *_, n in taken), defaultdict(int)
    shares = {r.source: r.target for r in got}
    shares = {s: t / sum(shares.values()) for s, t in shares.items()}
    assert max(len(r.slots) for r in got) == 2 and len({slot for slot, *_ in taken}) > 500
    for n, (_, source, size) in enumerate(taken):
        so_far[source] += size
        if n % 500 == 499:
            done = sum(so_far.values())
            assert all(abs(so_far[s] - share * done) < 0.02 * total for s, share in shares.items())


def test_sizes_of_odd_rows(odd_documents, odd_rows, no_documents):
    got = mixing.mix(odd_documents).collect()
    assert sorted(r.size for r in got) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _ in odd_rows)
    assert mixing.mix(no_documents).count() == 0


def check_packed(rows, pieces):
    """Every document comes back whole from its pieces, and sequences have no gaps."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for _, t, _ in rows)
    sequences, documents_ = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        documents_[p.doc_id].append((p.start, p.ids))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0
    assert sorted(b"".join(x for _, x in sorted(d)) for d in documents_.values()) == want


def test_packing_round_trip(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(packing, "PART_TOKENS", 20_000)
    rows = [r for k, r in enumerate(odd_rows) if k != 2] + [(50, "An <|endoftext|> in a text.", "a")]
    check_packed(rows, packing.pack(documents(spark, rows)).collect())


def test_repeated_rows_are_packed_as_often(spark, no_documents):
    pieces = packing.pack(documents(spark, [(1, "Twice here.", "a")] * 2)).collect()
    assert sum(p.length for p in pieces) == 2 * pieces[0].doc_tokens
    assert packing.pack(no_documents).count() == 0


def test_windows_keep_the_sources_shares():
    queues = {"a": [(k, 100) for k in range(300)], "b": [(k, 300) for k in range(300, 350)], None: [(400, 15_000)]}
    got = defaultdict(int)
    for doc, _, length, window, _ in packing.rounds(queues, {}, 1000):
        got["a" if doc < 300 else "b" if doc < 350 else None] += length
        if window == 29:
            break
    assert got["a"] == pytest.approx(15_000, abs=1000) and got["b"] == pytest.approx(7_500, abs=1000)
