import random
from itertools import combinations

from salesops.llm.components import components
from salesops.llm import minhash
from salesops.llm.minhash import near_duplicates
from tests.llm.conftest import documents


def groups(rows, percent, width=5):
    """Brute force: all pairs of full shingle sets."""
    sets = {}
    for i, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    label = {i: i for i in sets}
    for a, b in combinations(sorted(i for i in sets if i is not None), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def check(spark, rows, percent):
    want = groups(rows, percent)
    got = near_duplicates(documents(spark, rows), percent).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id) == want[r.doc_id]
        assert r.kept == (r.doc_id == r.component_id or r.component_id is None)


def test_groups_equal_brute_force(spark):
    rng, rows = random.Random(3), []
    for base in range(6):
        words = [rng.choice("abcdefghij") + str(rng.randrange(50)) for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(999))
            rows.append((len(rows), " ".join(copy), "s"))
    rng.shuffle(rows)
    check(spark, rows, 80)
    check(spark, rows, 85)


def test_odd_rows(spark, odd_rows):
    check(spark, odd_rows, 80)


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("salesops.llm.minhash.BLOCK_ROWS", 10)
    words = [f"w{k}" for k in range(100)]
    check(spark, [(k, " ".join([*words[:k], "x", *words[k + 1:]]), "s") for k in range(60)], 80)


def test_boilerplate_links_no_pages(spark, monkeypatch):
    """Made-up pages of which 60% are the same words share many bands, but none is a candidate for another."""
    monkeypatch.setattr("salesops.llm.minhash.BAND_ROWS", 50)
    same = " ".join(f"b{k}" for k in range(150))
    rows = [(k, same + " " + " ".join(f"p{k}x{n}" for n in range(100)), "s") for k in range(300)]
    rows += [(300, rows[7][1] + " end", "s")]
    docs = documents(spark, rows).select("doc_id", "text")
    signed = docs.mapInArrow(minhash._signed(5, minhash.band_rows(80)),
                             "doc_id long, n_shingles long, set_id binary, bands array<long>, bits binary")
    assert signed.selectExpr("explode(bands) band").groupBy("band").count().where("count > 5").count() > 0
    linked = {frozenset((bytes(r.a), bytes(r.b))) for r in minhash.candidates(signed, 80).collect()}
    assert len(linked) == 1
    check(spark, rows[:20] + rows[-1:], 80)


def test_no_documents(no_documents):
    assert near_duplicates(no_documents).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {99: 99, 100: 99}
