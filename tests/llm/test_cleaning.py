import random

import numpy as np
import pyarrow as pa
import pytest

from salesops.llm import lines, quality, text
from tests.llm.conftest import documents


def kept(spark, rows):
    return {(r.row.doc_id, r.row.text): r.text for r in lines.cut_repeated_lines(documents(spark, rows)).collect()}


def test_later_passages_go_and_the_first_stays(spark, odd_rows):
    got = kept(spark, odd_rows)
    assert len(got) == len({(i, t) for i, t, _ in odd_rows})
    for i, text, _ in odd_rows:
        assert got[i, text] == ("intro\nend" if i == 10 else text)


def test_merged_and_overlapping_windows(spark):
    five = "a\nb\nc\nd\ne"
    got = kept(spark, [(1, five, "s"), (2, f"x\n{five}\ny", "s"), (3, "a\nb\nq", "s"), (4, "z\nz\nz\nz\nz", "s"), (5, " a \nb\nc ", "s"),
                       (6, "\n\n\n\n", "s"), (7, "\n\n\n", "s")])
    assert [t for _, t in sorted((i, t) for (i, _), t in got.items())] == [five, "x\ny", "a\nb\nq", "z\nz\nz", "", "\n\n\n\n", "\n\n\n"]


def test_lines_of_no_documents(no_documents):
    assert lines.cut_repeated_lines(no_documents).count() == 0


def test_ranking_tells_noise_from_prose(spark):
    good = [(k, f"The {k} men went to see what was left of house {k * 7} and came back late.", "s") for k in range(40)]
    bad = [(100 + k, f"BUY!! NOW!! {k}$$$ CHEAP### " * 4, "s") for k in range(40)]
    labels = spark.createDataFrame([(i, 1) for i, _, _ in good[::2]] + [(i, 0) for i, _, _ in bad[::2]] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    docs = documents(spark, good + bad)
    ranking = quality.learn(docs, labels)
    scores = {r.doc_id: r for r in quality.score(docs, ranking).collect()}
    assert all(scores[i].predicted == 1 and scores[i].score >= 0.3 for i, _, _ in good)
    assert all(scores[i].predicted == 0 and scores[i].score < 0.3 for i, _, _ in bad)
    left = quality.accepted(docs, ranking)
    assert left.columns == docs.columns and left.count() == len(good)


def test_every_odd_row_has_a_score(spark, odd_documents, odd_rows, no_documents):
    ranking = quality.learn(no_documents, spark.createDataFrame([], "doc_id long, quality int"))
    rows = quality.score(odd_documents, ranking).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r.score <= 1 and r.predicted == 1 for r in rows)
    assert quality.score(no_documents, ranking).count() == 0


def test_ranking_learns_from_every_labelled_document(spark):
    rng, rows = random.Random(3), []
    for k in range(24_000):  # made-up texts: bad ones shout more often, but not always
        bad = k % 2
        words = [rng.choice(["NOW!", f"{k}$"] if rng.random() < 0.3 + 0.2 * bad else ["tea", "house", "road"]) for _ in range(rng.randrange(5, 40))]
        rows.append((k, " ".join(words) + "." * rng.randrange(9), 1 - bad))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = quality.learn(docs, docs.select("doc_id", "quality"))
    # As many are refused as are marked bad, but for texts that are worth the same.
    shares = np.concatenate([quality.features(t) for t in text.slices(pa.array([t for _, t, _ in rows]))])
    worths = np.sort(shares @ ranking.weights)
    assert ranking.cut == pytest.approx((worths[11_999] + worths[12_000]) / 2, abs=1e-9)


@pytest.mark.parametrize("bad", [1, 40])
def test_cut_is_an_exact_quantile(spark, monkeypatch, bad):
    monkeypatch.setattr(quality, "RANGES", 3)
    rng = random.Random(bad)
    for values in ([rng.gauss(0, 1) ** 3 for _ in range(100)], [float(rng.randrange(4)) for _ in range(100)], [2.0] * 100):
        worths = spark.createDataFrame([(int(k >= bad), w) for k, w in enumerate(values)], "quality int, worth double")
        want = sum(sorted(values)[bad - 1:bad + 1]) / 2
        assert quality.cut_at(worths, {0: 1.0, 1: 1.0}, bad / 100) == want


def test_blocks_leave_no_document_out(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK", 10)
    known = spark.createDataFrame([(k, int(k >= 7), [float(k)]) for k in range(200)], "doc_id long, quality int, features array<double>")
    blocks = quality._blocks(known, {0: 7, 1: 193}).collect()
    assert sorted(x for b in blocks for [x] in b.good) == list(range(7, 200)) and len(blocks) > 10
    assert all(b.bad == [[float(k)] for k in range(7)] for b in blocks)
