import random
import zlib

import corpus_pipeline
from tests.llm.conftest import documents


def tables(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_stages_keep_columns_and_take_effect(spark, odd_rows, tmp_path):
    noise = [(100 + k, f"BUY!! {k}$$$ CHEAP### NOW!! " * 5, "b") for k in range(20)]
    docs = tables(spark, str(tmp_path), odd_rows + noise, [(i, 0, 0) for i, _, _ in noise] + [(i, 1, 0) for i in (5, 6, 8, 9, 10)])
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(
            stage(spark, docs, str(tmp_path)), "test")
        left.append((name, docs.count()))
        if name != "packing":
            assert docs.columns == columns
            assert not docs.where("doc_id >= 100").count()
    ids = [p.doc_id for p in docs.select("doc_id").distinct().collect()]
    assert {None, 6, 8}.issubset(ids) and not {5, 9}.intersection(ids)  # 5 and 9 are close to 3


def test_stages_of_no_documents(spark, tmp_path):
    docs = tables(spark, str(tmp_path), [], [])
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
        assert docs.count() == 0


def test_the_row_that_stays_of_a_repeated_id_does_not_depend_on_order(spark):
    rows = [(1, f"text number {k} shares its id with all the others", "a") for k in range(20)]
    kept = [corpus_pipeline.drop_near_duplicates(spark, documents(spark, r).repartition(n), "").collect()
            for r, n in ((rows, 1), (rows[::-1], 5))]
    assert len(kept[0]) == 1 and kept[0] == kept[1]


def test_as_many_documents_are_refused_as_are_marked_bad(spark, tmp_path):
    rng, rows = random.Random(4), []
    for k in range(30_000):  # made-up texts: bad ones shout more often, but not always
        words = [rng.choice(["NOW!", f"{k}$"] if rng.random() < 0.3 + 0.2 * (k % 2) else ["tea", "house", "road"]) for _ in range(40 + k % 50)]
        rows.append((k, " ".join(words), "s"))
    docs = tables(spark, str(tmp_path), rows, [(k, 1 - k % 2, 0) for k, _, _ in rows])
    left = corpus_pipeline.accept_quality(spark, docs, str(tmp_path)).count()
    assert abs(left - 15_000) <= 2  # neighbours may be worth the same


def test_quality_is_learned_from_every_label(spark, tmp_path):
    # Made-up noise; only documents that a test of the ranking would hold out are marked bad.
    rows = [(k, f"BUY!! {k}$$$ CHEAP### NOW!! " * 5 if k % 2 else f"The {k} men came back late to house {k * 7}.", "s") for k in range(100)]
    labels = [(k, 1 - k % 2, 0) for k in range(100) if k % 2 == 0 or zlib.crc32(str(k).encode()) % 5 == 0]
    left = corpus_pipeline.accept_quality(spark, tables(spark, str(tmp_path), rows, labels), str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == list(range(0, 100, 2))
