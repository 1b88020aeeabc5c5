"""Document quality by Bradley-Terry ranking: scores learned from which of two documents is preferred."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm import text as T
from salesops.llm.storage import corpus_table, stored

#: Labelled documents of a class, good or bad, that are compared in one block, about.
BLOCK = 10_000
#: Comparisons that each document of the larger class of a block takes part in.
RIVALS = 10
#: Ranges that worths are counted in at a time.
RANGES = 1000
#: A document is accepted at this score or more.
ACCEPT = 0.3
#: Columns of `features`.
FEATURES = 9

_UPPER, _LETTER, _SYMBOL, _DIGIT = range(4)
_KINDS = np.zeros((4, 256), bool)
_KINDS[_UPPER, 0x41:0x5B] = True
_KINDS[_LETTER, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_KINDS[_SYMBOL, [ord(c) for c in "!\"#$%&()*+/:;<=>?@[\\]^_`{|}~"]] = True
_KINDS[_DIGIT, 0x30:0x3A] = True


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def features(texts: T.Texts) -> np.ndarray:
    """Shares between 0 and 1 that tell prose from shouting, symbol noise, tables and repetition; a row per text."""
    words, at = T.words(texts), texts.offsets
    kinds = [_sums(k[texts.data]) for k in _KINDS]
    upper, letter, symbol, digit = (k[at[1:]] - k[at[:-1]] for k in kinds)
    n, first, h, of = np.maximum(words.counts, 1), words.first, words.hash, words.text

    def share(which: np.ndarray) -> np.ndarray:
        sums = _sums(which)
        return (sums[first[1:]] - sums[first[:-1]]) / n

    repeated = np.zeros(len(h), bool)
    repeated[1:] = (h[1:] == h[:-1]) & (of[1:] == of[:-1])
    long_caps = kinds[_UPPER][words.end] - kinds[_UPPER][words.start] > 1
    marked = kinds[_SYMBOL][words.end] > kinds[_SYMBOL][words.start]
    bare = kinds[_LETTER][words.end] + kinds[_DIGIT][words.end] == kinds[_LETTER][words.start] + kinds[_DIGIT][words.start]
    distinct = np.array([len(np.unique(h[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])
    size = np.maximum(np.diff(at), 1)
    return np.stack([upper / np.maximum(letter, 1), symbol / size, digit / size, share(repeated), share(long_caps),
                     share(marked), share(bare), np.maximum(0, 0.5 - distinct / n), 1 / (1 + n)], axis=1)


def compare(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How the good documents of a block fare against the bad ones under `weights`.

    Returns the sums, over all comparisons, of the slope and of the curvature of the log odds, and their number.
    """
    n = max(len(good), len(bad))
    pairs = np.concatenate([good[np.arange(n) % len(good)] - bad[(np.arange(n) + k * (n // RIVALS + 1)) % len(bad)]
                            for k in range(RIVALS)])
    lost = 1 / (1 + np.exp(np.clip(pairs @ weights, -500, 500)))
    curve = (pairs * (lost * (1 - lost))[:, None]).T @ pairs
    return np.concatenate([pairs.T @ lost, curve.reshape(-1), [len(pairs)]])


def _blocks(known: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """All labelled documents in blocks of both classes: block, good and bad (lists of features).

    Each class is dealt by a hash of doc_id into parts of about `BLOCK`; the parts of the smaller class take turns.
    """
    parts = {q: -(-n // BLOCK) for q, n in sizes.items()}
    blocks = max(parts.values())
    of = F.when(F.col("quality") == 1, parts[1]).otherwise(parts[0])
    dealt = known.withColumn("of", of).select(
        "quality", "features", F.explode(F.sequence(F.pmod(F.xxhash64("doc_id"), "of"), F.lit(blocks - 1).cast("long"), "of")).alias("block"))
    tasks = min(blocks, 4 * known.sparkSession.sparkContext.defaultParallelism)
    one = {name: F.sort_array(F.collect_list(F.when(F.col("quality") == q, F.col("features")))).alias(name)
           for name, q in (("good", 1), ("bad", 0))}
    return dealt.repartition(tasks, "block").groupBy("block").agg(*one.values()).where("size(good) > 0 and size(bad) > 0")


def fit(blocks: DataFrame, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights under which the difference of two documents' scores is the log odds that the first is preferred.

    Each step compares the documents of all `blocks` where they are; only a block's sums reach the driver.
    """
    weights = np.zeros(FEATURES)
    schema = pa.schema([("block", pa.int64()), ("sums", pa.list_(pa.float64()))])
    for _ in range(steps):

        def run(batches, weights=weights):
            for batch in T.sparing(batches):
                for row in range(batch.num_rows):
                    good, bad = (batch.column(c)[row].values.flatten().to_numpy().reshape(-1, FEATURES) for c in ("good", "bad"))
                    yield pa.RecordBatch.from_arrays([batch.column("block")[row:row + 1], pa.array(
                        [compare(good, bad, weights)], schema.field("sums").type)], schema=schema)

        found = sorted(blocks.mapInArrow(run, "block long, sums array<double>").collect())
        if not found:
            break
        *sums, n = np.sum([r.sums for r in found], axis=0)
        gradient = penalty * weights - np.array(sums[:FEATURES]) / n
        curve = np.reshape(sums[FEATURES:], (FEATURES, FEATURES)) / n + penalty * np.eye(FEATURES)
        step = np.linalg.solve(curve, gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def cut_at(worths: DataFrame, weight: dict[int, float], share: float) -> float:
    """The worth that `share` of all documents lie below, halfway between two neighbours in order.

    `worths` has quality and worth; a document of class q counts `weight[q]` times. Documents are counted in
    ranges of worth, then within the range where the share is reached, until one worth is left.
    """
    total, below, part = None, 0.0, worths
    low, high = worths.agg(F.min("worth"), F.max("worth")).first()
    while True:
        place = F.floor((F.col("worth") - low) / (high - low) * RANGES) if low < high else F.lit(0)
        ranges: dict = {}
        for r in part.groupBy(place.alias("place"), "quality").agg(
                F.count("*").alias("n"), F.min("worth").alias("low"), F.max("worth").alias("high")).collect():
            ranges.setdefault(r.place, []).append(r)
        total = total or sum(weight[r.quality] * r.n for rows in ranges.values() for r in rows)
        for place in sorted(ranges):
            rows = ranges[place]
            upto = below + sum(weight[r.quality] * r.n for r in rows)
            if upto / total >= share or place == max(ranges):
                break
            below = upto
        low, high = min(r.low for r in rows), max(r.high for r in rows)
        if low == high:
            break
        part = worths.where(F.col("worth").between(low, high))
    if (upto - weight[min(r.quality for r in rows)]) / total >= share:
        return low  # the next document has the same worth
    above, under = worths.agg(F.min(F.when(F.col("worth") > low, F.col("worth"))),
                              F.max(F.when(F.col("worth") < low, F.col("worth")))).first()
    other = above if above is not None else under if under is not None and sum(r.n for r in rows) == 1 else low
    return (low + other) / 2


class Ranking:
    """Fitted weights, and the worth of a document that is just accepted."""

    def __init__(self, weights: np.ndarray, cut: float):
        self.weights, self.cut = weights, cut

    def score(self, rows: np.ndarray) -> np.ndarray:
        worth = np.clip(rows @ self.weights - self.cut, -500, 500)
        return 1 / (1 + np.exp(-worth) * (1 / ACCEPT - 1))


_FEATURES = pa.schema([("doc_id", pa.int64()), ("features", pa.list_(pa.float64()))])


def learn(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit a ranking on all of `docs` that `labels` (doc_id, quality: 1 good, 0 bad) marks.

    The cut is the quantile of their worths, weighted to the classes' shares among the labels, below which as
    large a share lies as is marked bad. Without both classes every document has the same worth and is
    accepted. Rows without doc_id or quality are left out.
    """
    marked = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality"))

    def make(texts: T.Texts, batch: pa.RecordBatch) -> dict:
        rows = features(texts)
        return {"doc_id": batch.column("doc_id"),
                "features": T.lists(rows.reshape(-1), np.arange(len(rows) + 1) * rows.shape[1], pa.float64())}

    # Texts stay where they are; only their features meet the labels.
    shares = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        T.per_text("text", _FEATURES, make), "doc_id long, features array<double>")
    known = stored(shares.join(marked, "doc_id"), "quality-features")
    sizes = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return Ranking(np.zeros(FEATURES), 0.0)
    weights = fit(stored(_blocks(known, sizes), "quality-blocks"))
    labelled = {r[0]: r[1] for r in marked.groupBy("quality").count().collect()}
    worth = sum(F.col("features")[k] * float(w) for k, w in enumerate(weights))
    return Ranking(weights, cut_at(stored(known.select("quality", worth.alias("worth")), "quality-worths"),
                                   {q: labelled[q] / n for q, n in sizes.items()}, labelled[0] / sum(labelled.values())))


def score(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """Each row's doc_id, score (0 to 1) and predicted (1 if accepted). A null or empty text is scored too."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def make(texts: T.Texts, batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "score": ranking.score(features(texts))}

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        T.per_text("text", schema, make), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def accepted(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """The rows of `docs` that the ranking accepts, with all their columns."""

    def run(batches):
        for batch in T.sparing(batches):
            for texts in T.slices(batch.column("text")):
                rows = batch.slice(texts.rows.start, texts.rows.stop - texts.rows.start)
                yield rows.filter(pa.array(ranking.score(features(texts)) >= ACCEPT))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, to test the ranking on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labelled documents that aren't held out."""
    docs = corpus_table(spark, data_dir, "documents")
    ranking = learn(docs, corpus_table(spark, data_dir, "labels").where(~held_out()))
    return score(docs, ranking).select("doc_id", held_out().alias("held_out"), "score", "predicted")
