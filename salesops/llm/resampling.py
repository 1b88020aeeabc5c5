"""Drawing the documents most like a target: importance weights, ranked by a parallel sort with regular samples."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm import text as T
from salesops.llm.storage import corpus_table, stored

#: Hash buckets that features are counted in.
BUCKETS = 10_000
#: Rows of a sorted run, and about those of a segment of the result.
RUN = 1 << 16
#: Segments at most; beyond this many the segments get longer.
SEGMENTS = 1 << 14
#: Regular samples for each segment.
SAMPLES = 64

# The byte table of CRC-32 (reflected polynomial EDB88320).
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each data[start:end], continued from the checksums `before`; all advance by a byte at a time."""
    size = end - start
    order = np.argsort(-size, kind="stable")
    crc, at, falling = ~before[order], start[order], -size[order]
    short = 32
    for n in np.searchsorted(falling, -np.arange(1, min(-falling.min(initial=0), short) + 1), "right").tolist():
        part = crc[:n]
        crc[:n] = _CRC[(part ^ data[at[:n]]) & 255] ^ (part >> np.uint32(8))
        at[:n] += 1
    for k in range(int(np.searchsorted(falling, -short, "left"))):
        crc[k] ^= np.uint32(0xFFFFFFFF)
        crc[k] = zlib.crc32(data[at[k]:end[order[k]]], int(crc[k])) ^ 0xFFFFFFFF
    out = np.empty_like(crc)
    out[order] = ~crc
    return out


def features(texts: T.Texts, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to `longest` words, the number of the text each is in, and the texts' word counts."""
    found = T.words(texts, letters_only=True)
    data = np.where((texts.data >= 0x41) & (texts.data <= 0x5A), texts.data + np.uint8(32), texts.data)
    space, of = np.full(1, 0x20, np.uint8), found.text
    crc = checksums(data, found.start, found.end, np.zeros(len(of), np.uint32))
    hashes, owners = [crc], [of]
    for more in range(1, longest):
        crc, here = crc[:-1], np.zeros(max(len(crc) - 1, 0), int)
        crc = checksums(data, found.start[more:], found.end[more:], checksums(space, here, here + 1, crc))
        inside = of[more:] == of[:len(crc)]
        hashes.append(crc[inside])
        owners.append(of[more:][inside])
    return (np.concatenate(hashes) % np.uint32(buckets)).astype(np.int64), np.concatenate(owners), found.counts


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one row per bucket at most."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in T.sparing(batches):
            for texts in T.slices(batch.column("text")):
                total += np.bincount(features(texts, longest, buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counted = np.zeros(buckets, np.int64)
    for bucket, n in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counted[bucket] = n
    return counted


def bucket_gains(all_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, one count added to each."""
    s, t = all_counts.astype(float), target_counts.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


_WEIGHTS = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_words", "n_features", "weight")])


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """Each document's number of words and features, and the mean gain of these, rounded down (0 without any)."""

    def make(texts: T.Texts, batch: pa.RecordBatch) -> dict:
        found, of, n_words = features(texts, longest, len(gains))
        n = np.bincount(of, minlength=len(texts))
        sums = np.bincount(of, gains[found], len(texts)).astype(np.int64)
        return {"doc_id": batch.column("doc_id"), "n_words": n_words, "n_features": n, "weight": sums // np.maximum(n, 1)}

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        T.per_text("text", _WEIGHTS, make), "doc_id long, n_words long, n_features long, weight long")


_SORTED = ("score", "doc_id", "place", "n_features", "weight")


def _in_order(rows: np.ndarray) -> np.ndarray:
    """Highest score first, ties by doc_id; rows that are equal keep the order of their places."""
    return rows[np.lexsort((rows[:, 2], rows[:, 1], -rows[:, 0]))]


def _matrix(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(-1, len(_SORTED))


def ranked(rows: DataFrame, n: int, most: int) -> DataFrame:
    """The `n` rows (score, doc_id, place, n_features, weight, without nulls) with the ranks 1 to `most` of the best.

    Tasks sort runs of their rows. Every run gives samples at regular distances; of all samples in
    order, regular ones again become the splitters that cut each run into segments. A segment's
    parts are brought together and merged, and the sizes of the segments before it say where its
    ranks begin. A segment has about as many rows as a run, whatever the scores, since `place`
    tells equal rows apart. At most SEGMENTS * SAMPLES samples and one more per run reach the driver.
    """
    segments = min(SEGMENTS, max(1, -(-n // RUN)))
    gap = max(1, n // (segments * SAMPLES))

    def sort(batches):
        held, size = [], 0

        def run():
            rows = _in_order(np.concatenate(held))
            return pa.RecordBatch.from_arrays([pa.array([rows[int(rows[0, 2]) % gap::gap].tobytes()], pa.binary()),
                                               pa.array([rows.tobytes()], pa.binary())], ["samples", "rows"])

        for batch in T.sparing(batches):
            for at in range(0, batch.num_rows, RUN):
                held.append(np.stack([np.asarray(batch.column(c)[at:at + RUN]) for c in _SORTED], axis=1))
                size += len(held[-1])
                if size >= RUN:
                    yield run()
                    held, size = [], 0
        if size:
            yield run()

    runs = stored(rows.select(*_SORTED).mapInArrow(sort, "samples binary, rows binary"), "runs")
    samples = _in_order(_matrix(b"".join(bytes(r[0]) for r in runs.select("samples").toLocalIterator())))
    splitters = samples[[len(samples) * k // segments for k in range(1, segments)]] if len(samples) else samples

    def cut(batches):
        for batch in batches:
            for data in batch.column("rows"):
                rows = _matrix(data.as_py())
                both = np.concatenate([rows, splitters])
                order = np.lexsort((np.arange(len(both)) < len(rows), both[:, 2], both[:, 1], -both[:, 0]))
                ends = np.flatnonzero(order >= len(rows)) - np.arange(len(splitters))
                bounds = [0, *ends.tolist(), len(rows)]
                full = [k for k in range(segments if len(splitters) else 1) if bounds[k] < bounds[k + 1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(full, pa.int32()), pa.array([bounds[k + 1] - bounds[k] for k in full], pa.int64()),
                    pa.array([rows[bounds[k]:bounds[k + 1]].tobytes() for k in full], pa.binary())], ["segment", "size", "rows"])

    parts = runs.select("rows").mapInArrow(cut, "segment int, size long, rows binary")
    sizes = dict(parts.groupBy("segment").agg(F.sum("size")).collect())
    before = np.cumsum([0, *(sizes.get(k, 0) for k in range(segments))])

    def merge(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        rows = _in_order(np.concatenate([_matrix(x.as_py()) for x in parts.column("rows")]))
        rank = before[key[0].as_py()] + 1 + np.arange(len(rows))
        return pa.table({**{c: rows[:, k] for k, c in enumerate(_SORTED)}, "rank": pa.array(rank, mask=rank > most)})

    return parts.groupBy("segment").applyInArrow(merge, ", ".join(f"{c} long" for c in (*_SORTED, "rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw `percent` of the documents without replacement, likelier the more their words are those of `target`.

    A document's score is its weight (see `weighted`) plus Gumbel noise from a hash of `seed` and
    doc_id, so that the highest scores are a weighted draw and reruns agree. Only documents of at
    least `least_words` words can be drawn, and `percent` is of those.

    `docs` has doc_id and text, `target` has text. Returns for every row doc_id, n_features, weight, score
    and rank, null if it isn't drawn. A null or empty text has no features and weight 0. A row
    without doc_id has no score and isn't drawn; repeated rows are drawn each for itself.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(weighted(docs, gains, longest).withColumn("score", F.col("weight") + noise)
                    .withColumn("place", F.monotonically_increasing_id()), "scored")
    fit = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    n = scored.where(fit).count()
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    rest = scored.where(~fit).withColumn("rank", F.lit(None).cast("long"))
    return ranked(scored.where(fit), n, percent * n // 100).select(*columns).union(rest.select(*columns))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of `documents`, drawn by how much their words are those of the `benchmark` texts."""
    return resample(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
