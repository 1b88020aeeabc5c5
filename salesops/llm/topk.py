"""Exact top-k search over vectors by no-random-access aggregation of sorted lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesops.llm import text as T
from salesops.llm.storage import corpus_table, stored

SCALE = 256
#: Vectors in one block of candidates or of queries, at most.
BLOCK = 4096
#: The parts of every list after which the bounds are looked at; then lists are read to their end.
DEPTHS = (0.25, 0.5, 0.75)
#: Queries that read to a depth first, to see whether the bounds narrow there.
TRIED = 8
#: Groups of vectors for each core.
GROUPS = 4


def _exact(values: np.ndarray, queries: np.ndarray) -> type:
    """The fastest number type in which no inner product of whole numbers is rounded."""
    most = values.shape[1] * float(np.abs(values).max(initial=0)) * float(np.abs(queries).max(initial=0))
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else object


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k highest of `scores`, in any order; all, if there are fewer."""
    return np.partition(scores, -k)[-k:] if len(scores) > k else scores


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int,
           best: np.ndarray | None = None, lists: np.ndarray | None = None):
    """The k best of `values` (whole numbers, a row per vector) for each query: yields query_id, id, score.

    A list per dimension holds the components in order; a query reads it from the top where its
    own component is positive, from the bottom where it is negative. What isn't read yet counts
    as the last component read for a vector's upper bound, and as the list's end for its lower
    bound. Once few vectors have an upper bound as high as the k-th lower bound, reading stops and their
    scores are settled. A few queries try each depth first, and where most of them have to read on, all do. Ties go to the smaller id. A vector with the query's id is left out.

    `best` has the k highest scores that each query found elsewhere (-inf where it has fewer) and is brought up to
    date; vectors that score lower are left out. A query that has k already reads nothing if the ends of all lists
    add up to less than these, and else reads the lists to their end at once, which costs less than more bounds.
    `lists` are the sorted components, if they are at hand.
    """
    kind = _exact(values, queries)
    if kind is object:
        values, queries = (np.array([[int(x) for x in row] for row in v], object) for v in (values, queries))
    if best is None or kind is object:  # numbers as large as that don't fit `best`
        best = np.full((len(queries), k), -np.inf, object if kind is object else float)
    values, queries = values.astype(kind), queries.astype(kind)
    lists, n = np.sort(values, axis=0) if lists is None or kind is object else lists.astype(kind), len(values)
    if not n or not len(queries):
        return
    own = {q: np.flatnonzero(ids == q) for q in np.intersect1d(query_ids, ids).tolist()}

    def settle(q: int, left: np.ndarray, scores: np.ndarray):
        order = np.lexsort((ids[left], -scores))[:k]
        best[q] = _best(np.concatenate([best[q], scores[order]]), k)
        for at in order.tolist():
            yield int(query_ids[q]), int(ids[left[at]]), int(scores[at])

    def bounded(asked: np.ndarray, depth: float):
        """For each of the queries `asked`: the vectors that may be among its best after reading to `depth`."""
        read = max(1, int(n * depth))
        top, bottom = lists[n - read], lists[read - 1]
        gain, loss = np.maximum(queries[asked], 0), np.minimum(queries[asked], 0)
        upper = gain @ np.maximum(values, top).T + loss @ np.minimum(values, bottom).T
        lower = (gain @ np.where(values >= top, values, lists[0]).T
                 + loss @ np.where(values <= bottom, values, lists[-1]).T)
        for row, q in enumerate(asked.tolist()):
            fit = np.ones(n, bool)
            fit[own.get(int(query_ids[q]), [])] = False
            least = best[q].min()
            if fit.sum() > k:
                least = max(least, np.partition(lower[row][fit], -k)[-k])
            yield q, np.flatnonzero(fit & (upper[row] >= least))

    ends, least = np.maximum(queries, 0) @ lists[-1] + np.minimum(queries, 0) @ lists[0], best.min(axis=1)
    known, open_ = np.flatnonzero((ends >= least) & (least > -np.inf)), np.flatnonzero(least == -np.inf)
    for depth in DEPTHS:
        tried = open_[::max(1, len(open_) // TRIED)]
        if 2 * sum(len(left) <= 16 * k for _, left in bounded(tried, depth)) <= len(tried):
            continue
        rest = []
        for q, left in bounded(open_, depth):
            if len(left) > 16 * k:
                rest.append(q)
            else:
                yield from settle(q, left, values[left] @ queries[q])
        open_ = np.array(rest, int)

    open_ = np.concatenate([known, open_])
    scores = queries[open_] @ values.T
    for row, q in enumerate(query_ids[open_].tolist()):
        if q in own:
            scores[row, own[q]] = -np.inf
    least = best[open_].min(axis=1)
    for row in np.flatnonzero(scores.max(axis=1, initial=-np.inf) >= least).tolist():
        found = scores[row]
        limit = max(least[row], np.partition(found, -k)[-k]) if np.isneginf(float(least[row])) and n > k else least[row]
        left = np.flatnonzero((found >= limit) & (found > -np.inf))
        yield from settle(int(open_[row]), left, found[left])


_BLOCKS = pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])


def _blocks(vectors: DataFrame) -> DataFrame:
    """Whole-number vectors of equal length, packed into blocks; null or non-finite ones take no part."""

    def run(batches):
        for batch in T.sparing(batches):
            column = batch.column("embedding")
            column = column.cast(pa.list_(pa.float64()))
            ids, values, places = (np.asarray(batch.column("vec_id")), column.values.to_numpy(zero_copy_only=False),
                                   np.asarray(column.offsets))
            sizes = np.diff(places)
            finite = np.concatenate([[0], np.cumsum(np.isfinite(values))])
            good = (finite[places[1:]] - finite[places[:-1]] == sizes) & (sizes > 0)
            for size in np.unique(sizes[good]).tolist():
                rows = np.flatnonzero(good & (sizes == size))
                for at in range(0, len(rows), BLOCK):
                    part = rows[at:at + BLOCK]
                    block = np.floor(SCALE * values[places[part][:, None] + np.arange(size)])
                    yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([ids[part].tobytes()]),
                                                      pa.array([block.tobytes()])], schema=_BLOCKS)

    rows = vectors.where("vec_id is not null and embedding is not null").select(F.col("vec_id").cast("long"), "embedding")
    return rows.mapInArrow(run, "size int, ids binary, vectors binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each of `queries`, the k vectors with the highest inner product of floor(256 * component).

    Both have vec_id and embedding. Blocks of vectors are dealt to a few groups for each core, which all
    blocks of queries go to. A task remembers the k highest scores of each query, so that it only returns
    vectors that are among the best it has met; the best of those are the result: query_id, rank (from 1),
    vec_id, score. Ties go to the smaller vec_id; a query's own vec_id is left out, and a query that comes
    twice counts once. Vectors that are null, empty or hold null or non-finite components take no part, and
    only vectors of equal length meet.
    """
    once = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    have = stored(_blocks(vectors).withColumn("place", F.monotonically_increasing_id()), "vectors")
    asked = stored(_blocks(once.coalesce(max(1, once.count() // BLOCK))), "queries")
    groups = max(1, min(have.count(), GROUPS * vectors.sparkSession.sparkContext.defaultParallelism))
    asked = asked.select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                         F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    have = have.withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups)).cast("int"))
    pairs = have.repartition(groups, "group").join(asked.repartition(groups, "group"), ["group", "size"])
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(batches):
        best, block, values, lists = {}, None, None, None
        for batch in T.sparing(batches):
            for row in range(batch.num_rows):
                size, *parts = (batch.column(c)[row].as_py() for c in ("size", "query_ids", "queries", "ids", "vectors"))
                query_ids, ids = (np.frombuffer(x, np.int64) for x in (parts[0], parts[2]))
                if block != (size, parts[2], parts[3]):
                    block, values = (size, parts[2], parts[3]), np.frombuffer(parts[3]).reshape(-1, size)
                    lists = np.sort(values, axis=0)
                known = best.setdefault((size, parts[0]), np.full((len(query_ids), k), -np.inf))
                found = list(search(query_ids, np.frombuffer(parts[1]).reshape(-1, size), ids, values, k, known, lists))
                yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in found], pa.int64()) for c in range(3)], schema=schema)

    found = pairs.select("size", "query_ids", "queries", "ids", "vectors").mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of `embeddings` among all others."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
