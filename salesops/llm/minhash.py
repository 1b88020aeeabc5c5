"""Near-duplicate documents by b-bit MinHash: banded candidates, bit counts, then exact word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm import text as T
from salesops.llm.components import components, grouped
from salesops.llm.storage import corpus_table, stored

HASHES = 256
BITS = 2
#: A pair at the similarity asked for shares no band about once in this many times.
MISSES = 1e-5
#: Documents, and shingles of documents, that one task compares with one another at most.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 4_000_000
#: Sets with a band in common whose bits one task compares with one another, about half as many.
BAND_ROWS = 4096

_rng = np.random.default_rng(977)
_FACTORS = _rng.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def band_rows(percent: int) -> int:
    """Minima per band: as many as still find nearly every pair of the given similarity."""
    return max(r for r in range(1, 33) if r == 1 or (1 - (percent / 100) ** r) ** (HASHES // r) < MISSES)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set of shingle hashes."""
    low, out = shingles.astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 128):
        values = low[k:k + 128, None] * _FACTORS
        values += _TERMS
        np.minimum(out, values.min(axis=0), out=out)
    return out


def packed(mins: np.ndarray) -> np.ndarray:
    """The low bits of each row's minima: one 64-bit word for 64 hash functions and one bit position."""
    scrambled = T.mix(mins.astype(np.uint64))
    return np.concatenate([np.packbits((scrambled >> np.uint64(b)).astype(np.uint8) & 1, axis=1).view(np.uint64)
                           for b in range(BITS)], axis=1)


def estimated(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to many, corrected for low bits that agree by chance."""
    differ = (many ^ one).reshape(len(many), BITS, HASHES // 64)
    agree = 1 - np.bitwise_count(np.bitwise_or.reduce(differ, axis=1)).sum(axis=1) / HASHES
    chance = 0.5 ** BITS
    return (agree - chance) / (1 - chance)


def lowest_estimate(percent: int) -> float:
    """Four standard deviations below the similarity asked for; pairs under it need no exact comparison."""
    chance = 0.5 ** BITS
    agree = chance + (1 - chance) * percent / 100
    return percent / 100 - 4 * (agree * (1 - agree) / HASHES) ** 0.5 / (1 - chance)


_SET = pa.field("set_id", pa.binary())
_SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), _SET,
                     ("bands", pa.list_(pa.int64())), ("bits", pa.binary())])
_SHINGLED = pa.schema([_SET, ("bits", pa.binary()), ("shingles", pa.binary())])


def _set_ids(runs: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """A 128-bit name for each set of shingles, none for an empty one."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(T.mix(runs ^ np.uint64(k)))]) for k in (1, 2)]
    one, two = (T.mix((s[first[1:]] - s[first[:-1]]) + np.diff(first).astype(np.uint64)) for s in sums)
    full = np.diff(first) > 0
    return [x if f else None for x, f in
            zip(map(bytes, np.stack([one, two], axis=1).view(np.uint8)), full.tolist(), strict=True)]


def _signed(width: int, rows: int):
    def make(texts: T.Texts, batch: pa.RecordBatch) -> dict:
        runs, first = T.shingles(T.words(texts), width)
        mins = np.stack([minima(runs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)])
        bands = mins[:, :HASHES // rows * rows].reshape(len(mins), -1, rows).astype(np.uint64)
        keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
        for k in range(rows):
            keys = T.mix(keys * np.uint64(31) + bands[:, :, k])
        return {"doc_id": batch.column("doc_id"), "n_shingles": np.diff(first), "set_id": _set_ids(runs, first),
                "bands": T.lists(keys.reshape(-1).view(np.int64), np.arange(len(mins) + 1) * bands.shape[1], pa.int64()),
                "bits": [x.tobytes() for x in packed(mins)]}

    return T.per_text("text", _SIGNED, make)


def _shingled(width: int):
    def make(texts: T.Texts, _: pa.RecordBatch) -> dict:
        runs, first = T.shingles(T.words(texts), width)
        each = [runs[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        return {"set_id": _set_ids(runs, first), "bits": [packed(minima(x)[None])[0].tobytes() for x in each],
                "shingles": [x.tobytes() for x in each]}

    return T.per_text("text", _SHINGLED, make)


def _forest(percent: int):
    """Links that connect what is similar within a block, or between two, without listing all pairs."""
    least = lowest_estimate(percent)

    def links(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        across = key[1] != key[2]
        group = group.drop_duplicates("set_id").reset_index(drop=True)
        sets = [np.frombuffer(x, np.uint64) for x in group.shingles]
        bits = np.stack([np.frombuffer(x, np.uint64) for x in group.bits])
        sizes = np.array([len(x) for x in sets])
        block, label, out = group.own.to_numpy(), np.arange(len(sets)), []
        for i in range(len(sets) - 1):
            near = estimated(bits[i], bits[i + 1:])
            smaller, larger = np.minimum(sizes[i + 1:], sizes[i]), np.maximum(sizes[i + 1:], sizes[i])
            maybe = np.flatnonzero((near >= least) & (100 * smaller >= percent * larger)
                                   & ((block[i + 1:] != block[i]) | (not across)))
            for j in (maybe[np.argsort(-near[maybe], kind="stable")] + i + 1).tolist():
                if label[i] != label[j]:
                    at = np.searchsorted(sets[i], sets[j])
                    at[at == sizes[i]] = 0
                    common = int((sets[i][at] == sets[j]).sum())
                    if 100 * common >= percent * int(sizes[i] + sizes[j] - common):
                        out.append((group.set_id[i], group.set_id[j]))
                        label[label == label[j]] = label[i]
        return pd.DataFrame(out, columns=["a", "b"])

    return links


def _connected(bits: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that connect the sets of one band whose estimated similarity is `least` or more.

    Each set first joins the first one that it is like; then members of different groups are compared as well.
    """
    label, out = np.full(len(bits), -1), []
    for i in range(len(bits)):
        if label[i] < 0:
            near = i + np.flatnonzero((label[i:] < 0) & (estimated(bits[i], bits[i:]) >= least))
            label[near] = label[i] = i
            out += [(i, j) for j in near.tolist() if j != i]
    for i in range(len(bits)):
        others = i + 1 + np.flatnonzero(label[i + 1:] != label[i])
        for j in others[estimated(bits[i], bits[others]) >= least].tolist():
            if label[i] != label[j]:
                out.append((i, j))
                label[label == label[j]] = label[i]
    return out


_LINKS = pa.schema([("a", pa.binary()), ("b", pa.binary())])


def _likely(percent: int):
    """Links within each group of rows that follow one another with equal band, i and j.

    Most groups are all like their first set, which is seen for many groups at once; only the others are looked at singly.
    """
    least = lowest_estimate(percent)

    def links(rows: pa.Table, first: np.ndarray) -> pa.RecordBatch:
        bits = np.frombuffer(b"".join(x.as_py() for x in rows.column("bits")), np.uint64).reshape(len(rows), -1)
        ends = np.append(first[1:], len(rows))
        leader = np.repeat(first, ends - first)
        near = estimated(bits[leader], bits) >= least
        near[first] = True
        whole = np.logical_and.reduceat(near, first)
        one = np.flatnonzero(np.repeat(whole, ends - first) & (leader != np.arange(len(rows))))
        pairs = [(leader[one], one)]
        for a, b in zip(first[~whole].tolist(), ends[~whole].tolist(), strict=True):
            found = np.array(_connected(bits[a:b], least), int).reshape(-1, 2) + a
            pairs.append((found[:, 0], found[:, 1]))
        ids = rows.column("set_id").combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(x))) for x in zip(*pairs, strict=True)], schema=_LINKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in T.sparing(batches):
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            first = _starts(held)
            if len(first) > 1:  # the last group may go on in the next batch
                yield links(held.slice(0, int(first[-1])), first[:-1])
                held = held.slice(int(first[-1])).combine_chunks()
        if held is not None and len(held):
            yield links(held, _starts(held))

    return run


def _starts(rows: pa.Table) -> np.ndarray:
    """Where a new group of equal band, i and j begins."""
    keys = np.stack([rows.column(c).to_numpy() for c in ("band", "i", "j")])
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[:len(rows)])


def candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets which share a band and may be `percent` alike by their bits.

    `sets` has set_id, bands and bits. A band that many sets have in common for some shared boilerplate alone links none of them.
    """
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").withColumn("n", F.ceil(F.col("n") / BAND_ROWS))
    rows = banded.join(shared, "band").join(sets.select("set_id", "bits"), "set_id")
    own, other = F.pmod(F.xxhash64("set_id"), "n"), F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    pairs = rows.withColumn("own", own).withColumn("other", other).where("n = 1 or own <> other").select(
        "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "bits")
    key = ["band", "i", "j"]
    return pairs.repartition(*key).sortWithinPartitions(*key, "set_id").mapInArrow(_likely(percent), "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity of `percent` or more.

    Documents with equal sets are one node. Nodes that share a band of minima are compared by their packed
    bits; those that may be similar fall into one candidate cluster. A cluster is compared in blocks of
    bounded size, what the bits leave open is settled on the full sets, and links that join groups come out.

    `docs` has doc_id and text; other columns are ignored. Returns, for every row of `docs`:
    doc_id, n_shingles, component_id (the smallest doc_id that can be reached, its own included)
    and kept (doc_id = component_id). A null or empty text, or one of white space, has no
    shingles and is linked with nothing; a text of fewer words is one shingle. A row without
    doc_id joins its group but can't name it; alone, its component_id is null and it is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(docs.mapInArrow(_signed(width, band_rows(percent)),
                                    "doc_id long, n_shingles long, set_id binary, bands array<long>, bits binary"),
                    "signatures")
    sets = stored(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("bits").alias("bits")), "sets")
    clusters = components(candidates(sets, percent))

    members = stored(clusters.join(sets.select(F.col("set_id").alias("node"), "doc_id"), "node"), "members")
    texts = docs.join(members.where("doc_id is not null").select("doc_id").distinct(), "doc_id", "left_semi")
    if members.where("doc_id is null").limit(1).count():
        texts = texts.union(docs.where("doc_id is null"))
    full = texts.select("text").mapInArrow(_shingled(width), "set_id binary, bits binary, shingles binary")
    full = stored(full.join(members.select(F.col("node").alias("set_id"), "component"), "set_id"), "shingles")
    blocks = full.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum(F.length("shingles")) / 8 / BLOCK_SHINGLES)).alias("n"))
    own = F.pmod(F.xxhash64("set_id"), "n")
    pairs = full.join(blocks, "component").select(
        "component", "set_id", "bits", "shingles", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
    found = stored(pairs.groupBy("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
                   .applyInPandas(_forest(percent), "a binary, b binary"), "links")

    return grouped(signed.drop("bands", "bits"), sets, found).select("doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All `documents`, grouped where their five-word shingles are 85% alike."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"), percent=85)
