"""Document fingerprints from spots: content words that follow a common word."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm import text as T
from salesops.llm.components import grouped
from salesops.llm.storage import corpus_table, stored

#: Content words in the chain that follows a common word.
CHAIN = 2
#: Words after a common one from which on every content word begins a spot, until the next common word.
FAR = 8
#: Fingerprints that one task compares with one another at most.
BLOCK = 1_000
#: Documents that are put in order together, about, and the most such ranges; beyond, ranges grow.
RANGE, RANGES = 2_000, 10_000

# The most common words of English, German, French and Spanish prose.
COMMON = ("the of and to in a is that for it was on are as with his they at be this from have or by one had not but what all "
          "were when we there can an your which their said if do der die das und ist von zu den mit sich des auf für nicht "
          "ein eine als auch dem le la les de des du un une et est en que qui dans pour pas au sur ne se ce il el los las del "
          "y es por con para su al lo como más no").split()
# Products of a likeness and a size that should be whole numbers may lie this far off.
_ROUNDING = 1e-6
_ANCHORS = np.unique(np.concatenate([T.words(t).hash for t in T.slices(pa.array(COMMON))]))


def spots(texts: T.Texts) -> list[np.ndarray]:
    """Each text's sorted set of 32-bit spot signatures.

    A spot is a common word and the chain of content words that come next, common words left
    out. So that lists, noise and short texts have spots too, one also begins with a text's first
    word and with each word far from any common one. A text without any spot has its single
    words instead; one without words, nothing.
    """
    words = T.words(texts, letters_only=True)
    common, at = np.isin(words.hash, _ANCHORS), np.arange(len(words.hash))
    begins = np.zeros(len(at), bool)
    begins[words.first[:-1][words.counts > 0]] = True
    far = at - np.maximum.accumulate(np.where(common | begins, at, 0)) >= FAR
    leads = np.where(common, words.hash, np.uint64(0))
    of, anchors, content = words.text, np.flatnonzero(common | begins | far), np.flatnonzero(~common)
    chained = T.chains(words.hash[content], CHAIN)
    after = np.searchsorted(content, anchors)
    anchors, after = anchors[after < len(chained)], after[after < len(chained)]
    whole = of[content[after + CHAIN - 1]] == of[anchors]
    anchors, after = anchors[whole], after[whole]
    signatures = (T.mix(leads[anchors] ^ chained[after]) >> np.uint64(32)).astype(np.uint32)
    first = np.searchsorted(of[anchors], np.arange(len(texts) + 1))
    single = (words.hash >> np.uint64(32)).astype(np.uint32)
    return [np.unique(signatures[a:b]) if b > a else np.unique(single[c:d]) for a, b, c, d in
            zip(first[:-1], first[1:], words.first[:-1], words.first[1:], strict=True)]


def likeness(one: np.ndarray, other: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets; 0 if their sizes alone keep it below `least`."""
    small, large = sorted((one, other), key=len)
    if not len(large):
        return 1.0
    if len(small) < least * len(large) - _ROUNDING or not len(small):
        return 0.0
    at = np.searchsorted(large, small)
    at[at == len(large)] = 0
    common = int((large[at] == small).sum())
    return common / (len(small) + len(large) - common)


def to_text(spots_: np.ndarray) -> str:
    """A set of signatures as hexadecimal digits, eight each."""
    return spots_.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    """The set of signatures that `to_text` wrote."""
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def edited(text: str, other: str) -> str:
    """`text` with its second half replaced by as much of the beginning of `other`."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _spots_of(texts: list[str]) -> list[np.ndarray]:
    return [x for t in T.slices(pa.array(texts, pa.large_string())) for x in spots(t)]


def _compare(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of (part, follows, doc_id, text) in order; the last one only follows the one before it."""
    texts = [r[3] for r in rows]
    changed = [edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
    own, new = _spots_of(texts), _spots_of(changed)
    keep = [k for k in range(len(rows) - 1) if not rows[k][1] and rows[k][0] == rows[k + 1][0]]
    out = [(rows[k][2], len(texts[k]), hashlib.sha256(changed[k].encode()).hexdigest(), to_text(own[k]), to_text(new[k]),
            likeness(own[k], new[k]), likeness(own[k], own[k + 1])) for k in keep]
    return pa.RecordBatch.from_arrays([pa.array([x[c] for x in out], f.type) for c, f in enumerate(_RESULT)], schema=_RESULT)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in T.sparing(batches):
        for row in zip(*(batch.column(c).to_pylist() for c in ("part", "follows", "doc_id", "text")), strict=True):
            rows.append(row)
            size += len(row[3])
            if size > T.BATCH_BYTES and len(rows) > 1:
                yield _compare(rows)
                rows, size = rows[-1:], len(row[3])
    if rows:
        yield _compare(rows)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one whose second half is from the next document.

    `docs` has doc_id and text. The next document has the next larger doc_id; after the last
    comes the first. Rows with the same doc_id follow one another in the order of their texts,
    null ids come first, and a null text is empty.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the likeness
    (0 to 1) of the fingerprint to the edited text's (near_edited) and the next one's (near_next).
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ids = docs.select(order.alias("id"))
    ranges = min(RANGES, max(1, ids.count() // RANGE))
    cuts = ids.agg(F.percentile_approx("id", [k / ranges for k in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    bounds = np.unique(np.array(cuts if ranges > 1 else [], np.int64))

    @F.pandas_udf("int")
    def part(id_: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, id_.to_numpy(), "right"))

    # The first document of each range also follows the last one of the range before. There are
    # RANGES of them at most, so that every executor can hold their ids.
    firsts = {r[0]: r[1] for r in ids.withColumn("part", part("id")).groupBy("part").agg(F.min("id")).collect()}
    before = dict(zip(sorted(firsts), [max(firsts, default=0), *sorted(firsts)], strict=False))
    first = docs.sparkSession.createDataFrame([(firsts[p], before[p]) for p in firsts], "id long, follows_part int")
    dealt = docs.withColumn("id", order).join(F.broadcast(first), "id", "left").withColumn("part", part("id"))
    copies = F.array(F.struct("part", F.lit(False).alias("follows")))
    both = F.concat(copies, F.array(F.struct(F.col("follows_part").alias("part"), F.lit(True).alias("follows"))))
    dealt = dealt.select("doc_id", "text", F.explode(F.when(F.col("follows_part").isNull(), copies).otherwise(both)).alias("to"))
    return (dealt.select("to.part", "to.follows", "doc_id", "text").repartition("part")
            .sortWithinPartitions("part", "follows", "doc_id", "text")
            .mapInArrow(_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double"))


_SIGNED = pa.schema([("doc_id", pa.int64()), ("set_id", pa.binary()), ("spots", pa.list_(pa.int64()))])


def _signed(texts: T.Texts, rows: pa.RecordBatch) -> dict:
    sets = spots(texts)
    return {"doc_id": rows.column("doc_id"), "set_id": [hashlib.md5(x.tobytes()).digest() if len(x) else None for x in sets],
            "spots": T.lists(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), pa.int64())}


def _links(least: float):
    """Links that connect the sets of a block, or of two, that are as alike as `least`, without listing all pairs."""

    def links(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        across = key[2] != key[3]
        group = group.drop_duplicates("set_id").assign(n=lambda g: g.spots.map(len)).sort_values("n", ignore_index=True)
        sizes, home, block, label, out = group.n.to_numpy(), group.home.to_numpy(), group.own.to_numpy(), np.arange(len(group)), []
        for i in range(len(group)):
            # Sets are in order of size: those too large to be alike end the search.
            end = np.searchsorted(sizes, (sizes[i] + _ROUNDING) / least, "right")
            for j in range(i + 1, end):
                if label[i] != label[j] and (home[i] or home[j]) and (block[i] != block[j] or not across) and likeness(
                        group.spots[i], group.spots[j], least) >= least:
                    out.append((group.set_id[i], group.set_id[j]))
                    label[label == label[j]] = label[i]
        return pd.DataFrame(out, columns=["a", "b"])

    return links


def alike(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Group documents whose sets of spots have a Jaccard similarity of `least` or more.

    Sets are partitioned by length, each range 1 / `least` times as long as the one before, so that only
    neighbouring ranges can hold similar sets. Two sets that are alike share one of their rarest spots:
    within a range, sets that share such a spot are compared, in blocks of bounded size, and
    spots with the same sets are compared once. No pair that is alike is missed.

    `docs` has doc_id and text. Returns for every row doc_id, n_spots, component_id (the smallest
    doc_id that can be reached, its own included) and kept (doc_id = component_id). A null, empty or
    blank text has no spots and is alone; equal fingerprints are always together.
    """
    signed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        T.per_text("text", _SIGNED, _signed), "doc_id long, set_id binary, spots array<long>"), "spots")
    sets = stored(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("spots").alias("spots")), "spot-sets")

    n = F.size("spots")
    length = F.floor(F.log(n) / -np.log(least) + F.lit(_ROUNDING)).cast("int")
    each = sets.select("set_id", n.alias("n"), length.alias("length"), F.explode("spots").alias("spot"))
    shared = each.groupBy("spot").agg(F.count("*").alias("sets")).where("sets > 1")
    # A spot that no other set has is rarer than all of these, and takes its place among the rarest.
    rarest = F.col("n") - F.ceil(least * F.col("n") - F.lit(_ROUNDING)) + 1
    few = F.greatest(rarest - F.col("n") + F.size("order"), F.lit(0)).cast("int")
    rare = (each.join(shared, "spot").groupBy("set_id", "n", "length")
            .agg(F.array_sort(F.collect_list(F.struct("sets", "spot"))).alias("order"))
            .select("set_id", "length", F.explode(F.slice("order", F.lit(1), few)["spot"]).alias("spot")))
    placed = stored(rare.select("set_id", "spot", F.explode(F.array("length", F.col("length") + 1)).alias("range"),
                                "length").withColumn("home", F.col("range") == F.col("length")).drop("length"), "spot-ranges")
    groups = (placed.groupBy("spot", "range").agg(
        F.count("*").alias("members"), F.bool_or("home").alias("any_home"), F.bit_xor(F.xxhash64("set_id")).alias("x"),
        F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("y")).where("members > 1 and any_home")
        .groupBy("range", "members", "x", "y").agg(F.min("spot").alias("spot"))
        .select("spot", "range", F.ceil(F.col("members") / BLOCK).alias("blocks")))
    members = placed.join(groups, ["spot", "range"]).withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks")).select(
        "spot", "range", "set_id", "home", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    found = stored(members.join(sets.select("set_id", "spots"), "set_id")
                   .groupBy("spot", "range", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
                   .applyInPandas(_links(least), "a binary, b binary"), "spot-links")
    return grouped(signed.select("doc_id", "set_id", n.alias("n_spots")), sets, found).select(
        "doc_id", "n_spots", "component_id", "kept")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all `documents` and of their edited texts."""
    return compare_with_edits(corpus_table(spark, data_dir, "documents"))
