"""A hashed maximum-entropy language model: word classes from n-gram and skip features, words within classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm import text as T
from salesops.llm.storage import corpus_table, stored

#: Word endings are hashed to so many forms; forms used alike share one of the classes.
FORMS, NEIGHBOURS, CLASSES = 1 << 14, 64, 32
#: The end of a text is a class of its own; so is what stands before its first word.
END, BEFORE = CLASSES, CLASSES + 1
REACH = 4
#: Buckets of hashed features whose weights travel as one row.
SLICE = 1 << 12
END_WORD = np.uint64(0x5D1E9B7F3A2C4E61)
#: The most frequent words, so many at most, whose counts every task knows; those of all others are joined.
FREQUENT = 1 << 18
#: Tokens between two updates of the weights, and the size of a step.
STEP_TOKENS, RATE = 8192, 0.5
#: Squared gradient that every weight starts with, so that what was met once moves it only a little.
DAMPING = 1e-7

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[ord(c) for c in ".,;:!?"]] = True
_FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int64)


class Tokens:
    """The words and ends of some texts in one row, each text after REACH empty places."""

    def __init__(self, texts: T.Texts):
        words = T.words(texts)
        counts, of = words.counts, words.text
        size = len(words.hash) + len(counts) * (REACH + 1)
        places = np.arange(len(of)) + of * (REACH + 1) + REACH
        ends = words.first[1:] + np.arange(len(counts)) * (REACH + 1) + REACH
        self.word, self.form = np.zeros(size, np.uint64), np.full(size, FORMS + 1)
        self.word[places], self.word[ends] = words.hash, END_WORD
        self.form[places], self.form[ends] = self._forms(texts.data, words), FORMS
        self.at = np.sort(np.concatenate([places, ends]))
        self.first = np.concatenate([[0], np.cumsum(counts + 1)])

    @staticmethod
    def _forms(data: np.ndarray, words: T.Words) -> np.ndarray:
        """A hash of each word's last three bytes, without a punctuation mark at its end."""
        end = words.end - (_PUNCTUATION[data[words.end - 1]] & (words.end - words.start > 1))
        key = np.zeros(len(end), np.int64)
        for k in (1, 2, 3):
            key = key * 256 + np.where(end - k >= words.start, _FOLDED[data[np.maximum(end - k, 0)]], 0)
        return (T.mix(key.astype(np.uint64)) % np.uint64(FORMS)).astype(np.int64)

    def context(self, classes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Each token's class, and the buckets of its features: the word before, two classes before, two more skipped to."""
        kind = classes[self.form].astype(np.uint64)
        pair = kind[1:] * np.uint64(64) + kind[:-1]
        at = self.at
        rows = [self.word[at - 1], pair[at - 2] + np.uint64(1 << 20), pair[at - 4] + np.uint64(1 << 21)]
        return kind[at].astype(np.int64), np.stack([T.mix(r) % np.uint64(buckets) for r in rows]).astype(np.int64)


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, begins = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(counts[order], begins) if len(keys) else counts


_COUNTS = pa.schema([("word", pa.int64()), ("form", pa.int32()), ("beside", pa.int32()), ("n", pa.int64())])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words with their forms (beside is null), and of forms beside hashed forms (word is null)."""
    beside = np.zeros(FORMS * NEIGHBOURS, np.int64)
    parts: list[tuple] = []

    def flush() -> Iterator[pa.RecordBatch]:
        if parts:
            words, forms, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            parts.clear()
            _, one = np.unique(words, return_index=True)
            keys, sums = _sums(words, counts)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(forms[one], pa.int32()),
                                              pa.nulls(len(keys), pa.int32()), pa.array(sums)], schema=_COUNTS)

    for batch in T.sparing(batches):
        for texts in T.slices(batch.column("text")):
            tokens = Tokens(texts)
            form, word = tokens.form[tokens.at], tokens.word[tokens.at]
            keys, one, counts = np.unique(word, return_index=True, return_counts=True)
            parts.append((keys, form[one], counts))
            bins = (form * 0x9E37 >> 4) % NEIGHBOURS
            both = (form[1:] < FORMS) & (form[:-1] < FORMS)
            for a, b in ((form[1:], bins[:-1]), (form[:-1], bins[1:])):
                beside += np.bincount(a[both] * NEIGHBOURS + b[both], minlength=len(beside))
            if sum(len(x[0]) for x in parts) > 4_000_000:
                yield from flush()
    yield from flush()
    some = np.flatnonzero(beside)
    yield pa.RecordBatch.from_arrays([pa.nulls(len(some), pa.int64()), pa.array(some // NEIGHBOURS, pa.int32()),
                                      pa.array(some % NEIGHBOURS, pa.int32()), pa.array(beside[some])], schema=_COUNTS)


def word_classes(beside: np.ndarray, steps: int = 12) -> np.ndarray:
    """The class of each form, of the end and of the place before a text: forms with like neighbours go together."""
    sizes = beside.sum(axis=1)
    usual = beside.sum(axis=0) / max(1, beside.sum())
    rows = np.sqrt((beside + 20 * usual) / (sizes[:, None] + 20))
    centres = rows[np.argsort(-sizes, kind="stable")[:CLASSES]].copy()
    for _ in range(steps):
        own = (rows @ centres.T).argmax(axis=1)
        for k in range(CLASSES):
            centre = (rows[own == k] * sizes[own == k, None]).sum(axis=0)
            if centre.any():
                centres[k] = centre / np.linalg.norm(centre)
    return np.concatenate([own, [END, BEFORE]])


def _logits(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Logarithms of each class's probability in each context."""
    out = weights[features[0]]
    for row in features[1:]:
        out += weights[row]
    out -= out.max(axis=1, keepdims=True)
    out -= np.log(np.exp(out).sum(axis=1, keepdims=True))
    return out


def descend(weights: np.ndarray, squares: np.ndarray, kinds: np.ndarray, features: np.ndarray) -> None:
    """One step down the gradient of the tokens' mean surprise, shorter where past gradients were large."""
    errors = np.exp(_logits(weights, features))
    errors[np.arange(len(kinds)), kinds] -= 1
    flat = features.reshape(-1)
    order = np.argsort(flat.astype(np.min_scalar_type(len(weights) - 1)), kind="stable")
    own, begins = np.unique(flat[order], return_index=True)
    gradient = np.add.reduceat(errors[order % len(kinds)], begins) / len(kinds)
    squares[own] += gradient * gradient
    weights[own] -= RATE * gradient / (np.sqrt(squares[own]) + 1e-6)


def feature_buckets(tokens: int) -> int:
    """Buckets for the features of so many training tokens: twice as many for four times the text."""
    return max(SLICE, 1 << (tokens.bit_length() + 6) // 2)


_WEIGHTS = pa.schema([("slice", pa.int32()), ("seen", pa.binary()), ("weights", pa.binary())])


def _slice(k: int, seen: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([seen.astype(np.float32).tobytes()], pa.binary()),
                                       pa.array([weights.astype(np.float16).tobytes()], pa.binary())], schema=_WEIGHTS)


def _unpacked(seen: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(seen, np.float32), np.frombuffer(weights, np.float16).reshape(SLICE, CLASSES + 1)


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of several tasks' weights: each bucket's by how often a task has seen it."""
    sums: dict[int, list[np.ndarray]] = {}
    for batch in T.sparing(batches):
        for k, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            seen, weights = _unpacked(*packed)
            total = sums.setdefault(k, [np.zeros(SLICE, np.float32), np.zeros((SLICE, CLASSES + 1), np.float32)])
            total[0] += seen
            total[1] += seen[:, None] * weights
    for k, (seen, weights) in sums.items():
        yield _slice(k, seen, weights / np.maximum(seen, 1)[:, None])


def train(texts: DataFrame, classes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Let every task descend from `weights` over its own texts, and average what they arrive at.

    A bucket's weights are averaged over the tasks that met it, so rare features keep what few tasks learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares = weights.astype(np.float32), np.full(weights.shape, DAMPING, np.float32)
        seen = np.zeros(len(own), np.int64)
        for batch in T.sparing(batches):
            for part in T.slices(batch.column("text")):
                kinds, features = Tokens(part).context(classes, len(own))
                for at in range(0, len(kinds), STEP_TOKENS):
                    descend(own, squares, kinds[at:at + STEP_TOKENS], features[:, at:at + STEP_TOKENS])
                seen += np.bincount(features.reshape(-1), minlength=len(own))
        for k in range(0, len(own), SLICE):
            if seen[k:k + SLICE].any():
                yield _slice(k // SLICE, seen[k:k + SLICE], own[k:k + SLICE])

    schema = "slice int, seen binary, weights binary"
    found = (texts.select("text").mapInArrow(run, schema)
             .withColumn("part", F.spark_partition_id() % 64).repartition("slice", "part").drop("part").mapInArrow(_averaged, schema)
             .repartition("slice").mapInArrow(_averaged, schema).collect())
    out = weights.copy()
    for row in found:
        seen, learned = _unpacked(row.seen, row.weights)
        out[row.slice * SLICE:(row.slice + 1) * SLICE][seen > 0] = learned[seen > 0]
    return out


_SCORED = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("words", pa.float64()), ("classes", pa.float64()),
                     ("rare", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])


def _scorer(classes: np.ndarray, weights: np.ndarray, within: np.ndarray, frequent: np.ndarray, counts: np.ndarray):
    """Score texts but for their rare words, which come out as lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        logs, own_weights = np.log10(counts + 1.0), weights.astype(np.float32)
        for batch in T.sparing(batches):
            for texts in T.slices(batch.column("text")):
                tokens = Tokens(texts)
                kinds, features = tokens.context(classes, len(own_weights))
                own = np.concatenate([_logits(own_weights, features[:, k:k + STEP_TOKENS])[
                    np.arange(len(kinds[k:k + STEP_TOKENS])), kinds[k:k + STEP_TOKENS]] for k in range(0, len(kinds), STEP_TOKENS)])
                own = own / np.log(10) - within[kinds]
                word, first = tokens.word[tokens.at], tokens.first
                place = np.searchsorted(frequent, word)
                place[place == len(frequent)] = 0
                known = frequent[place] == word if len(frequent) else np.zeros(len(word), bool)
                sure = np.where(known, logs[place], 0) if len(frequent) else np.zeros(len(word))
                of = np.repeat(np.arange(len(texts)), np.diff(first))[~known]
                order = np.lexsort((word[~known], of))
                rare, of = word[~known][order], of[order]
                new = np.flatnonzero(np.concatenate([[True], (rare[1:] != rare[:-1]) | (of[1:] != of[:-1])])) if len(rare) else of
                times = np.diff(np.concatenate([new, [len(rare)]]))
                begins = np.searchsorted(of[new], np.arange(len(texts) + 1))
                ids = batch.column("doc_id").slice(texts.rows.start, len(texts))
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(row + np.arange(len(texts))), pa.array(np.diff(first)),
                    pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])), pa.array(np.add.reduceat(sure, first[:-1])),
                    pa.array(np.add.reduceat(own, first[:-1])), T.lists(rare[new].view(np.int64), begins, pa.int64()),
                    T.lists(times.astype(np.int32), begins, pa.int32())], schema=_SCORED)
                row += len(texts)

    return run


def _least_count(words: DataFrame) -> float:
    """The smallest count, of a few steps to each doubling, that at most FREQUENT words reach."""
    steps = words.groupBy(F.floor(8 * F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    total, least = 0, float("inf")
    for step, count in steps:
        total += count
        if total > FREQUENT:
            break
        least = 2 ** (step / 8)
    return least


def score(docs: DataFrame, lessons: list[DataFrame]) -> DataFrame:
    """Score whole texts with a model that learns from all of `lessons`, one after another.

    Tokens are the words between ASCII white space, A-Z in lower case, and one end per text. A
    word's probability is that of its class in its context, by a softmax over hashed features,
    times its share of the class with one added to every count; words never seen are one more
    word of each class. `base_score` leaves classes and contexts out. The number of features
    grows with the square root of the training tokens, since every task holds their weights.

    `docs` has doc_id and text, `lessons` have text. Returns for every row doc_id, n_tokens,
    n_known (tokens seen in the lessons), train_tokens, base_score and score (log10). A null or
    empty text has the end as its only token. Without any lesson all words are unknown.
    """
    learned = lessons[0]
    for more in lessons[1:]:
        learned = learned.union(more)
    counted = stored(learned.select("text").mapInArrow(_count, "word long, form int, beside int, n long"), "counts")
    words = stored(counted.where("beside is null").groupBy("word").agg(F.sum("n").alias("n"), F.min("form").alias("form")), "words")
    forms = words.groupBy("form").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    pairs = counted.where("beside is not null").groupBy("form", "beside").agg(F.sum("n").alias("n")).toPandas()
    beside = np.zeros((FORMS, NEIGHBOURS))
    beside[pairs.form, pairs.beside] = pairs.n
    classes = word_classes(beside)
    # One added to the count of each word, and one for words never seen.
    size = np.bincount(classes[forms.form], forms.n + forms.words, minlength=CLASSES + 1) + 1
    size[END] = max(1, size[END] - 1)
    train_tokens, vocabulary = int(forms.n.sum()), int(forms.words.sum())

    weights = np.zeros((feature_buckets(train_tokens), CLASSES + 1), np.float16)
    for lesson in lessons:
        weights = train(lesson, classes, weights)
    top = words.where(F.col("n") >= _least_count(words)).select("word", "n").toPandas()
    top_words = top.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(top_words)
    scorer = _scorer(classes, weights, np.log10(size), top_words[order], top.n.to_numpy(np.int64)[order])
    scored = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scorer, "doc_id long, row long, n_tokens long, n_known long, words double, classes double, "
                "rare array<long>, times array<int>"), "scores")

    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", "w.rare", "w.times")
    rare = (rare.join(words.select(F.col("word").alias("rare"), "n"), "rare").groupBy("row")
            .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs")))
    known = F.col("words") + F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare", "times").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (known - F.col("n_tokens") * float(np.log10(train_tokens + vocabulary + 1))).alias("base_score"),
        (known + F.col("classes")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all `documents`; every seventh, by a checksum of its id, is kept from training."""
    docs = corpus_table(spark, data_dir, "documents")
    rest = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7, F.lit(0))
    scores = score(docs, [docs.where(rest.isin(0, 1, 3)), docs.where(rest.isin(4, 5, 6))])
    return scores.select("doc_id", (rest == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
