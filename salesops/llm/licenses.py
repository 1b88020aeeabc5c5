"""License notices in documents: winnowed fingerprints find candidates, banded alignment confirms them."""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm import text as T
from salesops.llm.license_notices import NOTICES
from salesops.llm.storage import corpus_table

#: Words in a fingerprinted run, and runs of which one is kept: any shared GRAM + WINDOW - 1 words are found.
GRAM, WINDOW = 3, 2
#: How far an alignment may stray from where its fingerprint lies, in words.
BAND = 8
#: Share of a notice's words that must be found.
COVERAGE = 0.8

# What a line that names licenses by their SPDX identifiers says, and how its parts are joined.
_SPDX = re.compile(rb"SPDX-License-Identifier:[ \t(]*([a-z0-9][\w.+:-]*(?:[ \t)]+(?:and|or|with)[ \t(]+[a-z0-9][\w.+:-]*)*)", re.I)
_SPDX_PART = re.compile(rb"(?:\b(with)[ \t(]+)?([a-z0-9][\w.+:-]*)", re.I)


def winnow(grams: np.ndarray) -> np.ndarray:
    """The places of the smallest hash in each window of neighbours."""
    if len(grams) < WINDOW:
        return np.arange(len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


def align(notice: list[int], words: list[int], shift: int) -> tuple[int, int, int]:
    """Most words of `notice` found in order in `words`, and the first and last place of them.

    Word i of the notice is looked for within BAND words of place i + `shift`.
    """
    width, none = 2 * BAND + 1, (0, -1, -1)
    before = [none] * (width + 1)
    for i, word in enumerate(notice):
        now = [none] * (width + 1)
        for k in range(width):
            at = i + shift + k - BAND
            best = max(before[k + 1], now[k - 1] if k else none)
            if 0 <= at < len(words) and words[at] == word:
                count, first, _ = before[k]
                best = max(best, (count + 1, first if count else at, -at))
            now[k] = best
        before = now
    count, first, last = max(before)
    return count, first, -last


def _hashes(text: str) -> np.ndarray:
    return np.concatenate([T.words(t, letters_only=True).hash for t in T.slices(pa.array([text]))])


def has_phrases(phrases: list[list[int]], words: list[int]) -> bool:
    """Whether all phrases stand in `words`, each unbroken and after the one before."""
    at = 0
    for phrase in phrases:
        at = next((k + len(phrase) for k in range(at, len(words) - len(phrase) + 1) if words[k:k + len(phrase)] == phrase), -1)
        if at < 0:
            return False
    return True


def identifiers(text: bytes) -> list[tuple[str, int, int]]:
    """The licenses that SPDX-License-Identifier lines name, exceptions left out, and where each stands."""
    return [(part[2].rstrip(b".:").decode(), part.start(2), part.start(2) + len(part[2].rstrip(b".:")))
            for line in _SPDX.finditer(text) for part in _SPDX_PART.finditer(text, line.start(1), line.end(1))
            if not part[1] and part[2].lower() not in (b"and", b"or", b"with")]


class Index:
    """The fingerprints of all notices, each with the notices and places that it comes from."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        found = [_hashes(text) for _, text in notices]
        self.words = [w.tolist() for w in found]
        self.phrases = [[_hashes(x).tolist() for x in re.findall(r"{([^}]*)}", text)] for _, text in notices]
        self.telling = [{w for phrase in phrases for w in phrase} for phrases in self.phrases]
        self.places: dict[int, list[tuple[int, int]]] = {int(T.chains(_hashes("SPDX-License-Identifier"), GRAM)[0]): []}
        for number, w in enumerate(found):
            grams = T.chains(w, GRAM)
            for at in winnow(grams).tolist():
                self.places.setdefault(int(grams[at]), []).append((number, at))
        self.hashes = np.array(sorted(self.places), np.uint64)

    def _candidates(self, hits: list[tuple[int, int]], words: list[int]):
        """Notices found in a text: words matched, notice, first and last word. `hits` are places and their hashes."""
        every, done, tried = set(words), {}, set()
        possible = [telling <= every for telling in self.telling]
        for hit, gram in hits:
            for number, at in self.places[gram]:
                if not possible[number] or hit <= done.get(number, -1) or (number, hit - at) in tried:
                    continue
                tried.add((number, hit - at))
                notice, low = self.words[number], max(0, hit - at - BAND)
                near = words[low:hit - at + len(notice) + BAND]
                some, least = set(near), COVERAGE * len(notice)
                if sum(w in some for w in notice) < least:
                    continue
                count, first, last = align(notice, near, hit - at - low)
                if count >= least and has_phrases(self.phrases[number], near[first:last + 1]):
                    yield count, number, low + first, low + last
                    done[number] = low + last

    def matches(self, texts: T.Texts):
        """Yields text, license, share of its notice that was found, and where it begins and ends, best match first."""
        words = T.words(texts, letters_only=True)
        grams = T.chains(words.hash, GRAM)
        hits = np.flatnonzero(np.isin(grams, self.hashes))
        of = np.searchsorted(words.first, hits, "right") - 1
        for text in np.unique(of).tolist():
            begin, zero = int(words.first[text]), int(texts.offsets[text])
            own = hits[of == text]
            taken: list[tuple[int, int]] = []
            for name, first, last in identifiers(texts.data[zero:texts.offsets[text + 1]].tobytes()):
                taken.append((zero + first, zero + last))
                yield text, name, 1.0, zero + first, zero + last
            found = self._candidates(list(zip((own - begin).tolist(), grams[own].tolist(), strict=True)),
                                     words.hash[begin:int(words.first[text + 1])].tolist())
            for count, number, first, last in sorted(found, key=lambda x: (-x[0], x[0] / -len(self.words[x[1]]), x[2], x[1])):
                span = int(words.start[begin + first]), int(words.end[begin + last])
                k = bisect_left(taken, span)
                if (k == 0 or taken[k - 1][1] <= span[0]) and (k == len(taken) or taken[k][0] >= span[1]):
                    taken.insert(k, span)
                    yield text, self.names[number], count / len(self.words[number]), *span


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every license notice in the texts, one row each, the longest match first where notices overlap.

    `docs` has doc_id and text; `notices` are pairs of a license and a text of three words or
    more, of which those in braces must be found unbroken. Case and marks don't count. Licenses
    that an SPDX-License-Identifier line names have a row each, as written there. Returns doc_id, license, coverage (share of the notice's
    words that was found, 0.8 at least), start and end (code points of the match in the text).
    Null, empty and clean texts have no rows; repeated rows have theirs each.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                        ("start", pa.int64()), ("end", pa.int64())])
    index = Index(notices or NOTICES)

    def make(texts: T.Texts, rows: pa.RecordBatch) -> dict:
        found = list(index.matches(texts))
        points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        zero = points[texts.offsets]
        return {"doc_id": rows.column("doc_id").take(pa.array([x[0] for x in found], pa.int64())),
                "license": [x[1] for x in found], "coverage": [x[2] for x in found],
                "start": [int(points[x[3]] - zero[x[0]]) for x in found],
                "end": [int(points[x[4]] - zero[x[0]]) for x in found]}

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        T.per_text("text", schema, make), "doc_id long, license string, coverage double, start long, end long")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in all `documents`."""
    return find_notices(corpus_table(spark, data_dir, "documents"))
