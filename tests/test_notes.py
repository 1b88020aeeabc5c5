"""Copied call notes, against comparing every two notes of a rep."""

import random
import re
import unicodedata
from collections import defaultdict

import pytest
from salesops.plans import analytics, common
from salesops.sources import load

SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def brute_force(rows):
    """(task_id, owner_id, group_id, notes) by looking at all pairs."""
    sets = defaultdict(dict)
    for task, owner, text in set(rows):
        words = [w for w in SPACE.split(unicodedata.normalize("NFC", text or "").lower()) if w]
        if owner is not None and len(words) >= 8:
            sets[owner][task] = {tuple(words[i:i + 3]) for i in range(len(words) - 2)}
    out = set()
    for owner, notes in sets.items():
        group = {t: t for t in notes}
        for a in notes:
            for b in notes:
                if a < b and group[a] != group[b] and 2 * len(notes[a] & notes[b]) >= len(notes[a] | notes[b]):
                    old, new = sorted([group[a], group[b]])[::-1]
                    group = {t: new if g == old else g for t, g in group.items()}
        sizes = defaultdict(int)
        for g in group.values():
            sizes[g] += 1
        out |= {(t, owner, g, sizes[g]) for t, g in group.items() if sizes[g] > 1}
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_equal_brute_force(spark, request, folder):
    data = request.getfixturevalue(folder)
    columns = ["task_id", "owner_id", "description"]
    rows = [tuple(r) for t in (common.raw_tasks(spark, data), load(spark, data, "task_notes")) for r in t.select(columns).collect()]
    want = brute_force(rows)
    got = analytics.call_note_duplicates(spark, data).collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want
