import re
from collections import Counter
from itertools import permutations

from salesops.llm import filter_audit
from tests.llm.conftest import documents


def brute_force(rows, good, toxic):
    """Apply the filters one after the other to each part, in every order."""
    seen = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            seen[text or ""] = min(doc_id, seen.get(text or "", doc_id))
    fails = []
    for doc_id, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and seen[text] < doc_id}
        fails.append((doc_id, part or "", {k for k, v in tests.items() if v}))
    out, total = {}, Counter()
    for part in {p for _, p, _ in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in fails if p == part]
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [x for x in left if name not in x[1]]
                total[part, name] += len(gone)
                failing = [f for _, p, f in fails if p == part and name in f]
                out[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(f == {name} for f in failing),
                                          sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    return {(*k, *v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_brute_force(spark, odd_rows):
    long = " ".join(f"word{k}" for k in range(250))
    rows = [(i, t, ["en", "de", None, ""][k % 4]) for k, (i, t, _) in enumerate(odd_rows)]
    rows += [(20, long, "en"), (21, long, "de"), (22, long, "en"), (23, long + " A&B", "en"), (24, long.upper(), "en"), (25, None, "de")]
    good, toxic = {20, 22, 24, 3, 999}, {21, 22, 5}
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic) or None) for i in good | toxic] * 2,
                                   "doc_id long, quality int, toxic int")
    docs = documents(spark, [r for r in rows]).selectExpr("doc_id", "text", "source as lang", "part", "n_chars as mask")
    got = filter_audit.audit(docs, labels).collect()
    assert len(got) == 600 * 3
    assert set(map(tuple, got)) == brute_force(rows, good, toxic)


def test_no_documents(spark, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(no_documents, labels).count() == 0
