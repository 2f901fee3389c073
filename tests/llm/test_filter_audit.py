"""Filter figures against running the filters in every order over the documents."""

import re
from itertools import permutations

import pytest

from shopquant.llm.filter_audit import FIGURES, run_filter_audit

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def plain_audit(docs, labels):
    failed, first = {}, {}
    for doc, text, _ in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    for row, (doc, text, _) in enumerate(docs):
        text = text or ""
        words = [w for w in SPACE.split(text) if w]
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc}
        failed[row] = {f for f, fails in tests.items() if fails}
    for part in {lang or "" for _, _, lang in docs}:
        own = [row for row, (_, _, lang) in enumerate(docs) if (lang or "") == part]
        shares, steps = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = own
            for step, test in enumerate(order, 1):
                removed = [r for r in left if test in failed[r]]
                left = [r for r in left if test not in failed[r]]
                shares[test] += len(removed)
                marks = [labels.get(docs[r][0], (0, 0)) for r in removed]
                steps.append((part, "".join(order), step, len(left), len(removed),
                              sum(test in failed[r] for r in own) - len(removed),
                              sum(failed[r] == {test} for r in own),
                              sum(good == 1 for good, _ in marks), sum(toxic == 1 for _, toxic in marks)))
        for row in steps:
            yield *row, shares[row[1][row[2] - 1]]


@pytest.fixture
def folder(spark, tmp_path):
    def write(docs, labels):
        spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(
            str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)
    return write


def test_figures_equal_running_every_order(spark, folder):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [None, "", "short", "SHORT AND LOUD", long, long, long + " 5%", "tea\tand\ncake " * 100, long.upper(),
             " " + long, "a | b", "Ärger  Öl", "short", "\x0b", long + " #"]
    docs = [(i, t, ["en", "de", None, "en", ""][i % 5]) for i, t in enumerate(texts)] + [(4, long, "en"), (3, "tie", "en")]
    labels = [(0, 1, 0), (2, 1, 1), (5, 1, 0), (6, 0, 1), (7, None, 1), (12, 1, None), (99, 1, 1)]
    found = run_filter_audit(spark, folder(docs, labels)).collect()
    got = sorted(tuple(r[c] for c in ("part", "filter_order", "step", *FIGURES)) for r in found)
    assert got == sorted(plain_audit(docs, {d: (q, t) for d, q, t in labels}))


def test_no_documents(spark, folder):
    assert run_filter_audit(spark, folder([], [])).collect() == []
