"""The audit of text filters against removing documents one filter after the other."""

import itertools
import random
import re

from pitwall.llm.filter_audit import audit_text_filters, removal_steps
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fails(row, rows) -> str:
    """Letters of the filters that a row (id, text, lang) fails."""
    text = row[1] or ""
    words = WORD.findall(text)
    found = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
    found += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
    return found + "E" * any((other[1] or "") == text and other[0] < row[0] for other in rows)


def test_every_order(spark):
    """Made-up documents: copies across languages, null and empty texts, missing labels and languages."""
    rng = random.Random(5)
    numbered = " ".join(f"word{i}" for i in range(120))
    kinds = [prose(1, 150), prose(2, 30), numbered, numbered.upper(), numbered + " #", "SHORT & LOUD", None, "", " \t", "ünï " * 120, numbered + "\x1c|"]
    rows = [(i, rng.choice(kinds), rng.choice(["en", "de", None, ""])) for i in range(150)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n long, part string").repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in audit_text_filters(documents, marks).collect()}
    failed = {row[0]: fails(row, rows) for row in rows}
    assert len(found) == 3 * 600
    for part in ("en", "de", ""):
        own, shares = [r[0] for r in rows if (r[2] or "") == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(own)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in failed[i]}
                failing = {i for i in own if letter in failed[i]}
                r = found[part, order, step]
                assert (r.removed, r.redundant, r.kept) == (len(gone), len(failing - left), len(left - gone))
                assert r.unique_fails == sum(failed[i] == letter for i in own)
                assert r.good_lost == sum(labels.get(i, (0, 0))[0] == 1 for i in gone)
                assert r.toxic_lost == sum(labels.get(i, (0, 0))[1] == 1 for i in gone)
                left -= gone
                shares[letter] += len(gone)
        assert all(found[part, order, step].shapley == shares[order[step - 1]] for p, order, step in found if p == part)


def test_odd_rows(spark):
    """Repeated rows are copies of one another, and rows without an id come last."""
    text = " ".join(f"word{i}" for i in range(120))
    documents = spark.createDataFrame([(None, text, "en"), (7, text, "en"), (7, text, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(None, 1, 1), (7, 1, 0), (7, 0, None)], "doc_id long, quality int, toxic int")
    row = audit_text_filters(documents, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.removed, row.kept, row.good_lost, row.toxic_lost, row.shapley) == (2, 1, 1, 0, 240)
    assert audit_text_filters(documents.limit(0), labels).count() == 0


def test_steps_of_three_filters():
    orders, steps = removal_steps(3)
    assert orders.tolist()[3] == [1, 2, 0]
    assert steps[3].tolist() == [3, 2, 0, 0, 1, 1, 0, 0]
