"""The filter audit against running every order of the filters over built documents."""

import re
from collections import defaultdict
from itertools import permutations
from math import factorial

import pytest

from snapshot_history.llm.filter_audit import FILTERS, audit_orders, document_failures, neighbour_swaps

LONG = " ".join(f"word{i}" for i in range(120))
#: Made up for the test: copies over parts, nulls, blanks, words parted by other than ASCII space, repeated rows and ids.
DOCUMENTS = [
    (1, LONG, "en"), (2, LONG, "de"), (3, LONG, "en"), (3, LONG, "en"), (4, LONG + " $", "en"), (5, LONG.upper(), "en"),
    (6, None, "en"), (7, "", None), (8, " \n", ""), (9, "a " * 150, "de"), (10, "a " * 150 + "% A", "de"),
    (11, "é è " * 99 + "É", "fr"), (None, LONG, "en"), (None, "x", "en"), (12, "x", "en"), (1, "x", "en"),
    (13, " ".join(["Aa"] * 20 + [f"w{i}" for i in range(80)]), "fr"), (14, "word " * 30_000, "de"),
]
LABELS = [(1, 1, 0), (2, 0, 1), (3, 1, None), (3, 0, 1), (4, None, 1), (9, 1, 1), (None, 1, 1), (99, 1, 1), (12, 1, 0)]


def expected(documents, labels):
    """{(part, order, step): the counts}, from running each order."""
    first = {}
    for i, text, _ in documents:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    parts = defaultdict(list)
    for i, text, lang in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": i is not None and first[text] < i,
        }
        parts[lang or ""].append(({name for name in FILTERS if failed[name]}, i in good, i in toxic))
    rows = {}
    for part, members in parts.items():
        totals, steps = defaultdict(int), []
        for order in permutations(FILTERS):
            left = members
            for step, name in enumerate(order, 1):
                removed, left = [m for m in left if name in m[0]], [m for m in left if name not in m[0]]
                totals[name] += len(removed)
                earlier = sum(name in m[0] for m in members) - len(removed)
                alone = sum(m[0] == {name} for m in members)
                counts = len(left), len(removed), earlier, alone, sum(m[1] for m in removed), sum(m[2] for m in removed)
                steps.append(((part, "".join(order), step), counts, name))
        rows |= {key: (*counts, totals[name]) for key, counts, name in steps}
    return rows


def test_audit_equals_running_every_order(spark):
    documents = spark.createDataFrame([(*row, 5) for row in DOCUMENTS], "doc_id long, text string, lang string, mask int")
    labels = spark.createDataFrame([(*row, "p") for row in LABELS], "doc_id long, quality int, toxic int, part string")
    found = audit_orders(document_failures(documents, labels)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected(DOCUMENTS, LABELS)
    assert len(found) == 4 * 120 * 5
    assert audit_orders(document_failures(documents.limit(0), labels)).count() == 0
    unlabelled = audit_orders(document_failures(documents, labels.limit(0)))
    assert unlabelled.where("good_lost + toxic_lost > 0").count() == 0


@pytest.mark.parametrize("n", range(1, 7))
def test_swaps_of_neighbours_visit_every_order_once(n):
    order, seen = list(range(n)), {tuple(range(n))}
    for at in neighbour_swaps(n):
        order[at : at + 2] = order[at + 1], order[at]
        seen.add(tuple(order))
    assert len(seen) == factorial(n) == 1 + sum(1 for _ in neighbour_swaps(n))
