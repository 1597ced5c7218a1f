"""The audit against filters applied one after the other in plain Python."""

import random
import re
from itertools import permutations

from pipelens.llm.filter_audit import audit_filters, paths


def fails(docs):
    """The letters each document fails, by its place."""
    found = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any((other or "") == text and doc_id is not None and (i is None or i < doc_id) for i, other, _ in docs)
        tests = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": smaller,
        }
        found.append({letter for letter, hit in tests.items() if hit})
    return found


def plain_audit(docs, labels):
    failed = fails(docs)
    rows = {}
    for part in {source or "" for _, _, source in docs}:
        members = [k for k, (_, _, source) in enumerate(docs) if (source or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order):
                gone = [k for k in left if letter in failed[k]]
                left = [k for k in left if letter not in failed[k]]
                shapley[letter] += len(gone)
                rows[part, "".join(order), step + 1] = [
                    len(left),
                    len(gone),
                    sum(letter in failed[k] for k in members) - len(gone),
                    sum(failed[k] == {letter} for k in members),
                    sum(labels.get(docs[k][0], (0, 0))[0] == 1 for k in gone),
                    sum(labels.get(docs[k][0], (0, 0))[1] == 1 for k in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_audit(spark):
    rng = random.Random(4)
    words = ["a", "b", "Cc", "dé", "e|", "#f", *map(str, range(90))]
    texts = [" ".join(rng.choices(words[: rng.choice([3, 20, 96])], k=rng.choice([0, 5, 49, 50, 51, 90]))) for _ in range(60)]
    texts += [None, "", " \n", "A", "x" * 5000]
    docs = [(i, rng.choice(texts), rng.choice(["s1", "s2", "s2", None, ""])) for i in range(400)]
    docs += [(7, docs[7][1], "s1"), (None, docs[3][1], "s3"), (None, docs[3][1], "s3")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 0, 1])) for i in range(0, 500, 2)}
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, source string, failed int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    rows = audit_filters(table, marks).collect()
    assert len(rows) == 600 * 4
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert found == plain_audit(docs, labels)
    assert audit_filters(table.limit(0), marks).count() == 0


def test_paths_are_numbers_of_orders():
    reach, leave = paths(3)
    assert reach == [1, 1, 1, 2, 1, 2, 2, 6] and leave == [6, 2, 2, 1, 2, 1, 1, 1]
