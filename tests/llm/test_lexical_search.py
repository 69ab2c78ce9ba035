"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gnssflow.llm.lexical_search import FAN, BallTree, search_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top=10):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    filled = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * filled // max(total, 1)
            scores.append((sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                               * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text) if t in c), doc_id))
        ranked = sorted((-s, d) for s, d in scores if s > 0)[:top]
        found += [(item_id, i + 1, d, -s) for i, (s, d) in enumerate(ranked)]
    return sorted(found, key=repr)


def search(spark, docs, items, **options):
    rows = search_texts(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string"), **options).collect()
    return sorted(((r.item_id, r.rank, r.doc_id, r.score) for r in rows), key=repr)


def test_finds_what_scoring_every_document_finds(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(80)] + ["Éa", "éa", "ÀB", "x_y", "7", "ß"]
    chosen = [w for i, w in enumerate(words) for _ in range(1 + 300 // (i + 1))]
    docs = [(i, " ".join(rng.choice(chosen) for _ in range(rng.choice([1, 3, 20, 60])))) for i in range(700)]
    # Odd rows: null, empty and blank texts, signs only, copies, a repeated row, a very long text.
    docs += [(1000, None), (1001, ""), (1002, " \n"), (1003, "?!"), (1004, docs[5][1]), (5, docs[5][1]), docs[9], docs[9],
             (1005, "w3 W4-w5 " * 200_000)]
    items = [(i, " ".join(rng.choice(words) for _ in range(12))) for i in range(12)]
    items += [(20, None), (21, "nothing like it"), (22, "w1 w1 W1"), (None, "w2 w70")]
    assert search(spark, docs, items) == plain_search(docs, items)


def test_repeated_items_and_empty_tables(spark):
    docs = [(1, "red kite"), (2, "red"), (3, "blue kite")]
    assert search(spark, docs, [(1, "kite"), (1, "kite"), (1, "red")]) == plain_search(docs, [(1, "kite red")])
    assert search(spark, [], [(1, "kite")]) == [] and search(spark, docs, []) == []


def test_several_passes_find_the_same(spark, monkeypatch):
    docs = [(i, f"a{i % 7} b{i % 5} c{i % 3}") for i in range(60)]
    items = [(i, f"a{i} b{i} c{i}") for i in range(9)]
    monkeypatch.setattr("gnssflow.llm.lexical_search.ITEM_BYTES", 20)
    assert search(spark, docs, items, top=4) == plain_search(docs, items, 4)


@pytest.mark.parametrize("rows", [1, 8, 9, 700])
def test_no_document_exceeds_the_bound_of_its_nodes(rows):
    rng = np.random.default_rng(rows)
    impacts = (rng.integers(0, 1_000_000, (rows, 12)) * (rng.random((rows, 12)) < 0.3)).astype(np.int32)
    tree = BallTree(impacts)
    terms, weights = rng.choice(12, 4, replace=False), rng.integers(0, 9000, 4)
    scores = impacts[:, terms] @ weights
    for level, nodes in enumerate(tree.levels):
        bounds = tree.bounds(level, 0, len(nodes), terms, weights)
        assert all(score <= bounds[i // FAN ** level] for i, score in enumerate(scores))
    assert len(nodes) == 1
