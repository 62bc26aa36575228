"""Ranked search against scores computed document by document in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from plazas.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(documents, items, top):
    """(item, rank, document, score) straight from the definition."""
    held = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    number, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(term for _, c in held for term in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms_of(text))
    rows = []
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, counts in held:
            length = 100 - 90 + (90 * sum(counts.values()) * number) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * length)) for t in terms if counts[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_bytes", [4 << 20, 40])
def test_equals_the_definition(spark, block_bytes):
    pick = random.Random(5)
    words = ["Ana", "an", "ANA", "é", "É", "x1", "漢字", "a", "b", "c-d", "e_f", "\x00", "g h", "\U0001f600", "1"]
    texts = [pick.choice([" ", "\n", ", ", "--"]).join(pick.choices(words, k=pick.randrange(40))) for _ in range(300)]
    texts += [None, "", "...", "zebra", "ana " * 30_000, *[texts[0]] * 60]
    documents = [(i * 7 % 400, t) for i, t in enumerate(texts)] + [(None, "zebra é")]
    items = [(1, "ana, é x1!"), (2, "an an an zebra"), (3, None), (4, "..."), (5, "unheard"), (6, "b c"), (6, "d"),
             (7, " ".join(words)), (None, "漢字"), (1, "ana, é x1!")]
    found = search(
        spark.createDataFrame([(d, t, 0) for d, t in documents], "doc_id long, text string, score int").repartition(9),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int"),
        top=5, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(documents, items, 5)


@pytest.mark.parametrize(("documents", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_rank(spark, documents, items):
    assert search(spark.createDataFrame(documents, "doc_id long, text string"),
                  spark.createDataFrame(items, "item_id long, text string")).count() == 0
