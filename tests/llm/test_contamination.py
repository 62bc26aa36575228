"""Benchmark items in documents, against an alignment of every document with
every item. All texts are made up; the edits stand for paraphrased copies."""

import random

import pytest

from plazas.llm import contamination
from plazas.llm.contamination import contaminated

WORDS = [a + b for a in "ba be ku lo mi ra su ti vo zen".split() for b in "n r s ta mo lik den ora".split()]
ITEMS, DOCUMENTS = "item_id long, text string", "doc_id long, text string"


def best_alignment(text, item):
    """Matched words less replaced, added and missing ones, as a share of the item."""
    best, above = 0, [0] * (len(text) + 1)
    for word in item:
        row = [0]
        for j, other in enumerate(text, 1):
            row.append(max(0, above[j - 1] + (1 if word == other else -1), above[j] - 1, row[-1] - 1))
        best, above = max(best, *row), row
    return best / len(item)


def edit(words, pick, rate):
    out = []
    for word in words:
        kind = pick.random() / rate
        out += [word] if kind > 1 else [pick.choice(WORDS)] if kind > 0.4 else [word, pick.choice(WORDS)] if kind > 0.2 else []
    return out


def test_equals_aligning_everything(spark):
    pick = random.Random(9)
    phrase = pick.choices(WORDS, k=9)
    items = [pick.choices(WORDS[:30], k=pick.randrange(3, 50)) for _ in range(12)]
    items += [[*pick.choices(WORDS, k=15), *phrase, *pick.choices(WORDS, k=15)] for _ in range(8)]
    items.append(["ba", "ku", "lo"] * 9)
    texts = []
    for _ in range(150):
        item = pick.choice(items)
        part = item[pick.randrange(1 + len(item) // 3):] if pick.random() < 0.3 else item
        texts.append([*pick.choices(WORDS, k=30), *edit(part, pick, pick.choice([0.01, 0.15, 0.25])), *phrase,
                      *pick.choices(WORDS[:30], k=30)])
    texts += [["ba", "ku", "lo"] * 200, phrase * 20]
    triples = lambda words: set(zip(words, words[1:], words[2:]))
    # Items of up to eight words can reach half their score without three words in a row, which are required.
    expected = {(d, i): score for d, text in enumerate(texts) for i, item in enumerate(items)
                if (score := best_alignment(text, item)) >= 0.5 and (len(item) > 8 or triples(text) & triples(item))}
    found = contaminated(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCUMENTS).repartition(6),
                         spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], ITEMS)).collect()
    assert {(r.doc_id, r.item_id): pytest.approx(r.score) for r in found} == expected
    assert len(expected) > 80


def test_a_common_phrase_adds_no_alignments(spark):
    pick = random.Random(1)
    phrase = " ".join(pick.choices(WORDS, k=8))
    items = [(i, f"{' '.join(pick.choices(WORDS, k=20))} {phrase} {' '.join(pick.choices(WORDS, k=20))}") for i in range(400)]
    texts = [(i, f"{' '.join(pick.choices(WORDS, k=30))} {phrase}") for i in range(30)]
    seeds = contamination.Seeds(spark.createDataFrame(items, ITEMS).toArrow(), 0.5)
    documents = spark.createDataFrame(texts, DOCUMENTS)
    seeds.keep_rare(contamination.seed_counts(documents, seeds))
    words = contamination.plain_words(documents.toArrow()["text"].combine_chunks())
    assert len(list(seeds.regions(*words))) == 0
    assert len(seeds.hits(*words)[0]) < 200
