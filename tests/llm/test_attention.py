"""The attention model by itself: exact probabilities, right slopes, parts that add up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plazas.llm import attention
from plazas.llm.attention import SHAPES, WIDTH, Attention, begin_training, windows
from plazas.llm.scoring import score_texts

IDS = 40


def sequences(seed, count=60, length=50):
    """Made-up ids that mostly count upwards."""
    random = np.random.default_rng(seed)
    steps = np.where(random.random((count, length)) < 0.9, 1, random.integers(IDS, size=(count, length)))
    return (steps.cumsum(axis=1) % IDS).ravel(), np.full(count, length)


def test_windows_predict_every_token_once():
    lengths = np.array([2, 5, 32, 33, 36, 37, 61, 200])
    at, counted, owner = windows(lengths)
    starts = np.cumsum(lengths) - lengths
    expected = np.concatenate([s + np.arange(n - 1) for s, n in zip(starts, lengths, strict=True)])
    assert sorted(at[counted]) == expected.tolist()
    assert (np.bincount(owner, counted.sum(axis=1)) == lengths - 1).all()


def test_probabilities_of_all_next_ids_sum_to_one():
    model = begin_training(*sequences(1), IDS, batches=30).model
    for context in ([3], [5, 6, 7], list(range(20))):
        both = [model.log_probability(np.array([*context, i]), np.array([len(context) + 1]))[0] for i in range(IDS)]
        before = model.log_probability(np.array(context), np.array([len(context)]))[0] if len(context) > 1 else 0
        assert np.exp(np.array(both) - before).sum() == pytest.approx(1, abs=1e-4)


def test_slopes_equal_differences(monkeypatch):
    ids, lengths = sequences(2, count=2, length=33)
    at, use, _ = windows(lengths)
    model = Attention.untrained(np.bincount(ids, minlength=IDS))
    _, _, slopes = model.gradients(ids[at], ids[np.minimum(at + 1, len(ids) - 1)], use)
    loss = lambda: -model.log_probability(ids, lengths).sum() / use.sum()
    for name in SHAPES:
        place = np.unravel_index(np.abs(slopes[name]).argmax(), SHAPES[name])
        ends = []
        for change in (0.05, -0.1):
            model.layer[name][place] += change
            ends.append(loss())
        assert (ends[0] - ends[1]) / 0.1 == pytest.approx(slopes[name][place], rel=0.05, abs=2e-5)


def test_training_learns_what_follows():
    ids, lengths = sequences(3)
    model = begin_training(*sequences(1), IDS, batches=200).model
    assert model.log_probability(ids, lengths).sum() / (lengths - 1).sum() > 0.6 * np.log(1 / IDS)


def test_parts_join_to_their_mean():
    start = begin_training(*sequences(1), IDS, batches=20)
    parts = [start.part(), start.part()]
    for seed, part in enumerate(parts):
        ids, lengths = sequences(seed)
        at, counted, _ = windows(lengths)
        part.seen += np.bincount(ids, minlength=IDS)
        part.learn(ids, at, counted)
    total = {}
    for part in parts:
        for row, *sums in zip(*part.parameters(), strict=True):
            total[row] = [a + b for a, b in zip(total.get(row, (0, 0, 0)), sums, strict=True)]
    rows = sorted(total)
    model = start.joined(np.array(rows), *(np.array([total[r][i] for r in rows]) for i in range(3)))
    used = np.stack([p.used for p in parts])[:, :, None]
    mean = (used * np.stack([p.model.token for p in parts])).sum(axis=0) / used.sum(axis=0)
    assert np.allclose(model.token, mean, atol=1e-4)
    for name in SHAPES:
        assert np.allclose(model.layer[name], (parts[0].model.layer[name] + parts[1].model.layer[name]) / 2, atol=1e-4)
    assert np.allclose(model.writes, attention.components(parts[0].counts + parts[1].counts, parts[0].seen + parts[1].seen))
    assert model.writes.shape == (IDS, WIDTH) and np.allclose(model.writes.sum(axis=0), 1, atol=1e-4)


def test_every_training_token_trains_the_model(spark, monkeypatch):
    """The texts are made up for the test."""
    texts = [(i, " ".join(f"w{(i * j) % 97}" for j in range(1, 200))) for i in range(12)]
    words = spark.createDataFrame(texts, "doc_id long, text string")
    totals = []
    joined = attention.Training.joined

    def watched(self, rows, seen, weight, values):
        # Each predicted id adds one to the expected counts; all ids but the first of each text are predicted.
        totals.append((values[rows >= 0, WIDTH:].sum(), seen.sum() - len(texts)))
        return joined(self, rows, seen, weight, values)

    monkeypatch.setattr(attention.Training, "joined", watched)
    assert score_texts(words, F.lit(True)).count() == len(texts)
    assert totals[0][0] == pytest.approx(totals[0][1], rel=1e-3)


def test_no_training_texts_and_no_texts(spark):
    rows = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    got = score_texts(rows, F.lit(False)).toPandas()
    assert (got.train_tokens == 0).all() and np.isfinite(got.score).all()
    assert score_texts(rows.limit(0), F.lit(True)).count() == 0
