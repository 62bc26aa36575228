"""A small causal self-attention model over subword ids, in numpy.

Every id has a vector. A position adds to its own id's vector what one
attention head finds in the positions before it, and the softmax of the sum
weighs ``WIDTH`` components. Each component is a distribution over all ids, so
the exact probability of the next id takes ``WIDTH`` products, not one per id
of the vocabulary.

Vectors and matrices are trained by gradients, components by expected counts:
how often each component wrote each id. Both add up over parts of a corpus.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass

import numpy as np

WIDTH, HEAD, WINDOW, CONTEXT = 64, 16, 32, 4
BATCH = 64
# Ids that each component is taken to have written already, spread as in the whole corpus.
PRIOR = 50.0
# Scores beyond this count as this much, so that no exponential overflows or vanishes.
LARGEST = np.float32(30)
_PAST = np.tril(np.ones((WINDOW, WINDOW), np.float32))
SHAPES = {"place": (WINDOW, WIDTH), "query": (WIDTH, HEAD), "key": (WIDTH, HEAD), "value": (WIDTH, HEAD),
          "out": (HEAD, WIDTH)}


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over sequences that lie one after the other.

    Returns input positions (windows, WINDOW), which of them predict their
    successor, each exactly once over all windows, and the sequence of each
    window. All but the first window of a sequence start with ``CONTEXT``
    positions that only serve as context."""
    step = WINDOW - CONTEXT
    count = np.maximum(1, -(-(lengths - 1 - CONTEXT) // step))
    owner = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    ends = np.cumsum(lengths)
    at = ((ends - lengths)[owner] + nth * step)[:, None] + np.arange(WINDOW)
    counted = (at < ends[owner][:, None] - 1) & ((nth == 0)[:, None] | (np.arange(WINDOW) >= CONTEXT))
    return np.minimum(at, (ends[owner] - 1)[:, None]), counted, owner


def _exp(x: np.ndarray) -> np.ndarray:
    np.clip(x, -LARGEST, LARGEST, out=x)
    return np.exp(x, out=x)


def _total(x: np.ndarray) -> np.ndarray:
    """Sum over the last axis, which stays with length 1; far faster than ``sum`` on short rows."""
    return x @ np.ones((x.shape[-1], 1), np.float32)


def _attend(q: np.ndarray, k: np.ndarray) -> np.ndarray:
    """How much each position takes from itself and those before it."""
    a = _exp(q @ k.transpose(0, 2, 1))
    a *= _PAST
    a /= _total(a)
    return a


@dataclass
class Attention:
    """``token`` holds a vector per id, ``writes`` each component's
    distribution over the ids (a column each), ``layer`` the matrices."""

    token: np.ndarray
    writes: np.ndarray
    layer: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, seen: np.ndarray) -> Attention:
        """``seen`` counts each id in the training texts."""
        random = np.random.default_rng(0)
        token = 0.1 * random.standard_normal((len(seen), WIDTH), np.float32)
        layer = {k: 0.1 * random.standard_normal(s, np.float32) for k, s in SHAPES.items()}
        return cls(token, components(seen[:, None] * random.random((len(seen), WIDTH), np.float32), seen), layer)

    def log_probability(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-probability of each sequence after its first id."""
        w, total = self.layer, np.zeros(len(lengths))
        # What an id and a place bring to each matrix product is the same everywhere.
        inner = np.concatenate([w["query"], w["key"], w["value"]], axis=1)
        of_id, of_place = self.token @ inner, w["place"] @ inner
        at, counted, owner = windows(lengths)
        following = np.append(ids[1:], 0)
        for a in range(0, len(at), BATCH):
            here = at[a:a + BATCH]
            x = ids[here]
            q, k, v = np.split(of_id.take(x, axis=0) + of_place, 3, axis=2)
            h = (_attend(q, k) @ v) @ w["out"]
            h += self.token.take(x, axis=0)
            h += w["place"]
            whole = _total(_exp(h))
            h *= self.writes.take(following[here], axis=0)
            p = np.log((_total(h) / whole)[:, :, 0]) * counted[a:a + BATCH]
            total += np.bincount(owner[a:a + BATCH], p.sum(axis=1, dtype=np.float64), len(total))
        return total

    def gradients(self, x: np.ndarray, y: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
        """Of predicting ids ``y`` after ``x`` where ``use`` says so: each
        component's share in writing each ``y``, and the slopes of the mean loss
        for the vectors of ``x`` and for the matrices."""
        w = self.layer
        e = self.token[x] + w["place"]
        q, k, v = e @ w["query"], e @ w["key"], e @ w["value"]
        a = _attend(q, k)
        found = a @ v
        weight = _exp(e + found @ w["out"])
        weight /= _total(weight)
        share = weight * self.writes[y]
        share /= _total(share)
        dh = (weight - share) * (use[:, :, None] / np.float32(max(use.sum(), 1)))
        df = dh @ w["out"].T
        da, dv = df @ v.transpose(0, 2, 1), a.transpose(0, 2, 1) @ df
        da = a * (da - _total(da * a))
        dq, dk = da @ k, da.transpose(0, 2, 1) @ q
        de = dh + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
        rows = lambda m: m.reshape(-1, m.shape[-1])
        return share, de, {
            "place": de.sum(axis=0), "query": rows(e).T @ rows(dq), "key": rows(e).T @ rows(dk),
            "value": rows(e).T @ rows(dv), "out": rows(found).T @ rows(dh)}


def components(counts: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Distributions over ids from expected counts. Ids never seen count once,
    so every text has a probability."""
    overall = ((seen + 1) / (seen + 1).sum())[:, None]
    return ((counts + PRIOR * overall) / (counts.sum(axis=0) + PRIOR)).astype(np.float32)


def _sum_by_id(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.diff(ids[order], prepend=-1))
    return ids[order][first], np.add.reduceat(values[order], first, axis=0)


class Training:
    """Improves a model window by window (AdaGrad, with one step size per id's
    vector) and adds up expected counts. ``part`` gives a copy that goes on
    with other texts; ``parameters`` and ``joined`` bring such copies together."""

    def __init__(self, model: Attention, seen: np.ndarray, rate: float = 0.1):
        self.model, self.seen, self.rate = model, seen, rate
        self.counts = np.zeros_like(model.token)
        self.used = np.zeros(len(seen), np.int64)
        self.batches = 0
        self.squares = {k: np.full(s, 1e-6, np.float32) for k, s in SHAPES.items()}
        self.token_squares = np.full((len(seen), 1), 1e-6, np.float32)

    def part(self) -> Training:
        other = copy.deepcopy(self)
        other.seen, other.used = np.zeros_like(self.seen), np.zeros_like(self.used)
        other.counts, other.batches = np.zeros_like(self.counts), 0
        return other

    def learn(self, ids: np.ndarray, at: np.ndarray, counted: np.ndarray, refresh: int | None = None) -> None:
        """``refresh`` also renews the components, every so many batches."""
        for a in range(0, len(at), BATCH):
            here, use = at[a:a + BATCH], counted[a:a + BATCH]
            if not use.any():
                continue
            x, y = ids[here], ids[np.minimum(here + 1, len(ids) - 1)]
            share, slope, slopes = self.model.gradients(x, y, use)
            written, sums = _sum_by_id(y[use], share[use])
            self.counts[written] += sums
            touched, slope = _sum_by_id(x.ravel(), slope.reshape(-1, WIDTH))
            self.used += np.bincount(x.ravel(), minlength=len(self.used))
            self.token_squares[touched] += (slope * slope).mean(axis=1, keepdims=True)
            self.model.token[touched] -= self.rate * slope / np.sqrt(self.token_squares[touched])
            for k, g in slopes.items():
                self.squares[k] += g * g
                self.model.layer[k] -= 0.2 * self.rate * g / np.sqrt(self.squares[k])
            self.batches += 1
            if refresh and self.batches % refresh == 0:
                self.model.writes = components(self.counts, self.seen)
                self.counts *= 0.5

    def parameters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rows that add up over parts: their numbers (ids, and below 0 the
        matrices in rows of ``WIDTH``), how often each id was seen, the weight
        of a row, and its values: parameters times weight, then expected counts."""
        ids = np.flatnonzero(self.seen + self.used)
        matrices = np.concatenate([self.model.layer[k].ravel() for k in SHAPES]).reshape(-1, WIDTH)
        rows = np.concatenate([ids, -1 - np.arange(len(matrices))])
        weight = np.concatenate([self.used[ids], np.full(len(matrices), self.batches)])
        values = np.concatenate([self.model.token[ids], matrices]) * weight[:, None]
        counts = np.concatenate([self.counts[ids], np.zeros_like(matrices)])
        return (rows, np.concatenate([self.seen[ids], np.zeros(len(matrices), np.int64)]), weight,
                np.concatenate([values, counts], axis=1, dtype=np.float32))

    def joined(self, rows: np.ndarray, seen: np.ndarray, weight: np.ndarray, values: np.ndarray) -> Attention:
        """The model of all parts, from the sums of their ``parameters``: mean
        vectors and matrices, and components from all expected counts. What no
        part has used stays as it is here."""
        token, every, counts = self.model.token.copy(), np.zeros_like(self.seen), np.zeros_like(self.counts)
        matrices = np.concatenate([self.model.layer[k].ravel() for k in SHAPES]).reshape(-1, WIDTH)
        every[rows[rows >= 0]] = seen[rows >= 0]
        counts[rows[rows >= 0]] = values[rows >= 0, WIDTH:]
        mean = values[:, :WIDTH] / np.maximum(weight, 1)[:, None]
        for target, own, at in ((token, rows >= 0, rows), (matrices, rows < 0, -1 - rows)):
            own = own & (weight > 0)
            target[at[own]] = mean[own]
        cuts = np.cumsum([np.prod(s) for s in SHAPES.values()])[:-1]
        layer = {k: m.reshape(s) for (k, s), m in zip(SHAPES.items(), np.split(matrices.ravel(), cuts), strict=True)}
        return Attention(token, components(counts, every), layer)


def begin_training(ids: np.ndarray, lengths: np.ndarray, vocabulary: int, batches: int = 400) -> Training:
    """Train on random windows of a few sequences: the common start of all parts."""
    seen = np.bincount(ids, minlength=vocabulary)
    training = Training(Attention.untrained(seen), seen)
    if len(ids):
        at, counted, _ = windows(lengths)
        own = np.random.default_rng(0).integers(len(at), size=batches * BATCH)
        training.learn(ids, at[own], counted[own], refresh=20)
    return training
