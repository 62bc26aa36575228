"""Language of documents, decided in two steps: the family, then the language.

Linear support vector machines over hashed letter pairs and triples first
pick the family; within it, one machine per pair of languages votes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.llm.samples import fold, labelled_sample
from plazas.llm.words import chunks, plain_texts, release_memory
from plazas.sources.tables import TableFolder

# ISO 639-1 codes by language family; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
UNDETERMINED = "und"
DIMENSIONS = 4096
# Every ASCII byte that is no letter separates words.
_LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def family_of(language: str) -> str:
    return next((f for f, codes in FAMILIES.items() if language in codes), language)


def letter_profile(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs and triples, per text."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i, text in enumerate(pc.utf8_lower(plain_texts(texts))):
        raw = _LETTER[np.frombuffer(text.as_buffer(), np.uint8)]
        pairs = (raw[1:] << 8) + raw[:-1]
        triples = (pairs[1:] << 8) + raw[:-2]
        hashed = np.concatenate([pairs * np.uint32(2654435761), triples * np.uint32(2246822519)]) >> 20
        if len(hashed):
            rows[i] = np.bincount(hashed, minlength=DIMENSIONS) / len(hashed)
    return np.sqrt(rows)


def fit_margin(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (the last is the intercept) of a linear support vector machine
    with squared hinge loss, both classes weighing the same; y is -1 or 1."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (ridge * ahead - 2 * (x.T @ (weight * y * slack)))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w.astype(np.float32)


@dataclass
class LanguageModel:
    families: list[str]
    languages: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each profile."""
        if not self.families:
            return np.full(len(x), UNDETERMINED, object), np.zeros(len(x))
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        squash = lambda margin: 1 / (1 + np.exp(-3 * margin))
        sure = squash(x @ self.family_weights.T)
        family, sure = sure.argmax(axis=1), sure.max(axis=1)
        found, score = np.empty(len(x), object), np.zeros(len(x))
        for i, name in enumerate(self.families):
            rows, members = np.flatnonzero(family == i), self.languages[name]
            votes = np.zeros((len(rows), len(members)))
            for a, b in combinations(range(len(members)), 2):
                first = squash(x[rows] @ self.pair_weights[members[a], members[b]])
                votes[:, a] += first
                votes[:, b] += 1 - first
            if len(members) == 1:
                votes += 1
            best = votes.argmax(axis=1)
            found[rows] = np.array(members, object)[best]
            score[rows] = sure[rows] * votes.max(axis=1) / max(1, len(members) - 1)
        return found, score


def fit_languages(documents: DataFrame, sample: int = 800) -> LanguageModel:
    """Train on about ``sample`` documents of each ``lang``; rows without text
    or ``lang`` are left out, repeated rows count each. Without any row left, the
    model knows no language and calls every text undetermined."""
    chosen = labelled_sample(documents.select("doc_id", "text", "lang").filter("text IS NOT NULL"),
                             "doc_id", "lang", sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = letter_profile(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([zlib.compress(r.tobytes(), 1) for r in rows], pa.binary())], ["lang", "row"])

    rows = chosen.select("text", "lang").mapInArrow(run, "lang string, row binary").toArrow()
    if not rows.num_rows:
        return LanguageModel([], {}, np.zeros((0, DIMENSIONS + 1), np.float32), {})
    # Profiles are mostly zeros, so they reach the driver compressed.
    x = np.frombuffer(b"".join(map(zlib.decompress, rows["row"].to_pylist())), np.float32).reshape(-1, DIMENSIONS)
    lang = np.array(rows["lang"].to_pylist(), object)
    languages: dict[str, list[str]] = {}
    for name in sorted(set(lang)):
        languages.setdefault(family_of(name), []).append(name)
    sign = lambda mask: np.where(mask, 1, -1).astype(np.float32)
    pairs = {}
    for members in languages.values():
        for a, b in combinations(members, 2):
            own = (lang == a) | (lang == b)
            pairs[a, b] = fit_margin(x[own], sign(lang[own] == a))
    families = np.stack([fit_margin(x, sign(np.isin(lang, members))) for members in languages.values()])
    del rows, x
    release_memory()
    return LanguageModel(list(languages), languages, families, pairs)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text. A NULL text
    or one without any letter is ``und`` with score 0; other columns are
    ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=4 << 20):
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                found, score = model.predict(letter_profile(part["text"]))
                letters = pc.fill_null(pc.match_substring_regex(part["text"], r"\p{L}"), False)
                letters = letters.to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.where(letters, found, UNDETERMINED), pa.string()),
                     pa.array(np.where(letters, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = TableFolder(spark, folder)["documents"]
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(documents.filter(~held_out))
    return predict_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
