"""Token ids of whole texts, with each distinct word of a batch tokenised once.

Only for tokenisers that treat white space purely as a separator, so a text's
ids are its words' ids one after the other, and that part letters from
punctuation and lower-case them.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plazas.llm.words import Words, split_words

# Letters that normalising changes one by one, whatever stands beside them.
LETTERS = [chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x250)) if c not in (0xD7, 0xF7, 0x130)]
# Punctuation that forms no contraction and no special token with letters.
_MARKS = r"[!-&(-;=?@\[-`{}~]"
_LETTER = r"[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}]"
# Words whose full encodings, far larger than their ids, are held together.
ENCODED_AT_ONCE = 10_000
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(path: str | None) -> str:
    """``path``, or the word tokeniser in the folder ``TOKENIZER_DIR``, which
    every Python process of the cluster has."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def spread(values: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each code in ``codes``, one code after the other, and where
    they start (one more entry). Code c owns ``sizes[c]`` of the ``values``."""
    first, count = np.cumsum(sizes) - sizes, sizes[codes]
    ends = np.concatenate([[0], np.cumsum(count)])
    return values[np.arange(ends[-1]) + np.repeat(first[codes] - ends[:-1], count)], ends


class WordTokens:
    """A loaded tokeniser. Words are cut into letters and punctuation first, so
    that a word is tokenised once whatever stands around it."""

    _of_path: dict[str, WordTokens] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        normal, units = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = str.maketrans({c: "".join(unit for unit, _ in units(normal(c))) for c in LETTERS})

    @classmethod
    def load(cls, path: str | None) -> WordTokens:
        path = tokenizer_file(path)
        if path not in cls._of_path:
            cls._of_path[path] = cls(path)
        return cls._of_path[path]

    def _ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces``, and how many each has."""
        letters = pc.match_substring_regex(pieces, f"^{_LETTER}+$")
        ids, sizes = array("i"), array("q")
        for piece in pieces.filter(letters).to_pylist():
            tokens = self.model.tokenize(piece.translate(self.spelling))
            ids.extend([t.id for t in tokens])
            sizes.append(len(tokens))
        mixed = pieces.filter(pc.invert(letters)).to_pylist()
        for a in range(0, len(mixed), ENCODED_AT_ONCE):
            for coded in self.tokenizer.encode_batch_fast(mixed[a:a + ENCODED_AT_ONCE], add_special_tokens=False):
                ids.extend(coded.ids)
                sizes.append(len(coded))
        # Those of letters came first; back to the order of the pieces.
        place = np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable").argsort()
        sizes = np.array(sizes)
        return spread(np.array(ids), sizes, place)[0], sizes[place]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids start (one more entry
        than texts). NULL has none."""
        return self.encode_words(split_words(texts, lower=False))

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """``encode`` for texts that are already split."""
        pieces = split_words(pc.replace_substring_regex(
            words.vocabulary, f"^({_MARKS}*)({_LETTER}+)({_MARKS}*)$", r"\1 \2 \3"), lower=False)
        ids, starts = spread(*self._ids(pieces.vocabulary), pieces.codes)
        ids, ends = spread(ids, np.diff(starts[pieces.starts]), words.codes)
        return ids, ends[words.starts]
