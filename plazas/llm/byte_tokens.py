"""Byte-level token ids of whole texts."""

from __future__ import annotations

import base64
import os
from functools import cache

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts were split before merging, as published with it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@cache
def byte_encoding(path: str | None = None) -> tiktoken.Encoding:
    """The encoding of a file of ranks: ``path``, or the one in the folder
    ``TOKENIZER_DIR``, which every Python process of the cluster has. The
    end-of-text mark is one id wherever a text spells it out."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})
