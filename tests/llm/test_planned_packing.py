"""Packing by a plan over lengths: whole tokens, gapless sequences, few of them."""

import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plazas.llm.byte_tokens import END_OF_TEXT, byte_encoding
from plazas.llm.planned_packing import cut_documents, place_pieces, plan_slots


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def best_fit_decreasing(lengths: list[int], size: int) -> int:
    """Sequences that best fit needs when it takes the pieces one by one."""
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, left in enumerate(room) if left >= length]
        if fits:
            room[min(fits, key=lambda i: room[i])] -= length
        else:
            room.append(size - length)
    return len(room)


@given(st.integers(1, 30).flatmap(lambda size: st.tuples(
    st.just(size), st.dictionaries(st.integers(1, size), st.integers(1, 40), max_size=8))))
def test_plan_equals_best_fit_piece_by_piece(case):
    size, counts = case
    slots = plan_slots(counts, size)
    placed: dict[int, list[tuple[int, int]]] = {}
    for i, (length, rank, each, sequence, offset) in enumerate(slots):
        more = i + 1 < len(slots) and slots[i + 1][0] == length
        for k in range((slots[i + 1][1] if more else counts[length]) - rank):
            placed.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
    assert sorted(n for parts in placed.values() for _, n in parts) == sorted(
        n for n, count in counts.items() for _ in range(count))
    for parts in placed.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    assert len(placed) == best_fit_decreasing([n for n, count in counts.items() for _ in range(count)], size)


def test_a_plan_does_not_grow_with_the_documents():
    few = plan_slots({n: 1_000 + n for n in range(1, 1025)}, 1024)
    many = plan_slots({n: 10 ** 9 + n for n in range(1, 1025)}, 1024)
    assert len(many) < 4 * 1024 and len(few) < 4 * 1024


def test_documents_come_back_whole(spark, tokenizer):
    texts = [None, "", "a b", "one  two\n\n three  é 漢字 \U0001f600", f"a {END_OF_TEXT} b{END_OF_TEXT}", "x" * 9_000,
             *["same words here"] * 40, "many words of one long text " * 700]
    documents = spark.createDataFrame([(i, t, i, -i) for i, t in enumerate(texts)],
                                      "doc_id int, text string, length int, sequence_id int")
    rows = place_pieces(cut_documents(documents.repartition(5), size=64), size=64).toPandas()

    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(p, "<u4") for p in pieces.token_ids])
        assert ids.tolist() == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        assert pieces.piece.tolist() == list(range(len(pieces)))
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert (pieces.length[1:] == 64).all()
    assert set(rows.doc_id) == set(range(len(texts)))
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (rows.offset == ends - rows.length).all() and ends.max() <= 64
    assert rows.sequence_id.nunique() == best_fit_decreasing(rows.length.tolist(), 64)


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert place_pieces(cut_documents(documents)).count() == 0


@given(text=st.text(alphabet=" \n\t\u00a0ab'sé1漢.<|", max_size=60))
def test_ids_equal_those_of_the_other_tokeniser_library(tokenizer, text):
    assert byte_encoding().encode(text, allowed_special={END_OF_TEXT}) == tokenizer.encode(
        text, add_special_tokens=False).ids
