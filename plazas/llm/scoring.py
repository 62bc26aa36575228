"""Score texts with language models learned from a part of the corpus.

Two models: word frequencies with add-one smoothing, counted over every
training text, and a causal self-attention model over subword ids.

Word counts grow with the corpus, so they are never held in one place. Blocks
of documents keep their texts as codes of the block's own vocabulary; each
vocabulary is dealt over buckets by hash, where counts of all blocks are
added, and the sums return to the blocks that asked.

The attention model starts from a few texts. Then every task trains a copy on
its own blocks, and Spark adds the copies up. So training and counts grow with
the corpus, while the model keeps its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.llm.attention import WIDTH, Attention, Training, begin_training, windows
from plazas.llm.samples import fold, labelled_sample
from plazas.llm.tokens import WordTokens
from plazas.llm.words import Words, chunks, hash_strings, per_text, release_memory, split_words
from plazas.session import materialise
from plazas.sources.tables import TableFolder

ENCODED = "block long, bucket int, payload binary, docs binary, ids binary, sizes binary"
# What a block asks of a bucket: the hash of a word and its count in the block.
ASKED = np.dtype([("word", "<u8"), ("count", "<u4")])


def _short(codes: np.ndarray) -> bytes:
    """Codes below 2**24 in three bytes each; no text of a block holds more words."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def _long(short: bytes) -> np.ndarray:
    codes = np.zeros((len(short) // 3, 4), np.uint8)
    codes[:, :3] = np.frombuffer(short, np.uint8).reshape(-1, 3)
    return codes.view("<u4").ravel()


def _sequences(codes: np.ndarray, words: np.ndarray, ids: np.ndarray, sizes: np.ndarray,
               end: int) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of texts, each between two ``end`` marks, and the lengths.
    ``words`` counts each text's words; word c of the vocabulary has
    ``sizes[c]`` of the ``ids``."""
    first, count = np.cumsum(sizes) - sizes, sizes[codes]
    ends = np.concatenate([[0], np.cumsum(count)])
    flat = ids[np.arange(ends[-1]) + np.repeat(first[codes] - ends[:-1], count)]
    starts = ends[np.concatenate([[0], np.cumsum(words)])]
    return np.insert(flat, np.concatenate([starts[:-1], starts[1:]]), end), np.diff(starts) + 2


def _spelling(words: Words, tokens: WordTokens) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a vocabulary's words, and how many each word has."""
    every = np.arange(len(words.vocabulary) + 1)
    ids, starts = tokens.encode_words(Words(every[:-1], every, words.vocabulary))
    return ids, np.diff(starts)


def begin_model(documents: DataFrame, tokenizer: str | None = None, sample: int = 1_000) -> Training:
    """The model's start, from about ``sample`` texts."""
    end = WordTokens.load(tokenizer).tokenizer.get_vocab_size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.load(tokenizer)
        for batch in chunks(batches):
            words = split_words(batch["text"])
            ids, lengths = _sequences(words.codes, np.diff(words.starts), *_spelling(words, tokens), end)
            parts = np.split(ids.astype(np.int32), np.cumsum(lengths)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary())], ["ids"])
        release_memory()

    chosen = labelled_sample(documents.select("doc_id", "text", F.lit(1).alias("any")), "doc_id", "any", sample)
    parts = [np.frombuffer(v, np.int32) for v in chosen.select("text").mapInArrow(
        run, "ids binary").toArrow()["ids"].to_pylist()]
    return begin_training(np.concatenate([np.zeros(0, np.int32), *parts]),
                          np.array([len(p) for p in parts], np.int64), end + 1)


def _block(row: dict) -> tuple[np.ndarray, ...]:
    """Word codes, one line per document, and the spelling of a written block."""
    return (_long(row["payload"]), np.frombuffer(row["docs"], np.int64).reshape(-1, 4),
            _long(row["ids"]), _long(row["sizes"]).astype(np.int64))


def train_model(blocks: DataFrame, start: Training) -> Attention:
    """Train a copy of ``start`` in every task on all training texts of its
    blocks, and join the copies."""
    end = len(start.seen) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, random = start.part(), np.random.default_rng(0)
        for batch in batches:
            for row in range(batch.num_rows):
                codes, docs, *spelling = _block(batch.slice(row, 1).to_pylist()[0])
                learned = docs[:, 2] == 1
                ids, lengths = _sequences(codes[np.repeat(learned, docs[:, 1])], docs[learned, 1], *spelling, end)
                if len(ids):
                    own.seen += np.bincount(ids, minlength=end + 1)
                    at, counted, _ = windows(lengths)
                    chosen = random.permutation(len(at))
                    own.learn(ids, at[chosen], counted[chosen])
        release_memory()
        rows, seen, weight, values = own.parameters()
        yield pa.RecordBatch.from_arrays([
            pa.array(rows), pa.array(seen), pa.array(weight),
            pa.ListArray.from_arrays(np.arange(0, values.size + 1, 2 * WIDTH, dtype=np.int32), values.ravel())],
            ["row", "seen", "weight", "values"])

    sums = blocks.mapInArrow(run, "row long, seen long, weight long, values array<float>").groupBy("row").agg(
        F.sum("seen").alias("seen"), F.sum("weight").alias("weight"),
        F.array(*[F.sum(F.col("values")[i]) for i in range(2 * WIDTH)]).cast("array<float>").alias("values")).toArrow()
    values = sums["values"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * WIDTH)
    return start.joined(*(sums[c].to_numpy() for c in ("row", "seen", "weight")), values)


def score_texts(documents: DataFrame, training: Column, tokenizer: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens`` (its words and one end
    mark), ``n_known`` (those that training texts hold), ``train_tokens``,
    ``base_score`` and ``score``, the base-10 log-probabilities by word
    frequencies and by the attention model.

    ``training`` selects the rows to learn from. A NULL or empty text is its
    end mark alone; repeated rows count and are scored each; other columns are
    ignored; an empty table gives no rows."""
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, block = WordTokens.load(tokenizer), TaskContext.get().partitionId() << 33
        for batch in chunks(batches):
            words = split_words(batch["text"])
            ids, sizes = _spelling(words, tokens)
            learned = batch["training"].to_numpy(zero_copy_only=False)
            hashes = hash_strings(words.vocabulary)
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            counts = np.bincount(words.codes[np.repeat(learned, np.diff(words.starts))],
                                 minlength=len(order))[order]
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            asked = np.empty(len(order), ASKED)
            asked["word"], asked["count"] = hashes[order], counts
            word = np.repeat(order, sizes[order])
            within = np.arange(len(ids)) - np.repeat(np.cumsum(sizes[order]) - sizes[order], sizes[order])
            ids = ids[(np.cumsum(sizes) - sizes)[word] + within]
            docs = np.stack([batch["doc_id"].fill_null(0).to_numpy(), np.diff(words.starts), learned, batch["doc_id"].is_null().to_numpy(zero_copy_only=False)], axis=1)
            yield pa.RecordBatch.from_arrays([
                pa.array([block] * (buckets + 1), pa.int64()), pa.array([-1, *range(buckets)], pa.int32()),
                pa.array([_short(place[words.codes]), *(asked[a:b].tobytes() for a, b in zip(
                    cuts[:-1], cuts[1:], strict=True))], pa.binary()),
                *(pa.array([once] + [None] * buckets, pa.binary()) for once in (
                    docs.astype(np.int64).tobytes(), _short(ids), _short(sizes[order])))],
                ["block", "bucket", "payload", "docs", "ids", "sizes"])
            block += 1
        release_memory()

    def add(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(v, ASKED) for v in table["payload"].to_pylist()]
        every = np.concatenate(asked)
        _, which = np.unique(every["word"], return_inverse=True)
        total = np.zeros(which.max(initial=-1) + 1, np.int64)
        np.add.at(total, which, every["count"])
        answers = np.split(total[which], np.cumsum([len(a) for a in asked])[:-1])
        return pa.table({
            "block": table["block"], "bucket": table["bucket"], "payload": pa.array([a.tobytes() for a in answers], pa.binary()),
            "words": pa.array([int(total.sum())] + [0] * (len(asked) - 1), pa.int64()),
            "distinct": pa.array([int((total > 0).sum())] + [0] * (len(asked) - 1), pa.int64())})

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    encoded = materialise(rows.mapInArrow(encode, ENCODED))
    counted = materialise(encoded.filter("bucket >= 0").groupBy("bucket").applyInArrow(
        add, "block long, bucket int, payload binary, words long, distinct long"))
    texts = rows.filter("training").count()
    words, distinct = (v or 0 for v in counted.agg(F.sum("words"), F.sum("distinct")).first())
    train_tokens, known = words + texts, distinct + (texts > 0)
    unit = np.log10(train_tokens + known + 1)
    model = train_model(encoded.filter("bucket < 0"), begin_model(documents.filter(training), tokenizer))
    end = len(model.token) - 1

    def finish(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")["payload"].to_pylist()
        count = np.concatenate([np.frombuffer(a, np.int64) for a in answers])
        codes, docs, *spelling = _block(blocks.to_pylist()[0])
        doc_id, n, _, null = docs.T
        score = model.log_probability(*_sequences(codes, n, *spelling, end)) / np.log(10)
        starts = np.concatenate([[0], np.cumsum(n)])
        base = per_text(np.log10(count + 1)[codes], starts) + np.log10(texts + 1) - (n + 1) * unit
        return pa.table({
            "doc_id": pa.array(doc_id, mask=null.astype(bool)), "n_tokens": n + 1,
            "n_known": per_text((count > 0)[codes], starts).astype(np.int64) + (texts > 0),
            "train_tokens": np.full(len(n), train_tokens), "base_score": base,
            "score": score})

    return encoded.filter("bucket < 0").groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        finish, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    held_out = fold("doc_id", 7) == 2
    return score_texts(TableFolder(spark, folder)["documents"], ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
