"""Operators on text corpora against brute force, exact round trips and
held-out accuracy. All texts, names and credentials are made up."""

import hashlib
import os
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plazas.llm.boosting import fit_trees
from plazas.llm.contamination import contaminated
from plazas.llm.exact_duplicates import exact_duplicates
from plazas.llm.filtering import without
from plazas.llm.language import fit_languages, predict_languages
from plazas.llm.near_duplicates import near_duplicates
from plazas.llm.packing import pack_documents
from plazas.llm.quality import fit_quality, score_quality
from plazas.llm.scoring import score_texts
from plazas.llm.secret_scan import find_secrets, fit_randomness, labelled_strings
from plazas.llm.tokens import WordTokens, tokenizer_file
from plazas.llm.url_rules import judge_urls

WORDS = [a + b for a in "ba be ku lo mi ra su ti vo zen".split() for b in "n r s ta mo lik den ora".split()]
ODD = [None, "", " \t\n", "é", "one", "One two", "x" * 5000, "a b c d e " * 3000]


def texts(seed, count, size=60):
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS, k=pick.randint(5, size))) for _ in range(count)]


@pytest.fixture(scope="module")
def documents(spark):
    """Random texts, exact and edited copies, odd texts, a repeated row, and
    columns whose names clash with the operators' own."""
    base = texts(1, 60)
    edited = [" ".join(w if i % 25 else "new" for i, w in enumerate(t.split(), 1)) for t in base[:20]]
    values = base + base[:15] + edited + ODD + ODD
    rows = [(i, t, "x", i) for i, t in enumerate(values)]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, keep_id string, score int").cache()


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text).cast("string")])
def test_exact_duplicates(spark, documents, digest):
    """Also with a digest that many different texts share."""
    extra = {"digest": digest} if digest else {}
    rows = [(r.doc_id, r.text or "") for r in documents.collect()]
    got = exact_duplicates(documents, **extra).collect()
    assert len(got) == len(rows)
    text = dict(rows)
    for r in got:
        same = [i for i, t in rows if t == text[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
    assert exact_duplicates(empty(spark)).count() == 0


def test_packing_keeps_every_token(spark, documents):
    tokenizer = Tokenizer.from_file(tokenizer_file(None))
    got = pack_documents(documents.dropDuplicates(["doc_id"]), size=256, buffer_tokens=5000).toPandas()
    for r in documents.dropDuplicates(["doc_id"]).collect():
        own = got[got.doc_id == r.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.token_ids), "<u4")
        assert ids.tolist() == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    padding = total = 0
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
        filled = own.length.sum()
        assert filled <= 256
        total, padding = total + filled, padding + (0 if filled & (filled - 1) == 0 else 256 - filled)
    assert padding < 0.03 * total
    assert pack_documents(empty(spark)).count() == 0


def test_word_tokens_equal_whole_text_tokens():
    sample = ["Don't STOP, it's 12ab!! <|endoftext|> Σς ΑΣ", "ǅ ﬁ é ́x a b c\x1cd", *ODD[1:]]
    ids, starts = WordTokens.load(None).encode(pa.array(sample))
    tokenizer = Tokenizer.from_file(tokenizer_file(None))
    for i, text in enumerate(sample):
        assert ids[starts[i]:starts[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_letters_are_tokenised_without_the_punctuation_around_them():
    tokens = WordTokens(tokenizer_file(None))
    whole, encoded_whole = tokens.tokenizer, []
    text = 'One (two), "Été" one. one; don\'t x<y ÷a'
    tokens.tokenizer = SimpleNamespace(
        encode_batch_fast=lambda part, **k: encoded_whole.extend(part) or whole.encode_batch_fast(part, **k))
    assert tokens.encode(pa.array([text]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids
    assert {w for w in encoded_whole if re.search(r"\w", w)} == {"don't", "x<y", "÷a"}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(*(words[k:] for k in range(5)))) if len(words) >= 5 else {tuple(words)} - {()}


def test_near_duplicates(spark, documents):
    sets = {r.doc_id: shingles(r.text) for r in documents.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(documents).collect()}
    assert got == {(i, len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 20


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 5))
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000], trees=40)
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_quality_and_language_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    known = F.col("doc_id") % 3 != 0
    model = fit_quality(docs, labels.filter(known), sample=500)
    got = score_quality(docs, model).join(labels.filter(~known), "doc_id").toPandas()
    assert ((got.score > 0.5) == (got.quality == 1)).mean() > 0.9
    odd = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())

    languages = fit_languages(docs.filter(known), sample=150)
    got = predict_languages(docs.filter(~known), languages).join(docs, "doc_id").toPandas()
    assert (got.lang_pred == got.lang).mean() > 0.97
    found = {r.doc_id: r.lang_pred for r in predict_languages(odd, languages).collect()}
    assert [found[i] for i in (0, 1, 2)] == ["und"] * 3 and "und" not in (found[3], found[4])


def test_nothing_to_learn_from(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(documents, fit_quality(documents, labels)).collect()} == {0.5}
    found = predict_languages(documents, fit_languages(empty(spark))).collect()
    assert len(found) == documents.count() and {(r.lang_pred, r.score) for r in found} == {("und", 0)}
    assert score_quality(empty(spark), fit_quality(empty(spark), labels)).count() == 0


def test_contamination(spark, documents):
    item = " ".join(texts(7, 1, 61)[0].split() * 3).split()[:40]
    edited = [w for i, w in enumerate(item) if i % 9] + ["tail"]
    docs = spark.createDataFrame([
        (1000, "Before. " + " ".join(item).upper() + "! After."), (1001, "x y " + ", ".join(edited)),
        (1002, " ".join(item[:6]) + " and nothing else of it"), (1003, None)], "doc_id long, text string")
    docs = documents.select("doc_id", "text").unionAll(docs)
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark, items_per_block=1).collect()} == {(1000, 5), (1001, 5)}
    assert contaminated(docs, benchmark.limit(0)).count() == 0
    assert contaminated(empty(spark), benchmark).count() == 0


def test_contamination_with_every_fifth_word_replaced(spark):
    """Most triples of the items are gone; the edited copies are made up for the test."""
    items = [" ".join(random.Random(i).choices(WORDS, k=40)) for i in range(20)]
    edited = [" ".join(w if i % 5 else "new" for i, w in enumerate(t.split(), 1)) for t in items]
    docs = spark.createDataFrame([(i, f"{a} {t} {a}") for i, (t, a) in enumerate(zip(edited, texts(8, 20), strict=True))],
                                 "doc_id long, text string")
    got = contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(20)}
    assert all(r.score == pytest.approx(0.6, abs=0.06) for r in got)


def test_secrets(spark):
    ordinary = spark.createDataFrame([(w + v, False) for w in WORDS for v in WORDS[:20]], "value string, random boolean")
    pick = random.Random(3)
    noise = lambda n: "".join(pick.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=n))
    ratios = fit_randomness(ordinary.unionAll(spark.createDataFrame([(noise(40), True) for _ in range(300)], ordinary.schema)))
    hidden, word = noise(32), "".join(WORDS[:8])
    values = [f'é PassWord: "{noise(8)}" and token=abc', f"key AKIA{'Q7' * 8} {'0f' * 12}", f"see {hidden} not {word}", None, ""]
    got = {r.doc_id: (r.known, r.added) for r in find_secrets(
        spark.createDataFrame(list(enumerate(values)), "doc_id long, text string"), ratios).collect()}
    cut = lambda i, spans: [values[i][s.start:s.end] for s in spans]
    assert cut(0, got[0][0]) == [values[0][2:21]] and cut(1, got[1][0]) == values[1].split()[1:]
    assert got[2] == ([], got[2][1]) and cut(2, got[2][1]) == [hidden]
    assert got[3] == got[4] == ([], [])


def test_random_strings_of_characters_that_no_sample_holds(spark):
    """Keys of letters and digits are found although 2,000 documents hold only
    hexadecimal ones. All keys are made up for the test."""
    pick = random.Random(4)
    noise = lambda characters, n: "".join(pick.choices(characters, k=n))
    base62 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    plain = texts(5, 2000)
    docs = spark.createDataFrame(list(enumerate([f"{t} {noise('0123456789abcdef', 40)}" for t in plain] + plain)),
                                 "doc_id long, text string")
    ratios = fit_randomness(labelled_strings(docs))
    keys = [noise(base62 + extra, n) for extra in ("", "+/") for n in (20, 40) for _ in range(100)]
    words = ["".join(pick.choices(WORDS, k=10)) for _ in range(200)]
    got = find_secrets(spark.createDataFrame(list(enumerate(keys + words)), "doc_id long, text string"), ratios).collect()
    found = {r.doc_id for r in got if r.known or r.added}
    assert len(found & set(range(400))) >= 396 and not found - set(range(400))


def test_ruled_lines_paths_and_names_are_no_secrets(spark):
    """Learned from plain words and hexadecimal keys, both made up for the test."""
    pick = random.Random(8)
    keys = spark.createDataFrame([("".join(pick.choices("0123456789abcdef", k=40)), True) for _ in range(500)],
                                 "value string, random boolean")
    words = ("the of request session factory abstract filter apache commons string utils header images uploads local share "
             "document element class name java thread pool executor server context handler public static void main "
             "content background python example maximum connection size limit proxy default service manager").split()
    ratios = fit_randomness(keys.unionAll(spark.createDataFrame([(w, False) for w in words * 20], keys.schema)))
    plain = ["=" * 36, "-" * 32, "+-" * 20, "call 0034600123456789012345", "org/apache/commons/StringUtilsHeader",
             "https://example.org/content/images/2019/03/background-1234567", "AbstractSessionFactoryContextHandler",
             "java_thread_pool_executor_service", "MAXIMUM_CONNECTION_POOL_SIZE", "/local/share/document/python3/examples"]
    hidden = ["".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=32)) for _ in range(50)]
    got = {r.doc_id: r.added for r in find_secrets(spark.createDataFrame(
        list(enumerate(plain + hidden)), "doc_id long, text string"), ratios).collect()}
    assert [plain[i] for i in range(len(plain)) if got[i]] == []
    assert sum(bool(got[i]) for i in range(len(plain), len(got))) >= 49


def test_assigned_values_are_samples_of_random_strings(spark):
    """The key is made up for the test."""
    docs = spark.createDataFrame([(1, "api_key = Zq8Rt5Lw2X and token: abc"), (2, "plain words")], "doc_id long, text string")
    assert {tuple(r) for r in labelled_strings(docs).collect()} == {
        ("Zq8Rt5Lw2X", True), ("plain", False), ("words", False)}


def test_url_rules_against_brute_force(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("a.org", "/x", "allow"),
             ("b.a.org", "/", "block"), ("com", "/", "block"), (None, "/", "block")]
    urls = [f"http://{h}{p}" for h in ("org", "A.org", "b.a.org", "ba.org", "x.com:80", "net", "") for p in
            ("", "/", "/x", "/xy?q", "/x/y/z#f", "/w", "?x")] + [None, "no url", "ftp:/a.org/x"] * 2
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), salts=3).collect()
    assert len(got) == len(urls)
    for r in got:
        fit = [(len(h + p), h + p, max(v for a, b, v in rules if (a, b) == (h, p))) for h, p, _ in rules if h
               and (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fit)[1:] if fit else (None, "allow"))


def chat_views_one_by_one(turns):
    """Whole dialogues rendered turn by turn in plain Python."""
    views = {}
    for conv in {t[0] for t in turns}:
        own = sorted({t for t in turns if t[0] == conv}, key=lambda t: t[1])
        for view in {t[2] for t in own} - {"system"}:
            text, learned = "", []
            for _, _, speaker, words in own:
                text += f"<|im_start|>{'system' if speaker == 'system' else 'assistant' if speaker == view else f'user name={speaker}'}\n"
                if speaker == view:
                    learned.append((len(text), len(text) + len(words) + len("<|im_end|>\n")))
                text += f"{words}<|im_end|>\n"
            views[conv, view] = text, learned
    return views


def test_language_model_scores(spark, documents):
    got = score_texts(documents, F.col("doc_id") % 4 != 0).toPandas()
    assert len(got) == documents.count()
    words = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + [None]
             for r in documents.collect()}
    count = {}
    for r in documents.filter("doc_id % 4 <> 0").collect():
        for w in words[r.doc_id]:
            count[w] = count.get(w, 0) + 1
    total = sum(count.values())
    for r in got.itertuples():
        own = words[r.doc_id]
        base = sum(np.log10((count.get(w, 0) + 1) / (total + len(count) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_removing_documents_keeps_columns(spark, documents):
    left = without(documents, documents.filter("doc_id < 50"))
    assert left.columns == documents.columns and left.count() == documents.filter("doc_id >= 50").count()
