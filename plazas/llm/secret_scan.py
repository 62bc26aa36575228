"""Find credentials in texts: by known forms, and by how random a string looks.

Two Markov models over character pairs, one of random strings and one of
ordinary identifiers, give each long token a log-likelihood ratio. Both are
counted from labelled samples. Everything runs as Spark expressions; a model
is one array of fixed size inside the expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.llm.samples import labelled_sample
from plazas.sources.tables import TableFolder

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_LENGTH = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
KINDS = ("assign", "access", "hex", "random")
# Share of even chance in the models of random strings and of ordinary words. A
# random string may use characters that no sample holds, a word rarely does.
EVEN = {True: 0.5, False: 0.02}
SPANS = "array<struct<start:int,kind:int,end:int>>"


def matches(text: Column, pattern: str, kind: int, keep=lambda found: F.lit(True)) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end), in characters.
    A match starts after the gaps and matches before it."""
    # Each search is an argument of the fold, so it runs once per text and not once per match.
    hits = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                                 F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text")),
                    lambda found: found["text"].isNotNull())

    def place(state: Column, found: Column) -> Column:
        start = state["at"] + F.length(found["gap"])
        end = start + F.length(found["text"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(keep(found["text"]), F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(hits, F.expr(f"named_struct('at', 0, 'spans', CAST(array() AS {SPANS}))"), place)["spans"]


def fit_randomness(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, random against ordinary.

    ``samples`` has ``value`` and ``random`` (boolean). Each model is mixed with
    even chance for all characters, in the shares ``EVEN`` at any number of
    samples; without samples every ratio is 0. Ordinary words count in capitals
    and joined as in class names, too. Marks and runs of digits say nothing either
    way, as ruled lines, paths and phone numbers are made of them."""
    size = len(ALPHABET)
    title = F.initcap("value")
    forms = F.when(F.col("random"), F.array("value")).otherwise(F.array("value", F.upper("value"), F.concat(title, title)))
    pairs = (samples.filter(F.length("value") > 1).select("random", F.explode(forms).alias("value"))
             .select("random", F.explode(F.transform(
                 F.sequence(F.lit(1), F.length("value") - 1),
                 lambda i: F.substring("value", i, F.lit(2)))).alias("pair"))
             .filter(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
             .groupBy("random", "pair").count().collect())
    count = {True: [0] * size ** 2, False: [0] * size ** 2}
    for random, pair, n in pairs:
        count[random][ALPHABET.index(pair[0]) * size + ALPHABET.index(pair[1])] += n

    def logs(own: list[int], even: float) -> list[float]:
        """Log of each character's share after each other one; where little is
        known of a character, its successors are as common as they are overall."""
        after = [sum(own[i:i + size]) for i in range(0, size ** 2, size)]
        overall = [(sum(own[i::size]) + 1) / (sum(after) + size) for i in range(size)]
        return [math.log((1 - even) * (n + 10 * overall[i % size]) / (after[i // size] + 10) + even / size)
                for i, n in enumerate(own)]

    telling = [a.isalnum() and b.isalnum() and not (a.isdigit() and b.isdigit()) for a in ALPHABET for b in ALPHABET]
    return [(r - o) * own for r, o, own in zip(
        *(logs(count[kind], EVEN[kind]) for kind in (True, False)), telling, strict=True)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token over ``ALPHABET``."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    at = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1))) - 1
    return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
                       lambda sum_, i: sum_ + F.get(table, at(i) * len(ALPHABET) + at(i + 1)))


def known_forms(text: Column) -> Column:
    value = lambda hit: F.length(F.regexp_extract(hit, ASSIGNED, 2)) >= ASSIGNED_LENGTH
    return F.concat(matches(text, ASSIGNED, 0, value), matches(text, ACCESS_KEY, 1), matches(text, HEX, 2))


def find_secrets(documents: DataFrame, ratios: list[float], evidence: float = 12.0) -> DataFrame:
    """``doc_id``, ``known`` and ``added`` of every whole text: sorted arrays
    of (start, kind, end), where kind indexes ``KINDS`` and end is exclusive.

    ``added`` are tokens of 20 or more characters whose log-likelihood ratio
    exceeds ``evidence`` and which overlap no span of a known form. A NULL or
    empty text has no spans; other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    spans = documents.select("doc_id", text.alias("text")).withColumn(
        "known", F.array_sort(known_forms(F.col("text")))).withColumn(
        "likely", matches(F.col("text"), TOKEN, 3, lambda hit: randomness(hit, ratios) > evidence))
    return spans.select("doc_id", "known", F.filter("likely", lambda s: ~F.exists(
        "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))).alias("added"))


def labelled_strings(documents: DataFrame, sample: int = 2_000) -> DataFrame:
    """Samples to learn from: values of known forms are random strings, other
    words ordinary ones, from about ``sample`` documents with and without."""
    forms = f"{ACCESS_KEY}|{HEX}"
    chosen = labelled_sample(
        documents.select("doc_id", "text", (F.col("text").rlike(forms) | F.col("text").rlike(ASSIGNED)).alias("holds")),
        "doc_id", "holds", sample)
    strings = lambda pattern, group=0: F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    assigned = F.filter(strings(ASSIGNED, 2), lambda value: F.length(value) >= ASSIGNED_LENGTH)
    return (chosen.filter("holds").select(F.explode(F.concat(strings(forms), assigned)).alias("value"),
                                          F.lit(True).alias("random"))
            .unionAll(chosen.filter("NOT holds").select(F.explode(strings("[A-Za-z0-9+/_=-]+")), F.lit(False))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents."""
    documents = TableFolder(spark, folder)["documents"]
    found = find_secrets(documents, fit_randomness(labelled_strings(documents)))
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return found.select("doc_id", number(0), number(1), number(2),
                        F.sha2(listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("known", "added"))).alias("spans"))
