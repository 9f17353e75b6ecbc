"""Find personal data with several weak labelers whose reliability is estimated, in Spark expressions only.

Matches of fixed patterns that pass their checks are always personal data. Every other match is a
candidate, as are long numbers whose check digit fails, phone numbers without a country code, and strings
that look like keys and passwords. Its shape, a gazetteer, the words before it and its surroundings each vote for or
against, or abstain. Expectation-maximisation over the counts of vote patterns estimates how reliable each
labeler is; its posteriors train a logistic classifier over votes and kind, which decides
which candidates to add.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.session import new_table_path
from pricefold.sources.store import write_new

KINDS = ("email", "ip", "card", "phone", "secret")
LABELERS = ("form", "listed", "context", "setting")
# Possessive forms: they match what the plain forms match, in linear time and without deep recursion.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Numbers written without a country code: three, three and four digits.
NATIONAL_PHONE = r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"
# Long strings of both letters and digits, as keys, tokens and passwords are.
SECRET = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
SECRET_NAMES = r"(?i)(?:token|secret|password|passwd|pwd|api.?key|key|auth|bearer|credentials?)[\"']?\s{0,3}[=:]?\s{0,3}[\"']?$"
ASSIGNED = r"[=:]\s{0,3}[\"']?$"
# Sixteen digits in one piece or in fours, as on cards and accounts.
CARD_SHAPE = r"^[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$"
# What stands before a match that is only part of something longer, such as a decimal, a path or a name.
EMBEDDED = r"[A-Za-z0-9_/\\.,#-]$"
# Top-level domains, first digits of card issuers and country calling codes in common use.
DOMAINS = "com org net edu gov io info de fr es uk it nl eu ch at be pt pl us ca au in jp cn br mx".split()
ISSUERS = "4 51 52 53 54 55 34 37 36 38 6011 65 35 62".split()
CALLING_CODES = "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 60 61 62 63 64 65 66 81 82 84 86 90 91 92 351 352 353 354 358 420 421".split()
# Words before a match that speak for or against personal data.
HINTS = r"(?i)\b(?:e-?mail|mail|contact|write|call|tel|telephone|phone|mobile|fax|card|visa|mastercard|address|host|telefon|anruf|karte|appel|carte|llame|tarjeta)\W{0,3}$"
COUNTERS = r"(?i)\b(?:version|release|isbn|issn|serial|order|invoice|item|part|sku|ticket|section|chapter)\W{0,3}$"
CONTEXT_CHARS = 24
LEAST_CERTAINTY = 0.9
CHUNK = 256
SPAN = "struct<kind:int,start:int,stop:int>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code-point positions and the text before them.

    Results are gathered in chunks, since adding to an array copies it.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    item = "struct<start:int,stop:int,match:string,before:string>"
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{item}>>").alias("found"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["between"])
        stop = start + F.length(x["match"])
        new = F.struct(start.alias("start"), stop.alias("stop"), x["match"].alias("match"), F.right(x["between"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.when(x["match"].isNull(), done).otherwise(F.struct(stop.alias("at"), F.concat(done["found"], F.array(new)).alias("found")))

    def add_chunk(done: Column, pairs: Column) -> Column:
        part = F.aggregate(pairs, F.struct(done["at"].alias("at"), F.array().cast(f"array<{item}>").alias("found")), add)
        return F.struct(part["at"].alias("at"), F.concat(done["found"], F.array(part["found"])).alias("found"))

    pairs = F.arrays_zip(between.alias("between"), found.alias("match"))
    chunks = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(CHUNK)), lambda i: F.slice(pairs, i, CHUNK))
    return F.flatten(F.aggregate(chunks, nothing, add_chunk, lambda done: done["found"]))


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check digit of card numbers: from the right, every second digit counts double."""
    places = F.transform(F.split(F.reverse(number), "(?<=.)(?=.)"), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def checks(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern is well formed."""
    n = F.length(digits(match))
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(n.between(16, 19), passes_luhn(digits(match))).otherwise(False)
    return n.between(8, 15) if kind == "phone" else F.lit(kind != "secret")


def shape(kind: str, match: Column, sound: Column) -> Column:
    """Whether a match looks like its kind, check digits aside."""
    if kind == "card":
        return sound | match.rlike(CARD_SHAPE)
    return F.length(digits(match)) * 6 >= F.length(match) if kind == "secret" else sound


def is_listed(kind: str, match: Column) -> Column:
    """Whether the gazetteer knows the match's domain, network, issuer or country."""
    number = digits(match)
    if kind == "email":
        return F.lower(F.substring_index(match, ".", -1)).isin(DOMAINS)
    if kind == "ip":
        return ~F.substring_index(match, ".", 1).isin("0", "127", "255")
    codes = ISSUERS if kind == "card" else CALLING_CODES
    known = number.rlike(f"^(?:{'|'.join(codes)})")
    return F.when(match.startswith("+"), known).otherwise(number.rlike("^[2-9]")) if kind == "phone" else known


def votes(kind: str, m: Column, sound: Column) -> dict[str, Column]:
    """1 for, -1 against, 0 where a labeler cannot tell; issuers are too many for a missing one to count against."""
    sign = lambda good, other=-1: F.when(good, 1).otherwise(other)
    context = F.when(m["before"].rlike(HINTS), 1).when(m["before"].rlike(COUNTERS), -1).otherwise(0)
    listed = m["before"].rlike(SECRET_NAMES) if kind == "secret" else is_listed(kind, m["match"])
    return {
        "form": sign(shape(kind, m["match"], sound)), "listed": sign(listed, 0 if kind == "card" else -1),
        "context": F.when(m["before"].rlike(ASSIGNED), 1).otherwise(context) if kind == "secret" else context,
        "setting": F.when(m["before"].rlike(EMBEDDED), -1).otherwise(1),
    }


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and every match with its kind, position, check result and votes; texts are searched whole."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    numbered = text.rlike("[0-9]")

    def found(i: int, pattern: str, needed: Column, national: bool = False) -> Column:
        kind = KINDS[i]

        def judged(m: Column) -> Column:
            sound = checks(kind, m["match"])
            fields = {"kind": F.lit(i), "start": m["start"], "stop": m["stop"], "sure": F.lit(False) if national else sound}
            fields |= votes(kind, m, F.lit(True) if national else sound)
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        none = F.array().cast(f"array<struct<kind:int,start:int,stop:int,sure:boolean,{','.join(f'{x}:int' for x in LABELERS)}>>")
        return F.when(needed, F.transform(matches(text, pattern), judged)).otherwise(none)

    parts = [
        found(0, PATTERNS["email"], F.contains(text, F.lit("@"))),
        found(1, PATTERNS["ip"], numbered),
        found(2, PATTERNS["card"], numbered),
        found(3, PATTERNS["phone"], F.contains(text, F.lit("+"))),
        found(3, NATIONAL_PHONE, numbered, national=True),
        found(4, SECRET, numbered),
    ]
    return docs.select("doc_id", F.concat(*parts).alias("found"))


def reliabilities(patterns: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate with these votes is personal data, by expectation-maximisation.

    Each labeler has its own rate of votes for either class; counts are smoothed towards
    labelers that are right four times out of five.
    """
    rates = [{c: {v: 0.8 if v == c else 0.2 if v else 0.5 for v in (-1, 0, 1)} for c in (-1, 1)} for _ in LABELERS]
    prior, truth = 0.5, {}
    for _ in range(rounds):
        for votes in patterns:
            like = {c: (prior if c > 0 else 1 - prior) * math.prod(rates[k][c][v] for k, v in enumerate(votes)) for c in (-1, 1)}
            truth[votes] = like[1] / (like[1] + like[-1])
        weight = {c: {p: n * (truth[p] if c > 0 else 1 - truth[p]) for p, n in patterns.items()} for c in (-1, 1)}
        prior = (sum(weight[1].values()) + 5) / (sum(patterns.values()) + 10)
        for k, c in product(range(len(LABELERS)), (-1, 1)):
            total = sum(weight[c].values()) + 20
            rates[k][c] = {v: (sum(n for p, n in weight[c].items() if p[k] == v) + {c: 12, 0: 5, -c: 3}[v]) / total for v in (-1, 0, 1)}
    return truth


def span_classifier(patterns: dict[tuple[int, ...], float], steps: int = 1000) -> list[float]:
    """Weights of a logistic classifier over votes and kind, trained on the estimated truth.

    ``patterns`` counts candidates by their votes and kind.
    """
    merged: dict[tuple[int, ...], float] = {}
    for (*votes, _), n in patterns.items():
        merged[tuple(votes)] = merged.get(tuple(votes), 0.0) + n
    truth, total = reliabilities(merged), sum(patterns.values()) or 1.0
    rows = [((*votes, *(int(kind == k) for k in range(len(KINDS)))), truth[tuple(votes)], n / total) for (*votes, kind), n in patterns.items()]
    weights = [1.0] * len(LABELERS) + [0.0] * len(KINDS)
    for _ in range(steps):
        slope = [1e-4 * w for w in weights]
        for x, true, share in rows:
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - true
            slope = [s + share * error * v for s, v in zip(slope, x)]
        weights = [w - 0.5 * s for w, s in zip(weights, slope)]
    return weights


def personal_data(docs: DataFrame, least_certainty: float = LEAST_CERTAINTY) -> DataFrame:
    """Per row: ``sure`` spans (well-formed matches) and ``spans`` (those and the added ones).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text is empty and has no
    spans. Spans are (kind, start, stop) in code points, ordered by kind and start; an added span
    never overlaps a sure one. Repeated rows each give a row; an empty table gives none.
    Matches, not texts, are written once to the shared folder, so each text is searched once.
    """
    found = write_new(candidates(docs), new_table_path(docs.sparkSession, "personal_data"))
    counts = found.select(F.explode("found").alias("m")).groupBy(*(f"m.{x}" for x in LABELERS), "m.kind").count()
    patterns = {tuple(r)[:-1]: float(r["count"]) for r in counts.collect()}  # a few hundred rows at most
    weights = span_classifier(patterns)
    features = lambda m: [*(m[x] for x in LABELERS), *(F.when(m["kind"] == k, 1).otherwise(0) for k in range(len(KINDS)))]
    score = lambda m: sum((x * w for x, w in zip(features(m), weights)), F.lit(0.0))
    limit = math.log(least_certainty / (1 - least_certainty))
    rows = found.withColumn("sure", F.filter("found", lambda m: m["sure"]))
    # Whatever the others say, a wrong shape or a word such as "order" before a number rules it out.
    possible = lambda m: ~m["sure"] & (m["form"] > 0) & (m["context"] >= 0)
    added = F.filter("found", lambda m: possible(m) & (score(m) >= limit) & ~F.exists("sure", lambda s: (s["start"] < m["stop"]) & (m["start"] < s["stop"])))
    spans = lambda x: F.array_sort(F.transform(x, lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["stop"].alias("stop"))))
    return rows.select("doc_id", spans(F.col("sure")).alias("sure"), spans(F.concat("sure", added)).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))

    def add(done: Column, s: Column) -> Column:
        piece = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(names, s["kind"]))
        apart = s["start"] >= done["at"]
        return F.struct(F.when(apart, piece).otherwise(done["text"]).alias("text"), F.greatest(done["at"], s["stop"]).alias("at"))

    done = F.aggregate(by_start, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), add, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all positions."""
    rows = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    of_kind = lambda i: F.size(F.filter("sure", lambda s: s["kind"] == i)).cast("long")
    counts = [of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS) if kind != "secret"]
    return rows.select("doc_id", *counts, F.sha2(written(F.col("sure")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
