"""Personal data in texts: well-formed items, and others that weak labelers agree on.

Candidates are found by pattern, in whole texts. Well-formed ones (an address that parses, a card
number with a right check digit) are always reported. Of the rest, such as a phone number without
a country code, a classifier decides. It needs no labelled data: three labelers vote on every
candidate of the corpus, on its format, against lists of known values and by the words before it;
expectation-maximisation estimates how reliable each one is for each kind; and the classifier is
trained on the resulting probabilities. A labeler that cannot tell abstains, which speaks neither
for nor against a candidate. Parts of well-formed items are no candidates of their own.

Everything runs as column expressions in one pass over the texts, without a shuffle of texts.
Spans are character positions with an exclusive end. Missing and empty texts have none, and an
empty corpus gives a classifier that adds nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.text import read_table, whole_text

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
MOST_DIGITS = 20
ACCEPT = 0.95

# A match starts at the start of a run of its characters, or where the match before it ended. The
# look-behind says so at once, where a plain search would try every character of a long run.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOCAL_PHONE = r"(?<![0-9+.-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-])"
EMAIL_IN_WORDS = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z]{2,}"

IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"

# Calling codes and the lengths of the numbers behind them; codes of three digits have 5 to 12.
NUMBER_LENGTHS = {
    "1": "10", "7": "10", "20": "8,10", "27": "9", "30": "10", "31": "9", "32": "8,9", "33": "9", "34": "9", "36": "8,9",
    "39": "6,12", "40": "9", "41": "9", "43": "4,13", "44": "7,10", "45": "8", "46": "7,10", "47": "8", "48": "9", "49": "5,13",
    "51": "8,9", "52": "10", "53": "6,8", "54": "10,11", "55": "10,11", "56": "9", "57": "10", "58": "10", "60": "7,10",
    "61": "9", "62": "7,12", "63": "8,10", "64": "8,10", "65": "8", "66": "8,9", "81": "9,10", "82": "8,10", "84": "9,10",
    "86": "10,11", "90": "10", "91": "10", "92": "9,10", "93": "9", "94": "9", "95": "7,10", "98": "10",
}
THREE_DIGIT_CODES = "21[12368]|2[2-69][0-9]|35[0-9]|37[0-8]|38[0-35-79]|42[013]|50[0-9]|59[0-9]|67[02-9]|68[0-35-9]|69[0-2]|80[08]|85[02356]|88[0-368]|9[67][0-9]|99[2-68]"
# Numbers without a calling code: a North American area code and exchange, neither of them a service
# code such as 911, or a leading 0 with an area code behind it.
NATIONAL_NUMBER = "1?[2-9](?!11)[0-8][0-9][2-9](?!11)[0-9]{6}|0[1-9][0-9]{7,10}"
# Card issuers' ranges with their lengths: Visa, Mastercard, American Express, Diners Club, Discover,
# JCB, UnionPay and Maestro.
ISSUERS = (
    "4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})",
    "(?:5[1-5][0-9]{2}|222[1-9]|22[3-9][0-9]|2[3-6][0-9]{2}|27[01][0-9]|2720)[0-9]{12}",
    "3[47][0-9]{13}",
    "(?:30[0-5]|3[689][0-9])[0-9]{11}",
    "(?:6011|64[4-9][0-9]|65[0-9]{2})[0-9]{12,15}",
    "35(?:2[89]|[3-8][0-9])[0-9]{12,15}",
    "62[0-9]{14,17}",
    "(?:50|5[6-8]|63|67)[0-9]{11,17}",
)
GENERAL_DOMAINS = (
    "com|org|net|edu|gov|mil|int|info|biz|name|pro|aero|coop|museum|jobs|mobi|travel|tel|cat|asia|post|app|dev|xyz|online|site|"
    "shop|store|tech|cloud|blog|page|email"
)
# The domains of countries, by first letter.
COUNTRY_DOMAINS = (
    "a[cdefgilmoqrstuwxz]|b[abdefghijmnorstvwyz]|c[acdfghiklmnoruvwxyz]|d[ejkmoz]|e[ceghrstu]|f[ijkmor]|g[abdefghilmnpqrstuwy]|"
    "h[kmnrtu]|i[delmnoqrst]|j[emop]|k[eghimnprwyz]|l[abcikrstuvy]|m[acdeghklmnopqrstuvwxyz]|n[acefgilopruz]|om|p[aefghklmnrstwy]|"
    "qa|r[eosuw]|s[abcdeghijklmnorstuvxyz]|t[cdfghjklmnortvwz]|u[agksyz]|v[aceginu]|w[fs]|y[et]|z[amw]"
)
# Address blocks for special use: this network, private, shared, loopback, link-local, documentation, multicast and reserved.
SPECIAL_ADDRESSES = (
    r"0\.|10\.|100\.(?:6[4-9]|[7-9][0-9]|1[01][0-9]|12[0-7])\.|127\.|169\.254\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|192\.168\.|"
    r"192\.0\.2\.|198\.51\.100\.|203\.0\.113\.|22[4-9]\.|23[0-9]\.|24[0-9]\.|25[0-5]\."
)
_BY_CODE = "|".join(f"{code}[0-9]{{{lengths}}}" for code, lengths in NUMBER_LENGTHS.items())
# What the lists say of a candidate. Numbers are looked up by their digits, with the plus sign if there is one.
KNOWN = {
    "email": rf"(?i)[.)\]]\x20?(?:{GENERAL_DOMAINS}|{COUNTRY_DOMAINS})$",
    "ip": rf"^(?!{SPECIAL_ADDRESSES}){IP_PART}(?:\.{IP_PART}){{3}}$",
    "card": rf"^(?:{'|'.join(ISSUERS)})$",
    "phone": rf"^(?:\+(?:{_BY_CODE}|(?:{THREE_DIGIT_CODES})[0-9]{{5,12}})|{NATIONAL_NUMBER})$",
}
# Words before a candidate that speak for its kind, and words that speak against any kind.
CUES = {
    "email": r"mail|contact|write|kontakt|correo|courriel",
    "ip": r"\bip\b|host|server|address|client|adresse|dirección",
    "card": r"card|visa|mastercard|amex|credit|karte|carte|tarjeta",
    "phone": r"phone|\btel|\bcall|mobile|\bfax|telefon|téléphone|teléfono|\bhandy",
}
AGAINST = r"version|\bv\.?$|order|invoice|isbn|serial|ticket|section|article|#$|\bno\.?\x20?$"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_sums(values: Column, block: int = 512) -> Column:
    """Running totals of an array of longs. Blocks keep the copying of growing arrays small."""

    def sums(of: Column, first: Column) -> Column:
        return F.aggregate(of, F.array(first), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    zero = F.lit(0).cast("long")

    def within(blocks: Column) -> Column:
        before = sums(F.transform(blocks, lambda of: F.aggregate(of, zero, lambda total, x: total + x)), zero)
        return F.flatten(F.zip_with(
            blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda of, first: F.slice(sums(of, first), F.lit(2), F.size(of))
        ))

    def cut(of: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(of) - 1) / block).cast("int"))
        return F.transform(starts, lambda b: F.slice(of, b * block + 1, block))

    return let(values, lambda of: F.when(F.size(of) > 0, let(cut(of), within)).otherwise(F.array().cast("array<bigint>")))


def _count_below(values: Column, limit: Column) -> Column:
    """How many of the values, which ascend, are less than the limit: a binary search."""
    steps = F.transform(F.sequence(F.floor(F.log2(F.size(values))).cast("int"), F.lit(0)), lambda k: F.pow(F.lit(2), k).cast("int"))

    def step(done: Column, width: Column) -> Column:
        fits = (done + width <= F.size(values)) & (F.get(values, done + width - 1) < limit)
        return F.when(fits, done + width).otherwise(done)

    return F.aggregate(steps, F.lit(0), step)


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""

    def free(edges: Column) -> Column:
        # Spans that end before this one also start before its end; any further ones overlap it.
        return F.filter(spans, lambda s: _count_below(edges["starts"], s["end"]) == _count_below(edges["ends"], s["start"] + 1))

    edges = F.struct(*(
        F.array_sort(F.transform(others, lambda s: s[name])).alias(f"{name}s") for name in ("start", "end")
    ))
    return F.when((F.size(others) > 0) & (F.size(spans) > 0), let(edges, free)).otherwise(spans)


def _has_check_digit(digits: Column) -> Column:
    """Luhn's rule: every second digit from the right is doubled, and the sum ends in 0."""

    def value(place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + value(place))
    return F.length(digits).between(13, 19) & F.when(F.length(digits).between(13, 19), total % 10 == 0)


@dataclass(frozen=True)
class Source:
    """One way to find candidates: what texts can hold them, and which of them are well formed.

    Without a rule for that, none are, and their format says nothing about them.
    """

    kind: str
    pattern: str
    needs: str
    well_formed: Callable[[Column, Column], Column] | None = None


SOURCES = (
    Source("email", EMAIL, "@", lambda m, digits: F.lit(True)),
    Source("ip", IP, r"[0-9]\.[0-9]", lambda m, digits: m.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
    Source("card", CARD, "[0-9][ -]?[0-9]", lambda m, digits: _has_check_digit(digits)),
    Source("phone", PHONE, r"\+[0-9]", lambda m, digits: F.length(digits).between(9, 15)),
    Source("phone", LOCAL_PHONE, "[0-9][ .-][0-9]"),
    Source("email", EMAIL_IN_WORDS, r"[(\[]at[)\]]"),
)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, "+").when(no, "-").otherwise("0")


def _features(source: Source, c: Column) -> Column:
    """The three votes, then what else the classifier sees of a candidate."""
    value = F.regexp_replace(c["match"], "[^0-9+]", "") if source.kind in ("card", "phone") else c["match"]
    known = value.rlike(KNOWN[source.kind])
    shape = F.when(c["match"].rlike("[()]"), "brackets").when(c["match"].rlike(r"[\x20-]"), "gaps").otherwise("solid")
    return F.array(
        _vote(c["well_formed"], ~c["well_formed"]) if source.well_formed else F.lit("0"),
        _vote(known, ~known),
        _vote(c["before"].rlike(f"(?i){CUES[source.kind]}"), c["before"].rlike(f"(?i){AGAINST}")),
        F.least(F.length(c["digits"]), F.lit(MOST_DIGITS)).cast("string"),
        shape,
    )


def _candidates(found: Column, gaps: Column, source: Source) -> Column:
    """Spans of the matches of one source, from the texts between them."""
    matches = F.transform(found, lambda match, k: F.struct(
        match.alias("match"),
        F.regexp_replace(match, "[^0-9]", "").alias("digits"),
        F.substring(gaps[k], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
    ))
    ends = running_sums(F.zip_with(
        F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: (F.length(gap) + F.length(match)).cast("long")
    ))
    described = F.zip_with(matches, ends, lambda c, end: F.struct(
        c["match"], c["digits"], c["before"], end.alias("end"),
        (F.coalesce(source.well_formed(c["match"], c["digits"]), F.lit(False)) if source.well_formed else F.lit(False)).alias("well_formed"),
    ))
    return F.transform(described, lambda c: F.struct(
        F.lit(source.kind).alias("kind"),
        (c["end"] - F.length(c["match"])).alias("start"),
        c["end"],
        c["well_formed"],
        _features(source, c).alias("features"),
    ))


def with_candidates(documents: DataFrame, column: str) -> DataFrame:
    """The documents with an array of candidates: `kind, start, end, well_formed, features`."""
    text = whole_text()
    none = F.array().cast("array<string>")
    names = [f"{column}_{k}" for k in range(len(SOURCES))]
    searched = documents.select("*", *(
        F.when(text.rlike(s.needs), F.struct(
            F.regexp_extract_all(text, F.lit(s.pattern), F.lit(0)).alias("found"), F.split(text, s.pattern).alias("gaps")
        )).otherwise(F.struct(none.alias("found"), none.alias("gaps"))).alias(name)
        for s, name in zip(SOURCES, names, strict=True)
    ))
    spans = [
        _candidates(F.col(name)["found"], F.col(name)["gaps"], s) for s, name in zip(SOURCES, names, strict=True)
    ]
    return searched.select(*documents.columns, F.concat(*spans).alias(column))


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds of each kind, and what each feature adds."""

    prior: dict[str, float]
    weights: dict[str, float]

    def accepts(self, candidate: Column) -> Column:
        if not self.prior:
            return F.lit(False)
        prior = F.create_map(*(F.lit(x) for item in self.prior.items() for x in item))
        weights = F.create_map(*(F.lit(x) for item in self.weights.items() for x in item))
        names = F.transform(candidate["features"], lambda value, place: F.concat_ws("|", candidate["kind"], place.cast("string"), value))
        odds = F.aggregate(
            names,
            F.coalesce(prior[candidate["kind"]], F.lit(-99.0)),
            lambda total, name: total + F.coalesce(weights[name], F.lit(0.0)),
        )
        return odds >= math.log(ACCEPT / (1 - ACCEPT))


Seen = list[tuple[tuple[str, ...], int]]


def vote_weights(seen: Seen, labelers: int = 3, rounds: int = 50) -> dict[tuple[int, str], float]:
    """What each labeler's vote adds to the log-odds that a candidate is real.

    Expectation-maximisation: the votes' reliabilities and the candidates' probabilities explain
    each other. Well-formed candidates are real. Labelers are taken to be right in 85% of cases,
    which counts as much as all their votes: where nearly all candidates are real, little else
    tells how the votes fall on others. For the same reason both are held to be equally likely.
    """
    start = {}
    for k in range(labelers):
        weight = max(10, sum(n for features, n in seen if features[k] != "0"))
        start |= {(k, v, real): weight * (0.85 if (v == "+") == real else 0.15) for v in "+-" for real in (True, False)}
    votes = start
    for _ in range(rounds):
        share = lambda k, v, real: votes[k, v, real] / (votes[k, "+", real] + votes[k, "-", real])
        weights = {(k, v): math.log(share(k, v, True) / share(k, v, False)) for k in range(labelers) for v in "+-"}
        counted = dict(start)
        for features, n in seen:
            p = 1.0 if features[0] == "+" else probability(features[:labelers], weights)
            for k, v in enumerate(features[:labelers]):
                if v != "0":
                    counted[k, v, True] += n * p
                    counted[k, v, False] += n * (1 - p)
        votes = counted
    return weights


def probability(features: tuple[str, ...], weights: dict[tuple[int, str], float]) -> float:
    odds = sum(weights.get(feature, 0.0) for feature in enumerate(features))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def estimate_truth(seen: Seen, labelers: int = 3) -> list[float]:
    """For each pattern of votes, the probability that such candidates are real."""
    weights = vote_weights(seen, labelers)
    return [probability(features[:labelers], weights) for features, _ in seen]


def learn_weights(seen: Seen, labelers: int = 3) -> dict[tuple[int, str], float]:
    """The votes' weights, and those of the other features, learned from the probabilities.

    Only candidates that are not well formed teach the others, as only they are to be judged. A
    value seen a few times weighs little.
    """
    weights = vote_weights(seen, labelers)
    by_feature: dict[tuple[int, str], list[float]] = defaultdict(lambda: [0.0, 0.0])
    total = [1.0, 1.0]
    for features, n in seen:
        if features[0] != "+":
            p = probability(features[:labelers], weights)
            for real, share in ((1, p), (0, 1 - p)):
                total[real] += n * share
                for place in range(labelers, len(features)):
                    by_feature[place, features[place]][real] += n * share
    base = [t / sum(total) for t in total]
    return weights | {
        feature: math.log((real + 10 * base[1]) / base[1]) - math.log((other + 10 * base[0]) / base[0])
        for feature, (other, real) in by_feature.items()
    }


def train_classifier(documents: DataFrame) -> SpanClassifier:
    """Train on all candidates of the corpus.

    The driver receives counts of distinct feature lists: few values for each feature, however
    many documents there are.
    """
    # Reduced inside the array: were fields taken after the explode, Spark would search the texts
    # once for each of them.
    def outside_well_formed(of: Column) -> Column:
        base = F.filter(of, lambda c: c["well_formed"])
        return F.concat(base, apart_from(F.filter(of, lambda c: ~c["well_formed"]), base))

    features = F.transform(let(F.col("candidates"), outside_well_formed), lambda c: F.struct(c["kind"], c["features"]))
    counts = (
        with_candidates(documents.select("text"), "candidates")
        .select(F.explode(features).alias("c"))
        .groupBy("c").count().select("c.*", "count").collect()
    )
    prior, weights = {}, {}
    for kind in KINDS:
        seen = sorted((tuple(r["features"]), r["count"]) for r in counts if r["kind"] == kind)
        if not seen:
            continue
        prior[kind] = 0.0
        weights |= {f"{kind}|{place}|{value}": weight for (place, value), weight in learn_weights(seen).items()}
    return SpanClassifier(prior, weights)


def with_spans(documents: DataFrame, classifier: SpanClassifier, column: str = "spans") -> DataFrame:
    """The documents with an array of `kind, start, end, well_formed`, by kind and then start."""
    found = with_candidates(documents, column)
    rank = {kind: k for k, kind in enumerate(KINDS)}
    order = F.create_map(*(F.lit(x) for item in rank.items() for x in item))

    def ranked(of: Column) -> Column:
        return F.transform(of, lambda c: F.struct(order[c["kind"]].alias("rank"), c["start"], c["end"], c["kind"], c["well_formed"]))

    base = F.filter(column, lambda c: c["well_formed"])
    added = F.filter(column, lambda c: ~c["well_formed"] & classifier.accepts(c))
    parts = found.select(*documents.columns, ranked(base).alias(column), ranked(added).alias(f"{column}_added"))
    free = apart_from(F.col(f"{column}_added"), F.col(column))
    return parts.select(*documents.columns, F.array_sort(F.concat(column, free)).alias(column))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans merge."""
    start = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit(0).cast("long").alias("at"))
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(done: Column, s: Column) -> Column:
        between = F.substr(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        mark = F.concat(between, F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        pieces = F.when(s["start"] >= done["at"], F.concat(done["pieces"], F.array(mark))).otherwise(done["pieces"])
        return F.struct(pieces.alias("pieces"), F.greatest(done["at"], s["end"]).alias("at"))

    def join(done: Column) -> Column:
        return F.concat(F.array_join(done["pieces"], ""), F.substr(text, (done["at"] + 1).cast("int")))

    return F.when(F.size(spans) > 0, F.aggregate(in_order, start, step, join)).otherwise(text)


def without_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data masked and `n_chars`, if there is one, counted anew."""
    spans = "personal_data_spans"
    found = with_spans(documents, train_classifier(documents), spans)
    clean = found.withColumn("text", masked(F.col("text"), F.col(spans)))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast("long"))
    return clean.select(documents.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_summary(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Per document: counts of the well-formed kinds, a digest of their spans, and all spans."""
    base = F.filter("spans", lambda s: s["well_formed"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_spans(documents.select("doc_id", "text"), classifier).select(
        "doc_id", *map(count, KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """The personal data of every document."""
    documents = read_table(spark, tables, "documents")
    return span_summary(documents, train_classifier(documents))
