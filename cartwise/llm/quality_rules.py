"""Quality rules: counts over words and lines, and how far a text's make-up is from its language's.

A document fails when it is very short or mostly repeats itself. Otherwise it is compared with
reference histograms of its language, measured over the whole corpus: shares of character
classes, and shares of the language's most common words. A line that a language repeats counts
once there, so that no text becomes the reference by being copied. The distance is Jensen-Shannon's,
from 0 (alike) to 1 (nothing in common). A document is dropped when it is far from its language's
reference in either respect. Texts too short for a stable histogram are not compared, nor are those in
a language with too few words in the corpus for one: for them only the counts decide.

Missing and empty texts have no words and fail. A missing language counts as a language of its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.text import WHITE_SPACE, read_table
from cartwise.session import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
VERDICT = f"{MEASURES}, char_distance double, word_distance double, base_failed boolean, kept boolean"

# Character classes of UTF-8 bytes; bytes that continue a character are not counted.
CLASSES = ("lower", "upper", "digit", "space", "point", "symbol", "other")
_CLASS_OF = bytes(
    3 if chr(b) in WHITE_SPACE
    else 0 if 97 <= b <= 122
    else 1 if 65 <= b <= 90
    else 2 if 48 <= b <= 57
    else 4 if chr(b) in ".,;:'\"()-?"
    else 5 if b < 128
    else 7 if b < 192
    else 6
    for b in range(256)
)


@dataclass(frozen=True)
class Rules:
    min_words: int = 20
    max_repeat_percent: int = 30
    compare_from_words: int = 100      # shorter texts are not compared with the references
    max_char_distance: float = 0.28
    max_word_distance: float = 0.48
    common_share: float = 0.002        # a common word makes up this share of its language's words
    reference_words: int = 1_000       # a language needs as many words in distinct lines for a reference


# Words are counted in memory for so many words of text, then handed on and counted afresh.
COUNTED_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class Reference:
    """One language's histograms; the last element of `words` is for all other words."""

    vocabulary: dict[bytes, int]
    chars: np.ndarray
    words: np.ndarray


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _char_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text.translate(_CLASS_OF), np.uint8), minlength=8)[: len(CLASSES)]


def _count_terms(least_share: float):
    """Counts of words and character classes by language.

    A word with less than `least_share` of the words counted together is left out, which is also
    the most by which a word's share over the whole corpus can come out too low.
    """

    def rows(words: dict[str, Counter], chars: dict[str, np.ndarray]) -> pd.DataFrame:
        found = []
        for lang, counter in words.items():
            total = counter.total()
            found.append((lang, "total", b"", total))
            found += [(lang, "word", word, n) for word, n in counter.items() if n >= least_share * total]
            found += [(lang, "class", name.encode(), int(n)) for name, n in zip(CLASSES, chars[lang], strict=True)]
        return pd.DataFrame(found, columns=["lang", "kind", "term", "n"])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, chars, held = defaultdict(Counter), defaultdict(lambda: np.zeros(len(CLASSES), np.int64)), 0
        for batch in batches:
            for lang, lines in batch.groupby("lang")["line"]:
                raw = "\n".join(lines).encode("utf-8", "replace")
                found = _words(raw)
                words[lang].update(found)
                chars[lang] += _char_counts(raw)
                held += len(found)
            if held >= COUNTED_AT_ONCE:
                yield rows(words, chars)
                words.clear()
                chars.clear()
                held = 0
        yield rows(words, chars)

    return run


def language_references(documents: DataFrame, rules: Rules = Rules()) -> dict[str, Reference]:
    """Each language's reference, measured over the distinct lines of all documents.

    For each language, at most 1 / common_share words reach the driver.
    """
    lines = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(F.split("text", "\n")).alias("line")).distinct()
    counts = materialize(
        lines.mapInPandas(_count_terms(rules.common_share / 100), "lang string, kind string, term binary, n long")
        .groupBy("lang", "kind", "term").agg(F.sum("n").alias("n")),
        "term-counts",
    )
    totals = counts.filter("kind = 'total'").select("lang", F.col("n").alias("words")).filter(F.col("words") >= rules.reference_words)
    common = counts.join(totals, "lang").filter(
        (F.col("kind") == "class") | (F.col("kind") == "word") & (F.col("n") >= rules.common_share * F.col("words"))
    )
    found = defaultdict(lambda: ({}, np.zeros(len(CLASSES))))
    for r in common.select("lang", "kind", "term", "n", "words").collect():
        words, chars = found[r["lang"]]
        if r["kind"] == "class":
            chars[CLASSES.index(bytes(r["term"]).decode())] = r["n"]
        else:
            words[bytes(r["term"])] = r["n"] / r["words"]
    return {
        lang: Reference(
            {word: k for k, word in enumerate(words)}, chars / chars.sum(), np.array([*words.values(), max(0.0, 1 - sum(words.values()))])
        )
        for lang, (words, chars) in found.items()
    }


def divergence(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance of a histogram to a reference."""
    p = counts / counts.sum()
    middle = (reference + p) / 2
    halves = sum((part[part > 0] * np.log2(part[part > 0] / middle[part > 0])).sum() for part in (p, reference))
    return float(np.sqrt(np.clip(halves / 2, 0, 1)))


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows that occur twice or more in the text, the first included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Pairs of equal halves get equal numbers, so a window's number stands for it exactly.
    width = 1
    while width < window:
        ids = np.unique(ids[:-width] * (len(words) + 1) + ids[width:], return_inverse=True)[1]
        width *= 2
    repeated = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[window:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None, lang: str | None, references: dict[str, Reference], rules: Rules) -> tuple:
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_repeat = repeated_words(words)
    char_distance = word_distance = None
    own = references.get(lang or "")
    if len(words) >= rules.compare_from_words and own:
        at = np.fromiter(map(own.vocabulary.get, _words(raw), repeat(len(own.vocabulary))), np.int64, len(words))
        char_distance = divergence(_char_counts(raw), own.chars)
        word_distance = divergence(np.bincount(at, minlength=len(own.vocabulary) + 1), own.words)
    failed = len(words) < rules.min_words or 100 * n_repeat > rules.max_repeat_percent * len(words)
    far = char_distance is not None and (
        char_distance > rules.max_char_distance or word_distance > rules.max_word_distance
    )
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat,
        char_distance,
        word_distance,
        failed,
        not failed and not far,
    )


def quality_verdict(text: Column, lang: Column, references: dict[str, Reference], rules: Rules = Rules()) -> Column:
    """The measures and the verdict of each text, as a struct."""
    names = [field.split()[0] for field in VERDICT.split(", ")]

    @F.pandas_udf(VERDICT)
    def verdict(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, lang, references, rules) for t, lang in zip(texts, langs, strict=True)], columns=names)

    return verdict(text, lang)


def judge(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per document: `doc_id`, the measures, `base_failed` and `kept`."""
    verdict = quality_verdict(F.col("text"), F.col("lang"), language_references(documents, rules), rules)
    return documents.select("doc_id", verdict.alias("v")).select("doc_id", "v.*")


def without_poor_text(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents, with all their columns, that the rules keep."""
    verdict = quality_verdict(F.col("text"), F.col("lang"), language_references(documents, rules), rules)
    return documents.filter(verdict["kept"])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, tables, "documents"))
