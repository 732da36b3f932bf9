"""Licences of files: from their own notices, or from the nearest directory that states one.

Sentences that speak of licences or copyright, and licence files as a whole, are compared with templates by
the cosine of their term weights; terms are weighted by how few templates hold them. The most similar
template decides which licence is stated, if it is similar enough. Numbers are no terms: version and
variant are read from the licence's name in the sentence. Sentences that deny a licence, and those that
merely mention one, state none. An SPDX line states its identifier as it is.

A file without a notice of its own takes the licence of the nearest directory above it, or its own
directory, that has a licence file. Of several licence files in one directory, the one most like its
template counts, then the first licence by name. Of equally similar sentences the first counts.

Missing and empty texts have no notice. A file without a path inherits nothing. Rows that repeat a
path are scanned one by one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names by which notices call each family of licences.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "AGPL"),
    "Apache": ("Apache License, Version", "Apache Software License"),
    "BSD": ("BSD License", "BSD Clause License"),
    "BSL": ("Boost Software License",),
    "CC-BY": ("CC BY", "CC BY NC", "CC BY SA", "Creative Commons Attribution International License", "Creative Commons Attribution NonCommercial International License"),
    "CC0": ("CC0", "CC0 Universal Public Domain Dedication"),
    "EPL": ("Eclipse Public License",),
    "GPL": ("GNU General Public License", "GNU General Public License, version", "GPL"),
    "ISC": ("ISC License",),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License", "LGPL"),
    "MIT": ("MIT License", "The MIT License (MIT)"),
    "MPL": ("Mozilla Public License",),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
}
GRANTS = (
    "{}", "Released under the {}", "Released under {}", "Licensed under the {}", "Licensed under {}", "This work is licensed under the {}",
    "This file is released under the terms of the {}", "This program is distributed under the terms of the {}",
)
# What the licences say of themselves, and the notices that they ask to be put into files.
TEXTS = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "GPL": (
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "GNU General Public License Version 3, 29 June 2007",
    ),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "LGPL": ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}
NOTICE = re.compile(
    r"licen[cs]e|copyright|permission (?:is hereby|to use)|redistribution and use|\b[al]?gpl|creative commons|\bcc0\b|public domain|source code form is subject", re.IGNORECASE
)
SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=[A-Z])")
DENIAL = re.compile(r"\b(?:not|never|cannot|neither|nor|without|unlike|incompatible|no\s+longer)\b|n't\b", re.IGNORECASE)
NUMBER = re.compile(r"v?[0-9][0-9.]*")
TERM = re.compile(r"[a-z]+")
LICENCE_FILE = r"(?i)^(?:licen[cs]e|copying|notice)\b"
LEAST_SIMILARITY = 0.75

_VERSION = r"(?:[\s,(]*(?:as\s+published\s+by\s+the\s+free\s+software\s+foundation[,;:]?\s+(?:either\s+)?)?(?:version\s*|v\.?\s*)?([1-4](?:\.[0-9])?)(?![0-9]))?"
NAME = (
    rf"(?:(?P<gnu>(?:gnu\s+)?(?:(?:lesser|library|affero)\s+)?general\s+public\s+licen[cs]e|\b[al]?gpl){_VERSION}"
    rf"|(?P<cc>(?:cc[\s-]+by|creative\s+commons\s+attribution)(?:[\s-]+(?:nc|sa|nd|non-?commercial|share-?alike|no-?deriv(?:ative)?s))*)\b[\s-]*{_VERSION}"
    r"|(?P<bsd>(?:bsd[\s-]+)?[0-4][\s-]+clause(?:\s+bsd|\b))"
    rf"|(?P<other>apache(?:\s+software)?\s+licen[cs]e|mozilla\s+public\s+licen[cs]e|eclipse\s+public\s+licen[cs]e|boost\s+software\s+licen[cs]e){_VERSION}"
    r"|(?P<plain>(?:mit|isc|zlib)\s+licen[cs]e|unlicense\b|cc0\b))"
)
NAMED = re.compile(NAME, re.IGNORECASE)
SPDX = re.compile(r"SPDX-License-Identifier:\s*\(*(?!NONE\b|NOASSERTION\b)([A-Za-z0-9][A-Za-z0-9.+-]*)")
# By first word: the identifier, and the version meant where none is named. Without one, the GNU
# licences allow any version.
OTHERS = {"apache": ("Apache", "2.0"), "mozilla": ("MPL", "2.0"), "eclipse": ("EPL", "2.0"), "boost": ("BSL", "1.0")}
PLAIN = {"mit": "MIT", "isc": "ISC", "zlib": "Zlib", "unlicense": "Unlicense", "cc0": "CC0-1.0"}
ANY_VERSION = {"GPL": "1.0-or-later", "LGPL": "2.0-or-later", "AGPL": "1.0-or-later"}


def _terms(text: str) -> Counter[str]:
    return Counter(TERM.findall(NUMBER.sub(" ", text.lower())))


_TEMPLATES = [(family, _terms(grant.format(name))) for family, names in NAMES.items() for name in names for grant in GRANTS]
_TEMPLATES += [(family, _terms(text)) for family, texts in TEXTS.items() for text in texts]
_HOLDERS = Counter(term for _, terms in _TEMPLATES for term in terms)


def _weights(terms: Counter[str]) -> dict[str, float]:
    """Term weights as a vector of length 1."""
    weights = {t: n * (math.log((1 + len(_TEMPLATES)) / (1 + _HOLDERS[t])) + 1) for t, n in terms.items()}
    length = math.sqrt(sum(w * w for w in weights.values())) or 1.0
    return {t: w / length for t, w in weights.items()}


_VECTORS = [(name, _weights(terms)) for name, terms in _TEMPLATES]


def best_template(text: str) -> tuple[float, str]:
    """The most similar template's cosine and family."""
    weights = _weights(_terms(text))
    return max(((sum(w * weights.get(t, 0.0) for t, w in vector.items()), family) for family, vector in _VECTORS), key=lambda found: found[0])


def _identifier(m: re.Match[str]) -> str | None:
    """The SPDX identifier of a licence's name."""
    kind = next(name for name, found in m.groupdict().items() if found)
    name = m[kind].lower()
    version = next((v for v in m.groups()[m.re.groupindex[kind]:] if v), None)
    version = version and (version if "." in version else f"{version}.0")
    if kind == "gnu":
        family = "AGPL" if re.search("affero|agpl", name) else "LGPL" if re.search("lesser|library|lgpl", name) else "GPL"
        return f"{family}-{version or ANY_VERSION[family]}"
    if kind == "cc":
        parts = [part for part, words in (("NC", "nc|commercial"), ("ND", "nd|deriv"), ("SA", "sa|share")) if re.search(rf"[\s-](?:non-?|no-?)?(?:{words})", name)]
        return "-".join(["CC-BY", *parts, version or "4.0"])
    if kind == "bsd":
        digit = re.search("[0-4]", name)
        return f"BSD-{digit[0]}-Clause" if digit else None
    if kind == "other":
        family, usual = OTHERS[name.split()[0]]
        return f"{family}-{version or usual}"
    return PLAIN[name.split()[0]]


def _family(identifier: str) -> str:
    return re.match(r"CC-BY|CC0|[A-Za-z]+", identifier)[0]


def _sentences(text: str) -> Iterator[tuple[int, int]]:
    """Where the sentences of the lines that speak of licences begin and end."""
    begin = 0
    for line in text.split("\n"):
        if NOTICE.search(line):
            ends = [m.span() for m in SENTENCE_END.finditer(line)]
            for a, b in zip([0, *(b for _, b in ends)], [*(a for a, _ in ends), len(line)], strict=True):
                if NOTICE.search(line, a, b):
                    yield begin + a, begin + b
        begin += len(line) + 1


def _usual(family: str, text: str) -> str:
    """The identifier of a licence whose notice does not name its version or variant."""
    if family == "BSD":
        return "BSD-3-Clause" if re.search(r"neither\s+the\s+name|endorse\s+or\s+promote", text, re.IGNORECASE) else "BSD-2-Clause"
    usual = {"CC-BY": "4.0", "CC0": "1.0", **ANY_VERSION, **dict(OTHERS.values())}
    return f"{family}-{usual[family]}" if family in usual else family


def stated_licence(text: str | None, is_licence_file: bool) -> tuple[str | None, float | None]:
    """The licence that a text states, and how similar its notice is to the template."""
    if not text or not NOTICE.search(text):
        return None, None
    if m := SPDX.search(text):
        return m[1], 1.0
    similarity, licence = LEAST_SIMILARITY, None
    for begin, end in [*_sentences(text), *([(0, len(text))] if is_licence_file else [])]:
        cosine, family = best_template(text[begin:end])
        if cosine <= similarity + 1e-9:
            continue
        # The version may follow on the next line.
        names = (m for m in NAMED.finditer(text, begin) if m.start() < end)
        name = next((m for m in names if _family(_identifier(m) or "BSD") == family), None)
        if name and DENIAL.search(text, begin, name.start()):
            continue
        similarity, licence = cosine, (name and _identifier(name)) or _usual(family, text)
    return licence, similarity if licence else None


def _stated(text: Column, is_licence_file: Column) -> Column:
    @F.pandas_udf("licence string, similarity double")
    def state(texts: pd.Series, licence_files: pd.Series) -> pd.DataFrame:
        rows = [stated_licence(t, f) for t, f in zip(texts, licence_files, strict=True)]
        return pd.DataFrame(rows, columns=["licence", "similarity"])

    return state(text, is_licence_file)


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def _with_ancestors(directory: Column) -> Column:
    """The directory and all above it; the top is the empty string."""
    parts = F.split(directory, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return F.array_distinct(F.concat(F.array(F.lit("")), above))


def file_licences(files: DataFrame) -> DataFrame:
    """One row per file of `doc_id, path, text`: `doc_id, path, licence, similarity, stated_in`.

    `stated_in` is the directory whose licence file decided, and null when the file's own notice did.
    """
    is_licence_file = F.coalesce(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE), F.lit(False))
    scanned = files.select("doc_id", "path", is_licence_file.alias("licence_file"), _stated(F.col("text"), is_licence_file).alias("own"))
    scanned = scanned.select("doc_id", "path", _directory(F.col("path")).alias("directory"), "licence_file", "own.*")
    by_directory = (
        scanned.filter("licence_file AND licence IS NOT NULL")
        .groupBy(F.col("directory").alias("stated_in"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "licence")).alias("stated"))
    )
    directories = scanned.select("directory").dropna().distinct()
    nearest = (
        directories.withColumn("stated_in", F.explode(_with_ancestors(F.col("directory"))))
        .join(by_directory, "stated_in")
        .groupBy("directory")
        .agg(F.max_by(F.struct("stated_in", "stated"), F.length("stated_in")).alias("near"))
    )
    own = F.col("licence").isNotNull()
    return scanned.join(nearest, "directory", "left").select(
        "doc_id",
        "path",
        F.coalesce("licence", "near.stated.licence").alias("licence"),
        F.coalesce("similarity", -F.col("near.stated.distance")).alias("similarity"),
        F.when(~own, F.col("near.stated_in")).alias("stated_in"),
    )
