"""Licence notices in documents: a trained classifier of paragraphs, confirmed by templates.

A multinomial logistic regression over hashed single words and word pairs tells
the licence families from each other and from an unknown class. It is trained on
variations of known notices, and on paragraphs of the documents themselves for
the unknown class. Part of both is held out to calibrate how sure the classifier
must be. A paragraph counts only if it also shares enough words, in order, with
a template of the predicted family. Notices are often wrapped over several lines,
so lines are tried alone and joined with those that follow up to a blank line.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.llm.hashing import mix, slices, word_hashes

# Documents whose paragraphs train the unknown class, at most, and paragraphs taken of them.
SAMPLE_DOCUMENTS = 1000
SAMPLE_PARAGRAPHS = 8000
SLOTS = 4096
VARIATIONS = 60
LEAST_SHARED = 0.6
# Paragraphs of the held-out unknown class that may pass, as a share.
FALSE_ALARMS = 0.001

# Usual wording of the notices of each licence family.
TEMPLATES = {
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "This software is released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "Proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced or distributed without the prior written permission of the publisher.",
    ),
}
FAMILIES = tuple(TEMPLATES)
# Words that tell a family from its neighbours. A notice holds those of its templates and no others.
TELLING = (
    "affero", "lesser", "eclipse", "mozilla", "apache", "open software", "non-?commercial|by-nc", "share-?alike|by(-nc)?-sa", "no-?deriv|by(-nc)?-nd",
)
_UNKNOWN = len(FAMILIES)
# Sentences on licences that grant none, for the unknown class.
NEAR_MISSES = (
    "You need a driving licence to rent a car.", "The fishing license costs ten dollars a year.", "The company sells licences for its software.",
    "The apache helicopter landed at the base.", "MIT is a university in Cambridge.", "The general public was invited to the version of the play.",
    "The committee granted permission to use the hall free of charge.", "A new version of the program was released under pressure.",
)


def _terms(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words and word pairs of each paragraph in order; paragraph i has those up to ``at[i + 1]``."""
    plain = pc.replace_substring_regex(paragraphs.cast(pa.large_string()), r"[^\pL\pN]+", " ")
    hashes, at = word_hashes(plain)
    words = np.diff(at)
    last = at[1:][words > 0] - 1
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) else hashes
    terms = np.stack([hashes, np.append(pairs, hashes[:0] if not len(hashes) else hashes[-1:])], axis=1)
    terms[last, 1] = terms[last, 0]  # a paragraph's last word has no pair and counts twice
    return terms, at


def _slots(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same with each word and pair as its slot in the classifier's weights."""
    terms, at = _terms(paragraphs)
    return (terms % np.uint64(SLOTS)).astype(np.int64), at


@dataclass
class LicenseModel:
    """Weights by slot and class, intercepts, and how probable a family must be."""

    weights: np.ndarray
    intercepts: np.ndarray
    least: float

    def sums(self, slots: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The summed weights of every paragraph that has words."""
        return np.add.reduceat(self.weights[slots].sum(axis=1), at[:-1][np.diff(at) > 0], axis=0)

    def of_sums(self, sums: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The probability of every class, from summed weights and numbers of words."""
        raw = sums / np.sqrt(2 * words)[:, None] + self.intercepts
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def probabilities(self, slots: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The probability of every class for every paragraph that has words."""
        words = np.diff(at)
        return self.of_sums(self.sums(slots, at), words[words > 0])


def shared_with_template(terms: np.ndarray, family: str) -> float:
    """The largest share of a template's word pairs that a paragraph has too."""
    held = set(terms[:, 1].tolist())
    return max(len(pairs & held) / len(pairs) for pairs in _template_pairs(family))


def telling_words(paragraph: str) -> set[str]:
    """Which of TELLING a paragraph holds."""
    return {words for words in TELLING if re.search(rf"\b({words})", paragraph, re.IGNORECASE)}


_PAIRS: dict[str, list[set[int]]] = {}


def _template_pairs(family: str) -> list[set[int]]:
    if family not in _PAIRS:
        terms, at = _terms(pa.array(TEMPLATES[family]))
        _PAIRS[family] = [set(terms[a:b, 1].tolist()) for a, b in zip(at[:-1], at[1:])]
    return _PAIRS[family]


def _without_quotes(paragraphs: list[str]) -> list[str]:
    """Those that do not take a third of their word pairs from templates, as single lines of a wrapped notice do."""
    known = np.fromiter(set().union(*[pairs for family in FAMILIES for pairs in _template_pairs(family)]), np.uint64)
    terms, at = _terms(pa.array(paragraphs, pa.string()))
    taken = np.concatenate([[0], np.cumsum(np.isin(terms[:, 1], known))]) if len(terms) else np.zeros(1, np.int64)
    return [p for p, n, words in zip(paragraphs, taken[at[1:]] - taken[at[:-1]], np.diff(at)) if 3 * n <= words]


def _varied(text: str, other: list[str], chance: random.Random) -> str:
    """A notice as it may occur: with words before or after it, some lost, other case."""
    words = [w for w in text.split() if chance.random() > 0.04]
    if chance.random() < 0.3 and other:
        extra = chance.choice(other).split()[: chance.randint(1, 6)]
        words = extra + words if chance.random() < 0.5 else words + extra
    return " ".join(words)


def fit_license_model(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", seed: int = 7) -> LicenseModel:
    """Train on variations of TEMPLATES and on paragraphs of at most SAMPLE_DOCUMENTS documents, chosen by a hash of their id."""
    spark, chance = documents.sparkSession, random.Random(seed)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    # The hashes are compared first, so that only the texts of chosen documents are moved.
    last = rows.select(F.xxhash64("id").alias("hash")).orderBy("hash").limit(SAMPLE_DOCUMENTS).agg(F.max("hash")).first()[0]
    sample = rows.where(F.xxhash64("id") <= F.lit(last).cast("long")).limit(SAMPLE_DOCUMENTS)
    paragraphs = [r[0] for r in sample.select(F.explode(F.split("text", "\n"))).limit(SAMPLE_PARAGRAPHS).collect() if r[0].strip()]
    plain = [p for p in paragraphs if not any(word in p.lower() for word in ("licen", "copyright", "rights reserved"))]
    plain = _without_quotes(plain)
    labelled = [(_varied(t, plain, chance), i) for i, f in enumerate(FAMILIES) for t in TEMPLATES[f] for _ in range(VARIATIONS)]
    labelled += [(p, _UNKNOWN) for p in plain] + [(_varied(p, plain, chance), _UNKNOWN) for p in NEAR_MISSES for _ in range(VARIATIONS)]
    chance.shuffle(labelled)
    held = len(labelled) // 4
    slots, at = _slots(pa.array([p for p, _ in labelled]))
    classes = [c for _, c in labelled]

    def vector(i: int) -> SparseVector:
        used, counts = np.unique(slots[at[i] : at[i + 1]], return_counts=True)
        return SparseVector(SLOTS, used, counts / np.sqrt(max(counts.sum(), 1)))

    training = spark.createDataFrame([(float(classes[i]), vector(i)) for i in range(held, len(labelled))], ["label", "features"]).coalesce(1)
    fitted = LogisticRegression(family="multinomial", regParam=1e-5, maxIter=100, standardization=False).fit(training)
    model = LicenseModel(fitted.coefficientMatrix.toArray().T.astype(np.float32), fitted.interceptVector.toArray(), 0.5)
    with_words = np.flatnonzero(np.diff(at[: held + 1]) > 0)
    sure = model.probabilities(slots[: at[held]], at[: held + 1])[:, :_UNKNOWN].max(axis=1)
    unknown = sure[np.array(classes)[with_words] == _UNKNOWN]
    model.least = float(max(0.5, np.quantile(unknown, 1 - FALSE_ALARMS))) if len(unknown) else 0.5
    return model


# Lines are joined until they hold so many words: the longest template fits, wherever in the first line it begins.
_REACH = 2 * max(len(t.split()) for templates in TEMPLATES.values() for t in templates)


def _likely_notices(model: LicenseModel, lines: pa.Array, owner: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """(first line, line after the last, class, probability) of runs of lines that the classifier takes for a notice.

    A run stays within one text, given by ``owner``, and ends before a line without words.
    """
    slots, at = _slots(lines)
    if not len(slots):
        return
    words = np.diff(at)
    first = np.flatnonzero(words)
    of_line = np.zeros((len(words), len(model.intercepts)))
    of_line[first] = model.sums(slots, at)
    sums, held, end = of_line[first], words[first], first + 1
    while len(first):
        chances = model.of_sums(sums, held)
        best = chances.argmax(axis=1)
        for k in np.flatnonzero((best != _UNKNOWN) & (chances.max(axis=1) >= model.least)):
            yield int(first[k]), int(end[k]), int(best[k]), float(chances[k, best[k]])
        following = np.minimum(end, len(words) - 1)
        on = (end < len(words)) & (held < _REACH) & (words[following] > 0) & (owner[following] == owner[first])
        first, following = first[on], following[on]
        sums, held, end = sums[on] + of_line[following], held[on] + words[following], following + 1


def _notices(model: LicenseModel, lines: pa.Array, owner: np.ndarray) -> list[tuple[int, str, float, float]]:
    """(first line, family, probability, shared) of every notice; of runs that overlap, the one closest to a template."""
    likely = list(_likely_notices(model, lines, owner))
    texts = [" ".join(lines[a:b].to_pylist()) for a, b, _, _ in likely]
    terms, at = _terms(pa.array(texts, pa.string()))
    shared = [
        shared_with_template(terms[at[i] : at[i + 1]], FAMILIES[run[2]]) if any(telling_words(texts[i]) == telling_words(t) for t in TEMPLATES[FAMILIES[run[2]]]) else 0.0
        for i, run in enumerate(likely)
    ]
    found, taken = [], set()
    for i in sorted(range(len(likely)), key=lambda i: (-shared[i], likely[i][1] - likely[i][0], -likely[i][3], likely[i][0])):
        begin, end, family, chance = likely[i]
        if shared[i] >= LEAST_SHARED and taken.isdisjoint(range(begin, end)):
            taken.update(range(begin, end))
            found.append((begin, FAMILIES[family], chance, shared[i]))
    return sorted(found)


def license_notices(documents: DataFrame, model: LicenseModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, paragraph, family, probability, shared) for every licence notice.

    ``paragraph`` is the line on which the notice begins, counted from 0; it may
    be wrapped over more lines. ``shared`` is the share of the closest template's
    word pairs. Null and empty texts have no notices;
    repeated rows are reported as often as they occur. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    kind = dict(rows.dtypes)["id"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            lines = pc.split_pattern(batch.column(1), "\n")
            first = np.concatenate([[0], np.cumsum(pc.list_value_length(lines).to_numpy(zero_copy_only=False))])
            found = _notices(model, pc.list_flatten(lines), np.repeat(np.arange(len(lines)), np.diff(first)))
            line, family, chance, shared = zip(*found) if found else ((), (), (), ())
            line = np.array(line, dtype=np.int64)
            owner = np.searchsorted(first, line, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owner)), pa.array((line - first[owner]).astype(np.int32)), pa.array(family, pa.string()),
                    pa.array(chance, pa.float64()), pa.array(shared, pa.float64()),
                ],
                ["id", "paragraph", "family", "probability", "shared"],
            )

    found = rows.mapInArrow(find, f"id {kind}, paragraph int, family string, probability double, shared double")
    return found.withColumnRenamed("id", id_column)
