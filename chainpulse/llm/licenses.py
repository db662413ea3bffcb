"""Licence scans: texts are matched with licence templates, then directories pass licences down.

Whole texts, paragraphs, sentences and lines are compared with notices and whole licences
by the cosine of their TF-IDF vectors; an SPDX tag names its licence itself.  Only terms that occur in a template need an index; all others
count as rare terms that no template has.  A file without a licence of its own takes
that of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.llm.words import SEPARATORS, WordSlice, word_slices

#: Notices by which works declare a licence: SPDX identifier and text.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 2 of the License, "
                "or (at your option) any later version."),
    ("LGPL-2.1", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, "
                 "or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, "
                 "or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the License, "
                 "or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
MIN_COSINE = 0.8
#: Identifiers that count in an SPDX tag.
SPDX_IDS = [
    "0BSD", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-1.1", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause",
    "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "CDDL-1.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2",
    "GPL-2.0", "GPL-2.0+", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0+", "GPL-3.0-only", "GPL-3.0-or-later", "ISC",
    "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MIT-0", "MPL-1.1",
    "MPL-2.0", "MS-PL", "OFL-1.1", "Python-2.0", "PSF-2.0", "Unlicense", "WTFPL", "Zlib",
    "Classpath-exception-2.0", "LLVM-exception", "Linux-syscall-note",
]
_ID = rf"\(*(?:{'|'.join(re.escape(i) for i in SPDX_IDS)})(?![\w.+-]*\w|\+)\)*"
_SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"


def all_templates() -> list[tuple[str, str]]:
    """The notices, and the whole texts of common licences."""
    texts = sorted((f for f in package_files(__package__).joinpath("license_texts").iterdir()), key=lambda f: f.name)
    return TEMPLATES + [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in texts]


def _terms(texts: pa.Array) -> Iterator[WordSlice]:
    return word_slices(texts, lower=True, terms=True)


class _Templates:
    """Template vectors over the terms that occur in any of them."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        hashes, owner = [], []
        for s in _terms(pa.array([text for _, text in templates])):
            hashes.append(s.hashes)
            owner.append(s.first + s.text_of_word)
        self.terms, column = np.unique(np.concatenate(hashes), return_inverse=True)
        self.counts = np.zeros((len(templates), len(self.terms)))
        np.add.at(self.counts, (np.concatenate(owner), column), 1)

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each term, -1 if no template has it."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def cosines(self, columns: np.ndarray, passage: np.ndarray, weights: np.ndarray, rare: float) -> np.ndarray:
        """Cosine of each passage with each template; ``passage`` numbers the terms' passages from 0.

        It is 0 for a passage of less than half the template's length: a few common words are no licence.
        """
        n, width = int(passage[-1]) + 1, len(self.terms)
        known = columns >= 0
        cell, count = np.unique(passage[known] * width + columns[known], return_counts=True)
        row, term = cell // width, cell % width
        value = count * weights[term]
        square = np.bincount(row, value**2, n) + np.bincount(passage[~known], minlength=n) * rare**2
        vectors = self.counts * weights
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        long_enough = 2 * np.bincount(passage)[:, None] >= self.counts.sum(axis=1)
        found = np.stack([np.bincount(row, value * v[term], n) for v in vectors], axis=1) / np.sqrt(square)[:, None]
        return np.where(long_enough, found, 0)


def _passages(s: WordSlice) -> list[np.ndarray]:
    """For each term, the number of its text, of its paragraph, of its sentence, and of its line.

    Lines without terms part paragraphs; a sentence may go on over several lines.
    """
    other_text = np.diff(s.text_of_word) != 0
    lines = np.diff(np.searchsorted(np.flatnonzero(s.data == 10), s.starts))
    stop, space = s.data[s.ends[:-1]], s.data[np.minimum(s.ends[:-1] + 1, len(s.data) - 1)]
    first = s.data[s.starts[1:]]
    paragraph = other_text | (lines > 1)
    sentence = paragraph | (np.isin(stop, list(b".!?")) & np.isin(space, list(SEPARATORS)) & (first >= 65) & (first <= 90))
    return [np.cumsum(np.append(False, x)) for x in (other_text, paragraph, sentence, other_text | (lines > 0))]


def match_templates(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = MIN_COSINE) -> DataFrame:
    """Adds ``_license`` and ``_cosine`` of the most similar template, null and below ``least`` if none is.

    An SPDX tag counts before all templates.  A text that is a licence as a whole has that
    one, whatever its parts resemble: licences share paragraphs.
    """
    model = _Templates(all_templates() if templates is None else templates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(len(model.terms), dtype=np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for s in _terms(batch["text"]):
                columns = model.columns(s.hashes)
                pairs = np.unique(s.text_of_word[columns >= 0] * len(found) + columns[columns >= 0])
                found += np.bincount(pairs % len(found), minlength=len(found))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(found))), pa.array(np.append(n, found))], ["term", "n"])

    total = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    n_docs = total.get(-1, 0)
    weights = np.array([np.log((1 + n_docs) / (1 + total.get(i, 0))) + 1 for i in range(len(model.terms))])
    rare = float(np.log(1 + n_docs) + 1)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, which = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for s in _terms(batch["text"]):
                if not len(s.hashes):
                    continue
                columns, text = model.columns(s.hashes), s.first + s.text_of_word
                whole = np.zeros(batch.num_rows, dtype=bool)
                for level, passage in enumerate(_passages(s)):
                    cosines = model.cosines(columns, passage, weights, rare)
                    owner = text[np.searchsorted(passage, np.arange(len(cosines)))]
                    top, value = cosines.argmax(axis=1), cosines.max(axis=1)
                    order = np.lexsort((value, owner))
                    last = order[np.flatnonzero(np.diff(owner[order], append=-1))]
                    better = last[(value[last] > best[owner[last]] + 1e-12) & ~whole[owner[last]]]
                    best[owner[better]], which[owner[better]] = value[better], top[better]
                    if level == 0:
                        whole = best >= least
            names = [model.names[w] if b >= least else None for w, b in zip(which, best, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(best)],
                                             [*batch.schema.names, "_license", "_cosine"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    tag = F.regexp_extract("text", _SPDX_TAG, 1)
    tagged = F.col("_tag") != ""
    return (docs.withColumn("_tag", tag).mapInArrow(match, f"{kinds}, _tag string, _license string, _cosine double")
            .withColumn("_license", F.when(tagged, F.col("_tag")).otherwise(F.col("_license")))
            .withColumn("_cosine", F.when(tagged, 1.0).otherwise(F.col("_cosine"))).drop("text", "_tag"))


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licence of every file: doc_id, path, license, cosine, inherited_from.

    ``files`` has (doc_id, path, text), with ``/`` between directories.  A file whose text
    holds a notice has that licence.  Any other takes the licence of the nearest
    directory, its own first, with a licence file (LICENSE, COPYING, NOTICE) that matches
    a template; ``inherited_from`` names the directory, empty for the top.  If a directory
    has several, the best match counts.  Without either, and for a null path, the licence
    is null.  Null and empty texts hold no notice; repeated rows get equal results.
    """
    parts = F.split("path", "/")
    matched = (match_templates(files.select("doc_id", "path", "text"), templates)
               .withColumn("_folder", F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")))
    given = (matched.filter(F.element_at(parts, -1).rlike(LICENSE_FILE) & F.col("_license").isNotNull())
             .groupBy(F.col("_folder").alias("_above")).agg(F.max(F.struct("_cosine", "_license")).alias("_given")))
    names = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda i: F.struct(
        i.alias("depth"), F.array_join(F.slice(names, 1, i), "/").alias("name")))
    inherited = (files.select("path").filter("path IS NOT NULL")
                 .select(F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("_folder")).distinct()
                 .select("_folder", F.explode(above).alias("_a"))
                 .select("_folder", "_a.depth", F.col("_a.name").alias("_above"))
                 .join(given, "_above").groupBy("_folder")
                 .agg(F.max(F.struct("depth", "_above", "_given._license")).alias("_from")))
    own = F.col("_license").isNotNull()
    return matched.join(inherited, "_folder", "left").select(
        "doc_id", "path", F.coalesce("_license", "_from._license").alias("license"), F.col("_cosine").alias("cosine"),
        F.when(~own, F.col("_from._above")).alias("inherited_from"))
