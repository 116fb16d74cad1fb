"""Licences of files: notices compared with templates, and inheritance down the folders.

Every line of a text, and a licence file as a whole, is a sparse TF-IDF vector that is
compared with those of licence notices. SPDX lines and the GNU licences' standard notice, which
name a licence and its version exactly, are read as they stand. A file without a notice of its own has the licence of
the nearest folder above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIKE = 0.6  # least cosine to a template
# Common forms of the notices by which texts and files are licensed, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
]
SPDX = re.compile(
    r"SPDX-License-Identifier:[ \t]*(\(*[a-z0-9][a-z0-9.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[a-z0-9][a-z0-9.+-]*\)*)*)", re.IGNORECASE
)
# Between its words stand spaces, line ends and the signs of comments.
GNU = re.compile(
    r"GNU (?:(Lesser|Library|Affero) )?General Public License(?: version (\d(?:\.\d)?))?(?: only)? as published by the Free Software Foundation"
    r"(?:(?: either)? version (\d(?:\.\d)?)(?: of the License)?)?( or at your option any later version)?".replace(" ", r"[\W_]+"),
    re.IGNORECASE,
)
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([-._].*)?$"


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def stated(text: str) -> str | None:
    """The licence that an SPDX line or a GNU notice names."""
    if found := SPDX.search(text):
        return found[1]
    found = GNU.search(text)
    if not found or not (version := found[2] or found[3]):
        return None
    name = {"lesser": "LGPL", "library": "LGPL", "affero": "AGPL"}.get((found[1] or "").lower(), "GPL")
    return f"{name}-{version if '.' in version else version + '.0'}-{'or-later' if found[4] else 'only'}"


class Notices:
    """The templates as weighted vectors. Words that no template has weigh as the rarest do."""

    def __init__(self, n_texts: int, having: dict[str, int], templates: list[tuple[str, str]] = TEMPLATES):
        self.weight = {w: math.log((n_texts + 1) / (having.get(w, 0) + 1)) + 1 for _, t in templates for w in words(t)}
        self.other = math.log(n_texts + 1) + 1
        self.names = [name for name, _ in templates]
        self.vectors: dict[str, list[tuple[int, float]]] = {}
        for k, (_, text) in enumerate(templates):
            vector = {w: n * self.weight[w] for w, n in Counter(words(text)).items()}
            size = math.hypot(*vector.values())
            for w, x in vector.items():
                self.vectors.setdefault(w, []).append((k, x / size))

    def best(self, line: str) -> tuple[float, str | None]:
        """The greatest cosine of a line to a template, and the template's name."""
        counts = Counter(words(line))
        dots = [0.0] * len(self.names)
        size = 0.0
        for w, n in counts.items():
            x = n * self.weight.get(w, self.other)
            size += x * x
            for k, y in self.vectors.get(w, ()):
                dots[k] += x * y
        top = max(range(len(dots)), key=dots.__getitem__)
        return (dots[top] / math.sqrt(size), self.names[top]) if dots[top] else (0.0, None)


def learn_notices(files: DataFrame, text_col: str = "text", templates: list[tuple[str, str]] = TEMPLATES) -> Notices:
    """Count over all texts how many have each word of the templates."""
    known = sorted({w for _, t in templates for w in words(t)})
    found = F.array_intersect(F.split(F.lower(text_col), r"[^a-z0-9.]+|\.(?![0-9])"), F.array(*map(F.lit, known)))
    having = files.select(F.explode(found).alias("w")).groupBy("w").count().collect()
    return Notices(files.count(), {r.w: r["count"] for r in having}, templates)


def notice(text: Column, notices: Notices, like: float = LIKE) -> Column:
    """The licence that a text's best line names, and its cosine; null where none reaches ``like``.

    The cosine is 1 for a licence that is stated exactly.
    """
    telling = re.compile("|".join(re.escape(w) for w in sorted(set("licen permission redistribution".split()))), re.IGNORECASE)
    assert all(telling.search(t) for _, t in TEMPLATES)

    @F.pandas_udf("license string, cosine double")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            t = t or ""
            if telling.search(t) and (exact := stated(t)):
                rows.append((exact, 1.0))
                continue
            lines = [*t.split("\n"), t] if telling.search(t) else []
            cosine, name = max((notices.best(x) for x in lines if telling.search(x)), key=lambda b: b[0], default=(0.0, None))
            rows.append((name, cosine) if name and cosine >= like else (None, None))
        return pd.DataFrame(rows, columns=["license", "cosine"]).astype({"license": object, "cosine": float})

    return find(text)


def inherited(files: DataFrame) -> DataFrame:
    """``path``, ``license``, ``cosine`` and ``licensed_by`` of each file, from its own notice or a folder's.

    ``files`` has the first three. ``licensed_by`` is the file itself or the licence file nearest
    above it; of several in one folder, the first by name. A null path inherits nothing.
    """
    files = files.select("path", "license", "cosine", F.regexp_extract("path", r"^(.*?)/?[^/]*$", 1).alias("folder"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    given = files.where(F.col("license").isNotNull() & name.rlike(LICENCE_FILE)).groupBy("folder").agg(
        F.min(F.struct("path", "license")).alias("given")
    )
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.concat_ws("/", F.slice(parts, 1, n)))
    bare = files.where("license is null and path is not null").select("folder").distinct()
    nearest = (
        bare.select(F.col("folder").alias("below"), F.explode(F.array_distinct(above)).alias("folder"))
        .join(given, "folder")
        .groupBy("below")
        .agg(F.max_by("given", F.length("folder")).alias("given"))
    )
    return files.join(nearest, (F.col("folder") == F.col("below")) & F.col("license").isNull(), "left").select(
        "path",
        F.coalesce("license", "given.license").alias("license"),
        "cosine",
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("licensed_by"),
    )


def file_licenses(files: DataFrame) -> DataFrame:
    """Licences of ``files`` (path, text)."""
    found = notice(F.col("text"), learn_notices(files))
    return inherited(files.select("path", found.alias("n")).select("path", "n.*"))
