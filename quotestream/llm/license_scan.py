"""Finding licence notices: runs of neighbouring words against licence templates, by Dice coefficient over word bigrams.

A notice may stand anywhere in a text, also within a line or over several lines.
With ``a`` and ``b`` bigrams, a run can reach a coefficient of ``t`` only if it has
at least ``b * t / (2 - t)`` of the template's bigrams and at most ``b * (2 - t) / t``
in all.  So every notice holds one of a template's rarer bigrams, and texts without
any are passed over.  A pair that a run repeats counts each time in its size and
once in what it shares.  Where runs overlap, the one stays that has most shared
bigrams, less those that only one side has.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence names with the notices that texts carry for them.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("All-rights-reserved", "All rights reserved."),
    (
        "GPL-2.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any "
        "later version.",
    ),
    (
        "LGPL-2.1",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any "
        "later version.",
    ),
    (
        "LGPL-3.0",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: Licences that source files name in a tag of their own, ``SPDX-License-Identifier``.
TAGGED = "MIT Apache-2.0 BSD-2-Clause BSD-3-Clause ISC 0BSD Unlicense MPL-2.0 CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0".split()
#: The same for licences whose tag also says whether later versions may be used.
TAGGED_BY_VERSION = "GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0".split()
#: Texts with more matching word pairs are searched in parts of this many.
PART_HITS = 500


def plain_words(text: Column) -> Column:
    """The words of a text in lower case; only their letters and digits count.

    Any white space separates words.  A full stop before a digit, as in version
    numbers, belongs to the word.
    """
    kept = F.regexp_replace(F.lower(text), r"\.(?![0-9])|[^\p{L}\p{N}.\s\p{Z}]", "")
    return F.filter(F.split(kept, r"[\s\p{Z}]+"), lambda word: word != "")


def notices() -> list[tuple[str, str]]:
    """All licence names with their notices, tags included."""
    tags = [(name, name) for name in TAGGED] + [(name, name + end) for name in TAGGED_BY_VERSION for end in ("", "-only", "-or-later")]
    return [*TEMPLATES, *((name, f"SPDX-License-Identifier: {tag}") for name, tag in tags)]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _anchors(pairs: list[str], least: int) -> list[str]:
    """So many of a notice's pairs that a run with ``least`` of them has one; long words are rarer, so they go first."""
    distinct = sorted(set(pairs), key=lambda pair: (-len(pair), pair))
    return distinct[: len(distinct) - least + 1]


def _anchor_pattern(anchors: set[str]) -> str:
    """A pattern for raw lower-case texts that finds at least the places where one of the pairs stands."""
    other = r"[^\p{L}\p{N}]"
    spelled = [f"{other}++".join(f"{other}*+".join(c for c in word if c.isalnum()) for word in pair.split(" ")) for pair in sorted(anchors)]
    # By first letter, so that most words are passed over after a few comparisons.
    branches = [f"{first}(?:{'|'.join(s[1:] for s in same)})" for first, same in groupby(spelled, lambda s: s[0])]
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(branches)})"


def _runs(hits: Column, notice: Column, at_least: float) -> Column:
    """For each hit the closest run that starts there, if it is close enough to the notice."""

    def from_hit(mine: Column, hit: Column, i: Column) -> Column:
        ahead = F.filter(F.slice(mine, i + 1, notice["most"]), lambda h: h["place"] - hit["place"] < notice["most"])

        def run(near: Column, last: Column, j: Column) -> Column:
            both = F.size(F.array_distinct(F.slice(near["pair"], F.lit(1), j + 1)))
            score = 2 * both / (last["place"] - hit["place"] + 1 + notice["size"])
            return F.struct(
                score.alias("score"),
                (3 * both - (last["place"] - hit["place"] + 1) - notice["size"]).alias("gain"),
                (-notice["number"]).alias("order"),
                (-hit["place"]).alias("start"),
                last["place"].alias("end"),
                hit["line"].alias("line"),
                notice["licence"].alias("licence"),
            )

        return _let(ahead, lambda near: F.array_max(F.transform(near, lambda last, j: run(near, last, j))))

    mine = F.filter(hits, lambda h: F.array_contains(notice["pairs"], h["pair"]))
    runs = _let(mine, lambda m: F.transform(m, lambda hit, i: from_hit(m, hit, i)))
    enough = F.size(F.array_intersect(notice["pairs"], hits["pair"])) >= notice["least"]
    return F.when(enough, F.filter(runs, lambda r: r["score"] >= at_least)).otherwise(F.filter(runs, lambda r: F.lit(False)))


def _outdone(run: Column, runs: Column) -> Column:
    """Whether better runs cover two of three places of a run: its first, middle and last."""
    rank = lambda r: F.struct(r["gain"], r["score"], r["order"], r["start"])
    first, last = -run["start"], run["end"]

    def covered(better: Column, place: Column) -> Column:
        return F.exists(better, lambda r: (-r["start"] <= place) & (place <= r["end"])).cast("int")

    near = F.filter(runs, lambda r: (-r["start"] <= last) & (first <= r["end"]) & (rank(r) > rank(run)))
    places = (first, F.floor((first + last) / 2), last)
    return _let(near, lambda better: sum((covered(better, p) for p in places[1:]), covered(better, places[0])) >= 2)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", at_least: float = 0.8) -> DataFrame:
    """Licence notices in each text: ``id, line, licence, score``, the best template for each notice.

    ``line`` is the line on which the notice starts, counted from 1.  Ties go to
    the template listed first.  Null and empty texts have no notices, every row is
    scanned by itself, also rows that share an id, and an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame(notices(), "licence string, notice string")
    found = [(r.licence, [" ".join(p) for p in pairwise(r.words)]) for r in listed.select("licence", plain_words(F.col("notice")).alias("words")).collect()]
    known = sorted({p for _, pairs in found for p in pairs})
    number = {p: i + 1 for i, p in enumerate(known)}
    templates, anchors = [], set()
    for i, (licence, pairs) in enumerate(found):
        least = math.ceil(len(pairs) * at_least / (2 - at_least) - 1e-9)
        most = math.floor(len(pairs) * (2 - at_least) / at_least + 1e-9)
        anchors.update(_anchors(pairs, least))
        values = {"number": i, "licence": licence, "size": len(pairs), "least": least, "most": most}
        numbers = F.array(*[F.lit(number[p]) for p in sorted(set(pairs))])
        templates.append(F.struct(*[F.lit(v).alias(k) for k, v in values.items()], numbers.alias("pairs")))
    longest = max(math.floor(len(pairs) * (2 - at_least) / at_least + 1e-9) for _, pairs in found)

    # Few texts hold an anchor; only these are cut into words.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.where(F.lower("text").rlike(_anchor_pattern(anchors)))
    lines = F.transform(
        F.split("text", r"\r?\n"),
        lambda line, i: F.transform(plain_words(line), lambda word: F.struct((i + 1).alias("line"), word.alias("word"))),
    )
    words = rows.select("id", F.flatten(lines).alias("words"))

    def hit(word: Column, following: Column) -> Column:
        pair = F.concat(word["word"], F.lit(" "), following["word"])
        return F.struct(word["line"].alias("line"), F.array_position(F.array(*map(F.lit, known)), pair).cast("int").alias("pair"))

    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), hit)
    hits = F.transform(pairs, lambda p, i: F.struct(i.alias("place"), p["line"].alias("line"), p["pair"].alias("pair")))
    hits = words.select("id", F.filter(hits, lambda h: h["pair"] > 0).alias("hits"))

    # Long texts go on in parts of bounded size.  What is kept of a run depends on runs that overlap it, so parts overlap too.
    margin = 2 * longest
    part = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("hits") - 1) / PART_HITS).cast("int")),
        lambda k: F.struct(
            F.element_at("hits", F.least(k * PART_HITS + 1, F.size("hits")))["place"].alias("first"),
            F.coalesce(F.get("hits", (k + 1) * PART_HITS)["place"], F.lit(2**31 - 1)).alias("next"),
            F.slice("hits", F.greatest(k * PART_HITS - margin, F.lit(0)) + 1, F.lit(PART_HITS + 2 * margin)).alias("hits"),
        ),
    )
    parts = hits.where(F.size("hits") > 0).select("id", F.explode(part).alias("part")).select("id", "part.*")
    runs = F.flatten(F.transform(F.array(*templates), lambda notice: _runs(F.col("hits"), notice, at_least)))
    runs = parts.select("id", "first", "next", runs.alias("runs"))
    kept = F.filter("runs", lambda r: (-r["start"] >= F.col("first")) & (-r["start"] < F.col("next")) & ~_outdone(r, F.col("runs")))
    return runs.select("id", F.explode(kept).alias("run")).select("id", "run.line", "run.licence", "run.score")
