"""Finding license notices in texts by patience alignment.

Words that occur once in a notice and once in a stretch of text anchor the two to each
other.  The longest increasing run of anchors is kept, and the gaps between them are
aligned in the same way, where further words are now unique.  The share of the notice's
words that found a partner is its coverage.

Null and empty texts hold no notice.  Of equal coverages in one text the earlier place
is returned.  Repeated rows are scanned alike.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.hashing import slices
from paylake.llm.phrases import PhraseIndex

#: Notices by license, as they are commonly written: short mentions, the usual headers of files, and the
#: sentences by which the texts of the common licenses are known.
NOTICES = {
    "All rights reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
    "MIT grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software"),
    "ISC grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "BSD": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "BSD conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation"),
    "LGPL header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation"),
    "AGPL header": (
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
MIN_COVERAGE = 0.8
SCHEMA = "doc_id long, license string, coverage double, at_word long"


def longest_rise(values: list[int]) -> list[int]:
    """Places of a longest strictly increasing run of ``values``, by patience sorting."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(ends[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value)
            ends.append(i)
        else:
            tops[pile], ends[pile] = value, i
    out = []
    at = ends[-1] if ends else -1
    while at >= 0:
        out.append(at)
        at = before[at]
    return out[::-1]


def align(notice: list[int], text: list[int]) -> list[tuple[int, int]]:
    """(place in notice, place in text) of the words matched, ascending in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(notice), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and notice[a] == text[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and notice[b - 1] == text[d - 1]:
            pairs.append((b - 1, d - 1))
            b, d = b - 1, d - 1
        if a == b or c == d:
            continue
        left, right = Counter(notice[a:b]), Counter(text[c:d])
        place = {text[j]: j for j in range(c, d)}
        anchors = [(i, place[notice[i]]) for i in range(a, b) if left[notice[i]] == 1 and right[notice[i]] == 1]
        anchors = [anchors[k] for k in longest_rise([j for _, j in anchors])]
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges[:-1], edges[1:], strict=True)]
    return sorted(pairs)


def find_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, license, coverage, at_word): each text with each notice it covers to ``min_coverage`` or more.

    Words are compared in lower case.  The notices go to every task, so they should be hundreds, not millions.
    """
    names = list(notices)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = next(slices(pa.array([notices[n] for n in names], pa.string())))
        hashes = known.words(lower=True)
        phrases = [hashes[a:b] for a, b in zip(known.word_offsets[:-1], known.word_offsets[1:], strict=True)]
        least = [math.ceil(min_coverage * len(p) - 1e-9) for p in phrases]
        slacks = [len(p) // 4 + 1 for p in phrases]
        # a place may lack words of the notice and have as many others between them as the slack allows
        index = PhraseIndex(phrases, [len(p) - n + slack for p, n, slack in zip(phrases, least, slacks, strict=True)])
        own = [set(p.tolist()) for p in phrases]
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for texts in slices(batch["text"]):
                words = texts.words(lower=True)
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for notice, begin in zip(*(x.tolist() for x in index.places(texts, words)), strict=True):
                    size = len(phrases[notice])
                    slack = slacks[notice]
                    for at in {int(texts.text_of_word[min(max(begin + k, 0), len(words) - 1)]) for k in (0, size // 2)}:
                        first = max(begin - slack, int(texts.word_offsets[at]))
                        last = min(begin + size + slack, int(texts.word_offsets[at + 1]))
                        near = words[first:last].tolist()
                        if sum(word in own[notice] for word in near) < least[notice]:
                            continue
                        pairs = align(phrases[notice].tolist(), near)
                        coverage = len(pairs) / size
                        if coverage >= min_coverage:
                            place = first + pairs[0][1] - int(texts.word_offsets[at])
                            best[at, notice] = max(best.get((at, notice), (0.0, 0)), (coverage, -place))
                if best:
                    yield pa.RecordBatch.from_arrays([
                        pa.array([ids[texts.first + at] for at, _ in best], pa.int64()),
                        pa.array([names[notice] for _, notice in best]),
                        pa.array([c for c, _ in best.values()]),
                        pa.array([-p for _, p in best.values()], pa.int64())],
                        ["doc_id", "license", "coverage", "at_word"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, SCHEMA)
