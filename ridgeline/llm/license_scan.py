"""License statements in texts: fingerprints find candidates, banded alignment confirms them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgeline.llm.words import ALPHANUMERIC, row_blocks, shingle_codes, split_words, text_buffer
from ridgeline.session import ship_package

#: Usual license statements, as their publishers word them.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                         "compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "mit": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction",
}

GRAM = 3
#: Words by which an alignment may shift (fewer for templates of under 16 words).
BAND = 4
#: A copied run of GRAM + WINDOW - 1 words always holds a fingerprint.
WINDOW = 4


@dataclass
class FingerprintIndex:
    """Sorted fingerprint codes with the template and word place of each, and the templates' words."""

    codes: np.ndarray
    template: np.ndarray
    place: np.ndarray
    words: list[np.ndarray]
    names: list[str]


def fingerprint_index(templates: dict[str, str]) -> FingerprintIndex:
    """Winnow each template: of every ``WINDOW`` neighbouring word runs the smallest code is kept."""
    found, words = set(), []
    for number, text in enumerate(templates.values()):
        split = split_words(*text_buffer(pa.array([text], pa.string())), ALPHANUMERIC)
        codes = shingle_codes(split, GRAM)[0].tolist()
        words.append(split.codes)
        for first in range(max(len(codes) - WINDOW + 1, min(len(codes), 1))):
            found.add(min((c, number, first + i) for i, c in enumerate(codes[first:first + WINDOW])))
    rows = sorted(found)
    return FingerprintIndex(np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows], np.int64),
                            np.array([r[2] for r in rows], np.int64), words, list(templates))


def align(template: np.ndarray, text: np.ndarray, band: int) -> tuple[int, int, int]:
    """Align a template with the text around it; the text may go on at either end for free.

    ``text`` begins up to ``band`` words before the template is expected to.
    Returns the number of matched words and the text range they span.
    """
    width = 2 * band + 1
    best = [(0, -1, -1)] * width
    for i, word in enumerate(template):
        row: list[tuple[int, int, int]] = []
        for k in range(width):
            j = i + k
            matched, first, last = best[k]
            if j < len(text) and text[j] == word:
                step = (matched + 1, j if first < 0 else first, j + 1)
            else:
                step = best[k]
            skipped = best[k + 1] if k + 1 < width else step
            row.append(max(step, skipped, row[-1] if row else step, key=lambda x: (x[0], x[1] - x[2])))
        best = row
    return max(best, key=lambda x: (x[0], x[1] - x[2]))


def _scanner(index: FingerprintIndex, least: float):
    def scan(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, last in row_blocks(offsets):
                words = split_words(data, offsets[first:last + 1], ALPHANUMERIC)
                grams, bounds = shingle_codes(words, GRAM)
                low, high = (np.searchsorted(index.codes, grams, side=s) for s in ("left", "right"))
                starts: dict[tuple[int, int], set[int]] = defaultdict(set)
                for gram in np.flatnonzero(high > low).tolist():
                    row = int(np.searchsorted(bounds, gram, side="right")) - 1
                    for k in range(low[gram], high[gram]):
                        starts[row, int(index.template[k])].add(gram - int(bounds[row]) - int(index.place[k]))
                aligned = []
                for (row, number), places in sorted(starts.items()):
                    template, base = index.words[number], int(words.bounds[row])
                    band = min(BAND, len(template) // 4)
                    own = words.codes[base:words.bounds[row + 1]]
                    for place in sorted(places):
                        begin = max(place - band, 0)
                        matched, a, b = align(template, own[begin:place + len(template) + band], band)
                        if matched and matched >= least * max(len(template), b - a):
                            aligned.append((matched, a - b, -row, base + begin + a, base + begin + b, number))
                found = []
                taken = np.zeros(len(words.codes), dtype=bool)
                for matched, _, row, a, b, number in sorted(aligned, reverse=True):
                    if not taken[a:b].any():
                        taken[a:b] = True
                        text = int(offsets[first - row] - offsets[first])
                        span = [len(words.data[text:x].tobytes().decode()) for x in (words.starts[a], words.ends[b - 1])]
                        found.append((batch.column(0)[first - row].as_py(), index.names[number], matched / len(index.words[number]), *span))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["doc_id", "license", "coverage", "start", "end"])
    return scan


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License statements in every whole text: ``doc_id, license, coverage, start, end``.

    One row per statement found; of overlapping ones the longest counts.  ``coverage`` is the share of the template's
    words that the text has in order, at least ``least``; ``start`` and ``end``
    are character places in the text.  Null and empty texts have none.
    """
    ship_package(docs.sparkSession)
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        _scanner(fingerprint_index(templates or TEMPLATES), least), "doc_id long, license string, coverage double, start long, end long")
