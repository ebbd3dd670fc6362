"""A positional inverted index over document words, and phrase search in it.

The index is a table of segments.  A segment covers a run of whole documents
and holds a sorted dictionary of word codes with the ascending positions of
each word.  A phrase is looked up in every segment: the positions of its rarest
word give the possible beginnings, and the positions of the other words,
shifted by their place in the phrase, are intersected with them in order of
rarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.words import ALPHANUMERIC, give_back, row_blocks, split_words, text_buffer
from ridgeline.session import ship_package, written

SEGMENT_SCHEMA = "doc_ids array<long>, bounds array<long>, terms binary, term_bounds binary, positions binary"
MATCH_SCHEMA = "segment long, place int, doc_id long, phrase_id string, words array<int>"


def _segments(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        data, offsets = text_buffer(batch.column(1))
        for first, last in row_blocks(offsets):
            words = split_words(data, offsets[first:last + 1], ALPHANUMERIC)
            order = np.argsort(words.codes, kind="stable")
            ordered = words.codes[order]
            new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(order) else order
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.slice(first, last - first).to_pylist()], pa.list_(pa.int64())),
                 pa.array([words.bounds], pa.list_(pa.int64())), pa.array([ordered[new].tobytes()]),
                 pa.array([np.append(new, len(order)).astype("<u4").tobytes()]), pa.array([order.astype("<u4").tobytes()])],
                ["doc_ids", "bounds", "terms", "term_bounds", "positions"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the word positions of every whole text; null has no words.

    Words are runs of digits, letters a-z (after lower-casing A-Z) and
    non-ASCII characters.  Row groups are small because a row is megabytes long.
    """
    ship_package(docs.sparkSession)
    segments = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(_segments, SEGMENT_SCHEMA)
    return written(segments.select(F.monotonically_increasing_id().alias("segment"), "*"), "phrase-index", **{"parquet.block.size": 16 << 20})


def indexed_documents(index: DataFrame) -> DataFrame:
    """Every document of an index: ``segment`` and ``place`` there, which only it has, ``doc_id`` and ``n_words``."""
    counts = F.expr("transform(doc_ids, (d, i) -> struct(i AS place, d AS doc_id, bounds[i + 1] - bounds[i] AS n_words))")
    return index.select("segment", F.inline(counts))


@dataclass
class PhraseWindows:
    """The windows of a block of phrases: distinct word codes, and per window its words (-1 pads) and phrase."""

    codes: np.ndarray
    words: np.ndarray
    phrases: np.ndarray
    names: list[str | None]


def phrase_windows(names: list[str | None], texts: list[str | None], width: int) -> PhraseWindows:
    """Every run of ``width`` consecutive words of each phrase; a shorter phrase is one window."""
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    words = split_words(data, offsets, ALPHANUMERIC)
    codes, places = np.unique(words.codes, return_inverse=True)
    counts = words.counts()
    windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    phrases = np.repeat(np.arange(len(texts)), windows)
    ramp = np.arange(len(phrases)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = words.bounds[phrases] + ramp
    cells = at[:, None] + np.arange(width)
    inside = cells < words.bounds[phrases + 1][:, None]
    table = np.where(inside, np.append(places, 0)[np.minimum(cells, len(places))], -1)
    return PhraseWindows(codes, table, phrases, names)


def search_segment(terms, term_bounds, positions, bounds, query: PhraseWindows, slop: int) -> tuple[np.ndarray, ...]:
    """Document row, phrase and word place of every word inside a match, each once, sorted."""
    none = (np.zeros(0, np.int64),) * 3
    if not len(terms) or not len(query.words):
        return none
    place = np.minimum(np.searchsorted(terms, query.codes), len(terms) - 1)
    begin = term_bounds[place].astype(np.int64)
    sizes = np.where(terms[place] == query.codes, term_bounds[place + 1] - begin, 0)
    padded = query.words < 0
    found = np.where(padded, np.iinfo(np.int64).max, sizes[query.words])
    live = np.flatnonzero(found.min(axis=1) > 0)
    if not len(live):
        return none
    rarity = np.argsort(found[live], axis=1, kind="stable")
    lengths = (~padded[live]).sum(axis=1)
    rarest = query.words[live, rarity[:, 0]]
    counts = sizes[rarest]
    window = np.repeat(np.arange(len(live)), counts)
    ramp = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
    anchor = positions[begin[rarest][window] + ramp].astype(np.int64)
    row = np.searchsorted(bounds, anchor, side="right") - 1
    shifts = np.arange(-slop, slop + 1)
    start = (anchor - rarity[window, 0])[:, None] + shifts
    window, row, start = np.repeat(window, len(shifts)), np.repeat(row, len(shifts)), start.ravel()
    fits = (start >= bounds[row]) & (start + lengths[window] <= bounds[row + 1])
    window, row, start = window[fits], row[fits], start[fits]

    postings = (np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(term_bounds.astype(np.int64))) << 32) | positions
    for k in range(1, query.words.shape[1]):
        if not len(window):
            return none
        needed = k < lengths[window]
        offset = rarity[window, k]
        term = place[query.words[live[window], offset]] << 32
        low = np.maximum(start + offset - slop, bounds[row])
        high = np.minimum(start + offset + slop, bounds[row + 1] - 1)
        at = np.minimum(np.searchsorted(postings, term | low), len(postings) - 1)
        hit = ~needed | ((postings[at] >= (term | low)) & (postings[at] <= (term | high)))
        window, row, start = window[hit], row[hit], start[hit]

    size = lengths[window]
    ramp = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    cells = np.stack([np.repeat(row, size), np.repeat(query.phrases[live[window]], size),
                      np.repeat(start - bounds[row], size) + ramp])
    cells = cells[:, np.lexsort(cells[::-1])]
    if cells.shape[1]:
        cells = cells[:, np.concatenate([[True], (cells[:, 1:] != cells[:, :-1]).any(axis=0)])]
    return tuple(cells)


def _searcher(query: PhraseWindows, slop: int):
    def search(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                terms, term_bounds, positions = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in (
                    ("terms", np.uint64), ("term_bounds", "<u4"), ("positions", "<u4")))
                ids, bounds = batch.column("doc_ids")[i].values, np.asarray(batch.column("bounds")[i].values)
                row, phrase, word = search_segment(terms, term_bounds, positions, bounds, query, slop)
                if len(row):
                    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (phrase[1:] != phrase[:-1])]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column("segment")[i], len(new)), pa.array(row[new], pa.int32()), ids.take(pa.array(row[new])), pa.array([query.names[p] for p in phrase[new]], pa.string()),
                         pa.ListArray.from_arrays(pa.array(np.append(new, len(row)), pa.int32()), pa.array(word, pa.int32()))],
                        ["segment", "place", "doc_id", "phrase_id", "words"])
            give_back()
    return search


def find_phrases(index: DataFrame, phrases: DataFrame, width: int = 10, slop: int = 0, id_col: str = "item_id",
                 text_col: str = "text", block_bytes: int = 8 << 20) -> DataFrame:
    """Documents that hold a run of ``width`` consecutive words of a phrase.

    A phrase of fewer words must occur whole; one without words never occurs.
    With ``slop`` each word may stand up to that many places from where the
    phrase has it.  One row per document and phrase: ``segment, place`` of
    the document in the index, ``doc_id, phrase_id`` (as a string) and the places
    of the document's ``words`` inside any match.  Phrases without an id are searched, too.

    Phrases are searched in blocks of ``block_bytes`` of text, each sent to all
    tasks, so any number of them can be given.
    """
    spark = index.sparkSession
    ship_package(spark)
    found = spark.createDataFrame([], MATCH_SCHEMA)
    names: list[str | None] = []
    texts: list[str | None] = []
    held = 0

    def search() -> DataFrame:
        return found.union(index.mapInArrow(_searcher(phrase_windows(names, texts, width), slop), MATCH_SCHEMA))

    for name, text in phrases.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        names.append(name)
        texts.append(text)
        held += len(text or "")
        if held >= block_bytes:
            found, names, texts, held = search(), [], [], 0
    return search() if names else found


def contamination(docs: DataFrame, phrases: DataFrame, width: int = 10) -> DataFrame:
    """Per document, how many of its words lie in passages of the given phrases, and which phrases.

    Columns: ``doc_id, n_words, n_hit, n_items, items`` (sorted phrase ids) and
    ``contaminated``.  Every document has a row of its own, also where ids are
    missing or repeated.  A phrase without an id counts in ``n_hit``, not in ``items``.
    """
    index = build_index(docs)
    hits = (find_phrases(index, phrases, width).groupBy("segment", "place")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("words")))).cast("long").alias("n_hit"),
                 F.array_sort(F.collect_set("phrase_id")).alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return indexed_documents(index).join(hits, ["segment", "place"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), items.alias("items"),
        (n_hit > 0).alias("contaminated"))
