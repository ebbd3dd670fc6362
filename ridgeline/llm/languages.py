"""Language identification by cross-parsing.

For each language a suffix automaton holds reference words seen in labelled
text.  A text is parsed into the longest phrases that occur in the reference;
the language that needs the fewest phrases wins.  A phrase costs the same in all
languages, so one with little labelled text has no advantage.  Phrases stay
inside words (with marks for a word's begin and end), so each distinct word is
parsed once per block of texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.words import LETTERS, row_blocks, split_words, text_buffer
from ridgeline.session import ship_package

UNKNOWN = "und"
#: Longer words are parsed in parts of this many bytes.
PART = 48
_MARK = 10
_parsers: dict[tuple, CrossParser] = {}


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 spell the substrings of ``text``."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in text:
        state, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return moves


class CrossParser:
    """Counts the phrases that words need in the reference text of one language."""

    def __init__(self, reference: bytes):
        moves = suffix_automaton(reference)
        self._symbol = np.zeros(256, dtype=np.int64)
        used = sorted(set(reference) | {_MARK})
        self._symbol[used] = np.arange(1, len(used) + 1)
        # The last state, entered by a symbol that the reference lacks, has no transitions.
        self._next = np.full((len(moves) + 1, len(used) + 1), -1, dtype=np.int32)
        for state, to in enumerate(moves):
            for symbol, target in to.items():
                self._next[state, self._symbol[symbol]] = target
        self._begin = np.where(self._next[0] < 0, len(moves), self._next[0])

    def phrases(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each byte range, read as a marked word, the number of longest phrases."""
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        count = np.ones(len(order), dtype=np.int64)
        mark = self._symbol[_MARK]
        state = np.full(len(order), self._begin[mark])
        for i in range(int(sizes[0]) + 1 if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -i, side="right"))
            symbol = np.where(sizes[:live] > i, self._symbol[data[np.minimum(starts[:live] + i, len(data) - 1)]], mark)
            after = self._next[state[:live], symbol]
            broken = after < 0
            count[:live] += broken
            state[:live] = np.where(broken, self._begin[symbol], after)
        out = np.empty_like(count)
        out[order] = count
        return out


def _parts(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words cut into parts of at most ``PART`` bytes: the word of each part, its start and its end."""
    parts = np.maximum(-(-(ends - starts) // PART), 1)
    word = np.repeat(np.arange(len(starts)), parts)
    begin = starts[word] + PART * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    return word, begin, np.minimum(begin + PART, ends[word])


def reference_words(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    documents: int = 120, size: int = 20_000) -> dict[str, bytes]:
    """Per language the most frequent words of at most ``documents`` texts, as ``size`` bytes of marked words.

    The texts are those with the smallest id hashes, whatever the table's size.
    Long runs of letters, as in languages written without spaces, count in parts.
    A language whose texts hold no word is left out.
    """
    ids = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, lang_col)
    place = F.row_number().over(Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col))
    chosen = ids.withColumn("place", place).where(F.col("place") <= documents).select(id_col)
    words = defaultdict(Counter)
    for lang, text in labelled.join(F.broadcast(chosen), id_col, "left_semi").select(lang_col, text_col).toLocalIterator():
        data, offsets = text_buffer(pa.array([text], pa.string()))
        found = split_words(data, offsets, LETTERS)
        raw = found.data.tobytes()
        _, begin, stop = _parts(found.starts, found.ends)
        words[lang].update(raw[a:b] for a, b in zip(begin.tolist(), stop.tolist(), strict=True))
    out = {}
    for lang, counts in sorted((lang, counts) for lang, counts in words.items() if counts):
        text = b"\n".join(w for w, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])))[:size]
        out[lang] = b"\n" + text[:text.rfind(b"\n") if len(text) == size else None] + b"\n"
    return out


def _identifier(references: dict[str, bytes]):
    names = list(references)

    def identify(batches) -> Iterator[pa.RecordBatch]:
        key = tuple(references.items())
        if key not in _parsers:
            _parsers.clear()
            _parsers[key] = [CrossParser(text) for text in references.values()]
        parsers = _parsers[key]
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, last in row_blocks(offsets):
                words = split_words(data, offsets[first:last + 1], LETTERS)
                _, once, places = np.unique(words.codes, return_index=True, return_inverse=True)
                word, begin, stop = _parts(words.starts[once], words.ends[once])
                phrases = np.zeros((len(parsers), last - first))
                for i, parser in enumerate(parsers):
                    count = np.bincount(word, parser.phrases(words.data, begin, stop), minlength=len(once))
                    total = np.concatenate([[0], np.cumsum(count[places])])
                    phrases[i] = total[words.bounds[1:]] - total[words.bounds[:-1]]
                known = batch.column(2).slice(first, last - first).to_numpy(zero_copy_only=False).astype(bool) & (len(names) > 0)
                best, score = np.zeros(last - first, np.int64), np.ones(last - first)
                if names:
                    best = phrases.argmin(axis=0)
                if len(names) > 1:
                    low, second = np.partition(phrases, 1, axis=0)[:2]
                    score = 1 - low / np.maximum(second, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]),
                     pa.array(np.where(known, score, 0.0).clip(0, 1))], ["doc_id", "lang_pred", "score"])
    return identify


def identify_languages(docs: DataFrame, references: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text.

    ``score`` is the share of phrases that the best language saves against
    the second.  Text that is null or has no letter gets ``und`` and 0.
    """
    ship_package(docs.sparkSession)
    text = docs[text_col]
    return docs.select(docs[id_col].cast("long").alias("doc_id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters")
                       ).mapInArrow(_identifier(references), "doc_id long, lang_pred string, score double")


def id_fold(id_col: str | Column, folds: int) -> Column:
    """A fixed fold from 0 to ``folds - 1`` for each id: the CRC-32 of its decimal digits."""
    return F.crc32((F.col(id_col) if isinstance(id_col, str) else id_col).cast("string").cast("binary")) % folds
