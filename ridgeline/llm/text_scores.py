"""Log-probabilities of whole texts: word statistics of the whole corpus under a causal attention model.

A text is its words (lower-case A-Z) and one end.  The attention model reads
subword ids: a frequent word has its own, any other word has the id of its
ending.  A word's probability is that of its id in context times its smoothed
share among the words with that id, so the probabilities of all continuations
still sum to one.

Counts of all words come from all training texts.  The most frequent words are
known to every task; the others are looked up bucket by bucket.  The attention
model learns from all training texts, too: in each of a few rounds every task
trains a copy of the model on its share of them, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.attention import AttentionModel, Trainer, text_windows
from ridgeline.llm.words import NON_BLANK, Words, row_blocks, split_words, text_buffer
from ridgeline.session import ship_package, written

#: Ids: the end of a text, the most frequent words, and endings.
ENDINGS = 64
FREQUENT = 191
END = FREQUENT + ENDINGS
#: Words whose counts every task holds (16 bytes each).
COMMON = 1 << 18
SMOOTHING = 0.1
STRIDE = 24
CONTEXT = 32
#: Learning rate of each round of training; a text takes part in one round.
RATES = (0.01, 0.01, 0.005, 0.002)

_LOW = np.uint64(ENDINGS - 1)


def ending_codes(words: Words) -> np.ndarray:
    """Word codes whose lowest bits are the group of the word's last two bytes."""
    if not len(words.codes):
        return words.codes
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    return (words.codes & ~_LOW) | ((last * np.uint64(31) + before * np.uint64(7)) & _LOW)


def _blocks(batches) -> Iterator[tuple[pa.RecordBatch, int, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        for first, last in row_blocks(offsets):
            words = split_words(data, offsets[first:last + 1], NON_BLANK)
            yield batch, first, last, ending_codes(words), words.bounds


def _dealt(buckets: int, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket of the first column's codes, each column packed."""
    bucket = (columns[0] >> np.uint64(6)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(ends))
    packed = [pa.array([c[order][ends[b]:ends[b + 1]].tobytes() for b in full], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(full), *packed], ["bucket", "codes", "counts", "docs"][:1 + len(columns)])


def _word_counter(buckets: int, window: int = 1 << 21):
    def count(batches) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for *_, codes, _ in _blocks(batches):
            held.append(codes)
            total += len(codes)
            if total > window:
                yield _dealt(buckets, *np.unique(np.concatenate(held), return_counts=True))
                held, total = [], 0
        if total:
            yield _dealt(buckets, *np.unique(np.concatenate(held), return_counts=True))
    return count


def _joined(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[column]] or [np.zeros(0, kind)])


def _vocabulary(table: pa.Table) -> pa.Table:
    """Total counts of a bucket's words: packed, summed by ending, and the most frequent ones."""
    codes, place = np.unique(_joined(table, "codes", np.uint64), return_inverse=True)
    counts = np.bincount(place, _joined(table, "counts", np.int64), len(codes)).astype(np.int64)
    group = (codes & _LOW).astype(np.int64)
    top = np.argpartition(-counts, min(COMMON, len(counts)) - 1)[:COMMON]
    top = top[counts[top] > 1]
    return pa.table({
        "bucket": [table["bucket"][0].as_py()], "codes": [codes.tobytes()], "counts": [counts.tobytes()],
        "words": pa.array([np.bincount(group, minlength=ENDINGS)], pa.list_(pa.int64())),
        "tokens": pa.array([np.bincount(group, counts, ENDINGS).astype(np.int64)], pa.list_(pa.int64())),
        "top": pa.array([codes[top].view(np.int64)], pa.list_(pa.int64())), "top_counts": pa.array([counts[top]], pa.list_(pa.int64()))})


@dataclass
class WordStatistics:
    """What every task knows: common words and their counts, the id of each, and the totals of each ending."""

    codes: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    scale: np.ndarray
    tokens: int
    words: int
    texts: int

    def shares(self) -> np.ndarray:
        """The share of each id in all training tokens, smoothed."""
        own = self.ids < FREQUENT
        counts = np.bincount(self.ids[own], self.counts[own], END + 1)
        counts[FREQUENT:END], counts[END] = 10 ** self.scale, self.texts
        return (counts + SMOOTHING) / (counts + SMOOTHING).sum()

    def lookup(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id of each word, and its place among the common words (-1: not one)."""
        ids = FREQUENT + (codes & _LOW).astype(np.int64)
        if not len(self.codes):
            return ids, np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        hit = self.codes[at] == codes
        return np.where(hit, self.ids[at], ids), np.where(hit, at, -1)


def word_statistics(vocabulary: DataFrame, texts: int) -> WordStatistics:
    """Gather the totals and the ``COMMON`` most frequent words from the vocabulary's buckets."""
    top = (vocabulary.select(F.explode(F.arrays_zip("top", "top_counts")).alias("w")).select("w.top", "w.top_counts")
           .orderBy(F.desc("top_counts"), "top").limit(COMMON).toArrow())
    codes, counts = np.asarray(top["top"]).view(np.uint64), np.asarray(top["top_counts"])
    sums = vocabulary.select(F.posexplode(F.arrays_zip("words", "tokens")).alias("g", "n")).groupBy("g").agg(F.sum("n.words"), F.sum("n.tokens")).collect()
    words, tokens = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for g, w, t in sums:
        words[g], tokens[g] = w, t
    order = np.lexsort((codes, -counts))
    ids = np.empty(len(codes), np.int64)
    group = (codes & _LOW).astype(np.int64)
    ids[order] = np.where(np.arange(len(codes)) < FREQUENT, np.arange(len(codes)), FREQUENT + group[order])
    own = ids < FREQUENT
    rest_words, rest_tokens = words - np.bincount(group[own], minlength=ENDINGS), tokens - np.bincount(group[own], counts[own], ENDINGS)
    order = np.argsort(codes)
    return WordStatistics(codes[order], counts[order], ids[order], np.log10(rest_tokens + SMOOTHING * (rest_words + 1)),
                          int(tokens.sum()) + texts, int(words.sum()) + (texts > 0), texts)


def _with_ends(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, bounds[1:], END), bounds + np.arange(len(bounds))


def _learner(statistics: WordStatistics, model: AttentionModel, rate: float):
    """Train a copy of the model on a task's texts; its weights are returned times the number of windows."""
    def learn(batches) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(model, rate)
        for *_, codes, bounds in _blocks(batches):
            ids, bounds = _with_ends(statistics.lookup(codes)[0], bounds)
            trainer.learn(text_windows(ids, bounds, END + 1, CONTEXT, CONTEXT)[0])
        if trainer.seen:
            weights = trainer.model.packed().astype(np.float64) * trainer.seen
            yield pa.RecordBatch.from_arrays([pa.array([trainer.seen]), pa.array([weights.tobytes()])], ["windows", "weights"])
    return learn


def _summed(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.float64) for x in table["weights"])
    return pa.table({"windows": [pa.compute.sum(table["windows"]).as_py()], "weights": [total.tobytes()]})


def fit_model(texts: DataFrame, statistics: WordStatistics) -> AttentionModel:
    """An attention model that has seen every text of ``texts`` (row, text) once.

    It starts from the share of each id, so little text gives a model close to
    plain counts.  Copies are summed in groups before the driver gets one row a group.
    """
    model = AttentionModel.new(END + 1, CONTEXT)
    model.parameters["bias"] = np.log(statistics.shares()).astype(np.float32)
    groups = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for i, rate in enumerate(RATES):
        share = texts.where(F.pmod(F.xxhash64(F.lit("round"), "row"), F.lit(len(RATES))) == i)
        copies = share.mapInArrow(_learner(statistics, model, rate), "windows long, weights binary")
        sums = (copies.groupBy(F.pmod(F.xxhash64("weights"), F.lit(groups))).applyInArrow(_summed, "windows long, weights binary")).collect()
        if sums:
            model = model.unpacked(sum(np.frombuffer(r.weights) for r in sums) / sum(r.windows for r in sums))
    return model


def _scorer(statistics: WordStatistics, model: AttentionModel, rows: int = 512):
    def score(batches) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(statistics.counts + SMOOTHING)
        for batch, first, last, codes, bounds in _blocks(batches):
            ids, at = statistics.lookup(codes)
            base = np.where(at >= 0, log_counts[at] if len(log_counts) else 0.0, 0.0)
            share = np.where(ids >= FREQUENT, np.where(at >= 0, base, 0.0) - statistics.scale[np.maximum(ids - FREQUENT, 0)], 0.0)
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])
            with_end, places = _with_ends(ids, bounds)
            windows, fresh = text_windows(with_end, places, END + 1, CONTEXT, STRIDE)
            owner = np.repeat(np.arange(last - first), 1 + np.maximum(-(-(np.diff(places) - CONTEXT) // STRIDE), 0))
            context = np.zeros(last - first)
            for part, new in (((fresh == 0), 0), ((fresh > 0), CONTEXT - STRIDE)):
                chosen = np.flatnonzero(part)
                for i in range(0, len(chosen), rows):
                    some = windows[chosen[i:i + rows]]
                    target = some[:, 1 + new:]
                    valid = target >= 0
                    hidden = model.hidden(np.maximum(some[:, :-1], 0), new)[0][valid]
                    logs = model.log_probabilities(hidden, target[valid])
                    context += np.bincount(np.repeat(owner[chosen[i:i + rows]], valid.sum(axis=1)), logs, last - first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), batch.column(2).slice(first, last - first), pa.array(np.diff(bounds) + 1), pa.array(total(at >= 0) + (statistics.texts > 0)),
                 pa.array(total(base) + np.log10(statistics.texts + SMOOTHING)), pa.array(total(share) + context / np.log(10))],
                ["row", "doc_id", "n_tokens", "n_known", "base", "score"])
    return score


def _rare_words(statistics: WordStatistics, buckets: int, window: int = 1 << 19):
    """Words that are not common, with the row of their text, dealt into buckets."""
    def deal(batches) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch, first, last, codes, bounds in _blocks(batches):
            rare = statistics.lookup(codes)[1] < 0
            docs = np.repeat(np.asarray(batch.column(0).slice(first, last - first)), np.diff(bounds))
            held.append((codes[rare], docs[rare]))
            total += int(rare.sum())
            if total > window:
                yield _sent(held, buckets)
                held, total = [], 0
        if total:
            yield _sent(held, buckets)
    return deal


def _sent(held, buckets: int) -> pa.RecordBatch:
    codes, docs = (np.concatenate(x) for x in zip(*held, strict=True))
    batch = _dealt(buckets, codes, docs)
    return pa.RecordBatch.from_arrays([*batch.columns, pa.nulls(batch.num_rows, pa.binary())], ["bucket", "codes", "docs", "counts"])


def _looked_up(table: pa.Table) -> pa.Table:
    """Per row, how many of a bucket's sent words are known and the sum of their log counts."""
    stored = table.filter(pa.compute.is_valid(table["counts"]))
    sent = table.filter(pa.compute.is_valid(table["docs"]))
    known, counts = _joined(stored, "codes", np.uint64), _joined(stored, "counts", np.int64)
    codes, docs = _joined(sent, "codes", np.uint64), _joined(sent, "docs", np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        found = np.where(known[at] == codes, counts[at], 0)
    else:
        found = np.zeros(len(codes), np.int64)
    ids, place = np.unique(docs, return_inverse=True)
    return pa.table({"row": ids, "known": np.bincount(place, found > 0, len(ids)).astype(np.int64),
                     "logs": np.bincount(place, np.log10(found + SMOOTHING), len(ids)).astype(float)})


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text under unigram counts and under the attention model.

    Word counts and attention weights come from all rows where ``training``
    holds.  One row per input row: ``doc_id, n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and
    ``score``.  Null text counts as empty.  Ids may be missing or repeated:
    every row is scored on its own text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ids, text = docs[id_col].cast("long"), docs[text_col]
    texts = docs.select(F.xxhash64(ids, text).alias("row"), text.alias("text"), ids.alias("doc_id"), training.alias("training"))
    learned = texts.where("training").select("row", "text")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = written(
        learned.mapInArrow(_word_counter(buckets), "bucket long, codes binary, counts binary").groupBy("bucket").applyInArrow(
            _vocabulary, "bucket long, codes binary, counts binary, words array<long>, tokens array<long>, top array<long>, top_counts array<long>"),
        "vocabulary")
    statistics = word_statistics(vocabulary, learned.count())
    model = fit_model(learned, statistics)

    scored = texts.select("row", "text", "doc_id").mapInArrow(
        _scorer(statistics, model), "row long, doc_id long, n_tokens long, n_known long, base double, score double")
    values = [c for c in scored.columns if c != "row"]
    scored = scored.groupBy("row").agg(*(F.first(c).alias(c) for c in values), F.count(F.lit(1)).alias("copies"))
    rare = (texts.select("row", "text").mapInArrow(_rare_words(statistics, buckets), "bucket long, codes binary, docs binary, counts binary")
            .unionByName(vocabulary.select("bucket", "codes", F.lit(None).cast("binary").alias("docs"), "counts"))
            .groupBy("bucket").applyInArrow(_looked_up, "row long, known long, logs double")
            .groupBy("row").agg(F.sum("known").alias("known"), F.sum("logs").alias("logs")))
    # Rows with equal id and text share a key, so what was looked up for them is divided among them.
    logs = F.coalesce(F.col("logs") / F.col("copies"), F.lit(0.0))
    known = F.coalesce(F.expr("known div copies"), F.lit(0).cast("long"))
    each = float(np.log10(statistics.tokens + SMOOTHING * (statistics.words + 1)))
    found = scored.join(rare, "row", "left").select(
        "copies", "doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(statistics.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * each).alias("base_score"), (F.col("score") + logs).alias("score"))
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("_copy", "copies")
