"""Near copies: an exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches the
threshold (three quarters).  Sets of sizes r and s can then differ in at most
(r + s) / 7 shingles, which gives candidates without comparing all pairs:

* Every difference spoils one place of the shingle universe, so if two sets list
  their shingles in one common order, a linked pair shares one of the first
  quarter.  Only those are listed.
* The common order puts rare shingles first.  A set thus spends its listings
  where they match few others: a passage that many documents share is listed
  only by sets that hold little else.
* The place of a shared listing bounds the sizes of the sets it can link: what
  comes before it is not shared.
* Sets of up to 5 shingles link only with sets that hold one shingle more, and
  only from 3 shingles on.  They are listed whole, and sets of 4 to 6 list what
  remains without each one of their shingles.

Equal sets are one class from the start, so copies never meet as pairs.  In each
group of sets that share a listing all members are first compared with the one
that is in most groups, which is the text that the others were made from.  Only
sets that are then still in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.components import components
from ridgeline.llm.words import NON_BLANK, give_back, mix, row_blocks, shingle_codes, split_words, text_buffer
from ridgeline.session import ship_package, written

#: Sizes of the smallest and the largest sets that are listed whole.
LEAST, SHORT = 3, 5
#: Shingles whose frequency is known to all tasks (12 bytes each).
COMMON = 1 << 19
#: Slots of the bitmap that tells tasks which documents to hash again.
SLOTS = 1 << 20

_CODE = np.uint64((1 << 48) - 1)
_ROW = np.uint64(48)


@dataclass
class ShingleSets:
    """Sorted distinct 48-bit shingle codes of a run of texts, with the bounds of each text.

    Two different shingles of a 500-word text agree in 48 bits with a chance of
    one in two billion.
    """

    codes: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per set the wrapped sum of one value per shingle."""
        return _range_sums(values, self.bounds)

    def names(self) -> np.ndarray:
        """A 64-bit name per set that depends on its shingles only; 0 for an empty set."""
        return np.where(self.sizes() > 0, mix(self.sums(mix(self.codes)) + self.sizes().astype(np.uint64)), 0).view(np.int64)


    def sketches(self) -> list[bytes]:
        """Per set one bit for each of at least four segments per shingle: whether it holds an odd number of them."""
        sizes = self.sizes()
        bits = np.left_shift(1, np.ceil(np.log2(np.maximum(4 * sizes, 64))).astype(np.int64))
        begin = np.concatenate([[0], np.cumsum(bits)])
        cell = np.repeat(begin[:-1], sizes) + (self.codes.astype(np.int64) & np.repeat(bits - 1, sizes))
        odd = np.packbits((np.bincount(cell, minlength=begin[-1]) & 1).astype(bool)).tobytes()
        return [odd[a // 8:b // 8] for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)]


def _range_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> ShingleSets:
    """The set of ``words``-word shingles of each text; a shorter text has its whole sequence."""
    codes, bounds = shingle_codes(split_words(data, offsets, NON_BLANK), words)
    rows = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort((rows << _ROW) | (codes >> np.uint64(16)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    starts = np.arange(len(bounds), dtype=np.uint64) << _ROW
    return ShingleSets(keys & _CODE, np.searchsorted(keys, starts))


def _text_sets(batches, words: int) -> Iterator[tuple[pa.Array, ShingleSets]]:
    """Ids and shingle sets, a block of at most 65,535 texts at a time."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        for first, last in row_blocks(offsets):
            for at in range(first, last, 65_535):
                end = min(at + 65_535, last)
                yield batch.column(0).slice(at, end - at), shingle_sets(data, offsets[at:end + 1], words)


def _repeated(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    codes, counts = np.unique(np.concatenate(held), return_counts=True)
    return codes[counts > 1].view(np.int64), counts[counts > 1]


def _summaries(words: int, window: int = 1 << 21):
    """Names and sizes of the sets, and the shingles that texts of one task share."""
    def summarize(batches) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for ids, sets in _text_sets(batches, words):
            held.append(sets.codes)
            common = (np.zeros(0, np.int64),) * 2
            if sum(map(len, held)) > window:
                common, held = _repeated(held), []
            yield _summary(sets.sketches(), ids, sets.names(), sets.sizes(), *common)
        if held:
            yield _summary([], pa.array([], pa.int64()), np.zeros(0, np.int64), np.zeros(0, np.int64), *_repeated(held))
    return summarize


def _summary(sketches: list[bytes], *columns) -> pa.RecordBatch:
    arrays = [pa.array(sketches, pa.binary()), *(pa.array(c, pa.int64()) for c in columns)]
    cells = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in arrays]
    return pa.RecordBatch.from_arrays(cells, ["sketches", "ids", "names", "sizes", "common", "counts"])


def listings(sets: ShingleSets, common: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Under which codes each set is listed: codes, rows of the sets, and the largest set that each listing can link to.

    With ``i`` of its shingles before the shared one, a set of size r shares at
    most r - i of them, while a link with a set of size s needs 3 (r + s) / 7.
    A set that is listed whole links to those with one shingle more, and these
    not to each other, however many they are.
    """
    size, row = sets.sizes(), sets.rows()
    level = np.zeros(len(sets.codes), np.uint64)
    if len(common):
        at = np.minimum(np.searchsorted(common, sets.codes), len(common) - 1)
        level = np.where(common[at] == sets.codes, levels[at], 0).astype(np.uint64)
    ordered = np.sort((row.astype(np.uint64) << _ROW) | (level << np.uint64(43)) | (sets.codes >> np.uint64(5)))
    place = np.arange(len(ordered)) - sets.bounds[row]
    own = size[row]
    chosen = (place <= own - -(-own * 3 // 4)) & (own > SHORT)
    reach = (7 * (own - place) // 3 - own)[chosen]

    short = (size >= LEAST) & (size <= SHORT)
    inside = ((size > LEAST) & (size <= SHORT + 1))[row]
    whole = sets.sums(mix(sets.codes))
    return (np.concatenate([mix(ordered[chosen] & _CODE), mix(whole[short]), mix(whole[row[inside]] - mix(sets.codes[inside]))]),
            np.concatenate([row[chosen], np.flatnonzero(short), row[inside]]),
            np.concatenate([reach, size[short] + 1, own[inside] - 1]))


_LISTED = {"listed": np.uint64, "names": np.int64, "sizes": np.uint32, "reach": np.uint32}


def _lister(words: int, common: np.ndarray, levels: np.ndarray, buckets: int, window: int = 1 << 19):
    """Listings dealt into buckets by their code, each bucket's codes and set names packed into one row."""
    def flush(held) -> Iterator[pa.RecordBatch]:
        keys, names, sizes, reach = (np.concatenate(x) for x in zip(*held, strict=True))
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(ends))
        columns = [x[order] for x in (keys, names, sizes, reach)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(full), *(pa.array([x[ends[b]:ends[b + 1]].tobytes() for b in full], pa.binary()) for x in columns)],
            ["bucket", *_LISTED])

    def deal(batches) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for _, sets in _text_sets(batches, words):
            keys, rows, reach = listings(sets, common, levels)
            held.append((keys, sets.names()[rows], sets.sizes()[rows].astype(np.uint32), reach.astype(np.uint32)))
            total += len(keys)
            if total > window:
                yield from flush(held)
                held, total = [], 0
        if total:
            yield from flush(held)
    return deal


def _groups(table: pa.Table) -> pa.Table:
    """Sets that share a listing; groups with the same members are one, with each member's largest reach."""
    keys, names, sizes, reach = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in table[c]]) for c, t in _LISTED.items())
    order = np.lexsort((names, keys))
    order = order[np.concatenate([[True], (np.diff(keys[order]) != 0) | (np.diff(names[order]) != 0)])]
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(starts, len(keys)))
    codes = np.repeat(_range_sums(mix(names[order].view(np.uint64)), np.append(starts, len(keys))), counts)
    shared = np.repeat(counts > 1, counts)
    order, codes = order[shared], codes[shared]
    again = np.lexsort((names[order], codes))
    order, codes = order[again], codes[again]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(codes) != 0) | (np.diff(names[order]) != 0)])[:len(codes)])
    widest = np.maximum.reduceat(reach[order], new) if len(new) else reach[:0]
    give_back()
    return pa.table({"grp": codes[new].view(np.int64), "name": names[order][new], "size": sizes[order][new].astype(np.int64),
                     "reach": widest.astype(np.int64)})


def _slot(ids: pa.Array) -> np.ndarray:
    """Bitmap slots of document ids; those without an id share one."""
    return (mix(np.asarray(ids.fill_null(0)).view(np.uint64)) % np.uint64(SLOTS)).astype(np.int64)


def _slots(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(_slot(batch.column(0))))], ["slot"])


def _set_reader(words: int, bitmap: np.ndarray):
    """Ids, names and shingle sets of the documents in the bitmap."""
    def read(batches) -> Iterator[pa.RecordBatch]:
        chosen = (b.filter(pa.array(bitmap[_slot(b.column(0))])) for b in batches)
        for ids, sets in _text_sets(chosen, words):
            raw = [sets.codes[a:b].tobytes() for a, b in zip(sets.bounds[:-1], sets.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets.names()), pa.array(raw, pa.binary())], ["doc_id", "name", "codes"])
    return read


def _linked(batches) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets have a similarity of at least three quarters."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= 75 * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    give_back()


def _across(batches) -> Iterator[pa.RecordBatch]:
    """Pairs of a group's members in different components that sizes and reach allow and that exclude its centre."""
    for batch in batches:
        for centre, members in zip(batch.column("centre"), batch.column("members"), strict=True):
            size, reach, name, part = (np.asarray(members.values.field(c)) for c in ("size", "reach", "name", "component"))
            order = np.argsort(size, kind="stable")
            order = order[name[order] != centre.as_py()]
            size, reach, name, part = size[order], reach[order], name[order], part[order]
            last = np.searchsorted(size, np.minimum(reach, size * 4 // 3), side="right")
            for first in range(0, len(size), 1024):
                rows = np.arange(first, min(first + 1024, len(size)))
                counts = np.maximum(last[rows] - rows - 1, 0)
                left = np.repeat(rows, counts)
                right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
                apart = (part[left] != part[right]) & (reach[right] >= size[left])
                left, right = name[left[apart]], name[right[apart]]
                if len(left):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right))], ["a", "b"])


def _possible(batches) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches do not already show too many differences.

    A segment whose parity differs holds at least one shingle of only one set.
    """
    for batch in batches:
        keep = []
        for x, y, total in zip(batch.column("left"), batch.column("right"), np.asarray(batch.column("total")).tolist(), strict=True):
            x, y = sorted((np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y)), key=len)
            while len(y) > len(x):
                y = y[:len(y) // 2] ^ y[len(y) // 2:]
            keep.append(7 * int(np.bitwise_count(x ^ y).sum()) <= total)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sketches: DataFrame, classes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The linked pairs.

    Sketches rule out most others.  Only the texts that a remaining pair needs
    are hashed again (and those that share their bitmap slot).  One text of each
    set goes on to the comparison, however many copies it has.
    """
    left = sketches.select(F.col("name").alias("a"), F.col("sketch").alias("left"), F.col("size").alias("x"))
    right = sketches.select(F.col("name").alias("b"), F.col("sketch").alias("right"), F.col("size").alias("y"))
    pairs = written(pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right", (F.col("x") + F.col("y")).alias("total"))
                    .mapInArrow(_possible, "a long, b long"), "pairs")
    wanted = written(pairs.select(F.col("a").alias("name")).union(pairs.select("b")).distinct().join(classes, "name")
                     .groupBy("name").agg(F.min("doc_id").alias("chosen")), "wanted")
    slots = wanted.select("chosen").mapInArrow(_slots, "slot long").distinct().toArrow()["slot"]
    bitmap = np.zeros(SLOTS, dtype=bool)
    bitmap[np.asarray(slots)] = True
    read = texts.mapInArrow(_set_reader(words, bitmap), "doc_id long, name long, codes binary").alias("read")
    same = (F.col("read.name") == F.col("wanted.name")) & F.col("doc_id").eqNullSafe(F.col("chosen"))
    # Rows that repeat an id, and copies without any id, are still there more than once.
    sets = written(read.join(wanted.alias("wanted"), same, "left_semi").groupBy("name").agg(F.first("codes").alias("codes")), "sets")
    left = sets.select(F.col("name").alias("a"), F.col("codes").alias("left"))
    right = sets.select(F.col("name").alias("b"), F.col("codes").alias("right"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(_linked, "a long, b long").distinct()


def near_copies(docs: DataFrame, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents linked by a shingle similarity of at least three quarters.

    One row per input row: ``doc_id, n_shingles, component_id`` (the smallest
    id in the component).  A text of fewer than ``words`` words has its whole
    sequence as its one shingle; a text without words (or null) has none and
    stays alone.  An id that repeats is reported once per row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    lists = "sketches array<binary>, " + ", ".join(f"{c} array<long>" for c in ("ids", "names", "sizes", "common", "counts"))
    summaries = written(texts.mapInArrow(_summaries(words), lists), "shingle-summaries")
    classes = summaries.select(F.explode(F.arrays_zip("ids", "names", "sizes")).alias("d")).select(
        F.col("d.ids").alias("doc_id"), F.col("d.names").alias("name"), F.col("d.sizes").alias("n_shingles"))

    sketches = summaries.select(F.explode(F.arrays_zip("names", "sketches", "sizes")).alias("d")).groupBy(F.col("d.names").alias("name")).agg(
        F.first("d.sketches").alias("sketch"), F.first("d.sizes").alias("size"))

    frequent = (summaries.select(F.explode(F.arrays_zip("common", "counts")).alias("c")).groupBy("c.common")
                .agg(F.sum("c.counts").alias("count")).orderBy(F.desc("count"), "common").limit(COMMON).toArrow().sort_by("common"))
    common = np.asarray(frequent["common"]).view(np.uint64)
    levels = np.log2(np.maximum(np.asarray(frequent["count"]), 1)).clip(1, 31).astype(np.uint8)

    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (1 << 22))
    groups = written(
        texts.mapInArrow(_lister(words, common, levels, buckets), "bucket long, listed binary, names binary, sizes binary, reach binary")
        .groupBy("bucket").applyInArrow(_groups, "grp long, name long, size long, reach long")
        .groupBy("grp", "name", "size").agg(F.max("reach").alias("reach")), "groups")

    # The text that others were made from shares listings with all of them, so it is in most groups.
    spread = groups.groupBy("name").agg(F.count(F.lit(1)).alias("spread"))
    groups = written(groups.join(groups.join(spread, "name").groupBy("grp").agg(
        F.max(F.struct("spread", "name", "size", "reach")).alias("most")), "grp").select(
        "grp", "name", "size", "reach", F.col("most.name").alias("centre"),
        ((F.col("size") <= F.col("most.reach")) & (F.col("most.size") <= F.col("reach"))).alias("near")), "centred-groups")
    pairs = groups.where("centre != name and near").select(F.least("centre", "name").alias("a"), F.greatest("centre", "name").alias("b")).distinct()
    links = written(_verified(pairs, sketches, classes, texts, words), "links")
    labels = components(links)

    placed = groups.join(labels.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    mixed = placed.groupBy("grp").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n")).where("x != y and n > 2")
    rest = (placed.join(mixed.select("grp"), "grp").groupBy("grp")
            .agg(F.first("centre").alias("centre"), F.collect_list(F.struct("name", "component", "size", "reach")).alias("members"))
            .select("centre", "members").mapInArrow(_across, "a long, b long").distinct())
    more = written(_verified(rest, sketches, classes, texts, words), "links")
    labels = components(links.union(more))

    placed = classes.join(labels.withColumnRenamed("node", "name"), "name", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "name")).alias("component"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
