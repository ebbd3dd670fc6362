"""Corpus jobs against brute force, on small texts that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ridgeline.llm import attention, exact_copies, languages, license_scan, near_copies, packing, phrase_index, text_scores, token_blocks, token_counts, toxicity
from ridgeline.llm.tokens import LibraryEncoder, encoder, tokenizer_path
from ridgeline.llm.words import text_buffer
from ridgeline.session import work_dir
from tests.oracle import rows_of

BPE = "byte_bpe_50k.json"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, name string, ids long, bucket string, text_sha256 string"


def made_up_texts() -> list[str | None]:
    """Odd texts: null, empty, blank, long, repeated, near copies, shared passages, several alphabets."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 7))) for _ in range(400)]
    passage = " ".join(words[:30])
    texts: list[str | None] = [None, "", "  \n\t ", "...", "One", "one", "É", "é", "a b c", "A b C", "日本語 のテキスト", "<|endoftext|> x", "x" * 5000]
    for size in (4, 5, 6, 7, 8, 9, 10, 11, 12, 20, 60, 130, 300, 3000):
        base = [rnd.choice(words) for _ in range(size)]
        texts.append(" ".join(base))
        for edits in range(1, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts += [" ".join(copy), " ".join(copy).upper(), " ".join(copy[:-1])]
        texts.append(f"{' '.join(base[:8])}\n{passage} {rnd.choice(words)}")
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "n", 1, "b", "s") for i, t in texts.items()], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies(docs, texts, nothing):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[(t or "").translate(LOWER)].append(i)
    found = by_id(exact_copies.exact_copies(docs))
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert found[i][1:] == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    assert exact_copies.exact_copies(nothing).isEmpty()


def test_exact_copies_equal_plain_grouping(spark, data_dir):
    import duckdb

    from ridgeline.sources.tables import load
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'")
    want = con.execute(exact_copies.EXACT_COPIES_SQL).df()
    assert rows_of(exact_copies.exact_copies(load(spark, data_dir, "documents")).toPandas()) == rows_of(want)


def test_near_copies(docs, texts, nothing):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= 75 * len(x | y):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    found = by_id(near_copies.near_copies(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), root(i)) for i, s in sets.items()}
    assert near_copies.near_copies(nothing).isEmpty()


def test_copies_of_a_text_are_compared_once(spark, monkeypatch):
    base = " ".join(f"word{i}" for i in range(40))
    rows = [(1, base), (1, base), (None, f"{base} more"), (None, f"{base} more"), (None, f"{base} more"), (7, f"{base} less"), (8, "something else")]
    tables = []

    def kept(df, name, **options):
        out = write(df, name, **options)
        tables.append((name, out))
        return out
    write = near_copies.written
    monkeypatch.setattr(near_copies, "written", kept)
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(1, 1): 2, (None, 1): 3, (7, 1): 1, (8, 8): 1}
    sets = [t.count() for name, t in tables if name == "sets"]
    assert sets[0] in (2, 3) and all(t.count() == t.select("name").distinct().count() for name, t in tables if name == "sets")


def test_short_texts_meet_only_where_they_can_link():
    few = [" ".join(f"w{i}x{k}" for k in range(i % 5 + 1)) for i in range(50)]
    data, offsets = text_buffer(pa.array(few))
    assert not len(near_copies.listings(near_copies.shingle_sets(data, offsets, 5), np.zeros(0, np.uint64), np.zeros(0, np.uint8))[0])

    # One text of three shingles, and many that go on from it with a word of their own.
    data, offsets = text_buffer(pa.array(["a b c d e f g", *(f"a b c d e f g {i}" for i in range(50))]))
    sets = near_copies.shingle_sets(data, offsets, 5)
    keys, rows, reach = near_copies.listings(sets, np.zeros(0, np.uint64), np.zeros(0, np.uint8))
    together = rows[keys == keys[rows == 0][0]]
    assert sorted(together) == list(range(51))
    members = [{"name": int(i), "component": int(i), "size": int(sets.sizes()[i]), "reach": int(r)}
               for i, r in zip(together, reach[keys == keys[rows == 0][0]], strict=True)]
    group = pa.RecordBatch.from_pylist([{"centre": -1, "members": members}])
    pairs = {(p["a"], p["b"]) for found in near_copies._across([group]) for p in found.to_pylist()}
    assert pairs == {(0, i) for i in range(1, 51)}


def test_phrases(spark, docs, texts, nothing):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {1: " ".join((texts[13 + 14 * 10] or "").split()[:40]), 2: "one", 3: None, 4: "", 5: " ".join(made_up_texts()[-1].split()[8:40]), 22: "not there at all"}
    phrases = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = by_id(phrase_index.contamination(docs, phrases))
    for i, t in texts.items():
        own = word.findall((t or "").translate(LOWER))
        hit, names = set(), set()
        for item, phrase in items.items():
            w = word.findall((phrase or "").translate(LOWER))
            for first in range(max(len(w) - 9, 1) if w else 0):
                window = w[first:first + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(item))
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r["items"], r.contaminated) == (len(own), len(hit), len(names), sorted(names), bool(hit)), i
    assert sum(r.contaminated for r in found.values()) > 5
    assert phrase_index.contamination(nothing, phrases).isEmpty()


def test_phrase_with_slop(spark):
    docs = spark.createDataFrame([(1, "red small fox runs"), (2, "red fox runs"), (3, "fox red"), (4, "red a b c fox")], "doc_id long, text string")
    phrase = spark.createDataFrame([("p", "red fox")], "item_id string, text string")
    index = phrase_index.build_index(docs)
    assert set(by_id(phrase_index.find_phrases(index, phrase))) == {2}
    assert {1, 2} <= set(by_id(phrase_index.find_phrases(index, phrase, slop=1))) <= {1, 2, 3}


def test_encoder_gives_the_library_s_ids(texts):
    path = tokenizer_path(BPE)
    own, library = encoder(path), LibraryEncoder(path)
    rnd = random.Random(2)
    odd = ["".join(chr(rnd.choice([32, 32, 10, 9, 39, 0x85, rnd.randrange(33, 127), rnd.randrange(0xA0, 0x500), rnd.randrange(0x1F300, 0x1F600)]))
                   for _ in range(80)) for _ in range(300)]
    assert type(own) is not type(library)
    for t in [*odd, *(t or "" for t in texts.values())]:
        assert own.encode(t) == library.encode(t)


def test_token_counts_come_from_the_cache(spark, docs, texts, nothing):
    path, cache = tokenizer_path(BPE), f"{work_dir(spark, 'test-cache')}/cache"
    library = LibraryEncoder(path)
    want = {i: (i, len((t or "").encode()), len(library.encode(t or "")) // 4) for i, t in texts.items()}
    assert {i: tuple(r) for i, r in by_id(token_counts.count_tokens(docs, path, cache)).items()} == want
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in texts.values()})
    assert {i: tuple(r) for i, r in by_id(token_counts.count_tokens(docs, path, cache)).items()} == want
    assert spark.read.parquet(cache).count() == stored
    assert token_counts.count_tokens(nothing, path, cache).isEmpty()


def test_packing(docs, texts, nothing):
    path = tokenizer_path(BPE)
    library, ids, sequences = LibraryEncoder(path), defaultdict(dict), defaultdict(list)
    for r in packing.pack_documents(docs, path, capacity=256).collect():
        assert r.length == len(r.ids) // 4
        ids[r.doc_id][r.start] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts.items():
        assert b"".join(ids[i][k] for k in sorted(ids[i])) == library.encode(t or "") + b"\1\0\0\0"
    padding = total = 0
    for pieces in sequences.values():
        size = 0
        for offset, length in sorted(pieces):
            assert offset == size
            size += length
        assert size <= 256
        total += size
        padding += 0 if size & (size - 1) == 0 else 256 - size
    assert padding < 0.05 * total
    assert packing.pack_documents(nothing, path).isEmpty()


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint64)
    packed = token_blocks.pack_bits(ids, bits)
    assert len(packed) == 126 * bits
    assert (token_blocks.unpack_bits(packed, bits, 1003) == ids).all()


def test_token_blocks(spark, docs, texts, nothing):
    path, folder = tokenizer_path(BPE), work_dir(spark, "test-blocks")
    library, start = LibraryEncoder(path), 0
    token_blocks.write_token_blocks(docs, f"{folder}/blocks", path, block_ids=500)
    found = by_id(token_blocks.read_token_blocks(spark, f"{folder}/blocks"))
    for i, t in sorted(texts.items()):
        ids = library.encode(t or "") + bytes(4)
        assert (found[i].start, found[i].n_tokens, zlib.crc32(found[i].ids)) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    token_blocks.write_token_blocks(nothing, f"{folder}/none", path)
    assert token_blocks.read_token_blocks(spark, f"{folder}/none").isEmpty()


def test_languages(spark, data_dir, docs, nothing):
    from ridgeline.sources.tables import load
    table = load(spark, data_dir, "documents")
    fold = languages.id_fold("doc_id", 3)
    references = languages.reference_words(table.where(fold != 1))
    found = languages.identify_languages(table, references).join(table.where(fold == 1), "doc_id").where("lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() > 0.98 * found.count()
    odd = by_id(languages.identify_languages(docs, references))
    assert {i for i, r in odd.items() if r.lang_pred == languages.UNKNOWN} == {0, 1, 2, 3}
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert languages.identify_languages(nothing, references).isEmpty()
    assert languages.reference_words(nothing) == {}


def test_languages_without_spaces_and_with_little_text(spark):
    # Made-up sentences: random syllables stand for the words of each language.
    rnd = random.Random(4)
    kana = ["".join(rnd.choice("あいうえおかきくけこさしすせそたちつてと") for _ in range(3)) for _ in range(40)]
    latin = ["".join(rnd.choice(["ba", "lo", "mi", "ter", "sun"]) for _ in range(3)) for _ in range(40)]
    japanese = ["".join(rnd.choice(kana) for _ in range(40)) for _ in range(60)]
    english = [" ".join(rnd.choice(latin) for _ in range(40)) for _ in range(60)]
    rows = [*((t, "ja") for t in japanese), *((t, "en") for t in english), ("12 34", "aa"), ("qu", "ab")]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    references = languages.reference_words(table.where("doc_id % 3 != 1 OR doc_id >= 120"))
    assert set(references) == {"ab", "en", "ja"}
    found = languages.identify_languages(table.where("doc_id % 3 = 1 AND doc_id < 120"), references)
    assert all(r.lang_pred == ("ja" if r.doc_id < 60 else "en") for r in found.collect())


def test_cross_parsing_counts_longest_phrases():
    parser = languages.CrossParser(b"\nabcab\nbd\n")
    data = np.frombuffer(b"abcabzbdcabq", np.uint8)
    assert parser.phrases(data, np.array([0, 6, 8]), np.array([5, 8, 12])).tolist() == [1, 1, 4]


def test_severity(spark, nothing):
    # Made-up insults stand for toxic words; more of them make a text worse.
    rnd = random.Random(3)
    plain = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(600):
        bad = rnd.choice([0, 0, 2, 5, 9])
        text = [rnd.choice(plain) for _ in range(40)] + [rnd.choice(["zorg", "blurgh", "snark"]) for _ in range(bad)]
        rnd.shuffle(text)
        rows.append((i, " ".join(text), int(bad > 0), bad))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, bad int")
    labels = table.where("doc_id < 300").select("doc_id", "toxic")
    found = by_id(toxicity.score_severity(table, labels))
    means = [np.mean([found[i].severity for i, _, _, b in rows[300:] if b == k]) for k in (0, 2, 5, 9)]
    assert means == sorted(means) and means[0] < 0.3 and means[3] > 2
    assert np.mean([found[i].toxic == bool(t) for i, _, t, _ in rows[300:]]) > 0.98
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert len(by_id(toxicity.score_severity(odd, labels))) == 2
    assert toxicity.score_severity(nothing, labels).isEmpty()


def test_license_statements(spark, nothing):
    texts = {1: "é x. Licensed under CC BY-NC 4.0. And on", 2: None, 3: "", 4: "all rights", 5: "All rights reserved. All rights reserved.",
             6: "Redistribution and use in source and binary forms, with or without any modification, are permitted provided the following conditions are met"}
    found = license_scan.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "cc-by-nc-4.0"), (5, "all-rights-reserved"), (5, "all-rights-reserved"), (6, "bsd")]
    assert texts[1][found[0].start:found[0].end] == "Licensed under CC BY-NC 4.0"
    assert found[3].coverage > 0.9
    assert license_scan.scan_licenses(nothing).isEmpty()


def test_text_scores(docs, texts, nothing):
    from pyspark.sql import functions as F
    found = by_id(text_scores.score_texts(docs, F.col("doc_id") % 3 != 0))
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), "\n"] for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert found[i].base_score == pytest.approx(base)
        assert found[i].score < 0
    assert text_scores.score_texts(nothing, F.lit(True)).isEmpty()


def test_long_runs_of_blanks_have_the_ids_of_the_library():
    path = tokenizer_path(BPE)
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 7000, " \t" * 3000 + "é"):
        assert encoder(path).encode(text) == LibraryEncoder(path).encode(text)


def test_scores_equal_a_plain_loop():
    """Log-probabilities of a batch of hidden states against a loop over places and ids."""
    model = attention.AttentionModel.new(9, 6, width=4)
    ids = np.random.default_rng(2).integers(0, 9, 6)
    p = {k: v.astype(float) for k, v in model.parameters.items()}
    x = [p["ids"][i] + p["places"][n] for n, i in enumerate(ids)]
    for scale in (1, 500):  # the second one has logits beyond the range of a float's powers
        model.parameters["bias"] = (np.arange(9) * 0.1 * scale).astype(np.float32)
        expected = []
        for n in range(5):
            weight = [np.exp((x[n] @ p["query"]) @ (x[m] @ p["key"]) / 2) for m in range(n + 1)]
            hidden = x[n] + sum(w * (x[m] @ p["value"]) for m, w in enumerate(weight)) / sum(weight)
            logits = hidden @ p["out"] + model.parameters["bias"]
            expected.append(logits[ids[n + 1]] - np.logaddexp.reduce(logits))
        got = model.log_probabilities(model.hidden(ids[None, :-1])[0][0], ids[1:])
        assert got == pytest.approx(expected, rel=1e-3, abs=1e-3)


def test_attention_gradient_and_windows():
    model = attention.AttentionModel.new(6, 5, width=4)
    model.parameters = {k: v.astype(np.float64) for k, v in model.parameters.items()}
    rng = np.random.default_rng(1)
    ids, target = rng.integers(0, 7, (3, 5)), rng.integers(0, 6, (3, 5))
    valid = np.arange(5) < np.array([[5], [3], [1]])
    _, gradient = model.gradient(ids, target, valid)
    for name, values in model.parameters.items():
        at = tuple(rng.integers(0, s) for s in values.shape)
        losses = []
        for step in (1e-4, -2e-4):
            values[at] += step
            losses.append(model.gradient(ids, target, valid)[0])
        values[at] += 1e-4
        assert gradient[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-4, abs=1e-4), name
    bounds = np.array([0, 1, 24, 24, 60])
    windows, fresh = attention.text_windows(np.arange(60), bounds, 99, 8, 5)
    scored = [x for w, f in zip(windows, fresh, strict=True) for x in w[1 + f:] if x >= 0]
    assert scored == list(range(60))


def test_pipeline(spark, small_dir):
    import corpus_pipeline
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = docs.union(docs.limit(3)).union(spark.createDataFrame([(10**9, None, None, None, None), (10**9 + 1, "", "en", "s", 0)], docs.schema))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, small_dir)
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), small_dir).isEmpty()
        odd = kept.cache()
    assert odd.count() == odd.select("doc_id").distinct().count() > 100
    pieces = corpus_pipeline.run(spark, small_dir)
    assert pieces.agg({"length": "max"}).first()[0] <= 2048


def test_distinct_texts_knows_documents_by_id_and_text(spark, small_dir):
    import corpus_pipeline
    rows = [(None, "no id"), (None, "no id either"), (None, "shared"), (1, "twice"), (1, "twice"), (2, "one text"), (2, "another text"),
            (3, "shared"), (3, "only here"), (4, "Shared")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_texts(spark, docs, small_dir).collect()
    assert Counter(map(tuple, kept)) == Counter(set(rows) - {(3, "shared")})
