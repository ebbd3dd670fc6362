"""Documents without an id, beside ids too large for a float."""

from collections import Counter

from pyspark.sql import functions as F

from ridgeline.llm import near_copies, phrase_index, text_scores

PASSAGE = " ".join(f"word{i}" for i in range(40))


def test_passages_beside_a_missing_id(spark):
    docs = spark.createDataFrame([(None, "no passage"), (2**60 + 1, f"a {PASSAGE}"), (2**60 + 3, "b")], "doc_id long, text string").coalesce(1)
    found = phrase_index.contamination(docs, spark.createDataFrame([(1, PASSAGE)], "item_id long, text string"))
    assert {r.doc_id: r.n_hit for r in found.collect()} == {None: 0, 2**60 + 1: 40, 2**60 + 3: 0}


def test_near_copies_beside_a_missing_id(spark):
    rows = [(None, "something else"), (2**60 + 1, PASSAGE), (2**60 + 3, f"{PASSAGE} more")]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: r.component_id for r in found} == {None: None, 2**60 + 1: 2**60 + 1, 2**60 + 3: 2**60 + 1}


def test_scores_beside_missing_and_repeated_ids(spark):
    rows = [(None, "a b"), (None, "rare words here"), (2**60 + 1, "a b unseen"), (2**60 + 1, "a"), (2**60 + 1, "a"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = text_scores.score_texts(docs, F.coalesce(~F.col("text").contains("unseen"), F.lit(True))).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known) for r in found) == Counter(
        [(None, 3, 3), (None, 4, 4), (2**60 + 1, 4, 3), (2**60 + 1, 2, 2), (2**60 + 1, 2, 2), (5, 1, 1)])


def test_passages_in_texts_that_share_an_id(spark):
    docs = spark.createDataFrame([(7, PASSAGE), (7, "two words"), (None, f"x {PASSAGE}"), (7, PASSAGE)], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, PASSAGE), (None, "two words")], "item_id long, text string")
    found = phrase_index.contamination(docs, items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == Counter(
        [(7, 40, 40, ("1",)), (7, 2, 2, ()), (None, 41, 40, ("1",)), (7, 40, 40, ("1",))])
