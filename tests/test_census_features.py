"""Stored census preparation and cross-validation against plain loops."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from ridgeline.plans import census, census_features
from ridgeline.session import work_dir


def test_stored_preparation_gives_the_same_vectors(spark, data_dir):
    raw = census.read_census(spark, data_dir)
    folder = f"{work_dir(spark, 'test-preparation')}/stages"
    census_features.store_preparation(raw.where("person_id % 2 = 1"), folder)
    layout = census.fit_layout(census.clean(raw.where("person_id % 2 = 1")))
    later = census.read_census(spark.newSession(), data_dir).drop("income")
    found = census_features.prepare(later, folder)
    want = census.clean(raw).select("person_id", layout.array().alias("features"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))

    row = later.limit(1)
    odd = row.withColumn("occupation", F.lit("  Astronaut ")).withColumn("sex", F.lit(None).cast("string"))
    alone = census_features.prepare(odd, folder).first().features
    slots = dict(zip(layout.slot_names(), alone, strict=True))
    assert not any(v for k, v in slots.items() if k.startswith(("occupation_", "sex_")))


def test_folds_match_a_plain_loop(spark, data_dir):
    share = {"predicted_high": lambda label, prediction: F.avg(prediction), "accuracy": census_features.accuracy}
    found = {(r.score, r.fold): (r.test_rows, r.value) for r in census_features.census_cross_validation(spark, data_dir, 3, share).collect()}
    people = census.census(spark, data_dir).withColumn("fold", F.pmod(F.xxhash64(F.lit(7), "person_id"), F.lit(3)))
    assert len(found) == 6 and sum(found["accuracy", k][0] for k in (1, 2, 3)) == people.count()
    train, test = people.where("fold != 1"), people.where("fold = 1")
    vector = array_to_vector(census.fit_layout(train).array()).alias("features")
    model = LogisticRegression(maxIter=10).fit(train.select("label", vector))
    scored = model.transform(test.select("label", vector)).select("label", (vector_to_array("probability")[1] >= 0.5).cast("double").alias("p"))
    rows, high, right = scored.agg(F.count("*"), F.avg("p"), F.avg((F.col("label") == F.col("p")).cast("double"))).first()
    assert found["predicted_high", 2] == (rows, pytest.approx(high, abs=0.005))
    assert found["accuracy", 2] == (rows, pytest.approx(right, abs=0.005))


def test_balanced_accuracy(spark):
    rows = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0)], "label double, p double")
    score = census_features.balanced_accuracy(F.col("label"), F.col("p"))
    assert rows.agg(score).first()[0] == 0.75
    assert rows.where("label = 1").agg(score).first()[0] is None
