"""Film ratings and descriptions: ingest, popularity, splits, recommenders and search.

Ratings arrive as block-structured text lines (a ``FILM_ID:`` header, then
``user,rating,date`` lines).  Everything after ingest works on the typed
rating table; descriptions become TF-IDF weights in long form and similarity
is a join on shared terms.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.blocks import fill_from_headers
from ridgeline.operators.indexing import dense_index
from ridgeline.operators.running import running_totals
from ridgeline.operators.sampling import flag_smallest
from ridgeline.operators.similarity import pairs_above, similar_to, tfidf
from ridgeline.operators.vectors import sparse_vectors
from ridgeline.session import work_dir, written
from ridgeline.sources.tables import load

HEADER_PATTERN = r"^(\d+):$"
RATING_PATTERN = r"^(\d+),(\d+),(\d{4}-\d{2}-\d{2})$"
RATING_COLUMNS = ["source_file", "line_no", "film_id", "user_id", "rating", "rated_on"]
ROWS_PER_TASK = 500_000


def classify_lines(lines: DataFrame) -> DataFrame:
    """Clean each line and mark headers, rating fields and their validity."""
    clean = F.trim(F.regexp_replace("line", r"\r\z", ""))
    df = lines.select("source_file", "line_no", "line", clean.alias("t"))
    header = F.when(F.col("t").rlike(HEADER_PATTERN),
                    F.regexp_extract("t", HEADER_PATTERN, 1).try_cast("bigint"))
    is_rating = F.col("t").rlike(RATING_PATTERN)
    user = F.when(is_rating, F.regexp_extract("t", RATING_PATTERN, 1).try_cast("bigint"))
    rating = F.when(is_rating, F.regexp_extract("t", RATING_PATTERN, 2).try_cast("int"))
    day = F.when(is_rating, F.try_to_date(F.regexp_extract("t", RATING_PATTERN, 3), "yyyy-MM-dd"))
    return df.select("source_file", "line_no", "line", header.alias("header"), user.alias("user_id"),
                     rating.alias("rating"), day.alias("rated_on"))


def parse_rating_lines(lines: DataFrame, width: int = 1 << 20) -> DataFrame:
    """All non-header lines with the film of their block and a validity flag."""
    stamped = fill_from_headers(classify_lines(lines), "source_file", "line_no", "header", "film_id", width)
    valid = (F.col("film_id").isNotNull() & F.col("user_id").isNotNull() & F.col("rating").between(1, 5)
             & F.col("rated_on").isNotNull())
    return stamped.filter(F.col("header").isNull()).withColumn("valid", valid)


def ratings_from_lines(lines: DataFrame, width: int = 1 << 20) -> DataFrame:
    return parse_rating_lines(lines, width).filter("valid").select(*RATING_COLUMNS)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_from_lines(load(spark, data_dir, "rating_lines"))


def ingest_rating_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed ratings and a quarantine of malformed lines; return the ratings table."""
    out = work_dir(spark, "ratings")
    parsed = parse_rating_lines(load(spark, data_dir, "rating_lines"))
    parsed.write.mode("overwrite").parquet(f"{out}/parsed_all")
    allp = spark.read.parquet(f"{out}/parsed_all")
    allp.filter("valid").select(*RATING_COLUMNS).write.mode("overwrite").parquet(f"{out}/ratings")
    (allp.filter(~F.col("valid")).select("source_file", "line_no", "line",
                                         F.when(F.col("film_id").isNull(), "before_first_header")
                                         .otherwise("malformed").alias("reason"))
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return spark.read.parquet(f"{out}/ratings")


def frequency_filter(r: DataFrame, film_min: int, user_min: int) -> DataFrame:
    """Ratings of films with more than film_min and users with more than user_min ratings (counted once)."""
    films = r.groupBy("film_id").agg(F.count("*").alias("c")).filter(F.col("c") > film_min).select("film_id")
    users = r.groupBy("user_id").agg(F.count("*").alias("c")).filter(F.col("c") > user_min).select("user_id")
    return r.join(films, "film_id", "left_semi").join(users, "user_id", "left_semi").select(*RATING_COLUMNS)


def rating_frequency_filter(spark: SparkSession, data_dir: str, film_min: int = 1000,
                            user_min: int = 200) -> DataFrame:
    return frequency_filter(ratings(spark, data_dir), film_min, user_min)


def _titles(spark, data_dir) -> DataFrame:
    return load(spark, data_dir, "film_titles")


def film_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    per = ratings(spark, data_dir).groupBy("film_id").agg(F.count("*").alias("ratings"),
                                                          F.avg("rating").alias("mean_rating"))
    t = _titles(spark, data_dir).select(F.col("film_id").cast("bigint").alias("film_id"), "title", "release_year")
    w = Window.orderBy(F.col("mean_rating").desc(), F.col("ratings").desc(), F.col("film_id").asc())
    return (per.join(t, "film_id", "left").withColumn("rank", F.row_number().over(w).cast("int"))
            .select("film_id", "title", "release_year", "ratings", "mean_rating", "rank"))


def weighted_scores(r: DataFrame, m: float) -> DataFrame:
    overall = r.agg(F.avg("rating")).first()[0]
    per = r.groupBy("film_id").agg(F.count("*").alias("votes"), F.avg("rating").alias("mean_rating"))
    v = F.col("votes")
    score = v / (v + m) * F.col("mean_rating") + F.lit(m) / (v + m) * F.lit(overall)
    return per.withColumn("score", score)


def film_weighted_ratings(spark: SparkSession, data_dir: str, m: float = 1000.0) -> DataFrame:
    per = weighted_scores(ratings(spark, data_dir), m)
    t = _titles(spark, data_dir).select(F.col("film_id").cast("bigint").alias("film_id"), "title")
    w = Window.orderBy(F.col("score").desc(), F.col("votes").desc(), F.col("film_id").asc())
    return (per.join(t, "film_id", "left").withColumn("rank", F.row_number().over(w).cast("int"))
            .select("film_id", "title", "votes", "mean_rating", "score", "rank"))


def histogram(values: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max; the last bin includes the maximum; empty bins kept."""
    s = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    spark = values.sparkSession
    lo, hi = s["lo"], s["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, members bigint")
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count("*").alias("members"))
    edges = spark.createDataFrame(
        [(i, float(lo + i * width), float(lo + (i + 1) * width if i < bins - 1 else hi)) for i in range(bins)]
        if width else [(i, float(lo), float(lo)) for i in range(bins)],
        "bin int, lower double, upper double")
    return edges.join(counts, "bin", "left").select("bin", "lower", "upper",
                                                    F.coalesce("members", F.lit(0)).alias("members"))


def rating_count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ratings(spark, data_dir)
    out = None
    for entity, key in (("film", "film_id"), ("user", "user_id")):
        counts = r.groupBy(key).agg(F.count("*").cast("double").alias("x"))
        counts = spark.read.parquet(_persist(counts, f"counts-{entity}"))
        for scale, frame in (("count", counts), ("log", counts.select(F.log("x").alias("x")))):
            h = histogram(frame, "x").select(F.lit(entity).alias("entity"), F.lit(scale).alias("scale"), "*")
            out = h if out is None else out.unionByName(h)
    return out


def _persist(df: DataFrame, name: str) -> str:
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return path


def dense_rating_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ratings(spark, data_dir)
    users = dense_index(r, "user_id", "user_index")
    films = dense_index(r, "film_id", "film_index")
    return (r.join(users, "user_id").join(films, "film_id")
            .select("source_file", "line_no", "user_id", "film_id", "user_index", "film_index", "rating"))


def holdout_split(r: DataFrame, n: int, seed: int) -> DataFrame:
    flagged = flag_smallest(r, n, seed, ["source_file", "line_no"], "_test")
    return flagged.select("source_file", "line_no", "user_id", "film_id", "rating",
                          F.when(F.col("_test"), "test").otherwise("train").alias("split"))


# The frequency minimums of the rating study (1000 ratings per film, 200 per
# user) remove every rating at small data sizes, so model inputs use the
# minimums below.
MODEL_FILM_MIN = 0
MODEL_USER_MIN = 0


def rating_holdout_split(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42,
                         film_min: int = MODEL_FILM_MIN, user_min: int = MODEL_USER_MIN) -> DataFrame:
    """Hold out exactly ``n`` ratings for testing; without ``n``, a tenth of them."""
    r = frequency_filter(ratings(spark, data_dir), film_min, user_min)
    path = _persist(r, "filtered-ratings")
    r = spark.read.parquet(path)
    rows = r.count()
    if n is None:
        n = max(1, rows // 10)
    elif n > rows:
        raise ValueError(f"{n} ratings can't be held out of {rows}")
    split = holdout_split(r, n, seed)
    return spark.read.parquet(_persist(split, "holdout"))


def rating_baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = rating_holdout_split(spark, data_dir)
    train, test = s.filter(F.col("split") == "train"), s.filter(F.col("split") == "test")
    overall = train.agg(F.avg("rating")).first()[0]
    means = train.groupBy("film_id").agg(F.avg("rating").alias("fm"))
    scored = (test.join(means, "film_id", "left")
              .select("source_file", "line_no", F.col("rating").alias("actual"),
                      F.coalesce("fm", F.lit(overall)).alias("predicted"))
              .withColumn("squared_error", (F.col("actual") - F.col("predicted")) ** 2))
    scored = spark.read.parquet(_persist(scored, "baseline"))
    rmse = scored.agg(F.sqrt(F.avg("squared_error"))).first()[0]
    summary = spark.createDataFrame([(None, None, None, None, rmse)],
                                    "source_file string, line_no bigint, actual int, predicted double, "
                                    "squared_error double")
    return scored.unionByName(summary)


def clip_rating(c: F.Column, lo: float = 1.0, hi: float = 5.0) -> F.Column:
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c)


def validation_tenth() -> F.Column:
    """Marks a fixed tenth of the ratings, by their place in the files."""
    return F.pmod(F.xxhash64(F.lit("validation"), "source_file", "line_no"), F.lit(10)) == 0


def reliable_share(scored: DataFrame, guess: F.Column, actual: F.Column) -> float:
    """How much of a centred ``guess`` to believe, told by rows that its model has not seen.

    It is the least-squares factor from guess to actual, shrunk by the part that
    chance explains: a guess without any signal gets a share of 0 or close to it.
    """
    t = scored.agg(F.sum(guess * actual).alias("xy"), F.sum(guess * guess).alias("xx"),
                   F.avg(actual * actual).alias("noise")).first()
    if not t.xx or t.xy <= 0:
        return 0.0
    return t.xy / t.xx * max(0.0, 1.0 - t.noise * t.xx / t.xy ** 2)


def rating_biases(train: DataFrame, lam: float = 25.0) -> tuple[float, DataFrame, DataFrame]:
    """Global mean plus shrunken film and user offsets (regularised means of residuals)."""
    mu = train.agg(F.avg("rating")).first()[0]
    film_b = train.groupBy("f").agg((F.sum(F.col("rating") - mu) / (F.count("*") + lam)).alias("bf"))
    with_f = train.join(film_b, "f")
    user_b = with_f.groupBy("u").agg((F.sum(F.col("rating") - mu - F.col("bf")) / (F.count("*") + lam)).alias("bu"))
    return mu, film_b, user_b


def indexed_ratings(s: DataFrame) -> DataFrame:
    """Ratings with dense indices u and f of users and films; a tenth of the training rows gets the split 'validation'."""
    users = dense_index(s, "user_id", "u")
    films = dense_index(s, "film_id", "f")
    idx = s.join(users, "user_id").join(films, "film_id").select(
        "source_file", "line_no", "user_id", "film_id", "rating", F.col("u").cast("int").alias("u"),
        F.col("f").cast("int").alias("f"),
        F.when(F.col("split") == "test", "test").when(validation_tenth(), "validation").otherwise("train").alias("split"))
    return written(idx, "indexed-ratings")


def factor_predictions(s: DataFrame, rank: int = 20, seed: int = 42, max_iter: int = 15, reg: float = 0.1,
                       m: float = 1000.0) -> DataFrame:
    """Predicted ratings of the test rows of ``s``: offsets plus alternating-least-squares factors.

    rating ~ mean + a (film offset + user offset) + b <user factors, film factors>.
    A tenth of the training ratings is kept from the fit; it tells a and b.
    Users or films unseen in the fit fall back to the film's weighted score
    over training rows, or the training mean for unseen films.
    """
    idx = indexed_ratings(s)
    train = idx.filter("split = 'train'")
    mu, film_b, user_b = rating_biases(train)
    offset = F.col("bf") + F.col("bu")
    resid = train.join(film_b, "f").join(user_b, "u").withColumn("r", F.col("rating") - F.lit(mu) - offset)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="u", itemCol="f", ratingCol="r",
              seed=seed, coldStartStrategy="nan", nonnegative=False)
    pred = als.fit(resid).transform(idx.filter("split != 'train'").join(film_b, "f", "left").join(user_b, "u", "left"))
    pred = written(pred, "factor-predictions")
    seen = F.col("bf").isNotNull() & F.col("bu").isNotNull() & ~F.isnan("prediction")
    unfitted = pred.filter(seen & (F.col("split") == "validation"))
    centred = F.col("rating") - F.lit(mu)
    a = reliable_share(unfitted, offset, centred)
    b = reliable_share(unfitted, F.col("prediction"), centred - F.lit(a) * offset)
    est = F.lit(mu) + F.lit(a) * offset + F.lit(b) * F.col("prediction")
    fallback = weighted_scores(idx.filter("split != 'test'"), m).select("film_id", F.col("score").alias("fb"))
    return pred.filter("split = 'test'").join(fallback, "film_id", "left").select(
        "source_file", "line_no", "user_id", "film_id", F.col("rating").alias("actual"),
        clip_rating(F.when(seen, est).otherwise(F.coalesce("fb", F.lit(mu)))).alias("predicted"))


def film_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted ratings of the held-out rows by offsets and factors."""
    return factor_predictions(rating_holdout_split(spark, data_dir))


def best_unrated(model: ALSModel, seen: DataFrame, k: int) -> DataFrame:
    """The ``k`` films with the highest score among those that a user of ``seen`` (u, f) has not rated: u, f, rank, score.

    Users are served in classes by their number of ratings, up to 2^i each: of a
    user's k + 2^i best films at least k are unrated, so lists stay as short
    as the ratings themselves and no table of all users and films arises.
    Lists and ratings of a user meet in one of many small partitions, as many
    as their rows ask for.
    Equal scores are ranked by film among the films so listed.
    """
    heavy = written(seen.groupBy("u").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("size_class")), "rater-classes")
    both = seen.select("u", F.array(F.struct("f", F.lit(None).cast("float").alias("score"))).alias("films"), F.lit(True).alias("rated"))
    rows = 0
    for c, users in heavy.groupBy("size_class").count().orderBy("size_class").collect():
        best = model.recommendForUserSubset(heavy.filter(F.col("size_class") == c), k + 2 ** c)
        both = both.union(best.select("u", F.col("recommendations").cast("array<struct<f:int,score:float>>"), F.lit(False)))
        rows += users * (k + 2 ** (c + 1))
    met = (both.repartition(math.ceil(rows / ROWS_PER_TASK) or 1, "u").select("u", "rated", F.inline("films"))
           .groupBy("u", "f").agg(F.max("score").alias("score"), F.max("rated").alias("rated")))
    top = Window.partitionBy("u").orderBy(F.col("score").desc(), "f")
    return met.filter(~F.col("rated")).withColumn("rank", F.row_number().over(top)).filter(F.col("rank") <= k).select("u", "f", "rank", "score")


def recommend_films(r: DataFrame, k: int = 10, rank: int = 10, reg: float = 0.1, max_iter: int = 10,
                    seed: int = 42) -> DataFrame:
    """For every user the ``k`` unrated films with the highest predicted rating: user_id, film_id, rank, predicted.

    Equal predictions are ranked by film id among the films listed for the user.
    """
    users, films = dense_index(r, "user_id", "u"), dense_index(r, "film_id", "f")
    idx = r.join(users, "user_id").join(films, "film_id").select(
        F.col("u").cast("int").alias("u"), F.col("f").cast("int").alias("f"), "rating")
    idx = written(idx, "recommend-input")
    mu = idx.agg(F.avg("rating")).first()[0] or 0.0
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="u", itemCol="f", ratingCol="r", seed=seed).fit(
        idx.withColumn("r", F.col("rating") - F.lit(mu)))
    return (best_unrated(model, idx.select("u", "f").distinct(), k).join(users, "u").join(films, "f")
            .select("user_id", "film_id", "rank", clip_rating(F.col("score") + F.lit(mu)).alias("predicted")))


def film_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = _titles(spark, data_dir).select(F.col("film_id").cast("bigint").alias("film_id"), "title")
    return (recommend_films(ratings(spark, data_dir), k).join(t, "film_id", "left")
            .select("user_id", "rank", "film_id", "title", "predicted"))


def liked_last(r: DataFrame) -> DataFrame:
    """Per user with a rating of 4 or more and another film: the film last rated so, ties to the smaller id."""
    liked = F.when(F.col("rating") >= 4, F.struct(F.date_diff("rated_on", F.lit("1970-01-01")).alias("day"), (-F.col("film_id")).alias("film")))
    return (r.groupBy("user_id").agg((-F.max(liked)["film"]).alias("film_id"), F.min("film_id").alias("low"), F.max("film_id").alias("high"))
            .where("film_id IS NOT NULL AND low < high").select("user_id", "film_id"))


def popularity_ranks(rest: DataFrame, tests: DataFrame) -> DataFrame:
    """Rank of each user's test film among the films that they have not rated, most rated first: user_id, rank.

    It is the film's place among all films, less the films before it that the user has rated.
    """
    counts = rest.groupBy("film_id").agg((-F.count("*")).alias("fewer"))
    places = written(running_totals(counts, ["fewer", "film_id"], row_no="place").select("film_id", "place"), "film-places")
    tested = tests.join(places, "film_id").select("user_id", F.col("place").alias("test_place"))
    before = (rest.select("user_id", "film_id").distinct().join(places, "film_id").join(tested, "user_id")
              .where("place < test_place").groupBy("user_id").agg(F.count("*").alias("rated")))
    return tested.join(before, "user_id", "left").select("user_id", (F.col("test_place") - F.coalesce("rated", F.lit(0))).alias("rank"))


def preference_ranks(rest: DataFrame, tests: DataFrame, k: int, rank: int = 16, reg: float = 0.05, alpha: float = 10.0,
                     max_iter: int = 10, seed: int = 42) -> DataFrame:
    """Rank of each user's test film among the ``k`` unrated films that they would like best: user_id, rank.

    Factors are fitted to likes: ratings over 3 are wanted films, those under 3
    unwanted ones, both the surer the further from 3; a film not rated counts a
    little against itself.
    """
    users, films = dense_index(rest, "user_id", "u"), dense_index(rest, "film_id", "f")
    idx = written(rest.join(users, "user_id").join(films, "film_id").groupBy(F.col("u").cast("int").alias("u"), F.col("f").cast("int").alias("f"))
                  .agg((F.avg("rating") - 3).cast("float").alias("liking")), "likings")
    if idx.isEmpty():
        return tests.select("user_id", F.lit(0).alias("rank")).limit(0)
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True, userCol="u", itemCol="f",
                ratingCol="liking", seed=seed).fit(idx)
    wanted = written(tests.join(users, "user_id").join(films, "film_id").select("user_id", F.col("u").cast("int").alias("u"), F.col("f").cast("int").alias("f")), "wanted-films")
    seen = idx.select("u", "f").join(wanted.select("u"), "u", "left_semi")
    return best_unrated(model, seen, k).join(wanted, ["u", "f"]).select("user_id", "rank")


def recommendation_hits(r: DataFrame, k: int = 10) -> DataFrame:
    """How often the film that a user liked last is among their first ``k`` recommendations.

    That film's ratings by the user are held out, and two methods recommend from
    the remaining ratings: 'popular' gives everyone the most rated films,
    'learned' those that the user would like best.  Films that the user has
    rated are left out.  One row per method: ``method, users, hits, hit_rate,
    mean_reciprocal_rank`` (a film beyond ``k`` adds 0); without any user to
    test, the last two are null.
    """
    tests = written(liked_last(r), "last-liked")
    rest = written(r.select("user_id", "film_id", "rating").join(tests, ["user_id", "film_id"], "left_anti"), "remaining-ratings")
    ranks = (popularity_ranks(rest, tests).select(F.lit("popular").alias("method"), "rank")
             .unionByName(preference_ranks(rest, tests, k).select(F.lit("learned").alias("method"), "rank")))
    found = ranks.where(F.col("rank") <= k).groupBy("method").agg(F.count("*").alias("hits"), F.sum(1 / F.col("rank")).alias("inverse"))
    methods = r.sparkSession.createDataFrame([("popular",), ("learned",)], "method string")
    users = F.lit(tests.count()).cast("long")
    hits = F.coalesce("hits", F.lit(0).cast("long"))
    return methods.join(found, "method", "left").select(
        "method", users.alias("users"), hits.alias("hits"), F.try_divide(hits, users).alias("hit_rate"),
        F.try_divide(F.coalesce("inverse", F.lit(0.0)), users).alias("mean_reciprocal_rank"))


def film_recommendation_evaluation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return recommendation_hits(written(ratings(spark, data_dir), "ratings"), k)


# ------------------------------------------------------------------- descriptions

def _normalised_title(c: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def title_join(titles: DataFrame, texts: DataFrame) -> DataFrame:
    t = titles.withColumn("_k", _normalised_title(F.col("title")))
    x = texts.withColumn("_k", _normalised_title(F.col("original_title")))
    return t.join(x, "_k").select("film_id", "title", "release_year", "original_title", "overview", "vote_count")


def film_title_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_join(_titles(spark, data_dir), load(spark, data_dir, "film_texts"))


def film_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One description per film: the smallest non-null overview among its matched texts."""
    j = film_title_join(spark, data_dir).filter(F.col("overview").isNotNull())
    return j.groupBy("film_id").agg(F.min("overview").alias("overview"))


def film_text_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    w = tfidf(film_documents(spark, data_dir), "film_id", "overview")
    return spark.read.parquet(_persist(w, "tfidf")).select("film_id", "term", "weight")


def similar_films(spark: SparkSession, data_dir: str, film_id: int | None = None, top_n: int = 10) -> DataFrame:
    w = film_text_tfidf(spark, data_dir)
    if film_id is None:
        film_id = w.agg(F.min("film_id")).first()[0]
    top = similar_to(w, "film_id", film_id, top_n)
    t = _titles(spark, data_dir).select("film_id", "title")
    return top.join(t, "film_id", "left").select("rank", "film_id", "title", "similarity")


def film_similarity_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    w = film_text_tfidf(spark, data_dir)
    return pairs_above(w, "film_id", threshold).select(
        F.col("a").alias("film_a"), F.col("b").alias("film_b"), "similarity")


def rated_films_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    s = rating_holdout_split(spark, data_dir)
    terms = film_text_tfidf(spark, data_dir).groupBy("film_id").agg(F.count("*").alias("terms"))
    terms = terms.select(F.col("film_id").cast("bigint").alias("film_id"), "terms")
    return s.join(terms, "film_id").select("source_file", "line_no", "user_id", "film_id", "rating", "split", "terms")


def described_films(films: DataFrame, w: DataFrame, own: list[str], lam: float) -> DataFrame:
    """Complete the parameters ``own`` of ``films`` (film_id, n, own) by what the films' descriptions tell of them.

    For each parameter, a ridge regression on the term weights ``w`` learns from
    all rated films.  The fewer ratings ``n`` a film has, the more of the
    regression's value is added to its own; unrated films have that value alone.
    """
    hashed = w.select(F.col("film_id").cast("bigint").alias("film_id"), F.xxhash64("term").alias("th"), "weight")
    terms = dense_index(hashed, "th", "ti")
    vectors = sparse_vectors(hashed.join(terms, "th"), "film_id", "ti", "weight", terms.count(), "terms")
    told = written(vectors.join(films, "film_id", "left"), "described-films")
    rated = told.filter("n > 0")
    ratings_in_all = rated.agg(F.sum("n")).first()[0]
    for c in own:
        ridge = LinearRegression(featuresCol="terms", labelCol=c, weightCol="n", predictionCol=f"{c}_told", solver="l-bfgs",
                                 maxIter=10, regParam=lam / ratings_in_all, standardization=False)
        told = ridge.fit(rated).transform(told)
    missing = F.lit(lam) / (F.coalesce("n", F.lit(0.0)) + lam)
    return told.select("film_id", *((F.coalesce(c, F.lit(0.0)) + missing * F.col(f"{c}_told")).alias(c) for c in own))


def hybrid_predictions(rated: DataFrame, w: DataFrame, factor_size: int = 8, max_iter: int = 30,
                       seed: int = 42, lam: float = 25.0) -> DataFrame:
    """Predicted ratings of the test rows of ``rated``, with term weights ``w`` (film_id, term, weight).

    Factorization machine on one-hot user, one-hot film and the film's TF-IDF weights:

        rating ~ mean + a (user + film + terms) + b <user factors, film factors + term factors>

    Users and films are fitted by alternating least squares, terms by regression
    of the films' parameters, so that no machine holds the weights of all users.
    Pairs of film and term, or of two terms, are the same for all users and
    part of the film's offset.  A tenth of the training ratings is kept from the
    fit; it tells a and b.
    """
    idx = indexed_ratings(rated)
    train = idx.filter("split = 'train'")
    mu, film_b, user_b = rating_biases(train, lam)
    resid = train.join(film_b, "f").join(user_b, "u").select("u", "f", (F.col("rating") - F.lit(mu) - F.col("bf") - F.col("bu")).alias("r"))
    model = ALS(rank=factor_size, maxIter=max_iter, regParam=0.1, userCol="u", itemCol="f", ratingCol="r", seed=seed).fit(resid)
    factors = [f"q{i}" for i in range(factor_size)]
    films = (train.groupBy("film_id", "f").agg(F.count("*").cast("double").alias("n")).join(film_b, "f")
             .join(model.itemFactors.withColumnRenamed("id", "f"), "f")
             .select("film_id", "n", "bf", *(F.col("features")[i].cast("double").alias(q) for i, q in enumerate(factors))))
    users = user_b.join(model.userFactors.withColumnRenamed("id", "u"), "u")
    both = idx.filter("split != 'train'").join(users, "u", "left").join(described_films(films, w, ["bf", *factors], lam), "film_id", "left")
    liking = sum((F.col("features")[i] * F.col(q) for i, q in enumerate(factors)), F.lit(0.0))
    scored = written(both.select(
        "source_file", "line_no", "user_id", "film_id", "rating", "split",
        (F.coalesce("bf", F.lit(0.0)) + F.coalesce("bu", F.lit(0.0))).alias("offset"), F.coalesce(liking, F.lit(0.0)).alias("liking")),
        "hybrid-predictions")
    unfitted = scored.filter("split = 'validation'")
    mean = idx.filter("split != 'test'").agg(F.avg("rating")).first()[0]
    centred = F.col("rating") - F.lit(mean)
    a = reliable_share(unfitted, F.col("offset"), centred)
    b = reliable_share(unfitted, F.col("liking"), centred - F.lit(a) * F.col("offset"))
    return scored.filter("split = 'test'").select(
        "source_file", "line_no", "user_id", "film_id", F.col("rating").alias("actual"),
        clip_rating(F.lit(mean) + F.lit(a) * F.col("offset") + F.lit(b) * F.col("liking")).alias("predicted"))


def hybrid_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted ratings of the held-out rows by users, films and descriptions together."""
    return hybrid_predictions(rated_films_with_text(spark, data_dir), film_text_tfidf(spark, data_dir))


def film_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _titles(spark, data_dir).filter(F.col("release_year").isNotNull())
    return t.groupBy((F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade")).agg(
        F.count("*").alias("films"))


def film_title_search(spark: SparkSession, data_dir: str, pattern: str | None = "stranger",
                      prefix: str | None = "The ") -> DataFrame:
    t = _titles(spark, data_dir)
    by_pat = F.col("title").rlike("(?iu)" + pattern) if pattern else F.lit(False)
    by_pre = F.col("title").startswith(prefix) if prefix else F.lit(False)
    how = (F.when(by_pat & by_pre, "both").when(by_pat, "pattern").when(by_pre, "prefix"))
    return t.select("film_id", "title", "release_year", how.alias("matched_by")).filter(
        F.col("matched_by").isNotNull())


def film_repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _titles(spark, data_dir)
    return (t.groupBy("title").agg(F.count_distinct("film_id").alias("films"),
                                   F.min("release_year").alias("first_year"),
                                   F.max("release_year").alias("last_year"))
            .filter(F.col("films") > 1))


# Reference SQL (DuckDB).
RATINGS_SQL = r"""
WITH c AS (
  SELECT source_file, line_no, trim(regexp_replace(line, '\r\z', '')) AS t FROM rating_lines
),
k AS (
  SELECT source_file, line_no, t,
         CASE WHEN regexp_matches(t, '^(\d+):$') THEN TRY_CAST(regexp_extract(t, '^(\d+):$', 1) AS BIGINT) END AS header
  FROM c
),
s AS (
  SELECT *, last_value(header IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY line_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS film_id FROM k
),
p AS (
  SELECT source_file, line_no, film_id,
         TRY_CAST(regexp_extract(t, '^(\d+),(\d+),(\d{4}-\d{2}-\d{2})$', 1) AS BIGINT) AS user_id,
         TRY_CAST(regexp_extract(t, '^(\d+),(\d+),(\d{4}-\d{2}-\d{2})$', 2) AS INTEGER) AS rating,
         CAST(try_strptime(regexp_extract(t, '^(\d+),(\d+),(\d{4}-\d{2}-\d{2})$', 3), '%Y-%m-%d') AS DATE) AS rated_on
  FROM s WHERE header IS NULL AND regexp_matches(t, '^(\d+),(\d+),(\d{4}-\d{2}-\d{2})$')
)
SELECT source_file, line_no, film_id, user_id, rating, rated_on FROM p
WHERE film_id IS NOT NULL AND user_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND rated_on IS NOT NULL
"""

FREQUENCY_FILTER_SQL = f"""
WITH r AS ({RATINGS_SQL}),
f AS (SELECT film_id FROM r GROUP BY film_id HAVING COUNT(*) > 1000),
u AS (SELECT user_id FROM r GROUP BY user_id HAVING COUNT(*) > 200)
SELECT * FROM r WHERE film_id IN (SELECT film_id FROM f) AND user_id IN (SELECT user_id FROM u)
"""

MEAN_RATINGS_SQL = f"""
WITH r AS ({RATINGS_SQL}),
p AS (SELECT film_id, COUNT(*) AS ratings, AVG(rating) AS mean_rating FROM r GROUP BY film_id)
SELECT p.film_id, t.title, t.release_year, p.ratings, p.mean_rating,
       CAST(ROW_NUMBER() OVER (ORDER BY p.mean_rating DESC, p.ratings DESC, p.film_id) AS INTEGER) AS rank
FROM p LEFT JOIN film_titles t ON t.film_id = p.film_id
"""

WEIGHTED_RATINGS_SQL = f"""
WITH r AS ({RATINGS_SQL}),
c AS (SELECT AVG(rating) AS c FROM r),
p AS (SELECT film_id, COUNT(*) AS votes, AVG(rating) AS mean_rating FROM r GROUP BY film_id),
s AS (SELECT p.*, p.votes / (p.votes + 1000.0) * p.mean_rating + 1000.0 / (p.votes + 1000.0) * c.c AS score FROM p, c)
SELECT s.film_id, t.title, s.votes, s.mean_rating, s.score,
       CAST(ROW_NUMBER() OVER (ORDER BY s.score DESC, s.votes DESC, s.film_id) AS INTEGER) AS rank
FROM s LEFT JOIN film_titles t ON t.film_id = s.film_id
"""

DENSE_IDS_SQL = f"""
WITH r AS ({RATINGS_SQL})
SELECT source_file, line_no, user_id, film_id,
       CAST(DENSE_RANK() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_index,
       CAST(DENSE_RANK() OVER (ORDER BY film_id) - 1 AS BIGINT) AS film_index, rating
FROM r
"""

COUNT_HISTOGRAMS_SQL = f"""
WITH r AS ({RATINGS_SQL}),
x AS (
  SELECT 'film' AS entity, 'count' AS scale, CAST(COUNT(*) AS DOUBLE) AS x FROM r GROUP BY film_id
  UNION ALL SELECT 'user', 'count', CAST(COUNT(*) AS DOUBLE) FROM r GROUP BY user_id
  UNION ALL SELECT 'film', 'log', ln(COUNT(*)) FROM r GROUP BY film_id
  UNION ALL SELECT 'user', 'log', ln(COUNT(*)) FROM r GROUP BY user_id
),
s AS (SELECT entity, scale, MIN(x) lo, MAX(x) hi FROM x GROUP BY 1, 2),
b AS (SELECT s.entity, s.scale, CAST(i AS INTEGER) AS bin,
             s.lo + i * (s.hi - s.lo) / 10.0 AS lower,
             CASE WHEN i = 9 THEN s.hi ELSE s.lo + (i + 1) * (s.hi - s.lo) / 10.0 END AS upper, s.lo, s.hi
      FROM s, range(10) t(i)),
m AS (SELECT x.entity, x.scale,
             CASE WHEN s.hi = s.lo THEN 0 ELSE LEAST(CAST(floor((x.x - s.lo) / ((s.hi - s.lo) / 10.0)) AS INTEGER), 9) END AS bin,
             COUNT(*) AS members
      FROM x JOIN s USING (entity, scale) GROUP BY 1, 2, 3)
SELECT b.entity, b.scale, b.bin, b.lower, b.upper, COALESCE(m.members, 0) AS members
FROM b LEFT JOIN m USING (entity, scale, bin)
"""

TITLE_JOIN_SQL = r"""
SELECT t.film_id, t.title, t.release_year, x.original_title, x.overview, x.vote_count
FROM film_titles t JOIN film_texts x
  ON lower(regexp_replace(t.title, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(x.original_title, '^\s+|\s+$', '', 'g'))
"""

DECADE_COUNTS_SQL = """
SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade, COUNT(*) AS films
FROM film_titles WHERE release_year IS NOT NULL GROUP BY 1
"""

TITLE_SEARCH_SQL = """
SELECT film_id, title, release_year,
       CASE WHEN regexp_matches(title, 'stranger', 'i') AND starts_with(title, 'The ') THEN 'both'
            WHEN regexp_matches(title, 'stranger', 'i') THEN 'pattern' ELSE 'prefix' END AS matched_by
FROM film_titles WHERE regexp_matches(title, 'stranger', 'i') OR starts_with(title, 'The ')
"""

REPEATED_TITLES_SQL = """
SELECT title, COUNT(DISTINCT film_id) AS films, MIN(release_year) AS first_year, MAX(release_year) AS last_year
FROM film_titles GROUP BY title HAVING COUNT(DISTINCT film_id) > 1
"""
