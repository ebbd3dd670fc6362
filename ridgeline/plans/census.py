"""Census survey: cleaning, group rates, a feature layout and income classifiers.

Categorical levels are counted with one aggregate per column (a small table
per column), so the feature layout, its readable slot names and the encoding
are plain column expressions.  Models are Spark MLlib estimators; only model
parameters and evaluation scalars reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       LogisticRegressionModel, RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.operators.sampling import sample_exact
from ridgeline.session import work_dir
from ridgeline.sources.tables import table_path

CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
               "native_country"]
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
STRING_COLUMNS = CATEGORICAL + ["income"]

CENSUS_SCHEMA = T.StructType(
    [T.StructField("person_id", T.LongType())]
    + [T.StructField(c, T.DoubleType() if c in NUMERIC else T.StringType()) for c in
       ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
        "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country",
        "income"]])

SPLIT_SEED = 42
TRAIN_SHARE = 0.7
ROWS_PER_TASK = 20_000
CELLS_PER_FIT = 300_000_000


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey with the declared schema (no inference)."""
    return spark.read.schema(CENSUS_SCHEMA).parquet(table_path(data_dir, "census_people"))


def clean(df: DataFrame) -> DataFrame:
    """Trim strings, turn '?' into null, normalise income and, where it is known, add the 0/1 label."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name == "income":
            c = F.regexp_replace(F.trim(c), r"\.$", "")
        elif isinstance(f.dataType, T.StringType):
            t = F.trim(c)
            c = F.when(t == "?", F.lit(None).cast("string")).otherwise(t)
        cols.append(c.alias(f.name))
    out = df.select(*cols)
    return out if "income" not in df.columns else out.withColumn("label", F.when(F.col("income") == ">50K", 1.0).otherwise(0.0))


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_census(spark, data_dir))


def load_census_table(spark: SparkSession, data_dir: str, table: str = "census_clean") -> DataFrame:
    """Store the cleaned rows as a Parquet catalog table (dropped and recreated) and read it by name."""
    location = work_dir(spark, "census-table")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    census(spark, data_dir).write.format("parquet").option("path", location).saveAsTable(table)
    return spark.sql(f"SELECT * FROM {table}")


def _share(cond: F.Column) -> F.Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def census_marital_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    ms = F.col("marital_status")
    return census(spark, data_dir).groupBy("occupation").agg(
        F.count("*").alias("n"),
        F.round(_share(ms.startswith("Married-")), 2).alias("married_rate"),
        F.round(_share(F.lower(ms).contains("widow")), 2).alias("widow_rate"),
        F.round(_share(ms == "Divorced"), 2).alias("divorce_rate"),
        F.round(_share(ms == "Separated"), 2).alias("separated_rate"),
        F.round(_share(ms == "Never-married"), 2).alias("bachelor_rate"))


def education_rates_over_files(spark: SparkSession, folder: str, table: str = "census_files",
                               view: str = "occupation_rates") -> DataFrame:
    """Per education, the highest and mean never-married rate of its people's occupations.

    ``folder`` holds survey CSV files with a header.  A table with declared
    types stands over the files where they are; the rates per occupation become
    a view, and SQL joins people to it, null occupations included.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CENSUS_SCHEMA.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"""CREATE TABLE {table} ({columns}) USING csv OPTIONS (header 'true', quote '"', escape '"')
                  LOCATION '{folder}'""")
    spark.sql(f"""
        SELECT nullif(trim(occupation), '?') AS occupation,
               round(avg(if(trim(marital_status) = 'Never-married', 1.0D, 0.0D)), 2) AS bachelor_rate
        FROM {table} GROUP BY 1""").createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT nullif(trim(c.education), '?') AS education, count(*) AS people,
               max(r.bachelor_rate) AS top_bachelor_rate, avg(r.bachelor_rate) AS mean_bachelor_rate
        FROM {table} c JOIN {view} r ON nullif(trim(c.occupation), '?') <=> r.occupation GROUP BY 1""")


def census_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    c = census(spark, data_dir)
    parts = []
    for measure, group, cond, rounded in (
            ("bachelor_by_education", "education", F.col("marital_status") == "Never-married", True),
            ("divorced_by_occupation", "occupation", F.col("marital_status") == "Divorced", True),
            ("high_income_by_occupation", "occupation", F.col("income") == ">50K", False)):
        rate = F.round(_share(cond), 2) if rounded else _share(cond)
        g = c.groupBy(F.col(group).alias("group_value")).agg(F.count("*").alias("n"), rate.alias("rate"))
        w = Window.orderBy(F.col("rate").desc(), F.col("group_value").asc_nulls_last())
        parts.append(g.withColumn("rank", F.row_number().over(w).cast("int"))
                     .select(F.lit(measure).alias("measure"), "group_value", "n", "rate", "rank"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def census_population_estimates(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("education", "occupation", "sex")) -> DataFrame:
    """People, estimated population and its share of high incomes for every combination of ``columns`` and all subtotals."""
    people = census(spark, data_dir).dropDuplicates(["person_id"])
    population = F.sum("fnlwgt")
    return people.cube(*columns).agg(
        F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in columns)).alias("grouped_by"), F.count(F.lit(1)).alias("people"),
        population.alias("population"), F.try_divide(F.sum(F.col("fnlwgt") * F.col("label")), population).alias("high_income_share"),
    ).select("grouped_by", *columns, "people", "population", "high_income_share")


# --------------------------------------------------------------- feature layout

@dataclass
class FeatureLayout:
    levels: dict[str, list[str]]

    def slot_names(self) -> list[str]:
        names = []
        for c in CATEGORICAL:
            names += [f"{c}_{v}" for v in self.levels[c][:-1]]
        return names + NUMERIC

    def columns(self) -> list[F.Column]:
        cols = []
        for c in CATEGORICAL:
            key = F.coalesce(F.col(c), F.lit(""))
            cols += [F.when(key == F.lit(v), 1.0).otherwise(0.0) for v in self.levels[c][:-1]]
        return cols + [F.col(c).cast("double") for c in NUMERIC]

    def array(self) -> F.Column:
        return F.array(*self.columns())

    @property
    def size(self) -> int:
        return len(self.slot_names())


def fit_layout(rows: DataFrame) -> FeatureLayout:
    """Levels per category by descending row count, ties by value; null counts as ''."""
    cells = F.array(*(F.struct(F.lit(c).alias("c"), F.coalesce(F.col(c), F.lit("")).alias("v")) for c in CATEGORICAL))
    counts = rows.select(F.inline(cells)).groupBy("c", "v").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "v").collect()
    return FeatureLayout({c: [r.v for r in counts if r.c == c] for c in CATEGORICAL})


def census_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    c = census(spark, data_dir)
    layout = fit_layout(c)
    return c.select("person_id", layout.array().alias("features"), "label")


def with_split(df: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> DataFrame:
    """Hash split by person: every row of a person lands on the same side, whatever the partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("person_id")), F.lit(10000))
    return df.withColumn("is_train", bucket < int(share * 10000))


@dataclass
class Prepared:
    layout: FeatureLayout
    train: DataFrame
    test: DataFrame


def prepared(spark: SparkSession, data_dir: str) -> Prepared:
    """Split, fit the layout on training rows and add a ``features`` vector to both sides.

    Models go over these rows hundreds of times, and each time the slowest task
    counts: large tables are dealt evenly over all cores.
    """
    c = with_split(census(spark, data_dir))
    path = work_dir(spark, "census-split")
    c.write.mode("overwrite").parquet(path)
    c = spark.read.parquet(path)
    train = c.filter("is_train")
    layout = fit_layout(train)
    vec = c.select("person_id", "label", "is_train", *NUMERIC,
                   array_to_vector(layout.array()).alias("features"))
    tasks = min(spark.sparkContext.defaultParallelism, math.ceil(c.count() / ROWS_PER_TASK))
    vpath = work_dir(spark, "census-features")
    (vec.repartition(tasks) if tasks > 1 else vec).write.mode("overwrite").parquet(vpath)
    vec = spark.read.parquet(vpath)
    return Prepared(layout, vec.filter("is_train"), vec.filter(~F.col("is_train")))


def positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def census_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    threshold = p.train.agg(F.avg("label")).first()[0]
    model = LogisticRegression(maxIter=10, featuresCol="features", labelCol="label").fit(p.train)
    scored = model.transform(p.test)
    prob = positive_probability(scored)
    return scored.select("person_id", "label", prob.alias("probability"),
                         F.when(prob >= threshold, 1.0).otherwise(0.0).alias("prediction"))


def store_income_model(p: Prepared, folder: str) -> None:
    """Fit the logistic model and store it in ``folder`` with its category levels and threshold."""
    model = LogisticRegression(maxIter=10, featuresCol="features", labelCol="label").fit(p.train)
    model.save(f"{folder}/model")
    threshold = p.train.agg(F.avg("label")).first()[0]
    p.train.sparkSession.createDataFrame(
        [(p.layout.levels, threshold)], "levels map<string, array<string>>, threshold double"
    ).write.parquet(f"{folder}/preparation")


def score_income(people: DataFrame, folder: str) -> DataFrame:
    """Score cleaned rows by the model stored in ``folder``; unseen categories count as none of the known ones."""
    kept = people.sparkSession.read.parquet(f"{folder}/preparation").first()
    rows = people.select("person_id", array_to_vector(FeatureLayout(kept.levels).array()).alias("features"))
    scored = LogisticRegressionModel.load(f"{folder}/model").transform(rows)
    prob = positive_probability(scored)
    return scored.select("person_id", prob.alias("probability"),
                         F.when(prob >= kept.threshold, 1.0).otherwise(0.0).alias("prediction"))


def census_stored_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the income model, then score every person from the stored folder, income unseen."""
    folder = work_dir(spark, "income-model")
    store_income_model(prepared(spark, data_dir), folder)
    return score_income(census(spark, data_dir).drop("income", "label"), folder)


def auc(scored: DataFrame, metric: str) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                       metricName=metric, numBins=0)
    return float(ev.evaluate(scored))


def best_f1_threshold(scored: DataFrame, buckets: int = 4096) -> tuple[float | None, float | None]:
    """Distinct score with the highest F1 when 'score >= t' is positive; ties to the higher score.

    Counts per distinct score are accumulated from the top inside fixed score
    ranges, with each range's offset taken from a small table of range totals.
    """
    per = scored.groupBy("probability").agg(F.sum("label").alias("pos"),
                                            F.sum(1.0 - F.col("label")).alias("neg"))
    per = per.withColumn("bk", F.floor(F.col("probability") * buckets))
    totals = per.groupBy("bk").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    ow = Window.orderBy(F.col("bk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select("bk", F.coalesce(F.sum("bp").over(ow), F.lit(0.0)).alias("op"),
                         F.coalesce(F.sum("bn").over(ow), F.lit(0.0)).alias("on"))
    iw = Window.partitionBy("bk").orderBy(F.col("probability").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    all_pos = scored.agg(F.sum("label")).first()[0] or 0.0
    cum = (per.join(offs, "bk").withColumn("tp", F.col("op") + F.sum("pos").over(iw))
           .withColumn("fp", F.col("on") + F.sum("neg").over(iw)))
    f1 = 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + (F.lit(all_pos) - F.col("tp")))
    best = cum.select("probability", f1.alias("f1")).orderBy(F.col("f1").desc(), F.col("probability").desc()).first()
    return (best["probability"], best["f1"]) if best else (None, None)


def classification_metrics(scored: DataFrame) -> DataFrame:
    spark = scored.sparkSession
    y, p = F.col("label"), F.col("prediction")
    c = scored.agg(F.count_if((p == 1) & (y == 1)).alias("tp"), F.count_if((p == 1) & (y == 0)).alias("fp"),
                   F.count_if((p == 0) & (y == 0)).alias("tn"), F.count_if((p == 0) & (y == 1)).alias("fn")).first()
    tp, fp, tn, fn = c["tp"], c["fp"], c["tn"], c["fn"]

    def div(a, b):
        return a / b if b else None

    precision, recall = div(tp, tp + fp), div(tp, tp + fn)
    f1 = div(2 * precision * recall, precision + recall) if precision is not None and recall is not None else None
    thr, bf1 = best_f1_threshold(scored)
    row = (auc(scored, "areaUnderROC"), auc(scored, "areaUnderPR"), tp, fp, tn, fn,
           div(tp + tn, tp + fp + tn + fn), precision, recall, div(fp, fp + tn), f1, thr, bf1)
    return spark.createDataFrame([row], "auc_roc double, auc_pr double, tp bigint, fp bigint, tn bigint, "
                                 "fn bigint, accuracy double, precision double, recall double, fpr double, "
                                 "f1 double, best_threshold double, best_f1 double")


def census_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = census_logistic_model(spark, data_dir)
    path = work_dir(spark, "census-scores")
    scored.write.mode("overwrite").parquet(path)
    return classification_metrics(spark.read.parquet(path))


def _boosted(p: Prepared, seed: int = 42):
    return GBTClassifier(maxIter=10, seed=seed, featuresCol="features", labelCol="label").fit(p.train)


def census_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    scored = _boosted(p).transform(p.test)
    prob = positive_probability(scored)
    return scored.select("person_id", "label", prob.alias("probability"),
                         F.when(prob >= 0.5, 1.0).otherwise(0.0).alias("prediction"))


def after_rounds(model: GBTClassificationModel, rows: DataFrame, rounds: int) -> DataFrame:
    """Label and probability as the boosted ``model`` gave them after its first ``rounds`` trees."""
    margin = F.lit(0.0)
    for i, (tree, weight) in enumerate(zip(model.trees[:rounds], model.treeWeights)):
        rows = tree.setPredictionCol(f"tree_{i}").transform(rows)
        margin += F.lit(weight) * F.col(f"tree_{i}")
    return rows.select("label", (1 / (1 + F.exp(-2 * margin))).alias("probability"))


def census_model_tuning(spark: SparkSession, data_dir: str, folds: int = 2, seed: int = 7) -> DataFrame:
    """Mean ROC area over folds for every setting; the best of each model is fitted again and tested.

    Boosting only adds trees, so one fit per depth and bins tells the areas for all numbers of rounds.
    """
    from pyspark.ml.tuning import CrossValidator

    p = prepared(spark, data_dir)
    train = p.train.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), F.col("person_id")), F.lit(folds)).cast("int"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0)
    lr = LogisticRegression(featuresCol="features", labelCol="label")
    lr_grid = [(r, e, i) for r in (0.01, 0.5, 2.0) for e in (0.0, 0.5, 1.0) for i in (2, 5)]
    cv = CrossValidator(estimator=lr, estimatorParamMaps=[{lr.regParam: r, lr.elasticNetParam: e, lr.maxIter: i} for r, e, i in lr_grid],
                        evaluator=ev, numFolds=folds, foldCol="fold", parallelism=4).fit(train)

    rounds = (10, 20)
    trees = [(d, b) for d in (2, 5, 10) for b in (10, 20, 30)]

    def boosted(rows: DataFrame, depth: int, bins: int, n: int) -> GBTClassificationModel:
        return GBTClassifier(featuresCol="features", labelCol="label", seed=42, maxDepth=depth, maxBins=bins, maxIter=n).fit(rows)

    def areas(depth: int, bins: int, fold: int) -> list[float]:
        model = boosted(train.filter(F.col("fold") != fold), depth, bins, max(rounds))
        held = train.filter(F.col("fold") == fold)
        return [ev.evaluate(after_rounds(model, held, n)) for n in rounds]

    with ThreadPoolExecutor(4) as pool:
        found = [pool.submit(inheritable_thread_target(spark)(partial(areas, d, b, k))) for d, b in trees for k in range(folds)]
        per_fold = np.array([f.result() for f in found]).reshape(len(trees), folds, len(rounds))
    gbt_grid = [(d, b, n) for d, b in trees for n in rounds]
    gbt_metrics = per_fold.mean(axis=1).ravel()

    rows = []
    for name, grid, metrics in (("logistic_regression", lr_grid, cv.avgMetrics), ("boosted_trees", gbt_grid, gbt_metrics)):
        is_lr = name == "logistic_regression"
        best = int(np.argmax(metrics))
        model = cv.bestModel if is_lr else boosted(p.train, *grid[best])
        test_auc = ev.evaluate(model.transform(p.test))
        for i, g in enumerate(grid):
            rows.append((name, float(g[0]) if is_lr else None, float(g[1]) if is_lr else None,
                         int(g[2]), None if is_lr else int(g[0]), None if is_lr else int(g[1]),
                         float(metrics[i]), i == best, float(test_auc) if i == best else None))
    return spark.createDataFrame(rows, "model string, reg_param double, elastic_net double, max_iter int, "
                                 "max_depth int, max_bins int, mean_auc double, is_best boolean, test_auc double")


def census_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    model = LogisticRegression(maxIter=10, featuresCol="features", labelCol="label").fit(p.train)
    names = p.layout.slot_names()
    weights = model.coefficients.toArray()
    order = sorted(range(len(names)), key=lambda i: (-abs(weights[i]), names[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(names[i], float(weights[i]), rank[i]) for i in range(len(names))]
    rows.append(("intercept", float(model.intercept), None))
    return spark.createDataFrame(rows, "feature string, weight double, rank int")


def census_feature_importance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    p = prepared(spark, data_dir)
    model = RandomForestClassifier(numTrees=10, seed=seed, featuresCol="features", labelCol="label").fit(p.train)
    names = p.layout.slot_names()
    total = model.featureImportances.toArray()
    per_tree = np.array([t.featureImportances.toArray() for t in model.trees])
    std = per_tree.std(axis=0)
    rows = [(names[i], float(total[i]), float(std[i])) for i in range(len(names))]
    return spark.createDataFrame(rows, "feature string, importance double, tree_std double")


def _accuracy(scored: DataFrame) -> float:
    return scored.agg(F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0))).first()[0]


@dataclass
class Forest:
    """A random forest whose trees were fitted in several parts; all trees vote together."""
    parts: list[RandomForestClassificationModel]

    def transform(self, rows: DataFrame) -> DataFrame:
        votes = [f"votes_{i}" for i in range(len(self.parts))]
        for part, name in zip(self.parts, votes):
            rows = part.setProbabilityCol("").setPredictionCol("").setRawPredictionCol(name).transform(rows)
        no, yes = (sum((vector_to_array(F.col(v))[c] for v in votes), F.lit(0.0)) for c in (0, 1))
        return rows.withColumn("prediction", F.when(yes > no, 1.0).otherwise(0.0)).drop(*votes)


def fitted_forest(train: DataFrame, trees: int, depth: int, seed: int) -> Forest:
    """Fit ``trees`` trees, in as many parts as keep the notes on every row and tree of a fit within ``CELLS_PER_FIT``."""
    parts = min(trees, math.ceil(train.count() * trees / CELLS_PER_FIT) or 1)
    return Forest([RandomForestClassifier(numTrees=trees * (i + 1) // parts - trees * i // parts, maxDepth=depth, seed=seed + i,
                                          cacheNodeIds=True).fit(train) for i in range(parts)])


def fitted_trees(p: Prepared, seed: int):
    """The three tree models by name. They are fitted side by side, as boosting alone leaves cores idle between its short steps."""
    fits = {"decision_tree": lambda: DecisionTreeClassifier(maxDepth=6, seed=seed).fit(p.train),
            "random_forest": lambda: fitted_forest(p.train, 300, 8, seed),
            "boosted_trees": lambda: GBTClassifier(maxIter=100, maxDepth=3, seed=seed).fit(p.train)}
    with ThreadPoolExecutor(len(fits)) as pool:
        models = [pool.submit(inheritable_thread_target(p.train.sparkSession)(fit)) for fit in fits.values()]
        yield from ((name, m.result()) for name, m in zip(fits, models))


def class_report(scored: DataFrame) -> list[tuple[str, float, float, float, int]]:
    """(class, precision, recall, f1, support) per income class, then macro and weighted means."""
    n = {(r["label"], r["prediction"]): r["count"] for r in scored.groupBy("label", "prediction").count().collect()}

    def div(a, b):
        return a / b if b else 0.0

    rows = []
    for name, c in (("<=50K", 0.0), (">50K", 1.0)):
        hit, missed, false = n.get((c, c), 0), n.get((c, 1 - c), 0), n.get((1 - c, c), 0)
        precision, recall = div(hit, hit + false), div(hit, hit + missed)
        rows.append((name, precision, recall, div(2 * precision * recall, precision + recall), hit + missed))
    total = sum(r[4] for r in rows)
    macro = [sum(r[i] for r in rows) / len(rows) for i in (1, 2, 3)]
    weighted = [div(sum(r[i] * r[4] for r in rows), total) for i in (1, 2, 3)]
    return [*rows, ("macro avg", *macro, total), ("weighted avg", *weighted, total)]


def census_classification_report(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Precision, recall, F1 and support per income class on the test rows, for each tree model."""
    p = prepared(spark, data_dir)
    rows = [(name, *r) for name, m in fitted_trees(p, seed) for r in class_report(m.transform(p.test))]
    return spark.createDataFrame(rows, "model string, class_name string, precision double, recall double, "
                                 "f1 double, support bigint")


def census_tree_leaderboard(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    p = prepared(spark, data_dir)
    rows = []
    for name, m in fitted_trees(p, seed):
        rows.append((name, _accuracy(m.transform(p.train)), _accuracy(m.transform(p.test))))
    return spark.createDataFrame(rows, "model string, train_accuracy double, test_accuracy double")


def standardised(p: Prepared) -> tuple[DataFrame, DataFrame]:
    """Divide each slot by its sample std over training rows; constant slots become 0.

    Training means are not taken off: that would move the intercept alone, which
    has no penalty, and fill every slot that is 0.  Most slots of a person are 0;
    the assembler keeps such vectors sparse, which saves the fits work.
    """
    x = vector_to_array(F.col("features"))
    stats = p.train.select(x.alias("x")).agg(*[F.stddev_samp(F.col("x")[i]) for i in range(p.layout.size)]).first()
    scale = ElementwiseProduct(scalingVec=Vectors.dense([1.0 / s if s else 0.0 for s in stats]), inputCol="raw", outputCol="slots")
    hint = VectorSizeHint(inputCol="slots", size=p.layout.size, handleInvalid="optimistic")
    sparse = VectorAssembler(inputCols=["slots"], outputCol="features", handleInvalid="keep")

    def scaled(df):
        rows = scale.transform(df.select("person_id", "label", F.col("features").alias("raw")))
        return sparse.transform(hint.transform(rows)).drop("raw", "slots")

    return scaled(p.train), scaled(p.test)


def census_regularization_search(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 11,
                                 cs=(0.001, 0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """Cross-validated choice of C for an L2 penalty (1/C) on the summed log-loss."""
    p = prepared(spark, data_dir)
    tr, te = standardised(p)
    tr = tr.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), F.col("person_id")), F.lit(folds)).cast("int"))
    path = work_dir(spark, "census-std")
    tr.write.mode("overwrite").parquet(path)
    tr = spark.read.parquet(path)

    def fit(rows: DataFrame, c: float, n: int):
        return LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                                  maxIter=100, featuresCol="features", labelCol="label").fit(rows)

    def acc(model, rows):
        scored = model.transform(rows)
        prob = positive_probability(scored)
        return scored.agg(F.avg(F.when(F.when(prob >= 0.5, 1.0).otherwise(0.0) == F.col("label"), 1.0)
                                .otherwise(0.0))).first()[0]

    fold_sizes = {r["fold"]: r["n"] for r in tr.groupBy("fold").agg(F.count("*").alias("n")).collect()}
    total = sum(fold_sizes.values())
    results = []
    for c in cs:
        scores = []
        for k in range(folds):
            fit_rows = tr.filter(F.col("fold") != k)
            model = fit(fit_rows, c, total - fold_sizes.get(k, 0))
            scores.append(acc(model, tr.filter(F.col("fold") == k)))
        results.append((c, float(np.mean(scores))))
    best_c = sorted(results, key=lambda r: (-r[1], r[0]))[0][0]
    test_acc = acc(fit(tr, best_c, total), te)
    rows = [(c, a, c == best_c, float(test_acc) if c == best_c else None) for c, a in results]
    return spark.createDataFrame(rows, "c double, cv_accuracy double, is_best boolean, test_accuracy double")


def census_partial_dependence(spark: SparkSession, data_dir: str, points: int = 20) -> DataFrame:
    p = prepared(spark, data_dir)
    model = _boosted(p)
    s = p.train.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).first()
    grid = [s["lo"] + (s["hi"] - s["lo"]) * i / (points - 1) for i in range(points)]
    age_slot = p.layout.size - len(NUMERIC) + NUMERIC.index("age")
    arr = vector_to_array(F.col("features"))
    k = p.layout.size
    rows = p.test.select(arr.alias("x")).withColumn("grid_age", F.explode(F.array(*[F.lit(float(g)) for g in grid])))
    swapped = rows.select("grid_age", array_to_vector(F.array(*[
        F.col("grid_age") if i == age_slot else F.col("x")[i] for i in range(k)])).alias("features"))
    scored = model.transform(swapped)
    return scored.groupBy(F.col("grid_age").alias("age")).agg(
        F.avg(positive_probability(scored)).alias("mean_probability"))


def census_tree_leaf_profile(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    p = prepared(spark, data_dir)
    model = DecisionTreeClassifier(maxDepth=3, seed=seed, featuresCol="features", labelCol="label",
                                   leafCol="leaf").fit(p.train)
    leaves = model.transform(p.train)
    return (leaves.groupBy(F.col("leaf").cast("int").cast("string").alias("leaf"))
            .agg(F.count("*").alias("rows"), F.sum("label").cast("bigint").alias("positives"))
            .withColumn("positive_share", F.col("positives") / F.col("rows")))


def census_score_grid(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    c = with_split(census(spark, data_dir)).filter("is_train")
    feats = c.select(array_to_vector(F.array(F.col("age"), F.col("hours_per_week"))).alias("features"), "label")
    model = LogisticRegression(featuresCol="features", labelCol="label").fit(feats)
    s = c.agg(F.min("age").alias("a0"), F.max("age").alias("a1"),
              F.min("hours_per_week").alias("h0"), F.max("hours_per_week").alias("h1")).first()
    g = spark.range(points * points)
    i, j = F.floor(F.col("id") / points), F.col("id") % points
    age = F.lit(s["a0"]) + (F.lit(s["a1"]) - F.lit(s["a0"])) * i / (points - 1)
    hours = F.lit(s["h0"]) + (F.lit(s["h1"]) - F.lit(s["h0"])) * j / (points - 1)
    grid = g.select(age.alias("age"), hours.alias("hours_per_week"))
    grid = grid.withColumn("features", array_to_vector(F.array("age", "hours_per_week")))
    scored = model.transform(grid)
    return scored.select("age", "hours_per_week", positive_probability(scored).alias("probability"))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return sample_exact(read_census(spark, data_dir), n, seed)


# Reference SQL (DuckDB).
CLEAN_CENSUS_SQL = """
SELECT person_id, age,
  """ + ",\n  ".join(
    f"CASE WHEN trim({c}) = '?' THEN NULL ELSE trim({c}) END AS {c}" if c in CATEGORICAL else c
    for c in ["workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
              "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week",
              "native_country"]) + """,
  regexp_replace(trim(income), '\\.$', '') AS income,
  CASE WHEN regexp_replace(trim(income), '\\.$', '') = '>50K' THEN 1.0 ELSE 0.0 END AS label
FROM census_people
"""

MARITAL_RATES_SQL = f"""
WITH c AS ({CLEAN_CENSUS_SQL})
SELECT occupation, COUNT(*) AS n,
  round(AVG(CASE WHEN starts_with(marital_status, 'Married-') THEN 1.0 ELSE 0.0 END), 2) AS married_rate,
  round(AVG(CASE WHEN contains(lower(marital_status), 'widow') THEN 1.0 ELSE 0.0 END), 2) AS widow_rate,
  round(AVG(CASE WHEN marital_status = 'Divorced' THEN 1.0 ELSE 0.0 END), 2) AS divorce_rate,
  round(AVG(CASE WHEN marital_status = 'Separated' THEN 1.0 ELSE 0.0 END), 2) AS separated_rate,
  round(AVG(CASE WHEN marital_status = 'Never-married' THEN 1.0 ELSE 0.0 END), 2) AS bachelor_rate
FROM c GROUP BY occupation
"""

GROUP_RATES_SQL = f"""
WITH c AS ({CLEAN_CENSUS_SQL}),
g AS (
  SELECT 'bachelor_by_education' AS measure, education AS group_value, COUNT(*) AS n,
         round(AVG(CASE WHEN marital_status = 'Never-married' THEN 1.0 ELSE 0.0 END), 2) AS rate FROM c GROUP BY 2
  UNION ALL
  SELECT 'divorced_by_occupation', occupation, COUNT(*),
         round(AVG(CASE WHEN marital_status = 'Divorced' THEN 1.0 ELSE 0.0 END), 2) FROM c GROUP BY 2
  UNION ALL
  SELECT 'high_income_by_occupation', occupation, COUNT(*),
         AVG(CASE WHEN income = '>50K' THEN 1.0 ELSE 0.0 END) FROM c GROUP BY 2
)
SELECT measure, group_value, n, rate,
       CAST(ROW_NUMBER() OVER (PARTITION BY measure ORDER BY rate DESC, group_value ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

POPULATION_ESTIMATES_SQL = f"""
SELECT concat_ws(',', CASE WHEN GROUPING(education) = 0 THEN 'education' END, CASE WHEN GROUPING(occupation) = 0 THEN 'occupation' END,
                 CASE WHEN GROUPING(sex) = 0 THEN 'sex' END) AS grouped_by,
       education, occupation, sex, COUNT(*) AS people, SUM(fnlwgt) AS population, SUM(fnlwgt * label) / NULLIF(SUM(fnlwgt), 0) AS high_income_share
FROM (SELECT DISTINCT ON (person_id) * FROM ({CLEAN_CENSUS_SQL})) GROUP BY CUBE (education, occupation, sex)
"""
