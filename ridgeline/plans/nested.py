"""Nested order documents: build, store as JSON, read back with a declared schema,
flatten, and repair blank names from the names used elsewhere for the same code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.session import work_dir
from ridgeline.sources.tables import load

DOCUMENT_SCHEMA = ("order_id string, order_date date, city string, "
                   "lines array<struct<row_id: bigint, code: string, name: string, sales: double>>")


def build_documents(lines: DataFrame, code_col: str, name_col: str) -> DataFrame:
    """One document per order (and parent fields) with its lines as an array of structs.

    Lines of one order share date and city; a line whose city is missing goes
    to its own document so that flattening gives every line back unchanged.
    """
    item = F.struct(F.col("row_id").alias("row_id"), F.col(code_col).alias("code"),
                    F.col(name_col).alias("name"), F.col("sales").alias("sales"))
    return lines.groupBy("order_id", "order_date", "city").agg(F.array_sort(F.collect_list(item)).alias("lines"))


def store_documents(docs: DataFrame, path: str) -> DataFrame:
    docs.write.mode("overwrite").json(path)
    return docs.sparkSession.read.schema(DOCUMENT_SCHEMA).json(path)


def flatten(docs: DataFrame) -> DataFrame:
    return docs.select("order_id", "order_date", "city", F.inline("lines")).select(
        "order_id", "order_date", "city", "row_id", "code", "name", "sales")


def nested_order_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load(spark, data_dir, "store_orders").dropDuplicates(["row_id"])
    docs = store_documents(build_documents(lines, "sub_category", "product_name"), work_dir(spark, "orders-json"))
    return flatten(docs)


def repair_names(docs: DataFrame) -> DataFrame:
    """Per code: the smallest non-blank name seen for it, its line count and its frequency rank."""
    flat = flatten(docs)
    lookup = (flat.filter(F.col("name").isNotNull() & (F.trim("name") != ""))
              .groupBy("code").agg(F.min("name").alias("name")))
    counts = flat.groupBy("code").agg(F.count("*").alias("lines"))
    w = Window.orderBy(F.col("lines").desc(), F.col("code").asc())
    return (counts.join(lookup, "code", "left").withColumn("rank", F.row_number().over(w).cast("int"))
            .select("code", "name", "lines", "rank"))


FLATTEN_SQL = """
SELECT order_id, order_date, city, row_id, sub_category AS code, product_name AS name, sales
FROM (SELECT DISTINCT * FROM store_orders)
"""
