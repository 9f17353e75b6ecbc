"""Turn a folder of raw documents into packed training windows.

Each stage reads what the one before it kept, written as Parquet under the shared folder:
low-quality documents go, one document of each near-duplicate group stays, personal data is
masked, sources are mixed to their target weights, and the result is packed into windows.
Every row is a document of its own, also one without an id or with another's id: the first stage
numbers the rows, and the others go by that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.deduplication import near_duplicates
from pricefold.llm.mixing import mix_sources, mixed_documents
from pricefold.llm.packing import pack
from pricefold.llm.personal_data import masked, personal_data
from pricefold.llm.quality import fit_on_labels, judge
from pricefold.session import new_table_path
from pricefold.sources.store import write_new

# A near-duplicate shares at least this percentage of its runs of five words.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
ROW = "row_id"


def by_row(docs: DataFrame) -> DataFrame:
    """The documents with their row number for an id."""
    return docs.drop("doc_id").withColumnRenamed(ROW, "doc_id")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Number the rows and drop documents that the quality rules reject."""
    model = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows = write_new(docs.withColumn(ROW, F.monotonically_increasing_id()), new_table_path(spark, "numbered_documents"))
    good = judge(by_row(rows), model).filter("kept").select(F.col("doc_id").alias(ROW))
    return rows.join(good, ROW, "left_semi").select(rows.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id; those without one come last."""
    groups = near_duplicates(by_row(docs), SHINGLE_WORDS, SIMILAR_PERCENT).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = docs.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    kept = first.select(f"first.{ROW}").hint("shuffle_hash")  # the ids are hashed, so that texts are not sorted
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = personal_data(by_row(docs)).filter("size(spans) > 0").select(F.col("doc_id").alias(ROW), F.col("spans").alias("_spans"))
    rows = docs.join(found, ROW, "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("_spans")))
    rows = rows.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that the sources reach their target weights."""
    return mixed_documents(docs, mix_sources(docs, key=ROW), key=ROW)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack what is left into training windows."""
    return pack(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_new(stage(spark, docs, folder), new_table_path(spark, name.replace(" ", "_")))
    return docs
