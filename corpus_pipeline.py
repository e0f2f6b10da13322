"""Clean a folder's documents and pack them for language-model training.

Each stage takes (spark, docs, root) and returns the documents that it keeps, with their
columns; the last returns the pieces of training sequences.  Stages are joined by Parquet
tables in the shared checkpoint folder, so a stage that loses executors never repeats the ones
before.  A new run starts afresh.
Text is judged as it is: null counts as empty, and columns that a stage doesn't name pass
through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import encoding, packing, quality, secrets, simhash, toxicity
from starmart.llm.jobs import BYTE_BPE, BYTE_BPE_END, table
from starmart.session import scratch_path

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.fit_toxicity(docs, table(spark, root, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules and the quality model."""
    model = quality.fit_quality(docs, table(spark, root, "labels"))
    return docs.where(quality.judge(F.col("text"), model)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates, whatever their ids.

    Rows are told apart by a number, and written with it, since numbers may change when rows
    are computed again.
    """
    number = "row_number" + "_" * sum(len(c) for c in docs.columns)  # longer than any name there is
    path = scratch_path(spark, "numbered")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = simhash.near_duplicates(numbered.select(F.col(number).alias("doc_id"), "text"), shingle=3, max_distance=2)
    copies = groups.where("component_id <> doc_id").select(F.col("doc_id").alias(number))
    return numbered.join(copies, number, "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by a placeholder and ``n_chars`` kept true."""
    text = secrets.redact(F.col("text"), secrets.find_secrets(F.col("text")))
    cleaned = docs.withColumn("text", text)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def pack_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of at most 1024 tokens, one row for each piece of a document."""
    ids = encoding.token_ids(F.col("text"), None, BYTE_BPE, BYTE_BPE_END)
    return packing.pack(docs.select("doc_id", ids.alias("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, from the documents below ``root`` to packed sequences."""
    docs, folder = table(spark, root, "documents"), scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
