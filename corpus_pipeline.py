"""From raw documents to packed training sequences: filter, keep known languages, remove repetition, pack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.language import keep_identified
from wattline.llm.line_chunks import remove_shared_chunks
from wattline.llm.minhash import keep_one_of_each
from wattline.llm.packing import pack_documents
from wattline.llm.quality import keep_good
from wattline.plans.storage import run_dir


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages."""
    return keep_identified(docs)


def shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; ``n_chars`` follows the text."""
    found = remove_shared_chunks(docs).select("row.*")
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("language", language),
    ("shared_passages", shared_passages),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus/{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
