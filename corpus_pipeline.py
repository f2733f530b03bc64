"""From raw documents to token ids for training a language model.

Five stages, each over all that the one before it kept: drop what is in no language, keep
one of each group of near-duplicates, drop documents with benchmark passages, mask personal
data, and encode. Rows are judged one by one: what happens to a document never depends on its id. Each stage's result is written as Parquet and read back, so that a lost
executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm import decontaminate, language, pieces, pii, simhash
from erpflow.llm.storage import stored

ROW = "pipeline_row"

def _numbered(docs: DataFrame, stage: str) -> DataFrame:
    """The documents with a number of their own each, as ids can be missing or repeated."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), f"{stage}-input")


def _by_number(numbered: DataFrame) -> DataFrame:
    """The documents under their numbers instead of their ids."""
    return numbered.withColumn("doc_id", F.col(ROW)).drop(ROW)


def _without(numbered: DataFrame, rejected: DataFrame, stage: str) -> DataFrame:
    """The documents whose number is not among the doc_ids of `rejected`, of which there are far fewer."""
    rows = stored(rejected.select(F.col("doc_id").alias(ROW)), f"{stage}-rejected")
    return numbered.join(rows, ROW, "left_anti").drop(ROW)


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the corpus's languages, empty ones included."""
    numbered = _numbered(docs, "language")
    return _without(numbered, language.identify(_by_number(numbered)).where(~F.col("accepted")), "language")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    numbered = _numbered(docs, "duplicates")
    groups = simhash.near_duplicate_groups(_by_number(numbered), shingle_words=3, max_distance=3)
    return _without(numbered, groups.where("doc_id != component_id"), "duplicates")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    numbered, items = _numbered(docs, "benchmark"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.contamination(_by_number(numbered), items, window_words=10)
    return _without(numbered, found.where("n_hit > 0"), "benchmark")


def personal_data_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    masked = pii.redact(docs, pii.fit_span_model(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's piece ids, the bytes they stand for, and the text decoded from them."""
    return pieces.encode(docs, pieces.read_model()).withColumnRenamed("decoded", "text")


STAGES = [
    ("language", in_a_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmark_text),
    ("personal data", personal_data_masked),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
