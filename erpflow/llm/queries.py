"""The corpus operations applied to the tables of a source folder.

Each function takes (SparkSession, folder of Parquet tables) and covers whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm import (
    decontaminate,
    hamming_index,
    language,
    packing,
    pieces,
    pii,
    repeated_text,
    simhash,
    token_store,
    url_filter,
    words,
)
from erpflow.sources.sinks import run_folder

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
# Sites that publish adverts, gambling, adult pages or generated spam.
BLOCKED_SITES = ("ads-track", "free-bets", "cheap-pills", "spam-farm", "casino-win", "adult-x")
BLOCKED_HOSTS = [f"{site}.example.{suffix}" for site in BLOCKED_SITES for suffix in ("com", "net", "org")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    digits = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document, with a digest of the strictly matched ones."""
    docs = table(spark, folder, "documents")
    found = pii.personal_data(docs, pii.fit_span_model(docs))

    def labels(spans: str, kind: str | None = None) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind) if kind else s["kind"], s["start"], s["end"]))

    strict = F.concat(*(labels(kind, kind) for kind in pii.KINDS))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(F.array_join(strict, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(labels("spans"), ",").alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES, BLOCKED_HOSTS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and whether it is written in one at all."""
    return language.identify(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without 100-byte strings that occurred earlier."""
    kept = repeated_text.without_repeats(table(spark, folder, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return kept.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and how many items come near."""
    docs, items = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    found = decontaminate.contamination(docs, items, window_words=10, slack=3)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector."""
    return hamming_index.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in the token store, read back from its files."""
    path = run_folder(spark, "tokens")
    token_store.write_tokens(table(spark, folder, "documents"), path, words.read_tokenizer())
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    return pieces.encode(table(spark, folder, "documents"), pieces.read_model()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    pieces_of_docs = packing.cut_documents(table(spark, folder, "documents"), words.read_tokenizer("word_bpe_49k.json"), end_id=1)
    slim = pieces_of_docs.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(slim, capacity=4096)
