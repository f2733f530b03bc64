"""The language of a text from its words and from what surrounds it.

Four pieces of evidence are combined by Bayes' rule: the likelihood of the text's character
triples in each language, the language that the markup declares, the suffix of the address,
and the host. Host and suffix priors are counted over the whole corpus and smoothed towards
each other: a host with few pages follows its suffix, and a rare suffix follows the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.llm.storage import stored

BUCKETS = 1 << 16
SLICE_BYTES = 1 << 20
EFFECTIVE_TRIPLES = 60.0
"""Neighbouring triples overlap, so a long text counts as this many independent ones at most."""


def _triples(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each triple of bytes, letters in lower case, and the text it is from."""
    raw = [b" " + (t or "").lower().encode() + b" " for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint32)
    letter = (data >= 0x80) | (data >= 0x61) & (data <= 0x7A)
    data = np.where(letter, data, 0x20)
    bucket = (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA77) ^ data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    owner = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
    inside = (owner[:-2] == owner[2:]) & letter[1:-1]
    return bucket[inside], owner[:-2][inside]


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_BYTES or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


def fit_text_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Log-likelihoods of character triples per language, counted over all labelled texts.

    `labelled` has text and lang; rows without either are skipped. A last row of the result
    holds the even distribution, which texts in none of the languages fit better.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            for start, end in _slices(texts):
                bucket, owner = _triples(texts[start:end])
                codes = np.array(langs[start:end], object)[owner]
                for lang in set(langs[start:end]):
                    totals[lang] = totals.get(lang, 0) + np.bincount(bucket[codes == lang], minlength=BUCKETS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], names=["lang", "bucket", "n"]
            )

    rows = labelled.select(F.lower("lang").alias("lang"), "text").where("lang is not null and text is not null and lang != ''")
    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n"))
    found = counts.collect()  # at most BUCKETS numbers per language
    langs = sorted({r[0] for r in found})
    table = np.full((len(langs) + 1, BUCKETS), 0.1)
    for lang, bucket, n in found:
        table[langs.index(lang), bucket] += n
    table = np.log(table / table.sum(axis=1, keepdims=True))
    table[-1] = -np.log(BUCKETS)
    return langs, table.astype(np.float32)


def text_scores(docs: DataFrame, model: tuple[list[str], np.ndarray], keep: list[str]) -> DataFrame:
    """Columns `keep` with `scores`, the text's log-likelihood per language and, last, of noise."""
    shared = docs.sparkSession.sparkContext.broadcast(model[1])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            texts, parts = batch.column(batch.num_columns - 1).to_pylist(), []
            for start, end in _slices(texts):
                bucket, owner = _triples(texts[start:end])
                sums = np.stack([np.bincount(owner, row[bucket], end - start) for row in table], axis=1)
                n = np.bincount(owner, minlength=end - start)[:, None]
                parts.append(sums / np.maximum(n, 1) * np.minimum(n, EFFECTIVE_TRIPLES))
            if parts:
                scores = np.concatenate(parts)
                offsets = np.arange(len(texts) + 1, dtype=np.int32) * scores.shape[1]
                lists = pa.ListArray.from_arrays(offsets, scores.astype(np.float64).ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*keep, "scores"])

    frame = docs.select(*keep, "text")
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields[:-1])
    return frame.mapInArrow(score, f"{shape}, scores array<double>")


def identify(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    declared: Column | None = None,
    host: Column | None = None,
    suffix: Column | None = None,
    strength: float = 20.0,
) -> DataFrame:
    """The most probable language of every document: (doc_id, language, probability, accepted).

    `docs` has doc_id and text. `declared`, `host` and `suffix` are columns of `docs`, by
    default `lang`, `source` and what follows the last point of the host. The text model is
    fitted on `labelled`, by default `docs` with the declared languages. `strength` is the
    number of pages that a parent's prior is worth.

    Noise, evenly drawn characters, is one more class. Beforehand it is as likely as a language that
    fills its host, and it says nothing about the declared language. A document is accepted if all
    evidence together favours a language. Null and empty texts, and those without letters, have
    language null and are not accepted. Rows keep their repeats; a missing piece of evidence is left out.
    """
    none = F.lit(None).cast("string")
    declared = F.col("lang") if declared is None else declared
    host = F.col("source") if host is None else host
    suffix = F.when(host.contains("."), F.substring_index(host, ".", -1)) if suffix is None else suffix
    frame = docs.select(
        "doc_id", F.lower(declared).alias("declared"), F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(suffix, none, F.lit("")).alias("suffix"), "text",
    )
    model = fit_text_model(labelled if labelled is not None else frame.withColumnRenamed("declared", "lang"))
    langs = model[0]
    if not langs:
        return docs.select("doc_id", none.alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    scored = text_scores(frame, model, ["doc_id", "declared", "host", "suffix"])
    best = F.array_position(F.slice("scores", 1, len(langs)), F.array_max(F.slice("scores", 1, len(langs)))).cast("int")
    scored = stored(
        scored.withColumn("like_a_language", F.array_max(F.slice("scores", 1, len(langs))) > F.element_at("scores", -1)).withColumn("guess", best),
        "language-scores",
    )
    counts = stored(
        scored.where("like_a_language").groupBy("host", "suffix", "declared").agg(
            *(F.count(F.when(F.col("guess") == i + 1, 1)).alias(f"n{i}") for i in range(len(langs)))
        ),
        "language-counts",
    )
    tally = lambda frame: frame.agg(*(F.sum(f"n{i}").cast("double").alias(f"n{i}") for i in range(len(langs))))
    numbers = F.array(*(F.col(f"n{i}") for i in range(len(langs))))

    def smoothed(own: Column, parent: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, parent, lambda n, p: (n + strength * p) / (total + strength))

    even = F.array(*[F.lit(1.0 / len(langs))] * len(langs))
    corpus = tally(counts.groupBy()).select(smoothed(F.transform(numbers, lambda n: F.coalesce(n, F.lit(0.0))), even).alias("corpus"))
    whole = F.array(*(F.lit(float(x)) for x in corpus.first()[0]))
    suffixes = tally(counts.groupBy("suffix")).select("suffix", smoothed(numbers, whole).alias("above"))
    hosts = stored(
        tally(counts.groupBy("host", "suffix")).select("host", "suffix", numbers.alias("own")).join(suffixes, "suffix")
        .select("host", "suffix", smoothed(F.col("own"), F.col("above")).alias("prior")),
        "host-priors",
    )
    # How often a declaration is seen for each language, given the text's own verdict.
    said = {r["declared"]: r for r in tally(counts.where(F.col("declared").isin(langs)).groupBy("declared")).collect()}
    sums = [sum(r[f"n{i}"] for r in said.values()) for i in range(len(langs))]
    chances = F.create_map(*(
        x for lang, r in said.items()
        for x in (F.lit(lang), F.array(*(F.lit((r[f"n{i}"] + 1.0) / (sums[i] + len(langs))) for i in range(len(langs)))))
    )) if said else F.lit(None).cast("map<string,array<double>>")
    flat = F.array(*[F.lit(1.0)] * len(langs))
    fused = F.zip_with(
        F.zip_with(F.slice("scores", 1, len(langs)), F.coalesce("prior", F.lit(whole)), lambda s, p: s + F.log(p)),
        F.coalesce(chances[F.coalesce("declared", F.lit(""))], flat), lambda s, c: s + F.log(c),
    )
    declared_by_noise = F.when(F.col("declared").isin(langs), F.log(F.lit(1.0 / len(langs)))).otherwise(0.0)
    posterior = scored.join(hosts, ["host", "suffix"], "left").select(
        "doc_id", fused.alias("logs"), (F.element_at("scores", -1) + declared_by_noise).alias("noise"),
        (F.element_at("scores", -1) < 0).alias("readable"),
    )
    top = F.array_max("logs")
    posterior = posterior.withColumn("accepted", F.col("readable") & (top > F.col("noise")))
    share = 1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    names = F.array(*(F.lit(x) for x in langs))
    return posterior.select(
        "doc_id",
        F.when(F.col("accepted"), F.get(names, F.array_position("logs", top).cast("int") - 1)).alias("language"),
        F.when(F.col("accepted"), share).otherwise(0.0).alias("probability"),
        "accepted",
    )
