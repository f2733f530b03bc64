"""Finding benchmark passages in training documents with a positional index.

The words of the passages are stored with their positions in the documents.
A passage is looked up by its two rarest words in the corpus: their lists of positions, moved
by the words' distance in the passage, are intersected, and only where both stand in place
are the other words compared. The documents are read twice, however many passages there are. Everything is a DataFrame expression, so it runs inside the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
END_MARK = ""
"""Posted after the last word of each document; no word is empty."""
PART_WORDS = 100_000
"""Candidates of a long document are compared in parts of so many words, to bound a row's size."""


def words(text: Column) -> Column:
    """Words of a text: runs of digits, ASCII letters in lower case and non-ASCII characters."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), WORD_GAPS), lambda w: w != "")


def passages(items: DataFrame, window_words: int = 10) -> DataFrame:
    """(item_id, window): every run of `window_words` consecutive words of each item.

    An item with fewer words gives one shorter window; one without words gives none.
    """
    size = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(size - window_words + 1, F.lit(1)))
    return (
        items.select("item_id", words(F.col("text")).alias("words"))
        .where(size > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), window_words).alias("window"))
        .distinct()
    )


class PhraseIndex(NamedTuple):
    """Windows with their two rarest terms, and where those terms stand in the documents.

    A term is a digest of a word. Two words with one digest only cause more places to be compared.
    """

    windows: DataFrame
    """(item_id, window, first, second, offset, gap): `second` stands `gap` words after `first`,
    which stands `offset` words into the window."""
    postings: DataFrame
    """(term, doc_id, position), position from 0."""
    lengths: DataFrame
    """(doc_id, n_words), a row for each row of the documents."""


def index_phrases(docs: DataFrame, windows: DataFrame) -> PhraseIndex:
    """Post the terms of the windows in one pass over the documents.

    An end mark after each document's last word is posted too, so its place is the number of
    words. Windows with a word that no document has are left out. The terms are broadcast
    only as long as Spark finds their stored table small enough.
    """
    terms = stored(
        windows.withColumn("number", F.monotonically_increasing_id())
        .select("number", "item_id", "window", F.posexplode("window").alias("offset", "word"))
        .withColumn("term", F.xxhash64("word")),
        "window-terms",
    )
    end = F.xxhash64(F.lit(END_MARK))
    vocabulary = stored(terms.select("term").union(docs.sparkSession.range(1).select(end)).distinct(), "vocabulary")
    marked = F.array_append(words(F.col("text")), END_MARK)
    places = docs.select("doc_id", F.posexplode_outer(marked).alias("position", "word"))
    postings = stored(
        places.select(F.xxhash64("word").alias("term"), "doc_id", "position").join(vocabulary, "term", "left_semi"),
        "postings",
    )
    ranked = (
        terms.join(postings.groupBy("term").count(), "term")
        .groupBy("number", "item_id", "window")
        .agg(F.array_sort(F.collect_list(F.struct("count", "offset", "term"))).alias("terms"))
        .where(F.size("terms") == F.size("window"))
    )
    first, second = F.col("terms")[0], F.col("terms")[F.least(F.size("terms"), F.lit(2)) - 1]
    rarest = stored(
        ranked.select(
            "item_id", "window", first["term"].alias("first"), second["term"].alias("second"),
            first["offset"].alias("offset"), (second["offset"] - first["offset"]).alias("gap"),
        ),
        "rarest-terms",
    )
    looked_up = stored(rarest.select(F.explode(F.array("first", "second")).alias("term")).distinct(), "looked-up-terms")
    lengths = postings.where(F.col("term") == end).select("doc_id", F.col("position").cast("long").alias("n_words"))
    return PhraseIndex(rarest, stored(postings.join(looked_up, "term", "left_semi"), "rare-postings"), lengths)


def phrase_matches(docs: DataFrame, index: PhraseIndex, slack: int = 0) -> DataFrame:
    """Which windows of the index occur: (doc_id, item_id, length, starts), starts from 0.

    `starts` are the places where the window's words follow each other exactly. With `slack`,
    there are also rows without any, for documents in which a stretch of the window's length
    plus `slack` words holds all the window's words in any order. Only documents where a window's
    two rarest words stand close enough are read again, to compare the other words.
    """
    reach = "stretch" if slack else "gap"
    windows = index.windows.withColumn("stretch", F.size("window") + slack).withColumn("pair", F.xxhash64("first", "second", reach))
    pairs = windows.select("pair", "first", "second", F.col(reach).alias("reach")).distinct()

    def places(term: str, place: Column) -> DataFrame:
        return index.postings.join(pairs, F.col("term") == F.col(term)).select("pair", "doc_id", place.alias("place"))

    if slack:  # the first word stands in a cell of a stretch's length, the second there or in the next ones
        cell = F.floor(F.col("position") / F.col("reach")).cast("int")
        both = places("first", cell).intersect(places("second", F.explode(F.array(cell - 1, cell, cell + 1))))
        low, high = (F.col("place") - 1) * F.col("stretch") + 1, (F.col("place") + 1) * F.col("stretch") - 1
    else:
        both = places("first", F.col("position")).intersect(places("second", F.col("position") - F.col("reach")))
        low = high = F.col("place") - F.col("offset")
    phrase = F.struct(F.greatest(low, F.lit(0)).alias("low"), high.alias("high"), "stretch", "item_id", "window")
    candidates = stored(
        both.join(windows, "pair")
        .where(high >= 0)
        .groupBy("doc_id", F.floor(high / PART_WORDS).alias("part"))
        .agg(F.collect_set(phrase).alias("phrases")),
        "phrase-candidates",
    )
    # The ids alone are small enough to broadcast for longer than the phrases, so that only texts with candidates are shuffled.
    ids = stored(candidates.select("doc_id").distinct(), "candidate-documents")
    compared = (
        docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").join(candidates, "doc_id")
        .select("doc_id", words(F.col("text")).alias("words"), "phrases")
        .select("doc_id", "words", F.explode("phrases").alias("phrase"))
        .select("doc_id", "words", "phrase.*")
    )

    def holds(at: Column, size: Column) -> Column:
        return F.size(F.array_except("window", F.slice("words", at + 1, size))) == 0

    length, tries = F.size("window"), F.sequence("low", "high")
    starts = F.filter(tries, lambda at: F.slice("words", at + 1, length) == F.col("window"))
    near = F.exists(tries, lambda at: holds(at, F.col("stretch"))) if slack else F.lit(False)
    return (
        compared.where(holds(F.col("low"), F.col("high") - F.col("low") + F.col("stretch")))
        .select("doc_id", "item_id", length.alias("length"), starts.alias("starts"), near.alias("near"))
        .where((F.size("starts") > 0) | F.col("near"))
        .drop("near")
    )


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10, slack: int = 0) -> DataFrame:
    """How much of each document stands in a benchmark item.

    Returns (doc_id, n_words, n_hit, item_ids) for every document: its words, those inside
    any occurrence of an item's window, and the items that occur, as sorted strings. With
    `slack`, near_item_ids also names the items of which a window's words stand together in
    any order, with up to so many words between them. Null and empty texts have no words. Rows
    that share a doc_id share the matches of all of them; a null doc_id has none. Without
    benchmark items nothing is hit.
    """
    index = index_phrases(docs, passages(items, window_words))
    matches = stored(phrase_matches(docs, index, slack), "phrase-matches")
    ids = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    exact = matches.select("doc_id", "item_id", "length", F.explode("starts").alias("start"))
    hits = exact.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("runs"), ids.alias("item_ids")
    )
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda so_far, run: F.struct(
            F.greatest(so_far["end"], run["start"] + run["length"]).alias("end"),
            (so_far["hit"] + F.greatest(run["start"] + run["length"] - F.greatest(so_far["end"], run["start"]), F.lit(0)))
            .cast("long").alias("hit"),
        ),
        lambda so_far: so_far["hit"],
    )
    hits = stored(hits.select("doc_id", covered.alias("n_hit"), "item_ids"), "contaminated")
    none, id_columns = F.array().cast("array<string>"), ["item_ids"]
    if slack:
        hits = matches.groupBy("doc_id").agg(ids.alias("near_item_ids")).join(hits, "doc_id", "left")
        id_columns = ["item_ids", "near_item_ids"]
    return index.lengths.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        *(F.coalesce(name, none).alias(name) for name in id_columns),
    )
