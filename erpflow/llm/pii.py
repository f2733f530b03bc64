"""Personal data in texts: strict patterns plus boosted trees over looser candidates.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Looser patterns propose further, overlapping spans: whole runs of digits and separators,
and the cards, phone numbers and single numbers inside them, as items that stand side by
side form one run. Gradient-boosted trees, trained on which proposals the strict patterns
confirm, score each one from its format and the words before it, and those above a
calibrated threshold are added. The trees are applied as SQL expressions, so a table is
scanned once, inside the JVM and without a shuffle.

A text is first cut into pieces at characters that stand in no pattern, so no span crosses a cut.
Spans are then only compared within their piece, and a long text takes as much time as many short
ones. Only a run of digits, letters and separators that is itself very long stays in one piece.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts where its run of characters starts or where the last match ended.
# Other starts inside the run could only fail again; trying them would take quadratic time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)",
    "ip": r"(?:\G|(?<![0-9]))([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)",
    "card": r"([0-9](?:[\x20-]?[0-9]){12,}+)",
    "phone": r"(\+[0-9][\x20().0-9-]+[0-9])",
}
PIECE = r"(?s).{1500,}?[^A-Za-z0-9._%+@()\[\]\x20-]|.+"
SPANS = "array<struct<start:int,end:int,value:string>>"
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
LOOSE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))"
    r"([A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)++)",
    "number": r"([+(]?[0-9][\x20().0-9-]{5,}[0-9])",
}
# A number in a run and, not consumed, those after it. No card or phone number has more than 19 digits.
NUMBERS = r"(\+?[0-9]++)(?=((?:[\x20().-]*+[0-9]){0,18}(?![0-9])))"
NUMBERS_AHEAD = 19
# Inside a longer run, digits count as a card only if grouped as cards are printed.
PRINTED_CARD = (
    r"^(?:[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{3})?"
    r"|[0-9]{4}([\x20-])[0-9]{6}\2[0-9]{4,5}|[0-9]{4}([\x20-])[0-9]{3}\3[0-9]{3}\3[0-9]{3}|[0-9]{6}[\x20-][0-9]{13})$"
)
CONTEXT = r"(?i)\b(?:tel|phone|mobile|call|fax|e-?mail|contact|card|visa|address|ip|host)\b"
FEATURES = ("digits", "characters", "plus", "brackets", "dots", "dashes", "spaces", "ats", "octets", "checksum", "context", "joined", "continued")
CONTEXT_CHARS = 24


def _spans(text: Column, pattern: str, ahead: bool = False) -> Column:
    """Array of (start, end, value): successive matches of group 2, in code points.

    With `ahead`, a value goes on with group 3, which the next match may start in.
    """
    whole = r"(?s)\G(.*?)" + pattern
    gaps, values = F.regexp_extract_all(text, F.lit(whole), F.lit(1)), F.regexp_extract_all(text, F.lit(whole), F.lit(2))
    further = [F.regexp_extract_all(text, F.lit(whole), F.lit(3)).alias("2")] if ahead else []
    empty = F.array().cast(SPANS)

    def add(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + F.length(match["0"])
        value = F.concat(match["1"], match["2"]) if ahead else match["1"]
        span = F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))
        return F.struct((start + F.length(match["1"])).alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    return F.aggregate(
        F.arrays_zip(gaps.alias("0"), values.alias("1"), *further),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        add,
        lambda so_far: so_far["spans"],
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _octets(value: Column) -> Column:
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _valid(kind: str, value: Column) -> Column:
    """The test that a strict match must pass."""
    digits = _digits(value)
    if kind == "ip":
        return _octets(value)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    """Array of (start, end, value) that the strict pattern of `kind` finds and confirms."""
    found = F.filter(_spans(text, STRICT[kind]), lambda s: _valid(kind, s["value"]))
    present = F.contains(text, F.lit(NEEDS[kind])) if NEEDS[kind] else text.rlike("[0-9]")
    return F.when(present, found).otherwise(F.array().cast(SPANS))


def _inner_spans(run: Column) -> Column:
    """Array of (start, end, value, proper): overlapping spans inside a run of digits and separators.

    `proper` ones have the format of a card or phone number; the others are single numbers.
    """

    def from_number(first: Column) -> Column:
        def up_to(last: Column) -> Column:
            value = F.substring(first["value"], F.lit(1), last["end"])
            phone = value.startswith("+")
            start = run["start"] + first["start"]
            return F.struct(
                start.alias("start"), (start + last["end"]).alias("end"), value.alias("value"),
                F.when(phone, _valid("phone", value)).otherwise(value.rlike(PRINTED_CARD) & _valid("card", value)).alias("proper"),
            )

        single = lambda s: ~s["value"].rlike("[^+0-9]") & (F.length(s["value"]) >= 7)
        return F.filter(F.transform(_spans(first["value"], "([0-9]++)"), up_to), lambda s: s["proper"] | single(s))

    return F.flatten(F.transform(_spans(run["value"], NUMBERS, ahead=True), from_number))


def _extended(piece: Column, fields: list[str], more: dict[str, Column]) -> Column:
    return F.struct(*(piece[f].alias(f) for f in fields), *(value.alias(name) for name, value in more.items()))


def _pieces(text: Column) -> Column:
    """The text cut into pieces: (offset, text, lead), `lead` being the characters before a piece, for context."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast("array<struct<offset:int,text:string,lead:string>>").alias("pieces"))

    def add(so_far: Column, value: Column) -> Column:
        piece = F.struct(so_far["at"].alias("offset"), value.alias("text"), so_far["tail"].alias("lead"))
        return F.struct(
            (so_far["at"] + F.length(value)).alias("at"), F.right(value, F.lit(CONTEXT_CHARS)).alias("tail"),
            F.concat(so_far["pieces"], F.array(piece)).alias("pieces"),
        )

    return F.aggregate(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), start, add, lambda so_far: so_far["pieces"])


def with_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, row, pieces): each piece of text with its strict spans per kind and `candidates`.

    Candidates are the looser spans with their features. `row` holds the document's own columns.
    Positions count from the start of the piece.
    """
    frame = docs.select("doc_id", F.struct("*").alias("row"), _pieces(F.coalesce("text", F.lit(""))).alias("pieces"))
    fields = ["offset", "text", "lead"]
    stages = (
        lambda p: {kind: strict_spans(p["text"], kind) for kind in KINDS},
        lambda p: {f"loose_{name}": F.when(p["text"].rlike(r"[0-9]|@|[(\[]at[)\]]"), _spans(p["text"], LOOSE[name])).otherwise(F.array().cast(SPANS)) for name in LOOSE},
        lambda p: {"inner": F.flatten(F.transform(
            F.filter(p["loose_number"], lambda s: ~_confirmed(p, s) & s["value"].rlike(r"[0-9][^0-9]+[0-9]")), _inner_spans
        ))},
        lambda p: {"candidates": F.concat(
            F.transform(F.concat(*(p[f"loose_{name}"] for name in LOOSE)), lambda s: _features(p, s, False)),
            F.transform(p["inner"], lambda s: _features(p, s, True)),
        )},
    )
    for stage in stages:
        known, added = list(fields), []
        frame = frame.withColumn("pieces", F.transform("pieces", lambda p: _extended(p, known, added.append(stage(p)) or added[-1])))
        fields += added[-1]
    return frame


def _confirmed(piece: Column, span: Column) -> Column:
    same = lambda c: (c["start"] == span["start"]) & (c["end"] == span["end"])
    return F.exists(F.concat(*(piece[kind] for kind in KINDS)), same)


def _features(piece: Column, span: Column, inner: bool) -> Column:
    value, count = span["value"], lambda characters: F.length(F.regexp_replace(span["value"], f"[^{characters}]", ""))
    start = span["start"] + F.length(piece["lead"])
    before = F.substring(F.concat(piece["lead"], piece["text"]), F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS)))
    digits = _digits(value)
    numbers = {
        "digits": F.length(digits), "characters": F.length(value), "plus": count("+"), "brackets": count(r"()\[\]"),
        "dots": count("."), "dashes": count(r"\-"), "spaces": count(r"\x20"), "ats": count("@"),
        "octets": _octets(value), "checksum": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "context": before.rlike(CONTEXT), "joined": before.rlike(r"[\p{L}0-9_.=-]$"),
        "continued": F.substring(piece["text"], span["end"] + 1, F.lit(1)).rlike(r"[\p{L}0-9_=]"),
    }
    kind = (
        F.when(digits == "", "email").when(value.rlike(r"@|[(\[]at[)\]]"), "email").when(count(".") == 3, "ip")
        .when(F.lit(inner) & value.startswith("+"), "phone").when(F.length(digits) >= 13, "card").otherwise("phone")
    )
    overlaps = F.exists(F.concat(*(piece[kind] for kind in KINDS)), lambda c: (c["start"] < span["end"]) & (c["end"] > span["start"]))
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        F.lit(inner).alias("inner"), (span["proper"] if inner else F.lit(False)).alias("proper"),
        _confirmed(piece, span).alias("confirmed"), overlaps.alias("overlaps"),
        *(numbers[name].cast("double").alias(name) for name in FEATURES),
    )


def _side_by_side(spans: Column) -> Column:
    """Of overlapping spans inside runs, those that together cover the most digits without overlap."""
    shape = "struct<start:int,end:int,kind:string>"
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["end"].alias("end"), s["start"].alias("start"), s["kind"].alias("kind"), s["digits"].alias("digits")
    )))

    def add(best: Column, s: Column) -> Column:
        before = F.element_at(F.filter(best, lambda b: b["end"] <= s["start"]), -1)
        span = F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
        more = F.struct(s["end"].alias("end"), (before["digits"] + s["digits"]).alias("digits"), F.concat(before["spans"], F.array(span)).alias("spans"))
        # A span reaches back over fewer than NUMBERS_AHEAD ends of numbers, so older choices are settled.
        kept = F.slice(best, F.greatest(F.size(best) - NUMBERS_AHEAD, F.lit(1)), NUMBERS_AHEAD + 1)
        others = F.filter(kept, lambda b: b["end"] < s["end"])
        return F.when(more["digits"] > F.element_at(best, -1)["digits"], F.concat(others, F.array(more))).otherwise(best)

    start = F.struct(F.lit(0).alias("end"), F.lit(0.0).alias("digits"), F.array().cast(f"array<{shape}>").alias("spans"))
    return F.aggregate(ordered, F.array(start), add, lambda best: F.element_at(best, -1)["spans"])


class SpanModel:
    """Boosted trees over span features and the score from which a span counts."""

    def __init__(self, trees: list[tuple[float, str]], threshold: float):
        self.trees, self.threshold = trees, threshold

    def score(self, span: Column) -> Column:
        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + weight * _tree_expression(tree, span)
        return total


def fit_span_model(docs: DataFrame, precision: float = 0.99, trees: int = 8) -> SpanModel | None:
    """Train on the candidates of all documents.

    Candidates that overlap a strict span without being one are never added and so are left
    out, as are proper ones inside runs, which the strict patterns cannot judge. A quarter of the rest is held out; the threshold is the lowest score from which
    at least `precision` of these are confirmed. Candidates with equal features count as one
    row with their number as its weight, so far fewer rows are stored than there are candidates.
    Returns None if there are no candidates of either sort or no threshold reaches the precision.
    """
    held_out = F.pmod(F.xxhash64("doc_id", F.col("offset") + F.col("start"), F.col("offset") + F.col("end")), F.lit(4)) == 0
    # The outer form keeps Spark from finding the candidates twice, first to see if there are any.
    rows = stored(
        with_candidates(docs).select("doc_id", F.explode_outer("pieces").alias("piece"))
        .select("doc_id", F.col("piece.offset").alias("offset"), F.inline("piece.candidates")).where("confirmed or not (overlaps or proper)")
        .groupBy(*FEATURES, F.col("confirmed").cast("double").alias("label"), held_out.alias("held_out"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight")),
        "pii-candidates",
    )
    train = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where(~F.col("held_out")))
    n_rows = [r["count"] for r in train.groupBy("label").count().collect()]
    if len(n_rows) < 2:
        return None
    # Spark looks for limits in all rows only if there are no more than the square of maxBins.
    bins = max(32, math.isqrt(sum(n_rows)) + 1)
    fitted = GBTClassifier(maxIter=trees, maxDepth=3, maxBins=bins, seed=7, cacheNodeIds=False, weightCol="weight").fit(train.select("features", "label", "weight"))
    model = SpanModel(list(zip(fitted.treeWeights, (t.toDebugString for t in fitted.trees))), float("inf"))
    row = F.struct(*FEATURES)
    scores = rows.where("held_out").groupBy(F.round(model.score(row), 6).alias("score")).agg(
        F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right")
    )
    total = right = 0
    for score, n, good in sorted(scores.collect(), reverse=True):  # a few distinct sums of leaf values
        total, right = total + n, right + good
        if right >= precision * total:
            model.threshold = score - 1e-6
    return model if model.threshold < float("inf") else None


def _tree_expression(description: str, span: Column) -> Column:
    """A regression tree's printed form as nested conditions."""
    lines = [line.strip() for line in description.splitlines()[1:] if line.strip()]

    def node() -> Column:
        line = lines.pop(0)
        if line.startswith("Predict:"):
            return F.lit(float(line.split(":")[1]))
        feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        lines.pop(0)
        return F.when(span[FEATURES[int(feature)]] <= float(limit), low).otherwise(node())

    return node()


def _judged(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """`with_candidates` reduced to each piece's offset, text, strict spans and all spans, by kind and start."""
    ranks = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))

    def ranked(spans: Column, kind_of: Callable[[Column], Column]) -> Column:
        return F.transform(spans, lambda s: F.struct(
            ranks[kind_of(s)].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), kind_of(s).alias("kind")
        ))

    chosen = (lambda c: model.score(c) >= model.threshold) if model else (lambda c: c["proper"])
    fields = ["offset", "text", *KINDS]
    more = lambda p: {"more": F.filter(p["candidates"], lambda c: ~c["overlaps"] & chosen(c))}
    within = lambda p: {"within": _side_by_side(F.filter(p["more"], lambda c: c["inner"]))}

    def spans(p: Column) -> dict[str, Column]:
        apart = lambda c: ~F.exists(p["within"], lambda w: (w["start"] < c["end"]) & (w["end"] > c["start"]))
        parts = [ranked(p[kind], lambda _, kind=kind: F.lit(kind)) for kind in KINDS]
        parts += [ranked(F.filter(p["more"], lambda c: ~c["inner"] & apart(c)), lambda c: c["kind"]), ranked(p["within"], lambda c: c["kind"])]
        return {"spans": F.array_sort(F.array_distinct(F.concat(*parts)))}

    frame = with_candidates(docs)
    for known, stage in ((fields, more), ([*fields, "more"], within), ([*fields, "more", "within"], spans)):
        frame = frame.withColumn("pieces", F.transform("pieces", lambda p: _extended(p, known, stage(p))))
    return frame


def personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Personal data of every document.

    Returns (doc_id, email, ip, card, phone, spans): per kind the strict spans, and
    `spans`, all of them with those that `model` adds, as (rank, start, end, kind) sorted by
    kind and start. Without a model, cards and phone numbers side by side are added by their
    format alone. Positions count code points, ends are exclusive. Null text counts as
    empty and has no spans; repeated rows are judged alike.
    """

    def whole(name: str, fields: tuple[str, ...]) -> Column:
        """The spans of all pieces, counted from the start of the text."""
        def moved(p: Column) -> Column:
            at = lambda s, f: s[f] + p["offset"] if f in ("start", "end") else s[f]
            return F.transform(p[name], lambda s: F.struct(*(at(s, f).alias(f) for f in fields)))

        return F.flatten(F.transform("pieces", moved))

    return _judged(docs, model).select(
        "doc_id", *(whole(kind, ("start", "end", "value")).alias(kind) for kind in KINDS),
        F.array_sort(whole("spans", ("rank", "start", "end", "kind"))).alias("spans"),
    )


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """`docs` with all personal data in `text` replaced by its kind; null texts stay null."""
    pieces = F.transform("pieces", lambda p: redacted(p["text"], p["spans"]))
    text = F.when(F.col("row.text").isNotNull(), F.array_join(pieces, ""))
    return _judged(docs, model).select(*((text if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    done = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.when(s["start"] < a["at"], F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))).otherwise(
            F.struct(
                s["end"].alias("at"),
                F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out"),
            )
        ),
    )
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
