"""Personal data in texts: plain rules, and boosted trees over looser candidates.

The rules find e-mail addresses, IP addresses, card and phone numbers whose
format is beyond doubt. Generators with looser patterns propose further spans,
overlapping ones too. Gradient-boosted trees learn from the corpus what the
rules' finds look like, in format and surroundings, and a threshold for each
kind, set on candidates kept out of training, decides which proposals join.

Everything happens within a document's row; the trees become column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import bound

KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"
# Repetitions keep what they took, so that long runs are read once. A pattern
# begins where a run begins or where the match before it ended.
RULES = (
    rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    r"\+[0-9][ ().0-9-]+[0-9]",
)
PROPOSALS = (
    r"(?<![^\s<>()\"'])[^\s@<>()\"']++@[^\s@<>()\"']++",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    r"(?<![0-9])[0-9](?:[ ./-]{0,2}+[0-9]){7,}+",
    r"(?<![0-9])[0-9](?:[ ()./-]{0,3}+[0-9]){6,}+",
)
SMALL = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# What must occur in a text before its kind is searched for.
HINTS = ("@", r"[0-9]\.[0-9]", "[0-9]{2}|[0-9][ -][0-9]", r"\+[0-9]")
AROUND = 12
# The share of finds a threshold must reach, and the trees.
MIN_PRECISION = 0.98
TREES, DEPTH = 10, 3


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _holds(kind: int, text: Column) -> Column:
    """Whether a match of a rule is one."""
    digits = _digits(text)
    return (
        F.lit(True),
        text.rlike(rf"^{SMALL}(?:\.{SMALL}){{3}}$"),
        F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        F.length(digits).between(9, 15),
    )[kind]


def _matches(text: Column, kind: int, pattern: str, hint: str) -> Column:
    """All matches in order: start, kind, end, the match and what stands around it."""

    def placed(found: Column) -> Column:
        lengths = F.zip_with(found["hits"], F.slice(found["gaps"], 1, F.size(found["hits"])), lambda hit, gap: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("hit")))
        begin = lambda done, x: done["at"] + x["gap"]
        starts = F.aggregate(
            lengths,
            F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda done, x: F.struct((begin(done, x) + x["hit"]).alias("at"), F.concat(done["starts"], F.array(begin(done, x))).alias("starts")),
            lambda done: done["starts"],
        )
        span = lambda start, i: F.struct(
            start.alias("start"),
            F.lit(kind).alias("kind"),
            (start + F.length(found["hits"][i])).alias("end"),
            found["hits"][i].alias("hit"),
            F.right(found["gaps"][i], F.lit(AROUND)).alias("before"),
            F.left(found["gaps"][i + 1], F.lit(AROUND)).alias("after"),
        )
        return F.transform(starts, span)

    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps"))
    return F.coalesce(F.when(text.rlike(hint), bound(both, placed)), F.array())


def _plain(span: Column) -> Column:
    return F.struct(*(span[c].alias(c) for c in ("start", "kind", "end")))


def _features(span: Column) -> Column:
    """Format of a candidate and of what surrounds it."""
    hit, digits = span["hit"], F.length(_digits(span["hit"]))
    count = lambda text, pattern: F.length(F.regexp_replace(text, pattern, ""))
    touches = F.concat(F.right(span["before"], F.lit(1)), F.left(span["after"], F.lit(1)))
    values = (
        span["kind"],
        digits,
        F.length(hit),
        count(hit, r"[^.]"),
        count(hit, "[^ ()-]"),
        F.length(F.regexp_extract(hit, "^[0-9]*", 0)),
        count(touches, r"[^\p{L}\p{N}_]"),
        count(touches, r"[^+]"),
        count(F.concat(span["before"], span["after"]), r"[^\p{N}]"),
        count(F.concat(span["before"], span["after"]), r"[^\p{L}]"),
        hit.rlike(r"@[^@]+\.[A-Za-z]{2,}$").cast("int"),
    )
    return F.array(*(v.cast("double") for v in values))


def _searched(docs: DataFrame, text: str) -> DataFrame:
    """Add `_rules` and `_proposals`; a proposal's `label` is 1 if a rule finds it, 0 if it is surely none, else null."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = lambda kind: F.filter(_matches(whole, kind, RULES[kind], HINTS[kind]), lambda s: _holds(kind, s["hit"]))
    rules = F.concat(*map(found, range(len(KINDS))))
    plain = F.transform(rules, _plain)
    loose = F.concat(*(_matches(whole, k, PROPOSALS[k], ("@", *["[0-9]"] * 3)[k]) for k in range(len(KINDS))))

    def judged(span: Column) -> Column:
        met = F.filter("_rules", lambda r: (r["start"] < span["end"]) & (span["start"] < r["end"]))
        same = F.exists(met, lambda r: r["kind"] == span["kind"])
        inside = F.concat(F.right(span["before"], F.lit(1)), F.left(span["after"], F.lit(1))).rlike(r"[\p{L}\p{N}_]")
        label = F.when(same, 1.0).when((F.size(met) > 0) | inside, 0.0)
        return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"), _features(span).alias("features"), label.alias("label"), (F.size(met) > 0).alias("known"))

    return docs.withColumn("_rules", F.array_sort(plain)).withColumn("_proposals", F.transform(loose, judged))


def _tree(lines: Iterator[str], features: Column) -> Column:
    """A column that walks one tree, read from its printed form."""
    words = next(lines).strip(" ()").replace("(", "").split()
    if words[0] == "Predict:":
        return F.lit(float(words[1]))
    low = _tree(lines, features)
    next(lines)  # the line that opens the other branch
    return F.when(features[int(words[2])] <= float(words[4]), low).otherwise(_tree(lines, features))


class SpanModel:
    """Boosted trees, and the score from which each kind's proposals are taken."""

    def __init__(self, trees: list[tuple[float, str]], thresholds: dict[int, float]):
        self.trees, self.thresholds = trees, thresholds

    def score(self, features: Column) -> Column:
        """The probability that a candidate is personal data."""
        total = F.lit(0.0)
        for weight, printed in self.trees:
            total = total + weight * _tree(iter(printed.splitlines()[1:]), features)
        return 1 / (1 + F.exp(-2 * total))

    def takes(self, span: Column) -> Column:
        least = F.lit(2.0)
        for kind, threshold in self.thresholds.items():
            least = F.when(span["kind"] == kind, threshold).otherwise(least)
        return ~span["known"] & (self.score(span["features"]) >= least)


def learn(docs: DataFrame, text: str = "text") -> SpanModel:
    """Fit trees and thresholds on all labelled proposals; those in copies of a text count once.

    Proposals with equal features are one weighted row. Three quarters of all
    proposals, by hash, teach the trees and the others set the thresholds: the
    lowest score from which on `MIN_PRECISION` of a kind's candidates are finds
    of the rules. Without finds, or with nothing else, no proposal is taken.
    """
    spans = _searched(docs.select(F.col(text).alias("text")), "text").select(F.xxhash64("text").alias("of"), F.inline("_proposals")).where("label IS NOT NULL")
    spans = spans.select("kind", "features", "label", F.xxhash64("of", "start", "kind").alias("draw")).withColumn("fitted", F.expr("draw % 4 != 0"))
    # In a fixed order, as the trees' sums of fractions depend on it.
    formats = spans.groupBy("fitted", "kind", "features", "label").agg(F.count_distinct("draw").cast("double").alias("n")).sortWithinPartitions("features", "label").checkpoint()
    fitted = formats.where("fitted").withColumn("vector", array_to_vector("features"))
    if fitted.select("label").distinct().count() < 2:
        return SpanModel([], {})
    model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="n", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(fitted)
    trees = [(float(w), t.toDebugString) for w, t in zip(model.treeWeights, model.trees, strict=True)]
    step = F.floor(SpanModel(trees, {}).score(F.col("features")) * 100).alias("step")
    steps = formats.where("NOT fitted").groupBy("kind", step).agg(F.sum(F.col("label") * F.col("n")), F.sum("n")).orderBy(F.desc("step")).collect()
    thresholds, sums = {}, {}
    for kind, at, finds, size in steps:
        found, seen = sums.get(kind, (0, 0))
        sums[kind] = found + finds, seen + size
        if at >= 50 and found + finds >= MIN_PRECISION * (seen + size):
            thresholds[kind] = at / 100
    return SpanModel(trees, thresholds)


def with_personal_data(docs: DataFrame, model: SpanModel, text: str = "text", output: str = "personal") -> DataFrame:
    """Add a struct of two span arrays: `rules`, and `all` with the proposals that the model takes.

    A span is start, kind (its number in `KINDS`) and end, in characters from
    0, end exclusive, ordered by start and kind. Null and empty texts have
    none. All other columns stay; one named like `output` is replaced.
    """
    taken = F.transform(F.filter("_proposals", model.takes), _plain)
    both = F.struct(F.col("_rules").alias("rules"), F.array_sort(F.concat("_rules", taken)).alias("all"))
    return _searched(docs, text).withColumn(output, both).drop("_rules", "_proposals")


def _written(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_spans(docs: DataFrame) -> DataFrame:
    """Per document: the rules' finds by kind, a digest of them, and all spans."""
    texts = docs.select("doc_id", "text")
    found = with_personal_data(texts, learn(texts))
    count = lambda kind: F.size(F.filter("personal.rules", lambda s: s["kind"] == kind)).cast("bigint")
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written("personal.rules").cast("binary"), 256).alias("base_sha256"), _written("personal.all").alias("spans"))
