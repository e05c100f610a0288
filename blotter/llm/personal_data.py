"""Personal data in texts: email and IP addresses, payment cards, phone numbers, secret keys.

Strict patterns with checks find spans that always count. Looser patterns find
further candidates: addresses spelled out as "name (at) host", long IP
addresses, national phone numbers, long runs of letters and digits that may be
keys. Three labelers vote on every candidate: the checks of its form (for keys,
whether they are assigned to a name), lists of known endings, issuers, codes and
lengths, and the words before it. Expectation-maximisation finds from their
agreement alone how reliable each labeler is, and with that how likely each
candidate is personal data. From these likelihoods a small classifier learns
which looser candidates count.

All reading of texts is done by Spark's own functions. Votes and traits have few
values, so the counts of their combinations are all that training needs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.names import unused_name
from blotter.session import job_folder
from blotter.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
_NAME = "[A-Za-z0-9._%+-]"
#: Matches of runs begin where no match could have begun earlier, so that long runs are read once.
_STRICT = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_LOOSE = {
    "email": rf"(?<!{_NAME}){_NAME}++ ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]++(?:(?: ?[\[(] ?dot ?[\])] ?|\.)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9+().-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{16,}+",
}
#: What a text must hold for a pattern to be worth trying.
_NEEDS = {("email", True): "@", ("phone", True): "+", ("email", False): "at", ("ip", False): ":"}
#: Known endings of host names, first digits of card issuers and of area codes, first parts of public IP addresses,
#: and first letters and lengths of keys.
_KNOWN = {
    "email": r"(?i)[.)\] ](com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|ch|at|nl|us)$",
    "ip": r"(?i)^([1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.|^(2|fc|fd)[0-9a-f]*:",
    "card": r"^(4|5[1-5]|2[2-7]|3[0-9]|6)",
    "phone": r"^\+[1-9]|^\(?[2-9]",
    "secret": r"^(AKIA|AIza|gh[opsu]_|sk-|xox[abp]-|eyJ)|^([0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64})$",
}
_CUES_FOR = {
    "email": r"(?i)(mail|contact|write|reach)\W*(me|us|to|at|is)?\W*$",
    "ip": r"(?i)\b(ip|host|server|client|address|from)\W*$",
    "card": r"(?i)(card|visa|credit|amex|mastercard)\W*(no|nr|number|is)?\W*$",
    "phone": r"(?i)(phone|tel|telephone|call|mobile|cell|fax|contact|number)\W*(me|us|no|nr|at|is)?\W*$",
    "secret": r"(?i)(token|secret|password|passwd|pwd|bearer|credential|(api|access|private|auth)[ _-]?key)\W*(is)?\W*$",
}
#: How the text before a key ends where the key is assigned to a name.
_ASSIGNED = r"[=:] ?[\"'`]?$"
_CUES_AGAINST = r"(?i)\b(commit|revision|checksum|digest|hash|sha1|sha256|md5|etag|uuid|version|v|release|build|isbn|issn|order|invoice|section|figure|page|part|serial|id)\W*$"
_FOUND = "array<struct<start: int, end: int, value: string, before: string>>"
CANDIDATES_TYPE = "array<struct<start: int, kind: int, end: int, base: boolean, loose: boolean, votes: string, traits: array<string>>>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _runs(values: Column, length: int = 256) -> Column:
    """An array cut into arrays of ``length``. Lists grow within one run, so that their copying doesn't add up."""
    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / length).cast("int"))
    cut = F.transform(starts, lambda k: F.slice(values, k * length + 1, F.lit(length)))
    return F.when(F.size(values) > 0, cut).otherwise(F.slice(F.array(values), 1, 0))


def _running_totals(numbers: Column) -> Column:
    """The sum of each number and all before it."""

    def totals(few: Column) -> Column:
        begin = F.array().cast("array<int>")
        return F.aggregate(few, begin, lambda held, n: F.concat(held, F.array(F.coalesce(F.get(held, F.size(held) - 1), F.lit(0)) + n)))

    def joined(inner: Column) -> Column:
        upto = totals(F.transform(inner, lambda few: F.get(few, F.size(few) - 1)))
        shifted = F.concat(F.array(F.lit(0)), F.slice(upto, F.lit(1), F.size(upto) - 1))
        return F.flatten(F.zip_with(inner, shifted, lambda few, more: F.transform(few, lambda n: n + more)))

    return _with(F.transform(_runs(numbers), totals), joined)


def _matches(text: Column, pattern: str) -> Column:
    """Places and texts of a pattern's matches from left to right, and up to 24 characters since the match before.

    Ends are exclusive, in characters.
    """

    def located(gaps: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

        def placed(steps: Column) -> Column:
            def place(x: Column, end: Column) -> Column:
                return F.struct((end - F.length(x["value"])).alias("start"), end.alias("end"), x["value"].alias("value"), x["before"].alias("before"))

            return F.zip_with(steps, _running_totals(F.transform(steps, lambda x: x["gap"] + F.length(x["value"]))), place)

        steps = F.zip_with(
            F.slice(gaps, F.lit(1), F.size(gaps) - 1), values,
            lambda gap, value: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(24)).alias("before"), value.alias("value")),
        )
        return F.when(F.size(gaps) > 1, _with(steps, placed)).otherwise(F.array().cast(_FOUND))

    return _with(F.split(text, pattern, -1), located)


def _checked(kind: str, value: Column) -> Column:
    """Whether a strict match passes its kind's check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False))),
        "card": F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _vote(says_yes: Column, says_no: Column) -> Column:
    return F.when(says_yes, "1").when(says_no, "0").otherwise("-")


def _described(text: Column, kind: str, strict: bool) -> Column:
    """The candidates of one kind with their votes and traits."""

    def describe(x: Column) -> Column:
        value, before = x["value"], x["before"]
        base = _checked(kind, value) if strict else F.lit(False)
        context = _vote(before.rlike(_CUES_FOR[kind]), before.rlike(_CUES_AGAINST))
        form = _vote(before.rlike(_ASSIGNED), F.lit(True)) if kind == "secret" else _vote(base, F.lit(strict))
        votes = F.concat(form, _vote(value.rlike(_KNOWN[kind]), F.lit(True)), context)
        n_digits = F.least(F.length(F.regexp_replace(value, "[^0-9]", "")), F.lit(20)).cast("string")
        marks = F.concat(*(F.when(F.contains(value, F.lit(mark)), mark).otherwise("") for mark in " (-.:"))
        traits = F.array(F.concat(F.lit(f"{kind} digits "), n_digits), F.concat(F.lit(f"{kind} marks "), marks), F.concat(F.lit("words "), context))
        return F.struct(
            x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end"), base.alias("base"),
            F.lit(not strict).alias("loose"), votes.alias("votes"), traits.alias("traits"),
        )

    found = F.transform(_matches(text, (_STRICT if strict else _LOOSE)[kind]), describe)
    needed = _NEEDS.get((kind, strict))
    return F.when(F.contains(text, F.lit(needed)), found).otherwise(F.array().cast(CANDIDATES_TYPE)) if needed else found


def candidates(text: Column) -> Column:
    """All candidates in a text by place; looser ones only where no strict one with a passed check lies. Null has none."""

    def all_of(text: Column) -> Column:
        def clear(strict: Column) -> Column:
            loose = F.concat(*(_described(text, kind, False) for kind in _LOOSE))
            free = F.filter(loose, lambda x: ~F.exists(strict, lambda y: y["base"] & (y["start"] < x["end"]) & (x["start"] < y["end"])))
            return F.array_sort(F.concat(strict, free))

        return _with(F.concat(*(_described(text, kind, True) for kind in _STRICT)), clear)

    return _with(F.coalesce(text, F.lit("")), all_of)


def reliabilities(counts: dict[str, float], rounds: int = 50) -> tuple[float, list[tuple[float, float]], dict[str, float]]:
    """Expectation-maximisation over counts of vote patterns ("1", "0" or "-" for each labeler).

    Returns the share of true candidates, each labeler's chance of a yes for
    true and for other candidates, and the likelihood of truth for each pattern.
    Every labeler starts as right in nine of ten cases, and a few made-up cases
    of that kind stay in the counts, so that scarce data decides nothing.
    """
    width = max(map(len, counts), default=0)
    share, chances = 0.5, [(0.9, 0.1)] * width
    likely: dict[str, float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = share, 1 - share
            for vote, (if_true, if_not) in zip(votes, chances):
                if vote != "-":
                    yes *= if_true if vote == "1" else 1 - if_true
                    no *= if_not if vote == "1" else 1 - if_not
            likely[votes] = yes / (yes + no)
        true = sum(n * likely[v] for v, n in counts.items())
        share = (true + 10) / (sum(counts.values()) + 20)
        chances = []
        for j in range(width):
            cast = [(v[j] == "1", n * likely[v], n * (1 - likely[v])) for v, n in counts.items() if v[j] != "-"]
            chances.append((
                (sum(t for yes, t, _ in cast if yes) + 9) / (sum(t for _, t, _ in cast) + 10),
                (sum(f for yes, _, f in cast if yes) + 1) / (sum(f for _, _, f in cast) + 10),
            ))
    return share, chances, likely


def train(found: DataFrame, column: str = "candidates") -> dict[str, float]:
    """Weights of the traits, learned from all candidates in ``column``; key "" holds the bias.

    Only counts of votes and traits reach the driver; both have few values.
    """
    each = found.select(F.explode(column).alias("x")).groupBy("x.votes", "x.traits").count().collect()
    counts: dict[str, float] = defaultdict(float)
    for row in each:
        counts[row["votes"]] += row["count"]
    share, _, likely = reliabilities(dict(counts))
    true: dict[str, float] = defaultdict(float)
    other: dict[str, float] = defaultdict(float)
    for row in each:
        for trait in row["traits"]:
            true[trait] += row["count"] * likely[row["votes"]]
            other[trait] += row["count"] * (1 - likely[row["votes"]])
    n_true, n_other = (sum(row["count"] * abs(side - likely[row["votes"]]) for row in each) for side in (0, 1))
    weights = {t: math.log((true[t] + 1) / (n_true + 2)) - math.log((other[t] + 1) / (n_other + 2)) for t in true}
    return {"": math.log(share / (1 - share)), **weights}


def accepted(found: Column, weights: dict[str, float], threshold: float = 0.9) -> Column:
    """The candidates that count: all with a passed check, and looser ones that the classifier trusts."""
    least = math.log(threshold / (1 - threshold)) - weights[""]
    known = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))

    def trusted(x: Column) -> Column:
        return F.aggregate(x["traits"], F.lit(0.0), lambda total, t: total + F.coalesce(F.try_element_at(known, t), F.lit(0.0))) >= least

    return F.filter(found, lambda x: x["base"] | (x["loose"] & trusted(x)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))
    none = F.array().cast("array<string>").alias("parts")

    def replace(held: Column, few: Column) -> Column:
        first = held["at"]
        upto = F.greatest(first, F.array_max(F.transform(few, lambda x: x["end"])))

        def fill(piece: Column) -> Column:
            def step(own: Column, x: Column) -> Column:
                between = F.substring(piece, own["at"] - first + 1, x["start"] - own["at"])
                parts = F.when(x["start"] >= own["at"], F.concat(own["parts"], F.array(between, F.get(names, x["kind"])))).otherwise(own["parts"])
                return F.struct(F.greatest(own["at"], x["end"]).alias("at"), parts.alias("parts"))

            return F.aggregate(few, F.struct(first.alias("at"), none), step, lambda own: F.array_join(own["parts"], ""))

        filled = _with(F.substring(text, first + 1, upto - first), fill)
        return F.struct(upto.alias("at"), F.concat(held["parts"], F.array(filled)).alias("parts"))

    def finish(held: Column) -> Column:
        return F.concat(F.array_join(held["parts"], ""), F.substring(text, held["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(_runs(spans), F.struct(F.lit(0).alias("at"), none), replace, finish)).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def with_candidates(docs: DataFrame) -> DataFrame:
    """The rows with a column ``candidates``, kept in the shared folder so that texts are read once."""
    folder = job_folder(docs.sparkSession, "personal-data")
    docs.withColumn("candidates", candidates(F.col("text"))).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with the personal data in ``text`` replaced by its kind.

    Null and empty texts stay as they are, and so do all other columns.
    """
    own = unused_name(docs, "candidates")  # a column of the caller's by that name steps aside
    found = with_candidates(docs.withColumnRenamed("candidates", own))
    spans = accepted(F.col("candidates"), train(found))
    text = _with(spans, lambda spans: redacted(F.col("text"), spans))
    return found.withColumn("text", text).drop("candidates").toDF(*docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and places of strict matches, and all places found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    folder = job_folder(spark, "personal-data")
    docs.select("doc_id", candidates(F.col("text")).alias("candidates")).write.parquet(folder)
    found = spark.read.parquet(folder)
    base = F.filter("candidates", lambda x: x["base"])

    def number_of(kind: str) -> Column:
        return F.size(F.filter(base, lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number_of, _STRICT), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(accepted(F.col("candidates"), train(found))).alias("spans"),
    )
