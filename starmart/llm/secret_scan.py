"""Finding secrets in texts: by their form, and by how random they look.

Three patterns find assigned values, access keys and long hex numbers. Beyond
them, every long run of letters and digits is a candidate. Its alphabet is
inferred, and three tests tell how far it is from random symbols of that alphabet:
chi-squared uniformity, runs above and below the middle, and serial correlation.
Their squared scores are added up; random text stays low.

Long words pass such tests now and then, short ones more easily. Candidates with
letters only serve as the measure: for each class of length, the limit is set
where they make up at most FALSE_SHARE of what passes. Each distinct run counts
once, so that copies of a text don't move the limit. Letters whose case changes as
often as in random ones (CASE_CHANGES) are no words, even joined ones: they are
no part of the measure, and have the limit of random runs. All of it is SQL.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import materialize, read

#: Kind, pattern, and the least length of the value (its first group).
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
]
CANDIDATE = r"([A-Za-z0-9+/_-]{20,})"
RANDOM = "random"
#: Alphabets from narrow to wide; a candidate has the first that holds all its symbols.
ALPHABETS = [
    "0123456789", "0123456789abcdef", "0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
]
FALSE_SHARE = 0.05
#: What 99.9 % of random runs stay below (chi-squared with three degrees of freedom).
MOST_DEVIATION = 16.27
#: Half of the neighbours in random letters differ in case, in joined words far fewer.
CASE_CHANGES = 0.36
#: Matches whose positions are added up in one go; see _found.
BLOCK = 64


def _found(text: Column, pattern: str, least: int) -> Column:
    """array(struct(start, end, value)) of the matches whose first group has `least` characters.

    The pieces between the matches and the matches themselves give the positions.
    They are added up within blocks, then over the blocks: each step copies what was
    found before, which would take too long over all matches of a long text.
    """
    every = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, every, 0).alias("match"),
                         F.regexp_extract_all(text, every, 1).alias("value"))
    none = F.expr("CAST(array() AS array<struct<start: int, end: int, value: string>>)")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        new = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.concat(state["found"], new))
                        .otherwise(state["found"]).alias("found"))

    def join(state: Column, block: Column) -> Column:
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["found"], lambda s: F.struct(
            (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"].alias("value")))

    def spans_of(parts: Column) -> Column:
        cuts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
        return F.transform(cuts, lambda cut: F.aggregate(
            F.slice(parts, cut, BLOCK), F.struct(F.lit(0).alias("at"), none.alias("found")), step))

    def placed(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<int>)").alias("starts")), join,
                             lambda state: state["starts"])
        return F.flatten(F.zip_with(blocks, starts, moved))

    # Through arrays of one element, so that each step is computed once.
    blocks = F.transform(F.array(parts), spans_of)
    spans = F.element_at(F.transform(blocks, placed), 1)
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _deviation(value: Column) -> Column:
    """How far a run of symbols is from random ones of its alphabet; about 3 if it is random."""
    alphabet = F.lit(ALPHABETS[-1])
    for known in reversed(ALPHABETS[:-1]):
        alphabet = F.when(F.length(F.translate(value, known, "")) == 0, known).otherwise(alphabet)
    of = F.transform(F.array(F.struct(value.alias("value"), alphabet.alias("alphabet"))), _tests)
    return F.element_at(of, 1)


def _tests(x: Column) -> Column:
    n, k = F.length(x["value"]).cast("double"), F.length(x["alphabet"]).cast("double")
    squares = F.aggregate(F.split(x["alphabet"], ""), F.lit(0.0), lambda total, symbol: total + F.pow(
        n - F.length(F.replace(x["value"], symbol, F.lit(""))), F.lit(2.0)))
    uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
    places = F.transform(F.split(x["value"], ""), lambda symbol: F.instr(x["alphabet"], symbol) - (k + 1) / 2)
    sums = F.aggregate(places, F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("turns"), F.lit(0.0).alias("serial")),
                       lambda s, p: F.struct(p.alias("last"), (s["turns"] + F.when(s["last"] * p < 0, 1.0).otherwise(0.0)).alias("turns"),
                                             (s["serial"] + s["last"] * p).alias("serial")))
    turns = (sums["turns"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    serial = sums["serial"] / ((k * k - 1) / 12 * F.sqrt(n - 1))
    return F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2.0)) + turns * turns + serial * serial


def scan_secrets(documents: DataFrame) -> DataFrame:
    """doc_id, base and random for every row of documents(doc_id, text).

    base holds the spans that the patterns find, random those of other runs that
    look random and lie outside of them: arrays of (start, kind_place, end, kind),
    in code points with an exclusive end, ordered. Matches of a kind don't
    overlap; those whose value is too short are left out. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(*[
        F.transform(_found(text, pattern, least), partial(_span, k, kind))
        for k, (kind, pattern, least) in enumerate(PATTERNS)]))
    runs = documents.select("doc_id", base.alias("base"), _found(text, CANDIDATE, 20).alias("runs"))
    outside = F.filter("runs", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    tested = F.transform(outside, lambda r: F.struct(
        r["start"].alias("start"), r["end"].alias("end"), F.floor(2 * F.log2(F.length(r["value"]).cast("double"))).cast("int").alias("size"),
        F.xxhash64(r["value"]).alias("mark"), _unlike_words(r["value"]).alias("mixed"), _deviation(r["value"]).alias("deviation")))
    scanned = materialize(runs.select("doc_id", "base", tested.alias("runs")))
    limits = F.create_map(*[x for size, most in _limits(scanned).items() for x in (F.lit(size), F.lit(most))], F.lit(-1), F.lit(-1.0))
    random = F.filter("runs", lambda r: r["mixed"] & (r["deviation"] < F.coalesce(F.try_element_at(limits, r["size"]), F.lit(-1.0))))
    return scanned.select("doc_id", "base", F.transform(random, partial(_span, len(PATTERNS), RANDOM)).alias("random"))


def _unlike_words(value: Column) -> Column:
    """Whether a run holds a digit, or letters that change their case as random ones do."""
    left = F.length(F.regexp_replace(value, "[a-z](?=[A-Z])|[A-Z](?=[a-z])", ""))
    return value.rlike("[0-9]") | (F.length(value) - left >= CASE_CHANGES * (F.length(value) - 1))


def _span(place: int, kind: str, s: Column) -> Column:
    return F.struct(s["start"].alias("start"), F.lit(place).alias("kind_place"), s["end"].alias("end"), F.lit(kind).alias("kind"))


def _limits(scanned: DataFrame) -> dict[int, float]:
    """The limit of deviation for each class of length, from counts of the distinct candidates in steps of 0.5."""
    steps = (scanned.select(F.explode("runs").alias("r")).where(F.col("r.deviation") < MOST_DEVIATION)
             .select("r.size", F.floor(F.col("r.deviation") * 2).alias("step"), "r.mark", "r.mixed").distinct()
             .groupBy("size", "step").agg(F.count_if("mixed").alias("mixed"), F.count_if(~F.col("mixed")).alias("plain"))
             .orderBy("size", "step").collect())
    limits: dict[int, float] = {}
    sums: dict[int, tuple[int, int]] = {}
    for r in steps:
        mixed, plain = (a + b for a, b in zip(sums.get(r["size"], (0, 0)), (r["mixed"], r["plain"])))
        sums[r["size"]] = mixed, plain
        if plain <= FALSE_SHARE * (mixed + plain):
            limits[r["size"]] = min((r["step"] + 1) / 2, MOST_DEVIATION)
    return limits


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: numbers by kind, a digest of the pattern spans, and all spans."""
    found = scan_secrets(read(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    others = [F.size(F.array_remove(kinds, kind)) for kind, _, _ in PATTERNS]
    counts = [(F.size(kinds) - rest).cast("bigint").alias(f"n_{kind}") for rest, (kind, _, _) in zip(others, PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(F.array_sort(F.concat("base", "random"))).alias("spans"))
