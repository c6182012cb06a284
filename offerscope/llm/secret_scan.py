"""Secrets in text: known patterns, and strings that look random.

Long strings that hold letters and digits are read in the encoding that they
seem to have. Three tests ask whether they are too random for an ordinary
name: a chi-squared test of equal shares of all symbols, a test of the runs of
small letters, capitals and digits, and one of serial correlation. The
false-discovery rate is held within strings of like encoding and length, as
short strings give weaker evidence. Everything is a built-in SQL function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The lookahead at three letters spares most places in a text the slower names.
ASSIGN = r"""(?=[PpSsTtAa][AaEeOoPp][SsCcKkIi])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
_DIGITS, _SMALL, _LARGE = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings in the order in which they are tried, with their symbols in order.
ENCODINGS = [("[0-9a-f]+", _DIGITS + _SMALL[:6]), ("[0-9A-F]+", _DIGITS + _LARGE[:6]), ("[0-9a-z]+", _DIGITS + _SMALL),
             ("[0-9A-Z]+", _DIGITS + _LARGE), ("[0-9A-Za-z+/]+", _LARGE + _SMALL + _DIGITS + "+/"), ("[0-9A-Za-z_-]+", _LARGE + _SMALL + _DIGITS + "-_")]
#: What ordinary names have, for encodings with one case of letters and with both: chi-squared
#: over that of equal shares, share of places where a run ends, serial correlation. Measured on
#: some 6,000 identifiers with digits and of 20 or more characters in public Python packages.
ONE_CASE, BOTH_CASES = (2.5, 0.12, 0.8), (3.0, 0.3, 0.33)
#: By how much ordinary names of one symbol would differ in each; it falls with the root of the length.
SPREAD = (4.0, 0.45, 0.8)
_BLOCK = 64
_STEPS = 4  # p-values are counted in quarter powers of two


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value worked out once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str) -> Column:
    """start, end (exclusive, in code points) and token of all matches."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, token: F.struct(F.length(gap).alias("gap"), token.alias("token")))
    nothing = F.array().cast("array<struct<start:int,end:int,token:string>>")

    def add(held: Column, m: Column) -> Column:
        start = held["at"] + m["gap"]
        end = start + F.length(m["token"])
        return F.struct(end.alias("at"), F.concat(held["rows"], F.array(F.struct(start.alias("start"), end.alias("end"), m["token"].alias("token")))).alias("rows"))

    def place(pairs: Column) -> Column:
        # Lists grow by copying, so matches are placed within short blocks, and then the blocks.
        within = lambda i: F.aggregate(F.slice(pairs, i + 1, F.lit(_BLOCK)), F.struct(F.lit(0).alias("at"), nothing.alias("rows")), add)
        return _let(F.transform(F.sequence(F.lit(0), F.greatest(F.size(pairs) - 1, F.lit(0)), F.lit(_BLOCK)), within), join)

    def join(blocks: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(blocks, start, lambda held, b: F.struct((held["at"] + b["at"]).alias("at"), F.concat(held["starts"], F.array(held["at"])).alias("starts")))
        shift = lambda b, by: F.transform(b["rows"], lambda m: F.struct((m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["token"].alias("token")))
        return F.flatten(F.zip_with(blocks, starts["starts"], shift))

    # The text after the last match has no token.
    return F.when(text.rlike(pattern), _let(F.filter(pairs, lambda m: m["token"].isNotNull()), place)).otherwise(nothing)


def _tail(z: Column) -> Column:
    """Chance that a normal value exceeds z, to about a hundredth of itself for z above 0."""
    return _let(F.greatest(z, F.lit(0.0)), lambda z: 0.5 * F.exp(-0.717 * z - 0.416 * z * z))


def _surprise(token: Column, encoding: Column) -> Column:
    """How far the tests speak against an ordinary name: -log2 of p, in steps."""
    symbols = F.get(F.array(*(F.lit(symbols) for _, symbols in ENCODINGS)), encoding)
    ordinary = F.when(encoding < 4, F.array(*map(F.lit, ONE_CASE))).otherwise(F.array(*map(F.lit, BOTH_CASES)))
    k, n = F.length(symbols).cast("double"), F.length(token).cast("double")
    squares = F.aggregate(F.split(token, ""), F.lit(0.0), lambda a, c: a + n - F.length(F.replace(token, c, F.lit(""))))
    uneven = (squares - n) * k / (n * (n - 1))
    kinds = F.translate(token, _SMALL + _LARGE + _DIGITS + "+/_-", "a" * 26 + "A" * 26 + "0" * 10 + "-" * 4)
    runs = (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / (n - 1)
    values = F.transform(F.split(token, ""), lambda c: F.instr(symbols, c).cast("double") - (k + 1) / 2)
    products = _let(values, lambda v: F.zip_with(F.slice(v, F.lit(1), F.size(v) - 1), F.slice(v, F.lit(2), F.size(v) - 1), lambda a, b: a * b))
    serial = F.aggregate(products, F.lit(0.0), lambda a, x: a + x) / ((k * k - 1) / 12) / (n - 1)
    # The tests depend on each other, so their sum spreads by 2, not by the root of 3.
    z = F.sqrt(n) / 2 * ((ordinary[0] - uneven) / SPREAD[0] + (runs - ordinary[1]) / SPREAD[1] + (ordinary[2] - serial) / SPREAD[2])
    return F.floor(-F.log2(F.greatest(_tail(z), F.lit(1e-60))) * _STEPS).cast("int")


def _test(m: Column) -> Column:
    """A candidate's place, its group (encoding and length band) and test result."""
    def judge(body: Column) -> Column:
        encoding = F
        for i, (pattern, _) in enumerate(ENCODINGS):
            encoding = encoding.when(body.rlike(f"^{pattern}$"), i)
        band = F.floor(2 * F.log2(F.length(body).cast("double"))).cast("int")
        return _let(encoding, lambda e: F.struct(m["start"].alias("start"), m["end"].alias("end"), (band * len(ENCODINGS) + e).alias("group"),
                                                 _surprise(body, e).alias("surprise")))

    return _let(F.replace(m["token"], F.lit("="), F.lit("")), judge)


def find_spans(text: Column) -> Column:
    """`base`, the spans of the known patterns, and `likely`, other candidates
    with their test results. NULL is an empty text."""
    text = F.coalesce(text, F.lit(""))
    span = lambda kind: lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"))
    assigned = F.filter(_matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["token"], ASSIGN, 2)) >= 6)
    base = F.concat(F.transform(assigned, span(0)), F.transform(_matches(text, ACCESS), span(1)), F.transform(_matches(text, HEX), span(2)))

    def others(base: Column) -> Column:
        apart = F.filter(_matches(text, CANDIDATE), lambda m: m["token"].rlike("[0-9]") & m["token"].rlike("[A-Za-z]")
                         & ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
        return F.struct(base.alias("base"), F.filter(F.transform(apart, _test), lambda m: m["group"].isNotNull()).alias("likely"))

    return _let(base, others)


def scan_secrets(docs: DataFrame, text: str = "text", false_discoveries: float = 0.01) -> DataFrame:
    """Add `secrets` to every document: spans of start, kind (index in KINDS) and
    end, in that order, counted in code points of the whole text.

    Of the strings found to be random, at most the share `false_discoveries`
    are expected to be ordinary names after all (Benjamini and Hochberg), for
    each encoding and length band. NULL and empty texts have no
    secrets; repeated rows are scanned alike. A column named secrets is
    replaced.
    """
    # At most a few hundred bands and 800 steps, whatever the input.
    steps = (docs.select(find_spans(F.col(text)).alias("found")).select(F.inline("found.likely")).groupBy("group", "surprise").count())
    rising = Window.partitionBy("group").orderBy(F.desc("surprise")).rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("count").over(rising) / F.sum("count").over(Window.partitionBy("group"))
    limits = (steps.withColumn("rejected", F.pow(F.lit(2.0), -F.col("surprise") / _STEPS) <= false_discoveries * share)
              .where("rejected").groupBy("group").agg(F.min("surprise").alias("limit")))
    limit_of = limits.agg(F.map_from_entries(F.collect_list(F.struct("group", "limit")))).scalar()

    def decide(found: Column) -> Column:
        random = F.filter(found["likely"], lambda m: m["surprise"] >= F.coalesce(F.try_element_at("_limits", m["group"]), F.lit(1 << 30)))
        added = F.transform(random, lambda m: F.struct(m["start"].alias("start"), F.lit(3).alias("kind"), m["end"].alias("end")))
        return F.sort_array(F.concat(found["base"], added))

    return docs.withColumn("_limits", limit_of).withColumn("secrets", _let(find_spans(F.col(text)), decide)).drop("_limits")


def span_text(spans: Column) -> Column:
    """kind:start:end of all spans, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")
