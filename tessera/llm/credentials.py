"""Secret scanning: credential patterns, and random-looking tokens under false-discovery control.

Known formats are found by pattern.  Other long tokens go through a battery of
tests against the hypothesis that they are written text or names:

* a chi-squared test of how evenly the token uses the alphabet of its inferred
  encoding (hexadecimal, base 32 or base 64), compared with written text;
* a runs test on switches between letters, capitals and digits;
* a serial-correlation test that rules out counted or repeated sequences.

The combined p-values of all tokens in the table are held to a false-discovery
rate within each class of token lengths, so many short tokens can't crowd out
or vouch for long ones.  Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import bound, running, table, text_or_empty, written
from tessera.session import prepare

ASSIGNMENT = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs of these characters are matched whole, so a least length is the same as dropping short matches.
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_RUN = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
MIN_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "random")
FALSE_DISCOVERIES = 0.01
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="
_TEXT_REPEATS = 0.065  # chance that two letters of written text are equal
_TEXT_SWITCHES = 0.1  # share of neighbouring characters of names that change class


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches as ``(start, end, token)`` in code points, end exclusive."""
    tokens = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(tokens, F.slice(gaps, 1, F.size(tokens)), lambda token, gap: F.struct(token.alias("token"), gap.alias("gap")))

    def placed(pair: Column, end: Column) -> Column:
        return F.struct((end - F.length(pair["token"])).cast("int").alias("start"), end.cast("int").alias("end"), pair["token"].alias("token"))

    def place(found: Column) -> Column:
        lengths = F.transform(found, lambda pair: F.length(pair["gap"]) + F.length(pair["token"]))
        return F.zip_with(found, running(lengths, lambda a, b: a + b), placed)

    empty = F.array().cast("array<struct<start:int,end:int,token:string>>")
    return F.when(F.size(tokens) > 0, bound(pairs, place)).otherwise(empty)


def apart_from(tokens: Column, known: Column) -> Column:
    """The ``tokens``, which don't overlap each other, that no ``known`` span overlaps.

    Both are put in one order.  A known span that begins before a token reaches
    into it if the furthest end so far does; one that begins inside it comes next.
    """

    def item(s: Column, token: Column) -> Column:
        return F.struct(s["start"].alias("start"), token.isNotNull().alias("is_token"), s["end"].alias("end"), token.alias("token"))

    def free(items: Column) -> Column:
        reached = running(F.transform(items, lambda i: F.when(i["is_token"], 0).otherwise(i["end"])), lambda a, b: F.greatest(a, b))
        following = F.slice(items, F.lit(2), F.size(items))
        clear = F.zip_with(items, reached, lambda i, end: F.when(i["is_token"] & (end <= i["start"]), i))
        clear = F.zip_with(clear, following, lambda i, after: F.when(after.isNull() | (after["start"] >= i["end"]), i))
        return F.filter(clear, lambda i: i.isNotNull())

    items = F.concat(F.transform(known, lambda s: item(s, F.lit(None).cast("string"))), F.transform(tokens, lambda t: item(t, t["token"])))
    return bound(F.array_sort(items), free)


def randomness_p_value(token: Column) -> Column:
    """Chance that written text or a name looks as random as ``token``; 1 for counted or repeated sequences."""
    n = F.length(token).cast("double")
    letters = F.split(token, "")
    letters = F.filter(letters, lambda c: c != "")
    size = F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(token.rlike("^[A-Z2-7]+=*$"), 32).otherwise(64)
    squares = F.aggregate(
        F.array_distinct(letters),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)),
    )
    # The chi-squared statistic against an even use of the alphabet, and what written text would give.
    chi = size / n * squares - n
    text_chi = size / n * (_TEXT_REPEATS * n * (n - 1) + n) - n
    spread = size / n * 2 * F.sqrt(_TEXT_REPEATS * n * (n - 1) / 2)
    uniform = (text_chi - chi) / spread
    classes = F.translate(token, _ALPHABET, "A" * 26 + "a" * 26 + "0" * 10)  # signs, which part the words of names, go
    runs = F.length(F.regexp_replace(classes, r"(.)\1*", "x"))
    pairs = F.greatest(F.length(classes) - 1, F.lit(1))
    switching = (runs - 1 - _TEXT_SWITCHES * pairs) / F.sqrt(_TEXT_SWITCHES * (1 - _TEXT_SWITCHES) * pairs)
    serial = serial_correlation(F.transform(letters, lambda c: F.position(c, F.lit(_ALPHABET)).cast("double")))
    tail = bound((uniform + switching) / F.sqrt(F.lit(2.0)), lambda z: 1 / (1 + F.exp(F.greatest(F.lit(-300.0), F.least(F.lit(300.0), 1.5976 * z + 0.070566 * z * z * z)))))
    return F.when(F.abs(serial) * F.sqrt(n) > 3, 1.0).otherwise(tail)


def serial_correlation(numbers: Column) -> Column:
    """How far each number of an array follows from the one before it."""

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda t, x: t + x)

    def of_deviations(d: Column) -> Column:
        pairs = F.zip_with(F.slice(d, F.lit(1), F.size(d) - 1), F.slice(d, F.lit(2), F.size(d) - 1), lambda x, y: x * y)
        return total(pairs) / (total(F.transform(d, lambda x: x * x)) + 1e-9)

    def of_numbers(values: Column) -> Column:
        return bound(total(values) / F.size(values), lambda mean: bound(F.transform(values, lambda x: x - mean), of_deviations))

    return bound(numbers, of_numbers)


def length_class(span: Column) -> Column:
    return F.floor(F.log2((span["end"] - span["start"]).cast("double"))).cast("int")


def discovery_limits(candidates: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[int, float]:
    """Per length class, the largest p-value that keeps the false-discovery rate, from a histogram of p-values."""
    step = F.floor(-F.log10("p") * 10).cast("int")
    histogram = candidates.groupBy("length_class", step.alias("step")).agg(F.count(F.lit(1)).alias("n"), F.max("p").alias("p"))
    within = Window.partitionBy("length_class")
    ranked = histogram.withColumn("rank", F.sum("n").over(within.orderBy(F.desc("step")))).withColumn("all", F.sum("n").over(within))
    limits = ranked.filter(F.col("p") <= rate * F.col("rank") / F.col("all")).groupBy("length_class").agg(F.max("p").alias("p"))
    return {r["length_class"]: r["p"] for r in limits.collect()}  # one row per power of two


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``, each span ``(start, kind, end)`` in code points, ordered.

    Kinds are numbered as in ``KINDS``.  Null texts count as empty.  Spans of
    different known formats may overlap; random tokens are only reported where
    no known format was found.  Rows that repeat are scanned each on its own.
    Other columns are not read; no rows give no rows.
    """
    prepare(docs.sparkSession)
    text = text_or_empty()
    assigned = F.filter(matches(text, ASSIGNMENT.replace("([A", "(?:[A")), lambda s: F.length(F.regexp_extract(s["token"], ASSIGNMENT, 1)) >= MIN_ASSIGNED)
    found = docs.select("doc_id", assigned.alias("assign"), matches(text, ACCESS_KEY).alias("access"), matches(text, HEX_RUN).alias("hex"), matches(text, TOKEN).alias("tokens"))
    known = F.concat(*[_as_spans(name, kind) for kind, name in enumerate(KINDS[:3])])
    found = found.select("doc_id", F.array_sort(known).alias("known"), "tokens")
    tested = F.transform(apart_from(F.col("tokens"), F.col("known")), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), randomness_p_value(t["token"]).alias("p")))
    scanned = written(found.select("doc_id", "known", tested.alias("tested")), "secret-spans")

    candidates = scanned.select(F.explode("tested").alias("t")).select(length_class(F.col("t")).alias("length_class"), "t.p")
    limits = discovery_limits(candidates)
    limit = F.lit(-1.0)
    if limits:
        table_of = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
        random = F.filter("tested", lambda t: t["p"] <= F.coalesce(F.try_element_at(table_of, length_class(t)), limit))
    else:
        random = F.filter("tested", lambda t: F.lit(False))
    return scanned.select("doc_id", F.array_sort(F.concat("known", _as_spans(random, 3))).alias("spans"))


def _as_spans(found: Column | str, kind: int) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts per known format, a digest of their places, and all spans."""
    found = find_secrets(table(spark, root, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), F.sha2(span_text(known), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
