"""Find secrets in texts by known shapes and by a battery of randomness tests.

Three shapes are matched directly: an assignment to a name like ``password``,
an access key id, and a long run of hexadecimal digits. Any other long token
is tested for randomness in the alphabet of its inferred encoding:

* runs: ordinary tokens seldom change between small letters, capitals, digits
  and signs. How unlikely the changes of a token would be in ordinary text is
  its p-value; the bound used falls with the token's length, so that a short
  token needs clearer evidence than a long one.
* chi-squared: the characters must spread evenly over the alphabet.
* serial correlation: neighbours must not depend on each other.

The p-values of all tokens of all texts pass a Benjamini-Hochberg step, which
bounds the share of false findings whatever the size of the corpus.

Everything is a DataFrame expression. Positions count characters from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.common import persisted

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
MIN_VALUE = 8
KINDS = ["assign", "access", "hex", "random"]
# Alphabets of the encodings, the narrowest that fits a token is taken.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=",
}
# Share of neighbouring characters of different classes in ordinary tokens, at most.
ORDINARY_CHANGES = 0.1
FALSE_FINDINGS = 0.01
# 99.9 % points of the chi-squared distribution with 3 degrees of freedom and of a normal one.
CHI_LIMIT = 16.27
NORMAL_LIMIT = 3.29
_LEVELS = 200


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost matches: array of ``(start, kind, end, value)``.

    The gaps between the matches and the matches themselves make up the text,
    so adding up their lengths gives the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == "assign" else found
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("found"), value.alias("value"))
    span = "struct<start:int,kind:int,end:int,value:string>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        one = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                       part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(one)).alias("spans"))

    listed = F.aggregate(F.filter(parts, lambda p: p["found"].isNotNull()), empty, add, lambda d: d["spans"])
    return F.when(text.rlike(pattern), listed).otherwise(F.array().cast(f"array<{span}>"))


def _numbers(token: Column) -> Column:
    """``(size, values)``: alphabet size and the characters as numbers in it."""
    characters = F.filter(F.split(token, ""), lambda c: c != "")

    def numbers(name: str) -> Column:
        letters = ALPHABETS[name]
        return F.struct(F.lit(len(letters)).alias("size"),
                        F.transform(characters, lambda c: F.instr(F.lit(letters), c) - 1).alias("values"))

    return (F.when(token.rlike("^[0-9a-f]+$"), numbers("hex"))
            .when(token.rlike("^[A-Z2-7]+$"), numbers("base32")).otherwise(numbers("base64")))


def _tested(tokens: DataFrame) -> DataFrame:
    """Add ``level``, minus the logarithm of a token's p-value rounded down; drop the uneven ones."""
    token = F.col("value")
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        token, "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "1"), "[+/_=-]", "-")
    runs = F.length(F.regexp_replace(classes, r"(.)\1*", "x"))
    table = (tokens.withColumn("n", F.length(token).cast("double")).withColumn("coded", _numbers(token))
             .withColumn("changes", (runs - 1) / (F.col("n") - 1)))
    x, usual = F.col("changes"), F.lit(ORDINARY_CHANGES)
    unlike = (x * F.log(x / usual)
              + F.when(x < 1, (1 - x) * F.log((1 - x) / (1 - usual))).otherwise(F.lit(0.0)))
    level = F.when(x > usual, F.least(F.floor((F.col("n") - 1) * unlike), F.lit(_LEVELS))).otherwise(F.lit(0))

    size, values = F.col("coded.size"), F.col("coded.values")
    middle, spread = (size - 1) / 2, (size * size - 1) / 12

    def off(quarter: int) -> Column:  # squared difference from an even share of the characters
        inside = F.size(F.filter(values, lambda v: F.floor(v * 4 / size) == quarter)) - F.col("n") / 4
        return inside * inside

    even = sum(map(off, range(4)), F.lit(0.0)) / (F.col("n") / 4)
    products = F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1),
                          lambda a, b: (a - middle) * (b - middle))
    serial = F.abs(F.aggregate(products, F.lit(0.0), lambda s, p: s + p)) / (spread * F.sqrt(F.col("n") - 1))
    return (table.withColumn("level", level)
            .withColumn("random", (even <= CHI_LIMIT) & (serial <= NORMAL_LIMIT)))


def _needed_level(tested: DataFrame) -> DataFrame:
    """One row ``needed``: the lowest level at which false findings stay within bounds."""
    levels = tested.groupBy("level").agg(F.count(F.lit(1)).alias("n"))  # at most _LEVELS + 1 rows
    above = Window.orderBy(F.col("level").desc())
    found = levels.select("level", F.sum("n").over(above).alias("found"),
                          F.sum("n").over(Window.partitionBy()).alias("all"))
    passing = F.col("all") * F.exp(-F.col("level")) <= FALSE_FINDINGS * F.col("found")
    return found.agg(F.coalesce(F.min(F.when(passing, F.col("level"))), F.lit(_LEVELS + 1)).alias("needed"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``docs``.

    ``base`` holds the matches of the three known shapes, ``spans`` these and
    the random tokens that touch none of them; both are arrays of ``(start,
    kind, end)`` in order of start, then kind, where ``kind`` counts in
    ``KINDS``. A null text has no spans. Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assign = F.filter(_spans(text, ASSIGN, "assign"), lambda s: F.length(s["value"]) >= MIN_VALUE)
    rows = persisted(docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.concat(assign, _spans(text, ACCESS, "access"), _spans(text, HEX, "hex")).alias("base"),
        _spans(text, TOKEN, "random").alias("tokens")))

    def apart(token: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < token["end"]) & (token["start"] < b["end"]))

    tested = persisted(_tested(
        rows.select("row", F.explode(F.filter("tokens", apart)).alias("token")).select("row", "token.*"))
        .select("row", "start", "kind", "end", "level", "random"))
    found = (tested.crossJoin(F.broadcast(_needed_level(tested)))
             .where("random and level >= needed")
             .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("found")))
    base = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                  s["end"].alias("end")))
    return (rows.join(found, "row", "left")
            .select("doc_id", F.array_sort(base).alias("base"),
                    F.array_sort(F.concat(base, F.coalesce("found", F.array().cast(
                        "array<struct<start:int,kind:int,end:int>>")))).alias("spans")))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
