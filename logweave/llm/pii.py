"""Personal data: regular expressions propose spans, checksums confirm them, nearby words adjust the score.

Everything is a column expression, so the work stays in Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import read_table

# Characters before and after a match in which a context word counts as near.
NEAR = 40
MIN_SCORE = 0.5
CONTEXT_GAIN = 0.3
# Countries by the length of their account numbers, which tells where a number ends and the next word begins.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
KNOWN_IBAN = "|".join(rf"(?:{c})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}\b" for n, c in IBAN_COUNTRIES.items())
# Under any other code a number may have each length, but does not run into one whose length is known.
OTHER_IBAN = (rf"(?!{'|'.join(IBAN_COUNTRIES.values())})[A-Z]{{2}}[0-9]{{2}}"
              rf"(?:(?! (?:{KNOWN_IBAN})) ?[A-Z0-9]){{11,30}}\b")
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """14 to 19 digits that pass the Luhn check."""
    digits = _digits(value)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def mod97(value: Column) -> Column:
    """The international account number check: letters as 10 to 35, the first four signs last, remainder 1."""
    plain = F.regexp_replace(value, " ", "")
    signs = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")
    number = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.filter(signs, lambda c: c != ""), F.lit(0),
                       lambda acc, c: ((acc * F.when(number(c) > 9, 100).otherwise(10) + number(c)) % 97).cast("int")) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``score`` is what a confirmed match has without context; matches below
    ``MIN_SCORE`` count only with one of the ``context`` words nearby. Right
    before a match, one of the ``other`` words says that it is something else;
    then only a context word after the previous match counts. Each match needs
    one of the ``signs``, if there are any: texts without them are not searched.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float = 0.7
    context: str = ""
    other: str = ""
    signs: tuple[str, ...] = ()


# The possessive quantifiers and the looks back at the end of the last match (\G) change no match; they keep long
# runs of letters or digits from being tried again from each of their characters. Patterns of numbers begin with the digit
# itself and look back after it, so that other characters are passed over at once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), context="mail|contact", signs=("@",)),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{PART}(?:\.{PART}){{3}}$"), context="address|host|server|ip"),
    # Only whole runs of 14 to 19 digits: dates and other short numbers need no further look.
    Kind("card", r"[0-9](?<![0-9][\x20-]?[0-9])(?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])", luhn,
         context="card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(10, 15), context="call|phone|tel|mobile",
         signs=("+",)),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{KNOWN_IBAN}|{OTHER_IBAN})", mod97, context="iban|account|bank"),
    Kind("id_number", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: F.lit(True), 0.3,
         r"ssn|social security|\bid\b",
         r"\b(?:order|invoice|part|item|ticket|case|tracking|serial|model|product|batch)(?: (?:no|number))?[ .:#]*$", ("-",)),
    Kind("secret", r"\bAKIA[0-9A-Z]{16}\b|(?<==|= ?\")[A-Za-z0-9_+/-]{12,}", lambda v: F.lit(True), 0.3,
         r"password|passwd|token|secret|api_?key", signs=("AKIA", "=")),
)
BASE = ("email", "ip", "card", "phone")


def _around(i: Column) -> Column:
    """The text near match ``i`` on both sides, with the matches that stand there; a line break takes its own place."""
    before = F.concat(F.array_join(F.slice("_p", F.greatest(i - NEAR, F.lit(0)) + 1, F.least(i, F.lit(NEAR))), ""), F.get("_c", i))
    after = F.array_join(F.slice("_p", i + 2, NEAR), "")
    return F.concat(F.substring(before, -NEAR, NEAR), F.lit("\n"), F.substring(after, 1, NEAR))


def _scores(kind: Kind, match: Column, i: Column) -> Column:
    """The score of match ``i``; 0 if its checksum fails."""
    near = F.lower(_around(i)).rlike(kind.context) if kind.context else F.lit(False)
    if kind.other:
        label = F.lower(F.substring(F.get("_c", i), -NEAR, NEAR))
        near = near & (label.rlike(kind.context) | ~label.rlike(kind.other))
    own = F.when(match.startswith("AKIA"), 0.7).otherwise(kind.score) if kind.name == "secret" else F.lit(kind.score)
    return F.when(kind.confirm(match), own + F.when(near, CONTEXT_GAIN).otherwise(0.0)).otherwise(0.0)


def _with_matches(df: DataFrame, kind: Kind, text: str) -> DataFrame:
    """Add ``_hits``: the gap before each match, the match and its score, in text order; null if there is none."""
    # Of a long gap only the ends can be near a match.
    ends = lambda g: F.when(F.length(g) > 2 * NEAR, F.concat(F.substring(g, 1, NEAR), F.substring(g, -NEAR, NEAR))).otherwise(g)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    if kind.signs:
        found = F.when(reduce(or_, [F.col(text).contains(s) for s in kind.signs]), found)
    return (df.withColumn("_m", found)
            .withColumn("_g", F.when(F.size("_m") > 0, F.split(text, kind.pattern, -1)))
            .withColumn("_c", F.transform("_g", ends))
            .withColumn("_p", F.zip_with("_c", "_m", lambda g, m: F.concat(g, F.coalesce(m, F.lit("")))))
            .withColumn("_hits", F.when(F.size("_m") > 0, F.transform("_m", lambda m, i: F.struct(
                F.get("_g", i).alias("gap"), m.alias("match"), _scores(kind, m, i).alias("score")))))
            .drop("_c", "_p"))


SPANS = "array<struct<start:int,rank:int,kind:string,end:int,match:string,score:double>>"


def _collect(rank: int, name: str) -> Callable[[Column, Column], Column]:
    """A fold over hits that keeps the place in the text and the spans found so far."""
    def step(acc: Column, hit: Column) -> Column:
        start = acc["at"] + F.length(hit["gap"])
        end = start + F.length(hit["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(name).alias("kind"), end.alias("end"),
                        hit["match"].alias("match"), hit["score"].alias("score"))
        kept = F.when(hit["score"] >= MIN_SCORE, F.array(span)).otherwise(F.array())
        return F.struct(end.alias("at"), F.concat(acc["found"], kept.cast(SPANS)).alias("found"))

    return step


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``(id, spans)`` for every row: ``spans`` holds ``start, rank, kind, end, match, score`` by start, then kind.

    Offsets count code points, the end exclusive. Matches of one kind do not
    overlap, those of different kinds may. Null and empty texts have no
    spans; repeated rows each get a row; an empty table gives no rows.
    """
    df = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    for rank, kind in enumerate(kinds):
        found = F.when(F.col("_hits").isNotNull(), F.aggregate("_hits", begin, _collect(rank, kind.name))["found"])
        df = _with_matches(df, kind, "text").withColumn(f"_{kind.name}", found).drop("_m", "_g", "_hits")
    every = [F.coalesce(F.col(f"_{k.name}"), F.array().cast(SPANS)) for k in kinds]
    return df.select("id", F.array_sort(F.concat(*every)).alias("spans"))


def mask(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """The same rows with each span of personal data in the text replaced by its kind, such as ``[EMAIL]``.

    A null text stays null. No other column changes.
    """
    columns = docs.columns
    df = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"))

    def hide(label: str) -> Callable[[Column], Column]:
        return lambda hit: F.concat(hit["gap"], F.when(hit["score"] >= MIN_SCORE, F.lit(label)).otherwise(hit["match"]))

    for kind in kinds:
        hidden = F.transform("_hits", hide(f"[{kind.name.upper()}]"))
        text = F.when(F.col("_hits").isNull(), F.col("_text")).otherwise(
            F.concat(F.array_join(hidden, ""), F.element_at("_g", -1)))
        df = _with_matches(df, kind, "_text").select("_row", text.alias("_text"))
    return df.select(*[F.col("_text").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in columns])


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the four plain kinds, a digest of their spans, and all spans."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    found = personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select(F.col("id").alias("doc_id"), *map(count, BASE), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
