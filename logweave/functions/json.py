"""JSON payloads: strict typed member access and encoding.

Decoding goes through Spark's VARIANT type: ``try_parse_json`` keeps the
JSON type of every member, so an integer literal (stored as BIGINT) can be told
apart from ``12.0``, ``"12"``, ``1e2`` or an integer beyond 64 bits (all of
which are stored as other types). Everything runs on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON types as ``schema_of_variant`` names them, for declared column types.
_VARIANT_TYPE = {"bigint": "BIGINT", "string": "STRING", "boolean": "BOOLEAN"}


def parse_json(text: Column) -> Column:
    """Text to VARIANT; null when it is not one valid JSON document."""
    return F.try_parse_json(text)


# JSON text of a string that closes the probe array in ``is_single_json``.
_END_MARK = '"\\u0000end of value"'


def is_single_json(text: Column) -> Column:
    """True when the text is exactly one JSON value, with nothing after it.

    Spark's JSON parsers read the first complete value and ignore the rest,
    so ``{"count":7},{"note":"x"}`` parses. Wrapping the text as
    ``[text, END]`` turns any trailing content into either a parse error or a
    different element count: the array must hold exactly two elements, the
    second being the end marker.
    """
    probe = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _END_MARK + "]")))
    elems = F.try_variant_get(probe, "$", "array<variant>")
    return F.coalesce((F.size(elems) == 2)
                      & (F.try_variant_get(probe, "$[1]", "string") == F.lit("\u0000end of value")),
                      F.lit(False))


def read_object(text: Column, members: str) -> Column:
    """The declared members of a text that is exactly one JSON object, as a struct; null for any other text.

    ``members`` is a schema such as ``count: variant``. Members that it does not
    name are passed over, even when they stand twice, and names are
    case-sensitive. The text is read as the first of two array elements; the
    second one holds a hash of the text, so no text can imitate it, and a text
    that goes on after its object is found out.
    """
    mark = F.xxhash64(text)
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end of text":'), mark.cast("string"), F.lit("}]")),
                       f"array<struct<{members}, `end of text`: bigint>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size(pair) == 2) & (F.get(pair, F.lit(1)).getField("end of text") == mark)
    return F.when(F.is_valid_utf8(text) & whole, F.get(pair, F.lit(0)))


def typed(member: Column, spark_type: str) -> Column:
    """A member read as VARIANT when its JSON type matches ``spark_type``, else null.

    ``bigint`` takes integer literals within signed 64 bits only; ``string``
    takes JSON strings only; a member that is absent, null or of another type gives null.
    """
    return F.when(F.schema_of_variant(member) == _VARIANT_TYPE[spark_type], F.try_variant_get(member, "$", spark_type))


def counter_value(value_bytes: Column) -> tuple[Column, Column]:
    """Decode a counter payload ``{"count": N}``.

    Returns ``(count, error)``: ``count`` is the integer when the value is a
    UTF-8 JSON object whose member ``count`` is an integer literal within
    signed 64 bits (other members ignored), else null; ``error`` names the
    fault, null when the value decodes.
    """
    text = value_bytes.cast("string")
    text = F.when(F.is_valid_utf8(text), text)
    found = read_object(text, "count: variant")
    obj = found.isNotNull()
    member = found.getField("count")
    twice = F.size(F.filter(F.json_object_keys(text), lambda k: k == "count")) > 1
    kind = F.schema_of_variant(member)
    # The plain form {"count":N} with at most 18 digits is certainly valid and
    # in range; it is read without a JSON parse. Everything else is parsed.
    plain = text.rlike('\\A\\{"count":-?(0|[1-9][0-9]{0,17})\\}\\z')
    count = (F.when(plain, F.regexp_extract(text, "(-?[0-9]+)", 1).cast("bigint"))
             .when((kind == "BIGINT") & ~twice, F.try_variant_get(member, "$", "bigint")))
    error = (
        F.when(plain, F.lit(None).cast("string"))
        .when(value_bytes.isNull(), F.lit("tombstone"))
        .when(text.isNull(), F.lit("not UTF-8"))
        .when(~obj, F.when(is_single_json(text), F.lit("not a JSON object")).otherwise(F.lit("not valid JSON")))
        .when(twice, F.lit("member count is repeated"))
        .when(member.isNull(), F.lit("member count is missing"))
        .when(kind == "VOID", F.lit("member count is null"))
        .when(kind == "STRING", F.lit("member count is a string"))
        .when(kind.startswith("DECIMAL"), F.lit("member count is a fraction or beyond 64 bits"))
        .when(kind != "BIGINT", F.concat(F.lit("member count has type "), kind))
    )
    return count, error
