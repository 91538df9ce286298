"""Parse and validate raw classifier replies as column expressions.

A reply should be a JSON object ``{"sasb_categories": [...], "confidence": ...}``
but may be fenced in code marks, wrapped in prose, truncated, a bare list, or
hold unknown names.  The rule:

1. remove code-fence marks (three backticks, optionally followed by ``json``);
2. if the rest holds ``{``, decode the text from the first ``{`` to the last
   ``}``; if that fails, or there is no ``{``, decode the whole rest;
3. the reply parses when the decoded value is a JSON object;
4. keep, in order and with repeats, the string items of its ``sasb_categories``
   list that are exactly one of the 26 names; absent or not a list gives ``[]``;
5. confidence is its ``confidence`` when exactly high/medium/low, else ``low``.

Decoding uses ``try_parse_json`` (VARIANT), which gives null on malformed text.  An
object that gives a key twice contradicts itself and does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtopics.functions.categories import CATEGORIES, CONFIDENCE_LEVELS

_FENCE = r"```(json)?"


def _strip_fences(reply: Column) -> Column:
    return F.regexp_replace(reply, _FENCE, "")


def _braced(text: Column) -> Column:
    """Text from the first '{' to the last '}' (null when there is none)."""
    first = F.instr(text, "{")
    last = F.length(text) - F.locate("}", F.reverse(text)) + 1
    return F.when((first > 0) & (F.locate("}", F.reverse(text)) > 0) & (last >= first),
                  F.substring(text, first, last - first + 1))


def parse_single(text: Column) -> Column:
    """VARIANT of a text that holds one JSON value and nothing else, else null.

    The parser stops after the first value.  Put into a list and into an object, the text
    must still parse and be their only member, so nothing can follow the value.
    """
    members = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    alone = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull() & (F.size(members) == 1)
    return F.when(alone, F.get(members, F.lit(0)))


def decode_reply(reply) -> Column:
    """VARIANT of the decoded reply, or null when it does not decode."""
    r = F.col(reply) if isinstance(reply, str) else reply
    rest = _strip_fences(r)
    return F.coalesce(parse_single(_braced(rest)), parse_single(rest))


def is_object(variant: Column) -> Column:
    """True when the VARIANT holds a JSON object (false for null)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def valid_categories(variant: Column) -> Column:
    """Valid category names of the reply's ``sasb_categories`` list, in order, with repeats."""
    items = F.try_variant_get(variant, "$.sasb_categories", "array<variant>")
    as_text = F.transform(items, lambda x: F.when(F.schema_of_variant(x) == "STRING",
                                                  F.variant_get(x, "$", "string")))
    valid = F.array(*[F.lit(c) for c in CATEGORIES])
    kept = F.filter(as_text, lambda x: F.coalesce(F.array_contains(valid, x), F.lit(False)))
    return F.coalesce(kept, F.array().cast("array<string>"))


def confidence_of(variant: Column) -> Column:
    c = F.try_variant_get(variant, "$.confidence", "string")
    return F.when(c.isin(*CONFIDENCE_LEVELS), c).otherwise(F.lit("low"))


def parse_reply_columns(reply: str = "reply") -> list[Column]:
    """``sasb_categories``, ``confidence`` and ``parsed`` columns for a raw reply column."""
    v = decode_reply(reply)
    ok = is_object(v)
    return [
        F.when(ok, valid_categories(v)).otherwise(F.array().cast("array<string>"))
         .alias("sasb_categories"),
        F.when(ok, confidence_of(v)).otherwise(F.lit("low")).alias("confidence"),
        ok.alias("parsed"),
    ]

