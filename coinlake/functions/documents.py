"""Landed JSON documents: one object per file, with every number kept as it was written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole strings, what lies between them, or a quote that nothing closes.
JSON_PARTS = r'"(?:[^"\\]++|\\.)*+"|[^"]++|"'
# A number of JSON's grammar, or NaN, that stands alone where a value may end; keys never match.
BARE_NUMBER = r"(?<![^\s:,\[])(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN)(?=\s*+(?:[,\]}]|$))"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def quote_numbers(body: Column) -> Column:
    """A file's text on one line with its bare numbers quoted, because parsing would write them anew
    (``1.50`` as ``1.5``)."""
    plain = lambda x: F.regexp_replace(F.regexp_replace(x, BARE_NUMBER, '"$1"'), r"[\r\n]", " ")
    parts = F.regexp_extract_all(body, F.lit(JSON_PARTS), F.lit(0))
    return F.array_join(F.transform(parts, lambda x: F.when(F.startswith(x, F.lit('"')), x).otherwise(plain(x))), "")


def _only_element(text: Column, fields: T.StructType) -> Column:
    """``fields`` of the object in a text; NULL if the text does not end with it.

    The text is read as the only element of a list with a member after it, so whatever follows
    the object shows.
    """
    whole = T.StructType([T.StructField("listed", T.ArrayType(fields)), T.StructField("complete", T.BooleanType())])
    read = F.from_json(F.concat(F.lit('{"listed": ['), text, F.lit('], "complete": true}')), whole, STRICT)
    return F.when(read["complete"] & (F.size(read["listed"]) == 1), read["listed"][0])


def is_object(text: Column) -> Column:
    """Whether a text with quoted numbers is exactly one JSON object.

    A field that no document has is asked for.  Asking for others would not do: parsing gives the
    fields before a value that is no JSON as if the text were whole.
    """
    return _only_element(text, T.StructType([T.StructField("", T.StringType())])).isNotNull()


def read_object(text: Column, fields: T.StructType) -> Column:
    """``fields`` of a text with quoted numbers that is exactly one JSON object; NULL for any other."""
    return F.when(is_object(text), _only_element(text, fields))
