"""Column functions for JSON message payloads.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and work the same on batch tables and streams.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column) -> Column:
    """Text of a binary payload read as UTF-8; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# Standard JSON only: no single quotes, no bare or quoted NaN and Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_value(text: Column) -> Column:
    """True when the text is one whole JSON value.

    A parser stops behind the first value it can close, so the text is read
    both as the only element of an array and as the only field of an object:
    no text can close the two.
    """
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(element) == 1) & is_json_field(text), F.lit(False))


def is_json_field(text: Column) -> Column:
    """True when the text can stand as the only value of an object."""
    return F.coalesce(F.size(F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))) == 1, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is one whole JSON object (``{}`` included)."""
    return F.coalesce(text.rlike(r"\A[ \t\r\n]*\{"), F.lit(False)) & is_json_value(text)


def payload_status(value: Column, text: Column) -> Column:
    """``null``, ``empty`` or ``malformed`` for unusable payloads, else null.

    The caller names the usable cases (``ok``, ``bad_field``).
    """
    return (F.when(value.isNull(), F.lit("null"))
            .when(F.octet_length(value) == 0, F.lit("empty"))
            .when(~is_json_object(text), F.lit("malformed")))


def set_json_field(text: Column, name: str, json_value: Column) -> Column:
    """The JSON object in ``text`` with field ``name`` set to ``json_value``.

    ``json_value`` is JSON text (for example a number's digits).  The field
    is added when absent and replaced when present; every other field keeps
    its JSON value, unknown fields included.  Text that is not a JSON object
    gives null.  An object that repeats a key further inside can't be taken
    apart; it stays as it is, with the field added at its end, where readers
    let it win.
    """
    fields = F.from_json(text, "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: k != F.lit(name))
    body = F.to_json(kept)
    member = F.concat(F.lit(json.dumps(name, ensure_ascii=False) + ":"), json_value)
    whole = F.rtrim(F.regexp_replace(text, r"\s+\z", ""))
    added = F.concat(whole.substr(F.lit(1), F.length(whole) - 1), F.lit(","), member, F.lit("}"))
    return (F.when(~is_json_object(text), F.lit(None).cast("string"))
            .when(fields.isNull(), added)
            .when(F.size(kept) == 0, F.concat(F.lit("{"), member, F.lit("}")))
            .otherwise(F.concat(body.substr(F.lit(1), F.length(body) - 1),
                                F.lit(","), member, F.lit("}"))))


def compact_json(text: Column) -> Column:
    """A JSON object re-written on one line with non-ASCII text unescaped.

    An object that repeats a key further inside keeps its text, put on one line.
    """
    one_line = F.regexp_replace(text, r"[\r\n]+", " ")
    return F.when(is_json_object(text), F.coalesce(F.to_json(F.from_json(text, "map<string,variant>")), one_line))


def epoch_millis_json(ts: Column) -> Column:
    """A timestamp as the JSON text of its epoch milliseconds."""
    return F.unix_millis(ts).cast("string")
