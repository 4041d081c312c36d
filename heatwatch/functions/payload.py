"""JSON payload codec on Spark's VARIANT type.

Devices send UTF-8 JSON.  A payload is *readable* when it is exactly one JSON
value: NaN, Infinity and -Infinity count as numbers and a repeated key keeps its
last value (the session must set ``spark.sql.variant.allowDuplicateKeys``, see
``heatwatch.session``); single quotes, truncation, trailing text, invalid
UTF-8 and empty or null bodies are not readable.

Spark's JSON reader stops after the first complete value, so trailing text is
caught by parsing the text as ``[text]``, which also yields the value itself.
Only a ``]`` can close that early, so text with one is parsed as ``{"k":text}``
too.  One value plus leftovers fails at least one of the two: ``[v]`` only
closes early when the leftovers start with ``]`` and ``{"k":v}`` only when
they start with ``}`` or continue the object.

Spark's reader also takes ``+INF``, ``-INF`` and ``+Infinity`` as numbers,
which strict JSON readers refuse; a payload using them outside a string is
not readable.

Everything here is a Column expression evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# A JSON string literal (possessive, so long strings do not backtrack), and the
# non-standard number spellings Spark's reader accepts.
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_LENIENT_NUMBER = r"[+-]INF|\+Infinity"


def _lenient_numbers(text: Column) -> Column:
    """True when ``text`` uses ``+INF``, ``-INF`` or ``+Infinity`` outside strings.
    Only texts containing those letters are scanned."""
    maybe = text.contains("INF") | text.contains("+Infinity")
    outside = F.regexp_replace(text, _STRING_LITERAL, '""')
    return F.when(maybe, outside.rlike(_LENIENT_NUMBER)).otherwise(F.lit(False))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_attempts(payload: Column | str) -> Column:
    """The wrapped parses of a payload: STRUCT<as_array VARIANT, member_ok BOOLEAN,
    text_ok BOOLEAN>.  Use ``readable_value`` to turn it into the value."""
    body = _col(payload)
    text = body.cast("string")
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "variant", _STRICT)
    as_member = F.from_json(F.concat(F.lit('{"k":'), text, F.lit("}")), "variant", _STRICT)
    return F.struct(
        as_array.alias("as_array"),
        F.when(text.contains("]"), as_member.isNotNull()).otherwise(F.lit(True)).alias("member_ok"),
        (body.isNotNull() & F.is_valid_utf8(body) & ~_lenient_numbers(text)).alias("text_ok"),
    )


def readable_value(attempts: Column) -> Column:
    """The JSON value of a readable payload as VARIANT, else NULL (see module notes)."""
    value = F.try_variant_get(attempts["as_array"], "$[0]", "variant")
    second = F.try_variant_get(attempts["as_array"], "$[1]", "variant")
    readable = attempts["text_ok"] & attempts["member_ok"] & value.isNotNull() & second.isNull()
    return F.when(readable, value)


def json_type(value: Column) -> Column:
    """Type name of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    OBJECT<...>, ARRAY<...>, VOID for JSON null; NULL for an absent value."""
    return F.schema_of_variant(value)


def field(value: Column, name: str) -> Column:
    """A top-level member of a JSON object as VARIANT (NULL when absent or not an object)."""
    return F.try_variant_get(value, f"$.{name}", "variant")


_NUMBER_NAMES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]
_INTEGER_NAMES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def member_types(value: Column, names: list[str]) -> Column:
    """STRUCT of the JSON type names of the named members (NULL when absent)."""
    return F.struct(*[json_type(field(value, n)).alias(n) for n in names])


def type_is_number(t: Column) -> Column:
    return F.coalesce(t.isin(_NUMBER_NAMES) | t.startswith("DECIMAL"), F.lit(False))


def type_is_integer(t: Column) -> Column:
    """A JSON integer literal.  Decimal literals such as ``2.0`` are stored
    without trailing zeros (``DECIMAL(1,0)``) and are not integers; integer
    literals too large for BIGINT become DECIMAL and fit no INT either."""
    return F.coalesce(t.isin(_INTEGER_NAMES), F.lit(False))


def type_is_text(t: Column) -> Column:
    return F.coalesce(t == "STRING", F.lit(False))


def type_is_null(t: Column) -> Column:
    return F.coalesce(t == "VOID", F.lit(False))


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def as_double(member: Column) -> Column:
    return F.try_variant_get(member, "$", "double")


def as_text(member: Column) -> Column:
    return F.try_variant_get(member, "$", "string")


def _key_text(key: Column) -> Column:
    quoted = F.to_json(F.array(key))
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)


def _member_texts(members: Column) -> Column:
    """``"key":value`` texts of a MAP<STRING, VARIANT>."""
    return F.transform(
        F.map_entries(members),
        lambda e: F.concat(_key_text(e["key"]), F.lit(":"), F.to_json(e["value"])),
    )


def object_members(value: Column) -> Column:
    """A JSON object's members as MAP<STRING, VARIANT>; NULL for other values."""
    return F.try_variant_get(value, "$", "map<string,variant>")


# Everything up to the next non-finite number outside a string literal, and that number.
_NEXT_NONFINITE = rf'\G((?:[^"NI-]++|{_STRING_LITERAL}|-(?!Infinity))*+)(NaN|-?Infinity)'


def _has_nonfinite(payload: Column) -> Column:
    text = payload.cast("string")
    return text.contains("NaN") | text.contains("Infinity")


def writable_value(value: Column, payload: Column) -> Column:
    """``value``, the parsed ``payload``, with its non-finite numbers as marked strings.

    Spark's variant writer quotes NaN and ±Infinity, so that they look like strings of that
    spelling. The mark, a digest of the payload, tells them apart; ``bare_nonfinite`` takes it
    and the quotes away again.
    """
    marked = F.regexp_replace(payload.cast("string"), F.lit(_NEXT_NONFINITE), F.concat(F.lit('$1"'), F.md5(payload), F.lit('$2"')))
    return F.when(_has_nonfinite(payload), F.from_json(marked, "variant", _STRICT)).otherwise(value)


def bare_nonfinite(text: Column, payload: Column) -> Column:
    """``text``, written from a ``writable_value``, with bare non-finite numbers at any depth."""
    bare = text
    for number in ("NaN", "Infinity", "-Infinity"):
        bare = F.replace(bare, F.concat(F.lit('"'), F.md5(payload), F.lit(f'{number}"')), F.lit(number))
    return F.when(_has_nonfinite(payload), bare).otherwise(text)


def number_text(x: Column) -> Column:
    """JSON text of a DOUBLE: Spark's shortest round-trip spelling, with bare
    ``NaN``/``Infinity``/``-Infinity``; NULL becomes ``null``."""
    return F.coalesce(x.cast("double").cast("string"), F.lit("null"))


def plain_text(x: Column) -> Column:
    """JSON text of a value whose string form has nothing to escape, such as a date; NULL becomes ``null``."""
    return F.coalesce(F.concat(F.lit('"'), x.cast("string"), F.lit('"')), F.lit("null"))


def object_with(value: Column, replacements: dict[str, Column]) -> Column:
    """JSON text of an object keeping all its members except those named in
    ``replacements``, which are set to the given JSON texts."""
    members = F.map_filter(
        object_members(value), lambda k, _v: ~k.isin(list(replacements)))
    added = [F.concat(F.lit(f'"{k}":'), text) for k, text in replacements.items()]
    pieces = F.concat(_member_texts(members), F.array(*added))
    rebuilt = F.concat(F.lit("{"), F.array_join(pieces, ","), F.lit("}"))
    # An object with none of those members is written as a whole and only gets them at its end.
    more = F.concat(F.lit(","), F.concat_ws(",", *added), F.lit("}"))
    opened = F.transform(
        F.array(F.to_json(value)),
        lambda text: F.when(text.startswith('{"'), F.substring(text, F.lit(1), F.length(text) - 1)))[0]
    none = F.lit(True)
    for name in replacements:
        none = none & field(value, name).isNull()
    return F.coalesce(F.when(none, F.concat(opened, more)), rebuilt)
