"""Column expressions over message payloads.

All of them are built-in Spark SQL expressions, so they run inside the JVM
with the rest of the plan; no Python runs per row.

Acceptance follows strict JSON as Python's ``json.loads`` reads it: the text
must be valid UTF-8 holding exactly one JSON object, with only white space
(space, tab, CR, LF) around it.  Spark's JSON readers stop after the first
complete value and ignore what follows, so each payload is read twice, once
inside ``[ ... ]`` and once inside ``{"k": ... }``.  Trailing text after the
object can only go unnoticed by one wrapper if it starts with that wrapper's
closing bracket, and then the other wrapper rejects it; so a payload is one
object exactly when both readings succeed and the first holds one element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons for rejecting a message, in the order they are tested.
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
MISSING_URL = "missing_url"
MISSING_REVIEW = "missing_review"
BAD_URL_TYPE = "bad_url_type"
REASONS = (BAD_UTF8, BAD_JSON, MISSING_URL, MISSING_REVIEW, BAD_URL_TYPE)

# The review value that scores 1.0; anything else scores 0.0.
POSITIVE = "positive"

# Strict JSON: no single quotes, unquoted names, comments or stray escapes.
# NaN and Infinity are accepted as numbers, as Python's reader does.
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "true",
    # Ignored keys may hold values of any depth and length.
    "maxNestingDepth": "2147483647",
    "maxNumLen": "2147483647",
    "mode": "PERMISSIVE",
}

# Only url and review are kept, as variants, so that a missing key (SQL
# null) differs from a JSON null, and non-string values keep their type.
_OBJECT_SCHEMA = "k struct<url: variant, review: variant>"
_ARRAY_SCHEMA = "array<struct<url: variant>>"


def utf8_text(value: Column) -> Column:
    """The payload decoded as strict UTF-8, or null when the bytes are not.

    Stray, truncated and overlong sequences, encoded surrogates and code
    points above U+10FFFF are all invalid; nothing is replaced.  A leading
    byte-order mark stays as U+FEFF.
    """
    raw = value.cast("string")
    return F.when(F.call_function("is_valid_utf8", raw), raw)


def json_element_count(text: Column) -> Column:
    """Number of top-level JSON values in ``text``, read inside ``[ ]``.

    Null when the wrapped text is not valid JSON.  ``json_array_length``
    tokenises strictly and cheaply but refuses NaN and Infinity, which
    count as numbers here, and very deep or long values; what it refuses is
    read with ``from_json``.
    """
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.coalesce(F.call_function("json_array_length", wrapped),
                      F.array_size(F.from_json(wrapped, _ARRAY_SCHEMA, _JSON_OPTIONS)))


def json_url_review(text: Column) -> Column:
    """``struct<url: variant, review: variant>`` of the object in ``text``.

    Null when the text, read as the value of a key, is not a JSON object.
    A repeated key keeps its last value; other keys are skipped.
    """
    wrapped = F.concat(F.lit('{"k":'), text, F.lit("}"))
    return F.from_json(wrapped, _OBJECT_SCHEMA, _JSON_OPTIONS).getField("k")


def json_entries(text: Column) -> Column:
    """``map<string, variant>`` of the object in ``text``, in order and with repeated keys.

    Null when the text, read as the value of a key, is not a JSON object.
    """
    wrapped = F.concat(F.lit('{"k":'), text, F.lit("}"))
    return F.from_json(wrapped, "k map<string, variant>", _JSON_OPTIONS).getField("k")


def entry_named(entries: Column, name: str, *spellings: str) -> Column:
    """The value of the last key ``name``; without one, that of the last key equal to a spelling but for its case."""
    def last(matches) -> Column:
        return F.try_element_at(F.filter(F.map_entries(entries), lambda entry: matches(entry.getField("key"))), F.lit(-1))

    exact = last(lambda key: key == name)
    return F.when(exact.isNotNull(), exact.getField("value")).otherwise(
        last(lambda key: F.lower(key).isin(*spellings)).getField("value"))


def variant_type(v: Column) -> Column:
    """Type name of a variant value: STRING, VOID (JSON null), BIGINT, ..."""
    return F.call_function("schema_of_variant", v)


def variant_string(v: Column) -> Column:
    """The string held by a variant, or null when it holds another type."""
    return F.when(variant_type(v) == "STRING",
                  F.call_function("variant_get", v, F.lit("$"), F.lit("string")))


def url_review_json(value: Column, url: Column, review: Column) -> Column:
    """Compact JSON of the url and review of an accepted payload.

    Reviews that are no strings are read from the payload again as text, since
    a variant would round integers of more than 38 digits.
    """
    def written(name: str, field: Column) -> Column:
        only = F.to_json(F.struct(field.alias(name)), {"ignoreNullFields": "false"})
        return F.substring(only, 2, F.length(only) - 2)

    as_text = F.from_json(value.cast("string"), "review string", _JSON_OPTIONS).getField("review")
    number = variant_type(review).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") & as_text.rlike("^-?[0-9]+$")
    return F.concat(F.lit("{"), written("url", url), F.lit(","),
                    F.when(number, F.concat(F.lit('"review":'), as_text)).otherwise(written("review", review)),
                    F.lit("}"))


def reject_reason(text: Column, element_count: Column, fields: Column) -> Column:
    """The first reason to reject a message, or null when it is accepted."""
    one_object = F.coalesce(element_count == 1, F.lit(False)) & fields.isNotNull()
    url_type = variant_type(fields.getField("url"))
    return (F.when(text.isNull(), F.lit(BAD_UTF8))
            .when(~one_object, F.lit(BAD_JSON))
            .when(fields.getField("url").isNull(), F.lit(MISSING_URL))
            .when(fields.getField("review").isNull(), F.lit(MISSING_REVIEW))
            .when(~url_type.isin("STRING", "VOID"), F.lit(BAD_URL_TYPE)))


def review_score(review: Column) -> Column:
    """1.0 when the review is exactly the string ``positive``, else 0.0.

    No trimming, case folding or normalisation; null scores 0.0.
    """
    return F.when(review == F.lit(POSITIVE), F.lit(1.0)).otherwise(F.lit(0.0))
