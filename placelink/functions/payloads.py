"""Reading fields out of logged JSON responses.

Logged payloads are JSON documents, but some were stored as a JSON string
literal wrapping the document. ``document`` undoes that wrapping; the field
extractors then find each field independently as its first occurrence in
document text order, so two fields may come from different hits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelink.functions.text import extract_first


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_string_value(literal_body: Column) -> Column:
    """Decode JSON string escapes of ``literal_body`` (text between quotes)."""
    return F.get_json_object(F.concat(F.lit('{"v":"'), literal_body, F.lit('"}')), "$.v")


def document(response: Column | str) -> Column:
    """The JSON document of a logged response: the text inside a JSON string
    literal when the response is one, else the response unchanged."""
    r = _col(response)
    wrapped = F.ltrim(r).startswith('"')
    unwrapped = F.get_json_object(F.concat(F.lit('{"v":'), r, F.lit("}")), "$.v")
    return F.when(wrapped, unwrapped).otherwise(r)


# Unquoted JSON number value of a key.
_NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
# Body of a JSON string value, escapes included (possessive, so long texts
# do not recurse).
_STRING_BODY = r'((?:[^"\\]++|\\.)*+)'


def key_pattern(key: str) -> str:
    return '"' + key + r'"\s*:\s*'


def _first_number(doc: Column, pattern: str) -> Column:
    """Capture of the first match; a number is never empty, so '' means no match."""
    return F.nullif(F.regexp_extract(doc, pattern, 1), F.lit(""))


def first_unquoted_number(doc: Column, key: str) -> Column:
    """First ``"key": <number>`` value in text order, as text."""
    return _first_number(doc, key_pattern(key) + _NUMBER)


def first_unquoted_integer(doc: Column, key: str) -> Column:
    return _first_number(doc, key_pattern(key) + r"(-?[0-9]+)(?![0-9.eE])")


def first_quoted_decimal(doc: Column, key: str) -> Column:
    """First ``"key": "<digits and points>"`` value in text order, as text."""
    return _first_number(doc, key_pattern(key) + r'"([0-9.]+)"')


def has_key(doc: Column, key: str) -> Column:
    return doc.rlike(key_pattern(key))


def google_rating(doc: Column) -> Column:
    return first_unquoted_number(doc, "rating").try_cast("double")


def google_rating_count(doc: Column) -> Column:
    return first_unquoted_integer(doc, "userRatingCount").try_cast("bigint")


def google_display_name(doc: Column) -> Column:
    """Decoded ``text`` of the first ``displayName`` object."""
    pattern = key_pattern("displayName") + r'\{[^{}]*?"text"\s*:\s*"' + _STRING_BODY + '"'
    return json_string_value(extract_first(doc, pattern))


def tripadvisor_rating(doc: Column) -> Column:
    return first_quoted_decimal(doc, "rating").try_cast("double")


def tripadvisor_review_count(doc: Column) -> Column:
    text = first_quoted_decimal(doc, "num_reviews")
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint")).otherwise(
        text.try_cast("decimal(38,6)").try_cast("bigint")
    )


def first_hit_location_id(doc: Column) -> Column:
    """``location_id`` of the first element of ``data``; later hits are ignored."""
    return F.get_json_object(doc, "$.data[0].location_id")


def top_level_location_id(doc: Column) -> Column:
    return F.get_json_object(doc, "$.location_id")


def has_nonempty_array(doc: Column, key: str) -> Column:
    """True when the document's top-level ``key`` is a non-empty array."""
    return F.coalesce(F.json_array_length(F.get_json_object(doc, f"$.{key}")) > 0, F.lit(False))
