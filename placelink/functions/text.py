"""Text functions used to stage and match names, addresses and codes.

Every function takes and returns a Spark ``Column`` and stays inside the JVM
(no Python UDF), so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab..carriage return, space, next line,
# no-break space, ogham space mark, en quad..hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Legal-form abbreviations removed from clean names, tried in this order at
# each position (so "sasu" loses "sas" and keeps "u").
LEGAL_FORMS = ("sarl", "sas", "eurl", "scs", "scop", "sasu", "scic")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing Unicode White_Space; inner text and '' stay."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


@functools.lru_cache(maxsize=1)
def ascii_folding_map() -> tuple[str, str]:
    """(from, to) strings mapping each non-ASCII code point to the single
    ASCII letter or digit left in its canonical (NFD) decomposition.

    Built from the rule rather than listed: it is exactly what "decompose to
    NFD, then delete everything but ASCII letters and digits" does to one
    character. No code point decomposes to two or more such characters.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        kept = [x for x in unicodedata.normalize("NFD", ch) if x.isascii() and x.isalnum()]
        if len(kept) == 1:
            src.append(ch)
            dst.append(kept[0])
    return "".join(src), "".join(dst)


def legal_form_pattern(forms: tuple[str, ...] = LEGAL_FORMS) -> str:
    return "(" + "|".join(forms) + ")"


def clean_name(c: Column | str, legal_forms: tuple[str, ...] = LEGAL_FORMS) -> Column:
    """Normalise a name for fuzzy matching.

    NFD-decompose, delete all but ASCII letters and digits, lowercase, then
    delete legal-form substrings in one left-to-right pass. Null stays null.
    """
    src, dst = ascii_folding_map()
    folded = F.translate(_col(c), src, dst)
    ascii_only = F.regexp_replace(folded, F.lit("[^a-zA-Z0-9]"), F.lit(""))
    return F.regexp_replace(F.lower(ascii_only), F.lit(legal_form_pattern(legal_forms)), F.lit(""))


def name_distance(a: Column | str, b: Column | str) -> Column:
    """Levenshtein distance in characters as a long; null if either is null."""
    return F.levenshtein(_col(a), _col(b)).cast("bigint")


def full_address(street: Column | str, postal_code: Column | str, town: Column | str) -> Column:
    """``<street> - <postal code> <town>``; null when any part is null."""
    return F.concat(_col(street), F.lit(" - "), _col(postal_code), F.lit(" "), _col(town))


def join_present(*parts: Column | str, sep: str = " ") -> Column:
    """Join the non-null parts with ``sep``, skipping nulls."""
    return F.concat_ws(sep, *[_col(p) for p in parts])


def extract_first(c: Column | str, pattern: str, group: int = 1) -> Column:
    """First capture of the first match of ``pattern``; null when none."""
    got = F.regexp_extract(_col(c), pattern, group)
    return F.when(_col(c).rlike(pattern), got)


# Characters kept as they are by ``url_quote``: unreserved characters and "/".
URL_SAFE = "A-Za-z0-9_.~/-"


def url_quote(c: Column | str) -> Column:
    """Percent-encode UTF-8 bytes, keeping ``A-Z a-z 0-9 _ . - ~ /``.

    Spark's ``url_encode`` is form encoding: space becomes ``+``, ``/`` and
    ``~`` are escaped and ``*`` is kept. Those four cases are rewritten.
    """
    enc = F.url_encode(_col(c))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%2F"), F.lit("/"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def is_whole_number(c: Column | str) -> Column:
    return _col(c).rlike(r"\A[+-]?[0-9]+\z")


# A plain decimal number: optional sign, digits with at most one point,
# optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def lenient_double(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    return F.when(_col(c).rlike(DECIMAL_PATTERN), _try_cast(_col(c), "double"))


def lenient_long(c: Column | str) -> Column:
    """Text to a 64-bit integer when it is only digits (optional sign) and fits."""
    return F.when(is_whole_number(c), _try_cast(_col(c), "bigint"))


def strict_long(c: Column | str, what: str = "value") -> Column:
    """Text to a 64-bit integer; null stays null, anything else fails the job."""
    col = _col(c)
    parsed = F.when(is_whole_number(col), _try_cast(col, "bigint"))
    return F.when(col.isNull(), F.lit(None).cast("bigint")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), col)).cast("bigint")
    )


def _try_cast(c: Column, to: str) -> Column:
    return c.try_cast(to)


def decimal_text(c: Column | str, min_fraction_digits: int = 0) -> Column:
    """Shortest plain decimal text (no exponent) that reads back to the double.

    ``min_fraction_digits=1`` writes ``3.0`` rather than ``3``.
    """
    text = _col(c).cast("string")
    # Very small and very large numbers come with an exponent; a decimal has none.
    small = F.abs(_col(c)) < 1
    plain = F.when(small, text.try_cast("decimal(38,37)").cast("string")).otherwise(
        text.try_cast("decimal(38,10)").cast("string"))
    plain = F.regexp_replace(plain, r"(\.[0-9]+?)0+\z", "$1")
    text = F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
    return text if min_fraction_digits else F.regexp_replace(text, r"\.0\z", "")
