"""Request rules: routing a raw query string and decoding form values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A parameter named exactly "submit", with or without "=value".
SUBMIT_PARAM = r"(?:^|&)submit(?:=|&|\z)"
# The value of the last parameter named exactly "URL" ('' when it has none).
LAST_URL_PARAM = r"(?s)^(?:.*&)?URL(?:=([^&]*))?(?:&|\z)"
# Tokens of a form value: a percent escape, a run of plain text, or a lone '%'.
_FORM_TOKEN = r"(%[0-9A-Fa-f]{2}|[^%]+|%)"
_ESCAPE = r"^%[0-9A-Fa-f]{2}\z"

ROUTES = ("create", "landing", "lookup", "code_too_long", "code_too_short")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_query(query_string) -> Column:
    """The query string with NULL read as empty."""
    return F.coalesce(_col(query_string), F.lit(""))


def route(query_string, code_length: int = 6) -> Column:
    """Route of a request; the first match wins.

    ``create`` when a parameter is named ``submit``; ``landing`` when empty;
    ``lookup`` when exactly ``code_length`` UTF-8 bytes; otherwise
    ``code_too_long`` or ``code_too_short`` by byte length.
    """
    qs = raw_query(query_string)
    n = F.octet_length(qs)
    return (
        F.when(qs.rlike(SUBMIT_PARAM), F.lit("create"))
        .when(qs == "", F.lit("landing"))
        .when(n == code_length, F.lit("lookup"))
        .when(n > code_length, F.lit("code_too_long"))
        .otherwise(F.lit("code_too_short"))
    )


def form_decode(value) -> Column:
    """Decode an ``application/x-www-form-urlencoded`` value.

    '+' is a space, ``%XX`` escapes are bytes read as UTF-8, and a '%' not
    followed by two hex digits stays literal.  Bytes that are not valid UTF-8
    give NULL (``url_decode`` would substitute U+FFFD instead).
    """
    spaced = F.translate(_col(value), "+", " ")
    tokens = F.regexp_extract_all(spaced, F.lit(_FORM_TOKEN), 1)
    hexed = F.transform(
        tokens,
        lambda t: F.when(t.rlike(_ESCAPE), F.substring(t, 2, 2)).otherwise(F.hex(F.encode(t, "UTF-8"))),
    )
    text = F.unhex(F.array_join(hexed, "")).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def submitted_url(query_string) -> Column:
    """Form-decoded value of the last ``URL`` parameter, '' when there is none."""
    return form_decode(F.regexp_extract(raw_query(query_string), LAST_URL_PARAM, 1))


def code_head(query_string) -> Column:
    """The query string up to, not including, its first '&' or '?'."""
    return F.regexp_extract(raw_query(query_string), r"^([^&?]*)", 1)
