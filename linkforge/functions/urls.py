"""URL rules: stored form, match key, target host, syntax checks, IPv4 test.

Every function takes and returns a ``Column`` so that the rules stay inside
whole-stage code generation.  Patterns use ``\\z`` for "end of text" because
Java's ``$`` also matches before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One leading "http://" or "https://", matched case-sensitively: the stored form
# drops exactly this prefix and keeps any other scheme ("HTTP://", "ftp://").
STORED_PREFIX = r"^https?://"
# The same prefix in any letter case: redirects never repeat the stored scheme.
ANY_CASE_PREFIX = r"(?i)^https?://"
# A URL "has a scheme" when it starts with letter, then letters, digits, '+',
# '.' or '-', then "://".
HAS_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*://"
# Host: after the first "://", less user info ending in '@' (no '/', '?', '#'),
# up to the first '/', '?', '#' or ':'.
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)"
# A dotted-quad IPv4 address: four decimal octets 0-255 without leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4 = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stored_link(url) -> Column:
    """The URL less one leading case-sensitive ``http://`` or ``https://``."""
    return F.regexp_replace(_col(url), STORED_PREFIX, "")


def link_key(link) -> Column:
    """Case-free match key of a link (Unicode lower case)."""
    return F.lower(_col(link))


def redirect_target(link) -> Column:
    """A stored link less one leading ``http://``/``https://`` in any letter case."""
    return F.regexp_replace(_col(link), ANY_CASE_PREFIX, "")


def target_host(url) -> Column:
    """Lower-case host of a URL, completing scheme-less URLs with ``http://``.

    Empty hosts become NULL; ports are not checked.
    """
    url = _col(url)
    full = F.when(url.rlike(HAS_SCHEME), url).otherwise(F.concat(F.lit("http://"), url))
    return F.nullif(F.lower(F.regexp_extract(full, HOST, 1)), F.lit(""))


def syntax_status(url, host) -> Column:
    """First failing syntax check of a submission, or NULL when all pass.

    ``empty`` (NULL or '', not trimmed), ``no_host``, then ``has_space``
    (U+0020 only; tabs and newlines pass).
    """
    url, host = _col(url), _col(host)
    return (
        F.when(url.isNull() | (url == ""), F.lit("empty"))
        .when(host.isNull(), F.lit("no_host"))
        .when(url.contains(" "), F.lit("has_space"))
    )


def is_ipv4(value) -> Column:
    """True for an exact dotted-quad IPv4 address (NULL input gives false)."""
    return F.coalesce(_col(value).rlike(IPV4), F.lit(False))


def starts_with_stored_prefix(link) -> Column:
    """True when a stored link still carries a case-sensitive scheme prefix."""
    return F.coalesce(_col(link).rlike(STORED_PREFIX), F.lit(False))
