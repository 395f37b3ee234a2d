"""Find secrets in texts: fixed patterns, and literals assigned to sensitive names.

Beside the fixed patterns, a text is read as source or configuration: names with
the literals assigned to them.  A name that is assigned another name takes over its
literal, also if that is only assigned further down.  A literal counts as a secret if the name it reaches is a sensitive one
and the literal looks like a value that somebody generated.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm.common import columns_named, read_table, slices

Span = tuple[int, int, int]
Extent = tuple[int, int]

KINDS = ["assign", "access", "hex", "named"]
ASSIGN, ACCESS, HEX, NAMED = range(4)

ASSIGNED = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
LEAST_ASSIGNED, LEAST_ACCESS = 8, 16
# Any of these in lower case must stand in a text that has an assignment pattern.
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

# A name, a sign of assignment, and a literal in three quotes, a key in PEM form, a quoted
# literal, a bare value or another name.
# A name is taken whole or not at all, which keeps the search linear on long runs of letters.
STATEMENT = re.compile(
    r"""(?<![\w.-])["']?([A-Za-z_][\w.-]*+)["']?[ \t]*(?::=|=>|[:=](?!=))[ \t]*"""
    r"""(?:\"{3}((?s:.*?))\"{3}|'{3}((?s:.*?))'{3}|(?:["']|\|[+-]?\s*+)?(-----BEGIN [A-Z ]+-----[^-]+-----END [A-Z ]+-----)"""
    r"""|"([^"\n]+)"|'([^'\n]+)'|([^\s"',;{}()\[\]]+))"""
)
BARE = 7
PEM_LINE = re.compile(r"-----[A-Z ]+-----")
NAME = re.compile(r"[A-Za-z_][\w.-]*")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
# How much each part of a name hints at a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "credential": 0.8,
    "credentials": 0.8, "apikey": 1.0, "key": 0.5, "private": 0.4, "auth": 0.4, "access": 0.3, "api": 0.3,
}
LEAST_SCORE = 1.0
LEAST_LITERAL = 8


def base_spans(text: str) -> list[Span]:
    """Start, kind and end of each match of the fixed patterns."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGNED_NAMES):
        found += [(m.start(), ASSIGN, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), ACCESS, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    return found + [(m.start(), HEX, m.end()) for m in HEX_RUN.finditer(text)]


def name_score(name: str) -> float:
    """How strongly a name says that its value is a secret."""
    return sum(SENSITIVE.get(part.lower(), 0) for part in set(NAME_PARTS.findall(name)))


def literal_score(literal: str) -> float:
    """From 0 for plain words to about 1 for generated values: bits per character and mixed signs.

    Line breaks with the white space around them, and the first and last line of PEM, don't count.
    """
    literal = "".join(map(str.strip, PEM_LINE.sub("", literal).splitlines()))
    if len(literal) < LEAST_LITERAL or re.search(r"\s|^https?:|^\$|^<", literal):
        return 0.0
    size = len(literal)
    bits = -sum(n / size * math.log2(n / size) for n in Counter(literal).values())
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", r"\d", r"[^\w]"))
    return min(bits / 4, 1) * (0.4 + 0.3 * min(kinds - 1, 2))


def named_spans(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through other names."""
    if "=" not in text and ":" not in text:
        return []
    # Each name with the span of its value, and the value if it may be a name itself.
    statements = [
        (m[1], m.span(m.lastindex), m[BARE] if m.lastindex == BARE and NAME.fullmatch(m[BARE]) else None)
        for m in STATEMENT.finditer(text)
    ]
    first = {name: (span, source) for name, span, source in reversed(statements)}
    # The literal that a name stands for: by the last assignment so far, or by the first one further down.
    literals: dict[str, Extent] = {}
    ahead: dict[str, Extent] = {}
    found = set()
    for name, span, source in statements:
        passed = set()
        while source is not None and source not in passed:
            if source in literals or source in ahead:
                span, source = literals.get(source) or ahead[source], None
            else:
                passed.add(source)
                span, source = first.get(source, (span, None))
        ahead.update(dict.fromkeys(passed, span))
        literals[name] = span
        if (hint := name_score(name)) and hint + literal_score(text[span[0] : span[1]]) >= LEAST_SCORE + 0.5:
            found.add((span[0], NAMED, span[1]))
    return list(found)


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Base spans, and those with the further ones that no base span covers; both in order."""
    base = sorted(base_spans(text))
    more = [s for s in named_spans(text) if not any(b[0] <= s[0] and s[2] <= b[2] for b in base)]
    return base, sorted([*base, *more])


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    for batch in slices(batches):
        found = [all_spans(text or "") for text in batch.column("text").to_pylist()]
        counts = [pa.array([sum(s[1] == kind for s in base) for base, _ in found], pa.int64()) for kind in (ASSIGN, ACCESS, HEX)]
        digests = [hashlib.sha256(as_text(base).encode()).hexdigest() for base, _ in found]
        spans = [as_text(spans) for _, spans in found]
        columns = [batch.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.array(spans, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Scan every whole text.

    Returns for every row ``doc_id``, the numbers of matches of the fixed patterns
    ``n_assign, n_access, n_hex``, the SHA-256 of their spans, and ``spans``, which has
    those of assigned literals (``named``) too, as ``kind:start:end`` in code points.
    Null and empty texts have no span.
    """
    texts = columns_named(docs, ["doc_id", "text"]).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return find_secrets(read_table(spark, tables_dir, "documents"))
