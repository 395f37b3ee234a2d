"""Code proposal: a deterministic hash of (seed, attempt, url_key).

The per-character distribution follows a coin flip between a letter and a
digit: each 16-bit slice of the SHA-256 hex digest, modulo 520, picks a letter
(``v < 260``, one of 52) or a digit (``v >= 260``, one of 10).  Anyone who knows
the seed can recompute a key's code, and task retries always agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 52 code letters in the order the hash indexes them.
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A SHA-256 hex digest has 64 digits, four per character.
MAX_CODE_LENGTH = 16
# A code that can never be allocated: it always routes to the shorten form.
RESERVED_CODE_KEYS = ("submit",)


def proposed_code(url_key, seed: int = 0, attempt=0, code_length: int = 6) -> Column:
    """Code proposed for ``url_key`` in round ``attempt`` (int or Column)."""
    if not 1 <= code_length <= MAX_CODE_LENGTH:
        raise ValueError(f"code_length must be 1..{MAX_CODE_LENGTH}, got {code_length}")
    key = F.col(url_key) if isinstance(url_key, str) else url_key
    att = attempt if isinstance(attempt, Column) else F.lit(int(attempt))
    digest = F.sha2(F.concat(F.lit(f"{int(seed)}:"), att.cast("string"), F.lit(":"), key), 256)
    chars = []
    for i in range(code_length):
        v = F.conv(F.substring(digest, 4 * i + 1, 4), 16, 10).cast("int") % 520
        letter = F.substr(F.lit(LETTERS), (v % 52) + 1, F.lit(1))
        chars.append(F.when(v < 260, letter).otherwise((v % 10).cast("string")))
    return F.concat(*chars)
