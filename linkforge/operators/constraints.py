"""Registry constraints: no NULLs, declared lengths, case-free unique link and code.

Duplicate detection groups by key and keeps keys seen more than once (a
partially aggregated count), then semi-joins the rows of those keys back.  On
a clean registry the duplicate-key table is empty, so AQE broadcasts it and
the registry is scanned once per key without a second shuffle.  A window
count per key would instead pull a whole duplicate group into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge import schemas

_KEYS = {"duplicate_link": "long_link", "duplicate_code": "short_link_ID"}


def _row_violations(links: DataFrame, code_length: int) -> DataFrame:
    limits = {
        "long_link": schemas.MAX_LINK_LENGTH,
        "short_link_ID": max(code_length, schemas.MAX_CODE_LENGTH),
        "entry_source_ip": schemas.MAX_IP_LENGTH,
    }
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in schemas.LINK_COLUMNS]
    checks += [F.when(F.length(c) > n, F.lit(f"too_long_{c}")) for c, n in limits.items()]
    any_broken = F.coalesce(*checks).isNotNull()
    return (
        links.filter(any_broken)
        .select("entry", F.explode(F.array(*checks)).alias("violation"))
        .filter(F.col("violation").isNotNull())
    )


def _duplicates(
    links: DataFrame, violation: str, column: str, keys_from: DataFrame | None = None, exact_links: bool = False
) -> DataFrame:
    key = F.col(column) if exact_links and column == "long_link" else F.lower(column)
    keyed = links.select("entry", key.alias("k")).filter(F.col("k").isNotNull())
    if keys_from is not None:
        wanted = keys_from.select(key.alias("k")).filter(F.col("k").isNotNull()).distinct()
        keyed = keyed.join(wanted, "k", "left_semi")
    repeated = keyed.groupBy("k").count().filter(F.col("count") > 1).select("k")
    return keyed.join(repeated, "k", "left_semi").select("entry", F.lit(violation).alias("violation"))


def check_constraints(
    links: DataFrame, code_length: int = schemas.MAX_CODE_LENGTH, exact_links: bool = False
) -> DataFrame:
    """One row per distinct ``(entry, violation)``; empty on a clean registry.

    ``code_length`` is the longest code that the registry may hold.  With ``exact_links``
    links may differ in letter case alone; codes never may.
    """
    parts = [_row_violations(links, code_length)] + [_duplicates(links, v, c, exact_links=exact_links) for v, c in _KEYS.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def check_after_append(before: DataFrame, added: DataFrame, code_length: int = schemas.MAX_CODE_LENGTH) -> DataFrame:
    """Violations that appending ``added`` to ``before`` would create.

    Only keys of the added rows are looked for among the old rows, so the
    registry is scanned but never reshuffled when the batch is small.
    """
    both = before.unionByName(added)
    parts = [_row_violations(added, code_length)] + [_duplicates(both, v, c, keys_from=added) for v, c in _KEYS.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


class ConstraintViolation(RuntimeError):
    """The registry would break its declared constraints."""


def require_clean(violations: DataFrame, what: str) -> None:
    """Fail when ``violations`` has a row; shows a few of them."""
    sample = violations.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r['entry']}:{r['violation']}" for r in sample)
        raise ConstraintViolation(f"{what}: registry constraints broken ({shown} ...)")
