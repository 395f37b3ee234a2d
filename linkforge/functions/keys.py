"""Join keys that keep rows without a key from piling into one partition.

A left join sends every NULL key to the same shuffle partition.  Rows that
cannot match (no host, an IPv4 literal, no URL key, a request that is not a
lookup) get instead a filler made from a hash of one of the row's own columns.
The first character tells keys from fillers, so no key equals a filler whatever
text it holds.  Fillers are deterministic: a retried task routes every row
exactly as the first attempt did.

The lookup side is an aggregate on the plain key.  Joining on ``match_key``
gives it an exchange of its own, which lets AQE split a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(key: Column) -> Column:
    """The join key of the lookup side; NULL stays NULL."""
    return F.concat(F.lit("="), key)


def spread_key(key: Column, usable: Column, spread_by: Column) -> Column:
    """The join key of ``key`` where ``usable`` holds, else a never-matching filler."""
    filler = F.concat(F.lit("!"), F.xxhash64(spread_by).cast("string"))
    return F.when(usable & key.isNotNull(), match_key(key)).otherwise(filler)
