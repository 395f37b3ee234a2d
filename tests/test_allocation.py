"""Code allocation against a plain-Python model of the round rule, and entry numbering."""

from __future__ import annotations

import datetime as dt
import hashlib
import random


from linkforge import schemas
from linkforge.functions.codes import LETTERS
from linkforge.operators.allocation import allocate_codes, assign_entries

T0 = dt.datetime(2024, 1, 1)


def model_code(key: str, seed: int, attempt: int, length: int) -> str:
    digest = hashlib.sha256(f"{seed}:{attempt}:{key}".encode()).hexdigest()
    out = []
    for i in range(length):
        v = int(digest[4 * i: 4 * i + 4], 16) % 520
        out.append(LETTERS[v % 52] if v < 260 else str(v % 10))
    return "".join(out)


def model_allocate(pending, registry_codes, length, seed=0, max_attempts=8):
    """pending: list of (url_key, ts, request_id); returns url_key -> (code, attempt)."""
    taken = {c.lower() for c in registry_codes} | {"submit"}
    result = {}
    left = sorted(pending, key=lambda r: (r[1], r[2]))
    for attempt in range(max_attempts):
        losers = []
        won_now = set()
        for key, ts, rid in left:
            code = model_code(key, seed, attempt, length)
            if code.lower() in taken or code.lower() in won_now:
                losers.append((key, ts, rid))
            else:
                won_now.add(code.lower())
                result[key] = (code, attempt)
        taken |= won_now
        left = losers
        if not left:
            break
    for key, _, _ in left:
        result[key] = (None, None)
    return result


def test_allocation_matches_model_for_short_codes(spark):
    rnd = random.Random(7)
    # Made-up keys and times; two-character codes make collisions frequent.
    pending = [(f"site{i}.example.com/{rnd.randint(0, 10**6)}", T0 + dt.timedelta(seconds=rnd.randint(0, 500)), i)
               for i in range(400)]
    registry = [(1000 + i, f"reg{i}.example.com/", model_code(f"reg{i}", 1, 0, 2), T0, "192.0.2.1") for i in range(60)]
    links = spark.createDataFrame(registry, schemas.LINKS)
    df = spark.createDataFrame(pending, "url_key string, ts timestamp_ntz, request_id long")
    for length in (2, 3):
        got = {r["url_key"]: (r["short_link_ID"], r["attempt"]) for r in allocate_codes(df, links, code_length=length).collect()}
        assert got == model_allocate(pending, [r[2] for r in registry], length)
        won = [c.lower() for c, _ in got.values() if c]
        assert len(won) == len(set(won))
        assert not set(won) & {r[2].lower() for r in registry}


def test_days_together_equal_one_day_after_the_other(spark):
    # Made-up keys; one-character codes run out, so that codes change hands across days.
    pending = [(f"k{i}.example.com/", T0 + dt.timedelta(days=i * 7 % 5, seconds=i), i, i * 7 % 5) for i in range(90)]
    links = spark.createDataFrame([(1, "x.example.com/", "ab", T0, "192.0.2.1")], schemas.LINKS)
    df = spark.createDataFrame(pending, "url_key string, ts timestamp_ntz, request_id long, day int")
    for length in (1, 2):
        want, taken = {}, ["ab"]
        for day in range(5):
            today = model_allocate([r[:3] for r in pending if r[3] == day], taken, length)
            want |= today
            taken += [code for code, _ in today.values() if code]
        got = {r["url_key"]: (r["short_link_ID"], r["attempt"]) for r in allocate_codes(df, links, length, day="day").collect()}
        assert got == want


def test_entries_are_consecutive_in_time_order(spark):
    rows = [(f"k{i}", T0 + dt.timedelta(seconds=(i * 7919) % 101, microseconds=i), i) for i in range(500)]
    # Many rows share a time, so request_id breaks ties.
    rows += [(f"s{i}", T0, 1000 + i) for i in range(50)]
    df = spark.createDataFrame(rows, "url_key string, ts timestamp_ntz, request_id long")
    want = [r[0] for r in sorted(rows, key=lambda r: (r[1], r[2]))]
    out = assign_entries(df, 41).orderBy("entry").collect()
    assert [r["entry"] for r in out] == list(range(42, 42 + len(rows)))
    assert [r["url_key"] for r in out] == want
    assert all(r["op_time"] == r["ts"].replace(microsecond=0) for r in out)
