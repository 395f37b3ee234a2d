"""Near copies against brute-force fingerprints and an all-pairs union."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from linkforge.llm.simhash import build_tree, drop_near_copies, find_near_copies, fingerprint, link_codes, near_copies, near_pairs
from linkforge.operators.components import connected_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    codes = sorted({code for _, code in rows})
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    array = np.array(codes, np.uint64)
    for i, code in enumerate(codes):
        for j in np.flatnonzero(np.bitwise_count(array[i + 1 :] ^ np.uint64(code)) <= 2):
            root[find(code)] = find(codes[i + 1 + j])
    least = {}
    for doc_id, code in rows:
        least[find(code)] = min(least.get(find(code), doc_id), doc_id)
    return {doc_id: least[find(code)] for doc_id, code in rows}


def test_fingerprints():
    texts = ["", " \n", "One", "One two", "one TWO three", "É b c d\x0be f" * 50, "a b c a b c a b c"]
    assert [fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_tree_search_finds_all_pairs():
    draw = random.Random(3)
    near = [draw.getrandbits(64) for _ in range(20)]
    codes = {c ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for c in near * 30} | set(near)
    codes |= {draw.getrandbits(64) for _ in range(300)}
    array = np.array(sorted(codes, key=lambda c: draw.random()), np.uint64)
    tree, part = build_tree(array), build_tree(array[:100])
    for left, right, n in ((tree, tree, len(array)), (part, tree, 100), (tree, part, len(array))):
        found = {(int(a), int(b)) for x, y in near_pairs(left, right, 2) for a, b in zip(x, y, strict=True)}
        m = len(right[0][1])
        wanted = {(i, int(j)) for i in range(n) for j in np.flatnonzero(np.bitwise_count(array[:m] ^ array[i]) <= 2)}
        assert found == wanted


def test_links_connect_over_many_blocks(spark):
    draw = random.Random(5)
    codes = {draw.getrandbits(64) for _ in range(3000)}
    chain = [1 << 40]
    for bit in range(60):
        chain.append(chain[-1] ^ (1 << bit))
    codes = sorted(codes | set(chain))
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    roots = connected_components(link_codes(spark.createDataFrame([(c,) for c in signed], "code long")))
    groups = {r.node: r.root for r in roots.collect()}
    assert len(groups) == len(chain) - 1 and len(set(groups.values())) == 1


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "word"), (4, "WORD"), (4, "word"), (4, "word"), (None, "x y z"), (None, "long " * 40_000), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("code", F.lit("clash"))
    found = sorted((str(r.doc_id), r.component_id) for r in find_near_copies(docs).collect())
    assert found == [("1", 1), ("2", 1), ("3", 3), ("4", 3), ("4", 3), ("4", 3), ("9", 1), ("None", None), ("None", None)]
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in left.collect()) == [(0, "long "), (0, "x y z"), (1, ""), (3, "word")]
    assert find_near_copies(docs.limit(0)).count() == 0
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_whole_table(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = [
        (r.doc_id, plain_fingerprint(r.text)) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()
    ]
    components = plain_components(rows)
    wanted = sorted((doc_id, f"{code:016x}", components[doc_id]) for doc_id, code in rows)
    assert sorted(tuple(r) for r in near_copies(spark, tables).collect()) == wanted
