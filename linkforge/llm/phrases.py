"""Mine phrases whose words stand together more often than chance, from truncated suffix trees.

Every word of the corpus starts a suffix of at most ``LONGEST`` words, ended by punctuation.
Suffixes are dealt out by their first words: a prefix that is too frequent for one
group is lengthened by its next word, again and again, so that every group fits in memory.
Each group then builds its own tree.  The occurrences of a phrase are the total of the
leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkforge.llm.common import Numbers, columns_named, read_table, slices, text_bytes
from linkforge.session import written

# Words of the longest phrases.
LONGEST = 5
# Occurrences below which a phrase is none.
LEAST_COUNT = 100
# Phrases reported for a language.
TOP = 2000
# Text whose suffixes a group holds, unless they repeat.
GROUP_BYTES = 8 << 20
# Groups that one task takes one after the other, which evens out their sizes.
GROUPS_PER_TASK = 4
# Text whose words a task numbers at once.
CHUNK_BYTES = 16 << 20
# Suffixes of such a text that are laid out word by word at once.
SLICE = 1 << 18
# Parts of a language's candidates that are ranked before they meet.
RANKED_PARTS = 64

# Punctuation and line ends become a byte that no UTF-8 text has, and A-Z lower case.
_BREAK = b"\xff"
_SIGNS = bytes.maketrans(b".,;:!?\n\x0b\x0c\rABCDEFGHIJKLMNOPQRSTUVWXYZ", _BREAK * 10 + b"abcdefghijklmnopqrstuvwxyz")
_MIXER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of a chunk of texts as numbers; 0 stands between pieces."""

    def __init__(self, languages: list[str], texts: list[bytes]):
        known: dict[str, Numbers] = {}
        found: dict[str, list[np.ndarray]] = {}
        for language, text in zip(languages, texts, strict=True):
            if language not in known:
                known[language], found[language] = Numbers({_BREAK: 0}), []
            words = text.translate(_SIGNS).replace(_BREAK, b" \xff ").split()
            found[language].append(np.array([*map(known[language].__getitem__, words), 0], np.int32))
        self.names, parts, self.totals = [b""], [], {}
        for language, numbers in known.items():
            part = np.concatenate(found[language])
            words = part > 0
            part[words] += len(self.names) - 1
            parts.append(part)
            self.names += [language.encode() + b"\t" + word for word in list(numbers)[1:]]
            self.totals[language] = int(words.sum())
        self.sequence = np.concatenate([*parts, np.zeros(LONGEST, np.int32)])
        self.starts = np.flatnonzero(self.sequence).astype(np.int32)
        self.hashes = np.array([crc32(name) for name in self.names], np.uint64)

    def column(self, before: np.ndarray | None, at: np.ndarray, depth: int) -> np.ndarray:
        """Word ``depth`` of the suffixes that start ``at``; 0 from the end of a piece on."""
        word = self.sequence[at + depth]
        return word if before is None else np.where(before > 0, word, 0)

    def mixed(self, prefix: np.ndarray | None, words: np.ndarray) -> np.ndarray:
        """Hashes of prefixes lengthened by one word each."""
        mixed = self.hashes[words] if prefix is None else prefix ^ self.hashes[words]
        mixed = (mixed + np.uint64(1)) * _MIXER
        return mixed ^ (mixed >> np.uint64(29))

    def dealt(self, groups: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group of each suffix, and words of the prefix that decides it: the shortest that isn't ``frequent``."""
        group, decided = np.zeros(len(self.starts), np.int32), np.zeros(len(self.starts), np.int32)
        for start in range(0, len(self.starts), SLICE):
            at = np.arange(start, min(start + SLICE, len(self.starts)))
            column = prefix = None
            for depth in range(LONGEST):
                column = self.column(column, self.starts[at], depth)
                prefix = self.mixed(prefix, column)
                rare = np.ones(len(prefix), bool)
                if depth < LONGEST - 1 and len(frequent):
                    rare = frequent[np.minimum(np.searchsorted(frequent, prefix), len(frequent) - 1)] != prefix
                decided[at[rare]] = depth + 1
                group[at[rare]] = (prefix[rare] >> np.uint64(8)) % np.uint64(groups)
                at, column, prefix = at[~rare], column[~rare], prefix[~rare]
        return group, decided


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in slices(batches, size=CHUNK_BYTES):
        yield Words(batch.column("lang").to_pylist(), text_bytes(batch.column("text")))


def _frequent_prefixes(texts: DataFrame, groups: int) -> tuple[DataFrame, np.ndarray]:
    """Words per language, and hashes of all prefixes that more than one in ``groups`` suffixes have.

    A task leaves out prefixes below half that share of its own suffixes.  What it leaves out
    of any prefix adds up to less than half the share of the corpus, so that none is missed;
    at most ``2 * LONGEST * groups`` are found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _chunks(batches):
            rows = [(language, None, n) for language, n in words.totals.items()]
            at, column, prefix = words.starts, None, None
            for depth in range(LONGEST - 1):
                column = words.column(column, at, depth)
                prefix = words.mixed(prefix, column)
                if depth:
                    distinct, places, counts = np.unique(prefix, return_inverse=True, return_counts=True)
                else:
                    distinct, places = words.mixed(None, np.arange(len(words.names))), column
                    counts = np.bincount(column, minlength=len(distinct))
                often = counts * 2 * groups > len(words.starts)
                rows += zip([None] * int(often.sum()), distinct[often].view(np.int64).tolist(), counts[often].tolist())
                left = often[places]
                at, column, prefix = at[left], column[left], prefix[left]
            columns = list(zip(*rows)) or [(), (), ()]
            arrays = [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "prefix", "n"])

    counted = texts.mapInArrow(count, "lang string, prefix long, n long").groupBy("lang", "prefix").agg(F.sum("n").alias("n"))
    counted = written(counted, "prefix-counts")
    totals = counted.filter("prefix is null").select("lang", "n")
    share = (totals.agg(F.sum("n")).first()[0] or 0) / (2 * groups)
    frequent = counted.filter(F.col("prefix").isNotNull() & (F.col("n") > share)).select("prefix")
    return totals, np.sort(np.array([row["prefix"] for row in frequent.toLocalIterator()], np.int64).view(np.uint64))


def _order(columns: list[np.ndarray], sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places that sort rows by ``columns``, with a flag where a row differs from the one before."""
    keys, room = [], 0
    for column, size in zip(columns, sizes, strict=True):
        bits = max(1, int(size).bit_length())
        if keys and bits <= room:
            keys[-1] = (keys[-1] << np.int64(bits)) | column
            room -= bits
        else:
            keys.append(column.astype(np.int64))
            room = 63 - bits
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    return order, new


def _suffix_parts(texts: DataFrame, groups: int, frequent: np.ndarray) -> DataFrame:
    """Distinct suffixes of each chunk by group: words, word numbers, occurrences and length of the deciding prefix.

    A group that goes on in the chunk's next slice has a part in each.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _chunks(batches):
            groups_of, decided_by = words.dealt(groups, frequent)
            by_group = np.argsort(groups_of, kind="stable").astype(np.int32)
            place = np.zeros(len(words.names), np.int32)
            for first in range(0, len(by_group), SLICE):
                at = by_group[first : first + SLICE]
                group, columns = groups_of[at], []
                for depth in range(LONGEST):
                    columns.append(words.column(columns[-1] if columns else None, words.starts[at], depth))
                order, new = _order([group, *columns], [groups] + [len(words.names)] * LONGEST)
                firsts = np.flatnonzero(new)
                counts = np.diff(firsts, append=len(order)).astype(np.int32)
                order = order[firsts]
                group, suffixes, decided = group[order], np.stack([column[order] for column in columns]), decided_by[at[order]]
                cuts = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(group)]
                for start, end in zip(cuts, cuts[1:]):
                    flat = suffixes[:, start:end].reshape(-1)
                    place[flat] = np.arange(len(flat))
                    held = flat[place[flat] == np.arange(len(flat))]
                    held = held[held > 0]
                    place[held], place[0] = np.arange(1, len(held) + 1), 0
                    arrays = np.concatenate([place[flat], counts[start:end], decided[start:end]])
                    names = b"\n".join([words.names[number] for number in held.tolist()])
                    row = {
                        "group": int(group[start]), "suffixes": end - start, "words": pa.compress(names, "zstd", asbytes=True),
                        "words_size": len(names), "numbers": pa.compress(arrays.tobytes(), "zstd", asbytes=True),
                    }
                    yield pa.RecordBatch.from_pylist([row], schema)

    fields = "group long, suffixes long, words binary, words_size long, numbers binary"
    schema = pa.schema([(f.split()[0], pa.binary() if f.endswith("binary") else pa.int64()) for f in fields.split(", ")])
    return texts.mapInArrow(deal, fields)


class SuffixTree:
    """Suffixes of one group, put together from the parts of all chunks."""

    def __init__(self, parts: Iterator[dict]):
        numbers, columns = Numbers({b"": 0}), []
        for part in parts:
            names = pa.decompress(part["words"], part["words_size"], "zstd", asbytes=True)
            place = np.array([0, *map(numbers.__getitem__, names.split(b"\n"))], np.int32)
            size = part["suffixes"]
            held = pa.decompress(part["numbers"], 4 * (LONGEST + 2) * size, "zstd", asbytes=True)
            held = np.frombuffer(held, np.int32).reshape(LONGEST + 2, size)
            columns.append(np.concatenate([place[held[:LONGEST]], held[LONGEST:]]))
        self.names = list(numbers)
        self.columns = np.concatenate(columns, axis=1)

    def phrases(self, least: int) -> Iterator[tuple[bytes, int]]:
        """Tab-parted language and phrase with the total of its leaves, if ``least`` or more.

        Phrases shorter than the prefix that brought their suffixes here have leaves in other
        groups, too; their part of the total is given however small.
        """
        *words, counts, decided = self.columns
        at, node = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        names = [b""]
        for depth, column in enumerate(words, 1):
            word = column[at]
            going = word > 0
            at, node, word = at[going], node[going], word[going]
            distinct, places = np.unique(node * len(self.names) + word, return_inverse=True)
            totals = np.bincount(places, counts[at], len(distinct)).astype(np.int64)
            whole = np.zeros(len(distinct), bool)
            whole[places] = decided[at] <= depth
            kept = (totals >= least) | ~whole
            parents, last = np.divmod(distinct[kept], len(self.names))
            longer = [self.names[w] for w in last.tolist()]
            if depth > 1:
                longer = [names[p] + b" " + w.partition(b"\t")[2] for p, w in zip(parents.tolist(), longer)]
            names = longer
            yield from zip(names, totals[kept].tolist())
            left = kept[places]
            at, node = at[left], (np.cumsum(kept) - 1)[places[left]]


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Words per language, ``lang, n``, and phrases that occur ``least`` times or more, ``lang, phrase, n``.

    Phrases have one to ``LONGEST`` words.
    """
    texts = columns_named(docs, ["lang", "text"]).select(
        F.regexp_replace(F.coalesce(F.col("lang").cast("string"), F.lit("und")), r"[\t\n]", " ").alias("lang"),
        F.col("text").cast("string").alias("text"),
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = 1 + size // (GROUP_BYTES * GROUPS_PER_TASK)
    groups = tasks * GROUPS_PER_TASK
    totals, frequent = _frequent_prefixes(texts, groups)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for _, parts in groupby(rows, key=lambda row: row["group"]):
            found = list(SuffixTree(parts).phrases(least))
            named = [name.partition(b"\t") for name, _ in found]
            columns = [[lang for lang, _, _ in named], [phrase for _, _, phrase in named]]
            arrays = [pa.array(column, pa.binary()).cast(pa.string()) for column in columns]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array([n for _, n in found], pa.int64())], ["lang", "phrase", "n"])

    parts = _suffix_parts(texts, groups, frequent).repartition(tasks, "group").sortWithinPartitions("group")
    found = parts.mapInArrow(build, "lang string, phrase string, n long")
    counts = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return totals, written(counts, "phrase-counts")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or more words of each language, best first.

    ``docs`` has ``lang`` and ``text``; a null language is ``und``, a tab or line end within
    one is a space, and null and empty texts have no words.  A phrase that occurs ``a`` times
    and is cut in two parts with ``l`` and ``r`` occurrences scores ``1000 * a * n / (l * r)``, ``n`` being
    all words of the language; its lowest cut counts.  Phrases that only occur within one
    longer phrase are left out.  Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    totals, counts = count_phrases(docs, least)
    words = counts.withColumn("words", F.size(F.split("phrase", " ")))
    cuts = words.filter("words > 1").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumnRenamed("n", "a").withColumns(
        {"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")}
    )
    firsts, rests = (counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)) for part, n in (("first", "l"), ("rest", "r")))
    cuts = written(cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).join(totals, "lang"), "phrase-cuts")
    # A phrase within a longer one as frequent also lies within one that is longer by one word.
    covered = cuts.filter("k = words - 1 and l = a").select("lang", F.col("first").alias("phrase")).union(
        cuts.filter("k = 1 and r = a").select("lang", F.col("rest").alias("phrase"))
    )
    score = F.expr("(cast(a * 1000 as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = lowest.join(covered, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    in_part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(in_part)).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of all ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
