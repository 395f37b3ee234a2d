"""Byte-pair encoding of a whole vocabulary of words at once, by an index of pair positions.

The words of a chunk of texts lie side by side in one list of symbols.  An index maps
each mergeable pair to all places where it stands.  Pairs are merged in the order of
their ranks, each at all of its places, and every merge enters the pairs that it makes
into the index.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkforge.llm.common import columns_named, read_table, slices, text_bytes
from linkforge.llm.packing import read_tokenizer

# Words whose ids a worker keeps.
CACHED_WORDS = 300_000
# Text or ids taken in hand at once.
CHUNK_BYTES = 4 << 20
# Token ids turned into text at once.
IDS_AT_ONCE = 1 << 18
# Bytes that UTF-8 doesn't have.
PIECE_END, WORD_END = b"\xff", b"\xfe"
# Symbols that no vocabulary has: the end of a piece, and a place merged into the one before it.
_END, _GONE = -1, -2
# The letter that stands for each byte in byte-level vocabularies: printable Latin-1 signs for
# themselves, and letters from 256 on for the other bytes.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
BYTE_SIGNS = [chr(byte if byte in _VISIBLE else 256 + _HIDDEN.index(byte)) for byte in range(256)]
_SIGN_BYTES = {ord(sign): byte for byte, sign in enumerate(BYTE_SIGNS)}
# In split plain text, a zero byte ends a piece and a space ends a word.
_PLAIN_ENDS = bytes.maketrans(b"\0 ", PIECE_END + WORD_END)


class PairMerges:
    """The merges of a byte-pair vocabulary."""

    def __init__(self, model: dict):
        for setting in ("unk_token", "dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges"):
            if model.get(setting):
                raise ValueError(f"byte-pair models with {setting} are not supported")
        vocab, word_end = model["vocab"], model.get("end_of_word_suffix") or ""
        missing = [sign for sign in BYTE_SIGNS if sign not in vocab or sign + word_end not in vocab]
        if missing:
            raise ValueError(f"the vocabulary lacks the bytes {missing}")
        self.inner = np.array([vocab[sign] for sign in BYTE_SIGNS], np.int32)
        self.last = np.array([vocab[sign + word_end] for sign in BYTE_SIGNS], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        made = {merged: rank for rank, (_, _, merged) in enumerate(self.merges)}
        used_early = any(made.get(part, -1) >= rank for rank, merge in enumerate(self.merges) for part in merge[:2])
        if used_early or len(made) < len(self.merges):
            raise ValueError("a token is made twice or used before it is made")
        self.base = max(vocab.values()) + 2
        keys = np.array([self._keys(left, right) for left, right, _ in self.merges] or [-1], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left + 1) * self.base + right + 1

    def encode(self, pieces: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words laid side by side, and how many each word has.

        A word is one or more pieces, each ended by ``PIECE_END``, and ended by ``WORD_END``.
        """
        signs = np.frombuffer(pieces, np.uint8)
        symbols = self.inner[signs]
        ends = signs == PIECE_END[0]
        last = np.flatnonzero(ends[1:])
        symbols[last] = self.last[signs[last]]
        symbols[ends] = _END
        symbols[signs == WORD_END[0]] = _END
        self._merge(symbols)
        ids = np.flatnonzero(symbols >= 0)
        upto = np.searchsorted(ids, np.flatnonzero(signs == WORD_END[0]))
        return symbols[ids].astype("<u4"), np.diff(upto, prepend=0)

    def _merge(self, symbols: np.ndarray) -> None:
        """Apply all merges to ``symbols``, in place.

        A merge makes only pairs of higher ranks, so that each rank comes up once.
        """
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            keys = self._keys(left.astype(np.int64), right)
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = np.flatnonzero(self.keys[found] == keys)
            if not len(known):
                return
            ranks = self.order[found[known]]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[known[order]], ranks[order]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
            for rank, start, end in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if rank not in places:
                    places[rank] = []
                    heappush(active, rank)
                places[rank].append(at[start:end])

        enter(np.arange(len(symbols) - 1), symbols[:-1], symbols[1:])
        while active:
            rank = heappop(active)
            left, right, merged = self.merges[rank]
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[symbols[at] == left]
            at = at[symbols[after[at]] == right]  # the others were taken by earlier merges
            if left == right:
                at = _apart(at, after)
            if not len(at):
                continue
            second = after[at]
            following, earlier = after[second], before[at]
            symbols[at], symbols[second] = merged, _GONE
            after[at], before[following] = following, at
            new = symbols[at]
            enter(np.concatenate([earlier, at]), np.concatenate([symbols[earlier], new]), np.concatenate([new, symbols[following]]))


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Places of a pair of equal symbols without those that share a symbol with the one before."""
    kept, taken = [], -1
    for place, second in zip(at.tolist(), after[at].tolist()):
        if place != taken:
            kept.append(place)
            taken = second
    return np.array(kept, np.int64)


class TextEncoder:
    """Token ids of whole texts.

    Texts are cut at ASCII white space, which must separate the tokenizer's words.  The
    tokenizer's own normaliser and word splitter prepare what lies between, and strings of
    special tokens become their ids.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        described = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = PairMerges(described["model"])
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self.plain_pattern = _plain_pattern(described)
        self.known: dict[bytes, bytes] = {}

    def _pieces(self, text: str) -> bytes:
        """Pieces of one word by the tokenizer's normaliser and word splitter."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return b"".join([piece.translate(_SIGN_BYTES).encode("latin-1") + PIECE_END for piece, _ in found])

    def _learn_pieces(self, words: list[bytes], pieces: bytes) -> None:
        """Store the ids of ``words``, whose ``pieces`` are given."""
        ids, counts = self.merges.encode(pieces)
        held, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
        self.known.update(zip(words, [held[start:end] for start, end in zip([0, *ends], ends)], strict=False))

    def _learn(self, new: set[bytes]) -> None:
        """Find the ids of new words."""
        plain, others = [], []
        for word in new:
            text = word.decode()
            if self.plain_pattern and text.isascii() and text.isprintable() and "<" not in text:
                plain.append(text)
            else:
                others.append(text)
        if plain:
            # Printable ASCII needs no normaliser but lower case, so that one pass splits all words.
            found = self.plain_pattern.findall(" ".join(plain).lower() + " ")
            pieces = ("\0".join(found) + "\0").encode().translate(_PLAIN_ENDS).replace(WORD_END + PIECE_END, WORD_END)
            self._learn_pieces([word.encode() for word in plain], pieces)
        texts = [text for text in others if not self.special_pattern.search(text)]
        self._learn_pieces([text.encode() for text in texts], b"".join([self._pieces(text) + WORD_END for text in texts]))
        for text in set(others).difference(texts):
            ids, start = [], 0
            for special in self.special_pattern.finditer(text):
                ids += [*self._ids(text[start : special.start()]), self.special[special.group()]]
                start = special.end()
            self.known[text.encode()] = np.array([*ids, *self._ids(text[start:])], "<u4").tobytes()

    def _ids(self, text: str) -> list[int]:
        """Token ids of a part of a word."""
        return self.merges.encode(self._pieces(text) + WORD_END)[0].tolist() if text else []

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [text.split() for text in texts]
        new = {word for words in split for word in words if word not in self.known}
        if new:
            self._learn(new)
        for words in split:
            yield b"".join([self.known[word] for word in words])


class TextDecoder:
    """Texts of token ids, without what only encoding needs."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition) if described["decoder"] else None
        names = {number: token for token, number in described["model"]["vocab"].items()}
        names.update({token["id"]: token["content"] for token in described["added_tokens"]})
        self.names = [names.get(number) for number in range(max(names) + 1)]

    def decode(self, ids: bytes) -> str:
        """The tokens of little-endian 32-bit ``ids``, with a space between each two; unknown ids are left out."""
        if self.tokenizer:
            return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)
        parts = []
        for at in range(0, len(ids), 4 * IDS_AT_ONCE):
            numbers = np.frombuffer(ids[at : at + 4 * IDS_AT_ONCE], "<u4")
            numbers = numbers[numbers < len(self.names)]
            parts.append(" ".join([name for name in map(self.names.__getitem__, numbers.tolist()) if name is not None]))
        return " ".join(filter(None, parts))


def _plain_pattern(described: dict) -> regex.Pattern | None:
    """The pattern that splits printable lower-case ASCII as the tokenizer does, or None if only it can tell."""
    normaliser, splitter = described["normalizer"] or {}, described["pre_tokenizer"] or {}
    steps = [step["type"] for step in normaliser.get("normalizers", [])]
    parts = splitter.get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [part["type"] for part in parts] != ["Split", "ByteLevel"]:
        return None
    cut, letters = parts
    spaces = normaliser["normalizers"][1]
    if (cut["behavior"], cut["invert"], letters["use_regex"], letters["add_prefix_space"]) != ("Removed", True, False, False):
        return None
    if spaces["pattern"] != {"Regex": r"\s+"} or "Regex" not in cut["pattern"]:
        return None
    return regex.compile(f"(?:{cut['pattern']['Regex']})| ")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """One encoder per worker, so that later tasks find the words of earlier ones."""
    return TextEncoder(definition)


@lru_cache(maxsize=1)
def decoder_for(definition: str) -> TextDecoder:
    """One decoder per worker."""
    return TextDecoder(definition)


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of each text of ``docs``: ``doc_id, ids``, as little-endian 32-bit integers.

    ``definition`` is the JSON text of a byte-pair tokenizer.  Null and empty texts have no
    ids.  Every row is encoded, also when ids or texts repeat; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition)
        for part in slices(batches, size=CHUNK_BYTES):
            ids = pa.array(list(encoder.encode(text_bytes(part.column("text")))), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], schema=schema)

    texts = columns_named(docs, ["doc_id", "text"]).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Texts of ``doc_id, ids`` as ``encode`` returns them: ``doc_id, ids, text``; null ids give an empty text."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = decoder_for(definition)
        for part in slices(batches, "ids", CHUNK_BYTES):
            texts = pa.array([decoder.decode(ids or b"") for ids in part.column("ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), texts], schema=schema)

    return columns_named(encoded, ["doc_id", "ids"]).mapInArrow(run, "doc_id long, ids binary, text string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of all ``documents``."""
    definition = read_tokenizer()
    texts = decode(encode(read_table(spark, tables_dir, "documents"), definition), definition)
    return texts.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )
