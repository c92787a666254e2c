"""Byte-level BPE encoding and decoding of whole texts.

A byte string has exactly one BPE encoding, and dropping the last token of it
gives the encoding of the shorter string.  So the last token of every prefix is
enough to know the whole encoding.  The distinct words of a batch form a trie;
it is walked depth first, and each node gets the last token of its prefix from
the nodes above it.  Words that share a prefix share that work.

Null texts encode to no ids, like empty ones.  Strings of added tokens (such as
``<|endoftext|>``) become their own id, wherever they stand.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# The word pattern of the byte-level pre-tokenizer.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space before white space or the end belongs to a longer run, so such texts can't be cut at single spaces.
SPACE_RUN = re.compile(r" (?:\s|$)")

# What a worker process may keep: bytes in each cache of words, with what Python needs for an entry, and token pairs.
CACHED_BYTES = 60_000_000
ENTRY_BYTES = 200
CACHED_PAIRS = 400_000
GROUP_CHARS = 2_000_000


def byte_of_char() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for.

    Printable Latin-1 characters stand for themselves; the other bytes use the
    characters from 256 on, in order.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordCache(dict[str | bytes, bytes]):
    """Ids of words seen before, up to a limit in bytes."""

    def __init__(self, limit: int = CACHED_BYTES):
        super().__init__()
        self.limit, self.size = limit, 0

    def make_room(self) -> None:
        """Forget all words once they take more than the limit."""
        if self.size > self.limit:
            self.clear()
            self.size = 0

    def add(self, found: dict[str | bytes, bytes]) -> None:
        self.size += sum(len(word) + len(ids) + ENTRY_BYTES for word, ids in found.items())
        self.update(found)


class BpeDecoder:
    """The bytes of each token of a tokenizer file with a byte-level BPE model."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        to_byte = byte_of_char()
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocabulary = {i: bytes(to_byte[c] for c in entry) for entry, i in spec["model"]["vocab"].items() if entry not in added}
        self.text_of = vocabulary | {i: text.encode() for text, i in added.items()}

    def decode(self, ids: bytes | None) -> str:
        """The text of little-endian 32-bit ids; incomplete characters become U+FFFD."""
        tokens = memoryview(ids or b"").cast("I")
        return b"".join(map(self.text_of.__getitem__, tokens)).decode("utf-8", "replace")


class BpeCodec(BpeDecoder):
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        spec = json.loads(tokenizer_json)
        model, to_byte = spec["model"], byte_of_char()

        def raw(entry: str) -> bytes:
            return bytes(to_byte[c] for c in entry)

        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.ids = {self.text_of[i]: i for entry, i in model["vocab"].items() if entry not in added}
        self.longest = max(map(len, self.ids))
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (raw(part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            self.merged[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        self.added = {text: i.to_bytes(4, "little") for text, i in added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words, self.after_space, self.at_start = WordCache(), WordCache(), WordCache()

    def merge(self, text: bytes) -> list[int]:
        """BPE by its definition: join the pair of lowest rank until none is left."""
        ids = [self.ids[text[i : i + 1]] for i in range(len(text))]
        while len(ids) > 1:
            ranked = [(self.merged[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merged]
            if not ranked:
                break
            (_, joined), i = min(ranked)
            ids[i : i + 2] = [joined]
        return ids

    def follows(self, before: int, token: int) -> bool:
        """Whether the two tokens stay side by side; ``before`` is -1 at the start of a word."""
        key = before, token
        found = self.pairs.get(key)
        if found is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            start = b"" if before < 0 else self.text_of[before]
            expected = [token] if before < 0 else [before, token]
            found = self.pairs[key] = self.merge(start + self.text_of[token]) == expected
        return found

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of each distinct word, as little-endian 32-bit integers.

        Sorted order visits the trie of the words depth first; ``last`` holds the
        last token of every prefix on the path from the root.
        """
        out: dict[bytes, bytes] = {}
        last: list[int] = []
        path = b""
        ids, pairs, follows, longest = self.ids, self.pairs, self.follows, self.longest
        for word in sorted(words):
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    if (part := word[start:end]) in ids:
                        token, before = ids[part], last[start - 1] if start else -1
                        if pairs[before, token] if (before, token) in pairs else follows(before, token):
                            last.append(token)
                            break
            path, end, tokens = word, len(word), []
            while end:
                token = last[end - 1]
                tokens.append(token.to_bytes(4, "little"))
                end -= len(self.text_of[token])
            out[word] = b"".join(reversed(tokens))
        return out

    def learn(self, cache: WordCache, pieces: set[str], lead: str) -> None:
        """Add the ids of ``lead + piece`` for the pieces that the cache lacks."""
        cache.make_room()
        words = {p: [w.encode() for w in WORDS.findall(lead + p)] for p in pieces if p not in cache}
        self.words.make_room()
        self.words.add(self.encode_words({w for ws in words.values() for w in ws} - self.words.keys()))
        cache.add({p: b"".join(map(self.words.__getitem__, ws)) for p, ws in words.items()})

    def encode_group(self, texts: list[str]) -> list[bytes]:
        """Encode texts that hold no added token."""
        cut = [None if SPACE_RUN.search(t) else t.split(" ") for t in texts]
        loose = {i: WORDS.findall(texts[i]) for i, c in enumerate(cut) if c is None}
        self.learn(self.at_start, {c[0] for c in cut if c} | {w for ws in loose.values() for w in ws}, "")
        self.learn(self.after_space, set().union(*(c[1:] for c in cut if c)), " ")
        start, spaced = self.at_start.__getitem__, self.after_space.__getitem__
        return [
            b"".join(map(start, loose[i])) if c is None else start(c[0]) + b"".join(map(spaced, c[1:]))
            for i, c in enumerate(cut)
        ]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        out: list[bytes] = []
        group: list[str] = []
        parts: list[list[int | bytes]] = []  # per text: places in the group, and ids of added tokens
        size = 0

        def flush() -> None:
            ids = self.encode_group(group)
            out.extend(b"".join(ids[p] if isinstance(p, int) else p for p in part) for part in parts)
            group.clear()
            parts.clear()

        for text in texts:
            part: list[int | bytes] = []
            for piece in self.added_pattern.split(text or "") if self.added_pattern else [text or ""]:
                if piece in self.added:
                    part.append(self.added[piece])
                elif piece:
                    part.append(len(group))
                    group.append(piece)
            parts.append(part)
            size += len(text or "")
            if size > GROUP_CHARS:
                flush()
                size = 0
        flush()
        return out


_codecs: dict[tuple[type, str], BpeDecoder] = {}


def codec_of(kind: type[BpeDecoder], tokenizer_json: str) -> BpeDecoder:
    """The encoder or decoder of this worker process, kept with its caches between tasks."""
    if (kind, tokenizer_json) not in _codecs:
        _codecs.clear()
        _codecs[kind, tokenizer_json] = kind(tokenizer_json)
    return _codecs[kind, tokenizer_json]


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _udf(df: DataFrame, tokenizer_path: str, codec_kind: type[BpeDecoder], kind, apply) -> Column:
    # A tokenizer file has a fixed size of a few MB, so it can be broadcast.
    shared = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.pandas_udf(kind)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(codec_kind, shared.value)
        for batch in batches:
            yield pd.Series(apply(codec, batch), dtype=object)

    return run


def encode(df: DataFrame, tokenizer_path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as binary, four little-endian bytes an id.

    A column named ``into`` is replaced; all other columns and rows stay.
    """
    run = _udf(df, tokenizer_path, BpeCodec, BinaryType(), lambda codec, texts: codec.encode(texts))
    return df.withColumn(into, run(F.col(text)))


def decode(df: DataFrame, tokenizer_path: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the text that the ids stand for. Null ids give an empty text."""
    run = _udf(df, tokenizer_path, BpeDecoder, StringType(), lambda codec, rows: [codec.decode(r) for r in rows])
    return df.withColumn(into, run(F.col(ids)))
