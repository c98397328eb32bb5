"""Byte-level BPE: texts to token ids and back.

The ranks of a word's adjacent pairs stand in the leaves of a segment tree whose
nodes hold the minimum of rank and position.  The root is therefore the leftmost
pair of the lowest rank; merging it changes three leaves and the path above
each.  Short words go through their trees together, one numpy lane per word;
long ones alone.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

TOKENIZER_FILE = "byte_bpe_50k.json"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
UNEVEN = re.compile(r"\s (?:\s|\Z)")
CACHED_CHUNKS = 300_000
CHUNK_CHARS = 2_000_000
LANE_BYTES = 64  # longer words get a tree of their own
NONE = 2**62


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Vocabulary and merges of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of.update({i: t.encode() for t, i in self.added.items()})
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.first = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        code = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(code)
        self.codes = code[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.rank_of = dict(zip(code.tolist(), range(len(code))))
        self.cache: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        code = left << 32 | right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where((self.codes[at] == code) & (left >= 0) & (right >= 0), self.order[at], NONE)

    def merge_many(self, words: list[bytes]) -> list[bytes]:
        """Token ids of words of at most ``LANE_BYTES`` bytes, as little-endian 32-bit integers."""
        size = np.array([len(w) for w in words])
        width = 1 << int(size.max() - 1).bit_length()
        n, lanes = len(words), np.arange(len(words))
        tokens = np.full((n, width + 1), -1, dtype=np.int64)
        inside = np.arange(width + 1) < size[:, None]
        tokens[inside] = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NONE, dtype=np.int64)
        rank = self._ranks(tokens[:, :-1], tokens[:, 1:])
        tree[:, width:] = np.where(rank < NONE, rank * width + np.arange(width), NONE)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        flat = tree.reshape(-1)
        while len(lanes := lanes[tree[lanes, 1] < NONE]):
            best = tree[lanes, 1]
            at, gone = best % width, after[lanes, best % width]
            tokens[lanes, at] = self.merged[best // width]
            tokens[lanes, gone] = -1
            following, previous = after[lanes, gone], before[lanes, at]
            after[lanes, at], before[lanes, following] = following, at
            has, more = previous >= 0, following < width
            who = np.concatenate([lanes, lanes, lanes[has]])
            where = np.concatenate([gone, at, previous[has]])
            rank = np.full(len(who), NONE)
            here = np.flatnonzero(np.concatenate([np.zeros(len(lanes), bool), more, np.ones(has.sum(), bool)]))
            rank[here] = self._ranks(tokens[who[here], where[here]],
                                     tokens[who[here], np.concatenate([following[more], at[has]])])
            base, node = who * (2 * width), where + width
            flat[base + node] = np.where(rank < NONE, rank * width + where, NONE)
            for _ in range(width.bit_length() - 1):
                node >>= 1
                children = base + 2 * node
                flat[base + node] = np.minimum(flat[children], flat[children + 1])
        left = tokens >= 0
        ids, ends = tokens[left].astype("<u4").tobytes(), np.cumsum(left.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_one(self, word: bytes) -> bytes:
        """As ``merge_many`` for one word of any length."""
        tokens = self.first[np.frombuffer(word, dtype=np.uint8)].tolist()
        n, width, ranks = len(tokens), 1 << (len(tokens) - 1).bit_length(), self.rank_of
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def leaf(i: int) -> int:
            j = after[i]
            rank = ranks.get(tokens[i] << 32 | tokens[j]) if j < n else None
            return NONE if rank is None else rank * width + i

        tree = [NONE] * width + [leaf(i) for i in range(n)] + [NONE] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < NONE:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            tokens[at], tokens[gone] = int(self.merged[rank]), -1
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            for i in (gone, at, before[at]):
                if i < 0:
                    continue
                node = i + width
                tree[node] = NONE if i == gone else leaf(i)
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([t for t in tokens if t >= 0], dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        split = [self._chunks(text) for text in texts]
        if len(self.cache) > CACHED_CHUNKS:
            self.cache.clear()
        new = set().union(*split).difference(self.cache)
        # Letters alone, with or without a space before them, are one word.
        longer = {c: WORDS.findall(c) for c in new
                  if not (c.isalpha() or c[1:].isalpha() and c[0] == " " or c in self.added)}
        new = new.difference(longer).union(*longer.values()).difference(self.cache)
        by_width: dict[int, list[str]] = {}
        for word in new:
            size = len(word.encode())
            if word in self.added:
                self.cache[word] = self.added[word].to_bytes(4, "little")
            elif size == 1:
                self.cache[word] = int(self.first[ord(word)]).to_bytes(4, "little")
            elif size > LANE_BYTES:
                self.cache[word] = self.merge_one(word.encode())
            else:
                by_width.setdefault((size - 1).bit_length(), []).append(word)
        for words in by_width.values():
            for start in range(0, len(words), 20_000):
                some = words[start:start + 20_000]
                self.cache.update(zip(some, self.merge_many([w.encode() for w in some])))
        for chunk, words in longer.items():
            self.cache[chunk] = b"".join([self.cache[w] for w in words])
        return [b"".join(map(self.cache.__getitem__, chunks)) for chunks in split]

    def _chunks(self, text: str) -> list[str]:
        """Pieces that can be split into words, and so looked up, one by one.

        A word never continues over a space, so a text is cut before each space
        unless white space stands on both sides of one.
        """
        if "\0" in text or UNEVEN.search(text) or any(t in text for t in self.added):
            words: list[str] = []
            for part in self.split.split(text) if self.split else [text]:
                words += [part] if part in self.added else WORDS.findall(part)
            return words
        return text.replace(" ", "\0 ").split("\0")

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    return BytePairs(definition)


def _definition(df: DataFrame, path: str | None):
    with open(path or default_tokenizer_path(), encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_frames(pairs: BytePairs, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The token ids of one task's documents.

    Words are remembered until the task ends: its Python process lives on and serves other jobs, which
    need the memory.
    """
    try:
        for frame in frames:
            texts = frame["text"].fillna("")
            chunk = texts.str.len().cumsum() // CHUNK_CHARS
            for _, part in texts.groupby(chunk.to_numpy()):
                ids = pairs.encode(part.tolist())
                yield pd.DataFrame({"doc_id": frame["doc_id"].loc[part.index].astype("Int64"),
                                    "token_ids": ids, "n_tokens": [len(i) // 4 for i in ids]})
    finally:
        pairs.cache.clear()


def encode_texts(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of every whole text.

    ``token_ids`` holds little-endian unsigned 32-bit integers; a NULL text counts
    as empty.  Strings of special tokens in a text become these tokens, and none
    are added.  Further columns are ignored; repeated rows come out repeated.
    ``tokenizer_path`` is read where the job starts and defaults to
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    definition = _definition(documents, tokenizer_path)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return encode_frames(byte_pairs(definition.value), frames)

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, token_ids binary, n_tokens long")


def decode_tokens(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The rows of ``encode_texts`` with the ``text`` that their ids stand for (NULL: empty)."""
    definition = _definition(encoded, tokenizer_path)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(definition.value)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "token_ids": frame["token_ids"],
                                "n_tokens": frame["n_tokens"],
                                "text": [pairs.decode(i or b"") for i in frame["token_ids"]]})

    return encoded.select("doc_id", "token_ids", "n_tokens").mapInPandas(
        run, "doc_id long, token_ids binary, n_tokens long, text string")
