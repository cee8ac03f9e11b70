"""Byte-level BPE encoding and decoding.

Texts are split into words by the vocabulary's pattern. Blocks of documents
list each of their distinct words once, and the ranked merges are folded over
the byte arrays of all those words together. Documents then look their words
up by number, and decoding joins the tokens' bytes. Nothing is shuffled, so a
text costs the same at any scale.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import whole_text

#: How texts split into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text in a block, and the longest word, in bytes, that the fold takes; longer ones merge through a heap.
BLOCK_CHARS, FOLD_BYTES = 4_000_000, 64
_NEVER = (1 << 31) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class RankedMerges:
    """The ranked merges of a vocabulary, folded over many words at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        # Every way to join two tokens into a third, as one sorted key for each pair.
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.joined = np.array([pairs[k] for k in self.keys.tolist()] + [_NEVER], dtype=np.int32)
        self.keys = np.append(self.keys, np.iinfo(np.int64).max)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.joined[at], np.int32(_NEVER))

    def _fold(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row of token ids; returns the rows, filled up with -1, and their lengths."""
        out, lengths = np.full_like(pieces, -1), np.zeros(len(pieces), dtype=np.int64)
        row, width = np.arange(len(pieces)), pieces.shape[1]
        pairs = self._pair(pieces[:, :-1], pieces[:, 1:])
        while len(row):
            # The lowest rank, the leftmost on ties.
            at = pairs.argmin(axis=1) if width > 1 else np.zeros(len(row), dtype=np.int64)
            best = pairs[np.arange(len(row)), at] if width > 1 else np.full(len(row), _NEVER, dtype=np.int32)
            done = best == _NEVER
            out[row[done], :width], lengths[row[done]] = pieces[done], width
            row, pieces, pairs, at, best = row[~done], pieces[~done], pairs[~done], at[~done], best[~done]
            if not len(row):
                break
            width -= 1
            each, place = np.arange(len(row)), np.arange(width)
            pieces = np.where(place <= at[:, None], pieces[:, :-1], pieces[:, 1:])
            pieces[each, at] = best
            pairs = np.where(place[:-1] < at[:, None], pairs[:, :-1], pairs[:, 1:])
            left, right = at > 0, at < width - 1
            pairs[each[left], at[left] - 1] = self._pair(pieces[each[left], at[left] - 1], best[left])
            pairs[each[right], at[right]] = self._pair(best[right], pieces[each[right], at[right] + 1])
        return out, lengths

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all words in one array, with each word's start and length there."""
        size = np.array([len(w) for w in words], dtype=np.int64)
        starts, lengths, ids, held = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64), [], 0

        def keep(at: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> None:
            nonlocal held
            starts[at], lengths[at] = held + np.cumsum(sizes) - sizes, sizes
            ids.append(tokens)
            held += len(tokens)

        for length in np.unique(size[size <= FOLD_BYTES]).tolist():
            at = np.flatnonzero(size == length)
            rows = np.frombuffer(b"".join([words[i] for i in at]), dtype=np.uint8).reshape(len(at), length)
            whole = np.array([self.ranks.get(words[i], -1) for i in at], dtype=np.int64)
            keep(at[whole >= 0], whole[whole >= 0], np.ones(int((whole >= 0).sum()), dtype=np.int64))
            tokens, sizes = self._fold(self.of_byte[rows[whole < 0]])
            keep(at[whole < 0], tokens[tokens >= 0], sizes)
        for i in np.flatnonzero(size > FOLD_BYTES).tolist():
            tokens = np.array(merge_long_word(words[i], self.ranks), dtype=np.int64)
            keep(np.array([i]), tokens, np.array([len(tokens)]))
        return np.concatenate([np.empty(0, dtype=np.int64), *ids]).astype("<u4"), starts, lengths


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word of any length, in time close to linear.

    A heap holds the neighbours that form a token, by rank and position.
    Entries whose pieces have changed since are skipped.
    """
    end = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and end[start] < len(word):
            stop = end[end[start]]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

    for i in range(len(word)):
        offer(i)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if middle < 0 or middle >= len(word) or end[middle] != stop:
            continue
        end[start], end[middle] = stop, -1
        if stop < len(word):
            before[stop] = start
        offer(start)
        offer(before[start])
    out, at = [], 0
    while at < len(word):
        out.append(ranks[word[at : end[at]]])
        at = end[at]
    return out


def _ranges(pattern: str) -> str:
    """The characters below U+10000 that match a pattern, as ranges for a character class."""
    plane = "".join(map(chr, range(0x10000))).translate(dict.fromkeys(range(0xD800, 0xE000), "\0"))
    return "".join(f"\\u{m.start():04x}-\\u{m.end() - 1:04x}" for m in regex.finditer(pattern + "+", plane))


@lru_cache(maxsize=1)
def word_splitter() -> Callable[[str], list[str]]:
    """A function that splits a text by ``PATTERN``.

    Most texts have no character beyond U+FFFF. For them the properties are
    written out as ranges, which the standard library matches twice as fast.
    """
    letter, number, space = (_ranges(x) for x in (r"\p{L}", r"\p{N}", r"\s"))
    plain = PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{letter}{number}]").replace(r"\p{L}", f"[{letter}]").replace(r"\p{N}", f"[{number}]")
    plain = plain.replace(r"\S", f"[^{space}]").replace(r"\s", f"[{space}]")
    fast, full, beyond = re.compile(plain).findall, regex.compile(PATTERN).findall, re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: full(text) if beyond(text) else fast(text)


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of many runs, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def join_pieces(ids: bytes, pieces: dict[int, bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], decode: bool = False) -> DataFrame:
    """(doc_id, ids) with the token ids of every whole text in ``docs`` (doc_id, text), as little-endian 32-bit integers.

    With ``decode``, the column ``decoded`` holds the bytes that the ids stand
    for; one Python worker does both. ``ranks`` must hold all single bytes.
    Null and empty texts have no ids; repeated rows are encoded each; other
    columns are ignored.
    """
    merges = RankedMerges(ranks)
    pieces = {rank: token for token, rank in ranks.items()} if decode else {}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = word_splitter()
        for batch in batches:
            block = np.cumsum(batch["text"].str.len().to_numpy()) // BLOCK_CHARS
            # Each block is handed on before the next one takes memory.
            for at in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(block)) + 1):
                numbers = defaultdict(count().__next__)
                texts = [np.array([numbers[w] for w in split(t)], dtype=np.int32) for t in batch["text"].iloc[at]]
                ids, starts, lengths = merges.encode([w.encode() for w in numbers])
                out = {"doc_id": batch["doc_id"].iloc[at], "ids": [ids[_spread(starts[t], lengths[t])].tobytes() for t in texts]}
                if decode:
                    out["decoded"] = [join_pieces(i, pieces) for i in out["ids"]]
                yield pd.DataFrame(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, ids binary" + ", decoded binary" * decode
    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(encode, columns)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded`` to ``encoded`` (doc_id, ids): the joined bytes of the tokens."""
    pieces = {rank: token for token, rank in ranks.items()}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(decoded=[join_pieces(ids, pieces) for ids in batch["ids"]])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInPandas(decode, f"doc_id {kind}, ids binary, decoded binary")


def token_digests(encoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded and decoded documents."""
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_digest(text: str) -> str:
    """SHA-256 of a text in UTF-8, as ``token_digests`` gives it for a faithful round trip."""
    return hashlib.sha256(text.encode()).hexdigest()
