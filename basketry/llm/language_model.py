"""A word bigram language model in compact, memory-mapped tries.

Training counts every word pair of the corpus. Contexts are dealt to shards by
hash, and each shard is one file: the contexts, monotone pointers to the words
that follow each of them, those words relative to their context, all in
Elias-Fano code, and the discounted probabilities in 16 bits. Scoring tasks map
the files and read only the parts that their texts need.

A word's probability after a context mixes the discounted share of the pair
with the word's share of the corpus, by absolute discounting. How much texts
follow the corpus differs, so a text's probability is the mean over several
weights of context against the plain share of each word.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.elias_fano import EliasFano, encode
from basketry.llm.text import whole_text
from basketry.llm.warc import open_store
from basketry.session import new_run_folder

#: Stands for the end of a text, and for the context of its first word.
END = np.uint64(0)
#: Bytes of text whose pairs one shard holds, and bits of a following word's hash.
SHARD_BYTES, WORD_BITS = 24 << 20, 40
#: What ``score_documents`` returns beside the id.
SCORES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Steps of a quantised probability for a factor of ten.
_CODES = 4096
#: Weights of context; each has the same prior.
_WEIGHTS = (0.0, 0.05, 0.3, 1.0)


def token_hashes(text: Column) -> Column:
    """Hashes of a text's words, which white space separates; A to Z count as lower case."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(parts, lambda w: w != F.lit("")), lambda w: F.xxhash64(w))


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of some texts in a row, each text closed by an end, and where each text begins."""
    size = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    starts = np.cumsum(size) - size
    out = np.full(int(size.sum()), END, dtype=np.uint64)
    for start, text in zip(starts.tolist(), texts):
        out[start : start + len(text)] = text.astype(np.int64).view(np.uint64)
    return out, starts


def _pairs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens, and each token's pair with the one before as two places among them, packed in one integer."""
    distinct, place = np.unique(tokens, return_inverse=True)
    before = np.concatenate([place[-1:], place[:-1]])
    return distinct, before << 32 | place


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """``files`` holds the path of each shard; ``tokens`` and ``words`` count all and distinct training tokens."""

    files: list[str]
    tokens: int
    words: int

    def unigram(self, count: np.ndarray) -> np.ndarray:
        """The share of the corpus of words seen ``count`` times, smoothed by half a token."""
        return (count + 0.5) / (self.tokens + 0.5 * (self.words + 1))


class Shard:
    """One shard's levels, mapped from its file."""

    def __init__(self, path: str):
        store, place = open_store(path)
        if not isinstance(store, fs.LocalFileSystem):
            # Only local files can be mapped.
            local = tempfile.NamedTemporaryFile(suffix=".trie")
            with store.open_input_stream(place, compression=None) as source:
                while part := source.read(1 << 20):
                    local.write(part)
            local.flush()
            self.copy, place = local, local.name
        data = np.asarray(np.memmap(place, dtype=np.uint8, mode="r"))
        length = int(data[:8].view("<u8")[0])
        parts = {}
        for name, (kind, at, size) in json.loads(data[8 : 8 + length].tobytes()).items():
            parts[name] = data[at : at + size].view(kind)
        level = lambda name: EliasFano({k: parts[f"{name}.{k}"] for k in ("low", "width", "high", "before")})
        self.contexts, self.pointers, self.followers = level("contexts"), level("pointers"), level("followers")
        self.counts, self.codes, self.discount = parts["counts"], parts["codes"], float(parts["discount"][0])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's place among the contexts, and whether it is there."""
        size = len(self.contexts)
        first, last = (self.contexts.values(np.array([i]))[0] for i in (0, size - 1))
        wanted = np.clip(hashes, first, last)
        full = lambda x, kind=np.uint64: np.full(len(hashes), x, dtype=kind)
        at, found = self.contexts.successors(wanted, full(0, np.int64), full(size, np.int64), full(first), full(last))
        return at, found & (wanted == hashes)

    def probability(self, context: np.ndarray, words: np.ndarray, unigram: np.ndarray) -> np.ndarray:
        """The probability of each word after the context at the given place."""
        start, end = self.pointers.values(context).astype(np.int64), self.pointers.values(context + 1).astype(np.int64)
        base = np.where(start > 0, self.followers.values(np.maximum(start - 1, 0)), 0).astype(np.uint64)
        wanted = base + (words >> np.uint64(64 - WORD_BITS)) + np.uint64(1)
        at, found = self.followers.successors(wanted, start, end, base, base + np.uint64(1 << WORD_BITS))
        seen = np.where(found, 10.0 ** (self.codes[np.minimum(at, len(self.codes) - 1)] / -_CODES), 0.0)
        return seen + self.discount * (end - start) / self.counts[context] * unigram


@lru_cache(maxsize=4096)
def open_shard(path: str) -> Shard:
    return Shard(path)


def _write_shard(path: str, levels: dict[str, np.ndarray]) -> None:
    head, at = {}, 1 << 12
    for name, data in levels.items():
        head[name] = (data.dtype.str, at, data.nbytes)
        at += -(-data.nbytes // 64) * 64
    text = json.dumps(head).encode()
    store, place = open_store(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    with store.open_output_stream(place, compression=None) as sink:
        sink.write((np.array([len(text)], dtype="<u8").tobytes() + text).ljust(1 << 12, b" "))
        for data in levels.values():
            sink.write(data.tobytes().ljust(-(-data.nbytes // 64) * 64, b"\0"))


def build_levels(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """A shard's levels from the counts of its word pairs; pairs may repeat."""
    distinct, place = np.unique(contexts, return_inverse=True)
    key = place.astype(np.uint64) << np.uint64(WORD_BITS) | words
    order = np.argsort(key)
    key, counts = key[order], counts[order].astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    key, counts = key[new], np.add.reduceat(counts, new)
    owner = (key >> np.uint64(WORD_BITS)).astype(np.int64)
    follower = (key & np.uint64((1 << WORD_BITS) - 1)) + np.uint64(1)
    pointers = np.searchsorted(owner, np.arange(len(distinct) + 1))
    # Each context's followers go on from the last follower of the context before.
    base = np.concatenate([[0], np.cumsum(follower[pointers[1:] - 1], dtype=np.uint64)[:-1]]).astype(np.uint64)
    totals = np.add.reduceat(counts, pointers[:-1])
    once, twice = int((counts == 1).sum()), int((counts == 2).sum())
    discount = (once + 0.5) / (once + 2 * twice + 1)
    codes = np.minimum(np.round(-np.log10((counts - discount) / totals[owner]) * _CODES), 65535).astype(np.uint16)
    levels = {"counts": totals, "codes": codes, "discount": np.array([discount])}
    for name, values in (("contexts", distinct), ("pointers", pointers), ("followers", base[owner] + follower)):
        levels |= {f"{name}.{k}": v for k, v in encode(values.astype(np.uint64)).items()}
    return levels


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Count all word pairs of ``docs`` (text) and write the model to the run's folder.

    Null texts count as empty; an empty text is one end. Rows that repeat
    count each time; other columns are ignored.
    """
    folder = new_run_folder(docs.sparkSession, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens, _ = _tokens(batch["tokens"])
            distinct, pairs = _pairs(tokens)
            pairs, n = np.unique(pairs, return_counts=True)
            context, word = pairs >> 32, distinct[pairs & 0xFFFFFFFF] >> np.uint64(64 - WORD_BITS)
            cuts = np.searchsorted(_shard(distinct[context], shards), np.arange(shards + 1))
            rows = []
            for shard, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                if a < b:
                    own, runs = np.unique(context[a:b], return_counts=True)
                    five = np.ascontiguousarray(word[a:b].view(np.uint8).reshape(-1, 8)[:, : WORD_BITS // 8])
                    rows.append((shard, distinct[own].tobytes(), runs.astype(np.int32).tobytes(), five.tobytes(), n[a:b].astype(np.int32).tobytes()))
            yield pd.DataFrame(rows, columns=["shard", "contexts", "runs", "words", "counts"])

    def build(parts: pd.DataFrame) -> pd.DataFrame:
        read = lambda name, kind: np.concatenate([np.frombuffer(x, dtype=kind) for x in parts[name]])
        five = read("words", np.uint8).reshape(-1, WORD_BITS // 8)
        words = np.zeros((len(five), 8), dtype=np.uint8)
        words[:, : WORD_BITS // 8] = five
        contexts = np.repeat(read("contexts", np.uint64), read("runs", np.int32))
        levels = build_levels(contexts, words.view(np.uint64).reshape(-1), read("counts", np.int32))
        path = f"{folder}/{uuid.uuid4().hex}.trie"
        _write_shard(path, levels)
        return pd.DataFrame({"shard": parts["shard"][:1], "path": path, "tokens": levels["counts"].sum(), "words": len(levels["counts"])})

    counts = docs.select(token_hashes(whole_text()).alias("tokens")).mapInPandas(
        count, "shard int, contexts binary, runs binary, words binary, counts binary"
    )
    # One row for each file of the model.
    made = counts.groupBy("shard").applyInPandas(build, "shard int, path string, tokens long, words long").toPandas()
    files = dict(zip(made["shard"], made["path"]))
    return LanguageModel([files.get(i, "") for i in range(shards)], int(made["tokens"].sum()), int(made["words"].sum()))


def score_texts(model: LanguageModel, texts: pd.Series) -> pd.DataFrame:
    """Token counts and log10 probabilities of texts given as arrays of token hashes."""
    tokens, starts = _tokens(texts)
    distinct, pairs = _pairs(tokens)
    pairs, place = np.unique(pairs, return_inverse=True)
    context, word = pairs >> 32, pairs & 0xFFFFFFFF
    shard = _shard(distinct, len(model.files))
    cuts = np.searchsorted(shard, np.arange(len(model.files) + 1))
    at, known, counts = np.zeros(len(distinct), dtype=np.int64), np.zeros(len(distinct), dtype=bool), np.zeros(len(distinct))
    used = [(open_shard(path), a, b) for path, a, b in zip(model.files, cuts[:-1].tolist(), cuts[1:].tolist()) if path and a < b]
    for levels, a, b in used:
        at[a:b], known[a:b] = levels.find(distinct[a:b])
        counts[a:b] = np.where(known[a:b], levels.counts[np.minimum(at[a:b], len(levels.counts) - 1)], 0)
    unigram = model.unigram(counts)
    share = unigram[word]
    for levels, a, b in used:
        own = slice(*np.searchsorted(context, [a, b]))
        # An unknown context says nothing about the next word.
        seen = np.flatnonzero(known[context[own]]) + own.start
        if len(seen):
            share[seen] = levels.probability(at[context[seen]], distinct[word[seen]], share[seen])
    flat = word[place]
    plain = unigram[word]
    mixed = [np.add.reduceat(np.log(plain + w * (share - plain))[place], starts) - np.log(len(_WEIGHTS)) for w in _WEIGHTS]
    return pd.DataFrame(
        {
            "n_tokens": np.diff(np.append(starts, len(tokens))),
            "n_known": np.add.reduceat(known[flat].astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(unigram)[flat], starts),
            "score": np.logaddexp.reduce(mixed, axis=0) / np.log(10),
        }
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    ``score`` is the model's log10 probability of the whole text, ``base_score``
    that of its words without context. ``n_known`` counts the tokens seen in
    training. Null and empty texts are one end; repeated rows are scored each.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                out = score_texts(model, batch["tokens"])
                out.insert(0, "doc_id", batch["doc_id"].to_numpy())
                out.insert(3, "train_tokens", model.tokens)
                yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select("doc_id", token_hashes(whole_text()).alias("tokens")).mapInPandas(score, schema)
