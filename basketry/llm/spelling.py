"""Spelling variants of words, grouped by what one edit can change.

One inserted or deleted letter changes a word's letter counts by one in all,
one replaced letter by two. So words of neighbouring lengths are searched as
points: a k-d tree over their letter counts is pruned by its boxes, and only
words within that distance are compared letter by letter.

Counts are written as bits, one for each first and each second occurrence of
a letter, so that the distance to a word or to a box is a number of bits. The
upper part of the trees cuts long lists of equally long words into cells,
which are searched in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import small_letters, stored_tables

#: Letters of Western European words.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words in a cell, words in a leaf of a tree, and how many words the upper parts of the trees are built from.
CELL, LEAF, SAMPLE = 20_000, 64, 100_000
#: The kinds of letters that are counted: a to z, and six for all others.
_KINDS = 32


def text_words(text: Column) -> Column:
    """All runs of letters in a text, in order, A to Z in lower case."""
    return F.regexp_extract_all(small_letters(text), F.lit(LETTERS), F.lit(0))


def letters(words: np.ndarray) -> np.ndarray:
    """The code points of words, one row each, filled up with zeros."""
    longest = max(1, int(np.char.str_len(words).max(initial=1)))
    return np.ascontiguousarray(words.astype(f"U{longest}")).view(np.uint32).reshape(len(words), longest)


def letter_bits(points: np.ndarray) -> np.ndarray:
    """Letter counts as bits: for each kind of letter, whether a word has it, and whether it has it twice."""
    kind = np.where((points >= 97) & (points <= 122), points - 97, 26 + points % 6)
    once, twice = np.zeros(len(points), dtype=np.uint64), np.zeros(len(points), dtype=np.uint64)
    for column, filled in zip(kind.T, (points > 0).T):
        bit = np.where(filled, np.uint64(1) << column.astype(np.uint64), np.uint64(0))
        twice |= once & bit
        once |= bit
    return once | twice << np.uint64(_KINDS)


def _splitting_bit(bits: np.ndarray) -> np.uint64:
    """The bit that about half of the words have."""
    some = bits[:: len(bits) // 2_000 + 1]
    share = ((some[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).mean(axis=0)
    return np.uint64(1) << np.uint64(np.abs(share - 0.5).argmin())


def _outside(bits: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The distance of words from a box whose words have all bits of ``low`` and none beyond ``high``."""
    return np.bitwise_count(low & ~bits) + np.bitwise_count(bits & ~high)


def cells(bits: np.ndarray, count: int) -> list[tuple[int, int]]:
    """About ``count`` boxes (low, high) that share out all possible words, with about as many of ``bits`` in each."""
    size, todo, out = len(bits) / count, [(bits, np.uint64(0), np.uint64(2**64 - 1))], []
    while todo:
        held, low, high = todo.pop()
        bit = _splitting_bit(held) if len(held) > size else np.uint64(0)
        has = held & bit != 0
        if has.any() and not has.all():
            todo += [(held[has], low | bit, high), (held[~has], low, high & ~bit)]
        else:
            out.append((int(low), int(high)))
    return out


def within_distance(bits: np.ndarray, asked: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (of ``asked``, of ``bits``) of words at most ``radius`` apart, by a k-d tree that grows as it is searched."""
    todo = [(np.arange(len(bits)), np.arange(len(asked)))]
    while todo:
        words, near = todo.pop()
        held = bits[words]
        low, high = np.bitwise_and.reduce(held), np.bitwise_or.reduce(held)
        near = near[_outside(asked[near], low, high) <= radius]
        if not len(near):
            continue
        if len(words) > LEAF and low != high:
            has = held & _splitting_bit(held) != 0
            if has.any() and not has.all():
                todo += [(words[has], near), (words[~has], near)]
                continue
        step = (1 << 22) // len(words) + 1
        for at in range(0, len(near), step):
            one, other = np.nonzero(np.bitwise_count(asked[near[at : at + step], None] ^ held) <= radius)
            yield near[at : at + step][one], words[other]


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by exactly one insertion, deletion or replacement."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= short.shape[1]


def _variants(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of a cell's neighbourhood, how many near words the cell has, and the most frequent one."""
    words, n = rows["word"].to_numpy(dtype=str), rows["n"].to_numpy()
    place = np.empty(len(words), dtype=np.int64)
    place[np.argsort(words)] = np.arange(len(words))
    own, length = np.flatnonzero(rows["own"]), np.char.str_len(words)
    target, found = letters(words[own]), [np.empty((2, 0), dtype=np.int64)]
    bits = letter_bits(target)
    for other in np.unique(length) if len(own) else []:
        asked = np.flatnonzero(length == other)
        points = letters(words[asked])
        for one, near in within_distance(bits, letter_bits(points), 2 if points.shape[1] == target.shape[1] else 1):
            exact = one_edit_apart(points[one], target[near])
            found.append(np.stack([asked[one[exact]], own[near[exact]]]))
    word, near = np.concatenate(found, axis=1)
    order = np.lexsort([place[near], -n[near], word])
    word, near = word[order], near[order]
    word, first, count = np.unique(word, return_index=True, return_counts=True)
    best = near[first]
    written = rows["word"].to_numpy(dtype=object)
    return pd.DataFrame({"word": written[word], "n_near": count, "less": -n[best], "form": written[best]})


def group_spellings(words: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of ``words`` (word), which has a row for each occurrence.

    Only words of at least ``shortest`` letters and ``least`` occurrences
    count. Words are near when one inserted, deleted or replaced letter makes
    them equal. ``form`` is the near word with the most occurrences, the first
    in code-point order on ties, if it has at least ``times`` as many as the
    word itself. ``root`` follows forms to the last one. Null words are left
    out; other columns are ignored.
    """
    spark, store = words.sparkSession, stored_tables(words.sparkSession, "spellings")
    long = words.select("word").filter(F.length("word") >= shortest)
    counted = store(long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least), "counted")

    # Lengths with more words than a cell are cut; there are no more of them than cells.
    sizes = counted.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("size"))
    cut = {r["length"]: r["size"] for r in sizes.filter(F.col("size") > CELL).collect()}
    total = sum(cut.values())
    some = counted.filter(F.length("word").isin(list(cut)) & (F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < SAMPLE))
    sample = some.select("word").toPandas()["word"].to_numpy(dtype=str)
    boxes = {}
    for length, size in cut.items():
        held = sample[np.char.str_len(sample) == length]
        boxes[length] = np.array(cells(letter_bits(letters(held)), -(-size // CELL)), dtype=np.uint64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each word with every cell that may hold near ones."""
        for batch in batches:
            words = batch["word"].to_numpy(dtype=str)
            length, placed = np.char.str_len(words), []
            for size in np.unique(length).tolist():
                rows = np.flatnonzero(length == size)
                bits = letter_bits(letters(words[rows]))
                for other in (size - 1, size, size + 1):
                    box = boxes.get(other, np.array([[0, 2**64 - 1]], dtype=np.uint64))
                    for cell, (low, high) in enumerate(box):
                        apart = _outside(bits, low, high)
                        near = apart <= (2 if other == size else 1)
                        own = (apart[near] == 0) & (other == size)
                        placed.append(np.stack([rows[near], np.full(len(own), other), np.full(len(own), cell), own]))
            row, length, cell, own = np.concatenate(placed, axis=1)
            word, n = (batch[c].to_numpy(dtype=object)[row] for c in ("word", "n"))
            yield pd.DataFrame({"word": word, "n": n, "length": length, "cell": cell, "own": own.astype(bool)})

    placed = counted.mapInPandas(place, "word string, n long, length int, cell int, own boolean")
    near = placed.groupBy("length", "cell").applyInPandas(_variants, "word string, n_near long, less long, form string")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))
    common = F.when(-F.col("best.less") >= F.col("n") * times, F.col("best"))
    joined = store(counted.join(near, "word", "left").withColumn("best", common), "near")

    # Each step follows as many forms as all steps before it, so long chains take few.
    ends, left = joined.filter("best is not null").select("word", F.col("best.form").alias("root")), True
    steps = 0
    while left:
        ends, steps = store(ends, f"roots_{steps}"), steps + 1
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        left = not ends.join(further, "root", "left_semi").isEmpty()
        ends = ends.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")) if left else ends
    return joined.join(ends, "word", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("best.less")).alias("form_n"),
    )
