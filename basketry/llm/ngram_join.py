"""Similar documents: a Jaccard join on word n-grams.

Documents with equal n-gram sets form one class, which its smallest id
represents. Representatives whose MinHash values agree in a band may be
similar; such candidates are gathered, split into blocks, and compared value
by value. A pair is dropped as soon as the posterior probability that it
reaches the threshold falls below a tolerance; all others are verified
exactly. Pairs never leave the task that compares them: it returns each
document's number of links and the group it belongs to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import mix, whole_text, word_hashes
from basketry.operators.graph import connected_components
from basketry.session import new_run_folder

#: Bands, and MinHash values in each: a pair at similarity 0.8 shares no band with a probability of 5 in a million.
BANDS, ROWS = 40, 6
#: Values compared before each look at the posterior, and the posterior below which a pair is dropped.
STEP, TOLERANCE = 24, 1e-6
#: Documents in a block of candidates.
BLOCK = 1_500

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, sorted; a shorter text is one run."""
    if not len(words):
        return np.empty(0, dtype=np.uint64)
    words, size = words.astype(np.int64).view(np.uint64), min(size, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        runs = mix(runs + words[k : k + len(runs)])
    return np.unique(runs)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty shingle set."""
    out = np.empty(len(_SEEDS), dtype=np.uint32)
    for at in range(0, len(_SEEDS), STEP):
        out[at : at + STEP] = ((shingles[:, None] * _SEEDS[at : at + STEP]) >> np.uint64(32)).min(axis=0)
    return out


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """The fewest equal values, after each step, with which a pair may still reach the threshold.

    With a uniform prior, the posterior of a similarity of at least t after m
    of n values agree is the chance of at most m successes in n + 1 trials at t.
    """
    out = []
    for n in range(STEP, len(_SEEDS) + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = held[column] > 1
    row, column = row[keep], np.unique(column[keep], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[row[a:b], column[a:b] - start] = 1
        out += part @ part.T
    return out


def similar_pairs(sets: list[np.ndarray], threshold: float, tolerance: float, across: np.ndarray | None = None) -> np.ndarray:
    """Which two of the sets are similar, as a symmetric matrix.

    With ``across``, only pairs whose entries there differ are compared.
    """
    values = np.ascontiguousarray(np.stack([minhash(s) for s in sets]).T)
    maybe = np.triu(np.ones((len(sets), len(sets)), dtype=bool), 1)
    if across is not None:
        maybe &= across[:, None] != across[None, :]
    equal, few = np.zeros(maybe.shape, dtype=np.uint8), False
    for step, wanted in enumerate(least_matches(threshold, tolerance)):
        if few:
            for value in values[step * STEP : (step + 1) * STEP]:
                matches += value[a] == value[b]
            a, b, matches = (x[matches >= wanted] for x in (a, b, matches))
            continue
        for value in values[step * STEP : (step + 1) * STEP]:
            equal += value[:, None] == value
        maybe &= equal >= wanted
        # Whole rows compare faster than single pairs as long as many pairs are left.
        few = np.count_nonzero(maybe) < maybe.size / 16
        if few:
            a, b = np.nonzero(maybe)
            matches = equal[a, b].astype(np.int64)
    if few:
        maybe[:] = False
        maybe[a, b] = True
    linked = np.zeros_like(maybe)
    used = np.flatnonzero(maybe.any(axis=0) | maybe.any(axis=1))
    if len(used):
        shared, size = _shared([sets[i] for i in used]), np.array([len(sets[i]) for i in used])
        found = maybe[np.ix_(used, used)] & (shared >= threshold * (size[:, None] + size - shared) - 1e-3)
        linked[np.ix_(used, used)] = found | found.T
    return linked


def _lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row, the first row that it is linked to over any number of steps."""
    label = np.arange(len(linked))
    a, b = np.nonzero(linked)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def similar_documents(docs: DataFrame, size: int = 5, threshold: float = 0.8, tolerance: float = TOLERANCE) -> DataFrame:
    """(doc_id, class_id, copy_of, n_links) for every row of ``docs`` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word runs reaches ``threshold``. ``class_id`` is the smallest id that
    a document reaches over links, ``copy_of`` the smallest id with an equal
    set, ``n_links`` the number of other documents linked to it, copies
    included. Texts shorter than ``size`` words are one run. Texts without any
    word, such as rules or emoji, are linked to their exact copies; null and
    empty texts are linked to nothing.
    Rows that repeat an id count as copies. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "similar-documents")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, bands = [], []
            for words, wordless in zip(batch["words"], batch["wordless"]):
                shingles = shingle_set(words, size)
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else wordless)
                # Each band's values become one number; the band's own number is part of it.
                values = minhash(shingles).reshape(BANDS, ROWS).astype(np.uint64) if len(shingles) else np.zeros((0, ROWS), dtype=np.uint64)
                joined = np.arange(len(values), dtype=np.uint64)
                for k in range(ROWS):
                    joined = mix(joined + values[:, k])
                bands.append(joined.view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "set_key": keys, "bands": bands})

    worded = docs.select("doc_id", word_hashes(whole_text()).alias("words"))
    # A text without words is known by itself.
    wordless = F.when((F.size("words") == 0) & (F.col("text") != ""), F.unhex(F.md5("text"))).alias("wordless")
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("words", word_hashes(F.col("text"))).select("doc_id", "words", wordless)
    sketches = store(texts.mapInPandas(sketch, f"doc_id {kind}, set_key binary, bands array<long>"), "sketches")
    keyed = sketches.filter(F.col("set_key").isNotNull())
    classes = store(keyed.groupBy("set_key").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("copies")), "classes")

    # Bands that several representatives share tie each of them to the smallest one.
    heads = classes.select(F.col("copy_of").alias("doc_id"), F.col("set_key").alias("_key"))
    own = keyed.join(heads, "doc_id").filter(F.col("set_key") == F.col("_key")).select("doc_id", F.explode("bands").alias("band"))
    own = store(own.distinct(), "bands")
    shared = own.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("band", "first")
    shared = store(shared, "shared_bands")
    candidates = own.join(shared, "band").select(F.col("doc_id").alias("src"), F.col("first").alias("dst")).distinct()
    groups = store(connected_components(candidates), "candidate_groups")

    # A large group is cut into blocks, and each two of its blocks meet in one task.
    sizes = groups.groupBy("group_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(sizes, "group_id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = store(placed.join(classes.withColumnRenamed("copy_of", "id"), "id").drop("set_key"), "placed")
    rows = worded.join(placed, F.col("doc_id") == F.col("id")).dropDuplicates(["id"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("other", other).select(
        "id", "copies", "words", "group_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        across = rows["block"].to_numpy() if rows["low"][0] != rows["high"][0] else None
        linked = similar_pairs([shingle_set(w, size) for w in rows["words"]], threshold, tolerance, across)
        links = linked @ rows["copies"].to_numpy()
        return pd.DataFrame({"id": rows["id"], "links": links, "first": rows["id"].to_numpy()[_lowest_linked(linked)]})[links > 0]

    compared = rows.groupBy("group_id", "low", "high").applyInPandas(compare, f"id {kind}, links long, first {kind}")
    compared = store(compared, "links")
    joined = connected_components(compared.select(F.col("id").alias("src"), F.col("first").alias("dst")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.join(links.join(joined, "id"), F.col("copy_of") == F.col("id"), "left").select(
        "set_key", "copy_of", "copies", F.coalesce("group_id", "copy_of").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )
    return sketches.select("doc_id", "set_key").join(store(found, "found"), "set_key", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
    )
