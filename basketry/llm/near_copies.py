"""Near copies of documents, grouped by SuperMinHash signatures.

Every shingle of a document ranks the signature's places by a permutation of
its own and offers a value that grows with the rank. A place keeps the least
value offered. Ranks of one shingle never fall on the same place twice, so
signatures estimate similarities with less variance than independent hashes
do, and a document is finished as soon as no later rank can lower any value.

Documents with equal shingle sets form a class. Classes that agree in a band
of their signatures are compared on their full sets, and union-find joins the
similar ones. A band that many classes share is cut into parts: what the parts
join by themselves is joined first, and only classes that are still apart are
compared across parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.ngram_join import shingle_set
from basketry.llm.text import mix, small_letters, stored_tables, whole_text
from basketry.operators.graph import connected_components

#: Bands, and values in each: a pair at similarity 0.85 shares no band with a probability below 1 in 100,000.
BANDS, ROWS = 20, 5
#: Shingles that one task compares with each other, and those whose values are computed together.
PART, BATCH = 1_000_000, 500_000


def spaced_words(text: Column) -> Column:
    """Hashes of the words between white space, A to Z in lower case."""
    return F.transform(F.filter(F.split(small_letters(text), r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def signatures(sets: list[np.ndarray], places: int = BANDS * ROWS) -> np.ndarray:
    """SuperMinHash signatures of non-empty shingle sets, one row each.

    A value's upper half is the rank and its lower half is random.
    """
    values = np.full((len(sets), places), np.iinfo(np.uint64).max, dtype=np.uint64)
    owner, items = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    swaps: list[np.ndarray] = []
    for rank in range(places):
        random = mix(items + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        drawn = rank + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(places - rank) >> np.uint64(32)).astype(np.int64)
        # What earlier swaps of the shuffle have left at the place drawn.
        place = drawn
        for earlier in range(rank - 1, -1, -1):
            place = np.where(swaps[earlier] == place, earlier, place)
        np.minimum.at(values.reshape(-1), owner * places + place, np.uint64(rank << 32) | random >> np.uint64(32))
        open_sets = values.max(axis=1) >= np.uint64((rank + 1) << 32)
        left = open_sets[owner]
        if not left.any():
            break
        owner, items, swaps = owner[left], items[left], [s[left] for s in (*swaps, drawn)]
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signatures; the band's number is part of it."""
    values = values.reshape(len(values), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for k in range(ROWS):
        keys = mix(keys + values[:, :, k])
    return keys.view(np.int64)


def set_key(shingles: np.ndarray) -> bytes | None:
    """A digest that only equal sets share; none for the empty set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def join_similar(sets: list[np.ndarray], group: np.ndarray, asked: np.ndarray, threshold: float) -> np.ndarray:
    """The groups after joining each two that hold similar sets, one of them ``asked``.

    ``group`` numbers the groups that the sets are in at first. Sets of one group are not compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    size, group, asked = np.array([len(sets[i]) for i in order]), group[order].copy(), asked[order]
    _, columns = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    columns = np.split(columns, np.cumsum(size)[:-1])
    held = np.zeros(1 + max(int(c.max()) for c in columns), dtype=np.int32)
    for one in np.flatnonzero(asked):
        # Similar sets are about as large; of two sets that are asked, the smaller one has been compared with the larger.
        low, high = np.searchsorted(size, [size[one] * threshold - 1e-6, size[one] / threshold + 1e-6])
        others = low + np.flatnonzero(group[low:high] != group[one])
        others = others[(others > one) | ~asked[others]]
        if not len(others):
            continue
        held[columns[one]] = 1
        starts = np.cumsum(size[others]) - size[others]
        shared = np.add.reduceat(held[np.concatenate([columns[i] for i in others])], starts)
        held[columns[one]] = 0
        similar = shared >= threshold * (size[one] + size[others] - shared) - 1e-6
        if similar.any():
            joined = np.append(group[others[similar]], group[one])
            group[np.isin(group, joined)] = joined.min()
    out = np.empty_like(group)
    out[order] = group
    return out


def group_near_copies(docs: DataFrame, size: int = 3, threshold: float = 0.85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles reaches ``threshold``. A text with fewer words is one
    shingle. ``component_id`` is the smallest id that a document reaches over
    links, and ``kept`` marks the document with that id. Null texts and texts
    without words have no shingles and stay alone. Rows that repeat an id are
    in one component, and each is returned. Other columns are ignored.
    """
    store = stored_tables(docs.sparkSession, "near-copies")
    kind = docs.schema["doc_id"].dataType.simpleString()
    words = docs.select("doc_id", spaced_words(whole_text()).alias("words"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["words"].str.len().to_numpy()
            for _, part in batch.groupby(np.cumsum(lengths) // BATCH):
                sets = [shingle_set(w, size) for w in part["words"]]
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(signatures(full)) if full else [])
                yield pd.DataFrame({
                    "doc_id": part["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [set_key(s) for s in sets],
                    "bands": [next(keys) if len(s) else np.empty(0, dtype=np.int64) for s in sets],
                })

    sketches = store(words.mapInPandas(sketch, f"doc_id {kind}, n_shingles long, set_key binary, bands array<long>"), "sketches")
    classes = sketches.filter("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    classes = store(classes, "classes")

    # Every class meets the first one of each of its bands, and with it all others that share the band.
    own = classes.select("id", "set_key", "n", F.explode("bands").alias("band"))
    shared = store(own.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"), "bands")
    members = store(own.join(shared, "band").select("first", "id", "set_key", "n").distinct(), "members")
    parts = members.groupBy("first").agg(F.ceil(F.sum("n") / PART).cast("int").alias("parts"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    # The first class is in all parts and so ties them together.
    part = F.when(F.col("id") == F.col("first"), every("parts")).otherwise(F.array(F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")))
    placed = store(members.join(parts, "first").select("*", F.explode(part).alias("part")), "placed")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows["shingles"] = [shingle_set(w, size) for w in rows["words"]]
        # Of rows that repeat an id, only those of the class itself count.
        own = [set_key(s) == k for s, k in zip(rows["shingles"], rows["set_key"])]
        rows = rows[own].drop_duplicates(["set_key", "asked"])
        labels, group = np.unique(rows["label"].to_numpy(), return_inverse=True)
        joined = join_similar(list(rows["shingles"]), group, rows["asked"].to_numpy(), threshold)
        links = pd.DataFrame({"src": labels[group], "dst": labels[joined]})
        return links[links["src"] != links["dst"]].drop_duplicates()

    def links(rows: DataFrame, *keys: str) -> DataFrame:
        # Texts are smaller than the hashes of their words, so these are made behind the join.
        texts = rows.join(docs.select(F.col("doc_id").alias("id"), "text").hint("shuffle_merge"), "id")
        return texts.withColumn("words", spaced_words(whole_text())).drop("text").groupBy(*keys).applyInPandas(compare, f"src {kind}, dst {kind}")

    found = store(links(placed.withColumn("label", F.col("id")).withColumn("asked", F.lit(True)), "first", "part"), "links")
    groups = store(connected_components(found), "groups")
    large = placed.filter("parts > 1")
    if not large.isEmpty():
        large = large.join(groups, "id", "left").withColumn("label", F.coalesce("group_id", "id")).drop("group_id")
        # Classes outside the largest group of a band meet all parts; those inside are joined already.
        main = large.groupBy("first", "label").agg(F.sum("n").alias("_n")).groupBy("first").agg(F.max_by("label", F.struct("_n", "label")).alias("main"))
        large = store(large.join(main, "first"), "large")
        apart = large.filter("label != main")
        rounds = apart.groupBy("first").agg(F.ceil(F.sum("n") / PART).cast("int").alias("rounds"))
        turn = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("rounds")).cast("int")
        columns = ["first", "id", "set_key", "label"]
        asking = apart.join(rounds, "first").select(*columns, turn.alias("turn"), F.explode(every("parts")).alias("part"), F.lit(True).alias("asked"))
        asked = large.join(rounds, "first").select(*columns, F.explode(every("rounds")).alias("turn"), "part", F.lit(False).alias("asked"))
        across = store(links(asking.unionByName(asked), "first", "turn", "part"), "links_across")
        groups = store(connected_components(found.unionByName(across)), "all_groups")

    known = store(classes.select("set_key", "id").join(groups, "id", "left").select("set_key", F.coalesce("group_id", "id").alias("component_id")), "known")
    component = F.coalesce("component_id", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_key").join(known, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
