"""Benchmark items inside training documents.

Items are cut into pieces of a few shingles (runs of five words), and each
piece gets a 64-bit SimHash. Windows of a document that are as large as a
piece and share a shingle with it get one too. Fingerprints are cut into one
block more than the bits that may differ, so any two within that radius agree
in a block. A pair found this way places the whole item in the document, where
the exact weighted similarity of the shingles decides.

A similar text can't avoid this search: to stay at a similarity of 0.8, at
most a ninth of an item's shingles may change. Since a changed word changes five in
a row, which lie in two pieces at most, some piece is left as it was.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import stored_tables, whole_text, word_hashes

#: Words in a shingle, shingles in a piece, and bits in which fingerprints may differ.
SIZE, PIECE, RADIUS = 5, 8, 3


def shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in order; none for a shorter text."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (SIZE - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, SIZE)]))


def simhash(hashes: Column) -> Column:
    """The 64-bit SimHash of some hashes: each bit as most of them have it."""

    def bit(place: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, place).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.lit("1")).otherwise(F.lit("0"))

    return F.conv(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), ""), 2, -10).cast("long")


def hamming_blocks(fingerprint: Column, radius: int) -> Column:
    """``radius + 1`` blocks that together make up the fingerprint, each with its number."""
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    part = lambda a, b: F.shiftrightunsigned(F.shiftleft(fingerprint, 64 - b), 64 - b + a)
    return F.array(*[F.struct(F.lit(k).alias("number"), part(a, b).alias("bits")) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """(doc_id, item_id, similarity, start, words): documents of ``docs`` (doc_id, text) that hold an item of ``items`` (item_id, text).

    ``similarity`` is the weight of the shingles that item and window share over that
    of all their shingles. A shingle that n items hold weighs 1/n, any other 1.
    Windows are as long as the item and lie where one of its pieces puts it; of each
    document and item the best one is returned, the first on ties, and ``start`` is its
    first word. Items of fewer than five words, null texts and empty texts match
    nothing. Rows that repeat an id count as one document or item. Other columns are ignored.
    """
    store = stored_tables(docs.sparkSession, "benchmark-leaks")
    blocks = lambda name: F.explode(hamming_blocks(F.col(name), radius)).alias("block")

    worded = items.select("item_id", word_hashes(whole_text()).alias("words")).filter(F.size("words") >= SIZE).dropDuplicates(["item_id"])
    held = store(worded.select("item_id", F.size("words").alias("length"), F.posexplode(shingles(F.col("words"))).alias("offset", "shingle")), "shingles")
    weights = store(held.groupBy("shingle").agg((1 / F.count_distinct("item_id")).alias("weight")), "weights")
    weighted = held.select("item_id", "shingle").distinct().join(weights, "shingle").groupBy("item_id")
    prints = store(weighted.agg(F.collect_list(F.struct("shingle", "weight")).alias("item"), F.sum("weight").alias("total")), "items")

    # The last piece ends with the item; where that overlaps the piece before, a shingle is in both.
    count = F.col("length") - (SIZE - 1)
    last = F.greatest(count - PIECE, F.lit(0))
    pieces = held.select("*", F.explode(F.array_distinct(F.array(F.col("offset") - F.col("offset") % PIECE, last))).alias("piece"))
    pieces = pieces.filter((F.col("offset") >= F.col("piece")) & (F.col("offset") < F.col("piece") + PIECE) & (F.col("piece") <= last))
    pieces = pieces.join(weights, "shingle").groupBy("item_id", "length", "piece").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("offset", "shingle"))), lambda s: s["shingle"]).alias("hashes"), F.avg("weight").alias("weight")
    )
    # What many items share tells little; items are found by their other pieces.
    means = pieces.groupBy("item_id").agg(F.avg("weight").alias("mean"))
    pieces = pieces.join(means, "item_id").filter("weight >= mean / 2")
    pieces = store(pieces.select("item_id", "length", "piece", "hashes", simhash(F.col("hashes")).alias("item_print")), "pieces")
    places = store(pieces.select(F.size("hashes").alias("size"), F.posexplode("hashes").alias("offset", "shingle")).distinct(), "places")

    words = docs.select("doc_id", word_hashes(whole_text()).alias("words"))
    runs = words.select("doc_id", F.posexplode(shingles(F.col("words"))).alias("at", "shingle"))
    starts = runs.join(places, "shingle").select("doc_id", (F.col("at") - F.col("offset")).alias("at"), "size").filter("at >= 0")
    windows = store(starts.distinct(), "windows")
    part = F.slice("words", F.col("at") + 1, F.col("size") + SIZE - 1)
    windows = words.join(windows, "doc_id").select("doc_id", "at", "size", simhash(shingles(part)).alias("print"))
    windows = store(windows, "fingerprints").select("doc_id", "at", "size", "print", blocks("print"))
    near = windows.join(pieces.select("item_id", "length", "piece", "item_print", F.size("hashes").alias("size"), blocks("item_print")), ["size", "block"])
    near = near.filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
    near = store(near.select("doc_id", "item_id", F.greatest(F.col("at") - F.col("piece"), F.lit(0)).alias("start"), "length").distinct(), "pairs")

    placed = words.join(near.select("doc_id", "start", "length").distinct(), "doc_id")
    own = F.array_distinct(shingles(F.slice("words", F.col("start") + 1, F.col("length"))))
    own = store(placed.select("doc_id", "start", "length", own.alias("own")), "own")
    window = ["doc_id", "start", "length"]
    weight = F.sum(F.coalesce("weight", F.lit(1.0))).alias("own_total")
    totals = own.select(*window, F.explode("own").alias("shingle")).distinct().join(weights, "shingle", "left").groupBy(*window).agg(weight)
    shared = F.aggregate(F.filter("item", lambda x: F.array_contains("own", x["shingle"])), F.lit(0.0), lambda total, x: total + x["weight"])
    compared = near.join(own, window).join(totals, window).join(prints, "item_id").withColumn("shared", shared)
    similarity = F.col("shared") / (F.col("total") + F.col("own_total") - F.col("shared"))
    # The margin covers rounding in the sums.
    found = compared.withColumn("similarity", similarity).filter(F.col("similarity") >= threshold - 1e-9)
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "length")).alias("best"))
    return best.select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start"), F.col("best.length").alias("words"))
