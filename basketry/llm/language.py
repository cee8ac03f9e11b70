"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language, best first. A
text gets a profile of its own, and the language whose profile is nearest
wins: the distance adds up how far each n-gram of the text is out of place,
with a fixed charge for n-grams the language's profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.text import code_points, whole_text

#: The answer for texts that are null or have no letter.
UNDETERMINED = "und"
_WIDE = np.uint64(21)


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]``: the place of n-gram ``grams[j]`` in language i's profile, ``size`` where it is missing."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing in common) to 1 (the same profile)."""
        own = top_grams(text, self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], self.size)
        away = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(away.argmin())
        return self.languages[best], float(1.0 - away[best] / (self.size * len(own)))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_grams(text: str) -> np.ndarray:
    """All n-grams of one to three characters within words, each packed into one integer.

    Anything but letters is a blank; n-grams may start or end with one blank,
    never have one inside.
    """
    chars = code_points(f" {text.lower()} ").astype(np.uint64)
    letter = _letters()[chars]
    chars = np.where(letter, chars, np.uint64(32))
    pairs = ((chars[:-1] << _WIDE) | chars[1:])[letter[:-1] | letter[1:]]
    triples = ((chars[:-2] << (_WIDE + _WIDE)) | (chars[1:-1] << _WIDE) | chars[2:])[letter[1:-1]]
    return np.concatenate([chars[letter], pairs, triples])


def top_grams(text: str, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams of a text, best first; ties go to the smaller code."""
    grams, counts = np.unique(letter_grams(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def train_profiles(docs: DataFrame, size: int = 300, sample_per_language: int = 2_000) -> LanguageProfiles:
    """Learn one profile for each language in ``docs`` (doc_id, text, lang).

    About ``sample_per_language`` documents of each language are used, picked
    by a hash of their id. Rows without a language or text are left out.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    # One row for each language, so the broadcast stays small.
    share = known.groupBy(F.col("lang").alias("_lang")).agg((F.lit(float(sample_per_language)) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    sample = known.join(F.broadcast(share), F.col("lang") == F.col("_lang")).filter(draw < F.col("_share"))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([letter_grams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    totals = sample.select("lang", "text").mapInPandas(counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = totals.withColumn("place", place).filter(F.col("place") <= size).select("lang", "gram", "place").toPandas()
    languages = sorted(best["lang"].unique())
    grams = np.unique(best["gram"].to_numpy(dtype=np.uint64))
    ranks = np.full((len(languages), max(1, len(grams))), size, dtype=np.int64)
    row = {lang: i for i, lang in enumerate(languages)}
    ranks[[row[x] for x in best["lang"]], np.searchsorted(grams, best["gram"].to_numpy(dtype=np.uint64))] = best["place"] - 1
    return LanguageProfiles(languages, grams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is ``und``, with score 0, for texts that are null or have no
    letter. Between equally near languages the first by name wins.
    """

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [profiles.identify(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(nearest, f"doc_id {kind}, lang_pred string, score double")
