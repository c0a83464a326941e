"""The language of each document, from the rank order of its most frequent letter groups.

Every language has a profile: its most frequent groups of one to three letters, most frequent
first. A text is ranked the same way, and the language whose ranks are the least out of place wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.operators.checks import top_per_group
from onhand.sources.tables import read_table

UNKNOWN = "und"
PROFILE_SIZE = 300        # letter groups of a language, and of a text, that are compared
MAX_LANGUAGES = 1000      # bounds the profiles that every task holds
HELD_GROUPS = 4_000_000   # letter groups a task holds of one language before it adds them up
BLANK, BITS = np.uint64(32), np.uint64(21)      # three code points fit into 64 bits


@cache
def _is_letter() -> np.ndarray:
    return np.frombuffer(bytes(chr(code).isalpha() for code in range(0x110000)), bool)


def letter_groups(text: str | None) -> np.ndarray:
    """All groups of one, two and three characters inside the words of a text, with repeats.

    A word is a run of letters, lower-cased; its ends count as a blank each. A group is the number
    its code points make. Null and texts without letters have none.
    """
    raw = f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(raw, np.uint32)
    letters = _is_letter()[codes]
    codes = np.where(letters, codes, BLANK).astype(np.uint64)
    pairs = (codes[:-1] << BITS) | codes[1:]
    triples = (pairs[:-1] << BITS) | codes[2:]
    return np.concatenate((codes[letters], pairs[letters[:-1] | letters[1:]],
                           triples[letters[1:-1]]))


def ranked_groups(text: str | None, size: int) -> np.ndarray:
    """The ``size`` most frequent letter groups of a text; of equals, the smaller number first."""
    groups, counts = np.unique(letter_groups(text), return_counts=True)
    return groups[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class Profiles:
    """Languages, and the rank of each letter group in each of them (-1 where it has none)."""

    languages: list[str]
    groups: np.ndarray        # sorted
    ranks: np.ndarray         # one row per group, one column per language
    size: int

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest out-of-place distance, and its lead over the next one.

        The distance adds up how far each letter group's rank in the text is from its rank in
        the profile; a group that the profile lacks counts ``size``. The lead is the share by
        which the best distance is below the second best, or below the largest possible one if
        there is one language.
        """
        found = ranked_groups(text, self.size)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.groups, found), len(self.groups) - 1)
        ranks = np.where((self.groups[at] == found)[:, None], self.ranks[at], -1)
        places = np.arange(len(found))[:, None]
        distances = np.where(ranks < 0, self.size, np.abs(ranks - places)).sum(axis=0)
        best = int(np.argmin(distances))
        second = min(np.delete(distances, best), default=self.size * len(found))
        return self.languages[best], float(1 - distances[best] / second) if second else 0.0


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE) -> Profiles:
    """The profile of every language of ``docs``, from all whole texts that have a language.

    Groups are counted inside each task, so it sends one row per distinct group and language.
    Languages with more text come first. A null language is left out, and so is one without any
    letter. More than :data:`MAX_LANGUAGES` languages raise a ValueError.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lang: str) -> pa.RecordBatch:
            groups, counts = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
            return pa.record_batch([pa.array([lang] * len(groups), pa.string()),
                                    pa.array(groups.astype(np.int64)), pa.array(counts)],
                                   ["lang", "letters", "n"])

        held: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch[0].to_pylist(), batch[1]):
                held.setdefault(lang, []).append(letter_groups(text.as_py()))
                sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1])
                if sizes[lang] > HELD_GROUPS:
                    sizes[lang] = 0
                    yield rows(lang)
        for lang in list(held):
            yield rows(lang)

    counts = (docs.where(F.col(lang_col).isNotNull()).select(lang_col, text_col)
              .mapInArrow(count, "lang string, letters long, n long")
              .groupBy("lang", "letters").agg(F.sum("n").alias("n")))
    top = top_per_group(counts, "lang", [F.desc("n"), F.col("letters")], size)
    rows = top.limit(MAX_LANGUAGES * size + 1).collect()
    if len(rows) > MAX_LANGUAGES * size:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in column {lang_col}")
    amounts: dict[str, int] = {}
    for row in rows:
        amounts[row["lang"]] = amounts.get(row["lang"], 0) + row["n"]
    languages = sorted(amounts, key=lambda lang: (-amounts[lang], lang))
    groups = np.unique(np.array([row["letters"] for row in rows], np.uint64))
    ranks = np.full((len(groups), len(languages)), -1)
    for row in rows:
        ranks[np.searchsorted(groups, np.uint64(row["letters"])),
              languages.index(row["lang"])] = row["rank"] - 1
    return Profiles(languages, groups, ranks, size)


def language_of(text: Column | str, profiles: Profiles) -> Column:
    """A struct (lang, score) for each whole text; ``und`` and 0 for null or a text without letters.

    Of languages equally far away the one with more training text wins.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [profiles.closest(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()),
             pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    return predict(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones.

    Documents whose id hashes to 2 modulo 4 are held out: their ``lang`` is never looked at.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang",
                                                         held_out.alias("held_out"))
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", language_of("text", profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
