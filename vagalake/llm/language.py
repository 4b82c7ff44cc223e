"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent n-grams of one to three characters. Each document is assigned the language whose
profile has the smallest out-of-place distance to its own. Texts are lowercased, each run of non-letter characters is
treated as a single space, and n-grams never span multiple words.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.llm.corpus import in_fold, read_table
from vagalake.llm.words import run_starts
from vagalake.llm.workers import (
    Batches,
    map_batches,
    per_text,
    text_blocks,
    sanitize_text,
)
from vagalake.operators.ordered import top_per_key

PROFILE_SIZE = 300
MAX_LANGUAGES = 500
UNDETERMINED = "und"
SPACE = ord(" ")
CODE_POINT_BITS = 21
CHUNK_CHARACTERS = 2**19


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on three quarters of the documents."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Alphabetically sorted languages, their sorted n-gram vocabulary, and each n-gram's rank per language.

    The last row of ``ranks`` is for out-of-vocabulary n-grams. A rank of ``2 * size`` means "not in the profile".
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str) -> tuple[str, float]:
        """Return the nearest language by out-of-place distance and its score, 1 - distance / max possible distance."""
        grams, counts = count_ngrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = grams[np.argsort(-counts, kind="stable")[: self.size]]
        rows = np.searchsorted(self.grams, profile)
        rows[self.grams.take(rows, mode="clip") != profile] = len(self.grams)
        rank_diffs = np.abs(self.ranks[rows] - np.arange(len(profile))[:, None])
        distances = np.minimum(rank_diffs, self.size).sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            len(profile) * self.size
        )


def fit_language_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang``, counted over all its texts in full.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time. Ties are broken by
    n-gram length, then by code points. Raises ``ValueError`` if the result exceeds ``MAX_LANGUAGES`` full profiles.
    """
    texts = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), sanitize_text()
    )
    counts = map_batches(
        texts, _count_by_language, "lang string, gram long, count long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = top_per_key(totals, ["lang"], [F.desc("count"), "gram"], size, "place")
    table = ranked.limit(MAX_LANGUAGES * size + 1).toArrow()
    if len(table) > MAX_LANGUAGES * size:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

    languages, columns = np.unique(table["lang"].to_numpy(), return_inverse=True)
    grams, rows = np.unique(table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(grams) + 1, len(languages)), 2 * size, np.min_scalar_type(2 * size)
    )
    ranks[rows, columns] = table["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), grams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each input row, without a shuffle.

    Texts are never truncated. The result is ``und`` with score 0 if the text is null or has no letters, or if the
    profiles are empty. Ties between languages are broken alphabetically. IDs are passed through unchanged.
    """

    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [profiles.closest(text) for text in texts.to_pylist()], result_type
        )

    prediction = per_text(
        docs.sparkSession, predict, "lang_pred string, score double", sanitize_text()
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def count_ngrams(
    text: str, chunk_size: int = CHUNK_CHARACTERS
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams, each encoded as an integer of packed code points, and their counts.

    The text is processed ``chunk_size`` characters at a time, so the arrays grow only with the distinct n-gram count.
    """
    padded = f" {text}  "
    return reduce(
        _merge_counts,
        (
            _count_chunk_ngrams(padded[i : i + chunk_size + 2])
            for i in range(0, len(padded) - 2, chunk_size)
        ),
    )


def _merge_counts(
    *tallies: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = map(np.concatenate, zip(*tallies))
    unique_grams, inverse = np.unique(grams, return_inverse=True)
    return unique_grams, np.bincount(inverse, counts).astype(np.int64)


def _count_chunk_ngrams(chunk: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the middle unigram, leading bigram and trigram of each three-character sliding window."""
    codes = (
        _build_case_fold_table()
        .take(np.frombuffer(chunk.encode("utf-32-le"), "<u4"))
        .astype(np.int64)
    )
    is_letter = codes != SPACE
    bigrams = codes[:-2] << CODE_POINT_BITS | codes[1:-1]
    trigrams = bigrams << CODE_POINT_BITS | codes[2:]
    in_word = is_letter[1:-1]
    grams = np.concatenate(
        [codes[1:-1][in_word], bigrams[is_letter[:-2] | in_word], trigrams[in_word]]
    )
    grams.sort()
    starts = run_starts(grams)
    return grams[starts], np.diff(starts, append=len(grams))


def _count_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for block in text_blocks(texts):
                grams, counts = count_ngrams(" ".join(texts[block].to_pylist()))
                yield pa.record_batch(
                    [pa.repeat(language, len(grams)), grams, counts],
                    ["lang", "gram", "count"],
                )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    letters = np.flatnonzero(np.strings.isalpha(codes.view("<U1")))
    folded = np.full(len(codes), SPACE, np.int32)
    folded[letters] = [ord(chr(code).lower()[0]) for code in letters.tolist()]
    return folded
