"""Search keyword normalization, tokenization, stemming and classification tag extraction."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from vagalake.functions.patterns import build_trie_regex
from vagalake.functions.stemmer import Stemmer, stem_words

WHITE_SPACE = r"\p{IsWhite_Space}"

# Punctuation removed by light normalization.
REMOVED_PUNCTUATION_PATTERN = r'[!/,."-]'

# Characters treated as standalone tokens.
SINGLE_CHAR_TOKENS = r"()\[\]{}<>;:?@#$%&*"

# A complete sequence of letters, digits and underscores followed by a colon.
TAG_PATTERN = r"(?<![\p{L}\p{N}_])([\p{L}\p{N}_]++):"

# ASCII transliterations for Latin letters with no Unicode decomposition.
TRANSLITERATIONS = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "đ": "d", "ł": "l"}


@cache
def portuguese_stop_words() -> tuple[str, ...]:
    """Return the Portuguese Snowball stop words bundled with Spark, with accents intact."""
    return tuple(StopWordsRemover.loadDefaultStopWords("portuguese"))


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(
        text, rf"^{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def normalize_keywords(
    keywords: Column, stop_words: Iterable[str] | None = None
) -> Column:
    """Apply light normalization: convert to lowercase ASCII and remove stop words and common punctuation.

    Digits and symbols are preserved to distinguish ``c++`` from ``c#``. Accents are stripped before stop word
    removal, so accented stop words such as ``não`` remain as ``nao``.
    """
    text = _normalize_nfkd(
        F.lower(F.regexp_replace(keywords, REMOVED_PUNCTUATION_PATTERN, ""))
    )
    text = F.regexp_replace(text, r"[^\x00-\x7F]+", "")
    stop_words = portuguese_stop_words() if stop_words is None else stop_words
    return F.when(keywords.isNotNull(), _remove_words(text, stop_words))


def normalize_strictly(
    keywords: Column, stop_words: Iterable[str] | None = None
) -> Column:
    """Apply strict normalization: lowercase and remove accents, ASCII digits and punctuation, and stop words.

    Stop word matching is accent-insensitive. Non-Latin scripts and emoji are preserved.
    """
    text = F.lower(F.regexp_replace(_normalize_nfkd(keywords), r"\p{M}+", ""))
    for letter, replacement in TRANSLITERATIONS.items():
        text = F.replace(text, F.lit(letter), F.lit(replacement))
    text = F.regexp_replace(text, r"[0-9\p{Punct}]+", "")
    stop_words = portuguese_stop_words() if stop_words is None else stop_words
    return F.when(
        keywords.isNotNull(), _remove_words(text, map(_strip_accents, stop_words))
    )


def keyword_tokens(normalized: Column) -> Column:
    """Tokenize a normalized query. ``c++`` is one token and ``c#`` is two."""
    return F.regexp_extract_all(
        normalized, F.lit(rf"[{SINGLE_CHAR_TOKENS}]|[^\s{SINGLE_CHAR_TOKENS}]+"), 0
    )


def stem_keywords(normalized: Column, stemmer: Stemmer = stem_words) -> Column:
    """Stem each token of a normalized query so that plural and gender variants match."""
    return stemmer(F.array_join(keyword_tokens(normalized), " "))


def classification_tags(classification: Column) -> Column:
    """The tag pattern of a query classification: ``cargo:a,livre,cidade:b`` gives ``cargo--cidade``."""
    tags = F.transform(
        F.split(classification, ","),
        lambda part: F.regexp_extract(part, TAG_PATTERN, 1),
    )
    return F.array_join(tags, "-")


def _normalize_nfkd(text: Column) -> Column:
    """Apply Unicode NFKD to non-null text. Spark has no built-in for this, so call its bundled ICU library."""
    return F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )


def _strip_accents(word: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFKD", word)
        if not unicodedata.combining(char)
    )


def _remove_words(text: Column, stop_words: Iterable[str]) -> Column:
    """Remove ``stop_words`` and collapse whitespace to single spaces."""
    separator_pattern = (
        rf"{WHITE_SPACE}++(?:{build_trie_regex(stop_words)}{WHITE_SPACE}++)*+"
    )
    return F.trim(
        F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), separator_pattern, " ")
    )
