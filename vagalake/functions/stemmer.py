"""The Portuguese Snowball stemmer (M. F. Porter), for text with accents already stripped.

Without accents, every rule just removes a suffix within a region of the word, and each region is determined by
the word's prefix. Reversing the text avoids searching for suffixes: each one starts right after a space, and each
step resumes where the previous one ended. This allows an entire query to be stemmed with a single
``regexp_replace``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from vagalake.functions.patterns import build_trie_regex

Stemmer = Callable[[Column], Column]

VOWEL = "[aeiou]"
NON_VOWEL = r"[^aeiou\s]"

# Lookaheads over the rest of the reversed word that check whether a suffix is in region R1, R2 or RV.
IN_R1 = f"(?={VOWEL}*+{NON_VOWEL}++{VOWEL})"
IN_R2 = f"(?={VOWEL}*+{NON_VOWEL}++{VOWEL}++{NON_VOWEL}++{VOWEL})"
IN_RV = rf"(?=\S{{3}})(?!(?:{NON_VOWEL}++{VOWEL}?+|{VOWEL}++)(?!\S))"

# Snowball's unaccented noun, adjective and adverb suffixes, with compound suffixes listed explicitly.
STANDARD_SUFFIXES = """
    eza ezas ico ica icos icas ismo ismos ista istas oso osa osos osas
    amento amentos imento imentos ador adora adores adoras ante antes
    amente ivamente ativamente osamente icamente adamente mente antemente avelmente
    idade idades abilidade abilidades icidade icidades ividade ividades
    ivo iva ivos ivas ativo ativa ativos ativas
"""

# Snowball's unaccented verb suffixes.
VERB_SUFFIXES = """
    ar er ir ares eres ires armos ermos irmos ardes erdes irdes arem erem irem
    ando endo indo ado ido ada ida ados idos adas idas
    as es amos emos imos ais eis is am em
    ei aste este iste ou eu iu astes estes istes
    ava avas avam ia ias iam ara era ira aras eras iras aram eram iram
    arei erei irei aremos eremos iremos areis ereis ireis
    aria eria iria arias erias irias ariam eriam iriam
    asse esse isse asses esses isses assem essem issem
"""


def _build_suffix_pattern(suffixes: str, region_lookahead: str, after: str = "") -> str:
    """Build a regex over reversed text for the longest suffix that is in the region and preceded by ``after``."""
    suffix_pattern = build_trie_regex(suffixes[::-1].split(), longest_first=True)
    return suffix_pattern + (f"(?={after[::-1]})" if after else "") + region_lookahead


# The first matching rule applies. The "log" in "logia" and "ir" in "eira" are kept but must also be in the region.
FIRST_STEP_PATTERN = "|".join(
    [
        _build_suffix_pattern(STANDARD_SUFFIXES, IN_R2),
        _build_suffix_pattern("ia ias", f"(?=gol{IN_R2})"),
        _build_suffix_pattern("amente", IN_R1),
        _build_suffix_pattern("a as", f"(?=ri{IN_RV})", after="eir"),
        _build_suffix_pattern(VERB_SUFFIXES, IN_RV),
    ]
)

# If the first step removed a suffix, drop the "i" of a trailing "ci"; otherwise remove a residual suffix.
IF_CUT = _build_suffix_pattern("i", IN_RV, after="c")
IF_WHOLE = _build_suffix_pattern("os a i o", IN_RV)
LAST_STEP_PATTERN = "|".join(
    [
        _build_suffix_pattern("ue", IN_RV, after="g"),
        _build_suffix_pattern("ie", IN_RV, after="c"),
        _build_suffix_pattern("e", IN_RV),
    ]
)
ALL_STEPS_PATTERN = (
    f" (?:(?:{FIRST_STEP_PATTERN})(?:{IF_CUT})?|{IF_WHOLE})?(?:{LAST_STEP_PATTERN})?"
)


def stem_words(words: Column) -> Column:
    """Stem each word in lowercase, unaccented text. Words must be separated by single spaces."""
    reversed_stems = F.regexp_replace(
        F.concat(F.lit(" "), F.reverse(words)), ALL_STEPS_PATTERN, " "
    )
    return F.reverse(F.substr(reversed_stems, F.lit(2)))


def make_udf_stemmer(stem_word: Callable[[str], str]) -> Stemmer:
    """Wrap a Python stemmer, e.g. for another language, as a pandas UDF that can replace :func:`stem_words`.

    Requires pandas and PyArrow on the executors. Each distinct word is stemmed once per Arrow batch.
    """

    def stem_batch(texts):
        cached_stem = cache(stem_word)
        return texts.map(
            lambda text: " ".join(map(cached_stem, text.split())), na_action="ignore"
        )

    return F.pandas_udf(stem_batch, "string")
