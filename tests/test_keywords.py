"""Tests for keyword normalization and stemming, using known words and Python reference implementations."""

from __future__ import annotations

import random
import string
import unicodedata

import duckdb
import pyarrow as pa

from tests.frames import assert_evaluates_to, evaluate, get_executed_plan
from vagalake.functions.keywords import (
    TRANSLITERATIONS,
    classification_tags,
    keyword_tokens,
    normalize_keywords,
    normalize_strictly,
    portuguese_stop_words,
    stem_keywords,
    trim_white_space,
)
from vagalake.functions.stemmer import (
    STANDARD_SUFFIXES,
    VERB_SUFFIXES,
    stem_words,
    make_udf_stemmer,
)
from vagalake.specs import find_spec_files

# Unaccented words and their expected Snowball stems.
KNOWN_STEMS = """
    boa:boa boataria:boat boate:boat bobagem:bobag bobagens:bobagens bobear:bob bobeira:bobeir bobinhos:bobinh
    bocadas:boc bocas:boc bode:bod boemia:boem boiando:boi quietinho:quietinh quieto:quiet quilos:quil
    quimica:quimic quimioterapia:quimioterap quinhentos:quinhent quintal:quintal quinze:quinz quiosque:quiosqu
    felicidade:felic rapidamente:rapid relativamente:relat possibilidades:possibil tecnologia:tecnolog
    administrativo:administr aconteciam:acontec negociar:negoc entregue:entreg sangue:sang especie:espec
"""


def generate_random_texts(count: int) -> list[str]:
    """Nonsense made up for the tests, from characters that normalisation treats specially."""
    fragments = [
        *'aÉçÃøŁßæ1ºﬁ½™Ｖ…й한が求🙂!/,.-"+#_ \t\n\u00a0\u2028\u3000\u0301',
        " de ",
        " NÃO ",
        " é ",
    ]
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def without_marks(text: str) -> str:
    return "".join(
        c
        for c in unicodedata.normalize("NFKD", text)
        if not unicodedata.category(c).startswith("M")
    )


def test_normalize_keywords(spark):
    cases = {
        "Técnico/Elétrica!": "tecnicoeletrica",
        "C++ .NET": "c++ net",
        "Não Auxiliar de Produção 2º": "nao auxiliar producao 2o",
        " vendas\tde\u00a0vendas ": "vendas vendas",
        "de 🙂": "",
        None: None,
    }
    assert_evaluates_to(spark, normalize_keywords, cases)


def test_normalize_keywords_matches_reference_on_random_text(spark):
    def reference_impl(text: str) -> str:
        cleaned = "".join(c for c in text if c not in '!/,.-"').lower()
        words = "".join(
            filter(str.isascii, unicodedata.normalize("NFKD", cleaned))
        ).split()
        return " ".join(word for word in words if word not in portuguese_stop_words())

    assert_evaluates_to(
        spark,
        normalize_keywords,
        {text: reference_impl(text) for text in generate_random_texts(2000)},
    )


def test_normalize_strictly(spark):
    cases = {
        "Não Auxiliar de Produção 2": "auxiliar producao",
        "Straße C# 求人🙂": "strasse c 求人🙂",
        None: None,
    }
    assert_evaluates_to(spark, normalize_strictly, cases)


def test_normalize_strictly_matches_reference_on_random_text(spark):
    translation_table = str.maketrans(
        TRANSLITERATIONS | dict.fromkeys(string.digits + string.punctuation)
    )
    stop_words = set(map(without_marks, portuguese_stop_words()))

    def reference_impl(text: str) -> str:
        words = without_marks(text).lower().translate(translation_table).split()
        return " ".join(word for word in words if word not in stop_words)

    assert_evaluates_to(
        spark,
        normalize_strictly,
        {text: reference_impl(text) for text in generate_random_texts(2000)},
    )


def test_supports_custom_stop_words(spark):
    assert_evaluates_to(
        spark,
        lambda text: normalize_keywords(text, ["vagas"]),
        {"Vagas de TI": "de ti"},
    )


def test_keyword_tokens(spark):
    assert_evaluates_to(
        spark,
        keyword_tokens,
        {"c++ c# (ti)": ["c++", "c", "#", "(", "ti", ")"], "": [], None: None},
    )


def test_known_stems(spark):
    assert_evaluates_to(
        spark, stem_words, dict(pair.split(":") for pair in KNOWN_STEMS.split())
    )


def test_queries_are_stemmed_token_by_token(spark):
    cases = {
        "vendedora vendedores": "vendedor vendedor",
        "enfermeiro enfermeiras": "enfermeir enfermeir",
        "auxiliar producao": "auxili produca",
        "programador c#": "program c #",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, stem_keywords, cases)


def test_stemmer_matches_sql_spec_on_random_words(spark):
    rng = random.Random(2)
    suffixes = [
        *STANDARD_SUFFIXES.split(),
        *VERB_SUFFIXES.split(),
        *"logia logias eira eiras ci gue cie os e".split(),
    ]
    roots = (
        "".join(rng.choices("aeioucgrt", k=rng.randrange(7))) for _ in range(20_000)
    )
    words = {
        root + "".join(rng.choices(suffixes, k=rng.choice([1, 1, 2]))) for root in roots
    }
    with duckdb.connect() as connection:
        for name in ("query_tokens", "strict_words"):
            connection.register(name, pa.table({"words": [sorted(words)]}))
        expected = dict(
            connection.sql(find_spec_files()["word_stems"].read_text()).fetchall()
        )
    assert_evaluates_to(spark, stem_words, expected)


def test_stemmer_uses_single_regexp_replace(spark):
    queries_df = spark.range(1).selectExpr(
        "concat(id, ' comerciantes entregue') AS words"
    )
    stems_df = queries_df.select(stem_words(queries_df.words).alias("stem"))
    assert stems_df.first().stem == "0 comerc entreg"
    assert get_executed_plan(stems_df).count("regexp_replace") == 1


def test_long_text_is_fully_normalized_and_stemmed(spark):
    long_text = (
        "Técnicas de enfermagem, " * 5000
        + "de a " * 20_000
        + "a" * 50_000
        + "x Vendedoras"
    )
    (stemmed,) = evaluate(
        spark, lambda text: stem_keywords(normalize_keywords(text)), [long_text]
    )
    assert stemmed == "tecnic enfermag " * 5000 + "a" * 50_000 + "x vendedor"


def test_supports_other_languages_with_custom_stop_words_and_stemmer(spark):
    stemmer = make_udf_stemmer(lambda word: word.removesuffix("s"))
    cases = {"Heads of Sales, de luxe": "head sale de luxe", "the": "", None: None}
    assert_evaluates_to(
        spark,
        lambda text: stem_keywords(normalize_keywords(text, ["of", "the"]), stemmer),
        cases,
    )


def test_empty_stop_word_list_keeps_all_words(spark):
    assert_evaluates_to(
        spark,
        lambda text: normalize_keywords(text, []),
        {" Auxiliar  de vendas ": "auxiliar de vendas"},
    )


def test_classification_tags(spark):
    cases = {
        "cargo:a,livre, cidade:b": "cargo--cidade",
        "profissão:x": "profissão",
        "nome da empresa_1:x:y": "empresa_1",
        "livre,": "-",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, classification_tags, cases)


def test_trims_only_leading_and_trailing_unicode_whitespace(spark):
    assert_evaluates_to(
        spark, trim_white_space, {"\u00a0\t a  b\n ": "a  b", " ": "", None: None}
    )
