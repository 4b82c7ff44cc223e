"""Heuristic quality filters, run as a short-circuit cascade ordered by rejections per unit of cost.

The thresholds follow Rae et al., "Scaling Language Models", 2021, appendix A. Everything runs in Spark SQL. Words
are delimited by ASCII whitespace. Lines are delimited by line feeds and count only if they contain a word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.llm.corpus import read_table, sample_texts
from vagalake.llm.expressions import map_sliding_windows, bind_once

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
PHRASE_WORDS = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Number of lines exempt from the line rules, e.g. to allow a header repeated as the footer of a short text.
LINE_ALLOWANCE = 2
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A named predicate on a text and its words that is true if the text should be rejected."""

    name: str
    rejects: Callable[[Column, Column], Column]


def count_word_characters(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def split_nonblank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def duplicates(lines: Column) -> Column:
    """Count the lines that duplicate an earlier line."""
    return F.size(lines) - F.size(F.array_distinct(lines))


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting finds them in O(n log n)."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == F.get(ngrams, i - 1).words) | (
                ngram.words == F.get(ngrams, i + 1).words
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(PHRASE_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    def build_ngram(tokens: list[Column], start: Column) -> Column:
        return F.struct(F.concat_ws(" ", *tokens).alias("words"), start.alias("start"))

    return bind_once(
        bind_once(
            F.sort_array(map_sliding_windows(words, PHRASE_WORDS, build_ngram)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )


def _line_fraction_exceeds(
    text: Column, count_lines: Callable[[Column], Column], max_fraction: float
) -> Column:
    def exceeds_threshold(lines: Column) -> Column:
        return count_lines(lines) - LINE_ALLOWANCE > max_fraction * F.greatest(
            F.size(lines) - LINE_ALLOWANCE, F.lit(0)
        )

    return bind_once(split_nonblank_lines(text), exceeds_threshold)


def _make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda items: F.size(F.filter(items, lambda item: item.rlike(pattern)))


def _is_too_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def _is_too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words.cast("long") > MAX_REPEATED_PERCENT * n_words.cast(
        "long"
    )


BASE_RULES = (
    Rule("too_short", lambda _, words: _is_too_short(F.size(words))),
    Rule(
        "repeated_phrases",
        lambda _, words: _is_too_repetitive(count_repeated_words(words), F.size(words)),
    ),
)
STYLE_RULES = (
    Rule(
        "symbols", lambda text, words: count_matches(text, SYMBOL) > 0.1 * F.size(words)
    ),
    Rule(
        "word_length",
        lambda _, words: ~F.try_divide(
            count_word_characters(words), F.size(words)
        ).between(3, 10),
    ),
    Rule(
        "words_without_letters",
        lambda _, words: _make_match_counter(r"\p{L}")(words) < 0.8 * F.size(words),
    ),
    Rule(
        "capitals",
        lambda text, words: count_matches(text, r"\p{Lu}{2,}") > 0.5 * F.size(words),
    ),
    Rule(
        "duplicate_lines", lambda text, _: _line_fraction_exceeds(text, duplicates, 0.3)
    ),
    Rule(
        "bullet_lines",
        lambda text, _: _line_fraction_exceeds(
            text, _make_match_counter(r"^\s*[-*•‣◦]"), 0.9
        ),
    ),
    Rule(
        "ellipsis_lines",
        lambda text, _: _line_fraction_exceeds(
            text, _make_match_counter(r"(\.\.\.|…)\s*$"), 0.3
        ),
    ),
)
RULES = BASE_RULES + STYLE_RULES


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it fails the base rules, and whether it passes the cascade."""
    docs = read_table(spark, source_dir, "documents")
    return measure_quality(docs, order_rules(docs))


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Order the rules by rejections per nanosecond, profiled in one job on about ``sample_rows`` documents.

    Each step greedily picks the best rule on the documents that passed the earlier rules, so redundant rules rank
    lower. Ties go to the cheaper rule, and an empty table leaves the order unchanged. The order affects the run time
    and which rule is reported, but never whether a document is kept.
    """

    def profile_rules(text: Column, words: Column) -> Column:
        clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime"))
        measurements = [
            clock,
            *(value for rule in rules for value in (rule.rejects(text, words), clock)),
        ]
        return F.array(*(measurement.cast("long") for measurement in measurements))

    sample = sample_texts(docs, "rules", sample_rows / max(docs.count(), 1))
    trial = F.col("trial")
    rule_indices = range(len(rules))
    outcomes = (
        sample.select(_apply_to_words(profile_rules).alias("trial"))
        .groupBy(F.array(*(trial[2 * i + 1] for i in rule_indices)).alias("rejected"))
        .agg(
            F.count("*").alias("docs"),
            F.array(
                *(F.sum(trial[2 * i + 2] - trial[2 * i]) for i in rule_indices)
            ).alias("nanoseconds"),
        )
        .collect()
    )
    total_costs = [
        sum(outcome.nanoseconds[i] for outcome in outcomes) for i in rule_indices
    ]

    def score_rule(i: int) -> tuple[float, int]:
        rejections = sum(outcome.docs for outcome in outcomes if outcome.rejected[i])
        return (
            rejections / max(sum(outcome.nanoseconds[i] for outcome in outcomes), 1),
            -total_costs[i],
        )

    ordered: list[int] = []
    while remaining := [i for i in rule_indices if i not in ordered]:
        ordered.append(max(remaining, key=score_rule))
        outcomes = [
            outcome for outcome in outcomes if not outcome.rejected[ordered[-1]]
        ]
    return [rules[i] for i in ordered]


def first_rejection(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects ``text``, or null. Later rules are not evaluated."""
    return _apply_to_words(lambda text, words: _first_rejection(rules, text, words))


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every rule. Only the row's own text is evaluated, and null text is treated as empty."""
    return docs.filter(first_rejection(rules).isNull())


def measure_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, five metrics, ``base_failed`` and ``kept`` for each input row, without a shuffle.

    The base rules are evaluated from the metrics, and the remaining rules run only on texts that pass them.
    Texts are never truncated. Null or empty text scores 0 on every metric and is too short. A value equal to a
    threshold passes. Duplicate rows get the same result, and ids are passed through unchanged.
    """
    extra_rules = [rule for rule in rules if rule not in BASE_RULES]

    def evaluate_text(text: Column, words: Column) -> Column:
        def add_quality_flags(metrics: Column) -> Column:
            base_failed = _is_too_short(metrics.n_words) | _is_too_repetitive(
                metrics.n_repeat_words, metrics.n_words
            )
            passes_all = (
                ~base_failed & _first_rejection(extra_rules, text, words).isNull()
            )
            return metrics.withField("base_failed", base_failed).withField(
                "kept", passes_all
            )

        metrics = {
            "n_words": F.size(words),
            "word_chars": count_word_characters(words),
            "n_symbols": count_matches(text, SYMBOL),
            "n_dup_lines": bind_once(split_nonblank_lines(text), duplicates),
            "n_repeat_words": count_repeated_words(words),
        }
        return bind_once(
            F.struct(
                *(value.cast("long").alias(name) for name, value in metrics.items())
            ),
            add_quality_flags,
        )

    return docs.select("doc_id", _apply_to_words(evaluate_text).alias("judged")).select(
        "doc_id", "judged.*"
    )


def _apply_to_words(function: Callable[[Column, Column], Column]) -> Column:
    text = F.coalesce(F.col("text"), F.lit(""))
    return bind_once(
        F.regexp_extract_all(text, F.lit(WORD), 0), lambda words: function(text, words)
    )


def _first_rejection(rules: Sequence[Rule], text: Column, words: Column) -> Column:
    return F.coalesce(
        *(F.when(rule.rejects(text, words), rule.name) for rule in rules),
        F.lit(None).cast("string"),
    )
