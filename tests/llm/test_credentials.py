"""Secret scans and guess costs. Every password, key and token here is made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from functools import cache
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from vagalake.llm import guessing
from vagalake.llm.guessing import (
    SEGMENT_PENALTY_BITS,
    brute_force_bits,
    find_min_cost_segmentation,
    guess_bits,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    "ToKen",
    "ſecret",
    "api_key",
    "pwd",
    " is ",
    "=",
    ": ",
    '"',
    " ",
    "😀",
    "abc",
    "AKIA",
    "Q7" * 8,
    "0f" * 11,
    "://",
    "@",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("summer1987", ["word", "date"]),
        ("dragon24.12.1999", ["word", "date"]),
        ("qwertyuiop", ["keyboard_walk"]),
        ("monkeyk9k9k9k9k9", ["word", "repeat"]),
        ("Vq8xLm3Tadmin", ["brute_force", "word"]),
        ("", []),
    ],
)
def test_segments_password_into_expected_patterns(value, patterns):
    assert [
        segment.pattern for segment in find_min_cost_segmentation(value)
    ] == patterns


def reference_costs(segment: str) -> list[float]:
    """Return the cost in bits of each pattern matching the whole segment, without using the library's matchers."""
    costs = []
    for letter in "il":
        word = segment.lower().translate(
            str.maketrans("@43015$7!", f"aaeo{letter}ssti")
        )
        if rank := guessing.PASSWORD_WORDS.ranks.get(word):
            costs.append(
                math.log2(rank)
                + (
                    1
                    if segment == word.upper()
                    else sum(a != b for a, b in zip(segment, word))
                )
            )
    costs += [
        math.log2(guesses)
        for regex, guesses in guessing.DATE_PATTERNS
        if re.fullmatch(regex.pattern[3:-1], segment)
    ]
    for period in range(1, len(segment) // 2 + 1):
        if segment == segment[:period] * (len(segment) // period):
            costs.append(
                plain_bits(segment[:period])
                - SEGMENT_PENALTY_BITS
                + math.log2(len(segment) // period)
            )
            break
    directions = [
        guessing.KEY_PAIR_DIRECTIONS.get(keys)
        for keys in pairwise(segment.translate(guessing.UNSHIFT_TABLE))
    ]
    if len(directions) >= 2 and all(directions):
        costs.append(
            guessing.WALK_BITS
            + sum(0.5 if prev == curr else 3 for prev, curr in pairwise(directions))
        )
    return costs


@cache
def plain_bits(value: str) -> float:
    min_costs = [0.0]
    for end in range(1, len(value) + 1):
        costs = (
            min([*reference_costs(value[i:end]), (end - i) * brute_force_bits(value)])
            for i in range(end)
        )
        min_costs.append(
            min(
                prefix_bits + bits + SEGMENT_PENALTY_BITS
                for prefix_bits, bits in zip(min_costs, costs)
            )
        )
    return min_costs[-1]


PASSWORD_PARTS_STRATEGY = st.lists(
    st.sampled_from(
        ["love", "r00t", "19", "87", "asd", "f", "g", "aa", "a", "X", "!", "ö"]
    ),
    max_size=4,
)


@given(
    st.lists(
        st.tuples(PASSWORD_PARTS_STRATEGY.map("".join), st.integers(1, 3)), max_size=3
    )
)
def test_segmentation_has_minimum_cost(units):
    value = "".join(unit * repeats for unit, repeats in units)
    segments = find_min_cost_segmentation(value)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert guess_bits(segments) == pytest.approx(plain_bits(value))


@pytest.mark.parametrize(
    "unit",
    ["llamas7", "lamas77", "Vq8xLm3T-and-a-unit-of-well-over-thirty-two-characters"],
)
def test_detects_repeats_of_any_substring(unit):
    assert [segment.pattern for segment in find_min_cost_segmentation(unit * 3)] == [
        "repeat"
    ]
