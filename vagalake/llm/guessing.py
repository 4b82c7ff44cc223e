"""Estimate password strength from the minimum-cost segmentation into patterns that attackers try first.

Costs are measured in bits (log2 of the number of guesses), so segment costs are additive. The approach
follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation", 2016.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np

# Common password base words, most likely first.
COMMON_WORDS = """
    password admin welcome letmein iloveyou login root test secret pass guest user default changeme monkey dragon
    master hello love sunshine princess football baseball soccer shadow superman batman trustno hunter freedom
    summer winter spring autumn starwars computer internet server database oracle postgres mysql access system
    michael jordan charlie jessica daniel thomas robert jennifer ashley andrew maria john anna david
    orange apple banana cookie cheese coffee flower tiger horse purple blue green red black silver money happy
""".split()
# Words that indicate a placeholder rather than a real secret.
PLACEHOLDER_WORDS = """
    your my the here enter insert example sample dummy fake placeholder redacted hidden todo null none undefined
    string value required optional true false
""".split()
CREDENTIAL_WORDS = "password passwd secret token api key access".split()
LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Leetspeak substitutions. There are two tables because 1 can mean either i or l.
LEET_TABLES = (
    str.maketrans("@43015$7!", "aaeoissti"),
    str.maketrans("@43015$7!", "aaeolssti"),
)

# US keyboard rows and their shifted keys. The alphabet is an extra row so that "abcd" also counts as a keyboard walk.
KEYBOARD_ROWS = (
    "1234567890-=",
    "qwertyuiop[]",
    "asdfghjkl;'",
    "zxcvbnm,./",
    "",
    string.ascii_lowercase,
)
UNSHIFT_TABLE = (
    str.maketrans('!@#$%^&*()_+{}:"<>?', "1234567890-=[];',./") | LOWERCASE_TABLE
)
ADJACENT_KEY_OFFSETS = ((0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0))
KEY_BY_POSITION = {
    (row, col): key
    for row, keys in enumerate(KEYBOARD_ROWS)
    for col, key in enumerate(keys)
}
KEY_PAIR_DIRECTIONS = {
    (key, KEY_BY_POSITION[row + row_offset, col + col_offset]): (row_offset, col_offset)
    for (row, col), key in KEY_BY_POSITION.items()
    for row_offset, col_offset in ADJACENT_KEY_OFFSETS
    if (row + row_offset, col + col_offset) in KEY_BY_POSITION
}

DAY = "(?:0[1-9]|[12][0-9]|3[01])"
MONTH = "(?:0[1-9]|1[0-2])"
YEAR = "(?:19|20)[0-9]{2}"
DAY_AND_MONTH = f"(?:{DAY}[-./_]?{MONTH}|{MONTH}[-./_]?{DAY})"
YEARS_TRIED, DATE_FORMATS = 100, 8
DATE_PATTERNS = (
    (re.compile(f"(?=({YEAR}))"), YEARS_TRIED),
    (
        re.compile(f"(?=({DAY_AND_MONTH}[-./_]?(?:{YEAR}|[0-9]{{2}})))"),
        YEARS_TRIED * 365 * DATE_FORMATS,
    ),
    (
        re.compile(f"(?=({YEAR}[-./_]?{MONTH}[-./_]?{DAY}))"),
        YEARS_TRIED * 365 * DATE_FORMATS,
    ),
)
# A keyboard walk has at least three keys. Its cost covers the starting key and direction, plus each additional step.
MIN_KEYBOARD_WALK_LENGTH = 3
WALK_BITS = math.log2(len(KEY_BY_POSITION) * len(ADJACENT_KEY_OFFSETS))
STRAIGHT_BITS = 0.5
TURN_BITS = 3.0
ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
SYMBOL_ALPHABET_SIZE = 33
# Cost of guessing which pattern comes next.
SEGMENT_PENALTY_BITS = 2.0


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


class WordList:
    """Ranked attack dictionary: the built-in password words first, followed by any words supplied in ``ranks``."""

    def __init__(self, ranks: Mapping[str, int] | None = None) -> None:
        builtin_words = dict.fromkeys(
            chain(COMMON_WORDS, PLACEHOLDER_WORDS, CREDENTIAL_WORDS)
        )
        self.ranks = {
            word: len(builtin_words) + rank for word, rank in (ranks or {}).items()
        }
        self.ranks |= {word: rank for rank, word in enumerate(builtin_words, 1)}
        self._sorted = sorted(self.ranks)

    def has_prefix(self, prefix: str) -> bool:
        idx = bisect_left(self._sorted, prefix)
        return idx < len(self._sorted) and self._sorted[idx].startswith(prefix)


PASSWORD_WORDS = WordList()


def guess_bits(segments: list[Segment]) -> float:
    """Return the total cost of a segmentation in bits, or 0 if it is empty."""
    return sum(segment.bits + SEGMENT_PENALTY_BITS for segment in segments)


def find_min_cost_segmentation(
    value: str, words: WordList = PASSWORD_WORDS
) -> list[Segment]:
    """Return the ordered segments that cover ``value`` at minimum cost.

    Candidates are all dictionary words, dates, repeated substrings and parts of keyboard walks. Brute-force and walk
    costs are additive per character, so only the best start so far is tracked for each. Runtime is nearly linear in
    the length of ``value``, plus quadratic in the length of any unit repeated three or more times.
    """
    segments_by_end = defaultdict(list)
    for segment in chain(_match_words(value, words), _match_dates(value)):
        segments_by_end[segment.end].append(segment)

    def total_cost(segment: Segment) -> float:
        return costs[segment.start] + segment.bits

    bits_per_char = brute_force_bits(value)
    costs = [0.0]
    backpointers = []
    brute_start = 0
    walks = _match_keyboard_walks(value, total_cost)
    repeats = _match_repeats(value, words, total_cost)
    for end in range(1, len(value) + 1):
        if (
            costs[end - 1]
            < costs[brute_start] + (end - 1 - brute_start) * bits_per_char
        ):
            brute_start = end - 1
        brute_force = Segment(
            "brute_force", brute_start, end, (end - brute_start) * bits_per_char
        )
        backpointers.append(
            min(
                [
                    *segments_by_end.pop(end, ()),
                    *next(repeats),
                    *next(walks),
                    brute_force,
                ],
                key=total_cost,
            )
        )
        costs.append(total_cost(backpointers[-1]) + SEGMENT_PENALTY_BITS)

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end - 1])
        end = segments[-1].start
    return segments[::-1]


def normalize_leetspeak(value: str) -> list[str]:
    """Return the distinct lowercase variants of ``value`` with leetspeak characters replaced by letters."""
    return list(
        dict.fromkeys(
            value.translate(LOWERCASE_TABLE).translate(table) for table in LEET_TABLES
        )
    )


def brute_force_bits(value: str) -> float:
    """Return the per-character cost of brute-forcing all character classes present in ``value``."""
    characters = set(value)
    pool_size = sum(
        len(alphabet) for alphabet in ALPHABETS if not characters.isdisjoint(alphabet)
    )
    return math.log2(
        pool_size + SYMBOL_ALPHABET_SIZE * bool(characters.difference(*ALPHABETS)) or 1
    )


def _match_words(value: str, words: WordList) -> Iterator[Segment]:
    for normalized in normalize_leetspeak(value):
        for start in range(len(normalized)):
            end = start + 1
            while end <= len(normalized) and words.has_prefix(
                word := normalized[start:end]
            ):
                if word in words.ranks:
                    original = value[start:end]
                    variation_bits = (
                        1
                        if original == word.upper()
                        else sum(map(str.__ne__, original, word))
                    )
                    yield Segment(
                        "word",
                        start,
                        end,
                        math.log2(words.ranks[word]) + variation_bits,
                    )
                end += 1


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in DATE_PATTERNS:
        yield from (
            Segment("date", *match.span(1), math.log2(guesses))
            for match in pattern.finditer(value)
        )


def _match_repeats(
    value: str, words: WordList, total_cost: Callable[[Segment], float]
) -> Iterator[list[Segment]]:
    """For each end position, yield the lowest-cost repeat of every unit that ends there.

    The cost covers guessing the unit and the repeat count. The marginal cost of a copy decreases as the count grows,
    so a start position is pruned permanently once an earlier start is at least as cheap.
    """
    unit_bits = cache(
        lambda unit: guess_bits(find_min_cost_segmentation(unit, words))
        - SEGMENT_PENALTY_BITS
    )
    pending_runs, active_runs = (
        sorted(_find_periodic_runs(value), key=lambda run: -run[0] - 2 * run[2]),
        [],
    )
    for end in range(1, len(value) + 1):
        while pending_runs and pending_runs[-1][0] + 2 * pending_runs[-1][2] == end:
            active_runs.append((*pending_runs.pop()[1:], defaultdict(list)))
        active_runs, best = [run for run in active_runs if run[0] >= end], []
        for _, period, starts_by_phase in active_runs:
            bits, candidates = unit_bits(value[end - period : end]), []
            for start in (*starts_by_phase[end % period], end - 2 * period):
                segment = Segment(
                    "repeat", start, end, bits + math.log2((end - start) // period)
                )
                candidates += [segment] * (
                    not candidates or total_cost(segment) < total_cost(candidates[-1])
                )
            starts_by_phase[end % period] = [segment.start for segment in candidates]
            best.append(candidates[-1])
        yield best


def _find_periodic_runs(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and shortest period of each maximal periodic substring spanning at least two periods.

    Every such run has equal characters at two consecutive multiples of its period, so only those offsets are checked.
    """
    code_points = np.frombuffer(value.encode("utf-32-le", "replace"), np.uint32)
    reversed_value = value[::-1]
    period_by_span = {}
    for period in range(1, len(value) // 2 + 1):
        end = 0
        for pos in (
            np.flatnonzero(code_points[:-period:period] == code_points[period::period])
            * period
        ).tolist():
            if pos + period >= end:
                start = pos - _common_prefix_length(
                    reversed_value, len(value) - pos, len(value) - pos - period
                )
                end = pos + period + _common_prefix_length(value, pos, pos + period)
                if (
                    end - start >= 2 * period
                    and period_by_span.setdefault((start, end), period) == period
                ):
                    yield start, end, period


def _common_prefix_length(text: str, left: int, right: int) -> int:
    """Return the common prefix length of the suffixes at offsets ``left`` and ``right``, using exponential search."""
    length = 0
    step = 1
    max_length = len(text) - max(left, right)
    while step:
        if length + step <= max_length and text.startswith(
            text[left + length : left + length + step], right + length
        ):
            length, step = length + step, 2 * step
        else:
            step //= 2
    return length


def _match_keyboard_walks(
    value: str, total_cost: Callable[[Segment], float]
) -> Iterator[list[Segment]]:
    """For each end position, yield the lowest-cost walk over adjacent keys that ends there, if any."""
    keys, prev_direction, best = value.translate(UNSHIFT_TABLE), None, []
    for end in range(1, len(keys) + 1):
        direction = KEY_PAIR_DIRECTIONS.get(tuple(keys[max(end - 2, 0) : end]))
        if direction and prev_direction:
            bits = STRAIGHT_BITS if direction == prev_direction else TURN_BITS
            extended = [walk._replace(end=end, bits=walk.bits + bits) for walk in best]
            best = [
                min(
                    [
                        *extended,
                        Segment(
                            "keyboard_walk",
                            end - MIN_KEYBOARD_WALK_LENGTH,
                            end,
                            WALK_BITS + bits,
                        ),
                    ],
                    key=total_cost,
                )
            ]
        else:
            best = []
        prev_direction = direction
        yield best
