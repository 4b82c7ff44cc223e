"""Regular expressions built from word lists."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import groupby


def build_trie_regex(words: Iterable[str], longest_first: bool = False) -> str:
    """Build a regex that matches any of the words, factoring out common prefixes to reduce backtracking.

    If several words match at a position, the shortest is tried first unless ``longest_first`` is set.
    """
    branches = [
        (
            re.escape(prefix)
            + build_trie_regex((word[1:] for word in group), longest_first)
            if prefix
            else ""
        )
        for prefix, group in groupby(
            sorted(set(words), reverse=longest_first), key=lambda word: word[:1]
        )
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
