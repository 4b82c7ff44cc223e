"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function from (state, input symbol) to (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output into ``other``, multiplying the weights of paired arcs."""

        def transition(states: tuple[Hashable, Hashable], symbol: int) -> Arc:
            self_state, intermediate, self_weight = self.arc(states[0], symbol)
            other_state, output, other_weight = other.arc(states[1], intermediate)
            return (self_state, other_state), output, self_weight * other_weight

        return Transducer((self.start, other.start), transition)

    def tabulate(self, num_symbols: int) -> ArcTable:
        """Build the transition table for all states reachable with input symbols 0 to ``num_symbols - 1``."""
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in range(num_symbols)]
            for target, _, _ in arcs:
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
            rows.append(
                [(state_ids[target], output, weight) for target, output, weight in arcs]
            )
        targets, outputs, weights = np.moveaxis(np.array(rows, float), 2, 0)
        return ArcTable(targets.astype(int).tolist(), outputs.astype(int), weights)


@dataclass(frozen=True)
class ArcTable:
    """A transducer's transition tables, indexed by state and input symbol. State 0 is the start state."""

    targets: list[list[int]]
    outputs: np.ndarray
    weights: np.ndarray

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer on ``symbols`` and return the output and weight of each arc taken."""
        targets = self.targets
        path = accumulate(
            symbols.tolist(), lambda state, symbol: targets[state][symbol], initial=0
        )
        states = np.fromiter(path, np.int64, len(symbols))
        return self.outputs[states, symbols], self.weights[states, symbols]
