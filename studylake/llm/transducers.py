"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple


class Arc(NamedTuple):
    """A weighted state transition for one input symbol."""

    output: str
    weight: float
    target: Hashable


@dataclass(frozen=True)
class Transducer:
    """A transition table: each state's arcs by input symbol and final weight. Starts in state 0."""

    arcs: list[dict[str, list[Arc]]]
    finals: list[float]

    @classmethod
    def from_rules(
        cls,
        symbols: Iterable[str],
        start_state: Hashable,
        transition: Callable[[Any, str], Iterable[Arc]],
        final_weight: Callable[[Any], float] = lambda _: 1.0,
    ) -> "Transducer":
        """Build a transducer from the states reachable from ``start_state`` via ``transition``."""
        symbols = tuple(symbols)
        states = [start_state]
        state_ids = {start_state: 0}

        def assign_target_id(arc: Arc) -> Arc:
            if arc.target not in state_ids:
                state_ids[arc.target] = len(states)
                states.append(arc.target)
            return arc._replace(target=state_ids[arc.target])

        arcs: list[dict[str, list[Arc]]] = []
        while len(arcs) < len(states):
            state = states[len(arcs)]
            arcs.append(
                {
                    symbol: [*map(assign_target_id, transition(state, symbol))]
                    for symbol in symbols
                }
            )
        return cls(arcs, [*map(final_weight, states)])

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def transition(states: tuple[int, int], symbol: str) -> Iterator[Arc]:
            for a in self.arcs[states[0]][symbol]:
                for b in other.arcs[states[1]][a.output]:
                    yield Arc(b.output, a.weight * b.weight, (a.target, b.target))

        def final_weight(states: tuple[int, int]) -> float:
            return self.finals[states[0]] * other.finals[states[1]]

        return Transducer.from_rules(self.arcs[0], (0, 0), transition, final_weight)

    def weigh(self, tokens: Iterable[tuple[str, float]]) -> float:
        """Sum the weights of all paths. A token's weight applies only where a path rewrites it."""
        state_weights = {0: 1.0}
        for symbol, token_weight in tokens:
            next_weights: dict[int, float] = defaultdict(float)
            for state, path_weight in state_weights.items():
                for output, weight, target in self.arcs[state][symbol]:
                    next_weights[target] += (
                        path_weight
                        * weight
                        * (1.0 if output == symbol else token_weight)
                    )
            state_weights = next_weights
        return sum(
            path_weight * self.finals[state]
            for state, path_weight in state_weights.items()
        )
