"""Weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition to ``target`` that emits ``output`` and multiplies the path weight by ``weight``."""

    output: str
    weight: float
    target: Hashable


@dataclass(frozen=True)
class Transducer:
    """An FST with integer states. ``arcs[state][symbol]`` lists outgoing arcs; paths run from 0 to a final state."""

    arcs: list[dict[str, list[Arc]]]
    finals: frozenset[int]

    @classmethod
    def from_rule(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transition_fn: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> "Transducer":
        """Build a transducer by enumerating all states reachable from ``start`` through ``transition_fn``."""
        alphabet, states, state_ids, arc_table = list(alphabet), [start], {start: 0}, []
        for state in states:
            outgoing = {
                symbol: list(transition_fn(state, symbol)) for symbol in alphabet
            }
            for target in dict.fromkeys(
                arc.target for arcs in outgoing.values() for arc in arcs
            ):
                if state_ids.setdefault(target, len(states)) == len(states):
                    states.append(target)
            arc_table.append(
                {
                    symbol: [arc._replace(target=state_ids[arc.target]) for arc in arcs]
                    for symbol, arcs in outgoing.items()
                }
            )
        return cls(
            arc_table,
            frozenset(
                state_id for state, state_id in state_ids.items() if is_final(state)
            ),
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition_fn(states: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for left in self.arcs[states[0]][symbol]:
                for right in other.arcs[states[1]][left.output]:
                    yield Arc(
                        right.output,
                        left.weight * right.weight,
                        (left.target, right.target),
                    )

        def is_final(states: tuple[int, int]) -> bool:
            return states[0] in self.finals and states[1] in other.finals

        return self.from_rule(self.arcs[0], (0, 0), transition_fn, is_final)

    def best_path(self, symbols: Sequence[str]) -> list[Arc]:
        """Return the arcs of the highest-weight path that accepts ``symbols``, using the Viterbi algorithm."""
        weights, backpointers = {0: 1.0}, []
        for symbol in symbols:
            next_weights, pointers = {}, {}
            for state, weight in weights.items():
                for arc in self.arcs[state][symbol]:
                    if weight * arc.weight > next_weights.get(arc.target, -1.0):
                        next_weights[arc.target], pointers[arc.target] = (
                            weight * arc.weight,
                            (state, arc),
                        )
            max_weight = max(next_weights.values())
            weights = {
                state: weight / max_weight for state, weight in next_weights.items()
            }
            backpointers.append(pointers)
        state, path = max(sorted(self.finals & weights.keys()), key=weights.get), []
        for pointers in reversed(backpointers):
            state, arc = pointers[state]
            path.append(arc)
        return path[::-1]
