"""Deterministic weighted transducers that emit one output symbol per input symbol. Weights multiply along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple


class Transducer(NamedTuple):
    """A start state and a transition function: `step(state, symbol)` returns (next state, output symbol, weight)."""

    start: Hashable
    step: Callable[[Hashable, Hashable], tuple[Hashable, Hashable, float]]


class Arc(NamedTuple):
    """An entry in a transition table."""

    target: int
    output: Hashable
    weight: float


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers into a product transducer in which each one consumes the previous one's output."""

    def step(states: tuple, symbol: Hashable) -> tuple[tuple, Hashable, float]:
        next_states, total_weight = [], 1.0
        for transducer, state in zip(transducers, states):
            next_state, symbol, weight = transducer.step(state, symbol)
            next_states.append(next_state)
            total_weight *= weight
        return tuple(next_states), symbol, total_weight

    return Transducer(tuple(transducer.start for transducer in transducers), step)


def build_transition_table(
    transducer: Transducer, alphabet: Sequence[Hashable]
) -> list[list[Arc]]:
    """Return the arcs of all reachable states, indexed by state ID and alphabet index. State 0 is the start state."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    while len(table) < len(states):
        arcs = []
        for symbol in alphabet:
            next_state, output, weight = transducer.step(states[len(table)], symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs.append(Arc(state_ids[next_state], output, weight))
        table.append(arcs)
    return table
