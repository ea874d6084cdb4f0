"""Clause grammar composed from five weighted finite-state transducers.

Each transducer passes token classes through and acts on the boundary symbol that ends a clause. The insult and threat
transducers add a mark and a weight to that symbol if their pattern matched. The target, negation and reported-speech
transducers then down-weight marked clauses that are untargeted, negated, or attributed to another speaker.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from voltframe.llm.toxicity import lexicon as kinds
from voltframe.llm.toxicity.transducers import (
    Transducer,
    compose,
    build_transition_table,
)

# Number of following tokens that are in the scope of an intent word or a negation.
_CONTEXT_WINDOW = 4
_WORDS_PER_SEARCH = 500


class ClauseWeights(NamedTuple):
    """Multipliers that make up a clause's weight, each in [0, 1]."""

    insult: float = 0.9
    repeated_insult: float = 1.0
    threat: float = 1.0
    untargeted_insult: float = 0.7
    untargeted_threat: float = 0.2
    negated: float = 0.1
    reported: float = 0.2


class Clause(NamedTuple):
    """A matched clause: its code point span [start, end), its marks joined with "+", and its weight."""

    start: int
    end: int
    pattern: str
    weight: float


class _Symbol(NamedTuple):
    kind: int
    marks: tuple[str, ...] = ()

    def marked(self, mark: str) -> _Symbol:
        return self._replace(marks=(*self.marks, mark))


def _insult_transducer(weights: ClauseWeights) -> Transducer:
    """Build a transducer that counts the insults in a clause, capped at two."""

    def transition(insult_count: int, symbol: _Symbol):
        if symbol.kind not in kinds.BOUNDARY_KINDS:
            return min(insult_count + (symbol.kind == kinds.INSULT), 2), symbol, 1.0
        if insult_count > 1:
            return (
                0,
                symbol.marked("insult").marked("repeated"),
                weights.repeated_insult,
            )
        return (
            (0, symbol.marked("insult"), weights.insult)
            if insult_count
            else (0, symbol, 1.0)
        )

    return Transducer(0, transition)


def _threat_transducer(weights: ClauseWeights) -> Transducer:
    """Build a transducer that matches a violent verb shortly after an intent word or as a clause-initial imperative."""
    initial_state, matched_state = 1, -1

    def transition(remaining_scope: int, symbol: _Symbol):
        if symbol.kind in kinds.BOUNDARY_KINDS:
            return (
                (initial_state, symbol.marked("threat"), weights.threat)
                if remaining_scope == matched_state
                else (initial_state, symbol, 1.0)
            )
        if remaining_scope == matched_state or (
            remaining_scope and symbol.kind == kinds.VIOLENCE
        ):
            return matched_state, symbol, 1.0
        return (
            (
                _CONTEXT_WINDOW
                if symbol.kind == kinds.INTENT
                else max(remaining_scope - 1, 0)
            ),
            symbol,
            1.0,
        )

    return Transducer(initial_state, transition)


def _targets(weights: ClauseWeights) -> Transducer:
    """Build a transducer that down-weights a marked clause unless it addresses someone."""

    def transition(has_target: bool, symbol: _Symbol):
        if symbol.kind not in kinds.BOUNDARY_KINDS:
            return has_target or symbol.kind == kinds.TARGET, symbol, 1.0
        if not symbol.marks:
            return False, symbol, 1.0
        if has_target:
            return False, symbol.marked("targeted"), 1.0
        return (
            False,
            symbol,
            (
                weights.untargeted_insult
                if "insult" in symbol.marks
                else weights.untargeted_threat
            ),
        )

    return Transducer(False, transition)


def _negation_transducer(weights: ClauseWeights) -> Transducer:
    """Build a transducer that down-weights a marked clause if every abusive word is in the scope of a negation."""

    def transition(state: tuple[int, bool], symbol: _Symbol):
        remaining_scope, has_unnegated_abuse = state
        if symbol.kind not in kinds.BOUNDARY_KINDS:
            has_unnegated_abuse |= (
                symbol.kind in kinds.ABUSIVE_KINDS and not remaining_scope
            )
            return (
                (
                    (
                        _CONTEXT_WINDOW
                        if symbol.kind == kinds.NEGATION
                        else max(remaining_scope - 1, 0)
                    ),
                    has_unnegated_abuse,
                ),
                symbol,
                1.0,
            )
        if symbol.marks and not has_unnegated_abuse:
            return (0, False), symbol.marked("negated"), weights.negated
        return (0, False), symbol, 1.0

    return Transducer((0, False), transition)


def _reported_speech_transducer(weights: ClauseWeights) -> Transducer:
    """Build a transducer that down-weights a marked clause if every abusive word is reported speech.

    A word is reported speech if it is quoted or follows a reporting verb in the same sentence. An unclosed quotation
    ends at the end of the line.
    """

    def transition(state: tuple[bool, bool, bool], symbol: _Symbol):
        in_quotes, is_attributed, has_direct_abuse = state
        if symbol.kind not in kinds.BOUNDARY_KINDS:
            has_direct_abuse |= symbol.kind in kinds.ABUSIVE_KINDS and not (
                in_quotes or is_attributed
            )
            return (
                (
                    in_quotes,
                    is_attributed or symbol.kind == kinds.REPORT,
                    has_direct_abuse,
                ),
                symbol,
                1.0,
            )
        in_quotes = symbol.kind != kinds.LINE_END and in_quotes != (
            symbol.kind == kinds.QUOTE
        )
        next_state = (
            in_quotes,
            is_attributed and symbol.kind == kinds.CLAUSE_END,
            False,
        )
        if symbol.marks and not has_direct_abuse:
            return next_state, symbol.marked("reported"), weights.reported
        return next_state, symbol, 1.0

    return Transducer((False, False, False), transition)


class ClauseMatcher:
    """Runs the composed transducer over texts."""

    def __init__(
        self, insult_stems: Iterable[str] = (), weights: ClauseWeights = ClauseWeights()
    ) -> None:
        transducers = (
            build(weights)
            for build in (
                _insult_transducer,
                _threat_transducer,
                _targets,
                _negation_transducer,
                _reported_speech_transducer,
            )
        )
        transition_table = build_transition_table(
            compose(*transducers), [_Symbol(kind) for kind in kinds.TOKEN_KINDS]
        )
        self._arcs = [
            [(arc.target, "+".join(arc.output.marks), arc.weight) for arc in arcs]
            for arcs in transition_table
        ]
        self._kinds = kinds.TokenClassifier(insult_stems)
        self._token = regex.compile(kinds.TOKEN_PATTERN)
        self._searches = []
        for prefixes in batched(
            map(str.casefold, self._kinds.abusive_beginnings()), _WORDS_PER_SEARCH
        ):
            prefix_patterns = (
                ("(?:^|[^a-z])" if prefix[:1].isalpha() else "") + re.escape(prefix)
                for prefix in prefixes
            )
            self._searches.append("|".join(prefix_patterns))

    def match_all(self, texts: Sequence[str]) -> list[list[Clause]]:
        """Apply `match` to each text, using a vectorized prefilter to avoid tokenizing texts with no abusive words."""
        casefolded_texts = pa.array(
            [text.casefold() for text in texts], pa.large_string()
        )
        candidate_mask = np.any(
            [
                pc.match_substring_regex(casefolded_texts, pattern)
                for pattern in self._searches
            ],
            axis=0,
        )
        return [
            self.match(text) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]

    def match(self, text: str) -> list[Clause]:
        """Return all matched clauses in the text, in order."""
        token_kinds = bytes(
            map(self._kinds.__getitem__, self._token.findall(text + "\n"))
        )
        if not any(kind in token_kinds for kind in kinds.ABUSIVE_KINDS):
            return []
        clauses, state, clause_start = [], 0, 0
        for kind, token in zip(token_kinds, self._token.finditer(text + "\n")):
            state, pattern, weight = self._arcs[state][kind]
            if pattern:
                clauses.append(Clause(clause_start, token.start(), pattern, weight))
            if kind in kinds.BOUNDARY_KINDS:
                clause_start = token.end()
        return clauses
