"""A weighted finite-state grammar for detecting abusive clauses.

Five small deterministic transducers process a sequence of tagged words. The insult and threat
transducers add ``ABUSE`` tags, which the target, negation and reported-speech transducers read.
An arc's weight is a set of named factors, and a path's weight is their product. Keeping the factors
symbolic allows their values to be learned after the transducers are composed.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from enum import IntFlag, auto
from functools import reduce
from typing import NamedTuple

from campaign_lift.functions.shipping import register_module_by_value

register_module_by_value(__name__)

CONTEXT_WINDOW = 4
"""Number of words for which an intent, target or negation stays in scope."""


class Tag(IntFlag):
    PLAIN = 0
    INSULT = auto()
    RUDE = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    END = auto()
    ABUSE = auto()


class Factor(IntFlag):
    NONE = 0
    INSULT = auto()
    RUDE = auto()
    THREAT = auto()
    TARGETED = auto()
    NEGATED = auto()
    REPORTED = auto()


Arc = tuple[Hashable, Tag, Factor]
"""A transition: (next state, output symbol, weight)."""


class Transducer(NamedTuple):
    start: Hashable
    arc: Callable[[Hashable, Tag], Arc]


class Grammar(NamedTuple):
    """A transition table mapping each state and tag to (next state, weight). State 0 is the start state."""

    arcs: list[dict[int, tuple[int, int]]]

    def factors(self, clause_tags: Iterable[int]) -> int:
        """Return the bitmask of factors along a clause's path, or 0 if it is not abusive."""
        state = factor_mask = 0
        for tag in (*clause_tags, Tag.END.value):
            state, weight = self.arcs[state][tag]
            factor_mask |= weight
        return factor_mask


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second`` and multiplies their weights."""

    def arc(state: tuple, symbol: Tag) -> Arc:
        first_state, first_output, first_weight = first.arc(state[0], symbol)
        second_state, second_output, second_weight = second.arc(state[1], first_output)
        return (first_state, second_state), second_output, first_weight | second_weight

    return Transducer((first.start, second.start), arc)


def compile_transducer(transducer: Transducer) -> Grammar:
    """Enumerate the reachable states and build their transition table."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    arcs = []
    for state in states:
        arcs.append({})
        for tag in (Tag.PLAIN, *~Tag.ABUSE):
            next_state, _, weight = transducer.arc(state, tag)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[-1][tag.value] = state_ids[next_state], weight.value
    return Grammar(arcs)


def build_abuse_grammar() -> Grammar:
    transducers = [
        Transducer(Factor.NONE, _insult_arc),
        Transducer((0, False), _threat_arc),
        Transducer((0, 0), _target_arc),
        Transducer((0, None), _negation_arc),
        Transducer((False, None), _reported_speech_arc),
    ]
    return compile_transducer(reduce(compose, transducers))


def _countdown(remaining: int, reset: bool) -> int:
    return CONTEXT_WINDOW if reset else max(remaining - 1, 0)


def _weight(factor: Factor, applies: bool | None) -> Factor:
    return factor if applies else Factor.NONE


def _insult_arc(worst: Factor, symbol: Tag) -> Arc:
    """Tag insults and rude words (which can also be benign) as abuse. Emit the clause's most severe factor."""
    if Tag.END in symbol:
        return Factor.NONE, symbol, worst
    if Tag.INSULT in symbol:
        return Factor.INSULT, symbol | Tag.ABUSE, Factor.NONE
    if Tag.RUDE in symbol:
        return worst or Factor.RUDE, symbol | Tag.ABUSE, Factor.NONE
    return worst, symbol, Factor.NONE


def _threat_arc(state: tuple[int, bool], symbol: Tag) -> Arc:
    """Tag a violent verb as abuse if it closely follows an intent word: "will hurt", but not "kill the process"."""
    intent_scope, has_threat = state
    if Tag.END in symbol:
        return (0, False), symbol, _weight(Factor.THREAT, has_threat)
    if Tag.VIOLENCE in symbol and intent_scope:
        return (0, True), symbol | Tag.ABUSE, Factor.NONE
    return (
        (_countdown(intent_scope, Tag.INTENT in symbol), has_threat),
        symbol,
        Factor.NONE,
    )


def _target_arc(state: tuple[int, int] | None, symbol: Tag) -> Arc:
    """Mark a clause as targeted if a target word closely precedes or follows abuse. The state is None once matched."""
    if Tag.END in symbol:
        return (0, 0), symbol, _weight(Factor.TARGETED, state is None)
    if (
        state is None
        or (Tag.ABUSE in symbol and state[0])
        or (Tag.TARGET in symbol and state[1])
    ):
        return None, symbol, Factor.NONE
    return (
        (
            _countdown(state[0], Tag.TARGET in symbol),
            _countdown(state[1], Tag.ABUSE in symbol),
        ),
        symbol,
        Factor.NONE,
    )


def _negation_arc(state: tuple[int, bool | None], symbol: Tag) -> Arc:
    """Mark a clause as negated if every abusive word is within the scope of a preceding negation."""
    scope, all_negated = state
    if Tag.END in symbol:
        return (0, None), symbol, _weight(Factor.NEGATED, all_negated)
    if Tag.ABUSE in symbol:
        all_negated = scope > 0 and all_negated is not False
    scope = 0 if all_negated is False else _countdown(scope, Tag.NEGATION in symbol)
    return (scope, all_negated), symbol, Factor.NONE


def _reported_speech_arc(state: tuple[bool, bool | None], symbol: Tag) -> Arc:
    """Mark a clause as reported speech if a reporting verb precedes its first abusive word."""
    has_reporting_verb, is_reported = state
    if Tag.END in symbol:
        return (False, None), symbol, _weight(Factor.REPORTED, is_reported)
    if is_reported is None and Tag.ABUSE in symbol:
        is_reported = has_reporting_verb
    return (
        (
            is_reported is None and (has_reporting_verb or Tag.REPORT in symbol),
            is_reported,
        ),
        symbol,
        Factor.NONE,
    )
