"""A weighted finite-state grammar for detecting insults and threats.

The input is a clause encoded as a sequence of word kinds. The insult and threat transducers can
each tag a word as the *head* of a match. The target transducer accepts only paths with exactly one
head and weights them by whether the head has a target. The negation and reported-speech
transducers down-weight heads in their scope. Weights are multiplied along a path, and a clause's
score is the sum over all its paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

WORD_KINDS = (
    "word",
    "insult",
    "violence",
    "intent",
    "target",
    "negator",
    "contrast",
    "reporter",
    "quote",
)
INSULT, THREAT = HEADS = ("INSULT", "THREAT")

# Number of words for which a target, negator or statement of intent stays in scope.
SCOPE_WORDS = 4
UNTARGETED_INSULT_WEIGHT = 0.5
THREAT_WITHOUT_INTENT_WEIGHT = 0.4
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.1

Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer with integer states, where 0 is the start state.

    Each state maps an input symbol to its (output, weight, next state) arcs.
    """

    arcs: Sequence[Mapping[str, Sequence[Arc]]]
    final_weights: Sequence[float]

    @classmethod
    def of(
        cls,
        start_state: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from all states reachable from ``start_state`` via ``transition``."""
        states, arcs = [start_state], []
        for state in states:
            arcs.append({})
            for symbol in (*WORD_KINDS, *HEADS):
                outgoing = list(transition(state, symbol))
                states += dict.fromkeys(
                    dest for _, _, dest in outgoing if dest not in states
                )
                arcs[-1][symbol] = [
                    (output, weight, states.index(dest))
                    for output, weight, dest in outgoing
                ]
        return cls(arcs, [final_weight(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
            for intermediate, weight, dest in self.arcs[state[0]][symbol]:
                for output, other_weight, other_dest in other.arcs[state[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (dest, other_dest)

        return Transducer.of(
            (0, 0),
            transition,
            lambda pair: self.final_weights[pair[0]] * other.final_weights[pair[1]],
        )

    def score(self, words: Iterable[tuple[str, float]]) -> float:
        """Sum the weights of all paths over ``words`` using the forward algorithm.

        Each word is a (kind, weight) pair. The weight applies only if the word is tagged as a head.
        """
        state_weights = {0: 1.0}
        for kind, head_weight in words:
            next_weights = defaultdict(float)
            for state, path_weight in state_weights.items():
                for output, weight, dest in self.arcs[state][kind]:
                    next_weights[dest] += (
                        path_weight * weight * (head_weight if output in HEADS else 1)
                    )
            state_weights = next_weights
        return sum(
            weight * self.final_weights[state]
            for state, weight in state_weights.items()
        )


def build_clause_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    transducers = [
        Transducer.of(None, _insult_arcs),
        Transducer.of(0, _threat_arcs),
        Transducer.of(("before", 0), _target_arcs, _target_final_weight),
        Transducer.of(0, _negation_arcs),
        Transducer.of("own words", _reported_speech_arcs),
    ]
    return reduce(Transducer.compose, transducers)


def _advance_scope(remaining: int, reset: bool) -> int:
    return SCOPE_WORDS if reset else max(remaining - 1, 0)


def _insult_arcs(state: None, symbol: str) -> Iterator[Arc]:
    yield symbol, 1.0, state
    if symbol == "insult":
        yield INSULT, 1.0, state


def _threat_arcs(intent: int, symbol: str) -> Iterator[Arc]:
    next_state = _advance_scope(intent, symbol == "intent")
    yield symbol, 1.0, next_state
    if symbol == "violence":
        yield THREAT, 1.0 if intent else THREAT_WITHOUT_INTENT_WEIGHT, next_state


def _target_arcs(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
    """Match a head to its target: on either side of an insult, but required after a threat."""
    phase, remaining = state
    if symbol in HEADS:
        if phase == "before":
            yield symbol, 1.0, (
                ("done", 0)
                if symbol == INSULT and remaining
                else (symbol, SCOPE_WORDS // 2)
            )
    elif phase == "before":
        yield symbol, 1.0, (phase, _advance_scope(remaining, symbol == "target"))
    elif phase == "done" or symbol == "target":
        yield symbol, 1.0, ("done", 0)
    elif remaining > 1:
        yield symbol, 1.0, (phase, remaining - 1)
    elif phase == INSULT:
        yield symbol, UNTARGETED_INSULT_WEIGHT, ("done", 0)


def _target_final_weight(state: tuple[str, int]) -> float:
    return {"done": 1.0, INSULT: UNTARGETED_INSULT_WEIGHT}.get(state[0], 0.0)


def _negation_arcs(negated: int, symbol: str) -> Iterator[Arc]:
    weight = NEGATION_WEIGHT if negated and symbol in HEADS else 1.0
    yield symbol, weight, (
        0 if symbol == "contrast" else _advance_scope(negated, symbol == "negator")
    )


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    """Down-weight heads inside quotes, or between a reporting verb and the next contrast word."""
    weight = REPORTED_SPEECH_WEIGHT if voice != "own words" and symbol in HEADS else 1.0
    if symbol == "quote":
        voice = "own words" if voice == "quoted" else "quoted"
    elif voice != "quoted":
        voice = {"reporter": "reported", "contrast": "own words"}.get(symbol, voice)
    yield symbol, weight, voice
