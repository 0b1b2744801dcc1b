"""Score abusive clauses with a cascade of five weighted transducers over word classes.

Each path through a clause tags one insult or threat as its abusive term (a ``charged_*`` symbol).
The later transducers weight that term by its context: targeted, negated, or in reported speech. So
"you idiot" scores 2, a bare "idiot" 1, "he said you are an idiot" 0.5 and "you are no idiot" 0.2.
"""

import re
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import ahocorasick

from studylake.llm.transducers import Arc, Transducer

# English words by word class. A trailing asterisk is a wildcard that matches any suffix.
ENGLISH_LEXICON = {
    "insult": """asshole* bastard* bitch* clown clowns coward cowards cretin* disgusting dumbass*
        idiot* imbecile* jerk jerks loser losers moron* pathetic scum scumbag* stupid trash vermin
        worthless""",
    "threat": "behead destroy hurt kill lynch murder punch rape shoot slaughter stab strangle",
    "intent": "going gonna ll shall should wanna want will",
    "target": "him her them you your yours yourself yourselves",
    "negator": "cannot hardly neither never no nobody nor not",
    "report": """according alleged called claimed claims quoted reported said says shouted told
        wrote yelled""",
    "contrast": "although but however though yet",
}

STATED_INTENT_WEIGHT = 1.5
TARGETED_WEIGHT = 2.0
UNTARGETED_WEIGHTS = {"charged_insult": 1.0, "charged_threat": 0.05}
NEGATED_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.25
MAX_CLAUSE_WEIGHT = 4.0

# Number of following words in the scope of an intent, a target or a negator.
SCOPE_WORDS = 4

_ABUSE_SYMBOLS = tuple(UNTARGETED_WEIGHTS)
_SYMBOLS = (
    *ENGLISH_LEXICON,
    "word",
    "pause",
    "open_quote",
    "close_quote",
    *_ABUSE_SYMBOLS,
)
_CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")
_TOKEN_PATTERN = re.compile(
    r"(?P<word>[^\W\d_]+)|(?P<pause>[,:])|(?P<open_quote>[\"“„«](?=\w))|(?P<close_quote>[\"“”»])"
)


class ClauseMatch(NamedTuple):
    """A clause's start offset in the lowercased text, and its weight."""

    start: int
    weight: float


class AbuseGrammar:
    """The composed transducer and a lexicon that maps words and stems to a class and weight."""

    def __init__(
        self,
        insults: Mapping[str, float],
        word_classes: Mapping[str, str] = ENGLISH_LEXICON,
    ):
        """Build the lexicon from weighted ``insults`` and ``word_classes`` entries of weight 1."""
        self.lexicon = {entry: ("insult", weight) for entry, weight in insults.items()}
        for symbol, entries in word_classes.items():
            self.lexicon |= dict.fromkeys(entries.split(), (symbol, 1.0))
        stem_lengths = {len(entry) - 1 for entry in self.lexicon if entry.endswith("*")}
        self._stem_lengths = sorted(stem_lengths, reverse=True)
        self._transducer = _build_clause_transducer()
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry, (symbol, _) in self.lexicon.items():
            if symbol in ("insult", "threat"):
                self._triggers.add_word(entry.removesuffix("*"))
        self._triggers.make_automaton()

    def matches(self, text: str | None) -> list[ClauseMatch]:
        """Return the matching clauses in order. A clause needs an insult or threat to match."""
        text = (text or "").lower()
        if not self._may_match(text):
            return []
        clauses = (
            clause
            for clause in _CLAUSE_PATTERN.finditer(text)
            if self._may_match(clause[0])
        )
        candidates = (
            ClauseMatch(clause.start(), self._weigh(clause[0])) for clause in clauses
        )
        return [match for match in candidates if match.weight]

    def _weigh(self, clause: str) -> float:
        tokens = _TOKEN_PATTERN.finditer(re.sub(r"n['’]t\b", " not", clause))
        return min(
            self._transducer.weigh(map(self._classify, tokens)), MAX_CLAUSE_WEIGHT
        )

    def _may_match(self, text: str) -> bool:
        return (
            len(self._triggers) > 0
            and next(self._triggers.iter(text), None) is not None
        )

    def _classify(self, token: re.Match) -> tuple[str, float]:
        if weighted_symbol := self.lexicon.get(token[0]):
            return weighted_symbol
        for length in self._stem_lengths:
            if weighted_symbol := self.lexicon.get(token[0][:length] + "*"):
                return weighted_symbol
        return token.lastgroup, 1.0


def _build_clause_transducer() -> Transducer:
    cascade = (
        Transducer.from_rules(_SYMBOLS, None, _insult_arcs),
        Transducer.from_rules(_SYMBOLS, 0, _threat_arcs),
        Transducer.from_rules(
            _SYMBOLS, ("before", 0), _target_arcs, _target_final_weight
        ),
        Transducer.from_rules(_SYMBOLS, 0, _negation_arcs),
        Transducer.from_rules(_SYMBOLS, False, _reported_speech_arcs),
    )
    return reduce(Transducer.then, cascade)


def _insult_arcs(_: None, symbol: str) -> Iterator[Arc]:
    yield Arc(symbol, 1.0, None)
    if symbol == "insult":
        yield Arc("charged_insult", 1.0, None)


def _threat_arcs(intent: int, symbol: str) -> Iterator[Arc]:
    yield Arc(
        symbol, 1.0, SCOPE_WORDS if symbol == "intent" else _decay_scope(intent, symbol)
    )
    if symbol == "threat":
        yield Arc("charged_threat", STATED_INTENT_WEIGHT if intent else 1.0, 0)


def _target_arcs(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
    """Accept exactly one tagged abusive term. Its target may precede or follow it within scope."""
    phase, scope = state
    if symbol in _ABUSE_SYMBOLS:
        if phase == "before":
            yield (
                Arc(symbol, TARGETED_WEIGHT, ("done", 0))
                if scope
                else Arc(symbol, 1.0, (symbol, SCOPE_WORDS))
            )
    elif phase == "before":
        yield Arc(
            symbol,
            1.0,
            (phase, SCOPE_WORDS if symbol == "target" else _decay_scope(scope, symbol)),
        )
    elif phase == "done":
        yield Arc(symbol, 1.0, state)
    elif symbol == "target" and scope:
        yield Arc(symbol, TARGETED_WEIGHT, ("done", 0))
    else:
        yield Arc(
            symbol,
            1.0,
            (phase, 0 if symbol == "pause" else _decay_scope(scope, symbol)),
        )


def _target_final_weight(state: tuple[str, int]) -> float:
    return {"before": 0.0, "done": 1.0, **UNTARGETED_WEIGHTS}[state[0]]


def _negation_arcs(scope: int, symbol: str) -> Iterator[Arc]:
    next_scope = {"negator": SCOPE_WORDS, "pause": 0}.get(
        symbol, _decay_scope(scope, symbol)
    )
    yield Arc(
        symbol,
        NEGATED_WEIGHT if scope and symbol in _ABUSE_SYMBOLS else 1.0,
        next_scope,
    )


def _reported_speech_arcs(is_reported: bool, symbol: str) -> Iterator[Arc]:
    transitions = {
        "report": True,
        "open_quote": True,
        "close_quote": False,
        "contrast": False,
    }
    weight = REPORTED_SPEECH_WEIGHT if is_reported and symbol in _ABUSE_SYMBOLS else 1.0
    yield Arc(symbol, weight, transitions.get(symbol, is_reported))


def _decay_scope(scope: int, symbol: str) -> int:
    """Decrement the remaining scope. Insults leave it unchanged and a contrast word ends it."""
    if symbol in ("insult", "charged_insult"):
        return scope
    return 0 if symbol == "contrast" else max(scope - 1, 0)
