"""A weighted finite-state grammar for detecting abusive clauses.

Each word in a clause maps to a symbol such as INSULT or NEGATION. A composition of five small transducers rewrites
matching patterns to ABUSE or THREAT and weights each match by its context. For example, "you total idiot" scores
higher than "idiot", "you are not an idiot" and "he called me an idiot" score low, and "kill the process" does not
match.
"""

from collections.abc import Iterator
from functools import reduce

from starsift.llm.transducers import Arc, Transducer

WORD = "WORD"
INSULT = "INSULT"
VIOLENCE = "VIOLENCE"
ABUSE = "ABUSE"
THREAT = "THREAT"
OPEN_QUOTE = "OPEN_QUOTE"
CLOSE_QUOTE = "CLOSE_QUOTE"
PAUSE = "PAUSE"

# The grammar's closed word classes in English, German, French and Spanish. Contractions are split at the
# apostrophe, producing 't' from "isn't" and 'll' from "I'll".
WORD_CLASSES = {
    "TARGET": "you your yourself yourselves u him her them du dich dir dein deine euch tu toi vous usted ustedes tú",
    "NEGATION": "not t no never neither nor hardly nicht kein keine keinen nie niemals pas jamais nunca jamás",
    "REPORT": "said says called calls wrote writes claimed claims quoted shouted sagte nannte schrieb dit dijo llamó",
    "INTENT": "will ll gonna going shall should must werde werden vais allons voy vamos",
    "INTENSIFIER": "total complete absolute utter such really fucking damn totaler verdammter sale maldito",
    VIOLENCE: "kill murder hurt stab shoot strangle punch töten umbringen tuer frapper matar matarte",
}

# Seed lexicon of common insults, available to the model without labelled data.
KNOWN_INSULTS = """
    asshole bastard bitch cretin dumbass idiot idiots imbecile jerk moron morons scumbag stupid
    arschloch dummkopf vollidiot connard crétin imbécile salaud estúpido idiota imbécil
""".split()

ALPHABET = (WORD, INSULT, ABUSE, THREAT, OPEN_QUOTE, CLOSE_QUOTE, PAUSE, *WORD_CLASSES)
MATCH_SYMBOLS = (ABUSE, THREAT)

# Window size in words for negation, intent and target context, followed by each pattern's weight multiplier.
CONTEXT_WINDOW = 3
INTENSIFIER_WEIGHT = 1.5
INTENT_WEIGHT = 4.0
TARGET_WEIGHT = 2.0
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.1


def _insult_arcs(intensified: bool, symbol: str) -> Iterator[Arc]:
    """Rewrite INSULT to ABUSE, with a higher weight after an intensifier or another insult."""
    if symbol == INSULT:
        yield Arc(ABUSE, INTENSIFIER_WEIGHT if intensified else 1.0, True)
    else:
        yield Arc(symbol, 1.0, symbol == "INTENSIFIER")


def _threat_arcs(intent_reach: int, symbol: str) -> Iterator[Arc]:
    """Rewrite VIOLENCE to a candidate THREAT, with a much higher weight shortly after an intent word."""
    if symbol == VIOLENCE:
        yield Arc(THREAT, INTENT_WEIGHT if intent_reach else 1.0, intent_reach)
    else:
        yield Arc(
            symbol,
            1.0,
            CONTEXT_WINDOW if symbol == "INTENT" else max(intent_reach - 1, 0),
        )


def _target_arcs(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
    """Upweight ABUSE with a TARGET shortly before or after it, and keep a THREAT only if a TARGET follows.

    A path may assume an upcoming target and is pruned if none appears. The penalty for discarding a threat exceeds any
    later downweighting, so the best path discards a threat only when it has no target.
    """
    lookbehind, lookahead = state
    if symbol == "TARGET":
        yield Arc(symbol, 1.0, (CONTEXT_WINDOW + 1, 0))
    elif lookahead != 1:
        next_state = (max(lookbehind - 1, 0), max(lookahead - 1, 0))
        if symbol in MATCH_SYMBOLS:
            yield Arc(
                symbol, TARGET_WEIGHT, (next_state[0], next_state[1] or CONTEXT_WINDOW)
            )
        if symbol == THREAT:
            yield Arc(WORD, NEGATION_WEIGHT * REPORTED_SPEECH_WEIGHT, next_state)
        else:
            yield Arc(
                symbol,
                TARGET_WEIGHT if symbol == ABUSE and lookbehind else 1.0,
                next_state,
            )


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Heavily downweight matches within a negation's scope. A comma or second negation ends the scope early."""
    if symbol == "NEGATION":
        yield Arc(symbol, 1.0, 0 if reach else CONTEXT_WINDOW)
    elif symbol in MATCH_SYMBOLS:
        yield Arc(symbol, NEGATION_WEIGHT if reach else 1.0, reach)
    else:
        yield Arc(symbol, 1.0, 0 if symbol == PAUSE else max(reach - 1, 0))


def _reported_speech_arcs(reported: bool, symbol: str) -> Iterator[Arc]:
    """Downweight matches after a reporting verb or an opening quote, until the quote or clause ends."""
    next_state = symbol in ("REPORT", OPEN_QUOTE) or (
        reported and symbol != CLOSE_QUOTE
    )
    yield Arc(
        symbol,
        REPORTED_SPEECH_WEIGHT if reported and symbol in MATCH_SYMBOLS else 1.0,
        next_state,
    )


def compile_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    cascade = [
        Transducer.from_rule(ALPHABET, False, _insult_arcs),
        Transducer.from_rule(ALPHABET, 0, _threat_arcs),
        Transducer.from_rule(
            ALPHABET, (0, 0), _target_arcs, is_final=lambda state: not state[1]
        ),
        Transducer.from_rule(ALPHABET, 0, _negation_arcs),
        Transducer.from_rule(ALPHABET, False, _reported_speech_arcs),
    ]
    return reduce(Transducer.compose, cascade)
