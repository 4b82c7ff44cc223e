"""A grammar for abusive clauses, implemented as a cascade of five weighted transducers over token classes.

``insult`` and ``threat`` detect abuse, ``target`` weights it by who is targeted, and ``negation`` and
``reported_speech`` downweight negated or reported abuse. An untargeted insult has weight 1.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache, reduce

from vagalake.llm.transducers import Arc, ArcTable, Transducer


class Symbol(IntEnum):
    """Token classes for words and punctuation. The last three are only emitted by transducers."""

    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    INTENT = 3
    HARM = 4
    PERSON = 5
    NEGATOR = 6
    REPORTER = 7
    SPEAKER = 8
    ONESELF = 9
    URGING = 10
    QUOTE = 11
    PAUSE = 12
    CLAUSE_END = 13
    LINE_END = 14
    THREAT = 15
    COMMAND = 16
    ABUSE = 17


# Cue words in English, German, French and Spanish. Apostrophes split words, so "ll" and "t" stand for 'll and n't.
CUE_WORDS = {
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking such total utter verdammter sale espèce maldito",
    Symbol.INTENT: "will ll shall should gonna going wanna werde werden vais allons voy vamos",
    Symbol.HARM: "kill murder hurt shoot stab strangle punch torture töte töten umbringen tue tuer frapper matar "
    "golpear",
    Symbol.PERSON: "you your u he she they him her them du dir ihr tu te vous tú eres usted",
    Symbol.ONESELF: "yourself yourselves urself dich euch toi",
    Symbol.SPEAKER: "i we ich wir je j nous yo nosotros",
    Symbol.URGING: "go just please geh bitte va",
    Symbol.NEGATOR: "not t no never nobody hardly nicht kein keine nie niemals pas jamais nunca nadie",
    Symbol.REPORTER: "said says wrote writes told called claimed shouted quoted sagte nannte schrieb dit écrit "
    "dijo llamó escribió",
    Symbol.CLAUSE_END: "but however aber sondern mais pero sino",
}
# Common insults in the same languages, used to seed the lexicon.
SEED_INSULTS = (
    "asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron morons scum stupid "
    "arschloch dummkopf trottel abruti connard crétin imbécile estúpido gilipollas idiota imbécil"
)
PUNCTUATION = {
    Symbol.QUOTE: '"“”„«»',
    Symbol.PAUSE: ",:()",
    Symbol.CLAUSE_END: ".!?;",
    Symbol.LINE_END: "\n",
}

BOUNDARY_SYMBOLS = (Symbol.PAUSE, Symbol.CLAUSE_END, Symbol.LINE_END)
TERMINATOR_SYMBOLS = (Symbol.CLAUSE_END, Symbol.LINE_END)
PERSON_SYMBOLS = (Symbol.PERSON, Symbol.ONESELF)

# Cue scopes (in tokens) and pattern weights.
INTENT_REACH = 4
PERSON_REACH = 4
VICTIM_REACH = 2
NEGATION_REACH = 3
SPEAKER_REACH = 2
INTENSIFIED = 1.5
THREATENED = 2.0
AIMED = 3.0
NEGATED = 0.05
REPORTED = 0.15


def insult(intensified: bool, symbol: int) -> Arc:
    """Tag an insult as abuse, with a higher weight after an intensifier."""
    if symbol == Symbol.INSULT:
        return False, Symbol.ABUSE, INTENSIFIED if intensified else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def threat(state: tuple[int, bool], symbol: int) -> Arc:
    """Tag a harm verb as a threat within an intent cue's scope, or as a command if it starts a clause or is urged."""
    intent_scope, is_imperative = state
    if symbol == Symbol.HARM and (intent_scope or is_imperative):
        return (0, False), Symbol.THREAT if intent_scope else Symbol.COMMAND, 1.0
    is_imperative = symbol in (*BOUNDARY_SYMBOLS, Symbol.QUOTE, Symbol.URGING)
    return (
        (
            _update_cue_scope(intent_scope, symbol, Symbol.INTENT, INTENT_REACH),
            is_imperative,
        ),
        symbol,
        1.0,
    )


def target(state: tuple[int, int, bool], symbol: int) -> Arc:
    """Upweight insults that follow a person reference. Tag threats as abuse only with a person before or after them.

    A command counts as abuse only if it tells the reader to harm themselves.
    """
    person_scope, threat_scope, after_command = state
    is_victim = (symbol in PERSON_SYMBOLS and threat_scope) or (
        symbol == Symbol.ONESELF and after_command
    )
    if is_victim or (symbol == Symbol.THREAT and person_scope):
        return (PERSON_REACH, 0, False), Symbol.ABUSE, THREATENED * AIMED
    weight = AIMED if symbol == Symbol.ABUSE and person_scope else 1.0
    person_scope = _update_cue_scope(
        person_scope,
        Symbol.PERSON if symbol in PERSON_SYMBOLS else symbol,
        Symbol.PERSON,
        PERSON_REACH,
    )
    return (
        (
            person_scope,
            _update_cue_scope(threat_scope, symbol, Symbol.THREAT, VICTIM_REACH),
            symbol == Symbol.COMMAND,
        ),
        symbol,
        weight,
    )


def negation(negated: int, symbol: int) -> Arc:
    """Downweight abuse within a negator's scope, unless someone is addressed in between, as in "no you idiot".

    Intent, threat and command tokens do not count against the negation scope.
    """
    if symbol in (Symbol.INTENT, Symbol.THREAT, Symbol.COMMAND):
        return negated, symbol, 1.0
    weight = NEGATED if symbol == Symbol.ABUSE and negated else 1.0
    return (
        (
            0
            if symbol == Symbol.PERSON
            else _update_cue_scope(negated, symbol, Symbol.NEGATOR, NEGATION_REACH)
        ),
        symbol,
        weight,
    )


def reported_speech(state: tuple[bool, bool, int], symbol: int) -> Arc:
    """Downweight abuse that follows a reporting verb in the same clause or is inside quotes on the same line.

    First-person reports such as "I said" do not count as reported speech.
    """
    is_reported, in_quotes, speaker_scope = state
    weight = REPORTED if symbol == Symbol.ABUSE and (is_reported or in_quotes) else 1.0
    is_reported = (symbol == Symbol.REPORTER and not speaker_scope) or (
        is_reported and symbol not in TERMINATOR_SYMBOLS
    )
    in_quotes = symbol != Symbol.LINE_END and in_quotes != (symbol == Symbol.QUOTE)
    return (
        (
            is_reported,
            in_quotes,
            _update_cue_scope(speaker_scope, symbol, Symbol.SPEAKER, SPEAKER_REACH),
        ),
        symbol,
        weight,
    )


TRANSDUCER_CASCADE = (
    Transducer(False, insult),
    Transducer((0, True), threat),
    Transducer((0, 0, False), target),
    Transducer(0, negation),
    Transducer((False, False, 0), reported_speech),
)


@cache
def abuse_grammar() -> ArcTable:
    """Compose the five transducers into one arc table. Weights of arcs emitting ``ABUSE`` determine clause scores."""
    return reduce(Transducer.compose, TRANSDUCER_CASCADE).tabulate(Symbol.THREAT)


def _update_cue_scope(remaining: int, symbol: int, cue: Symbol, scope_size: int) -> int:
    """Return the number of tokens remaining in a cue's scope after consuming ``symbol``."""
    if symbol == cue:
        return scope_size
    return 0 if symbol in BOUNDARY_SYMBOLS else max(remaining - 1, 0)
