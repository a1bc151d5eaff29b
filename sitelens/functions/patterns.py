"""Regular expressions for contacts, amounts and dates.

Patterns are Java regular expressions evaluated by Spark's built-in
``regexp_*`` functions.  Alternatives are ordered so that, at each position,
the first alternative that matches is also the longest one.
"""

from __future__ import annotations

import re

from sitelens.functions.rules import (
    CURRENCIES,
    ENTITY_CURRENCY_WORDS,
    ENTITY_MAGNITUDES,
    MAGNITUDES,
    MONTH_PREFIXES,
    NUMBER_WORDS,
)

# E-mail address: local part, @, two or more labels, last one letters only.  A match starts
# where a run of such characters starts (or the last match ended), so a long run is read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.){1,127}[A-Za-z]{2,}"


def phone_pattern(separators: str = r"\s", min_group: int = 2, max_group: int = 10) -> str:
    """Phone candidate: a run of digit groups after a colon or white space.

    Each group has ``min_group``..``max_group`` digits (any script) or
    parentheses and is
    followed by one or more ``separators`` (a regex character-class body) or
    the end of the text.
    """
    group = r"[\d()]{%d,%d}(?:[%s]+|\z)" % (min_group, max_group, separators)
    return r"(?U)(?:[:\s]+|^)\+?(?:" + group + ")++"


def _alternation(tokens) -> str:
    """Escaped alternation, longest token first."""
    return "|".join(re.escape(t) for t in sorted(tokens, key=lambda t: (-len(t), t)))


def _starting_with(characters) -> str:
    """Look-ahead for one of ``characters``: a cheap test that rules out most places of a text."""
    return "(?=[" + "".join(re.escape(c) for c in sorted(set(characters))) + "])"


def _starting_outside_words(tokens) -> str:
    """Look-ahead for a digit or one of ``tokens``, not after a small letter.

    Small letters make up most of a text, so of tokens that start with one more than that letter is compared.
    """
    small = [t for t in tokens if "a" <= t[0] <= "z"]
    return _starting_with([t[0] for t in tokens] + list("0123456789")) + "(?<![a-z])(?=[^a-z]|" + _alternation(small) + ")"


# Not inside a word.
_NO_WORD_BEFORE = r"(?<![\p{L}\p{N}])"
_NO_WORD_AFTER = r"(?![\p{L}\p{N}])"
# A number doesn't start at a later group of another one, which was tried before, unless a letter
# touches that one.  It is possessive, as nothing that follows a number can be a part of it.  So
# long numbers are read once.
_NUMBER_START = r"(?=[0-9])(?>(?<![0-9][.,])|(?<=[\p{L}\p{N}&&[^0-9]][0-9]{1,30}[.,]))"
_NUMBER = _NUMBER_START + r"[0-9]++(?:[.,][0-9]++)*+"
_WORD_NUMBER = r"(?:" + _alternation(NUMBER_WORDS) + r")(?!\p{L})"
_QUANTITY = r"(?:" + _NUMBER + "|" + _WORD_NUMBER + ")"
# A whole number written with a trailing ",000" group (no decimals).
_THOUSANDS = _NUMBER_START + r"[0-9]++(?:,[0-9]++)++(?<=,000)(?![.,]?[0-9])"


def money_pattern(require_currency: bool = False, wide: bool = False) -> str:
    """Money phrase: [currency][space] quantity magnitude [space currency].

    ``wide`` adds currency words, billions and ``5M`` after a currency (the
    entity rules); ``require_currency`` drops phrases with no currency.
    """
    currencies = list(CURRENCIES) + (list(ENTITY_CURRENCY_WORDS) if wide else [])
    magnitudes = list(MAGNITUDES) + (list(ENTITY_MAGNITUDES) if wide else [])
    cur = "(?:" + _alternation(currencies) + ")"
    mag = "(?:" + _alternation(magnitudes) + ")"
    amount = "(?:" + _QUANTITY + " " + mag + "|" + _THOUSANDS + ")"
    alts = []
    if wide:
        alts.append(cur + " ?" + _NUMBER + "[Mm](?: ?" + cur + ")?")
    if require_currency:
        alts.append(cur + " ?" + amount + "(?: ?" + cur + ")?")
        alts.append(amount + " ?" + cur)
    else:
        alts.append("(?:" + cur + " ?)?" + amount + "(?: ?" + cur + ")?")
    return _starting_outside_words((*currencies, *NUMBER_WORDS)) + _NO_WORD_BEFORE + "(?:" + "|".join(alts) + ")" + _NO_WORD_AFTER


MONEY = money_pattern()
MONEY_WITH_CURRENCY = money_pattern(require_currency=True)
MONEY_ENTITY = money_pattern(wide=True)

# Dates.
MONTH = r"(?:" + "|".join(MONTH_PREFIXES) + r")[a-z]*"
_ORDINAL = r"(?:st|nd|rd|th)"
_DATE_SHAPES = (
    r"[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{2,4}",
    r"[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}",
    MONTH + r"(?: the)? [0-9]{1,2}" + _ORDINAL + r"?[\s,]+[0-9]{2,4}",
    r"[0-9]{1,2}" + _ORDINAL + r" (?:of )?" + MONTH + r" [0-9]{2,4}",
)
_DATE_START = _starting_with([m[0] for m in MONTH_PREFIXES] + list("0123456789")) + r"(?<![0-9])"
DATE = _DATE_START + r"(?:" + "|".join(_DATE_SHAPES) + r")(?![0-9])"
DATE_ENTITY = _DATE_START + r"(?:" + "|".join(_DATE_SHAPES + (MONTH + r" [0-9]{4}",)) + r")(?![0-9])"
