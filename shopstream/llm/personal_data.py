"""Personal data by anchor expansion.

One pass of an Aho-Corasick automaton finds anchors: at-signs, digits, plus
signs, address schemes and words that announce an account or a credential.
From each anchor a small deterministic parser expands to the boundaries of the
value and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame

from shopstream.llm.frames import add_per_text

KINDS = ("email", "ip", "card", "phone", "login", "account")

#: Words that announce an identifier or credential, written in lower case, capitalised or in capitals.
NUMBER_CUES = ("iban", "ssn", "passport", "account")
SECRET_CUES = ("password", "passwd", "token", "api_key", "apikey", "secret")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9]+")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
#: What may stand between a cue and its value: the rest of the name, a closing quote, a colon or the like.
NAME_END = r"(?:[ _-](?:number|no\.?|key|id))?(?:[\"'](?=[ ]?[:=]))?"
BEFORE_NUMBER = re.compile(NAME_END + r"[ ]?[:=#]?[ ]?[\"']?")
#: A word with a digit and the groups of digits after it; a short word needs such a group or capitals before it.
#: How far a digit is looked for is bounded, as a text may be one long word full of cues.
WORD, GROUP = r"(?=[A-Za-z_-]{0,40}[0-9])[A-Za-z0-9_-]", r"(?: [0-9]+(?:-[0-9]+)*(?!\w|[.,:/-]\w))"
NUMBER = re.compile(BEFORE_NUMBER.pattern + rf"({WORD}{{6,}}{GROUP}*|[A-Z]{{1,3}} {WORD}+{GROUP}*|{WORD}+{GROUP}+)")
#: In quotes up to the closing one, else up to white space or the quote that opens the next field.
SECRET = re.compile(NAME_END + r"(?:[ ]?[:=#][ ]?|[ ]|(?=[\"'])|(?=[A-Za-z_-]{0,100}[0-9]))"
                    rf"(?!(?i:{'|'.join(NUMBER_CUES + SECRET_CUES)})[\"']?[ ]?[:=])"
                    r"(?:([\"'])(?P<quoted>(?:\\.|(?!\1)[^\\\n]){6,})\1|[\"']?(?P<plain>(?:(?!,[\"'])\S){6,}))")
AFTER_SECRET = "\"',.;:)]}"

#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
IBAN_GROUPS = {n: re.compile(rf"[A-Za-z]{{2}}[0-9]{{2}}(?:[ -]?[A-Za-z0-9]){{{n - 4}}}(?![A-Za-z0-9])")
               for n in set(IBAN_LENGTHS.values())}

FIELDS = {"n_email": "long", "n_ip": "long", "n_card": "long", "n_phone": "long",
          "starts": "array<int>", "ends": "array<int>", "kinds": "array<string>"}


@cache
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("+", ("plus", 1))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("scheme", len(scheme)))
    for cue in NUMBER_CUES + SECRET_CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, ("iban" if cue == "iban" else "number" if cue in NUMBER_CUES else "secret", len(form)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """The check sum of card numbers: from the right, every second digit doubled, digits summed."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def is_byte(number: str) -> bool:
    """Whether a decimal number of any length, leading zeros included, is at most 255."""
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def iban_end(text: str, start: int) -> int | None:
    """Where the IBAN at ``start`` ends, written in one piece or in groups; None if its length or check sum is wrong."""
    length = IBAN_LENGTHS.get(text[start:start + 2].upper())
    found = IBAN_GROUPS[length].match(text, start) if length else None
    if not found:
        return None
    number = found[0].replace(" ", "").replace("-", "")
    return found.end() if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1 else None


def announced(text: str, at: int, cue: str) -> tuple[int, int] | None:
    """Start and end of the number or secret that a cue ending at ``at`` announces."""
    if cue == "secret":
        found = SECRET.match(text, at)
        if not found:
            return None
        start, end = found.span("quoted" if found["quoted"] else "plain")
        return start, end if found["quoted"] else start + len(text[start:end].rstrip(AFTER_SECRET))
    start = BEFORE_NUMBER.match(text, at).end()
    if end := iban_end(text, start):
        return start, end
    found = NUMBER.match(text, at) if cue == "number" else None
    return found.span(1) if found and len(found[1].replace(" ", "")) >= 6 else None


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """All (start, kind, end) in code points, end exclusive, by start and then by the order of KINDS."""
    spans = []
    done = dict.fromkeys(KINDS, 0)  # how far each parser has read
    for last, (anchor, length) in anchors().iter(text):
        at = last - length + 1
        if anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            domain = DOMAIN.match(text, at + 1) if start < at else None
            if domain:
                done["email"] = domain.end()
                spans.append((start, "email", domain.end()))
        elif anchor == "plus":
            phone = PHONE.match(text, at)
            if phone and 9 <= sum(map(str.isdigit, phone[0])) <= 15:
                spans.append((at, "phone", phone.end()))
        elif anchor == "scheme":
            login = LOGIN.match(text, last + 1)
            if login and at >= done["login"]:
                done["login"] = login.end()
                spans.append((at, "login", login.end()))
        elif anchor in ("iban", "number", "secret"):
            if last + 1 >= done["account"] and not text[at - 1:at].isalnum():
                value = announced(text, last + 1, anchor)
                if value:
                    done["account"] = value[1]
                    if DIGITS.search(text, *value):
                        spans.append((value[0], "account", value[1]))
        else:
            if at >= done["ip"]:
                numbers = FOUR_NUMBERS.match(text, at)
                done["ip"] = (numbers or DIGITS.match(text, at)).end()
                if numbers and all(is_byte(n) for n in numbers[0].split(".")):
                    spans.append((at, "ip", numbers.end()))
            if at >= done["card"]:
                groups = DIGIT_GROUPS.match(text, at)
                if groups:
                    done["card"] = groups.end()
                    digits = groups[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        spans.append((at, "card", groups.end()))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def locate(texts: Iterable[str | None]) -> Iterator[tuple]:
    for text in texts:
        spans = find_spans(text or "")
        kinds = [kind for _, kind, _ in spans]
        yield (*map(kinds.count, KINDS[:4]), [s for s, _, _ in spans], [e for _, _, e in spans], kinds)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the counts of emails, IP addresses, cards and phones, and all spans as arrays of starts, ends and kinds.

    Beyond these four kinds, ``login`` is an address that names a user
    (scheme://user:password@host) and ``account`` an identifier or credential
    with a digit after a word that announces one: numbers with all their groups,
    IBANs only with the right length and check sum, and secrets up to the closing
    quote or white space.  Positions count code points; ends are exclusive.  Spans of one kind never overlap.  Null counts as empty
    and gives zero counts and empty arrays.
    """
    return add_per_text(docs, FIELDS, locate)
