"""Find and mask personal data.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, the "://" after a
scheme and words such as "password". From each anchor a small parser reads outwards to the ends of the value and
checks it. Text without an anchor is never looked at twice.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame

from lakeprep.llm.texts import map_texts, with_own_columns

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "iban", "account", "url")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+-")
_ADDRESS = re.compile(r"://[^\s<>\"`\u3000-\u303f\uff00-\uff0f\uff1a-\uff20\u201c-\u201f\u00ab\u00bb]+")
#: What makes a web address personal: log-in data before the host, a parameter that names
#: or admits a user, or a user's own pages.
_PERSONAL = re.compile(
    r"://[^/?#@]+@[^/?#@]"
    r"|[?&;#](?:user|user_?name|user_?id|uid|login|account|e?mail|pass|password|passwd|pwd|secret|api_?key"
    r"|(?:access_?|auth_?|id_?|refresh_?)?token|sid|session(?:_?id)?)=[^&;#]"
    r"|(?<!/)/[~@][a-z0-9]|/(?:u|users?|profiles?|members?)/[^/?#]", re.IGNORECASE)
#: What follows a cue word: its value after a colon, an equals sign or a space.
_CUED = {
    "secret": (("token", "password", "passwd", "secret", "api_key", "apikey", "access_key"),
               re.compile(r"[\"']?\s{0,4}[:=]\s{0,4}[\"']?([A-Za-z0-9+/_.~-]{8,})")),
    "iban": (("iban",), re.compile(r"\s{0,4}[:=]?\s{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")),
    "account": (("account", "acct", "ssn", "passport"),
                re.compile(r"(?: (?:no|number)\.?)?\s{0,4}[:=#]?\s{0,4}([0-9](?:[ -]?[0-9]){5,16})(?![0-9])")),
}


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _iban_holds(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _address_end(address: str) -> int:
    """Where a web address ends: before closing punctuation and brackets that it does not open."""
    spare = {c: address.count(c) - address.count(o) for o, c in ("()", "[]", "{}")}
    end = len(address)
    while end and ((last := address[end - 1]) in ".,;:!?'" or spare.get(last, 0) > 0):
        spare[last] = spare.get(last, 0) - 1
        end -= 1
    return end


class Finder:
    """The anchors of all kinds in one automaton, which each Python process builds for itself."""

    def __init__(self):
        self._automaton = None

    def __reduce__(self):
        return Finder, ()

    @property
    def automaton(self):
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for c in "@+0123456789":
                self._automaton.add_word(c, "digit" if c.isdigit() else c)
            self._automaton.add_word("://", "://")
            for kind, (cues, _) in _CUED.items():
                for cue in cues:
                    for form in {cue, cue.capitalize(), cue.upper()}:
                        self._automaton.add_word(form, kind)
            self._automaton.make_automaton()
        return self._automaton

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, by start and then by kind."""
        found, mail_end, ip_end, card_end, url_end, last_digit = set(), 0, 0, 0, 0, -2
        for at, anchor in self.automaton.iter(text):
            if anchor == "digit":
                run_goes_on, last_digit = at == last_digit + 1, at
                if run_goes_on:
                    continue
                if at >= ip_end and (m := _IP.match(text, at)):
                    ip_end = m.end()
                    if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
                        found.add(("ip", at, ip_end))
                if at >= card_end and (m := _CARD.match(text, at)):
                    card_end = m.end()
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        found.add(("card", at, card_end))
            elif anchor == "@":
                start = at
                while start > mail_end and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at and (m := _DOMAIN.match(text, at + 1)):
                    mail_end = m.end()
                    found.add(("email", start, mail_end))
            elif anchor == "+":
                if (m := _PHONE.match(text, at)) and 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.add(("phone", at, m.end()))
            elif anchor == "://":
                if at < url_end or not (m := _ADDRESS.match(text, at - 2)):
                    continue
                start = m.start()
                while start > url_end and text[start - 1] in _SCHEME:
                    start -= 1
                while not text[start].isalpha() and start < m.start():
                    start += 1
                url_end = m.start() + _address_end(m[0])
                if start < m.start() and _PERSONAL.search(text, m.start(), url_end):
                    found.add(("url", start, url_end))
            elif m := _CUED[anchor][1].match(text, at + 1):
                if anchor != "iban" or _iban_holds(m[1]):
                    found.add((anchor, m.start(1), m.end(1)))
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pii``, the kind, start and end (code points) of each value found.

    Values of one kind never overlap; those of different kinds may. A null or empty
    text has none.
    """
    finder = Finder()

    def find(batch):
        return {"pii": [[{"kind": k, "start": a, "end": b} for k, a, b in finder.spans(t or "")]
                        for t in batch.column("text").to_pylist()]}

    return map_texts(docs, find, "pii array<struct<kind: string, start: long, end: long>>")


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each value replaced by its kind, as in <EMAIL>; overlapping values become one."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked. Nulls stay null; the columns stay the same."""
    finder = Finder()

    def change(batch):
        return {"text": [t and mask(t, finder.spans(t)) for t in batch.column("text").to_pylist()]}

    return with_own_columns(docs, lambda d: map_texts(d, change, "text string"))
