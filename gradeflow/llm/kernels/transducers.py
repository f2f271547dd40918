"""Deobfuscate identifiers in text while tracking offsets into the source.

A transducer scans a text and yields edits from left to right. `RewrittenText` applies them and
maps any span of the result back to the corresponding source span.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

# (start offset, end offset, replacement text)
Edit = tuple[int, int, str]

# Maps Cyrillic and Greek letters, dashes and full stops to the ASCII characters they resemble.
_HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕԁһӏԛԝАВЕКМНОРСТХУІЈЅ" "αεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "ɡı‐‑‒–—−。",
    "aeopcyxijsdhlqwABEKMHOPCTXYIJS" "aeikvoptuxABEZHIKMNOPTYX" "gi------.",
)
# The names of the digits 0 to 9 in English, Spanish, French, German and Portuguese.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zero um dois três quatro cinco seis sete oito nove",
)
# The names of "@" and "." in the same languages.
_AT = "at|arroba|arobase"
_DOT = "dot|punto|point|punkt|ponto"
# Top-level domains used to distinguish a spelled-out email address from ordinary prose.
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|mil|info|biz|io|co|dev|eu|uk|us|ca|br|pt|fr|de|es|example|test"
)

_WORD_TO_SYMBOL = (
    {
        name: str(digit)
        for names in _DIGIT_NAMES
        for digit, name in enumerate(names.split())
    }
    | dict.fromkeys(_DOT.split("|"), ".")
    | {"oh": "0", "plus": "+", "dash": "-", "hyphen": "-"}
)
_SYMBOL_WORD_PATTERN = "|".join(sorted(_WORD_TO_SYMBOL, key=len, reverse=True))
_SEPARATOR_PATTERN = r"[ ().-]{0,3}"

# RE2 prefilter matching the texts in which the transducers could reveal an identifier.
OBFUSCATION_PREFILTER = (
    rf"(?i)[0-9@]|(?-i:[^\x00-\xFF]|[\xA0\xAD])|[\[({{<_] ?(?:{_AT}|{_DOT}|\.)| (?:{_DOT})[ _]"
    rf"| (?:{_AT})[ _][a-z-]+\.[a-z-]|(?:(?:{_SYMBOL_WORD_PATTERN}){_SEPARATOR_PATTERN}){{4}}"
)

_UNUSUAL_CHAR_RE = re.compile(r"[^\x00-\x9F\xA1-\xAC\xAE-\xFF]")
_BRACKETED_SYMBOL_RE = re.compile(
    rf"[\[({{<] ?(?:({_AT}|@)|{_DOT}|\.) ?[\])}}>] {{0,3}}", re.IGNORECASE
)
_NUMBER_PART_PATTERN = rf"(?:[0-9]|\b(?:{_SYMBOL_WORD_PATTERN})\b)"
_NUMBER_RE = re.compile(
    rf"{_NUMBER_PART_PATTERN}(?:{_SEPARATOR_PATTERN}{_NUMBER_PART_PATTERN}){{3,}}",
    re.IGNORECASE,
)
_SPACED_WORD_RE = re.compile(r"( ?)([^\W\d_]+)( ?)")
_OBFUSCATED_DOT_RE = re.compile(rf"[ _](?:{_DOT})[ _]", re.IGNORECASE)
_OBFUSCATED_DOMAIN_RE = re.compile(
    rf"([ _](?:{_AT})[ _]| ?@ ?)"
    rf"(?:[a-z0-9-]{{1,63}}(?:\.|{_OBFUSCATED_DOT_RE.pattern})){{1,8}}(?:{_TOP_LEVEL_DOMAINS})\b",
    re.IGNORECASE,
)
_OBFUSCATED_MAILBOX_RE = re.compile(
    rf"(?<![\w.%+-])[a-z0-9._%+-]+(?: (?:{_DOT}) [a-z0-9._%+-]+)*\Z", re.IGNORECASE
)
_ADDRESS_HINT_RE = re.compile(r"[0-9_]|\.\w")
# A mailbox has at most 64 characters; this leaves room for spelling out its dots.
_MAILBOX_LOOKBACK_CHARS = 256


class RewrittenText:
    """The ``text`` produced by applying edits to a source, with a mapping back to source offsets."""

    def __init__(self, source: str, edits: Iterable[Edit]) -> None:
        self._starts, self._edits = [0], [(0, 0, 0)]
        parts, cursor, output_length = [], 0, 0
        for start, end, replacement in edits:
            parts += [source[cursor:start], replacement]
            self._starts.append(output_length + start - cursor)
            output_length = self._starts[-1] + len(replacement)
            cursor = end
            self._edits.append((output_length, start, end))
        self.text = "".join([*parts, source[cursor:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that corresponds to ``text[start:end]``."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        edit_end, source_start, source_end = self._edits[
            bisect_right(self._starts, offset) - 1
        ]
        if offset < edit_end:
            return source_start, source_end
        source_offset = source_end + offset - edit_end
        return source_offset, source_offset + 1


def normalize_homoglyphs(text: str) -> RewrittenText:
    """Convert homoglyphs, full-width and styled characters to ASCII, and remove invisible ones.

    Most replacements are a single character. These preserve offsets, so no edit is recorded.
    """
    replacements = {
        char: _fold_to_ascii(char) for char in filter(_UNUSUAL_CHAR_RE.match, set(text))
    }
    text = text.translate(
        {ord(old): new for old, new in replacements.items() if len(new) == 1}
    )
    length_changing_chars = "".join(
        old for old, new in replacements.items() if len(new) != 1
    )
    matches = (
        re.finditer(f"[{length_changing_chars}]", text) if length_changing_chars else ()
    )
    return RewrittenText(
        text, ((*match.span(), replacements[match[0]]) for match in matches)
    )


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Yield edits that replace ``[at]``, ``(dot)``, etc. and surrounding spaces with symbols."""
    cursor = 0
    for match in _BRACKETED_SYMBOL_RE.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(" "))
        yield start, match.end(), "@" if match[1] else "."
        cursor = match.end()


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert numbers such as ``plus four 4 dot two`` to digits and symbols.

    A single spelled-out digit just before or after a number is treated as ordinary prose.
    """
    for number in _NUMBER_RE.finditer(text):
        words = list(_SPACED_WORD_RE.finditer(text, *number.span()))
        for word in words:
            symbol = _WORD_TO_SYMBOL.get(word[2].lower(), word[0])
            at_boundary = word.start() == number.start() or word.end() == number.end()
            if len(words) > 1 or not at_boundary or symbol == "+":
                yield *word.span(), symbol


def worded_addresses(text: str) -> Iterator[Edit]:
    """Yield edits that replace unbracketed ``at`` and ``dot`` in email addresses with symbols.

    ``look at example.com`` is left unchanged: either a dot must also be spelled out, or the
    mailbox must not be a plain word.
    """
    cursor = 0
    for domain in _OBFUSCATED_DOMAIN_RE.finditer(text):
        search_start = max(cursor, domain.start() - _MAILBOX_LOOKBACK_CHARS)
        mailbox = _OBFUSCATED_MAILBOX_RE.search(text, search_start, domain.start())
        if not mailbox:
            continue
        dot_edits = [
            (*dot.span(), ".")
            for span in (mailbox.span(), (domain.end(1), domain.end()))
            for dot in _OBFUSCATED_DOT_RE.finditer(text, *span)
        ]
        if (
            dot_edits
            or not domain[1].strip().isalpha()
            or _ADDRESS_HINT_RE.search(mailbox[0])
        ):
            yield from sorted([*dot_edits, (*domain.span(1), "@")])
            cursor = domain.end()


def deobfuscate(text: str) -> list[RewrittenText]:
    """Return the output of each transducer in order. Map spans back through them in reverse."""
    steps = [normalize_homoglyphs(text)]
    for transducer in (bracketed_signs, spelled_digits, worded_addresses):
        steps.append(RewrittenText(steps[-1].text, transducer(steps[-1].text)))
    return steps


def _fold_to_ascii(char: str) -> str:
    if unicodedata.category(char) in ("Cf", "Mn"):
        return ""
    if char.isdecimal():
        return str(int(char))
    normalized = unicodedata.normalize("NFKC", char).translate(_HOMOGLYPHS)
    return normalized if normalized.isascii() else char
