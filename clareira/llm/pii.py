"""Detect and redact PII, including PII obfuscated by homoglyphs, spelled-out digits or "at"/"dot".

Detection runs twice: on the original text, and on the text normalized by a chain of transducers
that undo the obfuscation. Each transducer records its edits, so a span in the normalized text can
be mapped back to its offsets in the original.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import when

from clareira.llm.blocks import map_texts

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The look-behind keeps the search linear in long runs of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Maps Cyrillic and Greek letters, dashes and full stops to the ASCII characters they resemble.
_HOMOGLYPHS = str.maketrans(
    "асеіјорѕхуԁһАВСЕНІЈКМОРЅТХαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−。",
    "aceijopsxydhABCEHIJKMOPSTXaikvopuABEZHIKMNOPTYX------.",
)
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Country-code TLDs, plus the generic TLDs commonly used for email.
_TOP_LEVEL_DOMAINS = frozenset("""
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt
    bw by bz ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er
    es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr
    ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk
    lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf
    ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc
    sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv
    tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw
    com org net edu gov mil int info biz name pro aero asia cat coop jobs mobi museum post tel
    travel academy agency app art blog cloud club company consulting design dev digital email
    example global group health law life link live mail media network news one online page
    services shop site solutions space store studio systems team tech top website work world xyz
    """.split())
# Words after which "at example.com" refers to a website, and which are unlikely email local parts.
_WEBSITE_CONTEXT_WORDS = frozenset("""
    look looks looked looking glance point points pointed pointing available found hosted located
    published posted archived listed online offline live lives work works worked working is are was
    were be been it them us him her you here there more out up and or but now today tonight
    yesterday tomorrow only
    """.split())
# Country-code TLDs that more often appear as file extensions.
_FILE_EXTENSIONS = frozenset("ac am cc in md mk ml pl pm ps py rs sh so tf".split())
_CONTACT_WORDS = re.compile(
    r"\b(?:contact|e-?mail|mail|write|reach|reply|message)\b", re.I
)
_STANDALONE_PREFIX = re.compile(r"(?:\A|[\n:;(\[<\"])[ \t]*\Z")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


class Edit(NamedTuple):
    """A replacement of input range ``[start, end)`` by output range ``[new_start, new_end)``."""

    start: int
    end: int
    new_start: int
    new_end: int


class Transducer(NamedTuple):
    """Rewrites each match of a pattern and records the edits made."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def rewrite_and_record(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if replacement != match[0]:
                new_start = match.start() + (
                    edits[-1].new_end - edits[-1].end if edits else 0
                )
                edits.append(
                    Edit(*match.span(), new_start, new_start + len(replacement))
                )
            return replacement

        return self.pattern.sub(rewrite_and_record, text), edits


def _source_range(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input range that produced the output character at ``position``."""
    n_preceding = bisect_right(edits, position, key=attrgetter("new_start"))
    if n_preceding:
        edit = edits[n_preceding - 1]
        if position < edit.new_end:
            return edit.start, edit.end
        position += edit.end - edit.new_end
    return position, position + 1


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPHS)
    return normalized if normalized.isascii() else character


def _bracketed_pattern(word: str) -> str:
    return rf" {{0,3}}[\[({{<] ?{word} ?[\])}}>] {{0,3}}"


def _compile_transducer(pattern: str, rewrite: Callable[[re.Match], str]) -> Transducer:
    return Transducer(re.compile(pattern, re.IGNORECASE | re.ASCII), rewrite)


def _rewrite_spelled_at(match: re.Match) -> str:
    context = match.string[max(match.start() - 96, 0) : match.start()]
    prefix = context.rstrip(_EMAIL_LOCAL_PART_CHARS)
    local_part = context[len(prefix) :].lower()
    tld = match["domain"].rpartition(".")[2].lower()
    if tld not in _TOP_LEVEL_DOMAINS or local_part in _WEBSITE_CONTEXT_WORDS:
        return match[0]
    looks_like_email = not local_part.replace(
        "-", ""
    ).isalpha() or _STANDALONE_PREFIX.search(prefix)
    has_contact_word = _CONTACT_WORDS.search(" ".join(prefix.split()[-4:]))
    return (
        "@"
        if has_contact_word or looks_like_email and tld not in _FILE_EXTENSIONS
        else match[0]
    )


_DIGIT_WORD_PATTERN = "|".join(_DIGIT_WORDS)
_DOT = rf"{_bracketed_pattern(r'(?:dot|\.)')}| dot (?=\w)"
_AT = rf"{_bracketed_pattern('(?:at|@)')}| @ "
# In "me at jane dot doe at example.com", the first "at" only introduces the address.
_OBFUSCATED_EMAIL = (
    rf"(?:[\w.%+-]|{_DOT}){{1,64}}+(?:@|{_AT}| at )[\w-]{{1,63}}+(?:\.[a-z]|{_DOT})"
)
_TRANSDUCERS = (
    # Skip accented Latin letters: they are not obfuscation, and are too common to check one by one.
    Transducer(re.compile(r"[^\x00-\x7f\xc0-\xff]"), _normalize_character),
    _compile_transducer(
        rf"\b(?:({_DIGIT_WORD_PATTERN})\b(?:[ ,-]{{1,2}}(?=(?:{_DIGIT_WORD_PATTERN})\b))?|plus (?=\d|(?:{_DIGIT_WORD_PATTERN})\b))",
        lambda match: str(_DIGIT_WORDS.index(match[1].lower())) if match[1] else "+",
    ),
    # A bare "at" is common in prose, but an obfuscated dot in the domain indicates an address.
    _compile_transducer(
        rf"(?=[ \[({{<])(?:{_AT}| at (?=[\w.-]{{1,253}}+(?:{_DOT}))(?!{_OBFUSCATED_EMAIL}))",
        lambda _: "@",
    ),
    _compile_transducer(rf"(?=[ \[({{<])(?:{_DOT})", lambda _: "."),
    _compile_transducer(
        r" at (?!www\.)(?=(?P<domain>[a-z0-9-]{1,63}+(?:\.[a-z0-9-]{1,63}+){1,126}+)(?!\w|/\w))"
        rf"(?!{_OBFUSCATED_EMAIL})",
        _rewrite_spelled_at,
    ),
)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that are invalid."""
    email_end = at_position = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(email_end, at_position)
        at_position = domain.start()
        start = min_start + len(
            text[min_start:at_position].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < at_position:
            email_end = domain.end()
            yield Span("email", start, email_end)
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_obfuscated_spans(text: str) -> Iterator[Span]:
    normalized, edit_history = text, []
    for transducer in _TRANSDUCERS:
        normalized, edits = transducer.apply(normalized)
        edit_history.append(edits)
    if not any(edit_history):
        return
    for kind, start, end, _ in _find_plain_spans(normalized):
        identifier = normalized[start:end]
        for edits in reversed(edit_history):
            start = _source_range(edits, start)[0]
            end = _source_range(edits, end - 1)[1]
        if text[start:end] != identifier:
            yield Span(kind, start, end, disguised=True)


def spans_in(text: str) -> list[Span]:
    spans = {
        span[:3]: span
        for span in (*_find_obfuscated_spans(text), *_find_plain_spans(text))
    }
    return sorted(
        spans.values(),
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def identifier_spans(text: Column) -> Column:
    """Return an array of spans for the emails, IP addresses, card and phone numbers in a text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points of the original text,
    and is ``disguised`` if it was only found after normalization. Spans are sorted by start, kind
    and end, and may overlap. IP addresses need octets up to 255, cards 12 to 19 digits that pass
    the Luhn check, and phones a plus sign and 9 to 15 digits. Null or empty text has no spans.
    Runtime is linear in the text length, and the result depends on no other row or column.

    A bare "at" is treated as "@" before a domain with an obfuscated dot. Before a plain domain it
    requires a known TLD and one of two signals: a word like "write" or "contact" shortly before, or
    a local part that has dots or digits or starts a line or bracket, provided the domain does not
    resemble a file name. A plain domain is treated as a website if it has "www." or a path, or
    follows a phrase like "look at".
    """
    fields = zip(Span._fields, (pa.string(), pa.int32(), pa.int32(), pa.bool_()))
    arrow_type = pa.list_(pa.struct(fields))
    return map_texts(
        text,
        lambda texts: pa.array(map(spans_in, texts.to_pylist()), arrow_type),
        SPANS_SCHEMA,
    )


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in spans_in(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact(text: Column) -> Column:
    """Replace each identifier, or run of overlapping identifiers, with a ``<kind>`` placeholder.

    Nulls are preserved.
    """
    redacted = map_texts(
        text, lambda texts: pa.array(map(_redact_text, texts.to_pylist())), "string"
    )
    return when(text.isNotNull(), redacted)
