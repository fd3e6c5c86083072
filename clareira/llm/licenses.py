"""Sentence-based licence detection, using only built-in Spark expressions.

Text is split into sentences, each sentence is normalised and mapped to the IDs of the known licence
sentences it contains, and ordered rules map ID sequences to licences. This follows
German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification" (2010).
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    str_to_map,
    struct,
    substring_index,
    transform,
    when,
)

from clareira.llm.corpus import bind_once, null_to_empty

ORDINARY, UNKNOWN = "-", "?"

# Prefilter: every known sentence contains one of these, so other sentences can skip normalisation.
_LICENSE_KEYWORDS = (
    r"(?i)(?=[acdlmprsuw])(?:licen[cs]|copyright|reserved|permi[st]|redistribut|warrant"
    r"|public\W+domain|as\W+is\W+(?:basis|and\W+any)"
    r"|under\W+(?:(?:the|a)\W+)?(?:terms|cc|creative|gnu|[al]?gpl|mit|apache|bsd|[23]\W+clause))"
)
# Terms that flag a sentence for manual review when it matches no known pattern.
_LICENSING_TERMS = r"\b(?:licensed?|licensing|redistribut\w+)\b"
_SENTENCE_END = r"[.!?](?:[\"')]*\s+|$)|\n[ \t\r*#/;-]*+\n"
# Normalise spelling variants after lower-casing; the last rule strips punctuation and comment markers.
_NORMALIZATION_RULES = (
    ("licenc", "licens"),
    (r"(?:\b|(?<=gpl))v(?=\d)", " version "),
    (r"(?<=\d)\+", " or later"),
    (r"[^a-z0-9]+", " "),
)

_GRANT_VERBS = (
    "(?:(?:re)?licensed?|released?|(?:re)?distributed?|published|provided|offered|available|shared"
    "|covered|modify|used?)"
)
_NEGATION = r"\b(?:not|never|cannot|no longer|neither|nor|\w+n t)"
# Insert a GRANT marker wherever a licence name may appear in a normalised sentence: after a grant
# verb and "under", unless negated, and again after a subsequent "or" or "and".
_GRANT_MARKER_RULES = (
    (
        rf"{_NEGATION}(?: \w+){{0,3}}? (?:{_GRANT_VERBS}(?: \w+){{0,5}}? )?under\b",
        "denied",
    ),
    (rf"\b({_GRANT_VERBS}(?: \w+){{0,5}}?) under\b", "$1 GRANT"),
    (
        r" (or|and|but)(?: under)?"
        r"(?= (?:the |a )?(?:terms|cc|creative|gnu|[al]?gpl|mit|apache|bsd))(?<=GRANT.{0,200})",
        " $1 GRANT",
    ),
)
_GRANT_PREFIX = "GRANT (?:either )?(?:the )?(?:terms of (?:the )?)?(?:a )?"

_SPDX_TAG = r"(?i)SPDX-Licen[cs]e-Identifier:"
_SPDX_ID = r"[A-Z0-9](?:[\w.-]*\w)?\+?"
_SPDX_EXPRESSION = rf"[ \t(]*{_SPDX_ID}(?:[ \t()]+(?:AND|OR|WITH)[ \t(]+{_SPDX_ID})*+"


def _grant_pattern(name: str) -> str:
    return rf"{_GRANT_PREFIX}(?:{name})\b"


def _gnu_pattern(name: str, abbreviation: str, version: str) -> str:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return _grant_pattern(
        f"(?:gnu )?(?:{name} license|{abbreviation}){publisher}(?: version)? {version}"
    )


def _creative_commons_pattern(short_suffix: str, long_suffix: str) -> str:
    return _grant_pattern(
        f"(?:cc by{short_suffix}|creative commons attribution{long_suffix}) 4 0"
    )


# Maps each known sentence ID to a regex over the normalised sentence. Each match is replaced by its
# ID in angle brackets, which later patterns can refer to.
SENTENCE_PATTERNS = {
    "Copyright": r"\bcopyright (?:c )?\d{4}\b",
    "AllRights": r"\ball rights reserved\b",
    "MitName": _grant_pattern(r"mit(?= (?:license|terms|or|and|but|denied)\b| $)"),
    "MitGrant": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "MitNotice": r"\bcopyright notice and this permission notice shall be included in all copies\b",
    "IscGrant": r"\bpermission to use copy modify and (?:or )?distribute this software\b",
    "BsdGrant": r"\bredistribution and use in source and binary forms with or without\b",
    "BsdSource": r"\bredistributions of source code must retain the above copyright notice\b",
    "BsdBinary": r"\bredistributions in binary form must reproduce the above copyright notice\b",
    "BsdEndorse": r"\bendorse or promote products derived from this software without\b",
    "Bsd2Name": _grant_pattern("bsd 2 clause|2 clause bsd"),
    "Bsd3Name": _grant_pattern("bsd 3 clause|3 clause bsd"),
    "Apache2": _grant_pattern("apache(?: license)?(?: version)? 2"),
    "ApacheCopy": r"\byou may obtain a copy of the license at\b",
    "Mpl2": rf"(?:to the terms of the |{_GRANT_PREFIX})mozilla public license(?: v\w*)?(?: 2 0\b| $)",
    "Gpl2": _gnu_pattern("general public", "gpl", "2"),
    "Gpl3": _gnu_pattern("general public", "gpl", "3"),
    "Lgpl21": _gnu_pattern("lesser general public", "lgpl", "2 1"),
    "Lgpl3": _gnu_pattern("lesser general public", "lgpl", "3"),
    "Agpl3": _gnu_pattern("affero general public", "agpl", "3"),
    "OrLater": r"(?<=\d>)(?: 0)?(?: of the license)? or (?:at your option )?(?:any )?later\b",
    "CcBy": _creative_commons_pattern("", ""),
    "CcBySa": _creative_commons_pattern(" sa", " share ?alike"),
    "CcByNd": _creative_commons_pattern(" nd", " no ?derivatives"),
    "CcByNc": _creative_commons_pattern(" nc", " non ?commercial"),
    "CcByNcSa": _creative_commons_pattern(" nc sa", " non ?commercial share ?alike"),
    "CcByNcNd": _creative_commons_pattern(" nc nd", " non ?commercial no ?derivatives"),
    "Cc0": _grant_pattern("cc0"),
    "Unlicense": r"\bfree and unencumbered software released into the public domain\b",
    "NoWarranty": r"\bwithout (?:any )?warrant(?:y|ies)\b|\bas is and any express or implied\b",
}

_GNU_SENTENCE_IDS = {
    "GPL-2.0": "Gpl2",
    "GPL-3.0": "Gpl3",
    "LGPL-2.1": "Lgpl21",
    "LGPL-3.0": "Lgpl3",
    "AGPL-3.0": "Agpl3",
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Pairs of an SPDX ID and the consecutive sentence IDs it requires. A rule consumes the IDs it
# matches, so a longer rule must come before any rule that it extends.
LICENSE_RULES = (
    ("BSD-3-Clause", "BsdGrant BsdSource BsdBinary BsdEndorse"),
    ("BSD-2-Clause", "BsdGrant BsdSource BsdBinary"),
    ("BSD-3-Clause", "Bsd3Name"),
    ("BSD-2-Clause", "Bsd2Name"),
    ("MIT", "MitGrant MitNotice"),
    ("MIT-0", "MitGrant NoWarranty"),
    ("MIT", "MitName"),
    ("ISC", "IscGrant"),
    ("Apache-2.0", "Apache2"),
    ("MPL-2.0", "Mpl2"),
    *(
        (f"{name}-or-later", f"{sentence_id} OrLater")
        for name, sentence_id in _GNU_SENTENCE_IDS.items()
    ),
    *((f"{name}-only", sentence_id) for name, sentence_id in _GNU_SENTENCE_IDS.items()),
    ("CC-BY-4.0", "CcBy"),
    ("CC-BY-SA-4.0", "CcBySa"),
    ("CC-BY-ND-4.0", "CcByNd"),
    ("CC-BY-NC-4.0", "CcByNc"),
    ("CC-BY-NC-SA-4.0", "CcByNcSa"),
    ("CC-BY-NC-ND-4.0", "CcByNcNd"),
    ("CC0-1.0", "Cc0"),
    ("Unlicense", "Unlicense"),
    (ALL_RIGHTS_RESERVED, "AllRights"),
)

# IDs recognised in an SPDX tag: those in the rules, plus some licences that have no sentence rule.
KNOWN_SPDX_IDS = (
    *dict.fromkeys(name for name, _ in LICENSE_RULES if name != ALL_RIGHTS_RESERVED),
    *"0BSD Artistic-2.0 BSL-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 MPL-1.1 OFL-1.1 Zlib".split(),
)


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    return reduce(
        lambda acc, replacement: regexp_replace(acc, *replacement), replacements, text
    )


def _classify_spdx_tag(tag: Column) -> Column:
    """Map each licence in an SPDX expression to ``Tag:<SPDX ID>``, or to ``?`` if it is unknown."""
    aliases = {name.lower(): name for name in KNOWN_SPDX_IDS}
    for name in _GNU_SENTENCE_IDS:
        aliases |= {
            name.lower(): f"{name}-only",
            f"{name.lower()}+": f"{name}-or-later",
        }
    lookup = str_to_map(
        lit(",".join(f"{alias}:Tag:{name}" for alias, name in aliases.items()))
    )
    tokens = regexp_extract_all(
        lower(substring_index(tag, ":", -1)), lit(r"[^\s()]+"), 0
    )
    names = F.filter(tokens, lambda token: ~token.isin("and", "or", "with"))
    return array_join(transform(names, lambda name: lookup[name]), " ", UNKNOWN)


def _classify_sentence(sentence: Column) -> Column:
    def match_patterns(normalized: Column) -> Column:
        rules = [
            *_GRANT_MARKER_RULES,
            *((pattern, f"<{name}>") for name, pattern in SENTENCE_PATTERNS.items()),
        ]
        matched_ids = array_join(
            regexp_extract_all(_apply_replacements(normalized, rules), lit("<(.+?)>")),
            " ",
        )
        fallback = when(normalized.rlike(_LICENSING_TERMS), UNKNOWN).otherwise(ORDINARY)
        return bind_once(
            matched_ids, lambda ids: when(ids != "", ids).otherwise(fallback)
        )

    normalized = _apply_replacements(
        concat(lower(sentence), lit(" ")), _NORMALIZATION_RULES
    )
    return (
        when(~sentence.rlike(_LICENSE_KEYWORDS), ORDINARY)
        .when(
            sentence.rlike(rf"\A{_SPDX_TAG}{_SPDX_EXPRESSION}"),
            _classify_spdx_tag(sentence),
        )
        .otherwise(bind_once(normalized, match_patterns))
    )


def extract_sentence_ids(text: Column) -> Column:
    """Return the IDs of a text's licence sentences, in order and separated by spaces.

    ``-`` represents a run of ordinary sentences between them, and ``?`` a sentence that mentions
    licensing but matches no known pattern. Sentences may span lines and contain comment markers.
    An SPDX tag is treated as a separate sentence.
    """
    delimited = regexp_replace(text, _SPDX_TAG + _SPDX_EXPRESSION, ". $0. ")
    # Drop fragments such as list numbers and single initials, which are not real sentences.
    sentences = F.filter(
        split(delimited, _SENTENCE_END), lambda part: part.rlike(r"\p{L}{2}")
    )
    joined = array_join(transform(sentences, _classify_sentence), " ")
    collapsed = btrim(regexp_replace(joined, r"(?<!\S)-[ -]*", "- "), lit(" -"))
    return when(null_to_empty(text).rlike(_LICENSE_KEYWORDS), collapsed).otherwise("")


def match_rules(
    ids: Column, rules: Sequence[tuple[str, str]] = LICENSE_RULES
) -> Column:
    """Return the distinct licences matched by a sentence ID sequence, in order of appearance.

    Many open licences begin with "All rights reserved", so it is reported only if nothing else matches.
    """

    def apply_rule(sequence: Column, rule: tuple[str, str]) -> Column:
        return regexp_replace(sequence, rf"(?<!\S){rule[1]}(?!\S)", f"<{rule[0]}>")

    def drop_redundant_all_rights(names: Column) -> Column:
        return when(
            size(names) > 1, array_remove(names, ALL_RIGHTS_RESERVED)
        ).otherwise(names)

    tagged = regexp_replace(ids, r"Tag:(\S+)", "<$1>")
    matches = regexp_extract_all(reduce(apply_rule, rules, tagged), lit("<([^>]+)>"), 1)
    return bind_once(array_distinct(matches), drop_redundant_all_rights)


def scan_licenses(text: Column) -> Column:
    """Scan the full text and return a struct of ``licenses``, ``sentence_ids`` and ``n_unknown``.

    ``n_unknown`` counts unrecognised licensing sentences. Null or empty text, or text without
    notices, yields no licences and an empty sequence. Repeated notices are deduplicated. The result
    depends on no other row or column, and requires no shuffle.
    """

    def build_result(ids: Column) -> Column:
        return struct(
            when(ids == "", array()).otherwise(match_rules(ids)).alias("licenses"),
            ids.alias("sentence_ids"),
            regexp_count(ids, lit(r"\?")).alias("n_unknown"),
        )

    return bind_once(extract_sentence_ids(text), build_result)
