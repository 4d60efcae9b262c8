"""Sentence-based licence detection using only built-in Spark functions.

Text is split into sentences, and each is normalised and replaced by the labels of the known licence
sentences it matches. Ordered rules over the label sequence then identify the licences. This
distinguishes BSD variants by the clauses that follow the grant, and avoids treating a mere mention
of a licence as a grant. Long licences are matched by a few anchor sentences spanning their text.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tallyhouse.llm.frames import with_pushdown_barrier, sanitize_text

# Labels for an unrecognised grant or restriction, and for a run of ordinary text.
UNKNOWN, PROSE = "UNKNOWN", "PROSE"

_GRANT_VERB = (
    "(?:licensed|released|distributed|available|published|provided|covered|governed)"
)
# Words allowed between "under" and a licence name in a notice.
_LICENSE_WORDS = """
    the a an this either both and or of at your option choice terms conditions following same
    license licenses version versions any later only open source free software standard permissive
    new modified revised simplified clause style gnu general lesser library affero public gpl lgpl
    agpl mit expat isc bsd apache mozilla mpl eclipse epl artistic zlib unlicense creative commons
    attribution zero cc0 cc by nc sa nd international
""".split()
_LICENSE_WORD = rf"(?:{'|'.join(_LICENSE_WORDS)}|(?:[al]?gpl)?v?\d+)"
_GRANT_PREFIX = (
    rf"(?:{_GRANT_VERB} (?:\w+ ){{0,3}}under|(?:covered|governed) by|(?:modify it|but) under"
    r"|licenses this file to you under|subject to the terms of|license identifier|^ license)"
)
_GRANT_PHRASE = rf"{_GRANT_PREFIX}(?: {_LICENSE_WORD}){{0,24}}"
# Matches a negated notice through its last licence name. The rest of the sentence is still checked.
_NEGATION = (
    r"(?<= )(?:not|never|no longer|neither|nor|cannot|\w+n t|formerly|previously)"
    r"(?: (?:be|been|being|yet|ever|currently|actually|necessarily)){0,3}"
    rf"(?: (?:{_GRANT_VERB}|placed|dedicated|subject) (?:under|by|in|into|to)"
    rf"(?: {_LICENSE_WORD}){{0,24}}|(?: {_LICENSE_WORD}){{1,6}} licensed) "
)
_UNKNOWN_TERMS = rf" licensed under | {_GRANT_PREFIX}(?: \w+){{0,9}} license | license identifier | hereby grant"
_VERSION = "(?: [a-z]+){0,9} ?v?"
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w*)"
_GPL = "(?:gnu general public license|(?<!lesser |library |affero )gpl)"
_LGPL = "(?:(?:lesser|library) (?:general public license|gpl)|lgpl)"
_AGPL = "(?:affero (?:general public license|gpl)|agpl)"
_APACHE_2 = "apache (?:software )?(?:license )?(?:version |v ?)?2"
_MPL = "(?:mozilla public license|mpl)"
_EPL = "(?:eclipse public license|epl)"
_FORBIDDEN = r"(?:is|are) (?:\w+ly )?(?:prohibited|forbidden|not permitted|not allowed)"


def _notice_pattern(name: str) -> str:
    """Build a regex for notices such as "licensed under `name`" or "is `name` licensed"."""
    return rf"{_GRANT_PHRASE} (?:{name})|(?:is|are) (?:{_LICENSE_WORD} ){{0,6}}(?:{name})(?: 0)? licensed"


# Patterns for licence text and notices in normalised form: lowercase, with each run of
# non-alphanumeric characters collapsed to one space. They match whole words anywhere in a sentence.
SENTENCE_PATTERNS = {
    "COPYRIGHT": r"copyright (?:c|\d{4})",
    "RESERVED": "all rights reserved",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_KEEP": "copyright notice and this permission notice shall be included in all copies",
    "ISC_GRANT": "distribute this software for any purpose with or without fee is hereby granted",
    "ISC_KEEP": "copyright notice and this permission notice appear in all copies",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain",
    "BSD_BINARY": "redistributions in binary form must reproduce",
    "BSD_ADVERTISE": "all advertising materials mentioning features",
    "BSD_ENDORSE": "used to endorse or promote products derived from this software",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "UNLICENSE": "free and unencumbered software released into the public domain",
    "DEDICATED": r"(?:released|placed|dedicated) (?:\w+ ){0,2}(?:in|into|to) the public domain",
    "AS_IS": r"provided (?:\w+ ){0,8}as is|on an as is basis|without any warranty",
    "NO_LIABILITY": r"in no event (?:\w+ ){1,12}liable",
    "APACHE_WORK": "work shall mean the work of authorship whether in source or object form",
    "APACHE_GRANT": "worldwide non exclusive no charge royalty free irrevocable copyright license",
    "APACHE_PATENT": "royalty free irrevocable except as stated in this section patent license",
    "APACHE_SUPPORT": "offer and charge a fee for acceptance of support warranty indemnity",
    "MPL_2_TITLE": "^ mozilla public license version 2 0",
    "MPL_GRANT": "each contributor hereby grants you a world wide royalty free non exclusive",
    "MPL_EXHIBIT": "the notice described in exhibit b of this license must be attached",
    "AGPL_3_TITLE": "gnu affero general public license version 3 19 november 2007",
    "LGPL_2_TITLE": "gnu library general public license version 2 june 1991",
    "LGPL_21_TITLE": "gnu lesser general public license version 2 1 february 1999",
    "LGPL_3_TITLE": "gnu lesser general public license version 3 29 june 2007",
    "GPL_2_TITLE": "gnu general public license version 2 june 1991",
    "GPL_3_TITLE": "gnu general public license version 3 29 june 2007",
    "GNU_VERBATIM": "permitted to copy and distribute verbatim copies of this license document",
    "GNU_REVISED": "the free software foundation may publish revised and or new versions",
    "GNU_APPENDIX": "it is safest to attach them to the start of each source file",
    "CC0_FALLBACK": "affirmer hereby grants to each affected person",
    "MIT": _notice_pattern("mit(?! press | media | professor)"),
    "ISC": _notice_pattern("isc"),
    "APACHE_2": _notice_pattern(_APACHE_2),
    "APACHE": _notice_pattern(f"(?!{_APACHE_2})apache(?= software | license| $)"),
    "BSD_2": _notice_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD_3": _notice_pattern("bsd 3 clause|3 clause bsd|new bsd"),
    "BSD": _notice_pattern("(?<![23] clause |simplified |new )bsd(?! [23] clause)"),
    "MPL_2": _notice_pattern(f"{_MPL} (?:version |v ?)?2"),
    "MPL": _notice_pattern(f"{_MPL}(?! (?:version |v ?)?2 )"),
    "EPL_2": _notice_pattern(f"{_EPL} (?:version |v ?)?2"),
    "EPL": _notice_pattern(f"{_EPL}(?! (?:version |v ?)?2 )"),
    "AGPL_3": _notice_pattern(f"{_AGPL}{_VERSION}3"),
    "LGPL_2": _notice_pattern(f"{_LGPL}{_VERSION}2(?! 1 )"),
    "LGPL_21": _notice_pattern(f"{_LGPL}{_VERSION}2 1"),
    "LGPL_3": _notice_pattern(f"{_LGPL}{_VERSION}3"),
    "GPL_2": _notice_pattern(f"{_GPL}{_VERSION}2"),
    "GPL_3": _notice_pattern(f"{_GPL}{_VERSION}3"),
    "OR_LATER": r"^(?=.*(?:licen|gpl)).* (?:v?\d or later|any later version)",
    "AGPL": _notice_pattern(f"{_AGPL}(?!{_VERSION}3 )"),
    "LGPL": _notice_pattern(f"{_LGPL}(?!{_VERSION}[23] )"),
    "GPL": _notice_pattern(f"{_GPL}(?!{_VERSION}[23] )"),
    "PROPRIETARY": _notice_pattern("proprietary|commercial license"),
    "CC0": _notice_pattern("cc0|creative commons zero"),
    # Attribution lines name the licence without a grant verb.
    "CC_BY": rf"{_notice_pattern(_CC_BY)}|{_CC_BY} (?:{_NC}|{_SA}|{_ND}|\d \d)",
    "NC": f"{_CC_BY} {_NC}",
    "SA": f"{_CC_BY} (?:{_NC} )?{_SA}",
    "ND": f"{_CC_BY} (?:{_NC} )?{_ND}",
    "CC_3": rf"{_CC_BY} (?:\w+ ){{0,4}}3 0",
    "CC_4": rf"{_CC_BY} (?:\w+ ){{0,4}}4 0",
    "CONFIDENTIAL": "proprietary and confidential|confidential and proprietary",
    "NO_COMMERCE": (
        rf"commercial (?:use|usage|purposes?) (?:\w+ ){{0,4}}{_FORBIDDEN}|no commercial use"
        r"|not (?:\w+ ){0,4}for (?:any )?commercial (?:use|purposes?)"
        r"|non ?commercial (?:\w+ ){0,2}(?:use|purposes?) only"
    ),
    "NO_COPIES": (
        rf"(?:copying|redistribution|reproduction) (?:\w+ ){{0,9}}{_FORBIDDEN}"
        "|(?:may|must) not be (?:copied|redistributed|reproduced)"
    ),
}

# Matches every sentence that can get a licence label, so one regex search filters out prose.
# Notice patterns are represented by the words they have in common.
_CLAUSES = [
    pattern
    for pattern in SENTENCE_PATTERNS.values()
    if not pattern.startswith(_GRANT_PHRASE)
]
_PREFILTER_PATTERN = rf"(?<!\w)(?:{'|'.join([_GRANT_PREFIX, 'licensed', _CC_BY, *_CLAUSES])}) | hereby grant"

# Labels allowed between the anchor sentences of a long licence. Other licences are not allowed.
GENERAL_CLAUSES = (PROSE, UNKNOWN, "COPYRIGHT", "AS_IS", "NO_LIABILITY", "OR_LATER")
# The GNU licences also reference each other.
GAP_CLAUSES = {
    "...": GENERAL_CLAUSES,
    "...GNU": (*GENERAL_CLAUSES, "GPL", "LGPL", "AGPL"),
}

# Ordered from least to most restrictive.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class Rule(NamedTuple):
    """A licence matching rule. `sentences` lists the required sentence labels in order.

    A `?` suffix makes a label optional, and a `GAP_CLAUSES` key matches zero or more of its labels.
    """

    license: str
    category: str
    sentences: str


def _gnu_rules(name: str, category: str, notice: str) -> list[Rule]:
    """Build rules for a GNU licence. A full-text match consumes the appendix's sample notice."""
    text = f"{notice}_TITLE ... GNU_VERBATIM ...GNU GNU_REVISED"
    return [
        Rule(name, category, f"{text} ... GNU_APPENDIX ... {notice}"),
        Rule(name, category, text),
        Rule(f"{name}-or-later", category, f"{notice} OR_LATER"),
        Rule(name, category, notice),
    ]


def _creative_commons_rules(category: str, *terms: str) -> list[Rule]:
    name = "-".join(["CC-BY", *terms])
    sentences = " ".join(["CC_BY", *terms])
    versioned_rules = [
        Rule(f"{name}-{n}.0", category, f"{sentences} CC_{n}") for n in (3, 4)
    ]
    return [*versioned_rules, Rule(name, category, sentences)]


_BSD = "RESERVED? BSD_GRANT BSD_SOURCE BSD_BINARY"
_APACHE = "APACHE_WORK ... APACHE_GRANT ... APACHE_PATENT ... APACHE_SUPPORT"

# Each rule consumes the labels it matches, so the longer forms of a licence must come first.
RULES = (
    Rule("BSD-4-Clause", "permissive", f"{_BSD} BSD_ADVERTISE BSD_ENDORSE"),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} BSD_ENDORSE"),
    Rule("BSD-2-Clause", "permissive", _BSD),
    Rule("MIT", "permissive", "RESERVED? MIT_GRANT MIT_KEEP"),
    Rule("MIT-0", "permissive", "RESERVED? MIT_GRANT AS_IS"),
    Rule("ISC", "permissive", "RESERVED? ISC_GRANT ISC_KEEP"),
    Rule("0BSD", "permissive", "RESERVED? ISC_GRANT AS_IS"),
    Rule("Zlib", "permissive", "RESERVED? AS_IS NO_LIABILITY ZLIB_GRANT ZLIB_ORIGIN"),
    Rule("Unlicense", "public_domain", "UNLICENSE DEDICATED"),
    Rule("Apache-2.0", "permissive", _APACHE),
    Rule("MPL-2.0", "weak_copyleft", "MPL_2_TITLE ... MPL_GRANT ... MPL_EXHIBIT"),
    Rule("CC0-1.0", "public_domain", "CC0 ... CC0_FALLBACK"),
    Rule("CC0-1.0", "public_domain", "DEDICATED? CC0"),
    Rule("Public-Domain", "public_domain", "DEDICATED"),
    Rule("MIT", "permissive", "MIT"),
    Rule("ISC", "permissive", "ISC"),
    Rule("Apache-2.0", "permissive", "APACHE_2"),
    Rule("BSD-2-Clause", "permissive", "BSD_2"),
    Rule("BSD-3-Clause", "permissive", "BSD_3"),
    Rule("MPL-2.0", "weak_copyleft", "MPL_2"),
    Rule("EPL-2.0", "weak_copyleft", "EPL_2"),
    *_gnu_rules("AGPL-3.0", "copyleft", "AGPL_3"),
    *_gnu_rules("LGPL-2.0", "weak_copyleft", "LGPL_2"),
    *_gnu_rules("LGPL-2.1", "weak_copyleft", "LGPL_21"),
    *_gnu_rules("LGPL-3.0", "weak_copyleft", "LGPL_3"),
    *_gnu_rules("GPL-2.0", "copyleft", "GPL_2"),
    *_gnu_rules("GPL-3.0", "copyleft", "GPL_3"),
    *(Rule(name, "permissive", name.upper()) for name in ("Apache", "BSD")),
    *(Rule(name, "weak_copyleft", name) for name in ("MPL", "EPL", "LGPL")),
    *(Rule(name, "copyleft", name) for name in ("GPL", "AGPL")),
    *_creative_commons_rules("restricted", "NC", "SA"),
    *_creative_commons_rules("restricted", "NC", "ND"),
    *_creative_commons_rules("restricted", "NC"),
    *_creative_commons_rules("restricted", "ND"),
    *_creative_commons_rules("copyleft", "SA"),
    *_creative_commons_rules("permissive"),
    Rule("Non-Commercial", "restricted", "NO_COMMERCE"),
    Rule("No-Redistribution", "proprietary", "NO_COPIES"),
    *(
        Rule("Proprietary", "proprietary", name)
        for name in ("PROPRIETARY", "CONFIDENTIAL")
    ),
    Rule("All-Rights-Reserved", "proprietary", "RESERVED"),
    *(
        Rule("Unknown", "unknown", name)
        for name in SENTENCE_PATTERNS
        if name.endswith("_GRANT")
    ),
    *(
        Rule("Unknown", "unknown", name)
        for name in (UNKNOWN, "APACHE_PATENT", "CC0_FALLBACK")
    ),
)

# "All rights reserved" is boilerplate in the copyright lines directly above a known licence, so it
# is ignored there.
_RESERVED = "<All-Rights-Reserved>"
_COPYRIGHT_LINES = f"(?<!COPYRIGHT|{_RESERVED}) COPYRIGHT(?: COPYRIGHT| {_RESERVED})*+(?= <(?!Unknown|Non-))"

# A sentence ends at a full stop (except in a known abbreviation), at a line with no words, or
# before a line that starts with a licence field.
_SENTENCE_END = (
    r"\.(?<!\bv\.|\bver\.|\binc\.|\bltd\.)\s"
    r'|\n[\t\r #*/;-]*+(?:\n|(?="?licen[cs]e"? ?[:=]))'
)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = regexp_replace(
        concat(lit(" "), sentence, lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    return replace(cleaned, lit("licence"), lit("license"))


def _classify_sentence(sentence: Column) -> Column:
    """Return a normalised sentence's labels, or null for a short fragment such as a list number."""
    prose_label = when(length(sentence) > 5, PROSE)

    def match_labels(text: Column) -> Column:
        matches = [
            when(text.rlike(rf"(?<!\w)(?:{pattern}) "), name)
            for name, pattern in SENTENCE_PATTERNS.items()
        ]
        fallback = when(text.rlike(_UNKNOWN_TERMS), UNKNOWN).otherwise(prose_label)
        labels = concat_ws(" ", *matches)
        return _bind_once(
            labels, lambda value: when(value != "", value).otherwise(fallback)
        )

    sentence_labels = _bind_once(regexp_replace(sentence, _NEGATION, ""), match_labels)
    return when(sentence.rlike(_PREFILTER_PATTERN), sentence_labels).otherwise(
        prose_label
    )


def sentence_sequence(text: Column | str) -> Column:
    """Return the text's space-separated sentence labels, with leading and trailing prose removed."""
    sentences = transform(
        split(lower(sanitize_text(text)), _SENTENCE_END), _normalise_sentence
    )
    sequence = array_join(transform(sentences, _classify_sentence), " ")
    collapsed = regexp_replace(sequence, f"{PROSE} (?={PROSE})", "")
    return regexp_replace(collapsed, f"^{PROSE} ?| {PROSE}$", "")


def _rule_step_pattern(name: str) -> str:
    if name in GAP_CLAUSES:
        return f"(?: (?:{'|'.join(GAP_CLAUSES[name])})(?= ))*+"
    return f"(?: {name.rstrip('?')}(?= )){'?' * name.endswith('?')}"


def apply_rules(sequence: Column) -> Column:
    """Return the distinct licences matched in a label sequence, in order of appearance."""
    tagged = concat(lit(" "), sequence, lit(" "))
    for rule in RULES:
        pattern = "".join(map(_rule_step_pattern, rule.sentences.split()))
        tagged = regexp_replace(tagged, pattern, f" <{rule.license}>")
    tagged = regexp_replace(tagged, _COPYRIGHT_LINES, "")
    licenses = array_distinct(regexp_extract_all(tagged, lit("<([^>]+)>")))
    return when(sequence != "", licenses).otherwise(array().cast("array<string>"))


def strictest_category(licenses: Column) -> Column:
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in RULES}
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    max_rank = array_max(transform(licenses, lambda name: rank_map[name]))
    return get(lit(list(CATEGORIES)), coalesce(max_rank, lit(0)))


def scan_licenses(docs_df: DataFrame) -> DataFrame:
    """Detect the licences in each row's full text, in a single pass with no shuffle.

    Adds or replaces three columns. `licenses` lists the matches, by SPDX identifier where one
    exists; a grant that matches no rule is "Unknown". `license_category` is the strictest of their
    `CATEGORIES`, and `license_sentences` is the label sequence the rules were applied to. Text that
    is null or has no licence terms gets no licences and the category "none". Modifications between
    the anchor sentences of a long licence are not detected.

    Duplicate rows are preserved, and empty input returns no rows. A very long text needs a few
    times its size in memory.
    """
    sequences_df, sequence = with_pushdown_barrier(docs_df, sentence_sequence("text"))
    licenses_df, licenses = with_pushdown_barrier(sequences_df, apply_rules(sequence))
    output_cols = {
        "licenses": licenses,
        "license_category": strictest_category(licenses),
        "license_sentences": sequence,
    }
    return licenses_df.withColumns(output_cols).drop(sequence, licenses)
