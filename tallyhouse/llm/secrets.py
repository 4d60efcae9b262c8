"""Detect and redact credentials in text.

Three regex patterns match the common formats. Other strings are reported if they appear in a
sensitive context and have high novelty, a compression-based entropy estimate: Zstandard, given a
dictionary of identifier words and the surrounding code, still needs most of a byte per character.
Identifiers and placeholders consist of known words and compress well; random keys do not.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length

from tallyhouse.llm.frames import with_pushdown_barrier, sanitize_text

PATTERN_KINDS = ("assign", "access", "hex")
NOVEL = "novel"
PLACEHOLDER = "[SECRET]"

# Common words in identifiers, settings and placeholders.
IDENTIFIER_WORDS = """
    access account admin algorithm application authentication authorization bucket cache callback
    certificate change client config configuration connection content context create credential
    current database default development dummy enabled encrypted endpoint environment example
    expiration factory field file format from generate goes handler header here identifier insert
    instance internal length local manager message method name number options parameter password
    path placeholder primary private process production profile property provider public refresh
    replace request required resource response sample secret security server service session
    settings signature storage store string system test timeout token type update user username
    validate value variable version your
""".split()

_ASSIGNED_SECRET = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 12
_STANDALONE_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}

# Cues that mark a context as sensitive: these keywords, well-known token prefixes, and the
# username in a URL.
_CUE_WORDS = (
    "apikey|auth|authorization|bearer|cookie|credential|key|pass|passphrase|passwd|password|pwd"
    "|secret|session|signature|token"
)
_TOKEN_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk[-_]|AIza|eyJ"
_URL_USER = r"://[^\s:/@]{1,64}:"
_CUE = re.compile(
    rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:{_CUE_WORDS})s?(?![a-z])(?!(?<=[A-Z])[A-Z])"
    rf"|(?<![\w-])(?={_TOKEN_PREFIXES})|{_URL_USER}(?=[^\s/@]{{1,256}}@)"
)
# The lookbehind keeps the letter of an escaped line break or tab out of the following string.
_CANDIDATE = re.compile(
    r"[A-Za-z0-9+/_-](?<!\\[nrt])[A-Za-z0-9+/_.~!#$%^&*-]{14,}[A-Za-z0-9+/_-]={0,2}"
)
# A candidate starts on the same line as its cue, at most this many characters after it.
_MAX_CUE_DISTANCE = 24
# It may also start the next line, if the cue's line ends with an incomplete assignment.
_LINE_CONTINUATION = re.compile(r"""["']?[ \t]*+[:=(][ \t(\\|>-]*+\r?\n[ \t]*+["']?""")
# A value assigned to a cue, or following a URL's username, may be as short as `_MIN_VALUE_LENGTH`.
# Function calls, subscripts and variable-like names are treated as code.
_ASSIGNMENT = re.compile(
    r"""["']?\]?[ \t]*+(?:(?:=>|:=|[:=])[ \t]*+["']?|\(["'])(?:Bearer |Basic )?"""
)
_SHORT_VALUE = re.compile(
    rf"(?>[A-Za-z0-9+/_.~!#$%^&*-]{{{_MIN_VALUE_LENGTH},}}(?<!\.)={{0,2}})(?![(\[])"
)
# A quoted value extends to the closing quote and may contain any symbols. Templates are excluded.
_QUOTED_VALUE = re.compile(
    rf"""(?<=(["']))(?!\$?\{{|%\(|<)(?:\\.|(?!\1)[^\\\r\n]){{{_MIN_VALUE_LENGTH},}}+(?=\1)"""
)
_VARIABLE = re.compile(r"[a-z]*+(?:[_.]++(?:[a-z]{2,}+|\d++))++")
# A private key body is a single candidate, even when split across string literals in code.
_BASE64 = "[A-Za-z0-9+/=]"
_LINE_JOINT = r"""(?: \+\s|\\[nr]|[\s"',])*+"""
_PRIVATE_KEY_BODY = re.compile(
    rf"BEGIN [A-Z ]{{0,16}}PRIVATE KEY(?: BLOCK)?-----(?:\s++[\w-]++: .*+)*+{_LINE_JOINT}"
    rf"((?:{_LINE_JOINT}{_BASE64}{{16,}}+)++"
    rf"(?:(?:{_LINE_JOINT}{_BASE64}++){{1,2}}(?={_LINE_JOINT}-----END))?)"
)
# No identifier adds this many compressed bytes, so such a string is novel even if it is repetitive.
_NOVEL_BYTES = 64
# Below this length, a few bytes saved by chance matches with the context can mask a random string,
# so strings that do not look like words are also scored without context.
_SHORT_CHARS = 16
_WORDS = re.compile(
    r"(?:[_./-]|[A-Z]?[a-z]{3,}+|[A-Z]{3,}+(?![a-z])|\d++(?![A-Za-z]))++"
)
_CONTEXT_CHARS = 512
_WORD_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])|[_.-]")

# Matches every text that has a finding, so Arrow can prefilter batches in native code.
_PREFILTER_PATTERN = "|".join(
    [
        f"(?i:{_CUE_WORDS})",
        _TOKEN_PREFIXES,
        _URL_USER,
        *(p.pattern for p in _STANDALONE_PATTERNS.values()),
    ]
)


class Finding(NamedTuple):
    """A detected span, in code point offsets. The secret itself spans `value_start` to `end`.

    `novelty` is only set for novel findings. A hex string is only `sensitive` if it follows a cue,
    since most are numbers, checksums or commit hashes.
    """

    kind: str
    start: int
    end: int
    value_start: int
    novelty: float | None = None
    sensitive: bool = True


class SecretScanner:
    """Scans individual texts for secrets. `min_novelty` is in compressed bytes per character."""

    def __init__(self, identifiers: Sequence[str] = (), min_novelty: float = 0.72):
        words = [*IDENTIFIER_WORDS, *identifiers]
        naming_styles = [
            "".join(map(str.title, words)),
            "_".join(words),
            " ".join(words).lower(),
        ]
        dictionary = zstandard.ZstdCompressionDict(
            "\n".join(naming_styles).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(level=15, dict_data=dictionary)
        self._min_novelty = min_novelty

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the bytes per character that a span adds to the compressed size of its context.

        The span is also scored as lowercase words, so naming style does not inflate the result.
        Other occurrences are removed from the context, so a repeated secret is still detected.
        """
        value = text[start:end]
        before = text[max(0, start - _CONTEXT_CHARS) : start].replace(value, "")
        after = text[end : end + _CONTEXT_CHARS].replace(value, "")
        baseline_size, *sizes_with_value = (
            len(self._compressor.compress((after + before + suffix).encode()))
            for suffix in ("", value, _WORD_BOUNDARY.sub(" ", value).lower())
        )
        return max(0, min(sizes_with_value) - baseline_size) / len(value)

    def scan(self, text: str) -> list[Finding]:
        """Return findings sorted by start offset, with ties in `PATTERN_KINDS` order, then novel."""
        sensitive_mask, value_starts = _find_cue_contexts(text)
        findings = [
            Finding("assign", *match.span(), match.start(2))
            for match in _ASSIGNED_SECRET.finditer(text)
            if len(match[2]) >= _MIN_VALUE_LENGTH
        ]
        assigned_starts = {finding.value_start for finding in findings}
        for kind, pattern in _STANDALONE_PATTERNS.items():
            for start, end in map(re.Match.span, pattern.finditer(text)):
                is_sensitive = kind != "hex" or bool(sensitive_mask[start])
                findings.append(
                    Finding(kind, start, end, start, sensitive=is_sensitive)
                )

        covered = np.zeros(len(text), bool)
        for finding in findings:
            covered[finding.start : finding.end] |= finding.sensitive
        for start, end, confirmed in _find_candidate_spans(
            text, sensitive_mask, value_starts, assigned_starts
        ):
            if not covered[start:end].all():
                novelty = self.novelty(text, start, end)
                if end - start < _SHORT_CHARS and not _WORDS.fullmatch(
                    text, start, end
                ):
                    novelty = max(
                        novelty, self.novelty(text[start:end], 0, end - start)
                    )
                if confirmed or novelty >= min(
                    self._min_novelty, _NOVEL_BYTES / (end - start)
                ):
                    covered[start:end] = True
                    findings.append(Finding(NOVEL, start, end, start, novelty))
        return sorted(findings, key=lambda finding: finding.start)

    def scan_batch(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Finding]]]:
        """Yield (row index, text, findings) for each text with at least one finding."""
        prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        for row_idx in pc.indices_nonzero(prefilter_mask).to_pylist():
            text = texts[row_idx].as_py()
            if findings := self.scan(text):
                yield row_idx, text, findings


def _find_cue_contexts(text: str) -> tuple[np.ndarray, list[int]]:
    """Return a mask of positions just after a cue, and the offsets of values assigned to cues."""
    sensitive_mask = np.zeros(len(text) + 1, bool)
    value_starts = []
    for cue in _CUE.finditer(text):
        rest_of_line = text[cue.end() : cue.end() + _MAX_CUE_DISTANCE].partition("\n")[
            0
        ]
        sensitive_mask[cue.end() : cue.end() + len(rest_of_line) + 1] = True
        if continuation := _LINE_CONTINUATION.match(text, cue.end()):
            sensitive_mask[continuation.end()] = True
        if cue[0].startswith("://"):
            value_starts.append(cue.end())
        elif assignment := continuation or _ASSIGNMENT.match(text, cue.end()):
            value_starts.append(assignment.end())
    return sensitive_mask, value_starts


def _find_candidate_spans(
    text: str,
    sensitive_mask: np.ndarray,
    value_starts: list[int],
    assigned_starts: set[int],
) -> Iterator[tuple[int, int, bool]]:
    """Yield the spans of private keys, quoted values, long strings after a cue, and short values.

    Each is (start, end, confirmed). Only quoted values that start at one of `assigned_starts`, the
    offsets matched by the assignment pattern, are confirmed secrets.
    """
    yield from ((*key.span(1), False) for key in _PRIVATE_KEY_BODY.finditer(text))
    for start in sorted({*value_starts, *assigned_starts}):
        if value := _QUOTED_VALUE.match(text, start):
            if start in assigned_starts or not (
                " " in value[0] or _VARIABLE.fullmatch(value[0])
            ):
                yield *value.span(), start in assigned_starts
    for match in _CANDIDATE.finditer(text) if sensitive_mask.any() else ():
        if sensitive_mask[match.start()]:
            yield *match.span(), False
    for start in value_starts:
        if (value := _SHORT_VALUE.match(text, start)) and not _VARIABLE.fullmatch(
            value[0]
        ):
            long_match = _CANDIDATE.search(text, *value.span())
            if not (long_match and sensitive_mask[long_match.start()]):
                yield *value.span(), False


def _redact_findings(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((f.value_start, f.end) for f in findings if f.sensitive):
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_secrets(
    docs: DataFrame, identifiers: Sequence[str] = (), **options: float
) -> DataFrame:
    """Add a `secrets` column with the array of `Finding`s in each row's full text.

    The array is empty for null or clean text, and any existing `secrets` column is overwritten.
    Findings of different kinds may overlap. `identifiers` adds codebase-specific words to the
    compression dictionary, and `options` are passed to `SecretScanner`.

    Duplicate rows are preserved, and empty input returns no rows. Scanning a very long text uses
    several times its size in memory.
    """

    @arrow_udf(
        "array<struct<kind: string, start: long, end: long, value_start: long, novelty: double,"
        " sensitive: boolean>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        findings_by_row = [[]] * len(texts)
        for row_idx, _, findings in SecretScanner(identifiers, **options).scan_batch(
            texts
        ):
            findings_by_row[row_idx] = findings
        field_types = [
            pa.string(),
            pa.int64(),
            pa.int64(),
            pa.int64(),
            pa.float64(),
            pa.bool_(),
        ]
        return pa.array(
            findings_by_row, pa.list_(pa.struct(zip(Finding._fields, field_types)))
        )

    return docs.withColumn("secrets", scan(sanitize_text("text")))


def redact_secrets(
    docs: DataFrame, identifiers: Sequence[str] = (), **options: float
) -> DataFrame:
    """Replace each secret in `text` with `PLACEHOLDER`, and update `n_chars` if present.

    Rows without secrets, including those with null text, are unchanged. Findings that are not
    `sensitive` are not redacted.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row_idx, text, findings in SecretScanner(identifiers, **options).scan_batch(
            texts
        ):
            if any(finding.sensitive for finding in findings):
                redacted_texts[row_idx] = _redact_findings(text, findings)
        return pa.array(redacted_texts, pa.string())

    scanned_df, redacted_col = with_pushdown_barrier(
        docs, redact(sanitize_text("text"))
    )
    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length(redacted_col), "n_chars")
    return scanned_df.withColumns(updates).drop(redacted_col)
