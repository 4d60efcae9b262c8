"""Test secret detection and redaction. All keys, tokens and passwords here are fake."""

import random
import re
import string
import textwrap
from base64 import b64encode
from hashlib import sha256

import pytest
import zstandard

from tallyhouse.llm.queries import secret_scan
from tallyhouse.llm.secrets import (
    IDENTIFIER_WORDS,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.helpers import assert_rows, stored_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

CODE = """
def open_ledger(self, branch_office, retry_limit=3):
    ledger = self.registry.lookup_ledger(branch_office)
    LINE
    return ledger.connect(retry_limit=retry_limit)
"""


def random_key(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def scan_secrets(text: str, scanner: SecretScanner | None = None) -> list[tuple]:
    return [
        (f.kind, text[f.start : f.end]) for f in (scanner or SecretScanner()).scan(text)
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 API_Key' : 'abcdefghijkl'", [("assign", "API_Key' : 'abcdefghijkl")]),
        ("password=abcdefghijk", []),
        ("token:secret: aaaaaaaaaaaa", []),
        ("to\u212aen=aaaaaaaaaaaa", []),
        (f"AKIA{'A' * 14} AKIA{'A' * 13}", [("access", f"AKIA{'A' * 14}")]),
        (f"g{'0a' * 8}G {'0' * 15}", [("hex", "0a" * 8)]),
        (f"secret={'f' * 16}", [("assign", f"secret={'f' * 16}"), ("hex", "f" * 16)]),
    ],
)
def test_pattern_boundary_cases(text, expected):
    assert scan_secrets(text) == expected


@pytest.mark.parametrize(
    "surroundings",
    ["LINE", CODE, f"{generate_text(1, 200)}\nLINE\n{generate_text(2, 200)}"],
)
@pytest.mark.parametrize(
    "line",
    [
        "Authorization: Bearer {}",
        "client.setSigningKey('{}')",
        "DB_PASS => {}",
        "see ghp_{} there",
        "url = 'db://admin:{}@host/name'",
        "password: >-\r\n    {}",
        'API_KEY = (\n    "{}"\n)',
    ],
)
def test_flags_random_strings_in_sensitive_context_as_novel(surroundings, line):
    scanner = SecretScanner()
    keys = [random_key(seed, 20 + seed) for seed in range(40)]
    for key in keys:
        findings = scan_secrets(surroundings.replace("LINE", line.format(key)), scanner)
        assert [kind for kind, span in findings if span.endswith(key)] == ["novel"]


@pytest.mark.parametrize("surroundings", ["LINE", CODE])
@pytest.mark.parametrize(
    "line",
    ["db://admin:{}@host", 'password = "{}"', "DB_PASS => {}", "secret:\n    {}"],
)
def test_detects_short_passwords_after_assignment_or_username(surroundings, line):
    # These are fake passwords, used only for testing.
    passwords = ["Xk9mQ2vL7pRt", "Xk9#mQ2$vL7pZ", "#k9mQ2vL7pR!"]
    for password in passwords + [random_key(seed, 12 + seed % 4) for seed in range(40)]:
        findings = scan_secrets(surroundings.replace("LINE", line.format(password)))
        assert len(findings) == 1 and findings[0][1].endswith(password)


@pytest.mark.parametrize(
    "line",
    [
        "db://admin:your_password@host",
        "key = branch_office",
        "key = zlib.adler32(branch_office)",
        "Authorization: Bearer YOUR_ACCESS_TOKEN_GOES_HERE",
        "signing_key = default_connection_settings",
        "auth(self.registry.lookup_ledger)",
        "key: ServiceAccountCredentialProvider",
        "key: " + "x" * 40,
        f"checksum {random_key(1)}",
        f"a monkey {random_key(1)} and the author {random_key(2)}",
        f"the key\n{random_key(1)}",
        f"key:\n\n{random_key(1)}",
        "signing_key = (\n    default_connection_settings\n)",
        f"-----BEGIN PRIVATE KEY-----\n{'X' * 64}\n{'X' * 64}\n-----END PRIVATE KEY-----",
        f"-----BEGIN PUBLIC KEY-----\n{random_key(1, 64)}\n-----END PUBLIC KEY-----",
    ],
)
def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(line):
    assert scan_secrets(CODE.replace("LINE", line)) == []


@pytest.mark.parametrize("joint", ["\n", "\r\n  ", "\\n", '\\n" +\n    "'])
@pytest.mark.parametrize("size, repeats", [(48, 1), (100, 1), (80, 3), (2400, 1)])
def test_reports_private_key_body_as_single_finding(joint, size, repeats):
    lines = textwrap.wrap(
        b64encode(random.Random(size).randbytes(size) * repeats).decode(), 64
    )
    pem_block = joint.join(
        ["-----BEGIN EC PRIVATE KEY-----", *lines, "-----END EC PRIVATE KEY-----"]
    )
    assert scan_secrets(CODE.replace("LINE", pem_block)) == [
        ("novel", joint.join(lines))
    ]


def test_detects_truncated_private_key_with_headers():
    body = f"{random_key(1, 64)}\n{random_key(2, 64)}"
    text = f"-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: 1\n\n{body}\nThe rest is lost."
    assert scan_secrets(text) == [("novel", body)]


def test_detects_every_occurrence_of_repeated_secret():
    assert (
        scan_secrets(f"Bearer {random_key(1)}\n" * 3) == [("novel", random_key(1))] * 3
    )


def test_custom_vocabulary_suppresses_false_positives():
    text = "key: Zyxquor_Vlupjank_Wombrifg"
    assert scan_secrets(text) and not scan_secrets(
        text, SecretScanner(["Zyxquor", "Vlupjank", "Wombrifg"])
    )


def test_redaction_replaces_secrets_and_preserves_other_text(spark):
    long_text = generate_text(1, 200_000)
    redactions = {
        f'é token = "{"0a" * 20}" é': 'é token = "[SECRET]" é',
        f"{long_text} Bearer {random_key(1)}": f"{long_text} Bearer [SECRET]",
        f"key {'1' * 16} and key {'1' * 16}": "key [SECRET] and key [SECRET]",
        'password = "Xk9mQ2vL7pRtab@r4TwZq81"': 'password = "[SECRET]"',
        'password = "Xk9@mQ2?vL7pZ(r4Tw", x = "y"': 'password = "[SECRET]", x = "y"',
        r"mysecret: 'aaaaaaaaaaaa b\'c'": "mysecret: '[SECRET]'",
    }
    non_secrets = [
        "3.14159265358979323846",
        f"commit {sha256().hexdigest()}",
        'key = "${Zq_Xv9_Wk}"',
    ]
    texts = [
        *redactions,
        *redactions,
        *EDGE_CASE_TEXTS,
        "The key is under the mat.",
        *non_secrets,
    ]
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    redacted_df = redact_secrets(docs)
    expected_df = documents(
        spark, [(None, redactions.get(text, text)) for text in texts]
    )
    assert redacted_df.dtypes == docs.dtypes
    assert_rows(redacted_df, with_clashing_columns(expected_df).collect())
    remaining_df = (
        find_secrets(redacted_df)
        .selectExpr("inline(secrets)")
        .select("kind", "sensitive")
    )
    assert_rows(remaining_df, [("hex", False)] * 2)
    assert find_secrets(docs.limit(0)).collect() == []


def test_commit_hashes_skip_novelty_scoring(monkeypatch):
    monkeypatch.delattr(SecretScanner, "novelty")
    log = "".join(
        f"commit {sha256(bytes(n)).hexdigest()[:40]}\n\n    Fix\n\n" for n in range(50)
    )
    assert [kind for kind, _ in scan_secrets(log)] == ["hex"] * 50


def test_secret_scan_novel_findings_match_compression_reference(spark, tmp_path):
    def compressed_size_delta(text: str, value: str) -> int:
        context = " ".join([*IDENTIFIER_WORDS, text.replace(value, "")])
        sizes = [
            len(zstandard.compress((context + suffix).encode(), 15))
            for suffix in ("", value)
        ]
        return sizes[1] - sizes[0]

    values = [random_key(seed, 20 + seed) for seed in range(20)]
    values += [
        "".join(IDENTIFIER_WORDS[start : start + 4]) for start in range(0, 80, 4)
    ]
    texts = [CODE.replace("LINE", f"Bearer {value}") for value in values]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, f"novel:{text.index(value)}:{text.index(value) + len(value)}")
        for doc_id, (text, value) in enumerate(zip(texts, values))
        if compressed_size_delta(text, value) >= 0.72 * len(value)
    ]
    assert len(expected) == 20
    result_df = secret_scan(spark, str(tmp_path)).filter("n_novel > 0")
    assert_rows(result_df.select("doc_id", "spans"), expected)


def test_secret_scan_query_matches_regex_reference(spark, data_dir):
    value_pattern = r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (
            "assign",
            f"(?ai)(password|passwd|secret|token|api_?key){value_pattern}",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    expected = []
    for doc in stored_rows(data_dir, "documents"):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[group]) >= min_length
        )
        joined_spans = ",".join(span for *_, span in spans)
        counts = [
            sum(rule_index == n for _, rule_index, _ in spans)
            for n in range(len(rules))
        ]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                sha256(joined_spans.encode()).hexdigest(),
                joined_spans,
                0,
            )
        )
    assert_rows(secret_scan(spark, data_dir), expected)
