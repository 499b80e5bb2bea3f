"""Test the prefiltered secret scan against a regex reference. All secrets here are fake."""

import hashlib
import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from cardsentry.llm import queries
from cardsentry.llm.secret_scan import (
    BASE58,
    BASE62,
    BASE_DETECTORS,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
# Each entry is (kind, pattern, capture group, minimum length of that group).
REFERENCE_DETECTORS = [
    (
        "assign",
        rf"""(?ai)({KEYWORD_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
# The long s and the Kelvin sign match "s" and "k" only under Unicode case folding.
FRAGMENTS = [
    "password",
    "PassWD",
    "secret",
    "\u017fecret",
    "toKen",
    "to\u212aen",
    "api_key",
    "APIKEY",
    "=",
    ":",
    " ",
    "'",
    '"',
    "AKIA",
    "akia",
    "ABCDEF123456",
    "0123456789abcdef",
    "abcd",
    "F",
    "x",
    "é",
    "😀",
]


def reference_scan(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_DETECTORS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**place % base] for place in reversed(range(width))
    )


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_prefiltered_scan_matches_reference(text):
    assert SecretScanner(BASE_DETECTORS).scan(text) == reference_scan(text)


def test_rejected_match_suppresses_overlapping_matches_of_same_kind():
    assert SecretScanner().scan("token=token = abcdefghij") == []
    assert SecretScanner().scan("😀 token='" + "a" * 32) == [
        ("assign", 2, 41),
        ("hex", 9, 41),
    ]


def test_requires_valid_checksums():
    body = "MadeUpForThisTestOnly000000xyz"
    key = bytes.fromhex("0488ade4") + bytes(9) + bytes(range(65))
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    for kind, secret in [
        (
            "registry_token",
            f"npm_{body}{encode_base_n(zlib.crc32(body.encode()), BASE62, 6)}",
        ),
        ("wallet_key", encode_base_n(int.from_bytes(key), BASE58, 111)),
        ("card_number", "4111111111111111"),
        ("card_number", "5555-5555-5555-4444"),
        ("card_number", "378282246310005"),
    ]:
        assert SecretScanner().scan(f"see {secret}.") == [(kind, 4, 4 + len(secret))]
        corrupted = secret[:-1] + ("2" if secret[-1] != "2" else "3")
        assert SecretScanner().scan(f"see {corrupted}.") == []


def test_query_spans_match_reference(spark, medium_dir):
    expected = []
    for doc in read_table_rows(medium_dir, "documents"):
        spans = reference_scan(doc["text"])
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_rows_equal(
        queries.secret_findings(spark, medium_dir).drop("spans"), expected
    )


def test_redaction_changes_only_secrets(spark):
    padding = "z " * 600_000
    sensitive = f'é token = "{"ab" * 20}" and AKIA{"Z" * 12}!'
    rows = [*EDGE_CASE_ROWS, (10, sensitive), (11, padding + "f" * 99_999)]
    docs = with_conflicting_columns(make_corpus(spark, rows), "secrets", "redacted")
    redacted = redact_secrets(docs, marker="*")
    expected = [*EDGE_CASE_ROWS, (10, 'é *" and *!'), (11, padding + "*")]
    assert_rows_equal(redacted, [(*row, "mine", "mine", "mine") for row in expected])
    assert_rows_equal(
        find_secrets(docs).where("size(secrets) > 0").select("doc_id"), [(10,), (11,)]
    )
    assert find_secrets(make_corpus(spark, [])).isEmpty()
