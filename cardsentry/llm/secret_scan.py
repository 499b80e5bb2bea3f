"""Detect and redact secrets in three stages, each processing far less text than the previous one.

1. A single Aho-Corasick automaton finds the keywords of all detectors in one pass.
2. Each detector's regex is evaluated only at offsets where one of its keywords starts.
3. For secret types with a checksum, a match is kept only if the checksum is valid.

The automaton scans a normalized copy of the text, which is lowercased and has every hex digit
mapped to `0`. This lets secrets without a fixed prefix use a run of zeros as their keyword.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from cardsentry.llm.corpus import annotate, measure_text

Span = tuple[str, int, int]
SPANS_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
MARKER = "[REDACTED]"

# Base62 and Base58 alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(b) in string.hexdigits else b for b in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class Detector:
    """Detection rule for one secret type.

    Every match of `pattern` must start with one of the `keywords` after normalization. Matches are
    leftmost and non-overlapping, and are then filtered by the `accepts` predicate.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(d) * len(alphabet) ** n for n, d in enumerate(reversed(digits))
    )


def _is_valid_luhn(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def _is_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], BASE62
    )


def _is_valid_base58check(match: re.Match) -> bool:
    value = _decode_base_n(match[0], BASE58)
    decoded = value.to_bytes((value.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


# Pattern-only detectors: credential assignments, cloud access keys and long hex keys.
BASE_DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    Detector("access", ("AKIA",), r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", ("0" * 32,), r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
# Checksum-validated detectors: code-hosting and package-registry tokens that end in a CRC-32,
# wallet extended private keys (BIP 32), and payment card numbers (ISO/IEC 7812).
CHECKSUM_DETECTORS = (
    Detector(
        "registry_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(?:gh[pousr]|npm)_(?P<body>[0-9A-Za-z]{30})(?P<checksum>[0-9A-Za-z]{6})\b",
        _is_valid_crc32,
    ),
    Detector(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"\b[xyzt]prv[{BASE58}]{{107}}\b",
        _is_valid_base58check,
    ),
    Detector(
        "card_number",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"(?<!\d\.)\b(?:3[47]\d{13}|(?:2[2-7]|4\d|5[1-5]|6[025])\d\d([ -]?)\d{4}\1\d{4}\1\d{4})\b",
        _is_valid_luhn,
    ),
)
DETECTORS = BASE_DETECTORS + CHECKSUM_DETECTORS


def _normalize_text(text: str) -> str:
    """Normalize each code point to one ASCII character, so that offsets are preserved."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )


class SecretScanner:
    """Scans text using the keyword automaton and compiled regexes of one or more detectors."""

    def __init__(self, detectors: Sequence[Detector] = DETECTORS):
        self.detectors = detectors
        self.patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        detector_ids_by_keyword = defaultdict(list)
        for detector_id, detector in enumerate(detectors):
            for keyword in detector.keywords:
                detector_ids_by_keyword[_normalize_text(keyword)].append(detector_id)
        self.automaton = ahocorasick.Automaton()
        for keyword, detector_ids in detector_ids_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), detector_ids))
        self.automaton.make_automaton()

    def scan(self, text: str) -> list[Span]:
        """Return the secret spans in `text`, sorted by start offset and then by detector order."""
        candidates = sorted(
            (last_index + 1 - length, detector_id)
            for last_index, (length, detector_ids) in self.automaton.iter(
                _normalize_text(text)
            )
            for detector_id in detector_ids
        )
        spans, resume_at = [], [0] * len(self.detectors)
        for start, detector_id in candidates:
            if start >= resume_at[detector_id] and (
                match := self.patterns[detector_id].match(text, start)
            ):
                resume_at[detector_id] = match.end()
                if self.detectors[detector_id].accepts(match):
                    spans.append((self.detectors[detector_id].kind, start, match.end()))
        return spans


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and exclusive `end` of each full match.

    Offsets are in code points. Spans are sorted by start offset, then by the order of `detectors`,
    and spans of different kinds may overlap. Each row is scanned independently, regardless of its
    length. Null or empty text yields no spans.
    """

    def scan_batch(texts: pa.StringArray) -> list:
        return [list(map(SecretScanner(detectors).scan, texts.to_pylist()))]

    return annotate(docs, scan_batch, SPANS_SCHEMA)


def redact_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, marker: str = MARKER
) -> DataFrame:
    """Replace every secret in the `text` column with `marker`, leaving the rest unchanged.

    Overlapping secrets are merged into one marker. Nulls and text without secrets pass through.
    """

    def redact_batch(texts: pa.StringArray) -> list:
        texts = texts.to_pylist()
        row_spans = map(SecretScanner(detectors).scan, texts)
        return [
            [
                _redact_spans(t, spans, marker) if spans else None
                for t, spans in zip(texts, row_spans)
            ]
        ]

    redacted = measure_text(redact_batch, "redacted string")["redacted"]
    return docs.withColumn("text", coalesce(redacted, "text"))


def _redact_spans(text: str, spans: Iterable[Span], marker: str) -> str:
    parts, redacted_end = [], 0
    for _, start, end in spans:
        if start >= redacted_end:
            parts += [text[redacted_end:start], marker]
        redacted_end = max(redacted_end, end)
    return "".join(parts) + text[redacted_end:]
