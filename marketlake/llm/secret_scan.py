"""Detect credentials in text using regex patterns and a compression-based novelty score.

Names, placeholders and words resemble the surrounding code or identifiers common in the corpus, so they compress well;
secrets do not. Each candidate is appended to its context and compressed with a dictionary of identifiers. It is
reported if it adds as many bytes as a random string would and appears in a credential-related context.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import per_text
from marketlake.llm.spans import replace_spans
from marketlake.session import spread

# (kind, regex, minimum secret length). The regex's last capture group is the secret.
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
NOVEL_KIND = "novel"
REDACTION_MARKER = "<SECRET>"

# Matches tokens of at least 12 characters, including dot-separated signed tokens and line-wrapped keys.
_CANDIDATE_PATTERN = re.compile(
    r"(?:[A-Za-z0-9+/]{60,76}\r?\n)*[A-Za-z0-9+/_-]{12,}(?:\.[A-Za-z0-9_-]{8,})*={0,2}"
)
_WORD_OR_NUMBER_PATTERN = re.compile(r"[A-Z]?[a-z_/+-]+|[A-Z_/+-]+|[0-9_/+.-]+")
# Quoted passwords, which may contain any punctuation, and the template placeholders used in their place.
_PASSWORD_PATTERN = re.compile(
    r"""(?ai)(?:password|passwd|passphrase|pwd|secret(?:_?key)?)["']?\x20*[:=]\x20*["']([!#-&(-~]{12,}+)["']"""
)
_TEMPLATE_PATTERN = re.compile(r"[$#]?\{.*\}|\$\(.*\)|%\(.*\)s|<.*>|\$\w+|%\w+%")
# Indicators of a sensitive context: credential keywords, a username in a URL, or well-known token prefixes.
_CONTEXT_KEYWORD_PATTERN = (
    r"(?i:passw|passphrase|pwd|secret|token|key|credential|authoriz|auth[^a-z]|bearer|private|session|signature)"
    r"|://[^\s/:@]+:|\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k[-_]|AIza|eyJ)"
)
_CUE_REACH, _SURROUNDINGS = 48, 512

# Words commonly used in setting names, variable names and placeholders.
_IDENTIFIER_WORDS = (
    "access account admin api application auth authorization bearer cache callback certificate client config "
    "connection context credential current database default development encrypted environment example expired file "
    "generate handler header identifier internal invalid key length local manager message name number options "
    "password path placeholder private production project provider public refresh replace request required response "
    "sample secret server service session settings signature storage string test token type username value"
).split()
_PLACEHOLDERS = "your_api_key_here your-api-key-here YOUR_API_KEY_HERE insert_token_here changeme 1234567890"
# Compressed ahead of every candidate to prime the entropy coder with letter frequencies, even for very short texts.
_BASE_DICTIONARY_TEXT = " ".join(
    [
        *_IDENTIFIER_WORDS,
        "".join(map(str.title, _IDENTIFIER_WORDS)),
        _PLACEHOLDERS,
        string.ascii_letters,
        "",
    ]
)

_SPANS_SCHEMA = (
    "array<struct<kind string, start int, end int, novelty double, match_start int>>"
)


def build_identifier_dictionary(docs: DataFrame, size: int = 4096) -> bytes:
    """Build a raw zstandard dictionary of the top ``size`` snake-case and camel-case names by document frequency.

    Only identifiers made of word-like parts qualify, so a frequently copied leaked key does not enter the dictionary.
    """
    identifier_pattern = r"(?<![A-Za-z0-9+/_-])[A-Za-z][a-z]{1,15}+(?:[_A-Z][a-z]{2,15}+){1,5}+(?![A-Za-z0-9+/_-])"
    identifiers = docs.select(
        F.explode(
            F.array_distinct(F.regexp_extract_all("text", F.lit(identifier_pattern), 0))
        ).alias("name")
    )
    top_identifiers = (
        identifiers.groupBy("name")
        .count()
        .where("count > 1")
        .orderBy(F.desc("count"), "name")
        .limit(size)
    )
    # Put the most frequent identifiers last: matches near the end of a dictionary are the cheapest to encode.
    return " ".join(row.name for row in reversed(top_identifiers.collect())).encode()


def find_secrets(
    docs: DataFrame, dictionary: bytes | None = None, min_novelty: float = 1.05
) -> DataFrame:
    """Return the secret ``spans`` of each ``(doc_id, text)`` row, sorted by start, then in ``SECRET_PATTERNS`` order.

    Each span has a ``kind`` and the secret's ``start`` and exclusive ``end`` in code points. ``match_start`` is the
    offset of the full match: the variable name for an assignment, otherwise the secret itself. All pattern matches are
    reported, even when kinds overlap. Any other token or quoted password is reported as ``novel`` if it appears in a
    sensitive context and its ``novelty`` is at least ``min_novelty``. Novelty is the compressed size the candidate
    adds, divided by the entropy of a random string of the same length and alphabet. ``dictionary`` defaults to the
    result of :func:`build_identifier_dictionary` on ``docs``.

    Null and empty texts have no spans. Rows are scanned independently, regardless of their ids or of duplicates.
    Other columns are ignored.
    """
    scan = partial(_scan, **_build_scan_options(docs, dictionary, min_novelty))
    return spread(docs.select("doc_id", "text")).select(
        "doc_id", per_text("text", scan, _SPANS_SCHEMA).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, dictionary: bytes | None = None, min_novelty: float = 1.05
) -> DataFrame:
    """Replace the secrets detected by :func:`find_secrets` with ``REDACTION_MARKER``.

    All rows and columns are preserved, and null texts stay null.
    """
    scan_options = _build_scan_options(docs, dictionary, min_novelty)

    def redact(texts: list[bytes]) -> list[str | None]:
        scanned = zip(texts, _scan(texts, **scan_options))
        return [
            (
                replace_spans(text.decode(errors="replace"), spans, REDACTION_MARKER)
                if spans
                else None
            )
            for text, spans in scanned
        ]

    return docs.withColumn(
        "text", F.coalesce(per_text("text", redact, "string"), "text")
    )


def _build_scan_options(
    docs: DataFrame, dictionary: bytes | None, min_novelty: float
) -> dict:
    return {
        "dictionary": (
            build_identifier_dictionary(docs) if dictionary is None else dictionary
        ),
        "min_novelty": min_novelty,
    }


def _scan(
    texts: list[bytes], dictionary: bytes, min_novelty: float
) -> list[list[dict]]:
    def iter_matching_texts(pattern: str) -> Iterator[tuple[str, list[dict]]]:
        """Prefilter texts with Arrow's regex engine, which is much faster but does not return match offsets."""
        for index in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern)
        ).to_pylist():
            yield texts[index].decode(errors="replace"), spans_per_text[index]

    text_array = pa.array(texts, pa.large_binary())
    spans_per_text: list[list[dict]] = [[] for _ in texts]
    for kind, pattern, min_length in SECRET_PATTERNS:
        for text, spans in iter_matching_texts(pattern):
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    spans.append(
                        {
                            "kind": kind,
                            "start": start,
                            "end": end,
                            "match_start": match.start(),
                        }
                    )

    zstd_dict = zstandard.ZstdCompressionDict(
        _BASE_DICTIONARY_TEXT.upper().encode() + dictionary,
        zstandard.DICT_TYPE_RAWCONTENT,
    )
    compressor = zstandard.ZstdCompressor(
        level=19, dict_data=zstd_dict, write_content_size=False
    )
    for text, spans in iter_matching_texts(_CONTEXT_KEYWORD_PATTERN):
        known_spans = {(span["start"], span["end"]) for span in spans}
        for start, end in _iter_sensitive_candidates(text):
            if (start, end) not in known_spans and (
                novelty := _compute_novelty(text, start, end, compressor)
            ) >= min_novelty:
                spans.append(
                    {
                        "kind": NOVEL_KIND,
                        "start": start,
                        "end": end,
                        "novelty": novelty,
                        "match_start": start,
                    }
                )
    return [sorted(spans, key=lambda span: span["start"]) for spans in spans_per_text]


def _iter_sensitive_candidates(text: str) -> Iterator[tuple[int, int]]:
    keyword_regex = re.compile(_CONTEXT_KEYWORD_PATTERN, re.ASCII)
    for match in _CANDIDATE_PATTERN.finditer(text):
        if not _WORD_OR_NUMBER_PATTERN.fullmatch(match[0]):
            if keyword_regex.search(
                text, max(match.start() - _CUE_REACH, 0), match.start()
            ) or keyword_regex.match(text, match.start()):
                yield match.span()
    for match in _PASSWORD_PATTERN.finditer(text):
        if not _CANDIDATE_PATTERN.fullmatch(
            match[1]
        ) and not _TEMPLATE_PATTERN.fullmatch(match[1]):
            yield match.span(1)


def _compute_novelty(
    text: str, start: int, end: int, compressor: zstandard.ZstdCompressor
) -> float:
    candidate = text[start:end]
    window_size = _SURROUNDINGS + len(candidate)
    # Remove other occurrences of the candidate so that a repeated secret does not compress against itself.
    before = text[max(start - window_size, 0) : start].replace(candidate, "")[
        len(candidate) * (start > window_size) :
    ]
    after = text[end : end + window_size].replace(candidate, "")[
        : -len(candidate) if end + window_size < len(text) else None
    ]
    context = f"{_BASE_DICTIONARY_TEXT}{after}\n{before}".encode()
    added_bytes = len(compressor.compress(context + candidate.encode())) - len(
        compressor.compress(context)
    )
    return 8 * added_bytes / (_bits_per_character(candidate) * len(candidate))


def _bits_per_character(candidate: str) -> float:
    """Return the entropy per character of the candidate's alphabet: hexadecimal, Base64 or printable ASCII."""
    if re.fullmatch(r"[0-9a-fA-F-]+", candidate):
        return 4
    return 6 if _CANDIDATE_PATTERN.fullmatch(candidate) else 6.5
