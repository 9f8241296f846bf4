"""Secret detection and redaction.

Three regexes match common credential formats. Other secrets are detected by their high entropy:
zstandard compresses names and paths well using a dictionary built from the surrounding text or from
common identifier words, but it cannot compress a random key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.batches import rowwise_arrow_udf

SECRET_KINDS = ("assign", "access", "hex", "novel")

_ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each fixed-format kind to (regex, capture group holding the secret, minimum length of that group).
_SECRET_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
_MIN_SECRET_LENGTH = 16
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_SENSITIVE_KEYWORD = "(?:auth|bearer|cookie|credential|key|pass|private|pwd|salt|secret|session|signature|token)"
# A candidate is sensitive if it follows a sensitive name or URL username, has a vendor prefix, or is in a private key.
_SENSITIVE_PREFIX = re.compile(
    rf"(?ai){_SENSITIVE_KEYWORD}\w*\W{{1,8}}(?:\w{{1,12}}\W{{1,4}})?\Z|://[^\s/:]*:\Z"
)
# A value follows a sensitive name either directly or after one more word, as in "Authorization: Basic".
_SEPARATOR = r"""["'`*\]]*(?:\s*(?:=>|:=|[:=])\s*|[(,>]\s*|\s+(?:-\s+)?)"""
_SENSITIVE_NAME = re.compile(rf"(?ai){_SENSITIVE_KEYWORD}\w{{0,48}}{_SEPARATOR}")
_FOLLOWING_WORD = re.compile(rf"(?a)\w{{1,12}}{_SEPARATOR}")
_QUOTED = re.compile(r"""(["'`])((?:\\.|(?!\1).)*+)\1(?!\w)""")
_UNQUOTED = re.compile(r"\S+")
_UNSPACED_SCRIPT = re.compile(r"[\u0e00-\u109f\u1780-\u17ff\u3000-\u9fff]")
_TRAILING_PUNCTUATION = ".,;\"'`)]}"
_URL_PASSWORD = re.compile(r"://[^\s/:]*:((?:(?!://)\S){16,})@")
# A quoted phrase is a single value only if assigned to one of these names. After "author" or "passage" it is prose.
_PASSPHRASE_NAME = re.compile(
    rf"(?ai)\w*{_SENSITIVE_KEYWORD}(?:word|wd|phrase|s)?(?:_\w*)?\W*[:=]"
)
_VENDOR_PREFIX = re.compile(r"AIza|eyJ|gh[oprsu]_|glpat-|[rs]k[-_]|xox[abprs]-")
_PRIVATE_KEY = re.compile(r"PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END")
_LEAD_CHARACTERS, _CONTEXT_CHARACTERS = 48, 1000
# Appended to every input to absorb the frame overhead. zstandard does not search for matches near the end of a frame.
_SENTINEL_SUFFIX = "<the string before this one is being measured>"
# Chunks this short skip entropy coding, so only matches reduce their size, regardless of their alphabet.
_CHUNK_LENGTH = 48

# Common words in source code and configuration identifiers.
_IDENTIFIER_WORDS = """
    abstract access account adapter address admin algorithm application array async attribute authentication
    authorization backend base bearer buffer build builder cache callback certificate change check class client
    code common config configuration connection constant content context controller cookie create credentials
    current custom data database decode default delete description development directory display dummy element
    enabled encode encryption endpoint entry environment error event example exception expired external factory
    field file filter format from function generate generator global handler hash header helper here identifier
    identity index initialize input insert instance interface internal invalid item key length list load local
    login manager message method middleware missing model module name number object option output parameter
    parse password path placeholder policy prefix primary private production profile project property provider
    public query random read refresh registry replace repository request required reset resolver resource
    response result sample secret security server service session settings signature source standard state
    storage store string system target template test timeout token type update user validate validator value
    variable version with wrapper write your
""".split()

Span = tuple[str, int, int]


class _DictionaryCompressor:
    """A zstandard compressor that uses the given text as its dictionary."""

    def __init__(self, known: str):
        dictionary = zstandard.ZstdCompressionDict(
            f"{known} {_SENTINEL_SUFFIX}".encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(level=7, dict_data=dictionary)
        self._overhead = len(self._compressor.compress(_SENTINEL_SUFFIX.encode()))

    def marginal_bytes(self, value: str) -> int:
        chunks = (
            value[start : start + _CHUNK_LENGTH]
            for start in range(0, len(value), _CHUNK_LENGTH)
        )
        return sum(
            len(self._compressor.compress((chunk + _SENTINEL_SUFFIX).encode()))
            - self._overhead
            for chunk in chunks
        )


@dataclass
class SecretScanner:
    """Scans individual texts for secrets.

    Attributes:
        identifiers: Additional words for the identifier dictionary, e.g. from ``identifier_words``.
        min_novelty: The minimum ratio of compressed to original size for a string to count as incompressible.
    """

    identifiers: Sequence[str] = ()
    min_novelty: float = 0.9

    def __reduce__(self) -> tuple:
        """Pickle only the configuration. Compressors are not serializable, so each executor builds its own."""
        return SecretScanner, (self.identifiers, self.min_novelty)

    @cached_property
    def _by_identifiers(self) -> _DictionaryCompressor:
        words = dict.fromkeys(
            map(str.lower, (*reversed(self.identifiers), *_IDENTIFIER_WORDS))
        )
        return _DictionaryCompressor(
            "".join(f"_{word}_{word.upper()}_{word.title()}" for word in words)
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the ratio of a span's compressed size to its original size.

        Uses whichever dictionary compresses better: the identifier words, or the surrounding text with
        all occurrences of the value removed.
        """
        value = text[start:end]
        context = text[
            max(start - _CONTEXT_CHARACTERS, 0) : end + _CONTEXT_CHARACTERS
        ].replace(value, " ")
        compressed_size = min(
            compressor.marginal_bytes(value)
            for compressor in (self._by_identifiers, _DictionaryCompressor(context))
        )
        return compressed_size / len(value.encode())

    def spans(self, text: str | None, *, values_only: bool = False) -> list[Span]:
        """Return each secret's (kind, start, end) in code points, sorted by start, then in ``SECRET_KINDS`` order.

        An assignment's span starts at its name, or at its value if ``values_only`` is set.
        """
        text = text or ""
        matches = [
            (kind, match, group)
            for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        ]
        value_spans = [(kind, *match.span(group)) for kind, match, group in matches]
        pattern_spans = (
            value_spans
            if values_only
            else [(kind, *match.span()) for kind, match, _ in matches]
        )
        return sorted(
            [*pattern_spans, *self._novel(text, value_spans)], key=lambda span: span[1]
        )

    def redact(self, text: str | None, placeholder: str) -> str | None:
        """Replace each secret with the placeholder, merging overlapping spans and preserving assignment names."""
        if text is None:
            return None
        parts, cursor = [], 0
        for _, start, end in self.spans(text, values_only=True):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _novel(self, text: str, pattern_spans: list[Span]) -> Iterator[Span]:
        detected_mask = _span_mask(len(text), [span[1:] for span in pattern_spans])
        private_key_mask = _span_mask(
            len(text), [match.span(1) for match in _PRIVATE_KEY.finditer(text)]
        )
        for start, end in sorted(
            set(_sensitive_values(text)), key=lambda span: (span[0], -span[1])
        ):
            if (
                not all(detected_mask[start:end])
                and self.novelty(text, start, end) >= self.min_novelty
            ):
                detected_mask[start:end] = b"\1" * (end - start)
                yield "novel", start, end
        # A key may also be embedded in a longer value that is compressible overall.
        for match in _CANDIDATE.finditer(text):
            start, end = match.span()
            if all(detected_mask[start:end]):
                continue
            prefix = text[max(start - _LEAD_CHARACTERS, 0) : start]
            is_sensitive = (
                private_key_mask[start]
                or _VENDOR_PREFIX.match(match[0])
                or _SENSITIVE_PREFIX.search(prefix)
            )
            if is_sensitive and self.novelty(text, start, end) >= self.min_novelty:
                yield "novel", start, end


def _sensitive_values(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of URL passwords and of quoted or whitespace-delimited values after sensitive names.

    Values are not restricted to a particular character set.
    """
    yield from (match.span(1) for match in _URL_PASSWORD.finditer(text))
    for name, next_name in pairwise([*_SENSITIVE_NAME.finditer(text), None]):
        next_word = _FOLLOWING_WORD.match(text, name.end())
        for start in (prefix.end() for prefix in (name, next_word) if prefix):
            quoted = _QUOTED.match(text, start)
            if quoted and (" " not in quoted[2] or _PASSPHRASE_NAME.match(name[0])):
                if len(quoted[2]) >= _MIN_SECRET_LENGTH:
                    yield quoted.span(2)
            elif value := _UNQUOTED.match(
                text, start + bool(quoted), next_name.end() if next_name else len(text)
            ):
                # If no whitespace separates two settings, the value ends at the next sensitive name.
                end = (
                    next_name.start()
                    if next_name and value.end() == next_name.end()
                    else value.end()
                )
                # In scripts written without spaces, treat the value as prose unless it is explicitly assigned.
                is_prose = _UNSPACED_SCRIPT.search(value[0]) and {":", "="}.isdisjoint(
                    text[name.start() : start]
                )
                if not is_prose and end - value.start() >= _MIN_SECRET_LENGTH:
                    yield value.start(), value.start() + len(
                        text[value.start() : end].rstrip(_TRAILING_PUNCTUATION)
                    )


def _span_mask(length: int, spans: list[tuple[int, int]]) -> bytearray:
    mask = bytearray(length)
    for start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def identifier_words(docs: DataFrame, size: int = 4096) -> list[str]:
    """Return the top ``size`` words, ranked by how many distinct long identifiers in the corpus contain them.

    A word must occur in at least three distinct identifiers, so that duplicates of a secret cannot add it
    to the dictionary.
    """
    identifiers = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(r"\w{16,}+"), 0)).alias("name")
    ).distinct()
    words = F.array_distinct(
        F.regexp_extract_all("name", F.lit(r"\p{Alpha}\p{Lower}{3,}"), 0)
    )
    word_counts = (
        identifiers.select(F.explode(words).alias("word")).groupBy("word").count()
    )
    frequent_words = word_counts.filter("count >= 3 AND length(word) < 16").orderBy(
        F.desc("count"), "word"
    )
    return [row.word for row in frequent_words.take(size)]


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add a ``secrets`` column: an array of ``kind``, ``start`` and ``end``, with zero-based code point offsets.

    - ``assign``: a password, secret, token or API key, from its name to the end of a value of 8 or more characters.
    - ``access``: an access key ID of 16 or more characters.
    - ``hex``: 32 or more lowercase hexadecimal digits.
    - ``novel``: any other incompressible string of 16 or more characters in a sensitive context: either an
      entire quoted or whitespace-delimited value, or a run of letters, digits and ``+/_-`` within it.

    Spans of different kinds may overlap; those with the same start are ordered as above. Null or empty
    text yields an empty array. Each row is scanned in full and independently, so IDs and duplicates have
    no effect. The default scanner builds its dictionary from the ``identifier_words`` of ``docs``.
    """
    scanner = scanner or SecretScanner(identifier_words(docs))
    scan_udf = rowwise_arrow_udf(
        scanner.spans, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.withColumn("secrets", scan_udf("text"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, placeholder: str = "<SECRET>"
) -> DataFrame:
    """Redact the values that ``find_secrets`` detects in ``text``. No rows are dropped, and null text stays null."""
    scanner = scanner or SecretScanner(identifier_words(docs))

    def redact_or_none(text: str | None) -> str | None:
        """Return the redacted text, or None if unchanged. Most texts have no secrets and need not be sent back."""
        redacted = scanner.redact(text, placeholder)
        return None if redacted == text else redacted

    return docs.withColumn(
        "text", F.coalesce(rowwise_arrow_udf(redact_or_none, "string")("text"), "text")
    )
