"""Secret detection and redaction tests. All credentials are fake, and most are randomly generated."""

from __future__ import annotations

import hashlib
import random
import string
from collections import Counter

import duckdb
import pytest
from starflow.llm.jobs import scan_secrets
from starflow.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    identifier_words,
    redact_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, words
from tests.support import row_multiset

HEX = "0123456789abcdef" * 2
CONTEXTS = [
    "Authorization: Bearer {}\n",
    "signing_key = '{}'",
    "postgres://app:{}@db/main",
    '"sessionCookie": "{}",',
]
SCANNER = SecretScanner()


def random_key(
    seed: object, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(str(seed)).choices(alphabet, k=length))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (f'😀 Token" = "{HEX}"', [("assign", 2, 44), ("hex", 12, 44)]),
        ("API_KEY:12345678 apikey=1234567", [("assign", 0, 16)]),
        ("token: secret = abcdefghij", []),
        ("password\t= abcdefghij ſecret=abcdefghij", []),
        ("xAKIA" + "A" * 12 + " AKIA" + "A" * 11, [("access", 1, 17)]),
        (f"{HEX[1:]} g{HEX}0g {HEX.upper()}", [("hex", 33, 66)]),
    ],
)
def test_fixed_patterns_match_leftmost_with_code_point_offsets(text, spans):
    assert SCANNER.spans(text) == spans


@pytest.mark.parametrize("surroundings", [0, 300])
def test_random_strings_are_reported_only_in_a_sensitive_context(surroundings):
    keys = [random_key(seed, 20 + seed % 40) for seed in range(60)]
    keys += [random_key(seed, 32, "0123456789ABCDEF") for seed in range(20)]
    for i, key in enumerate(keys):
        filler = random_text(i, surroundings)
        text = f"{filler} {CONTEXTS[i % 4].format(key)} {filler} ;; see also {key}"
        assert SCANNER.spans(text) == [
            ("novel", text.index(key), text.index(key) + len(key))
        ]


@pytest.mark.parametrize("context", CONTEXTS)
def test_random_values_are_fully_redacted_for_any_alphabet(context):
    alphabets = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.ascii_letters + "äßé§",
    ]
    keys = [
        random_key(seed, 24, alphabet) for alphabet in alphabets for seed in range(10)
    ]
    keys += [
        "".join(random_key((seed, symbol), 3) + symbol for symbol in "#$@!%")
        for seed in range(20)
    ]
    assert [SCANNER.redact(context.format(key), "?") for key in keys] == [
        context.format("?")
    ] * len(keys)


@pytest.mark.parametrize(
    ("context", "value"),
    [
        ("password={} next", "hT4kWq9z#Lp2$vX7!mRb"),
        ('token = "{}"###', HEX),
        ('passphrase = "{}"', "qzv wkj7 xhm# pfgt bnr"),
        ("key=default_configuration;pwd={};", "hT4#kWq$9zL!p2v%X7mR"),
    ],
)
def test_redaction_covers_entire_value(context, value):
    assert SCANNER.redact(context.format(value), "?") == context.format("?")


def test_prose_and_code_after_sensitive_keyword_are_not_flagged():
    texts = [
        "Key responsibilities: none",
        'The author said "nobody knew why it fell"',
        "key = request.headers.get(x)",
    ]
    texts.append("token 是一个用于身份验证的字符串请妥善保管不要泄露给他人")
    assert [SCANNER.spans(text) for text in texts] == [[]] * len(texts)


@pytest.mark.parametrize(
    "value",
    [
        "getAuthenticationTokenFromRequest",
        "YOUR_ACCESS_TOKEN_HERE",
        "default-service-account-name",
        "config/production/credentials",
        "xxxxxxxx-xxxx-xxxx-xxxx-000000000000",
        "abc123abc123abc123abc123",
    ],
)
def test_compressible_identifiers_paths_and_placeholders_are_not_flagged(value):
    assert [SCANNER.spans(context.format(value)) for context in CONTEXTS] == [[]] * len(
        CONTEXTS
    )


def test_words_from_corpus_or_surrounding_code_are_not_flagged(spark):
    parts = [
        word.title() for word in words("jargon", 40, "bcfjkqvwxz") if len(word) > 6
    ][:4]
    identifier = "".join(parts)
    rows = [(n, f"{part}Number{n}OfTheseThings") for part in parts for n in range(3)]
    corpus = documents(spark, rows + [(9, HEX)] * 5)
    vocabulary = identifier_words(corpus)
    assert set(vocabulary) == {*parts, "Number", "These", "Things"}
    assert SCANNER.spans(f"key = {identifier}") and not SecretScanner(vocabulary).spans(
        f"key = {identifier}"
    )
    assert not SCANNER.spans(
        f"class {parts[0]}{parts[1]}({parts[2]}{parts[3]}): key = {identifier}"
    )


def test_every_line_of_a_private_key_is_redacted():
    key_body = "\n".join(random_key(line_no, 64) for line_no in range(25))
    text = f"-----BEGIN PRIVATE KEY-----\n{key_body}\n-----END PRIVATE KEY-----"
    assert SCANNER.redact(text, "#") == text.replace(key_body, "\n".join("#" * 25))


def test_redaction_preserves_rows_and_replaces_only_secrets(spark):
    long_text = random_text("long", 100_000)
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = documents(spark, [*clean_rows, (1, f"{long_text} secret={HEX}xy, {HEX}")])
    redacted_df = redact_secrets(docs, SCANNER)
    assert row_multiset(redacted_df, "doc_id", "text") == Counter(
        [*clean_rows, (1, f"{long_text} secret=<SECRET>, <SECRET>")]
    )
    assert sorted(len(row.secrets) for row in find_secrets(docs).collect()) == [
        0
    ] * len(clean_rows) + [3]
    assert not any(row.secrets for row in find_secrets(redacted_df).collect())
    assert find_secrets(documents(spark, [])).collect() == []
