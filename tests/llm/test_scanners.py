"""Tests for PII and secret scanning. All addresses, numbers and credentials are synthetic."""

import base64
import hashlib
import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeflow.llm import pii, queries, secret_scan
from gradeflow.llm.findings import summarize_findings, iter_matching_texts
from gradeflow.llm.kernels.transducers import OBFUSCATION_PREFILTER
from tests.llm.support import make_documents_df, read_fixture_rows, generate_text
from tests.support import get_fixture_dir, values


def extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def is_card(match: re.Match) -> bool:
    products = "".join(
        str(d * (1 + n % 2)) for n, d in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and sum(map(int, products)) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
TEXT_FRAGMENTS = [
    *"a@@..  -+(_0025é",
    "255",
    "0000",
    "a.b",
    " at ",
    " dot ",
    "(.)",
    "com",
    "two ",
    "plus ",
]

OBFUSCATED_CASES = [
    ("email", "j\N{CYRILLIC SMALL LETTER O}hn@ex\N{CYRILLIC SMALL LETTER A}mple.com"),
    ("email", "ann\N{ZERO WIDTH SPACE}＠example．org"),
    ("email", "\N{MATHEMATICAL BOLD SMALL A}nn [at] mail (DOT) example{.}org"),
    ("email", "ann dot lee AT example dot co dot uk"),
    ("email", "ann.90 at mail2.example.com"),
    ("email", "ann_at_example_dot_com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "four 111 １１１１ 1111 one one one one"),
    ("phone", "plus one (two zero two) five five five-0143"),
    ("phone", "+33 un deux trois quatre cinq six sept huit neuf"),
]
BENIGN_TEXTS = [
    *("look at example.com at one or two", "created_at_time.value"),
    *("version 1.2.3.400", "1234 5678 9012 3456", "мир"),
]


def compute_baseline_summary(id: int | None, text: str | None, rules: dict) -> tuple:
    """Return the ID, match counts per kind and span digest using the reference regexes."""
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in filter(is_valid, re.finditer(pattern, text or ""))
    )
    counts = [
        sum(rule_index == kind for _, rule_index, _ in matches)
        for kind in range(len(rules))
    ]
    return (
        id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in matches).encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    "query, rules",
    [
        (queries.personal_data, REFERENCE_PII_RULES),
        (queries.secrets, REFERENCE_SECRET_RULES),
    ],
)
def test_baseline_findings_match_reference_on_realistic_documents(spark, query, rules):
    rows = read_fixture_rows("documents", "doc_id", "text", folder="sf0.01")
    summary_df = query(spark, get_fixture_dir("sf0.01")).drop("spans")
    assert values(summary_df) == sorted(
        compute_baseline_summary(*row, rules) for row in rows
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_scan_optimizations_do_not_miss_pii(text):
    findings = pii.scan_text(text)
    spans = ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end, is_baseline in findings
        if is_baseline
    )
    assert (
        hashlib.sha256(spans.encode()).hexdigest()
        == compute_baseline_summary(0, text, REFERENCE_PII_RULES)[-1]
    )
    assert not findings or list(
        iter_matching_texts(pa.array([text]), OBFUSCATION_PREFILTER)
    )


def test_detects_obfuscated_pii_at_original_offsets(spark):
    prefix = "\N{GRINNING FACE} ﬁrst\N{SOFT HYPHEN}ly: "
    texts = [f"{prefix}{text}, thanks" for _, text in OBFUSCATED_CASES] + BENIGN_TEXTS
    actual = values(pii.find_personal_data(make_documents_df(spark, enumerate(texts))))
    assert [
        [tuple(x)[:3] for x in findings if not x.base] for _, findings in actual
    ] == [
        *([(kind, len(prefix), len(prefix + text))] for kind, text in OBFUSCATED_CASES),
        *([] for _ in BENIGN_TEXTS),
    ]


def test_masking_handles_adjacent_numbers_and_preserves_non_pii(spark):
    long_prefix = "a" * 300_000 + " " + "7" * 300_000 + " @ "
    cases = [
        (1, "Mail ann [at] example.org now.", "Mail [EMAIL] now."),
        (1, "Mail ann [at] example.org now.", "Mail [EMAIL] now."),
        (2, "+1 (202) 555-0143 4111111111111111 192.0.2.1", "[PHONE] [CARD] [IP]"),
        (3, long_prefix + "ann@example.org", long_prefix + "[EMAIL]"),
        *((None, text, text) for text in (*BENIGN_TEXTS, "", None)),
    ]
    masked_df = pii.mask_personal_data(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    assert values(masked_df) == values(
        make_documents_df(spark, [case[::2] for case in cases])
    )


def test_baseline_secrets_match_reference_on_edge_cases(spark):
    fragments = [
        "Token",
        "api_KEY",
        "ſecret",
        "passwd",
        "AKIA",
        "A1B2C3D4",
        "0a1b2c3d4e5f",
    ]
    fragments += "=:'\" é"
    rng = random.Random(2)
    rows = [(id, "".join(rng.choices(fragments, k=60))) for id in range(400)]
    rows += [(400, "f" * 600_000), (401, ""), rows[0], (None, None)]
    summary_df = summarize_findings(
        secret_scan.find_secrets(make_documents_df(spark, rows)), secret_scan.BASE_KINDS
    )
    assert set(values(summary_df.drop("spans"))) == {
        compute_baseline_summary(*row, REFERENCE_SECRET_RULES) for row in rows
    }
    assert summary_df.count() == len(rows)


def test_detects_random_keys_near_keywords_and_ignores_identifiers(spark):
    rng = random.Random(4)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=n)) for n in range(20, 60)]
    templates = [
        "Authorization: Bearer {}",
        generate_text(1, 300) + " signing_key('{0}') or '{0}'",
    ]
    secret_texts = [templates[len(key) % 2].format(key) for key in keys]
    benign_texts = [
        "auth(defaultAccessTokenProviderFactory)",
        "key is yourPrivateClientSecretHere1",
        "class QuorblexZanthumWidget: pass\nsession.add(quorblexZanthumWidget)",
        "key: frobnicateWumpusGizmo",
        f"an image called {keys[-1]}",
    ]
    docs_df = make_documents_df(spark, enumerate(secret_texts + benign_texts))
    actual = values(
        secret_scan.find_secrets(docs_df, ["frobnicate", "wumpus", "gizmo"])
    )
    matches = [
        {(secret_texts + benign_texts)[id][x.start : x.end] for x in findings}
        for id, findings in actual
    ]
    assert matches == [{key} for key in keys] + [set()] * len(benign_texts)


def find_non_baseline_matches(spark, texts: list[str]) -> list[list[str]]:
    rows = values(secret_scan.find_secrets(make_documents_df(spark, enumerate(texts))))
    return [
        [texts[id][x.start : x.end] for x in findings if not x.base]
        for id, findings in rows
    ]


def encode_wrapped_base64(key: bytes, line_break: str = "\n") -> str:
    return line_break.join(re.findall(".{1,64}", base64.b64encode(key).decode()))


def test_reports_multiline_pem_body_as_single_finding(spark):
    # Synthetic keys: random bytes sized like Ed448, EC and RSA keys.
    rng, texts, expected = random.Random(5), [], []
    keys = [rng.randbytes(size) for size in (73, 121, 1155, 1190, 1218, 2349)]
    keys.append(rng.randbytes(288) * 2 + bytes(96) + rng.randbytes(200))
    boundary = "-----{} PRIVATE KEY-----"
    for key in keys:
        for line_break in ("\n", "\r\n", "\n    ", "\\n", '\\n" +\n  "'):
            body = encode_wrapped_base64(key, line_break)
            pem = line_break.join(
                [boundary.format("BEGIN"), body, boundary.format("END")]
            )
            texts += [
                pem,
                f"{generate_text(1, 300)}\n{pem}\n{generate_text(2, 300)}",
                f"{pem}\n{pem}",
            ]
            expected += [[body], [body], [body, body]]
    assert find_non_baseline_matches(spark, texts) == expected


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
        string.digits + "ABCDEF",
    ],
    ids=len,
)
def test_detects_long_and_consecutive_keys_across_alphabets(spark, alphabet):
    # All keys are synthetic.
    rng = random.Random(6)
    long_keys = ["".join(rng.choices(alphabet, k=n)) for n in range(800, 2001, 200)]
    short_keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(60)]
    expected = [*([key] * copies for key in long_keys for copies in (1, 3)), short_keys]
    texts = ["\n".join(f"Bearer {key}" for key in keys) for keys in expected]
    assert find_non_baseline_matches(spark, texts) == expected


def test_ignores_long_identifiers_placeholders_and_line_after_key(spark):
    # The key and placeholders are synthetic.
    rng = random.Random(7)
    key = encode_wrapped_base64(rng.randbytes(144))
    identifier = "".join(
        map(str.title, rng.choices(secret_scan.COMMON_IDENTIFIERS, k=200))
    )
    benign_texts = [
        identifier,
        "x1" * 500,
        encode_wrapped_base64(b"placeholder!" * 100),
    ]
    texts = [f"key:\n{text}\nThanks\n" for text in (key, *benign_texts)]
    assert find_non_baseline_matches(spark, texts) == [[key], [], [], []]


def test_detects_keys_far_from_keyword_but_not_in_unrelated_paragraphs(spark):
    # All keys and headers are synthetic.
    rng, texts, expected = random.Random(8), [], []
    headers = "Version: Wumpus Privacy Guard v2.4.1\nComment: " + generate_text(
        "comment", 30
    )
    for _ in range(20):
        body = encode_wrapped_base64(rng.randbytes(600))
        key = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        texts += [
            f"-----BEGIN PGP PRIVATE KEY BLOCK-----\n{headers}\n\n{body}\n-----END",
            f"api_key:\n  # {generate_text(1, 200)}\n  {key}",
            f"BILLING = '{key}'  # the provider's key",
            f"Keep your key safe.\n\nThank you.\n\nThe picture is called {key}",
        ]
        expected += [[body], [key], [key], []]
    assert find_non_baseline_matches(spark, texts) == expected


def test_detects_url_punctuated_and_lowercase_passwords(spark):
    # All passwords and hosts are synthetic.
    rng = random.Random(9)
    alphanumerics = string.ascii_letters + string.digits
    cases = [
        ("DATABASE=postgres://app:{}@db.invalid:5432/main", alphanumerics, 12),
        ("redis://:{}@cache.invalid", alphanumerics + "!$%&*", 20),
        ('db_password = "{}"', alphanumerics + "!#$%&()*,:;<>?@[]^{|}~", 14),
        ("PWD: {}\n", alphanumerics + "!#$%&*?@^", 18),
        (generate_text(1, 200) + "\nsigning_key = {}", string.ascii_lowercase, 32),
    ]
    secrets = [
        (template, "".join(rng.choices(alphabet, k=k)))
        for template, alphabet, k in cases * 20
    ]
    benign_texts = [
        "postgres://app:${DB_PASSWORD}@db.invalid",
        "postgres://user:password@db.invalid",
        'password = os.environ["WUMPUS_PW"]',
        "token = lexer.advance(),",
        'secret: "{{vault.wumpus}}"',
        "The key word is Donaudampfschifffahrt",
    ]
    actual = find_non_baseline_matches(
        spark, [template.format(secret) for template, secret in secrets] + benign_texts
    )
    assert actual == [[secret] for _, secret in secrets] + [[]] * len(benign_texts)


def test_frequent_identifiers_exclude_keys(spark):
    texts = (
        ["secret wumpusGizmo abcdef1abcdef"] * 3
        + ["plain words"] * 3
        + ["token once", None]
    )
    identifiers = secret_scan.find_frequent_identifiers(
        make_documents_df(spark, enumerate(texts))
    )
    assert identifiers == ["gizmo", "secret", "wumpus"]


@pytest.mark.parametrize(
    "scan", [pii.find_personal_data, pii.mask_personal_data, secret_scan.find_secrets]
)
def test_empty_input_returns_no_rows(spark, scan):
    assert scan(make_documents_df(spark)).collect() == []
