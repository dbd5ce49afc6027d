"""Tests for secret detection in prose, code and configuration. All credentials are fake."""

import pytest

from tasklane.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.corpus import BLANK_TEXTS, documents, collect_sorted_tuples

FAKE_SECRET = "m@de-Up!42"
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 2


def extract_secrets(text):
    return [
        (secret.kind, text[secret.start : secret.end]) for secret in find_secrets(text)
    ]


@pytest.mark.parametrize(
    ("text", "secrets"),
    [
        (
            f"😀 \"API_Key\" :  '{FAKE_HEX_SECRET}'",
            [("assign", FAKE_HEX_SECRET), ("hex", FAKE_HEX_SECRET)],
        ),
        (
            f"{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} {FAKE_HEX_SECRET[1:]} {FAKE_HEX_SECRET.upper()}",
            [("access", FAKE_ACCESS_KEY)],
        ),
        ("mytoken=abcdefgh token=abcdefg", [("assign", "abcdefgh")]),
        ("token=secret: abcdefgh", []),
        ("toKen=abcdefgh", []),
    ],
)
def test_patterns(text, secrets):
    assert extract_secrets(text) == secrets


@pytest.mark.parametrize(
    "template",
    [
        'db_pwd = "{}"',
        "const signingKey: string = `{}`;",
        'dbPass := "{}"',
        "'passphrase' => '{}',",
        'settings["credentials"] = b"{}"',
        'connect(host="db", password="""{}""")',
        "spring.datasource.password={}\n",
        "database:\n  private-key: {} # rotate yearly",
        'url = "Server=db;Pwd={};Timeout=5"',
        "run --password={}",
        '#define MASTER_KEY "{}"',
        "<password>{}</password>",
        'pwd = given || "{}"',
    ],
)
def test_detects_literal_assigned_to_sensitive_name(template):
    assert extract_secrets(template.format(FAKE_SECRET)) == [("literal", FAKE_SECRET)]


@pytest.mark.parametrize(
    "use",
    [
        "pwd = a",
        "b = a\nself.pwd = b",
        'pwd = "v2" + a',
        "PWD=${a}",
        'auth = f"Basic {a}"',
    ],
)
def test_detects_constant_propagated_to_sensitive_name(use):
    assert extract_secrets(
        f'a = "0ld-v@lue"; a = "{FAKE_SECRET}"\n{use}\na = "l@ter-1"'
    ) == [("propagated", FAKE_SECRET)]


@pytest.mark.parametrize(
    "text",
    [
        f'greeting = "{FAKE_SECRET}"; password_hint = "{FAKE_SECRET}"; compass = "{FAKE_SECRET}"',
        f'if pwd == "{FAKE_SECRET}": pass',
        'pwd = read_pwd2("db"); pwd = self.given; pwd = "${DB_PWD}"; pwd = "<your pwd>"',
        "The secret: simple. Don't tell anyone.",
        "secret: |\n  There is no secret to it,\n  but to practise every day.",
        f"db:\n  pwd: |\n  host: {FAKE_SECRET}",
    ],
)
def test_no_false_positives_on_benign_text(text):
    assert extract_secrets(text) == []


@pytest.mark.parametrize(
    ("template", "line_break"),
    [
        ('private_key = """{}"""', "\n"),
        ("const privateKey = `{}`;", "\r\n"),
        ('"private_key": "{}",', "\\n"),
        ("tls:\n  private_key: |-\n    {}\n  port: 443", "\n    "),
    ],
)
def test_detects_entire_multiline_key(template, line_break):
    header, footer = (f"-----{marker} MADE UP KEY-----" for marker in ("BEGIN", "END"))
    key = line_break.join([header, "bWFkZSB1cCBmb3Ig", "dGhlIHRlc3Q+", footer])
    assert extract_secrets(template.format(key)) == [("literal", key)]


def test_propagates_constant_through_long_assignment_chain():
    text = f'a = "{FAKE_SECRET}"\n' + "a = a + a\n" * 20_000 + "pwd = a"
    assert extract_secrets(text) == [("propagated", FAKE_SECRET)]


@pytest.mark.parametrize(
    "piece",
    ["z", "a.", "a--", "a=+", "a= +", 'a="', "a: b ", "<a>", "a=`\n", " a: |\n"],
)
def test_detects_secret_after_long_repetitive_input(piece):
    assert extract_secrets(f'{piece * 50_000}\npwd = "{FAKE_SECRET}"') == [
        ("literal", FAKE_SECRET)
    ]


def test_edge_case_rows(spark):
    padding = "é😀 " * 100_000
    rows = [
        *enumerate(BLANK_TEXTS),
        *[(3, f"{FAKE_ACCESS_KEY} ok")] * 2,
        (None, f"{padding}token={FAKE_HEX_SECRET}!"),
    ]
    start = len(padding) + len("token=")
    pattern_findings = [
        (kind, start, start + 32, None, 1.0) for kind in ("assign", "hex")
    ]
    assert collect_sorted_tuples(scan_secrets(documents(spark, rows))) == [
        (
            None,
            [*pattern_findings, ("literal", start, start + 33, "token", 0.8)],
            f"{padding}token=[SECRET]",
        ),
        *[(doc_id, [], text) for doc_id, text in enumerate(BLANK_TEXTS)],
        *[(3, [("access", 0, 16, None, 1.0)], "[SECRET] ok")] * 2,
    ]


def test_redacts_long_text_with_many_secrets(spark):
    docs = documents(spark, [(1, f"é {FAKE_ACCESS_KEY}\n" * 100_000)])
    assert scan_secrets(docs).select("redacted").first()[0] == "é [SECRET]\n" * 100_000


def test_empty_input(spark):
    assert collect_sorted_tuples(scan_secrets(documents(spark, []))) == []
