from __future__ import annotations

import random
import re

from cinetally.llm.pii import KINDS, find_personal_data, find_spans, passes_luhn, redact, redact_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            found += [(kind, *m.span())] if valid else []
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def test_anchors_find_what_whole_patterns_find():
    rng = random.Random(8)
    # Made-up fragments that run into each other.
    parts = ["a.b", "@", "x.org", ".", "-", " ", "+", "1", "22", "255", "256", ".0.", "4111 1111 1111 1111", "+1 (555) 555-0100", "(", "é", "10.0.0.1", "007"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert [s for s in find_spans(text) if s[0] in PATTERNS] == by_pattern(text), text


def test_further_kinds_and_redaction(spark):
    # All values are made up for the test.
    texts = [
        'é my token = "ab12cd34ef" and IBAN GB82 WEST 1234 5698 7654 32.',
        "see https://joe:pw@host.example/x and https://plain.example/",
        "tokens and accounts are fine",
        "mail joe@example.com now",
        None,
        "",
    ]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, start int")
    found = [[(s.kind, (t or "")[s.start : s.end]) for s in r.spans] for t, r in zip(texts, find_personal_data(docs).collect(), strict=True)]
    assert found[0] == [("account", "ab12cd34ef"), ("account", "GB82 WEST 1234 5698 7654 32")]
    assert ("address", "https://joe:pw@host.example/x") in found[1] and len([f for f in found[1] if f[0] == "address"]) == 1
    assert found[2:] == [[], [("email", "joe@example.com")], [], []]
    assert [r.text for r in redact(docs).collect()] == [
        'é my token = "[ACCOUNT]" and IBAN [ACCOUNT].', "see [ADDRESS] and https://plain.example/", texts[2], "mail [EMAIL] now", None, "",
    ]
    assert find_personal_data(docs.limit(0)).count() == redact(docs.limit(0)).count() == 0


def test_account_values_of_any_length_after_cues_in_any_case():
    # All values are made up for the test.
    for cue in ("API key: ", "API Key=", "apiKey = ", "İİ Token ", "Account No. ", "toKEN: "):
        for value in ("ab12cd34", "0f" * 100, "k9_-" * 5000 + "z"):
            text = f"{cue}{value}."
            found = [(text[start:end]) for kind, start, end in find_spans(text) if kind == "account"]
            assert found == [value], cue
    assert find_spans("API keys and account numbers are fine") == []


def test_long_runs_take_time_in_proportion():
    for text in ("1" * 300_000, "a" * 300_000 + "@" * 1000, "1.1." * 50_000, "+1 " * 50_000, "@a" * 100_000, "token=" + "x-token-" * 50_000):
        find_spans(text)


def test_whole_secrets_and_no_ordinary_words():
    # All values are made up for the test.
    jwt, encoded = "eyJhbGciOi.eyJzdWIiOi.abcd3", "aGVsbG8gd29+bGQgd29ybGQ/d29=="
    secrets = {
        "password: P@ssw0rd!": "P@ssw0rd!",
        "password=hunterhunter": "hunterhunter",
        f"token: {jwt}": jwt,
        f"secret = {encoded} and more": encoded,
        '{"client_secret": "two words", "id": 7}': "two words",
        "the password is hunter22, he said": "hunter22",
        "DB_PASSWORD='x y;z.'": "x y;z.",
        "api_key=9f8e7d.": "9f8e7d",
        "secret key: k#4%": "k#4%",
        "my password is secret=hunterhunter": "hunterhunter",
    }
    for text, value in secrets.items():
        assert [text[a:b] for kind, a, b in find_spans(text) if kind == "account"] == [value], text
        assert redact_text(text, find_spans(text)).count("[ACCOUNT]") == 1
    ordinary = ["tokenizer-2024", "token 2024-01-02 released", "a token of 123 words", "accountant2024xy", "account 2024-01-02", "secret: no",
                "the secret garden", "password", "token:", "tokens: 123456", "account 03-04-2021 was closed"]
    assert [find_spans(text) for text in ordinary] == [[]] * len(ordinary)
