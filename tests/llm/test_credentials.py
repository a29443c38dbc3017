import random
import re

from creditloom.llm.credentials import DETECTORS, find_credentials, redact_credentials
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

# Every credential, account and host in this file is fake test data.
ACCESS_KEY_ID = "AKIA" + "TEST" * 4
BARE_SECRET_KEY = "NotAReal/Key" * 3 + "Zz09"
HEX_DIGITS = "0123456789abcdef"

LINKED_CREDENTIAL_CASES = [
    (
        f"{ACCESS_KEY_ID} {BARE_SECRET_KEY}",
        [("access", ACCESS_KEY_ID), ("linked_key", BARE_SECRET_KEY)],
    ),
    (
        f"😀 é {BARE_SECRET_KEY}\n{ACCESS_KEY_ID}",
        [("linked_key", BARE_SECRET_KEY), ("access", ACCESS_KEY_ID)],
    ),
    (f"{ACCESS_KEY_ID}\n \r\n{BARE_SECRET_KEY}", [("access", ACCESS_KEY_ID)]),
    (
        f"{ACCESS_KEY_ID}{' ' * 256}{BARE_SECRET_KEY}",
        [("access", ACCESS_KEY_ID), ("linked_key", BARE_SECRET_KEY)],
    ),
    (
        f"{BARE_SECRET_KEY}{' ' * 256}{ACCESS_KEY_ID}",
        [("linked_key", BARE_SECRET_KEY), ("access", ACCESS_KEY_ID)],
    ),
    (f"{ACCESS_KEY_ID}{' ' * 257}{BARE_SECRET_KEY}", [("access", ACCESS_KEY_ID)]),
    (f"{BARE_SECRET_KEY} password=short {HEX_DIGITS}", [("hex", HEX_DIGITS)]),
    ("user=sam host=db.example.test, see https://example.test/help", []),
    (
        "login: 'sam'\nPASSWORD = 'tulip7'",
        [("linked_account", "sam"), ("linked_assign", "tulip7")],
    ),
    (
        "pg://sam:tulip7@db.example.test:5432/x",
        [
            ("linked_url_password", "tulip7"),
            ("linked_endpoint", "db.example.test:5432"),
        ],
    ),
    (
        f"endpoint=https://api.test token={HEX_DIGITS}",
        [("linked_endpoint", "api.test"), ("assign", HEX_DIGITS), ("hex", HEX_DIGITS)],
    ),
]


def reference_strong_matches(text: str, group: int = 1) -> list[tuple[str, int, int]]:
    """Return the matches that need no linked match, by start offset. Applies the regexes first, then filters by length."""
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    matches = [
        (kind, match, min_length)
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span(group))
        for kind, match, min_length in matches
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_matches_equal_regex_reference(spark):
    rng = random.Random(16)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "TESTTEST",
        "0a1b2c3d",
    ]
    fragments += ["é", "😀", "\n\n", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=80)) for _ in range(400)),
    ]
    texts += [
        f"token=secret = {HEX_DIGITS}",
        f"é {HEX_DIGITS} " * 20_000,
        "word " * 400_000 + ACCESS_KEY_ID,
        "f" * 500_000,
    ]
    rows = list(enumerate(texts))
    docs_df = with_conflicting_columns(
        documents(spark, rows + rows[:100]), "kind", "start", "version"
    )
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in reference_strong_matches(text or "")
    ]
    assert_same_rows(
        find_credentials(docs_df)
        .filter("is_sure")
        .select("doc_id", "kind", "start", "end"),
        expected,
    )


def test_weak_candidates_require_nearby_complementary_match(spark):
    actual = [[] for _ in LINKED_CREDENTIAL_CASES]
    for row in (
        find_credentials(documents(spark, enumerate(dict(LINKED_CREDENTIAL_CASES))))
        .orderBy("start", "number")
        .collect()
    ):
        text = LINKED_CREDENTIAL_CASES[row.doc_id][0]
        assert (
            text[row.start : row.end].encode()
            == text.encode()[row.byte_start : row.byte_end]
        )
        actual[row.doc_id].append((row.kind, text[row.start : row.end]))
    assert actual == [matches for _, matches in LINKED_CREDENTIAL_CASES]


def _reference_linked_matches(
    text: str, max_distance: int
) -> list[tuple[str, int, int]]:
    """Return the weak candidates that should be reported, by comparing all pairs of matches within a paragraph."""
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    candidates = [
        (
            detector,
            *match.span(1),
            sum(offset < match.start(1) for offset in paragraph_breaks),
        )
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[1]) >= detector.weak_from
    ]
    return [
        (f"linked_{detector.kind}", start, end)
        for detector, start, end, paragraph in candidates
        if end - start < (detector.sure_from or len(text))
        and any(
            (detector.role == "secret") != (other.role == "secret")
            and max(start - other_end, other_start - end) <= max_distance
            for other, other_start, other_end, other_paragraph in candidates
            if other_paragraph == paragraph
        )
    ]


def test_linked_matches_equal_pairwise_reference(spark):
    rng = random.Random(33)
    fragments = [
        ACCESS_KEY_ID,
        BARE_SECRET_KEY,
        HEX_DIGITS,
        "user=sam",
        "password=tulip7",
        "host=db.example.test",
        "pg://a:b@c.test",
        "\n\n",
    ]
    texts = [
        "".join(
            f"{fragment} {'é' * rng.randrange(50)} "
            for fragment in rng.choices(fragments, k=12)
        )
        for _ in range(300)
    ]
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in _reference_linked_matches(text, 30)
    ]
    assert (
        500
        < len(expected)
        < sum(len(_reference_linked_matches(text, 300)) for text in texts)
    )
    linked_df = find_credentials(documents(spark, enumerate(texts)), reach=30).filter(
        "NOT is_sure"
    )
    assert_same_rows(linked_df.select("doc_id", "kind", "start", "end"), expected)


def test_redaction_replaces_only_reported_spans(spark, capsys):
    cases = [
        (1, f"é token={HEX_DIGITS}x 😀 {ACCESS_KEY_ID}", "é token=# 😀 #"),
        (1, f"{HEX_DIGITS}!", "#!"),
        (None, f"({HEX_DIGITS})", "(#)"),
    ]
    cases += [(2, "user=sam password=tulip7", "user=# password=#")] * 2 + [
        (3, text, text) for text in EDGE_CASE_TEXTS
    ]
    redacted_df = redact_credentials(
        with_conflicting_columns(
            documents(spark, [case[:2] for case in cases]), "spans"
        ),
        "#",
    )
    assert_same_rows(
        redacted_df,
        [(doc_id, expected_text, "clash") for doc_id, _, expected_text in cases],
    )
    redacted_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_redacting_empty_input_returns_no_rows(spark):
    assert collect_rows(redact_credentials(documents(spark, []))) == []
