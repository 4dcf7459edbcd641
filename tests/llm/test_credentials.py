"""Test secret detection and redaction. All keys, passwords and hosts here are fake."""

import random
import re
from hashlib import sha256

from closebook.llm.credentials import find_secrets, redact_secrets
from closebook.llm.queries import secret_spans
from tests.comparing import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp0Key/" * 3 + "madeUp1"
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def detect_credential_values(spark, *texts, **options):
    findings_df = find_secrets(documents(spark, enumerate(texts)), **options)
    values = [[] for _ in texts]
    for doc_id, start, end, kind in to_sorted_tuples(
        findings_df, "doc_id", "value_start", "end", "kind"
    ):
        values[doc_id].append((kind, texts[doc_id][start:end]))
    return values


def test_strong_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        *[
            "token",
            "Api_Key",
            "ſecret",
            "PASSWD",
            "=",
            ":",
            " ",
            '"',
            "'",
            "\n\n",
            "é",
            "🙂",
        ],
        *["abc", "abcdef", "0123456789ab", "AKIA", "ABCDEFGH", "token=token: abcdefg"],
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=60)) for _ in range(300))]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def compute_expected_findings(text):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                STRONG_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        counts = [
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        ]
        return counts, [span[2] for span in spans]

    actual = to_sorted_tuples(secret_spans(spark, str(tmp_path)))
    assert len(actual) == len(texts) and all(
        sum(row[n] for row in actual) for n in (1, 2, 3)
    )
    for doc_id, *counts, digest, spans in actual:
        expected_counts, strong_spans = compute_expected_findings(texts[doc_id])
        assert counts == expected_counts
        assert digest == sha256(",".join(strong_spans).encode()).hexdigest()
        assert set(strong_spans) <= set(spans.split(","))


def test_weak_findings_require_complementary_match_in_same_paragraph(spark):
    assert detect_credential_values(
        spark,
        f"checksum {FAKE_SECRET_KEY}",
        f"🙂 {FAKE_ACCESS_KEY_ID} goes with\n{FAKE_SECRET_KEY}",
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}",
        "user=kim, see https://docs.example.com/help",
        f"pwd=abc and {FAKE_SECRET_KEY}",
        "Server=db.example.com;Uid=kim;Pwd=s3!x;",
        "redis://kim:pa55@cache.example.com:6379/0",
        "user: kim password: abcdefgh",
    ) == [
        [],
        [("access", FAKE_ACCESS_KEY_ID), ("random", FAKE_SECRET_KEY)],
        [("access", FAKE_ACCESS_KEY_ID)],
        [],
        [],
        [("host", "db.example.com"), ("login", "kim"), ("passcode", "s3!x")],
        [("userinfo", "pa55"), ("url", "cache.example.com:6379")],
        [("login", "kim"), ("assign", "abcdefgh")],
    ]


def test_proximity_limit_is_exact_across_bucket_boundaries(spark):
    cases = [(offset, gap) for offset in range(0, 24, 3) for gap in (20, 21)]
    texts = (
        " " * offset + FAKE_ACCESS_KEY_ID + " " * gap + FAKE_SECRET_KEY
        for offset, gap in cases
    )
    actual = detect_credential_values(spark, *texts, reach=20)
    assert [len(findings) for findings in actual] == [
        2 if gap == 20 else 1 for _, gap in cases
    ]


def test_redaction_masks_values_once_and_preserves_other_content(spark):
    filler = "é" * 300_000
    secret_rows = {
        (1, f'token = "{"ab" * 20}" 🙂 {FAKE_ACCESS_KEY_ID}'): (
            'token = "<X>" 🙂 <X>',
            2,
        ),
        (None, f"{filler} {FAKE_ACCESS_KEY_ID} {filler}"): (
            f"{filler} <X> {filler}",
            1,
        ),
        (2, "uid=a pwd=b " * 2000): ("uid=<X> pwd=<X> " * 2000, 4000),
    }
    rows = [*EDGE_CASE_ROWS, *secret_rows, *secret_rows]
    docs_df = with_conflicting_columns(documents(spark, rows), "redactions")
    redacted_df = redact_secrets(docs_df, mask="<X>")
    expected = [(row[0], *secret_rows.get(row, (row[1], 0))) for row in rows]
    actual = to_sorted_tuples(redacted_df, "doc_id", "text", "redactions")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_columns_preserved(redacted_df)
