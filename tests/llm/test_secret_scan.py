"""Tests for secret scanning against a pure-Python reference. All credentials are fake and grant no access."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from cityhum.llm import queries, secret_scan
from cityhum.llm.secret_scan import SecretScan, ExampleThresholds
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tests.support import get_physical_plan, collect_sorted_rows

# Secret kind -> (regex, capture group of the value, minimum value length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FAKE_SECRET = "zq_7Kp2Vx9LmB4tR8wYc3Nd"


def reference_matches(text: str | None) -> list[tuple[str, int, int, str]]:
    """Return (kind, start, end, value) for every match, ordered by start and then by kind as listed in PATTERNS."""
    matches = (
        (kind, *match.span(), match[group])
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return sorted(matches, key=lambda match: match[1])


def run_secret_scan(
    spark, rows, thresholds: ExampleThresholds = ExampleThresholds()
) -> SecretScan:
    """Scan (text, repository, owner) rows, assigning sequential document IDs from 0."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "repo": pa.string(),
        "user": pa.string(),
    }
    return SecretScan(
        table(
            spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], **column_types
        ),
        "repo",
        "user",
        thresholds,
    )


def collect_secrets(scan: SecretScan) -> list[list]:
    return [row.secrets for row in scan.findings().orderBy("doc_id").collect()]


def test_findings_and_ownership_counts_match_reference(spark):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ApiKey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += [
        "AKIA",
        "MADEUP00TESTONLY",
        "0123456789ab",
        "abc",
        "token=",
        "secret:",
    ]
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        'token=token = "abcdefgh"',
        *("".join(rng.choices(fragments, k=40)) for _ in range(600)),
    ]
    rows = [
        (text, rng.choice(["a", "b", None]), rng.choice(["x", "y", "z", None]))
        for text in texts
    ]
    scan = run_secret_scan(spark, rows)

    repos_by_value = defaultdict(set)
    for text, repository, owner in rows:
        tokens = (
            token
            for token in re.findall(r"(?a)[\w+/-]{16,}={0,2}", text or "")
            if re.search("[0-9]", token)
        )
        for value in (*tokens, *(match[3] for match in reference_matches(text))):
            repos_by_value[value].add((owner, repository))
    counts = {
        value: (len(repos), len({owner for owner, _ in repos}))
        for value, repos in repos_by_value.items()
    }
    assert collect_sorted_rows(
        scan.ownership(), "digest", "n_repositories", "n_owners"
    ) == sorted(
        (hashlib.sha256(value.encode()).digest(), *count)
        for value, count in counts.items()
    )
    for text, secrets in zip(texts, collect_secrets(scan), strict=True):
        actual = [
            (*secret[:3], secret.n_repositories, secret.n_owners)
            for secret in secrets
            if secret.kind != "owned"
        ]
        assert actual == [
            (*match[:3], *counts[match[3]]) for match in reference_matches(text)
        ]


def test_verdict_depends_on_owner_and_repository_counts(spark):
    cases = {
        "live": ("k3Yf9xQ2mZ", [(f"r{n}", "ann") for n in range(9)]),
        "shared": ("p7Lw4nVb8c", [("r", "ann"), ("r", "bo")] * 3),
        "example": ("t5Hs1dGj6e", [("r", "ann"), ("r", "bo"), ("r", None)]),
        "placeholder": ("CHANGE_ME_1", [("r", "ann")]),
    }
    rows = [
        (f"secret: {value}", *repo_key)
        for value, repo_keys in cases.values()
        for repo_key in repo_keys
    ]
    fork_rows = [("token=u2Xa7qPz4r", f"r{n}", "ann" if n else "bo") for n in range(4)]
    verdicts = [
        secret.verdict
        for (secret,) in collect_secrets(
            run_secret_scan(spark, rows + fork_rows, ExampleThresholds(3, 4))
        )
    ]
    assert (
        verdicts
        == [verdict for verdict, (_, repo_keys) in cases.items() for _ in repo_keys]
        + ["example"] * 4
    )


def test_unknown_token_is_reported_only_below_owner_threshold(spark):
    def scan_with_owners(n_owners: int) -> list[list[tuple]]:
        rows = [(f"é Bearer {FAKE_SECRET}.", "r", f"owner{n}") for n in range(n_owners)]
        scan = run_secret_scan(spark, [*rows, (f"token={FAKE_SECRET}", "r", "owner0")])
        return [
            [tuple(secret[:4]) for secret in secrets]
            for secrets in collect_secrets(scan)
        ]

    assert scan_with_owners(1) == [
        [("owned", 9, 32, "live")],
        [("assign", 0, 29, "live")],
    ]
    assert scan_with_owners(3) == [[], [], [], [("assign", 0, 29, "example")]]


def test_clean_texts_produce_no_findings(spark):
    texts = [
        *(generate_text(seed, language="de") for seed in range(20)),
        "https://news.invalid/2026/05/how-we-rebuilt-the-old-bridge and src/main/Base64EncodingHelper",
        "backup_2026-05-12T08-15-30 SOME_LONG_CONSTANT_NAME_2 4111-1111-1111-1111",
        "id 3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a, token: short",
    ]
    assert collect_secrets(
        run_secret_scan(spark, [(text, "r", "ann") for text in texts])
    ) == [[]] * len(texts)


def test_finds_all_secrets_in_very_long_text(spark):
    text = (
        "".join(f"😀 password=pw{n:06d} " for n in range(30_000))
        + "f" * 500_000
        + " token"
        + " " * 100_000
    )
    (secrets,) = collect_secrets(run_secret_scan(spark, [(text, "r", "ann")]))
    assert [tuple(secret[:3]) for secret in secrets] == [
        match[:3] for match in reference_matches(text)
    ]


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    docs = table(
        spark,
        [(None, "token=k3Yf9xQ2mZ")] * 2 + [(None, None)],
        doc_id=pa.int64(),
        text=pa.string(),
    )
    docs = docs.selectExpr(
        "*",
        "1 AS row",
        "2 AS hex",
        "3 AS owner",
        "4 AS repository",
        "5 AS `a.b`",
        "6 AS secrets",
    )
    findings_df = SecretScan(docs, repository="owner", owner="a.b").findings()
    assert collect_sorted_rows(findings_df) == [
        (None, []),
        *[(None, [("assign", 0, 16, "live", 1, 1)])] * 2,
    ]
    assert (
        run_secret_scan(spark, []).findings().collect()
        == run_secret_scan(spark, []).ownership().collect()
        == []
    )


def test_scan_uses_no_python_udfs_and_materializes_no_plaintext_secrets(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        secret_scan, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(
            run_secret_scan(spark, [("token=k3Yf9xQ2mZ", "r", "ann")]).findings()
        ),
    )
    assert "k3Yf9xQ2mZ" not in str([df.collect() for df in materialized_dfs])


def test_query_reports_all_matches_in_sample_corpus(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = queries.document_secrets(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.n_live for row in rows
    )
    for row in rows:
        matches = reference_matches(texts[row.doc_id])
        spans = [f"{kind}:{start}:{end}" for kind, start, end, _ in matches]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(m[0] == kind for m in matches) for kind in PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("owned")
        ] == spans
