"""Test secret detection against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from hailmill.llm import reports
from hailmill.llm.credentials import OwnershipConfig, find_secrets, redact_secrets
from tests.llm.made_up import (
    documents,
    preserves_clashing_columns,
    make_edge_case_documents,
    with_clashing_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
CREDENTIAL_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)
ACCESS_KEY = "AKIA" + "Q7ZP2M4XW9RT6BCD"
HEX_KEY = "0123456789abcdef" * 2


def find_expected_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, regex, min_length) in enumerate(CREDENTIAL_PATTERNS)
        for match in re.finditer(regex, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def assert_report_matches_reference(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    rows_by_id = {
        row.doc_id: row for row in reports.secret_spans(spark, data_dir).collect()
    }
    assert len(rows_by_id) == len(docs["doc_id"])
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        row, spans = rows_by_id[doc_id], find_expected_spans(text)
        assert row[1:4] == tuple(
            sum(s.startswith(kind) for s in spans) for kind, *_ in CREDENTIAL_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_report_matches_reference_on_sample_documents(spark, sample_dir):
    assert_report_matches_reference(spark, sample_dir)


def test_report_matches_reference_on_random_secret_fragments(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_Key",
        "paſsword",
        "Secret",
        "=",
        " : ",
        "'",
        '"',
        "abc",
        "😀",
        "é\n",
    ]
    fragments += [ACCESS_KEY, ACCESS_KEY[:-1], HEX_KEY[:23], HEX_KEY[:12], "=", " "]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(150)]
    texts += [
        "token=token: abcdefgh",
        f"token={HEX_KEY}",
        None,
        "",
        f"é {ACCESS_KEY} " * 2000,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert_report_matches_reference(spark, str(tmp_path))


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    rows = [(n, f"see {ACCESS_KEY}", f"owner{n % 5}") for n in range(10)]
    rows += [(10 + n, "password=k3Jd9xQ2", "owner0") for n in range(30)]
    rows += [(40, f"a {HEX_KEY}", "owner0"), (41, f"b {HEX_KEY}", None)] * 6
    rows += [
        (42, "password: changeme", "owner0"),
        (43, "use gh_Zx81Lq0PbT47mWc9RkVe now", None),
    ]
    rows += [(50 + n, "build Qm93Xa7Lp0Zt5Rv2Kc8Hn4", f"owner{n}") for n in range(10)]
    findings = find_secrets(documents(spark, rows))
    assert sorted(
        findings.groupBy("kind", "verdict", "repositories", "owners").count().collect()
    ) == [
        ("access", "example", 10, 5, 10),
        ("assign", "live", 30, 1, 30),
        ("assign", "placeholder", 1, 1, 1),
        ("hex", "shared", 2, 2, 2),
        ("opaque", "live", 1, 1, 1),
    ]
    assert "Python" not in findings._jdf.queryExecution().executedPlan().toString()


def test_redaction_masks_only_non_example_secrets(spark):
    redaction_cases = [
        (
            1,
            f"é token = '{HEX_KEY}' 😀 passwd:hunter22",
            "é token = '<SECRET>' 😀 passwd:<SECRET>",
        ),
        (1, "secret=0ther-t3xt", "secret=<SECRET>"),
        *[(None, f"{HEX_KEY[::-1]}!", "<SECRET>!")] * 2,
    ]
    unchanged_rows = [
        (2, ACCESS_KEY, "a"),
        (3, ACCESS_KEY, "b"),
        *make_edge_case_documents(),
    ]
    docs = with_clashing_columns(
        documents(spark, [row[:2] for row in redaction_cases] + unchanged_rows)
    )
    findings = find_secrets(
        docs, OwnershipConfig(example_repositories=2, example_owners=2)
    )
    rows = redact_secrets(docs, findings).collect()
    expected = [row[::2] for row in redaction_cases] + [
        row[:2] for row in unchanged_rows
    ]
    assert sorted((row[:2] for row in rows), key=repr) == sorted(expected, key=repr)
    assert preserves_clashing_columns(rows)


def test_empty_input_has_no_findings(spark):
    docs = documents(spark, [])
    assert (
        find_secrets(docs).collect()
        == redact_secrets(docs, find_secrets(docs)).collect()
        == []
    )
