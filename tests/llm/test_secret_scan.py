import hashlib
import random
import re

from pyspark.sql.functions import explode

from riskloom.llm.jobs import secret_findings
from riskloom.llm.secret_scan import BASE_RULES, SecretLedger, SecretRule
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import column, make_df, records

# All credentials in this file are fake test values.
HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
VERSIONS_SCHEMA = "path string, revision int, text string"


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_matches_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += ["abcdefg", HEX_SECRET, HEX_SECRET[1:], AWS_ACCESS_KEY[:15]]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [
        None,
        "",
        HEX_SECRET,
        HEX_SECRET,
        "token=secret: abcdefghij",
        f"é {HEX_SECRET}" * 30_000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row, text in zip(
        secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect(),
        texts,
        strict=True,
    ):
        spans = reference_secret_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row)[1:] == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]


def test_scans_only_new_text_rule_pairs_and_reports_findings_for_every_path(
    spark, tmp_path
):
    def scan(history, rules):
        ledger = SecretLedger(spark, str(tmp_path / "ledger"), rules)
        findings = records(
            ledger.find(make_df(spark, VERSIONS_SCHEMA, history)).orderBy(
                "path", "revision"
            )
        )
        scanned_pair_count = ledger.entries().select(explode("rule_versions")).count()
        return [
            [secret["kind"] for secret in row["secrets"]] for row in findings
        ], scanned_pair_count

    history = [("a", 1, HEX_SECRET), ("a", 2, "pin 1234"), ("b", 1, HEX_SECRET)]
    assert (
        scan(history, BASE_RULES)
        == scan(history, BASE_RULES)
        == ([["hex"], [], ["hex"]], 2 * 3)
    )
    history += [("c", 1, HEX_SECRET), ("c", 2, AWS_ACCESS_KEY)]
    assert scan(history, BASE_RULES) == (
        [["hex"], [], ["hex"], ["hex"], ["access"]],
        3 * 3,
    )
    updated_rules = [
        *BASE_RULES[:2],
        SecretRule("hex", "[0-9a-f]{40,}"),
        SecretRule("pin", r"pin \d{4}"),
    ]
    assert scan(history, updated_rules) == (
        [[], ["pin"], [], [], ["access"]],
        3 * 3 + 3 * 2,
    )


def test_redaction_masks_merged_secret_spans_and_preserves_other_text(spark, tmp_path):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        f'\ufeff😀 token = "{HEX_SECRET}"\ufeff and {AWS_ACCESS_KEY}{HEX_SECRET} é': '\ufeff😀 #"\ufeff and # é',
        f"a {private_key} b ghp_{'x' * 36} xoxb-{'1' * 12} eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}": "a # b # # #",
        "ftp://user:pass@example.org/": "ftp#example.org/",
        f"{HEX_SECRET} é " * 30_000: "# é " * 30_000,
        HEX_SECRET: "#",
        "token = short": "token = short",
        "": "",
        None: None,
    }
    df = with_conflicting_columns(
        documents(spark, [*cases] * 2, [None] * 16),
        "secrets",
        "secrets__blob",
        "blob",
        "rule_versions",
    )
    redacted_df = SecretLedger(spark, str(tmp_path / "ledger")).redact(
        df, "#", "n_chars"
    )
    assert redacted_df.dtypes == df.dtypes
    expected = [
        (text, None if text is None else len(text), "mine") for text in cases.values()
    ] * 2
    actual = redacted_df.select("text", "n_chars", "secrets").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_leaves_ledger_empty(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    assert (
        column(ledger.find(documents(spark, [])), "secrets") == []
        and ledger.entries().isEmpty()
    )
