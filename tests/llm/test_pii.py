"""All names, numbers, addresses and keys in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from inkmeter.llm.pii.detection import detect_pii, mask_personal_data
from inkmeter.llm.pii.labelers import find_candidates
from inkmeter.llm.pii.model import estimate_accuracies
from inkmeter.llm.queries import personal_data_report
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    stored_rows,
    with_conflicting_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(text)[::-1])
    )
    return 14 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_id(spark, texts) -> dict[int, list]:
    return {
        row.doc_id: row.spans
        for row in detect_pii(documents(spark, texts)).drop("text").collect()
    }


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.co",
        "@x.y",
        "1.2.3.4",
        "255",
        "256",
        "0007",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555)",
    ]
    fragments += [
        "010-9999",
        "+",
        ".",
        ".",
        "-",
        "_",
        " ",
        " ",
        "\n",
        "é",
        "😀",
        "x",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    spans_by_id = collect_spans_by_id(spark, texts)
    for doc_id, text in enumerate(texts):
        assert [
            (span.kind, span.start, span.end)
            for span in spans_by_id[doc_id]
            if span.base
        ] == find_reference_spans(text), text


def test_sample_data_report_matches_reference(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"] for row in stored_rows(medium_data, "documents")
    }
    report = personal_data_report(spark, medium_data).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        text = texts[row.doc_id]
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_spans(text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_DETECTORS
        ]
        secret_spans = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer(r'token = "(\w+)"', text)
        ]
        assert set(filter(None, row.spans.split(","))) == {*base_spans, *secret_spans}


def test_labeler_votes_add_spans_without_false_positives(spark):
    cases = {
        "Write to jo [at] mailhost [dot] org today": [
            ("email", "jo [at] mailhost [dot] org")
        ],
        "Please call me on 020 7946 0958.": [("phone", "020 7946 0958")],
        "Call +1 (212) 555-0142 now": [("phone", "+1 (212) 555-0142")],
        "Pay DE89 3704 0044 0532 0130 00 soon": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "His SSN is 123-45-6789.": [("ssn", "123-45-6789")],
        "born on 1984-02-29 in a town": [("birthdate", "1984-02-29")],
        "the client 2001:db8::8a2e:7334 left": [("ip", "2001:db8::8a2e:7334")],
        'api_key = "q7Zk2mW9xT4bN8vC1sD5"': [("secret", "q7Zk2mW9xT4bN8vC1sD5")],
        "She lives at 12 Invented Elm Street now": [
            ("address", "12 Invented Elm Street")
        ],
        "Contact Jane Doe or Dr. Zorvan Quell": [
            ("name", "Jane Doe"),
            ("name", "Zorvan Quell"),
        ],
        "order 123-45-6789 shipped on 2024-05-01 at 10:20:30 to New Town": [],
        "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0, token = xxxxxxxxxxxxxxxxxxxx0000": [],
        "DE00 3704 0044 0532 0130 00 and 4111 1111 1111 1112 and 1.2.3.456 and Mr Buy Buy Buy": [],
    }
    spans_by_id = collect_spans_by_id(spark, list(cases))
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans_by_id[doc_id]
        ] == expected


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.65, 0.85, 0.75])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((40_000, 4)) < accuracies, 1, -1)
        * (rng.random((40_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_accuracies(patterns, counts, np.full(4, 0.8)) == pytest.approx(
        accuracies, abs=0.02
    )


def test_long_repetitive_text_avoids_stack_overflow_and_catastrophic_backtracking(
    spark,
):
    fragments = [
        "a",
        "1",
        "1 ",
        "1.",
        "a.",
        "a@b.",
        "+1 ",
        "Ab ",
        "1:",
        "a-1_",
        "a [at] ",
    ]
    texts = [
        f"{fragment * (60_000 // len(fragment))} @ x@y.zz" for fragment in fragments
    ]
    for doc_id, spans in collect_spans_by_id(spark, texts).items():
        assert (spans[-1].kind, spans[-1].start, spans[-1].end) == (
            "email",
            len(texts[doc_id]) - 6,
            len(texts[doc_id]),
        )


def test_masks_edge_case_rows(spark):
    pii_text = "😀 a@b.co, +1 212 555 0142 and 1.2.3.4@host.org end"
    pii_rows = [
        (None, pii_text, "a"),
        (4, pii_text, "a"),
        (8, "x@y.zz", "a"),
        (8, "x@y.zz", "a"),
    ]
    masked_texts = ["😀 <EMAIL>, <PHONE> and <EMAIL> end"] * 2 + ["<EMAIL>"] * 2
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + pii_rows))
    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    expected = EDGE_CASE_ROWS + [
        (doc_id, text, source)
        for (doc_id, _, source), text in zip(pii_rows, masked_texts)
    ]
    assert_rows_equal(masked_df.select("doc_id", "text", "source"), expected)


def test_masks_document_with_many_spans(spark):
    assert (
        mask_personal_data(documents(spark, ["é a@b.co " * 50_000])).first().text
        == "é <EMAIL> " * 50_000
    )


def test_physical_plan_has_no_python_udfs(spark, small_data):
    texts_df = spark.read.parquet(f"{small_data}/documents.parquet").selectExpr(
        "doc_id AS key", "text"
    )
    for df in (find_candidates(texts_df), personal_data_report(spark, small_data)):
        assert not re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )


def test_empty_table(spark):
    assert detect_pii(documents(spark, [])).collect() == []
