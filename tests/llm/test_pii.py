"""PII detection and redaction tests. All addresses, numbers and accounts are synthetic or published examples."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from kerbline.llm import jobs
from kerbline.llm.pii import CONTEXT_FREE_RECOGNIZERS, find_personal_data, redact
from tests.builders import read_stored_rows
from tests.llm.corpora import documents, make_edge_case_rows, assert_same_rows


def extract_digits(found):
    return [int(digit) for digit in re.findall("[0-9]", found)]


def is_card(found):
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(found)[::-1])
    )
    return 13 <= len(extract_digits(found)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: all(int(octet) <= 255 for octet in found.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_matches(spark, texts):
    rows = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    return [
        [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.pii_spans
        ]
        for row in rows
    ]


def test_context_free_recognizers_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [*"a@.-+ _(𝄞é\n٣", "b@c.d", "1.2.3.4", "256", "000000000000255"]
    fragments += ["4111 1111 1111 1111", "+49 30 1234567", "7"]
    rows = make_edge_case_rows(
        [
            "a@b.c_d@e.f",
            *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)),
        ]
    )
    actual = find_personal_data(
        documents(spark, rows), CONTEXT_FREE_RECOGNIZERS
    ).collect()
    expected = [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    assert {kind for _, spans in expected for kind, *_ in spans} == set(REFERENCE_RULES)
    assert_same_rows(
        [(row.doc_id, [span[:3] for span in row.pii_spans]) for row in actual], expected
    )


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00", 0.85)],
        "IBAN: GB82WEST12345698765432.": [("iban", "GB82WEST12345698765432", 1.0)],
        "GB83WEST12345698765432 and 4111111111111112": [],
        "order 4111111111111111": [("card", "4111111111111111", 0.55)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "(017) 555-7713 is my phone": [("local_phone", "(017) 555-7713", 0.95)],
        "invoice 017-555-7713": [],
        "SSN 123-45-6789 not 666-45-6789": [("ssn", "123-45-6789", 0.9)],
        "routing 111000025, routing 111000026": [("routing_number", "111000025", 0.65)],
        "111000025 on 1.2.1990": [],
        "born on 1.2.1990": [("birth_date", "1.2.1990", 0.55)],
    }
    assert collect_pii_matches(spark, list(expected)) == list(expected.values())


def test_long_runs_and_many_matches_take_linear_time(spark):
    texts = [
        "7" * 500_000,
        "1 " * 200_000,
        "a" * 500_000 + "@",
        "x@y" + ".z" * 200_000,
        "é a@b.c" * 20_000,
    ]
    pii_df = find_personal_data(documents(spark, texts)).orderBy("doc_id")
    span_summary_df = pii_df.select(
        F.size("pii_spans"), F.try_element_at("pii_spans", F.lit(-1)).end
    )
    assert span_summary_df.collect() == [
        (0, None),
        (0, None),
        (0, None),
        (1, 400_003),
        (20_000, 140_000),
    ]


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        None,
        "",
        "clean",
        "a@b.c",
        "𝄞" * 3000 + " +1 (706) 555-3138,\n1.2.3.4 " + "é" * 1100,
    ]
    redacted = (
        redact(find_personal_data(documents(spark, texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted] == [
        *texts[:3],
        "<email>",
        "𝄞" * 3000 + " <phone>,\n<ip> " + "é" * 1100,
    ]


def test_sample_report_matches_reference_without_python_udfs(
    spark, small_data_dir, capsys
):
    report = jobs.personal_data(spark, small_data_dir)
    report.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    spans_by_doc = {
        row["doc_id"]: find_reference_spans(row["text"])
        for row in read_stored_rows(small_data_dir, "documents")
    }
    for row in report.collect():
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in spans_by_doc.pop(row.doc_id)
        )
        assert row[1:5] == tuple(
            serialized_spans.count(f"{kind}:") for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
    assert not spans_by_doc
