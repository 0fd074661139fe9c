"""Test PII detection against reference regexes, and pattern bootstrapping on synthetic contexts.

All addresses, numbers and names in these tests are fictitious.
"""

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlmill.llm.identifiers import (
    IDENTIFIER_KINDS,
    find_known_spans,
    mask_spans,
    find_mentions,
)
from crawlmill.llm.personal_data import PersonalData
from crawlmill.llm.queries import personal_data_spans
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_stored_rows,
)
from tests.support import assert_rows_equal, collect_rows
from tests.support import settings as spark_settings

CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    total = sum(extract_digits(match)[::-2]) + sum(
        doubled[digit] for digit in extract_digits(match)[-2::-2]
    )
    return 13 <= len(extract_digits(match)) <= 19 and total % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+-( é\n", "b.c", "0", "255.", "256", "+1 234 5678", CARD_NUMBER]
        )
    )
)
def test_known_format_spans_match_reference_regexes(parts):
    assert find_known_spans("".join(parts)) == reference_pii_spans("".join(parts))


@pytest.mark.parametrize("unit", ["1", "a", "a@", "1.", "1 ", "+1", "a-", "a:", "!"])
def test_repeated_near_matches_are_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_mentions(unit * 100_000 + "x 5")
    assert time.process_time() - start_time < 10


def test_detects_all_known_format_spans_in_sample(spark, sample):
    texts = dict(read_stored_rows(sample, "documents", "doc_id", "text"))
    rows = collect_rows(personal_data_spans(spark, sample))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        known_spans = reference_pii_spans(texts[doc_id])
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in known_spans
        )
        assert counts == [
            sum(span[0] == kind for span in known_spans) for kind in IDENTIFIER_KINDS
        ]
        assert digest == sha256(serialized.encode()).hexdigest() and spans.startswith(
            serialized
        )


def test_bootstrapping_learns_patterns_iteratively_from_seeds(spark):
    seeds = [f"Tel: +44 20 7946 {n:04d}" for n in range(20)]
    local_numbers = [f"555-01{n:02d}" for n in range(10)]
    first_generation = [f"Tel: {number}" for number in local_numbers] + [
        f"ring {number}" for number in local_numbers
    ]
    ambiguous = [f"see +44 20 7946 {n:04d}" for n in range(8)] + [
        f"see {n}" for n in range(8)
    ]
    duplicates = ["fax +44 20 7946 0001"] * 30
    test_texts = [
        "ring 0800 123456",
        "\U0001f600 0800 123456",
        "see AB123456",
        "fax AB6543",
        "Tel: 42",
    ]
    rows = [
        *enumerate(test_texts),
        *enumerate(seeds + first_generation + ambiguous + duplicates, 100),
    ]
    detector = PersonalData(make_documents_df(spark, rows))
    assert_rows_equal(
        detector.patterns.drop("confidence"), [("tel: *", "phone"), ("ring *", "phone")]
    )
    assert_rows_equal(
        detector.discoveries.select("instance", "generation"),
        [*((number, 1) for number in local_numbers), ("0800 123456", 2)],
    )
    spans = dict(collect_rows(detector.spans().filter("doc_id < 100")))
    assert spans == {
        0: [("identifier", 5, 16)],
        1: [("identifier", 2, 13)],
        2: [],
        3: [],
        4: [],
    }
    assert detector.redacted().filter("doc_id = 0").first().text == "ring [IDENTIFIER]"


def test_preserves_edge_case_rows_and_masks_only_pii_spans(spark):
    pii_rows = [
        (4, f"é a.b@mail.test, {CARD_NUMBER}"),
        *[(None, "x " * 50_000 + "10.0.0.1")] * 2,
    ]
    masked_rows = [(4, "é [EMAIL], [CARD]"), *[(None, "x " * 50_000 + "[IP]")] * 2]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + pii_rows)
    detector = PersonalData(docs_df)
    expected = [
        (doc_id, len(reference_pii_spans(text)))
        for doc_id, text in EDGE_CASE_ROWS + pii_rows
    ]
    assert_rows_equal(detector.spans().selectExpr("doc_id", "size(spans)"), expected)
    with spark_settings(spark, NO_BROADCAST_SETTINGS):
        assert_rows_equal(
            detector.redacted(),
            collect_rows(make_documents_df(spark, EDGE_CASE_ROWS + masked_rows)),
        )


def test_masking_known_formats_avoids_shuffle_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("crawlmill.llm.rows.MAX_BROADCAST_ENTRIES", 10)
    docs_df = make_documents_df(
        spark, [(n, f"write to user{n}@mail.test") for n in range(50)]
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        redacted_df = PersonalData(docs_df).redacted().select("text")
        assert (
            "Exchange hashpartitioning"
            not in redacted_df._jdf.queryExecution().simpleString()
        )
        assert_rows_equal(redacted_df, [("write to [EMAIL]",)] * 50)


def test_masks_overlapping_and_adjacent_spans():
    text = f"u@10.0.0.1.test {CARD_NUMBER} 10.0.0.2"
    assert mask_spans(text, find_known_spans(text)) == "[EMAIL] [CARD] [IP]"


def test_empty_table(spark):
    detector = PersonalData(make_documents_df(spark, []))
    assert_rows_equal(detector.spans(), [])
    assert_rows_equal(detector.redacted(), [])
