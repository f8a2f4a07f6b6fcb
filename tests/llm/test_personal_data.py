"""Tests for PII rules against reference regexes, and for bootstrapping. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from gatecast.llm import queries
from gatecast.llm.personal_data import (
    KINDS,
    find_personal_data,
    mask_spans,
    find_rule_spans,
)
from tests.llm.corpus import collect_by_id, documents, make_dataframe
from tests.support import assert_same_rows, read_pandas


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]


def extract_pii_values(
    spark, texts: list[str], **kwargs
) -> list[list[tuple[str, str]]]:
    rows = collect_by_id(
        find_personal_data(documents(spark, texts), **kwargs).documents
    )
    spans = [rows[doc_id].spans for doc_id in range(len(texts))]
    return [
        [(span.kind, text[span.start : span.end]) for span in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]


def test_rule_spans_match_reference_regexes():
    rng = random.Random(13)
    fragments = [
        *"a@@..-_+ ()é😀１",
        "b.c",
        "1.",
        "1.",
        "0.",
        "255.",
        "256",
        "007",
        "4242",
        "4242 ",
        "+4",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(50_000)]
    assert [list(find_rule_spans(text)) for text in texts] == list(
        map(plain_spans, texts)
    )
    assert {kind for text in texts for *_, kind in find_rule_spans(text)} == set(KINDS)


def test_bootstrapping_iteratively_learns_identifiers_and_patterns_from_seeds(spark):
    local_numbers = [f"555-01{number:02}" for number in range(12)]
    seeds = [f"Call me on +1 202 555 {number:04}" for number in range(100)]
    texts = [
        "Fax: 555-0199",
        "Invoice 555-0177",
        "Call me on Tuesday",
        "Call me on version2b",
        *seeds,
    ]
    texts += [
        f"{context} {number}"
        for number in local_numbers
        for context in ("call me on", "Fax:")
    ]
    detected = extract_pii_values(spark, texts)
    assert detected[:4] == [[("phone", "555-0199")], [], [], []]
    assert detected[-24::2] == [[("phone", number)] for number in local_numbers]
    assert extract_pii_values(spark, texts, max_turns=1)[0] == []


def test_bootstrapping_ignores_duplicates_and_ambiguous_contexts(spark):
    ambiguous_texts = [
        f"see {value}"
        for number in range(20)
        for value in (f"10.0.0.{number}", f"+1 202 555 01{number:02}")
    ]
    texts = [
        "dial 555-0100",
        "see 555-0101",
        *["dial +1 202 555 0100"] * 200,
        *ambiguous_texts,
    ]
    assert extract_pii_values(spark, texts)[:2] == [[], []]


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    seeds_df = make_dataframe(
        spark,
        [("badge", f"EMP-{number}") for number in range(100, 110)],
        "kind string, value string",
    )
    texts = [f"staff badge EMP-{number}." for number in range(100, 111)]
    assert extract_pii_values(spark, texts, seeds=seeds_df)[-1] == [
        ("badge", "EMP-110")
    ]


def test_context_keyword_matches_across_quotes_and_colons(spark):
    texts = ['{"mobile": "555-0100"}', '{"order": "555-0101"}']
    texts += [f'{{"mobile": "+1 202 555 01{number:02}"}}' for number in range(20)]
    assert extract_pii_values(spark, texts)[:2] == [[("phone", "555-0100")], []]


def test_secrets_seeded_by_format_or_name_bootstrap_unseen_secrets(spark):
    keys = [f"madeup{number:010}" for number in range(12)]
    cloud_key = "AKIA" + "0" * 16
    texts = [
        "Authorization: Bearer unseen0key",
        f"use {cloud_key} here",
        "commit abc1234def",
        "a token of 100000",
    ]
    texts += [
        template.format(key)
        for key in keys
        for template in ('API_KEY = "{}"', "Authorization: Bearer {}")
    ]
    detected = extract_pii_values(spark, texts)
    # The key's digits also match the card number rule, so both spans are reported.
    assert detected[:4] == [
        [("secret", "unseen0key")],
        [("secret", cloud_key), ("card", "0" * 16)],
        [],
        [],
    ]
    assert detected[4:] == [[("secret", key)] for key in keys for _ in range(2)]


def test_handles_edge_case_rows(spark):
    repetitive_text = "".join(
        fragment * 200_000 + "\n"
        for fragment in ("a", "1", "a.", "@", "1 ", "(1", "+1 x")
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@b.c"),
        *[(3, "1.2.3.4@x.y")] * 2,
        (3, "no"),
        (4, repetitive_text + "a@b.c"),
    ]
    result_df = find_personal_data(make_dataframe(spark, rows)).documents
    overlap_row = (3, ["email", "ip"], [0, 0])
    long_row = (4, ["email"], [len(repetitive_text)])
    expected = [
        (1, [], []),
        (2, [], []),
        (None, ["email"], [2]),
        overlap_row,
        overlap_row,
        (3, [], []),
        long_row,
    ]
    assert_same_rows(result_df.select("doc_id", "spans.kind", "spans.start"), expected)
    assert find_personal_data(make_dataframe(spark, [])).documents.count() == 0


def test_masks_exactly_the_detected_spans(spark):
    docs_df = documents(spark, ["é a@b.c, 10.0.0.1!"]).select("doc_id", "text")
    with_spans_df = docs_df.join(find_personal_data(docs_df).documents, "doc_id")
    assert (
        with_spans_df.select(mask_spans(F.col("text"), F.col("spans"))).first()[0]
        == "é *****, ********!"
    )


def test_report_counts_and_hashes_rule_matches(spark, medium_dir):
    docs_pdf = read_pandas(medium_dir, "documents")
    rows = collect_by_id(queries.personal_data_report(spark, medium_dir))
    assert len(rows) == len(docs_pdf)
    for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text):
        spans = sorted(plain_spans(text), key=lambda span: span[0])
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert rows[doc_id][1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in KINDS
        )
        assert (
            rows[doc_id].base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        secrets = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w+)"', text)
        ]
        assert {*serialized_spans, *secrets} <= set(rows[doc_id].spans.split(","))
