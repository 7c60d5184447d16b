"""All addresses and numbers in these tests are fake."""

import re
from hashlib import sha256
from random import Random

import pytest

from martwright.llm.mentions import find_mentions
from martwright.llm.personal_data import find_personal_data
from martwright.llm.queries import personal_data_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support.tables import frame


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = [
        sum(extract_digits(str(digit << i % 2)))
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def collect_learned_spans(spark, texts: list[str], **options) -> set[tuple[str, str]]:
    rows = find_personal_data(documents(spark, texts), **options).collect()
    return {
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.personal_data
        if not span.base
    }


def test_base_spans_match_reference_detectors(spark, tmp_path):
    rng = Random(1)
    fragments = [
        *"@@.. -+(é😀",
        "a.b",
        "x",
        "255.",
        "0256.",
        "007.",
        "1.",
        "+1",
        "4111 1111 1111 1111",
        "5550",
        "٣",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:6],
        *("".join(rng.choices(fragments, k=80)) for _ in range(500)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_by_id(personal_data_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        ]
        expected_spans = sum(spans_by_kind, [])
        assert result[doc_id][1:6] == (
            *map(len, spans_by_kind),
            sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(result[doc_id].spans.split(","))


def test_patterns_are_bootstrapped_iteratively_from_seeds(spark, as_if_large):
    first_round_phones = [f"555-01{number:02d}" for number in range(15)]
    texts = [
        *(f"Please call +1 202 555 01{number:02d} today" for number in range(40)),
        *(f"please CALL {number} soon" for number in first_round_phones),
        *(f"Hotline: {number}" for number in first_round_phones),
        "Hotline: 0800/555019",
        "We sold 1234567 units, and once more 555-0100.",
    ]
    assert collect_learned_spans(spark, texts) == {
        ("phone", number) for number in (*first_round_phones, "0800/555019")
    }


def test_no_patterns_are_learned_from_ambiguous_invalid_or_duplicate_mentions(spark):
    texts = [
        *(
            f"the user{number}@example.org and the 192.0.2.{number} and"
            for number in range(20)
        ),
        *(
            f"version 1.2.3.{number} version 1.2.3.{300 + number}"
            for number in range(20)
        ),
        *["ring +1 202 555 0100"] * 100,
        "see the AB-12345 and version 20240101 ring 555-0199",
    ]
    assert collect_learned_spans(spark, texts) == set()


def test_custom_seeds_add_new_pii_kind(spark):
    seeds_df = frame(
        spark,
        "kind string, value string",
        [*(("passport", f"x000{n}") for n in range(9)), (None, None)],
    )
    spans = collect_learned_spans(
        spark, [f"passport no. X000{number}" for number in range(10)], seeds=seeds_df
    )
    assert spans == {("passport", f"X000{number}") for number in range(10)}


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "a.", "+1(", "a_ ", "(1"])
def test_finds_mentions_after_very_long_words_and_numbers(unit):
    text = f"{unit * 100_000} ; ann@example.org"
    assert ("email", "ann@example.org") in {
        (mention[0], mention[3]) for mention in find_mentions(text)
    }
