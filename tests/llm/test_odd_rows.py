"""Contract tests for all document operators: nulls, duplicates, extra columns and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.llm import (
    credentials,
    decontamination,
    mixing,
    quality,
    sharding,
    simhash,
)
from martwright.llm.language_model import ContextMixingModel
from martwright.llm.personal_data import find_personal_data
from tests.llm.corpus import DOCUMENT_SCHEMA, prose
from tests.support.tables import frame

# The email address and the token are fake.
SENSITIVE_TEXT = f"{prose(1)} mail ann@example.org token=Zq81vKw3Lp"
ROWS = [
    (1, SENSITIVE_TEXT, "a"),
    (1, SENSITIVE_TEXT, "a"),
    (1, prose(2), None),
    (None, prose(3), "b"),
    (None, None, None),
    (2, "", "a"),
    (-(2**63), prose(4, 20_000), "b"),
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_found _fields _wanted _row _place _source _identity _copy _drawn _verdict _matches _surplus _words a.b "
    "text_hash count row unit seed kind start end value word fingerprint findings weight owner"
).split()


def make_benchmark(df):
    return frame(
        df.sparkSession, "item_id long, text string", [(None, prose(3)), (1, None)]
    )


# Each operator is keyed by a column that it adds.
ANNOTATION_OPERATORS = {
    "kept": quality.assess_quality,
    "slot": sharding.shard_documents,
    "personal_data": find_personal_data,
    "secrets": lambda df: credentials.scan_secrets(
        df, credentials.OwnershipConfig("doc_id", "source")
    ),
    "matches": lambda df: decontamination.find_contamination(df, make_benchmark(df)),
    "base_score": lambda df: ContextMixingModel.train(df).score(
        df, max_broadcast_bytes=0
    ),
    "score": lambda df: ContextMixingModel.train(df).score(df),
}
FILTER_OPERATORS = {
    "quality": (quality.keep_clean, [1, 1, 1, None, -(2**63)]),
    "near duplicates": (simhash.drop_near_duplicates, [1, 1, None, 2, -(2**63)]),
    "benchmark": (
        lambda df: decontamination.drop_contaminated(df, make_benchmark(df)),
        [1, 1, 1, None, 2, -(2**63)],
    ),
}
ALL_OPERATORS = {
    **ANNOTATION_OPERATORS,
    **{name: filter_fn for name, (filter_fn, _) in FILTER_OPERATORS.items()},
    "mixing": mixing.mix_sources,
    "groups": simhash.near_duplicate_groups,
}


@pytest.fixture
def odd(spark, as_if_large):
    return frame(spark, DOCUMENT_SCHEMA, ROWS).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


@pytest.mark.parametrize("added", ANNOTATION_OPERATORS)
def test_annotation_preserves_input_rows_and_columns(odd, added):
    result = ANNOTATION_OPERATORS[added](
        odd.withColumn(added.upper(), F.lit("stale"))
    ).collect()
    assert Counter(
        tuple(row[name] for name in odd.columns) for row in result
    ) == Counter(map(tuple, odd.collect()))
    assert all(row[added] not in (None, "stale") for row in result)
    first, second = (row[added] for row in result if row.text == SENSITIVE_TEXT)
    assert (first != second) == (added == "slot")


@pytest.mark.parametrize("name", FILTER_OPERATORS)
def test_filters_preserve_input_columns(odd, name):
    filter_fn, expected_ids = FILTER_OPERATORS[name]
    filtered_df = filter_fn(odd)
    assert filtered_df.columns == odd.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(expected_ids)


def test_mixing_samples_edge_case_rows(odd):
    mixed_df = mixing.mix_sources(
        odd.withColumn("rate", F.lit("stale")),
        mixing.MixtureConfig(epochs=20, unit="documents"),
    )
    result = mixed_df.collect()
    assert {tuple(row[name] for name in odd.columns) for row in result} == set(
        map(tuple, odd.collect())
    )
    assert all(row.rate > 10 for row in result)
    assert mixing.resample(odd).columns == odd.columns


@pytest.mark.parametrize("name", ALL_OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert ALL_OPERATORS[name](frame(spark, DOCUMENT_SCHEMA, [])).collect() == []
