import math
from collections import Counter

import numpy as np
import pytest

from martwright.llm.mixing import MixtureConfig, mix_sources, compute_repetition_rates
from tests.llm.corpus import DOCUMENT_SCHEMA, collect_by_id, documents
from tests.support.plans import assert_scalable_plan, get_plan
from tests.support.settings import spark_settings
from tests.support.tables import frame


@pytest.fixture
def corpus(spark):
    sources = ["hot"] * 6 + ["small", "unlisted", None, None]
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [(n, "x" * (5 + n % 3 * 5), sources[n % 10]) for n in range(12_000)],
    )


def test_sources_are_sampled_by_configured_weight(corpus):
    config = MixtureConfig({"hot": 2, "small": 5, None: 3, "absent": 9}, epochs=2)
    rates = {
        source: row.rate
        for source, row in collect_by_id(
            compute_repetition_rates(corpus, config), "source"
        ).items()
    }
    assert rates == pytest.approx({"hot": 2 / 3, "small": 10, None: 3})
    sizes = Counter()
    for row in mix_sources(corpus, config).collect():
        sizes[row.source] += len(row.text)
    assert sizes == pytest.approx(
        {"hot": 48_000, "small": 120_000, None: 72_000}, rel=0.05
    )


def test_default_weights_scale_with_square_root_of_source_size(corpus):
    weights = {
        source: row.target_weight
        for source, row in collect_by_id(
            compute_repetition_rates(corpus), "source"
        ).items()
    }
    assert weights["hot"] / weights["small"] == pytest.approx(math.sqrt(6))
    assert sum(weights.values()) == pytest.approx(1)


@pytest.mark.parametrize(("rate", "size"), [(0.2, 20_000), (3, 20_000), (900, 1_000)])
def test_copy_counts_follow_poisson_distribution(spark, rate, size):
    mixed_df = mix_sources(documents(spark, ["x"] * size), MixtureConfig(epochs=rate))
    copy_counts = [count for _, count in mixed_df.groupBy("doc_id").count().collect()]
    observed_pmf = np.bincount(copy_counts + [0] * (size - len(copy_counts))) / size
    expected_pmf = [
        math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        for count in range(len(observed_pmf))
    ]
    assert np.abs(np.cumsum(observed_pmf - expected_pmf)).max() < 1.63 / math.sqrt(size)


def test_row_order_is_random_and_depends_only_on_seed(spark, corpus):
    def collect_order(df, seed: int = 0) -> list:
        return (
            mix_sources(df, MixtureConfig(seed=seed))
            .select("shuffle_key", "doc_id", "copy")
            .collect()
        )

    result = collect_order(corpus)
    assert result == sorted(result) and len({row[1:] for row in result}) == len(result)
    assert (
        abs(np.corrcoef(range(len(result)), [row.doc_id for row in result])[0, 1])
        < 0.03
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_order(corpus.repartition(5))
            == result
            != collect_order(corpus, seed=1)
        )


def test_plan_has_no_python_udfs_and_one_shuffle(
    spark, scalable_writes, tmp_path, corpus
):
    corpus.write.parquet(str(tmp_path / "corpus"))
    mixed_df = mix_sources(spark.read.parquet(str(tmp_path / "corpus")))
    assert_scalable_plan(mixed_df)
    assert get_plan(mixed_df).count("- Exchange") == 1


def test_tiny_source_is_upsampled_in_chunks_with_consecutive_copy_numbers(spark):
    df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, "x", "large" if doc_id else "tiny") for doc_id in range(3_000)],
    )
    mixed_df = mix_sources(df, MixtureConfig({"large": 2, "tiny": 1}))
    copies = sorted(row.copy for row in mixed_df.collect() if row.source == "tiny")
    assert copies == list(range(len(copies))) and len(copies) == pytest.approx(
        1_000, rel=0.1
    )
    assert "hashpartitioning(doc_id" in get_plan(mixed_df)


def test_negative_weights_are_rejected():
    with pytest.raises(ValueError, match="invalid"):
        MixtureConfig({"web": -1})
