import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import prose
from tests.support.plans import get_executed_plan, find_join_types
from tests.support.tables import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose(1000, 30)
CLEAN_ROWS = [
    (doc_id, prose(doc_id), None, None if doc_id % 5 else "small", None)
    for doc_id in range(100)
]
EDGE_CASE_ROWS = [
    CLEAN_ROWS[0],
    (100, prose(1).replace("b", "B"), "en", "web", 0),
    (101, f"Home | News | Sport\n{prose(2)}", "en", "web", 0),
    (102, f"{prose(102)}\n{BENCHMARK_ITEM}", "en", "web", 0),
    (103, "spam " * 100, "en", "web", 0),
    (104, None, "en", "web", 0),
    (105, "", "en", "web", 0),
    (None, prose(106, 20_000), "en", "web", 0),
]


def write_inputs(spark, data_dir, rows) -> str:
    extra_columns = {
        name: F.lit("mine")
        for name in ("kept", "rate", "copy", "matches", "fingerprint")
    }
    frame(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_columns).write.parquet(
        str(data_dir / "documents.parquet")
    )
    frame(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    data_dir = write_inputs(spark, tmp_path, CLEAN_ROWS + EDGE_CASE_ROWS)
    df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        stage(spark, df, data_dir).write.parquet(f"{data_dir}/{name}")
        df = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append(
            sorted(-1 if row.doc_id is None else row.doc_id for row in df.collect())
        )
    clean_ids = list(range(-1, 100))
    assert ids_by_stage[:3] == [
        sorted([*clean_ids, 0, 100, 101, 102]),
        [*clean_ids, 102],
        clean_ids,
    ]
    assert (
        ids_by_stage[3] == ids_by_stage[4]
        and len(set(ids_by_stage[3])) < len(ids_by_stage[3])
        and set(ids_by_stage[3]) <= set(clean_ids)
    )

    result = corpus_pipeline.run_pipeline(spark, data_dir).collect()
    assert set(result) == set(df.collect()) and len(
        {(row.shard, row.slot) for row in result}
    ) == len(result)
    assert all(
        row.n_chars == len(row.text) and row.rate == row.kept == "mine"
        for row in result
    )


def test_deduplicating_stored_corpus_does_not_broadcast_search_cells(
    spark, tmp_path, written_plans
):
    data_dir = write_inputs(spark, tmp_path, CLEAN_ROWS + EDGE_CASE_ROWS[:2])
    deduped_df = corpus_pipeline.deduplicate(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(100))
    assert find_join_types("cell", *written_plans) == {"SortMergeJoin"}


@pytest.mark.parametrize(("n_copies", "is_broadcast"), [(100, True), (150_000, False)])
def test_duplicate_set_is_broadcast_only_when_small(
    spark, tmp_path, n_copies, is_broadcast
):
    duplicates_df = spark.range(n_copies).selectExpr(
        "id AS doc_id", "concat('text number ', id % 3) AS text"
    )
    deduped_df = corpus_pipeline.deduplicate(spark, duplicates_df, str(tmp_path))
    assert ("BroadcastExchange" in get_executed_plan(deduped_df)) == is_broadcast
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2]


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[4:7]], ids=["no documents", "none clean"]
)
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_inputs(spark, tmp_path, rows)
        ).collect()
        == []
    )
