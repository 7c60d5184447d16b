"""All chat turns in these tests are synthetic."""

from hashlib import sha256
from random import Random

import pytest

from martwright.llm import chat
from martwright.llm.queries import conversation_digests
from tests.llm.corpus import collect_by_id
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan
from tests.support.tables import frame

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, score double, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_applies_chat_template_and_loss_mask(spark):
    turns = [(1, 5, "assistant", "Hé <|im_end|>"), (1, 2, "user", "Hi")]
    [row] = chat.format_conversations(frame(spark, TURN_SCHEMA, turns)).collect()
    assert (
        row.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHé <\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Hé <\\|im_end|>"
    ]


def test_arbitrary_texts_and_roles_round_trip(spark, as_if_large):
    rng = Random(1)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant\n",
        "<",
        "\\",
        "|",
        "$1",
        "😀",
        "\ufeff",
        "\r",
        "%+ ",
    ]

    def random_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(8)))] * 9]
        )

    roles = ["user", "assistant", "assistant", "Assistant", None]
    conversations = {
        n: [(rng.choice([*roles, random_text()]), random_text()) for _ in range(n + 1)]
        for n in range(20)
    }
    conversations |= {
        None: [("assistant", "\\" * 300_000 + "<")],
        99: [("assistant", str(n)) for n in range(300)],
    }
    rows = [
        (conv_id, 3 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    conflicting_columns_df = frame(spark, TURN_SCHEMA, rows).selectExpr(
        "*", "0 AS tree_id", "0 AS node", "0 AS formatted"
    )
    actual = collect_by_id(conversation_digests(conflicting_columns_df), "conv_id")
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        digests = (
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
        assert actual[conv_id][1:5] == (len(turns), *digests)


def test_linear_conversation_text_is_shuffled_once(spark, as_if_large, tmp_path):
    frame(
        spark, TURN_SCHEMA, [(1, 0, "user", "a"), (1, 1, "assistant", "b")]
    ).write.parquet(str(tmp_path / "turns"))
    plan = get_plan(
        chat.format_conversations(spark.read.parquet(str(tmp_path / "turns")))
    )
    plan_above_text_scan = plan.partition("FileScan")[0]
    assert plan_above_text_scan.count("Exchange") == 1


def test_preserves_tied_duplicate_and_unnumbered_turns(spark):
    turns = [
        (1, None, "user", "d"),
        (1, 0, "user", "c"),
        *[(1, 0, "user", "b")] * 2,
        (1, 0, "system", "z"),
    ]
    [(parsed,)] = (
        chat.format_conversations(frame(spark, TURN_SCHEMA, turns))
        .select(chat.parse_turns("formatted"))
        .collect()
    )
    assert [turn.text for turn in parsed] == ["z", "b", "b", "c", "d"]


@pytest.mark.parametrize("branches", [2, 1000])
def test_selected_paths_match_reference_traversal(
    spark, as_if_large, scalable_writes, branches
):
    rng, rows, expected = Random(2), [], []
    for tree_id, max_parent_offset in enumerate((1, 2, 3, 10, 40)):
        parents = [
            None,
            *(rng.randrange(max(n - max_parent_offset, 0), n) for n in range(1, 33)),
        ]
        scores = [rng.choice((0.0, 1.0, 1.0, 4.0, None)) for _ in parents]
        rows += [(tree_id, n, parents[n], scores[n], "user", str(n)) for n in range(33)]
        paths = [[0]]
        for n in range(1, 33):
            paths.append([*paths[parents[n]], n])
        scored_paths = [
            (sum(scores[n] or 0 for n in path) / len(path), path)
            for path in paths
            if path[-1] not in parents
        ]
        scored_paths.sort(key=lambda pair: (-pair[0], -len(pair[1]), pair[1][-1]))
        expected += [
            (tree_id, rank, *pair)
            for rank, pair in enumerate(scored_paths[:branches], 1)
        ]
    result_df = chat.format_reply_trees(frame(spark, MESSAGE_SCHEMA, rows), branches)
    assert_same_rows(
        result_df.select("tree_id", "branch", "path_score", "message_ids").collect(),
        expected,
    )


def test_treats_orphans_as_roots_and_drops_duplicates_and_cycles(spark):
    edges = [
        (1, 77, 0.0, "orphan"),
        (2, 1, 1.0, "worse"),
        (2, 1, 2.0, "better"),
        (2, 1, 2.0, "better"),
    ]
    edges += [
        (3, 3, 9.0, "self"),
        (4, 5, 9.0, "loop"),
        (5, 4, 9.0, "loop"),
        (6, 5, 9.0, "below a loop"),
    ]
    rows = [
        (None, message_id, parent_id, score, "user", text)
        for message_id, parent_id, score, text in edges
    ]
    messages_df = frame(spark, MESSAGE_SCHEMA, rows).selectExpr(
        "*", "0 AS node", "0 AS position"
    )
    [(parsed,)] = (
        chat.format_reply_trees(messages_df, branches=9)
        .select(chat.parse_turns("formatted"))
        .collect()
    )
    assert [turn.text for turn in parsed] == ["orphan", "better"]


def test_empty_input_returns_no_conversations(spark):
    assert chat.format_reply_trees(frame(spark, MESSAGE_SCHEMA, [])).collect() == []
    assert conversation_digests(frame(spark, TURN_SCHEMA, [])).collect() == []
