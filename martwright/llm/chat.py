r"""Format conversations as training text: render selected reply tree paths with a chat template and a loss mask.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. In the text, ``<|`` is escaped by
inserting a backslash between its two characters, in addition to any already there. This prevents text from injecting
turn delimiters, leaves other characters unchanged, and is fully reversed by ``parse_turns``. Roles are percent-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.frames import text_or_empty
from martwright.llm.reply_trees import find_best_paths, node_key, score
from martwright.operators.latest import latest_per_key

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLES = ("assistant",)


def format_reply_trees(
    messages: DataFrame, branches: int = 1, loss_roles: Sequence[str] = LOSS_ROLES
) -> DataFrame:
    """Format one conversation per path from ``find_best_paths``. Messages must also have a ``role`` and a ``text``.

    Each row has ``tree_id``, ``branch``, ``path_score``, the path's ``message_ids``, the ``formatted`` text and the
    ``loss_spans``: the ``start`` and exclusive ``end``, in code points, of each text whose role is in ``loss_roles``.

    A null role or text is treated as empty and still yields a turn. Text is never truncated. Rows with a null ``tree_id``
    form one tree. Messages are deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    contents = messages.select(
        node_key().alias("node"), score().alias("score"), "parent_id", "role", "text"
    )
    deduplicated = latest_per_key(
        contents, ["node"], ["score", "parent_id", "role", "text"]
    )
    return _render_conversations(
        find_best_paths(messages, branches)
        .join(deduplicated, "node")
        .select("*", "node.*"),
        loss_roles,
    )


def format_conversations(
    turns: DataFrame, loss_roles: Sequence[str] = LOSS_ROLES
) -> DataFrame:
    """Format linear conversations of ``conv_id``, ``turn``, ``role`` and ``text`` rows, as in ``format_reply_trees``.

    Every row becomes a turn, including duplicates. Rows are ordered by turn, then role, then text, with nulls last.
    """
    # Wrap the id in a struct to make the join null-safe.
    conversations = turns.select(
        F.struct("conv_id").alias("tree_id"), "turn", "role", "text"
    ).groupBy("tree_id")
    chains = conversations.count().withColumn(
        "message_id", F.expr("explode(sequence(1, int(count)))")
    )
    replies = chains.withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0)}
    )
    path_node = F.struct("branch", "path_score", "position", "message_id")
    paths = (
        find_best_paths(replies)
        .select("*", "node.*")
        .groupBy("tree_id")
        .agg(F.collect_list(path_node).alias("path"))
    )

    # Each tree is no larger than its one output row, so join the path to the collected texts and shuffle them only once.
    sort_key = F.expr(
        "struct(isnull(turn), turn, isnull(role), role, isnull(text), text)"
    )
    sorted_messages = conversations.agg(
        F.sort_array(F.collect_list(sort_key)).alias("messages")
    )
    enriched_path = F.transform(
        "path",
        lambda node: node.withField(
            "said", F.element_at("messages", node["message_id"])
        ),
    )
    path_messages = (
        sorted_messages.join(paths, "tree_id")
        .select("tree_id", F.inline(enriched_path))
        .select("*", "said.role", "said.text")
    )
    return (
        _render_conversations(path_messages, loss_roles)
        .select("tree_id.conv_id", "*")
        .drop("tree_id")
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""
    turns = F.regexp_extract_all(
        formatted, F.lit(r"(?s)<\|im_start\|>(.*?)<\|im_end\|>\n"), 1
    )
    role_text_pairs = F.transform(turns, lambda turn: F.split(turn, "\n", 2))
    return F.transform(
        role_text_pairs,
        lambda pair: F.struct(
            F.url_decode(pair[0]).alias("role"), unescape(pair[1]).alias("text")
        ),
    )


def extract_loss_span_texts(
    formatted: Column | str, loss_spans: Column | str
) -> Column:
    """Extract the original, unescaped text of each span in the loss mask."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Decode the preceding newline with the span, because a leading byte order mark would otherwise be dropped.
        span_bytes = utf32.substr(
            4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # UTF-32 uses four bytes per code point, so a span can be sliced without scanning from the start of the text.
    encoded_once = F.array(F.encode(formatted, "UTF-32"))
    return F.transform(
        encoded_once,
        lambda utf32: F.transform(loss_spans, lambda span: extract_span(utf32, span)),
    )[0]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _render_conversations(
    path_messages: DataFrame, loss_roles: Sequence[str]
) -> DataFrame:
    path_keys = ["tree_id", "branch"]
    header = F.concat(
        F.lit(TURN_START), F.url_encode(text_or_empty("role")), F.lit("\n")
    )
    turns = path_messages.select(
        *(*path_keys, "path_score", "position", "message_id"),
        F.when(F.col("role").isin(*loss_roles), F.length(header)).alias("unlearned"),
        F.concat(header, escape(text_or_empty()), F.lit(TURN_END)).alias("turn"),
    )
    end = (
        F.sum(F.length("turn"))
        .over(Window.partitionBy(*path_keys).orderBy("position"))
        .cast("int")
    )
    start = F.col("end") - F.length("turn") + F.col("unlearned")
    span = F.when(
        start.isNotNull(),
        F.struct(start.alias("start"), (F.col("end") - len(TURN_END)).alias("end")),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "message_id", "turn", span.alias("span")))
    )
    paths = (
        turns.withColumn("end", end)
        .groupBy(*path_keys, "path_score")
        .agg(sorted_turns.alias("turns"))
    )
    return paths.select(
        *path_keys,
        "path_score",
        F.col("turns.message_id").alias("message_ids"),
        F.array_join("turns.turn", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"),
    )
