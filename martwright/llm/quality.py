"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much content.

Runs in a single pass with no shuffle. Words are split on ASCII whitespace and lines on line feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import get_unused_column_name, text_or_empty, expand_struct
from martwright.llm.words import (
    TokenizedTexts,
    chunks,
    concat_text_bytes,
    splitmix64_mix,
    sum_segments,
)

REPEAT_WINDOW = 8

# Characters that are rare in prose, and separators used in navigation menus.
SYMBOLS = b"#*$%&|<>"
EXCLAMATIONS = b"!?"
MENU_SEPARATOR_PATTERN = r"\||\s[>»›·•/]\s"

# Line-level patterns, in RE2 syntax.
SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*\s*$"""
MENU_ENTRY_PATTERN = (
    r"(?i)^\W*(home|menu|search|next( page)?|previous( page)?|back to top|skip to (main )?content|read more"
    r"|(log|sign) ?(in|out|up)|contact us|about us|share( this)?)\W*$"
)
BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|©|copyright (\(c\) )?\d{4}|(licensed|released|distributed) under (the .*licen[sc]e|cc)"
    r"|privacy policy|cookie (policy|settings)|uses? (of )?cookies|terms (of (use|service)|and conditions)"
    r"|enable javascript|javascript is (disabled|required)|subscribe to our|click here|lorem ipsum"
)

QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, n_navigation_lines long, n_boilerplate_lines long, n_punctuation_lines long, lost_share double, "
    "clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A failing line is attributed to the first rule it violates; blank lines always pass.

    navigation: the line is a menu entry, or has at least two separators and more than ``max_separators`` per word.
    boilerplate: the line has at most ``notice_words`` words and matches ``boilerplate``.
    punctuation: the line has fewer than ``fragment_words`` words and no terminal punctuation, or has at least three
    marks and more than ``max_marks`` per word. Marks are symbols, exclamation marks and question marks.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.4
    max_separators: float = 0.15
    notice_words: int = 30
    boilerplate: str = BOILERPLATE_PATTERN
    fragment_words: int = 12
    max_marks: float = 0.5


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for ``text``, a ``clean_text`` column with failing lines removed, and a ``kept`` flag.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by repeated 8-grams. ``base_failed`` flags texts that are too short or
    too repetitive before cleaning. Other texts are kept unless ``lost_share``, the fraction of word characters in
    failing lines, exceeds the threshold.

    Each row is evaluated independently, including duplicates and regardless of length. Null or empty texts get zero
    for all metrics and are rejected. Only ``text`` is read; existing columns with an output name are overwritten.
    """
    return expand_struct(documents, _build_quality_column(rules))


def keep_clean(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return documents that pass ``assess_quality``, with the same columns and failing lines removed from ``text``."""
    result_col = get_unused_column_name(documents, "verdict")
    passed_df = documents.withColumn(result_col, _build_quality_column(rules)).where(
        F.col(result_col)["kept"]
    )
    return passed_df.withColumn("text", F.col(result_col)["clean_text"]).drop(
        result_col
    )


def _build_quality_column(rules: QualityRules) -> Column:
    @F.arrow_udf(QUALITY_RESULT_SCHEMA)
    def assess_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_assess_quality(chunk, rules) for chunk in chunks(texts)]
        )

    # Marked nondeterministic only to stop the optimiser from evaluating it in both the filter and the projection.
    return assess_batch.asNondeterministic()(text_or_empty())


def _assess_quality(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    offsets = lines_by_text.offsets.to_numpy()
    words = TokenizedTexts(lines)
    whitespace_counts = pc.binary_length(lines).to_numpy() - sum_segments(
        words.lengths, words.offsets
    )
    char_counts = pc.utf8_length(lines).to_numpy() - whitespace_counts
    symbol_counts = _count_bytes(lines, SYMBOLS)
    is_navigation, is_boilerplate, has_bad_punctuation = _find_failing_lines(
        lines, words.counts, symbol_counts, rules
    )
    failed = is_navigation | is_boilerplate | has_bad_punctuation

    n_words = sum_segments(words.counts, offsets)
    word_chars = sum_segments(char_counts, offsets)
    n_repeat_words = _count_repeated_words(TokenizedTexts(texts))
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    removed_fraction = sum_segments(char_counts * failed, offsets) / np.maximum(
        word_chars, 1
    )
    clean_offsets = np.cumulative_sum(~failed, include_initial=True)[offsets]
    clean_lines = pa.LargeListArray.from_arrays(
        clean_offsets, lines.filter(pa.array(~failed))
    )
    columns = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_segments(symbol_counts, offsets),
        "n_dup_lines": sum_segments(
            _flag_duplicate_lines(lines, offsets) & (words.counts > 0), offsets
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_fraction <= rules.max_lost_share),
        "n_navigation_lines": sum_segments(is_navigation, offsets),
        "n_boilerplate_lines": sum_segments(is_boilerplate, offsets),
        "n_punctuation_lines": sum_segments(has_bad_punctuation, offsets),
        "lost_share": removed_fraction,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_failing_lines(
    lines: pa.Array,
    word_counts: np.ndarray,
    symbol_counts: np.ndarray,
    rules: QualityRules,
) -> tuple[np.ndarray, ...]:
    """Return boolean masks of the lines that fail the navigation, boilerplate and punctuation rules."""
    separator_counts = pc.count_substring_regex(
        lines, MENU_SEPARATOR_PATTERN
    ).to_numpy()
    is_short = (word_counts > 0) & (word_counts < rules.fragment_words)
    is_navigation = (separator_counts >= 2) & (
        separator_counts > rules.max_separators * word_counts
    ) | _match_lines(lines, is_short, MENU_ENTRY_PATTERN)
    is_boilerplate = _match_lines(
        lines,
        (word_counts > 0) & (word_counts <= rules.notice_words) & ~is_navigation,
        rules.boilerplate,
    )
    mark_counts = symbol_counts + _count_bytes(lines, EXCLAMATIONS)
    has_bad_punctuation = is_short & ~_match_lines(
        lines, is_short, SENTENCE_END_PATTERN
    ) | (mark_counts >= 3) & (mark_counts > rules.max_marks * word_counts)
    return (
        is_navigation,
        is_boilerplate,
        has_bad_punctuation & ~is_navigation & ~is_boilerplate,
    )


def _match_lines(lines: pa.Array, mask: np.ndarray, pattern: str) -> np.ndarray:
    matches = np.zeros(len(lines), bool)
    matches[mask] = pc.match_substring_regex(
        lines.filter(pa.array(mask)), pattern
    ).to_numpy(zero_copy_only=False)
    return matches


def _count_bytes(lines: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = concat_text_bytes(lines, b"", b"\n")
    matches = np.zeros(len(data), bool)
    for byte in target_bytes:
        matches |= data == byte
    return np.diff(np.searchsorted(np.flatnonzero(matches), offsets))


def _flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the lines that duplicate an earlier line in the same text."""
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    _, first_indices = np.unique(
        text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[first_indices] = False
    return is_duplicate


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_indices, window_starts, hashes = words.windows(REPEAT_WINDOW)
    keys = hashes ^ splitmix64_mix(text_indices.view(np.uint64))
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicate_starts = window_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(words.offsets[-1], bool)
    for offset in range(REPEAT_WINDOW):
        covered[duplicate_starts + offset] = True
    return sum_segments(covered, words.offsets)
