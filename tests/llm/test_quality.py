from collections import Counter
from random import Random

from martwright.llm.quality import assess_quality, keep_clean
from martwright.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose, split

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_measures(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_metrics_match_reference(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "b ", "é\n", "\n", "# ", "\r\n", "long-word<|> ", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(fragments[: rng.randint(1, 9)], k=size))
            for size in range(200)
        ),
    ]
    result = collect_by_id(assess_quality(documents(spark, texts)))
    assert [
        tuple(result[n][name] for name in MEASURES) for n in range(len(texts))
    ] == list(map(plain_measures, texts))
    assert not any(row.kept for row in result.values() if row.base_failed)


def test_line_filters_remove_noise_and_preserve_prose(spark):
    noise_lines = [
        "Home | News | Sport",
        "Sign in",
        "© 2024 Someone. All rights reserved.",
        "BUY!!! NOW!!!",
        "loose words",
    ]
    first, second = prose(1, 100), prose(2, 100)
    [row] = assess_quality(
        documents(
            spark, ["\n".join([*noise_lines[:2], first, "", *noise_lines[2:], second])]
        )
    ).collect()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert (row.kept, row.clean_text) == (True, f"{first}\n\n{second}")


def test_document_is_dropped_only_when_removed_text_exceeds_threshold(spark):
    sentence = " ".join(f"w{i:02d}" for i in range(20))[1:] + "."
    at_limit, over_limit = (f"{sentence}\n{'x' * size}" for size in (40, 41))
    assert keep_clean(documents(spark, [at_limit, over_limit])).collect() == [
        (0, sentence, "web")
    ]


def test_quality_verdicts_agree_with_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labeled_df = (
        quality_verdicts(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .where("n_words >= 20")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in labeled_df.collect())
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 20 * confusion_matrix[0, True]
    )
