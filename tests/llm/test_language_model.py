import math
import re
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.llm import context_counts, context_mixing
from martwright.llm.context_counts import ContextCounts
from martwright.llm.context_mixing import (
    STEM_BYTES,
    ContextConfig,
    Mixer,
    LearningSchedule,
    ByteStream,
    CellCounts,
)
from martwright.llm.language_model import DEFAULT_LEARNING_SCHEDULE, ContextMixingModel
from martwright.llm.lexicon import Lexicon
from martwright.llm.odds_table import OddsTable, OddsCache
from martwright.llm.queries import language_model_scores
from martwright.llm.spelling import with_spelling_odds, hash_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_ascii,
    prose,
    split,
)
from tests.support.plans import get_plan
from tests.support.settings import spark_settings
from tests.support.tables import frame

DEFAULT_CONTEXTS = ContextConfig()


def tokens(text: str | None) -> list[str]:
    return [*split(lower_ascii(text)), "\n"]


class ReferenceOdds:
    """Reference odds table that computes each cell's log odds on demand from the counts of all texts."""

    def __init__(self, texts: list[str], contexts: ContextConfig = DEFAULT_CONTEXTS):
        self.tally = context_mixing.count_cells(ByteStream(pa.array(texts)), contexts)

    def take(self, keys: np.ndarray) -> np.ndarray:
        cells, counts = context_mixing.merge_cell_counts(
            [self.tally, CellCounts(keys.ravel(), np.zeros(keys.size, np.int64))]
        )
        return context_mixing.compute_log_odds(cells, counts)[
            np.searchsorted(cells, keys)
        ]


def get_bit_prefixes(word: str) -> list[str]:
    """Return the bit prefixes of a word and its trailing space that extend past the stem."""
    bits = "".join(f"{byte:08b}" for byte in f"{word} ".encode())
    return [bits[:end] for end in range(8 * STEM_BYTES + 1, len(bits) + 1)]


def make_reference_speller(counts: dict[str, int]):
    prefix_counts = Counter()
    for word, count in counts.items():
        prefix_counts.update(dict.fromkeys(get_bit_prefixes(word), count))

    def compute_odds(bits: str) -> int:
        actual, flipped = (
            max(prefix_counts[bits[:-1] + last_bit] - 1, 0) + 0.3
            for last_bit in (bits[-1], "10"[int(bits[-1])])
        )
        return round(math.log(actual / flipped) / context_mixing.ODDS_UNIT)

    return lambda word: np.array(
        [*map(compute_odds, get_bit_prefixes(word))], np.int8
    ).tobytes()


def score_stream(
    stream: ByteStream,
    odds: ReferenceOdds,
    rate: float,
    contexts: ContextConfig = DEFAULT_CONTEXTS,
    spelling=None,
) -> np.ndarray:
    if spelling is None:
        spelling = np.zeros((stream.depths >= STEM_BYTES).sum(), np.int64)
    return context_mixing.read(
        stream,
        spelling,
        contexts,
        odds,
        Mixer.untrained(contexts),
        LearningSchedule(64, rate),
    )[0]


def score_texts(texts: list[str], *args) -> np.ndarray:
    return score_stream(ByteStream(pa.array(texts)), *args)


@pytest.mark.parametrize("block_words", [1, 7, 10_000])
def test_spelling_odds_match_reference_for_any_batch_size(spark, block_words):
    counts = Counter(tokens(prose(1, 300) + " a ab abc abc abc\0 abcd abcd abcd")[:-1])
    counts.update({f"http://host/{i}": i % 4 for i in range(60)})
    with spark_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(block_words)}
    ):
        result = collect_by_id(
            with_spelling_odds(
                frame(spark, "word string, count long", list(counts.items()))
            ),
            "key",
        )
    speller = make_reference_speller(counts)
    keys = hash_words(pa.array(list(counts)))
    assert [result[key][1:] for key in keys] == [
        (count, speller(word)) for word, count in counts.items()
    ]


def test_broadcast_respects_size_limit_without_changing_scores(spark):
    model = ContextMixingModel.train(
        documents(spark, map(prose, range(30))), DEFAULT_CONTEXTS, priming_texts=5
    )
    df = documents(spark, [None, *map(prose, range(25, 35))])
    assert 0 < model.lexicon.consult(df, "rare", 3_000).frequent.value.nbytes <= 3_000
    cells = model.counts.cells.toArrow()["cell"].to_numpy()
    assert (
        0
        < 16
        * (len(cells) - len(model.counts.consult(df, 3_000)[0].value.lacking(cells)))
        <= 3_000
    )
    assert (
        collect_by_id(model.score(df, 0))
        == collect_by_id(model.score(df, 3_000))
        == collect_by_id(model.score(df))
    )


def test_rare_cell_odds_are_returned_once_per_text_without_hashes(spark):
    train_texts = [prose(1), prose(2)]
    texts = [prose(1), "", prose(3, 4_000), prose(1), "ab " * 50]
    df = documents(spark, texts).coalesce(1)
    stream = ByteStream(pa.array(texts))
    cell_lists = (
        ContextCounts.train(documents(spark, train_texts), DEFAULT_CONTEXTS)
        .consult(df.union(df), 0)
        .lists
    )
    rare_cells = (
        context_counts.add_rare_cells(df, cell_lists, "own")
        .toArrow()
        .sort_by("doc_id")["own"]
        .combine_chunks()
    )
    sizes = [len(ReferenceOdds([text]).tally.cells) for text in texts]
    assert rare_cells.field("odds").value_lengths().to_pylist() == sizes
    assert rare_cells.nbytes < 13 * sum(sizes)
    table = context_counts.build_rare_odds_table(rare_cells, stream, DEFAULT_CONTEXTS)
    cells = ReferenceOdds(texts).tally.cells
    assert np.array_equal(table.take(cells), ReferenceOdds(train_texts).take(cells))


def test_flagging_training_rows_does_not_change_scores(spark):
    df = documents(spark, [*map(prose, range(12)), "unheardof words", None])
    is_training = F.col("doc_id") < 8
    model = ContextMixingModel.train(
        df.where(is_training), DEFAULT_CONTEXTS, priming_texts=5
    )
    assert sorted(model.texts.collect()) == sorted(
        df.where(is_training).select("doc_id", "text").collect()
    )
    assert collect_by_id(
        model.score(df, 0, F.when(is_training, True))
    ) == collect_by_id(model.score(df, 0))


def test_mixer_is_fitted_on_every_byte_regardless_of_partitioning(spark):
    texts = [*(prose(seed, 10) for seed in range(450)), prose(450, 3_000), None]
    df = documents(spark, texts)
    baseline = ContextMixingModel.train(df).primed()
    repartitioned = ContextMixingModel.train(df.repartition(3)).primed(0)
    assert (
        baseline.n_bytes
        == repartitioned.n_bytes
        == sum(len(" ".join(tokens(text)).encode()) for text in texts)
    )
    assert np.array_equal(baseline.mixer.values(), repartitioned.mixer.values())


def test_mixer_trains_on_long_texts_without_ids(spark):
    mixer, _ = ContextMixingModel.train(
        documents(spark, [prose(1, 3_000), prose(2, 3_000)]).select("text")
    ).primed()
    short_weight, long_weight, _ = mixer.weights.mean(axis=(1, 2))
    # Syllables are drawn at random, so the long context could only outweigh the short one through target leakage.
    assert long_weight < short_weight


def test_fit_reads_each_byte_once():
    texts = ["", prose(1, 5_000), "a", prose(2)]
    lookups = []

    class OddsSpy(ReferenceOdds):
        def take(self, keys: np.ndarray) -> np.ndarray:
            lookups.append(keys.ravel())
            return super().take(keys)

    stream = ByteStream(pa.array(texts))
    odds = OddsSpy(texts)
    spelling = np.zeros((stream.depths >= STEM_BYTES).sum(), np.int64)
    context_mixing.fit(
        stream, spelling, DEFAULT_CONTEXTS, odds, Mixer.untrained(DEFAULT_CONTEXTS)
    )
    assert np.array_equal(
        np.unique(np.concatenate(lookups), return_counts=True), odds.tally
    )


def test_leave_one_out_odds_match_decremented_counts():
    cells, counts = ReferenceOdds([prose(1, 20)]).tally
    expected = [
        context_mixing.compute_log_odds(cells, counts - (cells == cell))[i]
        for i, cell in enumerate(cells)
    ]
    assert np.array_equal(
        context_mixing.compute_log_odds(cells, counts, left_out=1), expected
    )


def test_scoring_uses_at_most_one_python_worker_per_task(
    spark, tmp_path, written_plans, monkeypatch
):
    docs_df = documents(spark, map(prose, range(20)))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    original_collect = type(docs_df).collect

    def collect_spy(df):
        written_plans.append(get_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(docs_df), "collect", collect_spy)
    language_model_scores(spark, str(tmp_path))
    stages = [stage for plan in written_plans for stage in plan.split("Exchange")]
    assert max(len(re.findall("InArrow|EvalPython", stage)) for stage in stages) == 1


def test_count_cells_covers_every_text_byte_and_skips_padding():
    stream = ByteStream(pa.array(["", prose(1, 5_000), "a", "", prose(2)]))
    offsets = np.concatenate(
        [
            start + np.arange(length)
            for start, length in zip(stream.starts, stream.lengths)
        ]
    )
    expected = np.unique(stream.cells(offsets, DEFAULT_CONTEXTS), return_counts=True)
    assert np.array_equal(
        context_mixing.count_cells(stream, DEFAULT_CONTEXTS), expected
    )


def test_distinct_contexts_have_no_hash_collisions():
    # Random letters produce many distinct contexts.
    text = "".join(Random(5).choices("abcdefghijklmnopqrstuvwxyz", k=600_000))
    stream = ByteStream(pa.array([text]))
    cells = stream.cells(stream.starts[0] + np.arange(6, len(text)), DEFAULT_CONTEXTS)
    ngrams = {
        text[end - order : end + 1]
        for order in DEFAULT_CONTEXTS.orders
        for end in range(6, len(text))
    }
    assert len(np.unique(cells[:2])) == len(ngrams)


def test_no_counts_are_lost_across_multiple_flushes(monkeypatch):
    monkeypatch.setattr(context_counts, "HELD_CELLS", 900)
    monkeypatch.setattr(context_counts, "SENT_CELLS", 600)
    texts = [prose(seed) for seed in range(20)]
    partial_counts = list(
        context_counts._compute_partial_counts(
            (pa.record_batch({"text": [text]}) for text in texts), DEFAULT_CONTEXTS
        )
    )
    assert len(partial_counts) > 1 and np.array_equal(
        context_mixing.merge_cell_counts(partial_counts), ReferenceOdds(texts).tally
    )


@pytest.mark.parametrize(
    "orders", [(3, 6), (7, 0, 2), (3,), (3, 3), (1, 2), (4, 8), ()], ids=str
)
def test_counts_derived_from_longest_context_match_reference(orders):
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, prose(1), "a ab abc abcd\0 é"]]
    contexts = ContextConfig(orders)
    partial_counts = context_counts._compute_partial_counts(
        [pa.record_batch({"text": texts})], contexts
    )
    assert np.array_equal(
        context_mixing.merge_cell_counts(list(partial_counts)),
        ReferenceOdds(texts, contexts).tally,
    )


def test_counting_sorts_one_cell_per_byte(monkeypatch):
    texts = pa.array([prose(1), prose(2)])
    sort_sizes = []

    def count_cells_spy(*args) -> CellCounts:
        cell_counts = context_mixing.count_cells(*args)
        sort_sizes.append(cell_counts.counts.sum())
        return cell_counts

    monkeypatch.setattr(context_counts, "count_cells", count_cells_spy)
    merged = context_mixing.merge_cell_counts(
        list(
            context_counts._compute_partial_counts(
                [pa.record_batch({"text": texts})], DEFAULT_CONTEXTS
            )
        )
    )
    assert (
        sum(sort_sizes)
        == ByteStream(texts).lengths.sum()
        == merged.counts.sum() / len(DEFAULT_CONTEXTS)
    )


def test_odds_are_prefetched_instead_of_looked_up_per_mixer_step():
    texts, lookup_sizes = [prose(1), prose(2)], []

    class OddsSpy(ReferenceOdds):
        def take(self, keys: np.ndarray) -> np.ndarray:
            lookup_sizes.append(keys.shape[1])
            return super().take(keys)

    score_texts(texts, OddsSpy(texts), 0.002)
    assert lookup_sizes == [ByteStream(pa.array(texts)).lengths.sum()]


def test_text_scores_are_independent_of_batching(monkeypatch):
    texts = [prose(1, 30), "", prose(2, 300), "a", prose(3, 100), prose(4, 300)]
    odds = ReferenceOdds([prose(5)])
    individual_scores = [score_texts([text], odds, 0.002)[0] for text in texts]
    monkeypatch.setattr(context_mixing, "LOOKED_UP_AT_ONCE", 100)
    monkeypatch.setattr(context_mixing, "MIXED_AT_ONCE", 128)
    assert score_texts(texts, odds, 0.002).tolist() == pytest.approx(
        individual_scores, rel=1e-6
    )


def test_odds_table_contains_exactly_the_inserted_cells():
    entries = np.random.default_rng(1).integers(-(2**63), 2**63, (20_000, 2))
    table = (
        OddsTable.of(entries[:8_000])
        | OddsTable.of(entries[:0])
        | OddsTable.of(entries[7_000:16_000])
    )
    assert np.array_equal(table.take(entries[:16_000, 0]), entries[:16_000, 1])
    assert np.array_equal(
        table.lacking(np.append(entries[:, 0], 0)), np.arange(16_000, 20_001)
    )
    with pytest.raises(KeyError):
        table.take(entries[:, 0])


def test_odds_cache_has_no_false_hits_and_keeps_latest_entries():
    entries = np.random.default_rng(1).integers(-(2**63), 2**63, (400, 4))
    rows = np.zeros((401, 4), np.int64)
    cache = OddsCache.of([entries[:0], entries[:299], entries[299:300]], 8)
    hits = np.delete(np.arange(401), cache.fill(rows, np.append(entries[:, 0], 0)))
    assert 128 < len(hits) <= 256 and hits[-1] == 299
    assert np.array_equal(rows[hits], entries[hits])
    assert OddsCache.of([entries[:0]], 8) is None


def test_odds_cache_avoids_per_predictor_lookups_for_frequent_bytes(spark):
    texts = [prose(1, 2_000), prose(2)]
    lookup_sizes = []

    class OddsSpy(ReferenceOdds):
        def take(self, keys: np.ndarray) -> np.ndarray:
            lookup_sizes.append(keys.shape[1])
            return super().take(keys)

    df = documents(spark, texts)
    stream = ByteStream(pa.array(texts))
    odds = OddsSpy(texts)
    cell_lookup = ContextCounts.train(df, DEFAULT_CONTEXTS).consult(df, 10**8)
    spelling = np.zeros((stream.depths >= STEM_BYTES).sum(), np.int64)
    mixer = Mixer.untrained(DEFAULT_CONTEXTS)
    context_mixing.read(
        stream,
        spelling,
        DEFAULT_CONTEXTS,
        odds,
        mixer,
        DEFAULT_LEARNING_SCHEDULE,
        cell_lookup.frequent.value.shortcuts,
    )
    context_mixing.fit(
        stream,
        spelling,
        DEFAULT_CONTEXTS,
        odds,
        mixer,
        cell_lookup.frequent_left_out.value.shortcuts,
    )
    assert sum(lookup_sizes) < 0.1 * 2 * stream.lengths.sum()


@pytest.mark.parametrize("orders", [(3, 6), (7, 0, 2), (3, 3), (4, 8)], ids=str)
def test_odds_cache_does_not_change_scores_or_fitted_mixer(spark, orders):
    train_texts = [
        text or "" for text in [*EDGE_CASE_TEXTS, prose(1), "a ab abc abcd\0 é"]
    ]
    contexts = ContextConfig(orders)
    df = documents(spark, train_texts)
    stream = ByteStream(pa.array([*train_texts, prose(2), prose(1)[::-1]]))
    cache = (
        ContextCounts.train(df, contexts).consult(df, 10**8).frequent.value.shortcuts
    )
    assert (cache is None) == (contexts.covering is None)
    spelling = np.random.default_rng(1).integers(
        -2, 3, 8 * (stream.depths >= STEM_BYTES).sum(), np.int8
    )
    args = (
        stream,
        spelling.view(np.int64),
        contexts,
        ReferenceOdds(train_texts, contexts),
        Mixer.untrained(contexts),
    )
    assert np.array_equal(
        context_mixing.read(*args, DEFAULT_LEARNING_SCHEDULE, cache)[0],
        context_mixing.read(*args, DEFAULT_LEARNING_SCHEDULE)[0],
    )
    assert np.array_equal(
        context_mixing.fit(*args, cache).values(), context_mixing.fit(*args).values()
    )


def test_held_out_odds_exclude_sample_when_contexts_span_batches(spark):
    texts = [prose(seed) for seed in range(10)]
    cells = ReferenceOdds(texts[:3]).tally.cells
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        table = ContextCounts.train(documents(spark, texts), DEFAULT_CONTEXTS).without(
            pa.array(texts[:3])
        )
    assert np.array_equal(table.take(cells), ReferenceOdds(texts[3:]).take(cells))


@pytest.mark.parametrize(
    "contexts",
    [DEFAULT_CONTEXTS, ContextConfig(orders=(0, 1))],
    ids=["usual", "too short to tell"],
)
def test_words_are_learned_regardless_of_context_orders(spark, contexts):
    rng = Random(3)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14)) for _ in range(20_100)
    ]
    known, unknown = words[:20_000], words[20_000:]
    shuffled = rng.sample(known * 4, 80_000)
    train_df = documents(
        spark,
        [" ".join(shuffled[start : start + 200]) for start in range(0, 80_000, 200)],
    )
    assert Lexicon.train(train_df).counts.count() == len(known)
    model = ContextMixingModel.train(train_df, contexts, priming_texts=20)
    result = collect_by_id(
        model.score(
            documents(spark, [" ".join(known[:100]), " ".join(unknown)]),
            max_broadcast_bytes=0,
        )
    )
    assert result[0].bits_per_byte < 2.5 and result[1].bits_per_byte > 5


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 2_000, 10**8], ids=["all joined", "some", "none"]
)
def test_word_scores_match_reference_unigram_model(
    spark, as_if_large, max_broadcast_bytes
):
    train_texts = [*EDGE_CASE_TEXTS[::2], *map(prose, range(30))]
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(25, 35))]
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    model = ContextMixingModel.train(documents(spark, train_texts), DEFAULT_CONTEXTS)
    result = collect_by_id(model.score(documents(spark, texts), max_broadcast_bytes))
    assert model.lexicon.n_tokens == counts.total()
    for doc_id, doc_tokens in enumerate(map(tokens, texts)):
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        assert result[doc_id][3:6] == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            pytest.approx(score, rel=1e-10),
        )


def test_code_length_matches_bitwise_reference_model():
    def iter_bits_with_contexts(text: str):
        data = b" " * 8 + " ".join(tokens(text)).encode()
        for offset in range(8, len(data)):
            word = data[:offset].split(b" ")[-1]
            for bit in range(8):
                contexts = enumerate(
                    (
                        data[offset - 3 : offset],
                        data[offset - 6 : offset],
                        (word[-2:], len(word) > 2),
                    )
                )
                yield [
                    (*context, (data[offset] | 256) >> 8 - bit) for context in contexts
                ], data[offset] >> 7 - bit & 1

    train_text = "The cat sat on the mat,\n the  café's caterpillars sat."
    text = "THE caterpillars ate the café"
    counts = defaultdict(lambda: [context_mixing.PRIOR_COUNT] * 2)
    for contexts, bit in iter_bits_with_contexts(train_text):
        for context in contexts:
            counts[context][bit] += 1
    speller = make_reference_speller(Counter(tokens(train_text) * 3))
    words = tokens(text)
    padded_spelling = b"".join(
        speller(word).rjust(8 * len(word.encode()) + 8, b"\0") for word in words
    )
    expected = 0
    for (contexts, bit), spelling_odds in zip(
        iter_bits_with_contexts(text), np.frombuffer(padded_spelling, np.int8).tolist()
    ):
        quantized_odds = [
            round(
                math.log(counts[c][bit] / counts[c][1 - bit]) / context_mixing.ODDS_UNIT
            )
            for c in contexts
        ]
        quantized_odds[-1] = spelling_odds or quantized_odds[-1]
        expected += math.log2(
            1 + math.exp(-np.mean(quantized_odds) * context_mixing.ODDS_UNIT)
        )
    spelling = np.frombuffer(b"".join(map(speller, words)), np.int64)
    assert score_texts(
        [text], ReferenceOdds([train_text]), 0, DEFAULT_CONTEXTS, spelling
    ) == pytest.approx([expected], rel=1e-5)


def test_next_byte_probabilities_sum_to_one():
    odds = ReferenceOdds([prose(1, 2_000)])
    stream = ByteStream(pa.array([prose(2)] * 257))
    stream.data[stream.starts[:256] + stream.lengths[:256] - 1] = np.arange(256)
    stream.lengths[256] -= 1
    bits = score_stream(stream, odds, 0.002)
    assert np.exp2(bits[256] - bits[:256]).sum() == pytest.approx(1, rel=1e-4)


def test_online_learning_adapts_to_text_with_only_unseen_contexts():
    # Synthetic text in an alphabet that is absent from the training data.
    greek = "".join(Random(2).choices("αβγδεζηθ", k=3_000))
    assert score_texts([greek], ReferenceOdds(["plain words"]), 0.002) < 6 * len(
        greek.encode()
    )


def test_online_learning_improves_scores_without_leaking_between_texts():
    odds = ReferenceOdds([prose(1, 5_000)])
    random_text = "".join(Random(1).choices("abcdefghijklmnoprstu ", k=20_000))
    fixed, adaptive = (
        score_texts([random_text, prose(2, 3_000)], odds, rate) for rate in (0, 0.002)
    )
    assert (adaptive < 0.97 * fixed).all()
    assert score_texts([prose(2, 3_000)], odds, 0.002) == pytest.approx(
        adaptive[1:], rel=1e-6
    )


def test_mixer_adapts_within_texts_shorter_than_max_step():
    text = prose(1, 2_000)
    odds = ReferenceOdds([text])
    stream = ByteStream(pa.array([text[:8], text[:60], text[:500]]))
    spelling = np.zeros((stream.depths >= STEM_BYTES).sum(), np.int64)
    mixer = Mixer.untrained(DEFAULT_CONTEXTS)
    schedules = (DEFAULT_LEARNING_SCHEDULE._replace(rate=0), DEFAULT_LEARNING_SCHEDULE)
    fixed, adaptive = (
        context_mixing.read(stream, spelling, DEFAULT_CONTEXTS, odds, mixer, schedule)[
            0
        ]
        for schedule in schedules
    )
    assert (adaptive != fixed).all()
    # Eight bytes are too few to guarantee an improvement.
    assert (adaptive < fixed)[1:].all()


def test_spark_counts_match_reference_and_held_out_prose_scores_better_than_reversed(
    spark,
):
    train_texts = [prose(seed, 200) for seed in range(100)]
    model = ContextMixingModel.train(
        documents(spark, train_texts), DEFAULT_CONTEXTS, priming_texts=20
    )
    stored = model.counts.cells.toArrow().sort_by("cell")
    reference = ReferenceOdds(train_texts)
    assert np.array_equal(
        [column.to_numpy() for column in stored],
        [*reference.tally, reference.take(reference.tally.cells)],
    )
    result = collect_by_id(
        model.score(documents(spark, [prose(500), prose(500)[::-1], *EDGE_CASE_TEXTS]))
    )
    assert result[0].bits_per_byte < 2.5 and result[1].bits_per_byte > 5
    assert result[2].score == result[3].score == result[4].score
    assert all(-math.inf < row.score < 0 for row in result.values())


def test_held_out_documents_are_scored_but_excluded_from_training(spark, tmp_path):
    held_out = [crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(60)]
    texts = [
        "unseen words" if is_held_out else "known text" for is_held_out in held_out
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_by_id(language_model_scores(spark, str(tmp_path)))
    for doc_id, is_held_out in enumerate(held_out):
        assert result[doc_id][1:5] == (
            is_held_out,
            3,
            1 if is_held_out else 3,
            3 * held_out.count(False),
        )
        assert (result[doc_id].bits_per_byte > 4) == is_held_out
