import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rotorwatch.llm import excerpts, queries, suffix_dedup
from rotorwatch.llm.arrays import byte_view, rebatch_by_key
from rotorwatch.llm.suffix_array import SuffixArray
from rotorwatch.llm.suffix_dedup import (
    remove_repeats,
    find_repeat_groups,
    with_repeated_spans,
)
from rotorwatch.sources.folders import materialize
from tests.llm.support import (
    row_multiset,
    documents,
    preserves_conflicting_columns,
    outside,
    reference_passage_counts,
    reference_repeated_passages,
    reference_repeated_spans,
    prose,
)

TEXTS = st.lists(
    st.text("ab\x00", min_size=4, max_size=40), min_size=1, max_size=5, unique=True
)


def reference_maximal_repeats(texts, is_duplicated, min_length):
    occurrences = defaultdict(list)
    for text_index, text in enumerate(texts):
        for copy_index in range(1 + is_duplicated[text_index]):
            padded = [(text_index, copy_index), *text, (text_index, copy_index)]
            for start in range(len(text)):
                for end in range(start + min_length, len(text) + 1):
                    occurrences[text[start:end]].append(
                        ((text_index, start, end), padded[start], padded[end + 1])
                    )
    columns = (map(set, zip(*matches)) for matches in occurrences.values())
    return sorted(
        sorted(spans)
        for spans, left_contexts, right_contexts in columns
        if len(left_contexts) > 1 and len(right_contexts) > 1
    )


@settings(deadline=None, max_examples=200)
@given(TEXTS, st.lists(st.booleans(), min_size=5, max_size=5), st.integers(1, 4))
def test_suffix_array_finds_all_maximal_repeat_occurrences(
    texts, is_duplicated, min_length
):
    suffix_array = SuffixArray.build(
        *byte_view(pa.array(texts)), np.array(is_duplicated), min_length
    )
    *columns, bounds = suffix_array.occurrences()
    spans = list(zip(*(column.tolist() for column in columns)))
    actual = sorted(sorted(spans[start:end]) for start, end in zip(bounds, bounds[1:]))
    assert actual == reference_maximal_repeats(texts, is_duplicated, min_length)

    expected = reference_repeated_spans(
        texts + [text for text, duplicated in zip(texts, is_duplicated) if duplicated],
        min_length,
    )
    assert list(zip(*suffix_array.covered())) == [
        (text_index, *span)
        for text_index in range(len(texts))
        for span in expected[text_index]
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_each_window_is_in_one_excerpt_and_equal_windows_share_a_bucket(texts, anchors):
    texts = [*texts, "a" * 2100]
    starts, buckets = [], defaultdict(list)
    for text_index, start, size, bucket, is_repeated in zip(
        *excerpts.cut(*byte_view(pa.array(texts)), 4, anchors)
    ):
        for offset in range(start, start + size - 3):
            starts.append((text_index, offset))
            buckets[texts[text_index][offset : offset + 4]].append(
                (bucket, is_repeated)
            )
    assert starts == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 3)
    ]
    assert all(
        len(entries) == 1 or set(entries) == {(entries[0][0], True)}
        for entries in buckets.values()
    )


def test_rebatch_does_not_split_key_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2, 2], [2, 3, 4], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2, 3],
        [4, 4],
    ]


def test_splitting_skewed_buckets_preserves_results(spark):
    rng = random.Random(0)
    passage = prose("passage", 90)
    page_words = prose("page", 250).split()
    texts = [f"{prose(seed, 70)} {passage} {prose(-seed, 70)}" for seed in range(1, 30)]
    texts += [
        f"{prose(seed, 70)} {passage[:200]} {prose(-seed, 70)}"
        for seed in range(30, 50)
    ]
    texts += [
        " ".join("edit" if rng.random() < 0.02 else word for word in page_words)
        for _ in range(40)
    ]
    actual = (
        with_repeated_spans(documents(spark, list(enumerate(texts))), bucket_excerpts=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        list(map(tuple, row.repeated_spans)) for row in actual
    ] == reference_repeated_spans(texts, 400)


def test_removes_repeats_from_edge_case_rows(spark):
    at_threshold, below_threshold = (
        "".join(random.Random(size).choices("abcdefgh", k=size)) for size in (400, 399)
    )
    duplicate_text = prose(1, 100)
    long_text = prose(2, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "tiny"),
        (4, "tiny"),
        (5, f"x{below_threshold}x"),
        (6, f"y{below_threshold}y"),
    ]
    rows += [
        (7, f"1é{at_threshold}é1"),
        (8, f"2©{at_threshold}è2"),
        (9, "z" * 401),
        (10, "q" * 400),
        (11, "ab" * 3000),
    ]
    rows += [
        (12, duplicate_text),
        (12, duplicate_text),
        (12, prose(3, 100)),
        (None, prose(4, 100)),
        (None, long_text + long_text[5000:6000]),
    ]
    rows += [(13, prose(5, 100)[:300]), (14, prose(5, 100)[300:]), (15, prose(5, 100))]
    rows += [
        (16, f"\ufffd3\ufffd{at_threshold}\ufffd3\ufffd"),
        (17, f"4\U0001f600{at_threshold}\U0001f6004"),
    ]
    rows += [
        (18, f"5\U0005f600{at_threshold}\U0001f6015"),
        (19, f"6{at_threshold}é{at_threshold}6"),
    ]
    spans_per_doc = reference_repeated_spans([text for _, text in rows], 400)
    expected = [
        (
            doc_id,
            text
            and "".join(
                segment.decode(errors="ignore") for segment in outside(text, spans)
            ),
        )
        for (doc_id, text), spans in zip(rows, spans_per_doc)
    ]
    actual = remove_repeats(documents(spark, rows)).collect()
    assert row_multiset(row[:2] for row in actual) == row_multiset(expected)
    assert {(7, "11"), (8, "22"), (9, ""), (10, "q" * 400), (12, "")} <= set(expected)
    assert {(16, "\ufffd3\ufffd" * 2), (17, "44"), (18, "55"), (19, "66")} <= set(
        expected
    )
    assert preserves_conflicting_columns(actual)


def test_combined_word_and_byte_repeats_match_brute_force(spark):
    rng = random.Random(0)
    passage = prose("passage", 55)
    long_word = prose("wide", 100).replace(" ", "-")
    passage_51, passage_50, intra_doc_repeat = (
        " ".join(rng.choices("abcdé\xa0", k=size)) for size in (51, 50, 51)
    )
    texts = [
        None,
        "",
        " \n" * 150,
        passage_51,
        f"\t{passage_51}\n",
        passage_51.replace(" ", "\r\n\v\f"),
        f"x{passage_51}",
    ]
    texts += [
        f"{intra_doc_repeat} and {intra_doc_repeat}",
        "yes " * 51,
        "no " * 52,
        prose("long", 200),
        f"x{prose('long', 200)}x",
    ]
    texts += [
        f"1{long_word} {passage}",
        f"2{long_word} 2",
        f"{passage} 3 {long_word}3",
        f"{passage}  {passage_51}",
    ]
    texts += [
        f"{prose(seed, 20)} {passage if seed % 2 else passage_50} {prose(seed + 200, 20)}"
        for seed in range(200)
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (3, prose("other", 60)),
        *[(-2, prose("twice", 51))] * 2,
    ]
    expected = reference_repeated_passages([text for _, text in rows], 400, 51)
    assert [len(spans) for spans in expected[:18]] == [
        0,
        0,
        0,
        1,
        1,
        1,
        0,
        2,
        0,
        1,
        1,
        1,
        1,
        1,
        2,
        1,
        0,
        1,
    ]
    actual = with_repeated_spans(
        documents(spark, rows), bucket_excerpts=30, min_words=51
    ).collect()
    assert row_multiset(
        (*row[:2], *row.repeated_spans) for row in actual
    ) == row_multiset((*row, *spans) for row, spans in zip(rows, expected))
    assert preserves_conflicting_columns(actual)


def test_word_search_uses_at_most_one_python_operator_per_plan(
    spark, monkeypatch, capsys
):
    python_operator_counts = []

    def materialize_spy(df):
        df.explain()
        python_operator_counts.append(capsys.readouterr().out.count("MapInArrow"))
        return materialize(df)

    monkeypatch.setattr(suffix_dedup, "materialize", materialize_spy)
    passage = " ".join(random.Random(0).choices("abcdefgh", k=51))
    docs_df = documents(
        spark, [(1, passage), (2, f"x {passage}"), (3, passage[2:]), (4, None)]
    )
    runs_df = suffix_dedup._find_repeated_word_runs(
        suffix_dedup._prepare_texts(docs_df, "doc_id", "text"),
        min_words=51,
        bucket_excerpts=0,
    )
    assert sorted(runs_df.select("owner", "start", "end").collect()) == [
        (1, 0, 51),
        (2, 1, 52),
    ]
    assert max(python_operator_counts) == 1


def test_long_repeat_forms_one_group_with_all_occurrences(spark):
    long_repeat, short_repeat = (
        "".join(random.Random(size).choices("abcdefgh", k=size)) for size in (3000, 450)
    )
    rows = [
        (1, f"1{long_repeat}1"),
        (2, f"22{long_repeat}2{short_repeat}"),
        (3, f"{short_repeat}3{long_repeat}3{short_repeat}4"),
        (4, prose(1, 200)),
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(documents(spark, rows)).collect():
        groups[row.repeat_id].add((row.doc_id, row.start, row.end))
    assert sorted(map(sorted, groups.values())) == [
        [(1, 1, 3001), (2, 2, 3002), (3, 451, 3451)],
        [(2, 3003, 3453), (3, 0, 450), (3, 3452, 3902)],
    ]


def test_query_reports_passages_over_50_words_but_only_removes_repeats_of_at_least_400_bytes(
    spark, tmp_path
):
    rng = random.Random(0)
    long_word = prose("wide", 100).replace(" ", "-")
    passage_51, passage_50 = (
        " ".join(rng.choices("abcdé\xa0\x1c\x00", k=size)) for size in (51, 50)
    )
    texts = [
        f"1 {passage_51} 1",
        f"\t{passage_51} 2 {passage_51}\n",
        passage_51.replace(" ", "\r\n\v\f"),
        f"3 {passage_50} 3",
        f"4 {passage_50} 4",
    ]
    texts += [None, "", " \n"]
    passage_counts = [(51, 1), (102, 2), (51, 1), *[(0, 0)] * 5]
    documents(spark, [*enumerate(texts), *[(None, long_word)] * 2]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    expected = [
        (
            None,
            len(long_word.encode()),
            len(long_word.encode()),
            1,
            hashlib.sha256().hexdigest(),
            0,
            0,
        )
    ] * 2
    for doc_id, content in enumerate((text or "").encode() for text in texts):
        expected.append(
            (
                doc_id,
                len(content),
                0,
                0,
                hashlib.sha256(content).hexdigest(),
                *passage_counts[doc_id],
            )
        )
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert row_multiset(result_df.collect()) == row_multiset(expected)
    assert result_df.columns[5:] == ["n_passage_words", "n_passages"]


def test_query_matches_brute_force(spark, sample_tables, sample_documents):
    expected = []
    for (doc_id, text), spans in zip(
        sample_documents,
        reference_repeated_spans([text for _, text in sample_documents], 400),
    ):
        size = len(text.encode())
        remaining = b"".join(outside(text, spans))
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    passage_counts = reference_passage_counts(
        [text for _, text in sample_documents], 51
    )
    expected = [
        (*byte_stats, *word_stats)
        for byte_stats, word_stats in zip(expected, passage_counts)
    ]
    assert row_multiset(
        queries.repeated_passages(spark, sample_tables).collect()
    ) == row_multiset(expected)
