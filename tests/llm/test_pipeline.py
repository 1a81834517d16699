import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rotorwatch.llm.tables import BYTE_BPE_FILE, tokenizer_file
from rotorwatch.sources.folders import materialize
from rotorwatch.sources.tables import create_small_dataframe
from tests.llm.support import prose, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def test_applies_every_stage_and_preserves_clean_documents(spark):
    clean_text = prose(1, 200)
    long_text = prose(2, 20_000)
    passage = prose(3, 100)
    # The email address is synthetic.
    texts = {
        1: clean_text,
        2: None,
        3: "",
        4: "$$$ " * 99,
        5: long_text,
        6: long_text + " more",
    }
    texts |= {None: prose(4, 80) + " jo@example.com"}
    texts |= {7: f"{prose(5, 300)}.{passage}", 8: f"{passage}!{prose(6, 300)}"}
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (1, clean_text)]
    ]
    docs_df = input_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        row_counts.append(docs_df.count())
    assert row_counts == [7, 5, 5, 5]

    expected = {
        1: clean_text,
        5: long_text,
        None: prose(4, 80) + " [EMAIL]",
        7: prose(5, 300) + ".",
        8: "!" + prose(6, 300),
    }
    assert dict(docs_df.select("doc_id", "text").collect()) == expected
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())

    packed_ids = dict.fromkeys(expected, b"")
    for segment in corpus_pipeline.pack(spark, docs_df, "").orderBy("start").collect():
        packed_ids[segment.doc_id] += segment.ids
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE_FILE))
    assert {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in packed_ids.items()
    } == expected


def test_removes_duplicate_passages_over_50_words_below_byte_threshold(spark):
    passage_51, passage_50 = (
        " ".join(f"{letter}{i}" for i in range(size))
        for letter, size in (("a", 51), ("b", 50))
    )
    assert len(passage_51) < 400
    passages = [
        passage_51,
        passage_51,
        passage_51.replace(" ", "\n"),
        passage_50,
        passage_50,
    ]
    templates = [
        f"{prose(doc_id, 80)} in{doc_id} {{}} out{doc_id} {prose(doc_id + 10, 80)}"
        for doc_id in range(5)
    ]
    rows = [
        (doc_id, templates[doc_id].format(passage), None, None, None)
        for doc_id, passage in enumerate(passages)
    ]
    deduplicated_df = corpus_pipeline.suffix_array_dedup(
        spark, create_small_dataframe(spark, rows, DOCUMENT_SCHEMA), ""
    ).orderBy("doc_id")
    expected = [
        template.format(passage)
        for template, passage in zip(templates, ["", "", "", passage_50, passage_50])
    ]
    assert [(row.text, row.n_chars) for row in deduplicated_df.collect()] == [
        (text, len(text)) for text in expected
    ]


def test_handles_empty_corpus(spark, tmp_path):
    create_small_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    rows = [(1, prose(1, 200), None, None, None), (2, "", None, None, None)]
    create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (first_stage_name, quality_filter), *_, (last_stage_name, pack) = (
        corpus_pipeline.STAGES
    )

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.selectExpr(
            "*", "CAST(raise_error('power cut') AS STRING) AS failure"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_stage_name, quality_filter), (last_stage_name, failing_stage)],
    )
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/home")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_stage_name, failing_stage), (last_stage_name, pack)],
    )
    assert {
        segment.doc_id
        for segment in corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/home"
        ).collect()
    } == {1}
