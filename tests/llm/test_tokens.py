import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rotorwatch.llm import piece_codec, pieces, queries, words
from rotorwatch.llm.tables import SENTENCEPIECE_FILE, tokenizer_file
from rotorwatch.llm.token_counts import count_tokens
from rotorwatch.sources.tables import create_small_dataframe
from tests.llm.support import documents, preserves_conflicting_columns, prose

FRAGMENTS = [
    "the",
    "in",
    "ing",
    "a",
    "aa",
    " ",
    " ",
    "  ",
    " " * 17,
    "1",
    "ñ",
    "\n",
    "\x00",
]
FRAGMENTS += ["▁", "梦", "\U00020000", "<s>", "\xa0"]
TEXTS = [None, "", " ", "same", "same", prose(1, 4000), "ab" * 3000]
TEXTS += [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 25)) for seed in range(600)
]


def as_published(model):
    pass


def as_unigram(model):
    """Convert to a unigram model with few distinct scores, so that many segmentations tie."""
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -1 - piece_id % 3


def as_unigram_without_bytes(model):
    as_unigram(model)
    model.trainer_spec.byte_fallback = False
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]


def write_modified_model(output_dir, modify_model):
    with open(tokenizer_file(SENTENCEPIECE_FILE), "rb") as file:
        model = ModelProto.FromString(file.read())
    modify_model(model)
    (output_dir / "changed.model").write_bytes(model.SerializeToString())
    return str(output_dir / "changed.model")


@pytest.fixture(scope="module")
def published():
    path = tokenizer_file(SENTENCEPIECE_FILE)
    return pieces.load_vocabulary(path), SentencePieceProcessor(model_file=path)


@pytest.mark.parametrize("change", [as_published, as_unigram, as_unigram_without_bytes])
def test_ids_counts_and_decoded_texts_match_sentencepiece(spark, tmp_path, change):
    path = write_modified_model(tmp_path, change)
    vocabulary = pieces.load_vocabulary(path)
    tokenizer = SentencePieceProcessor(model_file=path)
    docs_df = documents(spark, [(None, text) for text in TEXTS])
    actual = piece_codec.decode(
        piece_codec.encode(count_tokens(docs_df, vocabulary), vocabulary), vocabulary
    ).collect()
    assert [row.text for row in actual] == TEXTS and preserves_conflicting_columns(
        actual
    )
    for row in actual:
        ids = tokenizer.encode(row.text or "")
        assert (row.ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            tokenizer.decode(ids),
        ), row.text


def test_decodes_arbitrary_and_invalid_token_ids(spark, published):
    vocabulary, tokenizer = published
    candidate_ids = [
        0,
        1,
        2,
        3 + 0x20,
        3 + 0xE2,
        3 + 0x96,
        3 + 0x81,
        3 + 0xC3,
        259,
        264,
        28705,
        28706,
    ]
    sequences = [
        random.Random(seed).choices(candidate_ids, k=seed % 7) for seed in range(400)
    ]
    ids_df = create_small_dataframe(
        spark,
        [(ids,) for ids in [*sequences, None, [None], [-5], [32_000]]],
        "ids ARRAY<INT>",
    )
    expected = [*map(tokenizer.decode, sequences), "", *[tokenizer.decode([0])] * 3]
    assert [
        row.decoded for row in piece_codec.decode(ids_df, vocabulary).collect()
    ] == expected


def test_flags_round_trip_mismatch(spark, published):
    docs_df = documents(spark, [(1, None), (2, "  a\n梦 \U00020000"), (3, "a▁b")])
    assert [
        row.round_trip
        for row in piece_codec.encode_and_verify(docs_df, published[0]).collect()
    ] == [True, True, False]


def test_handles_empty_dataframe(spark, published):
    vocabulary, _ = published
    counts_df = count_tokens(documents(spark, []), vocabulary)
    assert (
        piece_codec.decode(
            piece_codec.encode(counts_df, vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_unsupported_model(tmp_path):
    path = write_modified_model(
        tmp_path, lambda model: setattr(model.pieces[300], "type", pieces.USER_DEFINED)
    )
    with pytest.raises(ValueError, match="not supported"):
        pieces.load_vocabulary(path)


def test_word_cache_resets_when_full(monkeypatch):
    cache_misses = []

    def compute_lengths(batch):
        cache_misses.extend(batch)
        return pa.array(map(len, batch), pa.int64())

    cache = words.WordCache(compute_lengths)
    texts = pa.array(["one two two", "", "one"])
    assert cache(texts)[0].to_pylist() == cache(texts)[0].to_pylist() == [3, 4, 4, 3]
    monkeypatch.setattr(words, "CACHE_BYTES", 0)
    assert cache(texts)[1].tolist() == [0, 3, 3, 4]
    assert cache_misses == ["one", " two"] * 2


def test_queries_match_sentencepiece(spark, sample_tables, sample_documents, published):
    expected = {doc_id: published[1].encode(text) for doc_id, text in sample_documents}
    encoded = queries.sentencepiece_round_trip(spark, sample_tables).collect()
    assert {row.doc_id: row.ids for row in encoded} == expected
    assert all(row.round_trip for row in encoded)
    counts = dict(queries.token_counts(spark, sample_tables).collect())
    assert counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
