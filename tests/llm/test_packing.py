import itertools
import mmap
import multiprocessing
import random
import zlib
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rotorwatch.llm import queries
from rotorwatch.llm.hilbert import hilbert_keys
from rotorwatch.llm.packing import _build_word_cache, assemble_sequences, pack_documents
from rotorwatch.llm.tables import BYTE_BPE_FILE, tokenizer_file
from rotorwatch.session import temporary_settings
from tests.llm.support import row_multiset, documents, prose

FRAGMENTS = [
    "the",
    "'s",
    "'",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
]
FRAGMENTS += ["é", "1", "!", "<|endoftext|>"]


def make_reference_encoder(filename):
    tokenizer = Tokenizer.from_file(tokenizer_file(filename))
    tokenizer.encode_special_tokens = True
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)


def assert_contiguous(segments, sequence_length):
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        position += segment.length


def resident_bytes_after_each_task(tasks):
    tokenizer_json = Path(tokenizer_file(BYTE_BPE_FILE)).read_text(encoding="utf-8")
    texts = pa.array([prose(1, 20_000)])
    rss_bytes = []
    for _ in range(tasks):
        _build_word_cache(tokenizer_json, by_word=True).ids(texts)
        rss_bytes.append(
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        )
    return rss_bytes


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("tokenizer", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_packs_each_token_of_edge_case_rows_once_in_hilbert_order(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "no id"),
        (4, prose(1, 5000)),
    ]
    rows += [
        (seed, "".join(random.Random(seed).choices(FRAGMENTS, k=20)))
        for seed in range(10, 400)
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_df = pack_documents(
            documents(spark, rows), tokenizer_file(tokenizer), sequence_length=64
        )
    segments = packed_df.orderBy("sequence_id", "offset").collect()
    assert_contiguous(segments, 64)
    assert [segment.curve_key for segment in segments] == sorted(
        segment.curve_key for segment in segments
    )

    reconstructed = []
    for segment in segments:
        prefix_ids = reconstructed.pop()[1] if segment.start else ()
        assert segment.start == len(prefix_ids)
        reconstructed.append(
            (segment.doc_id, (*prefix_ids, *np.frombuffer(segment.ids, "<u4").tolist()))
        )
    encode = make_reference_encoder(tokenizer)
    assert row_multiset(reconstructed) == row_multiset(
        (doc_id, encode(text)) for doc_id, text in rows
    )

    sequences = (
        assemble_sequences(packed_df, 64, padding_id=7).orderBy("sequence_id").collect()
    )
    tokens = [token for _, ids in reconstructed for token in ids]
    assert np.frombuffer(
        b"".join(row.ids for row in sequences), "<u4"
    ).tolist() == tokens + [7] * (-len(tokens) % 64)


def test_packing_clusters_documents_by_topic(spark):
    topics = [prose(topic, 25).split() for topic in range(6)]
    rows = [
        (doc_id, " ".join(random.Random(doc_id).choices(topics[doc_id % 6], k=400)))
        for doc_id in range(180)
    ]
    packed_df = pack_documents(documents(spark, rows), tokenizer_file(BYTE_BPE_FILE))
    topic_order = [
        row.doc_id % 6
        for row in packed_df.filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    ]
    assert np.mean(np.diff(topic_order) == 0) > 0.8


def test_tokenizer_worker_does_not_leak_memory_across_tasks():
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        rss_bytes = pool.submit(resident_bytes_after_each_task, 20).result()
    assert min(rss_bytes[-3:]) - max(rss_bytes[:5]) < 20 << 20


def test_query_checksums_match_reference_token_ids(
    spark, sample_tables, sample_documents
):
    encode = make_reference_encoder(BYTE_BPE_FILE)
    expected = {
        doc_id: np.array(encode(text), "<u4") for doc_id, text in sample_documents
    }
    segments = queries.packed_sequences(spark, sample_tables).collect()
    assert_contiguous(segments, 1024)
    assert sum(segment.length for segment in segments) == sum(
        map(len, expected.values())
    )
    for segment in segments:
        ids = expected[segment.doc_id]
        assert (segment.doc_tokens, segment.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[segment.start :][: segment.length]),
        )
