"""Compare stored token IDs with the tokenizers library's output for unsplit texts."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.errors import LocationError, SchemaError
from starmart.llm import jobs
from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.segments import TokenizerFile, tokenizer_path
from starmart.llm.token_store import CompressionConfig, TokenStore, write_token_store
from starmart.sources.storage import Storage
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import Stop, row_multiset, fail_on_nth_call, table


@pytest.fixture(scope="module")
def tokenizer(spark):
    return ByteBpe(
        TokenizerFile.read(spark, tokenizer_path(jobs.BYTE_BPE_FILE)), end_id=0
    )


@pytest.fixture(scope="module")
def serialized():
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(jobs.BYTE_BPE_FILE))

    def encode_to_bytes(text):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 0], "<u4").tobytes()

    return encode_to_bytes


def test_all_documents_round_trip_through_store(
    large, corpus, texts, serialized, tmp_path
):
    payloads = list(map(serialized, texts))
    sizes = [len(payload) // 4 for payload in payloads]
    expected = zip(
        range(len(payloads)),
        accumulate(sizes, initial=0),
        sizes,
        map(zlib.crc32, payloads),
    )
    assert row_multiset(jobs.token_files(large, corpus, str(tmp_path))) == row_multiset(
        expected
    )
    store = TokenStore(large, str(tmp_path))
    assert store.manifest["shards"] > 1 and store.manifest["tokens"] == sum(sizes)
    assert store.read(F.col("doc_id") == 77).first().ids == payloads[77]


def test_dictionary_improves_compression_of_short_documents(spark, tokenizer, tmp_path):
    short_docs = documents(
        spark, [f"{random_text(i % 7, 30)} {random_text(i, 3)}" for i in range(600)]
    )

    def measure_stored_bytes(name, compression):
        store = write_token_store(
            short_docs, str(tmp_path / name), tokenizer, compression
        )
        return store.index.agg(F.sum("length")).first()[0]

    assert (
        measure_stored_bytes("with", CompressionConfig())
        < measure_stored_bytes("without", CompressionConfig(3, 0, 0)) / 2
    )


def test_handles_nulls_duplicates_and_conflicting_columns(
    spark, tokenizer, serialized, tmp_path
):
    rows = [(5, "a", "b"), (None, None, "a"), (5, "a", "b"), (-1, "a", None)]
    store = write_token_store(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)),
        str(tmp_path),
        tokenizer,
    )
    expected = [(None, 0, 2, "a"), (-1, 2, 1, ""), (5, 3, 2, "b"), (5, 5, 2, "b")]
    assert row_multiset(store.read()) == row_multiset(
        (*index_fields, serialized(text)) for *index_fields, text in expected
    )


def test_failed_write_can_be_retried_but_completed_store_cannot_be_overwritten(
    spark, tokenizer, tmp_path, monkeypatch
):
    fail_on_nth_call(monkeypatch, Storage, "write_json")
    with pytest.raises(Stop):
        write_token_store(documents(spark, ["lost"]), str(tmp_path), tokenizer)
    with pytest.raises(LocationError):
        TokenStore(spark, str(tmp_path))
    assert (
        write_token_store(documents(spark, []), str(tmp_path), tokenizer)
        .read()
        .isEmpty()
    )
    with pytest.raises(LocationError):
        write_token_store(documents(spark, []), str(tmp_path), tokenizer)


def test_detects_corrupted_files(spark, tokenizer, tmp_path):
    store = write_token_store(
        documents(spark, [random_text(1, 50)]), str(tmp_path), tokenizer
    )
    # Both files are corrupted on purpose for this test.
    [shard], [dictionary] = tmp_path.glob("*/shards/*"), tmp_path.glob("*/dictionary")
    shard.write_bytes(shard.read_bytes()[:-4] + b"oops")
    with pytest.raises(PythonException, match="checksum"):
        store.read().collect()
    Storage(spark).write_bytes(str(dictionary), b"another")
    with pytest.raises(SchemaError):
        TokenStore(spark, str(tmp_path))


def test_rejects_tokenizer_incompatible_with_word_splitting(spark):
    with pytest.raises(SchemaError):
        ByteBpe(
            TokenizerFile.read(spark, tokenizer_path("word_bpe_49k.json")), 0
        ).id_type()
