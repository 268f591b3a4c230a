"""Compare the prefix table encoder with the SentencePiece library encoder."""

import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from starmart.llm import jobs
from starmart.llm.pieces import SPACE_MARKER, PieceModel, PrefixTable, encode_documents
from starmart.llm.segments import tokenizer_path
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, with_conflicting_columns
from tests.support import row_multiset, explain_plan, table


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(jobs.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel(spark, tokenizer_path(jobs.PIECE_MODEL_FILE))


def test_job_matches_sentencepiece_ids_and_decoded_text(spark, corpus, texts, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "")
        parts = ",".join(map(str, ids)), library.decode(ids)
        return doc_id, len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    result = jobs.piece_round_trip(spark, corpus)
    assert "Exchange" not in explain_plan(result)
    assert row_multiset(result) == row_multiset(
        build_expected_row(doc_id, text) for doc_id, text in enumerate(texts)
    )


def test_encoder_matches_sentencepiece_on_random_concatenations_and_tied_merges(
    library,
):
    encoder = PrefixTable(library)
    rng = random.Random(1)
    pieces = list(encoder.pieces.values())
    concatenations = [
        "".join(rng.choices(pieces, k=rng.randint(2, 6))) for _ in range(5000)
    ]
    char_runs = [
        char * count + suffix
        for char in " -=*.a0"
        for count in range(1, 70)
        for suffix in ("", "a")
    ]
    for text in (*pieces, *concatenations, *char_runs):
        normalized = library.normalize(text).replace(SPACE_MARKER, " ")
        assert encoder.encode(normalized) == library.encode(text), text


def test_handles_nulls_duplicates_and_conflicting_columns(spark, model, library):
    rows = [(None, None, None), (1, "a", "to be"), (1, "a", "to be")]
    encoded = encode_documents(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)), model
    )
    assert encoded.where("doc_id = 1").first().ids == library.encode("to be")
    assert row_multiset(
        encoded.select("doc_id", "n_tokens", model.decode("ids"), "size")
    ) == row_multiset(
        [(None, 0, "", "mine"), (1, 2, "to be", "mine"), (1, 2, "to be", "mine")]
    )
    ids_with_nulls = table(
        spark, "ids array<int>", [(None,), ([None, *library.encode("be")],)]
    )
    assert row_multiset(ids_with_nulls.select(model.decode("ids"))) == row_multiset(
        [("",), ("be",)]
    )
    assert encode_documents(documents(spark, []), model).isEmpty()
