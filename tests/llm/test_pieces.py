"""Test the vectorised encoder and decoder against the sentencepiece library."""

import hashlib
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from quarterbook.llm import pieces
from quarterbook.llm.arrays import Ragged
from quarterbook.llm.corpus import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_texts_from_parts,
    random_text,
)
from tests.support import assert_same_rows, read_records, records

TEXT_FRAGMENTS = [*"  aet\n\r▁é😀𪚥.=1\x00�", "he", "ing", "中文", "<s>"]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(pieces.MODEL_FILE))


@pytest.fixture(scope="module")
def model() -> pieces.PieceModel:
    return pieces.PieceModel(tokenizer_file(pieces.MODEL_FILE))


@pytest.mark.parametrize("longest_in_rounds", [0, 10_000])
def test_round_based_and_heap_based_merges_match_sentencepiece(
    library, model, monkeypatch, longest_in_rounds
):
    monkeypatch.setattr(pieces, "LONGEST_IN_ROUNDS", longest_in_rounds)
    texts = random_texts_from_parts(
        random.Random(7), TEXT_FRAGMENTS, 1500, repeats=(1, 1, 1, 2, 3, 17, 40)
    )
    assert model.encode(pa.array(texts)).lists().to_pylist() == library.encode(texts)


def test_decoding_random_ids_matches_sentencepiece(library, model):
    rng = random.Random(8)
    piece_ids = [0, 259, 264, 28705, 28708]
    byte_fallback_ids = [
        3 + byte for byte in (0x20, 0x41, 0xA9, 0xC3, 0xE2, 0x82, 0xFF)
    ]
    rows = [
        rng.choices(
            piece_ids + rng.choice([[1, 2], byte_fallback_ids]), k=rng.randrange(7)
        )
        for _ in range(1500)
    ]
    decoded = model.decode(Ragged.of_lists(pa.array(rows, pa.list_(pa.int32()))))
    assert decoded.to_pylist() == [library.decode(row) for row in rows]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        model.decode(Ragged.of_lists(pa.array([[32_000]])))


def test_sample_digests_match_sentencepiece(spark, sample_dir, library):
    def build_expected_row(document: dict) -> dict:
        ids = library.encode(document["text"] or "")
        texts = {
            "ids_sha256": ",".join(map(str, ids)),
            "decoded_sha256": library.decode(ids),
        }
        digests = {
            name: hashlib.sha256(text.encode()).hexdigest()
            for name, text in texts.items()
        }
        return {"doc_id": document["doc_id"], "n_tokens": len(ids)} | digests

    expected = list(map(build_expected_row, read_records(sample_dir, "documents")))
    assert_same_rows(pieces.piece_round_trip(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_through_token_ids(spark, library):
    rows = [
        *EDGE_CASE_TEXTS,
        " " * 50_000,
        random_text(random.Random(9), 200_000),
        *[{"doc_id": None, "text": "twice"}] * 2,
    ]
    docs_df = documents(spark, rows, "ids", "decoded")
    expected = [
        {"doc_id": row["doc_id"], "text": row["text"] or ""} for row in records(docs_df)
    ]
    encoded = pieces.encode_pieces(docs_df).toArrow()
    assert encoded["ids"].to_pylist() == library.encode(
        [row["text"] for row in expected]
    )
    assert_same_rows(pieces.decode_pieces(spark.createDataFrame(encoded)), expected)


def test_empty_input_returns_no_token_ids(spark):
    assert pieces.encode_pieces(documents(spark, []), round_trip=True).collect() == []
