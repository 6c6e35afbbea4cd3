"""Test Elias-Fano and token file round trips, and compare token IDs with the tokenizers library."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarterbook.llm import elias_fano, token_files
from quarterbook.llm.blobs import create_file, open_file
from quarterbook.llm.byte_bpe import WordEncoder
from quarterbook.llm.corpus import tokenizer_file
from quarterbook.llm.token_files import (
    ShardReader,
    ShardLimits,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_texts_from_parts,
    random_text,
)
from tests.support import assert_same_rows, read_records, records


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 9), max_size=900))
def test_elias_fano_round_trips_sorted_integers(numbers):
    sequence = elias_fano.EliasFano(
        elias_fano.encode(np.array(sorted(numbers), np.uint64))
    )
    assert sequence.take(np.arange(len(sequence))[::-1]).tolist() == sorted(
        numbers, reverse=True
    )


def test_elias_fano_stores_offsets_in_near_optimal_space():
    end_offsets = np.random.default_rng(0).integers(1, 2000, 50_000).cumsum()
    encoded = elias_fano.encode(end_offsets)
    indices = np.random.default_rng(1).integers(len(end_offsets), size=999)
    assert 8 * len(encoded) / len(end_offsets) < 2.5 + np.log2(
        end_offsets[-1] / len(end_offsets)
    )
    assert (elias_fano.EliasFano(encoded).take(indices) == end_offsets[indices]).all()
    with pytest.raises(IndexError):
        elias_fano.EliasFano(encoded).take(np.array([len(end_offsets)]))


def test_per_word_encoding_matches_full_text_encoding():
    parts = [*"  \n\r\ta',.!1é中😀\x1c\x7f\x85", "the", "'s"]
    texts = random_texts_from_parts(
        random.Random(10), [*parts, "\u00a0", "\u2003", "\u3000", "<|endoftext|>"], 4000
    )
    tokenizer_json = Path(tokenizer_file(token_files.VOCABULARY_FILE)).read_text()
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        WordEncoder(tokenizer_json, 2).encode(pa.array(texts)).lists().to_pylist()
        == expected
    )


def reference_token_stream(
    rows: list[dict], vocabulary: str, end_id: int
) -> list[dict]:
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    stream = []
    start = 0
    for doc_id, text in sorted(
        (row["doc_id"], row["text"] or "") for row in rows if row["doc_id"] is not None
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        stream.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": checksum,
                "ids": ids,
            }
        )
        start += len(ids)
    return stream


def test_sample_token_files_match_reference_tokenizer(spark, sample_dir):
    expected = reference_token_stream(
        read_records(sample_dir, "documents"),
        token_files.VOCABULARY_FILE,
        token_files.END_ID,
    )
    without_ids = [
        {name: value for name, value in row.items() if name != "ids"}
        for row in expected
    ]
    assert_same_rows(token_files.token_file_round_trip(spark, sample_dir), without_ids)


@pytest.mark.parametrize(
    "vocabulary, end_id",
    [(token_files.VOCABULARY_FILE, 2), ("word_bpe_49k.json", 70_000)],
)
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, vocabulary, end_id
):
    rng = random.Random(11)
    output_dir = tmp_path / "token files"
    rows = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 140_000),
        *("ka" for _ in range(9000)),
        {"doc_id": None, "text": "no id"},
    ]
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id in (-(2**63), 3, 2**63 - 1)
        for text in ("b", "a", "a")
    ]
    docs_df = documents(spark, rows, "ids", "start", "name")
    manifest = records(
        write_token_files(
            docs_df,
            str(output_dir),
            tokenizer_file(vocabulary),
            end_id,
            ShardLimits(tokens=9),
        )
    )
    expected = reference_token_stream(records(docs_df), vocabulary, end_id)
    assert len(manifest) > 2 and {row["name"] for row in manifest} == {
        path.name for path in output_dir.glob("*.tokens")
    }
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)
    with open_file(str(min(output_dir.glob("*.tokens")))) as file:
        assert ShardReader(file).ids(2, 3)[0].tolist() == expected[2]["ids"]


def test_empty_input_writes_empty_dataset_and_refuses_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_file(token_files.VOCABULARY_FILE),
        2,
    )
    assert (
        write_token_files(*args).collect()
        == read_token_files(spark, args[1]).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_failed_write_leaves_no_files_and_invalid_shard_is_rejected(tmp_path):
    with pytest.raises(ZeroDivisionError), create_file(str(tmp_path / "shard")) as file:
        file.write(bytes(1 // 0))
    assert not list(tmp_path.iterdir())
    (tmp_path / "shard").write_bytes(b"not a shard" * 9)
    with pytest.raises(ValueError, match="not a complete shard"), open_file(
        str(tmp_path / "shard")
    ) as file:
        ShardReader(file)
