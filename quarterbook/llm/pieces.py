"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

The distinct words of a batch are concatenated into one symbol array. Each round ranks all adjacent pairs,
merges the leftmost pair with the minimum rank in every word at once, and compacts the array. Words with no
mergeable pair are removed until none remain. The sentencepiece library is used only to load and check the model.
"""

import heapq
import re
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_join, col, sha2, size
from sentencepiece import SentencePieceProcessor

from quarterbook.llm.arrays import (
    Ragged,
    WordCache,
    code_points,
    look_up,
    lengths_to_offsets,
    slice_text_batches,
)
from quarterbook.llm.corpus import (
    Batches,
    map_batches,
    read_corpus,
    tokenizer_file,
    valid_utf8_text,
)

MODEL_FILE = "piece_bpe_32k.model"

# Each round merges one pair per word, so the cost is quadratic in word length. Longer words use a heap instead.
LONGEST_IN_ROUNDS = 128

_WORD_BOUNDARY_MARKER = "▁"
_NO_PAIR = np.iinfo(np.int64).max
_LOW_32_BITS_MASK = 2**32 - 1
_PROBE_TEXT = " Ａ  ﬁne\ttokenisation, unbelievably 12\n"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def _build_lookup_table(entries: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    keys, values = np.array(sorted(entries.items()), np.int64).T
    return keys.copy(), values.copy()


def _lookup(
    table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray, default: int
) -> np.ndarray:
    """Look up low-cardinality keys, dictionary-encoding them so each distinct key is searched only once."""
    encoded = pa.array(wanted).dictionary_encode()
    return look_up(*table, encoded.dictionary.to_numpy(), default).take(
        encoded.indices.to_numpy()
    )


class PieceModel:
    """Lookup tables for a BPE model with byte fallback and no normalisation. Other models are rejected.

    A symbol pair is packed into a 64-bit key with the left symbol in the high 32 bits. The corresponding value
    holds the merge rank in the high 32 bits and the merged symbol in the low 32 bits.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        self.size = len(processor)
        surfaces, vocab = [b""] * self.size, {}
        self._byte_ids = np.full(256, -1, np.int32)
        for piece_id, piece in enumerate(processor.id_to_piece(list(range(self.size)))):
            if processor.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:-1])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif processor.is_unknown(piece_id):
                surfaces[piece_id] = processor.decode([piece_id]).encode()
            elif not processor.is_control(piece_id):
                vocab[piece.replace(_WORD_BOUNDARY_MARKER, " ")] = piece_id
                surfaces[piece_id] = piece.replace(_WORD_BOUNDARY_MARKER, " ").encode()
        self._surfaces = Ragged.of_texts(pa.array(surfaces))
        self._opens_word = np.isin(
            np.arange(self.size),
            [piece_id for piece, piece_id in vocab.items() if piece[0] == " "],
        )

        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in range(self.size)],
            return_inverse=True,
        )[1].tolist()
        splits = (
            (piece[:i], piece[i:], piece_id)
            for piece, piece_id in vocab.items()
            for i in range(1, len(piece))
        )
        valid_splits = (
            (left, right, piece_id)
            for left, right, piece_id in splits
            if left in vocab and right in vocab
        )
        pairs = (
            (vocab[left] << 32 | vocab[right], piece_id)
            for left, right, piece_id in valid_splits
        )
        self._pairs = _build_lookup_table(
            {pair: ranks[piece_id] << 32 | piece_id for pair, piece_id in pairs}
        )
        self._characters = _build_lookup_table(
            {
                ord(piece): piece_id
                for piece, piece_id in vocab.items()
                if len(piece) == 1
            }
        )

        # A merge cannot span a byte bigram that occurs in no piece, so treat those bigrams as word boundaries.
        self._separates = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        self._separates[
            [
                left << 8 | right
                for piece in vocab
                for left, right in pairwise(piece.encode())
            ]
        ] = False
        if self._byte_ids.min() < 0 or self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation"
            )

    def encode(self, texts: pa.Array, cache: WordCache | None = None) -> Ragged:
        """Encode each text as token ids. Pass a `cache` wrapping `encode_words` to reuse results across calls."""
        spaced = pc.replace_substring(texts, _WORD_BOUNDARY_MARKER, " ")
        text_bytes = Ragged.of_texts(
            pc.if_else(
                pc.equal(spaced, ""), "", pc.binary_join_element_wise("", spaced, " ")
            )
        )
        bigrams = (
            np.roll(text_bytes.values, 1).astype(np.uint16) << 8 | text_bytes.values
        )
        return (cache or WordCache(self.encode_words))(
            text_bytes, self._separates.take(bigrams)
        )

    def encode_words(self, words: pa.Array) -> Ragged:
        """Encode each word as token ids, using byte fallback for out-of-vocabulary characters."""
        characters = code_points(words)
        char_codes = characters.values.astype(np.int64)
        merged = self._merge(
            Ragged(_lookup(self._characters, char_codes, self.size), characters.offsets)
        )

        is_unknown = merged == self.size
        token_counts = np.where(
            is_unknown,
            1 + np.searchsorted([0x80, 0x800, 0x10000], char_codes, side="right"),
            merged >= 0,
        )
        ids = np.repeat(merged, token_counts).astype(np.int32)
        fallback_bytes = (
            characters.values[is_unknown].tobytes().decode("utf-32-le").encode()
        )
        ids[ids == self.size] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return Ragged(ids, lengths_to_offsets(token_counts)[characters.offsets])

    def _merge(self, words: Ragged) -> np.ndarray:
        """Apply BPE merges and return the final symbol starting at each position, or -1 if none starts there."""
        merged = np.full(len(words.values), -1, np.int64)
        is_short = words.lengths <= LONGEST_IN_ROUNDS
        for word_idx in np.flatnonzero(~is_short):
            merged[words.offsets[word_idx] : words.offsets[word_idx + 1]] = (
                self._merge_long(words[word_idx].tolist())
            )
        positions = np.flatnonzero(np.repeat(is_short, words.lengths))
        symbols = words.values[positions]
        lengths = words.lengths[is_short & (words.lengths > 0)]
        while len(symbols):
            offsets = lengths_to_offsets(lengths)
            merges = _lookup(
                self._pairs, symbols << 32 | np.roll(symbols, -1), _NO_PAIR
            )
            merges[offsets[1:] - 1] = _NO_PAIR
            best_idx = (
                np.minimum.reduceat(
                    merges & ~_LOW_32_BITS_MASK | np.arange(len(merges)), offsets[:-1]
                )
                & _LOW_32_BITS_MASK
            )
            has_merge = merges[best_idx] != _NO_PAIR
            is_active = np.repeat(has_merge, lengths)
            best_idx = best_idx[has_merge]
            merged[positions[~is_active]] = symbols[~is_active]
            symbols[best_idx], is_active[best_idx + 1] = (
                merges[best_idx] & _LOW_32_BITS_MASK,
                False,
            )
            symbols = symbols[is_active]
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1
        return merged

    @cached_property
    def _pair_map(self) -> dict[int, int]:
        return dict(zip(*(column.tolist() for column in self._pairs)))

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one long word using a heap, in the same order as the vectorised rounds."""
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def get_merge(left: int) -> int | None:
            if left < 0 or symbols[left] < 0 or next_idx[left] == len(symbols):
                return None
            return self._pair_map.get(symbols[left] << 32 | symbols[next_idx[left]])

        def push_candidates(*positions: int) -> None:
            for left in positions:
                if (merge := get_merge(left)) is not None:
                    heapq.heappush(heap, (merge >> 32, left, merge))

        push_candidates(*range(len(symbols)))
        while heap:
            _, left, merge = heapq.heappop(heap)
            if get_merge(left) == merge:
                right = next_idx[left]
                symbols[left], symbols[right] = merge & _LOW_32_BITS_MASK, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidates(prev_idx[left], left)
        return symbols

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids, skipping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        if (
            len(ids.values)
            and not 0 <= ids.values.min() <= ids.values.max() < self.size
        ):
            raise ValueError(f"Ids must lie between 0 and {self.size - 1}")
        content_ids = ids.keep(self._surfaces.lengths[ids.values] > 0)
        pieces = self._surfaces.take(content_ids.values)
        leading_space_idx = content_ids.firsts[
            self._opens_word[content_ids.values[content_ids.firsts]]
        ]
        offsets = pieces.offsets[content_ids.offsets] - np.searchsorted(
            leading_space_idx, content_ids.offsets
        )
        text_bytes = Ragged(
            np.delete(pieces.values, pieces.offsets[leading_space_idx]), offsets
        )
        try:
            (texts := text_bytes.texts()).validate(full=True)
        except pa.ArrowInvalid:
            escaped = (
                row.tobytes().decode(errors="surrogateescape") for row in text_bytes
            )
            return pa.array([_ESCAPED_BYTE_PATTERN.sub("�", text) for text in escaped])
        return texts


def _encode_batches(batches: Batches, model: PieceModel, round_trip: bool) -> Batches:
    cache = WordCache(model.encode_words)
    for batch in slice_text_batches(batches):
        ids = model.encode(batch["text"], cache)
        columns = {"doc_id": batch["doc_id"], "ids": ids.lists()}
        yield pa.record_batch(
            columns | {"decoded": model.decode(ids)} if round_trip else columns
        )


def encode_pieces(
    documents: DataFrame, model_path: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Encode each (`doc_id`, `text`) row as `ids` without BOS or EOS, adding the `decoded` text if `round_trip` is set.

    Null or empty text produces no ids. Texts are encoded without truncation, and ties in merge rank go to the
    leftmost pair. Every input row produces an output row, including duplicates and rows with a null `doc_id`.
    Other columns are ignored.
    """
    encode = partial(
        _encode_batches,
        model=PieceModel(model_path or tokenizer_file(MODEL_FILE)),
        round_trip=round_trip,
    )
    schema = "doc_id bigint, ids array<int>" + ", decoded string" * round_trip
    return map_batches(
        documents.select(col("doc_id").cast("bigint"), valid_utf8_text()),
        encode,
        schema,
    )


def _decode_batches(batches: Batches, model: PieceModel) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": model.decode(Ragged.of_lists(batch["ids"])),
            }
        )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each (`doc_id`, `ids`) row to `text`. Null ids are skipped, and an out-of-range id fails the job."""
    decode = partial(
        _decode_batches, model=PieceModel(model_path or tokenizer_file(MODEL_FILE))
    )
    ids = encoded.select(
        col("doc_id").cast("bigint"),
        array_compact("ids").cast("array<int>").alias("ids"),
    )
    return map_batches(ids, decode, "doc_id bigint, text string")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, SHA-256 digests of the comma-joined ids and the `decoded` text, and `ids`."""
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests for comparison with another tokenizer."""
    return with_digests(
        encode_pieces(read_corpus(spark, data_dir), round_trip=True)
    ).drop("ids")
