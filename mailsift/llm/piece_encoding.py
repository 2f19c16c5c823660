"""SentencePiece encoding and decoding for BPE models with byte fallback.

The encoder does not replay merges over the text. A sequence of pieces is the BPE encoding of its
text if and only if every adjacent pair, re-encoded in isolation, yields the same two pieces. The encoder
therefore takes the longest match at each position, validates it against the previous piece, and backtracks
when no candidate is valid. Failed positions are memoized, which keeps the search linear in the text length.
"""

import re
import struct
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.execution import map_chunks, map_texts, broadcast_with_worker_cache
from mailsift.llm.vocabularies import read_vocabulary
from mailsift.llm.words import (
    WordwiseEncoder,
    to_list_array,
    flat_bytes,
    lengths_to_offsets,
    segment_sums,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_PAIR_CACHE_SIZE = 1 << 18
_MISSING_PIECE_SCORE = float("-inf")


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    with_decoded: bool = False,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row, returning `keep_columns` and `ids` matching the sentencepiece library, without BOS or EOS.

    `with_decoded` adds a `decoded` column with the round-tripped text, computed in the same pass. Null or
    empty text yields no tokens. Null document ids and duplicate rows are preserved, other columns are ignored,
    and empty input yields empty output. Long texts and words are not truncated. No shuffle is required.
    """
    get_codec = broadcast_with_worker_cache(
        docs.sparkSession, _load_and_validate_model(model_path), PieceCodec
    )

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = get_codec().encode(texts)
        result = {"ids": to_list_array(ids.astype(np.int32), offsets)}
        return (
            result | {"decoded": get_codec().decode(ids, offsets)}
            if with_decoded
            else result
        )

    return map_texts(
        docs,
        encode_batch,
        "ids array<int>, decoded string" if with_decoded else "ids array<int>",
        keep_columns,
    )


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`, matching the sentencepiece library.

    A null array decodes to an empty string and null token ids are skipped. Out-of-vocabulary ids raise an error.
    """
    get_codec = broadcast_with_worker_cache(
        encoded_df.sparkSession, _load_and_validate_model(model_path), PieceCodec
    )

    def decode_batch(batch: pa.RecordBatch) -> dict:
        offsets = lengths_to_offsets(
            pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        )
        return {
            "doc_id": batch["doc_id"],
            "text": get_codec().decode(batch["ids"].flatten().to_numpy(), offsets),
        }

    input_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.array_compact("ids").alias("ids")
    )
    return map_chunks(input_df, decode_batch, "doc_id bigint, text string")


def _load_and_validate_model(path: str | None) -> bytes:
    """Read the model file, failing before any job starts if BPE merging cannot reproduce its output."""
    model = read_vocabulary(path, DEFAULT_MODEL)
    if not PieceCodec(model).agrees_with_library():
        raise ValueError(
            "only plain BPE models whose pieces do not span words are supported"
        )
    return model


class PieceCodec:
    """Batch encoder and decoder for one SentencePiece model."""

    def __init__(self, model: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
            if processor.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(b"")
            else:
                self._ids[piece] = token_id
                surfaces.append(piece.encode())
        if len(self._byte_ids) != 256:
            raise ValueError("only models with byte fallback are supported")
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_special = np.array([not surface for surface in surfaces])
        self._segmenter = Segmenter(
            {
                piece: processor.get_score(token_id)
                for piece, token_id in self._ids.items()
            }
        )
        self._encoder = WordwiseEncoder(
            lambda words: list(map(self._encode_word, words))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Only normalization is delegated to the library."""
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        return self._encoder.encode(pa.array(normalized, pa.large_string()))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of token ids to text."""
        data, byte_offsets = flat_bytes(self._surfaces.take(ids))
        special_flags = segment_sums(self._is_special[ids], offsets) > 0
        return [
            self._decode_one(
                ids[start:end],
                data[byte_offsets[start] : byte_offsets[end]].tobytes(),
                has_special,
            )
            for (start, end), has_special in zip(
                pairwise(offsets.tolist()), special_flags
            )
        ]

    def agrees_with_library(self) -> bool:
        """Check that no piece crosses a word boundary and that a vocabulary sample encodes to the library's ids."""
        pieces = list(self._ids)
        if any(re.search(r"[^\x00-\x20][ \n]", piece) for piece in pieces):
            return False
        sample_text = "".join(pieces[:200] + pieces[::50])
        return self.encode(pa.array([sample_text]))[0].tolist() == self._library.encode(
            sample_text
        )

    def _encode_word(self, word: bytes) -> bytes:
        ids = []
        for piece in self._segmenter.segment(word.decode()):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _decode_one(self, ids: np.ndarray, text_bytes: bytes, has_special: bool) -> str:
        # The model settings determine whether the dummy prefix (a space added during encoding) is stripped.
        first_piece = self._library.decode(ids[:1].tolist())
        text = text_bytes.decode(errors="replace")
        if has_special or not first_piece or "\ufffd" in text:
            # Fall back to the library: unknown tokens, invalid UTF-8 and leading spaces depend on other model settings.
            return self._library.decode(ids.tolist())
        return (
            text
            if self._surfaces[ids[0]].as_py() == first_piece.encode()
            else text.removeprefix(" ")
        )


class Segmenter:
    """Splits a word into the pieces that BPE merging would produce (highest score first, leftmost on ties)."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        # A piece whose characters do not merge back into it can never appear in an encoding.
        reachable = {piece for piece in scores if self._merge(piece) == [piece]}
        self._shorter = {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 1, -1)
                    if piece[:end] in reachable
                ),
                piece[0],
            )
            for piece in reachable
            if len(piece) > 1
        }
        self._matcher = ahocorasick.Automaton()
        for piece in self._shorter:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
        self._matcher.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self._merge(left + right) == [left, right]
        )

    def segment(self, word: str) -> list[str]:
        """Split `word` into pieces. Out-of-vocabulary characters become single-character pieces."""
        longest_matches = list(word)
        for last_idx, (offset, piece) in self._matcher.iter(word):
            longest_matches[last_idx - offset] = piece
        longest_matches.append(None)

        is_compatible = self._compatible
        get_shorter_prefix = self._shorter.get
        failed_bitset = bytearray(len(word) // 8 + 1)
        pieces, pos, piece = [], 0, longest_matches[0]
        while piece is not None:
            end = pos + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                not pieces or is_compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                pos, piece = end, longest_matches[end]
                continue
            while (piece := get_shorter_prefix(piece)) is None:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
        return pieces

    def _merge(self, text: str) -> list[str]:
        get_score, pieces = self._scores.get, list(text)
        pair_scores = [
            get_score(left + right, _MISSING_PIECE_SCORE)
            for left, right in pairwise(pieces)
        ]
        while pair_scores and (best_score := max(pair_scores)) > _MISSING_PIECE_SCORE:
            pos = pair_scores.index(best_score)
            pieces[pos] += pieces.pop(pos + 1)
            del pair_scores[pos]
            if pos:
                pair_scores[pos - 1] = get_score(
                    pieces[pos - 1] + pieces[pos], _MISSING_PIECE_SCORE
                )
            if pos < len(pair_scores):
                pair_scores[pos] = get_score(
                    pieces[pos] + pieces[pos + 1], _MISSING_PIECE_SCORE
                )
        return pieces
