"""Byte-pair encoding (BPE) and decoding of a text column using the streaming transducer.

Rows are processed independently regardless of length, so there is no shuffle and duplicates are preserved. Null
texts and null token ID arrays are treated as empty. No special tokens are added, but any that appear in a text are
encoded to their IDs. Other columns pass through unless overwritten by an output column.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.llm.arrays import RaggedArray, sizes_to_offsets
from branchbook.llm.frames import unique_column_name
from branchbook.llm.pieces import SLICE_BYTES, PieceEncoder, broadcast_tokenizer
from branchbook.llm.transducer import Transducer, iter_chunks
from branchbook.llm.workers import make_text_udf


def encode_texts(
    df: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add a column with each text's token IDs as an integer array."""
    tokenizer_broadcast = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        return _get_codec(tokenizer_broadcast.value).encode(texts).to_lists()

    encode_udf = make_text_udf(df.sparkSession, encode, "ARRAY<INT>", SLICE_BYTES)
    return df.withColumn(ids_column, encode_udf(text_column))


def decode_ids(
    df: DataFrame,
    tokenizer_path: str,
    ids_column: str = "token_ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Decode token ID arrays into a text column, including special tokens. Null and unknown IDs are skipped."""
    tokenizer_broadcast = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def decode(ids: pa.Array) -> pa.Array:
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        return _get_codec(tokenizer_broadcast.value).decode(
            RaggedArray(ids.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes))
        )

    return df.withColumn(
        text_column, make_text_udf(df.sparkSession, decode, "STRING")(ids_column)
    )


def round_trip(
    df: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    text_column: str = "text",
    ids_column: str = "token_ids",
    decoded_column: str = "decoded",
) -> DataFrame:
    """Encode and decode each text in a single pass, adding columns for the token IDs and the decoded text.

    If ``packed`` is set, the IDs are one binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    tokenizer_broadcast = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(tokenizer_broadcast.value)
        ids = codec.encode(texts)
        columns = [ids.to_bytes() if packed else ids.to_lists(), codec.decode(ids)]
        return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    temp_column = unique_column_name(df, "both")
    return_type = f"ids {'BINARY' if packed else 'ARRAY<INT>'}, decoded STRING"
    round_trip_udf = make_text_udf(
        df.sparkSession, encode_and_decode, return_type, SLICE_BYTES
    )
    columns = {
        ids_column: F.col(temp_column)["ids"],
        decoded_column: F.col(temp_column)["decoded"],
    }
    return (
        df.withColumn(temp_column, round_trip_udf(text_column))
        .withColumns(columns)
        .drop(temp_column)
    )


class _BatchCodec:
    """Batch encoder and decoder. The transducer resets between pieces, so their token IDs can be cached."""

    def __init__(self, tokenizer_json: str):
        self._transducer = Transducer(tokenizer_json)
        self.encode = PieceEncoder(self._encode_pieces)

    def decode(self, ids: RaggedArray) -> pa.Array:
        return pa.array(
            ["".join(self._transducer.decode(iter_chunks(row))) for row in ids],
            pa.string(),
        )

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [
            array("I", self._transducer.encode_piece(piece)).tobytes()
            for piece in pieces
        ]


@lru_cache(maxsize=1)
def _get_codec(tokenizer_json: str) -> _BatchCodec:
    """Return the codec, cached per Python worker and reused across tasks."""
    return _BatchCodec(tokenizer_json)
