"""A tokenized corpus, stored as one wavelet matrix per shard.

The same files support reading each document's token ids, looking up tokens by position, and counting and locating
a token's occurrences, without a secondary index. The layout under the store's path:

- ``shards``: one single-row, zstd-compressed Parquet file per shard. It holds the bit-planes, the alphabet, and
  the ids and lengths of its documents. Spark commits these files, so a failed task leaves no partial output.
- ``parts``: the corpus offset at which each write partition's shards start. It is written last.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from branchbook.llm.arrays import RaggedArray, sizes_to_offsets, iter_bounded_slices
from branchbook.llm.pieces import (
    SLICE_BYTES,
    BYTE_TO_CHAR,
    PieceEncoder,
    build_fast_pretokenizer,
    broadcast_tokenizer,
    supports_piecewise_encoding,
)
from branchbook.llm.wavelet import WaveletMatrix
from branchbook.llm.workers import map_batches, slice_batches
from branchbook.sources.files import WRITE_OPTIONS

_SHARD_SCHEMA = (
    "part INT, offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, alphabet ARRAY<INT>, "
    "planes BINARY"
)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def place(self, positions: np.ndarray) -> dict:
        """Map shard-local positions to corpus ``position``, ``doc_id`` and document ``offset`` columns."""
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        offsets = positions - self.offsets[doc_indices]
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": offsets,
        }


@dataclass(frozen=True)
class TokenStore:
    """A sharded token store. ``path`` must be accessible from every executor."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 21,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        """Encode each full text with the ``tokenizers`` library, append ``end_id``, and write in document id order.

        Null text is treated as empty and yields only the end id. Rows are not deduplicated: null ids sort first, and
        texts with the same id are ordered by hash. Other columns are ignored. A shard is flushed after the document
        that reaches ``shard_tokens``. Empty input produces no shards. The path must not already contain a store.
        """
        texts = documents.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.col(text_column).alias("text"),
        )
        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        partitioned = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("part", F.spark_partition_id())
        )
        build_shards = partial(
            _build_shards,
            broadcast_tokenizer(self.spark, tokenizer_path),
            end_id,
            shard_tokens,
        )
        options = {
            "compression": "zstd",
            "maxRecordsPerFile": "1",
            "parquet.enable.dictionary": "false",
        }
        map_batches(partitioned, build_shards, _SHARD_SCHEMA).write.options(
            **options, **WRITE_OPTIONS
        ).parquet(f"{self.path}/shards")

        # There is only one row per write task, so an unpartitioned window is safe.
        sizes = self._shard_rows().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        starts = sizes.selectExpr(
            "part", "sum(size) OVER (ORDER BY part) - size AS part_start"
        )
        starts.write.options(**WRITE_OPTIONS).parquet(f"{self.path}/parts")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``packed_ids`` (32-bit little-endian)."""
        return self._ask(
            _unpack_documents,
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, packed_ids BINARY",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return ``position``, ``doc_id``, document ``offset`` and ``token_id`` for each in-range position."""
        requested = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: _Shard) -> Iterator[dict]:
            local_positions = (
                requested[
                    (requested >= shard.start)
                    & (requested < shard.start + shard.offsets[-1])
                ]
                - shard.start
            )
            yield shard.place(local_positions) | {
                "token_id": shard.matrix.access(local_positions).astype(np.int32)
            }

        positions_array = F.lit(requested.tolist()).cast("ARRAY<BIGINT>")
        shard_filter = F.exists(
            positions_array,
            lambda pos: (pos >= F.col("start"))
            & (pos < F.col("start") + F.col("n_tokens")),
        )
        return self._ask(
            lookup_tokens,
            "position BIGINT, doc_id BIGINT, offset BIGINT, token_id INT",
            shard_filter,
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id`` and ``n_occurrences`` for each id found, using two rank queries per plane and shard."""
        requested = np.unique(np.array(token_ids, np.int32))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            counts = [
                shard.matrix.rank(token_id, shard.offsets[-1:])[0]
                for token_id in requested
            ]
            yield {"token_id": requested, "n": np.array(counts, np.int64)}

        counts = self._ask(count_tokens, "token_id INT, n BIGINT").where("n > 0")
        return counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and document ``offset`` for every occurrence of ``token_id``."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            yield shard.place(shard.matrix.occurrences(token_id))

        return self._ask(
            find_occurrences, "position BIGINT, doc_id BIGINT, offset BIGINT"
        )

    def _shard_rows(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _ask(
        self,
        answer: Callable[[_Shard], Iterator[dict]],
        schema: str,
        shard_filter: Column | str = "true",
    ) -> DataFrame:
        parts = self.spark.read.schema("part INT, part_start BIGINT").parquet(
            f"{self.path}/parts"
        )
        shards = (
            self._shard_rows()
            .join(F.broadcast(parts), "part")
            .withColumn("start", F.expr("part_start + offset"))
        )
        return map_batches(
            shards.where(shard_filter), partial(_map_shards, answer), schema
        )


def _build_shards(
    spec: Broadcast, end_id: int, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([end_id], "<u4")
    partition_id, offset, n_tokens, doc_ids, encoded_docs = None, 0, 0, [], []

    def build_shard() -> pa.RecordBatch:
        matrix = WaveletMatrix.build(
            np.concatenate(
                [ids for tokens in encoded_docs for ids in (tokens, end_token)]
            )
        )
        row = {
            "part": pa.array([partition_id], pa.int32()),
            "offset": [offset],
            "n_tokens": [n_tokens],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [[len(tokens) + 1 for tokens in encoded_docs]],
            "alphabet": [matrix.alphabet.astype(np.int32)],
            "planes": [matrix.packed_planes()],
        }
        return pa.record_batch(row)

    for batch in slice_batches(batches, SLICE_BYTES):
        partition_id = batch["part"][0].as_py()
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), _get_encoder(spec.value)(batch["text"])
        ):
            doc_ids.append(doc_id)
            encoded_docs.append(tokens)
            n_tokens += len(tokens) + 1
            if n_tokens >= shard_tokens:
                yield build_shard()
                offset, n_tokens, doc_ids, encoded_docs = offset + n_tokens, 0, [], []
    if encoded_docs:
        yield build_shard()


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> Callable[[pa.Array], RaggedArray]:
    """Return an encoder that tokenizes distinct pieces if that is known to give the same ids, else full texts."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_full_texts(texts: pa.Array) -> RaggedArray:
        return RaggedArray.of_bytes(
            pa.array(
                [array("I", encode(text or "")).tobytes() for text in texts.to_pylist()]
            ),
            "<u4",
        )

    if not supports_piecewise_encoding(spec := json.loads(tokenizer_json)):
        return encode_full_texts
    pretokenize = build_fast_pretokenizer(spec)
    tokenize_word = tokenizer.model.tokenize

    def encode_piece(piece: str) -> list[int]:
        if word := pretokenize(piece):
            return [
                token.id
                for token in tokenize_word(
                    word.encode().decode("latin-1").translate(BYTE_TO_CHAR)
                )
            ]
        return encode(piece)

    return PieceEncoder(
        lambda pieces: [array("I", encode_piece(piece)).tobytes() for piece in pieces]
    )


def _map_shards(
    answer: Callable[[_Shard], Iterator[dict]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            offsets = sizes_to_offsets(row["lengths"].values.to_numpy())
            matrix = WaveletMatrix.load(
                row["alphabet"].values.to_numpy(),
                row["planes"].as_py(),
                int(offsets[-1]),
            )
            shard = _Shard(row["start"].as_py(), row["doc_ids"].values, offsets, matrix)
            yield from map(pa.record_batch, answer(shard))


def _unpack_documents(shard: _Shard) -> Iterator[dict]:
    token_ids = RaggedArray(shard.matrix.unpack(), shard.offsets)
    columns = {
        "doc_id": shard.doc_ids,
        "start": shard.start + shard.offsets[:-1],
        "n_tokens": token_ids.sizes,
        "packed_ids": token_ids.to_bytes(),
    }
    for row_slice in iter_bounded_slices(4 * token_ids.sizes, SLICE_BYTES):
        yield {name: column[row_slice] for name, column in columns.items()}
