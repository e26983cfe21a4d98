"""Store a tokenized corpus as shard files, each holding one compressed wavelet matrix.

A shard is a zstd frame containing five ``.npy`` arrays: document ids, their null mask, document
lengths, the alphabet, and the bit planes. The ``manifest`` Parquet table next to the shards lists
each file and its global start offset. It is written last, so readers never see files from an
incomplete job or a failed task attempt.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightmill.llm import tasks
from flightmill.llm.arrays import to_list_array, counts_to_offsets
from flightmill.llm.vocabularies import TextEncoder, read_vocabulary
from flightmill.llm.wavelet import BitPlane, WaveletMatrix
from flightmill.sources.files import Folder
from flightmill.sources.scratch import working_tables

_SHARDS_PER_TASK = 2
_ENCODING_BYTES = 4 << 20


@dataclass(frozen=True)
class Shard:
    """The ids, token counts and tokens of a contiguous range of documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: WaveletMatrix

    def write(self, uri: str) -> None:
        """Write the shard as one file."""
        buffer = io.BytesIO()
        for array in (
            self.doc_ids.fill_null(0).to_numpy(),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.lengths,
            self.tokens.alphabet,
            np.stack([plane.words for plane in self.tokens.planes]),
        ):
            np.save(buffer, array, allow_pickle=False)
        compressed = zstandard.ZstdCompressor(1, write_checksum=True).compress(
            buffer.getvalue()
        )
        filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
        with filesystem.open_output_stream(path) as file:
            file.write(compressed)

    @classmethod
    def read(cls, uri: str) -> Shard:
        """Read a shard file, raising an error if it is corrupt."""
        filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
        with filesystem.open_input_stream(path) as file:
            buffer = io.BytesIO(zstandard.decompress(file.read()))
        doc_ids, null_mask, lengths, alphabet, words = (
            np.load(buffer) for _ in range(5)
        )
        planes = [BitPlane(plane, int(lengths.sum())) for plane in words]
        return cls(
            pa.array(doc_ids, mask=null_mask), lengths, WaveletMatrix(alphabet, planes)
        )


class TokenShards:
    """A folder of token shards. It must be accessible to Spark and PyArrow on every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        shard_text_bytes: int = 16 << 20,
    ) -> TokenShards:
        """Tokenize each text in full, append ``eos_id``, and write shards in ``doc_id`` order.

        A null or empty text produces only the EOS token. Null ids sort first. Rows with duplicate
        ids remain separate documents, ordered by text. Each shard holds whole documents totalling
        about ``shard_text_bytes``. Raises ``FileExistsError`` if the folder already holds a corpus.
        """
        if "_SUCCESS" in self._folder.names("manifest"):
            raise FileExistsError(f"{self._folder.path} already holds token shards")
        tokenizer_json = read_vocabulary(tokenizer_path)
        base_uri = self._folder.create().address

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
            partition_id = TaskContext.get().partitionId()
            attempt_id = uuid.uuid4().hex[:12]
            for shard_index, shard in enumerate(
                _encode_shards(batches, tokenizer_json, eos_id, shard_text_bytes)
            ):
                filename = f"{partition_id:06}-{shard_index:04}-{attempt_id}.wavelet"
                shard.write(f"{base_uri}/{filename}")
                yield [partition_id], [shard_index], [filename], [len(shard.lengths)], [
                    len(shard.tokens)
                ]

        docs = tasks.select_id_and_text(docs)
        n_partitions = (
            tasks.total_text_bytes(docs) // (_SHARDS_PER_TASK * shard_text_bytes) + 1
        )
        n_partitions = max(n_partitions, self._spark.sparkContext.defaultParallelism)
        sorted_docs = docs.repartitionByRange(
            n_partitions, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        schema = "part int, number int, file string, n_documents long, n_tokens long"
        with working_tables(self._spark) as materialize:
            shard_metadata = materialize(
                tasks.map_batches(sorted_docs, write_shards, schema)
            )
            _with_start_offsets(shard_metadata).write.parquet(
                f"{self._folder.path}/manifest"
            )
        return self

    def manifest(self) -> DataFrame:
        """Return ``file, start, n_tokens, n_documents`` for each shard."""
        return self._spark.read.parquet(f"{self._folder.path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, token_ids`` per document; ``start`` is the global token offset."""

        def decode(shard: Shard, shard_start: int) -> tasks.Columns:
            token_ids = to_list_array(
                shard.tokens.decode().view(np.int32), shard.lengths
            )
            return (
                shard.doc_ids,
                shard_start + counts_to_offsets(shard.lengths)[:-1],
                token_ids,
            )

        return self.map_shards(decode, "doc_id long, start long, token_ids array<int>")

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position, token_id`` for ``[start, end)``, reading only overlapping shards."""

        def read_range(shard: Shard, shard_start: int) -> tasks.Columns:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, len(shard.tokens))
            )
            return shard_start + positions, shard.tokens.access(positions)

        overlapping_shards = self.manifest().where(
            f"start < {end:d} and start + n_tokens > {start:d}"
        )
        return self.map_shards(
            read_range, "position long, token_id int", overlapping_shards
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id, occurrences`` for the given ids via rank queries, without decoding."""
        unique_ids = sorted(set(token_ids))
        counts = self.map_shards(
            lambda shard, _: (
                unique_ids,
                [shard.tokens.count(token) for token in unique_ids],
            ),
            "token_id int, occurrences long",
        )
        return counts.groupBy("token_id").agg(F.sum("occurrences").alias("occurrences"))

    def locate(self, token_id: int) -> DataFrame:
        """Return ``doc_id, offset, position`` per occurrence of a token, via select queries only."""

        def find_occurrences(shard: Shard, shard_start: int) -> tasks.Columns:
            positions = shard.tokens.occurrences(token_id)
            offsets = counts_to_offsets(shard.lengths)
            doc_indices = np.searchsorted(offsets, positions, side="right") - 1
            return (
                shard.doc_ids.take(doc_indices),
                positions - offsets[doc_indices],
                shard_start + positions,
            )

        return self.map_shards(
            find_occurrences, "doc_id long, offset long, position long"
        )

    def map_shards(
        self,
        func: Callable[[Shard, int], tasks.Columns],
        schema: str,
        manifest: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each shard and its start offset to produce ``schema``'s columns."""
        manifest = self.manifest() if manifest is None else manifest
        base_uri = self._folder.address

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                yield func(Shard.read(f"{base_uri}/{row['file']}"), row["start"])

        parallelism = self._spark.sparkContext.defaultParallelism
        repartitioned = manifest.repartition(
            max(manifest.count() // _SHARDS_PER_TASK, parallelism), "start"
        )
        return tasks.map_batches(repartitioned, read_shards, schema)


_get_cached_encoder = lru_cache(maxsize=1)(TextEncoder)


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: bytes,
    eos_id: int,
    shard_text_bytes: int,
) -> Iterator[Shard]:
    """Tokenize sorted documents one slice at a time and combine the slices into shards."""
    slices, text_bytes = [], 0
    for docs in tasks.slice_batches(batches, min(shard_text_bytes, _ENCODING_BYTES)):
        ids, counts = _get_cached_encoder(tokenizer_json).encode(docs["text"])
        downcast_ids = ids.astype(np.min_scalar_type(ids.max(initial=eos_id)))
        tokens = np.insert(downcast_ids, counts_to_offsets(counts)[1:], eos_id)
        slices.append((docs["doc_id"].to_pylist(), counts.astype("<i8") + 1, tokens))
        text_bytes += docs["text"].nbytes
        if text_bytes >= shard_text_bytes:
            yield _build_shard(slices)
            slices, text_bytes = [], 0
    if slices:
        yield _build_shard(slices)


def _build_shard(slices: list[tuple]) -> Shard:
    doc_ids, lengths, tokens = zip(*slices)
    doc_ids = pa.array(chain.from_iterable(doc_ids), pa.int64())
    return Shard(
        doc_ids, np.concatenate(lengths), WaveletMatrix.of(np.concatenate(tokens))
    )


def _with_start_offsets(shard_metadata: DataFrame) -> DataFrame:
    """Add each shard's global start offset, using prefix sums within and across partitions."""

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - col("n_tokens")

    partitions = shard_metadata.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    partitions = partitions.select(
        "part", exclusive_prefix_sum(Window.orderBy("part")).alias("part_start")
    )
    start = col("part_start") + exclusive_prefix_sum(
        Window.partitionBy("part").orderBy("number")
    )
    with_offsets = shard_metadata.join(partitions, "part").withColumn("start", start)
    return with_offsets.select("file", "start", "n_tokens", "n_documents")
