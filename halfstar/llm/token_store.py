"""A compressed store of token ids with random access to individual documents.

Each document's ids are serialized as little-endian integers and compressed as an independent
zstandard frame. Short frames compress poorly on their own, so all frames share one trained
dictionary. Each version of a store has this layout:

    data-1f0c.../dictionary.zstd
    data-1f0c.../shards/000000-*.bin     concatenated frames, in ascending doc_id order
    data-1f0c.../index/*.parquet         per document: shard, offset, byte size and token count
    _versions/000001.json                dictionary and tokenizer hashes, id type, tokens per shard

Each task attempt writes its shard under a unique name, and only the attempt that Spark commits is
recorded in the index. Executor loss and speculative execution leave at worst an orphaned file.
"""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    length,
    lit,
    spark_partition_id,
    xxhash64,
)

from halfstar.llm.arrays import (
    as_numpy,
    build_list_array,
    lengths_to_offsets,
    is_run_start,
    rebatch_by_text_size,
)
from halfstar.llm.corpus import hash_sample, select_text_batches
from halfstar.llm.tokenizing import Vocabulary, WorkerEncoder
from halfstar.session import create_local_dataframe
from halfstar.sources.filesystem import Folder
from halfstar.sources.outputs import VersionLog
from halfstar.sources.remote import open_filesystem
from halfstar.sources.scratch import scratch_scope, stage

DICTIONARY_FILE = "dictionary.zstd"

_FRAME_SCHEMA = "doc_id bigint, n_tokens bigint, frame binary"
_INDEX_COLUMNS = ["doc_id", "shard", "offset", "n_bytes", "start_in_shard", "n_tokens"]
_INDEX_SCHEMA = ", ".join(
    f"{name} {'string' if name == 'shard' else 'bigint'}" for name in _INDEX_COLUMNS
)
_READ_COLUMNS = ["doc_id", "start", "n_tokens", "ids"]
_READ_BYTES = 2**20
_ENCODE_BYTES = 2**20


@dataclass(frozen=True)
class CompressionSettings:
    """Settings for frame compression and dictionary training.

    The dictionary is trained on at most `sample_documents` documents of up to `short_document_chars`
    characters, because short documents are the ones that benefit from it.
    """

    level: int = 3
    dictionary_bytes: int = 110 * 2**10
    sample_documents: int = 2000
    short_document_chars: int = 4000


def _serialize_frames(
    batches: Iterator[pa.RecordBatch], encoder: WorkerEncoder, end_id: int, id_type: str
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _ENCODE_BYTES):
        ids, offsets = encoder.encode(batch["text"]).token_ids()
        ids, offsets = np.insert(
            ids.astype(id_type), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))
        frames = pa.array(
            [ids[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
        )
        yield pa.record_batch(
            [batch["doc_id"], np.diff(offsets), frames], ["doc_id", "n_tokens", "frame"]
        )


def _compress_frames(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, level: int
) -> Iterator[pa.RecordBatch]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, zstd_dict, write_checksum=True, write_dict_id=False
    )
    for batch in batches:
        frames = pa.array(
            map(compressor.compress, as_numpy(batch["frame"])), pa.binary()
        )
        yield batch.drop_columns("frame").append_column("frame", frames)


def _train_dictionary(samples: list[bytes], compression: CompressionSettings) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there are too few to train on."""
    with suppress(zstandard.ZstdError):
        trained = zstandard.train_dictionary(
            compression.dictionary_bytes, samples, k=200, d=8, level=compression.level
        )
        return trained.as_bytes()
    return b"".join(samples)[: compression.dictionary_bytes]


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's frames to one shard file and yield their index entries."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin"
    tokens_written = 0
    with open_filesystem(folder).open_output_stream(f"shards/{shard_name}") as file:
        for batch in chain([first_batch], batches):
            byte_offsets = file.tell() + lengths_to_offsets(
                as_numpy(pc.binary_length(batch["frame"]))
            )
            token_offsets = tokens_written + lengths_to_offsets(
                as_numpy(batch["n_tokens"])
            )
            file.write(b"".join(as_numpy(batch["frame"])))
            tokens_written = token_offsets[-1]
            location = [
                pa.repeat(shard_name, len(batch)),
                byte_offsets[:-1],
                np.diff(byte_offsets),
                token_offsets[:-1],
            ]
            yield pa.record_batch(
                [batch["doc_id"], *location, batch["n_tokens"]], _INDEX_COLUMNS
            )


def _group_contiguous_entries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries into runs of contiguous frames within a shard, so each run needs only one read."""
    offsets = as_numpy(batch["offset"])
    sizes = as_numpy(batch["n_bytes"])
    skipped_bytes = offsets - lengths_to_offsets(sizes)[:-1]
    run_starts = np.flatnonzero(
        is_run_start(as_numpy(batch["shard"]), skipped_bytes, offsets // _READ_BYTES)
    )
    return (
        batch[start:end] for start, end in pairwise([*run_starts.tolist(), len(batch)])
    )


def _read_frames(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    id_type: str,
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    fs = open_filesystem(folder)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for entries in chain.from_iterable(map(_group_contiguous_entries, batches)):
        bounds = lengths_to_offsets(as_numpy(entries["n_bytes"])).tolist()
        with fs.open_input_file(f"shards/{entries['shard'][0].as_py()}") as file:
            frames = file.read_at(bounds[-1], entries["offset"][0].as_py())
        arrays = [
            np.frombuffer(decompressor.decompress(frames[start:end]), id_type)
            for start, end in pairwise(bounds)
        ]
        lengths = np.fromiter(map(len, arrays), np.int64)
        if as_bytes:
            ids = pa.array(
                [array.astype("<u4").tobytes() for array in arrays], pa.binary()
            )
        else:
            ids = build_list_array(
                np.concatenate(arrays).astype(np.int32), lengths_to_offsets(lengths)
            )
        yield pa.record_batch(
            [entries["doc_id"], entries["start"], lengths, ids], _READ_COLUMNS
        )


class TokenStore(VersionLog):
    """A versioned store of token ids, on a file system accessible to both Spark and pyarrow."""

    def replace(
        self,
        documents_df: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        compression: CompressionSettings = CompressionSettings(),
    ) -> None:
        """Write a new version containing each document's token ids, terminated by `end_id`.

        Null text is treated as empty and produces only the end id. A null `doc_id` sorts first. Rows
        with a duplicate `doc_id` are all written, adjacent and in an order determined by their token
        ids. Each text becomes one frame regardless of length, and empty input produces an empty store.
        """
        id_type = "<u2" if max(vocabulary.n_ids - 1, end_id) < 2**16 else "<u4"
        serialize = partial(
            _serialize_frames,
            encoder=WorkerEncoder(self.spark, vocabulary),
            end_id=end_id,
            id_type=id_type,
        )
        texts_df = select_text_batches(documents_df)
        short_texts_df = texts_df.where(
            length("text") <= compression.short_document_chars
        )
        sample_df = hash_sample(
            short_texts_df.withColumn("doc_id", lit(0).cast("bigint")),
            compression.sample_documents,
        )
        samples = (
            sample_df.mapInArrow(serialize, _FRAME_SCHEMA)
            .toArrow()["frame"]
            .to_pylist()
        )
        dictionary = _train_dictionary(samples, compression)

        part = self.new_part()
        folder = Folder(self.spark, f"{self.path}/{part}").uri()
        fs = open_filesystem(folder)
        fs.create_dir("shards")
        with fs.open_output_stream(DICTIONARY_FILE, compression=None) as file:
            file.write(dictionary)

        with scratch_scope(self.spark):
            compress = partial(
                _compress_frames, dictionary=dictionary, level=compression.level
            )
            frames_df = stage(
                texts_df.mapInArrow(
                    lambda batches: compress(serialize(batches)), _FRAME_SCHEMA
                )
            )
            sort_keys = ["doc_id", xxhash64("frame")]
            # Break remaining ties by input partition id, so exact duplicates do not skew a single shard.
            partitioned_df = frames_df.withColumn(
                "origin", spark_partition_id()
            ).repartitionByRange(*sort_keys, "origin")
            sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
            entries_df = sorted_df.mapInArrow(
                partial(_write_shard, folder=folder), _INDEX_SCHEMA
            )
            entries_df.write.parquet(f"{self.path}/{part}/index")

        self.commit(
            [part],
            dictionary_sha256=hashlib.sha256(dictionary).hexdigest(),
            tokenizer_sha256=vocabulary.sha256,
            id_type=id_type,
            end_id=end_id,
            shard_tokens=dict(
                sorted(self._entries(part).groupBy("shard").sum("n_tokens").collect())
            ),
        )

    def _entries(self, part: str) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self.path}/{part}/index"
        )

    def index(self, version_number: int | None = None) -> DataFrame:
        """Return each document's global token offset (`start`), `n_tokens` and frame location."""
        version = self.get(version_number)
        shard_tokens = version.notes["shard_tokens"]
        shard_starts = zip(
            shard_tokens, accumulate(shard_tokens.values(), initial=0), strict=False
        )
        shards_df = broadcast(
            create_local_dataframe(
                self.spark, shard_starts, "shard string, shard_start bigint"
            )
        )
        start = (col("shard_start") + col("start_in_shard")).alias("start")
        entries_df = self._entries(version.parts[0]).join(shards_df, "shard")
        return entries_df.select(
            "doc_id", start, "n_tokens", "shard", "offset", "n_bytes"
        )

    def read(self, where: Column | str = "true", as_bytes: bool = False) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` for documents whose index entries match `where`.

        Only matching frames are fetched. `ids` is an array, or packed little-endian unsigned 32-bit
        integers if `as_bytes` is set. A dictionary or frame modified since it was written raises an error.
        """
        version = self.get()
        folder = Folder(self.spark, f"{self.path}/{version.parts[0]}").uri()
        with open_filesystem(folder).open_input_file(DICTIONARY_FILE) as file:
            dictionary = file.read()
        if hashlib.sha256(dictionary).hexdigest() != version.notes["dictionary_sha256"]:
            raise ValueError(
                f"{folder}/{DICTIONARY_FILE} is not the dictionary that the store was written with"
            )
        id_type = version.notes["id_type"]
        decode = partial(
            _read_frames,
            folder=folder,
            dictionary=dictionary,
            id_type=id_type,
            as_bytes=as_bytes,
        )
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
        return self.index(version.number).where(where).mapInArrow(decode, schema)

    def checksums(self) -> DataFrame:
        """Read back every document and compute `ids_crc32`, the checksum of its ids as 32-bit integers."""
        return self.read(as_bytes=True).select(
            "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
        )
