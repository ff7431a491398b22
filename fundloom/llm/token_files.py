"""Token ids stored as Arrow IPC stream files, which a trainer can memory-map for zero-copy random access.

Each row is one sequence: ``input_ids`` and ``attention_mask`` are fixed-size lists, and ``doc_ids`` and
``doc_lengths`` list the documents that start in it. Documents are concatenated in id order and may span
rows. They never span files, so only the last row of each file is padded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from fundloom.llm.arrays import lengths_to_offsets
from fundloom.llm.frames import select_texts
from fundloom.llm.tasks import ship_library, split_batches_by_size
from fundloom.llm.tokens import Vocabulary, compute_checksums
from fundloom.session import get_shuffle_partitions
from fundloom.sources.files import HadoopDirectory

_SEQUENCES_PER_BATCH = 1024

# (doc_ids, doc_lengths, tokens) for a batch of consecutive documents.
_EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


class TokenFile:
    """Reader for the sequences in one file. Local files are memory-mapped; others are read fully into memory."""

    def __init__(self, uri: str):
        filesystem, path = _locate(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as source:
            self.table = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's input ids and attention mask as zero-copy views."""
        return (
            self.table["input_ids"][index].values,
            self.table["attention_mask"][index].values,
        )

    def documents(self) -> _EncodedBatch:
        """Return the file's document ids, document lengths and tokens, with padding removed."""
        doc_ids, doc_lengths, tokens, mask = (
            pc.list_flatten(self.table[name])
            for name in ("doc_ids", "doc_lengths", "input_ids", "attention_mask")
        )
        return (
            doc_ids.to_numpy(),
            doc_lengths.to_numpy(),
            tokens.filter(mask).to_numpy(),
        )


@dataclass(frozen=True)
class TokenDataset:
    """A directory of token files on a filesystem accessible to both Spark and Arrow.

    Each task attempt writes uniquely named files. The manifest is written last and lists only files from
    successful attempts, so a lost executor at worst leaves orphaned files that are never read.
    """

    spark: SparkSession
    path: str

    def write(
        self,
        docs_df: DataFrame,
        vocabulary: Vocabulary,
        sequence_length: int = 2048,
        tokens_per_file: int = 1 << 24,
    ) -> TokenDataset:
        """Tokenize and write documents (``doc_id``, ``text``) in id order. Never overwrites an existing dataset.

        A null or empty text encodes to just the EOS token. Duplicate rows are all written, and rows with the
        same id are ordered by text. Files roll over after the batch of documents that reaches ``tokens_per_file``.
        Texts are never truncated, rows with a null id are dropped, other columns are ignored, and empty input
        produces a dataset with no token files.
        """
        if sequence_length < 1:
            raise ValueError(f"sequence_length must be positive, not {sequence_length}")
        output_dir = HadoopDirectory(self.spark, self.path)
        if output_dir.names("manifest/*.parquet"):
            raise FileExistsError(f"there is already a token dataset at {self.path}")
        uri = output_dir.path

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file_index, (doc_ids, doc_lengths, tokens) in enumerate(
                _iter_file_contents(batches, vocabulary, tokens_per_file)
            ):
                filename = f"tokens-{doc_ids[0]}-{uuid.uuid4().hex}.arrows"
                sequences = _build_sequence_table(
                    doc_ids, doc_lengths, tokens, sequence_length
                )
                _write_ipc_stream(f"{uri}/{filename}", sequences)
                entry = {
                    "file": filename,
                    "first_doc_id": doc_ids[0],
                    "number": file_index,
                }
                yield pa.RecordBatch.from_pylist(
                    [entry | {"n_tokens": len(tokens), "n_sequences": len(sequences)}]
                )

        ship_library(self.spark)
        sorted_df = (
            select_texts(docs_df)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        manifest_df = sorted_df.mapInArrow(
            write_partition,
            "file string, first_doc_id long, number long, n_tokens long, n_sequences long",
        )
        # An unpartitioned window is safe here because there is only one row per file.
        preceding_window = Window.orderBy("first_doc_id", "number").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset_cols = {
            f"first_{unit}": zeroifnull(F.sum(f"n_{unit}s").over(preceding_window))
            for unit in ("token", "sequence")
        }
        manifest_df.withColumns(offset_cols).drop("number").write.mode(
            "append"
        ).parquet(f"{uri}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Return one row per ``file`` with its first document id and its token and sequence offsets and counts."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def open(self, filename: str) -> TokenFile:
        return TokenFile(f"{HadoopDirectory(self.spark, self.path).path}/{filename}")

    def audit(self) -> DataFrame:
        """Read back all files and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each document."""
        uri = HadoopDirectory(self.spark, self.path).path

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                doc_ids, doc_lengths, tokens = TokenFile(
                    f"{uri}/{entry['file']}"
                ).documents()
                offsets = lengths_to_offsets(doc_lengths)
                columns = {
                    "doc_id": doc_ids,
                    "start": entry["first_token"] + offsets[:-1],
                    "n_tokens": doc_lengths,
                }
                yield pa.record_batch(
                    columns | {"ids_crc32": compute_checksums(tokens, offsets)}
                )

        ship_library(self.spark)
        manifest_df = self.manifest()
        repartitioned_df = manifest_df.repartitionByRange(
            get_shuffle_partitions(manifest_df), "first_token"
        )
        return repartitioned_df.mapInArrow(
            read_files, "doc_id long, start long, n_tokens long, ids_crc32 long"
        )


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, tokens_per_file: int
) -> Iterator[_EncodedBatch]:
    def encode_with_file_index() -> Iterator[tuple[int, _EncodedBatch]]:
        token_count = 0
        for batch in split_batches_by_size(batches, "text"):
            tokens, offsets = vocabulary.encode(batch["text"])
            yield token_count // tokens_per_file, (
                batch["doc_id"].to_numpy().copy(),
                np.diff(offsets),
                tokens,
            )
            token_count += len(tokens)

    for _, file_batches in groupby(encode_with_file_index(), key=lambda item: item[0]):
        yield tuple(map(np.concatenate, zip(*(encoded for _, encoded in file_batches))))


def _build_sequence_table(
    doc_ids: np.ndarray,
    doc_lengths: np.ndarray,
    tokens: np.ndarray,
    sequence_length: int,
) -> pa.Table:
    padding = -len(tokens) % sequence_length
    row_offsets = np.arange(0, len(tokens) + padding + 1, sequence_length)
    doc_list_offsets = pa.array(
        np.searchsorted(lengths_to_offsets(doc_lengths)[:-1], row_offsets), pa.int32()
    )
    mask = np.repeat([True, False], [len(tokens), padding])
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(tokens, (0, padding)), sequence_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "doc_ids": pa.ListArray.from_arrays(doc_list_offsets, doc_ids),
            "doc_lengths": pa.ListArray.from_arrays(doc_list_offsets, doc_lengths),
        }
    )


def _write_ipc_stream(uri: str, sequences: pa.Table) -> None:
    filesystem, path = _locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, sequences.schema
    ) as writer:
        writer.write_table(sequences, max_chunksize=_SEQUENCES_PER_BATCH)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
