"""Binary token id files with Re-Pair compression and random access.

Documents never span files. A file's ids are split into fixed-length shards, each with its own
grammar. All numbers are little-endian. The file layout is:

* each shard: six u32 counts (terminals, rules, symbols, samples, bytes per symbol, bytes per
  length), the terminals' ids (u32), the rules' two symbols, the rules' expansion lengths, the
  position of every 1024th symbol (u32), and the symbols;
* shard index: the byte offset of each shard and of the end of the last shard (i64);
* document index: each document's id (i64), each document's token offset followed by the total
  token count (i64), and a one-byte null flag per document id;
* footer: the ids per shard, the shard count and the document count (i64), and ``REPAIR01``.

The ``manifest`` Parquet table in the same folder lists the files in order. It is written last.
"""

import struct
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from playmart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_by_size,
    slice_texts,
)
from playmart.llm.files import create_file, create_output_folder, open_file
from playmart.llm.grammar import MAX_IDS, Grammar, re_pair
from playmart.llm.tasks import select_ids_and_texts, map_batches, get_shuffle_partitions
from playmart.llm.tokens import (
    ID_DTYPE,
    SLICE_BYTES,
    get_encoder,
    resolve_tokenizer_path,
)
from playmart.storage.files import Folder
from playmart.storage.scratch import materialize

_MAGIC = b"REPAIR01"
_SHARD_HEADER = struct.Struct("<6I")
_FOOTER = struct.Struct("<3q8s")
_SAMPLE_INTERVAL = 1024


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    shard_ids: int = 1 << 19,
    file_ids: int = 1 << 27,
) -> None:
    """Tokenize the documents and write their EOS-terminated ids in ascending ``doc_id`` order.

    Null text is treated as empty. Duplicate rows are kept; rows with the same id are adjacent, and
    null ids sort last. Empty input produces an empty manifest. The writer rolls over to a new file
    after reaching ``file_ids`` ids. ``folder`` must be new or empty, and shared by all executors.
    """
    if not 0 < shard_ids <= MAX_IDS:
        raise ValueError(f"a shard holds 1 to {MAX_IDS} ids")
    folder, tokenizer_path = create_output_folder(
        documents.sparkSession, folder
    ), resolve_tokenizer_path(tokenizer)

    def write_partition(batches):
        encoded_chunks = (
            (
                batch["doc_id"][row_slice],
                *get_encoder(tokenizer_path).encode(batch["text"][row_slice]),
            )
            for batch in batches
            for row_slice in slice_texts(batch["text"], SLICE_BYTES)
        )
        for file_index, first_chunk in zip(count(), encoded_chunks):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.repair"
            )
            with create_file(f"{folder}/{file_name}") as stream:
                writer = _FileWriter(stream, shard_ids)
                for chunk in chain([first_chunk], encoded_chunks):
                    if writer.add(*chunk) >= file_ids:
                        break
                file_stats = writer.close()
            yield [file_name], *([stat] for stat in file_stats)

    # Use the input partition id as the final tiebreaker so duplicate rows can span partitions.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "origin"]
    sorted_documents = (
        select_ids_and_texts(documents)
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(documents), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files = map_batches(
        sorted_documents,
        write_partition,
        "file string, n_documents long, n_ids long, n_bytes long",
    )
    start_offset = F.sum("n_ids").over(Window.orderBy("file")) - col("n_ids")
    materialize(files).withColumn("start", start_offset).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (token offset), ``n_tokens``, ``ids`` (u32 bytes)."""
    folder = Folder(spark, folder).location

    def read_partition(batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as stream:
                file = TokenFile(stream)
                for doc_slice in slice_by_size(np.diff(file.offsets), MAX_IDS):
                    offsets = file.offsets[doc_slice.start : doc_slice.stop + 1]
                    ids = to_binary_array(
                        file.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield file.doc_ids[doc_slice], entry["start"] + offsets[
                        :-1
                    ], np.diff(offsets), ids

    manifest = spark.read.parquet(f"{folder}/manifest")
    files = manifest.repartition(get_shuffle_partitions(manifest))
    return map_batches(
        files, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access token file reader. Document ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        footer_offset = stream.size() - _FOOTER.size
        footer = stream.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("this is no token file, or it is cut off")
        self._shard_ids, n_shards, n_docs, _ = _FOOTER.unpack(footer)
        layout = [
            ("<i8", n_shards + 1),
            ("<i8", n_docs),
            ("<i8", n_docs + 1),
            ("?", n_docs),
        ]
        self._shard_starts, doc_ids, self.offsets, is_null = self._arrays(
            footer_offset - _layout_nbytes(layout), layout
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids in ``[start, stop)``, fetching only nearby rules and symbols."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the file has no ids {start} to {stop}")
        chunks = [np.empty(0, ID_DTYPE)]
        while start < stop:
            shard_index, local_start = divmod(int(start), self._shard_ids)
            length = min(stop - start, self._shard_ids - local_start)
            chunks.append(
                self._read_in_shard(shard_index, local_start, local_start + length)
            )
            start += length
        return np.concatenate(chunks)

    def _read_in_shard(self, shard_index: int, start: int, stop: int) -> np.ndarray:
        file_offset = int(self._shard_starts[shard_index])
        header = _SHARD_HEADER.unpack(
            self._stream.read_at(_SHARD_HEADER.size, file_offset)
        )
        n_terminals, n_rules, n_symbols, n_samples, symbol_bytes, length_bytes = header
        layout = [
            (ID_DTYPE, n_terminals),
            (f"<u{symbol_bytes}", 2 * n_rules),
            (f"<u{length_bytes}", n_rules),
            ("<u4", n_samples),
        ]
        terminals, rules, lengths, samples = self._arrays(
            file_offset + _SHARD_HEADER.size, layout
        )
        lengths = np.concatenate([np.ones(n_terminals, np.int64), lengths])

        sample_index = int(np.searchsorted(samples, start, side="right")) - 1
        symbol_start = sample_index * _SAMPLE_INTERVAL
        symbol_stop = min(
            int(np.searchsorted(samples, stop)) * _SAMPLE_INTERVAL, n_symbols
        )
        file_offset += (
            _SHARD_HEADER.size + _layout_nbytes(layout) + symbol_start * symbol_bytes
        )
        (symbols,) = self._arrays(
            file_offset, [(f"<u{symbol_bytes}", symbol_stop - symbol_start)]
        )
        grammar = Grammar(terminals, rules.reshape(-1, 2), lengths)
        base_offset = int(samples[sample_index])
        return grammar.expand(symbols, start - base_offset, stop - base_offset)

    def _arrays(self, file_offset: int, layout: list[tuple]) -> Iterator[np.ndarray]:
        buffer = self._stream.read_at(_layout_nbytes(layout), file_offset)
        offset = 0
        for dtype, length in layout:
            yield np.frombuffer(buffer, dtype, length, offset)
            offset += _layout_nbytes([(dtype, length)])


class _FileWriter:
    """Buffered token file writer that compresses each shard as soon as it is full."""

    def __init__(self, stream: pa.NativeFile, shard_ids: int) -> None:
        self._stream, self._shard_ids = stream, shard_ids
        self._waiting = np.empty(0, ID_DTYPE)
        self._shard_bytes = []
        self._doc_ids = []
        self._doc_lengths = []

    def add(self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray) -> int:
        """Append documents and return the running token count."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._doc_lengths.append(np.diff(offsets))
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._shard_ids:
            self._write_shard()
        return len(self._shard_bytes) * self._shard_ids + len(self._waiting)

    def close(self) -> tuple[int, int, int]:
        """Finalize the file and return its document, token and byte counts."""
        if len(self._waiting):
            self._write_shard()
        doc_ids = pa.concat_arrays(self._doc_ids)
        offsets = lengths_to_offsets(np.concatenate(self._doc_lengths))
        for array in (
            lengths_to_offsets(self._shard_bytes),
            doc_ids.fill_null(0).to_numpy(),
            offsets,
        ):
            self._stream.write(array.astype("<i8").tobytes())
        self._stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        n_shards = len(self._shard_bytes)
        self._stream.write(
            _FOOTER.pack(self._shard_ids, n_shards, len(doc_ids), _MAGIC)
        )
        return len(doc_ids), int(offsets[-1]), self._stream.tell()

    def _write_shard(self) -> None:
        token_ids, self._waiting = np.split(self._waiting, [self._shard_ids])
        grammar, symbols = re_pair(token_ids)
        symbol_dtype = np.dtype("<u2" if len(grammar.lengths) <= 1 << 16 else "<u4")
        length_dtype = np.min_scalar_type(grammar.lengths.max()).newbyteorder("<")
        samples = lengths_to_offsets(grammar.lengths[symbols])[:-1:_SAMPLE_INTERVAL]
        arrays = [
            grammar.terminals.astype(ID_DTYPE),
            grammar.rules.astype(symbol_dtype),
            grammar.lengths[len(grammar.terminals) :].astype(length_dtype),
            samples.astype("<u4"),
            symbols.astype(symbol_dtype),
        ]
        counts = map(len, (grammar.terminals, grammar.rules, symbols, samples))
        header = _SHARD_HEADER.pack(
            *counts, symbol_dtype.itemsize, length_dtype.itemsize
        )
        content = b"".join([header, *(array.tobytes() for array in arrays)])
        self._shard_bytes.append(self._stream.write(content))


def _layout_nbytes(layout: list[tuple]) -> int:
    return sum(np.dtype(dtype).itemsize * length for dtype, length in layout)
