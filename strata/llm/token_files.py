"""Tokenised documents in compact binary files.

Documents are tokenised in order of their ids. Each file holds a range of documents: a
table of ids and lengths, then the token ids coded by `token_coder`. An index names the
files of finished tasks in order.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.llm.grams import in_slices
from strata.llm.storage import archive_folder, stored, table
from strata.llm.token_coder import decode_ids, encode_ids
from strata.llm.words import distinct, text_bytes

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
#: Ids in a file before the next one begins.
FILE_IDS = 1 << 22
#: Pieces of text whose ids a process remembers.
KNOWN_PIECES = 1_000_000
#: Text that is tokenised together.
SLICE_BYTES = 1 << 22
#: Tasks that read files at most; each reads several beyond that.
MOST_TASKS = 20_000
_MAGIC = b"STRATOK2"
_SIZES = "<II"
_CHUNK_BYTES, _GROUP = 1 << 11, 128
_BLANKS = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21)])
_LETTERS = np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
#: First bytes of two-byte characters that are all letters, but for the two signs among those of 0xC3.
_LETTER_PAIRS = np.isin(np.arange(256), [*range(0xC3, 0xCA), 0xD0, 0xD1])
#: Characters that end a run of letters and occur in no special token.
_MARKS = np.isin(np.arange(256), [*b"\n.,;:!?)'\""])


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places where this vocabulary's pre-tokeniser always cuts: single blanks between words, and marks after letters."""
    return np.concatenate([_blank_cuts(data), _mark_cuts(data)])


def _mark_cuts(data: np.ndarray) -> np.ndarray:
    """Places of marks right after a letter; behind rarer letters a cut may be missing."""
    at = np.flatnonzero(_MARKS[data[2:]]) + 2
    last, first = data[at - 1], data[at - 2]
    sign = (first == 0xC3) & ((last == 0x97) | (last == 0xB7))
    return at[_LETTERS[last] | (last >= 0x80) & _LETTER_PAIRS[first] & ~sign]


def _blank_cuts(data: np.ndarray) -> np.ndarray:
    """Places of single blanks between two other characters.

    Characters that share their first bytes with wide blanks are taken for blanks: a cut may be missing.
    """
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    at = at[~(_BLANKS[data[at - 1]] | _BLANKS[data[at + 1]])]
    wide = np.flatnonzero((data[at - 1] | data[at + 1]) >= 0x80)
    around = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(3, np.uint8)])
    c, b, a, _, x, y = (around[at[wide] + k] for k in range(6))

    def blank(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first >= 0xE1) & (first <= 0xE3) & np.isin(second, [0x80, 0x81, 0x9A]) | (first == 0xC2) & np.isin(second, [0x85, 0xA0])
    return np.delete(at, wide[blank(c, b) | blank(b, a) | blank(x, y)])


class _Encoder:
    """Ids of whole texts: each distinct piece between two cuts is tokenised once."""

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and each thread would keep memory
        self.tokenizer, self.end = Tokenizer.from_file(path), end_id
        # A token's name has one character for each byte that it stands for.
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.sizes = np.array([len(name) for name in names])
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.counts = pa.array([], pa.string()), np.zeros(0, np.uint16), np.zeros(0, np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        # The library's results take far more memory than the ids, so only some are held at a time.
        groups = (texts[i:i + _GROUP] for i in range(0, len(texts), _GROUP))
        return [np.array(found.ids, np.uint16) for group in groups
                for found in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array, inner: np.ndarray) -> np.ndarray:
        """Adds pieces and returns their places. Inner ones start with a blank and have cuts on both sides, so they are
        tokenised many in a row."""
        row, rest = pieces.filter(pa.array(inner)), pieces.filter(pa.array(~inner))
        data, ends = text_bytes(row)
        stops = np.unique(np.searchsorted(ends, np.append(np.arange(0, len(data), _CHUNK_BYTES), len(data))))
        chunks = [data[ends[i]:ends[j]].tobytes().decode() for i, j in zip(stops, stops[1:])]
        ids = np.concatenate([np.zeros(0, np.uint16), *self._encoded(chunks)])
        reached = np.concatenate(([0], np.cumsum(self.sizes[ids])))
        places = np.searchsorted(reached, ends)
        if reached[-1] != len(data) or (reached[places] != ends).any():
            raise ValueError("the vocabulary has tokens that reach over a blank between words")
        alone = self._encoded(rest.to_pylist())
        added = len(self.known) + np.where(inner, np.cumsum(inner) - 1, len(row) + np.cumsum(~inner) - 1)
        # All or none are replaced, as a process's next task goes on with them.
        self.known, self.ids, self.counts = (
            pa.concat_arrays([self.known, row, rest]), np.concatenate([self.ids, ids, *alone]),
            np.concatenate([self.counts, np.diff(places), np.array([len(x) for x in alone], np.int64)]))
        return added

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, and their numbers."""
        data, borders = text_bytes(texts)
        ends = distinct(np.concatenate([_cuts(data), borders]))
        border = np.zeros(len(ends), bool)
        border[np.searchsorted(ends, borders)] = True
        pieces = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
        coded = pieces.dictionary_encode()
        which, found = coded.indices.to_numpy(), coded.dictionary
        inner = np.zeros(len(found), bool)
        inner[which[~(border[1:] | border[:-1]) & (data[ends[:-1]] == 0x20)]] = True
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        at = pc.index_in(found, value_set=self.known)
        fresh = at.is_null()
        place, new = at.fill_null(0).to_numpy().astype(np.int64), fresh.to_numpy(zero_copy_only=False)
        place[new] = self._learn(found.filter(fresh), inner[new])
        place = place[which]

        counts = self.counts[place]
        after = np.concatenate(([0], np.cumsum(counts)))
        starts = (np.cumsum(self.counts) - self.counts)[place]
        ids = self.ids[np.repeat(starts - after[:-1], counts) + np.arange(after[-1])]
        lengths = np.diff(after[np.searchsorted(ends, borders)]) + 1
        out = np.full(len(ids) + len(lengths), self.end, np.uint16)
        of_text = np.ones(len(out), bool)
        of_text[np.cumsum(lengths) - 1] = False
        out[of_text] = ids
        return out, lengths


@functools.lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> _Encoder:
    """A process's encoder: its next tasks need not tokenise again what is known."""
    return _Encoder(path, end_id)


def _file_bytes(names: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    docs = zlib.compress(np.array([names, lengths], dtype="<i8").tobytes(), 1)
    return _MAGIC + struct.pack(_SIZES, len(names), len(docs)) + docs + encode_ids(ids)


def read_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of token ids, and all token ids of a file."""
    if data[:8] != _MAGIC:
        raise ValueError("not a token file of this format")
    _, size = struct.unpack_from(_SIZES, data, 8)
    docs = np.frombuffer(zlib.decompress(data[16:16 + size]), "<i8").reshape(2, -1)
    return docs[0], docs[1], decode_ids(data[16 + size:])


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_column: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> DataFrame:
    """Tokenises whole texts into files in ascending id order; returns the files' index.

    Index rows: `file`, `first_id`, `n_docs`, `n_ids`. The ids are whole numbers; rows with
    equal ids stand next to each other, those without one first, as -1. A null or empty
    text has the end id alone.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, parts = _encoder(tokenizer_path, end_id), []
        system, path = FileSystem.from_uri(folder)

        def closed() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.tokens"  # attempts of a task never share a file
            names, ids, lengths = map(np.concatenate, zip(*parts))
            with system.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(_file_bytes(names, lengths, ids))
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([names[0]], pa.int64()),
                                               pa.array([len(names)], pa.int64()), pa.array([len(ids)], pa.int64())],
                                              names=["file", "first_id", "n_docs", "n_ids"])

        for batch in in_slices(batches, "text", SLICE_BYTES, 1 << 16):
            parts.append((batch.column(0).to_numpy(), *encode(batch.column(1))))
            if sum(len(ids) for _, ids, _ in parts) >= FILE_IDS:
                yield closed()
                parts = []
        if parts:
            yield closed()

    named = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-1)).alias("_id"), F.col(text).alias("text"))
    return stored(named.repartitionByRange("_id").sortWithinPartitions("_id")
                  .mapInArrow(write, "file string, first_id bigint, n_docs bigint, n_ids bigint"), "token-index")


def read_token_files(index: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Decodes the files: the id, `start`, `n_tokens` and `ids_crc32` of every document.

    `start` counts the token ids of all documents before it, in the order of the index.
    """
    before = Window.orderBy("first_id", "n_docs", "file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    placed = stored(index.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start")), "token-places")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, path = FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    names, lengths, ids = read_file(source.read())
                ends = np.cumsum(lengths)
                coded = ids.astype("<u4")
                checks = [zlib.crc32(coded[b - n:b].tobytes()) for b, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(start + ends - lengths), pa.array(lengths),
                                                  pa.array(checks, pa.int64())],
                                                 names=[id_column, "start", "n_tokens", "ids_crc32"])

    # A set number of tasks isn't merged, however small the list of files is.
    tasks = min(max(placed.count(), 1), MOST_TASKS)
    return placed.repartitionByRange(tasks, "start").mapInArrow(read, f"`{id_column}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenise_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents to token files and reads them back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    index = write_token_files(table(spark, folder, "documents"), archive_folder(spark, "tokens"), path)
    return read_token_files(index)
