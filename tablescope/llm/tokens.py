"""Token files: documents as token ids in independently compressed frames.

A file holds one Zstandard frame per document, with a checksum of its content:
the ids as little-endian unsigned 32-bit integers. Two skippable frames follow,
which any Zstandard reader passes over: the document ids (signed 64-bit), and a
seek table with the compressed size, size and checksum of every frame, in the
public seekable format. A reader finds a document in the tables at the end and
decompresses that frame alone.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from tablescope.llm.remembered import Remembered
from tablescope.llm.workspace import saved, ship
from tablescope.session import shared_dir

ship(__name__)

SKIPPABLE_IDS, SKIPPABLE_SEEK, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_INSIDE_BLANKS = re.compile(r"\s (?=\s|\Z)")
_BETWEEN_WORDS = re.compile(r"(?<=\S) | (?=\S)")
_TWO_LINES = re.compile(r"\S+\n\S+")
_MARKS = ".,;:!?|"


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, and each repeated piece of text once.

    Such a tokenizer never joins a character with a space after it, nor a blank with the last space before a word. So
    a text can be cut before those spaces, and the pieces' ids put together are the ids of the text.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = byte_letters()
        self.pieces = Remembered(self.after_space)
        self.words = Remembered(self.letters_only)
        self.marks = Remembered(self.ids)

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def letters_only(self, word: str) -> bytes:
        """The ids of letters, with or without a space before them: the vocabulary's merges alone decide."""
        written = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(written)]).tobytes()

    def word(self, word: str, space: str = "") -> bytes:
        """The ids of letters and of punctuation marks after them, or of any other text."""
        core = word.rstrip(_MARKS)
        if not core.isalpha():
            return self.ids(space + word)
        ids = self.words[space + core]
        return ids if len(core) == len(word) else ids + self.marks[word[len(core) :]]

    def after_space(self, piece: str) -> bytes:
        """The ids of ``" " + piece``."""
        if "\n" in piece and _TWO_LINES.fullmatch(piece):
            line, next_line = piece.split("\n")
            return self.word(line, " ") + self.marks["\n"] + self.word(next_line)
        return self.word(piece, " ")

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        first, *others = _BETWEEN_WORDS.split(text) if _INSIDE_BLANKS.search(text) else text.split(" ")
        return b"".join([self.word(first), *map(self.pieces.__getitem__, others)])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _write_files(shared: Broadcast, end_id: int, folder: str):
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A broadcast value lives as long as the worker process, so the next task goes on with what this one learns.
        if "encoder" not in shared.value:
            shared.value["encoder"] = PieceEncoder(shared.value["tokenizer"])
        encoder, packer = shared.value["encoder"], zstandard.ZstdCompressor(level=1, write_checksum=True)
        system, place = _open(folder)
        system.create_dir(place)
        name, out, ids, seek, tokens, first = f"{uuid.uuid4().hex}.zst", None, [], [], 0, None
        for batch in batches:
            if batch.num_rows and not out:
                first = batch.column("range")[0].as_py()
                out = system.open_output_stream(f"{place}/{name}", compression=None)
            for i, text in zip(batch.column("id"), batch.column("text")):
                data, i = encoder.encode(text.as_py()) + end, i.as_py()
                frame = packer.compress(data)
                out.write(frame)
                ids.append(-(2**63) if i is None else i)
                seek.append(struct.pack("<III", len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
                tokens += len(data) // 4
        if out:
            table = struct.pack(f"<{len(ids)}q", *ids)
            out.write(struct.pack("<II", SKIPPABLE_IDS, len(table)) + table)
            table = b"".join(seek) + struct.pack("<IBI", len(seek), 0x80, SEEKABLE_MAGIC)
            out.write(struct.pack("<II", SKIPPABLE_SEEK, len(table)) + table)
            out.close()
            yield pa.RecordBatch.from_pydict({"range": pa.array([first], pa.int32()), "file": [f"{folder}/{name}"], "tokens": [tokens]})

    return run


class TokenFile:
    """Random access to one token file."""

    def __init__(self, path: str):
        system, place = _open(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(self.file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        self.checksums = table[:, 2].tolist()
        self.starts = np.r_[0, table[:, 0].astype(np.int64).cumsum()].tolist()
        self.ids = np.frombuffer(self.file.read_at(8 * count, self.starts[-1] + 8), "<i8").tolist()

    def read(self, frame: int) -> bytes:
        """The ids of one document; its checksum is compared."""
        a, b = self.starts[frame], self.starts[frame + 1]
        data = zstandard.ZstdDecompressor().decompress(self.file.read_at(b - a, a))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checksums[frame]:
            raise ValueError(f"frame {frame} is damaged")
        return data


def write_tokens(
    docs: DataFrame, tokenizer_json: str, end_id: int, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, append ``end_id``, and write token files in ascending order of ids.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. Files go to a new folder in the shared space
    unless ``folder`` names one that all executors can write to. Returns one row per file: ``file``, ``start`` (ids in
    all files before it) and ``tokens``. A repeated task writes a file of its own; only returned files count. A null
    text is empty, null ids come first, and rows with one id are written one after the other.
    """
    folder = folder or shared_dir(docs.sparkSession, "token-files")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = rows.repartitionByRange("id").sortWithinPartitions("id").select("id", "text", F.spark_partition_id().alias("range"))
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})
    written = ranges.mapInArrow(_write_files(shared, end_id, folder), "range int, file string, tokens long")
    files = saved(written, "token-file-list")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "tokens")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            file = TokenFile(path)
            for k in range(0, len(file.ids), 500):
                ids = [None if i == -(2**63) else i for i in file.ids[k : k + 500]]
                data = [file.read(k + n) for n in range(len(ids))]
                sizes = [len(d) // 4 for d in data]
                starts = np.r_[0, np.cumsum(sizes)] + start
                start = int(starts[-1])
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(ids, pa.int64()), "start": starts[:-1], "n_tokens": pa.array(sizes, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(d) for d in data], pa.int64()),
                })


def described_tokens(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What the files hold, read back: each document's ``start`` among all ids, ``n_tokens`` and ``ids_crc32``."""
    one_each = files.repartition(max(1, files.count()), "file").select("file", "start")
    return one_each.mapInArrow(_read_files, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)
