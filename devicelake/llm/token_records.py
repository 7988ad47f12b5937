"""Token sequences in length-delimited binary records, with a separate offset index.

A record frames one document::

    length   unsigned 64-bit, little-endian: bytes of the body
    check    unsigned 32-bit: masked CRC-32 of the eight length bytes
    body     one byte for the width of an id (2 or 4), then the ids, little-endian
    check    unsigned 32-bit: masked CRC-32 of the body

Masking (rotate right by 15 bits, add a constant) keeps checksums of data that itself holds
checksums sound. The index is a Parquet table with one row for each record, so that
records can be read in any order, a shuffled one included.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from devicelake.llm.shared_files import new_file, read_file
from devicelake.session import ship_package

INDEX = "doc_id long, file string, part int, offset long, length long, first long, n_tokens long"
SLICE_BYTES = 8_000_000
CACHED = 300_000


def masked(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant."""
    c = zlib.crc32(data)
    return (((c >> 15) | (c << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(body: bytes) -> bytes:
    length = struct.pack("<Q", len(body))
    return b"".join((length, struct.pack("<I", masked(length)), body, struct.pack("<I", masked(body))))


def unframed(record: bytes) -> bytes:
    """The body of a record; raises if a length or checksum is wrong."""
    size, check = struct.unpack_from("<QI", record)
    body = record[12:-4]
    if size != len(body) or check != masked(record[:8]) or struct.unpack("<I", record[-4:])[0] != masked(body):
        raise ValueError("damaged record")
    return body


class Encoder:
    """Ids of whole texts under a tokenizer, without added special tokens.

    Where the tokenizer lower-cases, splits texts by a pattern at white space and encodes
    each piece by itself, the distinct pieces of a slice of texts are encoded once and put
    together with numpy. Other tokenizers, and words with characters whose normal form takes
    more care, go through the tokenizer whole.
    """

    def __init__(self, path: str) -> None:
        self.whole = Tokenizer.from_file(path)
        self.width = 2 if self.whole.get_vocab_size() <= 1 << 16 else 4
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        normal = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        steps = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.pattern = None
        if normal == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"] \
                and steps[0]["invert"] and steps[0]["behavior"] == "Removed" and not steps[1]["add_prefix_space"]:
            self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        # Small Latin letters and other characters that normalisation leaves alone.
        self.plain = re.compile("[!-;=-~¡-¬®-įı-ɏ]+").fullmatch
        # Byte-level models write printable bytes as themselves and the others from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        self.bytes = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}

    def _piece(self, piece: str) -> bytes:
        text = piece if piece.isascii() else "".join([self.bytes[b] for b in piece.encode()])
        ids = array("I", [t.id for t in self.whole.model.tokenize(text)]).tobytes()
        if len(self.pieces) >= CACHED:
            self.pieces.clear()
        self.pieces[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if self.plain(word):
            known = self.pieces.get
            ids = b"".join([known(p) or self._piece(p) for p in self.pattern.findall(word.lower())])
        else:
            ids = array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self.words) >= CACHED:
            self.words.clear()
        self.words[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = texts.fill_null("")
        if self.pattern is None:
            for text in texts:
                yield np.array(self.whole.encode(text.as_py(), add_special_tokens=False).ids, dtype=np.uint32)
            return
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        row = 0
        while row < len(texts):
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            words = pc.ascii_split_whitespace(texts.slice(row, stop - row))
            coded = words.flatten().dictionary_encode()
            known = self.words.get
            ids = [known(w) or self._word(w) for w in coded.dictionary.to_pylist()]
            sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            values = np.frombuffer(b"".join(ids), dtype=np.uint32)
            codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            each = sizes[codes]
            until = np.concatenate(([0], np.cumsum(each)))
            out = values[np.repeat((np.cumsum(sizes) - sizes)[codes] - until[:-1], each) + np.arange(until[-1])]
            bounds = until[np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))))]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield out[a:b]
            row = stop


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file; its pieces serve all tasks of a worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def _writer(tokenizer: str, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        use, out, offset, first = encoder(tokenizer), None, 0, 0
        kind = "<u2" if use.width == 2 else "<u4"
        for batch in batches:
            if out is None:
                path, out = new_file(folder, ".rec")
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), use.encode(batch.column(1)), strict=True):
                record = framed(bytes([use.width]) + np.append(ids, np.uint32(end_id)).astype(kind).tobytes())
                out.write(record)
                rows.append((doc_id, path, TaskContext.get().partitionId(), offset, len(record), first, len(ids) + 1))
                offset += len(record)
                first += len(ids) + 1
            yield _batch(rows, INDEX)
        if out is not None:
            out.close()

    return run


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    names, types = zip(*[c.split() for c in schema.split(", ")], strict=True)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], names=list(names))


def write_records(documents: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode every whole ``text`` with the tokenizer file ``tokenizer``, append ``end_id``, write
    records in ascending order of ``doc_id`` and return the index, stored as ``folder/index``.

    Columns: ``doc_id, file, part, offset, length`` place a record; ``start`` is the number of
    ids of all documents before it, ``n_tokens`` its own number. A null text has only the end
    id. Rows without ``doc_id`` come first, rows that share one follow each other by text; other
    columns are ignored. The tokenizer file must be readable on every executor.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_writer(tokenizer, f"{folder}/records", end_id), INDEX).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of records written to ``folder``."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # One row for each written file, so a single task is enough for the running sum.
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return index.join(F.broadcast(parts), "part").select(
        "doc_id", "file", "part", "offset", "length", (F.col("_before") + F.col("first")).alias("start"), "n_tokens")


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, source = None, None
    for batch in batches:
        for a in range(0, batch.num_rows, 500):
            rows = []
            for r in batch.slice(a, 500).to_pylist():
                if r["file"] != path:
                    path, source = r["file"], read_file(r["file"])
                body = unframed(source.read_at(r["length"], r["offset"]))
                rows.append(np.frombuffer(body, dtype=f"<u{body[0]}", offset=1).astype("<i8"))
            part = batch.slice(a, 500)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column("start"), pa.array(rows, pa.list_(pa.int64()))],
                                             names=["doc_id", "start", "ids"])


def read_records(index: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of the records that the rows of an index name, whichever and in whatever order."""
    ship_package(index.sparkSession)
    return index.select("doc_id", "start", "file", "offset", "length").mapInArrow(_reader, "doc_id long, start long, ids array<long>")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        path, source, rows = None, None, []
        for r in batch.to_pylist():
            if r["file"] != path:
                path, source = r["file"], read_file(r["file"])
            body = unframed(source.read_at(r["length"], r["offset"]))
            ids = np.frombuffer(body, dtype=f"<u{body[0]}", offset=1)
            rows.append((r["doc_id"], r["start"], len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
        yield _batch(rows, "doc_id long, start long, n_tokens long, ids_crc32 long")


def record_digests(index: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` read back from the records: the number of ids and
    the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    ship_package(index.sparkSession)
    return index.select("doc_id", "start", "file", "offset", "length").mapInArrow(
        _digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
