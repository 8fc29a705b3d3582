"""Token files: raw token ids of a corpus with keyed access to each document.

A corpus is a folder of shards in ascending doc_id order. Shard `<name>` is two files:

* `<name>.ids`: the ids of its documents in a row, unsigned little-endian, nothing else; each takes
  two bytes where all ids of the vocabulary fit, else four;
* `<name>.index`: a header of 64 numbers (bytes of an id, documents, keys, level sizes, zeros), then
  fixed-size records: the bits of a minimal perfect hash function over the distinct doc_ids; for each of its
  values a fingerprint of the key, the place of its first document and how many documents share the key;
  for each document its doc_id (-2**63 stands for null) and where its ids end, counted in ids.

A table of shards (shard, name, first_doc, last_doc, n_docs, n_ids) says which shard holds a key.
A lookup costs a binary search of that small table, then reads of a few pages whatever the shard's size.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nomina.llm.encode import encoder
from nomina.llm.storage import Scratch
from nomina.llm.words import mix, slices

NO_KEY = np.iinfo(np.int64).min
READ_IDS = 1 << 21
PAGE_RECORDS = 1 << 10
_SLOTS_PER_KEY = 2
_HEADER = 64
_BLOCK_BITS = 224
_BLOCK = np.dtype([("before", "<u4"), ("bits", "u1", _BLOCK_BITS // 8)])  # set bits of all earlier blocks
_ENTRY = np.dtype([("fingerprint", "<u4"), ("copies", "<u4"), ("place", "<i8")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("end", "<i8")])


class PerfectHash:
    """Gives n distinct 64-bit keys the numbers 0 to n - 1, in about 4 bits a key.

    Each level is a row of bits. A key whose place no other key shares sets its bit there; the others
    go on to the next level. The number of a key is the count of set bits before its own. `blocks` is
    an array of `_BLOCK` records, or `Records` of a file.
    """

    def __init__(self, blocks: np.ndarray | Records, level_sizes: np.ndarray):
        self.blocks, self.level_sizes = blocks, level_sizes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            place = cls._place(keys, len(levels), _SLOTS_PER_KEY * len(keys))
            alone = np.bincount(place, minlength=_SLOTS_PER_KEY * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        bits = np.concatenate([*levels, np.zeros(0, bool)])
        bits = np.append(bits, np.zeros(-len(bits) % _BLOCK_BITS, bool)).reshape(-1, _BLOCK_BITS)
        blocks = np.zeros(len(bits), _BLOCK)
        blocks["bits"] = np.packbits(bits, axis=1)
        blocks["before"] = np.cumsum(bits.sum(axis=1)) - bits.sum(axis=1)
        return cls(blocks, np.array([len(x) for x in levels], dtype=np.int64))

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.array([level], dtype=np.uint64))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for a key that was not built in."""
        out, begin, left = np.full(len(keys), -1, dtype=np.int64), 0, np.arange(len(keys))
        for level, size in enumerate(self.level_sizes):
            at, within = np.divmod(begin + self._place(keys[left], level, int(size)), _BLOCK_BITS)
            blocks = self.blocks[at]
            byte, shift = within // 8, (7 - within % 8).astype(np.uint8)
            own = blocks["bits"][np.arange(len(left)), byte] >> shift
            hit = (own & 1).astype(bool)
            earlier = np.where(np.arange(_BLOCK_BITS // 8) < byte[hit, None], np.bitwise_count(blocks["bits"][hit]), 0).sum(axis=1)
            out[left[hit]] = blocks["before"][hit] + earlier + np.bitwise_count(own[hit] >> 1)
            left = left[~hit]
            begin += int(size)
        return out


class Records:
    """Fixed-size records in a part of an open file. Only the pages that hold wanted records are read, each once."""

    def __init__(self, file: pa.NativeFile, begin: int, count: int, kind: np.dtype):
        self._file, self._begin, self._count, self._kind = file, begin, count, kind
        self._pages: dict[int, np.ndarray] = {}
        self.end = begin + count * kind.itemsize

    def _page(self, page: int) -> np.ndarray:
        if page not in self._pages:
            first = page * PAGE_RECORDS
            size = min(PAGE_RECORDS, self._count - first) * self._kind.itemsize
            self._pages[page] = np.frombuffer(self._file.read_at(size, self._begin + first * self._kind.itemsize), self._kind)
        return self._pages[page]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        out = np.empty(len(at), self._kind)
        pages = at // PAGE_RECORDS
        order = np.argsort(pages, kind="stable")
        for mine in np.split(order, np.flatnonzero(np.diff(pages[order])) + 1) if len(at) else []:
            page = int(pages[mine[0]])
            out[mine] = self._page(page)[at[mine] - page * PAGE_RECORDS]
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)


def _index(doc_ids: np.ndarray, ends: np.ndarray, width: int) -> bytes:
    """The index file of a shard whose documents are in order of doc_id."""
    distinct, first, copies = np.unique(doc_ids, return_index=True, return_counts=True)
    keys = distinct.view(np.uint64)
    hashing = PerfectHash.build(keys)
    entries, documents = np.zeros(len(keys), _ENTRY), np.zeros(len(doc_ids), _DOCUMENT)
    numbers = hashing.numbers(keys)
    entries["fingerprint"][numbers], entries["copies"][numbers], entries["place"][numbers] = _fingerprints(keys), copies, first
    documents["doc_id"], documents["end"] = doc_ids, ends
    header = np.zeros(_HEADER, "<i8")
    header[: 3 + len(hashing.level_sizes)] = [width, len(doc_ids), len(keys), *hashing.level_sizes]
    return b"".join(x.tobytes() for x in (header, hashing.blocks, entries, documents))


class Shard:
    """One shard open for reading. Nothing but the header is read before a key is asked for."""

    def __init__(self, folder: str, name: str):
        store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
        self._ids, index = store.open_input_file(f"{path}.ids"), store.open_input_file(f"{path}.index")
        width, n_docs, n_keys, *sizes = np.frombuffer(index.read_at(8 * _HEADER, 0), "<i8").tolist()
        sizes = np.array([x for x in sizes if x], dtype=np.int64)
        blocks = Records(index, 8 * _HEADER, -(-int(sizes.sum()) // _BLOCK_BITS), _BLOCK)
        self._hashing, self._width = PerfectHash(blocks, sizes), width
        self._entries = Records(index, blocks.end, n_keys, _ENTRY)
        self._documents = Records(index, self._entries.end, n_docs, _DOCUMENT)

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """Places in the shard of all documents that have one of the keys, key by key; absent keys have none."""
        keys = doc_ids.view(np.uint64)
        numbers = self._hashing.numbers(keys)
        entries = self._entries[numbers[numbers >= 0]]
        entries = entries[entries["fingerprint"] == _fingerprints(keys[numbers >= 0])]
        copies = entries["copies"].astype(np.int64)
        return np.repeat(entries["place"] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())

    def extents(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """doc_id of each document, and where its ids begin and end."""
        own = self._documents[places]
        return own["doc_id"], np.where(places > 0, self._documents[np.maximum(places - 1, 0)]["end"], 0), own["end"]

    def ids(self, begin: int, end: int) -> np.ndarray:
        """The ids from `begin` to before `end`."""
        data = self._ids.read_at(self._width * (end - begin), self._width * begin)
        return np.frombuffer(data, dtype=f"<u{self._width}").astype("<u4")


def _shard_writer(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{uuid.uuid4().hex[:12]}"  # a repeated task writes other files; the table names those that count
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        doc_ids, sizes, out = [], [], None
        width = 2 if max(encoder(tokenizer).most_id, end_id) < 1 << 16 else 4
        for whole in batches:
            for batch in slices(whole, "text"):
                out = out or store.open_output_stream(f"{path}/{name}.ids")
                ids, offsets = encoder(tokenizer).encode(batch.column("text"))
                out.write(np.insert(ids, offsets[1:], end_id).astype(f"<u{width}").tobytes())
                doc_ids.append(np.asarray(batch.column("doc_id").fill_null(NO_KEY)))
                sizes.append(np.diff(offsets) + 1)
        if out is None:
            return
        out.close()
        keys, ends = np.concatenate(doc_ids), np.cumsum(np.concatenate(sizes))
        with store.open_output_stream(f"{path}/{name}.index") as f:
            f.write(_index(keys, ends, width))
        row = {"shard": task.partitionId(), "name": name, "first_doc": int(keys[0]), "last_doc": int(keys[-1]), "n_docs": len(keys), "n_ids": int(ends[-1])}
        yield pa.RecordBatch.from_pylist([row])

    return write


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 2) -> tuple[str, DataFrame]:
    """Encode every text, append `end_id` to each, and write the shards to the shared folder.

    `docs` has doc_id and text; other columns are ignored. A null or empty text gives just the end
    id. Rows with a null doc_id come first. Rows that share a doc_id, or have none, share one entry of the
    index. An empty table gives no shard. Returns the folder and the table of shards.
    """
    scratch = Scratch(docs.sparkSession, "token-files")
    folder = f"{scratch.path}/shards"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = rows.mapInArrow(_shard_writer(folder, tokenizer, end_id), "shard long, name string, first_doc long, last_doc long, n_docs long, n_ids long")
    return folder, scratch.save(shards, "table")


def _shard_finder(first_docs: np.ndarray):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("doc_id").fill_null(NO_KEY))
            place = np.searchsorted(first_docs, keys, side="right") - 1
            held = place >= 0
            yield pa.RecordBatch.from_arrays([pa.array(place[held]), pa.array(keys[held])], ["place", "key"])

    return find


def _documents(shard: Shard, keys: np.ndarray, ids_before: int) -> Iterator[pa.RecordBatch]:
    """Position, size and checksum of the documents with these keys; neighbours in the file are read together."""
    doc_ids, begins, ends = shard.extents(shard.find(keys))
    breaks = np.append(np.flatnonzero(begins[1:] != ends[:-1]) + 1, len(begins))
    at = 0
    while at < len(begins):
        run = int(breaks[np.searchsorted(breaks, at, side="right")])
        until = max(at + 1, at + int(np.searchsorted(ends[at:run], begins[at] + READ_IDS, side="right")))
        ids, cuts = shard.ids(int(begins[at]), int(ends[until - 1])), ends[at:until] - begins[at]
        sums = [zlib.crc32(ids[a:b]) for a, b in zip([0, *cuts[:-1]], cuts)]
        own = doc_ids[at:until]
        yield pa.RecordBatch.from_arrays(
            [pa.array(own, mask=own == NO_KEY), pa.array(ids_before + begins[at:until]), pa.array(ends[at:until] - begins[at:until]), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])
        at = until


def _key_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, shard = None, None
        for batch in batches:
            names = batch.column("name").dictionary_encode()
            codes = np.asarray(names.indices)
            for mine in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(codes)) + 1) if batch.num_rows else []:
                wanted = names.dictionary[int(codes[mine[0]])].as_py()
                if wanted != name:
                    name, shard = wanted, Shard(folder, wanted)
                yield from _documents(shard, np.asarray(batch.column("key"))[mine], batch.column("ids_before")[int(mine[0])].as_py())

    return read


def find_documents(folder: str, shards: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up documents by key in the token files that `write_token_files` wrote.

    `keys` has a doc_id; other columns are ignored, repeated keys count once, and a null key finds the
    documents without a doc_id. Returns a row for each document found: doc_id, start (ids of all
    documents before it), n_tokens (with the end id) and ids_crc32 (of its ids as unsigned 32-bit
    integers). Keys that no document has give no row. What the tasks get is one number for each shard.
    """
    table = shards.select("shard", "first_doc").orderBy("shard").toArrow()
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))  # one row for each file
    place = F.row_number().over(Window.orderBy("shard")) - 1
    files = shards.select(place.cast("long").alias("place"), "name", F.coalesce(before, F.lit(0)).alias("ids_before"))
    asked = keys.select(F.col("doc_id").cast("long")).distinct()
    placed = asked.mapInArrow(_shard_finder(np.asarray(table.column("first_doc"))), "place long, key long").join(F.broadcast(files), "place")
    placed = placed.repartitionById(max(1, table.num_rows), F.col("place").cast("int")).sortWithinPartitions("place", "key")
    return placed.select("name", "ids_before", "key").mapInArrow(_key_reader(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")
