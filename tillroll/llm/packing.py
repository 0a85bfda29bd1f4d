"""Pack tokenized documents into as few training sequences of fixed length as possible."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import quoted, read_table, stored
from tillroll.llm.textscan import U64, WHITE_SPACE, RangeHash, byte_table, releasing, text_slices

VOCABULARY = "byte_bpe_50k.json"
SLOT_BITS = 21
KEPT_CHARS = 32
ENCODED_AT_ONCE = 10_000
MEMBER = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, offset bigint"
BINS = f"filled bigint, members array<struct<{MEMBER}>>"


class ChunkTokenizer:
    """Token ids of many texts, with the ids of common chunks of text kept.

    Byte-level vocabularies always start a new token at a single space between two visible
    characters, after a single line break, and at a mark that follows a letter.  A text may
    be cut there without changing its ids, except inside a special token that it spells out.

    Some hash bits of a chunk name its slot.  The first short chunk to come keeps the slot, and
    early chunks are mostly common ones.  The others are encoded once for each call, so memory
    has a bound whatever the texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encoder = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.encoder.get_added_tokens_decoder().values()]
        self.space = byte_table(WHITE_SPACE + bytes([28, 29, 30, 31]))
        self.digit = byte_table(b"0123456789")
        self.letter = byte_table(bytes([*range(65, 91), *range(97, 123)]))
        # Lead bytes of characters beyond ASCII that are never white space.
        self.plain_lead = byte_table(bytes([*range(0xC3, 0xE0), *range(0xE4, 0xF5)]))
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.slot_key = np.zeros(1 << SLOT_BITS, U64)
        self.slot_begin = np.zeros(1 << SLOT_BITS, np.int32)
        self.slot_size = np.zeros(1 << SLOT_BITS, np.uint8)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Places where a chunk starts, the start of each text that is not empty included."""
        visible = (data < 128) & ~self.space[data]
        before, after = visible.copy(), visible | self.plain_lead[data]
        before[1:] |= self.plain_lead[data[:-1]] & (data[:-1] < 0xE0) & (data[1:] >= 128)
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 32) & before[:-2] & after[2:]
        cut[1:] |= visible[1:] & ~self.letter[data[1:]] & ~self.digit[data[1:]] & self.letter[data[:-1]]
        cut[2:] |= visible[2:] & (data[1:-1] == 10) & before[:-2]
        raw = data.tobytes()
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                cut[at + 1:at + len(token)] = False
                at = raw.find(token, at + len(token))
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)

    def encode(self, keys: np.ndarray, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of distinct chunks in ``ids``; returns where each begins and how many it has.

        Later calls overwrite those of chunks that got no slot.
        """
        slots = keys >> U64(64 - SLOT_BITS)
        owner = np.zeros(len(keys), bool)
        owner[np.unique(slots, return_index=True)[1]] = True
        owner &= (self.slot_key[slots] == 0) & (np.fromiter(map(len, chunks), np.int64, len(chunks)) <= KEPT_CHARS)
        order = np.argsort(~owner, kind="stable")
        begin, size = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        end = self.used
        for low in range(0, len(order), ENCODED_AT_ONCE):
            part = order[low:low + ENCODED_AT_ONCE]
            found = [e.ids for e in self.encoder.encode_batch_fast([chunks[i] for i in part.tolist()], add_special_tokens=False)]
            size[part] = np.fromiter(map(len, found), np.int64, len(found))
            begin[part] = end + np.cumsum(size[part]) - size[part]
            start, end = end, end + int(size[part].sum())
            if end > len(self.ids):
                self.ids = np.concatenate([self.ids[:start], np.zeros(end, np.uint32)])
            self.ids[start:end] = np.fromiter(chain.from_iterable(found), np.uint32, end - start)
        self.used += int(size[owner].sum())
        slots = slots[owner]
        self.slot_key[slots], self.slot_begin[slots], self.slot_size[slots] = keys[owner], begin[owner], size[owner]
        return begin, size

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (with a closing entry)."""
        starts = self.cuts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys = RangeHash(data + U64(1))(starts, ends)
        slots = keys >> U64(64 - SLOT_BITS)
        begin, size = (x[slots].astype(np.int64) for x in (self.slot_begin, self.slot_size))
        other = np.flatnonzero(self.slot_key[slots] != keys)
        if len(other):
            rare, place, back = np.unique(keys[other], return_index=True, return_inverse=True)
            at, raw = other[place], data.tobytes()
            found = self.encode(rare, [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            begin[other], size[other] = (x[back] for x in found)
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


_tokenizers: dict[str, ChunkTokenizer] = {}


def cut_documents(path: str, length: int, end_id: int) -> Callable:
    """Task: token pieces of each text, as bins of one member."""

    @releasing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(path) or _tokenizers.setdefault(path, ChunkTokenizer(path))
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                ids, first = tokenizer(data, offsets)
                docs = len(offsets) - 1
                first = first + np.arange(docs + 1)
                closed = np.full(first[-1], end_id, "<u4")
                inside = np.ones(first[-1], bool)
                inside[first[1:] - 1] = False
                closed[inside] = ids
                size = np.diff(first)
                pieces = -(-size // length)
                doc = np.repeat(np.arange(docs), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # All pieces but the first are full.
                end = size[doc] - (pieces[doc] - 1 - piece) * length
                start = np.where(piece > 0, end - length, 0)
                raw = memoryview(closed).cast("B")
                crc = np.fromiter((zlib.crc32(raw[4 * a:4 * b]) for a, b in
                                   zip((first[doc] + start).tolist(), (first[doc] + end).tolist())), np.int64, len(doc))
                members = pa.StructArray.from_arrays(
                    [batch.column("id").slice(row, docs).take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(end - start), pa.array(crc), pa.array(np.zeros(len(doc), np.int64))],
                    names=["id", "piece", "start", "length", "ids_crc32", "offset"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(end - start), pa.ListArray.from_arrays(np.arange(len(doc) + 1, dtype=np.int32), members)],
                    names=["filled", "members"])

    return cut


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: the largest first, each into the fullest bin that has room."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set while some bin has room r
    bins = 0
    out = np.empty(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left, chosen = capacity, bins
            bins += 1
        out[item] = chosen
        left -= size
        if left:
            room[left].append(chosen)
            free |= 1 << left
    return out


def merge_bins(capacity: int) -> Callable:
    """Task: treat all bins of a partition as items and pack them by best fit."""

    @releasing
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        filled = table["filled"].to_numpy()
        chosen = best_fit(filled, capacity)
        order = np.argsort(chosen, kind="stable")
        begin = np.flatnonzero(np.diff(chosen[order], prepend=-1))
        before = np.cumsum(filled[order]) - filled[order]
        base = before - np.repeat(before[begin], np.diff(np.append(begin, len(order))))
        lists = table["members"].combine_chunks().take(pa.array(order))
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        members = lists.flatten()
        fields = {f.name: members.field(f.name) for f in members.type}
        fields["offset"] = pa.array(fields["offset"].to_numpy() + np.repeat(base, counts))
        bounds = np.concatenate([[0], np.cumsum(counts)])[np.append(begin, len(order))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.add.reduceat(filled[order], begin)),
             pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                      pa.StructArray.from_arrays(list(fields.values()), names=list(fields)))],
            names=["filled", "members"])

    return merge


def pack_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer: str | None = None, length: int = 1024, end_id: int = 2,
                   slack: int = 4, bins_per_task: int = 100_000) -> DataFrame:
    """Place every document's tokens in sequences of at most ``length`` tokens.

    A document is its token ids and then ``end_id``.  Only longer documents are cut: into
    pieces of ``length``, of which the first may be shorter.  Each partition packs its
    pieces by best fit.  Sequences with no more than ``slack`` free places are done; the
    others go on as items of the next round, in fewer partitions of ``bins_per_task`` at
    most, until one partition has seen them all or a round saves under one in a hundred.

    ``tokenizer`` is the path of a byte-level vocabulary of the tokenizers library; by
    default that in the folder which ``TOKENIZER_DIR`` names.  Returns one row for each
    piece: ``id``, ``piece``, ``start`` (ids before it), ``length``, ``ids_crc32`` (of its ids
    as little-endian 32-bit integers), ``sequence_id`` and ``offset`` (place there).

    A text that spells out a special token gets that token's id there.  A NULL or empty text is
    ``end_id`` alone.  Equal rows are packed each for itself.  Other
    columns are not used.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).cast("string").alias("text"))
    bins = stored(texts.mapInArrow(cut_documents(path, length, end_id), BINS))
    done = [bins.where(F.col("filled") >= length - slack)]
    rest = bins.where(F.col("filled") < length - slack)
    count = rest.count()
    while count:
        tasks = count // bins_per_task + 1
        bins = stored(rest.repartition(tasks).mapInArrow(merge_bins(length), BINS))
        done.append(bins.where(F.col("filled") >= length - slack))
        rest = bins.where(F.col("filled") < length - slack)
        before, count = count, rest.count()
        if tasks == 1 or count > 0.99 * before:
            done.append(rest)
            break
    packed = done[0]
    for part in done[1:]:
        packed = packed.unionByName(part)
    return (packed.select("members", F.monotonically_increasing_id().alias("sequence_id"))
            .select("sequence_id", F.explode("members").alias("member"))
            .select("member.id", "member.piece", "member.start", "member.length", "member.ids_crc32",
                    "sequence_id", "member.offset"))


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and place of every piece of every document."""
    return pack_documents(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
