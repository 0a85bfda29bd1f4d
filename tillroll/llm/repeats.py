"""Every window of a fixed length that a corpus has already shown, found from anchors.

Each window of ``window`` units (words or bytes) chooses an anchor: the ``seed`` units
inside it with the smallest hash.  Neighbouring windows mostly choose the same anchor, so
a text becomes short *stretches*, one for each anchor, and equal windows always meet
under equal anchors.  That gives three steps:

1. **Seed.** Stretches meet by anchor.  A stretch whose whole content stood in an earlier
   document is repeated in full.  A stretch whose anchor no other content shares is new.
2. **Extend.** What is left are stretches that share an anchor but differ somewhere on
   its left or right: the edges of repeated passages.  Only for these are the single
   windows around the anchor compared.
3. **Merge.** The repeated windows of a text are joined into maximal spans.

Occurrences travel as arrays, one row for each bucket of anchors and input batch.  Before
that, a batch settles repeats among its own documents.  The inside of a passage which a
third of the corpus holds thus reaches its bucket once per batch, not once per document.  At its
edges the text beside it differs from document to document.  A batch that sees many
contents of an anchor already knows that they differ: it sends a few of them to the bucket,
so that other batches learn it too, and passes the rest on to step 2.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import KEY, stored
from tillroll.llm.textscan import (U64, WHITE_SPACE, RangeHash, byte_table, find_words, mix,
                                   releasing, text_slices, window_anchors)

PACKED = ("bucket int, settled boolean, open boolean, anchors array<bigint>, contents array<bigint>, "
          "docs array<bigint>, twins array<bigint>, starts array<int>, counts array<int>")
FOUND = "doc bigint, twin bigint, start int, count int, open boolean"
# Different contents of one anchor that a batch sends to the anchor's bucket; at least two.
CONTENTS_SENT = 16


@dataclass(frozen=True)
class Windows:
    """What counts as a window, and which earlier places make it a repeat.

    ``unit`` is "word", "byte" or "line".  With ``seed`` equal to ``window``, each window is
    its own anchor, which suits short texts of long units.
    ``within``: an earlier start in the same document counts too; else only documents
    with a smaller id do.
    """

    unit: str
    window: int
    seed: int
    within: bool

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every unit, and the index of each text's first unit."""
        if self.unit == "byte":
            return mix(data + U64(1)), offsets
        breaks = WHITE_SPACE if self.unit == "word" else b"\n"
        starts, ends, first = find_words(data, offsets, ~byte_table(breaks))
        return RangeHash(data + U64(1))(starts, ends), first


@dataclass
class Stretches:
    """Equal-length arrays: windows ``start`` to ``start + count - 1`` of a document."""

    anchor: np.ndarray
    content: np.ndarray
    doc: np.ndarray
    twin: np.ndarray
    start: np.ndarray
    count: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Stretches:
        return Stretches(*(x[rows] for x in vars(self).values()))

    @staticmethod
    def joined(parts: list[Stretches]) -> Stretches:
        kinds = (U64, U64, np.int64, np.int64, np.int32, np.int32)
        names = Stretches.__dataclass_fields__
        return Stretches(*(np.concatenate([np.zeros(0, kind), *(getattr(p, n) for p in parts)])
                           .astype(kind, copy=False) for n, kind in zip(names, kinds)))


def changes(*columns: np.ndarray) -> np.ndarray:
    """True where a sorted row differs from the one before it; the first row does."""
    new = np.ones(len(columns[0]), dtype=bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def settle(found: Stretches, within: bool) -> tuple[Stretches, np.ndarray, np.ndarray]:
    """Compare stretches of equal anchors.

    Returns them in sorted order with two masks: those whose content stood earlier, and
    the others whose anchor has several contents.
    """
    found = found[np.lexsort((found.start, found.doc, found.content, found.anchor))]
    new_anchor = changes(found.anchor)
    new_content = new_anchor | changes(found.content)
    first = np.flatnonzero(new_content)[np.cumsum(new_content) - 1]
    earlier = found.doc > found.doc[first]
    if within:
        earlier |= (found.doc == found.doc[first]) & (found.start > found.start[first])
    group = np.cumsum(new_anchor) - 1
    several = np.bincount(group, weights=new_content)[group] > 1 if len(group) else new_anchor
    return found, earlier, several & ~earlier


def crowded(found: Stretches) -> np.ndarray:
    """Mask of sorted stretches beyond the first CONTENTS_SENT contents of their anchor."""
    new_anchor = changes(found.anchor)
    number = np.cumsum(new_anchor | changes(found.content))
    return number - number[new_anchor][np.cumsum(new_anchor) - 1] >= CONTENTS_SENT


def packed(found: Stretches, buckets: int, settled: bool, is_open: bool = False) -> pa.RecordBatch:
    """One row for each bucket with the stretches that belong there.

    Settled stretches need no comparison; ``is_open`` tells whether step 2 has to look at them.
    """
    key = found.doc.astype(U64) if settled else found.anchor
    bucket = (mix(key) % U64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, bucket = found[order], bucket[order]
    begin = np.flatnonzero(changes(bucket))
    offsets = pa.array(np.append(begin, len(bucket)).astype(np.int32))
    none = pa.array(np.zeros(len(begin) + 1, np.int32))

    def lists(values: np.ndarray, kind: type, used: bool = True) -> pa.Array:
        return pa.ListArray.from_arrays(offsets if used else none,
                                        pa.array((values if used else values[:0]).view(kind)))

    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[begin]), pa.array(np.full(len(begin), settled)), pa.array(np.full(len(begin), is_open)),
         lists(found.anchor, np.int64, not settled), lists(found.content, np.int64, not settled),
         lists(found.doc, np.int64), lists(found.twin, np.int64),
         lists(found.start, np.int32), lists(found.count, np.int32)],
        names=["bucket", "settled", "open", "anchors", "contents", "docs", "twins", "starts", "counts"])


def unpacked(table: pa.Table) -> Stretches:
    def flat(name: str) -> np.ndarray:
        return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

    docs = flat("docs")
    anchors, contents = (flat(n).view(U64) for n in ("anchors", "contents"))
    if len(anchors) != len(docs):
        anchors = contents = np.zeros(len(docs), U64)
    return Stretches(anchors, contents, docs, flat("twins"), flat("starts"), flat("counts"))


def joined_neighbours(found: Stretches) -> Stretches:
    """Join stretches of one text that follow each other without a gap."""
    found = found[np.lexsort((found.start, found.twin, found.doc))]
    new = changes(found.doc, found.twin)
    if len(new):
        new[1:] |= found.start[1:] != found.start[:-1] + found.count[:-1]
    begin = np.flatnonzero(new)
    out = found[begin]
    if len(begin):
        out.count = np.add.reduceat(found.count, begin).astype(np.int32)
    return out


def send(parts: list[Stretches], buckets: int, within: bool) -> Iterator[pa.RecordBatch]:
    """Settle what a batch can settle alone and pack the rest by anchor."""
    found, earlier, _ = settle(Stretches.joined(parts), within)
    if earlier.any():
        yield packed(joined_neighbours(found[earlier]), buckets, True)
    new = found[~earlier]
    known = crowded(new)
    if known.any():
        yield packed(joined_neighbours(new[known]), buckets, True, is_open=True)
    if not known.all():
        yield packed(new[~known], buckets, False)


def stretch_scan(rule: Windows, buckets: int) -> Callable:
    """Task: cut texts into stretches."""

    @releasing
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, twins = (batch.column(n).to_numpy() for n in KEY)
            parts = []
            for row, data, offsets in text_slices(batch.column("text")):
                units, first = rule.units(data, offsets)
                ranges = RangeHash(units)
                seeds = ranges.windows(rule.seed)
                chosen = window_anchors(seeds, rule.window - rule.seed + 1)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                start = np.flatnonzero(text[:len(chosen)] == text[rule.window - 1:][:len(chosen)])
                begin = np.flatnonzero(changes(chosen[start], text[start]))
                if not len(begin):
                    continue
                head = start[begin]
                count = np.diff(np.append(begin, len(start)))
                anchor = chosen[head]
                parts.append(Stretches(
                    seeds[anchor],
                    ranges(head, head + count - 1 + rule.window) ^ mix((anchor - head).astype(U64)),
                    docs[row + text[head]], twins[row + text[head]],
                    (head - first[text[head]]).astype(np.int32), count.astype(np.int32)))
            yield from send(parts, buckets, rule.within)

    return scan


def window_scan(rule: Windows, buckets: int) -> Callable:
    """Task: single windows of the stretches listed with each text."""

    @releasing
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, twins = (batch.column(n).to_numpy() for n in KEY)
            listed = batch.column("spans")
            bounds = listed.offsets.to_numpy()
            starts, counts = (listed.values.field(i).to_numpy() for i in range(2))
            parts = []
            for row, data, offsets in text_slices(batch.column("text")):
                units, first = rule.units(data, offsets)
                here = slice(bounds[row], bounds[row + len(first) - 1])
                text = np.repeat(np.arange(len(first) - 1), np.diff(bounds[row:row + len(first)]))
                each = np.repeat(np.arange(len(text)), counts[here])
                step = np.arange(len(each)) - np.repeat(np.cumsum(counts[here]) - counts[here], counts[here])
                start, text = starts[here][each] + step, text[each]
                at = first[text] + start
                key = RangeHash(units)(at, at + rule.window)
                parts.append(Stretches(key, np.zeros(len(key), U64), docs[row + text], twins[row + text],
                                       start.astype(np.int32), np.ones(len(key), np.int32)))
            yield from send(parts, buckets, rule.within)

    return scan


def bucket_task(within: bool) -> Callable:
    """Task: compare all stretches of a bucket; returns repeated and open ones."""

    def compare(table: pa.Table) -> pa.Table:
        settled, left_open = table["settled"], unpacked(table.filter(table["open"]))
        ready = unpacked(table.filter(pa.compute.and_not(settled, table["open"])))
        found, earlier, unsure = settle(unpacked(table.filter(pa.compute.invert(settled))), within)
        out = Stretches.joined([ready, joined_neighbours(found[earlier]), found[unsure], left_open])
        is_open = np.arange(len(out.doc)) >= len(out.doc) - int(unsure.sum()) - len(left_open.doc)
        return pa.table([out.doc, out.twin, out.start, out.count, is_open],
                        names=["doc", "twin", "start", "count", "open"])

    return compare


def by_text(found: DataFrame) -> DataFrame:
    return found.groupBy(*KEY).agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def repeated_windows(texts: DataFrame, rule: Windows, buckets: int) -> DataFrame:
    """``doc``, ``twin`` and ``spans`` (start and number of repeated windows) of each text.

    ``texts`` has ``doc``, ``twin`` and ``text``.  Texts without a repeated window are absent.
    A caller that joins the result to the same ``texts`` shares their shuffle with step 2.
    """
    seeds = (texts.select(*KEY, "text").mapInArrow(stretch_scan(rule, buckets), PACKED)
             .groupBy("bucket").applyInArrow(bucket_task(rule.within), FOUND))
    if rule.seed == rule.window:
        return by_text(seeds)
    seeds = stored(seeds)
    edges = (texts.join(by_text(seeds.where("open")), KEY)
             .mapInArrow(window_scan(rule, buckets), PACKED)
             .groupBy("bucket").applyInArrow(bucket_task(rule.within), FOUND))
    return by_text(seeds.where("not open").unionByName(edges))


def covered_units(spans: pa.Array, row: int, first: np.ndarray, window: int) -> np.ndarray:
    """Mask of the units of some texts that repeated windows cover.

    ``spans`` lists the windows for each row of the batch, ``row`` is the first text's row
    and ``first`` the index of each text's first unit.
    """
    texts = len(first) - 1
    bounds = spans.offsets.to_numpy()[row:row + texts + 1]
    inner = spans.values
    begin, count = (inner.field(i).to_numpy()[bounds[0]:bounds[-1]].astype(np.int64) for i in range(2))
    begin = begin + np.repeat(first[:-1], np.diff(bounds))
    edge = np.zeros(int(first[-1]) + 1, np.int64)
    np.add.at(edge, begin, 1)
    np.add.at(edge, begin + count - 1 + window, -1)
    return np.cumsum(edge[:-1]) > 0
