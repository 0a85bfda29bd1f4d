"""Find and remove passages of benchmark items in training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import KEY, keyed_texts, quoted, read_table, stored
from tillroll.llm.near_duplicates import LOWER
from tillroll.llm.textscan import U64, RangeHash, byte_table, find_words, releasing, text_slices

WORD_BYTES = byte_table(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
SPAN = pa.struct([("start", pa.int32()), ("count", pa.int32())])
HITS = "doc bigint, twin bigint, spans array<struct<start: int, count: int>>, items array<string>"
CLEANED = "struct<n_words: bigint, n_hit: bigint, text: string>"


@dataclass
class SuffixAutomaton:
    """All substrings of some word sequences, read one word at a time.

    State 0 is the empty match.  ``length`` is the longest substring of a state, ``link``
    leads to the state of its longest suffix that ends in more places, and ``items`` holds
    the sequences in which the state's substrings occur.
    """

    window: int
    length: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])
    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    items: dict[int, set[str]] = field(default_factory=lambda: defaultdict(set))
    whole: dict[int, dict[int, set[str]]] = field(default_factory=lambda: defaultdict(lambda: defaultdict(set)))

    def _state(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.length) - 1

    def _split(self, low: int, word: int) -> int:
        """The state reached from ``low`` by ``word``, cut to the length that ``low`` allows."""
        high = self.step[low][word]
        if self.length[high] == self.length[low] + 1:
            return high
        copy = self._state(self.length[low] + 1, self.link[high], dict(self.step[high]))
        self.link[high] = copy
        while low >= 0 and self.step[low].get(word) == high:
            self.step[low][word] = copy
            low = self.link[low]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    @classmethod
    def of(cls, sequences: dict[str, list[int]], window: int) -> SuffixAutomaton:
        """The automaton of all sequences, with the sequences of each state filled in."""
        made = cls(window)
        for words in sequences.values():
            last = 0
            for word in words:
                last = made._extend(last, word)
        for item, words in sequences.items():
            state = 0
            for word in words:
                state = made.step[state][word]
                at = state
                while made.length[at] >= window and item not in made.items[at]:
                    made.items[at].add(item)
                    at = made.link[at]
            if 0 < len(words) < window:
                made.whole[state][len(words)].add(item)
        made.items, made.whole = dict(made.items), {k: dict(v) for k, v in made.whole.items()}
        return made

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(end, length, sequences) of the longest listed match that ends at each word."""
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.step[state].get(word, 0)
            matched = matched + 1 if state else 0
            at, longest, found = state, 0, set()
            if matched >= self.window:
                longest = matched
                while self.length[self.link[at]] >= self.window:
                    at = self.link[at]
                found = self.items[at]
            while at > 0 and self.whole:
                for size, items in self.whole.get(at, {}).items():
                    if size <= matched:
                        longest, found = max(longest, size), found | items
                at = self.link[at]
            if longest:
                yield end, longest, found


@dataclass
class Guard:
    """An automaton, and the hashes of all short runs of its items that gate access to it."""

    automaton: SuffixAutomaton
    run: int
    shortest: int
    gate: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[str, str]], window: int) -> Guard | None:
        texts = pa.array([text for _, text in rows], pa.string())
        hashed: dict[str, np.ndarray] = {}
        for row, data, offsets in text_slices(texts):
            starts, ends, first = find_words(LOWER[data], offsets, WORD_BYTES)
            words = RangeHash(LOWER[data] + U64(1))(starts, ends)
            for i in range(len(offsets) - 1):
                if first[i] < first[i + 1]:
                    # Items may share an id: each text is a sequence of its own.
                    hashed[f"{len(hashed)} {rows[row + i][0]}"] = words[first[i]:first[i + 1]]
        if not hashed:
            return None
        known = np.unique(np.concatenate(list(hashed.values())))
        shortest = min(window, min(map(len, hashed.values())))
        run = min(4, shortest)
        automaton = SuffixAutomaton.of({k: np.searchsorted(known, v).tolist() for k, v in hashed.items()}, window)
        gate = np.unique(np.concatenate([RangeHash(v).windows(run) for v in hashed.values()]))
        return cls(automaton, run, shortest, gate, known)

    def hits(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
        """(text, spans of words, items) of each text that holds a window of an item."""
        runs = RangeHash(words).windows(self.run)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        place = np.minimum(np.searchsorted(self.gate, runs), len(self.gate) - 1)
        inside = (self.gate[place] == runs) & (text[:len(runs)] == text[self.run - 1:])
        at = np.flatnonzero(inside)
        if not len(at):
            return
        new = np.append(True, (np.diff(at) > 1) | (np.diff(text[at]) > 0))
        begin, end = at[new], at[np.append(new[1:], True)] + self.run
        long = end - begin >= self.shortest
        last, spans, items = -1, [], set()
        for low, high in zip(begin[long].tolist(), end[long].tolist()):
            for stop, length, found in self.automaton.matches(np.searchsorted(self.words, words[low:high]).tolist()):
                owner = int(text[low])
                if owner != last:
                    if spans:
                        yield last, spans, sorted(items)
                    last, spans, items = owner, [], set()
                start = low + stop - length - int(first[owner])
                stop = low + stop - int(first[owner])
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append((start, stop))
                items |= found
        if spans:
            yield last, spans, sorted(items)


def find_hits(guard) -> Callable:
    """Task: the documents that hold windows of items."""

    @releasing
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans, items = [], [], []
            for row, data, offsets in text_slices(batch.column("text")):
                low = LOWER[data]
                starts, ends, first = find_words(low, offsets, WORD_BYTES)
                for text, found, names in guard.value.hits(RangeHash(low + U64(1))(starts, ends), first):
                    rows.append(row + text)
                    spans.append([{"start": a, "count": b - a} for a, b in found])
                    items.append(sorted({n.split(" ", 1)[1] for n in names}))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(rows, pa.int64())) for k in KEY),
                 pa.array(spans, pa.list_(SPAN)), pa.array(items, pa.list_(pa.string()))],
                names=[*KEY, "spans", "items"])

    return scan


def without_spans() -> Callable:
    """Column function: (text, spans of words) to word counts and the text without these words."""

    @F.arrow_udf(CLEANED)
    @releasing
    def cut(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in parts:
            out = []
            bounds, inner = spans.offsets.to_numpy(), spans.values
            span_start, span_count = (inner.field(i).to_numpy().astype(np.int64) for i in range(2))
            for row, data, offsets in text_slices(texts):
                starts, ends, first = find_words(LOWER[data], offsets, WORD_BYTES)
                docs = len(offsets) - 1
                here = slice(bounds[row], bounds[row + docs])
                begin = span_start[here] + np.repeat(first[:-1], np.diff(bounds[row:row + docs + 1]))
                words = np.zeros(len(starts) + 1, np.int64)
                np.add.at(words, begin, 1)
                np.add.at(words, begin + span_count[here], -1)
                hit = np.concatenate([[0], np.cumsum(np.cumsum(words[:-1]) > 0)])[first]
                gone = np.zeros(len(data) + 1, np.int64)
                np.add.at(gone, starts[begin], 1)
                np.add.at(gone, ends[begin + span_count[here] - 1], -1)
                keep = np.cumsum(gone[:-1]) == 0
                size = np.concatenate([[0], np.cumsum(keep)])[offsets]
                text = pa.LargeStringArray.from_buffers(docs, pa.py_buffer(size), pa.py_buffer(data[keep]))
                out.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(first).astype(np.int64)), pa.array(np.diff(hit)), text.cast(pa.string())],
                    names=["n_words", "n_hit", "text"]))
            yield pa.concat_arrays(out) if out else pa.array(
                [], pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("text", pa.string())]))

    return cut


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                              item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                              max_coverage: float = 0.5, bytes_per_automaton: int = 1 << 20) -> DataFrame:
    """Cut every passage of ``window`` or more words that also stands in a benchmark item.

    Words are runs of letters, digits and all characters beyond ASCII, with A-Z in lower
    case.  An item of fewer words than ``window`` counts as a whole.  A suffix automaton of
    the items reads each document and tracks the longest match that ends at each word.

    The automaton is broadcast.  Items of more than ``bytes_per_automaton`` text bytes are
    dealt over several automata, and the documents are read once for each.

    Returns one row for each input row: ``row`` (all input columns as a struct), ``cleaned``
    (``n_words``, ``n_hit`` and ``text``), ``items`` (ids of the items found, as sorted
    strings) and ``contaminated``: whether over ``max_coverage`` of the words were hit, so
    that the document should go as a whole.  A NULL text has no words and becomes empty;
    items without a word or an id are passed over.
    """
    texts = keyed_texts(docs, id_col, text_col, F.struct("*").alias("row"))
    items = items.select(F.col(quoted(item_id_col)).cast("string").alias("item"),
                         F.col(quoted(item_text_col)).cast("string").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = int(size) // bytes_per_automaton + 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        guard = Guard.of([tuple(r) for r in part.collect()], window)
        if guard:
            shared = docs.sparkSession.sparkContext.broadcast(guard)
            found.append(stored(texts.select(*KEY, "text").mapInArrow(find_hits(shared), HITS)))
    if found:
        hits = (reduce(DataFrame.unionByName, found).groupBy(*KEY)
                .agg(F.flatten(F.collect_set("spans")).alias("spans"),
                     F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
        texts = texts.join(hits, KEY, "left")
    else:
        texts = texts.selectExpr("*", "cast(null as array<struct<start: int, count: int>>) spans",
                                 "cast(null as array<string>) items")
    spans = F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, count: int>>)"))
    cleaned = texts.select("row", without_spans()("text", spans).alias("cleaned"),
                           F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))
    return cleaned.withColumn("contaminated", F.col("cleaned.n_hit") > max_coverage * F.col("cleaned.n_words"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    cleaned = remove_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return cleaned.select(
        "row.doc_id", "cleaned.n_words", "cleaned.n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("cleaned.n_hit") > 0).alias("contaminated"))
