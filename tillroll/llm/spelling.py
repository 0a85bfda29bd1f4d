"""Group spelling variants: words one edit apart, and the form that each most likely stands for.

The vocabulary is scanned as sorted lists.  Neighbours in such a list share a prefix, so the rows
of the edit matrix for that prefix are worked out once for all of them, and only the three cells
around the diagonal, as one edit allows no more.  A range of words whose shared prefix is more
than one edit away from the word in question is skipped as a whole.

Two words one edit apart have their first or their last half in common.  Each half names a list
of its own, once for words as they are and once for reversed ones, so the lists are short and no
task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import quoted, stored
from tillroll.llm.textscan import releasing

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LISTED_AT_ONCE = 50_000
ASKED_AT_ONCE = 2_000
NEAR = "word string, n bigint, n_near bigint, form string, form_n bigint"


def letter_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every word of letters in every text: ``id`` and ``word``, with A-Z in lower case.

    Letters are A-Z and the accented ones of Western Europe.  A NULL text has none.
    """
    text = F.translate(F.col(quoted(text_col)).cast("string"), UPPER, LOWER)
    return docs.select(F.col(quoted(id_col)).alias("id"),
                       F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def letters_of(words: pa.Array, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word in a row of its own, with zeros after them, and the lengths."""
    size = pc.utf8_length(words).to_numpy().astype(np.int64)
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(size) - size, size)
    letters = np.zeros((len(size), int(size.max()) + 3), np.uint32)
    letters[row, size[row] - 1 - place if backwards else place] = codes
    return letters, size


def one_edit_apart(letters: np.ndarray, size: np.ndarray, shared: int, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one edit apart, of which the first is among ``asked``.

    ``letters`` is sorted.  Only words that share their first ``shared`` letters are compared.
    """
    same = letters[1:] == letters[:-1]
    prefix = np.concatenate([[-1], np.where(same.all(axis=1), letters.shape[1], same.argmin(axis=1))])
    begin = np.flatnonzero(prefix < shared)
    part = np.cumsum(prefix < shared) - 1
    # Ranges of words with a common prefix, each with the word in question and its row of the matrix.
    word, low, high = asked, begin[part[asked]], np.append(begin[1:], len(size))[part[asked]]
    before, level, after = (np.full(len(word), d, np.int8) for d in (1, 0, 1))
    pairs = [(word[:0], word[:0])]
    depth = shared
    while len(word):
        # Cut each range where the next letter changes.
        cuts = np.append(np.flatnonzero(prefix == depth), len(size))
        first = np.searchsorted(cuts, low, side="right")
        count = np.searchsorted(cuts, high, side="left") - first + 1
        source = np.repeat(np.arange(len(word)), count)
        step = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)
        cut = first[source] + step
        low = np.where(step == 0, low[source], cuts[cut - 1])
        high = np.where(step == count[source] - 1, high[source], cuts[np.minimum(cut, len(cuts) - 1)])
        word, before, level, after = (x[source] for x in (word, before, level, after))
        letter = letters[low, depth]

        done = letter == 0
        longer = size[word] - depth
        edits = np.select([longer == -1, longer == 0, longer == 1], [before, level, after], 2)
        found = done & (edits == 1)
        pairs.append((word[found], low[found]))

        old = letters[word, depth - 1] if depth else np.zeros(len(word), np.uint32)
        next_before = np.minimum(level + 1, before + (old != letter))
        next_level = np.minimum(np.minimum(after, next_before) + 1, level + (letters[word, depth] != letter))
        next_after = np.minimum(next_level + 1, after + (letters[word, np.minimum(depth + 1, letters.shape[1] - 1)] != letter))
        go_on = ~done & (np.minimum(np.minimum(next_before, next_level), next_after) <= 1)
        word, low, high = word[go_on], low[go_on], high[go_on]
        before, level, after = (np.minimum(x[go_on], 2).astype(np.int8) for x in (next_before, next_level, next_after))
        depth += 1
    return tuple(np.concatenate(side) for side in zip(*pairs))


def scan_list(words: pa.Array, shorter: int, backwards: bool, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words one edit apart whose shorter one has ``shorter`` letters.

    Forwards, words must share their first half; backwards, the last half and not the first.
    """
    letters, size = letters_of(words, backwards)
    half = shorter // 2
    order = np.lexsort(letters.T[::-1])
    letters, size = letters[order], size[order]
    rows = np.flatnonzero(asked[order])
    pairs = [one_edit_apart(letters, size, shorter - half if backwards else half, rows[i:i + ASKED_AT_ONCE])
             for i in range(0, len(rows), ASKED_AT_ONCE)]
    a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*pairs) if pairs else ((), ())))
    keep = np.minimum(size[a], size[b]) == shorter
    a, b = a[keep], b[keep]
    if backwards and len(a):
        place = np.arange(1, half + 1)
        first = lambda row: letters[row[:, None], size[row][:, None] - place]
        differ = (first(a) != first(b)).any(axis=1)
        a, b = a[differ], b[differ]
    return order[a], order[b]


@releasing
def nearest_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: number of near words and the most frequent one, for the asked words of some lists."""
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    if not len(table):
        return
    words, n = table["word"].combine_chunks(), table["n"].to_numpy()
    asked = table["asked"].to_numpy(zero_copy_only=False)
    alphabetic = np.empty(len(words), np.int64)
    alphabetic[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    kinds = np.stack([table[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shorter", "backwards", "part")])
    one, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for kind in np.unique(kinds, axis=1).T:
        rows = np.flatnonzero((kinds == kind[:, None]).all(axis=0))
        a, b = scan_list(words.take(pa.array(rows)), int(kind[0]), bool(kind[1]), asked[rows])
        one.append(rows[a])
        other.append(rows[b])
    one, other = np.concatenate(one), np.concatenate(other)
    best = np.lexsort([alphabetic[other], -n[other], one])
    head = best[np.flatnonzero(np.diff(one[best], prepend=-1))]
    form = np.full(len(words), -1)
    form[one[head]] = other[head]
    rows = np.flatnonzero(asked)
    form = pa.array(form[rows], mask=form[rows] < 0)
    yield pa.RecordBatch.from_arrays(
        [words.take(pa.array(rows)), pa.array(n[rows]), pa.array(np.bincount(one, minlength=len(words))[rows]),
         words.take(form), pa.array(n).take(form)], names=["word", "n", "n_near", "form", "form_n"])


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at each word.

    Every round doubles the length of the steps.  Chains are short, as counts at least double
    from one form to the next.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.drop("next").join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def spelling_variants(words: DataFrame, *, word_col: str = "word", shortest: int = 5, fewest: int = 3,
                      times: int = 2) -> DataFrame:
    """Each frequent word with its near words and the spelling that it probably stands for.

    ``words`` has a row for each occurrence.  Words of at least ``shortest`` letters and ``fewest``
    occurrences are compared.  Two are near if one inserted, deleted or replaced letter makes
    them equal.  The ``form`` of a word is its most frequent near word (the first in alphabetic order of
    equal ones), if that is at least ``times`` as frequent; ``root`` is the end of the chain of
    forms, or the word itself.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  NULL and empty words are
    left out, and other columns are not used.
    """
    word = F.col(quoted(word_col))
    counted = stored(words.select(word.alias("word")).where(F.length("word") >= shortest)
                     .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest))
    # Near words have lengths that differ by one at most, so each word is listed with either neighbour.
    kinds = F.explode(F.array(*[F.struct((F.length("word") - less).alias("shorter"), F.lit(back).alias("backwards"))
                                for less in (0, 1) for back in (False, True)]))
    listed = counted.select("word", "n", kinds.alias("kind")).select("word", "n", "kind.*").where(F.col("shorter") >= shortest)
    half = F.floor(F.col("shorter") / 2).cast("int")
    listed = listed.withColumn("half", F.when(
        F.col("backwards"), F.substring(F.col("word"), F.length("word") - F.col("shorter") + half + 1, F.col("shorter") - half))
        .otherwise(F.substring(F.col("word"), F.lit(1), half)))
    # A long list goes to several tasks, each of which asks for some of its words.
    keys = ["shorter", "backwards", "half"]
    long = (listed.groupBy(*keys).count().where(F.col("count") > LISTED_AT_ONCE)
            .select(*keys, F.ceil(F.col("count") / LISTED_AT_ONCE).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    listed = (listed.join(long, keys, "left")
              .select("word", "n", *keys, parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
              .withColumn("asked", F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part")))
    buckets = 4 * counted.count() // LISTED_AT_ONCE + 1
    near = (listed.withColumn("bucket", F.pmod(F.xxhash64(*keys, "part"), F.lit(buckets)))
            .select("bucket", "word", "n", "shorter", "backwards", "part", "asked")
            .groupBy("bucket").applyInArrow(nearest_words, NEAR))
    best = F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form"))
    near = near.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best"))
    is_form = -F.col("best.rank") >= times * F.col("n")
    near = stored(near.select("word", "n", "n_near", F.when(is_form, F.col("best.form")).alias("form"),
                              F.when(is_form, -F.col("best.rank")).alias("form_n")))
    return (near.join(last_forms(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
