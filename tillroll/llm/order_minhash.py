"""Document fingerprints that react to edits and to order: Order MinHash in plain columns."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import KEY, bucket_count, keyed_texts, read_table

SLOTS = 64
PLACE_BITS = 28
PLACE = (1 << PLACE_BITS) - 1


def _value(entry: Column) -> Column:
    return F.shiftright(entry, PLACE_BITS)


def _packed(value: Column, place: Column) -> Column:
    """Upper bits of a hash with a place in the text below them."""
    return value.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.bitwiseAND(F.lit(PLACE)))


def _computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row.

    As a plain projection the optimizer may copy the expression into each use, which inside a
    lambda means once for each element.  It never looks through a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _heads(entries: str, group) -> Column:
    """Indices in a sorted array where a new group begins."""
    array = F.col(entries)
    return F.filter(F.sequence(F.lit(0), F.size(array) - 1),
                    lambda i: (i == 0) | (group(F.get(array, i)) != group(F.get(array, i - 1))))


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the Order MinHash signature of a text as an array of ``SLOTS`` small integers.

    1. Every run of three words is hashed, and equal runs are numbered by occurrence.
    2. Each slot has an order of its own over all numbered runs: that of one hash, begun at
       another point of the circle of hash values.  It selects the two minimal runs.
    3. The two are put back in text order and hashed together.

    Two texts agree in a slot if they share the selected runs in the same order, so edits and
    moved passages lower the share of equal slots.  The last runs of a text are shorter.
    """
    spare = [f"{name}_{step}" for step in ("words", "runs", "heads", "order", "bins")]
    words, runs, heads, order, bins = spare
    df = _computed(df, words, F.split(text_col, r"\s+"))
    df = _computed(df, runs, F.sort_array(F.transform(
        F.col(words), lambda word, i: _packed(
            F.xxhash64(word, F.get(F.col(words), i + 1), F.get(F.col(words), i + 2)), i.cast("long")))))
    df = _computed(df, heads, _heads(runs, _value))
    df = _computed(df, order, F.sort_array(F.flatten(F.transform(
        F.col(heads), lambda head, i: F.transform(
            F.slice(F.col(runs), head + 1, F.coalesce(F.get(F.col(heads), i + 1), F.size(runs)) - head),
            lambda run, occurrence: _packed(F.xxhash64(_value(run), occurrence), run))))))
    bits = 64 - int(math.log2(SLOTS))
    df = _computed(df, bins, _heads(order, lambda entry: F.shiftright(entry, bits)))

    def pair(first: Column) -> Column:
        a = F.get(F.col(order), first)
        b = F.get(F.col(order), F.pmod(first + 1, F.size(order)))
        forward = a.bitwiseAND(F.lit(PLACE)) <= b.bitwiseAND(F.lit(PLACE))
        hashed = F.when(forward, F.xxhash64(_value(a), _value(b))).otherwise(F.xxhash64(_value(b), _value(a)))
        return hashed.bitwiseAND(F.lit(0xFFFF)).cast("int")

    def slot(head: Column) -> Column:
        return F.shiftright(F.get(F.col(order), head), bits).cast("int")

    # A head serves its own slot and the empty ones before it; the first also those after the last.
    served = F.flatten(F.transform(F.col(bins), lambda head, i: F.array_repeat(
        pair(head), slot(head) - F.when(i == 0, F.lit(-SLOTS // 2 - 1)).otherwise(slot(F.get(F.col(bins), i - 1))))))
    rest = F.array_repeat(pair(F.lit(0)), SLOTS // 2 - 1 - slot(F.element_at(F.col(bins), -1)))
    return _computed(df, name, F.concat(served, rest)).drop(*spare)


def likeness(a: str, b: str) -> Column:
    """Share of slots in which two signatures agree."""
    same = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.get(F.col(a), i) == F.get(F.col(b), i))
    return F.size(same) / F.lit(float(SLOTS))


def as_text(signature: str) -> Column:
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def in_ranges(df: DataFrame, column: str, ranges: int) -> Column:
    """Number of the value range a row falls in; the ranges hold about equally many rows.

    Bounds are looked up in two steps of about the square root of ``ranges`` each.
    """
    shares = [(i + 1) / ranges for i in range(ranges - 1)]
    bounds = sorted(set(df.agg(F.percentile_approx(column, shares, 10 * ranges)).first()[0] or [])) if shares else []
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds)) + 1
    rows = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    below = lambda values: F.size(F.filter(values, lambda bound: bound < F.col(column)))
    row = below(F.array(*(F.lit(r[0]) for r in rows)))
    table = F.array(*(F.array(*map(F.lit, r)) for r in rows))
    return F.when(row == 0, 0).otherwise((row - 1) * step + below(F.element_at(table, F.greatest(row, F.lit(1)))))


def dealt_by_range(df: DataFrame, ranges: int) -> DataFrame:
    """Deal rows by ranges of ``doc``, for ``with_next``.

    The first row of each range, in descending order, also visits the range before, whose last
    row it follows; the very first one visits the last range.
    """
    df = df.withColumn("home", in_ranges(df, "doc", ranges))
    tops = [tuple(r) for r in df.groupBy("home").agg(F.max(F.struct(*KEY)).alias("top"))
            .select("home", "top.*").orderBy(F.desc("home")).collect()]  # one row for each range
    visits = [(doc, twin, tops[i - 1][0]) for i, (_, doc, twin) in enumerate(tops)]
    visits = df.sparkSession.createDataFrame(visits, "doc long, twin long, visited int")
    places = F.array_compact(F.array(
        F.struct(F.col("home").alias("range"), F.lit(False).alias("guest")),
        F.when(F.col("visited").isNotNull(), F.struct(F.col("visited").alias("range"), F.lit(True).alias("guest")))))
    return (df.join(F.broadcast(visits), KEY, "left").select("*", F.explode(places).alias("at"))
            .drop("home", "visited"))


def with_next(dealt: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the following row in descending order of ``doc``.

    The last row is followed by the first.
    """
    order = Window.partitionBy("at.range").orderBy("at.guest", F.desc("doc"), F.desc("twin"))
    following = dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return following.where("not at.guest").drop("at")


def edit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each document before and after its second half is replaced.

    The new half comes from the start of the next document in descending order of id.  The
    report tells how alike the fingerprints of the document, its edited text and the next
    document are.
    """
    docs = read_table(spark, folder, "documents")
    texts = dealt_by_range(keyed_texts(docs), bucket_count(docs, "text", 8 << 20))
    texts = with_next(with_fingerprint(texts, "text", "signature"), ["text", "signature"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    texts = texts.select("id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"),
                         "signature", "next_signature")
    texts = with_fingerprint(texts, "edited", "edited_signature")
    return texts.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text("signature").alias("fingerprint"), as_text("edited_signature").alias("edited_fingerprint"),
        likeness("signature", "edited_signature").alias("near_edited"),
        likeness("signature", "next_signature").alias("near_next"))
