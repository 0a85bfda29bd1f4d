"""Typed records from landed CSV exports stored one text line per row.

``landing_lines`` holds each physical line of a landed file (``file_name``,
``line_no``, ``line``).  A CSV record may span several lines when a quoted field holds
a line break, so records are rebuilt before they are parsed:

1. Only a line with an odd number of ``"`` characters opens or closes a quoted field that
   holds a line break (doubled quotes inside a field count twice and cancel out).  In each
   file the first such line opens, the second closes, and so on.  Each pair is the first and
   last line of one record.
2. Lines outside these pairs are records by themselves; blank ones (after removing U+FEFF
   and white space) are skipped.
3. Lines of a pair are grouped and joined with line feeds.

Pairing moves file names and line numbers only.  The text of a single-line record stays in
its task as long as the table of pairs is small enough to be broadcast.  Pairs are found in
chunks of lines (``operators.running``) and looked up by blocks of lines, so a file holding a
third of all lines is spread over many tasks.

Line 1 of each file is its header; it binds fields to the 50 export columns by name.  A
record whose field count differs from its header's is rejected and kept for quarantine.
Fields are split by Spark's CSV parser (``from_csv``) and typed with built-in casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.operators.joins import join_sized, measure
from tillroll.operators.running import DEFAULT_CHUNK, chunk_of, chunked_running
from tillroll.schema import DATE_COLUMNS, EXPORT_COLUMNS, EXPORT_FIELDS
from tillroll.session import ensure_checkpoint_dir

BOM = "\ufeff"
BLANK_PATTERN = r"^[\s\x{FEFF}]*$"
# A field that starts with a quote runs to the closing quote (doubled quotes stay
# inside) or, if never closed, to the end of the record.  Written as an unrolled loop
# with possessive quantifiers so that long fields need no backtracking stack.
QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+("|$)'
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Lines for which the multi-line records are looked up together.
LOOKUP_BLOCK = 256

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _field_schema(n: int) -> str:
    return ", ".join(f"f{i} STRING" for i in range(n))


def multi_line_records(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``file_name``, ``first`` and ``last`` line number of every record that spans several lines.

    A field that is never closed makes its record run to the end of the file.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    turning = lines.where(quotes % 2 == 1).select(
        "file_name", "line_no", chunk_of("line_no", chunk).alias("__chunk"), F.lit(1).alias("__one"))
    numbered = chunked_running(turning, ["file_name"], "line_no", "__one", "__before",
                               agg="sum", inclusive=False, chunk=chunk)
    pairs = numbered.groupBy("file_name", F.floor(F.col("__before") / 2).alias("__pair")).agg(
        F.min("line_no").alias("first"), F.max("line_no").alias("last"), F.count(F.lit(1)).alias("__ends"))
    file_ends = lines.groupBy("file_name").agg(F.max("line_no").alias("__end"))
    unclosed = pairs.where("__ends = 1").join(file_ends, "file_name").select(
        "file_name", "first", F.col("__end").alias("last"))
    return pairs.where("__ends = 2").select("file_name", "first", "last").unionByName(unclosed)


def csv_records(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Rebuild CSV records from text lines.

    Returns (file_name, line_no of the record's first line, n_lines, text), with the
    header record (line 1) included and the lines of a record joined by line feeds.
    """
    block = min(chunk, LOOKUP_BLOCK)
    pairs = multi_line_records(lines, chunk)
    blocks = pairs.withColumn("__block", F.explode(F.sequence(
        F.floor((F.col("first") - 1) / block), F.floor((F.col("last") - 1) / block)))).groupBy(
        "file_name", "__block").agg(F.collect_list(F.struct("first", "last")).alias("__pairs"))
    ensure_checkpoint_dir(lines.sparkSession)
    found = join_sized(
        lines.select("file_name", "line_no", "line", chunk_of("line_no", block).alias("__block")),
        measure(blocks.checkpoint()), ["file_name", "__block"], null_safe=False, how="left")
    own = F.filter("__pairs", lambda pair: F.col("line_no").between(pair["first"], pair["last"]))
    owned = found.select("file_name", "line_no", "line", F.get(own, F.lit(0))["first"].alias("__record"))
    whole = owned.where(F.col("__record").isNull() & ~F.col("line").rlike(BLANK_PATTERN)).select(
        "file_name", "line_no", F.lit(1).alias("n_lines"), F.col("line").alias("text"))
    spanning = owned.where(F.col("__record").isNotNull()).groupBy(
        "file_name", F.col("__record").alias("line_no")).agg(
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                 lambda x: x["line"]), "\n").alias("text"))
    return whole.unionByName(spanning)


def field_count(text: Column) -> Column:
    """Number of CSV fields: commas outside quoted fields, plus one."""
    stripped = F.regexp_replace(text, QUOTED_FIELD, "$1")
    return (F.length(stripped) - F.length(F.replace(stripped, F.lit(","), F.lit(""))) + 1
            ).cast("int")


def headers(lines: DataFrame) -> DataFrame:
    """Per file: header field names (leading U+FEFF dropped), their count, and positions.

    ``positions`` holds, for each of the 50 export columns in schema order, the
    1-based place of its field in the file's records, 0 when the header lacks it.

    The header is line 1 of a file, unless that line is blank.  Header names are
    never quoted, so the line is the whole header record, and only line 1 of each
    file is read.  Evaluating ``names`` fails the job when a header names a column
    outside the 50 export columns.
    """
    head = lines.where((F.col("line_no") == 1) & ~F.col("line").rlike(BLANK_PATTERN)).select(
        "file_name", F.regexp_replace("line", "^" + BOM, "").alias("__header"))
    names = F.split(F.col("__header"), ",")
    known = F.array(*[F.lit(c) for c in EXPORT_COLUMNS])
    unknown = F.filter(names, lambda n: ~F.array_contains(known, n))
    checked = F.when(F.size(unknown) > 0, F.raise_error(F.concat(
        F.lit("unknown header field(s) "), F.array_join(unknown, ", "),
        F.lit(" in landed file "), F.col("file_name")))).otherwise(names)
    positions = F.array(*[F.array_position(F.col("names"), F.lit(c)) for c in EXPORT_COLUMNS])
    return head.select("file_name", checked.alias("names"),
                       F.size(names).cast("int").alias("header_fields")).withColumn(
        "positions", positions.cast("array<int>"))


def classified_records(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Data records with their file's header and an ``accepted`` flag.

    Columns: file_name, line_no, n_lines, text, field_count, names, header_fields,
    positions, accepted.  The header table has one row per file; it is measured and broadcast
    when it fits, so the records are not shuffled by file name, where one large file
    would land in one task.
    """
    records = csv_records(lines, chunk)
    data = records.where(F.col("line_no") > 1).withColumn("field_count",
                                                         field_count(F.col("text")))
    joined = join_sized(data, measure(headers(lines)), ["file_name"], null_safe=False,
                        how="left")
    return joined.withColumn(
        "accepted", F.coalesce(F.col("field_count") == F.col("header_fields"), F.lit(False)))


def _convert(kind: str, raw: Column) -> Column:
    """Typed value of one field's text; NULL when the text is not a valid value."""
    if kind == "date":
        return parse_mdy(raw)
    if kind == "int":
        return F.when(raw.rlike(INT_PATTERN), raw.try_cast("int"))
    if kind.startswith("decimal"):
        return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast(kind))
    return raw


def _kinds() -> dict[str, list[int]]:
    """Export column indexes (0-based) grouped by how their text is typed."""
    kinds: dict[str, list[int]] = {}
    for i, (name, dtype) in enumerate(EXPORT_FIELDS):
        kinds.setdefault("date" if name in DATE_COLUMNS else dtype.simpleString(), []).append(i)
    return kinds


def _fields_by_header(classified: DataFrame) -> DataFrame:
    """Accepted records as (file_name, positions, __fields): the parsed fields in file order."""
    n = len(EXPORT_COLUMNS)
    parsed = classified.where("accepted").select(
        "file_name", "positions",
        F.from_csv(F.col("text"), _field_schema(n), CSV_OPTIONS).alias("__f"))
    fields = F.array(*[F.col("__f")[f"f{i}"] for i in range(n)])
    return parsed.select("file_name", "positions", fields.alias("__fields"))


def _field_of(index: Column) -> Column:
    """Text of export column ``index`` (1-based) in a record, by its file's header."""
    pos = F.element_at(F.col("positions"), index)
    return F.when(pos > 0, F.element_at(F.col("__fields"), pos))


def _converter(kind: str):
    return lambda index: _convert(kind, _field_of(index))


def bind_fields(classified: DataFrame) -> DataFrame:
    """Typed 50-column records (plus source_file) from accepted classified records.

    Columns of one type are looked up and converted together by one array transform
    per type, so the generated code per record stays small enough for the JIT to
    compile, however many columns the schema has.
    """
    kinds = _kinds()
    groups = []
    for j, (kind, idxs) in enumerate(kinds.items()):
        wanted = F.array(*[F.lit(i + 1) for i in idxs])
        groups.append(F.transform(wanted, _converter(kind)).alias(f"__kind{j}"))
    typed = _fields_by_header(classified).select("file_name", *groups)
    out: dict[int, Column] = {}
    for j, (_, idxs) in enumerate(kinds.items()):
        for k, i in enumerate(idxs):
            out[i] = F.col(f"__kind{j}")[k].alias(EXPORT_COLUMNS[i])
    return typed.select(*[out[i] for i in range(len(EXPORT_COLUMNS))],
                        F.col("file_name").alias("source_file"))


def csv_scan_typed(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every accepted landed record typed against the fixed export schema."""
    return bind_fields(classified_records(lines, chunk))


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected records: file, first line, fields found and the raw text."""
    return classified.where(~F.col("accepted")).select(
        "file_name", F.col("line_no").cast("bigint"), "field_count",
        F.col("text").alias("raw_text"))


def file_counts(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted and rejected records per file of ``lines`` (0 when a file has none)."""
    counts = classified.groupBy("file_name").agg(
        F.count(F.when(F.col("accepted"), 1)).cast("bigint").alias("loaded_rows"),
        F.count(F.when(~F.col("accepted"), 1)).cast("bigint").alias("rejected_rows"))
    files = lines.select("file_name").distinct()
    return files.join(counts, "file_name", "left").select(
        "file_name", F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"))


def manifest_check(manifest: DataFrame, lines: DataFrame,
                   chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Landed files against their manifest: missing, unlisted and miscounted files."""
    counts = file_counts(classified_records(lines, chunk), lines)
    listed = manifest.select("file_name", "declared_rows")
    both = listed.join(counts.withColumn("__has_lines", F.lit(True)), "file_name", "full")
    loaded = F.coalesce("loaded_rows", F.lit(0)).cast("bigint")
    rejected = F.coalesce("rejected_rows", F.lit(0)).cast("bigint")
    has_lines = F.coalesce(F.col("__has_lines"), F.lit(False))
    listed_flag = F.col("declared_rows").isNotNull()
    status = (F.when(listed_flag & ~has_lines, F.lit("missing"))
              .when(~listed_flag, F.lit("unlisted"))
              .when((loaded + rejected) != F.col("declared_rows"), F.lit("count_mismatch"))
              .otherwise(F.lit("ok")))
    return both.select("file_name", F.col("declared_rows").cast("int"),
                       loaded.alias("loaded_rows"), rejected.alias("rejected_rows"),
                       status.alias("status"))


# ---------------------------------------------------------------- inferred types
def infer_and_cast(records: DataFrame, columns: list[str]) -> DataFrame:
    """Guess each text column's type from all its values and cast it.

    One aggregation counts, per column, the non-NULL values that are not integers,
    not within the int or bigint range, and not decimal numbers; a column becomes ``int``,
    ``bigint`` or ``double`` when every value fits, otherwise it stays text.  So do whole
    numbers beyond bigint, which no double could hold exactly.
    """
    checks = []
    for c in columns:
        v = F.col(c)
        checks += [
            F.count(F.when(v.isNotNull() & ~v.rlike(INT_PATTERN), 1)).alias(f"{c}__not_int"),
            F.count(F.when(v.rlike(INT_PATTERN) & v.try_cast("int").isNull(), 1))
            .alias(f"{c}__wide"),
            F.count(F.when(v.rlike(INT_PATTERN) & v.try_cast("bigint").isNull(), 1))
            .alias(f"{c}__huge"),
            F.count(F.when(v.isNotNull() & ~v.rlike(DECIMAL_PATTERN), 1))
            .alias(f"{c}__not_num"),
            F.count(v).alias(f"{c}__n"),
        ]
    stats = records.agg(*checks).collect()[0].asDict()
    out = []
    for c in columns:
        if stats[f"{c}__n"] == 0 or stats[f"{c}__huge"]:
            out.append(F.col(c))
        elif stats[f"{c}__not_int"] == 0:
            out.append(F.col(c).try_cast("bigint" if stats[f"{c}__wide"] else "int").alias(c))
        elif stats[f"{c}__not_num"] == 0:
            out.append(F.col(c).try_cast("double").alias(c))
        else:
            out.append(F.col(c))
    return records.select(*out)


def csv_scan_inferred(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Accepted landed records bound by header name, with column types guessed from the data."""
    n = len(EXPORT_COLUMNS)
    wanted = F.array(*[F.lit(i + 1) for i in range(n)])
    ordered = _fields_by_header(classified_records(lines, chunk)).select(
        F.transform(wanted, _field_of).alias("__ordered"))
    texts = ordered.select(*[F.col("__ordered")[i].alias(c) for i, c in enumerate(EXPORT_COLUMNS)])
    return infer_and_cast(texts, EXPORT_COLUMNS)
