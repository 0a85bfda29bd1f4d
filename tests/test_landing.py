"""Landed CSV lines: record assembly, header binding, quarantine and manifest checks.

The expected records come from a sequential reader (``csv_reference``) that walks each
file's lines in order, sharing no logic with the distributed assembly.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter, defaultdict

import pytest

from csv_reference import records_of_file, split_fields
from tillroll import catalog
from tillroll.schema import EXPORT_COLUMNS
from tillroll.sources import landing

TEXT_COLUMNS = ("customer_email", "product_description", "store_name", "supplier_city")


def _expected(lines_rows):
    by_file = defaultdict(list)
    for r in lines_rows:
        by_file[r["file_name"]].append((r["line_no"], r["line"]))
    accepted, rejected = [], []
    for name, lines in by_file.items():
        recs = records_of_file(lines)
        if not recs or recs[0][0] != 1:
            continue
        header = [h for h in split_fields(recs[0][1].lstrip("﻿"))]
        for start, text in recs[1:]:
            fields = split_fields(text)
            if len(fields) == len(header):
                row = dict(zip(header, fields))
                accepted.append((name,) + tuple(row.get(c) for c in TEXT_COLUMNS))
            else:
                rejected.append((name, start, len(fields)))
    return accepted, rejected


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_typed_scan_and_quarantine_match_sequential_reader(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = catalog.landing_lines(spark, folder)
    accepted, rejected = _expected(lines.collect())
    typed = catalog.csv_scan_typed(spark, folder)
    got = [(r["source_file"],) + tuple(r[c] for c in TEXT_COLUMNS)
           for r in typed.select("source_file", *TEXT_COLUMNS).collect()]
    assert Counter(got) == Counter(accepted)
    bad = catalog.ingest_quarantine(spark, folder)
    assert Counter((r["file_name"], r["line_no"], r["field_count"]) for r in bad.collect()) \
        == Counter(rejected)


def test_small_chunks_give_the_same_records(spark, odd):
    lines = catalog.landing_lines(spark, odd)
    a = Counter(tuple(r) for r in landing.csv_records(lines, chunk=3).collect())
    b = Counter(tuple(r) for r in landing.csv_records(lines).collect())
    assert a == b


def test_unclosed_field_runs_to_the_end_of_its_file(spark):
    # made-up lines for the test
    lines = _lines_df(spark, {"a": ["h", 'x,"1', "", 'y",z', "w", 'v,"2', "u", "\ufeff"], "b": ['"', '"", "', " ", "t"]})
    for chunk in (1, 2, 100):
        got = landing.csv_records(lines, chunk).orderBy("file_name", "line_no").collect()
        assert [tuple(r) for r in got] == [
            ("a", 1, 1, "h"), ("a", 2, 3, 'x,"1\n\ny",z'), ("a", 5, 1, "w"), ("a", 6, 3, 'v,"2\nu\n\ufeff'),
            ("b", 1, 2, '"\n"", "'), ("b", 4, 1, "t")]


def test_lines_are_looked_up_where_they_are(spark, sf001, capsys):
    landing.csv_records(catalog.landing_lines(spark, sf001)).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _lines_df(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _record(values: dict[str, str], order: list[str]) -> str:
    return ",".join(values.get(c, "") for c in order)


def test_quoted_newlines_bom_reordered_header_and_junk(spark):
    # made-up export lines for the test
    order = list(EXPORT_COLUMNS)
    reordered = list(reversed(order))
    base = {"id": "1", "customer_email": "a@example.test", "product_price": "12.50",
            "sale_date": "5/14/2021", "sale_quantity": "3", "store_name": "Paws"}
    multi = dict(base, id="2", product_description='"line one\nsays ""hi"", then, more"',
                 sale_quantity="n/a")
    short = "3,only,three"
    files = {
        "a.csv": ["﻿" + ",".join(order), _record(base, order),
                  *_record(multi, order).split("\n"), "#### export interrupted ####", "",
                  short],
        "b.csv": [",".join(reordered), _record(dict(base, id="7"), reordered), ";;;;", "﻿"],
    }
    lines = _lines_df(spark, files)
    typed = {(r["source_file"], r["id"]): r for r in landing.csv_scan_typed(lines).collect()}
    assert set(typed) == {("a.csv", 1), ("a.csv", 2), ("b.csv", 7)}
    two = typed[("a.csv", 2)]
    assert two["product_description"] == 'line one\nsays "hi", then, more'
    assert two["sale_quantity"] is None
    assert two["product_price"] == decimal.Decimal("12.50")
    assert typed[("b.csv", 7)]["sale_date"] == dt.date(2021, 5, 14)
    assert typed[("b.csv", 7)]["store_name"] == "Paws"
    bad = landing.quarantine(landing.classified_records(lines)).collect()
    assert sorted((r["file_name"], r["field_count"]) for r in bad) == [
        ("a.csv", 1), ("a.csv", 3), ("b.csv", 1)]


def test_manifest_check_flags_missing_unlisted_and_miscounted(spark):
    # made-up manifest and lines for the test
    order = list(EXPORT_COLUMNS)
    rec = _record({"id": "1"}, order)
    lines = _lines_df(spark, {"ok.csv": [",".join(order), rec],
                              "off.csv": [",".join(order), rec, rec],
                              "extra.csv": [",".join(order), rec]})
    ts = dt.datetime(2024, 1, 20)
    manifest = spark.createDataFrame(
        [("ok.csv", ts, 1, "x"), ("off.csv", ts, 5, None), ("gone.csv", ts, 3, "y")],
        "file_name string, landed_at timestamp, declared_rows int, sender string")
    status = {r["file_name"]: r["status"] for r in landing.manifest_check(manifest, lines).collect()}
    assert status == {"ok.csv": "ok", "off.csv": "count_mismatch", "gone.csv": "missing",
                      "extra.csv": "unlisted"}


def test_inferred_types_follow_the_values(spark, odd):
    df = catalog.csv_scan_inferred(spark, odd)
    types = dict(df.dtypes)
    assert types["customer_email"] == "string"
    assert types["product_price"] in ("double", "string")
    assert df.count() == catalog.csv_scan_typed(spark, odd).count()


def test_whole_numbers_beyond_bigint_stay_exact(spark):
    rows = spark.createDataFrame([("9223372036854775807", "2147483648", "99999999999999999999"),
                                  ("1", "2", "3")], "big string, wide string, huge string")
    typed = landing.infer_and_cast(rows, rows.columns)
    assert dict(typed.dtypes) == {"big": "bigint", "wide": "bigint", "huge": "string"}
    assert {r.huge for r in typed.collect()} == {"99999999999999999999", "3"}
