"""Typing raw feed lines: both layouts, rejections with reasons, lenient dates."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from offerkit.functions.parsing import date_token, lenient_mdy_date, strip_carriage_return
from offerkit.sources.transactions import (
    COMPACT,
    WIDE,
    validate_lines,
    lenient_dates,
    parse_or_fail,
    parse_transaction_lines,
    read_text_lines,
    rejected_transaction_lines,
)
from tests.fixtures import COMPACT_LINES, WIDE_FIRST_LINE, line_table


def test_compact_fixture_parses_every_line(spark):
    rows = parse_transaction_lines(line_table(spark, COMPACT_LINES), COMPACT).orderBy("line_id").collect()
    assert len(rows) == 8
    first = rows[0]
    assert (first.user_id, first.item_id, first.amount, first.category) == (1, 1, 10.5, "BOOKS")
    assert first.txn_date == datetime.date(2020, 1, 5)
    assert rows[3].amount == -30.0
    # Text is verbatim: a double space and an apostrophe survive.
    assert rows[6].vendor == "TRAVELLER'S  INN"
    # A date without a time is accepted.
    assert rows[6].txn_date == datetime.date(2020, 1, 9)


def test_wide_and_compact_give_the_same_row(spark):
    wide = parse_transaction_lines(line_table(spark, [WIDE_FIRST_LINE]), WIDE).drop("line_id").collect()
    compact = parse_transaction_lines(line_table(spark, COMPACT_LINES[:1]), COMPACT).drop("line_id").collect()
    assert wide == compact


def test_crlf_line_end_is_dropped(spark):
    lines = [COMPACT_LINES[0] + "\r", "user,last,initial,desc,amount,vendor,date,id,category\r"]
    validated = validate_lines(line_table(spark, lines), COMPACT).orderBy("line_id").collect()
    assert validated[0].reason is None and validated[0].category == "BOOKS"
    assert validated[1].reason is not None


@pytest.mark.parametrize(
    "line, reason_part",
    [
        ("CUST_ID,ORG,CARD,POSTED,LAST,INIT,DESC,AMOUNT,VENDOR,DATE,CITY,CATEGORY,MCC_ID", "customer id"),
        ("1,x,x,x,Alpha,A,GENERAL", "fewer than 13"),
        ("", "fewer than 13"),
        ("1,x,x,x,Alpha,A,GENERAL,abc,SHOP,01/05/2020 12:00:00 AM,x,BOOKS,1", "amount"),
        ("1,x,x,x,Alpha,A,GENERAL,12.3.4,SHOP,01/05/2020 12:00:00 AM,x,BOOKS,1", "amount"),
        (",x,x,x,Alpha,A,GENERAL,1.5,SHOP,01/05/2020 12:00:00 AM,x,BOOKS,1", "customer id"),
        ("1,x,x,x,Alpha,A,GENERAL,1.5,SHOP,soon,x,BOOKS,1", "date"),
        ("1,x,x,x,Alpha,A,GENERAL,1.5,SHOP,2024-07-03,x,BOOKS,1", "date"),
        ("1,x,x,x,Alpha,A,GENERAL,1.5,SHOP,01/05/2020 12:00:00 AM,x,BOOKS,4x", "category id"),
        ("1,x,x,x,Alpha,A,GENERAL,1.5,SHOP,01/05/2020 12:00:00 AM,x,BOOKS,N/A", "category id"),
        # A quoted comma shifts the later fields.
        ('1,x,x,x,Alpha,A,"TEA, CAKE",1.5,SHOP,01/05/2020 12:00:00 AM,x,BOOKS,1', "category id"),
        # A compact row read as wide.
        (COMPACT_LINES[0], "fewer than 13"),
        ("99999999999999999999,x,x,x,Alpha,A,GENERAL,1.5,SHOP,01/05/2020,x,BOOKS,1", "customer id"),
    ],
)
def test_wide_rejections_name_the_first_failed_check(spark, line, reason_part):
    rejected = rejected_transaction_lines(line_table(spark, [line]), WIDE, with_text=True).collect()
    assert len(rejected) == 1
    assert reason_part in rejected[0].reason
    assert rejected[0].line == line
    assert parse_transaction_lines(line_table(spark, [line]), WIDE).count() == 0


@pytest.mark.parametrize(
    "line",
    [
        WIDE_FIRST_LINE + ",extra",
        WIDE_FIRST_LINE + ",extra,more",
        " 1,x,x,x,Alpha,A,GENERAL,10.50,SHOP ONE,01/05/2020 12:00:00 AM,x,BOOKS, 1",
        "+1,x,x,x,Alpha,A,GENERAL,1e2,SHOP ONE,01/05/2020 12:00:00 AM,x,BOOKS,1",
        "1,x,x,x,Alpha,A,GENERAL,-.5,SHOP ONE,1/5/2020,x,BOOKS,1",
    ],
)
def test_wide_oddities_are_accepted(spark, line):
    rows = parse_transaction_lines(line_table(spark, [line]), WIDE).collect()
    assert len(rows) == 1
    assert rows[0].user_id == 1 and rows[0].item_id == 1


@pytest.mark.parametrize(
    "text, expected",
    [
        ("02/30/2013", datetime.date(2013, 3, 2)),
        ("13/01/2013", datetime.date(2014, 1, 1)),
        ("7/3/2013", datetime.date(2013, 7, 3)),
        ("02/30/2024 12:00:00 AM", datetime.date(2024, 3, 1)),
        ("13/01/2024", datetime.date(2025, 1, 1)),
        ("soon", None),
        ("", None),
        ("2024-07-03", None),
    ],
)
def test_lenient_dates(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t STRING").select(lenient_mdy_date(date_token(F.col("t"))).alias("d")).first()
    assert row.d == expected


def test_lenient_dates_keep_the_date_text(spark):
    lines = [WIDE_FIRST_LINE, "1,x,x,x,A,B,C,1,D,soon later,x", "1,x,x"]
    rows = lenient_dates(line_table(spark, lines), WIDE).orderBy("line_id").collect()
    assert [(r.date_text, r.txn_date) for r in rows] == [
        ("01/05/2020", datetime.date(2020, 1, 5)),
        ("soon", None),
    ]


def test_every_line_is_accepted_or_rejected_once(spark):
    lines = COMPACT_LINES + ["", "header,line", "1,A,B,C,abc,V,01/01/2020,1,X"]
    table = line_table(spark, lines)
    accepted = {r.line_id for r in parse_transaction_lines(table, COMPACT).collect()}
    rejected = {r.line_id for r in rejected_transaction_lines(table, COMPACT).collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == set(range(1, len(lines) + 1))
    assert len(rejected) == 3


def test_strict_parse_fails_on_a_bad_line(spark):
    table = line_table(spark, COMPACT_LINES + ["1,A,B,C,abc,V,01/01/2020,1,X"])
    with pytest.raises(Exception, match="malformed transaction line"):
        parse_or_fail(table, COMPACT).collect()
    assert parse_or_fail(line_table(spark, COMPACT_LINES), COMPACT).count() == 8


def test_text_files_get_exact_line_numbers(spark, scratch):
    # Two invented feed files, one with CRLF ends; small blocks force several splits per file.
    folder = Path(scratch) / "feed"
    folder.mkdir()
    expected = {}
    for name, ending in (("a.csv", "\n"), ("b.csv", "\r\n")):
        lines = [f"{n},L{n},I,D,1.0,V,01/01/2020,{n % 7},C" for n in range(1, 3001)]
        (folder / name).write_text(ending.join(lines) + ending)
        expected[name] = lines
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_text_lines(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {}
    for r in rows:
        got.setdefault(Path(r.file_name).name, {})[r.line_no] = r.line
    for name, lines in expected.items():
        assert got[name] == {i + 1: line for i, line in enumerate(lines)}
    assert len({r.line_id for r in rows}) == len(rows)


def test_read_transactions_from_files(spark, scratch):
    from offerkit.sources.transactions import read_transactions

    folder = Path(scratch) / "wide"
    folder.mkdir()
    # Invented wide-layout feed with CRLF ends and one short line.
    (folder / "a.csv").write_text(WIDE_FIRST_LINE + "\r\n" + WIDE_FIRST_LINE.replace("01/05/2020", "02/30/2020") + "\r\n")
    good = read_transactions(spark, str(folder), "wide").orderBy("txn_date").collect()
    assert [r.txn_date for r in good] == [datetime.date(2020, 1, 5), datetime.date(2020, 3, 1)]
    (folder / "b.csv").write_text("1,x,x\n")
    flagged = read_transactions(spark, str(folder), "wide", on_error="flag").where("reason IS NOT NULL").collect()
    assert [(Path(r.file_name).name, r.line_no) for r in flagged] == [("b.csv", 1)]
    assert read_transactions(spark, str(folder), "wide", on_error="drop").count() == 2
    with pytest.raises(Exception, match="b.csv:1"):
        read_transactions(spark, str(folder), "wide").collect()


def test_catalog_from_text(spark, scratch):
    from offerkit.sources.catalog import read_catalog_text

    folder = Path(scratch) / "catalog"
    folder.mkdir()
    # Invented catalog lines: a blank label, a white-space label, a comma inside a label, a repeated id.
    (folder / "mcc.csv").write_text("1,BOOKS\n2,\n3,   \n4,ARTS, CRAFTS\n1,BOOK SHOPS \n")
    rows = [tuple(r) for r in read_catalog_text(spark, str(folder)).collect()]
    assert sorted(rows, key=str) == sorted([(1, "BOOKS"), (2, None), (3, None), (4, "ARTS"), (1, "BOOK SHOPS ")], key=str)


def test_staged_lines_keep_both_outputs_from_one_write(spark, scratch):
    from offerkit.plans.feed_jobs import stage_lines

    lines = COMPACT_LINES + ["", "header,row\r", "9,A,B,C,12.3.4,V,01/01/2020,1,X"]
    table = line_table(spark, lines)
    accepted, quarantine = stage_lines(table, COMPACT, f"{scratch}/staged")
    assert sorted(accepted.collect()) == sorted(parse_transaction_lines(table, COMPACT).collect())
    rejected = {r.line_id: r for r in quarantine.collect()}
    assert set(rejected) == {9, 10, 11}
    assert rejected[11].line == lines[10] and "amount" in rejected[11].reason
    statuses = sorted(p.name for p in Path(f"{scratch}/staged").iterdir() if p.name.startswith("status="))
    assert statuses == ["status=accepted", "status=rejected"]
    # Accepted rows do not carry their raw text.
    raw = spark.read.parquet(f"{scratch}/staged").where("status = 'accepted'").where("line IS NOT NULL")
    assert raw.count() == 0
    # With only the ids kept, accepted rows hold nothing else.
    ids, quarantine = stage_lines(table, COMPACT, f"{scratch}/ids", ["user_id", "item_id"])
    assert sorted(ids.collect()) == sorted(accepted.select("user_id", "item_id").collect())
    assert {r.line_id: r for r in quarantine.collect()} == rejected
    stored = spark.read.parquet(f"{scratch}/ids").where("status = 'accepted'")
    assert stored.where("coalesce(line_id, line_no) IS NOT NULL OR file_name IS NOT NULL").count() == 0


def test_dates_and_line_ends_at_the_edges(spark):
    tokens = ["01/05/0", "01/05/10000", "01/05/2020\r", "13/01/2024", "1/1/99999999"]
    rows = spark.createDataFrame([(t,) for t in tokens], "token string")
    dates = rows.select(lenient_mdy_date(F.col("token")).cast("string")).collect()
    assert [d[0] for d in dates] == ["0000-01-05", "+10000-01-05", None, "2025-01-01", None]
    line = spark.range(1).select(strip_carriage_return(F.lit("BOOKS\r\r"))).first()[0]
    assert line == "BOOKS\r"
