"""Parsing delimited lines against a target schema, on made-up lines."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loadwright.operators import conform
from loadwright.operators.conform import FeedFormat, TargetColumn

COLUMNS = [
    TargetColumn("ID", 1, "int", nullable=False),
    TargetColumn("Name", 2, "nvarchar", 40),
    TargetColumn("Amount", 3, "decimal", None, 8, 2, nullable=False),
    TargetColumn("Day", 4, "datetime"),
    TargetColumn("Currency", 5, "char", 3, default="'EUR'"),
    TargetColumn("Flags", 6, "tinyint", default="0"),
    TargetColumn("Ref", 7, "uniqueidentifier"),
]

# Made-up feed lines covering the odd cases a feed file can hold.
LINES = [
    (1, "ID,Name,Amount,Day,Currency,Flags,Ref"),
    (2, "\ufeff1,Ann,1.005,2022-03-01,USD,7,{AB6F3D76-216C-4AB4-A34E-5834616844AA}\r"),
    (3, ""),
    (4, '2,"Smith, J ""Jr""", 12 ,2022-03-01 10:11:12,,,'),
    (5, "3,Bob,abc,2022-03-01,USD,1,"),
    (6, "4,Bob,1.00,2001-13-45,USD,1,"),
    (7, "5,Bob,1.00,2022-03-01,USD,300,"),
    (8, "6,Bob,1.00,2022-03-01,USD"),
    (9, '7,"Bob,1.00,2022-03-01,USD,1,'),
    (10, "8,This name is far too long,1.00,2022-03-01,USD,1,"),
    (11, ",Bob,1.00,2022-03-01,USD,1,"),
    (12, "9,Bob,1.00,2022-03-01,USDX,1,not-a-guid"),
]


def parsed(spark, fmt=None):
    lines = spark.createDataFrame([("/landing/x/x_20220301_1.csv", n, t) for n, t in LINES],
                                  "file_name string, line_no long, line string")
    load = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")
    out = conform.parse_lines(lines, COLUMNS, fmt or FeedFormat(",", header=True), load)
    return {r["line_no"]: r for r in out.collect()}


def test_good_lines_are_typed_and_defaulted(spark):
    rows = parsed(spark)
    one = rows[2]
    assert one["reason"] is None
    assert one["id"] == 1 and one["amount"] == Decimal("1.01")
    assert one["day"] == dt.datetime(2022, 3, 1)
    assert one["ref"] == "ab6f3d76-216c-4ab4-a34e-5834616844aa"
    two = rows[4]
    assert two["reason"] is None
    assert two["name"] == 'Smith, J "Jr"'
    assert two["amount"] == Decimal("12.00")
    assert two["currency"] == "EUR" and two["flags"] == 0 and two["ref"] is None


def test_reasons_and_first_failing_column(spark):
    rows = parsed(spark)
    assert (rows[5]["reason"], rows[5]["column_name"]) == ("conversion", "Amount")
    assert (rows[6]["reason"], rows[6]["column_name"]) == ("conversion", "Day")
    assert (rows[7]["reason"], rows[7]["column_name"]) == ("conversion", "Flags")
    assert (rows[8]["reason"], rows[8]["column_name"]) == ("malformed", None)
    assert (rows[9]["reason"], rows[9]["column_name"]) == ("malformed", None)
    assert (rows[10]["reason"], rows[10]["column_name"]) == ("truncation", "Name")
    assert (rows[11]["reason"], rows[11]["column_name"]) == ("conversion", "ID")
    assert (rows[12]["reason"], rows[12]["column_name"]) == ("conversion", "Ref")


def test_header_and_empty_lines_are_not_data(spark):
    rows = parsed(spark)
    assert 1 not in rows and 3 not in rows
    assert len(rows) == len(LINES) - 2


def test_truncation_allowed_cuts_text(spark):
    rows = parsed(spark, FeedFormat(",", header=True, allow_truncate=True))
    assert rows[10]["reason"] is None
    assert rows[10]["name"] == "This name is far too"


def test_width_of_wide_text_counts_characters():
    assert TargetColumn("N", 1, "nvarchar", 240).width == 120
    assert TargetColumn("V", 1, "varchar", 12).width == 12
    assert TargetColumn("M", 1, "nvarchar", -1).width is None


def test_snake_case_names():
    assert conform.snake_case("CostCentreID") == "cost_centre_id"
    assert conform.snake_case("RowGuid") == "row_guid"
    assert conform.snake_case("IsActive") == "is_active"


def test_delimiter_and_line_end_names():
    assert conform.resolve_delimiter("Tab {t}") == "\t"
    assert conform.resolve_delimiter("\\t") == "\t"
    assert conform.resolve_delimiter("Comma {,}") == ","
    assert conform.resolve_delimiter("Vertical Bar {|}") == "|"
    assert conform.resolve_delimiter(";") == ";"
    assert conform.resolve_line_end("{CR}{LF}") == "\r\n"
    assert conform.resolve_line_end("{LF}") == "\n"


def test_abort_on_bad_rows_leaves_target_untouched(spark, small_root):
    import os
    import uuid

    import pytest

    from loadwright.plans.feeds import FAMILIES, FeedRun
    from loadwright.session import shared_dir

    run = FeedRun(spark, small_root, os.path.join(shared_dir(spark), "abort-" + uuid.uuid4().hex))
    with pytest.raises(ValueError):
        run.load(FAMILIES["journal"], abort_on_bad_rows=True)
    assert not run.store.exists(FAMILIES["journal"].target)
