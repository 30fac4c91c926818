"""Amounts converted between currencies at the rate valid on a date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.ordered import running_max_before


def _moment(time: Column, after: int) -> Column:
    """An integral order of times in which rates (``after`` 0) precede the dates they serve (1)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time) * 2 + after


def rates_on(dates: DataFrame, rates: DataFrame, to_currency: str) -> DataFrame:
    """The rate to ``to_currency`` valid for each distinct (currency, posting_date) of ``dates``.

    It is the rate with the latest ``rate_date`` not after the posting date;
    of several with that date, the one from the highest file name, then line.
    Dates without such a rate are left out.  Only distinct dates are ordered
    against the rates, so the work follows the calendar, not the lines.
    """
    daily = rates.where(F.col("to_currency") == to_currency).groupBy(
        F.col("from_currency").alias("currency"), "rate_date").agg(
        F.max_by("rate", F.struct("file_name", "line_no")).alias("rate"))
    points = daily.select("currency", _moment(F.col("rate_date"), 0).alias("at"),
                          F.struct("rate_date", "rate").alias("quote"),
                          F.lit(None).cast("timestamp_ntz").alias("posting_date"))
    asked = dates.select("currency", "posting_date").dropna().distinct().select(
        "currency", _moment(F.col("posting_date"), 1).alias("at"),
        F.lit(None).cast(points.schema["quote"].dataType).alias("quote"), "posting_date")
    found = running_max_before(points.unionByName(asked), ["currency"], "at", "quote", "valid")
    return found.where(F.col("posting_date").isNotNull() & F.col("valid").isNotNull()).select(
        "currency", "posting_date", F.col("valid.rate").alias("rate"))


def monthly_amounts(journal: DataFrame, rates: DataFrame, currency: str = "EUR") -> DataFrame:
    """Journal amounts in ``currency`` per main account and month.

    The main account is the account's text before its first ``-``.  Lines with
    no valid rate are counted as ``unconverted`` and add nothing.  Products are
    summed exactly and rounded once.
    """
    foreign = journal.where(F.col("currency") != currency)
    lines = journal.join(rates_on(foreign, rates, currency), ["currency", "posting_date"], "left")
    rate = F.when(F.col("currency") == currency, F.lit(1).cast("decimal(19,6)")).otherwise(F.col("rate"))
    total = F.coalesce(F.sum(F.col("amount") * rate), F.lit(0))
    return lines.groupBy(
        F.substring_index("account", "-", 1).alias("main_account"),
        F.trunc("posting_date", "month").alias("month"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.count_if(rate.isNull()).alias("unconverted"),
          F.round(total, 2).cast("decimal(38,2)").alias("amount_eur"))
