"""The eleven ad metrics of the regional and app reports.

Every metric is a row test (counts) or a conditional amount (spend).  Two
rule sets exist:

* ``'sql'`` — the rules of the SQL region report (the default).
* ``'first_match'`` — the rules of the row-classifier job, where the
  valid and advertising request counters can never fire and bids and wins
  are classified by the first matching branch.

Shorthand used below: EFF is ``iseffective = 1``; PAID is EFF and
``isbilling = 1``; BID is ``isbid = 1`` and ``adorderid != 0``; WIN is
``iswin = 1``; PROVIDER is ``adplatformproviderid >= 100000``.  A null in a
tested column makes that test false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output names of the nine count metrics, in report order.
COUNT_METRICS: tuple[str, ...] = (
    "OriginalRequest",
    "ValidRequest",
    "AdvertisingRequest",
    "NumberOfBids",
    "NumberOfSuccessfulBids",
    "ShowNumber",
    "PageView",
    "MediaDisplayNumber",
    "MediaHits",
)
# Output names of the two spend metrics.
AMOUNT_METRICS: tuple[str, ...] = ("Expense", "Cost")
ALL_METRICS: tuple[str, ...] = COUNT_METRICS + AMOUNT_METRICS

# Columns the metrics read; a report selects only these from the log.
METRIC_INPUTS: tuple[str, ...] = (
    "requestmode", "processnode", "iseffective", "isbilling", "isbid",
    "iswin", "adorderid", "adplatformproviderid", "winprice", "adpayment",
)

RULES = ("sql", "first_match")
PROVIDER_MIN = 100000


def _test(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _tests() -> dict[str, Column]:
    c = F.col
    eff = _test(c("iseffective") == 1)
    paid = eff & _test(c("isbilling") == 1)
    return {
        "EFF": eff,
        "PAID": paid,
        "BID": _test((c("isbid") == 1) & (c("adorderid") != 0)),
        "WIN": _test(c("iswin") == 1),
        "PROVIDER": _test(c("adplatformproviderid") >= PROVIDER_MIN),
        "MODE1": _test(c("requestmode") == 1),
        "MODE2": _test(c("requestmode") == 2),
        "MODE3": _test(c("requestmode") == 3),
    }


def metric_conditions(rules: str = "sql") -> dict[str, Column]:
    """Boolean test per count metric under ``rules``."""
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, not {rules!r}")
    t = _tests()
    node = F.col("processnode")
    original = t["MODE1"] & _test(node >= 1)
    if rules == "sql":
        return {
            "OriginalRequest": original,
            "ValidRequest": t["MODE1"] & _test(node >= 2),
            "AdvertisingRequest": t["MODE1"] & _test(node == 3),
            "NumberOfBids": t["PROVIDER"] & t["PAID"] & t["BID"],
            "NumberOfSuccessfulBids": t["PROVIDER"] & t["PAID"] & t["WIN"],
            "ShowNumber": t["MODE2"] & t["EFF"],
            "PageView": t["MODE3"] & t["EFF"],
            "MediaDisplayNumber": t["MODE2"] & t["PAID"],
            "MediaHits": t["MODE3"] & t["PAID"],
        }
    shown = t["MODE2"] | t["MODE3"]
    return {
        "OriginalRequest": original,
        "ValidRequest": F.lit(False),
        "AdvertisingRequest": F.lit(False),
        "NumberOfBids": t["PAID"] & (t["BID"] | t["WIN"]),
        "NumberOfSuccessfulBids": t["PAID"] & t["WIN"] & ~t["BID"],
        "ShowNumber": shown & t["EFF"],
        "PageView": t["MODE3"] & t["EFF"],
        "MediaDisplayNumber": shown & t["PAID"],
        "MediaHits": t["MODE3"] & t["PAID"],
    }


def paid_and_won() -> Column:
    """PAID and WIN: the rows whose prices count as spend."""
    t = _tests()
    return t["PAID"] & t["WIN"]


def metric_amounts() -> dict[str, Column]:
    """Spend per row: price / 1000 on PAID and WIN rows, null otherwise."""
    spend = paid_and_won()
    return {
        "Expense": F.when(spend, F.col("winprice").cast("double") / 1000),
        "Cost": F.when(spend, F.col("adpayment").cast("double") / 1000),
    }


def metric_flag_columns(rules: str = "sql") -> list[Column]:
    """Per-row contributions: 0/1 ints for counts, amounts with 0.0 for none."""
    conds = metric_conditions(rules)
    amounts = metric_amounts()
    return [F.when(conds[m], 1).otherwise(0).alias(m) for m in COUNT_METRICS] + [
        F.coalesce(amounts[m], F.lit(0.0)).alias(m) for m in AMOUNT_METRICS
    ]


def metric_aggregates(rules: str = "sql") -> list[Column]:
    """Aggregates for one ``groupBy().agg()`` pass: nine counts and two sums."""
    conds = metric_conditions(rules)
    amounts = metric_amounts()
    return [F.count_if(conds[m]).cast("bigint").alias(m) for m in COUNT_METRICS] + [
        F.coalesce(F.sum(amounts[m]), F.lit(0.0)).alias(m) for m in AMOUNT_METRICS
    ]

