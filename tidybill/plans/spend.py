"""Finance jobs over the kept usage lines: statements, chargeback, forecasts, lasting changes of cost, restored exchange rates, usage alerts, comma readings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidybill import schema as S
from tidybill import session
from tidybill.functions import measures as ms
from tidybill.functions import times as tm
from tidybill.functions import vocab
from tidybill.operators import anomaly
from tidybill.operators.segments import segment_starts
from tidybill.plans import billing

c = F.col
TOTAL = "decimal(28,2)"


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first line of every (account, UTC time, SKU) group with its raw and clean columns."""
    return billing.kept_rows(billing.raw_usage(spark, base_dir))


def _total(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def monthly_account_statement(spark: SparkSession, base_dir: str, close_hours: int = 48) -> DataFrame:
    """Per account and UTC month, what was billed when the month closed and what arrived later as an adjustment.

    A month closes ``close_hours`` after it ends. A line that lands at that moment or later is an adjustment.
    """
    month = F.trunc(tm.utc_date(c("TS_UTC_Corrected")), "month")
    close = (F.unix_date(F.add_months(month, 1)).cast("bigint") * 24 + close_hours) * 3_600_000_000
    rows = _kept(spark, base_dir).select("Account_Clean", "Cost_INR", month.alias("month"),
                                         (F.unix_micros(S.LOADED_AT) < close).alias("_billed"))
    billed = F.coalesce(c("_billed"), F.lit(False))
    return billing.keyed_groups(rows, [c("Account_Clean").alias("account_clean"), c("month")], [
        F.count_if(billed).alias("billed_rows"), F.count_if(~billed).alias("adjustment_rows"),
        _total(F.when(billed, c("Cost_INR"))).alias("billed_inr"),
        _total(F.when(~billed, c("Cost_INR"))).alias("adjustment_inr"),
        F.count_if(c("Cost_INR").isNull()).alias("uncosted_rows"),
    ], c("Account_Clean").isNotNull() & c("month").isNotNull())


def restore_missing_fx(spark: SparkSession, base_dir: str, currencies=vocab.CONVERTED_CURRENCIES) -> DataFrame:
    """Converts foreign costs without a usable rate by the latest daily rate of their currency.

    A daily rate is the median of the rates above zero on the kept lines of one UTC day. There is one row per currency
    and day, so looking back for the latest rate sorts no more rows than the calendar has days.
    """
    lines = _kept(spark, base_dir).select(
        S.FILE, S.LINE, "Currency_Clean", "Cost_Clean", "Cost_INR", "FX_Rate_Clean",
        tm.utc_date(c("TS_UTC_Corrected")).alias("day")).where(c("Currency_Clean").isin(*currencies))
    # Ten-thousandths are whole numbers, so the median and its rounding are exact.
    units = F.when(c("FX_Rate_Clean") > 0, (c("FX_Rate_Clean") * 10_000).cast("bigint"))
    counted = lines.groupBy("Currency_Clean", "day", units.alias("units")).agg(F.count(F.lit(1)).alias("n"))
    days = counted.groupBy("Currency_Clean", "day").agg(F.percentile("units", 0.5, c("n")).alias("median"))
    rate = (F.floor(c("median") + 0.5).cast("decimal(16,0)") / 10_000).cast(ms.RATE)
    past = Window.partitionBy("Currency_Clean").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = F.last(F.when(c("median").isNotNull(), F.struct(c("day").alias("rate_date"), rate.alias("fx_used"))), True)
    rates = days.where(c("day").isNotNull()).select("Currency_Clean", "day", known.over(past).alias("_known"))
    lost = lines.where(c("Cost_Clean").isNotNull() & ~F.coalesce(c("FX_Rate_Clean") > 0, F.lit(False)))
    return lost.join(rates, on=["Currency_Clean", "day"], how="left").select(
        c(S.FILE).alias("export_file"), c(S.LINE).alias("sheet_row"), c("Currency_Clean").alias("currency_clean"),
        c("Cost_Clean").alias("cost_clean"), c("Cost_INR").alias("cost_inr_before"), "_known.rate_date", "_known.fx_used",
        F.round(c("Cost_Clean") * c("_known.fx_used"), 2).try_cast(ms.MONEY).alias("cost_inr"))


def rolling_usage_alerts(spark: SparkSession, base_dir: str, days: int = 30, threshold: float = vocab.ANOMALY_Z) -> DataFrame:
    """Compares each day's usage per account and SKU with the pair's own ``days`` calendar days before it.

    Days without usage are left out, not read as zero. The window sorts one row per pair and day.
    """
    rows = _kept(spark, base_dir).select("Account_Clean", "SKU_Clean", "Usage_Seconds",
                                         tm.utc_date(c("TS_UTC_Corrected")).alias("usage_date"))
    pair = ["account_clean", "sku_clean"]
    present = c("Account_Clean").isNotNull() & c("SKU_Clean").isNotNull() & c("usage_date").isNotNull()
    daily = billing.keyed_groups(rows, [c("Account_Clean").alias(pair[0]), c("SKU_Clean").alias(pair[1]), c("usage_date")], [
        F.sum(c("Usage_Seconds").cast("decimal(28,0)")).cast("decimal(38,0)").alias("usage_seconds_total")], present)
    past = Window.partitionBy(*pair).orderBy(F.unix_date("usage_date")).rangeBetween(-days, -1)
    total = c("usage_seconds_total").cast("double")
    scored = daily.where(c("usage_seconds_total").isNotNull()).select(
        "*", F.count(total).over(past).cast("int").alias("past_days"), F.avg(total).over(past).alias("past_mean"),
        F.stddev_samp(total).over(past).alias("past_std"))
    return (scored.withColumn("zscore", anomaly.zscore(total, c("past_mean"), c("past_std")))
            .withColumn("is_alert", anomaly.is_spike(c("zscore"), threshold)))


def lone_comma_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per currency, the spend with a lone comma in costs read as decimal mark and as thousands separator."""
    rows = _kept(spark, base_dir).select(
        c("Currency_Clean").alias("currency_clean"), ms.has_lone_comma(c("Cost")).alias("lone"),
        c("Cost_Clean").alias("decimal"), ms.clean_cost(c("Cost"), lone_comma="thousands").alias("thousands"))
    return rows.groupBy("currency_clean").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("lone").alias("lone_comma_rows"),
        _total("decimal").alias("total_decimal"), _total("thousands").alias("total_thousands"),
        F.count_if(c("lone") & c("decimal").isNull()).alias("unreadable_decimal"),
        F.count_if(c("lone") & c("thousands").isNull()).alias("unreadable_thousands"))


def apportioned(pool: int, weights: list[int]) -> list[int]:
    """Shares ``pool`` in proportion to ``weights`` (not negative, not all zero) by largest remainder; of equal remainders the first get more.

    The shares add up to the pool. A negative pool is shared like a positive one.
    """
    whole, size = sum(weights), abs(pool)
    shares = [size * w // whole for w in weights]
    order = sorted(range(len(weights)), key=lambda i: -(size * weights[i] % whole))
    for i in order[:size - sum(shares)]:
        shares[i] += 1
    return [s if pool >= 0 else -s for s in shares]


def charge_back(month: pd.DataFrame) -> pd.DataFrame:
    """One month's departments with the spend that none of them claimed shared out; amounts are whole paise as text."""
    month = month.sort_values("department_clean", ignore_index=True)
    direct, free = [int(x) for x in month["direct"]], month["department_clean"] == vocab.UNALLOCATED
    pool, earns = sum(d for d, f in zip(direct, free, strict=True) if f), [0 if f else max(d, 0) for d, f in zip(direct, free, strict=True)]
    if any(earns):
        month = month.assign(shared=[str(x) for x in apportioned(pool, earns)])[~free]
    else:
        month = month.assign(shared="0")
    return month[["month", "department_clean", "direct", "shared"]]


def monthly_chargeback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charges each UTC month's whole spend to departments: their own, and their share of what no department claimed.

    Shares are in proportion to own spend above zero and exact to the last paisa. Python sees one row per month and department.
    """
    rows = _kept(spark, base_dir).select(F.trunc(tm.utc_date(c("TS_UTC_Corrected")), "month").alias("month"),
                                         c("Department_Clean").alias("department_clean"), "Cost_INR")
    paise = F.sum("Cost_INR").cast(TOTAL) * 100
    direct = billing.keyed_groups(rows, [c("month"), c("department_clean")], [paise.cast("decimal(30,0)").cast("string").alias("direct")], c("month").isNotNull())
    shared = direct.where(c("direct").isNotNull()).groupBy("month").applyInPandas(
        charge_back, "month date, department_clean string, direct string, shared string")
    rupees = lambda name: (c(name).cast("decimal(30,0)") / 100).cast(TOTAL)
    return shared.select("month", "department_clean", rupees("direct").alias("direct_inr"), rupees("shared").alias("shared_inr"),
                         (rupees("direct") + rupees("shared")).cast(TOTAL).alias("total_inr"))


def _daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """INR spend per account and UTC day that has any."""
    rows = _kept(spark, base_dir).select(c("Account_Clean").alias("account_clean"), tm.utc_date(c("TS_UTC_Corrected")).alias("day"), "Cost_INR")
    daily = billing.keyed_groups(rows, [c("account_clean"), c("day")], [F.sum("Cost_INR").cast(TOTAL).alias("spent")],
                                 c("account_clean").isNotNull() & c("day").isNotNull())
    return daily.where(c("spent").isNotNull())


def cost_change_points(spark: SparkSession, base_dir: str, least_days: int = 7) -> DataFrame:
    """The levels of each account's daily cost, and from which day to which they lasted.

    Levels last at least ``least_days`` days with spend. A series has a value for each day at most, so one account's fits in a task.
    """

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        values = series["spent"].to_numpy()
        first = segment_starts(values, least_days)
        last = [*first[1:], len(values)]
        means = [values[a:b].mean() for a, b in zip(first, last, strict=True)]
        return pd.DataFrame({
            "account_clean": series["account_clean"][0], "segment_start": series["day"][first].to_numpy(), "segment_end": series["day"][[b - 1 for b in last]].to_numpy(),
            "days": np.subtract(last, first), "mean_inr": means, "previous_mean_inr": [None, *means[:-1]]})

    daily = _daily_spend(spark, base_dir).withColumn("spent", c("spent").cast("double"))
    return daily.groupBy("account_clean").applyInPandas(
        levels, "account_clean string, segment_start date, segment_end date, days int, mean_inr double, previous_mean_inr double")


#: Half-lives in days that the forecast tries; the last stands for a plain mean.
HALF_LIVES = (7.0, 14.0, 28.0, 56.0, 112.0, 1e6)


def spend_forecast(spark: SparkSession, base_dir: str, cutoff: str = "2025-06-01", horizon: int = 28) -> DataFrame:
    """Forecasts each account's spend over the ``horizon`` days from ``cutoff`` (a UTC date) on, beside what it spent before and then.

    The forecast is a mean of the daily spend since the account's first day that halves the weight of a day every so many days. How many is chosen by a
    trial: forecasting the ``horizon`` days before the cutoff from those before them, summed over all accounts.
    """
    session.checkpoint_root(spark)
    rows = _kept(spark, base_dir).select(c("Account_Clean").alias("account_clean"), tm.utc_date(c("TS_UTC_Corrected")).alias("day"), "Cost_INR")
    # Days before the cutoff count from 1, those after it down from 0.
    age = F.date_diff(F.lit(cutoff).cast("date"), "day")
    daily = rows.groupBy("account_clean", age.alias("age")).agg(F.sum("Cost_INR").alias("spent"), F.count("Cost_INR").alias("n"))
    daily = daily.where(c("account_clean").isNotNull() & c("age").isNotNull() & (c("n") > 0))

    def expected(half_life: float, seen_from: int) -> Column:
        """Spend of the next ``horizon`` days, from the days at least ``seen_from`` before the cutoff."""
        keep = 0.5 ** (1 / half_life)
        known = c("age") >= seen_from
        weighted = F.sum(F.when(known, c("spent").cast("double") * F.pow(F.lit(keep), c("age") - seen_from)))
        days = F.max(F.when(known, c("age"))) - seen_from + 1
        return F.coalesce(weighted * (1 - keep) / (1 - F.pow(F.lit(keep), days)) * horizon, F.lit(0.0))

    between = lambda low, high: F.coalesce(F.sum(F.when(c("age").between(low, high), c("spent"))), F.lit(0)).cast(TOTAL)
    accounts = daily.groupBy("account_clean").agg(
        F.max("age").alias("oldest"), between(1, horizon).alias("past_inr"), between(1 - horizon, 0).alias("actual_inr"),
        F.array(*[expected(h, 1) for h in HALF_LIVES]).alias("forecasts"), F.array(*[expected(h, horizon + 1) for h in HALF_LIVES]).alias("trials")).where("oldest > 0").checkpoint()
    known = c("oldest") > horizon
    errors = [F.sum(F.when(known, F.abs(c("trials")[i] - c("past_inr").cast("double")))) for i in range(len(HALF_LIVES))]
    best = accounts.agg(F.array_position(F.array(*errors), F.array_min(F.array(*errors))).alias("best")).scalar()
    return accounts.select("account_clean", "past_inr", F.coalesce(F.try_element_at("forecasts", F.coalesce(best.cast("int"), F.lit(1))), F.lit(0.0))
                           .cast(TOTAL).alias("forecast_inr"), "actual_inr")
