"""Point-in-time fundamentals without look-ahead.

Facts form a revision log ``(instrument, field, period, published, value)``.
What is known about a field changes only on publication dates, so every
query here first computes the *as-of state at each publication date* and then
spreads that state onto the trading days up to the next publication:

* The newest revision of the latest period known by day ``d`` is simply the
  running ``max(struct(period, published, value))`` over facts published on
  or before ``d`` - greatest period, then latest revision, then greatest value.
* The spread is an ``explode`` over calendar positions between consecutive
  publication dates, so no per-day lookup or pairwise join is needed; output
  size equals the day panel itself.

Groups are ``(instrument, field)`` histories, bounded by the number of
periods and revisions, never by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.symbols import instrument_of, is_six_digits
from panelforge.operators.common import broadcast_if_small

INST = "instrument"
KEY = [INST, "field"]
# Publication lag assumed when a filing date is missing, in days.
QUARTERLY_LAG_DAYS = 45
ANNUAL_LAG_DAYS = 90


def ingest_pit(facts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Revision log: six-digit codes, exact repeats once, period codes and default dates; ``keep`` names columns to carry along."""
    rows = facts.where(is_six_digits("symbol")).distinct()
    f = F.col("field")
    pe = F.col("period_end")
    quarterly = f.endswith("_q")
    annual = f.endswith("_a")
    period = F.when(quarterly, F.year(pe) * 100 + F.quarter(pe)).when(annual, F.year(pe))
    lag = F.when(quarterly, F.lit(QUARTERLY_LAG_DAYS)).when(annual, F.lit(ANNUAL_LAG_DAYS))
    published = F.coalesce(F.col("published"), F.date_add(pe, lag))
    return rows.select(
        instrument_of(F.col("symbol")).alias(INST),
        "field",
        period.cast("int").alias("period"),
        published.alias("published"),
        "value",
        *keep,
    )


def _day_positions(calendar: DataFrame) -> DataFrame:
    """Every day of the calendar span with ``right_t``: position of the first trading day on or after it."""
    bounds = calendar.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    tagged = days.join(calendar.select(F.col("trade_date").alias("day"), "t"), "day", "left")
    w = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    return tagged.select("day", F.first("t", ignorenulls=True).over(w).alias("right_t"))


def spread_to_days(events: DataFrame, keys: list[str], calendar: DataFrame, date_col: str = "published") -> DataFrame:
    """Carry each event's state forward to every trading day before the group's next event.

    ``events`` has one row per (``keys``, ``date_col``).  Each event covers the
    trading positions from the first trading day on or after its date up to
    the one before the next event's; the last event runs to the calendar end.
    """
    first_td = calendar.agg(F.min("trade_date")).first()[0]
    last_t = calendar.agg(F.max("t")).first()[0]
    pos = broadcast_if_small(_day_positions(calendar))
    start = events.join(pos.select(F.col("day").alias(date_col), F.col("right_t").alias("a")), date_col, "left")
    # Events before the calendar starts take effect on its first day.
    start = start.withColumn("a", F.when(F.col(date_col) < F.lit(first_td), F.lit(0)).otherwise(F.col("a")))
    w = Window.partitionBy(*keys).orderBy(date_col)
    nxt = F.lead("a").over(w)
    staged = start.withColumn("b", F.coalesce(nxt - 1, F.lit(last_t)))
    valid = staged.where(F.col("a").isNotNull() & (F.col("a") <= F.col("b")))
    rows = valid.withColumn("t", F.explode(F.sequence("a", "b"))).drop("a", "b", date_col)
    return rows.join(broadcast_if_small(calendar), "t").drop("t")


def _events(facts: DataFrame) -> DataFrame:
    """Distinct publication dates of each (instrument, field)."""
    return facts.select(*KEY, "published").distinct()


def pit_latest(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Newest revision of the latest period published so far, on every trading day."""
    known = facts.where(F.col("value").isNotNull() & F.col("published").isNotNull())
    w = Window.partitionBy(*KEY).orderBy("published").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    state = known.select(*KEY, "published", F.max(F.struct("period", "published", "value")).over(w).alias("s"))
    events = state.groupBy(*KEY, "published").agg(F.max("s").alias("s"))
    days = spread_to_days(events, KEY, calendar)
    return days.select(*KEY, "trade_date", F.col("s.period").alias("period"), F.col("s.value").alias("value"))


def default_period(field: Column, quarterly: int, annual: int) -> Column:
    return F.when(field.endswith("_q"), F.lit(quarterly)).when(field.endswith("_a"), F.lit(annual))


def pit_period(facts: DataFrame, calendar: DataFrame, quarterly: int = 202302, annual: int = 2023) -> DataFrame:
    """Value of one fixed fiscal period as known on each trading day from its first publication."""
    known = facts.where(F.col("value").isNotNull() & F.col("published").isNotNull())
    target = known.where(F.col("period") == default_period(F.col("field"), quarterly, annual))
    w = Window.partitionBy(*KEY).orderBy("published").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    state = target.select(*KEY, "published", F.max(F.struct("published", "value")).over(w).alias("s"))
    events = state.groupBy(*KEY, "published").agg(F.max("s").alias("s"))
    days = spread_to_days(events, KEY, calendar)
    first = known.groupBy(*KEY).agg(F.min("published").alias("first_pub"))
    days = days.join(first, KEY).where(F.col("trade_date") >= F.col("first_pub"))
    return days.select(*KEY, "trade_date", F.col("s.value").alias("value"))


def previous_quarter(p: Column, k: int) -> Column:
    """The period code ``k`` quarters before ``p`` (``YYYYQQ``)."""
    idx = (p / 100).cast("int") * 4 + (p % 100) - 1 - k
    return ((F.floor(idx / 4)) * 100 + (idx % 4) + 1).cast("int")


def pit_rolling(facts: DataFrame, calendar: DataFrame, n_quarters: int = 4) -> DataFrame:
    """Mean of a quarterly field over the latest ``n`` fiscal quarters as known each day.

    At every publication date the latest period ``p`` is known; each of
    ``p`` and its preceding quarters is looked up in its own revision history
    through an equi-join on (instrument, field, period) with a validity range,
    so a lookup touches only that period's few revisions.
    """
    known = facts.where(F.col("value").isNotNull() & F.col("published").isNotNull() & F.col("field").endswith("_q"))
    w = Window.partitionBy(*KEY).orderBy("published").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = known.select(*KEY, "published", F.max("period").over(w).alias("p")).groupBy(*KEY, "published").agg(
        F.max("p").alias("p")
    )
    wanted = latest.select(
        *KEY,
        "published",
        F.explode(F.array(*[previous_quarter(F.col("p"), k) for k in range(n_quarters)])).alias("period"),
    )
    # Revision spans: each (period, published) value holds until that period's next revision.
    rev = known.groupBy(*KEY, "period", F.col("published").alias("rev_pub")).agg(F.max("value").alias("value"))
    rw = Window.partitionBy(*KEY, "period").orderBy("rev_pub")
    rev = rev.withColumn("rev_end", F.lead("rev_pub").over(rw))
    cond = [
        wanted[INST] == rev[INST],
        wanted["field"] == rev["field"],
        wanted["period"] == rev["period"],
        rev["rev_pub"] <= wanted["published"],
        rev["rev_end"].isNull() | (rev["rev_end"] > wanted["published"]),
    ]
    looked = wanted.join(rev, cond, "left").select(wanted[INST], wanted["field"], wanted["published"], rev["value"])
    events = looked.groupBy(*KEY, "published").agg(
        F.count("value").cast("int").alias("n_known"), F.avg("value").alias("avg_value")
    )
    events = events.select(
        *KEY, "published", F.struct(F.when(F.col("n_known") == n_quarters, F.col("avg_value")).alias("mean4"), "n_known").alias("s")
    )
    days = spread_to_days(events, KEY, calendar)
    return days.select(*KEY, "trade_date", F.col("s.mean4").alias("mean4"), F.col("s.n_known").alias("n_known"))


def quarters_as_known(facts: DataFrame, lags: Sequence[int]) -> DataFrame:
    """``(instrument, published, period, values)`` at every publication date of one quarterly field.

    ``period`` is the greatest quarter known by then.  ``values`` has, for each
    of ``lags``, the value of the quarter so many before it, as published last
    by that date (ties: the greatest), or NULL.  A restated old quarter thus
    changes the values from its own publication on.
    """
    known = facts.where(F.col("value").isNotNull() & ~F.isnan("value") & F.col("published").isNotNull())
    so_far = Window.partitionBy(INST).orderBy("published").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = known.select(INST, "published", F.max("period").over(so_far).alias("latest")).distinct()
    places = F.array(*[F.struct(F.lit(i).alias("place"), previous_quarter(F.col("latest"), k).alias("period")) for i, k in enumerate(lags)])
    wanted = latest.select(INST, "published", "latest", F.inline(places))
    versions = known.groupBy(INST, "period", F.col("published").alias("since")).agg(F.max("value").alias("value"))
    versions = versions.withColumn("until", F.lead("since").over(Window.partitionBy(INST, "period").orderBy("since")))
    valid = (F.col("since") <= F.col("published")) & (F.col("until").isNull() | (F.col("until") > F.col("published")))
    at = [INST, "period"]
    met = wanted.join(versions, at).where(valid).select(INST, "published", "place", "value")
    rows = wanted.join(met, [INST, "published", "place"], "left")
    values = F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"])
    return rows.groupBy(INST, "published", F.col("latest").alias("period")).agg(values.alias("values"))


def valuation_factors(closes: DataFrame, facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(instrument, trade_date, period, eps4, earnings_yield, sales_growth)`` for every row of ``closes``.

    ``closes`` has (instrument, trade_date, close), ``facts`` is a revision
    log.  Earnings per share are summed over the latest four quarters, if all
    are known, and divided by the latest close; revenue is compared with that
    of a year before.
    """
    def daily(field: str, lags: Sequence[int], *cols: Column) -> DataFrame:
        return spread_to_days(quarters_as_known(facts.where(F.col("field") == field), lags), [INST], calendar).select(INST, "trade_date", *cols)

    values, day = F.col("values"), [INST, "trade_date"]
    total = F.when(~F.exists(values, lambda x: x.isNull()), F.aggregate(values, F.lit(0.0), lambda a, x: a + x))
    earnings = daily("eps_q", range(4), F.col("period"), total.alias("eps4"))
    sales = daily("revenue_q", (0, 4), (F.try_divide(values[0], values[1]) - 1).alias("sales_growth"))
    latest = F.last("close", ignorenulls=True).over(Window.partitionBy(INST).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0))
    rows = closes.select(*day, latest.alias("close")).join(earnings, day, "left").join(sales, day, "left")
    return rows.select(*day, "period", "eps4", F.try_divide("eps4", "close").alias("earnings_yield"), "sales_growth")
