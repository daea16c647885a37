"""How the baseline and the special customers moved from one daily scoring run to the next.

A run scores all baskets filed by its day. Instead of one scoring pass per day, each order is
followed through its *versions*: a filing changes the order's average, which then holds until
its next filing. All runs are read off the versions, so the work grows with the filings and
not with filings times days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.costs import exact_ratio
from tillroll.operators.lines import DEFAULT_START_DATE, filter_since, flatten_baskets
from tillroll.operators.scoring import ORDER_KEY, priced_line_sums

#: Runs whose flags share one 64-bit integer.
RUNS_PER_WORD = 60
_AVERAGE_SUM = "decimal(38,18)"


def order_versions(baskets: DataFrame, products: DataFrame, start_date: int = DEFAULT_START_DATE) -> DataFrame:
    """``customer_id, order_number, date, until, first, average``: each order's exact average from
    one filing date on, until the next (null for the latest); ``first`` marks an order's first."""
    lines = priced_line_sums(flatten_baskets(filter_since(baskets, start_date)), products)
    filed = lines.groupBy(*ORDER_KEY, "date").agg(F.sum("line_cost_exact").alias("cost"), F.sum("line_units_exact").alias("units"))
    by_date = Window.partitionBy(*ORDER_KEY).orderBy("date")
    return filed.select(
        *ORDER_KEY,
        "date",
        F.lead("date").over(by_date).alias("until"),
        F.lag("date").over(by_date).isNull().alias("first"),
        exact_ratio(F.sum("cost").over(by_date), F.sum("units").over(by_date)).alias("average"),
    )


def _distinct_average_changes(versions: DataFrame) -> DataFrame:
    """Per date by how much the number and the sum of the distinct averages changed."""
    start, end = F.struct("date", F.lit(1).alias("n")), F.struct(F.col("until").alias("date"), F.lit(-1).alias("n"))
    events = versions.where("average is not null").select("average", F.explode(F.array(start, end)).alias("event"))
    events = events.where("event.date is not null").groupBy("average", F.col("event.date").alias("date")).agg(F.sum("event.n").alias("n"))
    holders = F.sum("n").over(Window.partitionBy("average").orderBy("date"))
    change = (holders > 0).cast("int") - (holders - F.col("n") > 0).cast("int")
    moved = events.select("date", F.col("average").cast(_AVERAGE_SUM).alias("average"), change.alias("change"))
    # a product with the change would have fewer decimals
    signed = F.when(F.col("change") > 0, F.col("average")).when(F.col("change") < 0, -F.col("average"))
    return moved.groupBy("date").agg(F.sum("change").alias("averages"), F.sum(signed).alias("total"))


def _runs(dates: DataFrame, versions: DataFrame) -> DataFrame:
    """``run_date, orders, baseline`` for each of the distinct ``dates``, in their order."""
    new = versions.where("first").groupBy("date").agg(F.count("*").alias("new"))
    daily = dates.join(new, "date", "left").join(_distinct_average_changes(versions), "date", "left")
    so_far = Window.orderBy("date")  # one row per day
    return daily.select(
        F.col("date").alias("run_date"),
        F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("orders"),
        F.try_divide(F.sum("total").over(so_far).cast(_AVERAGE_SUM), F.sum("averages").over(so_far).cast("decimal(20,0)")).alias("baseline"),
    ).orderBy("run_date")


def _run_words(runs: list) -> Column:
    """The runs in groups of ``RUNS_PER_WORD``, each led by the run before the group."""
    ahead = [(0, None), *((r["run_date"], r["baseline"]) for r in runs)]
    words = []
    for word, start in enumerate(range(0, len(runs), RUNS_PER_WORD)):
        days = [F.struct(F.lit(d).alias("date"), F.lit(b).cast(_AVERAGE_SUM).alias("baseline")) for d, b in ahead[start : start + RUNS_PER_WORD + 1]]
        words.append(F.struct(F.lit(word).alias("word"), F.array(*days).alias("runs")))
    return F.array(*words)


def scoring_history(baskets: DataFrame, versions: DataFrame, start_date: int = DEFAULT_START_DATE) -> DataFrame:
    """One row per filing date: ``run_date, orders, baseline, special_customers, gained, lost``.

    ``versions`` is the result of ``order_versions`` and is read several times, so store it
    first. A customer is special in a run if one of their orders then has an average above
    that run's baseline. Each customer's runs are flagged in the bits of a few integers,
    which combine before the shuffle. Only one row per filing date comes to the driver.
    """
    spark = baskets.sparkSession
    runs = _runs(filter_since(baskets, start_date).select("date").distinct(), versions).collect()
    columns = "run_date int, run int, orders long, baseline double"
    rows = [(r["run_date"], n, r["orders"], None if r["baseline"] is None else float(r["baseline"])) for n, r in enumerate(runs)]
    listed = spark.createDataFrame(rows, columns)
    if not runs:
        return listed.select("run_date", "orders", "baseline", *(F.lit(0).cast("long").alias(c) for c in ("special_customers", "gained", "lost")))

    def holds(run: Column) -> Column:
        """Whether the order's version is the current one in a run and above its baseline."""
        current = (run["date"] >= F.col("date")) & (F.col("until").isNull() | (run["date"] < F.col("until")))
        return F.coalesce(current & (F.col("average") > run["baseline"]), F.lit(False))

    scored = versions.where("customer_id is not null and order_number is not null and average is not null")
    words = F.filter(_run_words(runs), lambda w: F.exists(w["runs"], holds))
    flags = F.aggregate("word.runs", F.lit(0).cast("long"), lambda bits, run: bits * 2 + holds(run).cast("long"))
    flagged = scored.select("customer_id", "date", "until", "average", F.explode(words).alias("word")).select(
        "customer_id", F.col("word.word").alias("word"), F.size("word.runs").alias("size"), flags.alias("flags")
    )
    customers = flagged.groupBy("customer_id", "word", "size").agg(F.bit_or("flags").alias("flags"))
    alike = customers.groupBy("word", "size", "flags").agg(F.count("*").alias("n"))
    each = alike.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("place"))
    now, before = F.getbit("flags", F.col("size") - 1 - F.col("place")), F.getbit("flags", F.col("size") - F.col("place"))
    counts = each.groupBy((F.col("word") * RUNS_PER_WORD + F.col("place") - 1).alias("run")).agg(
        F.sum(F.col("n") * now).alias("special_customers"),
        F.sum(F.when((now == 1) & (before == 0), F.col("n"))).alias("gained"),
        F.sum(F.when((now == 0) & (before == 1), F.col("n"))).alias("lost"),
    )
    figures = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("special_customers", "gained", "lost")]
    return listed.join(counts, "run", "left").select("run_date", "orders", "baseline", *figures)
