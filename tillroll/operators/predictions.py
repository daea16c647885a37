"""What customers may do next, judged by the baskets filed before a cut-off date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import filing_day
from tillroll.operators.itemsets import basket_sets, product_pairs
from tillroll.operators.joins import BROADCAST_MAX_ROWS, join_dimension
from tillroll.session import stored

#: Customers with more baskets in half of the past (such as a guest account) do not shape the model.
USUAL_BASKETS = 50
#: Baskets that a product's own share of all baskets counts for, beside those it was seen in.
PRIOR_BASKETS = 100
#: The first section of a product's partners holds ranks 1 to 16, the last one kept in copies those up to 1024.
FIRST_SECTION, LAST_COPIED_SECTION = 2, 5
#: A popular product's first partners are kept once for so many baskets.
BUYERS_PER_COPY = 10_000


def return_probabilities(baskets: DataFrame, cutoff: int = 20220601, horizon_days: int = 30) -> DataFrame:
    """``customer_id, probability, returned`` for each customer with a basket before ``cutoff``.

    ``probability`` is the chance of a basket in the ``horizon_days`` from the cut-off on. It
    assumes that each customer buys at a rate of their own and that rates follow a gamma
    distribution. Its two parameters come from how baskets in the second half of the past
    follow those in the first; later rows serve ``returned`` only.
    """
    day, end = filing_day("date"), filing_day(F.lit(cutoff))
    known = baskets.where("customer_id is not null").select("customer_id", day.alias("day"), (F.col("date") < cutoff).alias("past"))
    half = known.where("past").agg(F.greatest(F.datediff(end, F.min("day")) / 2, F.lit(1.0))).scalar()
    late = F.col("past") & (F.datediff(end, "day") <= half)
    per_customer = known.groupBy("customer_id").agg(
        F.count_if("past").alias("n"), F.count_if(late).alias("second"), F.max((~F.col("past")).cast("int")).alias("returned")
    ).where("n > 0")
    usual = per_customer.select((F.col("n") - F.col("second")).alias("first"), "second").where(F.col("first").between(1, USUAL_BASKETS))
    slope = F.least(F.greatest(F.coalesce(F.try_divide(F.covar_pop("first", "second"), F.var_pop("first")), F.lit(0.5)), F.lit(0.01)), F.lit(0.99))
    fit = usual.agg(slope.alias("slope"), F.avg("first").alias("first"), F.avg("second").alias("second"))
    # the expected second half is (shape + first) / (rate + 1), with time in halves of the past
    shape = F.greatest(F.coalesce(F.col("second") / F.col("slope") - F.col("first"), F.lit(1.0)), F.lit(0.01))
    model = fit.select(F.struct(shape.alias("shape"), (1 / F.col("slope") - 1).alias("rate"))).scalar()
    quiet = F.pow((model["rate"] + 2) / (model["rate"] + 2 + F.lit(horizon_days) / half), model["shape"] + F.col("n"))
    return per_customer.select("customer_id", (1 - quiet).alias("probability"), "returned")


def recommend_products(baskets: DataFrame, cutoff: int = 20220601, k: int = 5) -> DataFrame:
    """``customer_id, rank, product_id``: the ``k`` products that each customer may buy next.

    Only products that someone, but not this customer, bought before ``cutoff`` qualify. A
    product's score is its share of all baskets or, if larger, its share of the baskets that
    hold a product the customer has bought; shares seen in few baskets are drawn towards
    the former. Equal scores rank by id. Customers get fewer than ``k`` only if fewer qualify.
    """
    past = baskets.where(F.col("date") < cutoff)
    total = past.agg(F.count("*")).scalar()
    sold = basket_sets(past).select(F.explode("items").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("baskets"))
    # one row per catalogue product; from here on its place stands for its id
    popular = stored(sold.select("product_id", "baskets", F.row_number().over(Window.orderBy(F.desc("baskets"), "product_id")).alias("place")))
    bound = {"max_broadcast_rows": BROADCAST_MAX_ROWS}
    bought = past.where("customer_id is not null").select("customer_id", F.explode(F.array_distinct(F.col("items")["product_id"])).alias("product_id"))
    bought = join_dimension(bought.where("product_id is not null").distinct(), popular, "product_id", "inner", **bound)
    bought = stored(bought.select("customer_id", "place", "baskets"))

    # the most popular products that are missing among those bought
    own = bought.groupBy("customer_id").agg(F.collect_list("place").alias("own"))
    reach = F.size("own") + k
    missing = F.slice(F.array_except(F.sequence(F.lit(1), F.least(reach, F.lit(popular.count()).cast("int"))), "own"), 1, k)
    share = (F.col("baskets") / total).alias("score")
    missed = own.select("customer_id", reach.alias("reach"), F.explode(missing).alias("place"))
    general = stored(join_dimension(missed, popular.select("place", "baskets"), "place", "inner", **bound).select("customer_id", "reach", "place", share))

    # a customer's own products can fill as many ranks among a product's partners, and k others already have the least general score
    least = general.groupBy("customer_id").agg(F.min("score").alias("least"), F.max("reach").alias("reach"))
    wanted = bought.join(least, "customer_id").withColumn("section", F.explode(F.sequence(F.lit(FIRST_SECTION), _section("reach"))))
    wanted = wanted.select("customer_id", "place", "section", "least", "reach", F.pmod(F.xxhash64("customer_id"), _copies()).alias("copy"))
    partners = _partners(past, popular, total, bound)
    near = wanted.join(partners, ["place", "section", "copy"]).where("score >= least and partner_rank <= reach")
    related = near.groupBy("customer_id", F.col("partner").alias("place")).agg(F.max("score").alias("score"))
    related = related.join(bought, ["customer_id", "place"], "left_anti").select("customer_id", "place", "score")

    scored = general.select("customer_id", "place", "score").union(related).groupBy("customer_id", "place").agg(F.max("score").alias("score"))
    named = join_dimension(scored, popular.select("place", "product_id"), "place", "inner", **bound)
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return named.select("customer_id", F.row_number().over(best).alias("rank"), "product_id").where(F.col("rank") <= k)


def _section(rank: str) -> Column:
    """Partners are read in sections, each with ranks up to four times those of the one before."""
    return F.greatest(F.lit(FIRST_SECTION), F.ceil(F.log2(rank) / 2).cast("int"))


def _copies() -> Column:
    """In how many copies a section is kept, so that the buyers of a popular product are dealt over as many tasks."""
    return F.when(F.col("section") <= LAST_COPIED_SECTION, F.ceil(F.col("baskets") / BUYERS_PER_COPY)).otherwise(F.lit(1))


def _partners(past: DataFrame, popular: DataFrame, total: int, bound: dict) -> DataFrame:
    """For each product those bought with it at least as often as by chance, ranked by score.

    The others score no more than their share of all baskets, which counts anyway.
    """
    pairs = product_pairs(past)
    for side in "ab":
        product = popular.select(F.col("product_id").alias(f"product_{side}"), F.struct("place", F.col("baskets").alias("sold")).alias(side))
        pairs = join_dimension(pairs, product, f"product_{side}", "inner", **bound).drop(f"product_{side}")
    likely = pairs.where(F.col("baskets") * total >= F.col("a.sold") * F.col("b.sold"))
    both = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    drawn = (F.col("together") + PRIOR_BASKETS * F.col("s.y.sold") / total) / (F.col("s.x.sold") + PRIOR_BASKETS)
    links = likely.select(F.col("baskets").alias("together"), both.alias("s"))
    links = links.select(F.col("s.x.place").alias("place"), F.col("s.x.sold").alias("baskets"), F.col("s.y.place").alias("partner"), drawn.alias("score"))
    # equal scores share a rank, so that no section ends between them
    ranked = links.withColumn("partner_rank", F.rank().over(Window.partitionBy("place").orderBy(F.desc("score"))))
    ranked = ranked.withColumn("section", _section("partner_rank"))
    return ranked.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), _copies() - 1))).drop("baskets")
