"""Repeatable synthetic retail tables generated on the cluster.

Every table starts from ``spark.range``; every random draw is a uniform derived from
a 64-bit hash of ``(seed, purpose, row id)``, so the output depends only on the seed
and the sizes - not on partitioning, task order or retries - and any row can be
recomputed on its own. A drawn row index maps to its id through the generated customer
and product tables, whose names are hashed once per row and not once per purchase.

* customers: unique names built from word lists, a name-derived id and a city;
* products: word-built names with a model code (names and ids may repeat) and a
  Gamma(6, 5) cost, drawn as ``-5 x (ln u1 + ... + ln u6)``;
* baskets: a customer and 1..n lines of (product, quantity) per basket, drawn with
  replacement, a purchase moment in a date range and a unique 13-digit EAN order
  number; filed on the purchase day. Ids of short tables are looked up in a list that
  every task holds, so that baskets are built in place; those of long tables are joined;
* purchases: the same line draws as flat rows with a ``yyyy-MM-dd`` day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.keys import name_key

# Given names, family names and cities used for synthetic customers (invented).
GIVEN_NAMES = [
    "Ada", "Bram", "Cora", "Dmitri", "Elin", "Farid", "Greta", "Hugo", "Ines", "Jonas",
    "Kaia", "Lior", "Maren", "Nils", "Odile", "Pavel", "Quinn", "Rosa", "Soren", "Tove",
    "Ugo", "Vera", "Wim", "Xenia", "Yusuf", "Zelda", "Émile", "Åsa", "Łucja", "Niamh",
]
FAMILY_NAMES = [
    "Ashgrove", "Brightwater", "Coldbrook", "Dunmore", "Eastleigh", "Fairholm", "Greyfield",
    "Hollins", "Ironside", "Juniper", "Kettleby", "Larkspur", "Marlow", "Northcote",
    "Oakhurst", "Pennyworth", "Quarrie", "Rowntree", "Stonebridge", "Thistlewood",
    "Underhill", "Valmont", "Westbrook", "Yarrow",
]
CITIES = [
    "Alderport", "Brackenfield", "Cinderford", "Dovermere", "Elmstead", "Fernhollow",
    "Glenmoor", "Harrowgate", "Ivybridge", "Kestrel Bay", "Lowmarsh", "Millbrook",
    "Northwick", "Oakvale", "Pinecrest", "Redhaven",
]
# Words for synthetic product names (invented).
ADJECTIVES = [
    "amber", "brisk", "compact", "dusky", "elegant", "faint", "glossy", "handy", "ivory",
    "jolly", "keen", "lucid", "matte", "nimble", "olive", "plush", "quiet", "rustic",
    "silky", "sturdy", "tidy", "vivid", "woven", "zesty",
]
NOUNS = [
    "bracket", "dongle", "gizmo", "hinge", "kettle", "lantern", "module", "pouch",
    "sensor", "spindle", "sprocket", "trellis", "valve", "widget",
]

_TWO_52 = float(2**52)
#: EAN-13 order numbers: twelve digits and a check digit.
MAX_BASKETS = 10**12
#: Ids of a table with at most so many rows are handed to every task as one list (about 5 MB).
MAX_LISTED_IDS = 100_000


def uniform(seed: int, purpose: str, *ids) -> Column:
    """A uniform draw in (0, 1) from a hash of the seed, a purpose label and ids."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *ids)
    return (F.pmod(h, F.lit(2**52)).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def pick(words: list[str], u: Column) -> Column:
    """The word at index ``floor(u x len(words))`` of a fixed list."""
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.floor(u * F.lit(len(words))) + F.lit(1)).cast("int"))


def _code(seed: int, purpose: str, i: Column) -> Column:
    letters = F.array(*[F.lit(c) for c in "abcdefghijklmnopqrstuvwxyz"])
    l1 = F.element_at(letters, (F.floor(uniform(seed, purpose + ":l1", i) * 26) + 1).cast("int"))
    l2 = F.element_at(letters, (F.floor(uniform(seed, purpose + ":l2", i) * 26) + 1).cast("int"))
    digits = F.lpad((F.floor(uniform(seed, purpose + ":d", i) * 900) + 100).cast("string"), 3, "0")
    return F.concat(l1, l2, digits)


def hash_seed(seed: int) -> int:
    """A stable integer mix of the seed (Python's ``hash`` of str is salted)."""
    x = (int(seed) * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
    return x ^ (x >> 31)


def customer_name(i: Column, seed: int) -> Column:
    """The unique name of customer ``i``.

    Index ``j = i + offset`` (offset derived from the seed) takes the given name
    ``j mod G``, the family name ``(j div G) mod F`` and, past ``G x F`` indexes, a
    generation suffix - a one-to-one map from indexes to names.
    """
    g, f = len(GIVEN_NAMES), len(FAMILY_NAMES)
    j = i + F.lit(abs(hash_seed(seed)) % (g * f))
    given = F.element_at(F.array(*[F.lit(w) for w in GIVEN_NAMES]), (F.pmod(j, F.lit(g)) + 1).cast("int"))
    family = F.element_at(F.array(*[F.lit(w) for w in FAMILY_NAMES]), (F.pmod(F.floor(j / g), F.lit(f)) + 1).cast("int"))
    generation = F.floor(j / (g * f))
    return F.when(generation == 0, F.concat_ws(" ", given, family)).otherwise(
        F.concat_ws(" ", given, family, (generation + 1).cast("string"))
    )


def product_name(i: Column, seed: int) -> Column:
    """The name of catalogue row ``i``: a drawn form (20% ``adj adj-noun``, 13%
    ``adj-noun``, 67% ``adj noun``) and a model code. Names can repeat."""
    form = uniform(seed, "form", i)
    a1 = pick(ADJECTIVES, uniform(seed, "adj1", i))
    a2 = pick(ADJECTIVES, uniform(seed, "adj2", i))
    noun = pick(NOUNS, uniform(seed, "noun", i))
    words = (
        F.when(form < 0.20, F.concat(a1, F.lit(" "), a2, F.lit("-"), noun))
        .when(form < 0.33, F.concat(a1, F.lit("-"), noun))
        .otherwise(F.concat(a1, F.lit(" "), noun))
    )
    return F.concat_ws(" ", words, _code(seed, "code", i))


def product_cost(i: Column, seed: int) -> Column:
    """Gamma(shape 6, scale 5) cost of catalogue row ``i``: ``-5 x (ln u1 + ... + ln u6)``."""
    return F.lit(-5.0) * sum((F.ln(uniform(seed, f"cost{k}", i)) for k in range(6)), F.lit(0.0))


def generate_customers(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` customers: ``customer_index``, a unique ``name``, its ``customer_id`` and a city."""
    i = F.col("id")
    base = spark.range(int(n)).select(
        i.alias("customer_index"),
        customer_name(i, seed).alias("name"),
        pick(CITIES, uniform(seed, "city", i)).alias("city"),
    )
    return base.select("customer_index", "name", name_key("name").alias("customer_id"), "city")


def generate_products(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` catalogue rows: ``product_index``, ``product_name``, ``product_id``, ``cost``."""
    i = F.col("id")
    base = spark.range(int(n)).select(
        i.alias("product_index"), product_name(i, seed).alias("product_name"), product_cost(i, seed).alias("cost")
    )
    return base.select("product_index", "product_name", name_key("product_name").alias("product_id"), "cost")


def ean13(number12: Column) -> Column:
    """Append the EAN-13 check digit to a 12-digit text."""
    digits = [F.substring(number12, k, 1).cast("int") for k in range(1, 13)]
    weighted = sum((d * F.lit(3 if k % 2 == 1 else 1) for k, d in enumerate(digits)), F.lit(0))
    check = F.pmod(F.lit(10) - F.pmod(weighted, F.lit(10)), F.lit(10))
    return F.concat(number12, check.cast("string"))


def generate_baskets(
    spark: SparkSession,
    n_customers: int,
    n_products: int,
    n_baskets: int,
    seed: int = 42,
    lines_min: int = 1,
    lines_max: int = 10,
    amount_max: int = 10,
    date_min: dt.date = dt.date(2022, 1, 1),
    date_max: dt.date = dt.date(2022, 12, 31),
) -> DataFrame:
    """``n_baskets`` nested basket records, filed on their purchase day.

    Every draw is a function of the basket's number, so a basket is built in place from its
    row of ``spark.range``. Only ids of tables beyond ``MAX_LISTED_IDS`` rows need a join:
    one shuffle of the baskets for customers, and one of the lines and back for products.
    More baskets than there are order numbers are an error.
    """
    if n_baskets > MAX_BASKETS:
        raise ValueError(f"order numbers suffice for {MAX_BASKETS} baskets")
    days = (date_max - date_min).days + 1
    b = F.col("id")
    n_lines = (F.floor(uniform(seed, "lines", b) * (lines_max - lines_min + 1)) + lines_min).cast("int")
    day = F.date_add(F.lit(date_min), F.floor(uniform(seed, "day", b) * days).cast("int"))
    second = F.floor(uniform(seed, "second", b) * 86400).cast("int")
    moment = F.concat(
        F.date_format(day, "yyyyMMdd"),
        F.lpad(F.floor(second / 3600).cast("string"), 2, "0"),
        F.lpad(F.floor(F.pmod(second, F.lit(3600)) / 60).cast("string"), 2, "0"),
        F.lpad(F.pmod(second, F.lit(60)).cast("string"), 2, "0"),
    )
    draws = F.transform(
        F.sequence(F.lit(1), n_lines),
        lambda k: F.struct(
            (F.floor(uniform(seed, "amount", b, k) * amount_max) + 1).cast("float").alias("amount"),
            F.floor(uniform(seed, "product", b, k) * n_products).cast("long").alias("product_index"),
        ),
    )
    drawn = spark.range(int(n_baskets)).select(
        F.date_format(day, "yyyyMMdd").cast("int").alias("date"),
        F.floor(uniform(seed, "customer", b) * n_customers).cast("long").alias("customer_index"),
        moment.alias("datetime"),
        ean13(F.lpad(b.cast("string"), 12, "0")).alias("order_number"),
        draws.alias("draws"),
    )
    customers = generate_customers(spark, n_customers, seed).select("customer_index", "customer_id")
    products = generate_products(spark, n_products, seed).select("product_index", "product_id")
    named = _with_customer_ids(drawn, customers, n_customers <= MAX_LISTED_IDS)
    return _with_product_ids(named, products, n_products <= MAX_LISTED_IDS).select("date", "customer_id", "datetime", "order_number", "items")


def _listed_ids(table: DataFrame) -> Column:
    """The ids of a table with the columns ``index, id``, in order of its indexes from 0, as one value."""
    index, key = table.columns
    return table.agg(F.array_sort(F.collect_list(F.struct(index, key)))[key]).scalar()


def _with_customer_ids(drawn: DataFrame, customers: DataFrame, listed: bool) -> DataFrame:
    if listed:
        return drawn.withColumn("customer_id", _listed_ids(customers)[F.col("customer_index").cast("int")])
    return drawn.join(customers, "customer_index")


def _with_product_ids(drawn: DataFrame, products: DataFrame, listed: bool) -> DataFrame:
    """The baskets with ``items`` in place of ``draws``."""
    if listed:
        id_of = lambda x: F.col("ids")[x["product_index"].cast("int")].alias("product_id")
        item = lambda x: F.struct(x["amount"].alias("amount"), id_of(x))
        return drawn.withColumn("ids", _listed_ids(products)).withColumn("items", F.transform("draws", item))
    head = [c for c in drawn.columns if c != "draws"]
    lines = drawn.select("order_number", F.posexplode("draws").alias("place", "x")).select("order_number", "place", "x.*")
    items = lines.join(products, "product_index").groupBy("order_number").agg(
        F.array_sort(F.collect_list(F.struct("place", "amount", "product_id"))).alias("x")
    )
    whole = F.transform("x", lambda x: F.struct(x["amount"].alias("amount"), x["product_id"].alias("product_id")))
    return drawn.select(*head).join(items, "order_number").withColumn("items", whole)


def flat_purchases(baskets: DataFrame) -> DataFrame:
    """Generated baskets as a flat purchase log: one row per line with a
    ``yyyy-MM-dd`` day and no order number."""
    lines = baskets.select("customer_id", "date", F.explode("items").alias("item"))
    return lines.select(
        "customer_id",
        F.col("item")["product_id"].alias("product_id"),
        F.col("item")["amount"].cast("long").alias("amount"),
        F.date_format(F.to_date(F.col("date").cast("string"), "yyyyMMdd"), "yyyy-MM-dd").alias("purchase_datetime"),
    )
