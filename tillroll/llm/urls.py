"""Allow and block rules for the hosts and paths of URLs."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: URLs that one task judges at a time, about.
BLOCK_ROWS = 50_000
#: Sampled keys per block, from which the blocks' bounds are chosen.
SAMPLES_PER_BLOCK = 40
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z as a-z."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a slash, which no host holds.

    The key of a host is a prefix of the keys of all its subdomains, which so follow it
    in sorted order without a gap.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def _sweep(urls: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Walks through sorted URLs and rules; the rules on the stack enclose the current host."""
    by_host = {key: dict(zip(g["rule_path"], zip(g["rule"], g["verdict"]))) for key, g in rules.groupby("key", sort=True)}
    ahead = iter([*by_host.items(), (None, {})])
    following, stack = next(ahead), []
    urls = urls.sort_values("key", kind="stable")
    rule, verdict = [], []
    for key, path in zip(urls["key"], urls["path"]):
        while following[0] is not None and following[0] <= key:
            while stack and not following[0].startswith(stack[-1][0]):
                stack.pop()
            lengths = sorted({len(p) for p in following[1]}, reverse=True)
            stack.append((*following, lengths))
            following = next(ahead)
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        found = (None, None)
        for _, paths, lengths in reversed(stack):
            fits = next((paths[path[:n]] for n in lengths if path[:n] in paths and len(path) >= n), None)
            if fits and (found[0] is None or len(fits[0]) > len(found[0])):
                found = fits
        rule.append(found[0])
        verdict.append(found[1])
    return urls.assign(rule=rule, verdict=verdict)


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains if the
    URL's path starts with the rule's; the longest rule wins, counted in characters of
    host and path. ``rule`` is its host and path joined, or null where none fits; the
    verdict is then ``default``. Null URLs and those without ``://`` have an empty host
    and path, which no rule fits. Of rules with equal host and path, ``block`` wins over
    ``allow``. Rules with a null are ignored. Repeated rows are judged one by one.

    A range join of sorted keys: with its labels reversed, a host and its subdomains are
    one interval. The URLs are dealt into blocks by ranges of keys, a frequent host into
    several, and each rule goes to the blocks that its interval meets. A sweep through
    a block keeps the enclosing rules on a stack.
    """
    url = F.col(url_col)
    urls = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    # a random but repeatable end spreads the URLs of one host over its blocks
    spread = F.concat(host_key(F.col("host")), F.lit("\x00"), F.hex(F.xxhash64("page_id", "path")))
    urls = urls.withColumn("key", host_key(F.col("host"))).withColumn("spread", spread)
    blocks = 1 + urls.count() // BLOCK_ROWS
    bounds: list[str] = []
    if blocks > 1:
        share = SAMPLES_PER_BLOCK / BLOCK_ROWS
        sample = sorted(r[0] for r in urls.where(F.pmod(F.xxhash64("spread"), F.lit(1 << 20)) < share * (1 << 20)).select("spread").collect())
        bounds = sorted({sample[len(sample) * k // blocks] for k in range(1, blocks)}) if sample else []

    @F.pandas_udf("int")
    def block_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((bisect_right(bounds, k) for k in keys), np.int32, len(keys)))

    @F.pandas_udf("array<int>")
    def blocks_of(keys: pd.Series) -> pd.Series:
        # the keys that start with the rule's come before it with its last slash raised by one
        return pd.Series([list(range(bisect_right(bounds, k), bisect_left(bounds, k[:-1] + "0") + 1)) for k in keys])

    named = rules.where("host != ''").select(
        host_key(F.translate("host", UPPER, LOWER)).alias("key"), F.col("path").alias("rule_path"),
        F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"), "verdict",
    ).dropna()
    named = named.groupBy("key", "rule_path", "rule").agg(F.max("verdict").alias("verdict"))
    named = named.withColumn("block", F.explode(blocks_of("key")))

    def judge(urls: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
        columns = ["page_id", "host", "path", "rule", "verdict"]
        if urls.empty:
            return pd.DataFrame(columns=columns, dtype=object)
        found = _sweep(urls, rules)
        return found.assign(verdict=found["verdict"].fillna(default))[columns]

    kind = urls.schema["page_id"].dataType.simpleString()
    return (
        urls.select("page_id", "host", "path", "key", block_of("spread").alias("block"))
        .groupBy("block")
        .cogroup(named.groupBy("block"))
        .applyInPandas(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
    )
