"""Command line: ``python -m tillroll <job> ...``.

Jobs:

* ``score RAW PROCESSED [--start-date D] [--format F]`` - score customers from raw
  files and store ``PROCESSED/list``;
* ``price-bands PRODUCTS_CSV TARGET [--threshold T]`` - store the price-band summary;
* ``incremental RAW PROCESSED [--start-date D] [--dates-per-batch N]`` - bring the
  stored scored list up to date with the date folders present;
* ``raw-dataset RAW [--customers N --products N --baskets N --seed S]`` - write a
  synthetic raw root.

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings (master, memory, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tillroll.operators.lines import DEFAULT_START_DATE
from tillroll.operators.pricing import DEFAULT_PRICE_THRESHOLD
from tillroll.plans import jobs
from tillroll.sources.io import DEFAULT_TABLE_FORMAT


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tillroll", description="Retail basket analytics jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)

    score = sub.add_parser("score", help="score customers from raw files")
    score.add_argument("raw_root")
    score.add_argument("processed_root")
    score.add_argument("--start-date", type=int, default=DEFAULT_START_DATE)
    score.add_argument("--format", default=DEFAULT_TABLE_FORMAT)

    bands = sub.add_parser("price-bands", help="store the price-band summary of a catalogue export")
    bands.add_argument("products_csv")
    bands.add_argument("target")
    bands.add_argument("--threshold", type=float, default=DEFAULT_PRICE_THRESHOLD)
    bands.add_argument("--format", default=DEFAULT_TABLE_FORMAT)

    inc = sub.add_parser("incremental", help="update the scored list with new date folders")
    inc.add_argument("raw_root")
    inc.add_argument("processed_root")
    inc.add_argument("--start-date", type=int, default=DEFAULT_START_DATE)
    inc.add_argument("--dates-per-batch", type=int, default=1)

    raw = sub.add_parser("raw-dataset", help="write a synthetic raw root")
    raw.add_argument("raw_root")
    raw.add_argument("--customers", type=int, default=jobs.DatasetSizes.customers)
    raw.add_argument("--products", type=int, default=jobs.DatasetSizes.products)
    raw.add_argument("--baskets", type=int, default=jobs.DatasetSizes.baskets)
    raw.add_argument("--date-min", default=jobs.DatasetSizes.date_min)
    raw.add_argument("--date-max", default=jobs.DatasetSizes.date_max)
    raw.add_argument("--seed", type=int, default=42)
    return p


def run(argv: list[str], spark: SparkSession | None = None) -> str:
    """Run one job and return the path it stored."""
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    if args.job == "score":
        config = jobs.ScoringConfig(args.raw_root, args.processed_root, args.start_date, args.format)
        return jobs.run_scoring(spark, config)
    if args.job == "price-bands":
        return jobs.price_band_job(spark, args.products_csv, args.target, args.threshold, args.format)
    if args.job == "incremental":
        return str(
            jobs.incremental_scoring_job(
                spark, args.raw_root, args.processed_root, args.start_date, dates_per_batch=args.dates_per_batch
            )
        )
    sizes = jobs.DatasetSizes(args.customers, args.products, args.baskets, args.date_min, args.date_max)
    return jobs.raw_dataset_job(spark, args.raw_root, sizes, args.seed).root


def main() -> None:
    print(run(sys.argv[1:]))


if __name__ == "__main__":
    main()
