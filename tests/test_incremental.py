"""Incremental scoring: stop after a batch, leave a half-written batch behind,
restart, and end with the same list as scoring everything at once."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_root
from tillroll.operators import scoring
from tillroll.plans import jobs
from tillroll.sources import io
from tillroll.tables import Tables


def test_restart_skips_done_dates_and_redoes_unfinished(spark, tmp_dir, monkeypatch):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    raw = os.path.join(tmp_dir, "raw")
    processed = os.path.join(tmp_dir, "processed")
    jobs.export_raw_root(t.baskets, t.customers, t.products, raw)

    first = jobs.incremental_scoring_job(spark, raw, processed, max_batches=1, dates_per_batch=10)
    done = jobs.done_dates(spark, processed)
    assert len(done) == 10 and first is not None

    # A batch that stopped half way: its sums are stored, its dates are not recorded.
    pending = [d for d in jobs.raw_dates(spark, os.path.join(raw, "pos")) if d >= 20220601 and d not in {x for x, _ in done}]
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "score_orders", lambda _: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            jobs.incremental_scoring_job(spark, raw, processed, dates_per_batch=3)
    assert len(jobs.done_dates(spark, processed)) == 10

    final = jobs.incremental_scoring_job(spark, raw, processed, dates_per_batch=10)
    recorded = [d for d, _ in jobs.done_dates(spark, processed)]
    assert len(recorded) == len(set(recorded))
    assert set(recorded) == set(d for d in jobs.raw_dates(spark, os.path.join(raw, "pos")) if d >= 20220601)
    got = io.read_table(spark, "parquet", final).collect()
    assert_same_rows(got, scoring.score_customers(t.baskets, t.products).collect())
    again = jobs.incremental_scoring_job(spark, raw, processed, dates_per_batch=10)
    assert again == final
    assert spark.read.parquet(os.path.join(processed, "progress")).where(F.col("date") == pending[0]).count() == 1


def test_an_older_date_that_arrives_late_counts(spark, tmp_dir):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    raw, processed = f"{tmp_dir}/raw", f"{tmp_dir}/processed"
    jobs.export_raw_root(t.baskets.where("date >= 20220620"), t.customers, t.products, raw)
    jobs.incremental_scoring_job(spark, raw, processed, dates_per_batch=50)
    io.write_baskets_json(t.baskets.where("date < 20220620"), f"{raw}/pos", mode="append")
    final = jobs.incremental_scoring_job(spark, raw, processed, dates_per_batch=50)
    assert_same_rows(spark.read.parquet(final).collect(), scoring.score_customers(t.baskets, t.products).collect())
