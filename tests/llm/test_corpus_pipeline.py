"""The stages one after the other on a small made-up corpus."""

import random

from corpus_pipeline import STAGES, drop_exact_copies, drop_near_copies, run

WORDS = [f"word{n}" for n in range(300)]


def test_each_stage_keeps_clean_documents(spark, tmp_dir):
    draw = random.Random(9)
    rows = [(n, " ".join(draw.choices(WORDS, k=150)), "en", "s", 0) for n in range(300)]
    rude = [(n, text + " dungbrain snotfink" * 4, *rest) for n, text, *rest in rows[:60]]  # invented insults
    value = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"  # an invented credential
    secret = (70, rows[70][1] + f' token = "{value}" end', "en", "s", 0)
    copies = [(400, rows[100][1].replace(" ", "\n"), "en", "s", 0), (401, rows[101][1] + " more", "en", "s", 0)]
    odd = [(None, None, None, None, None), (500, "", "en", "s", 0), (None, "some text", None, None, 9)]
    docs = rude + rows[60:70] + [secret] + rows[71:] + copies + odd
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(n, int(n < 60)) for n in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")

    left, ids = spark.read.parquet(f"{tmp_dir}/documents.parquet"), {}
    for name, stage in STAGES[:-1]:
        out = stage(spark, left, tmp_dir)
        assert out.columns == left.columns and out.schema.simpleString() == left.schema.simpleString()
        out.write.parquet(f"{tmp_dir}/{name}")
        left = spark.read.parquet(f"{tmp_dir}/{name}")
        ids[name] = {r.doc_id for r in left.collect()}
    everything = {r[0] for r in docs}
    assert ids["toxicity"] == everything - set(range(60))
    assert ids["exact_dedup"] == ids["toxicity"] - {400, 500}  # the null text stays for the empty one
    assert ids["near_dedup"] == ids["secrets"] == ids["exact_dedup"] - {401}
    text = {r.doc_id: r for r in left.collect()}[70]
    assert value not in text.text and "[secret]" in text.text and text.n_chars == len(text.text)
    assert {r.doc_id for r in run(spark, tmp_dir).collect()} == ids["secrets"]


def test_copies_go_by_row_where_ids_repeat_or_are_missing(spark, tmp_dir):
    draw = random.Random(3)
    a, b, c, d = (" ".join(draw.choices(WORDS, k=150)) for _ in range(4))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d)], "doc_id long, text string")
    want = [(1, a), (2, b), (3, c), (None, d)]
    assert sorted(map(tuple, drop_exact_copies(spark, docs, tmp_dir).collect()), key=str) == sorted(want, key=str)
    near = spark.createDataFrame([(1, a), (2, a + " more"), (2, b), (3, c), (3, c), (None, d), (None, d)], "doc_id long, text string")
    assert sorted(map(tuple, drop_near_copies(spark, near, tmp_dir).collect()), key=str) == sorted(want, key=str)


def test_other_columns_and_odd_texts_pass_every_stage(spark, tmp_dir):
    schema = "doc_id long, text string, row_number int, toxicity string, row string, score int, kept int"
    draw = random.Random(5)
    long = " ".join(draw.choices(WORDS, k=60_000))
    rows = [(1, long, 7, "a", "b", 1, 2), (2, "short", None, None, None, None, None), (3, None, 1, "", "", 0, 0)]
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    for table in (rows, []):
        docs = spark.createDataFrame(table, schema)
        for _, stage in STAGES[:-1]:
            docs = stage(spark, docs, tmp_dir)
            assert docs.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
        assert sorted(map(tuple, docs.collect())) == table
        assert STAGES[-1][1](spark, docs, tmp_dir).select("doc_id").distinct().count() == len(table)
