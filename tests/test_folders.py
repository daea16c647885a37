"""Small basket files merged into large ones, also across a stop."""

import os
import uuid

import pytest

from conftest import data_root
from tillroll.sources import folders as module
from tillroll.sources.folders import BasketFolders, folder_summary
from tillroll.tables import BASKET_COLUMNS, Tables


def counts(folders):
    return {r["date"]: tuple(r)[1:] for r in folder_summary(folders).collect()}


def same(folders, baskets):
    got = folders.read().select(*BASKET_COLUMNS)
    return got.exceptAll(baskets).count() == baskets.exceptAll(got).count() == 0


def all_files(root):
    return {os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files if f.startswith("part-") and "_loads" not in folder}


def test_merging_keeps_every_record(spark, tmp_dir):
    baskets = Tables(spark, os.path.join(data_root(), "odd")).baskets
    folders = BasketFolders(spark, f"{tmp_dir}/pos")
    folders.add(baskets.where("date % 2 = 0"), records_per_file=20)
    folders.add(baskets.where("date % 2 = 1 or date % 3 = 0"), records_per_file=20)
    small = counts(folders)
    folders.compact(records_per_file=50)
    merged = counts(folders)
    assert {d: c[:2] for d, c in merged.items()} == {d: c[:2] for d, c in small.items()}
    assert all(files == -(-n // 50) for n, _, files in merged.values())
    assert same(folders, baskets.where("date % 2 = 0").union(baskets.where("date % 2 = 1 or date % 3 = 0")))
    files = all_files(f"{tmp_dir}/pos")
    assert len(files) == sum(c[2] for c in merged.values())  # the small files are gone
    assert folders.compact(records_per_file=50) == [] and all_files(f"{tmp_dir}/pos") == files


def test_a_stop_before_the_log_entry_changes_nothing(spark, tmp_dir, monkeypatch):
    baskets = Tables(spark, os.path.join(data_root(), "sf0.001")).baskets
    folders = BasketFolders(spark, f"{tmp_dir}/pos")
    folders.add(baskets, records_per_file=5)
    with monkeypatch.context() as patch:
        patch.setattr(BasketFolders, "_record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            folders.compact()
    assert same(folders, baskets)
    later = BasketFolders(spark, f"{tmp_dir}/pos")  # another run: not its files to remove
    assert later.compact() == sorted(counts(folders))
    assert same(later, baskets) and {c[2] for c in counts(later).values()} == {1}


def test_unparseable_lines_stay(spark, tmp_dir):
    folders = BasketFolders(spark, f"{tmp_dir}/pos")
    folders.add(Tables(spark, os.path.join(data_root(), "sf0.001")).baskets.where("date = 20220601"), records_per_file=5)
    broken = '{"customer_id": "half a record made up for the test'
    (load,) = os.listdir(f"{tmp_dir}/pos/date=20220601")
    with open(f"{tmp_dir}/pos/date=20220601/{load}/part-x.json", "w") as file:
        file.write(broken + "\n")
    folders.compact()
    assert spark.read.text(f"{tmp_dir}/pos/date=20220601").where("value like '%made up%'").first()["value"] == broken


def test_small_files_are_written_without_companions(spark, tmp_dir):
    baskets = Tables(spark, os.path.join(data_root(), "sf0.001")).baskets
    folders = BasketFolders(spark, f"{tmp_dir}/pos")
    folders.add(baskets, records_per_file=5)
    names = [name for folder, _, files in os.walk(f"{tmp_dir}/pos") if "load=" in folder for name in files]
    assert len(names) == sum(c[2] for c in counts(folders).values()) and same(folders, baskets)


@pytest.mark.parametrize("name,value", [("_mounted_folder", lambda *_: None), ("SMALL_FILE_BYTES", 0), ("DATES_AT_A_TIME", 40)])
def test_other_stores_and_sizes_give_the_same_files(spark, tmp_dir, monkeypatch, name, value):
    monkeypatch.setattr(module, name, value)
    baskets = Tables(spark, os.path.join(data_root(), "sf0.001")).baskets
    folders = BasketFolders(spark, f"{tmp_dir}/pos")
    folders.add(baskets, records_per_file=5)
    folders.compact(records_per_file=4)
    assert same(folders, baskets) and all(files == -(-n // 4) for n, _, files in counts(folders).values())


@pytest.mark.parametrize("task_bytes", [0, module.TASK_BYTES])
def test_merging_reads_each_record_once(spark, tmp_dir, monkeypatch, task_bytes):
    baskets = Tables(spark, os.path.join(data_root(), "odd")).baskets
    folders = BasketFolders(spark, f"{tmp_dir}/pos")
    folders.add(baskets, records_per_file=5)
    os.mkdir(f"{tmp_dir}/read")
    lines_of = module._numbered_lines

    def noted(batches):
        for batch in lines_of(batches):
            with open(f"{tmp_dir}/read/{uuid.uuid4().hex}-{batch.num_rows}", "x"):
                yield batch

    monkeypatch.setattr(module, "_numbered_lines", noted)
    monkeypatch.setattr(module, "TASK_BYTES", task_bytes)
    folders.compact(records_per_file=15)
    assert sum(int(name.split("-")[1]) for name in os.listdir(f"{tmp_dir}/read")) == baskets.count()
    assert same(folders, baskets) and all(files == -(-n // 15) for n, _, files in counts(folders).values())
    per_file = folders.read().groupBy("_metadata.file_path").count()
    assert per_file.where("count > 15").isEmpty()
