"""Tables that are replaced as a whole, checked loads, and merged files."""

import datetime as dt
import os

import pytest

from shoplens.operators.clean import clean_events
from shoplens.sources import compact
from shoplens.sources.versions import current_folder, publish, read_current
from tests.golden import golden_raw


def rows(df):
    return sorted(map(str, df.collect()))


def test_readers_see_one_version(spark, tmp_path):
    base = str(tmp_path / "t")
    assert current_folder(spark, base) is None
    with pytest.raises(FileNotFoundError):
        read_current(spark, base, "a")
    publish({"a": spark.range(3), "b": spark.range(30)}, base)
    old = read_current(spark, base, "a")
    publish({"a": spark.range(5), "b": spark.range(50)}, base)
    assert read_current(spark, base, "a").count() == 5 and read_current(spark, base, "b").count() == 50
    assert old.count() == 3  # a reader that had begun is not disturbed


def test_a_failed_write_changes_nothing(spark, tmp_path):
    base = str(tmp_path / "t")
    publish({"a": spark.range(3), "b": spark.range(3)}, base)
    with pytest.raises(Exception, match="stopped on purpose"):
        publish({"a": spark.range(9), "b": spark.range(9).selectExpr("raise_error('stopped on purpose') AS id")}, base)
    assert read_current(spark, base, "a").count() == 3


def scattered(spark, path):
    ev = clean_events(golden_raw(spark))
    untimed = ev.limit(1).selectExpr("* EXCEPT (dt)", "CAST(NULL AS DATE) AS dt").select(ev.columns)
    ev.union(untimed).repartition(5).write.partitionBy("dt").parquet(path)
    ev.where("dt = '2020-01-05'").limit(0).write.mode("append").partitionBy("dt").parquet(path)
    return spark.read.parquet(path)


def data_files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet") and "_compaction" not in d}


def test_merging_keeps_rows_and_runs_once(spark, tmp_path):
    path = str(tmp_path / "t")
    table = scattered(spark, path)
    before, schema, single = rows(table), table.schema, data_files(path + "/dt=2020-01-05")
    got = {r.dt: r for r in compact.compact_table(spark, path).collect()}
    assert all(r.files_after == 1 for r in got.values()) and max(r.files_before for r in got.values()) > 1
    assert None in got and sum(r.row_count for r in got.values()) == len(before) == 12
    after = spark.read.parquet(path)
    assert rows(after) == before and after.schema == schema
    assert data_files(path + "/dt=2020-01-05") == single  # was within the limit
    files = data_files(path)
    assert all(r.files_before == r.files_after for r in compact.compact_table(spark, path).collect())
    assert data_files(path) == files


def test_a_stop_while_replacing_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    before = rows(scattered(spark, path))

    def stop(*args):
        os.rename(f"{path}/dt=2019-12-29", str(tmp_path / "gone"))  # the old files went, the new ones never came
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(compact, "_finish", stop)
        with pytest.raises(KeyboardInterrupt):
            compact.compact_table(spark, path)
    spark.catalog.refreshByPath(path)
    assert dt.date(2019, 12, 29) not in {r.dt for r in spark.read.parquet(path).collect()}
    compact.compact_table(spark, path)
    assert rows(spark.read.parquet(path)) == before


def test_merging_exchanges_no_rows_and_spreads_partitions(spark, tmp_path, monkeypatch):
    path, plans, real = str(tmp_path / "t"), [], compact._replace
    monkeypatch.setattr(compact, "_replace", lambda rows, *a: plans.append((rows._jdf.queryExecution().toString(), rows.rdd.getNumPartitions())) or real(rows, *a))
    before = rows(scattered(spark, path))
    merged = compact.compact_table(spark, path).where("files_after < files_before").count()
    assert merged > 1 and len(plans) == 2  # the copy, and the table from it
    assert all("Exchange" not in plan and tasks == merged for plan, tasks in plans)
    assert rows(spark.read.parquet(path)) == before
