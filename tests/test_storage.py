"""Table sets publish whole versions through manifests; written tables read back by schema."""

from __future__ import annotations

import os

from stockroom.sources.storage import TableSet, run_folder, shared_folder, write_table


def test_published_versions_are_read_whole(spark, scratch):
    tables = TableSet(spark, os.path.join(scratch, "set"))
    assert tables.current() is None
    first = spark.createDataFrame([(1, "a"), (2, "")], "id long, name string")
    tables.publish({"t": first}, meta={"note": "first"})
    second = spark.createDataFrame([(3, None)], "id long, name string")
    manifest = tables.publish({"t": second, "u": first}, meta={"note": "second"})
    assert tables.current()["version"] == manifest["version"]
    assert tables.current()["meta"] == {"note": "second"}
    assert [tuple(r) for r in tables.table("t").collect()] == [(3, None)]
    assert manifest["tables"]["u"]["rows"] == 2


def test_written_table_keeps_empty_strings_and_nulls(spark, scratch):
    df = spark.createDataFrame([(1, ""), (2, None), (3, " pad ")], "id long, s string")
    back = write_table(df, os.path.join(scratch, "w"), sort_within=["id"])
    assert sorted(tuple(r) for r in back.collect()) == [(1, ""), (2, None), (3, " pad ")]


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(shared_folder(spark))
