"""The daily run: new files reach the current prices once, in one run or several, whatever stops it."""

from __future__ import annotations

import os

import pytest
from partsledger.sources.versions import Store


def test_only_committed_rows_are_read(spark, tmp_path):
    path = f"{tmp_path}/store"
    first, other = Store(spark, path), Store(spark, path)
    first.write("names", spark.createDataFrame([(1, "a")], "id int, kind string"), "kind")
    other.write("names", spark.createDataFrame([(2, "b")], "id int, kind string"), "kind")
    assert Store(spark, path).tables == {}
    first.commit(["names"], notes={"cursor": "5"})
    with pytest.raises(Exception, match="(?i)exist"):
        other.commit(["names"])
    second = Store(spark, path)
    second.write("names", spark.createDataFrame([(3, "7")], "id int, kind string"), "kind")
    second.commit(["names"])
    again = Store(spark, path)
    assert again.notes == {"cursor": "5"} and {(r.id, r.kind) for r in again.read("names").collect()} == {(1, "a"), (3, "7")}
    again.write("names", spark.createDataFrame([(4, "c")], "id int, kind string"), "kind")
    again.commit([], ["names"])
    assert [r.id for r in Store(spark, path).read("names").collect()] == [4]


def rows_of(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))
