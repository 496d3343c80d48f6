"""The database export's insert-if-absent logic, against a stand-in for the database.

No database server is started: the stand-in keeps each exported table as Parquet in a
scratch folder, exposed to Spark SQL as a view, and answers the export's queries there.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import DataFrameWriter

from earshot.plans import load
from earshot.sources import jdbc

from . import golden


@pytest.fixture
def stand_in(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="earshot-db-")
    written = set()

    def fake_read(session, url, query, properties):
        return session.sql(query)

    def fake_write(self, url, table, mode=None, properties=None):
        self.mode(mode).parquet(f"{folder}/{table}")
        spark.read.parquet(f"{folder}/{table}").createOrReplaceTempView(table)
        written.add(table)

    def fake_exists(session, url, table, properties):
        return table in written

    monkeypatch.setattr(jdbc, "_read", fake_read)
    monkeypatch.setattr(jdbc, "table_exists", fake_exists)
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_write)
    return folder


def test_export_appends_only_absent_keys(spark, stand_in):
    wh = load.open_warehouse(spark, tempfile.mkdtemp(prefix="earshot-wh-"))
    load.etl_load(spark, wh, golden.golden_responses(spark), golden.profiles_df(spark),
                  golden.features_df(spark))
    first = dict(jdbc.export_to_database(wh, "jdbc:stand-in", {}).collect())
    assert first == {"song": 6, "album": 3, "artist": 4, "feature": 4, "fact": 6}
    again = dict(jdbc.export_to_database(wh, "jdbc:stand-in", {}).collect())
    assert again == first
