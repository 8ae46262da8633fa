"""Delivery files are unwrapped in many tasks, also where one Parquet row group holds them all."""

import datetime as dt

from roomledger import schemas
from roomledger.sources import reservation_json as rj
from roomledger.sources.tables import HotelTables


def _files(spark, count):
    rows = [(f"{i}.json", dt.datetime(2026, 1, 1), 20, '{"data": [{}, null]}') for i in range(count)]
    return spark.createDataFrame(rows, schemas.RESERVATION_FILES).coalesce(1)


def test_files_are_dealt_out_before_they_are_unwrapped(spark):
    records = rj.records(_files(spark, 40))
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [file_name" in plan[plan.rindex("from_json"):]
    assert records.count() == 80


def test_a_batch_holds_few_files(spark, tmp_path):
    _files(spark, 3).write.parquet(str(tmp_path / "reservation_files.parquet"))
    assert HotelTables(spark, str(tmp_path)).reservation_files.count() == 3
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 128
