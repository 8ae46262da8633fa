"""Results do not depend on how many shuffle partitions the session uses."""

import os

from roomledger.jobs import deliveries, ingest, stored


def _run(spark, partitions, job, tables_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return sorted(job(spark, tables_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_same_results_with_one_or_many_partitions(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for job in (stored.kpi_daily, stored.reservation_nights, deliveries.route_records,
                ingest.append_new_reservations):
        assert _run(spark, 1, job, tables_dir) == _run(spark, 37, job, tables_dir), job.__name__
