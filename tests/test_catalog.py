"""Writing tables by column name, and SQL over the registered views."""

import os

from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.jobs import stored
from roomledger.sources import catalog
from roomledger.sources.tables import HotelTables


def _dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_write_table_counts_rows(spark, tmp_path):
    rows = HotelTables(spark, _dir()).reservation_imports
    n = rows.count()
    path = str(tmp_path / "t")
    assert catalog.write_table(rows, path, schemas.RESERVATION_IMPORTS, "append") == n
    assert catalog.write_table(rows.drop("source_id"), path, schemas.RESERVATION_IMPORTS, "append") == n
    table = catalog.read_table(spark, path, schemas.RESERVATION_IMPORTS)
    assert table.count() == 2 * n
    assert table.where(F.col("source_id").isNull()).count() >= n
    assert catalog.write_table(rows.limit(0), path, schemas.RESERVATION_IMPORTS, "append") == 0
    assert catalog.write_table(rows.limit(0), path, schemas.RESERVATION_IMPORTS, "overwrite") == 0
    assert catalog.read_table(spark, path, schemas.RESERVATION_IMPORTS).count() == 2 * n
    assert catalog.write_table(rows, path, schemas.RESERVATION_IMPORTS, "overwrite") == n
    assert catalog.read_table(spark, path, schemas.RESERVATION_IMPORTS).count() == n


def test_write_table_job(spark):
    got = {r.mode: (r.rows_written, r.rows_after) for r in stored.write_table(spark, _dir()).collect()}
    n = HotelTables(spark, _dir()).reservation_imports.count()
    assert got == {"append": (n, n), "overwrite": (n, n)}


def test_sql_over_views(spark):
    catalog.register_views(spark, HotelTables(spark, _dir()))
    via_sql = spark.sql("""
        SELECT hotel_id, night_of_stay, occupancy_percentage FROM view_kpi
        WHERE hotel_id = 2006 ORDER BY night_of_stay DESC""").collect()
    direct = (stored.kpi_daily(spark, _dir()).where("hotel_id = 2006")
              .orderBy(F.col("night_of_stay").desc()).select("hotel_id", "night_of_stay", "occupancy_percentage"))
    assert via_sql == direct.collect()
    nights = spark.sql("SELECT count(*) AS n FROM view_reservations WHERE NOT is_cancelled").first().n
    assert nights == stored.reservation_nights(spark, _dir()).where("NOT is_cancelled").count()
