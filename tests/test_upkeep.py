"""Tables kept current batch by batch equal those computed from everything stored."""

import datetime as dt
import os

import pytest

from roomledger.jobs import ingest as jobs
from roomledger.jobs import upkeep as upkeep_jobs
from roomledger.operators import kpi
from roomledger.operators import nights as nt
from roomledger.plans import ingest, reporting, upkeep
from roomledger.sources import catalog
from roomledger.sources.layout import HotelLayout
from roomledger.sources.snapshots import Snapshots
from roomledger.sources.tables import HotelTables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_renewed_nights_and_kpis_equal_a_full_computation(spark, scale, monkeypatch):
    monkeypatch.setattr(upkeep, "MOST_FOLDERS", 2)
    tables = HotelTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    root = jobs.store_root(spark, "upkeep")
    store = ingest.history_store(spark, f"{root}/store", tables)
    inventory = reporting.inventory_views(tables.inventory_rows, staged=True)
    current = upkeep.CurrentBookings(store, f"{root}/current", inventory.active_keys)
    current.start()
    columns = [*upkeep.KEYS["nights"], *upkeep.NIGHT_VALUES]
    state = {tuple(r)[:3]: tuple(r)[3:] for r in current.read("nights").select(*columns).collect()}

    def check():
        facts = nt.reservation_nights(store.read("reservation_imports"), store.read("reservation_stay_dates"),
                                          inventory.active_keys)
        assert state == {tuple(r)[:3]: tuple(r)[3:] for r in facts.select(*columns).collect()}
        full = kpi.daily_kpis(facts, inventory.active).select(*kpi.KPI_COLUMNS)
        assert sorted(current.kpis(inventory.active).collect()) == sorted(full.collect())

    check()
    kinds = set()
    for step, files in enumerate(upkeep.in_order(tables.reservation_files, 3)):
        ingest.ingest_batch(store, None, files, jobs.INGEST_TIME + dt.timedelta(days=step))
        for row in current.renew().collect():  # the feed applied to the state before gives the state after
            key, values = tuple(row)[:3], tuple(row)[4:]
            assert (key in state) == (row.change != "added")
            kinds.add(row.change)
            if row.change == "removed":
                del state[key]
            else:
                state[key] = values
    check()
    assert kinds >= {"added", "changed"} and (scale == "odd" or "removed" in kinds)
    assert current.renew().count() == 0


def test_number_of_steps_does_not_matter(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    one, two = (sorted(upkeep_jobs.kpi_daily_incremental(spark, tables, steps).collect()) for steps in (1, 2))
    assert one == two


def test_compacted_tables_hold_the_same(spark, monkeypatch):
    tables = HotelTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    store = ingest.history_store(spark, jobs.store_root(spark, "compact"), tables)
    ingest.ingest_batch(store, tables.inventory_rows, tables.reservation_files, jobs.INGEST_TIME)

    def content():
        return {name: sorted(map(repr, store.read(name).select(*sorted(store.read(name).columns)).collect()))
                for name in [*upkeep_jobs.COMPACTED, "ledger"]}
    before = content()
    publish = Snapshots.publish
    monkeypatch.setattr(Snapshots, "publish", lambda *_: 1 / 0)  # a stop before the new files count
    with pytest.raises(ZeroDivisionError):
        store.compact()
    assert content() == before
    monkeypatch.setattr(Snapshots, "publish", publish)
    for row in upkeep_jobs.compact(store).collect():
        assert row.rows_before == row.rows_after and row.files_after <= row.files_before
    assert content() == before
    again = ingest.ingest_batch(store, None, tables.reservation_files, jobs.INGEST_TIME + dt.timedelta(days=1))
    assert all(row.new_versions == row.new_stays == 0 for row in again.collect())
    assert store.read("reservation_imports").count() == len(before["reservation_imports"])


def test_one_hotel_opens_few_files(spark):
    tables = HotelTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    rows = tables.reservation_imports
    layout = HotelLayout(spark, jobs.store_root(spark, "layout"), {"reservation_imports": rows.schema})
    layout.write({"reservation_imports": rows})
    assert sorted(map(repr, layout.read("reservation_imports").collect())) == sorted(map(repr, rows.collect()))
    found = layout.files_by_hotel("reservation_imports").collect()
    assert sum(r.rows for r in found) == rows.count() and found[0].files >= min(8, len(found))
    assert len(found) <= sum(r.files_opened for r in found) <= found[0].files + len(found) - 1
    for r in found[:4]:
        one = layout.read("reservation_imports", [r.hotel_id])
        assert one.count() == r.rows and len(one.inputFiles()) == r.files_opened


def test_a_stopped_replacement_leaves_the_old_rows(spark, tmp_path, monkeypatch):
    schema = spark.range(1).schema
    catalog.write_table(spark.range(5), str(tmp_path / "t"), schema)
    monkeypatch.setattr(Snapshots, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        catalog.write_table(spark.range(9), str(tmp_path / "t"), schema, "overwrite")
    assert catalog.read_table(spark, str(tmp_path / "t"), schema).count() == 5
