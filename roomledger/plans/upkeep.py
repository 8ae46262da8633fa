"""Nightly facts and daily KPIs kept current batch by batch, without going over the history.

Three tables are kept besides the stored ones: the current version of every reservation,
its nights, and the KPI totals of every hotel night.  A batch touches the reservations that
it brought versions or stays for.  Their nights before the batch are in the table; their
nights after it follow from the newest of the current and the new versions.  What differs
is the change feed, and its sums by hotel night are what the KPI totals move by.

Each table is a log: a batch adds rows for the keys it changed, and the row with the
greatest ``step`` holds, unless it says that the key is gone.  All three are published in one
step together with the number of the batch, so a run that stops anywhere is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomledger.operators import kpi
from roomledger.operators import nights as nt
from roomledger.sources.snapshots import Snapshots
from roomledger.sources.staging import stage
from roomledger.sources.store import Store

KEYS = {"versions": nt.RES_KEY, "nights": [*nt.RES_KEY, "stay_night"], "totals": ["hotel_id", "stay_night"]}
COLUMNS = {
    "versions": "hotel_id int, reservation_id string, reservation_hash string, status string, arrival_date date, "
                "departure_date date, source_name string, source_id string, created_at timestamp_ntz, "
                "updated_at timestamp_ntz, ingested_at timestamp_ntz",
    "nights": "hotel_id int, reservation_id string, stay_night date, status string, room_type_id string, "
              "revenue_net_amount decimal(18,2), counts boolean",
    "totals": "hotel_id int, stay_night date, occupied_rooms bigint, total_net_revenue decimal(28,2)",
}
# Columns whose difference makes a night a changed one.
NIGHT_VALUES = ["status", "room_type_id", "revenue_net_amount"]
# Folders of a log beyond which a batch writes its content anew.
MOST_FOLDERS = 20


class CurrentBookings:
    """The kept tables at ``path``, for the stored tables in ``store``.

    ``inventory_keys`` are the distinct (hotel_id, room_type_id) that KPIs count; a new
    inventory needs a new start.
    """

    def __init__(self, store: Store, path: str, inventory_keys: DataFrame):
        log = "step bigint, gone boolean"
        self.store, self.inventory_keys = store, inventory_keys
        self.tables = Snapshots(store.spark, path, {
            name: StructType.fromDDL(f"{columns}, {log}") for name, columns in COLUMNS.items()})

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """The current rows of a kept table; ``only`` those with the keys in that frame."""
        rows, keys = self.tables.read(name), KEYS[name]
        if only is not None:
            rows = rows.join(only.hint("merge"), only.columns, "left_semi")
        rest = [c for c in rows.columns if c not in keys]
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "step").alias("now"))
                .select(*keys, "now.*").where("NOT gone").drop("step", "gone"))

    def _nights_of(self, versions: DataFrame, stays: DataFrame, state: str | None = None) -> DataFrame:
        segments = nt.flag_overlaps(nt.current_segments(versions, stays, state), state=state)
        segments = nt.flag_mismatch(segments, self.inventory_keys)
        return nt.expand(segments.where("NOT is_overlapping")).select(
            *KEYS["nights"], *([state] if state else []), *NIGHT_VALUES, (~nt.is_cancelled() & ~F.col("is_inventory_mismatched")).alias("counts"))

    def start(self) -> None:
        """Compute the kept tables from everything stored so far."""
        upto, step = self.store.next_batch() - 1, self.tables.latest()[0] + 1
        rows = {"versions": nt.current_versions(self.store.read("reservation_imports"))}
        folders = {"versions": [self._write("versions", rows["versions"], step)]}
        versions = self.tables.read_folders("versions", folders["versions"])
        nights = self._nights_of(versions, self.store.read("reservation_stay_dates"))
        folders["nights"] = [self._write("nights", nights, step)]
        totals = kpi.nightly_totals(self.tables.read_folders("nights", folders["nights"]).where("counts"))
        folders["totals"] = [self._write("totals", totals, step)]
        self.tables.publish(folders, upto)

    def catch_up(self) -> None:
        """Bring the kept tables to everything stored: by its changes, or anew after an inventory load."""
        version, upto, _ = self.tables.latest()
        recent = self.store.read("ledger", with_history=False).where(F.col("batch_id") > upto)
        kinds = {row.kind for row in recent.select("kind").distinct().collect()}
        if version == 0 or "inventory" in kinds:
            self.start()
        elif kinds:
            self.renew()

    def _write(self, name: str, rows: DataFrame, step: int) -> str:
        gone = F.col("gone") if "gone" in rows.columns else F.lit(False)
        return self.tables.write(name, rows.withColumn("gone", gone).withColumn("step", F.lit(step)))

    def renew(self) -> DataFrame:
        """Take in the batches committed since the last call; returns the nights that changed.

        One row per changed night with ``change`` (added, changed or removed) and its new values,
        null if removed.  Replays and late, older versions change nothing.
        """
        version, upto, folders = self.tables.latest()
        newest = self.store.next_batch() - 1
        recent = F.col("batch_id") > upto
        imports = self.store.read("reservation_imports", with_history=False).where(recent)
        stays = self.store.read("reservation_stay_dates", with_history=False).where(recent)
        touched = stage(imports.select(*nt.RES_KEY).union(stays.select(*nt.RES_KEY)).distinct(), "touched")

        known = self.read("versions", touched)
        versions = stage(nt.current_versions(known.unionByName(imports.select(*known.columns))), "versions")
        after = self._nights_of(versions, self.store.read("reservation_stay_dates"))
        changes = stage(night_changes(self.read("nights", touched), after), "night-changes")
        moved = (changes.groupBy("hotel_id", "stay_night")
                 .agg(F.sum("rooms").alias("rooms"), F.sum("revenue").alias("revenue"))
                 .where("rooms <> 0 OR revenue <> 0"))
        moved = stage(moved, "moved-totals")
        before = self.read("totals", moved.select(*KEYS["totals"]))
        rooms = F.coalesce("occupied_rooms", F.lit(0)) + F.col("rooms")
        totals = moved.join(before.hint("merge"), KEYS["totals"], "left").select(
            *KEYS["totals"], rooms.alias("occupied_rooms"), (rooms == 0).alias("gone"),
            (F.coalesce("total_net_revenue", F.lit(0)) + F.col("revenue")).alias("total_net_revenue"))

        parts = {"versions": versions, "totals": totals,
                 "nights": changes.withColumn("gone", F.col("change") == "removed")}
        added = {name: [*folders.get(name, []), self._write(name, rows, version + 1)] for name, rows in parts.items()}
        self.tables.publish(added, newest)
        for name, some in added.items():
            if len(some) > MOST_FOLDERS:
                self.tables.publish({name: [self._write(name, self.read(name), version + 1)]}, newest)
        return _reported(changes, KEYS["nights"])

    def changes_by_delivery(self) -> DataFrame:
        """What :meth:`renew` would return after each delivery since the last call, with its ``delivered_at``.

        All deliveries are looked at together: a reservation has one state for each delivery that
        touched it, and its nights in each state are compared with those in the state before.
        """
        recent, at = F.col("batch_id") > self.tables.latest()[1], "delivered_at"
        imports = self.store.read("reservation_imports", with_history=False).where(recent)
        stays = self.store.read("reservation_stay_dates", with_history=False).where(recent)
        events = stage(imports.select(*nt.RES_KEY, F.col("modified_at").alias(at)).union(
            stays.select(*nt.RES_KEY, "modified_at")).distinct(), "touched")
        touched = events.select(*nt.RES_KEY).distinct()

        # Nulls come first: the version from before the deliveries, then each delivery's.
        known = self.read("versions", touched).withColumn(at, F.lit(None).cast("timestamp_ntz"))
        order = ["updated_at", "ingested_at", "reservation_hash"]
        rest = [c for c in known.columns if c not in (*nt.RES_KEY, at, *order)]
        versions = known.unionByName(imports.withColumn(at, F.col("modified_at")).select(*known.columns)).select(
            *nt.RES_KEY, at, F.struct(*order, *rest).alias("version"))
        newest = versions.unionByName(events, allowMissingColumns=True).groupBy(*nt.RES_KEY, at).agg(
            F.max("version").alias("version"))
        by_time = Window.partitionBy(*nt.RES_KEY).orderBy(at)
        states = stage(newest.select(
            *nt.RES_KEY, at, F.lead(at).over(by_time).alias("next"),
            F.max("version").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("version"))
            .where(F.col(at).isNotNull()).select(*nt.RES_KEY, at, "next", "version.*"), "states")

        after = stage(self._nights_of(states, self.store.read("reservation_stay_dates"), at), "nights-by-delivery")
        followed = states.where("next IS NOT NULL").select(*nt.RES_KEY, at, "next")
        first = events.groupBy(*nt.RES_KEY).agg(F.min(at).alias(at))
        before = self.read("nights", touched).join(first, nt.RES_KEY).unionByName(
            after.join(followed, [*nt.RES_KEY, at]).drop(at).withColumnRenamed("next", at))
        return stage(_reported(night_changes(before, after, [at, *KEYS["nights"]]), [at, *KEYS["nights"]]), "feed")

    def kpis(self, active_inventory: DataFrame) -> DataFrame:
        """The daily KPIs of all hotel nights, from the kept totals."""
        return kpi.with_kpis(kpi.attach_capacity(self.read("totals"), active_inventory)).select(*kpi.KPI_COLUMNS)


def _reported(changes: DataFrame, keys: list[str]) -> DataFrame:
    return changes.select(*keys, "change", *[
        F.when(F.col("change") != "removed", F.col(c)).alias(c) for c in NIGHT_VALUES])


def night_changes(before: DataFrame, after: DataFrame, keys: list[str] = KEYS["nights"]) -> DataFrame:
    """Nights that differ between two states, with what they add to the hotel night's totals.

    ``change`` is ``added``, ``removed`` or ``changed`` (status, room type or net revenue);
    a removed night keeps its old values.
    """
    values = [*NIGHT_VALUES, "counts"]
    old = before.select(*keys, F.struct(*values).alias("old"))
    new = after.select(*keys, F.struct(*values).alias("new"))
    same = F.lit(True)
    for c in values:
        same &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))

    def part(side, value):
        return F.when(F.col(f"{side}.counts"), value).otherwise(F.lit(0))
    return (old.join(new, keys, "full").where(~same)
            .withColumn("change", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
                        .otherwise("changed"))
            .withColumn("rooms", (part("new", F.lit(1)) - part("old", F.lit(1))).cast("bigint"))
            .withColumn("revenue", part("new", F.col("new.revenue_net_amount"))
                        - part("old", F.col("old.revenue_net_amount")))
            .select(*keys, "change", "rooms", "revenue", F.coalesce("new", "old").alias("now"))
            .select(*keys, "change", "rooms", "revenue", "now.*"))


def in_order(files: DataFrame, steps: int) -> list[DataFrame]:
    """``files`` in ``steps`` parts of about equal size, by modification time and name."""
    place = F.percent_rank().over(Window.orderBy("modified_at", "file_name"))  # one row for each file
    ranked = stage(files.select("file_name", "modified_at").distinct().withColumn(
        "part", F.least(F.floor(place * steps), F.lit(steps - 1))), "file-order")
    return [files.join(ranked.where(F.col("part") == k).drop("part"), ["file_name", "modified_at"], "left_semi")
            for k in range(steps)]
