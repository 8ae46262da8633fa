"""How bookings moved the books, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators import nights


def booking_pickup(imports: DataFrame, stays: DataFrame) -> DataFrame:
    """Signed room nights and net revenue per hotel, stay month, change month and movement.

    A version adds its nights when it arrives and takes them back when the next one does, so
    each version is joined with its own stays only.  Stays are split by month, not by night.
    """
    order = Window.partitionBy(*nights.RES_KEY).orderBy("updated_at", "ingested_at", "reservation_hash")
    movement = (F.when(F.row_number().over(order) == 1, "new").when(nights.is_cancelled(), "cancelled")
                .otherwise("changed"))
    latest = F.max(F.struct("updated_at", "ingested_at", "status")).alias("copy")
    versions = imports.groupBy(*nights.VERSION_KEY).agg(latest).select(*nights.VERSION_KEY, "copy.*").withColumn(
        "change", F.struct(F.trunc("updated_at", "month").alias("change_month"), movement.alias("movement")))
    moves = (versions.withColumn("next", F.lead("change").over(order))
             .where(~F.coalesce(nights.is_cancelled(), F.lit(False)))
             .select(*nights.VERSION_KEY, F.inline(F.filter(F.array(
                 F.struct(F.lit(1).alias("sign"), "change"),
                 F.struct(F.lit(-1).alias("sign"), F.col("next").alias("change"))),
                 lambda move: move["change"].isNotNull()))))
    held = (stays.dropDuplicates([*nights.VERSION_KEY, "stay_date_hash"]).where("start_date <= end_date")
            .select(*nights.VERSION_KEY, "start_date", "end_date", "revenue_net_amount", F.explode(F.expr(
                "sequence(trunc(start_date, 'month'), trunc(end_date, 'month'), interval 1 month)")).alias("stay_month")))
    count = F.datediff(F.least("end_date", F.last_day("stay_month")), F.greatest("start_date", "stay_month")) + 1
    return (held.join(moves, nights.VERSION_KEY)
            .withColumn("nights", F.col("sign") * count)
            .groupBy("hotel_id", "stay_month", "change.change_month", "change.movement")
            .agg(F.sum("nights").alias("room_nights"),
                 F.coalesce(F.sum(F.col("nights") * F.col("revenue_net_amount")), F.lit(0))
                 .cast("decimal(28,2)").alias("net_revenue"))
            .where("room_nights != 0 OR net_revenue != 0"))


def reject_corrections(rejected: DataFrame, imports: DataFrame) -> DataFrame:
    """For every pair of ids in the quarantine: how often it was rejected, and when a later file corrected it.

    Records that aren't JSON objects have null ids; nothing corrects a null id.
    """
    record = F.from_json("rejected_row", "hotel_id string, reservation_id string, broken string",
                         {"columnNameOfCorruptRecord": "broken"})
    whole = F.col("rejected_row").rlike(r"^\s*\{") & F.col("record.broken").isNull()
    ids = ["hotel_id", "reservation_id"]
    rejects = rejected.withColumn("record", record).select(
        *[F.when(whole, F.col(f"record.{name}")).alias(name) for name in ids], "source_filename", "ingested_at")
    pairs = rejects.groupBy(*ids).agg(
        F.count("*").alias("rejects"), F.min("ingested_at").alias("first_rejected_at"),
        F.max("ingested_at").alias("last_rejected_at"))
    stored = imports.select(F.col("hotel_id").cast("string"), "reservation_id", "source_filename", "ingested_at")
    corrected = (stored.join(pairs.select(*ids, "last_rejected_at"), ids)
                 .where("ingested_at > last_rejected_at")
                 .join(rejects.select(*ids, "source_filename"), [*ids, "source_filename"], "left_anti")
                 .groupBy(*ids).agg(F.min("ingested_at").alias("corrected_at")))
    return pairs.join(corrected, ids, "left")
