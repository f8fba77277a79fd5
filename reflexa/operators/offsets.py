"""A ledger of the broker offsets seen so far, as unbroken runs.

The records of a partition are numbered without gaps when they are written, so the
offsets that a reader has seen are a few long runs. Runs are enough to recognise a
record that comes again, however late, and to show where records are missing; the
ledger grows with the gaps and not with the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reflexa.schemas import RECORD_KEY

LEDGER_COLUMNS = ["topic", "partition", "first_offset", "last_offset", "n_rows", "first_arrival", "last_arrival"]
LEDGER_SCHEMA = "topic string, partition int, first_offset long, last_offset long, n_rows long, first_arrival timestamp, last_arrival timestamp"
# Offsets that are put in order, or compared with the ledger, as one group.
OFFSETS_PER_BLOCK = 20_000


def counted_records(records: DataFrame) -> DataFrame:
    """Each record once, with its number of rows and the arrival times of the first and the last of them."""
    others = [F.first(c).alias(c) for c in records.columns if c not in RECORD_KEY]
    return records.groupBy(*RECORD_KEY).agg(
        *others, F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))


def offset_runs(records: DataFrame, counted: bool = False) -> DataFrame:
    """The runs of the records' offsets, with the rows and the arrival times of each.

    Copies are counted before the offsets are put in order, unless ``counted_records``
    has done so, and that happens in blocks of offsets, so a partition that holds most
    of the topic is spread over tasks.
    """
    seen = records if counted else counted_records(records)
    block = F.floor(F.col("offset") / OFFSETS_PER_BLOCK)
    place = F.row_number().over(Window.partitionBy("topic", "partition", block).orderBy("offset"))
    pieces = seen.withColumn("run", F.col("offset") - place).groupBy("topic", "partition", block.alias("block"), "run")
    return merged_runs(pieces.agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("n_rows").alias("n_rows"),
        F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival")).select(*LEDGER_COLUMNS))


def merged_runs(runs: DataFrame) -> DataFrame:
    """The longest runs that ``runs`` of one or several ledgers make up together; they may overlap."""
    order = Window.partitionBy("topic", "partition").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first_offset") <= reached + 1, 0).otherwise(1)
    numbered = runs.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("topic", "partition", "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("n_rows").alias("n_rows"),
        F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival")).select(*LEDGER_COLUMNS)


def unseen_records(records: DataFrame, ledger: DataFrame | None = None, counted: bool = False) -> DataFrame:
    """The records, each once, whose offsets are in no run of ``ledger``; ``counted`` as in ``offset_runs``."""
    once = records if counted else records.dropDuplicates(RECORD_KEY)
    if ledger is None:
        return once
    blocks = F.sequence(F.floor(F.col("first_offset") / OFFSETS_PER_BLOCK), F.floor(F.col("last_offset") / OFFSETS_PER_BLOCK))
    known = ledger.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "first_offset", "last_offset", F.explode(blocks).alias("_block"))
    same = ((F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
            & (F.floor(F.col("offset") / OFFSETS_PER_BLOCK) == F.col("_block")) & F.col("offset").between(F.col("first_offset"), F.col("last_offset")))
    return once.join(known, same, "left_anti")


def ledger_report(ledger: DataFrame) -> DataFrame:
    """Per run: its ends, the offsets missing before it, and the rows that repeat a record."""
    before = F.lag("last_offset").over(Window.partitionBy("topic", "partition").orderBy("first_offset"))
    return ledger.select(
        "topic", "partition", "first_offset", "last_offset", (F.col("first_offset") - before - 1).alias("n_missing_before"),
        (F.col("n_rows") - (F.col("last_offset") - F.col("first_offset") + 1)).alias("n_repeats"), "first_arrival", "last_arrival")
