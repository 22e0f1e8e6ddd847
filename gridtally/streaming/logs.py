"""Incremental log ingest as file streams.

Delivered files hold log lines ``(site, host, lrms, file_name, line_no, line)``,
gateway lines without ``lrms``, each log file whole inside one delivered file.
Every micro-batch skips log files that were read before, parses the rest and
merges what it finds into a table stored by month, one row per key: the first
in ``(file_name, line_no)`` order.  That order is data, so any split into
batches, restart or replay gives the same table as one batch run, and readers
need not remove duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.operators.joins import EVENT_KEY
from gridtally.operators.merges import keep_first
from gridtally.plans import client
from gridtally.plans.tables import in_partitions, touched_partitions
from gridtally.session import prepare_session
from gridtally.sources import gateway, logfiles
from gridtally.sources.versions import read_folder, read_stored, replace_partitions

GATEWAY_SCHEMA = "site string, host string, file_name string, line_no bigint, line string"
LINES_SCHEMA = "site string, host string, lrms string, file_name string, line_no bigint, line string"
LEDGER_SCHEMA = "host_name string, file_name string, hash string, stop_line bigint, parsed bigint, batch_id bigint"

LINE_ORDER = ["file_name", "line_no"]
MONTH = ("StoredYear", "StoredMonth")
# Tasks that a month is merged by, at most.
MONTH_PARTS = 16


@dataclass(frozen=True)
class LogTable:
    """A table fed by log lines: its key, and the time whose month it is stored by."""

    key: tuple[str, ...]
    time: str
    columns: str

    def schema(self) -> StructType:
        """The columns, the line that each row comes from, and the month."""
        return StructType.fromDDL(f"{self.columns}, file_name string, line_no bigint, StoredYear int, StoredMonth int")


EVENTS = LogTable(tuple(EVENT_KEY), "EndTime", ", ".join(f"{n} {t}" for n, t in client.EVENT_COLUMNS))
SUBMISSIONS = LogTable(
    ("TimeStamp", "Site", "LrmsId", "CE"), "TimeStamp",
    "TimeStamp timestamp_ntz, Site string, LrmsId string, CE string, GlobalUserName string, FQAN string, VO string, "
    "VOGroup string, VORole string, GlobalJobId string, ValidFrom timestamp_ntz, ValidUntil timestamp_ntz, Processed int")


def read_table(spark: SparkSession, path: str, table: LogTable) -> DataFrame:
    """The table as stored, one row per key, with its month columns."""
    return read_stored(spark, path, table.schema())


def merge_lines(rows: DataFrame, path: str, table: LogTable) -> list[tuple]:
    """Merge parsed rows into the months they belong to; returns these months.  ``rows`` is read twice."""
    months = touched_partitions(rows, MONTH)
    if months:
        held = in_partitions(read_table(rows.sparkSession, path, table), MONTH, months)
        # Placed by month and part of the key, rows are compared and written after one shuffle.
        place = [*MONTH, "_part"]
        placed = held.unionByName(rows).withColumn("_part", F.pmod(F.hash(*table.key), F.lit(MONTH_PARTS))).repartition(*place)
        replace_partitions(keep_first(placed, [*place, *table.key], LINE_ORDER).drop("_part"), path, MONTH, placed=True)
    return months


def unread_files(lines: DataFrame, batch_id: int, ledger: DataFrame, path: str) -> DataFrame:
    """Files of a batch that neither ``ledger`` holds, by host and content, nor an earlier batch delivered."""
    earlier = read_folder(lines.sparkSession, path, LEDGER_SCHEMA).where(F.col("batch_id") != batch_id)
    delivered = earlier.select(F.col("host_name").alias("host"), "file_name", "hash").distinct()
    return logfiles.new_files(logfiles.file_digests(lines), ledger).join(delivered, ["host", "file_name", "hash"], "left_anti")


def ingest_lines(lines: DataFrame, batch_id: int, ledger: DataFrame, store: str, name: str, table: LogTable,
                 parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Load one batch of lines into ``<store>/<name>``; returns the rows it held, which should be unpersisted after use.

    The files read are added to ``<store>/<name>_ledger`` last, under the batch's own id.
    """
    fresh = unread_files(lines, batch_id, ledger, f"{store}/{name}_ledger").persist()
    chosen = lines.join(fresh.select("host", "file_name"), ["host", "file_name"], "left_semi")
    when = {"StoredYear": F.year(table.time), "StoredMonth": F.month(table.time)}
    parsed = parse(chosen).where("outcome = 'parsed'")
    rows = parsed.withColumns(when).select("host", *[F.col(f.name).cast(f.dataType) for f in table.schema()]).persist()
    merge_lines(rows.drop("host"), f"{store}/{name}", table)
    counts = rows.groupBy("host", "file_name").agg(F.count(F.lit(1)).alias("n"))
    fresh.join(counts, ["host", "file_name"], "left").select(
        F.col("host").alias("host_name"), "file_name", "hash", F.col("n_lines").alias("stop_line"),
        F.coalesce("n", F.lit(0)).alias("parsed"),
    ).write.mode("overwrite").parquet(f"{store}/{name}_ledger/batch_id={batch_id}")
    fresh.unpersist()
    return rows


def ingest_scheduler_batch(lines: DataFrame, batch_id: int, ledger: DataFrame, host_factors: DataFrame, store: str) -> DataFrame:
    """Load one batch of scheduler lines into the stored events."""
    return ingest_lines(lines, batch_id, ledger, store, "events", EVENTS,
                        lambda chosen: client.parse_scheduler_lines(chosen, host_factors).withColumn("Status", F.lit(0)))


def ingest_gateway_batch(lines: DataFrame, batch_id: int, ledger: DataFrame, store: str) -> DataFrame:
    """Load one batch of gateway lines into the stored submissions."""
    return ingest_lines(lines, batch_id, ledger, store, "submissions", SUBMISSIONS, gateway.parse_blah)


def start_file_stream(spark: SparkSession, folder: str, schema: str, load: Callable[[DataFrame, int], None],
                      checkpoint: str, max_files_per_trigger: int):
    """Give all files under ``folder`` that are new since the checkpoint to ``load``, batch by batch, then stop."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)
    return stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_log_stream(spark: SparkSession, lines_dir: str, ledger: DataFrame, host_factors: DataFrame, store: str,
                     checkpoint: str, max_files_per_trigger: int = 1):
    """Start the stream over Parquet line files under ``lines_dir``; returns the StreamingQuery."""
    prepare_session(spark)

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_scheduler_batch(batch, batch_id, ledger, host_factors, store).unpersist()

    return start_file_stream(spark, lines_dir, LINES_SCHEMA, load, checkpoint, max_files_per_trigger)


def stored_events(spark: SparkSession, store: str) -> DataFrame:
    """Events over all micro-batches."""
    return read_table(spark, f"{store}/events", EVENTS).select(*[n for n, _ in client.EVENT_COLUMNS])
