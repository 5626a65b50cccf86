"""Streaming upkeep of the curated ledgers and their monthly totals.

Extract files are read as a file stream (any arrival order, late lines
included, nothing dropped for lateness).  Each job keeps its progress in a
streaming checkpoint folder, so a stopped job restarts where it left off.

Every micro-batch is stored on its own, in a `TableStore` table named by its
number, and only holds what the batch changed.  A batch that is replayed after
a failure takes the place of its first run.  Readers combine the batches.
A store belongs to one checkpoint folder, which numbers its batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import safe_ratio
from costlens.operators.distribution import MONEY, entity_monthly_summary
from costlens.operators.prepare import SEEN
from costlens.runtime import TableStore, checkpoint_dir, fresh_root, is_file
from costlens.sources.tables import declared_schema, table_path

CURRENT = "curated_sales_ledger"
MONTHLY = "monthly_cost_totals"
ENTITY_MONTHLY = "entity_monthly_summary"
LINE = "invoice_id_line"
BATCH = "batch"
TOTALS = ["net_revenue", "cost_to_serve"]


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh streaming checkpoint folder under the cluster's reliable checkpoint folder."""
    root = checkpoint_dir(spark)
    base = root.rstrip("/") if root else fresh_root(spark, "streams")
    return f"{base}/streams/{name}"


def read_extracts(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The extract files at `source` (a folder, or a single file) as a stream with the table's declared schema."""
    reader = spark.readStream.schema(declared_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def write_batch(store: TableStore, name: str, batch: int, rows: DataFrame) -> None:
    """Store the rows of one batch of a table."""
    store.write(rows.withColumn(BATCH, F.lit(batch).cast("long")), f"{name}/{batch:012d}")


def read_batches(store: TableStore, name: str, upto: int | None = None) -> DataFrame | None:
    """The rows of all batches of a table, or of those up to a number; None without any batch."""
    batches = [b for b in store.names(name) if upto is None or int(b) <= upto]
    paths = [store.location(f"{name}/{b}") for b in batches]
    paths = [p for p in paths if p]
    return store.spark.read.parquet(*paths) if paths else None


def latest_versions(extracts: DataFrame) -> DataFrame:
    """Per line, the latest extract's row and the extract times seen; takes raw lines or earlier results."""
    if SEEN not in extracts.columns:
        extracts = extracts.withColumn(SEEN, F.array("extract_timestamp"))
    cols = [c for c in extracts.columns if c not in (LINE, SEEN, BATCH)]
    return extracts.groupBy(LINE).agg(
        F.max_by(F.struct(*cols), F.col("extract_timestamp")).alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(SEEN)))).alias(SEEN),
    ).select(LINE, *[F.col(f"_row.{c}").alias(c) for c in cols], SEEN)


def current_lines(store: TableStore) -> DataFrame:
    """The curated ledger: the current version of every line."""
    return latest_versions(read_batches(store, CURRENT))


def _month_changes(store: TableStore, batch: int) -> DataFrame:
    """What a batch adds to and takes from each month's totals, by comparing its lines before and after it."""
    cols = [LINE, "extract_timestamp", "l3_customer_name", "invoice_date", *TOTALS]
    upto = read_batches(store, CURRENT, batch).select(*cols, BATCH)
    touched = upto.where(F.col(BATCH) == batch).select(LINE).distinct()
    rows = upto.join(touched, LINE, "left_semi")
    row = F.struct(*cols[2:])
    old = F.col(BATCH) < batch
    versions = rows.groupBy(LINE).agg(
        F.max_by(row, F.col("extract_timestamp")).alias("after"),
        F.max_by(F.when(old, row), F.when(old, F.col("extract_timestamp"))).alias("before"))
    both = versions.select(F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")))).alias("v")).where("v.row is not null")
    sums = []
    for c in TOTALS:
        amount = F.col(f"v.row.{c}")
        sums.append(F.sum(F.when(F.col("v.sign") > 0, amount).otherwise(-amount)).cast(MONEY).alias(c))
        sums.append(F.sum(F.when(amount.isNotNull(), F.col("v.sign"))).alias(f"{c}_known"))
    return both.groupBy(F.col("v.row.l3_customer_name").alias("l3_customer"),
                        F.trunc("v.row.invoice_date", "month").alias("invoice_month")).agg(
        *sums, F.sum("v.sign").alias("lines"))


def monthly_totals(store: TableStore) -> DataFrame:
    """Revenue, cost and lines per customer group and month; a total without any known amount is null."""
    sums = [F.when(F.sum(f"{c}_known") > 0, F.sum(c)).cast(MONEY).alias(c) for c in TOTALS]
    return read_batches(store, MONTHLY).groupBy("l3_customer", "invoice_month").agg(
        *sums, F.sum("lines").alias("lines")).where("lines > 0")


def apply_current_batch(store: TableStore, extracts: DataFrame, batch: int, with_totals: bool) -> None:
    """Store the lines of a batch and, if asked for, the changes they make to the monthly totals.

    A restated line can move between customer groups or months: the changes
    take its old amounts from the old group.  They depend on the batches up to
    this one alone, so a replay after a stop between the two writes is right.
    """
    write_batch(store, CURRENT, batch, latest_versions(extracts))
    if with_totals:
        write_batch(store, MONTHLY, batch, _month_changes(store, batch))


def run_current_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                       with_totals: bool = False, files_per_batch: int | None = None) -> None:
    """Consume every extract available under `source`, then stop (restartable)."""
    query = (
        read_extracts(spark, source, "sales_ledger", files_per_batch).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, batch: apply_current_batch(store, rows, batch, with_totals))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ledger_stream_current(spark: SparkSession, data_dir: str, store_root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Keep the curated current-version ledger up to date from the streamed extract."""
    store = TableStore(spark, store_root or fresh_root(spark, "stream-current"))
    run_current_stream(spark, table_path(data_dir, "sales_ledger"), store,
                       checkpoint or stream_checkpoint(spark, f"current-{store.root.rsplit('/', 1)[-1]}"))
    return current_lines(store).select(
        LINE, "extract_timestamp", "net_revenue", "cost_to_serve", F.size(SEEN).cast("long").alias("versions")
    )


def stream_monthly_cost_totals(spark: SparkSession, data_dir: str, store_root: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Monthly revenue and cost-to-serve totals per customer group, kept current from the stream."""
    store = TableStore(spark, store_root or fresh_root(spark, "stream-monthly"))
    run_current_stream(spark, table_path(data_dir, "sales_ledger"), store,
                       checkpoint or stream_checkpoint(spark, f"monthly-{store.root.rsplit('/', 1)[-1]}"),
                       with_totals=True)
    return monthly_totals(store).select("l3_customer", "invoice_month", "net_revenue", "cost_to_serve", "lines")


ENTITY_KEY = ["invoice_month", *spec.ENTITY_KEY]
ENTITY_SUMS = ["Totalqty", "returnqty", "CostOfReturn", "Cost_to_Serve_Tiers_1_2", "Sales",
               "countofreturntransactions", "countoftransactions"]


def run_entity_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Deduplicate lines across batches, aggregate per month and entity, store updated groups.

    `dropDuplicates` keeps the seen line ids in the state store, so a line
    delivered again in a later batch is not counted twice; the aggregate in
    update mode emits the full totals of every group a batch touched.
    """
    lines = read_extracts(spark, source, "distribution_ledger", files_per_batch).dropDuplicates([LINE])
    monthly = entity_monthly_summary(lines).select(*ENTITY_KEY, *ENTITY_SUMS)
    query = (
        monthly.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, batch: write_batch(store, ENTITY_MONTHLY, batch, rows))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def entity_totals(store: TableStore) -> DataFrame:
    """The latest totals of every month and entity."""
    latest = read_batches(store, ENTITY_MONTHLY).groupBy(*ENTITY_KEY).agg(
        F.max_by(F.struct(*ENTITY_SUMS), F.col(BATCH)).alias("sums"))
    return latest.select(*ENTITY_KEY, "sums.*")


def stream_entity_monthly_summary(spark: SparkSession, data_dir: str, store_root: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    """The monthly entity summary kept current from the streamed distribution ledger."""
    store = TableStore(spark, store_root or fresh_root(spark, "stream-entity"))
    run_entity_stream(spark, table_path(data_dir, "distribution_ledger"), store,
                      checkpoint or stream_checkpoint(spark, f"entity-{store.root.rsplit('/', 1)[-1]}"))
    sums = entity_totals(store)
    return sums.select(
        *ENTITY_KEY, *ENTITY_SUMS,
        safe_ratio("returnqty", "Totalqty", 100.0).alias("return_rate_pct"),
        safe_ratio("countofreturntransactions", "countoftransactions", 100.0).alias("return_transaction_pct"),
    )
