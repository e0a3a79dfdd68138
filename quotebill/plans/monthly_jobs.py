"""Monthly close and the reports around it; these jobs write under the shared folder."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .. import constants as C
from ..functions.dates import yyyymm
from ..operators import billing as B
from ..operators import monthly as M
from ..operators import runs as R
from ..operators.ordering import number_rows
from ..schemas import TRANSACTION_REPORT_SCHEMA
from ..sources import extract_csv as X
from ..sources import report_parquet as P
from ..sources.tables import read_table
from ..sources.workdir import shared_dir
from .billing_jobs import DEFAULT_RUN

AGGREGATE_FULL_SCHEMA = T.StructType(
    [
        T.StructField("producerCode", T.StringType()),
        T.StructField("bindRatio", T.StringType()),
        T.StructField("totalAmount", T.DoubleType()),
        T.StructField("orderCounter", T.LongType()),
        T.StructField("bindCounter", T.LongType()),
    ]
)


def close_month(spark: SparkSession, ledger: DataFrame, run: R.Run, out_root: str):
    """Run the monthly close of one run and file its outputs under the close month.

    Steps: extract (CSV export, replacing that type and cycle), transaction report and
    aggregate report (Parquet, each replacing its partition; an empty run clears them).
    The aggregate is computed from the written transaction report, which cuts lineage.
    Returns (aggregate rows with run columns, per-stage statuses).
    """
    extract = B.monthly_extract(ledger, run)
    n_extract = X.write_extract_csv(extract, out_root, run.report_type, run.close_yyyymm)
    txn = B.transaction_report(extract)
    n_txn = P.write_report_partition(txn, out_root, "transaction", run.report_type, run.close_yyyymm)
    txn_back = P.read_report_partition(
        spark, out_root, "transaction", run.report_type, run.close_yyyymm, TRANSACTION_REPORT_SCHEMA
    )
    agg = B.aggregate_report(txn_back, run.threshold)
    n_agg = P.write_report_partition(agg, out_root, "aggregate", run.report_type, run.close_yyyymm)
    statuses = {
        stage: ("ok" if n else "no_data")
        for stage, n in (("extract", n_extract), ("transaction", n_txn), ("aggregate", n_agg))
    }
    result = P.read_report_partition(
        spark, out_root, "aggregate", run.report_type, run.close_yyyymm, AGGREGATE_FULL_SCHEMA
    ).select(
        F.lit(run.report_type).alias("report_type"),
        F.lit(run.close_yyyymm).cast("int").alias("cycle_close_yyyymm"),
        *AGGREGATE_FULL_SCHEMA.fieldNames(),
    )
    return result, statuses


def monthly_close(spark: SparkSession, root: str) -> DataFrame:
    """The full monthly billing of one run, filed under its cycle-close month with each stage's outcome."""
    out = shared_dir(spark, "monthly_close")
    result, statuses = close_month(spark, read_table(spark, root, "quote_ledger"), DEFAULT_RUN, out)
    P.write_report_partition(
        spark.createDataFrame(list(statuses.items()), "stage string, status string"), out, "status",
        DEFAULT_RUN.report_type, DEFAULT_RUN.close_yyyymm)
    return result


_RUN_KEYS = ["report_type", "start_date", "end_date", "order_yyyymm", "cycle_close_yyyymm"]


def report_runs_at_once(ledger: DataFrame, good_runs: DataFrame) -> DataFrame:
    """The transaction reports of many runs, with their run columns.

    The ingestion windows of the runs of one type and order month are cut at each other's bounds. A
    ledger row falls into one such piece at most, so rows aren't copied however many runs
    overlap; each piece is reduced to a state per quote, and the states are merged per run.
    """
    month = ["report_type", "order_yyyymm"]
    starts = good_runs.select(*month, F.col("ingestion_from").alias("piece"))
    ends = good_runs.select(*month, (F.col("ingestion_to") + 1).alias("piece"))
    upto = F.lead("piece").over(Window.partitionBy(*month).orderBy("piece"))
    pieces = starts.union(ends).distinct().withColumn("next_piece", upto).where("next_piece is not null")
    keyed = ledger.select(
        "*", F.upper(F.col("reportType")).alias("report_type"), yyyymm(F.col("firstOrderDate")).alias("order_yyyymm"))
    in_piece = (F.col("ingestion_yyyymmdd") >= F.col("piece")) & (F.col("ingestion_yyyymmdd") < F.col("next_piece"))
    states = B.quote_state(keyed.join(pieces, month).where(in_piece), keys=[*month, "piece"])
    held = good_runs.join(pieces, month).where("piece between ingestion_from and ingestion_to").select(*_RUN_KEYS, "piece")
    return B.report_rows(B.merge_states(states.join(held, [*month, "piece"]), keys=_RUN_KEYS), keys=_RUN_KEYS)


def close_all_runs(spark: SparkSession, ledger: DataFrame, runs: DataFrame, out_root: str) -> DataFrame:
    """Bill every valid requested run at once; invalid runs are quarantined with a reason.

    Reports are written per run under lower-case type, close month and run window;
    a rerun replaces only the partitions of its runs, and a run that found no rows has
    its partitions cleared.
    """
    good, rejected = R.valid_runs(runs)
    rejected.write.mode("overwrite").parquet(os.path.join(out_root, "rejected_runs"))
    # The runs' bounds become literal scan filters.
    stats = good.agg(
        F.count(F.lit(1)).alias("n"), F.min("ingestion_from").alias("lo"), F.max("ingestion_to").alias("hi")
    ).first()
    if not stats["n"]:
        return spark.createDataFrame([], _ALL_RUNS_SCHEMA)
    pruned = ledger.where(F.col("ingestion_yyyymmdd").between(F.lit(stats["lo"]), F.lit(stats["hi"])))
    txn = report_runs_at_once(pruned, good)
    labels = [
        F.lower(F.col("report_type")).alias("type_label"),
        F.col("cycle_close_yyyymm").alias("ingestion_yyyymm"),
        F.concat_ws("_", F.col("start_date"), F.col("end_date")).alias("run_label"),
    ]
    part_cols = ["type_label", "ingestion_yyyymm", "run_label"]
    # The per-quote rows feed three outputs; they are computed once.
    txn = txn.persist(StorageLevel.MEMORY_AND_DISK)
    agg = B.aggregate_report(txn, C.DEFAULT_THRESHOLD, keys=_RUN_KEYS)
    data_schemas = {}
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for kind, df, key in (("transaction", txn, "quoteId"), ("aggregate", agg, "producerCode")):
        out = df.select("*", *labels).drop("report_type")
        data_schemas[kind] = T.StructType([f for f in out.schema.fields if f.name not in part_cols])
        (
            # Each task writes a contiguous range of runs (files grow with tasks plus
            # runs, not their product) and a very large run is split over tasks.
            out.repartitionByRange(parts, *part_cols, key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*part_cols)
            .parquet(os.path.join(out_root, kind))
        )
    produced = {tuple(r) for r in txn.select(*labels).distinct().collect()}
    txn.unpersist()
    run_keys = good.select(*labels)
    requested = {tuple(r) for r in run_keys.collect()}
    agg_schema = T.StructType(data_schemas["aggregate"].fields + [
        T.StructField("type_label", T.StringType()), T.StructField("ingestion_yyyymm", T.IntegerType()),
        T.StructField("run_label", T.StringType())])
    written = spark.read.schema(agg_schema).parquet(os.path.join(out_root, "aggregate"))
    # Partitions of requested runs that found no rows this time still hold an earlier
    # result; they are overwritten with an empty report (the run list is small). The
    # partitions present are read from the file listing, not by scanning the files.
    present = {key for key in map(_partition_of, written.inputFiles()) if key in requested}
    for label, month, run_label in present - produced:
        for kind in ("transaction", "aggregate"):
            path = os.path.join(out_root, kind, f"type_label={label}", f"ingestion_yyyymm={month}",
                                f"run_label={run_label}")
            spark.createDataFrame([], data_schemas[kind]).write.mode("overwrite").parquet(path)
    written = spark.read.schema(agg_schema).parquet(os.path.join(out_root, "aggregate"))
    written = written.join(run_keys, part_cols, "left_semi")
    written = written.withColumn("report_type", F.upper(F.col("type_label")))
    return written.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in _ALL_RUNS_SCHEMA.fields])


def _partition_of(path: str):
    """(type label, close month, run label) of a file written under the run partitions."""
    values = dict(part.split("=", 1) for part in path.split("/") if "=" in part)
    try:
        return values["type_label"], int(values["ingestion_yyyymm"]), values["run_label"]
    except (KeyError, ValueError):
        return None


_ALL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("report_type", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("order_yyyymm", T.IntegerType()),
        T.StructField("cycle_close_yyyymm", T.IntegerType()),
        *AGGREGATE_FULL_SCHEMA.fields,
    ]
)


def monthly_close_all_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every valid requested billing run at once, rejected runs set aside."""
    out = shared_dir(spark, "monthly_close_all_runs")
    return close_all_runs(spark, read_table(spark, root, "quote_ledger"), read_table(spark, root, "report_runs"), out)


def run_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Counts and outcome of the extract, transaction and aggregate stages of the run."""
    return M.run_statistics(B.monthly_extract(read_table(spark, root, "quote_ledger"), DEFAULT_RUN))


def report_order(spark: SparkSession, root: str) -> DataFrame:
    """Export order of the run's reports: quotes by timestamp (nulls last), agencies by code."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    extract = B.monthly_extract(read_table(spark, root, "quote_ledger"), DEFAULT_RUN)
    txn = B.transaction_report(extract, extra_latest=["currenttimestamp"]).persist(StorageLevel.MEMORY_AND_DISK)
    ts = F.col("currenttimestamp")
    quotes = number_rows(txn.select("quoteId", "currenttimestamp"), [ts.isNull(), ts, F.col("quoteId")], parts)
    agencies = number_rows(B.aggregate_report(txn).select("producerCode"), [F.col("producerCode")], parts)
    txn.unpersist()
    return quotes.select(F.lit("transaction").alias("kind"), "position", F.col("quoteId").alias("id")).unionByName(
        agencies.select(F.lit("aggregate").alias("kind"), "position", F.col("producerCode").alias("id"))
    )


THRESHOLDS = list(range(0, 101, 10))


def threshold_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Each agency's bill for the run under thresholds 0, 10, ..., 100."""
    txn = B.transaction_report(B.monthly_extract(read_table(spark, root, "quote_ledger"), DEFAULT_RUN))
    return M.threshold_sensitivity(txn, THRESHOLDS)


def producer_bill_history(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-month bill per agency and type over every order month, with running total."""
    return M.producer_bill_history(read_table(spark, root, "quote_ledger"))


def late_bound_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes billed unbound in the run whose policy number arrived after its window."""
    ledger = read_table(spark, root, "quote_ledger")
    txn = B.transaction_report(B.monthly_extract(ledger, DEFAULT_RUN))
    return M.late_bound_quotes(txn, ledger, DEFAULT_RUN)


def producer_state_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The run's quotes, binds and gross rolled up by state, line of business and agency."""
    txn = B.transaction_report(
        B.monthly_extract(read_table(spark, root, "quote_ledger"), DEFAULT_RUN), extra_latest=["lob"]
    )
    return M.producer_state_rollup(txn)


def expense_report(spark: SparkSession, root: str) -> DataFrame:
    """The agency billing spreadsheet of the run: quote lines and agency totals.

    Written as one CSV sheet per agency under the close month; returns the lines read
    back. Sheets are named ``agency-<code>``: a folder named by an empty agency code
    would read back as null, and the code itself stays a column of the sheet.
    """
    run = DEFAULT_RUN
    txn = B.transaction_report(B.monthly_extract(read_table(spark, root, "quote_ledger"), run))
    lines = M.expense_lines(txn, run.threshold)
    out = shared_dir(spark, "expense_report", f"report_type={run.report_type.lower()}", f"cycle={run.close_yyyymm}")
    # Range-partitioned by sheet: each task writes a contiguous run of agencies (few
    # files) and a very large agency is split over several tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (lines.withColumn("sheet", F.concat(F.lit("agency-"), F.col("producerCode")))
     .repartitionByRange(parts, "sheet", "line_type", "quoteId")
     .write.mode("overwrite").options(**X.EXACT_TEXT).option("header", True).option("timestampNTZFormat", X.TS_FORMAT)
     .partitionBy("sheet").csv(out))
    schema = T.StructType(lines.schema.fields + [T.StructField("sheet", T.StringType())])
    return (X.csv_reader(spark).option("timestampNTZFormat", X.TS_FORMAT).schema(schema).csv(out)
            .select(*lines.columns))


def extract_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the run's extract as CSV, replacing the earlier export of that type and cycle."""
    run = DEFAULT_RUN
    out = shared_dir(spark, "extract_csv_export")
    n = X.write_extract_csv(B.monthly_extract(read_table(spark, root, "quote_ledger"), run), out,
                            run.report_type, run.close_yyyymm)
    return spark.createDataFrame(
        [(run.report_type, run.close_yyyymm, n)],
        "report_type string, cycle_close_yyyymm int, rows_written bigint",
    )


def extract_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Export the run's extract and read it back typed."""
    run = DEFAULT_RUN
    out = shared_dir(spark, "extract_csv_scan")
    X.write_extract_csv(B.monthly_extract(read_table(spark, root, "quote_ledger"), run), out,
                        run.report_type, run.close_yyyymm)
    back = X.read_extract_csv(spark, X.extract_csv_path(out, run.report_type, run.close_yyyymm), typed=True)
    return back.select("quoteid", "producercode", "firstorderdate", "currenttimestamp",
                       "totalordereddrivers", "costperreport", "policynumber", "ingestion_yyyymmdd")


def report_parquet_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the run's transaction and aggregate reports; returns rows written per kind."""
    run = DEFAULT_RUN
    out = shared_dir(spark, "report_parquet_write")
    txn = B.transaction_report(B.monthly_extract(read_table(spark, root, "quote_ledger"), run))
    n_txn = P.write_report_partition(txn, out, "transaction", run.report_type, run.close_yyyymm)
    agg = B.aggregate_report(txn, run.threshold)
    n_agg = P.write_report_partition(agg, out, "aggregate", run.report_type, run.close_yyyymm)
    return spark.createDataFrame(
        [("transaction", run.report_type.lower(), run.close_yyyymm, n_txn),
         ("aggregate", run.report_type.lower(), run.close_yyyymm, n_agg)],
        "kind string, report_type string, ingestion_yyyymm int, rows_written bigint",
    )


def report_parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Write the reports of the run and of its CLUE twin, then read one cycle back."""
    out = shared_dir(spark, "report_parquet_scan")
    ledger = read_table(spark, root, "quote_ledger")
    for run in (DEFAULT_RUN, R.make_run("CLUE", DEFAULT_RUN.start_date, DEFAULT_RUN.end_date)):
        agg = B.aggregate_report(B.transaction_report(B.monthly_extract(ledger, run)), run.threshold)
        P.write_report_partition(agg, out, "aggregate", run.report_type, run.close_yyyymm)
    from ..schemas import AGGREGATE_REPORT_SCHEMA

    return P.read_report_partition(spark, out, "aggregate", DEFAULT_RUN.report_type, DEFAULT_RUN.close_yyyymm,
                                   AGGREGATE_REPORT_SCHEMA)


def stale_price_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of the run billed at a price other than the current rate card's."""
    txn = B.transaction_report(B.monthly_extract(read_table(spark, root, "quote_ledger"), DEFAULT_RUN))
    return M.stale_price_quotes(txn, read_table(spark, root, "rate_card"))
