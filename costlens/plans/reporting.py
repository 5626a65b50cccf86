"""Reporting jobs over the sales ledger.

Each job reads `sales_ledger` from a data folder, prepares the current
lines of the last 24 months, builds one reporting table, validates it
against its quality rules and publishes it.  `refresh_run` rebuilds all of
them in dependency order for one triggered_on time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import cohort_key, round_half_up, utc_text
from costlens.operators import opportunity, quality
from costlens.operators.aggregate import decode_grain, fill_unknown, period_medians, period_statistics
from costlens.operators.benchmarks import benchmark_table
from costlens.operators.cleanse import harmonize_dominant
from costlens.operators.cost_drivers import cost_rises
from costlens.operators.prepare import (
    METRIC_LEDGER_COLUMNS,
    current_lines,
    exclude_pairs,
    measured_lines,
    window_lines,
    with_ratios,
)
from costlens.operators.rfm import (
    approx_rf_cuts,
    attach_benchmarks,
    breach_long,
    breach_measures,
    check_unique_benchmarks,
    rf_scores,
    rf_segments,
    wide_benchmarks,
)
from costlens.runtime import TableStore, brief_scratch, materialize, run_stamp
from costlens.sources.sinks import ParquetSink
from costlens.sources.tables import read_table

T_DIMENSIONS = "t_dimensions"
T_SALES_METRIC = "t_sales_metric"
T_BENCHMARK = "t_benchmark"
T_RF_BAD = "t_recency_frequency_bad"
T_RF_GOOD = "t_recency_frequency_good"
T_RF = "t_recency_frequency"
REPORT_TABLE = "data_validation_report"


class QualityGateError(RuntimeError):
    """A table scored below its required quality score and was not published."""


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_ledger")


def metric_lines(spark: SparkSession, data_dir: str, materialized: bool = True) -> DataFrame:
    """Prepared reporting lines (the metric ledger plus pounds).

    Every reporting table reads these lines more than once (totals and
    medians, trims and grids, benchmarks and breaches), so by default they
    are computed once and checkpointed: the ledger scan and the
    current-version shuffle then run once per job.  Measures that follow from
    other columns are not stored.
    """
    lines = window_lines(current_lines(sales_ledger(spark, data_dir)))
    return measured_lines(materialize(lines) if materialized else lines)


def stamp(spark: SparkSession, data_dir: str, triggered_on: str | _dt.datetime | None = None) -> str:
    """The time that marks a run's tables: triggered_on, or else the latest extract of its input.

    So a rerun over the same snapshot writes the same tables.
    """
    if triggered_on is None:
        triggered_on = sales_ledger(spark, data_dir).agg(utc_text(F.max("extract_timestamp"))).first()[0]
    return run_stamp(triggered_on)


def metric_ledger(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the prepared ledger for the later jobs and return it.

    One row per current line of the last 24 months, with canonical names and
    the 24 cost measures.
    """
    store = TableStore(spark, store_root)
    store.write(metric_lines(spark, data_dir, materialized=False), "metric_ledger")
    return store.read("metric_ledger").select(*METRIC_LEDGER_COLUMNS)


# --- table builders (DataFrame in, DataFrame out) ---------------------------------------------

SALES_KEYS = [*spec.GRAIN, "order_type"]
STRING_KEYS = [c for c in SALES_KEYS if c not in spec.INDICATORS]


def _sales_lines(lines: DataFrame) -> DataFrame:
    """Lines under the keys of the sales table, with only those measures that `with_ratios` needs."""
    return fill_unknown(decode_grain(lines), STRING_KEYS).select(*SALES_KEYS, "fiscal_year", *spec.BASE_MEASURES, spec.POUNDS)


def sales_metrics(lines: DataFrame, load_date: str) -> DataFrame:
    """t_sales_metric: medians and totals per grain and order type, by fiscal year and 'All'."""
    sums = [F.round(F.sum(m), 0).cast("decimal(38,0)").alias(f"{m}_sum") for m in spec.BASE_MEASURES]
    sums.append(F.round(F.sum(spec.POUNDS), 0).cast("decimal(38,0)").alias("order_qty_lbs"))
    sums.append(F.count(F.lit(1)).alias("order_frequency"))
    found = period_statistics(_sales_lines(lines), SALES_KEYS, spec.ANALYSED_METRICS, ["median"], more=sums, derive=with_ratios)
    medians = [f"{m}_median" for m in spec.ANALYSED_METRICS]
    total_cols = [f"{m}_sum" for m in spec.BASE_MEASURES] + ["order_qty_lbs", "order_frequency"]
    return found.select(*SALES_KEYS, "fiscal_year", *[round_half_up(m, 4).alias(m) for m in medians], *total_cols,
                        F.lit(load_date).alias("load_date"))


def missing_label(column: str) -> str:
    """'No ' + the source field's name in words, e.g. 'No L3 Customer Name'."""
    if column in spec.MISSING_LABEL_OVERRIDES:
        return spec.MISSING_LABEL_OVERRIDES[column]
    source = spec.DIMENSION_SOURCE_FIELDS.get(column, column)
    return "No " + " ".join(w[:1].upper() + w[1:] for w in source.split("_"))


DIMENSION_COLUMNS = [*spec.GRAIN, "distribution_channel", "order_type", "fiscal_year"]


def dimensions(lines: DataFrame, load_date: str) -> DataFrame:
    """t_dimensions: every distinct dimension combination, as text with labelled gaps."""
    df = harmonize_dominant(exclude_pairs(lines))
    df = df.select(*[F.col(c).cast("string").alias(c) for c in DIMENSION_COLUMNS])
    df = decode_grain(df)
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit(missing_label(c))) for c in DIMENSION_COLUMNS
                         if c not in spec.INDICATORS})
    return df.distinct().withColumn("load_date", F.lit(load_date))


def breach_lines(lines: DataFrame) -> DataFrame:
    """Lines as the breach jobs see them: harmonised channel and cohort, decoded indicators."""
    return decode_grain(harmonize_dominant(lines).withColumn("cohort", cohort_key()))


def breach_table(lines: DataFrame, benchmarks: DataFrame, direction: str, load_date: str,
                 scored: bool = True) -> DataFrame:
    """t_recency_frequency_bad / _good (scored) or t_recency_frequency (counts only)."""
    check_unique_benchmarks(benchmarks)
    column = "bad_benchmark" if direction == "bad" else "good_benchmark"
    wide = wide_benchmarks(benchmarks, column)
    attached = attach_benchmarks(breach_lines(lines), wide)
    measures = breach_measures(attached, spec.GRAIN, spec.ANALYSED_METRICS, direction)
    if scored:
        measures = rf_segments(materialize(measures), spec.GRAIN, spec.ANALYSED_METRICS)
    return measures.withColumn("load_date", F.lit(load_date))


# --- publishing -------------------------------------------------------------------------------

def rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "validation_rules")


def rules_report(table: DataFrame, name: str, rules: DataFrame, load_date: str) -> DataFrame:
    """A status row for each of the table's rules."""
    return quality.validation_report(table, quality.rules_for(rules, name)[0], name, load_date)


def check_table(table: DataFrame, name: str, rules: DataFrame, load_date: str) -> tuple[DataFrame, float, float]:
    """(report, score, required score) of a table against its rules."""
    table_rules, required = quality.rules_for(rules, name)
    report = quality.validation_report(table, table_rules, name, load_date)
    score_row = quality.quality_score(report).first()
    score = 0.0 if score_row is None else float(score_row["score"])
    return report, score, quality.required_score(required)


def publish(table: DataFrame, name: str, rules: DataFrame | None, sink, load_date: str) -> DataFrame:
    """Validate (when rules are given), then overwrite the table in the sink."""
    table = materialize(table)
    if rules is not None and quality.rules_for(rules, name)[0]:
        _, score, required = check_table(table, name, rules, load_date)
        if score < required:
            raise QualityGateError(f"{name} scored {score} < required {required}; not published")
    if sink is not None:
        sink.write(table, name, "overwrite")
    return table


def _sink(spark: SparkSession, sink):
    return ParquetSink(spark) if sink is None else sink


def sales_metrics_table(spark: SparkSession, data_dir: str, triggered_on: str | _dt.datetime | None = None,
                        sink=None, validate: bool = True) -> DataFrame:
    """Build, validate and publish t_sales_metric."""
    load_date = stamp(spark, data_dir, triggered_on)
    table = sales_metrics(metric_lines(spark, data_dir), load_date)
    rules = rules_table(spark, data_dir) if validate else None
    return publish(table, T_SALES_METRIC, rules, _sink(spark, sink), load_date)


def sales_metrics_approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """t_sales_metric medians computed with one approximate pass per group."""
    lines = _sales_lines(metric_lines(spark, data_dir))
    return period_medians(lines, SALES_KEYS, spec.ANALYSED_METRICS, exact=False, derive=with_ratios)


def dimensions_table(spark: SparkSession, data_dir: str, triggered_on: str | _dt.datetime | None = None,
                     sink=None, validate: bool = True) -> DataFrame:
    """Build, validate and publish t_dimensions."""
    load_date = stamp(spark, data_dir, triggered_on)
    table = dimensions(metric_lines(spark, data_dir), load_date)
    rules = rules_table(spark, data_dir) if validate else None
    return publish(table, T_DIMENSIONS, rules, _sink(spark, sink), load_date)


def benchmarks_table(spark: SparkSession, data_dir: str, triggered_on: str | _dt.datetime | None = None,
                     sink=None, validate: bool = True) -> DataFrame:
    """Build, validate and publish t_benchmark."""
    load_date = stamp(spark, data_dir, triggered_on)
    table = benchmark_table(metric_lines(spark, data_dir), load_date)
    rules = rules_table(spark, data_dir) if validate else None
    return publish(table, T_BENCHMARK, rules, _sink(spark, sink), load_date)


def _benchmarks_for(spark: SparkSession, data_dir: str, load_date: str, benchmarks: DataFrame | None,
                    lines: DataFrame) -> DataFrame:
    if benchmarks is not None:
        return benchmarks
    return materialize(benchmark_table(lines, load_date))


def breach_rf_bad_table(spark: SparkSession, data_dir: str, triggered_on: str | _dt.datetime | None = None,
                        sink=None, benchmarks: DataFrame | None = None, validate: bool = True) -> DataFrame:
    """Build and publish t_recency_frequency_bad: breaches below the bad benchmark, scored."""
    load_date = stamp(spark, data_dir, triggered_on)
    lines = metric_lines(spark, data_dir)
    bench = _benchmarks_for(spark, data_dir, load_date, benchmarks, lines)
    table = breach_table(lines, bench, "bad", load_date)
    rules = rules_table(spark, data_dir) if validate else None
    return publish(table, T_RF_BAD, rules, _sink(spark, sink), load_date)


def breach_rf_good_table(spark: SparkSession, data_dir: str, triggered_on: str | _dt.datetime | None = None,
                         sink=None, benchmarks: DataFrame | None = None, validate: bool = True) -> DataFrame:
    """Build and publish t_recency_frequency_good: breaches above the good benchmark, scored."""
    load_date = stamp(spark, data_dir, triggered_on)
    lines = metric_lines(spark, data_dir)
    bench = _benchmarks_for(spark, data_dir, load_date, benchmarks, lines)
    table = breach_table(lines, bench, "good", load_date)
    rules = rules_table(spark, data_dir) if validate else None
    return publish(table, T_RF_GOOD, rules, _sink(spark, sink), load_date)


def breach_counts_table(spark: SparkSession, data_dir: str, triggered_on: str | _dt.datetime | None = None,
                        sink=None, benchmarks: DataFrame | None = None, validate: bool = True) -> DataFrame:
    """Build, validate and publish t_recency_frequency: bad-benchmark breach recency and frequency."""
    load_date = stamp(spark, data_dir, triggered_on)
    lines = metric_lines(spark, data_dir)
    bench = _benchmarks_for(spark, data_dir, load_date, benchmarks, lines)
    table = breach_table(lines, bench, "bad", load_date, scored=False)
    rules = rules_table(spark, data_dir) if validate else None
    return publish(table, T_RF, rules, _sink(spark, sink), load_date)


def breach_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grains per recency-frequency segment, per metric, for the bad and good tables."""
    load_date = stamp(spark, data_dir)
    lines = metric_lines(spark, data_dir)
    bench = materialize(benchmark_table(lines, load_date))
    out = None
    for direction in ("bad", "good"):
        table = breach_table(lines, bench, direction, load_date)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(f"{m}_segment").alias("segment"))
            for m in spec.ANALYSED_METRICS
        ])).alias("_s")
        counts = table.select(stacked).groupBy("_s.metric", "_s.segment").agg(F.count(F.lit(1)).alias("grains"))
        counts = counts.select(F.lit(direction).alias("direction"), "metric", "segment", "grains")
        out = counts if out is None else out.unionByName(counts)
    return out


def breach_rf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and money of every grain's breaches with their scores, per benchmark and metric."""
    lines = metric_lines(spark, data_dir)
    bench = materialize(benchmark_table(lines, stamp(spark, data_dir)))
    values = ["recency", "frequency", "monetary"]
    out = None
    for direction in ("bad", "good"):
        attached = attach_benchmarks(breach_lines(lines), wide_benchmarks(bench, f"{direction}_benchmark"))
        measures = breach_measures(attached, spec.GRAIN, spec.ANALYSED_METRICS, direction, monetary=True)
        longed = breach_long(materialize(measures), spec.GRAIN, spec.ANALYSED_METRICS, values)
        scored = rf_scores(longed.where(F.col("frequency") > 0)).select(
            F.lit(direction).alias("direction"), "metric", *spec.GRAIN, *values, "R_score", "F_score",
            F.concat(F.col("R_score").cast("string"), F.col("F_score").cast("string")).alias("RF_score"), "RF_segment",
        )
        out = scored if out is None else out.unionByName(scored)
    return out


def benchmark_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money each customer and product type would gain at the bad and the good benchmark of each cost measure."""
    lines = metric_lines(spark, data_dir)
    bench = materialize(benchmark_table(lines, stamp(spark, data_dir)))
    return opportunity.benchmark_gaps(breach_lines(lines), bench)


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's change in profit between the last two years, by volume, mix, price and cost."""
    latest = current_lines(sales_ledger(spark, data_dir)).select(F.max("invoice_date")).scalar()
    return opportunity.profit_bridge(metric_lines(spark, data_dir), latest)


def cost_rise_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combinations of dimensions in which cost to serve per pound rose most between the last two years."""
    latest = current_lines(sales_ledger(spark, data_dir)).select(F.max("invoice_date")).scalar()
    return cost_rises(metric_lines(spark, data_dir), latest)


def rf_cuts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach recency and frequency cut points at a one-percent rank error."""
    load_date = stamp(spark, data_dir)
    lines = metric_lines(spark, data_dir)
    bench = benchmark_table(lines, load_date)
    wide = wide_benchmarks(bench, "bad_benchmark")
    measures = breach_measures(attach_benchmarks(breach_lines(lines), wide), spec.GRAIN,
                               spec.ANALYSED_METRICS, "bad")
    return approx_rf_cuts(breach_long(measures, spec.GRAIN, spec.ANALYSED_METRICS))


def refresh_run(spark: SparkSession, data_dir: str, triggered_on: str | _dt.datetime | None = None,
                sink=None) -> DataFrame:
    """Rebuild every reporting table in dependency order for one triggered_on time.

    The prepared lines are computed once and shared; the breach jobs read the
    benchmark table just published.  A failed step raises and stops the
    later ones.  Returns (table_name, rows, load_date) per table written.
    """
    load_date = stamp(spark, data_dir, triggered_on)
    return rebuild_tables(metric_lines(spark, data_dir), rules_table(spark, data_dir), _sink(spark, sink), load_date)


def rebuild_tables(lines: DataFrame, rules: DataFrame, sink, load_date: str) -> DataFrame:
    """Build and publish every reporting table from prepared lines; see `refresh_run`.

    What a table needs between its stages is removed before the next one is built.
    """
    written = []

    def step(name: str, build: Callable[[], DataFrame]) -> None:
        with brief_scratch(lines.sparkSession):
            published = publish(build(), name, rules, sink, load_date)
            written.append((name, sink.read(name).count() if hasattr(sink, "read") else published.count()))

    step(T_DIMENSIONS, lambda: dimensions(lines, load_date))
    step(T_SALES_METRIC, lambda: sales_metrics(lines, load_date))
    step(T_BENCHMARK, lambda: benchmark_table(lines, load_date))
    bench = sink.read(T_BENCHMARK)
    step(T_RF_BAD, lambda: breach_table(lines, bench, "bad", load_date))
    step(T_RF_GOOD, lambda: breach_table(lines, bench, "good", load_date))
    step(T_RF, lambda: breach_table(lines, bench, "bad", load_date, scored=False))
    return lines.sparkSession.createDataFrame(
        [(n, r, load_date) for n, r in written], "table_name string, rows bigint, load_date string"
    )


# --- quality reports over the published tables ------------------------------------------------

def _build_all(spark: SparkSession, data_dir: str, load_date: str) -> dict[str, DataFrame]:
    """The four validated reporting tables, built from one set of prepared lines."""
    lines = metric_lines(spark, data_dir)
    bench = materialize(benchmark_table(lines, load_date))
    return {
        T_DIMENSIONS: dimensions(lines, load_date),
        T_SALES_METRIC: sales_metrics(lines, load_date),
        T_BENCHMARK: bench,
        T_RF: breach_table(lines, bench, "bad", load_date, scored=False),
    }


def dq_report(spark: SparkSession, data_dir: str, table: str = T_SALES_METRIC) -> DataFrame:
    """Status row per quality rule of the t_sales_metric table (or another published table)."""
    load_date = stamp(spark, data_dir)
    builders = {
        T_SALES_METRIC: lambda lines: sales_metrics(lines, load_date),
        T_DIMENSIONS: lambda lines: dimensions(lines, load_date),
        T_BENCHMARK: lambda lines: benchmark_table(lines, load_date),
        T_RF: lambda lines: breach_table(lines, materialize(benchmark_table(lines, load_date)), "bad", load_date,
                                         scored=False),
    }
    built = materialize(builders[table](metric_lines(spark, data_dir)))
    return rules_report(built, table, rules_table(spark, data_dir), load_date)


def dq_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed, failed, skipped and score of each of the four published tables."""
    load_date = stamp(spark, data_dir)
    rules = rules_table(spark, data_dir)
    reports = None
    for name, table in _build_all(spark, data_dir, load_date).items():
        report = rules_report(materialize(table), name, rules, load_date)
        reports = report if reports is None else reports.unionByName(report)
    return quality.quality_score(reports)


def quality_gate_publish(spark: SparkSession, data_dir: str, triggered_on: str | _dt.datetime | None = None,
                         sink=None, report_sink=None, raise_on_block: bool = True) -> DataFrame:
    """Validate each reporting table, append the report stamped with the run's own time, publish only tables that pass.

    A table is written when its score reaches its required score (75 when
    the rules name none).  Once everything that may be written is written,
    blocked tables raise a `QualityGateError` that names them; without
    `raise_on_block` the returned rows say which tables were published.
    """
    sink = _sink(spark, sink)
    report_sink = sink if report_sink is None else report_sink
    load_date, reported = stamp(spark, data_dir, triggered_on), run_stamp(triggered_on)
    rules = rules_table(spark, data_dir)
    outcome, blocked = [], []
    for name, table in _build_all(spark, data_dir, load_date).items():
        table = materialize(table)
        report, score, required = check_table(table, name, rules, reported)
        report_sink.write(report, REPORT_TABLE, "append")
        ok = score >= required
        if ok:
            sink.write(table, name, "overwrite")
        else:
            blocked.append(name)
        outcome.append((name, score, required, ok))
    if blocked and raise_on_block:
        raise QualityGateError("quality gate blocked: " + ", ".join(blocked))
    return spark.createDataFrame(outcome, "notebook string, score double, required double, published boolean")


def quality_gate_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate and return a row for every table, blocked ones included."""
    return quality_gate_publish(spark, data_dir, raise_on_block=False)
