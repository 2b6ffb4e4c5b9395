"""The exploratory stage: thirteen reports over one delivery of the two extracts.

Every report names the columns it is made from. A delivery may lack some: reports
then leave out the rows, pairs and figures of those columns, and a report with
nothing left to say is skipped and listed with the column it lacks. Both extracts
are typed once into the shared work folder, and all reports read from there.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskbook.domain import BOX_VARS, EDA_VARS
from riskbook.operators import bureau as bureau_ops
from riskbook.operators import profiling
from riskbook.session import complete_version, new_version, stored
from riskbook.sources.extracts import BUREAU_TABLE, LOAN_TABLE, read_bureau, read_loans, type_bureau, type_loans

#: Reports written at a time. Most are many small jobs, which leave room for others.
SIDE_BY_SIDE = 4
#: The list of reports that a delivery did not allow, beside the reports.
SKIPPED = "skipped_reports"


@dataclass(frozen=True)
class Delivery:
    """Both extracts, typed, and how many columns each was delivered with."""

    loans: DataFrame
    bureau: DataFrame
    widths: dict[str, int]

    def loan_columns(self, names: tuple[str, ...]) -> list[str]:
        return [c for c in names if c in self.loans.columns]


@dataclass(frozen=True)
class Report:
    """How a report is made, the columns that tell its rows apart, the extract and
    the columns it can't do without, and those of which it takes what there is."""

    build: Callable[[Delivery], DataFrame]
    key: tuple[str, ...] = ()
    table: str = LOAN_TABLE
    needs: tuple[str, ...] = ()
    takes: tuple[str, ...] = ()
    at_least: int = 1

    def lacks(self, delivery: Delivery) -> str | None:
        """The first column for want of which this report can't be made."""
        held = (delivery.loans if self.table == LOAN_TABLE else delivery.bureau).columns
        absent = [c for c in self.needs if c not in held]
        if not absent and self.takes and sum(c in held for c in self.takes) < self.at_least:
            absent = [c for c in self.takes if c not in held]
        return absent[0] if absent else None


REPORTS = {
    "extract_shapes": Report(lambda d: profiling.extract_shapes(
        {LOAN_TABLE: d.loans, BUREAU_TABLE: d.bureau}, d.widths), ("table_name",)),
    "loan_quality_report": Report(lambda d: profiling.quality_report(
        d.loans.drop("Cliente_id", "Sbs_id", "Estado_Credito_delivered")), ("columna",)),
    "bureau_quality_report": Report(lambda d: profiling.quality_report(d.bureau.drop("Sbs_id")), ("columna",)),
    "describe_loan_measures": Report(lambda d: profiling.describe_measures(
        d.loans, d.loan_columns(EDA_VARS)), ("variable",), takes=EDA_VARS),
    "rating_distribution": Report(lambda d: profiling.rating_distribution(d.loans), ("calificacion",),
                                  needs=("Calificacion_Sbs",)),
    "status_distribution": Report(lambda d: profiling.status_distribution(
        d.loans.select(F.col("Estado_Credito_delivered").alias("Estado_Credito"))), ("estado",),
        needs=("Estado_Credito",)),
    "mora_histogram": Report(lambda d: profiling.histogram(d.loans, "Dias_Mora", 60), ("bin",), needs=("Dias_Mora",)),
    "mora_histogram_capped": Report(lambda d: profiling.histogram(
        d.loans, "Dias_Mora", 60, upper=365), ("bin",), needs=("Dias_Mora",)),
    "amount_box_summary": Report(lambda d: profiling.box_summary(
        d.loans, d.loan_columns(BOX_VARS)), ("variable",), takes=BOX_VARS),
    "measure_correlations": Report(lambda d: profiling.correlations(
        d.loans, d.loan_columns(EDA_VARS)), ("var_a", "var_b"), takes=EDA_VARS, at_least=2),
    "balance_by_credit_type": Report(lambda d: bureau_ops.balance_by_credit_type(d.bureau), ("Tipo_Credito",),
                                     BUREAU_TABLE, ("Tipo_Credito", "Saldo")),
    "top_credit_types": Report(lambda d: bureau_ops.top_credit_types(d.bureau, 10), ("rank",),
                               BUREAU_TABLE, ("Tipo_Credito", "Saldo")),
    "risk_headline": Report(lambda d: profiling.risk_headline(d.loans)),
}


def explore(raw_loans: DataFrame, raw_bureau: DataFrame, out: str) -> DataFrame:
    """Write every report that the delivery allows under ``out``, each in place of
    any earlier copy, and the list of skipped ones. Returns (report, n_rows)."""
    spark = raw_loans.sparkSession
    delivery = Delivery(stored(type_loans(raw_loans, as_delivered=("Estado_Credito",)), "typed-loans"),
                        stored(type_bureau(raw_bureau), "typed-bureau"),
                        {LOAN_TABLE: len(raw_loans.columns), BUREAU_TABLE: len(raw_bureau.columns)})
    lacking = {name: report.lacks(delivery) for name, report in REPORTS.items()}

    def write(name: str) -> tuple[str, int]:
        path = f"{out.rstrip('/')}/{name}"
        REPORTS[name].build(delivery).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    skipped = [(name, REPORTS[name].table, column) for name, column in lacking.items() if column]
    spark.createDataFrame(skipped, "report string, table_name string, columna string").coalesce(1).write.mode(
        "overwrite").parquet(f"{out.rstrip('/')}/{SKIPPED}")
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write), name)
                   for name, column in lacking.items() if not column]
        counts = [job.result() for job in running]
    return spark.createDataFrame(counts, "report string, n_rows bigint")


def explore_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory stage. Its reports become the job's newest version for this
    source folder, in place of any earlier one."""
    version = new_version(spark, "explore", data_dir)
    written = explore(read_loans(spark, data_dir), read_bureau(spark, data_dir), version)
    complete_version(spark, version)
    return written


def figures(spark: SparkSession, out: str, names: list[str]) -> DataFrame:
    """(report, item, medida, valor): every number of the named reports under ``out``.

    ``item`` holds the row's key values, joined by ``|``; text columns give no row."""
    parts = None
    for name in names:
        report, key = spark.read.parquet(f"{out.rstrip('/')}/{name}"), REPORTS[name].key
        numbers = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name not in key]
        item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])
        part = report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("medida"), F.col(c).cast("double").alias("valor")) for c in numbers])))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def delivery_figures(raw_loans: DataFrame, raw_bureau: DataFrame, out: str) -> DataFrame:
    """Run the stage on a delivery and return all of its figures in one long table."""
    written = explore(raw_loans, raw_bureau, out)
    return figures(written.sparkSession, out, [row.report for row in written.collect()])
