"""Typed tables, the line-to-segment assignment, and the published segment mart.

Publishing builds one lazy plan: the typed loan lines, their segment (joined
by line number, never by customer, so a customer whose lines sit in several
segments keeps each line's own), the segment names (a four-row table,
broadcast), and each customer's worst bureau rating (aggregated to one row
per customer before the join). The mart is staged as UTF-8 delimited text,
loaded into a catalog table under a fixed 22-column schema with a parser that
fails on any value that does not fit, and audited from the table itself.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.domain import KNOWN_STATUSES, MART_SCHEMA_DDL
from riskbook.functions.ratings import rating_code, rating_label, rating_ordinal
from riskbook.operators import kmeans as km
from riskbook.operators import segments as seg
from riskbook.operators.bureau import customer_worst_rating, first_per_customer
from riskbook.operators.joins import left_join
from riskbook.plans import segmentation as sg
from riskbook.session import compiled, complete_version, fresh_work_dir, new_version
from riskbook.functions.ratings import sql_rating_code, sql_rating_label
from riskbook.sources.delimited import read_delimited_extract
from riskbook.sources.extracts import (
    TYPED_BUREAU_CTE,
    TYPED_LOANS_CTE,
    read_segment_labels,
    type_bureau,
    typed_bureau,
    typed_loans,
)

MART_TABLE = "segment_mart"
STAGED_ROWS = 500_000
MART_COLUMNS = [c.split()[0] for c in MART_SCHEMA_DDL.split(", ")]

# ---------------------------------------------------------------------------
# Typed tables


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` (replacing any earlier copy) and return it read back."""
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def ingest_loan_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed loan table, written to the work area and read back."""
    out = fresh_work_dir(spark, "typed-loans")
    return write_table(typed_loans(spark, data_dir), out)


def ingest_bureau_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed bureau table, written to the work area and read back."""
    out = fresh_work_dir(spark, "typed-bureau")
    return write_table(typed_bureau(spark, data_dir), out)


def ingest_bureau_delivery(spark: SparkSession, path: str) -> DataFrame:
    """The typed bureau table of a report delivered as text, numbered by position in
    the file, written to the work area and read back."""
    out = fresh_work_dir(spark, "typed-bureau")
    return write_table(type_bureau(read_delimited_extract(spark, path)), out)


# ---------------------------------------------------------------------------
# Segmentation outputs


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, Cliente, cluster) for every loan line, from the final model."""
    fit = sg.fit_segmentation(spark, data_dir)
    labels = km.assign(fit.prepared, fit.model).select("line_no", "cluster")
    return fit.loans.select("line_no", "Cliente").join(labels, "line_no", "left") \
                    .select("line_no", "Cliente", "cluster")


def write_assignments(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the assignment table at ``out`` and return it read back."""
    return write_table(assignments(spark, data_dir), out)


def segment_portfolio(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The whole segmentation stage, writing every output under ``out``.

    Writes: the assignment table (line_no, Cliente, cluster); the k sweep
    report for k = 2..10; the segment profile, the status crosstab (one
    column per status) and purity reports; the final model's scorecard; and
    the fitted preparation statistics and centroids. Returns the assignment
    table as written. Without ``out``, the outputs become the job's newest
    version for this source folder, where ``saved_model`` finds the model.
    """
    version = None if out else new_version(spark, sg.PORTFOLIO_JOB, data_dir)
    out = out or version
    fit = sg.fit_segmentation(spark, data_dir)
    fit.prep.save(spark, f"{out}/model/preparation")
    fit.model.save(spark, f"{out}/model/centroids")
    written = write_assignments(spark, data_dir, f"{out}/assignments")
    sg.k_sweep_metrics(spark, data_dir).write.mode("overwrite").parquet(f"{out}/k_sweep_metrics")
    sg.segment_profile(spark, data_dir).write.mode("overwrite").parquet(f"{out}/segment_profile")
    crosstab = sg.segment_status_crosstab(spark, data_dir)
    seg.status_crosstab_wide(crosstab).write.mode("overwrite").parquet(f"{out}/status_crosstab")
    sg.segment_purity(spark, data_dir).write.mode("overwrite").parquet(f"{out}/segment_purity")
    sg.model_scorecard(spark, data_dir).write.mode("overwrite").parquet(f"{out}/scorecard")
    if version:
        complete_version(spark, version)
    return written


def attach_segments_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan line's segment number and name, matched by line number.

    The assignment table is written and read back. Fails if any line has no
    segment, or more than one.
    """
    written = write_assignments(spark, data_dir, fresh_work_dir(spark, "assignments"))
    return attach_by_line(typed_loans(spark, data_dir), written,
                          read_segment_labels(spark, data_dir))


def segment_names(labels: DataFrame) -> DataFrame:
    """(cluster, cluster_nombre) of every row of the label table."""
    return labels.select(F.col("cluster").cast("bigint").alias("cluster"), "cluster_nombre")


def segment_label_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fitted segment: its lines, its shares of arrears, write-offs and
    litigation, and the published name that fits them."""
    fit = sg.fit_segmentation(spark, data_dir)
    rows = sg.segment_risk(fit, fit.model).collect()  # one for each segment
    labels = seg.match_labels(rows)
    labelled = spark.createDataFrame([(*r, labels[r.cluster]) for r in rows],
                                     "cluster int, n_lines bigint, pct_arrears double, "
                                     "pct_written_off double, pct_litigation double, label bigint")
    names = segment_names(read_segment_labels(spark, data_dir)).withColumnRenamed("cluster", "label")
    return labelled.join(names, "label", "left").select(*labelled.columns, "cluster_nombre")


def attach_by_line(loans: DataFrame, written: DataFrame, labels: DataFrame) -> DataFrame:
    """Raises ValueError, naming a line, unless every line has exactly one segment."""
    per_line = written.groupBy("line_no").agg(F.count(F.lit(1)).alias("n_seg"),
                                              F.first("cluster").alias("cluster"))
    joined = loans.select("line_no", "Cliente").join(per_line, "line_no", "left")
    bad = joined.where(F.col("n_seg").isNull() | (F.col("n_seg") != 1)).first()
    if bad:
        raise ValueError(f"line {bad.line_no} has {bad.n_seg or 0} segments, not one")
    names = segment_names(labels)
    return (joined.select("line_no", "Cliente", F.col("cluster").cast("bigint").alias("cluster"))
                  .join(names, "cluster", "left")
                  .select("line_no", "Cliente", "cluster", "cluster_nombre"))


# ---------------------------------------------------------------------------
# The mart


def mart_from(fit: sg.SegmentationFit, ratings: DataFrame, labels: DataFrame) -> DataFrame:
    """The 22-column segment table of a fit, with the worst of ``ratings`` by customer.

    A line's segment follows from its own values and from its customer's rating as the
    fit matched it. So both ratings come with one join by customer, the only time that
    whole lines are shuffled."""
    matched = first_per_customer(fit.matrix, carry=("Sbs_id", "Peor_Calificacion_Rcc")).select(
        "Cliente_id", F.col("Peor_Calificacion_Rcc").alias("_matched"))
    customers = matched.join(customer_worst_rating(fit.matrix, ratings), "Cliente_id", "left")
    lines = left_join(fit.loans, customers, "Cliente_id")
    cuotas = F.col("Cuotas_Vencidas")
    whole = F.when(cuotas.isNull() | (cuotas == F.floor(cuotas)), cuotas.try_cast("bigint")) \
             .otherwise(F.raise_error(F.lit("Cuotas_Vencidas holds a fractional value")))
    published = F.struct(
        F.col("Cliente_id").alias("Cliente"), "Dias_Mora",
        whole.alias("Cuotas_Vencidas"), "Abono_Promedio", "Saldo_Desembolsado", "Saldo_Vigente",
        rating_label("Calificacion_Sbs").alias("Calificacion_Sbs_Texto"),
        rating_code("Calificacion_Sbs").cast("bigint").alias("Calificacion_Sbs_Cod"),
        F.coalesce("Peor_Calificacion_Rcc", F.lit(0)).cast("bigint").alias("Peor_Calificacion_Rcc"),
        "Estado_Credito", "Tipo_Prestamo", "Numero_Cuotas", "Cuotas_Pagadas", "Cuotas_Pendientes",
        "Monto_Cuota", "Tasa_Interes", "Fecha_Apertura", "Sexo", "Desc_Unidad_Ejecutora",
        "Desc_Lugar_Emision").alias("line")
    features = {"Calificacion_Sbs": rating_ordinal("Calificacion_Sbs").cast("double"),
                "Peor_Calificacion_Rcc": F.coalesce("_matched", F.lit(0.0))}
    prepared = fit.prep.transform(lines.select(
        published, *[features.get(c, F.col(c)).alias(c) for c in fit.prep.features]), keep=("line",))
    assigned = km.assign(prepared, fit.model, keep=("line",)).select(
        "line.*", F.col("cluster").cast("bigint").alias("cluster"))
    return assigned.join(segment_names(labels), "cluster", "left").select(*MART_COLUMNS)


# The mart without its two segment columns, stated in SQL: measures as typed,
# rating labels and codes, and each customer's worst bureau rating taken under
# the bureau code of the customer's first line.
SEGMENT_MART_MEASURES_SQL = f"""
WITH {TYPED_LOANS_CTE}, {TYPED_BUREAU_CTE},
firsts AS (
  SELECT Cliente_id, Sbs_id FROM (
    SELECT Cliente_id, Sbs_id,
           row_number() OVER (PARTITION BY Cliente_id ORDER BY line_no) AS rn
    FROM loans WHERE Cliente_id IS NOT NULL) WHERE rn = 1),
worst AS (
  SELECT Sbs_id, max(Calificacion_Entidad) AS w FROM bureau
  WHERE Sbs_id IS NOT NULL GROUP BY Sbs_id),
per_customer AS (
  SELECT f.Cliente_id, COALESCE(CAST(trunc(w.w) AS BIGINT), 0) AS peor
  FROM firsts f LEFT JOIN worst w ON f.Sbs_id = w.Sbs_id)
SELECT l.Cliente_id AS Cliente, l.Dias_Mora,
       CAST(l.Cuotas_Vencidas AS BIGINT) AS Cuotas_Vencidas,
       l.Abono_Promedio, l.Saldo_Desembolsado, l.Saldo_Vigente,
       {sql_rating_label('l.Calificacion_Sbs')} AS Calificacion_Sbs_Texto,
       CAST({sql_rating_code('l.Calificacion_Sbs')} AS BIGINT) AS Calificacion_Sbs_Cod,
       COALESCE(c.peor, 0) AS Peor_Calificacion_Rcc,
       l.Estado_Credito, l.Tipo_Prestamo, l.Numero_Cuotas, l.Cuotas_Pagadas,
       l.Cuotas_Pendientes, l.Monto_Cuota, l.Tasa_Interes, l.Fecha_Apertura, l.Sexo,
       l.Desc_Unidad_Ejecutora, l.Desc_Lugar_Emision
FROM loans l LEFT JOIN per_customer c ON l.Cliente_id = c.Cliente_id
"""


def build_segment_mart(spark: SparkSession, data_dir: str,
                       reported_before: datetime | None = None) -> DataFrame:
    """The 22-column segment reporting table, one row per loan line; from the bureau
    lines reported before a time, where one is given."""
    fit = sg.fit_segmentation(spark, data_dir, reported_before=reported_before)
    ratings = sg.debtor_ratings(spark, data_dir, reported_before).where("not late")
    return mart_from(fit, ratings, read_segment_labels(spark, data_dir))


def stage_export(df: DataFrame, path: str) -> str:
    """Write ``df`` as UTF-8 comma-separated text with a header, values unaltered.

    Quoted values may hold line breaks, so a reader cannot split a file; files
    are kept short instead.
    """
    with compiled(df.sparkSession):
        (df.write.option("maxRecordsPerFile", STAGED_ROWS)
           .option("header", True).option("encoding", "UTF-8")
           .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
           .csv(path))
    return path


def load_table(spark: SparkSession, staged: str, table: str, schema_ddl: str = MART_SCHEMA_DDL) -> DataFrame:
    """Load staged text into a catalog table under a fixed schema, replacing it.

    The header is skipped and columns bind by position to the schema; the
    parser fails on any value that does not fit its column type.
    """
    df = (spark.read.schema(schema_ddl)
               .option("header", True).option("mode", "FAILFAST").option("escape", '"')
               .option("nullValue", "").option("enforceSchema", True)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("multiLine", True)
               .csv(staged))
    return replace_table(df, table)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the content of a catalog table, which ``df`` may read itself.

    The new copy is complete before the table is pointed at it, so a load that fails
    or stops leaves the table as it was, and a repeated load finds nothing in its way.
    """
    spark = df.sparkSession
    copy = fresh_work_dir(spark, f"table-{table}")
    with compiled(spark):
        df.write.parquet(copy)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{copy}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=copy, source="parquet", schema=df.schema)
    return spark.table(table)


def audit_table(spark: SparkSession, table: str) -> DataFrame:
    """Row and column counts read back from a catalog table."""
    t = spark.table(table)
    return t.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(t.columns)).cast("int").alias("n_columns"))


def load_mart_table(spark: SparkSession, data_dir: str, table: str = MART_TABLE) -> DataFrame:
    """Stage the mart as text, load it into ``table`` under the fixed schema, audit it."""
    staged = stage_export(build_segment_mart(spark, data_dir), fresh_work_dir(spark, "mart-staging"))
    load_table(spark, staged, table)
    return audit_table(spark, table)


def mart_reconciliation(spark: SparkSession, data_dir: str, table: str = MART_TABLE) -> DataFrame:
    """Compare the loaded segment table with the loan extract."""
    load_mart_table(spark, data_dir, table)
    mart = spark.table(table)
    loans = typed_loans(spark, data_dir)
    ext = loans.agg(F.count(F.lit(1)).alias("n_extract_lines"),
                    F.count_distinct("Cliente_id").alias("n_extract_customers"),
                    F.coalesce(F.sum("Saldo_Vigente"), F.lit(0.0)).alias("saldo_vigente_extract"))
    mrt = mart.agg(F.count(F.lit(1)).alias("n_mart_rows"),
                   F.count_distinct("Cliente").alias("n_mart_customers"),
                   F.coalesce(F.sum("Saldo_Vigente"), F.lit(0.0)).alias("saldo_vigente_mart"),
                   F.count_if(F.col("cluster").isNull() | F.col("cluster_nombre").isNull())
                    .alias("n_unnamed"))
    e = ext.first()
    m = mrt.first()
    close = abs(e.saldo_vigente_extract - m.saldo_vigente_mart) <= 1e-9 * max(
        1.0, abs(e.saldo_vigente_extract))
    passed = (e.n_extract_lines == m.n_mart_rows and e.n_extract_customers == m.n_mart_customers
              and close and m.n_unnamed == 0)
    return spark.createDataFrame(
        [(e.n_extract_lines, m.n_mart_rows, e.n_extract_customers, m.n_mart_customers,
          float(e.saldo_vigente_extract), float(m.saldo_vigente_mart), m.n_unnamed, bool(passed))],
        "n_extract_lines bigint, n_mart_rows bigint, n_extract_customers bigint, "
        "n_mart_customers bigint, saldo_vigente_extract double, saldo_vigente_mart double, "
        "n_unnamed bigint, passed boolean")


def overview_pages(mart: DataFrame) -> DataFrame:
    """Aggregates behind the four dashboard pages of the segment table, in one pass.

    Pages: overview by segment, risk profile by rating label, collections by
    arrears band (lines in arrears only), and the current book (status ACT)
    by loan product. Each line contributes one (page, key) pair per page it
    belongs to; one grouped aggregation computes every page.
    """
    dias = F.col("Dias_Mora")
    band = (F.when(dias <= 30, "001-030").when(dias <= 60, "031-060").when(dias <= 90, "061-090")
             .when(dias <= 120, "091-120").otherwise("121+"))
    pages = F.array(
        F.struct(F.lit("vista_general").alias("page"), F.col("cluster_nombre").alias("key")),
        F.struct(F.lit("perfil_de_riesgo").alias("page"), F.col("Calificacion_Sbs_Texto").alias("key")),
        F.when(dias > 0, F.struct(F.lit("gestion_de_cobranzas").alias("page"), band.alias("key"))),
        F.when(F.col("Estado_Credito") == KNOWN_STATUSES[0],
               F.struct(F.lit("cartera_vigente").alias("page"), F.col("Tipo_Prestamo").alias("key"))))
    rows = mart.select("*", F.explode(F.filter(pages, lambda p: p.isNotNull())).alias("p"))
    return (rows.groupBy(F.col("p.page").alias("page"), F.col("p.key").alias("key"))
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.count_distinct("Cliente").alias("n_customers"),
                     F.coalesce(F.sum("Saldo_Vigente"), F.lit(0.0)).alias("saldo_vigente"),
                     F.coalesce(F.sum("Saldo_Desembolsado"), F.lit(0.0)).alias("saldo_desembolsado"),
                     F.avg("Dias_Mora").alias("mean_dias_mora"),
                     F.avg("Peor_Calificacion_Rcc").alias("mean_peor_rcc")))


def mart_overview_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview_pages(build_segment_mart(spark, data_dir))

