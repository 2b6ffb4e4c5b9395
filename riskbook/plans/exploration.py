"""Exploratory reports over a folder holding the two extracts.

Each function takes a SparkSession and the folder with ``loan_extract`` and
``bureau_extract`` and returns one report as a DataFrame. Where a report can
be stated as plain SQL, the statement sits beside it (``*_SQL``, DuckDB
dialect over the raw tables) and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbook.domain import (
    BUREAU_COLUMNS,
    BUREAU_NUMERIC_COLUMNS,
    LOAN_COLUMNS,
    EDA_VARS,
    LOAN_NUMERIC_COLUMNS,
    NA_TOKENS,
)
from riskbook.functions.parsing import (
    sql_clean_text,
    sql_parse_number,
    sql_percent,
    sql_round_half_even,
)
from riskbook.functions.ratings import (
    is_high_risk,
    rating_code,
    rating_label,
    rating_ordinal,
    sql_is_high_risk,
    sql_rating_code,
    sql_rating_label,
    sql_rating_ordinal,
    sql_status_number,
    status_number,
)
from riskbook.operators import bureau as bureau_ops
from riskbook.operators import profiling
from riskbook.operators.quantiles import approx_quantiles
from riskbook.session import publish
from riskbook.sources.extracts import (
    TYPED_BUREAU_CTE,
    TYPED_LOANS_CTE,
    read_bureau,
    read_loans,
    typed_bureau,
    typed_loans,
)

_NA_SQL = ", ".join("'" + t + "'" for t in NA_TOKENS)


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


def _with_more(*ctes: str) -> str:
    """A WITH clause to be continued by further common table expressions."""
    return "WITH " + ", ".join(ctes) + ", "


# ---------------------------------------------------------------------------
# Shapes and quality

def extract_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the two raw extracts."""
    return profiling.extract_shapes({"loan_extract": read_loans(spark, data_dir),
                                     "bureau_extract": read_bureau(spark, data_dir)})


EXTRACT_SHAPES_SQL = """
SELECT 'loan_extract' AS table_name, count(*) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE loan_extract)) AS n_columns FROM loan_extract
UNION ALL
SELECT 'bureau_extract', count(*),
       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE bureau_extract)) FROM bureau_extract
"""


def loan_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed loan column: type, nulls, null share and distinct values."""
    return profiling.quality_report(_loan_quality_frame(spark, data_dir))


def _loan_quality_frame(spark, data_dir):
    # The stored columns, typed; canonical ids are derived columns, not stored.
    return typed_loans(spark, data_dir).drop("Cliente_id", "Sbs_id")


def bureau_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed bureau column: type, nulls, null share and distinct values."""
    return profiling.quality_report(typed_bureau(spark, data_dir).drop("Sbs_id"))


def approx_quality_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan quality report with HyperLogLog++ distinct-count estimates."""
    return profiling.quality_report(_loan_quality_frame(spark, data_dir), approx=True)


def _quality_sql(cte: str, view: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, tipo in columns:
        parts.append(
            f"SELECT '{name}' AS columna, '{tipo}' AS tipo, count(*) - count({name}) AS nulos, "
            f"{sql_round_half_even(sql_percent(f'count(*) - count({name})', 'count(*)'), 2)} "
            f"AS pct_nulos, count(DISTINCT {name}) AS unicos FROM {view}")
    return _with(cte) + " UNION ALL ".join(parts)


def _loan_quality_columns():
    cols = [("line_no", "bigint")]
    cols += [(c, "string") for c in ("Cliente", "Codigo_Cliente_Sbs", "Tipo_Prestamo", "Sexo",
                                     "Desc_Unidad_Ejecutora", "Desc_Lugar_Emision",
                                     "Fecha_Apertura")]
    cols += [(c, "double") for c in LOAN_NUMERIC_COLUMNS]
    cols += [("Calificacion_Sbs", "string"), ("Estado_Credito", "string")]
    return cols


LOAN_QUALITY_REPORT_SQL = _quality_sql(TYPED_LOANS_CTE, "loans", _loan_quality_columns())

BUREAU_QUALITY_REPORT_SQL = _quality_sql(TYPED_BUREAU_CTE, "bureau", [
    ("line_no", "bigint"), ("Codigo_Cliente_Sbs", "string"), ("Entidad_Financiera", "string"),
    ("Tipo_Credito", "string"), ("Saldo", "double"), ("Condicion_Dias", "double"),
    ("Calificacion_Entidad", "double"), ("Periodo", "string"), ("Fecha_Reporte", "timestamp")])


# ---------------------------------------------------------------------------
# Distributions

def describe_loan_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quantiles, max and CV of the six exploratory measures."""
    return profiling.describe_measures(typed_loans(spark, data_dir), EDA_VARS)


DESCRIBE_LOAN_MEASURES_SQL = _with(TYPED_LOANS_CTE) + " UNION ALL ".join(
    f"SELECT '{c}' AS variable, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, quantile_cont({c}, 0.9) AS p90, "
    f"quantile_cont({c}, 0.95) AS p95, max({c}) AS max, "
    f"CASE WHEN avg({c}) <> 0 AND stddev_samp({c}) IS NOT NULL THEN "
    f"{sql_round_half_even(f'stddev_samp({c}) / avg({c})', 2)} END AS coef_variacion FROM loans"
    for c in EDA_VARS)


def approx_loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate quantiles of the six exploratory measures."""
    return approx_quantiles(typed_loans(spark, data_dir).select(*EDA_VARS), EDA_VARS,
                            (0.25, 0.5, 0.75, 0.9, 0.95, 0.99), rank_error=0.001)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per cleaned regulatory rating, null included, with their share."""
    return profiling.rating_distribution(typed_loans(spark, data_dir))


RATING_DISTRIBUTION_SQL = _with(TYPED_LOANS_CTE) + f"""
SELECT Calificacion_Sbs AS calificacion, count(*) AS cantidad,
       {sql_round_half_even(sql_percent('count(*)', '(SELECT count(*) FROM loans)'), 1)} AS pct
FROM loans GROUP BY Calificacion_Sbs"""


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per loan status exactly as stored."""
    return profiling.status_distribution(read_loans(spark, data_dir))


STATUS_DISTRIBUTION_SQL = f"""
SELECT Estado_Credito AS estado, count(*) AS cantidad FROM loan_extract
WHERE Estado_Credito IS NOT NULL AND Estado_Credito NOT IN ({_NA_SQL})
GROUP BY Estado_Credito"""


def mora_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-bin histogram of days past due."""
    return profiling.histogram(typed_loans(spark, data_dir), "Dias_Mora", 60)


def mora_histogram_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-bin histogram of days past due for loans at most 365 days late."""
    return profiling.histogram(typed_loans(spark, data_dir), "Dias_Mora", 60, upper=365)


def _histogram_sql(where: str) -> str:
    return _with_more(TYPED_LOANS_CTE) + f"""
v AS (SELECT Dias_Mora AS x FROM loans WHERE Dias_Mora IS NOT NULL {where}),
r0 AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
r AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0 WHERE lo IS NOT NULL),
w AS (SELECT lo, (hi - lo) / 60.0 AS width FROM r),
c AS (SELECT CAST(least(floor((x - lo) / width), 59) AS INTEGER) AS bin, count(*) AS n
      FROM v, w GROUP BY 1),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(60))
SELECT b.bin, lo + b.bin * width AS lower, lo + (b.bin + 1) * width AS upper,
       coalesce(c.n, 0) AS n
FROM b CROSS JOIN w LEFT JOIN c ON b.bin = c.bin"""


MORA_HISTOGRAM_SQL = _histogram_sql("")
MORA_HISTOGRAM_CAPPED_SQL = _histogram_sql("AND Dias_Mora <= 365")


def amount_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures for four amounts after trimming above their 99th percentile."""
    return profiling.box_summary(typed_loans(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan lines the amount box summary counts as outliers."""
    return profiling.amount_outliers(typed_loans(spark, data_dir))


def _box_cte(c: str) -> str:
    return f"""
k_{c} AS (SELECT {c} AS x, line_no FROM loans
          WHERE {c} <= (SELECT quantile_cont({c}, 0.99) FROM loans)),
q_{c} AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
                 quantile_cont(x, 0.75) AS q3 FROM k_{c}),
w_{c} AS (SELECT n, q1, median, q3,
                 least((SELECT min(x) FROM k_{c} WHERE x >= q1 - 1.5 * (q3 - q1)), q1) AS wl,
                 greatest((SELECT max(x) FROM k_{c} WHERE x <= q3 + 1.5 * (q3 - q1)), q3) AS wh
          FROM q_{c})"""


_BOX = ("Capital_Vencido", "Saldo_Desembolsado", "Abono_Promedio", "Capital_Judicial")

AMOUNT_BOX_SUMMARY_SQL = _with(TYPED_LOANS_CTE, *[_box_cte(c)[1:] for c in _BOX]) + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS variable, n, q1, median, q3, wl AS whisker_low, wh AS whisker_high, "
        f"(SELECT count(*) FROM k_{c} WHERE x < wl OR x > wh) AS n_outliers FROM w_{c}"
        for c in _BOX)

AMOUNT_OUTLIERS_SQL = _with(TYPED_LOANS_CTE, *[_box_cte(c)[1:] for c in _BOX]) + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS variable, line_no, x AS value FROM k_{c}, w_{c} WHERE x < wl OR x > wh"
        for c in _BOX)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of the six measures over pairwise-complete lines."""
    return profiling.correlations(typed_loans(spark, data_dir), EDA_VARS)


def _corr_sql() -> str:
    parts = []
    for a in EDA_VARS:
        for b in EDA_VARS:
            if a == b:
                expr = (f"CASE WHEN count({a}) >= 2 AND var_pop({a}) > 0 THEN 1.0 END")
            else:
                expr = (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 "
                        f"AND regr_syy({b}, {a}) > 0 THEN regr_sxy({b}, {a}) / "
                        f"sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")
            parts.append(f"SELECT '{a}' AS var_a, '{b}' AS var_b, CAST({expr} AS DOUBLE) AS corr "
                         f"FROM loans")
    return _with(TYPED_LOANS_CTE) + " UNION ALL ".join(parts)


MEASURE_CORRELATIONS_SQL = _corr_sql()


def risk_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of high-risk, in-arrears and in-litigation lines."""
    return profiling.risk_headline(typed_loans(spark, data_dir))


RISK_HEADLINE_SQL = _with(TYPED_LOANS_CTE) + f"""
SELECT count(*) AS n_lines,
       count(*) FILTER (WHERE {sql_is_high_risk('Calificacion_Sbs')}) AS n_high_risk,
       {sql_percent(f"count(*) FILTER (WHERE {sql_is_high_risk('Calificacion_Sbs')})", 'count(*)')}
         AS pct_high_risk,
       count(*) FILTER (WHERE Dias_Mora > 0) AS n_in_arrears,
       {sql_percent('count(*) FILTER (WHERE Dias_Mora > 0)', 'count(*)')} AS pct_in_arrears,
       count(*) FILTER (WHERE Capital_Judicial > 0) AS n_judicial,
       {sql_percent('count(*) FILTER (WHERE Capital_Judicial > 0)', 'count(*)')} AS pct_judicial
FROM loans"""


# ---------------------------------------------------------------------------
# Value maps and data-quality checks

def rating_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored rating value with the ordinal, label, code and risk flag derived from it."""
    return profiling.raw_value_map(
        read_loans(spark, data_dir), "Calificacion_Sbs",
        lambda c: [rating_ordinal(c).alias("ordinal"), rating_label(c).alias("label"),
                   rating_code(c).alias("code"), is_high_risk(c).alias("high_risk")])


RATING_LABEL_MAP_SQL = f"""
WITH r AS (SELECT Calificacion_Sbs AS raw, count(*) AS n_lines FROM loan_extract GROUP BY 1),
c AS (SELECT raw, n_lines, {sql_clean_text('raw')} AS cleaned FROM r)
SELECT raw, n_lines, {sql_rating_ordinal('cleaned')} AS ordinal, {sql_rating_label('cleaned')} AS label,
       {sql_rating_code('cleaned')} AS code, {sql_is_high_risk('cleaned')} AS high_risk FROM c"""


def status_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored loan status with its cleaned form and status number."""
    return profiling.raw_value_map(
        read_loans(spark, data_dir), "Estado_Credito",
        lambda c: [c.alias("cleaned"), status_number(c).alias("Estado_Credito_Num")])


STATUS_ENCODING_SQL = f"""
WITH r AS (SELECT Estado_Credito AS raw, count(*) AS n_lines FROM loan_extract GROUP BY 1),
c AS (SELECT raw, n_lines, {sql_clean_text('raw')} AS cleaned FROM r)
SELECT raw, n_lines, cleaned, {sql_status_number('cleaned')} AS Estado_Credito_Num FROM c"""


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column of both extracts: nulls, missing spellings, unreadable
    and valid values. The lines with an unreadable value are written aside."""
    loans, bureau = read_loans(spark, data_dir), read_bureau(spark, data_dir)
    publish(unreadable_value_lines(spark, data_dir), "unreadable-lines", data_dir)
    return (profiling.unparseable_counts(loans, "loan_extract", LOAN_NUMERIC_COLUMNS)
            .unionByName(profiling.unparseable_counts(bureau, "bureau_extract",
                                                      BUREAU_NUMERIC_COLUMNS)))


def unreadable_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of either extract with a present value that is not a number, and which columns."""
    loans, bureau = read_loans(spark, data_dir), read_bureau(spark, data_dir)
    return (profiling.unreadable_lines(loans, "loan_extract", LOAN_NUMERIC_COLUMNS)
            .unionByName(profiling.unreadable_lines(bureau, "bureau_extract",
                                                    BUREAU_NUMERIC_COLUMNS)))


def _unparseable_sql() -> str:
    parts = []
    for table, cols in (("loan_extract", LOAN_NUMERIC_COLUMNS),
                        ("bureau_extract", BUREAU_NUMERIC_COLUMNS)):
        for c in cols:
            valid = f"{sql_parse_number(c)} IS NOT NULL"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS columna, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
                f"count(*) FILTER (WHERE {c} IN ({_NA_SQL})) AS n_na_token, "
                f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({_NA_SQL}) "
                f"AND NOT ({valid})) AS n_unreadable, "
                f"count(*) FILTER (WHERE {valid}) AS n_valid FROM {table}")
    return " UNION ALL ".join(parts)


UNPARSEABLE_VALUES_SQL = _unparseable_sql()


def repeated_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating another line word for word apart from line_no, per extract."""
    return (profiling.repeated_lines(read_loans(spark, data_dir), "loan_extract")
            .unionByName(profiling.repeated_lines(read_bureau(spark, data_dir), "bureau_extract")))


def _repeated_sql(table: str, columns) -> str:
    content = ", ".join(c for c in columns if c != "line_no")
    return f"""SELECT '{table}' AS table_name, sum(c) AS n_lines, count(*) AS n_distinct,
       sum(c) - count(*) AS n_extra, count(*) FILTER (WHERE c > 1) AS n_groups
FROM (SELECT count(*) AS c FROM {table} GROUP BY {content})"""


REPEATED_EXTRACT_LINES_SQL = (
    "SELECT table_name, CAST(n_lines AS BIGINT) AS n_lines, n_distinct, "
    "CAST(n_extra AS BIGINT) AS n_extra, n_groups FROM ("
    + _repeated_sql("loan_extract", LOAN_COLUMNS) + " UNION ALL "
    + _repeated_sql("bureau_extract", BUREAU_COLUMNS) + ")")


# ---------------------------------------------------------------------------
# Bureau reports

def balance_by_credit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credit type: reported balances, their total and mean."""
    return bureau_ops.balance_by_credit_type(typed_bureau(spark, data_dir))


BALANCE_BY_CREDIT_TYPE_SQL = _with(TYPED_BUREAU_CTE) + """
SELECT Tipo_Credito, count(Saldo) AS n_registros, coalesce(sum(Saldo), 0.0) AS saldo_total,
       avg(Saldo) AS saldo_promedio
FROM bureau WHERE Tipo_Credito IS NOT NULL GROUP BY Tipo_Credito"""


def top_credit_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten credit types with the largest total bureau balance."""
    return bureau_ops.top_credit_types(typed_bureau(spark, data_dir), 10)


TOP_CREDIT_TYPES_SQL = f"""
WITH t AS ({BALANCE_BY_CREDIT_TYPE_SQL})
SELECT CAST(row_number() OVER (ORDER BY saldo_total DESC, Tipo_Credito) AS INTEGER) AS rank, *
FROM t ORDER BY saldo_total DESC, Tipo_Credito LIMIT 10"""


def lender_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting lender: lines, debtors, balance, share of balance and worst rating."""
    return bureau_ops.lender_exposure(typed_bureau(spark, data_dir))


LENDER_EXPOSURE_SQL = _with_more(TYPED_BUREAU_CTE) + f"""
p AS (SELECT Entidad_Financiera, count(*) AS n_lines, count(DISTINCT Sbs_id) AS n_debtors,
             coalesce(sum(Saldo), 0.0) AS saldo_total, max(Calificacion_Entidad) AS worst_rating
      FROM bureau GROUP BY Entidad_Financiera)
SELECT Entidad_Financiera, n_lines, n_debtors, saldo_total,
       CASE WHEN sum(saldo_total) OVER () <> 0 THEN
            {sql_percent('saldo_total', 'sum(saldo_total) OVER ()')} END AS pct_saldo,
       worst_rating FROM p"""


def _bureau_features_sql_body() -> str:
    return """SELECT Sbs_id, max(Calificacion_Entidad) AS Peor_Calificacion_Rcc,
       coalesce(sum(Saldo), 0.0) AS Saldo_Rcc_Total, count(DISTINCT Entidad_Financiera) AS N_Entidades
FROM bureau WHERE Sbs_id IS NOT NULL GROUP BY Sbs_id"""


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bureau debtor: worst rating, total balance and distinct lenders."""
    return bureau_ops.bureau_features(typed_bureau(spark, data_dir))


BUREAU_FEATURES_SQL = _with(TYPED_BUREAU_CTE) + _bureau_features_sql_body()


def top_bureau_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty identified debtors owing the most."""
    return bureau_ops.top_bureau_debtors(typed_bureau(spark, data_dir), 20)


TOP_BUREAU_DEBTORS_SQL = f"""
WITH f AS ({BUREAU_FEATURES_SQL})
SELECT CAST(row_number() OVER (ORDER BY Saldo_Rcc_Total DESC, Sbs_id) AS INTEGER) AS rank,
       Sbs_id, Saldo_Rcc_Total, Peor_Calificacion_Rcc, N_Entidades
FROM f WHERE Sbs_id <> 0 ORDER BY Saldo_Rcc_Total DESC, Sbs_id LIMIT 20"""


def approx_lenders_per_debtor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per debtor: estimated distinct lenders and exact line count."""
    return bureau_ops.lenders_per_debtor_approx(typed_bureau(spark, data_dir))


def frequent_bureau_debtors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debtor ids holding an outsized share of report lines."""
    return bureau_ops.frequent_debtors(typed_bureau(spark, data_dir))


def late_bureau_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lender and report month: lines arriving after the month closed."""
    return bureau_ops.late_lines(typed_bureau(spark, data_dir))


LATE_BUREAU_LINES_SQL = _with_more(TYPED_BUREAU_CTE) + """
m AS (SELECT *, CASE WHEN regexp_full_match(Periodo, '[0-9]{6}')
                      AND CAST(substr(Periodo, 5, 2) AS INTEGER) BETWEEN 1 AND 12
                 THEN make_timestamp(CAST(substr(Periodo, 1, 4) AS BIGINT), CAST(substr(Periodo, 5, 2) AS BIGINT), 1, 0, 0, 0)
                      + INTERVAL 1 MONTH END AS close FROM bureau),
l AS (SELECT *, epoch_us(CAST(Fecha_Reporte AS TIMESTAMP)) - epoch_us(close) AS late_us FROM m)
SELECT Entidad_Financiera, Periodo, count(*) AS n_lines,
       count(*) FILTER (WHERE late_us >= 0) AS n_late,
       max(late_us / 3.6e9) FILTER (WHERE late_us >= 0) AS max_hours_late
FROM l GROUP BY Entidad_Financiera, Periodo"""


# ---------------------------------------------------------------------------
# Customers and the two bureau matches

def enrich_loans_with_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau features on every loan line, matching customer id to debtor id."""
    loans = typed_loans(spark, data_dir).select("line_no", "Cliente_id")
    feats = bureau_ops.bureau_features(typed_bureau(spark, data_dir))
    return bureau_ops.enrich_with_bureau(loans, feats).select(
        "line_no", "Cliente_id", "Peor_Calificacion_Rcc", "Saldo_Rcc_Total", "N_Entidades")


ENRICH_LOANS_WITH_BUREAU_SQL = _with_more(TYPED_LOANS_CTE, TYPED_BUREAU_CTE) + f"""
f AS ({_bureau_features_sql_body()})
SELECT l.line_no, l.Cliente_id, coalesce(f.Peor_Calificacion_Rcc, 0.0) AS Peor_Calificacion_Rcc,
       coalesce(f.Saldo_Rcc_Total, 0.0) AS Saldo_Rcc_Total,
       CAST(coalesce(f.N_Entidades, 0) AS BIGINT) AS N_Entidades
FROM loans l LEFT JOIN f ON l.Cliente_id = f.Sbs_id"""


def bureau_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau debtors, and loan lines that found bureau debt by customer id."""
    return bureau_ops.bureau_coverage(typed_loans(spark, data_dir), typed_bureau(spark, data_dir))


BUREAU_COVERAGE_SQL = f"""
WITH e AS ({ENRICH_LOANS_WITH_BUREAU_SQL})
SELECT (SELECT count(*) FROM ({BUREAU_FEATURES_SQL})) AS n_bureau_debtors, count(*) AS n_lines,
       count(*) FILTER (WHERE Saldo_Rcc_Total > 0) AS n_lines_with_debt,
       {sql_percent('count(*) FILTER (WHERE Saldo_Rcc_Total > 0)', 'count(*)')} AS pct_with_debt
FROM e"""


def first_loan_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first loan line in file order, with the customer's line count."""
    loans = typed_loans(spark, data_dir)
    return bureau_ops.first_per_customer(loans).select(
        "Cliente_id", "line_no", "Codigo_Cliente_Sbs", "Sbs_id", "n_lines")


FIRST_LOAN_PER_CUSTOMER_SQL = _with(TYPED_LOANS_CTE) + """
SELECT Cliente_id, arg_min_null(line_no, line_no) AS line_no,
       arg_min_null(Codigo_Cliente_Sbs, line_no) AS Codigo_Cliente_Sbs,
       arg_min_null(Sbs_id, line_no) AS Sbs_id, count(*) AS n_lines
FROM loans WHERE Cliente_id IS NOT NULL GROUP BY Cliente_id"""


def _bridge_sql_body() -> str:
    return """
fl AS (SELECT Cliente_id, arg_min_null(Sbs_id, line_no) AS Sbs_id FROM loans
       WHERE Cliente_id IS NOT NULL GROUP BY Cliente_id),
wr AS (SELECT Sbs_id, CAST(trunc(max(Calificacion_Entidad)) AS BIGINT) AS worst FROM bureau
       WHERE Sbs_id IS NOT NULL GROUP BY Sbs_id),
bridge AS (SELECT fl.Cliente_id, fl.Sbs_id, CAST(coalesce(wr.worst, 0) AS BIGINT) AS Peor_Calificacion_Rcc
           FROM fl LEFT JOIN wr ON fl.Sbs_id = wr.Sbs_id WHERE fl.Sbs_id IS NOT NULL)"""


def customer_bureau_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the first line's bureau code and the worst rating under it."""
    return bureau_ops.customer_bureau_bridge(typed_loans(spark, data_dir),
                                             typed_bureau(spark, data_dir))


CUSTOMER_BUREAU_BRIDGE_SQL = (_with(TYPED_LOANS_CTE, TYPED_BUREAU_CTE, _bridge_sql_body())
                              + " SELECT * FROM bridge")


def join_key_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose worst bureau rating differs between the two matches."""
    return bureau_ops.join_key_disagreement(typed_loans(spark, data_dir),
                                            typed_bureau(spark, data_dir))


JOIN_KEY_DISAGREEMENT_SQL = _with(TYPED_LOANS_CTE, TYPED_BUREAU_CTE, _bridge_sql_body()) + f"""
, f AS ({_bureau_features_sql_body()})
SELECT count(*) AS n_lines,
       count(*) FILTER (WHERE CAST(trunc(coalesce(f.Peor_Calificacion_Rcc, 0.0)) AS BIGINT)
                              IS DISTINCT FROM coalesce(b.Peor_Calificacion_Rcc, 0)) AS n_differ
FROM loans l LEFT JOIN f ON l.Cliente_id = f.Sbs_id
LEFT JOIN bridge b ON l.Cliente_id = b.Cliente_id"""


def bureau_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose lines carry more than one canonical bureau id."""
    return bureau_ops.bureau_id_conflicts(typed_loans(spark, data_dir))


BUREAU_ID_CONFLICTS_SQL = _with(TYPED_LOANS_CTE) + """
SELECT Cliente_id, count(DISTINCT Sbs_id) AS n_ids, count(*) AS n_lines,
       count(*) FILTER (WHERE Sbs_id IS NULL) AS n_null_ids
FROM loans WHERE Cliente_id IS NOT NULL GROUP BY Cliente_id HAVING count(DISTINCT Sbs_id) >= 2"""


def loans_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers hold each number of loan lines."""
    return bureau_ops.loans_per_customer(typed_loans(spark, data_dir))


LOANS_PER_CUSTOMER_SQL = _with(TYPED_LOANS_CTE) + """
SELECT n_loans, count(*) AS n_customers FROM
  (SELECT count(*) AS n_loans FROM loans WHERE Cliente_id IS NOT NULL GROUP BY Cliente_id)
GROUP BY n_loans"""


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: lines, balances, worst arrears and worst bureau rating."""
    return bureau_ops.customer_exposure(typed_loans(spark, data_dir),
                                        typed_bureau(spark, data_dir))


CUSTOMER_EXPOSURE_SQL = _with(TYPED_LOANS_CTE, TYPED_BUREAU_CTE, _bridge_sql_body()) + """
, per AS (SELECT Cliente_id, count(*) AS n_lines, coalesce(sum(Saldo_Vigente), 0.0) AS saldo_vigente_total,
                 coalesce(sum(Capital_Vencido), 0.0) AS capital_vencido_total, max(Dias_Mora) AS max_dias_mora
          FROM loans WHERE Cliente_id IS NOT NULL GROUP BY Cliente_id)
SELECT per.*, b.Sbs_id, CAST(coalesce(b.Peor_Calificacion_Rcc, 0) AS BIGINT) AS Peor_Calificacion_Rcc
FROM per LEFT JOIN bridge b ON per.Cliente_id = b.Cliente_id"""


def rating_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and customers per (own rating code, worst bureau rating)."""
    return bureau_ops.rating_alignment(typed_loans(spark, data_dir),
                                       typed_bureau(spark, data_dir))


RATING_ALIGNMENT_SQL = _with(TYPED_LOANS_CTE, TYPED_BUREAU_CTE, _bridge_sql_body()) + f"""
SELECT {sql_rating_code('l.Calificacion_Sbs')} AS code,
       CAST(coalesce(b.Peor_Calificacion_Rcc, 0) AS BIGINT) AS peor_rcc,
       count(*) AS n_lines, count(DISTINCT l.Cliente_id) AS n_customers
FROM loans l LEFT JOIN bridge b ON l.Cliente_id = b.Cliente_id GROUP BY 1, 2"""


def underrated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whom another lender rates worse than this one does."""
    return bureau_ops.underrated_customers(typed_loans(spark, data_dir), typed_bureau(spark, data_dir))


UNDERRATED_CUSTOMERS_SQL = f"""WITH {TYPED_LOANS_CTE}, {TYPED_BUREAU_CTE},
own AS (
  SELECT Cliente_id, first(Sbs_id ORDER BY line_no) AS Sbs_id,
         coalesce(sum(Saldo_Vigente), 0.0) AS saldo_vigente_total,
         max({sql_rating_code('Calificacion_Sbs')}) AS calificacion_cod
  FROM loans WHERE Cliente_id IS NOT NULL GROUP BY Cliente_id)
SELECT o.Cliente_id, o.Sbs_id, o.saldo_vigente_total, o.calificacion_cod,
       CAST(trunc(max(b.Calificacion_Entidad)) AS BIGINT) AS Peor_Calificacion_Rcc,
       coalesce(sum(b.Saldo) FILTER (WHERE b.Calificacion_Entidad + 1 > o.calificacion_cod), 0.0)
         AS saldo_peor,
       count(DISTINCT b.Entidad_Financiera)
         FILTER (WHERE b.Calificacion_Entidad + 1 > o.calificacion_cod) AS n_entidades_peor
FROM own o JOIN bureau b ON o.Sbs_id = b.Sbs_id
WHERE o.Sbs_id <> 0
GROUP BY o.Cliente_id, o.Sbs_id, o.saldo_vigente_total, o.calificacion_cod
HAVING trunc(max(b.Calificacion_Entidad)) + 1 > o.calificacion_cod"""
