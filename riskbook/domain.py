"""Credit-portfolio vocabulary: column sets, code lists and label maps.

Vocabulary (Spanish field names as delivered): cartera portfolio, mora arrears,
cuota instalment, saldo balance, calificación rating, castigado written off.
SBS is Peru's banking regulator; its credit report is the "bureau" report.
"""

from __future__ import annotations

# Spellings of a missing value; a raw value equal to one of these is null.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Loan extract: every column as delivered (all text except line_no).
LOAN_TEXT_COLUMNS = (
    "Cliente", "Codigo_Cliente_Sbs", "Tipo_Prestamo", "Sexo", "Desc_Unidad_Ejecutora",
    "Desc_Lugar_Emision", "Fecha_Apertura",
)
LOAN_NUMERIC_COLUMNS = (
    "Numero_Dias", "Dias_Mora", "Cuotas_Vencidas", "Numero_Cuotas", "Cuotas_Pagadas",
    "Cuotas_Por_Pagar", "Cuotas_Pendientes", "Saldo_Desembolsado", "Saldo_Vigente",
    "Capital_Vigente", "Capital_Vencido", "Capital_Judicial", "Saldo_Mora", "Saldo_Provision",
    "Saldo_Amortizacion_Vencida", "Saldo_Interes_Vencido", "Monto_Cuota", "Tasa_Interes",
    "Abono_Mes1", "Abono_Mes2", "Abono_Mes3", "Abono_Mes4", "Abono_Mes5", "Abono_Mes6",
    "Abono_Promedio",
)
LOAN_CATEGORY_COLUMNS = ("Calificacion_Sbs", "Estado_Credito")
LOAN_COLUMNS = ("line_no",) + LOAN_TEXT_COLUMNS + LOAN_NUMERIC_COLUMNS + LOAN_CATEGORY_COLUMNS

# Bureau report columns as delivered.
BUREAU_TEXT_COLUMNS = ("Codigo_Cliente_Sbs", "Entidad_Financiera", "Tipo_Credito")
BUREAU_NUMERIC_COLUMNS = ("Saldo", "Condicion_Dias", "Calificacion_Entidad")
BUREAU_COLUMNS = ("line_no",) + BUREAU_TEXT_COLUMNS + BUREAU_NUMERIC_COLUMNS + (
    "Periodo", "Fecha_Reporte")

# Measures profiled by the exploratory stage.
EDA_VARS = ("Dias_Mora", "Capital_Vencido", "Cuotas_Vencidas", "Capital_Judicial",
            "Abono_Promedio", "Saldo_Desembolsado")
# Amounts drawn as box plots after trimming their top percentile.
BOX_VARS = ("Capital_Vencido", "Saldo_Desembolsado", "Abono_Promedio", "Capital_Judicial")
# Features clipped at their 1st and 99th percentiles.
WINSOR_VARS = ("Dias_Mora", "Cuotas_Vencidas", "Abono_Promedio", "Saldo_Desembolsado",
               "Saldo_Vigente")
# The seven clustering features, in order.
FEATURES = WINSOR_VARS + ("Calificacion_Sbs", "Peor_Calificacion_Rcc")

# Regulatory rating (stripped, case-sensitive) -> ordinal used as a feature.
RATING_ORDINAL = {
    "1. NO DEFINIDO": 1,
    "2. NORMAL": 1,
    "3. CPP": 2,
    "4. DEFICIENTE": 3,
    "5. DUDOSO": 4,
    "6. PERDIDA": 5,
}
# Regulatory rating -> display label; anything else is "Normal".
RATING_LABEL = {
    "1. NO DEFINIDO": "Normal",
    "2. NORMAL": "Normal",
    "3. CPP": "CPP",
    "4. DEFICIENTE": "Deficiente",
    "5. DUDOSO": "Dudoso",
    "6. PERDIDA": "Pérdida",
}
DEFAULT_RATING_LABEL = "Normal"
# Display label -> published rating code.
LABEL_CODE = {"Normal": 1, "CPP": 2, "Deficiente": 3, "Dudoso": 4, "Pérdida": 5}
# Ratings counted as high risk.
HIGH_RISK_RATINGS = ("4. DEFICIENTE", "5. DUDOSO", "6. PERDIDA")

# Loan status (stripped, case-sensitive) -> status number; anything else is 1.
STATUS_NUMBER = {"ACT": 1, "REF": 2, "JUD": 3, "CAS": 4}
# Known statuses in the order used to break ties for the dominant status.
KNOWN_STATUSES = ("ACT", "CAS", "JUD", "REF")

# The published reporting table: 22 columns, in order, with their types.
MART_SCHEMA_DDL = (
    "Cliente BIGINT, cluster BIGINT, cluster_nombre STRING, Dias_Mora DOUBLE, "
    "Cuotas_Vencidas BIGINT, Abono_Promedio DOUBLE, Saldo_Desembolsado DOUBLE, "
    "Saldo_Vigente DOUBLE, Calificacion_Sbs_Texto STRING, Calificacion_Sbs_Cod BIGINT, "
    "Peor_Calificacion_Rcc BIGINT, Estado_Credito STRING, Tipo_Prestamo STRING, "
    "Numero_Cuotas DOUBLE, Cuotas_Pagadas DOUBLE, Cuotas_Pendientes DOUBLE, "
    "Monto_Cuota DOUBLE, Tasa_Interes DOUBLE, Fecha_Apertura STRING, Sexo STRING, "
    "Desc_Unidad_Ejecutora STRING, Desc_Lugar_Emision STRING"
)
