"""Risk segmentation of the loan book.

The stage enriches every loan line with bureau features (matching the
customer id to the bureau debtor id), builds seven features, imputes them
with medians, clips five of them at their 1st and 99th percentiles, scales
them robustly (median and interquartile range), and groups the lines into
four risk segments with a seeded multi-start k-means. It also sweeps k from 2
to 10 to inform the choice of k, scores the final model on a fixed sample,
profiles the segments and validates them against the held-out loan status.

``fit_segmentation`` runs the shared part once per session and data folder;
the query functions below read from it. The fitted statistics and centroids
are small and can be saved and reloaded to label new extracts alike.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.domain import FEATURES, STATUS_NUMBER, WINSOR_VARS
from riskbook.functions.ratings import (
    rating_label,
    sql_rating_ordinal,
    sql_status_number,
)
from riskbook.operators import kmeans as km
from riskbook.operators import scoring
from riskbook.operators import segments as seg
from riskbook.operators.bureau import bureau_features, enrich_with_bureau, worst_ratings
from riskbook.operators.features import (
    PreparationModel,
    approx_clip_bounds,
    feature_matrix,
    fit_preparation,
)
from riskbook.session import publish, source_stamp, spread_for_cores, stored
from riskbook.sources.extracts import TYPED_BUREAU_CTE, TYPED_LOANS_CTE, typed_bureau, typed_loans

#: Name under which a full segmentation run keeps its outputs.
PORTFOLIO_JOB = "segment-portfolio"
FINAL_K = 4
SEED = 42
FINAL_STARTS = 15
FINAL_MAX_ITER = 300
SWEEP_KS = tuple(range(2, 11))
SWEEP_STARTS = 10
SWEEP_MAX_ITER = 100
SAMPLE_SIZE = 30000


@dataclass
class SegmentationFit:
    """The shared state of one segmentation run."""

    loans: DataFrame          # typed loan lines
    bureau: DataFrame         # typed bureau lines
    matrix: DataFrame         # raw features and ids per line (stored)
    prep: PreparationModel
    prepared: DataFrame       # scaled features per line (persisted)
    model: km.KMeansModel | None = None


_FITS: dict = {}


def _key(spark, data_dir, *params):
    """Fits are shared within a session as long as the input files stay the same."""
    return (spark.sparkContext.applicationId, data_dir.rstrip("/") + "@" + source_stamp(spark, data_dir),
            *params)


def debtor_ratings(spark: SparkSession, data_dir: str, reported_before: datetime | None = None) -> DataFrame:
    """The stored worst rating of each debtor: Sbs_id, Calificacion_Entidad and ``late``.

    With ``reported_before``, a debtor has one row for the lines reported before that
    time and one, marked late, for the others."""
    key = _key(spark, data_dir, "ratings", reported_before)
    if key not in _FITS:
        in_time = F.lit(True) if reported_before is None else F.coalesce(
            F.col("Fecha_Reporte") < F.lit(reported_before), F.lit(False))
        _FITS[key] = stored(worst_ratings(typed_bureau(spark, data_dir).withColumn("late", ~in_time), "late"),
                            "debtor-ratings")
    return _FITS[key]


def prepare_features(spark: SparkSession, data_dir: str,
                     reported_before: datetime | None = None) -> SegmentationFit:
    """Typed inputs, the stored feature matrix and the fitted preparation.

    With ``reported_before``, only bureau lines reported before that time count."""
    key = _key(spark, data_dir, "prep", reported_before)
    if key not in _FITS:
        loans = typed_loans(spark, data_dir)
        bureau = typed_bureau(spark, data_dir)
        if reported_before is not None:
            bureau = bureau.where(F.col("Fecha_Reporte") < F.lit(reported_before))
        ratings = debtor_ratings(spark, data_dir, reported_before).where("not late")
        matrix = stored(spread_for_cores(feature_matrix(loans, ratings, keep=("Cliente_id", "Sbs_id")), "line_no"),
                        "feature-matrix").persist()
        prep = fit_preparation(matrix)
        prepared = prep.transform(matrix).persist()
        _FITS[key] = SegmentationFit(loans, bureau, matrix, prep, prepared)
    return _FITS[key]


def fit_segmentation(spark: SparkSession, data_dir: str, k: int = FINAL_K, seed: int = SEED,
                     n_starts: int = FINAL_STARTS, max_iter: int = FINAL_MAX_ITER,
                     reported_before: datetime | None = None) -> SegmentationFit:
    """Prepared features plus the final k-means model (best of ``n_starts``).

    A fit numbers its segments arbitrarily, so they are renumbered by their shares
    of arrears, write-offs and litigation: the label table's names then fit them.
    """
    key = _key(spark, data_dir, "fit", k, seed, n_starts, max_iter, reported_before)
    if key not in _FITS:
        base = prepare_features(spark, data_dir, reported_before)
        model = km.fit_kmeans(base.prepared, FEATURES, ks=[k], n_starts=n_starts, seed=seed,
                              max_iter=max_iter)[k]
        labels = seg.match_labels(segment_risk(base, model).collect())
        model = model.reordered(sorted(range(k), key=lambda j: labels.get(j, 2 * k + 4 + j)))
        _FITS[key] = SegmentationFit(base.loans, base.bureau, base.matrix, base.prep,
                                     base.prepared, model)
    return _FITS[key]


def segment_risk(base: SegmentationFit, model: km.KMeansModel) -> DataFrame:
    """Each segment's lines and shares of arrears, write-offs and litigation."""
    flags = {"arrears": F.col("Dias_Mora") > 0,
             "written_off": F.col("Estado_Credito_Num") == STATUS_NUMBER["CAS"],
             "litigation": F.col("Estado_Credito_Num") == STATUS_NUMBER["JUD"]}
    lines = base.prep.transform(base.matrix.withColumns(flags), keep=tuple(flags))
    return seg.risk_shares(km.assign(lines, model, keep=tuple(flags)))


def sweep(spark: SparkSession, data_dir: str, ks=SWEEP_KS, n_starts: int = SWEEP_STARTS,
          max_iter: int = SWEEP_MAX_ITER, seed: int = SEED) -> dict:
    """{k: KMeansModel} for every k of the sweep, all fitted in shared passes."""
    key = _key(spark, data_dir, "sweep", tuple(ks), n_starts, max_iter, seed)
    if key not in _FITS:
        base = prepare_features(spark, data_dir)
        _FITS[key] = km.fit_kmeans(base.prepared, FEATURES, ks=ks, n_starts=n_starts, seed=seed,
                                   max_iter=max_iter)
    return _FITS[key]


def sample_of(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    key = _key(spark, data_dir, "sample", n, seed)
    if key not in _FITS:
        base = prepare_features(spark, data_dir)
        _FITS[key] = scoring.scoring_sample(base.prepared, n, seed).persist()
    return _FITS[key]


def forget(spark: SparkSession) -> None:
    """Drop this session's cached fits (and unpersist their data)."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _FITS if k[0] == app]:
        value = _FITS.pop(key)
        if isinstance(value, SegmentationFit) and key[2] == "prep":
            value.prepared.unpersist()
            value.matrix.unpersist()
        elif isinstance(value, DataFrame):
            value.unpersist()


# ---------------------------------------------------------------------------
# Features

def loan_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan line: the seven raw clustering features and the status number."""
    return feature_matrix(typed_loans(spark, data_dir), typed_bureau(spark, data_dir))


def _matrix_sql_body() -> str:
    return f"""
f AS (SELECT Sbs_id, max(Calificacion_Entidad) AS peor FROM bureau WHERE Sbs_id IS NOT NULL
      GROUP BY Sbs_id),
m AS (SELECT l.line_no, l.Dias_Mora, l.Cuotas_Vencidas, l.Abono_Promedio, l.Saldo_Desembolsado,
             l.Saldo_Vigente, CAST({sql_rating_ordinal('l.Calificacion_Sbs')} AS DOUBLE) AS Calificacion_Sbs,
             CAST(coalesce(f.peor, 0.0) AS DOUBLE) AS Peor_Calificacion_Rcc,
             {sql_status_number('l.Estado_Credito')} AS Estado_Credito_Num
      FROM loans l LEFT JOIN f ON l.Cliente_id = f.Sbs_id)"""


_MATRIX_WITH = f"WITH {TYPED_LOANS_CTE}, {TYPED_BUREAU_CTE}, {_matrix_sql_body()} "

LOAN_FEATURE_MATRIX_SQL = _MATRIX_WITH + "SELECT * FROM m"


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per clustering feature, only features that have any."""
    m = loan_feature_matrix(spark, data_dir)
    wide = m.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in FEATURES])
    return (wide.unpivot([], list(FEATURES), "feature", "nulos")
                .where(F.col("nulos") > 0))


FEATURE_NULL_COUNTS_SQL = _MATRIX_WITH + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count(*) - count({f}) AS nulos FROM m HAVING count(*) - count({f}) > 0"
    for f in FEATURES)


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median each feature is imputed with, and how many values it fills."""
    prep = prepare_features(spark, data_dir).prep
    return spark.createDataFrame(
        [(f, prep.medians[f], int(prep.n_imputed[f])) for f in FEATURES],
        "feature string, median double, n_imputed bigint")


FEATURE_MEDIANS_SQL = _MATRIX_WITH + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, quantile_cont({f}, 0.5) AS median, "
    f"count(*) - count({f}) AS n_imputed FROM m" for f in FEATURES)


def _imputed_cte() -> str:
    cols = ", ".join(f"coalesce({f}, (SELECT quantile_cont({f}, 0.5) FROM m)) AS {f}"
                     for f in FEATURES)
    return f", i AS (SELECT line_no, {cols} FROM m)"


def _bounds_cte() -> str:
    parts = [f"SELECT '{f}' AS feature, quantile_cont({f}, 0.01) AS lower, "
             f"quantile_cont({f}, 0.99) AS upper, max({f}) AS max_before FROM i"
             for f in WINSOR_VARS]
    return ", b AS (" + " UNION ALL ".join(parts) + ")"


def winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """1st/99th percentile clip bounds of the five imputed features."""
    prep = prepare_features(spark, data_dir).prep
    return spark.createDataFrame(
        [(f, prep.lower[f], prep.upper[f], prep.max_before[f], int(prep.n_below[f]),
          int(prep.n_above[f])) for f in WINSOR_VARS],
        "feature string, lower double, upper double, max_before double, n_below bigint, "
        "n_above bigint")


WINSOR_BOUNDS_SQL = _MATRIX_WITH + _imputed_cte() + _bounds_cte() + " " + " UNION ALL ".join(
    f"SELECT b.feature, b.lower, b.upper, b.max_before, "
    f"(SELECT count(*) FROM i WHERE {f} < b.lower) AS n_below, "
    f"(SELECT count(*) FROM i WHERE {f} > b.upper) AS n_above FROM b WHERE b.feature = '{f}'"
    for f in WINSOR_VARS)


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st/99th percentile clip bounds of the five imputed features.

    The clipped features are loan measures, so the bounds need no bureau
    match: two aggregate passes over the typed loan lines, each merging small
    sketches map-side, replace the exact ranking of ``winsor_bounds``. Each
    bound is a value of its imputed column within 0.001 * n ranks of its
    target; the maximum is exact.
    """
    return approx_clip_bounds(typed_loans(spark, data_dir), WINSOR_VARS, 0.01, 0.99,
                              rank_error=0.001)


def _clipped_cte() -> str:
    cols = []
    for f in FEATURES:
        if f in WINSOR_VARS:
            cols.append(f"least(greatest({f}, (SELECT lower FROM b WHERE feature = '{f}')), "
                        f"(SELECT upper FROM b WHERE feature = '{f}')) AS {f}")
        else:
            cols.append(f)
    return ", c AS (SELECT line_no, " + ", ".join(cols) + " FROM i)"


def _scale_cte() -> str:
    parts = [f"SELECT '{f}' AS feature, quantile_cont({f}, 0.5) AS median, "
             f"quantile_cont({f}, 0.25) AS q25, quantile_cont({f}, 0.75) AS q75 FROM c"
             for f in FEATURES]
    return (", s0 AS (" + " UNION ALL ".join(parts) + "), s AS (SELECT feature, median, q25, q75, "
            "CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS divisor, "
            "(q75 - q25 = 0) AS zero_iqr FROM s0)")


def robust_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, quartiles and divisor used to scale each clipped feature."""
    prep = prepare_features(spark, data_dir).prep
    rows = []
    for f in FEATURES:
        d = prep.divisor(f)
        rows.append((f, prep.center[f], prep.q25[f], prep.q75[f], d,
                     None if d is None else prep.q75[f] - prep.q25[f] == 0))
    return spark.createDataFrame(
        rows, "feature string, median double, q25 double, q75 double, divisor double, "
              "zero_iqr boolean")


ROBUST_SCALE_STATS_SQL = (_MATRIX_WITH + _imputed_cte() + _bounds_cte() + _clipped_cte()
                          + _scale_cte() + " SELECT * FROM s")


def prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan line: the seven imputed, clipped and robustly scaled features.

    The fitted statistics are saved under the session's work area so that new
    extracts can be prepared alike (see ``PreparationModel.load``).
    """
    from riskbook.session import fresh_work_dir
    fit = prepare_features(spark, data_dir)
    fit.prep.save(spark, fresh_work_dir(spark, "preparation") + "/model")
    return fit.prepared


def _prepared_cte() -> str:
    cols = ", ".join(f"({f} - (SELECT median FROM s WHERE feature = '{f}')) / "
                     f"(SELECT divisor FROM s WHERE feature = '{f}') AS {f}" for f in FEATURES)
    return f", p AS (SELECT line_no, {cols} FROM c)"


PREPARED_FEATURES_SQL = (_MATRIX_WITH + _imputed_cte() + _bounds_cte() + _clipped_cte()
                         + _scale_cte() + _prepared_cte() + " SELECT * FROM p")


def scaled_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each prepared feature."""
    prepared = prepare_features(spark, data_dir).prepared
    wide = prepared.agg(*[F.avg(f).alias(f) for f in FEATURES])
    return wide.unpivot([], list(FEATURES), "feature", "mean")


SCALED_FEATURE_MEANS_SQL = (_MATRIX_WITH + _imputed_cte() + _bounds_cte() + _clipped_cte()
                            + _scale_cte() + _prepared_cte() + " " + " UNION ALL ".join(
                                f"SELECT '{f}' AS feature, avg({f}) AS mean FROM p"
                                for f in FEATURES))


def scoring_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed, seeded sample of prepared lines used to score every model."""
    return sample_of(spark, data_dir)


# ---------------------------------------------------------------------------
# Fitting, labelling and scoring

def fit_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four fitted centroids in scaled feature space, with their line counts.

    The centroids and the preparation statistics are saved together under the
    session's work area.
    """
    from riskbook.session import fresh_work_dir
    fit = fit_segmentation(spark, data_dir)
    out = fresh_work_dir(spark, "segment-model")
    fit.prep.save(spark, out + "/preparation")
    fit.model.save(spark, out + "/centroids")
    return spark.createDataFrame(
        [(j, *[float(v) for v in c], int(n)) for j, (c, n) in
         enumerate(zip(fit.model.centroids, fit.model.sizes))],
        "cluster int, " + ", ".join(f"{f} double" for f in FEATURES) + ", n_lines bigint")


def assigned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = fit_segmentation(spark, data_dir)
    return km.assign(fit.prepared, fit.model)


def assign_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared line's nearest centroid and its distance."""
    return assigned_lines(spark, data_dir)


def segment_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total squared distance of every line to its assigned centroid."""
    fit = fit_segmentation(spark, data_dir)
    return km.inertia(fit.prepared, fit.model)


def _final_scores(spark, data_dir) -> dict:
    key = _key(spark, data_dir, "final-scores")
    if key not in _FITS:
        fit = fit_segmentation(spark, data_dir)
        sample = sample_of(spark, data_dir)
        labelled = scoring.label_sample(sample, {0: fit.model}, FEATURES).persist()
        per = scoring.silhouette_by_cluster(labelled, [0], FEATURES).collect()
        sil = scoring.silhouette_summary(
            spark.createDataFrame(per, "model int, cluster int, n long, score_sum double"),
            labelled, [0])[0]
        db, ch = scoring.dispersion_scores(labelled, [0], FEATURES)[0]
        labelled.unpersist()
        _FITS[key] = {"silhouette": sil, "davies_bouldin": db, "calinski_harabasz": ch,
                      "per_cluster": [(r.cluster, r.n, r.score_sum) for r in per]}
    return _FITS[key]


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the final segments on the scoring sample."""
    s = _final_scores(spark, data_dir)
    return spark.createDataFrame([(s["silhouette"],)], "silhouette double")


def segment_davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _final_scores(spark, data_dir)
    return spark.createDataFrame([(s["davies_bouldin"],)], "davies_bouldin double")


def segment_calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _final_scores(spark, data_dir)
    return spark.createDataFrame([(s["calinski_harabasz"],)], "calinski_harabasz double")


def segment_silhouette_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the sample's rows within each final segment."""
    s = _final_scores(spark, data_dir)
    valid = s["silhouette"] is not None
    rows = [(int(c), int(n), (v / n) if valid and n else None)
            for c, n, v in sorted(s["per_cluster"])]
    return spark.createDataFrame(rows, "cluster int, n_sample bigint, silhouette double")


def k_sweep_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and the three sample scores for k = 2..10, written as a report."""
    key = _key(spark, data_dir, "sweep-metrics")
    if key not in _FITS:
        models = sweep(spark, data_dir)
        sample = sample_of(spark, data_dir)
        scores = scoring.score_models(sample, {k: m for k, m in models.items()}, FEATURES)
        _FITS[key] = [(int(k), float(models[k].inertia), scores[k]["silhouette"],
                       scores[k]["davies_bouldin"], scores[k]["calinski_harabasz"])
                      for k in sorted(models)]
    return publish(spark.createDataFrame(
        _FITS[key], "k int, inercia double, silhouette double, davies_bouldin double, "
                    "calinski_harabasz double").coalesce(1), "k-sweep-report", data_dir)


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k with the highest silhouette in the sweep (smallest on ties); advisory."""
    metrics = k_sweep_metrics(spark, data_dir)
    return (metrics.where(F.col("silhouette").isNotNull())
                   .orderBy(F.desc("silhouette"), F.asc("k")).limit(1)
                   .select("k", "silhouette"))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Algorithm, k, inertia and the three sample scores of the final model."""
    fit = fit_segmentation(spark, data_dir)
    s = _final_scores(spark, data_dir)
    return spark.createDataFrame(
        [("kmeans", fit.model.k, float(fit.model.inertia), s["silhouette"], s["davies_bouldin"],
          s["calinski_harabasz"])],
        "algorithm string, k int, inertia double, silhouette double, davies_bouldin double, "
        "calinski_harabasz double")


# ---------------------------------------------------------------------------
# Profiles and validation

def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.segment_sizes(assigned_lines(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: rounded means of the unscaled features, size and share,
    written as a report."""
    fit = fit_segmentation(spark, data_dir)
    labels = km.assign(fit.prepared, fit.model).select("line_no", "cluster")
    unscaled = fit.prep.unscaled(fit.matrix).join(labels, "line_no")
    return publish(seg.segment_profile(unscaled, FEATURES), "segment-profile-report", data_dir)


def segment_profile_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.normalize_profile(segment_profile(spark, data_dir), FEATURES)


def segment_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments against cleaned loan status, with row shares for known statuses,
    written as a report."""
    fit = fit_segmentation(spark, data_dir)
    labels = km.assign(fit.prepared, fit.model).select("line_no", "cluster")
    lines = labels.join(fit.loans.select("line_no", "Estado_Credito"), "line_no")
    return publish(seg.status_crosstab(lines), "status-crosstab-report", data_dir)


def segment_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: dominant known status and its share."""
    fit = fit_segmentation(spark, data_dir)
    labels = km.assign(fit.prepared, fit.model).select("line_no", "cluster")
    crosstab = segment_status_crosstab(spark, data_dir)
    purity = seg.segment_purity(crosstab)
    return (labels.select("cluster").distinct()
                  .join(purity, "cluster", "left")
                  .select("cluster", "dominant", "pct_dominant"))


def segment_rating_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments against the regulatory rating label, with each label's share."""
    fit = fit_segmentation(spark, data_dir)
    labels = km.assign(fit.prepared, fit.model).select("line_no", "cluster")
    lines = labels.join(fit.loans.select("line_no", rating_label("Calificacion_Sbs").alias("label")),
                        "line_no")
    return seg.label_crosstab(lines)


def segment_bureau_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: mean bureau balance, mean lender count and share with bureau debt."""
    fit = fit_segmentation(spark, data_dir)
    labels = km.assign(fit.prepared, fit.model).select("line_no", "cluster")
    feats = enrich_with_bureau(fit.loans.select("line_no", "Cliente_id"), bureau_features(fit.bureau))
    return seg.bureau_profile(labels.join(feats, "line_no"))


def customer_segment_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose lines fall in two or more segments."""
    fit = fit_segmentation(spark, data_dir)
    labels = km.assign(fit.prepared, fit.model).select("line_no", "cluster")
    lines = labels.join(fit.loans.select("line_no", "Cliente_id"), "line_no")
    return seg.customer_spread(lines)


def approx_silhouette_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the final segments over every line of the book, estimated.

    Each line's mean distance to a segment is estimated from that segment's
    rows in the scoring sample (the reference set). Returns the estimate, the
    number of lines scored, the reference size, and a stated error: half the
    gap between estimates from the two halves of the reference plus two
    standard errors of the line-score mean.
    """
    fit = fit_segmentation(spark, data_dir)
    sample = sample_of(spark, data_dir)
    return scoring.book_silhouette(fit.prepared, sample, fit.model, FEATURES)

