"""Clustering features: assembly, median imputation, percentile clipping and
robust scaling, with the fitted statistics kept as a small, saveable model.

Each fitting step takes its statistics from the previous step's output:
medians from the raw features, clip bounds from the imputed ones, and the
scaling centre and spread from the clipped ones. Statistics are exact
(``exact_quantiles``) and every step is a column expression with literal
parameters, so applying a fitted model is one narrow projection. A feature
whose interquartile range is zero is divided by 1, never dropped or zeroed.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.domain import FEATURES, WINSOR_VARS
from riskbook.functions.ratings import rating_ordinal, status_number
from riskbook.operators.bureau import bureau_features, enrich_with_bureau
from riskbook.operators.quantiles import around, interpolated, value_ranges, values_at_ranks


def feature_matrix(loans: DataFrame, bureau: DataFrame, key: str = "Cliente_id", keep=()) -> DataFrame:
    """Per loan line: the seven raw features, the held-out status number and ``keep``,
    other columns of the lines.

    The bureau's worst rating comes from matching ``key`` (the customer id, as
    the segmentation stage does) against the bureau debtor id; 0 if unmatched.
    """
    lines = loans.select(
        "line_no", *dict.fromkeys((key, *keep)), *WINSOR_VARS,
        rating_ordinal("Calificacion_Sbs").cast("double").alias("Calificacion_Sbs"),
        status_number("Estado_Credito").alias("Estado_Credito_Num"))
    # The join stores its right side, so only the feature in use is taken along.
    worst = bureau_features(bureau).select("Sbs_id", "Peor_Calificacion_Rcc")
    enriched = enrich_with_bureau(lines, worst, key)
    return enriched.select("line_no", *WINSOR_VARS, "Calificacion_Sbs",
                           F.col("Peor_Calificacion_Rcc").cast("double").alias("Peor_Calificacion_Rcc"),
                           "Estado_Credito_Num", *keep)


@dataclass
class PreparationModel:
    """Fitted statistics of the three preparation steps."""

    features: list
    clipped: list
    medians: dict = field(default_factory=dict)
    n_imputed: dict = field(default_factory=dict)
    lower: dict = field(default_factory=dict)
    upper: dict = field(default_factory=dict)
    max_before: dict = field(default_factory=dict)
    n_below: dict = field(default_factory=dict)
    n_above: dict = field(default_factory=dict)
    center: dict = field(default_factory=dict)
    q25: dict = field(default_factory=dict)
    q75: dict = field(default_factory=dict)
    rows: int = 0

    # -- applying ---------------------------------------------------------
    def imputed(self, c: str) -> Column:
        m = self.medians.get(c)
        return F.col(c) if m is None else F.coalesce(F.col(c), F.lit(m))

    def clipped_col(self, c: str) -> Column:
        x = self.imputed(c)
        if c not in self.clipped or self.lower.get(c) is None:
            return x
        lo, hi = F.lit(self.lower[c]), F.lit(self.upper[c])
        return F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, lo), hi))

    def divisor(self, c: str):
        if self.q25.get(c) is None:
            return None
        iqr = self.q75[c] - self.q25[c]
        return 1.0 if iqr == 0 else iqr

    def scaled_col(self, c: str) -> Column:
        if self.center.get(c) is None:
            return self.clipped_col(c)
        return (self.clipped_col(c) - F.lit(self.center[c])) / F.lit(self.divisor(c))

    def unscaled(self, df: DataFrame, keep=("line_no",)) -> DataFrame:
        """Imputed and clipped features, before scaling."""
        return df.select(*keep, *[self.clipped_col(c).alias(c) for c in self.features])

    def transform(self, df: DataFrame, keep=("line_no",)) -> DataFrame:
        """Imputed, clipped and scaled features."""
        return df.select(*keep, *[self.scaled_col(c).alias(c) for c in self.features])

    # -- persistence --------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "PreparationModel":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as one JSON line at ``path`` (any Hadoop URI)."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1) \
             .write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreparationModel":
        return cls.from_json(spark.read.text(path).first()[0])


def fit_preparation(matrix: DataFrame, features=FEATURES, clipped=WINSOR_VARS,
                    lower_q: float = 0.01, upper_q: float = 0.99) -> PreparationModel:
    """Fit medians, clip bounds and scaling on ``matrix`` (persist it first).

    Filling gaps with the median and clipping leave the order of a feature's values as
    it is. So every statistic is read from the ranks of the values as delivered, all
    of which one pass finds.
    """
    features, clipped = list(features), list(clipped)
    model = PreparationModel(features=features, clipped=clipped)
    probs = {c: (lower_q, upper_q) * (c in clipped) + (0.25, 0.5, 0.75) for c in features}
    seen = value_ranges(matrix, features)
    model.rows = seen.rows

    def present_rank(c: str, rank: int) -> int | None:
        """The rank among the values present of what stands at ``rank`` once gaps are
        filled; None where a gap was."""
        n, gaps = seen.counts[c], seen.rows - seen.counts[c]
        above = math.ceil(0.5 * (n - 1))  # the filled gaps stand just before this rank
        return rank if rank < above else None if rank < above + gaps else rank - gaps

    wanted = {}
    for c in features:
        if n := seen.counts[c]:
            filled = [present_rank(c, r) for p in probs[c] for r in around(p, seen.rows)]
            wanted[c] = {*around(0.5, n), *[r for r in filled if r is not None]}
    values = values_at_ranks(matrix, seen, wanted)

    for c in features:
        model.n_imputed[c] = seen.rows - seen.counts[c]
        median = model.medians[c] = interpolated(0.5, seen.counts[c], lambda r: values[c, r])

        def filled_value(rank):
            place = present_rank(c, rank)
            return median if place is None else values[c, place]

        def clipped_value(rank):
            x = filled_value(rank)
            return min(max(x, model.lower[c]), model.upper[c]) if c in clipped else x

        n = seen.rows if seen.counts[c] else 0
        if c in clipped:
            model.lower[c] = interpolated(lower_q, n, filled_value)
            model.upper[c] = interpolated(upper_q, n, filled_value)
            model.max_before[c] = seen.largest[c]
        model.q25[c], model.center[c], model.q75[c] = (
            interpolated(p, n, clipped_value) for p in (0.25, 0.5, 0.75))

    beyond = matrix.agg(F.lit(0).alias("_"), *[count for c in clipped if model.lower[c] is not None for count in (
        F.count_if(model.imputed(c) < model.lower[c]).alias(f"below_{c}"),
        F.count_if(model.imputed(c) > model.upper[c]).alias(f"above_{c}"))]).first().asDict()
    for c in clipped:
        model.n_below[c], model.n_above[c] = beyond.get(f"below_{c}", 0), beyond.get(f"above_{c}", 0)
    return model


def approx_clip_bounds(df: DataFrame, clipped=WINSOR_VARS, lower_q: float = 0.01,
                       upper_q: float = 0.99, rank_error: float = 0.001) -> DataFrame:
    """Approximate clip bounds of median-imputed columns in two aggregate passes.

    Pass one estimates each column's median over its present values; pass two
    fills nulls with it and estimates the two percentiles together with the
    exact maximum. Both passes are single aggregations whose sketches merge
    map-side, so no value is shuffled or sorted. Each bound is an actual value
    of the imputed column whose rank lies within ``rank_error * n`` of its
    target (the sketches are sized at a quarter of that error, leaving room
    for the estimated median). Returns (feature, lower, upper, max_before).
    """
    clipped = list(clipped)
    accuracy = int(math.ceil(4.0 / rank_error))
    medians = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c)
                       for c in clipped]).first()
    imputed = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double"))
               for c in clipped}
    wide = df.agg(*[agg for i, c in enumerate(clipped) for agg in (
        F.percentile_approx(imputed[c], [lower_q, upper_q], accuracy).alias(f"b{i}"),
        F.max(imputed[c]).alias(f"m{i}"))])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"b{i}")[0].alias("lower"),
                 F.col(f"b{i}")[1].alias("upper"), F.col(f"m{i}").alias("max_before"))
        for i, c in enumerate(clipped)]))
    return wide.select(rows.alias("r")).select("r.feature", "r.lower", "r.upper", "r.max_before")
