import numpy as np
import pytest

from riskbook.domain import WINSOR_VARS
from riskbook.operators.features import approx_clip_bounds
from riskbook.plans import segmentation as sg

from .helpers import duck


def _rank_ok(values: np.ndarray, v: float, q: float, err: float) -> bool:
    """True when some rank that ``v`` occupies among the sorted values lies
    within ``err * n`` of ``q * n``."""
    s = np.sort(values)
    n = len(s)
    lo = np.searchsorted(s, v, side="left")
    hi = np.searchsorted(s, v, side="right")
    if lo == hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi - 1)
    return abs(nearest - target) <= err * n + 1


def test_clip_bounds_on_built_column(spark):
    rng = np.random.default_rng(3)
    raw = list(rng.lognormal(3, 2, size=4000)) + [0.0] * 500 + [None] * 300
    df = spark.createDataFrame([(None if v is None else float(v),) for v in raw], "x double")
    row = approx_clip_bounds(df, ["x"], 0.01, 0.99, rank_error=0.001).first()
    present = np.array([v for v in raw if v is not None])
    imputed = np.concatenate([present, np.full(300, np.median(present))])
    assert row.feature == "x"
    assert _rank_ok(imputed, row.lower, 0.01, 0.001)
    assert _rank_ok(imputed, row.upper, 0.99, 0.001)
    assert row.max_before == present.max()


@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_approx_winsor_bounds_rank_promise(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.feature: r for r in sg.approx_winsor_bounds(spark, data_dir).collect()}
    assert sorted(got) == sorted(WINSOR_VARS)
    # The exact imputed columns, straight from SQL.
    cols = duck(sg.LOAN_FEATURE_MATRIX_SQL.replace("SELECT * FROM m", "SELECT "
                + ", ".join(f"coalesce({f}, (SELECT quantile_cont({f}, 0.5) FROM m)) AS {f}"
                            for f in WINSOR_VARS) + " FROM m"), data_dir)
    for f in WINSOR_VARS:
        values = cols[f].to_numpy(dtype=float)
        assert _rank_ok(values, got[f].lower, 0.01, 0.001), f
        assert _rank_ok(values, got[f].upper, 0.99, 0.001), f
        assert got[f].max_before == pytest.approx(values.max(), rel=1e-12)
