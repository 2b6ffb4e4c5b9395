"""After late bureau lines, the published ratings are those of the whole report."""

import pytest

from riskbook.operators.bureau import bureau_features, customer_worst_rating, worst_ratings
from riskbook.plans import refresh
from riskbook.plans.publishing import build_segment_mart
from riskbook.sources.extracts import typed_bureau, typed_loans
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_late_lines_update_ratings_alone(spark, folder, request):
    data = request.getfixturevalue(folder)
    changed = refresh.refresh_mart_ratings(spark, data, "refresh_test")
    assert_same_rows(changed, duck(refresh.REFRESH_MART_RATINGS_SQL, data))
    loans, bureau = typed_loans(spark, data), typed_bureau(spark, data)
    table = spark.table("refresh_test")
    first = build_segment_mart(spark, data, reported_before=refresh.REPORT_CLOSE)
    rest = first.drop("Peor_Calificacion_Rcc")
    assert rest.exceptAll(table.select(rest.columns)).isEmpty() and table.count() == first.count()
    whole = {r.Cliente_id: r.Peor_Calificacion_Rcc for r in customer_worst_rating(loans, bureau).collect()}
    for row in table.select("Cliente", "Peor_Calificacion_Rcc").distinct().collect():
        assert row.Peor_Calificacion_Rcc == whole.get(row.Cliente, 0)
    assert refresh.apply_late_lines("refresh_test", loans, bureau, bureau).isEmpty()


def test_worst_ratings_take_the_place_of_the_report(spark, odd_dir):
    bureau = typed_bureau(spark, odd_dir)
    want = bureau_features(bureau).select("Sbs_id", "Peor_Calificacion_Rcc")
    assert_same_rows(bureau_features(worst_ratings(bureau)), want.toPandas())
