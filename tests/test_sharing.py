"""New ids: one for each old one, and every match of the two extracts as before."""

import pytest
from pyspark.sql import functions as F

from riskbook.functions.parsing import canonical_id
from riskbook.operators.bureau import customer_bureau_bridge
from riskbook.plans import sharing
from riskbook.plans.exploration import enrich_loans_with_bureau
from riskbook.session import latest_version
from riskbook.sources.extracts import typed_bureau, typed_loans

KEY = b"made up for the test"


def test_a_small_permutation_is_complete():
    for bits in (5, 8):
        found = [sharing.permuted(n, bits, KEY) for n in range(1 << bits)]
        assert sorted(found) == list(range(1 << bits)) != found


def test_ids_stay_distinct_exact_and_in_range():
    ids = [*range(-50, 2000), 2**53 - 1, 2**53, 2**53 + 2, 2**60, 2**63 - 1024, -2**63]
    new = [sharing.new_id(n, KEY) for n in ids]
    assert len(set(new)) == len(ids) and new[50] == 0 and new.count(0) == 1
    assert all(-2**63 <= n < 2**63 and int(float(n)) == n for n in new)
    assert new == [sharing.new_id(n, KEY) for n in ids] != [sharing.new_id(n, KEY + b"!") for n in ids]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_are_the_same_on_the_anonymous_extracts(spark, folder, request):
    data = request.getfixturevalue(folder)
    lines = sharing.anonymize_extracts(spark, data, KEY)
    out = latest_version(spark, "anonymous-extracts", data)
    for table, columns in sharing.ID_COLUMNS.items():
        old, new = (spark.read.parquet(f"{d}/{table}.parquet") for d in (data, out))
        assert old.columns == new.columns
        assert old.drop(*columns).exceptAll(new.drop(*columns)).isEmpty() and old.count() == new.count()
        for column in columns:
            ids = [r[0] for r in old.select(canonical_id(column)).distinct().collect()]
            expected = {None if n is None else str(sharing.new_id(n, KEY)) for n in ids}
            assert {r[0] for r in lines.where(lines.table_name == table).select(column).distinct().collect()} == expected

    def enriched(folder):
        # Balances are sums of doubles, whose last digits depend on the order of the lines.
        rows = enrich_loans_with_bureau(spark, folder).withColumn("Saldo_Rcc_Total", F.round("Saldo_Rcc_Total", 4))
        return sorted(map(repr, rows.drop("Cliente", "Cliente_id", "Codigo_Cliente_Sbs", "Sbs_id").collect()))

    def bridged(folder, renamed):
        rows = customer_bureau_bridge(typed_loans(spark, folder), typed_bureau(spark, folder)).collect()
        return sorted((renamed(r.Cliente_id), renamed(r.Sbs_id), r.Peor_Calificacion_Rcc) for r in rows)

    assert enriched(data) == enriched(out)
    assert bridged(data, lambda n: sharing.new_id(n, KEY)) == bridged(out, lambda n: n)


def test_a_short_key_is_refused(spark, small_dir):
    with pytest.raises(ValueError):
        sharing.anonymize_extracts(spark, small_dir, b"short")
