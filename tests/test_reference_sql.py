"""Each query with reference SQL must return the same rows as DuckDB running that SQL."""

import pytest

import compare as CMP
from gaugeflow.plans import alerting, catalog, ingest, monitoring, rules
from gaugeflow.plans.oracles import ORACLES

QUERIES = {}
for module in (alerting, catalog, ingest, monitoring, rules):
    for name in ORACLES:
        if hasattr(module, name):
            QUERIES[name] = getattr(module, name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = QUERIES[name](spark, root)
    a = CMP.rows_of_spark(df)
    b = CMP.rows_of_duck(CMP.duck(root), ORACLES[name], df.columns)
    assert CMP.same_rows(a, b), CMP.diff(a, b)
