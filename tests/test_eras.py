import json

import pytest

from oracle import assert_same, duck
from zonewise.plans import eras
from zonewise.session import Workspace

CASES = [
    ("normalize_feeds", eras.normalize_feeds, eras.NORMALIZE_FEEDS_SQL),
    ("era_zone_period_job", eras.era_zone_period_job, eras.ERA_ZONE_PERIOD_SQL),
    ("era_hourly_zone_demand", eras.era_hourly_zone_demand, eras.ERA_HOURLY_ZONE_DEMAND_SQL),
    ("zone_totals", eras.zone_totals, eras.ZONE_TOTALS_SQL),
    ("era_share_report", eras.era_share_report, eras.ERA_SHARE_SQL),
    ("era_map_layers", eras.era_map_layers, eras.ERA_MAP_LAYERS_SQL),
    ("era_zone_period_export", eras.era_zone_period_export, eras.ERA_ZONE_PERIOD_SQL),
    ("era_metrics_given_zones", eras.era_metrics_given_zones, eras.ERA_METRICS_SQL),
    ("era_summary_given_zones", eras.era_summary_given_zones, eras.ERA_SUMMARY_SQL),
    ("era_contrasts", eras.era_contrasts, eras.ERA_CONTRASTS_SQL),
    ("gain_vs_dispersion", eras.gain_vs_dispersion, eras.GAIN_VS_DISPERSION_SQL),
    ("era_metrics_document", eras.era_metrics_document, eras.ERA_METRICS_DOCUMENT_SQL),
    ("era_hourly_dispatch_gain", eras.era_hourly_dispatch_gain, eras.ERA_HOURLY_DISPATCH_GAIN_SQL),
    ("zone_balance_job", eras.zone_balance_job, eras.ZONE_BALANCE_SQL),
    ("borough_flow_report", eras.borough_flow_report, eras.BOROUGH_FLOW_SQL),
    ("gain_vs_volatility_job", eras.gain_vs_volatility_job, eras.GAIN_VS_VOLATILITY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql_statement(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql, rel=1e-9, abs_tol=1e-9)


def test_metrics_are_written_as_one_document_by_scope_and_era(spark, sf0001):
    ws = Workspace(spark)
    rows = eras.era_metrics_document(spark, sf0001, ws).collect()
    lines = spark.read.text(ws.table_path("era_metrics_json")).collect()
    assert len(lines) == 1
    scopes = json.loads(lines[0].value)["scopes"]
    assert {(scope, era) for scope in scopes for era in scopes[scope]} == {(r.scope, r.era) for r in rows}
    for r in rows:
        assert scopes[r.scope][r.era]["mean_radius_km"] == pytest.approx(r.mean_radius_km)
        assert set(scopes[r.scope][r.era]["per_period"]) == set(r.per_period)
