"""Registry of the batch jobs, streams and queries that can be run by name."""

from stormledger.jobs.archives import (
    load_hourly_weather,
    load_outlooks,
    outage_version_history,
    update_version_history,
    weather_hourly_load,
    weather_outlook_load,
)
from stormledger.jobs.audit import gate_joined, joined_table_audit
from stormledger.jobs.daily import daily_refresh_job, refresh_daily
from stormledger.jobs.dashboards import (
    approx_distinct_incidents,
    forecast_overview_dashboard,
    grid_hour_outage_facts,
    publish_correlations,
    publish_hour_facts,
    publish_incident_sketches,
    publish_overview,
    weather_outage_correlation,
)
from stormledger.jobs.enrich import enrich_outages, weather_enrichment_job
from stormledger.jobs.forecast import (
    backfill_forecasts,
    county_forecast_backfill,
    county_forecast_job,
    grid_block_forecast,
    postal_zone_forecast,
    publish_block_forecast,
    publish_county_forecast,
    publish_zone_forecast,
)
from stormledger.jobs.ingest import (
    backfill_features,
    load_responses,
    merge_batch,
    outage_backfill_merge,
    outage_ingest_job,
    outage_stage_merge,
)
from stormledger.jobs.models import (
    build_gated,
    build_incident_table,
    incident_weather_table,
    joined_incremental_refresh,
    refresh_joined,
    warehouse_model_build,
)
from stormledger.jobs.publishing import publish_catalog, warehouse_publish_job
from stormledger.jobs.quality import (
    check_incidents_unique,
    gate_models,
    incident_unique_check,
    outage_row_validation,
    validate_outages,
    warehouse_test_gate,
)
from stormledger.jobs.warnings import early_warning_job, publish_warnings
from stormledger.learning.causes import (
    predict_causes,
    train_causes,
    unknown_cause_model,
)
from stormledger.learning.county_sequences import (
    county_sequence_forecast,
    predict_county_sequences,
    train_county_sequences,
)
from stormledger.learning.probability import (
    outage_probability_model,
    predict_outage_probability,
    train_outage_probability,
)
from stormledger.learning.restore_time import (
    predict_restore_time,
    restore_time_model,
    train_restore_time,
)
from stormledger.learning.weather_factors import (
    cluster_weather,
    weather_factor_weights,
    weather_regime_clusters,
)
from stormledger.learning.weather_forecast import (
    learned_weather_forecast,
    predict_weather,
    train_weather_forecast,
)
from stormledger.plans.feeds.gaps import feed_poll_gaps
from stormledger.plans.feeds.responses import (
    feature_extract,
    feed_schema_drift,
    response_audit,
)
from stormledger.plans.forecast.accuracy import (
    outlook_versus_persistence,
    persistence_backtest,
)
from stormledger.plans.forecast.series import (
    county_hourly_weather,
    county_last_observation,
    forecast_input,
)
from stormledger.plans.forecast.summaries import forecast_outage_timeline
from stormledger.plans.impact.durations import (
    concurrent_outage_peaks,
    county_reliability_indices,
    hourly_customer_hours_lost,
)
from stormledger.plans.impact.totals import (
    approx_outage_quantiles,
    outage_drilldown_totals,
    top_affected_counties,
)
from stormledger.plans.places.blocks import outage_hotspots, outage_storm_clusters
from stormledger.plans.places.repeats import repeat_outage_sites
from stormledger.plans.places.zones import outage_zone_assignment
from stormledger.plans.polls.cleaning import outage_clean, outage_geolocate
from stormledger.plans.polls.history import (
    customers_out_timeline,
    outage_lifecycles,
    poll_changes,
    restore_estimate_accuracy,
)
from stormledger.plans.polls.identity import incident_identity_groups
from stormledger.plans.polls.loads import late_poll_overwrites, poll_load_counts
from stormledger.plans.risk.exposure import (
    outage_rate_by_weather_band,
    risk_episodes,
    weather_lag_correlation,
)
from stormledger.plans.risk.rules import (
    risk_factor_impact,
    risk_rule_scorecard,
    risk_threshold_sweep,
)
from stormledger.plans.warehouse.audits import (
    join_fanout_audit,
    missing_incident_ids,
    source_column_profile,
)
from stormledger.plans.warehouse.batches import merge_change_log
from stormledger.plans.warehouse.models import staging_outages, staging_weather
from stormledger.plans.weather.gaps import (
    weather_gap_interpolation,
    weather_spatial_fill,
)
from stormledger.plans.weather.limits import approx_local_weather_limits
from stormledger.plans.weather.lookups import (
    outage_antecedent_weather,
    outage_nearest_weather,
)
from stormledger.streaming.alerts import (
    close_open_hours,
    start_risk_alerts,
    stream_risk_alerts,
)
from stormledger.streaming.archives import (
    start_outlook_load,
    start_version_history,
    start_weather_load,
)
from stormledger.streaming.forecast import start_county_forecast, stream_county_forecast
from stormledger.streaming.ingest import (
    outage_ingest_stream,
    start_ingest,
    start_latest_outages,
    stream_latest_outages,
)
from stormledger.streaming.join import start_weather_join, stream_outage_weather_join
from stormledger.streaming.spells import start_outage_spells, stream_outage_sessions
from stormledger.streaming.windows import start_county_windows, stream_county_windows

# Each job takes a Warehouse.
JOBS = {
    "daily": refresh_daily,
    "ingest": load_responses,
    "merge-batch": merge_batch,
    "backfill-outages": backfill_features,
    "enrich": enrich_outages,
    "build-models": build_gated,
    "refresh-joined": refresh_joined,
    "build-incidents": build_incident_table,
    "test-models": gate_models,
    "audit-joined": gate_joined,
    "test-unique": check_incidents_unique,
    "validate-outages": validate_outages,
    "forecast-counties": publish_county_forecast,
    "forecast-zones": publish_zone_forecast,
    "forecast-blocks": publish_block_forecast,
    "backfill-forecasts": backfill_forecasts,
    "load-weather": load_hourly_weather,
    "load-outlooks": load_outlooks,
    "update-versions": update_version_history,
    "warn-counties": publish_warnings,
    "publish-catalog": publish_catalog,
    "publish-overview": publish_overview,
    "publish-correlations": publish_correlations,
    "publish-facts": publish_hour_facts,
    "publish-sketches": publish_incident_sketches,
    "close-alerts": close_open_hours,
    "cluster-weather": cluster_weather,
    "train-probability": train_outage_probability,
    "predict-probability": predict_outage_probability,
    "train-weather": train_weather_forecast,
    "predict-weather": predict_weather,
    "train-restore-time": train_restore_time,
    "predict-restore-time": predict_restore_time,
    "train-causes": train_causes,
    "predict-causes": predict_causes,
    "train-sequences": train_county_sequences,
    "predict-sequences": predict_county_sequences,
}

# Each stream takes a Warehouse and a TriggerConfig.
STREAMS = {
    "ingest": start_ingest,
    "latest-outages": start_latest_outages,
    "county-windows": start_county_windows,
    "outage-spells": start_outage_spells,
    "weather-join": start_weather_join,
    "county-forecast": start_county_forecast,
    "risk-alerts": start_risk_alerts,
    "load-weather": start_weather_load,
    "load-outlooks": start_outlook_load,
    "update-versions": start_version_history,
}

# Each query takes a SparkSession and the input locations.
QUERIES = {
    query.__name__: query
    for query in (
        outage_ingest_job,
        outage_ingest_stream,
        outage_stage_merge,
        weather_enrichment_job,
        warehouse_model_build,
        warehouse_test_gate,
        county_forecast_job,
        daily_refresh_job,
        warehouse_publish_job,
        joined_table_audit,
        early_warning_job,
        forecast_overview_dashboard,
        weather_outage_correlation,
        feature_extract,
        response_audit,
        feed_schema_drift,
        outage_geolocate,
        outage_clean,
        outage_backfill_merge,
        merge_change_log,
        poll_load_counts,
        late_poll_overwrites,
        feed_poll_gaps,
        staging_outages,
        staging_weather,
        incident_unique_check,
        missing_incident_ids,
        join_fanout_audit,
        incident_weather_table,
        joined_incremental_refresh,
        source_column_profile,
        outage_row_validation,
        weather_hourly_load,
        weather_gap_interpolation,
        forecast_input,
        county_hourly_weather,
        county_last_observation,
        forecast_outage_timeline,
        county_forecast_backfill,
        persistence_backtest,
        grid_block_forecast,
        postal_zone_forecast,
        weather_outlook_load,
        outlook_versus_persistence,
        risk_factor_impact,
        grid_hour_outage_facts,
        outage_rate_by_weather_band,
        weather_lag_correlation,
        risk_rule_scorecard,
        risk_threshold_sweep,
        risk_episodes,
        outage_antecedent_weather,
        outage_nearest_weather,
        outage_version_history,
        poll_changes,
        outage_lifecycles,
        customers_out_timeline,
        restore_estimate_accuracy,
        top_affected_counties,
        outage_drilldown_totals,
        hourly_customer_hours_lost,
        concurrent_outage_peaks,
        county_reliability_indices,
        outage_zone_assignment,
        outage_hotspots,
        repeat_outage_sites,
        outage_storm_clusters,
        incident_identity_groups,
        weather_spatial_fill,
        stream_latest_outages,
        stream_county_windows,
        stream_outage_sessions,
        stream_outage_weather_join,
        stream_county_forecast,
        stream_risk_alerts,
        approx_distinct_incidents,
        approx_outage_quantiles,
        approx_local_weather_limits,
        outage_probability_model,
        weather_factor_weights,
        learned_weather_forecast,
        restore_time_model,
        unknown_cause_model,
        weather_regime_clusters,
        county_sequence_forecast,
    )
}
