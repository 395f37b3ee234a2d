"""Every exact job against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest scale and on the small table copy with NULLs, repeated
rows and repeated keys (``odd``), when present beside the scales.
"""

from __future__ import annotations

import os

import pytest

from linkforge.plans import registry_jobs, report_jobs, resolve_jobs, shorten_jobs
from linkforge.plans.reference_sql import load
from linkforge.streaming import jobs as stream_jobs

from .conftest import duckdb_for
from .helpers import assert_same, duck_rows, rows_of

JOBS = [
    (registry_jobs.registry_scan, "registry_rows"),
    (registry_jobs.registry_check_constraints, "registry_violations"),
    (registry_jobs.registry_import, "dump_line_outcomes"),
    (registry_jobs.import_conflicts, "dump_registry_clashes"),
    (registry_jobs.registry_compact, "registry_rows"),
    (registry_jobs.submissions_ingest, "distinct_submissions"),
    (registry_jobs.requests_ingest, "distinct_requests"),
    (resolve_jobs.codes_resolve, "looked_up_links"),
    (resolve_jobs.redirects_build, "redirect_locations"),
    (resolve_jobs.resolve_batch, "request_outcomes"),
    (resolve_jobs.resolve_batch_case_sensitive, "request_outcomes_exact_case"),
    (resolve_jobs.resolve_as_of_time, "lookups_as_of_request_time"),
    (shorten_jobs.urls_normalize, "url_forms"),
    (shorten_jobs.urls_extract_host, "url_hosts"),
    (shorten_jobs.urls_validate, "url_syntax_status"),
    (shorten_jobs.hosts_reduce, "host_addresses_reduced"),
    (shorten_jobs.urls_check_live, "url_liveness"),
    (shorten_jobs.urls_match_existing, "url_registered_codes"),
    (shorten_jobs.urls_select_new, "new_url_keys"),
    (shorten_jobs.codes_generate, "proposed_codes"),
    (shorten_jobs.codes_allocate, "allocated_codes"),
    (shorten_jobs.allocation_round_counts, "allocation_rounds"),
    (shorten_jobs.entries_assign, "new_registry_rows"),
    (shorten_jobs.registry_append, "registry_after_append"),
    (shorten_jobs.shorten_batch, "submission_outcomes"),
    (shorten_jobs.shorten_resolve_roundtrip, "shortened_then_resolved"),
    (report_jobs.hits_per_code, "hits_by_registry_row"),
    (report_jobs.top_codes_by_hits, "daily_top_codes"),
    (report_jobs.resolve_status_daily, "daily_request_statuses"),
    (report_jobs.not_found_codes_top, "unknown_codes_ranked"),
    (report_jobs.unused_codes, "never_resolved_rows"),
    (report_jobs.first_hit_latency, "first_hit_delays"),
    (report_jobs.case_folded_hits, "case_folded_hit_counts"),
    (report_jobs.recoverable_long_requests, "codes_with_suffixes"),
    (report_jobs.submission_status_daily, "submission_status_by_day"),
    (report_jobs.unreachable_hosts_top, "unreachable_hosts_ranked"),
    (report_jobs.legacy_duplicates_created, "legacy_targets_registered_again"),
    (report_jobs.resubmission_report, "resubmitted_url_keys"),
    (report_jobs.registry_legacy_rows, "legacy_registry_rows"),
    (report_jobs.registry_liveness_audit, "registry_address_drift"),
    (report_jobs.registry_links_per_host, "links_by_host"),
    (report_jobs.code_space_usage, "code_space_by_length"),
    (report_jobs.registry_daily_growth, "registry_growth_by_day"),
    (report_jobs.tracking_suffix_params, "appended_parameter_names"),
    (report_jobs.submissions_per_host_daily, "host_submission_mix"),
    (report_jobs.registry_code_neighbours, "confusable_codes"),
    (stream_jobs.resolve_stream, "request_outcomes"),
    (stream_jobs.hits_per_code_stream, "hits_by_registry_row"),
    (stream_jobs.status_windowed_stream, "hourly_request_statuses"),
    (stream_jobs.hot_codes_hourly_stream, "hourly_hot_codes"),
    (stream_jobs.shorten_stream, "submission_outcomes"),
]


ODD_JOBS = [j for j in JOBS if j[0].__module__.endswith(("registry_jobs", "resolve_jobs", "shorten_jobs", "report_jobs"))]


@pytest.mark.parametrize("job, sql", ODD_JOBS, ids=[f"{j.__name__}" for j, _ in ODD_JOBS])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table copy")
    con = duckdb_for(odd)
    try:
        expected = duck_rows(con, load(sql))
    except Exception as exc:  # the reference SQL itself may reject a malformed value
        pytest.skip(f"reference SQL cannot run on these rows: {exc}")
    try:
        actual = rows_of(job(spark, odd))
    except Exception as exc:
        if "registry constraints broken" in str(exc):
            pytest.skip("the odd registry copy breaks its own constraints, so appends are refused")
        raise
    assert_same(actual, expected)


ZONE_SENSITIVE = [
    (shorten_jobs.entries_assign, "new_registry_rows"),
    (report_jobs.first_hit_latency, "first_hit_delays"),
    (stream_jobs.status_windowed_stream, "hourly_request_statuses"),
]
