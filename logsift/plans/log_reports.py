"""Report jobs over a tables folder: each reads the shipped log lines and answers one question.

Every function takes (spark, tables_dir) and returns a lazy DataFrame. They
read the whole line table, parse it with the positional rules and run one
analysis; nothing is sampled or capped except the top-k lengths that are
the point of a top-k report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.requests import server_of
from logsift.operators import addresses as ad
from logsift.operators import analytics as an
from logsift.operators import lines as ln
from logsift.operators import outages as ou
from logsift.operators import pages as pg
from logsift.operators import sessions as ss
from logsift.operators import sketches as sk
from logsift.operators import validation as va
from logsift.operators import visitors as vi
from logsift.operators.funnel import conversion_funnel as conversion
from logsift.operators.funnel import shop_steps
from logsift.operators.parse import parse_numeric_fields, parse_request_date, parse_requests
from logsift.operators.quantiles import approx_quantiles, nearest_rank_quantiles
from logsift.plans.layout import access_lines, fresh_dir, loaded_requests, log_files, visit_lines


def _requests(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return parse_requests(access_lines(spark, tables_dir), **kw)


def _columns(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """The named columns of every request, re-delivered copies removed by a hash aggregate."""
    return _requests(spark, tables_dir, dedupe=False).select("line_id", *names).distinct()


def _all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests for jobs that return every column.

    Copies are identical rows, so a hash distinct over all parsed columns
    removes them as exactly as de-duplicating on line_id, and is cheaper
    when no column can be pruned anyway.
    """
    return parse_requests(access_lines(spark, tables_dir), dedupe=False).distinct()


# --- lines and parsing ----------------------------------------------------------


def scan_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line: line_id, log_file, line_no, value."""
    return ln.distinct_lines(access_lines(spark, tables_dir))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line: line_id, position, token."""
    return ln.tokenize_lines(access_lines(spark, tables_dir))


def valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with at least ten tokens."""
    return ln.valid_lines(access_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with fewer than ten tokens, with their token counts."""
    return ln.rejected_lines(access_lines(spark, tables_dir))


def rejected_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines with fewer than ten tokens."""
    return ln.rejected_line_count(access_lines(spark, tables_dir))


def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed request table, one row per valid line."""
    return _all_columns(spark, tables_dir)


def numeric_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status code and response size of every valid line."""
    return parse_numeric_fields(access_lines(spark, tables_dir))


def request_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date written in every valid line."""
    return parse_request_date(access_lines(spark, tables_dir))


def validate_log_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts after checking the input is present, non-empty and partly valid."""
    return va.validate_log_input(spark, access_lines(spark, tables_dir))


def parse_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.parse_quality_summary(access_lines(spark, tables_dir))


def rejected_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.rejected_lines_by_file(access_lines(spark, tables_dir))


def validate_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.validate_log_files(access_lines(spark, tables_dir), log_files(spark, tables_dir))


def server_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.server_traffic_summary(access_lines(spark, tables_dir))


# --- filters and labels ---------------------------------------------------------


def exclude_static_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.exclude_static_assets(_all_columns(spark, tables_dir))


def client_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.client_errors(_all_columns(spark, tables_dir))


def weekday_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.weekday_labels(_requests(spark, tables_dir))


# --- aggregates (copies do not change these, so no de-duplication shuffle) -------


def distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.distinct_clients(_requests(spark, tables_dir, dedupe=False))


def distinct_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.distinct_days(_requests(spark, tables_dir, dedupe=False))


# --- aggregates that count requests ---------------------------------------------


def response_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.response_size_stats(_columns(spark, tables_dir, "response_size"))


def response_sizes_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.response_sizes_sorted(_columns(spark, tables_dir, "response_size"))


def largest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.largest_responses(_columns(spark, tables_dir, "response_size"))


def client_errors_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.client_errors_by_weekday(_columns(spark, tables_dir, "timestamp", "status_code"))


def peak_error_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.peak_error_weekday(an.client_errors_by_weekday(_columns(spark, tables_dir, "timestamp", "status_code")))


def client_errors_by_weekday_and_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.client_errors_by_weekday_and_status(_columns(spark, tables_dir, "timestamp", "status_code"))


def weekday_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.weekday_traffic(_columns(spark, tables_dir, "timestamp", "status_code"))


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.daily_traffic_summary(_columns(spark, tables_dir, "timestamp", "client_ip", "response_size", "status_code"))


def hourly_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.hourly_request_counts(_requests(spark, tables_dir, with_hour=True))


def response_size_stats_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.response_size_stats_by_status(_columns(spark, tables_dir, "response_size", "status_code"))


def response_size_stats_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.response_size_stats_by_day(_columns(spark, tables_dir, "response_size", "timestamp"))


def static_asset_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.static_asset_share(_columns(spark, tables_dir, "endpoint", "response_size"))


def status_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.status_code_counts(_columns(spark, tables_dir, "status_code", "response_size"))


def method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.method_counts(_columns(spark, tables_dir, "method", "status_code"))


def client_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.client_activity_span(_columns(spark, tables_dir, "client_ip", "timestamp", "status_code"))


# --- top-k ----------------------------------------------------------------------


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_clients(_columns(spark, tables_dir, "client_ip"))


def top_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_endpoints(_columns(spark, tables_dir, "endpoint"))


def top_endpoints_no_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_endpoints_no_files(_columns(spark, tables_dir, "endpoint"))


def top_clients_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_clients_by_bytes(_columns(spark, tables_dir, "client_ip", "response_size"))


def top_error_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_error_endpoints(_columns(spark, tables_dir, "endpoint", "status_code"))


def top_error_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_error_clients(_columns(spark, tables_dir, "client_ip", "status_code"))


def top_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_clients_per_day(_columns(spark, tables_dir, "client_ip", "timestamp"))


def top_endpoints_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_endpoints_per_day(_columns(spark, tables_dir, "endpoint", "timestamp"))


def top_clients_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _requests(spark, tables_dir, keep=("log_file",)).withColumn(
        "server", server_of(F.col("log_file"))
    )
    return an.top_clients_per_server(requests)


# --- quantiles and bounded-memory estimates ---------------------------------------


def response_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of response size, with n."""
    return nearest_rank_quantiles(_requests(spark, tables_dir), "response_size")


def approx_response_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response size, with exact n."""
    return approx_quantiles(_requests(spark, tables_dir), "response_size")


def approx_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_distinct_clients(_requests(spark, tables_dir, dedupe=False))


def approx_distinct_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_distinct_clients_per_day(_requests(spark, tables_dir))


def approx_top_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the six most requested non-asset endpoints, from a frequent-items sketch."""
    return sk.approx_top_counts(an.exclude_static_assets(_requests(spark, tables_dir)), "endpoint", 6)


# --- the loaded request table -------------------------------------------------------


def loaded_table_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date of the loaded request table (every row counts): rows, clients, bytes, errors."""
    return an.daily_traffic_summary(loaded_requests(spark, tables_dir))


# --- further reports --------------------------------------------------------------------


def endpoint_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints with at least 20 requests, with their client and server error share."""
    return an.endpoint_error_rates(_columns(spark, tables_dir, "endpoint", "status_code"))


def daily_status_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per date split by status class."""
    return an.daily_status_classes(_columns(spark, tables_dir, "timestamp", "status_code"))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, sessions split at 30 minutes without a request."""
    requests = _requests(spark, tables_dir, dedupe=False, with_instant=True)
    return ss.client_sessions(requests.select("line_id", "client_ip", "instant", "response_size").distinct())


def weekly_client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ISO week, distinct clients and how many were also seen the week before."""
    return an.weekly_client_retention(_requests(spark, tables_dir, dedupe=False))


def top_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent user agents, to spot crawlers and bots."""
    return vi.top_user_agents(access_lines(spark, tables_dir))


def referring_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct clients per site that sent visitors."""
    return vi.referring_sites(access_lines(spark, tables_dir))


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages refer visitors to missing pages, and how often."""
    return vi.broken_links(access_lines(spark, tables_dir))


def missing_log_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days without any request, per server."""
    return vi.missing_log_days(access_lines(spark, tables_dir))


def client_peak_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, the most requests within any 60 seconds, and when."""
    requests = _requests(spark, tables_dir, dedupe=False, with_second=True)
    return vi.client_peak_rates(requests.select("line_id", "client_ip", "second").distinct())


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How visitors move from page to page."""
    requests = _requests(spark, tables_dir, keep=("log_file", "line_no"), dedupe=False, with_second=True)
    return vi.page_transitions(requests.select("line_id", "client_ip", "endpoint", "second", "log_file", "line_no").distinct())


# --- visits to web shops ------------------------------------------------------------------


def _visits(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """The named columns of every request of the shops' logs, with its server and time, copies removed."""
    requests = parse_requests(visit_lines(spark, tables_dir), keep=("log_file",), dedupe=False, with_second=True)
    return requests.select("line_id", server_of("log_file").alias("server"), "second", *names).distinct()


def error_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods with far more server errors than usual for that weekday and hour, to find outages."""
    return ou.error_episodes(_visits(spark, tables_dir, "status_code"))


def last_success_before_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each server error, when the same endpoint last worked, to tell lasting failures from passing ones."""
    return ou.last_success_before_error(_visits(spark, tables_dir, "endpoint", "status_code"))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, how many visitors get from a product page to a finished order within an hour."""
    return conversion(_visits(spark, tables_dir, "client_ip", "endpoint"), shop_steps())


def peak_open_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, the most sessions open at the same time and when, to plan capacity."""
    requests = _visits(spark, tables_dir, "client_ip", "response_size").withColumn("instant", F.timestamp_seconds("second"))
    return ss.peak_open_sessions(ss.client_sessions(requests, per=("server",)))


def page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of the shops ranked by how strongly visitors' moves lead to them."""
    requests = parse_requests(visit_lines(spark, tables_dir), keep=("log_file", "line_no"), dedupe=False, with_second=True)
    requests = requests.select("line_id", "client_ip", "endpoint", "second", "log_file", "line_no").distinct()
    return pg.page_importance(vi.page_transitions(requests), fresh_dir(spark, "page-importance"))


# --- endpoints and addresses ----------------------------------------------------------------


def endpoint_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints that differ only in ids or names, grouped into templates such as /products/*."""
    return pg.endpoint_templates(pg.template_endpoints(_columns(spark, tables_dir, "endpoint"), fresh_dir(spark, "endpoint-templates")))


def busiest_address_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address ranges that send much of the traffic, to find networks to limit or block."""
    return ad.busiest_address_ranges(_columns(spark, tables_dir, "client_ip"), fresh_dir(spark, "busiest_address_ranges"))
