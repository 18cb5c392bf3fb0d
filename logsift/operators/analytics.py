"""Request filters, labels and aggregate reports over parsed requests.

Every function takes the parsed request table (as from parse_requests or the
typed request table) and returns a lazy DataFrame built only from built-in
expressions. Grouped reports aggregate partially on the map side before the
shuffle, so a hot client or endpoint is reduced to one row per task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.requests import (
    day_name,
    day_of_week,
    is_client_error,
    is_server_error,
    is_static_asset,
    names_a_file,
)
from logsift.operators.topk import count_top_k, top_k, top_k_per_group

# --- filters and labels -------------------------------------------------------


def not_asset(endpoint: str = "endpoint"):
    """Condition that keeps non-asset requests; a NULL endpoint is not an asset."""
    return ~F.coalesce(is_static_asset(endpoint), F.lit(False))


def exclude_static_assets(requests: DataFrame) -> DataFrame:
    """Requests whose endpoint does not end in a lower-case static-asset suffix."""
    return requests.where(not_asset())


def client_errors(requests: DataFrame) -> DataFrame:
    """Requests answered with status 400..499 (NULL status is dropped)."""
    return requests.where(is_client_error("status_code"))


def weekday_labels(requests: DataFrame) -> DataFrame:
    """line_id, timestamp, day_of_week (1 = Sunday) and English day_name ('Unknown' for NULL)."""
    return requests.select(
        "line_id",
        "timestamp",
        day_of_week("timestamp").alias("day_of_week"),
        day_name("timestamp").alias("day_name"),
    )


# --- whole-table aggregates -----------------------------------------------------


def distinct_clients(requests: DataFrame, *, null_is_value: bool = False) -> DataFrame:
    """One row: the number of distinct client_ip strings (exact comparison).

    With `null_is_value`, a NULL client_ip counts as one more client.
    """
    arg = F.struct("client_ip") if null_is_value else F.col("client_ip")
    return requests.agg(F.count_distinct(arg).alias("distinct_clients"))


def distinct_days(requests: DataFrame) -> DataFrame:
    """One row: the number of distinct request dates, a NULL date counting as one."""
    return requests.agg(F.count_distinct(F.struct("timestamp")).alias("distinct_days"))


def _size_stats(size: str = "response_size"):
    s = F.col(size).cast("bigint")
    return [
        F.sum(s).alias("total_data"),
        F.max(s).alias("max_data"),
        F.min(s).alias("min_data"),
        F.avg(s).alias("avg_data"),
    ]


def response_size_stats(requests: DataFrame) -> DataFrame:
    """One row: total_data, max_data, min_data, avg_data of response_size, NULLs skipped."""
    return requests.agg(*_size_stats())


def response_sizes_sorted(requests: DataFrame) -> DataFrame:
    """Every response size, largest first, duplicates kept and NULLs last.

    Equal sizes are ordered by line_id, so that a very common size is spread over several tasks.
    """
    return requests.orderBy(F.col("response_size").desc_nulls_last(), "line_id").select(
        F.col("response_size").cast("bigint").alias("response_size")
    )


def largest_responses(requests: DataFrame, n: int = 20) -> DataFrame:
    """The n largest response sizes, descending (NULLs only when fewer sizes exist)."""
    return requests.select(F.col("response_size").cast("bigint").alias("response_size")).orderBy(
        F.col("response_size").desc_nulls_last()
    ).limit(n)


def static_asset_share(requests: DataFrame) -> DataFrame:
    """Two rows, is_asset true and false: requests and total_bytes (0 when none).

    One global aggregate with both halves side by side, then unpivoted, so
    both rows exist even when one side has no requests.
    """
    asset = F.coalesce(is_static_asset("endpoint"), F.lit(False))
    size = F.col("response_size").cast("bigint")
    totals = requests.agg(
        F.count_if(asset).alias("asset_requests"),
        F.coalesce(F.sum(F.when(asset, size)), F.lit(0).cast("bigint")).alias("asset_bytes"),
        F.count_if(~asset).alias("other_requests"),
        F.coalesce(F.sum(F.when(~asset, size)), F.lit(0).cast("bigint")).alias("other_bytes"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit(True).alias("is_asset"),
                    F.col("asset_requests").alias("requests"),
                    F.col("asset_bytes").alias("total_bytes"),
                ),
                F.struct(
                    F.lit(False).alias("is_asset"),
                    F.col("other_requests").alias("requests"),
                    F.col("other_bytes").alias("total_bytes"),
                ),
            )
        )
    )


# --- grouped reports ------------------------------------------------------------


def _weekday_cols():
    return [
        day_of_week("timestamp").alias("day_of_week"),
        day_name("timestamp").alias("day_name"),
    ]


def _small_sorted(df: DataFrame, *order) -> DataFrame:
    """Order a result with a fixed small number of rows (at most eight weekday
    groups) inside one partition, without the sampling job of a global sort."""
    return df.repartition(1).sortWithinPartitions(*order)


def client_errors_by_weekday(requests: DataFrame) -> DataFrame:
    """Client errors per weekday present, weekday ascending with the NULL-date group first."""
    counts = client_errors(requests).groupBy(*_weekday_cols()).agg(F.count(F.lit(1)).alias("count"))
    return _small_sorted(counts, F.col("day_of_week").asc_nulls_first())


def peak_error_weekday(errors_by_weekday: DataFrame) -> DataFrame:
    """The weekday group with the most client errors; ties to the smaller weekday number.

    Takes the errors-by-weekday result. The NULL-date group loses ties but wins
    when strictly largest; no row when there are no errors.
    """
    return errors_by_weekday.orderBy(
        F.col("count").desc(), F.col("day_of_week").asc_nulls_last()
    ).limit(1)


def client_errors_by_weekday_and_status(requests: DataFrame) -> DataFrame:
    """Client errors per weekday and status code."""
    return (
        client_errors(requests)
        .groupBy(*_weekday_cols(), F.col("status_code"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def weekday_traffic(requests: DataFrame) -> DataFrame:
    """All requests and client errors per weekday, weekday ascending, NULL-date group first."""
    counts = requests.groupBy(*_weekday_cols()).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_client_error("status_code")).alias("client_errors"),
    )
    return _small_sorted(counts, F.col("day_of_week").asc_nulls_first())


def daily_traffic_summary(requests: DataFrame, *, null_client_is_value: bool = False) -> DataFrame:
    """Per request date (NULL one group): requests, distinct clients, bytes, 4xx and 5xx."""
    return requests.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(
            F.struct("client_ip") if null_client_is_value else F.col("client_ip")
        ).alias("distinct_clients"),
        F.sum(F.col("response_size").cast("bigint")).alias("total_bytes"),
        F.count_if(is_client_error("status_code")).alias("client_errors"),
        F.count_if(is_server_error("status_code")).alias("server_errors"),
    )


def hourly_request_counts(requests_with_hour: DataFrame) -> DataFrame:
    """Requests and bytes per (date, hour as written), dates that did not parse left out."""
    return (
        requests_with_hour.where(F.col("timestamp").isNotNull())
        .groupBy("timestamp", "hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("response_size").alias("total_bytes"),
        )
    )


def response_size_stats_by_status(requests: DataFrame) -> DataFrame:
    """Per status code (NULL one group): requests and size statistics."""
    return requests.groupBy("status_code").agg(
        F.count(F.lit(1)).alias("requests"), *_size_stats()
    )


def response_size_stats_by_day(requests: DataFrame) -> DataFrame:
    """Per request date (NULL one group): size statistics."""
    return requests.groupBy("timestamp").agg(*_size_stats())


def status_code_counts(requests: DataFrame) -> DataFrame:
    """Per status code (NULL one group): requests and total bytes (NULL if no size)."""
    return requests.groupBy("status_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("response_size").alias("total_bytes"),
    )


def method_counts(requests: DataFrame) -> DataFrame:
    """Per method string as written: requests and client errors."""
    return requests.groupBy("method").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_client_error("status_code")).alias("client_errors"),
    )


def client_activity_span(requests: DataFrame) -> DataFrame:
    """Per client: requests, first and last date, active days and client errors."""
    return requests.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("timestamp").alias("first_day"),
        F.max("timestamp").alias("last_day"),
        F.count_distinct("timestamp").alias("active_days"),
        F.count_if(is_client_error("status_code")).alias("client_errors"),
    )


# --- top-k reports --------------------------------------------------------------


def top_clients(requests: DataFrame, n: int = 10) -> DataFrame:
    """The n clients with the most requests: client_ip, count."""
    return count_top_k(requests, "client_ip", n)


def top_endpoints(requests: DataFrame, n: int = 6) -> DataFrame:
    """The n most requested endpoints after dropping static assets: endpoint, count."""
    return count_top_k(exclude_static_assets(requests), "endpoint", n)


def top_endpoints_no_files(requests: DataFrame, n: int = 6) -> DataFrame:
    """The n most requested endpoints that do not name a file of any extension."""
    files = F.coalesce(names_a_file("endpoint"), F.lit(False))
    return count_top_k(requests.where(~files), "endpoint", n)


def top_clients_by_bytes(requests: DataFrame, n: int = 10) -> DataFrame:
    """The n clients that received the most bytes: client_ip, total_bytes, requests."""
    per_client = requests.groupBy("client_ip").agg(
        F.coalesce(F.sum("response_size"), F.lit(0).cast("bigint")).alias("total_bytes"),
        F.count(F.lit(1)).alias("requests"),
    )
    return top_k(per_client, "client_ip", "total_bytes", n)


def top_error_endpoints(requests: DataFrame, n: int = 10) -> DataFrame:
    """The n endpoints with the most client errors (assets included)."""
    return count_top_k(client_errors(requests), "endpoint", n)


def top_error_clients(requests: DataFrame, n: int = 10) -> DataFrame:
    """The n clients that caused the most client errors."""
    return count_top_k(client_errors(requests), "client_ip", n)


def top_clients_per_day(requests: DataFrame, n: int = 10) -> DataFrame:
    """For each readable date, the n clients with the most requests, ranked 1..n."""
    counts = (
        requests.groupBy("timestamp", "client_ip")
        .agg(F.count("timestamp").alias("count"))
        .where("count > 0")  # not a filter on the date: that would be applied before copies are removed, and read each date twice
    )
    return top_k_per_group(counts, ["timestamp"], "client_ip", "count", n)


def top_endpoints_per_day(requests: DataFrame, n: int = 6) -> DataFrame:
    """For each readable date, the n most requested non-asset endpoints, ranked 1..n."""
    counts = (
        exclude_static_assets(requests)
        .groupBy("timestamp", "endpoint")
        .agg(F.count("timestamp").alias("count"))
        .where("count > 0")
    )
    return top_k_per_group(counts, ["timestamp"], "endpoint", "count", n)


def top_clients_per_server(requests_with_server: DataFrame, n: int = 10) -> DataFrame:
    """For each web server, the n clients with the most requests, ranked 1..n."""
    counts = requests_with_server.groupBy("server", "client_ip").agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_k_per_group(counts, ["server"], "client_ip", "count", n)


# --- further traffic reports ----------------------------------------------------------


def endpoint_error_rates(requests: DataFrame, min_requests: int = 20) -> DataFrame:
    """Per endpoint with at least `min_requests` requests: requests, 4xx, 5xx and error share.

    Finds broken or probed pages: error_share is (client_errors +
    server_errors) / requests. Endpoints below the threshold are left out so
    one-off paths do not dominate.
    """
    per_endpoint = requests.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_client_error("status_code")).alias("client_errors"),
        F.count_if(is_server_error("status_code")).alias("server_errors"),
    )
    return per_endpoint.where(F.col("requests") >= min_requests).withColumn(
        "error_share",
        (F.col("client_errors") + F.col("server_errors")).cast("double")
        / F.col("requests").cast("double"),
    )


def daily_status_classes(requests: DataFrame) -> DataFrame:
    """Per request date (NULL one group): requests by status class 2xx, 3xx, 4xx, 5xx, other."""
    s = F.col("status_code")

    def between(lo: int, hi: int):
        return F.count_if(F.coalesce(s.between(lo, hi), F.lit(False)))

    return requests.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("requests"),
        between(200, 299).alias("status_2xx"),
        between(300, 399).alias("status_3xx"),
        between(400, 499).alias("status_4xx"),
        between(500, 599).alias("status_5xx"),
        F.count_if(~F.coalesce(s.between(200, 599), F.lit(False))).alias("status_other"),
    )


def weekly_client_retention(requests: DataFrame) -> DataFrame:
    """Per ISO week (Monday start): distinct clients, those also seen the week before, and their share.

    Works on distinct (week, client) pairs, so a hot client is one row per
    week; a client's previous week comes from a window over those few rows.
    Requests without a readable date are left out.
    """
    pairs = (
        requests.where(F.col("timestamp").isNotNull() & F.col("client_ip").isNotNull())
        .select(F.date_trunc("week", "timestamp").cast("date").alias("week_start"), "client_ip")
        .distinct()
    )
    before = F.lag("week_start").over(Window.partitionBy("client_ip").orderBy("week_start"))
    returning = F.coalesce(F.date_diff("week_start", before) == 7, F.lit(False))
    per_week = pairs.withColumn("returning", returning).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("clients"), F.count_if("returning").alias("returning_clients")
    )
    return per_week.withColumn(
        "return_share", F.col("returning_clients").cast("double") / F.col("clients").cast("double")
    )
