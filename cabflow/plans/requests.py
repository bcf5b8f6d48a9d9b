"""Jobs answering rider requests against the current car documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cabflow.functions.geo import HALF_CIRCUMFERENCE_M
from cabflow.operators.dispatch import assign_nearest_first
from cabflow.operators.requests import (candidate_points, distinct_requests,
                                        search_probes, with_search_terms)
from cabflow.operators.search import nearest_within_radius, without_match
from cabflow.operators.sharing import best_partners
from cabflow.plans.serving import current
from cabflow.sources.tables import ride_requests


def parse_search_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request's radius text in metres and its hit limit."""
    terms = with_search_terms(distinct_requests(ride_requests(spark, folder)))
    return terms.select("request_id", F.col("search_radius").alias("radius_text"), "radius_m", "hits")


def current_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the current cars: doc_id, pick_location."""
    return current(spark, folder, "stream_cars", ["pick_location"]).select("doc_id", "pick_location")


def match_cars(probes: DataFrame, cars: DataFrame) -> DataFrame:
    """Nearest cars within each probe's radius, up to its hits, as request rows."""
    found = nearest_within_radius(probes, candidate_points(cars))
    return found.select(F.col("probe_id").alias("request_id"), "rank", "doc_id", "distance_m")


def cars_near_riders(spark: SparkSession, folder: str) -> DataFrame:
    """For every request, the nearest current cars within its own radius, up to its hits."""
    probes = search_probes(ride_requests(spark, folder))
    return match_cars(probes, current_cars(spark, folder))


def nearest_car_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """For every request with a pickup, the single nearest current car at any distance."""
    probes = search_probes(ride_requests(spark, folder)).withColumns(
        {"radius_m": F.lit(HALF_CIRCUMFERENCE_M), "hits": F.lit(1)})
    found = match_cars(probes, current_cars(spark, folder))
    return found.select("request_id", "doc_id", "distance_m")


def unserved_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with no current car within their radius (unmet demand)."""
    probes = search_probes(ride_requests(spark, folder))
    return (without_match(probes, candidate_points(current_cars(spark, folder)))
            .select(F.col("probe_id").alias("request_id"), "requested_at", "radius_m"))


def assign_cars_to_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Give each request at most one current car and each car one request, nearest pairs first."""
    requests = search_probes(ride_requests(spark, folder)).withColumnRenamed("probe_id", "request_id")
    return assign_nearest_first(requests, candidate_points(current_cars(spark, folder)))


def shared_ride_partners(spark: SparkSession, folder: str) -> DataFrame:
    """For each request with a start and a goal, the best other request to share a car with."""
    located = distinct_requests(ride_requests(spark, folder)).dropna(
        subset=["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"])
    return best_partners(located)
