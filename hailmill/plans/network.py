"""Graph analytics reports on the zone-to-zone trip network."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.network import catchments, centrality, communities, paths
from hailmill.plans.sql_parts import TRIPS
from hailmill.plans.starts import load_clean_trips, load_zones


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank centrality in the trip graph."""
    return centrality.zone_flow_rank(load_clean_trips(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components formed by linking each zone to its top destination."""
    return catchments.zone_catchments(load_clean_trips(spark, data_dir))


ZONE_CATCHMENTS_SQL = f"""
WITH RECURSIVE routes AS (
    SELECT pulocationid AS a, dolocationid AS b, count(*) AS trips FROM {TRIPS} GROUP BY ALL
),
favourites AS (SELECT a, first(b ORDER BY trips DESC, b) AS b FROM routes WHERE a <> b GROUP BY a),
links AS (FROM favourites UNION SELECT b, a FROM favourites),
reach(location_id, member) AS (
    SELECT id, id FROM (SELECT DISTINCT unnest([a, b]) AS id FROM routes)
    UNION SELECT location_id, b FROM reach JOIN links ON a = member
)
SELECT location_id, b AS top_destination, min(member) AS catchment_id, count(*) AS catchment_zones
FROM reach LEFT JOIN favourites ON a = location_id GROUP BY ALL
"""


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from each airport to every zone, allowing multi-hop paths."""
    return paths.fastest_zone_paths(
        load_clean_trips(spark, data_dir), load_zones(spark, data_dir)
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone communities with mostly internal trips and compare them with the boroughs."""
    return communities.zone_communities(
        load_clean_trips(spark, data_dir), load_zones(spark, data_dir)
    )
