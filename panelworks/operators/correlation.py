"""Correlation between the time series of different areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    zip_with,
)

from panelworks import settings
from panelworks.functions import vectors
from panelworks.kernels.series import correlate_tile
from panelworks.operators.matrix import AreaMatrix
from panelworks.operators.neighbours import with_neighbours
from panelworks.operators.ordering import with_rank
from panelworks.operators.statistics import snap_correlation


def find_most_correlated(matrix: AreaMatrix, n_peers: int) -> DataFrame:
    """Find each area's most correlated peers using the filled series, excluding constant series.

    After centring and scaling to unit length, two series at distance d have correlation
    1 - d^2 / 2. The top peers are therefore the nearest neighbours, which avoids a cross join.
    """
    dimensions = len(matrix.years)
    normalized = (
        matrix.rows.filter(array_max("filled") > array_min("filled"))
        .withColumn("mean", vectors.total("filled") / dimensions)
        .withColumn(
            "centred", vectors.subtract("filled", array_repeat("mean", dimensions))
        )
        .withColumn(
            "length", array_repeat(sqrt(vectors.dot("centred", "centred")), dimensions)
        )
        .select(
            "geo", zip_with("centred", "length", lambda a, b: a / b).alias("vector")
        )
    )
    peers = with_neighbours(normalized, ["geo"], dimensions, n_peers)
    return peers.select("geo", posexplode("neighbours")).select(
        "geo",
        (col("pos") + 1).alias("peer_no"),
        col("col.geo").alias("peer_geo"),
        snap_correlation(1 - col("col.distance") ** 2 / 2).alias("correlation"),
    )


def correlate_within_aggregates(
    matrix: AreaMatrix, memberships: DataFrame
) -> DataFrame:
    """Correlate each pair of areas that share an aggregate, over the years both reported.

    The output is quadratic in the size of an aggregate; ``find_most_correlated`` is the linear
    alternative. Series are shuffled once per tile (two blocks of members) rather than per pair.
    Each pair is emitted only for its first shared aggregate, so no shuffle is needed to
    deduplicate the pairs.
    """
    series = matrix.rows.select("geo", "observed")
    members = memberships.select("agg_code", col("member_geo").alias("geo")).distinct()
    agg_codes = members.groupBy("geo").agg(
        sort_array(collect_list("agg_code")).alias("codes")
    )
    member_series = series.join(agg_codes, "geo").select(
        "*", posexplode("codes").alias("place", "agg_code")
    )
    member_series = member_series.withColumn(
        "earlier", F.slice("codes", 1, col("place"))
    ).drop("codes", "place")

    block_size = settings.BLOCK_POINTS.get(series.sparkSession)
    block, last_block = (
        floor((col(name) - 1) / block_size) for name in ("rank", "size")
    )
    tile_keys = ["agg_code", "block_a", "block_b"]
    return (
        with_rank(member_series, ["agg_code"], ["geo"], "rank", "size")
        .withColumn("other", explode(sequence(lit(0), last_block)))
        .withColumns(
            {"block_a": least(block, "other"), "block_b": greatest(block, "other")}
        )
        .select(*tile_keys, block.alias("block"), "geo", "observed", "earlier")
        .repartition(settings.get_shuffle_parallelism(series.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            correlate_tile, "geo_a string, geo_b string, n_years long, r double"
        )
        .select(
            "geo_a", "geo_b", "n_years", snap_correlation(col("r")).alias("correlation")
        )
    )
