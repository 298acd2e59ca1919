"""Cluster areas by cost history using PCA, k-means and predefined geographic zones."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_pop,
)

from panelworks.functions.numeric import snap_to_zero
from panelworks.operators import kmeans, silhouette, validity
from panelworks.operators.geography import with_country
from panelworks.operators.matrix import year_array
from panelworks.operators.skew import union_all
from panelworks.sources.outputs import Outputs
from panelworks.sources.tables import InputTables
from panelworks.study import N_COMPONENTS, Study
from panelworks.workspace import (
    run_concurrently,
    materialize,
    get_table_size,
    create_literal_table,
)

CLUSTERS_CSV = "clustering_results"


def pca_score_columns(n_components: int = N_COMPONENTS) -> list[Column]:
    return [col("vector")[idx].alias(f"pc{idx + 1}") for idx in range(n_components)]


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each area's standardised history to three principal component scores."""
    return Study.open(spark, data_dir).scores.select("geo", *pca_score_columns())


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the between-area variance explained by each leading principal component."""
    pca = Study.open(spark, data_dir).axes
    components = [
        (idx + 1, float(variance), pca.share(variance), pca.share(cumulative_variance))
        for idx, (variance, cumulative_variance) in enumerate(
            zip(pca.variances, pca.variances.cumsum())
        )
    ]
    schema = "component_no int, eigenvalue double, variance_share double, cumulative_share double"
    return create_literal_table(spark, components if pca.n_points > 1 else [], schema)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loading of each year on each leading principal component."""
    study = Study.open(spark, data_dir)
    loadings = [
        (idx + 1, year, loading)
        for idx, component in enumerate(study.axes.loadings.tolist())
        for year, loading in zip(study.matrix.years, component)
    ]
    return create_literal_table(
        spark, loadings, "component_no int, time_period int, loading double"
    )


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Assign areas to k clusters and return their PCA scores and distance to the centroid."""
    clustered = materialize(
        kmeans.kmeans(Study.open(spark, data_dir).scores, N_COMPONENTS, k)
    )
    distance_df = validity.with_centre_distance(clustered, "cluster", N_COMPONENTS)
    return distance_df.select("geo", *pca_score_columns(), "cluster", "centre_distance")


def kmeans_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each candidate k with three validity indices and write the best clustering."""
    sweep = kmeans.sweep_k(Study.open(spark, data_dir).scores, N_COMPONENTS)
    Outputs(spark, out_dir).table("clusters", sweep.clustered.select("geo", "cluster"))
    return sweep.candidates.withColumnRenamed("n_rows", "n_geos")


def cluster_trajectories(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Return the yearly mean and standard deviation of k clusters, numbered by descending size."""
    study = Study.open(spark, data_dir)
    clustered = materialize(kmeans.kmeans(study.scores, N_COMPONENTS, k).drop("vector"))
    year_window = Window.partitionBy("time_period")
    year_total = F.sum(col("mean_value") * col("n_geos")).over(year_window)
    return (
        study.matrix.with_labels(kmeans.number_by_size(clustered, "geo"))
        .cells("cluster")
        .groupBy("cluster", "time_period")
        .agg(
            count("*").alias("n_geos"),
            count_if("imputed").alias("n_imputed"),
            avg("cell_value").alias("mean_value"),
            stddev_pop("cell_value").alias("std_value"),
        )
        .withColumn(
            "year_mean", snap_to_zero(year_total / F.sum("n_geos").over(year_window))
        )
    )


def export_clusters(study: Study, outputs: Outputs) -> tuple[DataFrame, dict]:
    """Write the wide matrix with the best k-means labels and return it with the cluster metrics."""
    sweep = kmeans.sweep_k(study.scores, N_COMPONENTS)
    labelled = study.matrix.with_labels(sweep.clustered.select("geo", "cluster"))
    outputs.report("cluster_metrics", sweep.summary())
    return outputs.csv(CLUSTERS_CSV, labelled.wide("cluster")), sweep.summary()


def cluster_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each area's history and cluster as a wide CSV, and return it in long format."""
    study = Study.open(spark, data_dir)
    wide_df, _ = export_clusters(study, Outputs(spark, out_dir))
    years = study.matrix.years
    cells = arrays_zip(
        year_array(years).alias("time_period"),
        array(*map(str, years)).cast("array<double>").alias("cell_value"),
    )
    return wide_df.select("geo", inline(cells), "cluster")


def cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clustered areas with ISO alpha-3 codes for mapping, dropping unknown countries."""
    sweep = kmeans.sweep_k(Study.open(spark, data_dir).scores, N_COMPONENTS)
    enriched_df = with_country(
        sweep.clustered, InputTables(spark, data_dir).read("country_codes")
    )
    return enriched_df.dropna(subset="iso_alpha").select("geo", "iso_alpha", "cluster")


def outlier_effect_clustering(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the best clustering with and without outliers, and write both sets of clusters."""

    def cluster_variant(variant: str, study: Study) -> tuple[tuple, DataFrame]:
        sweep = kmeans.sweep_k(study.scores, N_COMPONENTS)
        row_counts = study.panel.rows.count(), get_table_size(study.scores).rows
        variance_share = study.axes.share(study.axes.variances.sum())
        clusters = sweep.clustered.select(
            lit(variant).alias("variant"), "geo", "cluster"
        )
        return (
            variant,
            *row_counts,
            variance_share,
            *sweep.summary().values(),
        ), clusters

    variants = Study.open(spark, data_dir).outlier_variants()
    metric_rows, clusters = zip(
        *run_concurrently(
            spark, *[partial(cluster_variant, *v) for v in variants.items()]
        )
    )
    Outputs(spark, out_dir).table("clusters", union_all(clusters))
    return create_literal_table(
        spark,
        metric_rows,
        "variant string, n_rows long, n_geos long, variance_share double, best_k int, "
        "silhouette double, calinski_harabasz double, davies_bouldin double",
    )


def _pca_scores_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = Study.open(spark, data_dir).scores
    enriched_df = with_country(
        scores, InputTables(spark, data_dir).read("country_codes")
    )
    return enriched_df.dropna(subset="macro_zone").select("geo", "macro_zone", "vector")


def zone_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's exact silhouette score, using geographic zones as clusters."""
    scored = silhouette.with_silhouette(
        _pca_scores_by_zone(spark, data_dir), "macro_zone", N_COMPONENTS
    )
    return scored.select("geo", "macro_zone", "silhouette")


def zone_silhouette_approx(
    spark: SparkSession, data_dir: str, max_error: float = kmeans.SILHOUETTE_ERROR
) -> DataFrame:
    """Estimate each zone's mean silhouette to within ``max_error``, in roughly linear time."""
    points = _pca_scores_by_zone(spark, data_dir)
    zone_means = silhouette.silhouette_by_cluster(
        points, "macro_zone", N_COMPONENTS, max_error
    )
    return zone_means.toDF("macro_zone", "n_geos", "mean_silhouette")


def zone_validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validity indices for the geographic zones as a clustering of cost histories."""
    indices = validity.validity_indices(
        _pca_scores_by_zone(spark, data_dir), "macro_zone", N_COMPONENTS
    )
    return indices.withColumnsRenamed({"n_rows": "n_geos", "n_clusters": "n_zones"})
