"""Cluster entities with similar loan books into peer groups."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, sqrt, when

from tieout.functions.values import ratio
from tieout.operators.joins import lookup_join
from tieout.operators.parsing import with_columns_evaluated_once
from tieout.plans.forms import BALANCE, ENTITY_KEY, LENT, LOANS, OVERDUE
from tieout.plans.forms.cells import cell_number
from tieout.session import map_in_parallel
from tieout.sources.scratch import materialize
from tieout.sources.tables import Tables

FEATURES = ["loan_size", "overdue_ratio"]

# A variance below this threshold is floating-point error from summing identical ratios.
_NEGLIGIBLE_VARIANCE = 1e-12


def loan_books(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the mean log loan size and mean overdue ratio, grouped by entity and ``extra_keys``.

    Rows with implausible values are excluded.
    """
    columns = {"loans": LOANS, "lent": LENT, "balance": BALANCE, "overdue": OVERDUE}
    loans, lent, balance, overdue = map(col, columns)
    return (
        with_columns_evaluated_once(
            rows, **{name: cell_number(column) for name, column in columns.items()}
        )
        .filter((loans > 0) & (lent > 0) & (balance > 0) & overdue.between(0, balance))
        .groupBy(*ENTITY_KEY, *extra_keys)
        .agg(
            avg(log(lent) - log(loans)).alias("loan_size"),
            avg(overdue / balance).alias("overdue_ratio"),
        )
    )


def assign_peer_groups(
    books: DataFrame, n_clusters: int = 4, n_init: int = 4
) -> DataFrame:
    """Add ``peer_group`` from the best of ``n_init`` k-means runs on standardized features.

    Groups are numbered in order of loan size.
    """
    books = materialize(books)
    if books.select(*FEATURES).distinct().limit(2).count() < 2:
        return books.withColumn("peer_group", lit(0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(books)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=n_clusters, seed=seed, maxIter=100).fit(scaled)

    best_model = min(
        map_in_parallel(fit_kmeans, range(n_init)),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    peer_group = cluster_ranks[col("prediction")].alias("peer_group")
    return best_model.transform(scaled).select(*books.columns, peer_group)


def compute_peer_deviations(rows: DataFrame, peer_groups: DataFrame) -> DataFrame:
    """Compare each entity's overdue ratio per cut date with its peer group's leave-one-out mean.

    ``score`` is the z-score relative to the other entities in the group. It is null unless there
    are at least two of them and their ratios differ.
    """
    peer_key = ("peer_group", "fecha_corte")
    entity_ratio = col("overdue_ratio")
    monthly = loan_books(rows, "fecha_corte")
    monthly = materialize(
        lookup_join(
            monthly, peer_groups.select(*ENTITY_KEY, "peer_group"), ENTITY_KEY, "inner"
        )
    )
    totals = monthly.groupBy(*peer_key).agg(
        (count("*") - 1).alias("n_peers"),
        F.sum(entity_ratio).alias("total"),
        F.sum(entity_ratio * entity_ratio).alias("squares"),
    )
    n_peers = col("n_peers")
    mean = ratio(col("total") - entity_ratio, n_peers)
    variance = ratio(
        col("squares") - entity_ratio * entity_ratio - n_peers * mean * mean,
        n_peers - 1,
    )
    z_score = when(
        variance > _NEGLIGIBLE_VARIANCE, (entity_ratio - mean) / sqrt(variance)
    )
    return lookup_join(monthly, totals, peer_key).select(
        *ENTITY_KEY,
        "fecha_corte",
        "peer_group",
        entity_ratio,
        n_peers,
        mean.alias("peer_ratio"),
        z_score.alias("score"),
    )


def entity_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entity a peer group, for benchmarking its filings against similar entities."""
    return assign_peer_groups(loan_books(Tables(spark, data_dir)["form_rows"]))


def entity_peer_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each entity's overdue ratio deviates from that of its peers, per cut date."""
    rows = Tables(spark, data_dir)["form_rows"]
    return compute_peer_deviations(rows, assign_peer_groups(loan_books(rows)))
