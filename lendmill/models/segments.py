"""Customer segmentation by the mix of products they apply for."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from lendmill import schemas
from lendmill.concurrency import map_concurrently
from lendmill.scratch import materialize

SHARE_COLUMNS = tuple(f"{product}_share" for product in schemas.PRODUCTS)


def compute_product_mixes(applications: DataFrame) -> DataFrame:
    """Return each customer's application count for known products and each product's share of that count."""
    product = col("product_type")
    known_product_rows = applications.filter(product.isin(*schemas.PRODUCTS)).select(
        "customer_id", "application_id", product
    )
    shares = (
        avg((product == name).cast("int")).alias(column)
        for name, column in zip(schemas.PRODUCTS, SHARE_COLUMNS)
    )
    return (
        known_product_rows.dropna()
        .distinct()
        .groupBy("customer_id")
        .agg(count("*").alias("applications_count"), *shares)
    )


def segment_customers(
    applications: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each customer's product mix and k-means ``segment``, using the best of ``num_runs`` initializations.

    There are few distinct mixes, so k-means is fitted on those, weighted by customer count.
    """
    customers = materialize(compute_product_mixes(applications), "mixes")
    mix_vector = array_to_vector(array(*SHARE_COLUMNS))
    distinct_mixes = materialize(
        customers.groupBy(*SHARE_COLUMNS).count().orderBy(*SHARE_COLUMNS),
        "distinct-mixes",
    ).withColumn("mix", mix_vector)
    if distinct_mixes.isEmpty():
        return customers.withColumn("segment", lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct mixes than segments.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            solver="row",
            maxIter=100,
            featuresCol="mix",
            weightCol="count",
        )
        return kmeans.setPredictionCol("segment").fit(distinct_mixes)

    models = map_concurrently(applications.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(customers.withColumn("mix", mix_vector)).drop("mix")
