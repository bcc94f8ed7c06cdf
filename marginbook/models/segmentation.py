"""Merchant segmentation by transaction behaviour and by cost profile."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    lit,
    log,
    mode,
    when,
)

from marginbook.business import (
    CURRENT_PERIOD,
    NON_ACQUIRING_SERVICES,
    SOURCES,
    TRAILING_YEAR_START,
)
from marginbook.functions.amounts import sum_amounts
from marginbook.functions.literals import string_array_literal
from marginbook.models.features import clip_feature, warn_if_not_converged
from marginbook.operators import ledger
from marginbook.operators.segments import dedupe_dimension, with_party_keys
from marginbook.sources.chart import filter_terms_under
from marginbook.sources.schema import require_measures
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import checkpoint

COST_SHARES = {
    "acquiring_share": "1.2",
    "processing_share": "2.2",
    "services_share": "3.2",
    "operating_share": "4",
    "allocated_share": "5",
}


def segment_classifier(
    spark: SparkSession,
    data_dir: str,
    max_segments: int = 100,
    max_iterations: int = 100,
) -> DataFrame:
    """Predict a segment for every merchant, training on the transaction features of labelled merchants.

    Labelled merchants whose ID is divisible by 5 get the role ``TEST`` and are held out, so accuracy can be computed
    from the output. The model is a multinomial logistic regression. Segments are free text, so training is limited to
    the ``max_segments`` most frequent ones; all merchants are scored.
    """
    tables = Tables(spark, data_dir)
    label_col = col("known_segment")
    labels = (
        dedupe_dimension(tables.segments, "merchant_code")
        .drop("economic_group")
        .toDF("merchant", "known_segment")
    )
    role = (
        when(label_col.isNull(), "UNLABELLED")
        .when(col("merchant") % 5 == 0, "TEST")
        .otherwise("TRAIN")
    )
    features_df = _build_merchant_features(tables.detail)
    merchants = checkpoint(
        features_df.join(labels, "merchant", "left").withColumn("role", role)
    )

    is_training = col("role") == "TRAIN"
    label_counts = (
        merchants.where(is_training)
        .groupBy(label_col)
        .count()
        .orderBy(desc("count"), label_col)
    )
    segments = sorted(row.known_segment for row in label_counts.take(max_segments))
    classes = string_array_literal(segments)
    if len(segments) > 1:
        hasher = FeatureHasher(
            inputCols=features_df.columns[1:], outputCol="features", numFeatures=1024
        )
        hashed = hasher.transform(merchants)
        train_df = hashed.where(is_training).select(
            "features", (array_position(classes, label_col) - 1).alias("label")
        )
        model = LogisticRegression(regParam=0.01, maxIter=max_iterations, tol=1e-4).fit(
            train_df.where("label >= 0")
        )
        warn_if_not_converged(model.summary.totalIterations, max_iterations)
        predictions = model.transform(hashed)
    else:
        predictions = merchants.withColumn("prediction", lit(0))
    predicted_segment = get(classes, col("prediction").cast("int"))
    return predictions.select(
        "merchant", "role", label_col, predicted_segment.alias("predicted_segment")
    )


def cost_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    first_period: int = TRAILING_YEAR_START,
    last_period: int = CURRENT_PERIOD,
    clusters: int = 6,
    max_iterations: int = 100,
) -> DataFrame:
    """Cluster merchants with k-means on the share of their costs under each of the five cost headings."""
    tables = Tables(spark, data_dir, first_period, last_period)
    detail = tables.detail
    costs = (
        ledger.build_postings(
            detail, filter_terms_under(tables.terms, list(COST_SHARES.values()))
        )
        .where(col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(
            *[
                F.abs(ledger.line_total([heading])).alias(share)
                for share, heading in COST_SHARES.items()
            ]
        )
    )
    total_cost = sum_amounts(COST_SHARES).cast("double")
    shares = [
        (col(share).cast("double") / total_cost).alias(share) for share in COST_SHARES
    ]
    shares_df = checkpoint(costs.where(total_cost > 0).select("merchant", *shares))
    if shares_df.isEmpty():
        return shares_df.withColumn("cluster_id", lit(0))

    vectors = shares_df.withColumn("features", array_to_vector(array(*COST_SHARES)))
    model = KMeans(
        k=clusters,
        seed=1,
        maxIter=max_iterations,
        tol=0.002,
        predictionCol="cluster_id",
    ).fit(vectors)
    warn_if_not_converged(model.summary.numIter, max_iterations)
    return model.transform(vectors).drop("features")


def _build_merchant_features(detail: DataFrame) -> DataFrame:
    """Build non-null features per merchant: size, ticket size, commission rate, foreign share, business mix and MCC."""
    require_measures(detail.schema, ["volume_foreign", "screenings_pre"])
    has_transactions = (col("volume") > 0) & (col("txns") > 0)
    volume = col("volume").cast("double")

    def clipped_mean(value: Column, limit: float) -> Column:
        return coalesce(
            avg(when(has_transactions, clip_feature(value, limit))), lit(0.0)
        )

    def share_of_rows(condition: Column) -> Column:
        return count_if(condition) / count("*")

    size = clipped_mean(log(volume / 1000), 10)
    category = mode("mcc", deterministic=True)
    features = {
        "size": size,
        "size_squared": size * size,
        "ticket": clipped_mean(log(volume / col("txns") / 50), 10),
        "rate": clipped_mean(col("gross_commission") / volume - 0.03, 0.05),
        "foreign": clipped_mean(col("volume_foreign") / volume, 1),
        "trading": share_of_rows(has_transactions),
        "screened": share_of_rows(col("screenings_pre") > 0),
        **{
            f"source_{source}": share_of_rows(col("source") == source)
            for source in SOURCES
        },
        **{
            f"service_{service}": share_of_rows(col("service") == service)
            for service in NON_ACQUIRING_SERVICES
        },
        "category": coalesce(category.cast("string"), lit("none")),
        "category_range": coalesce(floor(category / 1000).cast("string"), lit("none")),
    }
    by_merchant = (
        with_party_keys(detail).where(col("merchant").isNotNull()).groupBy("merchant")
    )
    return by_merchant.agg(*[feature.alias(name) for name, feature in features.items()])
