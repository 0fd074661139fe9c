"""Page-level models: expected delay, refetch failure risk, and page clustering.

The two supervised models hold out every page whose id is divisible by five and flag it in their
output, so that each run can be evaluated on pages it was not trained on.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.fetches import OK_STATUS, is_failed
from crawlmill.functions.urls import (
    strip_query_and_fragment,
    file_extension,
    normalize_host,
    parent_dir,
    query_string,
)
from crawlmill.operators.pages import (
    get_latest_fetches,
    get_latest_refetches,
    select_pages,
    with_link_counts,
)
from crawlmill.workspace import checkpoint, save_with_metrics, new_folder

HOLDOUT_MODULUS = 5

# Host and folder cardinality grows with the crawl. Feature hashing caps the number of weights.
N_HASHED_FEATURES = 2**16

# Regularization strength: a feature seen on about this many pages has its weight shrunk by half.
PRIOR_PAGES = 5

# Convergence thresholds: relative loss reduction per step for the regressions, and the largest
# centroid movement, in standard deviations, for k-means.
LOSS_TOLERANCE, CENTRE_TOLERANCE = 1e-6, 1e-3

# A fit that reaches this limit raises an error instead of returning an unconverged model.
MAX_ITERATIONS = 10_000


def page_delay_model(
    urlids: DataFrame, urlinfos: DataFrame, tolerance: float = LOSS_TOLERANCE
) -> DataFrame:
    """Return each page's log delay and a ridge regression prediction from its URL, status and size.

    A delay far above the prediction means the page is slower than similar pages.
    """
    fetches = get_latest_fetches(
        urlinfos, "http_code", "depth", "byte_size", "delay_ms"
    )
    examples = _build_examples(
        select_pages(urlids, "host", "path", "first_dir").join(
            fetches.filter("delay_ms > 0"), "url_id"
        ),
        label=F.log("delay_ms"),
        status=F.col("http_code"),
    )
    examples, training, label_stats = _split_examples(examples)
    if label_stats["varies"]:
        model = LinearRegression(
            solver="l-bfgs", **_ridge_params(label_stats["n"], tolerance)
        ).fit(training)
        _require_convergence(model.summary.totalIterations)
        scored = model.transform(examples)
    else:
        scored = examples.withColumn("prediction", F.lit(label_stats["mean"] or 0.0))
    return scored.select(
        "url_id",
        "held_out",
        F.col("label").alias("log_delay"),
        F.col("prediction").alias("predicted"),
    )


def page_failure_risk(
    urlids: DataFrame,
    urlinfos: DataFrame,
    refetches: DataFrame,
    model_dir: str | None = None,
    tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Predict the probability that each successfully fetched page fails its latest refetch.

    Uses logistic regression on features from the crawl alone; refetches only supply the labels.
    """
    ok_fetches = get_latest_fetches(
        urlinfos, "http_code", "depth", "byte_size", "delay_ms"
    ).filter(F.col("http_code") == OK_STATUS)
    examples = _build_examples(
        select_pages(urlids, "host", "path", "first_dir")
        .join(ok_fetches, "url_id")
        .join(
            get_latest_refetches(refetches, is_failed().alias("failed")),
            "url_id",
            "left",
        ),
        label=F.col("failed").cast("double"),
        log_delay=_log_size("delay_ms"),
    )
    examples, training, label_stats = _split_examples(examples)
    if label_stats["varies"]:
        model = LogisticRegression(**_ridge_params(label_stats["n"], tolerance)).fit(
            training
        )
        _require_convergence(model.summary.totalIterations)
        # Score with the reloaded model. A newly fitted one would send its training summary to the
        # tasks, including the SparkSession, which cannot be serialized once it has observed a query.
        path = model_dir or new_folder(examples.sparkSession, "model")
        model.save(path)
        scored = LogisticRegressionModel.load(path).transform(examples)
        risk = vector_to_array(F.col("probability"))[1]
    else:
        scored = examples
        risk = F.lit(label_stats["mean"] or 0.0)
    return scored.select(
        "url_id",
        "held_out",
        (F.col("label") == 1).alias("failed_later"),
        risk.alias("risk"),
    )


def page_profile_clusters(
    urlinfos: DataFrame,
    links: DataFrame,
    n_clusters: int = 8,
    tolerance: float = CENTRE_TOLERANCE,
) -> DataFrame:
    """Cluster pages with k-means on the standardized logarithms of size, delay and link counts."""
    feature_cols = {
        "log_bytes": "byte_size",
        "log_delay": "delay_ms",
        "log_inlinks": "n_inlinks",
        "log_outlinks": "n_outlinks",
    }
    profiles, stats = save_with_metrics(
        checkpoint,
        with_link_counts(
            get_latest_fetches(urlinfos, "byte_size", "delay_ms"), links
        ).select(
            "url_id",
            *[_log_size(source).alias(name) for name, source in feature_cols.items()],
        ),
        n_points=F.approx_count_distinct(F.xxhash64(*feature_cols)),
        **{
            name: F.when(F.min(name) < F.max(name), F.stddev_pop(name))
            for name in feature_cols
        },
    )
    scaled = {
        f"scaled_{name}": F.col(name) / stats[name]
        for name in feature_cols
        if stats[name]
    }
    if not scaled:
        return profiles.withColumn("cluster_id", F.lit(0))
    assembler = VectorAssembler(inputCols=list(scaled), outputCol="features")
    points = assembler.transform(profiles.withColumns(scaled))
    # Spark's k-means fails if k exceeds the number of distinct points.
    k = max(min(n_clusters, stats["n_points"]), 2)
    model = KMeans(k=k, tol=tolerance, maxIter=MAX_ITERATIONS, seed=1).fit(points)
    _require_convergence(model.summary.numIter)
    return model.transform(points).selectExpr(
        *profiles.columns, "prediction AS cluster_id"
    )


def _require_convergence(n_iterations: int) -> None:
    if n_iterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the fit did not converge in {n_iterations} iterations")


def _log_size(column: str) -> Column:
    """Return ln(1 + x), treating a null or negative x as 0."""
    return F.log1p(F.greatest(column, F.lit(0)))


def _build_examples(
    fetched_pages: DataFrame, label: Column, **extra_features: Column
) -> DataFrame:
    features = {
        "site": normalize_host(),
        "first_dir": F.col("first_dir"),
        "folder": parent_dir(),
        "ending": F.when(strip_query_and_fragment().endswith("/"), "/").otherwise(
            file_extension()
        ),
        "has_query": query_string() != "",
        "crawl_depth": F.col("depth").cast("string"),
        "has_size": F.coalesce(F.col("byte_size") > 0, F.lit(False)),
        "log_bytes": _log_size("byte_size"),
        **extra_features,
    }
    hasher = FeatureHasher(
        numFeatures=N_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    held_out = F.col("url_id") % HOLDOUT_MODULUS == 0
    return hasher.transform(fetched_pages.withColumns(features)).select(
        "url_id", held_out.alias("held_out"), label.alias("label"), "features"
    )


def _split_examples(examples: DataFrame) -> tuple[DataFrame, DataFrame, dict]:
    """Return the checkpointed examples, the training subset, and the training label statistics."""
    label = F.when(~F.col("held_out"), F.col("label"))
    metrics = {
        "n": F.count(label),
        "mean": F.avg(label),
        "varies": F.min(label) < F.max(label),
    }
    examples, label_stats = save_with_metrics(checkpoint, examples, **metrics)
    return examples, examples.filter(label.isNotNull()), label_stats


def _ridge_params(n_examples: int, tolerance: float) -> dict:
    return {
        "regParam": PRIOR_PAGES / n_examples,
        "standardization": False,
        "tol": tolerance,
        "maxIter": MAX_ITERATIONS,
    }
