"""Product recommendations from a latent class model of how users browse each category.

A *history* is the set of products a user has viewed in one category. Each category has a few preference *clusters*
(the ``taste`` column), each a distribution over its products, fitted to all histories by expectation maximization.
A product's score for a user is its category's share of the user's views times its probability under the cluster
that best fits that history. If the product's global popularity is higher, that is used instead.

The model uses all *interactions* (distinct user-product pairs) without pruning. Cost scales with the number of
interactions, never with product pairs or users times products. Each user's top products are still exact, because
they must be near the top of either the ranking for one of the user's clusters or the global ranking.

IDs are long strings that would dominate shuffle size, so users, products and categories are first mapped to integer
surrogate keys. The original IDs are joined back only for the final recommendations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    desc,
    exp,
    expr,
    inline,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillworks.functions.times import moment
from tillworks.operators.frames import grand_total
from tillworks.operators.joins import skew_join
from tillworks.operators.ordering import with_row_number
from tillworks.sources.scratch import ScratchSpace, checkpoint

RECOMMENDATIONS = 10
TASTES = 16
ITERATIONS = 3
# Smoothing prior: each cluster gets this many pseudo-counts, distributed like the views of its whole category.
PRIOR_VIEWINGS = 10

_TRAIL = ["user_no", "category_no"]
_CHART = ["category_no", "taste"]
_VIEWING = ["user_no", "product_no"]
_ALL_PRODUCTS = ("0L AS category_no", "-1 AS taste")
# Rankings are joined in pages of this size. Most histories need only the first page.
_PLACES_PER_PAGE = 16


def recommend_products(
    views: DataFrame,
    sessions: DataFrame,
    products: DataFrame,
    cutoff: datetime,
    n: int = RECOMMENDATIONS,
) -> DataFrame:
    """Return the top ``n`` unseen active products for each user with a view before ``cutoff``."""
    with ScratchSpace(views.sparkSession) as scratch:
        user_views = scratch.keep(
            get_distinct_views(
                views.filter(col("view_timestamp") < moment(cutoff)), sessions
            )
        )
        users = scratch.keep(
            user_views.groupBy("user_id")
            .count()
            .withColumn("user_no", monotonically_increasing_id())
        )
        user_ids = users.select("user_id", "user_no")
        # Product keys are assigned in product ID order, so ties are broken by ID.
        product_ids = products.select("product_id").distinct()
        product_ids = scratch.keep(
            with_row_number(product_ids, "product_no", ["product_id"])
        )
        catalog = scratch.keep(_build_catalog(products, product_ids))
        interactions = scratch.keep(
            skew_join(user_views, product_ids, "product_id").select(
                "user_id", "product_no"
            )
        )
        interactions = scratch.keep(
            skew_join(interactions, user_ids, "user_id").select(*_VIEWING)
        )

        histories, probabilities = fit_preference_clusters(
            interactions, catalog, scratch
        )
        pages = scratch.keep(
            _paginate_rankings(
                _build_rankings(interactions, users, probabilities, catalog)
            )
        )
        user_pages = skew_join(
            scratch.keep(_select_candidate_pages(users, scratch.keep(histories), n)),
            pages,
            [*_CHART, "page"],
        )
        top_products = scratch.keep(_select_top_unseen(user_pages, interactions, n))
        recommendations = skew_join(top_products, product_ids, "product_no").join(
            user_ids, "user_no"
        )
        return checkpoint(
            recommendations.select("user_id", "rec_rank", "product_id", "score")
        )


def get_distinct_views(views: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, product_id)`` pairs, so repeat views (e.g. from crawlers) add no weight."""
    valid_views = views.select("session_id", "product_id", "view_timestamp").dropna(
        subset=["session_id", "product_id"]
    )
    user_views = skew_join(
        valid_views, sessions.select("session_id", "user_id").dropna(), "session_id"
    )
    return user_views.select("user_id", "product_id").distinct()


def fit_preference_clusters(
    interactions: DataFrame, catalog: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Fit each category's preference clusters by expectation maximization.

    Returns the histories with their ``length`` and best cluster (``taste``), and the viewed products with their
    probability under each cluster (``per_taste``).
    """
    categories = catalog.select("product_no", "category_no", "vote").dropna()
    category_views = scratch.keep(skew_join(interactions, categories, "product_no"))

    # Seed each product with an arbitrary cluster, so histories that share products start with similar memberships.
    initial_scores = (
        (col("vote") == cluster).cast("double") for cluster in range(TASTES)
    )
    scored_views = category_views.withColumn("per_taste", array(*initial_scores))
    for _ in range(ITERATIONS):
        memberships = _aggregate_cluster_weights(scored_views, _TRAIL).select(
            *_TRAIL, _softmax("per_taste").alias("per_taste")
        )
        counts = scratch.keep(
            _aggregate_cluster_weights(
                skew_join(category_views, memberships, _TRAIL),
                ["category_no", "product_no"],
            )
        )
        probabilities = scratch.keep(_smooth_counts(counts))
        log_probs = probabilities.select(
            "product_no", transform("per_taste", lambda p: ln(p)).alias("per_taste")
        )
        scored_views = skew_join(category_views, log_probs, "product_no")

    best_cluster = "int(array_position(per_taste, array_max(per_taste)) - 1) AS taste"
    return (
        _aggregate_cluster_weights(scored_views, _TRAIL).selectExpr(
            *_TRAIL, "count AS length", best_cluster
        ),
        probabilities,
    )


def _build_catalog(products: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Map products and categories to surrogate keys and assign each product an initial cluster (``vote``)."""
    product_keys = product_ids.withColumnRenamed("product_id", "numbered_id")
    keyed_products = products.join(product_keys, expr("product_id <=> numbered_id"))
    categories = with_row_number(
        products.select("category_id").dropna().distinct(),
        "category_no",
        ["category_id"],
    )
    initial_cluster = pmod(xxhash64("product_id"), TASTES).alias("vote")
    catalog = keyed_products.select(
        "product_no", "category_id", "is_active", initial_cluster
    )
    return skew_join(catalog, categories, "category_id", "left").drop("category_id")


def _aggregate_cluster_weights(
    df: DataFrame, keys: Sequence[str], count_sql: str = "count(*)"
) -> DataFrame:
    """Count interactions and sum ``per_taste`` by key, in fixed point (1e-6) so the sums are order-independent."""
    sums = ", ".join(
        f"sum(bigint(per_taste[{cluster}] * 1e6)) / 1e6" for cluster in range(TASTES)
    )
    return df.groupBy(*keys).agg(
        expr(count_sql).alias("count"), expr(f"array({sums})").alias("per_taste")
    )


def _softmax(logits_col: str) -> Column:
    def normalize(exps: Column) -> Column:
        return aggregate(
            exps,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(exps, lambda x: x / total),
        )

    exps = transform(
        array(array_max(logits_col)),
        lambda max_logit: transform(logits_col, lambda x: exp(x - max_logit)),
    )
    return transform(exps, normalize)[0]


def _smooth_counts(counts: DataFrame) -> DataFrame:
    totals = _aggregate_cluster_weights(counts, ["category_no"], "sum(count)").toDF(
        "category_no", "total", "total_per_taste"
    )
    prior = PRIOR_VIEWINGS * col("count") / col("total")
    smoothed = zip_with(
        "per_taste",
        "total_per_taste",
        lambda count, total: (count + prior) / (total + PRIOR_VIEWINGS),
    )
    return skew_join(counts, totals, "category_no").select(
        "category_no", "product_no", smoothed.alias("per_taste")
    )


def _build_rankings(
    interactions: DataFrame,
    users: DataFrame,
    probabilities: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Rank active products (``place``) by probability within each cluster, and globally by ``share`` of views."""
    active = catalog.filter("is_active").select("product_no")
    counts = interactions.groupBy("product_no").count()
    share = zeroifnull(col("count") / grand_total(users, "count")).alias("share")
    overall = (
        active.join(counts, "product_no", "left")
        .select("product_no", share)
        .selectExpr("*", *_ALL_PRODUCTS)
    )
    by_cluster = probabilities.join(active, "product_no").select(
        "product_no", "category_no", posexplode("per_taste").alias("taste", "share")
    )
    return with_row_number(
        overall.unionByName(by_cluster), "place", [desc("share"), "product_no"], _CHART
    )


def _page_number_sql(rank_col: str) -> str:
    return f"({rank_col} - 1) div {_PLACES_PER_PAGE}"


def _paginate_rankings(rankings: DataFrame) -> DataFrame:
    entries = collect_list(struct("place", "product_no", "share")).alias("entries")
    return rankings.groupBy(*_CHART, expr(_page_number_sql("place")).alias("page")).agg(
        entries
    )


def _select_candidate_pages(
    users: DataFrame, histories: DataFrame, n: int
) -> DataFrame:
    """Select the pages of each user's rankings, down to a ``depth`` guaranteed to cover ``n`` unseen products."""
    user_clusters = skew_join(histories, users.drop("user_id"), "user_no")
    user_clusters = user_clusters.selectExpr(
        "user_no", "length", "length / count AS weight", *_CHART
    )
    rankings = user_clusters.unionByName(
        users.selectExpr("user_no", "count AS length", "1D AS weight", *_ALL_PRODUCTS)
    )
    pages = f"explode(sequence(0L, {_page_number_sql('depth')})) AS page"
    return rankings.withColumn("depth", col("length") + n).selectExpr(
        "user_no", "weight", "depth", *_CHART, pages
    )


def _select_top_unseen(
    user_pages: DataFrame, interactions: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` products from their candidate pages, excluding those already viewed."""
    entries = user_pages.select("user_no", "weight", "depth", inline("entries")).filter(
        "place <= depth"
    )
    candidates = entries.selectExpr(*_VIEWING, "weight * share AS score")
    # Viewed products get an infinite score, so one aggregation both deduplicates candidates and flags viewed ones.
    viewed_sentinel = lit(float("inf"))
    # Repartition first: few candidates are duplicates, so map-side aggregation would only waste memory.
    scores = candidates.unionByName(
        interactions.withColumn("score", viewed_sentinel)
    ).repartition(*_VIEWING)
    unseen = (
        scores.groupBy(*_VIEWING)
        .agg(F.max("score").alias("score"))
        .filter(col("score") < viewed_sentinel)
    )
    # Spark keeps only the top n rows per user in each task before shuffling for this window.
    rank = row_number().over(
        Window.partitionBy("user_no").orderBy(desc("score"), "product_no")
    )
    return unseen.withColumn("rec_rank", rank).filter(col("rec_rank") <= n)
