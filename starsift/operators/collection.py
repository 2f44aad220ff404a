"""Convert items from an app store's paginated feed into raw reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    inline,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    struct,
    substring,
    when,
)

from starsift.defaults import DEFAULT_SOURCE, QUOTA_PER_APP
from starsift.functions.arrays import nested_literal
from starsift.functions.text import or_empty, strip
from starsift.operators.ranking import first_per_key, top_k
from starsift.operators.scaling import collect_settings, lookup_join
from starsift.sources.scratch import stage

# Each run reads an app's feed once per sort order, in this sequence.
PASSES = ("NEWEST", "MOST_RELEVANT")
RAW_COLUMNS = ("review", "rating", "date", "bank", "app_name", "source", "review_id")


def item_id() -> Column:
    """Return the first non-empty value of ``store_id`` and ``review_id``, or null."""
    return coalesce(nullif("store_id", lit("")), nullif("review_id", lit("")))


def with_review_fields(feed: DataFrame) -> DataFrame:
    """Add the raw review columns that do not depend on app metadata."""
    fallback_date = nullif(substring("posted_text", 1, 10), lit(""))
    return feed.withColumns(
        {
            "review": strip(or_empty("content")),
            "rating": col("score"),
            "date": coalesce(
                col("posted_at").cast("date").cast("string"), fallback_date
            ),
            "source": lit(DEFAULT_SOURCE),
            "review_id": item_id(),
        }
    )


def dedup_key() -> Column:
    """Return a deduplication key based on ``review_id``. Items without an id get a unique key."""
    return coalesce(concat("review_id", lit("#")), col("item_no").cast("string"))


def deduplicate_items(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first item per ``dedup_key`` in each group, adding the key as a ``key`` column."""
    return first_per_key(
        df.withColumn("key", dedup_key()), ["key", *group_by], order_by
    )


def first_app_per_package(apps: DataFrame) -> DataFrame:
    """Return the first configured bank and app name for each package."""
    first_app = min_by(struct("bank", "app_name"), "bank_id").alias("app")
    return apps.groupBy("package_id").agg(first_app).select("package_id", "app.*")


def normalize_feed(feed: DataFrame, apps: DataFrame) -> DataFrame:
    """Convert all feed items to the raw schema. Bank and app name are null for unknown packages."""
    items = with_review_fields(feed)
    return lookup_join(
        items, first_app_per_package(apps), ["package_id"], "left"
    ).select("item_no", *RAW_COLUMNS, "package_id")


def _filter_collectable(feed: DataFrame, apps: DataFrame) -> DataFrame:
    pass_items = feed.filter(col("sort_order").isin(*PASSES))
    return lookup_join(pass_items, apps.select("package_id"), ["package_id"], "semi")


def collected_counts(
    feed: DataFrame, apps: DataFrame, quota: int = QUOTA_PER_APP
) -> DataFrame:
    """Count the rows ``collect_quota`` returns per ``run_id`` and ``bank_id``, using only ids."""
    items = _filter_collectable(feed, apps).withColumn("review_id", item_id())
    collected = least(count_distinct(dedup_key()), lit(quota)).alias("collected")
    counts = items.groupBy("run_id", "package_id").agg(collected)
    return lookup_join(counts, apps, ["package_id"]).select(
        "run_id", "bank_id", "collected"
    )


def collect_quota(
    feed: DataFrame, apps: DataFrame, quota: int = QUOTA_PER_APP
) -> DataFrame:
    """Select up to ``quota`` reviews per run and configured app, numbered by ``collect_no``.

    Items are ranked in fetch order (pass, page, then position), so the second pass only fills the
    quota remaining after the first. Duplicate ids within a run are skipped.
    """
    keys = ["run_id", "package_id"]
    order_by = ["pass_no", "page_no", "slot_no", "item_no"]
    items = with_review_fields(_filter_collectable(feed, apps)).withColumn(
        "pass_no", array_position(lit(list(PASSES)), col("sort_order"))
    )
    items = items.select(
        *keys, *order_by, "review", "rating", "date", "source", "review_id"
    )
    ranked = top_k(
        deduplicate_items(items, keys, order_by),
        keys,
        order_by,
        quota,
        rank="collect_no",
    )
    return lookup_join(ranked, apps, ["package_id"]).select(
        "run_id", "bank_id", "collect_no", "item_no", *RAW_COLUMNS
    )


def audit_collection(
    feed: DataFrame, apps: DataFrame, quota: int = QUOTA_PER_APP
) -> DataFrame:
    """Report fetched, duplicate and collected counts and the quota shortfall per run and app."""
    is_known_pass = col("sort_order").isin(*PASSES)
    per_id = feed.groupBy("run_id", "package_id", item_id().alias("id")).agg(
        count_if(is_known_pass).alias("items"),
        count_if(col("sort_order") == PASSES[0]).alias("first_pass_items"),
    )

    def count_unique(column: str) -> Column:
        return F.sum(when(isnull("id"), col(column)).otherwise(least(column, lit(1))))

    per_package = stage(
        per_id.groupBy("run_id", "package_id").agg(
            F.sum("items").alias("fetched"),
            F.sum(when(isnull("id"), col("items"))).alias("without_id"),
            count_unique("items").alias("usable"),
            count_unique("first_pass_items").alias("usable_in_first_pass"),
        )
    )

    # Include every configured app in every run, even if no items were fetched for it.
    app_configs = [
        app.asDict() for app in collect_settings(apps["bank", "package_id"], "apps")
    ]
    expected = (
        per_package.select("run_id")
        .distinct()
        .select(
            "run_id",
            inline(
                nested_literal(
                    app_configs, "array<struct<bank:string,package_id:string>>"
                )
            ),
        )
    )
    collected = least("usable", lit(quota))
    return (
        expected.join(per_package, ["run_id", "package_id"], "left")
        .fillna(0)
        .select(
            "run_id",
            "bank",
            "fetched",
            "without_id",
            (col("fetched") - col("usable")).alias("repeats"),
            collected.alias("collected"),
            (collected - least("usable_in_first_pass", lit(quota))).alias(
                "from_second_pass"
            ),
            (quota - collected).alias("shortfall"),
        )
    )
