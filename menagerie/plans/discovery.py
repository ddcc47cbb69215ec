"""Discovery of listed creatures and linked documents that are not yet in any ledger."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    every,
    inline,
    lit,
    struct,
    transform,
    when,
)

from menagerie.functions.json_values import elements
from menagerie.functions.links import extract_link_id
from menagerie.operators.frames import union_tagged, with_document
from menagerie.operators.versions import latest_per_key
from menagerie.plans.responses import is_valid, validate_responses, valid_responses
from menagerie.plans.staging import current_documents, filter_non_null_ids
from menagerie.shapes import ENTITIES
from menagerie.sources.crawl_log import CrawlLog, with_link_id

# The entities that a creature links to.
DEPENDENCIES = ("types", "abilities")
# Each link array is named after its target entity; this maps it to its elements' link field.
LINK_FIELDS = {"creatures": "creature", "types": "type", "abilities": "ability"}


@cache
def links(*targets: str) -> Column:
    """Extract the links (entity, id, url) from a ``document`` to the target entities.

    Links whose url has no id are dropped; duplicates are kept.
    """

    def extract_links(target: str) -> Column:
        field = LINK_FIELDS[target]
        return transform(
            elements(col("document"), target, f"{field} struct<url string>")[field][
                "url"
            ],
            lambda url: struct(
                lit(target).alias("entity"),
                extract_link_id(url).alias("id"),
                url.alias("url"),
            ),
        )

    return F.filter(
        concat(*map(extract_links, targets)), lambda link: link["id"].isNotNull()
    )


def dependency_links() -> Column:
    """Extract the links from a creature's ``document`` to its types and abilities."""
    return links(*DEPENDENCIES)


def known_ids(ledger: DataFrame) -> DataFrame:
    """Return a ledger's distinct ids, so that an id with many versions cannot skew a join."""
    return filter_non_null_ids(ledger).select("id").distinct()


def known_documents(
    ledgers: Mapping[str, DataFrame], entities: Sequence[str] = DEPENDENCIES
) -> DataFrame:
    """Return every (entity, id) in the ledgers of ``entities``, by default types and abilities."""
    return union_tagged(
        {entity: known_ids(ledgers[entity]) for entity in entities}, "entity"
    )


def new_creatures(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the listed creatures (id, url, listings, first_listed_at) missing from the ledger."""
    listed = (
        with_link_id(listing)
        .groupBy("id")
        .agg(
            F.min("url").alias("url"),
            count("*").alias("listings"),
            F.min("listed_at").alias("first_listed_at"),
        )
    )
    return listed.join(known_ids(ledger), "id", "left_anti")


def candidate_responses(crawl: CrawlLog, ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Validate the responses for new listed creatures and for all new types and abilities.

    Valid creatures include their ``links``. Validating types and abilities before knowing
    whether they are required avoids a second pass over the request log.
    """
    keys = ["entity", "id"]
    is_creature = col("entity") == "creatures"
    listed = with_link_id(crawl.listing).selectExpr(
        "'creatures' AS entity", "id", "true AS is_new"
    )
    known = known_documents(ledgers, ENTITIES).withColumn("is_new", lit(False))
    key_status = (
        listed.unionByName(known).groupBy(keys).agg(every("is_new").alias("is_new"))
    )

    def filter_new_keys(df: DataFrame) -> DataFrame:
        # Force a sort-merge join: ids compress so well that Spark would broadcast millions of them.
        joined = df.join(key_status.hint("merge"), keys, "left")
        return joined.filter(coalesce("is_new", ~is_creature)).drop("is_new")

    responses = crawl.first_answers(ENTITIES, filter_new_keys)
    validated = validate_responses(responses).withColumn(
        "creature", when(is_creature & is_valid(), col("body"))
    )
    return with_document(validated, "creature").select(
        *keys,
        *("url", "response_id", "fetched_at", "body", "verdict", "violations"),
        dependency_links().alias("links"),
    )


def required_responses(candidates: DataFrame) -> DataFrame:
    """Filter ``candidate_responses`` to creatures and the dependencies of the valid ones."""
    is_creature = col("entity") == "creatures"
    references = candidates.select(inline("links")).select("entity", "id")
    # A hash join streams the response bodies, whereas a sort-merge join would sort them.
    linked_keys = references.distinct().hint("shuffle_hash")
    dependencies = candidates.filter(~is_creature).join(
        linked_keys, ["entity", "id"], "left_semi"
    )
    return candidates.filter(is_creature).unionByName(dependencies).drop("links")


def unknown_dependencies(
    references: DataFrame, known: DataFrame, *aggs: Column
) -> DataFrame:
    """Return each referenced (entity, id) not in ``known``, with its smallest url and ``aggs``.

    References are aggregated before the join, because they are skewed toward a few types.
    """
    referenced = references.groupBy("entity", "id").agg(
        F.min("url").alias("url"), *aggs
    )
    return referenced.join(known, ["entity", "id"], "left_anti")


def dependency_frontier(
    responses: DataFrame, ledgers: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the unknown types and abilities that valid documents of new creatures link to."""
    references = (
        with_document(valid_responses(with_link_id(responses), "creatures"), "body")
        .select(col("id").alias("creature_id"), inline(dependency_links()))
        .distinct()
        .join(
            known_ids(ledgers["creatures"]).toDF("creature_id"),
            "creature_id",
            "left_anti",
        )
    )
    creature_count = count_distinct("creature_id").alias("creature_count")
    return unknown_dependencies(references, known_documents(ledgers), creature_count)


def dependency_gaps(
    responses: DataFrame, ledgers: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the types and abilities that current creatures link to but that were never loaded.

    ``response_id``, ``fetched_at`` and ``body`` come from the latest valid response that
    could backfill the gap, or are null if there is none.
    """
    references = current_documents(filter_non_null_ids(ledgers["creatures"])).select(
        col("id").alias("creature_id"), "loaded_at", inline(dependency_links())
    )
    known = known_documents(ledgers)
    gaps = unknown_dependencies(
        references,
        known,
        count_distinct("creature_id").alias("creature_count"),
        F.min("loaded_at").alias("waiting_since"),
    )
    candidates = valid_responses(with_link_id(responses), *DEPENDENCIES).select(
        "entity", "id", "fetched_at", "response_id", "body"
    )
    latest_responses = latest_per_key(
        candidates, ["entity", "id"], ["fetched_at", "response_id"]
    )
    return gaps.join(latest_responses, ["entity", "id"], "left")


def listing_outcomes(crawl: CrawlLog, ledger: DataFrame) -> DataFrame:
    """Return the crawl outcome and request count of each listed creature missing from the ledger.

    The outcome is ``not_requested``, ``not_answered``, or the response's validation verdict.
    """
    missing = new_creatures(crawl.listing, ledger).select("id", "first_listed_at")
    requests = with_link_id(crawl.responses.filter(col("entity") == "creatures"))
    request_counts = requests.groupBy("id").agg(count("*").alias("requests"))
    verdicts = validate_responses(crawl.first_answers(["creatures"])).select(
        "id", "verdict"
    )
    default_outcome = when(col("requests").isNull(), "not_requested").otherwise(
        "not_answered"
    )
    return (
        missing.join(request_counts, "id", "left")
        .join(verdicts, "id", "left")
        .select(
            "id",
            "first_listed_at",
            coalesce("requests", lit(0)).alias("requests"),
            coalesce("verdict", default_outcome).alias("outcome"),
        )
    )
