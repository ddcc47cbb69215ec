"""Near-duplicate detection using an exact, grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles ordered by ascending frequency, two similar sets must share a shingle among the first
few of each, their *prefixes*. Documents with the same prefix and size form a group. Group pairs are
filtered first, and only those that pass are expanded into document pairs and verified on the texts.

A cluster of n near duplicates has n * n edges, but only n are needed to connect it. Each group is
therefore compared with one pivot first, and the join then skips pairs that are already connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from menagerie.llm.corpus import deduplicate_by_groups, select_texts
from menagerie.llm.shingles import hash_shingles, shingle_overlap
from menagerie.operators.graph import connected_components
from menagerie.operators.sieve import selective_join, split_by_bloom_filter
from menagerie.operators.skew import join_salted, join_weighted
from menagerie.sources.scratch import WorkingTables, materialize

# The candidate prefilter extends a prefix by one shingle per this many shingles in the set.
_SCREEN_STEP = 10
# Indices of the 64-bit words in a bitmap signature. Each shingle flips one bit.
_WORDS = range(8)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, and the minimum Jaccard similarity ``percent`` for a match."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"needs a positive width and a percentage from 1 to 100: {self}"
            )

    def least_common(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any set that it matches."""
        return ceil(size * self.percent / 100)

    def allows(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two sets with this overlap and sum of sizes meet the threshold."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def screen_length(self, size: int) -> int:
        """Return the extended prefix length used by the candidate prefilter."""
        return size * (100 - self.percent) // 100 + 1 + size // _SCREEN_STEP


def find_similar_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning one row (doc_id, n_shingles, component_id) per document.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts without words,
    including null and empty ones, match nothing. Long texts are not truncated, the threshold is
    inclusive, and duplicate input rows produce duplicate output rows. Rows with a null ``doc_id``
    and all other columns are dropped. Empty input produces empty output.
    """
    docs = select_texts(docs)
    with WorkingTables(docs.sparkSession) as tables:
        shingle_sets, candidates = _find_candidates(tables, docs, config)
        texts = tables.store(
            selective_join(docs, candidates, ["doc_id"]).dropDuplicates(["doc_id"])
        )
        members = tables.store(_build_prefixes(tables, texts, config))

        edges = _verify_pairs(tables, _pivot_pairs(tables, members), texts, config)
        components = connected_components(edges).toDF("doc_id", "known")
        labelled = members.join(components.hint("merge"), "doc_id", "left")
        labelled = tables.store(
            labelled.withColumn("known", coalesce("known", "doc_id"))
        )
        cross_edges = _verify_pairs(
            tables, _cross_component_pairs(tables, labelled, config), texts, config
        )
        merged = connected_components(
            cross_edges.select("src_known", "dst_known").toDF("src", "dst")
        )

        labels = join_salted(
            labelled.select("doc_id", "known"),
            merged.toDF("known", "merged"),
            "known",
            "left",
        ).select(
            col("doc_id").alias("original"),
            coalesce("merged", "known").alias("component"),
        )
        return tables.keep(
            join_salted(shingle_sets, labels.hint("merge"), "original", "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("component", "original").alias("component_id"),
            )
        )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs (src, dst) of distinct shingle sets and a (doc_id, set_id) mapping.

    A set is identified by its smallest ``doc_id``, and each pair appears once, with ``src < dst``.
    Documents with the same set match each other; a text without words gets its own set. Input is
    handled as in ``find_similar_components``, but n distinct near duplicates cost n * n comparisons.
    """
    docs = select_texts(docs)
    with WorkingTables(docs.sparkSession) as tables:
        shingle_sets, candidates = _find_candidates(tables, docs, config)
        texts = tables.store(
            selective_join(docs, candidates, ["doc_id"]).dropDuplicates(["doc_id"])
        )
        members = tables.store(_build_prefixes(tables, texts, config))
        edges = _verify_pairs(
            tables, _all_pairs(tables, members, config), texts, config
        )
        membership = shingle_sets.select("doc_id", col("original").alias("set_id"))
        return tables.keep(edges.select("src", "dst")), tables.keep(membership)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns."""
    by_doc_id = find_similar_components(docs, config).groupBy("doc_id")
    groups = by_doc_id.agg(
        F.min("component_id").alias("keep_id"), count("*").alias("rows")
    )
    return deduplicate_by_groups(
        docs, materialize(groups.filter("doc_id != keep_id OR rows > 1"))
    )


def _find_candidates(
    tables: WorkingTables, docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, size, original) per document, and the canonical IDs that may have a match.

    ``original`` is the canonical ID: the smallest ``doc_id`` with the same shingle set. If prefixes
    in any fixed order (here, hash order) are extended by k shingles, matching sets share k + 1 of
    them. Most documents share fewer with all other documents combined and never enter the join.
    """
    shingled = hash_shingles(col("text"), config.width, config.screen_length)
    prefixes = tables.store(
        docs.select("doc_id", shingled.alias("set")).select("doc_id", "set.*")
    )
    duplicate_sets = tables.store(
        prefixes.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    non_empty = prefixes.select("doc_id", "size", "digest").filter("size > 0")
    shingle_sets = tables.store(
        join_weighted(non_empty, duplicate_sets, ["digest"], "rows", "left")
        .select("doc_id", "size", coalesce("original", "doc_id").alias("original"))
        .union(prefixes.filter("size = 0").select("doc_id", "size", "doc_id"))
    )

    duplicate_ids = shingle_sets.filter("doc_id != original").select("doc_id")
    possible_duplicates, canonical = split_by_bloom_filter(
        prefixes, duplicate_ids, ["doc_id"]
    )
    canonical = canonical.unionByName(
        possible_duplicates.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
    )
    unshared_counts = (
        canonical.select("doc_id", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .filter("doc_id = last")
        .groupBy("doc_id")
        .count()
    )
    lengths = canonical.select(
        "doc_id", "size", F.size("tokens").alias("length")
    ).distinct()
    shared_count = col("length") - coalesce("count", lit(0))
    extension = floor(config.least_common(col("size")) / _SCREEN_STEP)
    candidates = lengths.join(unshared_counts.hint("merge"), "doc_id", "left").filter(
        shared_count > extension
    )
    candidates = tables.store(candidates.select("doc_id").distinct())
    tables.drop(prefixes)
    return shingle_sets, candidates


def _build_prefixes(
    tables: WorkingTables, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each document's ``size``, ``shared`` count, ``prefix``, ``group`` and signature.

    Shingles unique to one document sort first. They count towards the prefix length, but are
    omitted from both the prefix and the signature.
    """
    shingled = texts.select("doc_id", hash_shingles(col("text"), config.width))
    shingle_sets = tables.store(
        shingled.toDF("doc_id", "set").select("doc_id", "set.size", "set.tokens")
    )
    postings = shingle_sets.select("doc_id", "size", explode("tokens").alias("token"))
    frequencies = tables.store(postings.groupBy("token").count().filter("count > 1"))

    token = col("token")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(token, lit(64)).cast("int")
    )
    word_index = pmod(shiftright(token, 6), lit(len(_WORDS)))
    signature = [
        bit_xor(when(word_index == i, bit).otherwise(0)).alias(f"bits{i}")
        for i in _WORDS
    ]
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    prefix_length = col("shared") - config.least_common(col("size")) + 1
    return (
        join_weighted(postings, frequencies, ["token"], "count")
        .groupBy("doc_id", "size")
        .agg(count("*").alias("shared"), sorted_tokens.alias("prefix"), *signature)
        .filter(prefix_length > 0)
        .withColumn("prefix", F.slice("prefix", 1, prefix_length.cast("int")))
        .withColumn("group", xxhash64("size", "prefix"))
    )


def _pivot_pairs(tables: WorkingTables, members: DataFrame) -> DataFrame:
    """Pair each document with its group's pivot.

    The pivot has the highest fraction of shared shingles among the documents whose prefix overlaps
    the group's prefix.
    """
    pivot_rank = struct((col("size") / col("shared")).alias("rank"), "doc_id")
    groups = members.groupBy("group", "prefix").agg(
        F.min(pivot_rank).alias("leader"), count("*").alias("members")
    )
    postings = groups.select(
        "group", "leader", "members", explode("prefix").alias("token")
    )
    token_pivots = tables.store(
        postings.groupBy("token").agg(
            F.min("leader").alias("pivot"), count("*").alias("groups")
        )
    )
    group_pivots = tables.store(
        join_weighted(postings.drop("leader"), token_pivots, ["token"], "groups")
        .groupBy("group")
        .agg(F.min("pivot")["doc_id"].alias("dst"), F.max("members").alias("members"))
    )
    sources = members.select("group", col("doc_id").alias("src"))
    return join_weighted(sources, group_pivots, ["group"], "members").select(
        "src", "dst"
    )


def _all_pairs(
    tables: WorkingTables, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return distinct document pairs within each group and across groups that pass the filters."""
    inter_group = _cross_component_pairs(
        tables, members.withColumn("known", col("group")), config
    )
    sides = (
        members.select("group", col("doc_id").alias(side)) for side in ("src", "dst")
    )
    pair_counts = members.groupBy("group").agg(F.pow(count("*"), 2).alias("work"))
    intra_group = join_weighted(*sides, ["group"], "work", weights=pair_counts).filter(
        "src < dst"
    )
    ordered_pairs = inter_group.select(least("src", "dst"), greatest("src", "dst"))
    return intra_group.select("src", "dst").union(ordered_pairs).distinct()


def _cross_component_pairs(
    tables: WorkingTables, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return document pairs from different ``known`` components whose groups pass the filters."""
    groups = tables.store(
        members.groupBy("group", "known", "size", "shared", "prefix").agg(
            count("*").alias("members"),
            *(bit_and(f"bits{i}").alias(f"all{i}") for i in _WORDS),
            *(bit_or(f"bits{i}").alias(f"any{i}") for i in _WORDS),
        )
    )
    pairs = _candidate_group_pairs(tables, groups, config)
    for side in ("src", "dst"):
        join_keys = [f"{side}_group", f"{side}_known"]
        group_docs = members.select("group", "known", "doc_id").toDF(*join_keys, side)
        group_sizes = (
            groups.groupBy("group", "known")
            .agg(F.sum("members"))
            .toDF(*join_keys, "members")
        )
        pairs = join_weighted(
            group_docs, pairs, join_keys, "members", weights=group_sizes
        )
    return pairs


def _candidate_group_pairs(
    tables: WorkingTables, groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return group pairs that share a prefix shingle and pass the positional and bitmap filters.

    ``rest`` is an upper bound on the overlap of two groups, given their first shared shingle. For
    each shingle, the component with the most groups is excluded from the probe side, so it is never
    joined with itself.
    """
    postings = groups.select("*", posexplode("prefix").alias("place", "token"))
    postings = postings.withColumn("rest", col("shared") - col("place"))
    postings = postings.drop("prefix", "place", "members")
    token_stats = tables.store(
        postings.groupBy("token", "known")
        .agg(count("*").alias("groups"), F.min("size").alias("least_size"))
        .groupBy("token")
        .agg(
            F.max(struct("groups", "known"))["known"].alias("dominant"),
            F.min("least_size").alias("least_size"),
            F.sum("groups").alias("groups"),
            (
                F.sum("groups").cast("double") * (F.sum("groups") - F.max("groups"))
            ).alias("work"),
        )
        .filter("work > 0")
    )
    postings = tables.store(
        join_weighted(
            split_by_bloom_filter(postings, token_stats, ["token"])[0],
            token_stats,
            ["token"],
            "groups",
        )
    )
    may_match = config.allows(col("rest"), col("size") + col("least_size"))
    probes = postings.filter((col("known") != col("dominant")) & may_match)
    probes = probes.toDF(
        *(name if name == "token" else f"probe_{name}" for name in probes.columns)
    )

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(name), col(f"probe_{name}")

    def count_differing_bits(word: int) -> Column:
        (all_bits, probe_all), (any_bits, probe_any) = get_column_pair(
            f"all{word}"
        ), get_column_pair(f"any{word}")
        left_only = all_bits.bitwiseAND(bitwise_not(probe_any))
        return bit_count(
            left_only.bitwiseOR(probe_all.bitwiseAND(bitwise_not(any_bits)))
        )

    component, probe_component = get_column_pair("known")
    total_size = sum(get_column_pair("size"))
    filters = [
        (component == col("dominant")) | (component < probe_component),
        config.allows(least(*get_column_pair("rest")), total_size),
        config.allows(
            (sum(get_column_pair("shared")) - sum(map(count_differing_bits, _WORDS)))
            / 2,
            total_size,
        ),
    ]
    return (
        join_weighted(postings, probes, ["token"], "work", weights=token_stats)
        .filter(reduce(lambda left, right: left & right, filters))
        .select("group", "known", "probe_group", "probe_known")
        .toDF("src_group", "src_known", "dst_group", "dst_known")
        .distinct()
    )


def _verify_pairs(
    tables: WorkingTables, pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (src, dst) pairs whose texts meet the Jaccard threshold, excluding self-pairs."""
    joined = pairs = tables.store(pairs.filter("src != dst"))
    for side in ("src", "dst"):
        side_texts = texts.toDF(side, f"{side}_text")
        pair_counts = pairs.groupBy(side).count()
        joined = join_weighted(joined, side_texts, [side], "count", weights=pair_counts)
    sizes = shingle_overlap(col("src_text"), col("dst_text"), config.width)
    is_match = 100 * sizes["common"] >= config.percent * sizes["united"]
    return tables.store(joined.select(*pairs.columns, is_match.alias("links"))).filter(
        "links"
    )
