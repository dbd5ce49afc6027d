"""Group documents with similar word shingles using an exact Jaccard self-join.

1. Documents with identical shingle sets are deduplicated, so copies add no downstream work.
2. A set with enough unshared segments can allocate all its units at no cost. It cannot match any
   other set and is pruned. In most corpora this removes most sets.
3. The remaining sets are indexed by their segments' subsets and one-deletion neighbourhoods. Each
   allocates its units to the shortest posting lists, which avoids probing boilerplate.
4. Sets are packed into bounded blocks that co-locate likely matches. A set is sent once to each
   block its probes hit, regardless of the number of candidates there, and is verified exactly.
   Only large clusters of close variants skip this, as `tasklane.llm.cliques` proves their links.
5. Tasks return link counts and a spanning forest instead of pairs, and the forests are merged.

See `tasklane.llm.segments` for why there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    max_by,
    nvl,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tasklane.llm import segment_tasks as tasks
from tasklane.llm.cliques import find_cliques
from tasklane.llm.components import connected_components
from tasklane.llm.frames import (
    filter_by_ids,
    select_texts_with_id,
    compute_shard_count,
    checkpoint_and_free_shuffles,
)
from tasklane.llm.segments import SegmentScheme

# Approximate maximum number of sets per block. Blocks of large sets hold fewer.
BLOCK_SETS = 512
BLOCK_SHINGLES = 2**18
SHINGLES_PER_SHARD = 2**21
_SHORT_POSTING_LIST_SIZE = 8


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of `percent` or more.

    Texts are split on ASCII whitespace, with A to Z lowercased. A shingle set holds the distinct
    n-grams of `shingle_words` words; a shorter text forms a single shingle. Shingles are compared
    by their 64-bit hashes.

    For each row of `docs`, returns `doc_id`, `n_shingles`, `component_id` (the lowest id in its
    connected component, including its own) and `n_links` (the number of other rows it links to
    directly). A null, empty or blank text has an empty set and no links. Long texts are not
    truncated. Duplicate rows link to each other. Rows without a `doc_id` are dropped, and other
    columns are ignored.
    """
    scheme = SegmentScheme(shingle_words, percent)
    texts = select_texts_with_id(docs)
    doc_summaries = checkpoint_and_free_shuffles(
        _map_in_arrow(texts, tasks.SUMMARY_SCHEMA, tasks.summarise, scheme)
    )
    distinct_sets = checkpoint_and_free_shuffles(
        doc_summaries.where(col("n_shingles") > 0)
        .groupBy("set_key", "n_shingles", "placements")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    candidates = checkpoint_and_free_shuffles(
        _find_candidate_sets(distinct_sets, texts, scheme)
    )
    sets = checkpoint_and_free_shuffles(
        _map_in_arrow(
            filter_by_ids(texts, candidates),
            tasks.SHINGLES_SCHEMA,
            tasks.shingle,
            scheme,
        )
        .dropDuplicates(["set_key"])
        .join(candidates.hint("merge"), "set_key")
    )
    links = checkpoint_and_free_shuffles(
        _find_links(
            sets, checkpoint_and_free_shuffles(_build_probe_plans(sets, scheme)), scheme
        )
    )
    return _build_document_results(doc_summaries, distinct_sets, links)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest id in each `jaccard_join` component, with all its columns.

    Texts with no words and rows without a `doc_id` are not grouped and are retained. At most one
    row is kept per `doc_id`: the one whose text sorts last, with other columns breaking ties.
    """
    duplicate_ids = checkpoint_and_free_shuffles(
        jaccard_join(docs, shingle_words, percent)
        .groupBy("doc_id")
        .agg(count("*").alias("n_rows"), F.max("component_id").alias("component_id"))
        .where((col("n_rows") > 1) | (col("component_id") != col("doc_id")))
    )
    unique_docs = filter_by_ids(docs, duplicate_ids, keep=False)
    repeated_root_ids = duplicate_ids.where(col("component_id") == col("doc_id"))
    if repeated_root_ids.count() == 0:
        return unique_docs
    conflicting_rows = filter_by_ids(docs, repeated_root_ids).select(
        "doc_id", struct("*").alias("row")
    )
    canonical_row = max_by("row", struct("row.text", to_json("row")))
    return unique_docs.union(
        conflicting_rows.groupBy("doc_id")
        .agg(canonical_row.alias("row"))
        .select("row.*")
    )


def _map_in_arrow(
    df: DataFrame, schema: pa.Schema, func: Callable, *args: object
) -> DataFrame:
    return df.mapInArrow(partial(func, *args), from_arrow_schema(schema))


def _apply_in_arrow(
    key: str, df: DataFrame, schema: pa.Schema, func: Callable, *args: object
) -> DataFrame:
    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(*args, group)

    return df.groupBy(key).applyInArrow(apply_to_group, from_arrow_schema(schema))


def _find_candidate_sets(
    distinct_sets: DataFrame, texts: DataFrame, scheme: SegmentScheme
) -> DataFrame:
    """Return the sets that have fewer unshared segments than units in at least one band."""
    n_shards = compute_shard_count(
        distinct_sets, col("n_shingles") * col("copies"), SHINGLES_PER_SHARD
    )
    signatures = _map_in_arrow(
        texts, tasks.SIGNATURES_SCHEMA, tasks.sign, scheme, n_shards
    )
    partial_counts = _apply_in_arrow(
        "shard", signatures, tasks.COUNTS_SCHEMA, tasks.tally, n_shards
    )
    private_counts = _apply_in_arrow(
        "shard", partial_counts, tasks.PRIVATE_COUNTS_SCHEMA, tasks.add_tallies
    )
    candidates = (
        distinct_sets.select("*", inline("placements"))
        .join(private_counts.hint("merge"), "placement", "left")
        .where(coalesce("n_private", lit(0)) < col("units"))
    )
    return candidates.select(*distinct_sets.columns).distinct()


def _build_probe_plans(sets: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Return the `leader`, `probes` and index `entries` of each set that shares a signature."""
    postings = _map_in_arrow(
        sets.select("set_key", "shingles"), tasks.POSTING_SCHEMA, tasks.post, scheme
    )
    is_resident = col("resident")
    is_deleted = col("deleted")
    posting_stats = checkpoint_and_free_shuffles(
        postings.groupBy("signature")
        .agg(
            count_if(is_resident & ~is_deleted).alias("n_whole"),
            count_if(is_resident & is_deleted).alias("n_deleted"),
            F.min(when(is_resident, col("placement"))).alias("leader"),
            ((count("*") > 1) & bool_or(~is_deleted)).alias("is_met"),
        )
        .where(col("is_met") & col("leader").isNotNull())
        .drop("is_met")
    )
    posting_with_stats = struct(
        "signature", "segment", "deleted", "n_whole", "n_deleted", "leader"
    )
    placements = sets.select("set_key", "n_shingles", inline("placements"))
    shared_postings = (
        postings.join(posting_stats.hint("merge"), "signature")
        .repartition("placement")
        .groupBy("placement")
        .agg(collect_list(posting_with_stats).alias("postings"))
        .join(placements.hint("merge"), "placement")
    )
    return (
        _map_in_arrow(shared_postings, tasks.PROBES_SCHEMA, tasks.plan_probes, scheme)
        .groupBy("set_key", "n_shingles")
        .agg(
            F.min("leader").alias("leader"),
            F.max("longest_list").alias("longest_list"),
            *(
                flatten(collect_list(column)).alias(column)
                for column in ("probes", "entries")
            ),
        )
    )


def _find_links(sets: DataFrame, plans: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Return `tasks.LINKS_SCHEMA` rows that together cover every link exactly once.

    Clique detection runs only for hot leaders: those with more than a block's worth of sets that
    must probe a long posting list.
    """
    expensive_plans = plans.where(col("longest_list") > BLOCK_SETS // 2).select(
        "set_key", "leader"
    )
    leader_counts = expensive_plans.groupBy("leader").agg(count("*").alias("n_sets"))
    hot_leaders = checkpoint_and_free_shuffles(
        leader_counts.where(col("n_sets") > BLOCK_SETS)
    )
    if hot_leaders.count() == 0:
        return _verify_candidates(
            sets, plans.withColumn("clique", lit(None).cast("long")), scheme
        )
    hot_set_keys = expensive_plans.join(hot_leaders.hint("merge"), "leader")
    hot_sets = sets.join(hot_set_keys.hint("merge"), "set_key")
    cliques = checkpoint_and_free_shuffles(find_cliques(hot_sets, scheme.percent))
    plans_with_clique = plans.join(
        cliques.select("set_key", "clique").hint("merge"), "set_key", "left"
    )
    return _verify_candidates(
        sets, checkpoint_and_free_shuffles(plans_with_clique), scheme
    ).unionByName(cliques.drop("clique"))


def _sought_blocks(plans: DataFrame) -> DataFrame:
    """Pair each set with the blocks its probes hit, excluding the blocks of its own clique.

    Probe keys are first looked up once per clique, to avoid joining all its members to each other.
    """
    # Wrap the clique in a struct to make the join null-safe for sets that have no clique.
    clique_key = struct("clique").alias("kin")
    probes = plans.select(
        "set_key", "n_shingles", clique_key, explode("probes").alias("key")
    )
    entries = plans.select(
        explode("entries").alias("key"), "block", "clique"
    ).distinct()
    matched_entries = (
        probes.select("key", "kin")
        .distinct()
        .join(entries.hint("merge"), "key")
        .where(coalesce(col("kin.clique") != col("clique"), lit(True)))
    )
    probed_blocks = probes.join(matched_entries.hint("merge"), ["key", "kin"])
    return probed_blocks.select("set_key", "n_shingles", "block").distinct()


def _assign_blocks(df: DataFrame, group_col: str, name: str) -> DataFrame:
    """Hash-partition each group's sets into bounded blocks, adding the block id as column `name`."""
    block_fraction = greatest(lit(1 / BLOCK_SETS), col("n_shingles") / BLOCK_SHINGLES)
    block_counts = checkpoint_and_free_shuffles(
        df.groupBy(group_col).agg(ceil(F.sum(block_fraction)).alias("n_blocks"))
    )
    block_id = xxhash64(group_col, pmod(xxhash64("set_key"), col("n_blocks")))
    return (
        df.join(block_counts.hint("merge"), group_col)
        .withColumn(name, block_id)
        .drop("n_blocks")
    )


def _verify_candidates(
    sets: DataFrame, plans: DataFrame, scheme: SegmentScheme
) -> DataFrame:
    """Shuffle each set to the blocks that hold its candidates and verify its links there.

    A tile pairs one block with a bounded batch of the sets that probe it. Sets with many candidates
    are packed separately from other sets with the same leader, to limit the blocks they probe.
    """
    blocking_key = nvl(
        "clique", xxhash64("leader", col("longest_list") > _SHORT_POSTING_LIST_SIZE)
    )
    plans = checkpoint_and_free_shuffles(
        _assign_blocks(plans.withColumn("home", blocking_key), "home", "block")
    )
    probed_blocks = checkpoint_and_free_shuffles(_sought_blocks(plans))
    probe_side = checkpoint_and_free_shuffles(
        _assign_blocks(probed_blocks, "block", "tile").withColumn("seeks", lit(True))
    )
    tiles = probe_side.select("block", "tile", lit(False).alias("seeks")).distinct()
    index_side = plans.select("set_key", "block").join(tiles.hint("merge"), "block")
    tile_assignments = probe_side.select("set_key", "tile", "seeks").unionByName(
        index_side.drop("block")
    )
    payloads = sets.select("set_key", "doc_id", "copies", "shingles")
    tile_members = payloads.join(tile_assignments.hint("merge"), "set_key")
    return _apply_in_arrow(
        "tile", tile_members, tasks.LINKS_SCHEMA, tasks.verify, scheme
    )


def _build_document_results(
    doc_summaries: DataFrame, distinct_sets: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(links.select("doc_id", "root"))
    link_counts = links.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))
    set_results = checkpoint_and_free_shuffles(
        distinct_sets.join(
            components.hint("merge"), col("doc_id") == col("node"), "left"
        )
        .join(link_counts.hint("merge"), "set_key", "left")
        .select(
            "set_key",
            coalesce("parent", "doc_id").alias("component_id"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        .where(col("n_links") > 0)
    )
    return doc_summaries.join(set_results.hint("merge"), "set_key", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
