"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact Jaccard verification.

Exact duplicates are collapsed into one node. Nodes whose signatures match in a band share a bucket and become
candidates. Their signatures are compared in batches, and a pair is pruned once it is unlikely to reach the threshold.
The remaining pairs are verified on their full shingle sets, so there are no false positive edges.

A bucket may hold a large fraction of the corpus, so its pairs are never materialized. The first pass compares each
member with the bucket's pivot only, which connects most near-duplicates. The second pass compares members outside the
bucket's largest component with those of all other components, which finds every remaining edge that could merge two
groups. Both passes run in tiles of bounded size, and neither caps the bucket size. Hot buckets can also consist of
texts that only share a passage. These are not compared with each other if their unique shingles rule out a match.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.functions.arrays import to_matrix
from panelrates.llm.components import connected_components
from panelrates.llm.corpus import select_id_and_text, filter_by_verdict, sanitized_text
from panelrates.llm.minhash import (
    MinHashSettings,
    filter_candidates,
    shingle_hashes,
    build_shingle_sets,
    sketch,
)
from panelrates.llm.tasks import apply_to_texts
from panelrates.operators.joins import Lookup
from panelrates.runtime import write_scratch
from panelrates.tasks import map_groups

_TILE = ["cell", "tile"]
_SURVIVOR_SCHEMA = (
    "cell bigint, tile bigint, node bigint, component bigint, partners array<bigint>"
)


def near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the text's SHA-256 ``digest`` per document.

    ``component_id`` is the smallest id in the connected component, nulls last. Null texts and texts without words never
    match. If different texts share the smallest id, only one is kept. Duplicate rows get the same result.
    """
    texts = select_id_and_text(docs).withColumn("digest", _text_digest())
    sketch_col = apply_to_texts(
        partial(sketch, settings), "n_shingles bigint, signature array<bigint>", "text"
    )
    # The weight is the fraction of a block that a text occupies.
    size_fraction = F.least(F.octet_length("text") / settings.block_bytes, F.lit(1))
    weight = F.greatest(size_fraction, F.lit(1 / settings.block_rows))
    sketches = texts.select(
        "doc_id", "digest", weight.alias("weight"), sketch_col.alias("sketch")
    )
    sketches = write_scratch(
        sketches.select("doc_id", "digest", "weight", "sketch.*"), "sketches"
    )
    nodes = write_scratch(_build_text_nodes(sketches), "nodes")
    members = write_scratch(_get_bucket_members(nodes), "bucket-members")
    candidates = Lookup.computed(
        nodes.join(members, "node", "left_semi").select("digest", "node"), ["digest"]
    )
    texts = write_scratch(
        candidates.attach_to(texts, "inner").select("node", "text").distinct(),
        "candidate-texts",
    )
    find_edges = partial(_find_verified_edges, nodes, texts, settings)
    dissimilar = _find_dissimilar_nodes(members, texts, settings)

    components = connected_components(find_edges(_build_pivot_groups(members)))
    components = connected_components(
        components.union(find_edges(_mixed_cells(members, components, dissimilar)))
    )

    grouped = Lookup.computed(_groups(nodes, components), ["digest"]).attach_to(
        sketches.drop("weight", "signature")
    )
    is_singleton = F.col("leads").isNull()
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("component_id"))
        .alias("component_id"),
        (
            is_singleton
            | F.col("leads") & F.col("doc_id").eqNullSafe(F.col("component_id"))
        ).alias("kept"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Rows with the same id and text count as one."""
    key_columns = {"doc_id": F.col("doc_id"), "digest": _text_digest()}
    return filter_by_verdict(
        docs, partial(near_duplicates, settings=settings), key_columns
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256))


def _build_text_nodes(sketches: DataFrame) -> DataFrame:
    first_values = (F.first(name).alias(name) for name in ("weight", "signature"))
    by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
    distinct_texts = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *first_values
    )
    return distinct_texts.withColumn("node", F.monotonically_increasing_id())


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with more than one node, along with the bucket's ``size`` and ``pivot``."""
    bands = nodes.select(
        "node", "weight", F.posexplode("signature").alias("band", "key")
    )
    members = bands.select(
        F.xxhash64("band", "key").alias("bucket"), "band", "node", "weight"
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("pivot")
    )
    # Materializing before the join forces a new shuffle on both sides, which lets Spark split skewed partitions.
    return members.join(
        write_scratch(buckets.filter(F.col("size") > 1), "buckets"), "bucket"
    )


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    """Build one candidate group (``cell``) per pivot, comparing the pivot once with each member of its buckets."""
    cells = members.select(F.col("pivot").alias("cell"), "node", "weight").distinct()
    return cells.withColumns(
        {
            "band": F.lit(0),
            "component": F.col("node"),
            "probes": F.col("node") == F.col("cell"),
        }
    )


def _find_dissimilar_nodes(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> Lookup:
    """Find nodes in hot buckets that have too many unique shingles to be near-duplicates of each other.

    Such a text would miss the threshold even against one with all its shared shingles and equally many unique ones.
    """
    hot_bucket_nodes = (
        members.filter(F.col("size") > settings.block_rows).select("node").distinct()
    )
    hashes = apply_to_texts(
        partial(shingle_hashes, settings.shingle_words), "array<bigint>", "text"
    )
    hashed = texts.join(hot_bucket_nodes, "node").select("node", hashes.alias("hashes"))
    shingles = hashed.withColumn("n_all", F.size("hashes")).withColumn(
        "shingle", F.explode_outer("hashes")
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*"), F.min("node"), F.min("n_all")
    )
    unique_shingles = shingle_counts.toDF(
        "shingle", "n_holders", "node", "n_all"
    ).filter(F.col("n_holders") == 1)
    n_total, n_unique = F.min("n_all"), F.count("*")
    is_dissimilar = 100 * (n_total - n_unique) < settings.min_percent * (
        n_total + n_unique
    )
    return Lookup.computed(
        unique_shingles.groupBy("node")
        .agg(is_dissimilar.alias("aloof"))
        .filter("aloof"),
        ["node"],
    )


def _mixed_cells(members: DataFrame, components: DataFrame, aloof: Lookup) -> DataFrame:
    """Build candidate groups for buckets whose non-pivot members could still connect different components.

    No comparisons are needed within the largest component or among the dissimilar (``aloof``) nodes. All members
    outside the larger of these two sets are used as probes.
    """
    non_pivots = members.filter(
        (F.col("size") > 2) & (F.col("node") != F.col("pivot"))
    ).join(components, "node", "left")
    non_pivots = (
        aloof.attach_to(non_pivots)
        .withColumn("component", F.coalesce("component", "node"))
        .fillna({"aloof": False})
    )
    non_pivots = non_pivots.select(
        F.col("bucket").alias("cell"), "node", "weight", "band", "component", "aloof"
    )
    non_pivots = write_scratch(non_pivots, "bucket-components")
    counts = non_pivots.groupBy("cell", "component").agg(
        F.count("*").alias("n"), F.count_if("aloof").alias("n_aloof")
    )
    summary = counts.groupBy("cell").agg(
        ((F.count("*") > 1) & (F.sum("n_aloof") < F.sum("n"))).alias("is_open"),
        F.when(
            F.max("n") >= F.sum("n_aloof"),
            F.max_by("component", F.struct("n", "component")),
        ).alias("largest"),
    )
    cells = Lookup.computed(
        summary.filter("is_open").drop("is_open"), ["cell"]
    ).attach_to(non_pivots, "inner")
    is_probe = F.coalesce(F.col("component") != F.col("largest"), ~F.col("aloof"))
    return _merge_candidate_groups(
        write_scratch(
            cells.withColumn("probes", is_probe).drop("aloof"), "open-buckets"
        )
    )


def _merge_candidate_groups(cells: DataFrame) -> DataFrame:
    """Merge candidate groups with the same ``largest`` component, unless that would double the comparison count.

    A near-duplicate group fills a bucket in every band. Merging lets its signatures and texts be fetched only once.
    """

    def count_comparisons(members: DataFrame, *keys: str) -> DataFrame:
        return members.groupBy(*keys).agg(
            (F.count_if("probes") * F.count("*").cast("double")).alias("comparisons")
        )

    mergeable = cells.filter(F.col("largest").isNotNull())
    merged = mergeable.groupBy("largest", "node", "weight", "component").agg(
        F.bool_or("probes").alias("probes")
    )
    unmerged_costs = (
        count_comparisons(mergeable, "largest", "cell")
        .groupBy("largest")
        .agg(F.sum("comparisons"), F.count("*"))
    )
    costs = count_comparisons(merged, "largest").join(
        unmerged_costs.toDF("largest", "apart", "n_cells"), "largest"
    )
    should_merge = (F.col("n_cells") > 1) & (F.col("comparisons") < 2 * F.col("apart"))
    merge_lookup = Lookup.computed(
        costs.filter(should_merge).select(
            "largest", F.xxhash64("largest").alias("pool")
        ),
        ["largest"],
    )
    # Use band 0 so that a merged group never defers a pair to an earlier band.
    merged_cells = merge_lookup.attach_to(merged, "inner").withColumns(
        {"cell": F.col("pool"), "band": F.lit(0)}
    )
    return (
        merge_lookup.attach_to(cells)
        .filter(F.isnull("pool"))
        .unionByName(merged_cells)
        .drop("largest", "pool")
    )


def _find_verified_edges(
    nodes: DataFrame, texts: DataFrame, settings: MinHashSettings, cells: DataFrame
) -> DataFrame:
    """Compare each candidate group's probes with its members and return verified edges between components."""
    with_signatures = cells.join(nodes.select("node", "signature"), "node")
    tiles = _split_into_tiles(write_scratch(with_signatures, "cells"))
    candidates = map_groups(
        tiles,
        _TILE,
        partial(_prune_candidates, settings.bands, settings.least_matches),
        _SURVIVOR_SCHEMA,
    )
    return map_groups(
        candidates.join(texts, "node"),
        _TILE,
        partial(_verify_candidates, settings),
        "left bigint, right bigint",
    )


def _split_into_tiles(cells: DataFrame) -> DataFrame:
    """Hash-partition each group's probes and members into blocks. A tile pairs a probe block with a member block."""
    block_counts = cells.groupBy("cell").agg(
        F.ceil(F.sum(F.when(F.col("probes"), F.col("weight")))).alias("height"),
        F.ceil(F.sum("weight")).alias("width"),
    )
    large_cells = Lookup.computed(block_counts.filter(F.col("width") > 1), ["cell"])
    height, width = (F.coalesce(name, F.lit(1)) for name in ("height", "width"))
    row, column = (F.pmod(F.xxhash64("node"), extent) for extent in (height, width))
    member_tiles = F.sequence(column, height * width - 1, width)
    probe_tiles = F.when(
        F.col("probes"), F.sequence(row * width, (row + 1) * width - 1)
    ).otherwise(F.array())
    tiles = large_cells.attach_to(cells).withColumn(
        "tile", F.explode(F.array_union(member_tiles, probe_tiles))
    )
    return tiles.withColumns(
        {
            "asks": F.col("probes") & (F.floor(F.col("tile") / width) == row),
            "answers": F.col("tile") % width == column,
        }
    ).drop("height", "width", "weight")


def _prune_candidates(
    bands: int, least_matches: dict[int, int], tile: pa.Table
) -> pa.Table:
    """Return the nodes in pairs that pass signature pruning, with each probe's candidates in ``partners``."""
    signatures = to_matrix(tile["signature"], bands)
    band = tile["band"][0].as_py()
    nodes, components, is_probe, in_probe_block, in_member_block = (
        tile[name].to_numpy()
        for name in ("node", "component", "probes", "asks", "answers")
    )
    matches = {}
    for probe in np.flatnonzero(in_probe_block).tolist():
        candidates = np.flatnonzero(
            in_member_block
            & (components != components[probe])
            & (~is_probe | (nodes > nodes[probe]))
        )
        # Skip pairs that match in an earlier band, since they are compared there.
        candidates = candidates[
            (signatures[candidates, :band] != signatures[probe, :band]).all(axis=1)
        ]
        if len(
            candidates := filter_candidates(
                signatures, probe, candidates, least_matches
            )
        ):
            matches[probe] = candidates
    matched_rows = np.unique(
        np.concatenate([np.array(list(matches), np.int64), *matches.values()])
    )
    partner_ids = pa.array(
        [nodes[matches.get(row, [])] for row in matched_rows.tolist()],
        pa.list_(pa.int64()),
    )
    return (
        tile.select([*_TILE, "node", "component"])
        .take(matched_rows)
        .append_column("partners", partner_ids)
    )


def _verify_candidates(settings: MinHashSettings, tile: pa.Table) -> pa.Table:
    """Return edges for pairs that meet the Jaccard threshold, skipping pairs already connected within the tile."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    shingle_sets = build_shingle_sets(
        tile["text"].combine_chunks(), settings.shingle_words
    )
    in_probe = np.zeros(sum(map(len, shingle_sets)), bool)
    edges = []
    for probe, partner_ids in enumerate(tile["partners"].to_numpy()):
        in_probe[shingle_sets[probe]] = True
        for other in np.searchsorted(nodes, partner_ids).tolist():
            if components[other] == components[probe]:
                continue
            overlap = np.count_nonzero(in_probe[shingle_sets[other]])
            if 100 * overlap >= settings.min_percent * (
                len(shingle_sets[probe]) + len(shingle_sets[other]) - overlap
            ):
                edges.append((components[probe], components[other]))
                components[components == components[probe]] = components[other]
        in_probe[shingle_sets[probe]] = False
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"])


def _groups(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``component_id`` for each text with exact or near-duplicates. ``leads`` marks the canonical text."""
    joined = nodes.select("node", "digest", "doc_id", "copies").join(
        components, "node", "left"
    )
    grouped = joined.filter(F.col("component").isNotNull() | (F.col("copies") > 1))
    grouped = write_scratch(
        grouped.withColumn("component", F.coalesce("component", "node")),
        "grouped-texts",
    )
    canonical = grouped.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("leader")
    )
    canonical = canonical.select("component", "leader.doc_id", "leader.digest").toDF(
        "component", "component_id", "lead"
    )
    with_canonical = Lookup.computed(canonical, ["component"]).attach_to(grouped)
    return with_canonical.select(
        "digest", "component_id", (F.col("digest") == F.col("lead")).alias("leads")
    )
