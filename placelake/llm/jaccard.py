"""Similarity self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Documents with identical word sequences are collapsed into a single node.
2. Nodes are shuffled on their band hashes, and nodes that share a bucket are candidates. Boilerplate fills buckets
   with unrelated nodes, so a node in an oversized bucket is pruned if too many of its n-grams are unique to it.
3. Each candidate is assigned to the group (``crowd``) of its largest bucket. In a large group, the nodes within half
   the maximum distance of a pivot form a core. They are all linked by the triangle inequality, so pairwise
   comparison is skipped.
4. Groups are split into blocks of bounded size, and two blocks with a common bucket form a tile. A text is shuffled
   once to each of its tiles, however many bands match, so each remaining candidate pair is in exactly one tile.
5. Each tile compares the full n-gram sets and returns link counts and a spanning forest instead of all pairs.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from placelake.lake.scratch import materialize
from placelake.llm.batches import (
    ddl_to_arrow_schema,
    is_run_start,
    map_text_batches,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
)
from placelake.llm.rows import wrap_row, content_hash, unwrap_row, sanitize_text
from placelake.llm.words import TokenizedTexts, mix64, hash_spans
from placelake.operators.components import connected_components
from placelake.operators.joins import MaterializedLookup, join_lookup
from placelake.operators.ranking import first_row

_NODES_PER_BLOCK = 256
_COLUMNS_PER_BATCH = 4096
_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, content: bigint>"
_SIGNATURE_SCHEMA = (
    f"key {_KEY_TYPE}, digest binary, n_grams bigint, bands array<bigint>"
)
_VERIFIED_SCHEMA = "node bigint, root bigint, n_links bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with a higher one,
    using at most ``max_hashes`` hash functions. ``block_grams`` is the approximate n-gram limit per comparison block.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_grams: int = 1 << 19
    seed: int = 0

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows per band)`` that meet the recall with the longest bands, to minimize candidates."""
        if self.n < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "n is at least 1, the threshold lies in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )


def similarity_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for each input row.

    ``n_links`` is the number of other rows linked to the row, and ``n_copies`` is how many of those have an identical
    word sequence. A class is a connected component of linked rows, identified by its smallest id.

    Words are split on ASCII whitespace and are not normalized; n-grams are compared by 64-bit hash. A text with fewer
    than ``n`` words is a single n-gram. A null text or one without words has no links and forms its own class. Rows
    with null or duplicate ids are handled like any other, long texts are not truncated, empty input gives empty
    output, and other columns are ignored.
    """
    signatures, clusters = _cluster_duplicates(docs, similarity)
    return join_lookup(
        signatures.select("key", "digest"), clusters, ["digest"], "left"
    ).selectExpr(
        "key.doc_id",
        "coalesce(keeper, key).doc_id AS class_id",
        "coalesce(n_links + copies - 1, 0) AS n_links",
        "coalesce(copies - 1, 0) AS n_copies",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_join`` class, unchanged. Repeated rows are kept once."""
    signatures, clusters = _cluster_duplicates(docs, similarity)
    clustered = join_lookup(
        signatures.select("key", "digest"), clusters, ["digest"], "left"
    )
    keep_flags = clustered.groupBy(
        "key", expr("keeper IS NULL OR keeper = key").alias("stays")
    ).count()
    duplicate_keys = MaterializedLookup(
        keep_flags.filter("NOT stays OR count > 1").select("key", "stays")
    )
    flagged_docs = duplicate_keys.join(
        wrap_row(docs, key=_row_key(), content=content_hash(docs)), ["key"], "left"
    )
    deduplicated = flagged_docs.filter("stays IS NULL")
    if not duplicate_keys.rows.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            first_row(flagged_docs.filter("stays"), ["content"], ["key"])
        )
    return unwrap_row(deduplicated)


def _row_key() -> Column:
    """Build a join key that identifies a row's text even with a null or duplicate id, and sorts by id, nulls last."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("content"),
    )


def _cluster_duplicates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's signature, and ``copies``, ``n_links`` and ``keeper`` per duplicated or linked ``digest``."""
    keyed_texts = docs.select(_row_key().alias("key"), sanitize_text().alias("text"))
    signatures = materialize(
        map_text_batches(keyed_texts, _make_signature_fn(similarity), _SIGNATURE_SCHEMA)
    )
    by_digest = signatures.filter("n_grams > 0").groupBy("digest", "n_grams")
    nodes = by_digest.agg(
        F.min("key").alias("key"),
        count("*").alias("copies"),
        first("bands").alias("bands"),
    )
    nodes = materialize(
        nodes.withColumns(
            {"node": monotonically_increasing_id(), "lot": xxhash64("digest")}
        )
    )

    members = _get_bucket_members(
        nodes.select("node", "lot", explode("bands").alias("band"))
    )
    node_texts = _fetch_texts(keyed_texts, nodes, members, similarity.block_grams)
    members = _prune_isolated_nodes(node_texts, members, similarity)
    candidates = _group_candidates(node_texts, members, similarity)
    # Tile sizes are heavily skewed. Range partitioning balances them across tasks; hash partitioning would not.
    tiles = (
        _tiles(candidates, members, similarity.block_grams)
        .repartitionByRange("low", "high")
        .groupBy("low", "high")
    )
    verified = materialize(
        tiles.applyInArrow(_make_verifier(similarity), _VERIFIED_SCHEMA).union(
            _build_core_links(candidates)
        )
    )

    components = connected_components(
        verified.filter("node != root").selectExpr("node AS a", "root AS b")
    )
    link_counts = (
        verified.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    duplicate_nodes = materialize(
        nodes.join(link_counts, "node", "left")
        .filter("copies > 1 OR n_links > 0")
        .selectExpr(
            "digest",
            "key",
            "copies",
            "nvl(n_links, 0) AS n_links",
            "nvl(component, node) AS component",
        )
    )
    canonical_keys = duplicate_nodes.groupBy("component").agg(
        F.min("key").alias("keeper")
    )
    return signatures, join_lookup(
        duplicate_nodes, canonical_keys, ["component"]
    ).select("digest", "copies", "n_links", "keeper")


def _get_bucket_members(node_bands: DataFrame) -> DataFrame:
    """Return the ``node``/``band`` rows of shared buckets, with bucket ``size`` and ``leader`` (minimum ``lot``)."""
    buckets = (
        node_bands.groupBy("band")
        .agg(count("*").alias("size"), F.min("lot").alias("leader"))
        .filter("size > 1")
    )
    return materialize(join_lookup(node_bands, buckets, ["band"]))


def _fetch_texts(
    keyed_texts: DataFrame, nodes: DataFrame, members: DataFrame, block_grams: int
) -> DataFrame:
    """Return each node in a shared bucket with its ``text`` and ``load``, its contribution to the size of a block."""
    load = greatest("n_grams", lit(math.ceil(block_grams / _NODES_PER_BLOCK))).alias(
        "load"
    )
    member_nodes = nodes.select("node", "key", "copies", "lot", "n_grams", load).join(
        _distinct_nodes(members), "node"
    )
    return materialize(
        first_row(
            join_lookup(keyed_texts, member_nodes, ["key"]), ["lot"], ["node"]
        ).drop("key")
    )


def _prune_isolated_nodes(
    node_texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove nodes in oversized buckets that cannot reach the similarity threshold.

    A node's similarity to any neighbour in its buckets is bounded by the fraction of its n-grams that also occur in
    another node. The n-grams of all its neighbours are counted, so no link is lost.
    """
    oversized_members = members.filter(col("size") > _NODES_PER_BLOCK)
    if oversized_members.isEmpty():
        return members
    nodes_to_check = materialize(
        node_texts.select("node", "n_grams").join(
            _distinct_nodes(oversized_members), "node"
        )
    )
    bands_to_check = (
        members.join(nodes_to_check, "node", "left_semi").select("band").distinct()
    )
    neighbours = _distinct_nodes(join_lookup(members, bands_to_check, ["band"]))
    neighbour_texts = join_lookup(
        node_texts.select("node", "text"), neighbours, ["node"]
    )
    ngram_nodes = map_text_batches(
        neighbour_texts, _make_ngram_emitter(similarity.n), "gram bigint, node bigint"
    )
    ngram_owners = ngram_nodes.groupBy("gram").agg(
        expr("IF(count(*) = 1, max(node), NULL) AS node")
    )
    max_similarity = (col("n_grams") - col("count")) / col("n_grams")
    isolated_nodes = materialize(
        ngram_owners.groupBy("node")
        .count()
        .join(nodes_to_check, "node")
        .filter(max_similarity < similarity.threshold)
    )
    if isolated_nodes.isEmpty():
        return members
    return _get_bucket_members(
        members.select("node", "lot", "band").join(isolated_nodes, "node", "left_anti")
    )


def _distinct_nodes(members: DataFrame) -> DataFrame:
    return members.select("node").distinct()


def _group_candidates(
    node_texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate with its ``text``, ``load``, group id (``crowd``) and, if it is in a core, ``pivot``."""
    leaders = members.groupBy("node").agg(
        F.min(struct(-col("size"), "leader"))["leader"].alias("leader")
    )
    with_leader = join_lookup(node_texts, leaders, ["node"])
    group_sizes = with_leader.groupBy("leader").agg(
        F.sum("load").alias("load"), min_by("node", "lot").alias("node")
    )
    pivots = join_lookup(
        node_texts,
        group_sizes.filter(col("load") > similarity.block_grams).drop("load"),
        ["node"],
    )
    with_pivot = join_lookup(
        with_leader,
        pivots.selectExpr("leader", "node AS pivot", "text AS pivot_text"),
        ["leader"],
        "left",
    )
    # Avoid sending texts of very different lengths to the UDF. Nodes left out of a core are still compared in tiles.
    has_similar_length = expr(
        "abs(octet_length(text) - octet_length(pivot_text)) <= octet_length(text) / 4"
    )
    is_core = _make_half_distance_check(similarity)(
        *(when(has_similar_length, col(name)) for name in ("text", "pivot_text"))
    )
    assigned = with_pivot.withColumn("pivot", when(is_core, col("pivot")))
    group_id = xxhash64("leader", isnull("pivot")).alias("crowd")
    return materialize(
        assigned.select("node", "copies", "lot", "load", "text", "pivot", group_id)
    )


def _tiles(candidates: DataFrame, members: DataFrame, block_grams: int) -> DataFrame:
    """Replicate each candidate to every tile it must be compared in, keyed by the ``low`` and ``high`` block ids."""
    block_counts = candidates.groupBy("crowd").agg(
        ceil(F.sum("load") / block_grams).alias("parts")
    )
    with_group = join_lookup(candidates, block_counts, ["crowd"]).withColumn(
        "own", struct("crowd", "parts")
    )
    member_groups = materialize(
        members.select("node", "band").join(with_group.select("node", "own"), "node")
    )
    cross_group_buckets = (
        member_groups.groupBy("band")
        .agg(collect_set("own").alias("crowds"))
        .filter("size(crowds) > 1")
    )
    adjacent_groups = (
        join_lookup(member_groups, cross_group_buckets, ["band"])
        .groupBy("node")
        .agg(flatten(collect_set("crowds")).alias("crowds"))
    )
    target_groups_sql = "filter(array_union(array(own), nvl(crowds, array())), other -> pivot IS NULL OR other != own)"
    replicated = with_group.join(adjacent_groups, "node", "left").selectExpr(
        "node",
        "copies",
        "text",
        "xxhash64(crowd, pmod(lot, parts)) AS home",
        f"inline({target_groups_sql})",
    )
    block_ids = "home", xxhash64("crowd", "part")
    return replicated.withColumn(
        "part", expr("explode(sequence(0L, parts - 1))")
    ).select(
        "node",
        "copies",
        "text",
        "home",
        least(*block_ids).alias("low"),
        greatest(*block_ids).alias("high"),
    )


def _build_core_links(candidates: DataFrame) -> DataFrame:
    core_nodes = candidates.filter("pivot IS NOT NULL").select(
        "node", "copies", "pivot"
    )
    core_sizes = core_nodes.groupBy("pivot").agg(F.sum("copies").alias("size"))
    return join_lookup(core_nodes, core_sizes, ["pivot"]).selectExpr(
        "node", "pivot AS root", "size - copies AS n_links"
    )


def _hash_ngrams(words: TokenizedTexts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams in order, including duplicates, and the n-gram count of each text."""
    hashes = words.window_hashes(n)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < n))
    hashes[words.first[short_rows]] = hash_spans(
        words.hashes, words.first[short_rows], words.first[short_rows + 1]
    )
    counts = np.where(words.counts > 0, (words.counts - n + 1).clip(min=1), 0)
    return hashes[concat_ranges(words.first[:-1], counts)], counts


def _make_signature_fn(similarity: SimilarityConfig):
    n_bands, n_rows = similarity.banding()
    multipliers = (
        np.random.default_rng(similarity.seed).integers(
            1 << 32, size=(n_rows, n_bands), dtype=np.uint32
        )
        | 1
    )

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"])
        ngrams, counts = _hash_ngrams(words, similarity.n)
        hashes = (mix64(ngrams) >> 32).astype(np.uint32)
        starts = counts_to_offsets(counts)[:-1][counts > 0]
        bands = np.tile(np.arange(n_bands, dtype=np.uint64), (len(starts), 1))
        for row in multipliers:
            bands = mix64(bands) + np.column_stack(
                [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in row]
            )
        return {
            "key": batch["key"],
            "digest": [
                xxhash.xxh3_128_digest(words.hashes[start:stop])
                for start, stop in pairwise(words.first)
            ],
            "n_grams": counts,
            "bands": pa.ListArray.from_arrays(
                counts_to_offsets(n_bands * (counts > 0)), bands.view(np.int64).ravel()
            ),
        }

    return compute_signatures


def _make_ngram_emitter(n: int):
    def emit_ngrams(batch: pa.RecordBatch) -> dict:
        """Emit each distinct n-gram in the batch with its node, or with null if it occurs in multiple nodes."""
        ngrams, counts = _hash_ngrams(TokenizedTexts(batch["text"]), n)
        order = np.argsort(ngrams)
        ngrams = ngrams[order]
        nodes = np.repeat(batch["node"].to_numpy(), counts)[order]
        run_starts = np.flatnonzero(is_run_start(ngrams))
        min_node = np.minimum.reduceat(nodes, run_starts)
        max_node = np.maximum.reduceat(nodes, run_starts)
        return {
            "gram": ngrams[run_starts].view(np.int64),
            "node": pa.array(min_node, mask=min_node != max_node),
        }

    return emit_ngrams


def _make_half_distance_check(similarity: SimilarityConfig):
    @arrow_udf("boolean")
    def is_close(texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        mask = np.zeros(len(texts), bool)
        for row in np.flatnonzero(pivot_texts.is_valid()):
            pair = pa.concat_arrays([texts.slice(row, 1), pivot_texts.slice(row, 1)])
            mask[row] = (
                _pairwise_jaccard(pair, similarity.n)[0, 1]
                > (1 + similarity.threshold) / 2
            )
        return pa.array(mask)

    return is_close


def _make_verifier(similarity: SimilarityConfig):
    schema = ddl_to_arrow_schema(_VERIFIED_SCHEMA)

    def verify(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        adjacency = (
            _pairwise_jaccard(tile["text"], similarity.n) >= similarity.threshold
        )
        # Count pairs within a block only in its diagonal tile (low == high), to avoid double counting.
        side = nodes if tile["low"][0] == tile["high"][0] else tile["home"].to_numpy()
        adjacency &= side[:, None] != side
        n_links = adjacency @ tile["copies"].to_numpy()
        return pa.table(
            [nodes, nodes[_find_component_roots(adjacency)], n_links], schema=schema
        ).filter(n_links > 0)

    return verify


def _pairwise_jaccard(texts: pa.Array, n: int) -> np.ndarray:
    """Compute pairwise Jaccard similarities by matrix products over shared n-grams. The diagonal is not meaningful."""
    ngrams, counts = _hash_ngrams(TokenizedTexts(texts), n)
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_ids = segment_ids(counts)[order]
    is_distinct = is_run_start(ngrams) | is_run_start(text_ids)
    is_new_ngram = is_run_start(ngrams[is_distinct])
    text_ids = text_ids[is_distinct]
    set_sizes = np.bincount(text_ids, minlength=len(counts))
    is_shared = ~(is_new_ngram & np.append(is_new_ngram[1:], True))
    column_ids = np.cumsum(is_new_ngram[is_shared]) - 1
    text_ids = text_ids[is_shared]
    intersections = np.zeros((len(counts), len(counts)))
    for start, stop in pairwise(
        [
            *np.flatnonzero(is_run_start(column_ids // _COLUMNS_PER_BATCH)),
            len(column_ids),
        ]
    ):
        incidence = np.zeros(
            (len(counts), column_ids[stop - 1] - column_ids[start] + 1), np.float32
        )
        incidence[text_ids[start:stop], column_ids[start:stop] - column_ids[start]] = 1
        intersections += incidence @ incidence.T
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
