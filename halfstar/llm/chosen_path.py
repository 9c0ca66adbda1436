"""Self-join documents on the Jaccard similarity of their word shingles, using the Chosen Path algorithm.

The algorithm follows Christiani, Pagh and Sivertsen (ICDE 2018). Each distinct text is represented by
a MinHash sketch with a fixed number of tokens. A run starts with all texts in one bucket. Each bucket
samples 1 / threshold sketch slots on average and, for each slot, partitions its texts by the token
there, so a similar pair shares one child bucket on average while dissimilar pairs are separated. Small
buckets are compared by brute force, and large ones are split recursively. Runs are repeated until the
recall at the threshold, derived from this branching process, reaches its target.

Candidate pairs whose sketches agree are then verified exactly, so there are no false positives. Exact
duplicates count as one text. A dense cluster of near-duplicates, called a family (`families.py`), is
removed from the recursion after the first splits and linked using each member's difference from the
cluster centre (`family_links.py`).
"""

from bisect import bisect_left
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, comb, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm import shingles
from halfstar.llm.components import connected_components
from halfstar.llm.corpus import packed, text_key, select_text_batches, sanitized_text
from halfstar.llm.families import extract_dense_clusters
from halfstar.llm.family_links import ClusterLinks, link_cluster_members
from halfstar.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES
from halfstar.llm.tiles import assign_tiles
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.sources.scratch import stage, stage_result

# Assumed similarity of unrelated texts that share boilerplate. Determines the recursion depth.
_BACKGROUND_SIMILARITY = 0.15
# Fraction of the false-negative budget (1 - target_recall) allotted to the sketch filter.
_SKETCH_FALSE_NEGATIVE_RATE = 0.1
# Chance collisions on one token grow with the corpus size, but collisions on two are rare.
_SPLITS_PER_SHUFFLE = 2
_MIN_PAIRS_PER_BLOCK = 2_000_000
_LINK_COUNT_COLUMNS = ("text_key", "neighbour", "n_linked")


@dataclass(frozen=True)
class JoinSettings:
    """Similarity, recall and partitioning settings for the join.

    A pair exactly at `threshold` is found with probability at least `target_recall`, and more similar
    pairs with higher probability. Buckets of up to `brute_force_size` texts are not split, and a cluster
    requires `family_size` near-duplicates in one bucket. Tasks compare `tile_size` by `tile_size`
    sketches, and hold the shingles of `block_bytes` of text in memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    seed: int = 0
    brute_force_size: int = 200
    tile_size: int = 400
    block_bytes: int = 8 * 2**20
    family_size: int = 40

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.target_recall < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < target_recall < 1 and shingle_words >= 1"
            )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial probabilities that a pair at the threshold matches on 0, 1, 2, ... tokens."""
        p, n = self.threshold, SKETCH_TOKENS
        return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])

    def min_agreement(self) -> int:
        """Return the number of matching tokens a pair needs to qualify for exact verification."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()),
                _SKETCH_FALSE_NEGATIVE_RATE * (1 - self.target_recall),
            )
        )

    def depth(self, n_texts: int) -> int:
        """Return the number of splits after which only near-duplicates still form large buckets."""
        return max(
            1,
            ceil(
                log(max(n_texts / self.brute_force_size, 1), 1 / _BACKGROUND_SIMILARITY)
            ),
        )

    def recall(self, depth: int, n_runs: int) -> float:
        """Return the recall at the threshold in the worst case, where no bucket is brute-forced before `depth`."""
        agreement = np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        n_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.zeros_like(agreement)
        for _ in range(depth):
            branch_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = branch_miss_prob**n_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return float(
            (self._agreement_odds() * (1 - miss_prob**n_runs))[
                self.min_agreement() :
            ].sum()
        )

    def runs_needed(self, depth: int) -> int:
        """Return the minimum number of runs that reaches the target recall."""
        return bisect_left(
            range(2**62), self.target_recall, key=partial(self.recall, depth)
        )


@dataclass(frozen=True)
class SimilarityJoin:
    """The similarity links among the rows of `corpus`, and the duplicate classes they form.

    `related` has one row per text with a link or an exact duplicate: `text_key`, `class_key` (the key of the
    class's representative text), `class_id` and, if links were counted, `n_links`. `leaves` has one row per
    text per brute-forced bucket, and `candidates` lists the `partners` each text was then verified against.
    """

    corpus: DataFrame
    texts: DataFrame
    leaves: DataFrame
    candidates: DataFrame
    in_families: ClusterLinks
    verdicts: DataFrame
    related: DataFrame

    def classes(self) -> DataFrame:
        """Return `doc_id` and `class_id` (the smallest id in its duplicate class) for each input row.

        If links were counted, `n_links` is the number of other similar rows, including exact duplicates.
        """
        rows = join_lookups(
            self.corpus.select("doc_id", text_key()), Keyed(self.related, "text_key")
        )
        count_columns = (
            [zeroifnull("n_links").alias("n_links")]
            if "n_links" in rows.columns
            else []
        )
        return rows.select(
            "doc_id", coalesce("class_id", "doc_id").alias("class_id"), *count_columns
        )

    def families(self) -> DataFrame:
        """Return `doc_id`, `family` and `slack` for each distinct text in a dense cluster, using its smallest id.

        Two texts in the same cluster are similar if their slacks sum to zero or more.
        """
        members = self.in_families.members.select("text_key", "family", "slack")
        return self.texts.join(members.hint("merge"), "text_key").select(
            "doc_id", "family", "slack"
        )

    def links(self) -> DataFrame:
        """Return `left_id`, `right_id` and `similarity` once per similar pair of distinct texts.

        Each text is identified by its smallest id. Pairs implied by `families` are omitted.
        """
        if "partners" not in self.verdicts.columns:
            raise ValueError("join with keep_links=True to list the links")
        pairs = self.verdicts.select(
            "text_key", inline(arrays_zip("partners", "similarities"))
        )
        ids = self.texts.select("text_key", "doc_id")
        pairs_with_ids = join_lookups(
            pairs,
            Keyed(ids, "text_key"),
            Keyed(ids.toDF("partners", "other_id"), "partners"),
        )
        sorted_ids = sort_array(array("doc_id", "other_id"))
        return pairs_with_ids.select(sorted_ids[0], sorted_ids[1], "similarities").toDF(
            "left_id", "right_id", "similarity"
        )

    def deduplicated(self) -> DataFrame:
        """Return the input row with the smallest id from each duplicate class, unchanged."""
        rows = join_lookups(
            packed(self.corpus, "doc_id", text_key()), Keyed(self.related, "text_key")
        )
        is_representative = (col("text_key") == col("class_key")) & col(
            "doc_id"
        ).eqNullSafe(col("class_id"))
        representatives = (
            rows.where(is_representative)
            .groupBy("class_key")
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        return (
            rows.where(col("class_key").isNull())
            .select("row.*")
            .union(representatives.select("row.*"))
        )


def _split_buckets(rows: DataFrame, settings: JoinSettings, n_splits: int) -> DataFrame:
    """Split buckets `n_splits` times, assigning each text to one child per sampled slot by its token there."""
    uniform_hash = pmod(xxhash64("bucket", lit(settings.seed)), lit(2**20)) / 2**20
    branch = explode(
        sequence(lit(1), floor(uniform_hash + 1 / settings.threshold).cast("int"))
    )
    slot = pmod(
        xxhash64("bucket", lit(settings.seed), "branch"), lit(SKETCH_TOKENS)
    ).cast("int")
    child_bucket = xxhash64(
        "bucket", "branch", substring("sketch", slot * TOKEN_BYTES + 1, TOKEN_BYTES)
    )
    for _ in range(n_splits):
        rows = rows.withColumn("branch", branch).withColumn("bucket", child_bucket)
    return rows.drop("branch", "count")


def _comparison_group_key() -> Column:
    """Return a text's cluster, or its own key if it has none. Texts in one group need no comparison in a bucket."""
    return coalesce("family", "text_key")


def _filter_multi_group_buckets(rows: DataFrame, group_key: Column) -> DataFrame:
    """Keep the rows of buckets that contain more than one group, adding the bucket size as `count`."""
    sizes = rows.groupBy("bucket").agg(
        count("*").alias("count"),
        (F.min(group_key) < F.max(group_key)).alias("is_mixed"),
    )
    return join_lookups(
        rows,
        Keyed(stage(sizes.where("is_mixed").drop("is_mixed")), "bucket"),
        how="inner",
    )


def _build_initial_buckets(
    sketches: DataFrame, settings: JoinSettings, depth: int
) -> DataFrame:
    """Apply the first splits of all runs. Most buckets are singletons, so drop those before rejoining sketches."""
    roots = sketches.withColumn(
        "bucket", explode(sequence(lit(1), lit(settings.runs_needed(depth))))
    )
    children = _split_buckets(roots, settings, min(depth, _SPLITS_PER_SHUFFLE)).drop(
        "sketch"
    )
    return _filter_multi_group_buckets(children, col("text_key")).join(
        sketches.hint("merge"), "text_key"
    )


def _build_leaf_buckets(
    level: DataFrame, settings: JoinSettings, depth: int
) -> DataFrame:
    """Split the buckets from `_build_initial_buckets` down to the leaves, processing all runs together."""
    is_small = col("count") <= settings.brute_force_size
    leaves = []
    for remaining_splits in range(depth - _SPLITS_PER_SHUFFLE, 0, -_SPLITS_PER_SHUFFLE):
        level = stage(level)
        if level.where(~is_small).isEmpty():
            break
        leaves.append(level.where(is_small))
        level = _filter_multi_group_buckets(
            _split_buckets(
                level.where(~is_small),
                settings,
                min(remaining_splits, _SPLITS_PER_SHUFFLE),
            ),
            _comparison_group_key(),
        )
    return reduce(DataFrame.unionByName, [*leaves, level])


def _generate_candidate_pairs(leaves: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compare the sketches in each leaf bucket by brute force, in tiles. A leaf's `core` is its largest group."""
    group_sizes = leaves.groupBy("bucket", _comparison_group_key().alias("core")).agg(
        count("*").alias("n_core")
    )
    largest = F.max(struct("n_core", "core")).alias("largest")
    cores = group_sizes.groupBy("bucket").agg(F.sum("n_core").alias("n_texts"), largest)
    annotated = join_lookups(
        leaves, Keyed(stage(cores.select("bucket", "n_texts", "largest.*")), "bucket")
    )
    # Separating the core is not worthwhile when the leaf fits in one tile.
    n_core = when(col("n_texts") > settings.tile_size, col("n_core")).otherwise(0)
    annotated = annotated.withColumn(
        "in_core", (n_core > 0) & (_comparison_group_key() == col("core"))
    )
    n_chunks = (
        F.ceil(n_texts / settings.tile_size)
        for n_texts in (col("n_texts") - n_core, n_core)
    )
    compare = partial(shingles.compare_sketches, min_agreement=settings.min_agreement())
    tiles = assign_tiles(
        annotated,
        "bucket",
        *n_chunks,
        _comparison_group_key().alias("family"),
        "sketch",
    )
    return tiles.mapInArrow(compare, "text_key bigint, partners array<bigint>")


def _verify_candidates(
    documents: DataFrame,
    candidates: DataFrame,
    copy_counts: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Verify candidates exactly. Texts are hash-partitioned into blocks and replicated to their partners' blocks."""
    candidate_keys = stage(
        copy_counts.join(
            candidates.select("text_key").distinct().hint("merge"), "text_key"
        )
    )
    candidate_docs = join_lookups(
        documents.select(text_key(), sanitized_text()),
        Keyed(candidate_keys, "text_key"),
        how="inner",
    )
    texts = stage(candidate_docs.dropDuplicates(["text_key"]))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_pairs = candidates.agg(F.sum(size("partners"))).first()[0] or 0
    n_blocks = 1 + max(n_bytes // settings.block_bytes, n_pairs // _MIN_PAIRS_PER_BLOCK)

    split = partial(shingles.split_by_block, n_blocks=n_blocks)
    probe_side = (
        candidates.where(size("partners") > 0)
        .repartition(n_blocks, "text_key")
        .sortWithinPartitions("text_key")
        .mapInArrow(split, "text_key bigint, block bigint, partners array<bigint>")
        .groupBy("text_key", "block")
        .agg(array_distinct(flatten(collect_list("partners"))).alias("partners"))
    )
    build_side = texts.withColumn("block", pmod("text_key", lit(n_blocks)))
    compare = partial(
        shingles.compare_sets,
        width=settings.shingle_words,
        threshold=settings.threshold,
    )
    return (
        build_side.unionByName(
            probe_side.join(texts.hint("merge"), "text_key"), allowMissingColumns=True
        )
        .withColumn("is_visitor", col("partners").isNotNull())
        .repartitionById(n_blocks, col("block").cast("int"))
        .sortWithinPartitions("block", "is_visitor", "text_key")
        .mapInArrow(compare, from_arrow_schema(shingles.LINK_RESULT_SCHEMA))
    )


def _assign_duplicate_classes(texts: DataFrame, link_results: DataFrame) -> DataFrame:
    n_linked = link_results.groupBy("text_key").agg(F.sum("n_linked").alias("n_linked"))
    n_links = (zeroifnull("n_linked") + col("n_copies") - 1).alias("n_links")
    link_counts = texts.join(n_linked.hint("merge"), "text_key", "left").select(
        "text_key", "doc_id", n_links
    )
    roots = connected_components(
        link_results.select("text_key", "neighbour").toDF("a", "b")
    ).toDF("text_key", "root")
    members = link_counts.where(col("n_links") > 0).join(
        roots.hint("merge"), "text_key", "left"
    )
    members = stage(members.withColumn("root", coalesce("root", "text_key")))
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "text_key"))
    classes = members.groupBy("root").agg(
        representative["text_key"].alias("class_key"),
        representative["doc_id"].alias("class_id"),
    )
    return join_lookups(members, Keyed(stage(classes), "root")).select(
        "text_key", "class_key", "class_id", "n_links"
    )


def join_similar(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    keep_links: bool = False,
    count_links: bool = True,
) -> SimilarityJoin:
    """Link documents whose lowercased word shingle sets have a Jaccard similarity at or above the threshold.

    A text shorter than the shingle width forms a single shingle. A null or blank text has no shingles and
    is never linked. Repeated rows are exact duplicates. `class_id` is null only if every id in the class is
    null. Texts and shingles are identified by 64-bit hashes, and results are deterministic. Each text is
    held in memory in full and processed in linear time. Empty input gives no rows.

    Links are counted and grouped into duplicate classes, and `keep_links` also stores the pairs. If both
    `keep_links` and `count_links` are false, links between cluster members already known to be connected
    are skipped, which does not change the classes.
    """
    spark = documents.sparkSession
    sketch = partial(
        shingles.sketch_texts, width=settings.shingle_words, seed=settings.seed
    )
    texts = stage(
        select_text_batches(documents, text_key())
        .mapInArrow(sketch, "doc_id bigint, text_key bigint, sketch binary")
        .where(col("sketch").isNotNull())
        .groupBy("text_key", "sketch")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"))
    )
    depth = settings.depth(texts.count())
    copy_counts = texts.select("text_key", "n_copies")
    buckets = stage_result(
        spark,
        lambda: _build_initial_buckets(
            texts.select("text_key", "sketch"), settings, depth
        ),
    )
    clusters = extract_dense_clusters(
        buckets, settings.family_size, settings.threshold / 2, settings.min_agreement()
    )
    members = stage(copy_counts.join(clusters.members.hint("merge"), "text_key"))
    cluster_links = link_cluster_members(
        documents,
        members,
        settings.shingle_words,
        settings.threshold,
        count_links or keep_links,
        keep_links,
    )

    leaves = stage_result(
        spark, lambda: _build_leaf_buckets(clusters.remaining, settings, depth)
    )
    candidates = stage_result(
        spark, lambda: _generate_candidate_pairs(leaves, settings)
    )
    link_columns = (
        shingles.LINK_RESULT_SCHEMA.names if keep_links else _LINK_COUNT_COLUMNS
    )
    verified = stage_result(
        spark,
        lambda: _verify_candidates(documents, candidates, copy_counts, settings).select(
            *link_columns
        ),
    )
    link_results = verified.union(cluster_links.verdicts.select(*link_columns))
    class_members = stage_result(
        spark, lambda: _assign_duplicate_classes(texts, link_results)
    )
    class_members = class_members if count_links else class_members.drop("n_links")
    return SimilarityJoin(
        documents, texts, leaves, candidates, cluster_links, link_results, class_members
    )
