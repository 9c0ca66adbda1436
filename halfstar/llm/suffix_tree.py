"""Score documents with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

The tree grows one token of context at a time. A context is a candidate if it is frequent, and is kept if
its next-token distribution diverges from that of its suffix. A token is then predicted from the
longest suffix of its history that is in the tree:

    p(w | s) = weight(s) * count(s, w) / count(s) + (1 - weight(s)) * p(w | suffix of s)
    p(w)     = (count(w) + k) / (N + k * (V + 1))

The contexts, their weights and the counts of the *cells* (context-word pairs (s, w)) grow with the corpus,
so they stay distributed. Documents are packed into blocks. Each block sends its distinct cells and local
counts to the shards that own them and receives the global totals, which determine the cells that become
the next level's contexts. Pre-aggregating per block keeps even the most common word from causing a hot shard.
Requests and replies are bundled, so the shuffled row count is linear in the number of blocks, not quadratic.

Cells are partitioned by context, so a shard can test each context locally and reply with its weight. Only a
hot context that would fill much of a shard is *salted* (spread across all shards), and its partial gains
are aggregated afterwards.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import (
    Words,
    as_numpy,
    unique_with_inverse,
    find_indices,
    hash_strings,
    build_list_array,
    lengths_to_offsets,
    is_run_start,
    rebatch_by_text_size,
)
from halfstar.llm.bundles import BUNDLE_SCHEMA, ShuffleRoute, deserialize_bundles
from halfstar.llm.corpus import BATCH_BYTES, select_text_batches
from halfstar.llm.packing import compress, decompress, decode_varints, encode_varints
from halfstar.session import create_local_dataframe
from halfstar.sources.scratch import stage

# Candidate interpolation weights. The best one is selected per context.
INTERPOLATION_WEIGHTS = (0.02, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 0.98)

# A pruned context has weight 0, so it backs off entirely to its suffix.
_WEIGHT_BY_CHOICE = np.array([0, *INTERPOLATION_WEIGHTS])
# Exclusive upper bounds on salted contexts at each depth, per shard and in total. Neither affects results.
_SALTED_CONTEXTS_PER_SHARD = 16
_MAX_SALTED_CONTEXTS = 2**20
# Words never contain whitespace, so none can collide with the end-of-document token.
_END_TOKEN = "\n"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_GAIN_COLUMNS = [f"gain_{i}" for i in range(len(INTERPOLATION_WEIGHTS))]
_BLOCK_SCHEMA = "doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, hashes binary, words binary, tokens binary"
_ADDRESS_FIELDS = {"shard": pa.int64(), "block": pa.int64()}
_WORD_REQUEST_SCHEMA = pa.schema(
    {**_ADDRESS_FIELDS, "hashes": pa.binary(), "counts": pa.binary()}
)
# A request encodes four integers per context and three per cell.
_CELL_REQUEST_SCHEMA = pa.schema(
    {
        **_ADDRESS_FIELDS,
        **dict.fromkeys(
            ["contexts", "n_cells", "context_counts", "suffix_counts"], pa.binary()
        ),
        **dict.fromkeys(["words", "counts", "after_suffix"], pa.binary()),
    }
)
# A shard emits three kinds of rows: reply bundles, shard statistics, and partial gains for salted contexts.
_SHARD_RESULT_SCHEMA = pa.schema(
    {
        **{field.name: field.type for field in BUNDLE_SCHEMA},
        **dict.fromkeys(["n_words", "n_candidates", "n_kept"], pa.int64()),
        **{"context": pa.int64(), **dict.fromkeys(_GAIN_COLUMNS, pa.float64())},
    }
)
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "base_score double, score double, mean_context_length double"
)


@dataclass(frozen=True)
class TreeSettings:
    """Training settings for the suffix tree.

    A candidate context has at most `max_depth` tokens and precedes at least `min_context_count` training
    tokens, regardless of corpus size. It is kept if its count times its divergence is at least
    `min_divergence` nats. `smoothing` is the add-k constant. `block_bytes` sets the input size per task, and
    `fan_out` limits the rows that a task emits. Neither affects results.
    """

    max_depth: int = 3
    min_context_count: int = 5
    min_divergence: float = 5.0
    smoothing: float = 0.1
    block_bytes: int = BATCH_BYTES
    fan_out: int = 1000

    def __post_init__(self) -> None:
        if self.min_context_count < 2 or self.smoothing <= 0 or self.fan_out < 2:
            raise ValueError(
                "need min_context_count >= 2, smoothing > 0 and fan_out >= 2"
            )


@dataclass(frozen=True)
class LevelStats:
    """Counts of tested and kept contexts at one depth, plus the IDs and weights of the salted contexts."""

    n_candidates: int
    n_kept: int
    spread_contexts: np.ndarray
    spread_weights: np.ndarray


@dataclass(frozen=True)
class TreeScores:
    """Document scores and per-level tree statistics, starting at depth 1 (single-token contexts)."""

    scores: DataFrame
    levels: Sequence[LevelStats]
    train_tokens: int
    train_vocabulary: int


@dataclass(frozen=True)
class _ShardingPlan:
    """Partitioning and routing parameters shared by all blocks and shards."""

    settings: TreeSettings
    n_train: int
    n_shards: int

    @property
    def requests(self) -> ShuffleRoute:
        return ShuffleRoute("block", "shard", self.n_shards, self.settings.fan_out)

    @property
    def replies(self) -> ShuffleRoute:
        return ShuffleRoute("shard", "block", self.n_shards, self.settings.fan_out)

    def is_frequent(self, counts: np.ndarray) -> np.ndarray:
        return counts >= self.settings.min_context_count

    def is_spread(self, counts: np.ndarray) -> np.ndarray:
        return counts > self.n_train // min(
            _SALTED_CONTEXTS_PER_SHARD * self.n_shards, _MAX_SALTED_CONTEXTS
        )


def _run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def _scatter(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    """Scatter `values` into a zero-filled array at `indices`. Values that share an index must be equal."""
    result = np.zeros(size, values.dtype)
    result[indices] = values
    return result


def _decode_int64(messages: pa.ChunkedArray) -> np.ndarray:
    return decode_varints(messages)[0].view(np.int64)


def _delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode each ascending run as one varint message. Deltas take fewer bytes than the raw values."""
    deltas = np.diff(values, prepend=values.dtype.type(0))
    run_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[run_starts] = values[run_starts]
    return encode_varints(deltas, offsets)


def _delta_decode(messages: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = decode_varints(messages)
    prefix_sums = lengths_to_offsets(deltas.view(np.int64))
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def _make_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, block_bytes):
        words = Words.of(pc.ascii_lower(batch["text"]))
        hashes = np.append(
            hash_strings(words.vocabulary), hash_strings(pa.array([_END_TOKEN]))
        )
        tokens = np.insert(words.ids, words.offsets[1:], len(hashes) - 1)
        hashes, hash_indices = np.unique(hashes, return_inverse=True)
        # Assign word IDs by frequency so that they compress better.
        frequency_order = np.argsort(-np.bincount(tokens), kind="stable")
        list_offsets = np.array([0, len(batch)])
        block = {
            "doc_ids": build_list_array(batch["doc_id"], list_offsets),
            "held_out": build_list_array(batch["held_out"], list_offsets),
            "lengths": build_list_array(words.counts + 1, list_offsets),
            "hashes": [compress(hashes)],
            "words": [compress(hash_indices[frequency_order])],
            "tokens": [compress(np.argsort(frequency_order)[tokens])],
        }
        yield pa.record_batch(block)


class _TokenBlock:
    """The concatenated tokens of a block's documents, with an end token after each document.

    Each token is an index into the block's sorted word hashes.
    """

    def __init__(self, rows: pa.RecordBatch | pa.Table, row_index: int) -> None:
        self.number = rows["block"][row_index].as_py()
        self.held_out = as_numpy(rows["held_out"][row_index].values)
        self.lengths = as_numpy(rows["lengths"][row_index].values)
        self.firsts = lengths_to_offsets(self.lengths)[:-1]
        self.is_training = np.repeat(~self.held_out, self.lengths)
        words, tokens = (
            decompress(rows[name][row_index].as_py()).view(np.int64)
            for name in ("words", "tokens")
        )
        self.tokens = words.astype(np.int32)[tokens]

    def addresses(self, shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return shards, np.full(len(shards), self.number)


class _TreeTraversal:
    """Traverses the tree level by level, tracking a block's distinct cells in request order.

    `positions` indexes the tokens whose history ends in a candidate context, and `places` maps each to its cell.
    The other arrays are indexed by cell. A context's ID is assigned by the shard that counted it as a cell.
    """

    def __init__(
        self, block: _TokenBlock, replies: pa.Table, plan: _ShardingPlan
    ) -> None:
        self._block = block
        self._replies = replies
        self._plan = plan
        self.depth = 0
        self.words, self.totals = _decode_int64(self.reply("numbers")), _decode_int64(
            self.reply("totals")
        )
        self.shards = self.words % plan.n_shards
        self.context_counts = np.full(len(self.words), plan.n_train)
        self.positions = np.arange(len(block.tokens), dtype=np.int32)
        self.places = block.tokens
        self._word_numbers = self.words[block.tokens]
        # Words arrive sorted by hash, but contexts must be sorted by ID.
        frequent_cells = np.flatnonzero(plan.is_frequent(self.totals))
        self._frequent = frequent_cells[np.argsort(self.words[frequent_cells])]
        self._numbers = self.words[self._frequent]

    def reply(self, column: str) -> pa.ChunkedArray:
        replies = deserialize_bundles(
            self._replies.filter(pc.equal(self._replies["depth"], self.depth))
        )
        return replies[column].take(pc.sort_indices(replies["shard"]))

    def descend(self) -> bool:
        """Advance to the cells that extend this level's frequent cells, and return whether any exist.

        The end token is the context of a document's first word. Contexts never extend into the previous document.
        """
        block = self._block
        plan = self._plan
        frequent_cells = self._frequent
        self.depth += 1
        has_history = np.ones(len(block.tokens), dtype=bool)
        has_history[block.firsts] = self.depth == 1
        positions = self.positions + 1
        positions[positions == len(block.tokens)] = 0
        matches = np.flatnonzero(
            plan.is_frequent(self.totals)[self.places] & has_history[positions]
        )
        self.positions = positions[matches]

        word_bits = int(self._word_numbers.max()).bit_length()
        keys = _scatter(
            np.arange(len(frequent_cells)) << word_bits,
            frequent_cells,
            len(self.totals),
        )[self.places[matches]]
        keys |= self._word_numbers[self.positions]
        keys, cell_indices = unique_with_inverse(keys)
        contexts = keys >> word_bits
        counts = self.totals[frequent_cells]
        shard_dtype = np.min_scalar_type(plan.n_shards)
        shards = self.shards[frequent_cells].astype(shard_dtype)[contexts]
        salted_cells = np.flatnonzero(plan.is_spread(counts)[contexts])
        shards[salted_cells] = (
            shards[salted_cells] + (keys[salted_cells] & 2**word_bits - 1)
        ) % plan.n_shards
        order = np.argsort(shards, kind="stable")
        keys, self.shards = keys[order], shards[order]
        contexts, self.words = keys >> word_bits, keys & 2**word_bits - 1
        self.contexts, self.context_counts = self._numbers[contexts], counts[contexts]
        self.places = _scatter(
            np.arange(len(order), dtype=np.int32), order, len(order)
        )[cell_indices]
        return len(order) > 0

    def receive(self) -> None:
        """Load this level's cell totals and frequent-cell IDs from the shard replies."""
        self.totals = _decode_int64(self.reply("totals"))
        self._frequent = np.flatnonzero(self._plan.is_frequent(self.totals))
        self._numbers, _ = _delta_decode(self.reply("numbers"))


def _build_word_requests(
    batches: Iterator[pa.RecordBatch], plan: _ShardingPlan
) -> Iterator[pa.RecordBatch]:
    """Yield word hashes and their training counts per block and shard. Words are range-partitioned by hash."""
    for batch in batches:
        for row_index in range(len(batch)):
            block = _TokenBlock(batch, row_index)
            hashes = decompress(batch["hashes"][row_index].as_py())
            counts = np.bincount(block.tokens[block.is_training], minlength=len(hashes))
            shards = ((hashes >> 32) * np.uint64(plan.n_shards) >> 32).astype(np.int64)
            offsets = _run_offsets(shards)
            messages = _delta_encode(hashes, offsets), encode_varints(counts, offsets)
            requests = pa.table(
                [*block.addresses(shards[offsets[:-1]]), *messages],
                schema=_WORD_REQUEST_SCHEMA,
            )
            yield from plan.requests.send(requests).to_batches()


def _build_shard_results(
    requests: pa.Table, plan: _ShardingPlan, replies: dict, *extra_results: dict
) -> pa.Table:
    bundles = plan.replies.send(
        pa.table({"shard": requests["shard"], "block": requests["block"], **replies})
    )
    return pa.concat_tables(
        [_SHARD_RESULT_SCHEMA.empty_table(), bundles, *map(pa.table, extra_results)],
        promote_options="default",
    )


def _process_word_requests(requests: pa.Table, plan: _ShardingPlan) -> pa.Table:
    """Sum one shard's word counts and assign word IDs. Frequent words get small IDs, which encode in fewer bytes."""
    hashes, offsets = _delta_decode(requests["hashes"])
    _, word_indices = np.unique(hashes, return_inverse=True)
    totals = np.bincount(word_indices, _decode_int64(requests["counts"])).astype(
        np.int64
    )
    word_ids = (
        np.argsort(np.argsort(-totals, kind="stable")) * plan.n_shards
        + requests["shard"][0].as_py()
    )
    replies = {
        "totals": encode_varints(totals[word_indices], offsets),
        "numbers": encode_varints(word_ids[word_indices], offsets),
    }
    return _build_shard_results(
        requests, plan, replies, {"n_words": [np.count_nonzero(totals)]}
    )


def _build_cell_requests(
    rows: pa.Table, replies: pa.Table, depth: int, plan: _ShardingPlan
) -> pa.Table:
    """Build per-shard requests with a block's cells at `depth`, local counts, and totals for the divergence test."""
    block = _TokenBlock(rows, 0)
    traversal = _TreeTraversal(block, replies, plan)
    for _ in range(depth - 1):
        if not traversal.descend():
            return BUNDLE_SCHEMA.empty_table()
        traversal.receive()
    suffix_cells = _scatter(traversal.places, traversal.positions, len(block.tokens))
    suffix_cell_totals = traversal.totals
    suffix_counts = traversal.context_counts
    if not traversal.descend():
        return BUNDLE_SCHEMA.empty_table()
    suffix_cells = _scatter(
        suffix_cells[traversal.positions], traversal.places, len(traversal.words)
    )

    offsets = _run_offsets(traversal.shards)
    context_runs = _run_offsets(traversal.shards, traversal.contexts)
    run_starts = context_runs[:-1]
    context_offsets = np.searchsorted(context_runs, offsets)
    messages = [
        _delta_encode(traversal.contexts[run_starts], context_offsets),
        encode_varints(np.diff(context_runs), context_offsets),
        encode_varints(traversal.context_counts[run_starts], context_offsets),
        encode_varints(suffix_counts[suffix_cells[run_starts]], context_offsets),
        encode_varints(traversal.words, offsets),
        encode_varints(
            np.bincount(
                traversal.places[block.is_training[traversal.positions]],
                minlength=len(traversal.words),
            ),
            offsets,
        ),
        encode_varints(suffix_cell_totals[suffix_cells], offsets),
    ]
    return plan.requests.send(
        pa.table(
            [*block.addresses(traversal.shards[offsets[:-1]]), *messages],
            schema=_CELL_REQUEST_SCHEMA,
        )
    )


def _compute_gains(
    requests: pa.Table,
    contexts: np.ndarray,
    totals: np.ndarray,
    cell_indices: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Compute a shard's contribution to count(s) * divergence(s) per context, for each of `INTERPOLATION_WEIGHTS`.

    Uses leave-one-out counts, since any sparse context would otherwise appear to diverge. A singleton
    cell therefore has a probability ratio of 0 to its suffix, which smoothing keeps above 0.
    """
    repeated_cells = np.flatnonzero(totals > 1)
    n_singletons = np.bincount(contexts, totals == 1)
    suffix_cell_totals = _scatter(
        _decode_int64(requests["after_suffix"]), cell_indices, len(totals)
    )[repeated_cells]
    contexts, totals = contexts[repeated_cells], totals[repeated_cells]
    excess_ratio = (totals - 1) / (suffix_cell_totals - 1) * scales[contexts] - 1
    repeated_gains = [
        np.bincount(contexts, totals * np.log1p(weight * excess_ratio), len(scales))
        for weight in INTERPOLATION_WEIGHTS
    ]
    return repeated_gains + np.outer(
        np.log1p(np.negative(INTERPOLATION_WEIGHTS)), n_singletons
    )


def _select_weights(gains: np.ndarray, min_divergence: float) -> np.ndarray:
    """Return the `_WEIGHT_BY_CHOICE` index that maximizes each context's gain, or 0 to prune the context."""
    return (1 + gains.argmax(axis=0)) * (gains.max(axis=0) >= min_divergence)


def _aggregate_cells(
    requests: pa.Table, context_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each distinct cell's context and total, each requested cell's index, and the request offsets."""
    words, offsets = decode_varints(requests["words"])
    word_bits = int(words.max()).bit_length()
    keys = words.view(np.int64)
    keys |= np.repeat(
        context_indices.astype(np.int64) << word_bits,
        _decode_int64(requests["n_cells"]),
    )
    keys, cell_indices = unique_with_inverse(keys)
    return (
        keys >> word_bits,
        np.bincount(cell_indices, _decode_int64(requests["counts"])).astype(np.int64),
        cell_indices,
        offsets,
    )


def _process_cell_requests(requests: pa.Table, plan: _ShardingPlan) -> pa.Table:
    """Sum one shard's cell counts, test its contexts, and reply to each block in request order."""
    context_ids, context_offsets = _delta_decode(requests["contexts"])
    context_ids, context_indices = unique_with_inverse(context_ids)
    counts = _scatter(
        _decode_int64(requests["context_counts"]), context_indices, len(context_ids)
    )
    suffix_counts = _scatter(
        _decode_int64(requests["suffix_counts"]), context_indices, len(context_ids)
    )
    contexts, totals, cell_indices, offsets = _aggregate_cells(
        requests, context_indices
    )
    gains = _compute_gains(
        requests, contexts, totals, cell_indices, (suffix_counts - 1) / (counts - 1)
    )
    is_salted = plan.is_spread(counts)
    is_frequent = plan.is_frequent(totals)
    weight_indices = _select_weights(gains, plan.settings.min_divergence) * ~is_salted

    cell_ids = requests["shard"][0].as_py() << 32 | np.cumsum(is_frequent)
    has_id = is_frequent[cell_indices]
    replies = {
        "totals": encode_varints(totals[cell_indices], offsets),
        "numbers": _delta_encode(
            cell_ids[cell_indices[has_id]], lengths_to_offsets(has_id)[offsets]
        ),
        "choices": encode_varints(weight_indices[context_indices], context_offsets),
    }
    shard_stats = {
        "n_candidates": [np.count_nonzero(~is_salted)],
        "n_kept": [np.count_nonzero(weight_indices)],
    }
    partial_gains = {
        "context": context_ids[is_salted],
        **dict(zip(_GAIN_COLUMNS, gains[:, is_salted], strict=True)),
    }
    return _build_shard_results(requests, plan, replies, shard_stats, partial_gains)


def _score(
    rows: pa.Table,
    replies: pa.Table,
    levels: Sequence[LevelStats],
    n_words: int,
    plan: _ShardingPlan,
) -> pa.Table:
    block = _TokenBlock(rows, 0)
    smoothing = plan.settings.smoothing
    traversal = _TreeTraversal(block, replies, plan)
    probability = (
        (traversal.totals + smoothing) / (plan.n_train + smoothing * (n_words + 1))
    )[block.tokens]
    n_known = np.add.reduceat(
        (traversal.totals > 0)[block.tokens], block.firsts, dtype=np.int64
    )
    base_score = np.add.reduceat(np.log10(probability), block.firsts)
    context_length = np.zeros(len(block.tokens), np.int8)
    for level in levels:
        if not traversal.descend():
            break
        traversal.receive()
        weights = np.repeat(
            _WEIGHT_BY_CHOICE[_decode_int64(traversal.reply("choices"))],
            np.diff(_run_offsets(traversal.shards, traversal.contexts)),
        )
        is_salted = plan.is_spread(traversal.context_counts)
        weights[is_salted] = level.spread_weights[
            find_indices(level.spread_contexts, traversal.contexts[is_salted])
        ]
        positions = traversal.positions
        weights = weights[traversal.places]
        probability[positions] += weights * (
            (traversal.totals / traversal.context_counts)[traversal.places]
            - probability[positions]
        )
        context_length[positions[weights > 0]] = traversal.depth
    return pa.table(
        {
            "doc_id": rows["doc_ids"][0].values,
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            "n_known": n_known,
            "base_score": base_score,
            "score": np.add.reduceat(np.log10(probability), block.firsts),
            "mean_context_length": np.add.reduceat(
                context_length, block.firsts, dtype=np.int64
            )
            / block.lengths,
        }
    )


def _stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Stage a DataFrame with eager shuffle cleanup, so that shuffle files do not accumulate across levels."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Stage the blocks and assign consecutive IDs from 0. Collects one count per input partition to the driver."""
    staged = stage(
        blocks.withColumns(
            {"origin": spark_partition_id(), "turn": monotonically_increasing_id()}
        )
    )
    partition_sizes = dict(sorted(staged.groupBy("origin").count().collect()))
    partition_offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0), strict=False
    )
    joined = staged.join(
        broadcast(
            create_local_dataframe(
                blocks.sparkSession, partition_offsets, "origin int, first int"
            )
        ),
        "origin",
    )
    return joined.select(
        *blocks.columns, (col("first") + col("turn") % 2**33).cast("int").alias("block")
    )


def _replies(shard_results: DataFrame, depth: int, plan: _ShardingPlan) -> DataFrame:
    bundles = shard_results.where(col("address").isNotNull()).select(
        BUNDLE_SCHEMA.names
    )
    if len(plan.replies.widths) > 1:
        bundles = _stage_and_clean_shuffle(plan.replies.forward(bundles))
    return bundles.select(
        col("address").alias("block"), "bundle", lit(depth).alias("depth")
    )


def _cogroup_with_replies(
    blocks: DataFrame, replies: DataFrame, plan: _ShardingPlan
) -> PandasCogroupedOps:
    return plan.replies.grouped(blocks.drop("hashes"), "block").cogroup(
        plan.replies.grouped(replies, "block")
    )


def _process_requests(
    requests: DataFrame,
    handler: Callable[[pa.Table, _ShardingPlan], pa.Table],
    plan: _ShardingPlan,
) -> DataFrame:
    shards = plan.requests.grouped(plan.requests.forward(requests), "address")
    shard_results = shards.applyInArrow(
        lambda bundles: handler(deserialize_bundles(bundles), plan),
        from_arrow_schema(_SHARD_RESULT_SCHEMA),
    )
    return _stage_and_clean_shuffle(shard_results)


def _count_words(blocks: DataFrame, plan: _ShardingPlan) -> DataFrame:
    """Count words for the root level and return the results of all shards (`_SHARD_RESULT_SCHEMA`)."""
    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_build_word_requests, plan=plan), from_arrow_schema(BUNDLE_SCHEMA)
    )
    return _process_requests(requests, _process_word_requests, plan)


def _count_level(
    blocks: DataFrame, replies: DataFrame, depth: int, plan: _ShardingPlan
) -> DataFrame:
    """Return shard results (`_SHARD_RESULT_SCHEMA`) for contexts of `depth` tokens, given earlier levels' replies."""
    cogrouped = _cogroup_with_replies(blocks.drop("doc_ids"), replies, plan)
    requests = cogrouped.applyInArrow(
        lambda rows, block_replies: _build_cell_requests(
            rows, block_replies, depth, plan
        ),
        from_arrow_schema(BUNDLE_SCHEMA),
    )
    return _process_requests(requests, _process_cell_requests, plan)


def _evaluate_level(shard_results: DataFrame, min_divergence: float) -> LevelStats:
    """Test salted contexts on their gains summed across shards, and merge their counts with the shard statistics."""
    total_gains = (
        shard_results.where(col("context").isNotNull())
        .groupBy("context")
        .sum(*_GAIN_COLUMNS)
        .toArrow()
    )
    contexts, *gains = (column.to_numpy() for column in total_gains.columns)
    weights = _WEIGHT_BY_CHOICE[_select_weights(np.array(gains), min_divergence)]
    n_candidates, n_kept = (
        total or 0
        for total in shard_results.agg(F.sum("n_candidates"), F.sum("n_kept")).first()
    )
    return LevelStats(
        n_candidates + len(contexts),
        n_kept + int(np.count_nonzero(weights)),
        contexts,
        weights,
    )


def score_with_suffix_tree(
    documents: DataFrame, held_out: Column, settings: TreeSettings = TreeSettings()
) -> TreeScores:
    """Train on the documents for which `held_out` is not true, and score every document.

    Tokens are the ASCII-lowercased words of the text, identified by 64-bit hashes, plus one end token.
    The scores have one row per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in
    training), `mean_context_length`, `base_score` (log10 probability of the text under the unigram
    model at the root) and `score` (log10 probability under the full tree).

    Null text is treated as empty and has only the end token. Duplicate rows are counted separately. Without
    training data all scores are 0, and empty input returns no rows. Ties between weights go to the lower one.
    A document is never split across blocks, and its processing time is roughly linear in its length.
    To score one corpus against another, pass their union and mark the first as held out.
    """
    texts = select_text_batches(documents, held_out.eqNullSafe(True).alias("held_out"))
    blocks = _assign_block_ids(
        texts.mapInArrow(
            partial(_make_blocks, block_bytes=settings.block_bytes), _BLOCK_SCHEMA
        )
    )
    doc_lengths = blocks.select(inline(arrays_zip("held_out", "lengths")))
    totals = doc_lengths.agg(
        F.sum("lengths"), F.sum(when(~col("held_out"), col("lengths")))
    ).first()
    n_tokens, n_train = (total or 0 for total in totals)
    # Give each shard about as many cells as a block has tokens, assuming six bytes per word.
    n_shards = 1 + 6 * n_tokens // settings.block_bytes
    plan = _ShardingPlan(settings, n_train, n_shards)

    shard_results = _count_words(blocks, plan)
    n_words = shard_results.agg(F.sum("n_words")).first()[0] or 0
    levels = []
    replies = _replies(shard_results, 0, plan)
    for depth in range(1, settings.max_depth + 1):
        shard_results = _count_level(blocks, replies, depth, plan)
        level = _evaluate_level(shard_results, settings.min_divergence)
        if not level.n_candidates:
            break
        levels.append(level)
        replies = replies.union(_replies(shard_results, depth, plan))

    cogrouped = _cogroup_with_replies(blocks, replies, plan)
    scores = cogrouped.applyInArrow(
        lambda rows, block_replies: _score(rows, block_replies, levels, n_words, plan),
        _SCORE_SCHEMA,
    )
    return TreeScores(scores, levels, n_train, n_words)
