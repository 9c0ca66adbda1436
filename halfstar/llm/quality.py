"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the rules, the host is blocked and its remaining documents are
rejected too. Raw failure rates would block a small host for a single bad page, so each rate is
shrunk towards a beta prior estimated from all hosts (empirical Bayes).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_replace,
    try_divide,
    try_parse_url,
    var_samp,
    when,
)

from halfstar.llm.arrays import (
    Words,
    as_numpy,
    lengths_to_segment_ids,
    segment_sums,
    rebatch_by_text_size,
)
from halfstar.llm.corpus import WORD_PATTERN, select_text_batches
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.sources.scratch import stage

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Markup and formatting characters that are rare in prose.
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Bounds on the prior strength, in documents. The minimum matches a uniform prior; the maximum
# still lets a large host's own data outweigh the prior.
PRIOR_STRENGTH_LIMITS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document metrics and host failure rates."""

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_repeated_lines_per_word: float = 0.1
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over `METRIC_COLUMNS`."""
        n_words = col("n_words")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeated_word_percent * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "repeated_lines": col("n_dup_lines")
            > self.max_repeated_lines_per_word * n_words,
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterized by mean and strength (alpha + beta)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats_df: DataFrame) -> "BetaPrior":
        """Fit the prior to `n_failed / n_documents` by the method of moments, correcting for sampling variance.

        Hosts are weighted equally, so the largest cannot dominate the prior. If the variance between
        hosts does not exceed sampling noise, or cannot be estimated, the maximum strength is used.
        """
        rate = col("n_failed") / col("n_documents")
        # Single-document hosts contribute to the mean, but would only add noise to the variance.
        size = nullif("n_documents", lit(1))
        multi_doc_rate = col("n_failed") / size
        dispersion = try_divide(
            var_samp(multi_doc_rate), avg(multi_doc_rate) * (1 - avg(multi_doc_rate))
        )
        mean, correlation = host_stats_df.agg(
            avg(rate), (dispersion - avg(1 / size)) / (1 - avg(1 / size))
        ).first()
        min_strength, max_strength = PRIOR_STRENGTH_LIMITS
        if correlation is None or correlation <= 0:
            return cls(mean or 0.0, max_strength)
        return cls(mean, min(max(1 / correlation - 1, min_strength), max_strength))

    def shrink(self, n_failed: Column, n_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.mean * self.strength) / (n_documents + self.strength)


@dataclass(frozen=True)
class QualityReport:
    """Per-document and per-host quality results, with the prior used to smooth host failure rates."""

    documents: DataFrame
    hosts: DataFrame
    prior: BetaPrior


def extract_domain(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading `www.` or `m.`, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct `(left, right)` pair."""
    return as_numpy(
        pc.dictionary_encode(pa.array(left.astype(np.int64) << 32 | right)).indices
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    word_ids = words.ids
    doc_indices = lengths_to_segment_ids(words.counts)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    ngram_ids = doc_indices[starts]
    for offset in range(3):
        ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + offset])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(word_ids), dtype=bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_covered, words.offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_doc = pc.split_pattern(texts, "\n")
    lines = lines_per_doc.flatten()
    has_word = as_numpy(pc.match_substring_regex(lines, WORD_PATTERN))
    doc_indices = lengths_to_segment_ids(as_numpy(lines_per_doc.value_lengths()))[
        has_word
    ]
    line_ids = _factorize_pairs(
        doc_indices, as_numpy(pc.dictionary_encode(lines).indices)[has_word]
    )
    first_occurrences = np.unique(line_ids, return_index=True)[1]
    return np.bincount(np.delete(doc_indices, first_occurrences), minlength=len(texts))


def _compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, 2**19):
        words = Words.of(batch["text"])
        metrics = [
            words.counts,
            words.total(pc.utf8_length(words.vocabulary)),
            words.total(pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)),
            _count_duplicate_lines(batch["text"]),
            _count_repeated_words(words),
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["host"], *metrics],
            ["doc_id", "host", *METRIC_COLUMNS],
        )


def evaluate_quality(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> QualityReport:
    """Apply the rules to each document, aggregate failures by host, and join the host results back.

    The report's `documents` has one row per input row: `doc_id`, `host`, the `METRIC_COLUMNS`,
    `failed_rules`, `host_failure_rate`, `host_blocked` and `kept`, which is true if no rule failed
    and the host is not blocked. `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words covered by a trigram that occurs more than once.

    Null or empty text has no words and fails as too short. A document with a null host is evaluated
    on its text alone. Duplicate rows each count towards their host, and a rate equal to the threshold
    passes. Empty input returns no rows. Text is read once and never shuffled; n words take O(n log n) time.
    """
    host = col(host) if isinstance(host, str) else host
    texts_df = select_text_batches(documents, host.cast("string").alias("host"))
    schema = ", ".join(
        ["doc_id bigint", "host string", *(f"{name} bigint" for name in METRIC_COLUMNS)]
    )
    failures = rules.failures()
    failed_rules = array_compact(
        array(*(when(failed, name) for name, failed in failures.items()))
    )
    metrics_df = stage(texts_df.mapInArrow(_compute_metrics, schema)).withColumn(
        "failed_rules", failed_rules
    )
    has_failed = F.size("failed_rules") > 0

    host_stats_df = stage(
        metrics_df.where(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_documents"),
            count_if(has_failed).alias("n_failed"),
            *(
                count_if(failed).alias(f"n_failed_{name}")
                for name, failed in failures.items()
            ),
        )
    )
    prior = BetaPrior.fit(host_stats_df)
    rate = prior.shrink(col("n_failed"), col("n_documents"))
    hosts_df = host_stats_df.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )

    joined_df = join_lookups(
        metrics_df,
        Keyed(hosts_df.select("host", "host_failure_rate", "host_blocked"), "host"),
    )
    blocked = coalesce("host_blocked", lit(False))
    return QualityReport(
        joined_df.withColumns(
            {"host_blocked": blocked, "kept": ~has_failed & ~blocked}
        ),
        hosts_df,
        prior,
    )
