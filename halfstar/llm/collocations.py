"""Find collocations: phrases that occur far more often than expected if their parts were independent."""

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from halfstar.llm.phrase_counts import PhraseCounts, PhraseSettings, count_phrases
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.sources.scratch import stage

SCORE_SCALE = 1000


def _phrase_word_count() -> Column:
    return size(split("phrase", " "))


def _part(n_words: Column) -> Column:
    """Return the first `n_words` words of `phrase`, or the last `-n_words` if negative."""
    return call_function("substring_index", col("phrase"), lit(" "), n_words)


def _drop_subsumed_phrases(phrases: DataFrame, subsumption_percent: int) -> DataFrame:
    """Drop phrases subsumed by a longer phrase. Checking one-word extensions is sufficient."""
    subphrase = explode(
        array(_part(_phrase_word_count() - 1), _part(1 - _phrase_word_count()))
    ).alias("phrase")
    extensions = phrases.where(_phrase_word_count() > 2).select(
        "lang", subphrase, "count"
    )
    max_extension_counts = extensions.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer_count")
    )
    not_subsumed = 100 * zeroifnull("longer_count") < subsumption_percent * col("count")
    return (
        phrases.join(max_extension_counts.hint("merge"), ["lang", "phrase"], "left")
        .where(not_subsumed)
        .drop("longer_count")
    )


def _score_weakest_splits(phrases: DataFrame, counts: PhraseCounts) -> DataFrame:
    """Score every two-way split of each phrase and keep the lowest-scoring one."""
    splits = phrases.withColumn(
        "cut", explode(sequence(lit(1), _phrase_word_count() - 1))
    )
    splits = splits.withColumns(
        {"left": _part(col("cut")), "right": _part(col("cut") - _phrase_word_count())}
    )
    ngram_counts = counts.words.unionByName(counts.phrases)
    count_lookups = (
        Keyed(ngram_counts.toDF("lang", side, f"{side}_count"), "lang", side)
        for side in ("left", "right")
    )
    # The products can overflow 64 bits. Decimals keep them exact for up to 10^17 words.
    score = expr(
        f"({SCORE_SCALE} * cast(count AS decimal(38)) * n_words) div (cast(left_count AS decimal(38)) * right_count)"
    )
    weakest = F.min(
        struct(score.alias("score"), "cut", "left_count", "right_count")
    ).alias("weakest")
    splits_with_counts = join_lookups(
        splits, *count_lookups, Keyed(counts.totals, "lang")
    )
    group_columns = ("lang", "phrase", "count", "n_words")
    return (
        splits_with_counts.groupBy(*group_columns)
        .agg(weakest)
        .select(*group_columns, "weakest.*")
    )


def score_phrases(counts: PhraseCounts, subsumption_percent: int = 100) -> DataFrame:
    """Return `lang`, `phrase`, `count`, the language's `n_words` and the `score` of each phrase's weakest split.

    Splitting after `cut` words gives parts that occur `left_count` and `right_count` times. The score is
    `SCORE_SCALE` times the ratio of the observed count to the count expected under independence, rounded
    down. Ties go to the earliest split. A phrase is dropped if it is contained in a longer frequent phrase
    with at least `subsumption_percent` percent of its count.
    """
    if subsumption_percent < 1:
        raise ValueError("need absorbing_percent >= 1")
    return _score_weakest_splits(
        stage(_drop_subsumed_phrases(counts.phrases, subsumption_percent)), counts
    )


def top_collocations(
    documents: DataFrame,
    per_language: int,
    settings: PhraseSettings = PhraseSettings(),
    subsumption_percent: int = 100,
) -> DataFrame:
    """Return the top `per_language` rows of `score_phrases` for each language, with a 1-based `rank`.

    Ties are broken by higher count, then by phrase in UTF-8 order. Nulls, duplicate rows and long texts
    are handled as in `count_phrases`. A language without frequent phrases gives no rows, as does empty
    input.
    """

    def top_k_per_group(rows: DataFrame, *partition_columns: Column | str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_columns).orderBy(
                desc("score"), desc("count"), "phrase"
            )
        )
        return rows.withColumn("rank", rank.cast("bigint")).where(
            col("rank") <= per_language
        )

    counts = count_phrases(documents, settings)
    # Take the top k per salt first, so no task sorts a whole language. Both stages sort groups of similar size.
    salt = pmod(
        xxhash64("phrase"),
        lit(1 + isqrt(counts.phrases.count() // max(per_language, 1))),
    )
    return top_k_per_group(
        top_k_per_group(score_phrases(counts, subsumption_percent), "lang", salt),
        "lang",
    )
