"""Predefined corpus reports that use the default parameters.

Most take `(spark, data_dir)` and read a stored corpus. The others take their inputs as DataFrames.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    col,
    expr,
    format_string,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from halfstar.llm.byte_bpe import ByteBpe
from halfstar.llm.chosen_path import join_similar
from halfstar.llm.collocations import top_collocations
from halfstar.llm.corpus import in_fold, read_corpus_table
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.language import fit_language_model
from halfstar.llm.mixing import mix_sources, round_robin_weights
from halfstar.llm.periodic_runs import collapse_periodic_runs
from halfstar.llm.quality import METRIC_COLUMNS, evaluate_quality
from halfstar.llm.secret_scan import train_secret_filter
from halfstar.llm.settings import (
    BYTE_BPE_FILE,
    COLLOCATIONS_PER_LANGUAGE,
    END_OF_DOCUMENT_ID,
    MIX_BUDGET,
    MIX_MAX_REPEATS,
    MIX_WEIGHTS,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
)
from halfstar.llm.suffix_tree import score_with_suffix_tree
from halfstar.llm.token_counts import apply_edits, count_tokens
from halfstar.llm.token_store import TokenStore
from halfstar.llm.tokenizing import Vocabulary
from halfstar.llm.toxicity import fit_toxicity_model
from halfstar.sources.scratch import scratch_path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document and host filters.

    `base_failed` flags documents that are too short or too repetitive.
    """
    quality_df = evaluate_quality(_read_documents(spark, data_dir)).documents
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repeated_words"])
    ).alias("base_failed")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed,
        "kept",
        failed_rules,
        "host_failure_rate",
        "host_blocked"
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and suffix tree models, with a 10% holdout."""
    result = score_with_suffix_tree(
        _read_documents(spark, data_dir), held_out=in_fold(0, 10)
    )
    train_tokens = lit(result.train_tokens).cast("bigint").alias("train_tokens")
    return result.scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "mean_context_length",
    )


def secret_report(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Score and classify every candidate secret with a random forest trained on labelled findings."""
    return train_secret_filter(findings).scan(documents)


def edited_token_report(documents: DataFrame, edits: DataFrame | Column) -> DataFrame:
    """Return each document's token count before and after the edits, and the number of re-encoded characters."""
    vocabulary = Vocabulary.load(BYTE_BPE_FILE)
    return apply_edits(count_tokens(documents, vocabulary), edits, vocabulary).select(
        "doc_id",
        col("n_tokens_before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_edited"),
        col("n_applied").alias("n_edits"),
        "n_reencoded_chars",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    mix = mix_sources(
        _read_documents(spark, data_dir),
        round_robin_weights(MIX_WEIGHTS),
        MIX_BUDGET,
        MIX_MAX_REPEATS,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.draws.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_language_model(documents.where(~held_out))
    predictions_df = documents.select(
        "doc_id", held_out.alias("held_out"), model.predict().alias("prediction")
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the documents from training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_toxicity_model(
        documents.where(~held_out),
        read_corpus_table(spark, data_dir, "labels").where(~held_out),
    )
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def token_store_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a scratch token store, read it back, and return each document's checksum."""
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    store.replace(
        _read_documents(spark, data_dir),
        Vocabulary.load(TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    return store.checksums()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return join_similar(_read_documents(spark, data_dir)).classes()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, and hash the matching item IDs."""
    report_df = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).report()
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and hashes of its runs and collapsed text.

    Ties go to the first run. `exponent_milli` is that run's repeat count in thousandths.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    # The pattern skips single spaces, which avoids nearly all replacements.
    normalized_text = trim(
        regexp_replace("collapsed", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    collapsed_df = collapse_periodic_runs(documents)
    return collapsed_df.withColumn(
        "top", aggregate("runs", get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token IDs and decoded text."""
    tokenizer = ByteBpe.load(BYTE_BPE_FILE)
    decoded_df = tokenizer.decode(
        tokenizer.encode(_read_documents(spark, data_dir), packed=True)
    )
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded_df.select("doc_id", "n_tokens", *digests, "n_merged")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations for each language.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts, and `n` is the total word count.
    """
    top_df = top_collocations(
        _read_documents(spark, data_dir), COLLOCATIONS_PER_LANGUAGE
    )
    renamed_df = top_df.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )
    return renamed_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
