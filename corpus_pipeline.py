"""Turn raw documents into training token ids: filter by language, deduplicate, decontaminate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. All but the last return rows
of `docs` unchanged, so every input column passes through regardless of its name. A stage with empty input
returns an empty result.

`python corpus_pipeline.py DATA_DIR OUTPUT` runs the stages as a resumable job.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.chosen_path import join_similar
from halfstar.llm.corpus import files_checksum, read_corpus_table
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.language import LanguageModel, fit_language_model
from halfstar.llm.mixing import mix_sources, round_robin_weights
from halfstar.llm.settings import (
    END_OF_DOCUMENT_ID,
    MIX_BUDGET,
    MIX_MAX_REPEATS,
    MIX_WEIGHTS,
    TOKENIZER_FILE,
)
from halfstar.llm.token_store import TokenStore
from halfstar.llm.tokenizing import Vocabulary
from halfstar.plans.progress import ProgressTracker
from halfstar.session import build_session, create_local_dataframe
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import scratch_path, scratch_scope, stage_result


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose language cannot be identified, using `model` or one fitted on the labeled documents.

    Texts that are null or contain no letters are dropped. A text on which two languages tie is kept, and duplicate
    rows are all kept or all dropped. A null `lang` only excludes a document from training. With neither a model
    nor any labels, every text containing a letter is kept and a warning is issued.
    """
    return (model or fit_language_model(docs)).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates, choosing the smallest id (nulls last).

    Repeated rows count as duplicates. Null and blank texts never match anything and are all kept.
    """
    return join_similar(docs, count_links=False).deduplicated()


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote the benchmark in `sf_dir`, including duplicate rows. Null and empty texts are kept."""
    return find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    ).clean_documents()


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Repeated documents keep their id."""
    return mix_sources(
        docs, round_robin_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_REPEATS
    ).documents()


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to a token store and return each row's position and checksum as read back.

    Null texts are stored as empty texts. Without `store_path`, the store is written to scratch space.
    """
    store = TokenStore(spark, store_path or scratch_path(spark, "tokens"))
    store.replace(docs, Vocabulary.load(TOKENIZER_FILE), END_OF_DOCUMENT_ID)
    return store.checksums()


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_target_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, store_path: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results as Parquet.

    Returns the result of the last stage. Pass `store_path` to keep the token store after the application exits.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *selection_stages, (_, encode) = STAGES
    for _, stage_fn in selection_stages:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return encode(spark, docs, sf_dir, store_path)


def build_corpus(data_dir: str, out: Output) -> DataFrame:
    """Write each stage's result under its name and the token store as `tokens`. Returns `stage` and `n_rows`.

    A rerun after an interruption skips completed stages, unless the input or the configuration has changed.
    """
    spark = out.spark
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    config = (
        MIX_WEIGHTS,
        MIX_BUDGET,
        MIX_MAX_REPEATS,
        TOKENIZER_FILE,
        END_OF_DOCUMENT_ID,
    )
    progress = ProgressTracker(
        out, fingerprint=f"{files_checksum(docs)} {files_checksum(benchmark)} {config}"
    )

    def write_stage(
        name: str, stage_fn: Callable[..., DataFrame], input_df: DataFrame
    ) -> None:
        with scratch_scope(spark):
            out.table(name).replace(stage_fn(spark, input_df, data_dir))

    *selection_stages, (encode_stage_name, encode) = STAGES
    row_counts = [("documents", docs.count())]
    for name, stage_fn in [
        *selection_stages,
        (encode_stage_name, partial(encode, store_path=out.path("tokens"))),
    ]:
        progress.run(name, write_stage, name, stage_fn, docs)
        docs = out.read(name)
        row_counts.append((name, docs.count()))
    return create_local_dataframe(spark, row_counts, "stage string, n_rows bigint")


def main(argv: Sequence[str] | None = None) -> None:
    """Run `build_corpus` and print the row count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training. Rerun to resume."
    )
    parser.add_argument(
        "--master",
        help="where to run, such as local[8]; by default spark-submit decides",
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for each stage's result and the token store"
    )
    args = parser.parse_args(argv)
    build_corpus(args.data_dir, Output(build_session(args.master), args.output)).show()


if __name__ == "__main__":
    main()
