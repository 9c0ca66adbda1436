"""Scan documents for credentials and filter out false positives with a random forest.

Permissive regexes find candidates, some of which are labelled manually. The forest is trained on these
findings, using length, character transitions, dictionary words, path and neighbouring words as features.
"""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, left, lit, make_valid_utf8, right, sha2
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType

from halfstar.llm.corpus import hash_sample, select_text_batches
from halfstar.llm.secret_features import (
    CANDIDATE_SCHEMA,
    CONTEXT_CHARS,
    Featurizer,
    extract_candidates,
)
from halfstar.session import create_local_dataframe


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for training the filter on a sample of at most `max_findings` labelled findings."""

    max_findings: int = 20_000
    dictionary_size: int = 10_000
    n_cues: int = 128
    n_trees: int = 40
    max_depth: int = 10
    seed: int = 0


def _text_or_empty(column: Column | str) -> Column:
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def _select_texts_with_path(documents: DataFrame, path: Column | str) -> DataFrame:
    return select_text_batches(documents, _text_or_empty(path).alias("path"))


def find_candidates(documents: DataFrame, path: Column | str = "source") -> DataFrame:
    """Return all candidate secrets in plaintext, with their context, for labelling.

    Each row has `doc_id`, `path`, `kind`, the matched `value`, its zero-based code point offsets `start`
    and `end` (exclusive), and the text `before` and `after` it. Null text has no candidates, a null path
    becomes an empty string, duplicate rows produce duplicate candidates, and empty input returns no
    rows. Each text is scanned once, in linear time.
    """
    return _select_texts_with_path(documents, path).mapInArrow(
        extract_candidates, from_arrow_schema(CANDIDATE_SCHEMA)
    )


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and its featurizer. If `forest` is None, every candidate is classified as a secret."""

    featurizer: Featurizer
    forest: RandomForestClassificationModel | None

    def scan(
        self,
        documents: DataFrame,
        path: Column | str = "source",
        min_score: float = 0.5,
    ) -> DataFrame:
        """Score and classify the candidates that `find_candidates` would return.

        Each row has `doc_id`, `start`, `end`, `kind`, `value_sha256`, `score` and `is_secret`. The
        `min_score` threshold is inclusive. Values are only returned as hashes, and no shuffle is needed.
        """
        featurize = self.featurizer.append_features
        schema = from_arrow_schema(CANDIDATE_SCHEMA).add(
            "features", ArrayType(DoubleType())
        )
        candidates_df = _select_texts_with_path(documents, path).mapInArrow(
            lambda batches: featurize(extract_candidates(batches)), schema
        )
        score = lit(1.0)
        if self.forest is not None:
            candidates_df = self.forest.transform(
                candidates_df.withColumn("features", array_to_vector("features"))
            )
            score = vector_to_array("probability")[1]
        digest = sha2("value", 256).alias("value_sha256")
        scored_df = candidates_df.select(
            "doc_id", "start", "end", "kind", digest, score.alias("score")
        )
        return scored_df.withColumn("is_secret", col("score") >= min_score)


def train_secret_filter(
    findings: DataFrame, settings: ForestSettings = ForestSettings()
) -> SecretFilter:
    """Train a filter on `find_candidates` rows labelled with a boolean `is_secret`.

    Rows with a null label or value are dropped, other nulls become empty strings, and rows are
    deduplicated. Unless both classes are present, no forest is trained and the filter removes nothing.
    """
    labelled_df = findings.dropna(subset=["value", "is_secret"]).select(
        _text_or_empty("path").alias("path"),
        right(_text_or_empty("before"), lit(CONTEXT_CHARS)).alias("before"),
        _text_or_empty("value").alias("value"),
        left(_text_or_empty("after"), lit(CONTEXT_CHARS)).alias("after"),
        col("is_secret").cast("boolean"),
    )
    sample = hash_sample(labelled_df, settings.max_findings).collect()
    featurizer = Featurizer.fit(sample, settings.dictionary_size, settings.n_cues)
    if len({finding.is_secret for finding in sample}) < 2:
        return SecretFilter(featurizer, None)

    rows = [
        (featurizer.features(*candidate), float(is_secret))
        for *candidate, is_secret in sample
    ]
    # Bootstrap samples are drawn per partition, so a single partition makes training reproducible on any cluster.
    training_df = create_local_dataframe(
        findings.sparkSession, rows, "features array<double>, label double"
    ).coalesce(1)
    classifier = RandomForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy="onethird",
        seed=settings.seed,
    )
    return SecretFilter(
        featurizer,
        classifier.fit(training_df.withColumn("features", array_to_vector("features"))),
    )
