"""Find passages of benchmark items in training documents by winnowing, with built-in functions only.

Every window of words is represented by the smallest hash among its k-grams (Schleimer, Wilkerson and
Aiken, SIGMOD 2003). Neighbouring windows mostly share that fingerprint, so few are kept, yet equal
windows always have equal ones: no shared span as long as a window can be missed. The fingerprints of
documents are joined to those of the items. Each hit is then extended to the windows that it stands
for, these are compared word by word, and overlapping matches are merged into spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from halfstar.llm.corpus import packed, text_key, sanitized_text
from halfstar.operators.joins import Keyed, skew_join, join_lookups
from halfstar.sources.scratch import stage

# A word is a run of ASCII letters, digits and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, where the optimizer might repeat it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _one_based_range(n: Column) -> Column:
    return when(n > 0, sequence(lit(1), n)).otherwise(array().cast("array<int>"))


def _normalized_words() -> Column:
    return regexp_extract_all(
        translate(sanitized_text(), ascii_uppercase, ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def winnow(words: Column, span: int) -> Column:
    """The fingerprints that guarantee to find any `span` shared words.

    Each comes with its `span`, and the `first` and `last` start, from 1, of the windows that chose it.
    """
    gram = min(span, max(2, (span + 1) // 2))
    per_window = span - gram + 1

    def slide(values: Column, width: int, reduce: Callable[[Column], Column]) -> Column:
        return transform(
            _one_based_range(size(values) - width + 1),
            lambda i: reduce(F.slice(values, i, width)),
        )

    def runs(minima: Column) -> Column:
        def describe(firsts: Column) -> Column:
            return transform(
                firsts,
                lambda first, i: struct(
                    lit(span).alias("span"),
                    get(minima, first - 1).alias("fingerprint"),
                    first.alias("first"),
                    coalesce(get(firsts, i + 1) - 1, size(minima)).alias("last"),
                ),
            )

        changes = F.filter(
            _one_based_range(size(minima)),
            lambda i: ~get(minima, i - 1).eqNullSafe(get(minima, i - 2)),
        )
        return _evaluate_once(changes, describe)

    hashes = _evaluate_once(words, lambda bound: slide(bound, gram, xxhash64))
    return _evaluate_once(
        _evaluate_once(hashes, lambda bound: slide(bound, per_window, array_min)), runs
    )


def _merge_windows(windows: Column) -> Column:
    """The maximal runs of words inside any of the `(start, length)` windows, from 0 and end excluded."""

    def spans(hit: Column) -> Column:
        starts = F.filter(hit, lambda word, i: ~get(hit, i - 1).eqNullSafe(word - 1))
        ends = F.filter(hit, lambda word, i: ~get(hit, i + 1).eqNullSafe(word + 1))
        return zip_with(
            starts,
            ends,
            lambda start, end: struct((start - 1).alias("start"), end.alias("end")),
        )

    covered = transform(
        windows,
        lambda window: sequence(
            window["start"], window["start"] + window["length"] - 1
        ),
    )
    return _evaluate_once(sort_array(array_distinct(flatten(covered))), spans)


def _passage_text() -> Column:
    return concat_ws(" ", F.slice("words", col("start"), col("length"))).alias(
        "passage"
    )


@dataclass(frozen=True)
class Contamination:
    """The windows of benchmark items that occur in some documents.

    `matches` has `text_key`, `start`, `length` and `passage` per occurrence, and `item_windows` has
    each distinct `passage` and `item_id`.
    """

    documents: DataFrame
    matches: DataFrame
    item_windows: DataFrame

    def report(self) -> DataFrame:
        """One row per document: `doc_id`, `n_words`, `n_hit`, the hit word `spans`, and `item_ids` as sorted text."""
        windows = self.matches.groupBy("text_key").agg(
            collect_list(struct("start", "length")).alias("windows")
        )
        spans = windows.select(
            "text_key", _merge_windows(col("windows")).alias("spans")
        )
        sources = skew_join(
            self.matches.select("text_key", "passage").distinct(),
            self.item_windows,
            ["passage"],
        )
        items = sources.groupBy("text_key").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        found = stage(spans.join(items, "text_key"))
        n_bytes = (
            found.agg(F.sum(8 * octet_length(to_json(struct("*"))))).first()[0] or 0
        )

        n_words = (
            regexp_count(sanitized_text(), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("n_words")
        )
        counted = self.documents.select("doc_id", text_key(), n_words)
        spans = coalesce("spans", array().cast(_SPANS_TYPE))
        n_hit = aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda total, span: total + span["end"] - span["start"],
        )
        return join_lookups(
            counted, Keyed(found, "text_key", max_bytes=n_bytes)
        ).select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            spans.alias("spans"),
            coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        )

    def clean_documents(self) -> DataFrame:
        """The documents without any hit, unchanged."""
        contaminated = Keyed(
            stage(self.matches.select("text_key").distinct()), "text_key"
        )
        return join_lookups(
            packed(self.documents, text_key()), contaminated, how="left_anti"
        ).select("row.*")


def _match_fingerprints(
    documents: DataFrame, items: DataFrame, spans: Sequence[int]
) -> DataFrame:
    """The fingerprints of each distinct text that some item has too."""
    own = coalesce(
        *(when(col("span") == span, winnow(col("words"), span)) for span in spans)
    )
    wanted = stage(items.select(inline(own)).select("span", "fingerprint").distinct())
    every = _evaluate_once(
        _normalized_words(),
        lambda words: concat(*(winnow(words, span) for span in spans)),
    )
    fingerprints = documents.select(text_key(), every.alias("all")).select(
        "text_key", inline_outer("all")
    )
    return (
        join_lookups(
            fingerprints, Keyed(wanted, "span", "fingerprint"), how="left_semi"
        )
        .drop("fingerprint")
        .distinct()
    )


def _expand_hits_to_windows(
    documents: DataFrame, hits: DataFrame, lengths: dict[int, list[int]]
) -> DataFrame:
    """The windows that the hits stand for, in each length that items found by such a hit have."""
    suspects = Keyed(hits.select("text_key").distinct(), "text_key")
    texts = join_lookups(
        documents.select(text_key(), "text"), suspects, how="left_semi"
    ).dropDuplicates(["text_key"])
    per_text = hits.groupBy("text_key").agg(
        collect_list(struct("span", "first", "last")).alias("hits")
    )
    lengths_of_span = coalesce(
        *(when(col("span") == span, lit(some)) for span, some in lengths.items())
    )
    return (
        texts.join(per_text.hint("merge"), "text_key")
        .select("text_key", _normalized_words().alias("words"), "hits")
        .select("text_key", "words", inline("hits"))
        .withColumn("start", explode(sequence("first", "last")))
        .withColumn("length", explode(lengths_of_span))
        .select("text_key", "start", "length", _passage_text())
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> Contamination:
    """Find every occurrence in `documents` of `window` consecutive words of a benchmark item.

    Words are compared with A-Z in lower case and without ASCII punctuation. An item with fewer words
    is one window, found by a denser winnowing that runs only if there are such items. A null text
    has no words, so it neither hits nor is hit. An item with a null `item_id` hits but is not
    listed, rows with the same `item_id` are listed once, and repeated documents get equal results.
    An empty benchmark hits nothing, and no documents give no rows. A text takes time in proportion to its length.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    length = least(size("words"), lit(window))
    # Short items share a winnowing with those of similar length: that of the next lower power of two.
    span = when(length == window, window).otherwise(
        F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    )
    split = benchmark.select(
        col("item_id").cast("string"), _normalized_words().alias("words")
    )
    items = stage(split.where(length > 0).withColumns({"length": length, "span": span}))
    lengths = dict(items.groupBy("span").agg(collect_set("length")).collect()) or {
        window: [window]
    }

    starts = explode(_one_based_range(size("words") - col("length") + 1))
    item_windows = stage(
        items.withColumn("start", starts)
        .select(_passage_text(), "length", "item_id")
        .distinct()
    )
    hits = stage(_match_fingerprints(documents, items, sorted(lengths)))
    known = Keyed(
        item_windows.select("passage", "length").distinct(), "passage", "length"
    )
    matches = stage(
        join_lookups(
            stage(_expand_hits_to_windows(documents, hits, lengths)),
            known,
            how="left_semi",
        )
    )
    return Contamination(documents, matches, item_windows.drop("length"))
