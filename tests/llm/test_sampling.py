import pytest
from pyspark.sql.functions import col, xxhash64

from halfstar.llm.corpus import hash_sample
from tests.helpers import to_tuples
from tests.llm.corpora import with_duplicates


@pytest.mark.parametrize("size", [1, 50, 20_000])
def test_hash_sample_returns_distinct_rows_with_lowest_hashes(spark, size):
    df = spark.range(601).select(col("id").cast("string").alias("text"))
    hashes = dict(to_tuples(df.select("text", xxhash64("text"))))
    expected = [
        (text,) for text in sorted(hashes, key=lambda text: hashes[text] % 2**64)[:size]
    ]
    assert (
        to_tuples(hash_sample(df, size))
        == to_tuples(hash_sample(with_duplicates(df), size))
        == expected
    )


def test_empty_input_returns_empty_sample(spark):
    assert to_tuples(hash_sample(spark.range(0), 5)) == []
