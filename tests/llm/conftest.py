import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.corpus import SCHEMAS
from halfstar.sources.tables import table_path
from tests.llm.corpora import make_document_rows, make_edge_case_rows, prose


@pytest.fixture(scope="session")
def write_corpus(spark, tmp_path_factory):
    """Return a function that writes rows as Parquet tables in a new data folder."""

    def write(**tables) -> str:
        folder = str(tmp_path_factory.mktemp("corpus"))
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name, [])
            ]
            pq.write_table(pa.Table.from_pylist(rows, schema), table_path(folder, name))
        return folder

    return write


@pytest.fixture(scope="session")
def odd_corpus(write_corpus) -> str:
    rng = random.Random(1)
    texts = [prose(rng, 80) for _ in range(20)]
    benchmark = [
        (1, texts[0][:120]),
        (None, texts[1]),
        (10, "TWO, words"),
        (10, "two words"),
        (2, None),
        (3, "..."),
    ]
    labels = [
        (0, 1, 1),
        (1, None, None),
        (None, 1, 1),
        (2, 1, 0),
        (2, 1, 0),
        (9000, 0, 1),
        (777, 1, 0),
    ]
    return write_corpus(
        documents=[*make_document_rows(texts), *make_edge_case_rows()],
        benchmark=benchmark,
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(write_corpus) -> str:
    return write_corpus()
