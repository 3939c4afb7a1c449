import pyarrow.parquet as pq
import pytest


@pytest.fixture(autouse=True)
def few_partitions(setting):
    with setting("spark.sql.shuffle.partitions", "3"):
        yield


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def delivered_rows(corpus_dir):
    table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
