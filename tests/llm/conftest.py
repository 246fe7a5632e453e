from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.session import map_in_parallel
from tests.llm.made_up import Doc, make_adversarial_documents, table


class Corpus(NamedTuple):
    """A source directory and the documents it contains."""

    folder: str
    docs: list[Doc]


def write_corpus(source_dir: Path, docs: list[Doc]) -> Corpus:
    """Write the documents and their quality labels, including some null and conflicting labels.

    Every other document gets a label, which is positive if its text has more than 15 distinct characters.
    """
    labels = [
        {"doc_id": doc.doc_id, "quality": int(len(set(doc.text or "")) > 15)}
        for doc in docs[::2]
    ]
    labels += [
        {"doc_id": doc.doc_id, "quality": quality}
        for doc in docs[:3]
        for quality in (None, 0, 1)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(table(docs), source_dir / "documents.parquet", row_group_size=50)
    pq.write_table(pa.Table.from_pylist(labels, schema), source_dir / "labels.parquet")
    return Corpus(str(source_dir), docs)


def read_corpus(source_dir: Path) -> Corpus:
    rows = pq.read_table(
        source_dir / "documents.parquet", columns=list(Doc._fields)
    ).to_pylist()
    return Corpus(str(source_dir), [Doc(**row) for row in rows])


@pytest.fixture(scope="session")
def small_corpus(data_dir):
    return read_corpus(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def corpus(data_dir):
    return read_corpus(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def hostile_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("hostile corpus"), make_adversarial_documents()
    )


@pytest.fixture(scope="session")
def on_every_corpus(spark, small_corpus, hostile_corpus, tmp_path_factory):
    """Return a function that runs a check in parallel on the sample, adversarial, all-null and empty corpora."""
    null_corpus = write_corpus(
        tmp_path_factory.mktemp("nulls"), [Doc(None, None, None, None)] * 3
    )
    empty_corpus = write_corpus(tmp_path_factory.mktemp("nothing"), [])
    corpora = [small_corpus, hostile_corpus, null_corpus, empty_corpus]
    return lambda check: map_in_parallel(
        spark, lambda index: check(*corpora[index]), range(len(corpora))
    )
