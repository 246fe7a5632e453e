"""From raw documents to training tokens, in five stages.

Each stage takes the Spark session, the previous stage's output, and the source directory. All but the last
preserve their input columns. See ``quayside.llm.documents`` for how null ids, duplicate rows and extra
columns are handled, and each operator for stage-specific behavior.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.documents import read_documents, read_labels, store
from quayside.llm.importance import select_quality
from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.mixing import mix_sources
from quayside.llm.pieces import encode_documents, piece_digests
from quayside.llm.simhash import drop_near_duplicates
from quayside.session import build_session


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling. Documents with no tokens are always dropped."""
    return docs.filter(select_quality(docs, read_labels(spark, sf_dir)).contains)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. All rows are retained, even if their text becomes empty."""
    return drop_repeated_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return mix_sources(docs)


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each text with its token ids, their byte offsets, and a digest of the decoded text."""
    return (
        encode_documents(docs, with_decoded=True)
        .withColumns(piece_digests())
        .drop("text", "decoded")
    )


STAGES = [
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens, as Parquet")
    args = parser.parse_args()
    run(build_session("quayside corpus pipeline"), args.source_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
