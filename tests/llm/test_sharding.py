import zlib
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.llm.documents import read_documents
from quayside.llm.sharding import assign_shards, document_shards, write_shards
from tests.comparison import assert_rows
from tests.llm.made_up import Doc, to_dataframe


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_every_document_has_a_slot_and_shards_are_balanced(spark, on_every_corpus):
    def check(folder, docs):
        rows = document_shards(spark, folder).collect()
        texts = [(doc.doc_id, (doc.text or "").encode()) for doc in docs]
        assert_rows(
            [
                (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
                for row in rows
            ],
            [
                (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
                for doc_id, text in texts
            ],
        )
        mean_size = sum(row.size for row in rows) / 8
        for shard, shard_rows in group_by_shard(rows).items():
            assert 0 <= shard < 8
            assert abs(sum(row.size for row in shard_rows) - mean_size) <= max(
                0.1 * mean_size, *(r.size for r in rows)
            )

    on_every_corpus(check)


def test_kd_tree_splits_along_widest_dimension(spark):
    coordinates = "id % 40 AS x", "id div 40 * 1e6 AS y"
    grid_df = spark.range(1600).selectExpr(
        "id AS doc_id", "lpad(id, 9, '0') AS text", *coordinates
    )
    shards_df = assign_shards(grid_df, target_bytes=1000, dimensions=["x", "y"])
    bbox_df = shards_df.groupBy("shard").agg(
        F.min("x"), F.max("x"), F.min("y") / 1e6, F.max("y") / 1e6, F.sum("size")
    )
    expected = [
        (x, x + 9, float(y), y + 9.0, 1000)
        for x in range(0, 40, 10)
        for y in range(0, 40, 10)
    ]
    assert_rows(bbox_df.drop("shard"), expected)


def test_small_groups_are_colocated_and_oversized_group_is_split(spark):
    docs = [
        Doc(doc_id, f"{doc_id // 3:05}", source=str(doc_id % 3))
        for doc_id in range(900)
    ]
    docs += [Doc(7, "huge!")] * 600
    shards = group_by_shard(
        assign_shards(to_dataframe(spark, docs), shards=5).collect()
    )
    assert sorted(shards) == list(range(5)) and all(
        abs(len(shard_rows) - 300) <= 3 for shard_rows in shards.values()
    )
    texts = [{row.text for row in shard_rows} for shard_rows in shards.values()]
    assert set().union(*(left & right for left, right in combinations(texts, 2))) == {
        "huge!"
    }


def test_writes_documents_in_slot_order_regardless_of_partitioning(
    spark, small_corpus, tmp_path
):
    docs_df = read_documents(spark, small_corpus.folder)
    write_shards(assign_shards(docs_df, shards=3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select(docs_df.columns), docs_df)
    assert_rows(
        written_df,
        assign_shards(docs_df.repartition(5), shards=3).select(written_df.columns),
    )
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(slots_per_file) == 3 and all(
        slots == list(range(len(slots))) for slots in slots_per_file
    )


@pytest.mark.parametrize(
    "options", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 5}]
)
def test_requires_exactly_one_of_shards_or_target_bytes(spark, options):
    with pytest.raises(ValueError, match="either shards or target_bytes"):
        assign_shards(to_dataframe(spark, []), **options)
