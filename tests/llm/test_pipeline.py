from collections import Counter

from pyspark.sql.functions import size

import corpus_pipeline
from quayside.llm.documents import read_documents, read_labels, store
from quayside.llm.pieces import decode_documents
from tests.comparison import assert_rows
from tests.llm.brute_force import (
    fingerprint,
    find_connected_components,
    repeated_lines,
    compute_source_targets,
    words,
)


def test_each_stage_processes_previous_stage_output(spark, small_corpus):
    docs_df = read_documents(spark, small_corpus.folder)
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        outputs.append(
            store(
                stage(spark, outputs[-1] if outputs else docs_df, small_corpus.folder)
            )
        )
        assert outputs[-1].dtypes == docs_df.dtypes
    filtered, line_deduped, doc_deduped, mixed = (
        output_df.collect() for output_df in outputs
    )

    kept_ids = {row.doc_id for row in filtered}
    counts = Counter(
        (row.quality, row.doc_id in kept_ids)
        for row in read_labels(spark, small_corpus.folder).collect()
    )
    assert not counts[1, False] and counts[0, False] > 3 * counts[0, True]

    assert {row.doc_id for row in line_deduped} == kept_ids
    assert any(repeated_lines(filtered).values()) and not any(
        repeated_lines(line_deduped).values()
    )

    assert set(doc_deduped) < set(line_deduped)
    assert len(doc_deduped) == len(
        find_connected_components(fingerprint(row.text) for row in line_deduped)
    )

    for source, target in compute_source_targets(doc_deduped).items():
        assert (
            abs(
                sum(len(words(row.text)) for row in mixed if row.source == source)
                - target
            )
            <= 0.5
        )

    decoded_df = decode_documents(corpus_pipeline.run(spark, small_corpus.folder))
    assert_rows(
        decoded_df.select("doc_id", "decoded"),
        [(row.doc_id, row.text) for row in mixed],
    )


def test_pipeline_handles_every_corpus(spark, on_every_corpus):
    def check(folder, docs):
        rows = (
            corpus_pipeline.run(spark, folder)
            .select("doc_id", "n_tokens", size("ids"))
            .collect()
        )
        assert bool(rows) == any(doc.text for doc in docs)
        assert all(
            doc_id in {doc.doc_id for doc in docs} and 1 < n_tokens == n_ids
            for doc_id, n_tokens, n_ids in rows
        )

    on_every_corpus(check)
