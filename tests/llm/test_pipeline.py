"""End-to-end and per-stage tests for the corpus pipeline."""

import corpus_pipeline
from airshed.sources.scratch import get_shared_folder, stored
from tests.llm.corpus import ids_to_bytes, checksum, documents, generate_prose
from tests.llm.test_packing import get_fill_levels, expected_chunks
from tests.support import assert_same_rows, values


def test_each_stage_processes_previous_stage_output(spark, byte_vocabulary):
    plain_text, long_text, other_text, null_id_text = (
        generate_prose(n, n) for n in (40, 30_000, 50, 60)
    )
    # This is a fake password used only for testing.
    text_with_secret = f"{other_text} password=hunter2222 it is."
    retained_rows = [(None, null_id_text), (2, f"{plain_text} "), (3, long_text)]
    low_quality_rows = [
        (6, None),
        (7, ""),
        (8, "buy " * 50),
        (9, generate_prose(40).replace(" ", "!! ")),
    ]
    expected_outputs = [
        [
            *retained_rows,
            (5, text_with_secret),
            (4, f"{long_text} Yes."),
            (1, plain_text),
            (3, long_text),
        ],
        [*retained_rows, (5, text_with_secret), (4, f"{long_text} Yes.")],
        [*retained_rows, (5, text_with_secret)],
        [*retained_rows, (5, f"{other_text} password=[REDACTED] it is.")],
    ]
    raw_rows = [
        (1, f"Home | News | Shop\n{plain_text}") if row[0] == 1 else row
        for row in expected_outputs[0]
    ]
    docs_df = documents(spark, [*raw_rows, *low_quality_rows])
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), rows in zip(filter_stages, expected_outputs, strict=True):
        docs_df = stored(stage(spark, docs_df, ""))
        expected = documents(spark, rows)
        assert (docs_df.dtypes, values(docs_df)) == (expected.dtypes, values(expected))

    packed_df = stored(pack(spark, docs_df, ""))
    chunks = expected_chunks(expected_outputs[-1], byte_vocabulary, 2048)
    expected = [(*chunk, ids_to_bytes(ids), checksum(ids)) for *chunk, ids in chunks]
    assert_same_rows(values(packed_df.drop("sequence_id", "offset")), expected)
    assert sum(fill < 2048 for fill in get_fill_levels(packed_df, 2048)) <= 2


def test_empty_input(spark, home):
    documents(spark, []).write.parquet((home / "documents.parquet").path)
    assert values(corpus_pipeline.run(spark, home.path)) == []


def test_run_cleans_up_intermediate_outputs(spark, home):
    source = home / "documents.parquet"
    documents(
        spark,
        [(1, generate_prose(40)), (2, generate_prose(40)), (3, generate_prose(50, 3))],
    ).write.parquet(source.path)
    existing_entries = set(get_shared_folder(spark).names())
    packed_df = corpus_pipeline.run(spark, home.path)
    (new_entry,) = set(get_shared_folder(spark).names()) - existing_entries
    assert new_entry.startswith("best_fit_packing")
    assert (values(packed_df, "doc_id"), spark.read.parquet(source.path).count()) == (
        [1, 3],
        3,
    )
