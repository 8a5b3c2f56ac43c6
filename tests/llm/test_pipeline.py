from collections import Counter

import pytest

from corpus_pipeline import STAGES, balance_sources, run
from tests.llm.corpus import documents, generate_prose, with_edge_case_rows, split_words


def test_each_stage_consumes_previous_stage_output(spark, dice, tmp_path):
    clean_texts = [generate_prose(dice, 120) for _ in range(150)]
    passage = generate_prose(dice, 45)
    one_line = generate_prose(dice, 200, 200)
    # Synthetic documents designed to be rejected, trimmed, emptied or flagged as near-duplicates.
    dirty_texts = [
        "spam " * 80,
        f"{generate_prose(dice, 90)}\n{passage}",
        f"{passage}\n{generate_prose(dice, 90)}",
        clean_texts[9],
    ]
    rows = with_edge_case_rows([*clean_texts, *dirty_texts, one_line, f"{one_line} lo"])
    docs_df = documents(
        spark,
        rows,
        source=[["big", "big", "big", "small", None][i % 5] for i in range(len(rows))],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    packed_rows = run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name)) for name, _ in STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    accepted, trimmed, deduplicated, mixed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )
    assert accepted.keys() == {*range(150), *range(151, 156), None}
    assert accepted.keys() - trimmed.keys() == {153, None}
    assert passage in trimmed[151].text and len(split_words(trimmed[152].text)) == 90
    assert all(row.n_chars == len(row.text) for row in trimmed.values())
    assert trimmed.keys() - deduplicated.keys() == {155} and stage_dfs[
        2
    ].count() == len(deduplicated)
    assert {
        deduplicated[doc_id].source for doc_id in deduplicated.keys() - mixed.keys()
    } >= {"big"}
    assert (
        sum(row.source == "big" for row in mixed.values())
        < 0.55 * len(mixed)
        < 0.55 * 0.85 * len(deduplicated)
    )
    assert sorted(row.doc_id for row in packed_rows) == sorted(mixed)


@pytest.mark.parametrize("stage", dict(STAGES[1:]).values())
def test_downstream_stages_handle_unfiltered_input(spark, dice, stage):
    docs_df = documents(
        spark, with_edge_case_rows([generate_prose(dice, 60), generate_prose(dice, 70)])
    )

    result_df = stage(spark, docs_df, "")

    assert result_df.count() > 0 and (
        result_df.dtypes == docs_df.dtypes or stage is STAGES[-1][1]
    )


@pytest.mark.parametrize(
    ("given", "kept"),
    [
        ({"a": 50, "b": 45, None: 40}, {"a": 50, "b": 45, None: 40}),
        # With two sources, a 63.1% / 36.9% split reaches 95% of the entropy of uniform weights.
        ({"a": 80, "b": 40}, {"a": 68, "b": 40}),
        ({"a": 99, "b": 1}, {"a": 79, "b": 1}),
    ],
)
def test_only_overrepresented_sources_are_downsampled(spark, dice, given, kept):
    sources = list(Counter(given).elements())
    docs_df = documents(
        spark,
        [(doc_id, generate_prose(dice, 10)) for doc_id in range(len(sources))],
        source=sources,
    )

    mixed = balance_sources(spark, docs_df, "").collect()

    assert Counter(row.source for row in mixed) == kept and len(
        {row.doc_id for row in mixed}
    ) == len(mixed)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))

    assert run(spark, str(tmp_path)).count() == 0
