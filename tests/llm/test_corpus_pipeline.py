"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from clickrank.llm.queries import read_table
from tests.comparing import assert_rows, rows_of
from tests.llm.samples import CONFLICTING_COLUMNS, table, with_conflicting_columns
from tests.llm.test_packing import assert_valid_packing, brute_force, get_placements

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
STAGES = dict(corpus_pipeline.STAGES)


def test_stages_remove_injected_defects_and_rerun_skips_completed_stages(
    spark, small_dir, tmp_path, monkeypatch
):
    # Synthetic data: one clean text, plus one defective text for each cleaning stage.
    clean_text = " ".join(f"the {i} and {i}th" for i in range(3000))
    passage = " ".join(clean_text.split()[100:160])
    overlapping_text = f"This is its own start.\n{passage} And its end."
    bad_texts = [
        "12 34 !!",
        clean_text.replace(" ", ""),
        clean_text.upper() + " more",
        overlapping_text,
    ]
    injected_rows = [
        (doc_id, text, "en", "test", len(text))
        for doc_id, text in enumerate([clean_text, *bad_texts], 9000)
    ]
    docs = read_table(spark, small_dir, "documents").union(
        table(spark, injected_rows, DOCUMENTS_SCHEMA)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    for stage_index, name in enumerate(list(STAGES)[:4]):
        stage_df = spark.read.parquet(str(tmp_path / "out" / f"{name}-*"))
        texts = {row.doc_id: row.text for row in stage_df.collect()}
        assert stage_df.dtypes == docs.dtypes
        assert {doc_id for doc_id in texts if doc_id >= 9000} == {
            9000,
            *range(9002 + stage_index, 9004),
            9004,
        }
    assert (texts[9000], texts[9004]) == (
        clean_text,
        "This is its own start.\nAnd its end.",
    )
    assert (
        stage_df.filter("n_chars != length(text)").isEmpty()
        and len(texts) > 0.8 * docs.count()
    )
    assert_valid_packing(chunks, texts, 4096)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name in STAGES])
    assert sorted(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    ) == sorted(chunks)
    with pytest.raises(ValueError, match="other settings"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path / "out"))


def test_persistent_digest_index_deduplicates_across_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("exact_dedup", STAGES["exact_dedup"])]
    )
    for crawl, rows, expected in [
        ("may", [(1, "old")], [(1, "old")]),
        ("june", [(2, "o ld"), (3, "new")], [(3, "new")]),
    ]:
        table(spark, rows).write.parquet(str(tmp_path / crawl / "documents.parquet"))
        assert_rows(
            corpus_pipeline.run(
                spark, str(tmp_path / crawl), digest_index=str(tmp_path / "digests")
            ),
            expected,
        )


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("language_id", [1, 1, 2, 5, None]),
        ("exact_dedup", [1, 3, 5]),
        ("simhash_near_dedup", [1, 3, 5]),
        ("substring_dedup", [1, 2, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, name, kept_ids
):
    texts = {
        1: "a tie",
        2: "a tie",
        3: "",
        4: None,
        5: "long " * 200_000,
        None: "no id",
    }
    rows = [
        (doc_id, texts[doc_id], "en" if doc_id == 1 else None, None, None)
        for doc_id in (1, *texts)
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    result = STAGES[name](spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert_rows(
        result.drop("text", "lang", "n_chars"),
        [(doc_id, None, *CONFLICTING_COLUMNS) for doc_id in kept_ids],
    )


def test_packing_handles_edge_case_rows(spark):
    texts = {1: "a", 2: None, 3: "long " * 50_000} | dict.fromkeys(
        range(4, 9), "a tie " * 500
    )
    rows = [(*row, None, None, None) for row in [*texts.items(), (1, "a"), (None, "b")]]
    chunks = STAGES["packing"](
        spark, with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)), ""
    ).collect()
    assert_valid_packing(chunks, texts, 4096)
    assert get_placements(chunks) == brute_force(texts, 4096)


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert not rows_of(corpus_pipeline.run(spark, str(tmp_path)))
