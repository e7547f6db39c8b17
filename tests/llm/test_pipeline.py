"""Per-stage and end-to-end tests for the corpus pipeline."""

import corpus_pipeline
from footfall.llm.pii_rules import find_rule_spans
from footfall.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from footfall.plans.bounded import create_local_df
from footfall.sources.tables import write_table
from tests.helpers import sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_texts,
    with_conflicting_columns,
)


def test_each_stage_produces_expected_output(
    spark, corpus_folder, tmp_path, public_tokenizer
):
    tables = [read_corpus_table(spark, corpus_folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(tables[-1].columns) == DOCUMENT_COLUMNS
        tables.append(
            write_table(stage(spark, tables[-1], corpus_folder), f"{tmp_path}/{name}")
        )
    raw, filtered, deduped, redacted, mixed = (
        {row.doc_id: row.text for row in table.collect()} for table in tables[:5]
    )

    labels = read_corpus_table(spark, corpus_folder, "labels").collect()
    is_retained = [
        row.doc_id in filtered
        for row in labels
        if row.quality and len(raw[row.doc_id].split()) >= 20
    ]
    assert (
        sum(is_retained) > 0.9 * len(is_retained)
        and sum(row.doc_id in filtered for row in labels if not row.quality) <= 2
    )
    assert deduped.items() < filtered.items() and len(set(deduped.values())) == len(
        deduped
    ) < len(set(filtered.values()))
    assert redacted.keys() == deduped.keys() and any(
        map(find_rule_spans, deduped.values())
    )
    assert (
        not any(map(find_rule_spans, redacted.values()))
        and tables[3].filter("n_chars != length(text)").isEmpty()
    )
    assert mixed.items() < redacted.items()
    assert all(
        row.token_ids == public_tokenizer.encode(mixed[row.doc_id]).ids
        for row in tables[5].collect()
    )
    assert sorted_rows(corpus_pipeline.run(spark, corpus_folder)) == sorted_rows(
        tables[5]
    )


def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, small_folder):
    edge_case_df = with_conflicting_columns(
        create_local_df(
            spark,
            [(*row, None, None, None) for row in make_edge_case_texts()],
            DOCUMENTS_SCHEMA,
        )
    )
    counts = {
        name: len(stage(spark, edge_case_df, small_folder).collect())
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts["near_dedup"] == 13 and counts["pii"] == counts["bpe_encoding"] == 20
    assert 0 < counts["quality_rules"] <= 10 and 0 < counts["source_mixing"] <= 20
    assert all(
        stage(spark, edge_case_df.limit(0), small_folder).collect() == []
        for _, stage in corpus_pipeline.STAGES
    )
