"""Test that each corpus pipeline stage handles edge cases and leaves clean documents unchanged."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, replace_words, generate_text
from tillwatch.llm.steps import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ["language", "repeats", "mix", "row", "rest", "document", "ids"]


def test_all_stages_handle_duplicates_and_edge_cases(spark, table):
    passage = generate_text("passage", 60)
    original = generate_text("original", 200)
    unique_texts = [generate_text(suffix, 90) + suffix for suffix in ".!"]
    languages = enumerate([*SYLLABLES] * 20)
    clean_rows = [
        (n, generate_text(n, 100, lang), lang, f"s{n % 2}") for n, lang in languages
    ]
    edge_case_rows = [
        *[
            (100, None, None, None),
            (101, "", "ka", "s0"),
            (102, "1234 5678", "ka", "s0"),
        ],
        *[(110, original, "ka", "s0"), (111, original, "ka", "s1")],
        (112, replace_words(original, 9), None, None),
        *[
            (120 + n, f"{text} {passage}", "ka", None)
            for n, text in enumerate(unique_texts)
        ],
        (122, passage, "ka", "s0"),
        (None, generate_text("long", 30_000), None, "s0"),
        clean_rows[0],
    ]
    rows = [
        (*row, None if row[1] is None else len(row[1]))
        for row in clean_rows + edge_case_rows
    ]
    docs = table(rows, DOCUMENTS_SCHEMA, CONFLICTING_COLUMNS)
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes, name
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    filtered, deduped, trimmed, mixed, encoded = results

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids(filtered) == Counter(
        [*range(60), 0, 110, 111, 112, 120, 121, 122, None]
    )
    assert count_ids(deduped) == Counter([*range(60), 110, 120, 121, 122, None])
    changed = set(trimmed) - set(deduped)
    assert count_ids(changed) == Counter([120, 121]) and count_ids(deduped) - count_ids(
        trimmed
    ) == Counter([122])
    assert {(row.text, row.n_chars) for row in changed} == {
        (text, len(text)) for text in unique_texts
    }
    assert set(mixed) <= set(trimmed) and max(count_ids(mixed).values()) == 2
    assert count_ids(encoded) == count_ids(mixed) and all(
        row.lossless and row.ids for row in encoded
    )


def test_each_stage_handles_null_and_empty_text_in_isolation(spark, table):
    docs = table(
        [(1, None, None, None, None), (2, "", None, None, 0)], DOCUMENTS_SCHEMA
    )
    counts = [
        stage(spark, docs, "unused").count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 2, 2, 0, 2]


def test_empty_input(spark, table, tmp_path):
    table([], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
