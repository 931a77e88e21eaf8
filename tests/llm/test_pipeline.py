"""End-to-end tests for the corpus pipeline on synthetic cases and for every job on empty tables."""

import pytest

import corpus_pipeline
from hirevault.llm import queries
from tests.llm.corpus import documents, make_text, table
from tests.support.background import make_collect_job, started

EXTRA_COLUMNS_SCHEMA = "lang STRING, source STRING, n_chars BIGINT"
JOBS = [
    queries.quality_rules,
    queries.token_counts,
    queries.near_duplicates,
    queries.main_text,
    queries.benchmark_contamination,
    queries.line_dedup,
    queries.license_scan,
    queries.language_id,
    corpus_pipeline.run,
]


def write_corpus(spark, output_dir, docs=(), benchmark_texts=()):
    tables = {
        "documents": documents(
            spark,
            [(n, text, "aa", None, None) for n, text in docs],
            EXTRA_COLUMNS_SCHEMA,
        ),
        "benchmark": table(
            spark, "item_id BIGINT, text STRING", enumerate(benchmark_texts)
        ),
        "pages": table(spark, "page_id BIGINT, url STRING, html STRING", []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_pipeline_applies_each_filter_and_packs_clean_documents(spark, tmp_path):
    clean_texts = [make_text(100, n) for n in range(3)]
    passage = make_text(60, "p")
    question = make_text(20, "q")
    docs = [
        *enumerate(clean_texts),
        (0, clean_texts[0]),
        (3, f"{passage}\nown"),
        (4, f"a\n{passage}"),
        (None, make_text(30, "no id")),
        (10, None),
        (11, "123 456"),
        (12, clean_texts[1]),
        (13, f"{clean_texts[2]} nearly"),
        (14, f"{make_text(50, 14)} {question}"),
    ]
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, [question])
    ).collect()
    lengths = {row.doc_id: row.length for row in pieces}
    assert set(lengths) == {0, 1, 2, 3, 4, None} and len(pieces) == 6
    assert lengths[4] == 2


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("no-corpus"))
    with started(
        {job: make_collect_job(job, spark, corpus_dir) for job in JOBS}
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_produces_empty_output(on_empty_tables, job):
    assert on_empty_tables[job].result() == []


def test_empty_turns_table_produces_no_conversations(spark):
    turns_df = table(spark, "conv_id BIGINT, turn INT, role STRING, text STRING", [])
    assert queries.chat_digests(turns_df).collect() == []
