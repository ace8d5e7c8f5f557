"""Test every plan and pipeline stage on sample, edge-case and empty inputs. All injected data is synthetic."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotflow.llm import plans
from lotflow.sources.scratch import materialise
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    make_document,
    generate_text,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    read_rows,
    collect_tuples,
)

PLANS = [
    corpus_pipeline.run,
    plans.repeated_passages,
    plans.token_counts,
    plans.secret_spans,
    plans.near_duplicates,
    plans.benchmark_contamination,
    plans.personal_data_spans,
    plans.source_mix,
    plans.document_languages,
    plans.quality_scores,
    plans.quality_verdicts,
]
CONFLICTING_COLUMNS = "row node Score size kept label tokens count window positions epoch _work0 _row0 _place0 _slice a.b".split()
BENCHMARK_ITEM = generate_text("item", 25)
CLEAN_DOCUMENTS = [
    make_document(n, generate_text(n, 300, lang), lang, f"src{n % 3}")
    for n, lang in enumerate(["en", "de"] * 40)
]
INJECTED_DOCUMENTS = {
    "junk": make_document(100, generate_text(100, 300).replace(" ", "### ")),
    "copy": make_document(101, CLEAN_DOCUMENTS[3][1].replace(" ", "\n", 5)),
    "leak": make_document(102, f"{generate_text(102, 90)} {BENCHMARK_ITEM}"),
    "private": make_document(
        103, f"{generate_text(103, 90)} someone@example.com", None, None
    ),
    "unnamed": make_document(None, generate_text(104, 90)),
    "long": make_document(105, generate_text(105, 30_000), source="books"),
}


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    edge_case_docs = [
        make_document(n, text, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS, 200)
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_corpus(
        corpus_dir,
        documents=[
            *CLEAN_DOCUMENTS,
            CLEAN_DOCUMENTS[0],
            CLEAN_DOCUMENTS[0],
            *INJECTED_DOCUMENTS.values(),
            *edge_case_docs,
            (None,) * 5,
        ],
        labels=[
            *((n, 1, 0) for n in [*range(60), 0, None]),
            (100, 0, None),
            (200, None, 1),
            (105, 1, None),
        ],
        benchmark=[(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (2, None), (None, "")],
    )
    documents = pq.read_table(corpus_dir / "documents.parquet")
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(name, pa.array(["own"] * len(documents)))
    pq.write_table(documents, corpus_dir / "documents.parquet")
    return str(corpus_dir)


def run_all_plans(spark, data_dir: str) -> dict:
    """Run the plans concurrently, since a single plan leaves most cores idle on small data."""

    def run_plan(plan) -> pa.Table:
        result_df = plan(spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )
        return result_df.toArrow()

    with ThreadPoolExecutor(5) as pool:
        return dict(zip(PLANS, pool.map(run_plan, PLANS)))


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir, tokenizer_dir) -> dict:
    return run_all_plans(spark, sample_dir)


def test_empty_tables_return_empty_results(spark, tmp_path, tokenizer_dir):
    assert [
        len(result) for result in run_all_plans(spark, write_corpus(tmp_path)).values()
    ] == [0] * len(PLANS)


def test_plans_return_one_result_per_edge_case_row(
    spark, awkward_corpus, tokenizer_dir
):
    id_counts = Counter(row["doc_id"] for row in read_rows(awkward_corpus, "documents"))
    pipeline_result, *per_row_results = run_all_plans(spark, awkward_corpus).values()
    for result in per_row_results:
        assert Counter(result["doc_id"].to_pylist()) == id_counts
        nullable_columns = {"doc_id", "component_id", "text", "source", "position"}
        assert not any(
            result[name].null_count
            for name in set(result.column_names) - nullable_columns
        )
    assert pipeline_result["position"].to_pylist() == sorted(
        pipeline_result["position"].to_pylist()
    )


def test_each_stage_transforms_rows_and_preserves_columns(spark, awkward_corpus):
    docs_df = spark.read.parquet(f"{awkward_corpus}/documents.parquet")
    snapshots = [collect_dicts(docs_df)]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, awkward_corpus), name)
        snapshots.append(collect_dicts(docs_df))
    id_counts = [Counter(row["doc_id"] for row in rows) for rows in snapshots]
    assert id_counts[0] - id_counts[1] == Counter(
        [100, None, *range(200, 200 + len(EDGE_CASE_TEXTS))]
    )
    assert id_counts[1] - id_counts[2] == Counter([0, 0, 101])
    assert (
        id_counts[2] - id_counts[3] == Counter([102]) and id_counts[3] == id_counts[4]
    )
    for rows in snapshots[:5]:
        assert all(
            list(row) == [*TABLE_SCHEMAS["documents"], *CONFLICTING_COLUMNS]
            for row in rows
        )
        assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"own"}
    [masked_row] = [row for row in snapshots[4] if row not in snapshots[3]]
    assert (masked_row["text"], masked_row["n_chars"]) == (
        f"{generate_text(103, 90)} [EMAIL]",
        len(masked_row["text"]),
    )
    assert set(id_counts[5]) <= set(id_counts[4]) and max(id_counts[5].values()) == 2
    assert [row["text"] for row in snapshots[5] if row["doc_id"] == 103] == [
        masked_row["text"]
    ] * 2


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_rows(spark, awkward_corpus, name, stage):
    rows = collect_dicts(
        stage(
            spark,
            spark.read.parquet(f"{awkward_corpus}/documents.parquet"),
            awkward_corpus,
        )
    )
    expected_blank_counts = {
        "simhash_near_dedup": 1,
        "benchmark_decontamination": 4,
        "pii_masking": 4,
        "source_mixing": 0,
    }
    assert (
        sum(not by_hand.words(row["text"]) for row in rows)
        == expected_blank_counts[name]
    )


def test_contamination_matches_reference_sql(on_sample, sample_dir):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        expected = conn.sql(
            (files(plans) / "benchmark_contamination.sql").read_text()
        ).to_arrow_table()
    assert (
        on_sample[plans.benchmark_contamination].schema.types == expected.schema.types
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(on_sample[plans.benchmark_contamination], expected)


def test_exact_results_match_python_reference(on_sample, sample_dir):
    texts = dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
        )
    )
    fingerprints = {doc_id: by_hand.simhash(text) for doc_id, text in texts.items()}
    groups = by_hand.simhash_groups(fingerprints)
    assert collect_tuples(on_sample[plans.near_duplicates]) == [
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in texts
    ]
    metrics = [row[1:7] for row in collect_tuples(on_sample[plans.quality_verdicts])]
    assert metrics == list(map(by_hand.quality_measures, texts.values()))
    assert [row[1] for row in collect_tuples(on_sample[plans.token_counts])] == [
        len(text.encode()) for text in texts.values()
    ]
    for plan, find_spans in [
        (plans.secret_spans, by_hand.secrets),
        (plans.personal_data_spans, by_hand.personal_data),
    ]:
        for row in on_sample[plan].to_pylist():
            spans = find_spans(texts[row["doc_id"]])
            formatted_spans = [":".join(map(str, span)) for span in spans]
            assert row["base_sha256"] == by_hand.digest(",".join(formatted_spans))
            assert set(formatted_spans) <= set(row["spans"].split(","))
            counts = Counter(
                {
                    name[2:]: count
                    for name, count in row.items()
                    if name.startswith("n_")
                }
            )
            assert counts == Counter(kind for kind, _, _ in spans)


def test_models_are_accurate_on_held_out_documents(on_sample, sample_dir):
    def compute_accuracy(
        plan, prediction_col: str, table_name: str, label_col: str
    ) -> float:
        labels = {
            row["doc_id"]: row[label_col] for row in read_rows(sample_dir, table_name)
        }
        rows = [
            row
            for row in on_sample[plan].to_pylist()
            if row["held_out"] and row["doc_id"] in labels
        ]
        return sum(row[prediction_col] == labels[row["doc_id"]] for row in rows) / len(
            rows
        )

    assert (
        compute_accuracy(plans.document_languages, "lang_pred", "documents", "lang")
        >= 0.99
    )
    assert (
        compute_accuracy(plans.quality_scores, "predicted", "labels", "quality") >= 0.98
    )
