"""End-to-end tests for the corpus pipeline. The insults are made-up words."""

import inspect

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from clareira.execution import materialize
from clareira.llm import queries
from tests.llm.helpers import EDGE_CASE_ROWS, documents, random_text, records

REPORTS = [
    function
    for function in vars(queries).values()
    if inspect.isfunction(function)
    and function.__module__ == queries.__name__
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def write_table(spark, data_dir, name, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(
        f"{data_dir}/{name}.parquet"
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for name in TABLE_SCHEMAS:
        write_table(spark, data_dir, name, [])
    return data_dir


@pytest.mark.parametrize(
    "report", [*REPORTS, corpus_pipeline.run], ids=lambda function: function.__name__
)
def test_empty_tables_give_empty_results(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []


def test_each_stage_removes_only_its_target_documents(spark, draw, tmp_path):
    def make_toxic_text():
        return " ".join(
            f"{random_text(draw, 15)} {insult}"
            for insult in ("grobnik", "snarfwit") * 2
        )

    def make_multiline_text(n_lines):
        return "\n".join(random_text(draw, 9) for _ in range(n_lines))

    texts = {
        n: make_toxic_text() if n % 4 == 0 else random_text(draw, 64)
        for n in range(200)
    }
    write_table(spark, tmp_path, "labels", [(n, 1, int(n % 4 == 0)) for n in texts])
    passage = make_multiline_text(20)
    benchmark_item = random_text(draw, 15)
    original = random_text(draw, 300)
    write_table(spark, tmp_path, "benchmark", [(1, benchmark_item)])
    texts |= {
        300: passage,
        301: passage,
        302: f"{make_multiline_text(3)}\n{passage}",
        303: random_text(draw, 30_000),
    }
    texts |= {
        400: original,
        401: f"{original} postscript",
        500: f"{random_text(draw, 40)} {benchmark_item}",
    }
    texts[304] = f"{passage} changed"
    docs_df = documents(
        spark, [*texts.items(), *EDGE_CASE_ROWS], "row", "matches", "n_lines_removed"
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("bigint"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        input_ids, output_ids = (
            {row["doc_id"] for row in records(df)} for df in (docs_df, output_df)
        )
        removed_ids_by_stage.append(input_ids - output_ids)
        docs_df = output_df
    assert removed_ids_by_stage == [set(range(0, 200, 4)), {301}, {401}, {500}]
    remaining_docs = {row["doc_id"]: row for row in records(docs_df)}
    assert (
        remaining_docs[302]["n_chars"]
        == len(remaining_docs[302]["text"])
        < len(texts[302]) / 2
    )
    assert remaining_docs[304]["text"] == texts[304].splitlines()[-1]
    assert (
        remaining_docs[300]["text"] == passage and remaining_docs[9001]["text"] is None
    )
    encoded = records(corpus_pipeline.tokenize(spark, docs_df, str(tmp_path)))
    assert len(encoded) == len(remaining_docs) and all(
        row["round_trip"] for row in encoded
    )
    pipeline_output = records(corpus_pipeline.run(spark, str(tmp_path)))
    assert sorted(pipeline_output, key=repr) == sorted(encoded, key=repr)
