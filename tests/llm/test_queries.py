"""Tests for the built-in corpus queries and the pipeline, on sample data and empty tables."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ringdesk.llm import queries, sql
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_random_text,
    split_words,
)
from tests.support import assert_rows_equal, get_data_dir

TABLES = ("documents", "embeddings", "labels", "pages")
QUERIES = """sampled_pieces page_main_text quality_scores near_duplicate_documents
    near_duplicate_embeddings line_dedup license_scan host_quality_rules source_mix""".split()


@pytest.fixture(scope="module")
def sample():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def tables(sample):
    return {name: pq.read_table(f"{sample}/{name}.parquet") for name in TABLES}


@pytest.fixture(scope="module")
def texts(tables):
    return {row["doc_id"]: row["text"] for row in tables["documents"].to_pylist()}


def run_all_queries(spark, data_dir: str) -> dict[str, pa.Table]:
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda name: getattr(queries, name)(spark, data_dir).toArrow(), QUERIES
        )
        return dict(zip(QUERIES, results))


@pytest.fixture(scope="module")
def outputs(spark, sample):
    return run_all_queries(spark, sample)


@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "near_duplicate_embeddings"]
)
def test_query_matches_reference_sql(outputs, tables, name):
    with duckdb.connect() as conn:
        for table_name, arrow_table in tables.items():
            conn.register(table_name, arrow_table)
        expected = pa.table(conn.sql(sql.load_statement(name)))
    assert outputs[name].column_names == expected.column_names
    assert outputs[name].schema.types == expected.schema.types
    assert_rows_equal(outputs[name], expected)


def test_sampled_pieces_is_lossless(outputs, texts):
    assert outputs["sampled_pieces"]["lossless"].to_pylist() == [True] * len(texts)


def test_page_main_text_extracts_every_article(outputs, tables):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("<article>.*</article>", page["html"], re.DOTALL)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    assert_rows_equal(
        outputs["page_main_text"], map(build_expected_row, tables["pages"].to_pylist())
    )


def test_quality_scores_predicts_held_out_labels_without_leakage(
    spark, outputs, tables, tmp_path
):
    scores = outputs["quality_scores"].to_pandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    labelled = scores.merge(tables["labels"].to_pandas())
    held_out = labelled[labelled.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

    labelled.loc[labelled.held_out, "quality"] = 1 - held_out.quality
    labelled[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    pq.write_table(tables["documents"], tmp_path / "documents.parquet")
    assert_rows_equal(
        queries.quality_scores(spark, str(tmp_path)), outputs["quality_scores"]
    )


def test_line_dedup_removes_duplicates_and_preserves_unique_documents(outputs, texts):
    rows = outputs["line_dedup"].to_pylist()
    line_counts = Counter(
        line for row in rows for line in row["text"].split("\n") if line.strip()
    )
    assert set(line_counts.values()) == {1}
    assert all(
        (row["text"] == texts[row["doc_id"]]) == (not row["removed_lines"])
        for row in rows
    )


def test_license_scan_flags_exactly_the_documents_with_notices(outputs, texts):
    flagged_ids = {
        row["doc_id"] for row in outputs["license_scan"].to_pylist() if row["licenses"]
    }
    assert flagged_ids == {
        doc_id for doc_id in texts if re.search("icense|rights reserved", texts[doc_id])
    }


def test_host_quality_rules_rejects_no_sample_hosts(outputs):
    for row in outputs["host_quality_rules"].to_pylist():
        failed = (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert (row["base_failed"], row["kept"]) == (failed, not failed)


def test_source_mix_upsamples_corpus_by_50_percent(outputs, texts):
    mix = outputs["source_mix"].to_pandas()
    assert list(mix["size"]) == [
        len(split_words(texts[doc_id])) for doc_id in mix.doc_id
    ]
    assert (mix.taken == mix.copies * mix["size"]).all() and mix.copies.max() == 2
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        1.5 * mix["size"].sum()
    )
    assert mix.taken.sum() == pytest.approx(1.5 * mix["size"].sum(), rel=0.03)


def test_empty_tables_return_no_rows(spark, outputs, tables, tmp_path):
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table.slice(0, 0), tmp_path / f"{name}.parquet")
    for name, result in run_all_queries(spark, str(tmp_path)).items():
        assert (result.num_rows, result.column_names) == (0, outputs[name].column_names)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_produces_expected_output(
    spark, sample, outputs, texts, tmp_path
):
    scores = outputs["quality_scores"].to_pandas().set_index("doc_id").score
    unique_doc_ids = (
        outputs["line_dedup"].to_pandas().query("n_removed_lines == 0").doc_id
    )
    high_quality_texts = [
        texts[doc_id]
        for doc_id in sorted(unique_doc_ids)
        if scores[doc_id] > 0.9 and len(texts[doc_id]) > 3000
    ]
    first, second, third, fourth = high_quality_texts[:4]
    rows = [
        (5001, first, "a"),
        (5002, first, "b"),
        (5003, f"{second}\n{max(first.splitlines(), key=len)[1:]}", None),
        *[(5004, third, "b")] * 2,
        (5005, third.replace(" ", "\t"), "b"),
        (None, fourth, "a"),
        (5006, make_random_text(1, 100_000).replace(" ", "$$$ "), "a"),
        (5007, None, "a"),
        (5008, "", "a"),
    ]
    docs = documents(
        spark, [*rows, *((doc_id, text, "sample") for doc_id, text in texts.items())]
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        result_df = stage(spark, docs, sample)
        # The sample documents are only needed to train the classifier.
        if not stage_outputs:
            result_df = result_df.where(~F.col("source").eqNullSafe("sample"))
        result_df.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())
        assert docs.dtypes == input_dtypes or stage is corpus_pipeline.encode_as_pieces

    id_counts = [Counter(row.doc_id for row in rows) for rows in stage_outputs]
    assert id_counts[0] == {5001: 1, 5002: 1, 5003: 1, 5004: 2, 5005: 1, None: 1}
    assert id_counts[1] == {5001: 1, 5003: 1, 5004: 2, 5005: 1, None: 1}
    assert id_counts[2] == {5001: 1, 5003: 1, 5004: 1, None: 1}
    assert {(row.text, row.n_chars) for row in stage_outputs[2]} == {
        (text, len(text)) for text in high_quality_texts[:4]
    }
    assert (
        id_counts[4] == id_counts[3] != id_counts[2] and max(id_counts[3].values()) == 2
    )
    assert all(row.lossless for row in stage_outputs[4])
    assert_extra_columns_preserved(stage_outputs[3])
