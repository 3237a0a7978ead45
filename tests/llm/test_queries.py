"""Tests for the predefined queries and the pipeline against corpus tables, edge-case rows and empty tables."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ordermart.llm import queries
from ordermart.llm.__main__ import main
from ordermart.llm.pii import PII_KINDS
from ordermart.llm.quality_classifier import score_quality
from ordermart.llm.sentence_pieces import decode_documents
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import edge_case_rows, table
from tests.llm.definitions import reference_simhash, reference_removal, reference_spans

EXPECTED_SCHEMAS = {
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.packed_token_digests: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.line_frequency_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.repeated_substrings: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.sentence_piece_ids: "doc_id:bigint,token_ids:array<int>,n_tokens:bigint",
    queries.pii_spans: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def no_rows_dir(shop_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("no_rows")
    for name in ("documents", "labels", "benchmark", "conversations"):
        pq.write_table(
            pq.read_schema(f"{shop_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def documents(shop_dir) -> pa.Table:
    return pq.read_table(f"{shop_dir}/documents.parquet")


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_returns_one_row_per_document(spark, shop_dir, documents, query):
    result_df = query(spark, shop_dir)
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[query]}"
    )
    arrow_table = result_df.toArrow()
    assert arrow_table["doc_id"].sort() == documents["doc_id"].sort()
    assert arrow_table.drop_null().num_rows == arrow_table.num_rows


@pytest.mark.parametrize(
    "query",
    [*EXPECTED_SCHEMAS, queries.formatted_chats, corpus_pipeline.run],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


def test_digests_match_reference_implementations(spark, shop_dir, documents):
    rows = sorted(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
    reference_tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER).removeprefix("file:")
    )

    def compute_token_checksum(text: str) -> int:
        return zlib.crc32(
            np.array(
                [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2],
                "<u4",
            )
        )

    def serialize_pii_spans(text: str) -> bytes:
        spans = sorted(
            reference_spans(text), key=lambda span: (span[1], PII_KINDS.index(span[0]))
        )
        return ",".join(":".join(map(str, span)) for span in spans).encode()

    expected = {
        (queries.simhash_groups, "fingerprint"): [
            f"{reference_simhash(text) % 2**64:016x}" for _, text in rows
        ],
        (queries.packed_token_digests, "ids_crc32"): [
            compute_token_checksum(text) for _, text in rows
        ],
        (queries.repeated_substrings, "kept_sha256"): [
            sha256(row[-1]).hexdigest() for row in reference_removal(rows, 100)
        ],
        (queries.pii_spans, "base_sha256"): [
            sha256(serialize_pii_spans(text)).hexdigest() for _, text in rows
        ],
    }
    for (query, column), values in expected.items():
        assert_same_rows(
            query(spark, shop_dir).select("doc_id", column),
            zip((doc_id for doc_id, _ in rows), values),
        )


def test_query_runs_from_cli(spark, shop_dir, documents, tmp_path):
    main(["pii-spans", f"--data={shop_dir}", f"--output={tmp_path}/spans"], spark)
    assert pq.read_table(tmp_path / "spans").num_rows == documents.num_rows


def test_line_filter_matches_sql_and_uses_no_python_udfs(spark, shop_dir):
    result_df = queries.line_frequency_verdicts(spark, shop_dir)
    assert_matches_sql(result_df, shop_dir, queries.LINE_FREQUENCY_VERDICTS_SQL)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_substring_deduplication_reuses_text_shuffle(spark, shop_dir, as_if_large):
    result_df = queries.repeated_substrings(spark, shop_dir)
    result_df.collect()
    assert any(
        "ReusedExchange" in line and "text#" in line
        for line in get_executed_plan(result_df).splitlines()
    )


@pytest.mark.parametrize(
    ("query", "truth", "is_right"),
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.language_predictions, "documents", "lang_pred = lang"),
    ],
)
def test_classifiers_reach_high_holdout_accuracy_without_shuffle(
    spark, shop_dir, query, truth, is_right
):
    result_df = query(spark, shop_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    holdout_df = result_df.where("held_out").join(
        queries.read_table(spark, shop_dir, truth), "doc_id"
    )
    assert holdout_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] > 0.96


def test_pipeline_output_is_filtered_deduplicated_and_redacted(
    spark, shop_dir, documents
):
    encoded_df = corpus_pipeline.run(spark, shop_dir)
    texts = dict(
        decode_documents(encoded_df, queries.load_piece_tokenizer(spark)).collect()
    )
    original_texts = dict(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist())
    )
    benchmark_items = pq.read_table(f"{shop_dir}/benchmark.parquet")["text"].to_pylist()
    low_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{shop_dir}/labels.parquet").to_pylist()
        if not row["quality"]
    }

    assert len(texts) > 0.7 * len(original_texts)
    assert len(low_quality_ids & texts.keys()) <= 0.05 * len(low_quality_ids)
    assert len({original_texts[doc_id] for doc_id in texts}) == len(texts)
    assert not any(item in text for item in benchmark_items for text in texts.values())
    assert any("<EMAIL>" in text for text in texts.values()) and not any(
        "@" in text for text in texts.values()
    )
    assert all(
        text == original_texts[doc_id]
        for doc_id, text in texts.items()
        if "<" not in text
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, shop_dir, name, stage):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = table(
        spark, [(*row, None, None, None) for row in edge_case_rows()], schema
    )
    expected = docs_df.select("doc_id")
    if stage is corpus_pipeline.keep_good_documents:
        expected = (
            score_quality(docs_df, queries.build_quality_model(spark, shop_dir))
            .where("predicted = 1")
            .select("doc_id")
        )
    elif stage is corpus_pipeline.keep_one_of_each_group:
        expected = [(doc_id,) for doc_id in (None, 101, 104, 105, 106, 107, 108, 108)]

    result_df = stage(spark, docs_df, shop_dir)
    assert_same_rows(result_df.select("doc_id"), expected)
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
