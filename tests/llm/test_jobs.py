"""Test the corpus jobs and pipeline end to end against SQL and Python reference implementations."""

import re
import zlib
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fundmill.llm import jobs, jobs_sql
from fundmill.llm.corpus import read_corpus_table
from fundmill.scratch import materialize
from fundmill.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_BPE,
    library,
    reference_token_ids,
    pack_token_ids,
    reference_always_redacted_spans,
    reference_contamination,
    reference_clusters,
    reference_line_dedup,
    reference_simhash,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, collect_rows

EXPECTED_SCHEMAS = {
    jobs.token_shards: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    jobs.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    jobs.repeated_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    jobs.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    jobs.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint,component_size:bigint",
    jobs.personal_data: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string"
    ),
    jobs.benchmark_overlap: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    jobs.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    corpus_pipeline.run: "doc_id:bigint,n_tokens:bigint,ids:binary,ids_sha256:string,decoded_sha256:string",
}


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.fixture(scope="module")
def corpus_dir(samples, tmp_path_factory) -> str:
    """The smallest sample corpus, extended with edge-case texts and a short benchmark item."""
    output_dir = tmp_path_factory.mktemp("corpus")
    extra_rows = {
        "documents": [
            {"doc_id": -n, "text": text and text[:3000]}
            for n, (_, text) in enumerate(EDGE_CASE_ROWS, 1)
        ],
        "benchmark": [{"item_id": 1000, "text": "Twice; over"}],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str | None]:
    return dict(sorted(row[:2] for row in read_rows(corpus_dir, "documents")))


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(
    spark, corpus_dir, tmp_path, job
):
    for name in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    result = job(spark, str(tmp_path))
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[job]}>"
    assert result.collect() == []


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.repeated_lines, jobs_sql.REPEATED_LINES_SQL),
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["lines", "benchmark"],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
            )
        expected = collect_rows(connection.sql(statement).to_arrow_table())
    assert any(row[2] for row in expected)
    assert_same_rows(job(spark, corpus_dir), expected)


def test_token_shards_report_document_offsets(spark, corpus_dir, texts):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = [*reference_token_ids(text), 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids))))
        offset += len(ids)
    assert_same_rows(jobs.token_shards(spark, corpus_dir), expected)


def test_round_trip_digests_match_reference_tokenizer(spark, corpus_dir, texts):
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(pack_token_ids(ids)),
            sha256_hex(library(WORD_BPE).decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in (
            (doc_id, reference_token_ids(text)) for doc_id, text in texts.items()
        )
    ]
    assert_same_rows(jobs.bpe_round_trip(spark, corpus_dir), expected)


def expected_cluster_representatives(
    texts: dict[int, str | None],
) -> dict[int, tuple[str, int]]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    clusters = reference_clusters(fingerprints.values())
    return {
        doc_id: (
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in clusters[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    }


def test_near_duplicates_match_all_pairs_reference(spark, corpus_dir, texts):
    expected = [
        (doc_id, *assignment)
        for doc_id, assignment in expected_cluster_representatives(texts).items()
    ]
    assert_same_rows(
        jobs.near_duplicates(spark, corpus_dir).drop("component_size"), expected
    )


def test_personal_data_reports_all_rule_based_spans_and_ignores_plain_prose(
    spark, corpus_dir, texts
):
    rows = collect_rows(jobs.personal_data(spark, corpus_dir))
    assert len(rows) == len(texts)
    for doc_id, *counts, base_sha256, spans in rows:
        rule_spans = [
            ":".join(map(str, span))
            for span in reference_always_redacted_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in rule_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert base_sha256 == sha256_hex(",".join(rule_spans))
        assert [span for span in spans.split(",") if span in rule_spans] == rule_spans
        assert not spans or re.search(
            r"@|[0-9]{3}|[0-9]\.[0-9]+\.[0-9]|=", texts[doc_id]
        )


@pytest.mark.parametrize(
    ("name", "n_lost"),
    list(zip(dict(corpus_pipeline.STAGES), [4, 0, 3, 2, 0], strict=True)),
)
def test_each_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, corpus_dir, name, n_lost
):
    rows = [
        (doc_id, text, "en" if doc_id else None, None, None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(
            spark, rows, read_corpus_table(spark, corpus_dir, "documents").schema
        )
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    assert len(result.collect()) == len(rows) - n_lost


def test_each_pipeline_stage_fully_processes_upstream_output(spark, corpus_dir):
    source_df = read_corpus_table(spark, corpus_dir, "documents")
    docs = with_conflicting_columns(
        source_df.unionByName(source_df.filter("doc_id BETWEEN 0 AND 9"))
    )
    tables = [docs.toArrow()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        tables.append(docs.toArrow())
    assert all(table.schema.names == tables[0].schema.names for table in tables[:-1])
    raw, lang_filtered, line_deduped, doc_deduped, decontaminated = (
        collect_rows(table.select(["doc_id", "text"])) for table in tables[:-1]
    )

    rejected_ids = {doc_id for doc_id, _ in set(raw) - set(lang_filtered)}
    assert {-1, -2, -5} <= rejected_ids
    assert all(
        doc_id < 0 or len(text) < 200 for doc_id, text in raw if doc_id in rejected_ids
    )
    assert_same_rows(
        line_deduped,
        [(doc_id, text) for doc_id, _, _, text in reference_line_dedup(lang_filtered)],
    )
    assert all(
        n_chars == len(text)
        for text, n_chars in collect_rows(tables[2].select(["text", "n_chars"]))
    )
    representative_ids = {
        doc_id
        for _, doc_id in expected_cluster_representatives(dict(line_deduped)).values()
    }
    assert_same_rows(
        doc_deduped, {row for row in line_deduped if row[0] in representative_ids}
    )
    contaminated_ids = {
        row[0]
        for row in reference_contamination(
            doc_deduped, read_rows(corpus_dir, "benchmark")
        )
        if row[2]
    }
    assert_same_rows(
        decontaminated, [row for row in doc_deduped if row[0] not in contaminated_ids]
    )
    assert set(line_deduped) != set(lang_filtered)
    assert len(raw) > len(lang_filtered) > len(doc_deduped) > len(decontaminated) > 0
    assert_same_rows(
        tables[-1].select(["doc_id", "ids"]),
        [
            (doc_id, pack_token_ids(reference_token_ids(text)))
            for doc_id, text in decontaminated
        ],
    )
