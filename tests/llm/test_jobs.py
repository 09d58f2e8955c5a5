"""Integration tests that run the jobs on the sample corpus."""

import duckdb
import pytest

from stayline.llm import jobs
from stayline.sql_statements import build_statement
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture
def database(folder):
    with duckdb.connect() as connection:
        for table in (
            "documents",
            "labels",
            "benchmark",
            "pages",
            "conversations",
            "embeddings",
        ):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        yield connection


@pytest.mark.parametrize(
    "job", [jobs.benchmark_leaks, jobs.repeated_passages, jobs.embedding_neighbours]
)
def test_job_matches_reference_sql(spark, folder, database, job):
    assert_same_rows(
        job(spark, folder), database.sql(build_statement(job.__name__)).to_arrow_table()
    )


@pytest.mark.parametrize(
    ("job", "holds"),
    [
        (
            jobs.document_languages,
            "SELECT avg((lang_pred = lang)::INT) > 0.97 FROM result JOIN documents USING (doc_id) WHERE held_out",
        ),
        (
            jobs.document_toxicity,
            "SELECT avg((predicted = toxic)::INT) > 0.94 FROM result JOIN labels USING (doc_id) WHERE held_out",
        ),
        (
            jobs.archived_pages,
            "SELECT count(*) = count_if(payload_bytes = strlen(html)) FROM pages FULL JOIN result USING (page_id)",
        ),
        (
            jobs.document_token_counts,
            "SELECT count(*) = count_if(n_bytes = strlen(text) AND n_tokens BETWEEN 1 AND n_bytes)"
            " FROM documents FULL JOIN result USING (doc_id)",
        ),
        (
            jobs.mixed_sources,
            "SELECT bool_and(near) FROM (SELECT abs(sum(taken) - max(target)) <= max(size) AS near"
            " FROM result JOIN documents USING (doc_id) GROUP BY source)",
        ),
        (
            jobs.formatted_chats,
            "SELECT bool_and(EXISTS (FROM result WHERE contains(result.text, said.text))) FROM conversations said",
        ),
        (
            jobs.near_duplicate_classes,
            "SELECT count(DISTINCT (text, class_id)) = count(DISTINCT text)"
            " AND count_if(keep) BETWEEN 0.8 * count(*) AND count(DISTINCT text) - 1"
            " FROM result JOIN documents USING (doc_id)",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_output_satisfies_invariant(spark, folder, database, job, holds):
    database.register("result", job(spark, folder).toArrow())
    assert database.sql(holds).fetchall() == [(True,)]
