import hashlib
import html
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    BYTE_FILE,
    WORD_FILE,
    documents,
    reference_token_ids,
    edge_case_rows,
    packed,
    generate_text,
)
from touchline.llm import definitions, queries
from touchline.storage.scratch import materialize

PAGES_SCHEMA = "page_id long, url string, html string"
SQL_BY_QUERY = {
    queries.document_quality: definitions.DOCUMENT_QUALITY,
    queries.deduplicated_lines: definitions.DEDUPLICATED_LINES,
    queries.url_verdicts: definitions.URL_VERDICTS,
}


def write_corpus(spark, data_dir, rows=(), pages=()):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(list(pages), PAGES_SCHEMA).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    empty_embeddings_df = spark.createDataFrame(
        [], "vec_id long, embedding array<float>"
    )
    empty_embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    rows = [
        *edge_case_rows(),
        *((n, f"{text}\n FOOTER\r", None, None) for n, text in edge_case_rows()),
    ]
    urls = [
        None,
        "",
        "net/",
        "x://NET/",
        "x://a.net",
        "x://Ads.example.net/en/?a",
        "://é/ads#",
    ]
    pages = [(None, url, None) for url in urls * 2]
    return write_corpus(spark, tmp_path_factory.mktemp("odd-corpus"), rows, pages)


@pytest.fixture(scope="module")
def sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql_and_uses_no_python_udfs(
    spark, request, query, corpus
):
    data_dir = request.getfixturevalue(corpus)
    duckdb_conn = duckdb.connect()
    for name in ("documents", "pages"):
        duckdb_conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    result_df = query(spark, data_dir)
    expected = duckdb_conn.execute(SQL_BY_QUERY[query])
    assert result_df.columns == [column[0] for column in expected.description]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected.fetchall())
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.document_token_counts,
        queries.document_languages,
        queries.near_duplicate_groups,
        queries.url_verdicts,
        queries.bpe_round_trips,
        queries.similar_embeddings,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    actual = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected


def test_language_id_accuracy_on_held_out_documents(
    spark, sample_dir, sample_documents
):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    held_out = queries.document_languages(spark, sample_dir).where("held_out").collect()
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out) / len(held_out)
        > 0.98
    )


def test_sample_token_ids_match_reference_tokenizer(
    spark, sample_dir, sample_documents
):
    digests_df = queries.bpe_round_trips(spark, sample_dir).select(
        "doc_id", "ids_sha256"
    )
    assert dict(digests_df.collect()) == {
        row["doc_id"]: hashlib.sha256(
            packed(reference_token_ids(WORD_FILE, row["text"]))
        ).hexdigest()
        for row in sample_documents
    }


def test_sample_packing_overhead_is_below_one_percent(
    spark, sample_dir, sample_documents
):
    n_tokens = sum(
        len(reference_token_ids(BYTE_FILE, row["text"])) + 1 for row in sample_documents
    )
    chunks = queries.packed_documents(spark, sample_dir).collect()
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert (
        len({chunk.sequence_id for chunk in chunks})
        < 1.01 * n_tokens / queries.SEQUENCE_TOKENS
    )


def test_each_pipeline_stage_produces_expected_output(spark):
    languages = ["aa", "bb"]
    clean_texts = {n: generate_text(n, 400, languages[n % 2]) for n in range(12)}
    rows = [
        (
            n,
            f"{text}\nshared line" + "\nsite menu" * (n < 6),
            languages[n % 2],
            f"site {n // 6}",
        )
        for n, text in clean_texts.items()
    ]
    rows = [
        (n, text, lang, source if n < 6 else f"{n}") for n, text, lang, source in rows
    ]
    rows += [
        (n, f"{generate_text(n, 400)}\nshared line", "aa", f"{n}")
        for n in range(12, 16)
    ]
    clean_texts |= {n: generate_text(n, 400) for n in range(12, 16)} | {
        None: generate_text(99, 30_000)
    }
    rows += [
        rows[0],
        (20, clean_texts[2].upper(), None, None),
        (None, clean_texts[None], None, None),
    ]
    rows += [
        (30, None),
        (31, ""),
        (32, "1 2 3 " * 50),
        (33, "ka ri to"),
        (34, "ka ri to " * 50),
    ]
    conflicting_columns = [
        "score",
        "kept",
        "own_row",
        "kept_text",
        "sequence_id",
        "odd.name",
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""), name)
        results.append(docs.collect())

    id_counts = [Counter(row.doc_id for row in result) for result in results]
    assert id_counts[0] == Counter([*clean_texts, 0, 20, 33, 34])
    assert id_counts[1] == id_counts[2] == Counter([*clean_texts, 0, 20])
    assert not any("site menu" in row.text for row in results[1])
    assert sum("shared line" in row.text for row in results[1]) == 10
    assert Counter(
        (row.doc_id, row.text, row.n_chars, row[5:]) for row in results[3]
    ) == Counter(
        (n, text, len(text), ("mine",) * len(conflicting_columns))
        for n, text in clean_texts.items()
    )
    chunks = sorted(results[4], key=lambda chunk: chunk.piece)
    assert {
        n: b"".join(chunk.ids for chunk in chunks if chunk.doc_id == n)
        for n in id_counts[4]
    } == {
        n: packed([*reference_token_ids(BYTE_FILE, text), 2])
        for n, text in clean_texts.items()
    }
