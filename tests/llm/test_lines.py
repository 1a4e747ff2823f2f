from collections import Counter

from pyspark.sql.functions import col, concat_ws, lit, when

from tests.llm.support import documents, generate_text
from touchline.llm.line_dedup import drop_repeated_lines
from touchline.llm.quality import QUALITY_METRICS, QualityThresholds, evaluate_quality


def test_drops_repeated_lines_from_all_documents_and_preserves_order(strained):
    rows = [
        (1, "Menu\nfirst\n\n menu\t\nÉté"),
        (2, "second\nMENU\r\n\nété"),
        (3, "menu"),
        (4, "twice\n\nété"),
        (4, "twice\n\nété"),
        (4, "twice\nmenu"),
        (None, "twice\nMenu"),
        (5, None),
    ]
    docs = documents(strained, rows).withColumns(
        {"n_lines": lit(0), "position": lit("mine")}
    )
    result_df = drop_repeated_lines(docs, min_documents=3)
    actual = result_df.select(
        "doc_id", "n_lines", "n_dropped", "kept_text", "position"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [
            (1, 5, 2, "first\n\nÉté", "mine"),
            (2, 4, 1, "second\n\nété", "mine"),
            (3, 1, 1, "", "mine"),
            (4, 3, 0, "twice\n\nété", "mine"),
            (4, 3, 0, "twice\n\nété", "mine"),
            (4, 2, 1, "twice", "mine"),
            (None, 2, 1, "twice", "mine"),
            (5, 1, 0, "", "mine"),
        ]
    )


def test_reassembles_document_with_many_lines(spark):
    unique_lines = [f"line {i}" for i in range(50_000)]
    docs = documents(spark, ["\nshared\n".join(unique_lines), "shared"])
    long_doc = drop_repeated_lines(docs, min_documents=2).where("doc_id = 0").first()
    assert (long_doc.n_dropped, long_doc.kept_text) == (49_999, "\n".join(unique_lines))


def test_quality_metrics_for_short_and_very_long_texts(spark):
    metrics_by_text = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c y A b c": (11, 11, 0, 0, 6),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "é😀 <b>\n \n \né😀 <b>\né😀 <b> \n#|": (7, 17, 8, 1, 6),
        "on and " * 150_000 + "off": (300_001, 750_003, 0, 0, 300_000),
    }
    actual = evaluate_quality(documents(spark, metrics_by_text)).collect()
    assert {
        row.text: tuple(row[name] for name in QUALITY_METRICS) for row in actual
    } == metrics_by_text
    assert all(row.base_failed and not row.kept for row in actual)


def test_counts_boilerplate_per_host_and_rejects_boilerplate_heavy_documents(strained):
    footer = generate_text(0, 70)
    rows = [
        (1, f"{generate_text(1, 200)}\n{footer}", None, "busy"),
        (2, f" {footer.upper()}\n{generate_text(2, 200)}", None, "busy"),
        (3, f"{generate_text(3, 10)}\n{footer}", None, "busy"),
        *[(4, f"{generate_text(4, 10)}\n{footer}", None, "quiet")] * 3,
        *[
            (None, f"{generate_text(seed, 200)}\n{footer}", None, None)
            for seed in (5, 6, 7)
        ],
    ]
    docs = documents(strained, rows).withColumns(
        {"kept": lit("mine"), "host": lit("mine")}
    )
    actual = evaluate_quality(
        docs, QualityThresholds(max_line_documents=2), prefix="q_"
    ).collect()
    assert Counter(
        (row.doc_id, row.q_clean_text, row.q_kept) for row in actual
    ) == Counter(
        [
            (1, generate_text(1, 200), True),
            (2, generate_text(2, 200), True),
            (3, generate_text(3, 10), False),
            *[(4, f"{generate_text(4, 10)}\n{footer}", True)] * 3,
            *[(None, generate_text(seed, 200), True) for seed in (5, 6, 7)],
        ]
    )
    assert {(row.kept, row.host, row.q_base_failed) for row in actual} == {
        ("mine", "mine", False)
    }


def test_filtering_on_kept_computes_metrics_once(spark):
    filtered_df = (
        evaluate_quality(documents(spark, ["some text"]))
        .where("kept")
        .select("clean_text")
    )
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract_all")
        == 1
    )


def test_boilerplate_must_also_exceed_host_share_threshold(spark):
    texts = [f"{i}\ncommon" + "\nrare" * (i < 3) for i in range(10)]
    thresholds = QualityThresholds(max_line_documents=2, max_line_share=0.3)
    result_df = evaluate_quality(documents(spark, texts), thresholds).where(
        "doc_id = 0"
    )
    assert result_df.first().clean_text == "0\nrare"


def test_very_frequent_line_is_boilerplate_regardless_of_host_size(spark):
    footer = generate_text(0, 70)
    phrase = generate_text(1, 70)
    shared_line = when(col("id") < 101, footer).when(col("id") < 201, phrase)
    docs = spark.range(25_000).select(
        col("id").alias("doc_id"),
        concat_ws("\n", "id", shared_line).alias("text"),
        lit("large").alias("source"),
    )
    actual = evaluate_quality(docs).where("doc_id < 201").collect()
    counts = Counter(
        (row.doc_id < 101, row.n_boilerplate_lines, row.kept) for row in actual
    )
    assert counts == {(True, 1, False): 101, (False, 0, True): 100}
