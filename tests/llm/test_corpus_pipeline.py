"""Test that each stage's output propagates to the packed sequences. All PII here is synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from basketweave.llm import queries
from basketweave.runtime.scratch import materialize
from basketweave.runtime.sizing import create_local_df
from tests.llm import corpus

FOOTER = "\nAll rights are reserved by the site."


def write_corpus(spark, data_dir, documents):
    docs_df = corpus.table(spark, documents).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1) for doc_id, _ in documents if doc_id in range(100, 120)] + [
        (None, None)
    ]
    labels_df = create_local_df(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = {
        100 + seed: " ".join(corpus.generate_words(100 + seed, 300))
        for seed in range(30)
    }
    dirty_texts = {
        200: "*** ".join(corpus.generate_words(200, 3000)),
        201: clean_texts[100] + " and more",
        202: " ".join(corpus.generate_words(202, 80)) + " call 212-555-0100",
    }
    documents = [
        (doc_id, text + FOOTER) for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    input_df = docs_df = write_corpus(
        spark, tmp_path, documents + corpus.make_edge_case_documents()
    )
    texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_df.dtypes
        rows = docs_df.collect()
        assert all(row.n_chars == len(row.text) for row in rows)
        texts[name] = {row.doc_id: row.text for row in rows}

    assert texts["quality_rules"].keys() == {
        *clean_texts,
        201,
        202,
        10,
        13,
        None,
        2**63 - 1,
    }
    assert [
        doc_id for doc_id, text in texts["line_dedup"].items() if FOOTER in text
    ] == [202]
    assert texts["line_dedup"].keys() - texts["near_duplicates"].keys() == {
        201,
        2**63 - 1,
    }
    assert dict(
        texts["pseudonyms"].items() - texts["near_duplicates"].items()
    ).keys() == {202}
    starts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").select("doc_id")
    )
    assert corpus.sort_rows(starts_df.collect()) == corpus.sort_rows(
        zip(texts["pseudonyms"])
    )


@pytest.mark.parametrize("line_words", [12, 60])
def test_multiline_exact_and_near_duplicates_leave_one_intact_document(
    spark, tmp_path, line_words
):
    lines = [" ".join(corpus.generate_words(seed, line_words)) for seed in range(12)]
    near_duplicates = [
        [*lines[:i], f"{lines[i]} edited", *lines[i + 1 :]] for i in range(5)
    ]
    texts = dict(enumerate(map("\n".join, [lines] * 5 + near_duplicates), 100))
    docs_df = write_corpus(spark, tmp_path, list(texts.items()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
    assert docs_df.select("doc_id", "text").collect() == [(109, texts[109])]


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("line_dedup", []),
        ("near_duplicates", [6, 13, 2**63 - 1]),
        ("pseudonyms", []),
        ("packing", []),
    ],
)
def test_downstream_stages_handle_edge_cases(spark, tmp_path, name, lost):
    documents = corpus.make_edge_case_documents()
    docs_df = corpus.table(spark, documents)
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs_df, str(tmp_path))
    retained_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert corpus.sort_rows(
        retained_df.select("doc_id").collect() + list(zip(lost))
    ) == corpus.sort_rows(document[:1] for document in documents)
    assert name == "packing" or set(
        corpus.assert_columns_preserved(docs_df, result_df)
    ) <= set(documents)
    assert stage(spark, corpus.table(spark, []), str(tmp_path)).isEmpty()


def test_cli_requires_secret(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"])
    assert queries.SECRET_CONFIG_KEY in capsys.readouterr().err


def test_cli_writes_sequences(spark, tmp_path, request):
    spark.conf.set(queries.SECRET_CONFIG_KEY, "made up for the test")
    request.addfinalizer(lambda: spark.conf.unset(queries.SECRET_CONFIG_KEY))
    write_corpus(
        spark,
        tmp_path,
        [(100 + n, " ".join(corpus.generate_words(n // 2, 60))) for n in range(6)],
    )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences", "--pad-id=-1"])
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert (len(sequence.offsets), len(sequence.ids)) == (3, 4096)
    assert sequence.ids[sequence.n_tokens - 1 :][:2] == [2, -1]


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
