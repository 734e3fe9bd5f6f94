"""Language identification: held-out accuracy and the effect of each piece of evidence."""

import pytest
from pyspark.sql import functions as F

from cirrus.llm import jobs, language


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")


@pytest.fixture(scope="module")
def model(docs):
    return language.fit_language_model(docs.where("doc_id % 2 = 0"), rows_per_language=100)


def test_held_out_accuracy_from_text_alone(docs, model):
    held_out = docs.where("doc_id % 2 = 1 and length(text) > 60").drop("source")
    out = language.identify_language(held_out, model)
    right = out.agg(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.97


def test_evidence_is_fused(spark, model):
    rows = [("la", "fr", "a.example.fr", None), ("la", "es-MX", "b.example.es", "http://b.example.es/es/1"),
            ("la", None, "c.example.org", "https://c.example.org/de/x"), ("la", None, None, "https://c.example.de/x")]
    df = spark.createDataFrame(rows, "text string, lang string, host string, url string")
    got = language.identify_language(df, model, declared="lang", host="host", address="url")
    assert {r.url or r.lang: r.language for r in got.collect()} == {
        "fr": "fr", rows[1][3]: "es", rows[2][3]: "de", rows[3][3]: "de"}


def test_host_prior_decides_unclear_texts(spark, model):
    german = "Die Zeit ist nicht von der Einheit und das ist für die Verwaltung"
    french = "Les eaux de la nation et le parlement ne sont pas pour elle"
    rows = [(german, "x.de.example")] * 60 + [(french, "y.fr.example")] * 60 + [("on", "x.de.example"), ("on", "y.fr.example")]
    got = language.identify_language(spark.createDataFrame(rows, "text string, host string"), model, host="host")
    assert {r.host: r.language for r in got.where("text = 'on'").collect()} == {"x.de.example": "de", "y.fr.example": "fr"}


def test_odd_rows(spark, model):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 34 !!", "en"), (4, "a", None), (5, "the house and the tree " * 30_000, "x"),
            (5, "the house and the tree " * 30_000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, Language string")
    got = language.identify_language(df, model)
    found = [(r.doc_id, r.language) for r in got.orderBy("doc_id").collect()]
    assert found[:3] == [(1, None), (2, None), (3, None)] and found[4:] == [(5, "en")] * 2
    assert language.identify_language(df.limit(0), model).count() == 0
    assert language.fit_language_model(df.limit(0), language="Language").languages == ["und"]


def test_job_keeps_documents_with_a_language(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = jobs.document_languages(spark, d).collect()
    assert len(rows) == spark.read.parquet(f"{d}/documents.parquet").count()
    assert sum(r.kept for r in rows) > 0.97 * len(rows)


def test_sample_is_read_in_parallel(spark):
    """Fitting takes few jobs, however many partitions the labelled texts lie in."""
    rows = spark.range(400, numPartitions=40).selectExpr("concat('some words ', id) as text", "'en' as lang")
    sc = spark.sparkContext
    sc.setJobGroup("language-sample", "")
    language.fit_language_model(rows)
    sc.setJobGroup("other", "")
    assert len(sc.statusTracker().getJobIdsForGroup("language-sample")) < 10


def test_likeliest_when_an_array_is_computed_anew(spark):
    """Random numbers stand for values that change each time Spark computes them; the place must exist all the same."""
    shares = F.array(*[F.rand(i) for i in range(4)])
    names = F.array(*[F.lit(c) for c in "abcd"])
    rows = spark.range(500).select(names[language.likeliest(shares)["place"]].alias("name")).collect()
    assert {r.name for r in rows} == set("abcd")
    fixed = F.array(*[F.lit(x) for x in (0.1, 0.4, 0.4, 0.1)])
    assert spark.range(1).select(language.likeliest(fixed).alias("b")).first().b == (0.4, 1)
