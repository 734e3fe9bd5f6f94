"""Columns of the caller pass through unchanged, whatever helper columns an operator uses. All rows are made up for the tests."""

import pytest

from cirrus.llm import language, line_dedup, mixing, wrappers

HELPERS = ["doc", "lines", "repeated", "host_key", "prior", "evidence", "bucket", "rank", "content", "seeded", "host_template",
           "before", "passes", "row", "given_0", "given_9", "n"]


def _by_language(df):
    return language.identify_language(df, language.fit_language_model(df), declared="lang", host="source")


@pytest.mark.parametrize("work", [line_dedup.drop_repeated_lines, _by_language, mixing.mix_sources, wrappers.extract_text])
def test_other_columns_pass_through(spark, work):
    text = "the house stands in the garden of the town"
    rows = [(i, f"{text} {i}", "en", "a", "http://h/x", f"<p>{text}</p>", *[f"{h}{i}" for h in HELPERS]) for i in range(3)]
    df = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "lang string", "source string", "url string", "html string",
                                                *[f"{h} string" for h in HELPERS]]))
    got = work(df)
    assert got.columns[:len(df.columns)] == df.columns
    others = [c for c in df.columns if c != "text"]
    assert sorted(map(tuple, got.select(*others).collect())) == sorted(map(tuple, df.select(*others).collect()))
