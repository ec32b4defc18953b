"""The physical plans keep filters and column selection at the Parquet scan."""

from spamflow.plans import corpus
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_reads_only_the_columns_it_needs(spark):
    text = plan_text(corpus.corpus_length_profile(spark, data_root("sf0.01")))
    assert "ReadSchema: struct<split:string,body:string,label_text:string>" in text
    assert "subject" not in text.split("ReadSchema")[1].split("\n")[0]
