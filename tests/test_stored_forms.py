"""Streams over tables stored as one file or as a folder of part files, and odd envelope lines."""
from spamflow.plans.streams import stream_ingest_mail
from spamflow.session import fresh_dir
from spamflow.sources.envelopes import decode_mail_envelopes, parse_line_envelopes


def test_a_folder_of_parts_streams_the_same_rows_as_one_file(spark, sf0001):
    folder = fresh_dir(spark, "parts")
    spark.read.parquet(f"{sf0001}/mail_stream.parquet").repartition(3).write.parquet(f"{folder}/mail_stream.parquet")
    from_file, from_folder = (stream_ingest_mail(spark, root) for root in (sf0001, folder))
    assert from_file.count() > 0
    assert from_file.exceptAll(from_folder.select(from_file.columns)).count() == 0
    assert from_file.count() == from_folder.count()


def test_quoted_non_numbers_stay_text(spark):
    """Made-up lines: a bare token is a missing cell, the same word with quotes of its own is text."""
    lines = [(1, r'{"0": {"feature0": NaN, "feature1": "\"NaN\"", "feature2": "NaN"}}'),
             (2, r'{"0": {"feature0": "say \"\"NaN\"", "feature1": "\"-Infinity\"", "feature2": null}}')]
    records, malformed = decode_mail_envelopes(spark.createDataFrame(lines, "line_id long, value string"), ["line_id"])
    assert sorted((r["line_id"], r["subject"], r["body"], r["label_text"]) for r in records.collect()) == [
        (1, None, '"NaN"', "NaN"), (2, 'say ""NaN"', '"-Infinity"', None)]
    assert malformed.count() == 0


def test_only_arrays_of_strings_are_line_envelopes(spark):
    """Made-up lines, some of them malformed on purpose."""
    lines = {"[]": [], '["a\\n", ""]': ["a\n", ""], "[1,2]": None, '["a",{"b":1}]': None, '["a",null]': None,
             '{"a":1}': None, '["a"': None}
    frame = spark.createDataFrame([(v,) for v in lines], "value string")
    assert {r["value"]: r["_lines"] for r in parse_line_envelopes(frame, []).collect()} == lines
