import json
from spamflow.sources import envelopes

# A made-up envelope line carrying four messages, two cells sent as bare NaN.
FOUR_LINE = ('{"0":{"feature0":"Win CASH!","feature1":"Win cash now, win!","feature2":"spam"},'
             '"1":{"feature0":"Meeting","feature1":"The  meeting is at noon.","feature2":"ham"},'
             '"2":{"feature0":NaN,"feature1":"cash report","feature2":"ham"},'
             '"3":{"feature0":"Prize","feature1":NaN,"feature2":"spam"}}')


def test_decode_envelope_lines(spark):
    # Made-up envelopes: twelve records with an extra field, an empty object, a deliberately broken line
    # and a record missing two fields.
    twelve = json.dumps({str(i): {"feature0": f"s{i}", "feature1": "NaN", "feature2": "ham", "feature3": "x"}
                         for i in range(12)})
    lines = spark.createDataFrame([(1, FOUR_LINE), (2, "{}"), (3, "{bad"), (4, twelve),
                                   (5, '{"0":{"feature0":"only"}}')], "line_id long, value string")
    records, malformed = envelopes.decode_mail_envelopes(lines, ["line_id"])
    got = {(r.line_id, r.position): (r.subject, r.body, r.label_text) for r in records.collect()}
    assert got[(1, 0)] == ("Win CASH!", "Win cash now, win!", "spam")
    assert got[(1, 2)] == (None, "cash report", "ham")
    assert got[(1, 3)] == ("Prize", None, "spam")
    assert got[(4, 10)] == ("s10", "NaN", "ham")
    assert got[(5, 0)] == ("only", None, None)
    assert len(got) == 4 + 12 + 1
    assert [r.line_id for r in malformed.collect()] == [3]


def _decode_records(value):
    return [obj for _, obj in sorted(json.loads(value).items(), key=lambda kv: int(kv[0]))]
