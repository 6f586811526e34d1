import os

from arbor.sources import landing

# Made-up landed lines: good objects with both parent keys, escaped and raw
# non-ASCII, ages as number, float and string, plus broken lines.
LINES = [
    ("f1", 1, '{"_id": 1, "_table": "study", "country": "\\u00cdsland"}'),
    ("f1", 2, '{"_table": "study", "_id": 2, "country": "Ísland"}'),
    ("f1", 3, '{"_id": 3, "_table": "patient", "_parent": 1, "age": 42}'),
    ("f1", 4, '{"_id": 4, "_table": "patient", "_parentId": 2, "_partition": 2, "age": "41"}'),
    ("f1", 5, '{"_id": 5, "_table": "patient", "_parent": null, "_parentId": 2, "age": 40.0}'),
    ("f1", 6, '{"_id": 6, "_table": "patient", "_parent": 1, "age": 40.5, "comment": "x"}'),
    ("f2", 1, ""),
    ("f2", 2, "   "),
    ("f2", 3, "# a comment"),
    ("f2", 4, '{"_id": 7, "_table": "sample", "_par'),
    ("f2", 5, '{"_id": "8", "_table": "sample"}'),
    ("f2", 6, '{"_id": 9.0, "_table": "sample"}'),
    ("f2", 7, '{"_id": 1, "_table": "study", "country": "\\u00cdsland"}'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no long, value string")


def test_file_audit(spark):
    out = {r.file: tuple(r)[1:] for r in landing.file_audit(_lines(spark)).collect()}
    assert out == {"f1": (6, 0, 0, 6, 1, 6), "f2": (7, 2, 2, 3, 1, 7)}


def test_key_kinds(spark):
    out = {(r.key_name, r.kind): r.lines for r in landing.key_kinds(_lines(spark)).collect()}
    assert out[("age", "integer")] == 1
    assert out[("age", "float")] == 2
    assert out[("age", "string")] == 1
    assert out[("_parent", "null")] == 1
    assert out[("_id", "string")] == 1 and out[("_id", "float")] == 1
    assert out[("_id", "integer")] == 7


def test_repeated_lines(spark):
    out = [tuple(r) for r in landing.repeated_lines(_lines(spark)).collect()]
    assert out == [(LINES[0][2], 2, 2, "f1", 1)]


def test_split_entity_lines(spark):
    good, bad = landing.split_entity_lines(_lines(spark))
    rows = {(r.file, r.line_no): r for r in good.collect()}
    assert sorted(rows) == [("f1", i) for i in range(1, 7)] + [("f2", 7)]
    assert rows[("f1", 1)].country == rows[("f1", 2)].country == "Ísland"
    assert rows[("f1", 4)]._parent == 2 and rows[("f1", 4)]._partition == 2
    assert rows[("f1", 5)]._parent is None
    assert [rows[("f1", i)].age for i in (3, 4, 5, 6)] == [42, 41, 40, None]
    assert sorted((r.file, r.line_no) for r in bad.collect()) == [("f2", i) for i in range(1, 7)]


def test_scan_entities_infers_union(spark, tmp_path):
    folder = str(tmp_path / "landed")
    _lines(spark).select("value").write.text(folder)
    df = landing.scan_entities(spark, folder)
    assert dict(df.dtypes)["age"] == "string"
    assert dict(df.dtypes)["_parentId"] == "bigint"
    rows = df.collect()
    assert len(rows) == len(LINES) - 2
    corrupt = [r for r in rows if r._corrupt_record is not None]
    assert {r._corrupt_record for r in corrupt} >= {"# a comment"}
    assert all(r._table is None for r in corrupt)
    assert os.path.isdir(folder)


def test_scan_lines_with_line_breaks_and_a_reserved_key(spark):
    # Made-up lines: line breaks between the keys of one object, and a key named like the column for bad lines.
    rows = [('{"_id": 1,\r"organ":\n"Lung"}',), ('{"_id": 2, "_corrupt_record": "x"}',), ('{"_id": 3} trailing',)]
    df = landing.scan_lines(spark.createDataFrame(rows, "value string"))
    assert sorted(df.columns) == ["_corrupt_record", "_id", "organ"]
    found = {(r._id, r.organ, r._corrupt_record) for r in df.collect()}
    assert found == {(1, "Lung", None), (2, None, None), (None, None, rows[2][0])}


def test_only_one_complete_value_is_parsed(spark):
    texts = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} x', '{"a": 1},{"a": 2}', '{"a": 1}],[{"a": 2}', '{"a": 1},"v":{"a": 2}', "", "[1]", "null", None]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    flags = [r[0] for r in df.select(landing.is_object(landing.parsed(df.value))).collect()]
    assert flags == [True, True] + [False] * 8
