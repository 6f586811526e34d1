"""Small entity tables built by the tests, including odd rows."""

from pyspark.sql import SparkSession

from arbor.model import Model

RECORD_SCHEMA = ("_id bigint, _parent bigint, _table string, age bigint, amount double, "
                 "country string, organ string, sex string, title string, type string")


def records(spark: SparkSession, rows):
    """Rows as dicts with any subset of the record columns."""
    cols = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], RECORD_SCHEMA)


# The four records of the minimal three-level example.
MINIMAL = [
    dict(_table="study", _id=0, country="Russia", type="clinical"),
    dict(_table="patient", _id=0, _parent=0, age=11, sex="male"),
    dict(_table="sample", _id=0, _parent=0, type="Type_1", organ="Lung"),
    dict(_table="sample", _id=1, _parent=0, type="Type_3", organ="Heart"),
]

MINIMAL_MODEL = Model.tree(
    {"study": None, "patient": "study", "sample": "patient"},
    {"study": ("country", "type"), "patient": ("age", "sex"), "sample": ("organ", "type")},
)

# Orphans, null links, repeated values, null group keys and a sibling branch.
EDGE = [
    dict(_table="study", _id=0, type="clinical"),
    dict(_table="study", _id=1, type="other"),
    dict(_table="study", _id=2, type="other"),
    dict(_table="patient", _id=0, _parent=0, age=30),
    dict(_table="patient", _id=1, _parent=0, age=30),
    dict(_table="patient", _id=2, _parent=0),
    dict(_table="patient", _id=3, _parent=2, age=41),
    dict(_table="patient", _id=4, _parent=9, age=50),
    dict(_table="sample", _id=0, _parent=0, type="Type_1", organ="Lung"),
    dict(_table="sample", _id=1, _parent=0, type="Type_1", organ="Lung"),
    dict(_table="sample", _id=2, _parent=1, organ="Brain"),
    dict(_table="sample", _id=3, _parent=4, type="Type_2", organ="Liver"),
    dict(_table="sample", _id=4, type="Type_3", organ="Heart"),
    dict(_table="fund", _id=0, _parent=0),
    dict(_table="fund", _id=1, _parent=0),
    dict(_table="note", _id=0, _parent=0),
]

EDGE_MODEL = Model.tree(
    {"study": None, "fund": "study", "patient": "study", "sample": "patient"},
    {"study": ("country", "type"), "fund": ("amount",), "patient": ("age", "sex"),
     "sample": ("organ", "type")},
)
