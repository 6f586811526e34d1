"""Jobs over order tables seen as a hierarchy.

region → nation → {supplier, customer → orders → lineitem}: every child
belongs to the parent whose key equals its foreign key (``n_regionkey``,
``s_nationkey``, ``c_nationkey``, ``o_custkey``, ``l_orderkey``), keys compared
as BIGINT. The tables are recast as one entity table with ``ingest_tables``
and handled by the same operators as the study model. Line items have no
key of their own; they are only ever a leaf.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arbor.model import Model
from arbor.operators import documents, hierarchy, rollup
from arbor.operators.documents import DocumentSpec, SuccessorAggregate, SuccessorProperties
from arbor.sources.relational import TypeTable, ingest_tables
from arbor.sources.warehouse import read_table

ORDER_FIELDS = {
    "region": ("r_name",),
    "nation": ("n_name",),
    "supplier": ("s_name", "s_acctbal"),
    "customer": ("c_name", "c_mktsegment", "c_acctbal"),
    "orders": ("o_orderstatus", "o_orderpriority", "o_totalprice", "o_orderdate"),
    "lineitem": ("l_linenumber", "l_returnflag", "l_linestatus", "l_quantity"),
}

ORDER_MODEL = Model.tree(
    {"region": None, "nation": "region", "supplier": "nation", "customer": "nation",
     "orders": "customer", "lineitem": "orders"},
    ORDER_FIELDS,
)

# (table, key column or SQL expression, foreign key column) per type. Line
# items have no key; order key and line number together give them an id.
ORDER_TABLES = {
    "region": ("region", "r_regionkey", None),
    "nation": ("nation", "n_nationkey", "n_regionkey"),
    "supplier": ("supplier", "s_suppkey", "s_nationkey"),
    "customer": ("customer", "c_custkey", "c_nationkey"),
    "orders": ("orders", "o_orderkey", "o_custkey"),
    "lineitem": ("lineitem", "l_orderkey * 8 + l_linenumber", "l_orderkey"),
}


def order_records(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The order tables as one entity table (tag, id, parent id, fields)."""
    t = partial(read_table, spark, warehouse_dir)
    parts = []
    for type_name, (table, key, fk) in ORDER_TABLES.items():
        fields = {f: f for f in ORDER_FIELDS[type_name]}
        casts = {"l_linenumber": LongType()} if type_name == "lineitem" else {}
        key_col = F.expr(f"CAST({key} AS BIGINT)") if " " in key else key
        parts.append(TypeTable(type_name, t(table), key_col, fk, fields, casts))
    return ingest_tables(parts)


def nation_documents(spark, warehouse_dir):
    """One document per nation: customer count, customers per market
    segment and the set of order priorities of its customers' orders."""
    spec = DocumentSpec(
        root="nation", properties=("n_name",), keep_parent=False,
        aggregates=(
            SuccessorAggregate("customer", ("count(_id)",), "customers_total"),
            SuccessorAggregate("customer", ("groupBy(c_mktsegment)", "count(_id)"),
                               "customers_per_segment"),
            SuccessorAggregate("orders", ("set(o_orderpriority)",), "order_priorities"),
        ))
    return documents.build_documents(order_records(spark, warehouse_dir), ORDER_MODEL, spec)


def customers_per_nation_segment(spark, warehouse_dir):
    """Customers per nation and market segment, as flat rows."""
    out = rollup.count_by_ancestor(order_records(spark, warehouse_dir), ORDER_MODEL, "nation",
                                   "customer", "c_mktsegment", "_id", "customers")
    return out.withColumnRenamed("customer_c_mktsegment", "c_mktsegment")


def order_line_summary(spark, warehouse_dir):
    """Per order, its lines' return and status flags and its line count."""
    spec = DocumentSpec(
        root="orders", keep_parent=False,
        successor_properties=(SuccessorProperties("lineitem", ("l_returnflag", "l_linestatus"),
                                                  "lines"),),
        aggregates=(SuccessorAggregate("lineitem", ("count(*)",), "lines_total"),))
    return documents.build_documents(order_records(spark, warehouse_dir), ORDER_MODEL, spec)


def orders_with_region(spark, warehouse_dir):
    """Each order labelled with its region id through customer and nation."""
    return hierarchy.resolve_ancestor(order_records(spark, warehouse_dir), ORDER_MODEL,
                                      "orders", "region")


LINEITEM_WIDE = [
    ("lineitem__parent", "l_orderkey"), ("lineitem_l_linenumber", "l_linenumber"),
    ("lineitem_l_returnflag", "l_returnflag"), ("lineitem_l_linestatus", "l_linestatus"),
    ("lineitem_l_quantity", "l_quantity"), ("orders__id", "o_orderkey"),
    ("orders_o_orderstatus", "o_orderstatus"), ("orders_o_orderpriority", "o_orderpriority"),
    ("orders_o_totalprice", "o_totalprice"), ("orders_o_orderdate", "o_orderdate"),
    ("customer__id", "c_custkey"), ("customer_c_name", "c_name"),
    ("customer_c_mktsegment", "c_mktsegment"), ("nation__id", "n_nationkey"),
    ("nation_n_name", "n_name"), ("region__id", "r_regionkey"), ("region_r_name", "r_name"),
]


def lineitem_up_to_region(spark, warehouse_dir):
    """Every line item widened with its order's, customer's, nation's and
    region's columns, under their table column names."""
    fields = {"lineitem": ("l_linenumber", "l_returnflag", "l_linestatus", "l_quantity"),
              "orders": ORDER_FIELDS["orders"], "customer": ("c_name", "c_mktsegment"),
              "nation": ("n_name",), "region": ("r_name",)}
    wide = hierarchy.denormalize_tree(order_records(spark, warehouse_dir), ORDER_MODEL,
                                      "lineitem", fields)
    return wide.select(*[F.col(a).alias(b) for a, b in LINEITEM_WIDE])


def nation_supplier_customer_counts(spark, warehouse_dir):
    """Per nation, suppliers and customers counted side by side and the
    suppliers' total account balance; the two branches never meet."""
    r = order_records(spark, warehouse_dir)
    m = ORDER_MODEL
    base = r.filter(F.col("_table") == "nation").select(F.col("_id").alias("nation__id"))
    facts = [rollup.count_fact(r, m, "nation", "supplier", None, "suppliers_total"),
             rollup.count_fact(r, m, "nation", "customer", None, "customers_total"),
             rollup.sum_fact(r, m, "nation", "supplier", "s_acctbal", "supplier_acctbal_total")]
    doc = base
    for f in facts:
        doc = doc.join(f, doc["nation__id"] == f[rollup.KEY], "left").drop(rollup.KEY)
    zero = F.lit(0).cast(LongType())
    return doc.select("nation__id", F.coalesce("suppliers_total", zero).alias("suppliers_total"),
                      F.coalesce("customers_total", zero).alias("customers_total"),
                      F.col("supplier_acctbal_total").cast("double"))
