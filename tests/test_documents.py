"""Search documents, index mapping and bulk export."""

import json
import os

from pyspark.sql import functions as F

from lotstream.plans import ads, documents
from tests.oracle import assert_same_rows


def test_documents_are_the_active_ads(spark, oracle, sf_small):
    docs = documents.search_documents_job(spark, sf_small)
    sql = f"SELECT order_id, vehicle_id FROM ({ads.FULL_ADS_SQL}) WHERE status_id = 1"
    assert_same_rows(
        docs.select("order_id", F.col("meta_data__vehicle_id").alias("vehicle_id")), oracle(sf_small), sql
    )


def test_document_leaves(spark, sf_small):
    nested = documents.search_documents(ads.full_ads_job(spark, sf_small))
    flat = documents.flatten(nested)
    assert len(flat.columns) == 44
    row = nested.where(F.col("vehicle_specs.improvements.improve_id") == 2).first()
    if row is not None:
        assert row.vehicle_specs.improvements.parts_improved_list == ["'media'", " 'speaker'"]
    types = dict(flat.dtypes)
    assert types["vehicle_specs__peripheral_equipment__abs"] == "boolean"
    assert types["vehicle_specs__prev_owner_number"] == "int"
    assert types["meta_data__images_count"] == "int"


def test_conform_to_mapping_types(spark, sf_small):
    conformed = documents.conform_to_mapping(documents.search_documents(ads.full_ads_job(spark, sf_small)))
    flat = dict(documents.flatten(conformed).dtypes)
    assert flat["vehicle_specs__test_date"] == "bigint"
    assert flat["vehicle_specs__media__available_disk_slot"] == "bigint"
    assert flat["vehicle_specs__peripheral_equipment__doors"] == "bigint"
    assert flat["vehicle_specs__submodel_id"] == "int"  # unmapped, passes through
    assert flat["has_long_keyword"] == "boolean"


def test_long_keywords_are_flagged(spark):
    docs = spark.createDataFrame([("x" * 300, "ok"), ("a", "b")], "order_id string, site_token string")
    flags = [r.has_long_keyword for r in documents.conform_to_mapping(docs).orderBy("site_token").collect()]
    assert flags == [False, True]


def test_bulk_export(spark, oracle, sf_small, tmp_path):
    full = ads.full_ads_job(spark, sf_small)
    actions = documents.bulk_actions(full)
    sql = f"""SELECT order_id AS doc_id, CASE WHEN max(status_id) = 1 THEN 'index' ELSE 'delete' END AS action
              FROM ({ads.FULL_ADS_SQL}) GROUP BY order_id"""
    assert_same_rows(actions.select("doc_id", "action"), oracle(sf_small), sql)
    for r in actions.where("action = 'index'").limit(5).collect():
        assert json.loads(r.body)["order_id"] == r.doc_id
    assert actions.where("action = 'delete' AND body IS NOT NULL").count() == 0
    out = str(tmp_path / "bulk")
    documents.write_bulk_files(actions, out)
    lines = [line for f in os.listdir(out) if f.startswith("part-") for line in open(os.path.join(out, f))]
    n_index = actions.where("action = 'index'").count()
    assert len(lines) == actions.count() + n_index
