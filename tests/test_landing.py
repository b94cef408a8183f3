"""Landed JSON documents read with the declared schema give the same rows as the
Parquet copy of the same responses."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows
from wearlake.operators import diagnostics
from wearlake.operators.ingest import ingest
from wearlake.sources.landing import read_datasets, read_sources
from wearlake.sources.tables import read_catalogs, read_responses


def land_responses(rows, root):
    for r in rows:
        folder = os.path.join(root, f"subject_id={r.subject_id}", f"data_type={r.data_type}")
        os.makedirs(folder, exist_ok=True)
        doc = {} if r.point is None else {"point": [p.asDict(recursive=True) for p in r.point]}
        with open(os.path.join(folder, f"{r.response_id}.json"), "w") as f:
            json.dump(doc, f, indent=2)


def test_response_documents_round_trip(spark, odd):
    responses = read_responses(spark, odd)
    root = tempfile.mkdtemp(prefix="wearlake-landed-")
    land_responses(responses.collect(), root)
    landed = read_datasets(spark, root)
    cols = ["subject_id", "data_type", "value", "start_time", "end_time"]
    got = ingest(landed, F.lit(None).cast("timestamp")).select(*cols)
    expected = ingest(responses, F.lit(None).cast("timestamp")).select(*cols)
    assert_same_rows(got.collect(), expected.collect(), "landed")
    only_sleep = read_datasets(spark, root, ["sleep"]).select("data_type").distinct().collect()
    assert {r.data_type for r in only_sleep} <= {"sleep"}


def test_source_listings_round_trip(spark, odd):
    catalogs = read_catalogs(spark, odd)
    root = tempfile.mkdtemp(prefix="wearlake-listings-")
    for r in catalogs.collect():
        folder = os.path.join(root, f"subject_id={r.subject_id}")
        os.makedirs(folder, exist_ok=True)
        doc = {} if r.dataSource is None else {
            "dataSource": [d.asDict(recursive=True) for d in r.dataSource]}
        with open(os.path.join(folder, f"{r.catalog_id}.json"), "w") as f:
            json.dump(doc, f)
    listed = read_sources(spark, root)
    got = (listed.where(diagnostics.type_matches(F.struct("dataStreamId", "dataType"), "heart_rate"))
           .select("subject_id", "dataStreamId"))
    expected = diagnostics.find_sources(catalogs, "heart_rate").select("subject_id", "data_stream_id")
    assert_same_rows(got.collect(), expected.collect(), "listings")
