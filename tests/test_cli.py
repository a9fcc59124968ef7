import os

from conftest import data_dir
from placelink.__main__ import main


def test_runner_writes_job_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "quota")
    main(["lookups.remaining_quota", data_dir("sf0.01"), out])
    rows = {r["provider"]: r["quota"] for r in spark.read.parquet(out).collect()}
    assert rows == {"google": 5000, "tripadvisor": 2375}
