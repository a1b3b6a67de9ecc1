"""The whole load is restartable: a run stopped part-way and started again
gives the same tables as one clean run."""

import os
import tempfile

from featurelake.plans import etl, jobs
from featurelake.plans.reference_sql import reference_sql
from featurelake.sources import files
from featurelake.sources.tables import Lake
from tests.compare import assert_same


def _tables(lake):
    names = [etl.RAW_LOANS, etl.RAW_REPAYMENTS, etl.TYPED_LOANS, etl.TYPED_REPAYMENTS, etl.JOINED]
    return {n: sorted(tuple(r) for r in lake.read(n).collect()) for n in names}


def test_restarted_load_equals_clean_load(spark, sf0001):
    raw_loans = etl.read_loan_files(spark, os.path.join(sf0001, "loan_export.parquet"), "parquet")
    raw_repayments = jobs.repayment_export(spark, sf0001)

    clean = Lake(spark, tempfile.mkdtemp(prefix="featurelake-etl-"))
    etl.run_etl(clean, raw_loans, raw_repayments)

    restarted = Lake(spark, tempfile.mkdtemp(prefix="featurelake-etl-"))
    etl.load_raw_loans(restarted, raw_loans)
    etl.load_raw_repayments(restarted, raw_repayments)
    etl.upsert_typed_repayments(restarted, restarted.read(etl.RAW_REPAYMENTS))
    # Stopped here; the next run starts again from the beginning.
    etl.run_etl(restarted, raw_loans, raw_repayments)

    assert _tables(restarted) == _tables(clean)
    assert restarted.read(etl.JOINED).columns == clean.read(etl.JOINED).columns


def test_load_from_csv_files(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    delivered = {"loans": spark.read.parquet(f"{odd}/loan_export.parquet"), "repayments": spark.read.parquet(f"{odd}/repayment_export.parquet")}
    for name, rows in delivered.items():
        files.write_csv(rows.repartition(2), str(tmp_path / name), "overwrite")
    lake = Lake(spark, str(tmp_path / "lake"))
    joined = etl.run_etl(lake, etl.read_loan_files(spark, str(tmp_path / "loans")), etl.read_repayment_files(spark, str(tmp_path / "repayments")))
    assert_same(joined, odd, reference_sql("joined_loans_repayments"))
    for table, name in ((etl.RAW_LOANS, "loans"), (etl.RAW_REPAYMENTS, "repayments")):
        stored = lake.read(table)
        assert stored.schema.simpleString() == delivered[name].schema.simpleString()
        assert stored.exceptAll(delivered[name]).isEmpty() and stored.count() == delivered[name].count()
