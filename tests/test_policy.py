"""Customer dimension and duplicate checks on the policy file."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kpiflow.plans import insurance as ins
from kpiflow.sources.tables import read_policies


def test_customer_dim_has_one_record_per_customer(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    dim = ins.policy_customer_dim(spark, root)
    policies = read_policies(spark, root)
    assert dim.count() == dim.select("customer").distinct().count() == policies.select("customer").distinct().count()
    assert dim.agg(F.sum("records")).first()[0] == policies.count()
    # every chosen record is one of the customer's records
    cols = [c for c in policies.columns]
    assert dim.select(*cols).exceptAll(policies.select(*cols).distinct()).count() == 0
    # deterministic: the same input in another order gives the same dimension
    again = ins.P.customer_dim(policies.repartition(5).sortWithinPartitions(F.rand(3)), cols)
    assert sorted(map(tuple, dim.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_conflicts_agree_with_duplicate_report(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    dim = ins.policy_customer_dim(spark, root).where("conflicting").select("customer")
    dup = ins.policy_duplicate_customers(spark, root).where("conflicting").select("customer")
    assert sorted(dim.collect()) == sorted(dup.collect())
