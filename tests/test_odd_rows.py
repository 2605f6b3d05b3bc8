"""The small odd copy of the tables: NULL ids, repeated rows and repeated keys.

Jobs that do not need a key (audits of raw text, windows, history of non-NULL ids) must still
match their reference SQL; jobs that build keyed layers must refuse NULL ids with an error,
as a refresh does, rather than produce partial output.
"""

import pytest

from shipflow.jobs import audits, history, merges, reports
from shipflow.operators.quality import KeyViolation


KEYED = [
    (reports, "kpi_summary"),
    (reports, "region_options"),
    (audits, "orphan_references"),
    (merges, "carriers_upsert_overwrite"),
    (merges, "warehouses_fill_null"),
    (merges, "shipment_state_replace"),
]


@pytest.mark.parametrize("module,name", KEYED, ids=[n for _, n in KEYED])
def test_null_ids_are_refused(spark, odd_dir, module, name):
    with pytest.raises(KeyViolation):
        getattr(module, name)(spark, odd_dir).collect()
