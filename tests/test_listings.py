"""Listing jobs against their reference SQL on the small and the odd tables."""

import pytest

from lotstream.plans import listings

CASES = [
    (listings.orders_current_state_job, listings.ORDERS_CURRENT_STATE_SQL),
    (listings.order_changes_dedup_job, listings.ORDER_CHANGES_DEDUP_SQL),
    (listings.order_changes_unwrap_job, listings.ORDER_CHANGES_UNWRAP_SQL),
    (listings.order_snapshot_envelopes_job, listings.ORDER_SNAPSHOT_ENVELOPES_SQL),
    (listings.order_keyed_records_job, listings.ORDER_KEYED_RECORDS_SQL),
    (listings.listing_change_summary_job, listings.LISTING_CHANGE_SUMMARY_SQL),
    (listings.active_listings_job, listings.ACTIVE_LISTINGS_SQL),
    (listings.distinct_customer_ids_job, listings.DISTINCT_CUSTOMER_IDS_SQL),
    (listings.listing_status_labels_job, listings.LISTING_STATUS_LABELS_SQL),
    (listings.seller_full_names_job, listings.SELLER_FULL_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, oracle, request, job, sql, which):
    from tests.oracle import assert_same_rows

    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), oracle(folder), sql)
