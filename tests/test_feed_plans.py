"""Tests for how feed pages are stored and read during staging."""

from dishledger.plans.ingest import validate_delivery_records
from dishledger.sources.pages import Feed
from dishledger.sources.staging import DELIVERY_PAGES
from tests import builders as make
from tests.comparing import rows
from tests.llm.corpus import get_physical_plan


def test_complete_pull_pages_are_compressed_and_read_without_shuffle(stage):
    staging = stage(
        *make.pull(DELIVERY_PAGES, 1, [make.trip("whole", make.EARLY_TS)]),
        make.make_response(DELIVERY_PAGES, 2, 0, [make.trip("cut-off", make.EARLY_TS)]),
    )
    feed = Feed(staging.raw(DELIVERY_PAGES))
    records = validate_delivery_records(feed)
    assert "Exchange hashpartitioning" not in get_physical_plan(records)
    assert all(path.endswith(".zstd.parquet") for path in feed.pages.inputFiles())
    assert rows(records, "delivery_id") == [("whole",)]
