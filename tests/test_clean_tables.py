"""Test full reads of the clean tables through the source extracts."""

from opslake.entities import BOOKINGS
from opslake.operators.dedup import newest_valid
from opslake.plans.source_extracts import source_extract_full
from opslake.sources import raw
from tests.builders import moment, make_raw_row, write_raw_zone
from tests.comparison import assert_rows


def test_full_extract_ranks_only_records_with_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    old_ts = moment("2026-02-01")
    new_ts = moment("2026-03-01")
    bookings = [
        *(
            make_raw_row(BOOKINGS, booking_id, updated_at=old_ts)
            for booking_id in (1, 2, 3, 4, 4)
        ),
        make_raw_row(BOOKINGS, 2, on=2, updated_at=new_ts),
        make_raw_row(BOOKINGS, 3, on=2, updated_at=new_ts, cabin_class=None),
        make_raw_row(BOOKINGS, 5, cabin_class=None),
    ]
    ranked_ids = set()

    def spy_newest_valid(df, key):
        if key == [BOOKINGS.key]:
            ranked_ids.update(row.booking_id for row in df.collect())
        return newest_valid(df, key)

    monkeypatch.setattr(raw, "newest_valid", spy_newest_valid)
    extract_df = source_extract_full(
        spark, write_raw_zone(tmp_path, {BOOKINGS: bookings})
    )
    assert_rows(
        extract_df.select("record_id", "updated_at"),
        [(1, old_ts), (2, new_ts), (3, old_ts), (4, old_ts)],
    )
    assert ranked_ids == {2, 3, 4}
