"""How fields of runners spread over stations and sections, on hand-made results."""

from __future__ import annotations

from cairn.plans import results
from tests.race import result, write_race


def test_margins_and_peaks(spark, tmp_path):
    # Made-up times in seconds; the cutoff is 40 hours, 144,000 seconds.
    rows = [
        result(11, 1, 1000, 2000, 3000),
        result(11, 2, 1500, 2500, 143999),
        result(11, 3, 140000, 141000, 143000),
        result(11, 4, 142000, 143000, 150000),
        result(11, 5, 500, None, None),
        result(12, 6, 1000, 1000, 9000),
    ]
    data_dir = write_race(spark, str(tmp_path), race_results=rows)
    margins = [tuple(r) for r in results.cutoff_margins_by_station(spark, data_dir).orderBy("seq").collect()]
    assert margins == [(1, 1, "Creek", 4, 3, 4000.0, 1), (1, 2, "Saddle", 5, 4, 3000.0, 1)]
    peaks = [tuple(r) for r in results.peak_runners_by_section(spark, data_dir).orderBy("edition_id", "seq").collect()]
    # The runner of edition 12 has equal times at both stations, so the first of them is not kept.
    assert peaks == [(11, 1, 4, 4, 0), (11, 2, 4, 2, 1500), (11, 3, 4, 2, 2500), (12, 3, 1, 1, 1000)]
