"""The fact-building job deduplicates the delivered rides once and draws the
stage counts and the cleaned rides from that table. Its facts and counts
must equal those of the operators chained directly on the raw rides."""

from __future__ import annotations

from frames import same_rows
from pedalcast.operators import cleaning, quality
from pedalcast.plans.common import rides


def test_stage_counts_from_the_deduplicated_table(spark, odd_dir):
    raw = rides(spark, odd_dir)
    unique = cleaning.deduplicated_rides(raw, count_as="_copies")
    total = raw.count()
    from_unique = quality.stage_counts_after_dedup(unique, total).toPandas()
    direct = quality.cleaning_stage_counts(raw).toPandas()
    ok, why = same_rows(from_unique, direct)
    assert ok, why
    assert from_unique.sort_values("stage_no")["row_count"].iloc[0] == total


def test_clean_deduplicated_equals_clean_rides(spark, odd_dir):
    raw = rides(spark, odd_dir)
    two_step = cleaning.clean_deduplicated(cleaning.deduplicated_rides(raw, count_as="_copies"))
    ok, why = same_rows(two_step.toPandas(), cleaning.clean_rides(raw).toPandas())
    assert ok, why
