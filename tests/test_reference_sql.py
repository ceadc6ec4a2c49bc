"""Each query equals its independently written DuckDB SQL on the small tables."""

import pytest

from compare import diff, duck
from switchyard.plans import queries
from switchyard.plans.reference_sql import reference_sql

SQL = reference_sql()
# Queries that never touch the keyed lookups also run on the odd tables, whose
# lookups repeat keys (on which the cleaning refuses to run).
LOOKUP_FREE = ("call_local_time", "call_durations", "shift_date_assignment", "rejected_duplicates", "note_frequency",
               "lookup_key_check", "shift_windows", "state_intervals", "state_time_totals", "invalid_scans",
               "collapse_double_scans", "mask_phones", "operating_calendar", "invalid_state_events",
               "leave_adjusted_shifts", "pseudonymize_names", "generalize_dates", "identity_coverage")


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_small_tables(spark, small, name):
    assert diff(getattr(queries, name)(spark, small), duck(small), SQL[name]) is None


@pytest.mark.parametrize("name", LOOKUP_FREE)
def test_matches_reference_on_odd_tables(spark, data_root, name):
    folder = f"{data_root}/odd"
    import os

    if not os.path.exists(f"{folder}/call_log.parquet"):
        pytest.skip("no odd tables next to the scale folders")
    assert diff(getattr(queries, name)(spark, folder), duck(folder), SQL[name]) is None
