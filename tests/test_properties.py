"""Properties of the record loader over generated record batches."""

from __future__ import annotations

import datetime as dt

import yaml
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelake.plans import load_records as record_loads
from cinelake.schema import FILES

# Generated record values: every kind the loader distinguishes.
VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-10**6, 10**6),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="abcxyz 019", max_size=6),
    st.lists(st.integers(0, 9), max_size=2),
)
RECORD = st.dictionaries(st.sampled_from(["id", "a", "b", "c"]), VALUES, min_size=1, max_size=4)
BATCH = st.lists(RECORD, min_size=1, max_size=6)


def _files(spark, batches):
    stamp = dt.datetime(2024, 1, 1)
    rows = []
    for i, records in enumerate(batches):
        body = yaml.safe_dump(records, sort_keys=False).encode()
        rows.append((f"file:/gen/{i:03d}.yaml", stamp + dt.timedelta(hours=i), len(body), body))
    return spark.createDataFrame(rows, FILES)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(BATCH, st.randoms())
def test_types_ignore_record_order(spark, records, rnd):
    shuffled = list(records)
    rnd.shuffle(shuffled)
    types = []
    for recs in (records, shuffled):
        schemas = record_loads.prepare(_files(spark, [recs]), repeatable_ids=True).schemas
        types.append({r.column_name: r.pg_type for r in schemas.collect() if r.column_name != "id"})
    assert types[0] == types[1]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(BATCH, min_size=1, max_size=3))
def test_reloading_the_same_batches_changes_nothing(spark, batches):
    once = _files(spark, batches)
    twice = _files(spark, batches + batches)
    _, a = record_loads.load_records(spark, once, repeatable_ids=False)
    _, b = record_loads.load_records(spark, twice, repeatable_ids=False)
    assert _given_rows(a) == _given_rows(b)


def _given_rows(table):
    """Rows of records that carried their own id (generated UUIDs differ between loads)."""
    return sorted((tuple(r) for r in table.filter("id not like '%-%-%-%-%'").collect()), key=repr)
