"""Generic record loading against a sequential load, plus inference cases."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest

import brute
from cinelake.functions import yaml_docs
from cinelake.operators import records as R
from cinelake.plans import load_records as record_loads
from cinelake.schema import FILES
from catalog_checks import data_dir


def _value(row, pg_type):
    if pg_type == R.BOOLEAN:
        return row.value_bool
    if pg_type == R.BIGINT:
        return row.value_long
    if pg_type == R.DOUBLE:
        return row.value_double
    if pg_type == R.JSONB:
        return json.loads(row.value_text)
    return row.value_text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_matches_sequential_load(spark, scale):
    folder = data_dir(scale)
    files = spark.read.parquet(f"{folder}/record_files.parquet")
    counts, table = record_loads.load_records(spark, files, repeatable_ids=True)
    schema, rows = brute.load_records(folder)
    got_schema = sorted((r.position, r.column_name, r.pg_type) for r in counts.collect())
    assert [(n, t) for _, n, t in got_schema] == schema
    types = dict(schema)
    got = {}
    for r in table.collect():
        got.setdefault(r.id, {})[r.column_name] = _value(r, types[r.column_name])
    want = {i: {k: v for k, v in row.items() if v is not None} for i, row in rows.items()}
    want = {i: row for i, row in want.items() if row}
    assert got.keys() == want.keys()
    for i in want:
        assert got[i] == want[i], i


def _files(spark, docs):
    stamp = dt.datetime(2024, 1, 1)
    rows = [(f"file:/r/{n}", stamp + dt.timedelta(days=i), len(b), b) for i, (n, b) in enumerate(docs.items())]
    return spark.createDataFrame(rows, FILES)


def test_inference_cases(spark):
    # Made-up record batches, one file per inference case.
    cases = {
        "a.yaml": ("- {id: a, v: 1}\n- {id: b, v: 2}\n", "BIGINT"),
        "b.yaml": ("- {id: a, v: 1}\n- {id: b}\n", "BIGINT"),
        "c.yaml": ("- {id: a, v: 1}\n- {id: b, v: null}\n", "TEXT"),
        "d.yaml": ("- {id: a, v: 1}\n- {id: b, v: 2.5}\n", "TEXT"),
        "e.yaml": ("- {id: a, v: 1.5}\n- {id: b, v: 2.5}\n", "DOUBLE PRECISION"),
        "f.yaml": ("- {id: a, v: true}\n- {id: b, v: no}\n", "BOOLEAN"),
        "g.yaml": ("- {id: a, v: true}\n- {id: b, v: 1}\n", "TEXT"),
        "h.yaml": ("- {id: a, v: 1971-03-04}\n", "TEXT"),
        "i.yaml": ("- {id: a, v: [1]}\n- {id: b, v: x}\n- {id: c, v: null}\n", "JSONB"),
    }
    files = _files(spark, {n: t.encode() for n, (t, _) in cases.items()})
    prepared = record_loads.prepare(files, repeatable_ids=True)
    got = {r.path.rsplit("/", 1)[1]: r.pg_type for r in prepared.schemas.filter("column_name = 'v'").collect()}
    assert got == {n: t for n, (_, t) in cases.items()}
    coerced = {
        (r.path.rsplit("/", 1)[1], r.record_idx): r
        for r in R.coerce_values(prepared.cells, prepared.schemas).filter("key = 'v'").collect()
    }
    assert coerced[("c.yaml", 0)].value_text == "1" and coerced[("c.yaml", 1)].value_text is None
    assert coerced[("g.yaml", 0)].value_text == "True"
    assert coerced[("f.yaml", 1)].value_bool is False
    assert json.loads(coerced[("i.yaml", 1)].value_text) == "x"
    assert coerced[("i.yaml", 2)].value_text is None


def test_upsert_overwrites_batch_columns_only(spark):
    # Made-up batches: the table holds {id: a, x: 1, y: 1}, then two batches arrive.
    docs = {
        "1.yaml": b"- {id: a, x: 1, y: 1}\n",
        "2.yaml": b"- {id: a, x: 2}\n- {id: b, x: 3, z: new}\n- {id: a, z: last}\n",
        "3.yaml": b"",
        "4.yaml": b"just a scalar\n",
        "5.yaml": b"{id: c}\n",
    }
    counts, table = record_loads.load_records(spark, _files(spark, docs), repeatable_ids=True)
    got = {(r.id, r.column_name): r.value_long if r.value_long is not None else r.value_text for r in table.collect()}
    assert got == {
        ("a", "id"): "a", ("a", "y"): 1, ("a", "z"): "last",
        ("b", "id"): "b", ("b", "x"): 3, ("b", "z"): "new",
        ("c", "id"): "c",
    }
    assert {r.column_name: r.non_null for r in counts.collect()} == {"id": 3, "x": 1, "y": 1, "z": 2}


def test_random_ids_are_fresh(spark):
    files = _files(spark, {"1.yaml": b"- {x: 1}\n- {x: 2}\n- {id: null, x: 3}\n- {id: 42}\n"})
    ids = record_loads.prepare(files).ids.collect()
    generated = [r.id for r in ids if r.generated]
    assert len(generated) == 2 and len(set(generated)) == 2 and all(len(g) == 36 for g in generated)
    assert sorted((r.id for r in ids if not r.generated), key=repr) == sorted([None, "42"], key=repr)


def test_one_bad_file_stops_only_itself(spark):
    # Made-up files, deliberately broken in four ways, beside a good one.
    docs = {
        "1.yaml": b"- {id: a, d: 2024-02-30}\n",
        "2.yaml": b"- &x {id: a, d: *x}\n",
        "3.yaml": b"- {id: \xff\xfe}\n",
        "4.yaml": b"just a scalar\n",
        "5.yaml": b"- {id: good, v: 1}\n",
    }
    prepared = record_loads.prepare(_files(spark, docs), repeatable_ids=True)
    errors = {r.path.rsplit("/", 1)[1]: r.error for r in prepared.cells.filter("error is not null").collect()}
    assert sorted(errors) == ["1.yaml", "2.yaml", "3.yaml", "4.yaml"] and errors["1.yaml"].startswith("date")
    _, table = record_loads.load_records(spark, _files(spark, docs), repeatable_ids=True)
    assert {r.id for r in table.collect()} == {"good"}


def test_integer_out_of_range_rejects_its_record(spark):
    # Made-up batch: v is a BIGINT column of the table, and the second record's v exceeds it.
    docs = {"1.yaml": b"- {id: a, v: 1}\n", "2.yaml": b"- {id: b, v: 99999999999999999999, w: 7}\n- {id: c, v: 2}\n"}
    _, table = record_loads.load_records(spark, _files(spark, docs), repeatable_ids=True)
    assert {r.id for r in table.collect()} == {"a", "c"}


def test_table_is_created_from_the_first_batch_only(spark, tmp_path):
    # Made-up record files; the later one has a key of its own.
    contents = {"b": (2, b"- {title: x, extra: 1}\n"), "a": (1, b"- {title: x, year: 1999}\n- {title: y, year: old, on: 2}\n")}
    rows = [(f"file:/r/{k}.yaml", dt.datetime(2024, 1, day), len(c), c) for k, (day, c) in contents.items()]
    prepared = record_loads.prepare(spark.createDataFrame(rows, FILES))
    created = record_loads.create_inferred_table(spark, prepared, str(tmp_path))
    got = {r.column_name: (r.pg_type, r.is_key) for r in created.collect()}
    assert got == {"id": ("TEXT", True), "title": ("TEXT", False), "year": ("TEXT", False), "True": ("BIGINT", False)}
    later = record_loads.prepare(spark.createDataFrame(rows[:1], FILES))
    assert record_loads.create_inferred_table(spark, later, str(tmp_path)).collect() == created.collect()


def test_parsed_records_are_handed_on_in_small_batches():
    content = b"\n".join(b"- {id: %d, note: %s}" % (k, b"x" * 1000) for k in range(100))
    files = pa.RecordBatch.from_pydict({"path": [f"f{k}" for k in range(60)], "content": [content] * 60})
    sizes = [b.num_rows for b in yaml_docs.parse_record_batches(iter([files]))]
    assert sum(sizes) == 60 * 100 * 2
    assert max(sizes) <= 12 * 200  # some 100 kB a file
