"""Document loading against a sequential load, plus small fixtures in both song layouts."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
from cinelake.functions import yaml_docs
from cinelake.operators.normalize import LoadOptions, normalize
from cinelake.plans import load_catalog as loads
from cinelake.schema import FILES, Catalog
from cinelake.sources.documents import good_documents, parse_documents
from cinelake.sources.files import scan_yaml_depth, scan_yaml_dir
from catalog_checks import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tree_load_matches_sequential_load(spark, scale):
    folder = data_dir(scale)
    stored = Catalog.read(spark, folder)
    files = spark.read.parquet(f"{folder}/movie_files.parquet")
    norm = normalize(stored, good_documents(loads.parse_tree(files)))
    movies, cast, links, songs, comments = brute.load_tree(folder)
    got_movies = {r["movie_id"]: r.asDict() for r in norm.catalog.movies.drop("created_at").collect()}
    assert got_movies == {k: {c: v.get(c) for c in got_movies.get(k, v)} for k, v in movies.items()}
    assert {r.cast_id: r.cast_name for r in norm.catalog.cast_members.collect()} == cast
    assert {(r.movie_id, r.cast_id) for r in norm.catalog.movie_cast.collect()} == links
    assert norm.catalog.movie_cast.count() == len(links)
    assert {r.song_id: r.asDict() for r in norm.catalog.songs.collect()} == songs
    got_c = {r.commentary_id: r.asDict() for r in norm.catalog.commentaries.drop("created_at").collect()}
    want_c = {k: {c: v[c] for c in ("commentary_id", "movie_id", "song_id", "commentary_type", "language", "commentary_text")} for k, v in comments.items()}
    assert got_c == want_c


def test_ids_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    stored = Catalog.read(spark, folder)
    files = spark.read.parquet(f"{folder}/movie_files.parquet")
    a = normalize(stored, good_documents(loads.parse_tree(files))).new_commentaries
    b = normalize(stored, good_documents(loads.parse_tree(files.repartition(7)))).new_commentaries
    cols = ["path", "language", "song_name", "commentary_id"]
    assert sorted(a.select(cols).collect(), key=repr) == sorted(b.select(cols).collect(), key=repr)


# Made-up documents for the test: one movie in both song layouts, and bad variants.
GOOD = """metadata:
  movie_name: Paper Lanterns
  release_date: 4  march 1971
  director: R. Vale
  producer: T. Moor
  music_director: K. Reed
  lyricist: S. Finch
  cast: [Mira Sol, Arun Dey]
commentary_type: long
songs_order: [First Light, River Song]
commentaries:
  English:
    Paper Lanterns: About the film.
    First Light: About the opener.
    Unlisted Tune: Never loaded.
    songs:
      River Song: About the duet.
      First Light: Loses to the flat text.
"""
BAD = {
    "syntax.yaml": "metadata: [unclosed\n",
    "missing.yaml": GOOD.replace("  lyricist: S. Finch\n", ""),
    "iso.yaml": GOOD.replace("4  march 1971", "1971-03-04"),
    "impossible.yaml": GOOD.replace("4  march 1971", "31 February 1971"),
    "empty_block.yaml": GOOD + "  French: {}\n",
    "songs_first.yaml": GOOD.replace("    Paper Lanterns: About the film.\n", "").replace("    First Light: About the opener.\n", "").replace("    Unlisted Tune: Never loaded.\n", ""),
    "null_text.yaml": GOOD.replace("First Light: About the opener.", "First Light:"),
    "long_name.yaml": GOOD.replace("Paper Lanterns", "x" * 256),
    "scalar.yaml": "just text\n",
}
REASONS = {
    "syntax.yaml": "syntax", "missing.yaml": "shape", "iso.yaml": "date", "impossible.yaml": "date",
    "empty_block.yaml": "shape", "songs_first.yaml": "shape", "null_text.yaml": "shape",
    "long_name.yaml": "length", "scalar.yaml": "shape", "latin1.yaml": "decode",
}


def _files(spark, docs: dict[str, bytes]):
    stamp = dt.datetime(2024, 1, 1)
    rows = [(f"file:/t/1971/Paper Lanterns/{n}", stamp, len(b), b) for n, b in docs.items()]
    return spark.createDataFrame(rows, FILES)


def test_fixture_document_in_both_layouts(spark):
    files = _files(spark, {"a.yaml": GOOD.encode()})
    empty = Catalog.read(spark, "/nonexistent-catalog-folder")
    parsed = loads.parse_tree(files, "file:/t", 1)
    plain = normalize(empty, good_documents(parsed)).catalog
    assert [plain.movies.count(), plain.cast_members.count(), plain.movie_cast.count(), plain.songs.count(), plain.commentaries.count()] == [1, 2, 2, 2, 2]
    assert plain.movies.collect()[0].release_date == dt.date(1971, 3, 4)
    nested = normalize(empty, good_documents(parsed), LoadOptions(nested_songs=True)).catalog
    texts = sorted(r.commentary_text for r in nested.commentaries.collect())
    assert texts == ["About the duet.", "About the film.", "About the opener."]
    twice = normalize(plain, good_documents(parsed)).catalog
    assert twice.commentaries.count() == 4 and twice.movies.count() == 1 and twice.songs.count() == 2


def test_bad_documents_are_rejected_with_their_reason(spark):
    docs = {n: t.encode() for n, t in BAD.items()}
    docs["latin1.yaml"] = GOOD.replace("About the film.", "Café").encode("latin-1")
    docs["good.yaml"] = GOOD.encode()
    parsed = parse_documents(scan_yaml_depth(_files(spark, docs), "file:/t", 1))
    got = {r.path.rsplit("/", 1)[1]: r.reason for r in parsed.collect()}
    assert got.pop("good.yaml") is None
    assert got == REASONS


def test_scans_follow_depth_rules(spark):
    stamp = dt.datetime(2024, 1, 1)
    names = ["a.yaml", "1971/b.yaml", "1971/P L/c.yaml", "1971/P L/extra/d.yaml", "1971/P L/extra/old/e.yaml", "f.yml", "_g.yaml", "1971/P L/empty.yaml"]
    rows = [(f"file:/base/{n}", stamp, 0 if "empty" in n else 3, b"x: 1") for n in names]
    files = spark.createDataFrame(rows, FILES)
    found = lambda d: sorted(r.path[len("file:/base/") :] for r in scan_yaml_depth(files, "file:/base", d).collect())
    assert found(0) == ["1971/b.yaml", "a.yaml"]
    assert found(1) == ["1971/P L/c.yaml", "1971/b.yaml"]
    assert found(2) == ["1971/P L/c.yaml", "1971/P L/extra/d.yaml"]
    assert found(3) == []
    assert [r.path for r in scan_yaml_dir(files, "file:/base").collect()] == ["file:/base/a.yaml"]
    order = [r.path for r in scan_yaml_depth(files, "file:/base", 0).orderBy("file_order").collect()]
    assert order == ["file:/base/1971/b.yaml", "file:/base/a.yaml"]


def test_contents_stay_out_of_the_tables_that_rank_files(spark, monkeypatch):
    kept = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *args, **named: kept.append(self.columns) or checkpoint(self, *args, **named))
    parsed = loads.parse_tree(_files(spark, {"good.yaml": GOOD.encode()}), "file:/t", 1)
    assert [r.file_order for r in parsed.collect()] == [1]
    assert ["path"] in kept and not any("content" in columns for columns in kept)


def test_reports_agree(spark):
    folder = data_dir("sf0.01")
    stored = Catalog.read(spark, folder)
    parsed = loads.parse_tree(spark.read.parquet(f"{folder}/movie_files.parquet"))
    exact, estimate = loads.load_report(parsed, stored).first(), loads.load_report_approx(parsed, stored).first()
    good = parsed.filter("reason is null").select("movie_name").distinct().collect()
    known = {r.movie_name for r in stored.movies.select("movie_name").collect()}
    assert exact.new_movies == estimate.new_movies_approx == len({r.movie_name for r in good} - known)
    assert exact.files_found == exact.files_loaded + exact.files_failed == parsed.count()


def test_estimate_of_many_new_movies(spark):
    names = spark.range(60000).selectExpr("concat('film ', id) as movie_name", "cast(null as string) as reason")
    parsed = names.withColumn("blocks", F.array().cast("array<struct<nested:array<string>>>"))
    report = loads.load_report_approx(parsed, Catalog.read(spark, data_dir("sf0.001"))).first()
    assert abs(report.new_movies_approx - 60000) < 3000


def test_parsed_documents_are_handed_on_in_small_batches():
    content = b"movie_name: Film\nnote: " + b"x" * 100_000
    files = pa.RecordBatch.from_pydict({"path": [f"f{k}" for k in range(60)], "content": [content] * 60})
    batches = [b.column("path").to_pylist() for b in yaml_docs.parse_movie_batches(iter([files]))]
    assert [p for b in batches for p in b] == [f"f{k}" for k in range(60)]
    assert max(len(b) for b in batches) <= 11
