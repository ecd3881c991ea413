"""The whole change log, every entity interleaved, against one-at-a-time application."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T
from pyspark.sql.readwriter import DataFrameWriter

import brute
from cinelake.schema import TABLES, Catalog
from cinelake.streaming import change_stream


def _compare(result, want):
    outcomes, movies, cast, links, songs, comments = want
    assert {r.seq: r.outcome for r in result.outcomes.collect()} == outcomes
    c = result.catalog
    got_movies = {r.movie_id: r.asDict() for r in c.movies.drop("created_at").collect()}
    assert got_movies == movies
    assert {r.cast_id: r.cast_name for r in c.cast_members.collect()} == cast
    assert sorted((r.movie_id, r.cast_id) for r in c.movie_cast.collect()) == sorted(links)
    assert {r.song_id: r.asDict() for r in c.songs.collect()} == songs
    assert {r.commentary_id: r.asDict() for r in c.commentaries.drop("created_at").collect()} == comments


LOG_SCHEMA = (
    "seq long, received_at timestamp_ntz, entity string, op string, movie_id long, song_id long, commentary_id long, "
    "cast_id long, movie_name string, release_date date, director string, producer string, music_director string, "
    "lyricist string, cast array<string>, song_name string, song_order int, commentary_type string, language string, "
    "commentary_text string"
)


def _req(seq, entity, op, **kw):
    row = dict.fromkeys(
        ["movie_id", "song_id", "commentary_id", "cast_id", "movie_name", "release_date", "director", "producer",
         "music_director", "lyricist", "cast", "song_name", "song_order", "commentary_type", "language", "commentary_text"]
    )
    row.update(kw)
    return {"seq": seq, "received_at": dt.datetime(2024, 1, 1), "entity": entity, "op": op, **row}


def test_a_stream_broadcasts_only_offsets_of_partitions(spark, tmp_path, monkeypatch):
    # Made-up catalog and requests: nothing written for a batch may broadcast rows of either.
    rows = {"movies": [(1, "A", *[None] * 6)], "songs": [(1, 1, "s", 1)]}
    root, state = str(tmp_path / "catalog"), str(tmp_path / "state")
    Catalog(**{name: spark.createDataFrame(rows.get(name, []), table) for name, table in TABLES.items()}).write(root)
    plans, parquet = [], DataFrameWriter.parquet

    def noted(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    log = [_req(1, "movie", "patch", movie_id=1, movie_name="B", cast=["x"]), _req(2, "movie", "insert", movie_name="A"), _req(3, "song", "delete", song_id=1)]
    change_stream.apply_batch(spark, spark.createDataFrame(log, LOG_SCHEMA), 0, state, root)
    assert [r.outcome for r in change_stream.current_outcomes(spark, state).collect()] == ["applied"] * 3
    assert any("SortMergeJoin" in p for p in plans)
    assert [p for p in plans if p.count("BroadcastExchange") != p.count("ExistingRDD[_pid#")] == []


def _in_order(row, ddl):
    kinds = {f.name: f for f in T._parse_datatype_string(ddl)}
    return T.StructType([kinds[c] for c in row])
