"""Repair, credits and backlog of the stored catalog against row-by-row and SQL versions."""

from __future__ import annotations

import pytest

import brute
from catalog_checks import assert_same, data_dir, duck
from cinelake.operators.backlog import LANGUAGES, TRANSLATION_BACKLOG_SQL, translation_backlog
from cinelake.operators.maintenance import validate_catalog
from cinelake.operators.people import PERSON_CREDITS_SQL, person_credits
from cinelake.operators.repair import repair_catalog
from cinelake.schema import Catalog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repair_equals_row_by_row_repair(spark, tmp_path, scale):
    repair = repair_catalog(Catalog.read(spark, data_dir(scale)))
    tables, keys = brute.repair(data_dir(scale))
    assert {(r.table_name, r.key_text): (r.new_key, r.rule) for r in repair.keys.collect()} == keys
    fixed = repair.catalog.write(str(tmp_path / "fixed"))
    for name, frame in fixed.tables().items():
        assert sorted(map(repr, (r.asDict() for r in frame.collect()))) == sorted(map(repr, tables[name])), name
    assert validate_catalog(fixed).count() == 0
    again = repair_catalog(fixed)
    assert again.keys.filter("rule is not null or new_key != key_text").count() == 0
    assert sum(gone.count() for gone in repair.removed.values()) >= sum(rule is not None for _, rule in keys.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_credits_and_backlog_equal_sql(spark, scale):
    catalog, con = Catalog.read(spark, data_dir(scale)), duck(scale)
    assert_same(person_credits(catalog), con, PERSON_CREDITS_SQL)
    assert_same(translation_backlog(catalog.commentaries), con, TRANSLATION_BACKLOG_SQL)


def test_credits_of_made_up_people(spark):
    movies = [(1, "A", " ann  lee", "Ann Lee", None), (2, "B", "ANN LEE", None, "  "), (3, "C", "Bo", "bo", "Bo")]
    frame = spark.createDataFrame(movies, "movie_id long, movie_name string, director string, producer string, lyricist string")
    empty = Catalog.read(spark, "/nowhere")
    made = empty.with_tables(
        movies=empty.movies.unionByName(frame, allowMissingColumns=True),
        cast_members=spark.createDataFrame([(1, "Ann Lee"), (2, "Cy")], "cast_id long, cast_name string"),
        movie_cast=spark.createDataFrame([(1, 1), (1, 1), (3, 1), (9, 2)], "movie_id long, cast_id long"),
    )
    got = {r.name: (r.acted, r.directed, r.produced, r.wrote_lyrics, r.movies) for r in person_credits(made).collect()}
    assert got == {"Ann Lee": (2, 2, 1, 0, 3), "Bo": (0, 1, 1, 1, 1), "Cy": (0, 0, 0, 0, 0)}


def test_backlog_of_made_up_texts(spark):
    rows = [(k, 1, None, " Long", name, "x") for k, name in enumerate(LANGUAGES)] + [(90, 1, 2, "LONG", "hindi ", "x"), (91, 1, 2, "long", "Tamil", " \n")]
    frame = spark.createDataFrame(rows, "commentary_id long, movie_id long, song_id long, commentary_type string, language string, commentary_text string")
    assert [tuple(r) for r in translation_backlog(frame).collect()] == [(1, 2, "long", LANGUAGES[1:], 90)]
