"""Browse, search and count queries against SQL statements of their results (DuckDB)."""

from __future__ import annotations

import pytest

from cinelake.operators import browse
from cinelake.schema import Catalog
from catalog_checks import assert_same, data_dir, duck, rows_of

FLAT = [
    (browse.list_movies, browse.LIST_MOVIES_SQL),
    (browse.search_movies, browse.SEARCH_MOVIES_SQL),
    (browse.movies_by_actor, browse.MOVIES_BY_ACTOR_SQL),
    (browse.movies_by_director, browse.MOVIES_BY_DIRECTOR_SQL),
    (browse.movies_by_year, browse.MOVIES_BY_YEAR_SQL),
    (browse.all_movies, browse.ALL_MOVIES_SQL),
    (browse.catalog_stats, browse.CATALOG_STATS_SQL),
    (browse.cast_movie_counts, browse.CAST_MOVIE_COUNTS_SQL),
    (browse.director_movie_counts, browse.DIRECTOR_MOVIE_COUNTS_SQL),
    (browse.movies_per_year, browse.MOVIES_PER_YEAR_SQL),
    (browse.earliest_movies, browse.EARLIEST_MOVIES_SQL),
    (browse.movie_songs, browse.MOVIE_SONGS_SQL),
    (browse.movie_commentaries, browse.MOVIE_COMMENTARIES_SQL),
    (browse.song_commentaries, browse.SONG_COMMENTARIES_SQL),
    (browse.songs_by_movie_name, browse.SONGS_BY_MOVIE_NAME_SQL),
    (browse.movie_commentary_text, browse.MOVIE_COMMENTARY_TEXT_SQL),
    (browse.song_commentary_text, browse.SONG_COMMENTARY_TEXT_SQL),
    (browse.search_commentaries, browse.SEARCH_COMMENTARIES_SQL),
    (browse.keyword_commentaries, browse.KEYWORD_COMMENTARIES_SQL),
    (browse.actor_filmography, browse.ACTOR_FILMOGRAPHY_SQL),
    (browse.commentary_previews, browse.COMMENTARY_PREVIEWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", FLAT, ids=[q.__name__ for q, _ in FLAT])
def test_matches_expected_sql(spark, scale, query, sql):
    catalog = Catalog.read(spark, data_dir(scale))
    assert_same(query(catalog), duck(scale), sql)


def test_pages_concatenate_to_full_order(spark, catalog):
    whole = rows_of(browse.list_movies(catalog, 0, 60))
    parts = rows_of(browse.list_movies(catalog, 0, 25)) + rows_of(browse.list_movies(catalog, 25, 35))
    assert sorted(parts, key=repr) == whole
    assert [r[-1] for r in sorted(whole, key=lambda r: r[-1])] == list(range(1, 61))


def test_search_term_wildcards(spark):
    from pyspark.sql import types as T

    from cinelake.functions.text import contains, like_term

    assert like_term("a\\b") == "ab"
    assert like_term("50\\%") == "50\\%"
    rows = [("50% off",), ("500 off",), ("a_b",), ("axb",), (None,)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("t", T.StringType())]))
    assert sorted(r.t for r in df.filter(contains("t", "50\\%")).collect()) == ["50% off"]
    assert sorted(r.t for r in df.filter(contains("t", "a_b")).collect()) == ["a_b", "axb"]
    assert sorted(r.t for r in df.filter(contains("t", "A\\_B")).collect()) == ["a_b"]


def test_movie_detail_nests_children(spark, catalog):
    con = duck("sf0.01")
    out = browse.movie_detail(catalog)
    assert out.count() == con.execute("select count(*) from movies").fetchone()[0]
    row = out.filter("movie_id = 1").collect()[0]
    want_songs = con.execute(
        "select song_id, song_name, song_order from songs where movie_id = 1 order by song_order nulls last, song_id"
    ).fetchall()
    assert [tuple(s) for s in row.songs] == want_songs
    want_ids = [r[0] for r in con.execute("select commentary_id from commentaries where movie_id = 1 order by 1").fetchall()]
    assert [c.commentary_id for c in row.commentaries] == want_ids
    bare = out.filter("size(songs) = 0").count()
    want_bare = con.execute("select count(*) from movies where movie_id not in (select movie_id from songs where movie_id is not null)").fetchone()[0]
    assert bare == want_bare


def test_complete_movie(spark, catalog):
    con = duck("sf0.01")
    out = browse.complete_movie(catalog)
    assert out.count() == con.execute("select count(distinct movie_name) from movies").fetchone()[0]
    rows = {r.movie_name: r for r in out.collect()}
    want = con.execute(
        """
        with first as (select movie_name, min(movie_id) as movie_id from movies group by 1)
        select f.movie_name, f.movie_id,
               (select list(c.cast_name order by c.cast_name) from (select distinct cast_id from movie_cast l where l.movie_id = f.movie_id)
                join cast_members c using (cast_id)) as actors,
               (select list([s.song_name, s.song_order::varchar] order by s.song_order nulls last, s.song_id)
                from songs s join movies m using (movie_id) where m.movie_name = f.movie_name) as songs
        from first f
        """
    ).fetchall()
    for name, mid, actors, songs in want:
        row = rows[name]
        assert row.movie_id == mid
        assert list(row.cast) == (actors or [])
        assert [[s[0], None if s[1] is None else str(s[1])] for s in row.songs] == (songs or [])
