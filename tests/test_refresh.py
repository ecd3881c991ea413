"""Reloading a document tree against a text-by-text version."""

from __future__ import annotations

import pytest

import brute
from catalog_checks import data_dir
from cinelake.plans.load_catalog import parse_tree
from cinelake.plans.refresh_catalog import refresh_catalog, write_refreshed
from cinelake.schema import Catalog

PLACE = ("movie_id", "song_id", "commentary_type", "language")
META = ("release_date", "director", "producer", "music_director", "lyricist")


def _expected(folder):
    """(movies, commentaries) after a refresh, from the texts that a plain load appends."""
    files = brute.depth_files(brute.table(folder, "movie_files"), "file:/data/films", 2)
    movies, _, _, _, comments = brute.load_tree(folder)
    stored = {c["commentary_id"] for c in brute.table(folder, "commentaries")}
    appended = iter([comments.pop(i) for i in sorted(set(comments) - stored)])
    by_name, newest, age = {}, {}, {}
    for i in sorted(movies):
        by_name.setdefault(movies[i]["movie_name"], i)
    for order, file in enumerate(files):
        doc = brute.good_document(file["content"])
        if doc is None:
            continue
        movie, own = by_name[doc["movie_name"]], (file["modified"], order)
        if age.get(movie, own) <= own:
            age[movie] = own
            movies[movie] |= {k: doc[k] for k in META}
        count = sum(1 + sum(e["key"] != "songs" and e["key"] in doc["songs_order"] for e in b["entries"]) for b in doc["blocks"])
        for place in range(count):
            text = next(appended)
            key = tuple(text[c] for c in PLACE)
            if key not in newest or newest[key][0][:2] <= own:
                newest[key] = ((*own, place), text)
    ids = {}
    for i in sorted(comments):
        key = tuple(comments[i][c] for c in PLACE)
        if key in newest and ids.setdefault(key, i) != i:
            del comments[i]
    top = max(stored)
    for (_, order, place), text in sorted(newest.values(), key=lambda v: v[0][1:]):
        key = tuple(text[c] for c in PLACE)
        if key not in ids:
            top += 1
            ids[key] = top
        comments[ids[key]] = text
    return movies, {i: (*[c[k] for k in PLACE], c["commentary_text"]) for i, c in comments.items()}


def _texts(catalog):
    return {r.commentary_id: (*[r[k] for k in PLACE], r.commentary_text) for r in catalog.commentaries.collect()}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_refresh_equals_text_by_text_replacement(spark, tmp_path, scale):
    files = spark.read.parquet(f"{data_dir(scale)}/movie_files.parquet")
    parsed = parse_tree(files)
    once = write_refreshed(refresh_catalog(Catalog.read(spark, data_dir(scale)), files, parsed), str(tmp_path / "once"))
    movies, texts = _expected(data_dir(scale))
    assert _texts(once) == texts
    assert {r.movie_id: tuple(r[k] for k in META) for r in once.movies.collect()} == {i: tuple(m[k] for k in META) for i, m in movies.items()}
    twice = refresh_catalog(once, files, parsed).catalog
    for name, frame in once.tables().items():
        assert sorted(map(repr, frame.collect())) == sorted(map(repr, twice.tables()[name].select(*frame.columns).collect())), name
