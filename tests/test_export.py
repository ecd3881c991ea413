"""Exported documents, read back by the document reader."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import brute
from catalog_checks import data_dir
from cinelake.functions.yaml_docs import movie_document
from cinelake.functions.yaml_writer import document, yaml_bytes
from cinelake.plans.export_documents import CREW, write_movie_documents
from cinelake.plans.load_catalog import parse_tree
from cinelake.schema import Catalog

ODD = ["", " ", "\n", "a\n\n b \n", "\ttab", "x\r\ny", "# no", "- 1", "yes", "null", "1.0e3", "  \x85﻿", "\x00\x07", "क‍ष 😀", "'\"\\", "a: b", "? ", "2020-01-01", "%", "x" * 300 + " y"]


def test_any_text_survives_yaml():
    # Made-up texts with characters and spellings that YAML treats in its own way.
    meta = {"movie_name": "null", "release_date": "1 May 2020", **dict.fromkeys(CREW), "cast": ODD}
    blocks = [{"language": t, "text": t, "songs": [{"song_name": s, "text": t} for s in ODD]} for t in ODD]
    read = movie_document(yaml_bytes(document({"metadata": meta, "commentary_type": "yes", "songs_order": ["movie", *ODD], "blocks": blocks})))
    assert read["cast"] == ODD and read["director"] is None and read["songs_order"] == ["movie", *ODD]
    assert [(b["language"], b["entries"][0]["text"]) for b in read["blocks"]] == [(t, t) for t in ODD]
    assert all([e["text"] for e in b["nested"]] == [b["language"]] * len(ODD) for b in read["blocks"])


def _expected(folder):
    """{(movie, type): (metadata, songs, {language: (text, {song: text})})}."""
    actors = {a["cast_id"]: a["cast_name"] for a in brute.table(folder, "cast_members")}
    cast, songs, owner = defaultdict(set), defaultdict(list), {}
    for link in brute.table(folder, "movie_cast"):
        if link["cast_id"] in actors:
            cast[link["movie_id"]].add(actors[link["cast_id"]])
    for s in sorted(brute.table(folder, "songs"), key=lambda s: (s["song_order"] is None, s["song_order"] or 0, s["song_id"])):
        owner[s["song_id"]] = (s["movie_id"], s["song_name"])
        if s["song_name"] not in songs[s["movie_id"]]:
            songs[s["movie_id"]].append(s["song_name"])
    movies = {m["movie_id"]: m for m in brute.table(folder, "movies") if m["release_date"] and 0 < len(m["movie_name"]) <= 255}
    texts = defaultdict(dict)
    for c in sorted(brute.table(folder, "commentaries"), key=lambda c: c["commentary_id"]):
        song = owner.get(c["song_id"], (None, None)) if c["song_id"] is not None else (c["movie_id"], None)
        if c["movie_id"] in movies and song[0] == c["movie_id"] and max(len(c["commentary_type"]), len(c["language"])) <= 50:
            texts[c["movie_id"], c["commentary_type"], c["language"]].setdefault(song[1], c["commentary_text"])
    found = {}
    for (movie, kind, language), spots in texts.items():
        if None in spots:
            m = movies[movie]
            meta = (m["movie_name"], m["release_date"], *[m[c] for c in CREW], sorted(cast[movie], key=str.encode))
            blocks = found.setdefault((movie, kind), (meta, songs[movie], {}))[2]
            blocks[language] = (spots.pop(None), spots)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_read_back_as_stored(spark, tmp_path, scale):
    catalog = Catalog.read(spark, data_dir(scale))
    documents = write_movie_documents(catalog, out_dir=str(tmp_path / "export"))
    want = _expected(data_dir(scale))
    rows = {r.path: r for r in documents.collect()}
    assert len(rows) == documents.count() == len(want)
    files = documents.select("path", "content", F.length("content").cast("long").alias("length"), F.localtimestamp().alias("modified"))
    held = 0
    for r in parse_tree(files).collect():
        row = rows.pop(r.path)
        assert r.reason is None
        blocks = {b.language: (b.entries[0].text, {e.key: e.text for e in b.nested}) for b in r.blocks}
        meta = (r.movie_name, r.release_date, *[r[c] for c in CREW], r.cast)
        assert (meta, r.songs_order, blocks) == want[row.movie_id, row.commentary_type]
        assert row.languages == sorted(blocks, key=str.encode) and row.texts == sum(1 + len(s) for _, s in blocks.values())
        assert (Path(tmp_path) / "export/films" / r.path.removeprefix("file:/data/films/")).read_bytes() == row.content
        held += row.texts
    assert not rows
    assert spark.read.parquet(str(tmp_path / "export/left_out.parquet")).count() == catalog.commentaries.count() - held
