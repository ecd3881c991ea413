"""Straightforward sequential versions of the loaders and change operators.

They walk the input one document, record or request at a time with Python
dicts, exactly as the rules read, and serve as the expected results for the
distributed implementations.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import yaml

from cinelake.functions.yaml_docs import Rejected, movie_document

_MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse_date(raw):
    if raw is None:
        return None
    text = re.sub(r"\s+", " ", raw)
    m = re.fullmatch(r"(\d{1,2}) ([A-Za-z]+) (\d{4})", text)
    if not m or m.group(2).lower() not in _MONTHS:
        return None
    try:
        return dt.date(int(m.group(3)), _MONTHS.index(m.group(2).lower()) + 1, int(m.group(1)))
    except ValueError:
        return None


def depth_files(files: list[dict], base: str, depth: int) -> list[dict]:
    out = []
    for f in files:
        if not f["path"].startswith(base + "/") or f["length"] == 0:
            continue
        parts = f["path"][len(base) + 1 :].split("/")
        name = parts[-1]
        if not name.endswith(".yaml") or name.startswith(("_", ".")):
            continue
        if depth in (0, 1, 2) and len(parts) - 1 in (depth, depth + 1):
            out.append(f)
    return sorted(out, key=lambda f: f["path"].split("/"))


def good_document(content: bytes):
    try:
        doc = movie_document(content)
    except Rejected:
        return None
    doc["release_date"] = parse_date(doc["release_date_raw"])
    if doc["release_date"] is None:
        return None
    if len(doc["movie_name"]) > 255 or len(doc["commentary_type"]) > 50:
        return None
    if any(len(b["language"]) > 50 for b in doc["blocks"]):
        return None
    return doc


def load_tree(folder: str, base: str = "file:/data/films", depth: int = 2, docs=None):
    """The five tables after a sequential load of the tree into the stored catalog."""
    movies = {m["movie_id"]: dict(m) for m in table(folder, "movies")}
    cast = {c["cast_id"]: c["cast_name"] for c in table(folder, "cast_members")}
    links = {(r["movie_id"], r["cast_id"]) for r in table(folder, "movie_cast")}
    songs = {s["song_id"]: dict(s) for s in table(folder, "songs")}
    comments = {c["commentary_id"]: dict(c) for c in table(folder, "commentaries")}
    name_id: dict[str, int] = {}
    for mid in sorted(movies):
        name_id.setdefault(movies[mid]["movie_name"], mid)
    cast_id: dict[str, int] = {}
    for cid in sorted(cast):
        cast_id.setdefault(cast[cid], cid)
    pair_ids: dict[tuple, list[int]] = {}
    for sid in sorted(songs):
        s = songs[sid]
        if s["movie_id"] is not None:
            pair_ids.setdefault((s["movie_id"], s["song_name"]), []).append(sid)
    next_movie = max(movies, default=0) + 1
    next_cast = max(cast, default=0) + 1
    next_song = max(songs, default=0) + 1
    next_comment = max(comments, default=0) + 1
    if docs is None:
        docs = [good_document(f["content"]) for f in depth_files(table(folder, "movie_files"), base, depth)]
    for doc in docs:
        if doc is None:
            continue
        name = doc["movie_name"]
        if name not in name_id:
            name_id[name] = next_movie
            movies[next_movie] = {
                "movie_id": next_movie, "movie_name": name, "release_date": doc["release_date"],
                "director": doc["director"], "producer": doc["producer"],
                "music_director": doc["music_director"], "lyricist": doc["lyricist"],
            }
            next_movie += 1
        mid = name_id[name]
        for c in doc["cast"]:
            if c not in cast_id:
                cast_id[c] = next_cast
                cast[next_cast] = c
                next_cast += 1
            links.add((mid, cast_id[c]))
        for k, s in enumerate(doc["songs_order"], 1):
            key = (mid, s)
            if key not in pair_ids:
                pair_ids[key] = [next_song]
                songs[next_song] = {"song_id": next_song, "movie_id": mid, "song_name": s, "song_order": k}
                next_song += 1
            else:
                for sid in pair_ids[key]:
                    songs[sid]["song_order"] = k
        listed = set(doc["songs_order"])
        for block in doc["blocks"]:
            rows = [(None, block["entries"][0]["text"])]
            rows += [(e["key"], e["text"]) for e in block["entries"] if e["key"] != "songs" and e["key"] in listed]
            for song_name, text in rows:
                sid = None if song_name is None else min(pair_ids[(mid, song_name)])
                comments[next_comment] = {
                    "commentary_id": next_comment, "movie_id": mid, "song_id": sid,
                    "commentary_type": doc["commentary_type"], "language": block["language"], "commentary_text": text,
                }
                next_comment += 1
    return movies, cast, links, songs, comments


# --- records ------------------------------------------------------------------------


def _kind(v):
    if v is None:
        return "TEXT"
    if isinstance(v, bool):
        return "BOOLEAN"
    if isinstance(v, int):
        return "BIGINT"
    if isinstance(v, float):
        return "DOUBLE PRECISION"
    if isinstance(v, (dict, list)):
        return "JSONB"
    return "TEXT"


def _jsonable(v):
    if isinstance(v, dict):
        return {("None" if k is None else str(k)): _jsonable(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_jsonable(x) for x in v]
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _coerce(v, t):
    """(fits, value) of `v` in a column of type `t`."""
    if v is None:
        return True, None
    if t == "BOOLEAN":
        return True, bool(v)
    if t == "JSONB":
        return True, json.loads(json.dumps(_jsonable(v)))
    if t == "BIGINT":
        if isinstance(v, int) and not isinstance(v, bool):
            return True, v
        if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9](_?[0-9])*\s*", v):
            return True, int(v)
        return False, None
    if t == "DOUBLE PRECISION":
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return True, float(v)
        if isinstance(v, str):
            try:
                return True, float(v)
            except ValueError:
                return False, None
        return False, None
    return True, str(v)


def load_records(folder: str):
    """(schema [(name, type)], {id: {column: value}}) after loading every batch with repeatable ids."""
    files = sorted(table(folder, "record_files"), key=lambda f: (f["modified"], f["path"]))
    columns: dict[str, str] = {}
    rows: dict[str, dict] = {}
    for f in files:
        try:
            data = yaml.load(f["content"].decode("utf-8"), Loader=yaml.CSafeLoader)
        except Exception:
            continue
        if data is None:
            continue
        recs = [data] if isinstance(data, dict) else data if isinstance(data, list) else None
        if not recs or any(not isinstance(r, dict) for r in recs):
            continue
        recs = [{("None" if k is None else str(k)): v for k, v in r.items()} for r in recs]
        for i, r in enumerate(recs):
            if "id" not in r:
                r["id"] = f"{f['path']}#{i}"
        batch: dict[str, str] = {}
        for r in recs:
            for k, v in r.items():
                t = _kind(v)
                if k not in batch:
                    batch[k] = t
                elif batch[k] != t:
                    batch[k] = "JSONB" if "JSONB" in (t, batch[k]) else "TEXT"
        if not columns:
            columns["id"] = "TEXT"
        for k, t in batch.items():
            if k not in columns:
                columns[k] = t
        for r in recs:
            rid = r["id"]
            if rid is None:
                continue
            rid = str(rid)
            coerced = {}
            ok = True
            for k in batch:
                fits, val = _coerce(r.get(k), columns[k])
                if not fits:
                    ok = False
                    break
                coerced[k] = val
            if not ok:
                continue
            coerced["id"] = rid
            rows.setdefault(rid, {}).update(coerced)
    return list(columns.items()), rows


# --- change requests --------------------------------------------------------------


def patch_movie_outcomes(folder: str) -> dict[int, str]:
    movies = {m["movie_id"]: m["movie_name"] for m in table(folder, "movies")}
    out = {}
    reqs = sorted((r for r in table(folder, "change_requests") if r["entity"] == "movie" and r["op"] == "patch"), key=lambda r: r["seq"])
    for r in reqs:
        fields = [r[c] for c in ("movie_name", "director", "producer", "music_director", "lyricist")]
        cast = r["cast"]
        if r["movie_id"] not in movies:
            out[r["seq"]] = "not_found"
        elif (cast is not None and len(cast) != len(set(cast))) or any(v is not None and len(v) > 255 for v in fields) or (
            cast is not None and any(len(c) > 255 for c in cast)
        ):
            out[r["seq"]] = "invalid"
        elif r["movie_name"] is not None and any(n == r["movie_name"] and m != r["movie_id"] for m, n in movies.items()):
            out[r["seq"]] = "duplicate"
        else:
            out[r["seq"]] = "applied"
            if r["movie_name"] is not None:
                movies[r["movie_id"]] = r["movie_name"]
    return out


def delete_movie_counts(folder: str) -> dict[int, tuple]:
    movies = {m["movie_id"] for m in table(folder, "movies")}
    links = table(folder, "movie_cast")
    songs = {s["song_id"]: s["movie_id"] for s in table(folder, "songs")}
    comments = {c["commentary_id"]: (c["movie_id"], c["song_id"]) for c in table(folder, "commentaries")}
    out = {}
    reqs = sorted((r for r in table(folder, "change_requests") if r["entity"] == "movie" and r["op"] == "delete"), key=lambda r: r["seq"])
    for r in reqs:
        m = r["movie_id"]
        if m not in movies:
            out[r["seq"]] = ("not_found", 0, 0, 0)
            continue
        movies.discard(m)
        gone_links = [x for x in links if x["movie_id"] == m]
        links = [x for x in links if x["movie_id"] != m]
        gone_songs = {s for s, mm in songs.items() if mm == m}
        for s in gone_songs:
            del songs[s]
        gone_c = [c for c, (cm, cs) in comments.items() if cm == m or cs in gone_songs]
        for c in gone_c:
            del comments[c]
        out[r["seq"]] = ("applied", len(gone_links), len(gone_songs), len(gone_c))
    return out


def apply_log(folder: str, log: str = "change_requests", watch=None):
    """(outcomes, movies, cast, links, songs, comments) after applying the whole log one request at a time.

    `watch(seq, movies, songs, comments)` is called before the first request (with None) and after each.
    """
    movies = {m["movie_id"]: {k: v for k, v in m.items() if k != "created_at"} for m in table(folder, "movies")}
    cast = {c["cast_id"]: c["cast_name"] for c in table(folder, "cast_members")}
    links = [(r["movie_id"], r["cast_id"]) for r in table(folder, "movie_cast")]
    songs = {s["song_id"]: dict(s) for s in table(folder, "songs")}
    comments = {c["commentary_id"]: {k: v for k, v in c.items() if k != "created_at"} for c in table(folder, "commentaries")}
    nxt = {
        "movie": max(movies, default=0) + 1,
        "cast": max(cast, default=0) + 1,
        "song": max(songs, default=0) + 1,
        "commentary": max(comments, default=0) + 1,
    }
    meta = ("movie_name", "director", "producer", "music_director", "lyricist")

    def actor(name):
        found = [i for i, n in cast.items() if n == name]
        if found:
            return min(found)
        cast[nxt["cast"]] = name
        nxt["cast"] += 1
        return nxt["cast"] - 1

    def too_long(values, limit):
        return any(v is not None and len(v) > limit for v in values)

    out, made = {}, {}
    watch = watch or (lambda *state: None)
    watch(None, movies, songs, comments)
    for r in sorted(table(folder, log), key=lambda r: r["seq"]):
        e, op, seq = r["entity"], r["op"], r["seq"]
        for kind in ("movie", "song", "commentary"):
            if r[f"{kind}_id"] is None and r.get(f"{kind}_from") is not None:
                r[f"{kind}_id"] = made.get((kind, r[f"{kind}_from"]), -1)
        if r["cast_id"] is None and r.get("cast_name") is not None:
            r["cast_id"] = min([i for i, n in cast.items() if n == r["cast_name"]], default=-1)
        names = r["cast"]
        if (e, op) == ("movie", "insert"):
            if not r["movie_name"] or too_long([r[c] for c in meta], 255) or too_long(names or [], 255):
                out[seq] = "invalid"
            elif any(m["movie_name"] == r["movie_name"] for m in movies.values()):
                out[seq] = "duplicate"
            else:
                mid = nxt["movie"]
                nxt["movie"] += 1
                movies[mid] = {"movie_id": mid, **{c: r[c] for c in ("movie_name", "release_date", *meta[1:])}}
                for n in dict.fromkeys(names or []):
                    links.append((mid, actor(n)))
                out[seq] = "applied"
        elif (e, op) == ("movie", "patch"):
            mid = r["movie_id"]
            if mid not in movies:
                out[seq] = "not_found"
            elif (names is not None and len(names) != len(set(names))) or too_long([r[c] for c in meta], 255) or too_long(names or [], 255):
                out[seq] = "invalid"
            elif r["movie_name"] is not None and any(m["movie_name"] == r["movie_name"] and i != mid for i, m in movies.items()):
                out[seq] = "duplicate"
            else:
                for c in ("movie_name", "release_date", *meta[1:]):
                    if r[c] is not None:
                        movies[mid][c] = r[c]
                if names is not None:
                    links = [x for x in links if x[0] != mid]
                    for n in names:
                        links.append((mid, actor(n)))
                out[seq] = "applied"
        elif (e, op) == ("movie", "delete"):
            mid = r["movie_id"]
            if mid not in movies:
                out[seq] = "not_found"
            else:
                del movies[mid]
                links = [x for x in links if x[0] != mid]
                gone = {i for i, s in songs.items() if s["movie_id"] == mid}
                for i in gone:
                    del songs[i]
                for i in [i for i, c in comments.items() if c["movie_id"] == mid or c["song_id"] in gone]:
                    del comments[i]
                out[seq] = "applied"
        elif (e, op) == ("song", "insert"):
            mid = r["movie_id"]
            if mid not in movies:
                out[seq] = "not_found"
            elif r["song_name"] is None or len(r["song_name"]) > 255 or r["song_order"] is None:
                out[seq] = "invalid"
            elif any(s["movie_id"] == mid and s["song_name"] == r["song_name"] for s in songs.values()):
                out[seq] = "duplicate"
            else:
                sid = nxt["song"]
                nxt["song"] += 1
                songs[sid] = {"song_id": sid, "movie_id": mid, "song_name": r["song_name"], "song_order": r["song_order"]}
                out[seq] = "applied"
        elif (e, op) == ("song", "patch"):
            sid = r["song_id"]
            if sid not in songs:
                out[seq] = "not_found"
            elif too_long([r["song_name"]], 255):
                out[seq] = "invalid"
            elif r["song_name"] is not None and songs[sid]["movie_id"] is not None and any(
                i != sid and s["movie_id"] == songs[sid]["movie_id"] and s["song_name"] == r["song_name"] for i, s in songs.items()
            ):
                out[seq] = "duplicate"
            else:
                for c in ("song_name", "song_order"):
                    if r[c] is not None:
                        songs[sid][c] = r[c]
                out[seq] = "applied"
        elif (e, op) == ("song", "delete"):
            sid = r["song_id"]
            if sid not in songs:
                out[seq] = "not_found"
            else:
                del songs[sid]
                for i in [i for i, c in comments.items() if c["song_id"] == sid]:
                    del comments[i]
                out[seq] = "applied"
        elif (e, op) == ("commentary", "insert"):
            mid, sid = r["movie_id"], r["song_id"]
            if mid not in movies or (sid is not None and (sid not in songs or songs[sid]["movie_id"] != mid)):
                out[seq] = "not_found"
            elif None in (r["commentary_type"], r["language"], r["commentary_text"]) or too_long([r["commentary_type"], r["language"]], 50):
                out[seq] = "invalid"
            else:
                cid = nxt["commentary"]
                nxt["commentary"] += 1
                comments[cid] = {"commentary_id": cid, "movie_id": mid, "song_id": sid, **{c: r[c] for c in ("commentary_type", "language", "commentary_text")}}
                out[seq] = "applied"
        elif (e, op) == ("commentary", "patch"):
            cid = r["commentary_id"]
            if cid not in comments:
                out[seq] = "not_found"
            elif too_long([r["commentary_type"], r["language"]], 50):
                out[seq] = "invalid"
            else:
                for c in ("commentary_type", "language", "commentary_text"):
                    if r[c] is not None:
                        comments[cid][c] = r[c]
                out[seq] = "applied"
        elif (e, op) == ("commentary", "delete"):
            cid = r["commentary_id"]
            if cid not in comments:
                out[seq] = "not_found"
            else:
                del comments[cid]
                out[seq] = "applied"
        elif (e, op) == ("cast_member", "delete"):
            aid = r["cast_id"]
            if aid not in cast:
                out[seq] = "not_found"
            else:
                del cast[aid]
                links = [x for x in links if x[1] != aid]
                out[seq] = "applied"
        else:
            out[seq] = "invalid"
        if op == "insert" and out[seq] == "applied":
            made[e, seq] = nxt[e] - 1
        watch(seq, movies, songs, comments)
    return out, movies, cast, links, songs, comments


def repair(folder: str):
    """({table: rows}, {(table, key text): (new key, rule)}) after repairing the catalog row by row."""
    limits = {"movies": 255, "cast_members": 255, "songs": 255, "commentaries": 50}
    checked = {
        "movies": ["movie_name", "director", "producer", "music_director", "lyricist"],
        "cast_members": ["cast_name"], "songs": ["song_name"], "commentaries": ["commentary_type", "language"],
    }
    keys = {"movies": "movie_id", "cast_members": "cast_id", "songs": "song_id", "commentaries": "commentary_id"}
    parents = {"songs": {"movie_id": "movies"}, "commentaries": {"movie_id": "movies", "song_id": "songs"}}
    same = {"movies": ["movie_name"], "cast_members": ["cast_name"], "songs": ["movie_id", "song_name"]}
    tables, now = {}, {}
    for name, key in keys.items():
        kept, firsts = [], {}
        for row in sorted(table(folder, name), key=lambda r: r[key]):
            own = (name, str(row[key]))
            if any(row[c] is not None and len(row[c]) > limits[name] for c in checked[name]):
                now[own] = (None, "length")
                continue
            lost = False
            for column, parent in parents.get(name, {}).items():
                if row[column] is not None:
                    new = now.get((parent, str(row[column])), (None, None))[0]
                    lost |= new is None
                    row[column] = None if new is None else int(new)
            if lost:
                now[own] = (None, "foreign_key")
                continue
            value = tuple(row[c] for c in same.get(name, [key]))
            first = row[key] if None in value else firsts.setdefault(value, row[key])
            now[own] = (str(first), None)
            if first == row[key]:
                kept.append(row)
        tables[name] = kept
    links = set()
    for row in table(folder, "movie_cast"):
        movie, actor = (now.get((t, str(row[c])), (None, None))[0] for t, c in (("movies", "movie_id"), ("cast_members", "cast_id")))
        gone = movie is None or actor is None
        now["movie_cast", f"{row['movie_id']}|{row['cast_id']}"] = (None, "foreign_key") if gone else (f"{movie}|{actor}", None)
        if not gone:
            links.add((int(movie), int(actor)))
    tables["movie_cast"] = [{"movie_id": m, "cast_id": c} for m, c in links]
    return tables, now
