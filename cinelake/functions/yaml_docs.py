"""Per-file YAML helpers run inside Spark tasks.

These are the only Python steps of the loaders: Spark ships batches of file
contents to them through Arrow (`mapInArrow`), each file is parsed with
PyYAML's safe loader (YAML 1.1 scalars, a repeated key keeps its last
value), and typed rows come back.  Everything after parsing runs as Spark
expressions, joins and aggregates.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import yaml

try:
    _Loader = yaml.CSafeLoader
except AttributeError:
    _Loader = yaml.SafeLoader

# Metadata keys every movie document must carry.
METADATA_KEYS = ("movie_name", "release_date", "director", "producer", "music_director", "lyricist", "cast")
#: Parsed files are handed back to Spark after this much content or this many rows.
BATCH_BYTES = 1 << 20
BATCH_ROWS = 5_000

_ENTRY = pa.struct([("key", pa.string()), ("text", pa.string())])
_BLOCK = pa.struct(
    [
        ("language", pa.string()),
        ("entries", pa.list_(_ENTRY)),
        ("songs_at", pa.int32()),
        ("nested", pa.list_(_ENTRY)),
    ]
)
DOCUMENT_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("reason", pa.string()),
        ("message", pa.string()),
        ("movie_name", pa.string()),
        ("release_date_raw", pa.string()),
        ("director", pa.string()),
        ("producer", pa.string()),
        ("music_director", pa.string()),
        ("lyricist", pa.string()),
        ("commentary_type", pa.string()),
        ("cast", pa.list_(pa.string())),
        ("songs_order", pa.list_(pa.string())),
        ("blocks", pa.list_(_BLOCK)),
    ]
)
DOCUMENT_DDL = (
    "path string, reason string, message string, movie_name string, release_date_raw string, director string, "
    "producer string, music_director string, lyricist string, commentary_type string, cast array<string>, "
    "songs_order array<string>, blocks array<struct<language:string, entries:array<struct<key:string,text:string>>, "
    "songs_at:int, nested:array<struct<key:string,text:string>>>>"
)


class Rejected(Exception):
    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


def _is_scalar(v) -> bool:
    return not isinstance(v, (dict, list))


def key_text(k) -> str:
    """Mapping keys as text; a null key is spelled 'None' as Python prints it."""
    return "None" if k is None else as_text(k)


def as_text(v) -> str | None:
    """Python's text form of a YAML scalar; NULL stays NULL."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return str(v)


def load_single(content: bytes):
    """Decode and parse one file holding one YAML document."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError as e:
        raise Rejected("decode", f"not UTF-8: {e}") from None
    try:
        return yaml.load(text, Loader=_Loader)
    except yaml.YAMLError as e:
        raise Rejected("syntax", " ".join(str(e).split())) from None
    except ValueError as e:  # a scalar spelled like a date that no calendar has
        raise Rejected("date", str(e)) from None


def _text_field(mapping: dict, key: str, where: str, required: bool = False) -> str | None:
    if key not in mapping:
        raise Rejected("shape", f"{where} lacks '{key}'")
    v = mapping[key]
    if not _is_scalar(v):
        raise Rejected("shape", f"{where}.{key} is not a scalar")
    if v is None and required:
        raise Rejected("shape", f"{where}.{key} is null")
    return as_text(v)


def _name_list(v, where: str) -> list[str]:
    if not isinstance(v, list):
        raise Rejected("shape", f"{where} is not a list")
    out = []
    for item in v:
        if item is None or not _is_scalar(item):
            raise Rejected("shape", f"{where} holds a null or nested entry")
        out.append(as_text(item))
    return out


def movie_document(content: bytes) -> dict:
    """Typed fields of one movie document; raises `Rejected` with a reason class."""
    data = load_single(content)
    if not isinstance(data, dict):
        raise Rejected("shape", "document is not a mapping")
    meta = data.get("metadata")
    if not isinstance(meta, dict):
        raise Rejected("shape", "metadata is missing or not a mapping")
    row = {k: _text_field(meta, k, "metadata") for k in METADATA_KEYS if k != "cast"}
    if not row["movie_name"]:
        raise Rejected("shape", "movie_name is empty")
    if "cast" not in meta:
        raise Rejected("shape", "metadata lacks 'cast'")
    row["cast"] = _name_list(meta["cast"], "metadata.cast")
    row["release_date_raw"] = row.pop("release_date")
    row["commentary_type"] = _text_field(data, "commentary_type", "document", required=True)
    if "songs_order" not in data:
        raise Rejected("shape", "document lacks 'songs_order'")
    songs_order = _name_list(data["songs_order"], "songs_order")
    row["songs_order"] = songs_order
    listed = set(songs_order)
    commentaries = data.get("commentaries")
    if not isinstance(commentaries, dict):
        raise Rejected("shape", "commentaries is missing or not a mapping")
    blocks = []
    for language, block in commentaries.items():
        if not isinstance(block, dict) or not block:
            raise Rejected("shape", f"language block {language!r} is empty or not a mapping")
        entries, nested, songs_at = [], [], None
        for pos, (key, value) in enumerate(block.items()):
            key = key_text(key)
            if pos == 0 and (value is None or not _is_scalar(value)):
                raise Rejected("shape", f"first value of block {language!r} is not text")
            if key in listed and key != "songs" and (value is None or not _is_scalar(value)):
                raise Rejected("shape", f"song text {key!r} of block {language!r} is null or not text")
            entries.append({"key": key, "text": as_text(value) if _is_scalar(value) else None})
            if key == "songs" and isinstance(value, dict) and pos > 0:
                songs_at = pos
                for nkey, nvalue in value.items():
                    nested.append({"key": key_text(nkey), "text": as_text(nvalue) if _is_scalar(nvalue) else None})
        blocks.append({"language": key_text(language), "entries": entries, "songs_at": songs_at, "nested": nested})
    row["blocks"] = blocks
    return row


def _parsed_batches(batches: Iterator[pa.RecordBatch], parse: Callable[[str, bytes], list[dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of every file in batches of about `BATCH_BYTES` of content, so a task never holds many parsed files at once."""
    rows, size = [], 0
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            content = content.as_py()
            rows.extend(parse(path.as_py(), content))
            size += len(content or b"")
            if size >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _movie_rows(path: str, content: bytes) -> list[dict]:
    try:
        row = movie_document(content)
        row["reason"], row["message"] = None, None
    except Rejected as e:
        row = {"reason": e.reason, "message": str(e)}
    except Exception as e:  # any other failure rejects only this file
        row = {"reason": "shape", "message": f"{type(e).__name__}: {e}"}
    row["path"] = path
    return [row]


def parse_movie_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`mapInArrow` body: (path, content) batches in, typed document rows out."""
    return _parsed_batches(batches, _movie_rows, DOCUMENT_ARROW)


# --- generic records ---------------------------------------------------------

RECORD_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("record_idx", pa.int64()),
        ("key_position", pa.int32()),
        ("key", pa.string()),
        ("kind", pa.string()),
        ("text", pa.string()),
        ("json", pa.string()),
        ("truthy", pa.bool_()),
        ("error", pa.string()),
        ("record_keys", pa.int32()),
    ]
)
RECORD_DDL = (
    "path string, record_idx long, key_position int, key string, kind string, text string, json string, "
    "truthy boolean, error string, record_keys int"
)


def value_kind(v) -> str:
    """Kind tag of a parsed YAML value: bool, int, float, null, json or text."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "float"
    if isinstance(v, (dict, list)):
        return "json"
    return "text"


def _jsonable(v):
    if isinstance(v, dict):
        return {key_text(k): _jsonable(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_jsonable(x) for x in v]
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, float) and not math.isfinite(v):
        return None  # JSON has no such number
    if isinstance(v, (str, int, float, bool)) or v is None:
        return v
    return str(v)


def scalar_text(v) -> str | None:
    """Python's `str()` of a value, the form TEXT columns store."""
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return str(v)
    return str(v)


def record_cells(path: str, content: bytes) -> list[dict]:
    """One cell per key of each record of a record file, or one error row."""
    try:
        data = load_single(content)
    except Rejected as e:
        return [_error_cell(path, f"{e.reason}: {e}")]
    if data is None:
        return []
    if isinstance(data, dict):
        records = [data]
    elif isinstance(data, list):
        records = data
    else:
        return [_error_cell(path, f"shape: top level is a {type(data).__name__}")]
    for idx, record in enumerate(records):
        if not isinstance(record, dict):
            return [_error_cell(path, f"shape: record {idx} is a {type(record).__name__}")]
    cells = []
    for idx, record in enumerate(records):
        if not record:
            # A record without keys still exists (it gets an id); it has no cells.
            cells.append({**_error_cell(path, ""), "record_idx": idx, "error": None, "record_keys": 0})
            continue
        for pos, (key, value) in enumerate(record.items()):
            kind = value_kind(value)
            cells.append(
                {
                    "path": path,
                    "record_idx": idx,
                    "key_position": pos,
                    "key": key_text(key),
                    "kind": kind,
                    "text": scalar_text(value),
                    "json": None if value is None else json.dumps(_jsonable(value), ensure_ascii=False),
                    "truthy": None if value is None else bool(value),
                    "error": None,
                    "record_keys": len(record),
                }
            )
    return cells


def _error_cell(path: str, message: str) -> dict:
    return {
        "path": path,
        "record_idx": None,
        "key_position": None,
        "key": None,
        "kind": None,
        "text": None,
        "json": None,
        "truthy": None,
        "error": message,
        "record_keys": None,
    }


def _record_rows(path: str, content: bytes) -> list[dict]:
    try:
        return record_cells(path, content)
    except Exception as e:  # whatever one file holds, the others still load
        return [_error_cell(path, f"shape: {type(e).__name__}: {e}")]


def parse_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`mapInArrow` body: (path, content) batches in, one row per record key out."""
    return _parsed_batches(batches, _record_rows, RECORD_ARROW)
