"""Write movie documents as YAML inside Spark tasks, so that reading them gives back every character."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import yaml

from cinelake.functions.yaml_docs import _Loader

_Base = getattr(yaml, "CSafeDumper", yaml.SafeDumper)


class _Readable(_Base):
    """Texts of several lines as blocks, other strings quoted only where needed."""


class _Quoted(_Base):
    """Every string in double quotes, which can hold any character."""


_Readable.add_representer(str, lambda d, v: d.represent_scalar("tag:yaml.org,2002:str", v, style="|" if "\n" in v else None))
_Quoted.add_representer(str, lambda d, v: d.represent_scalar("tag:yaml.org,2002:str", v, style='"'))


def yaml_bytes(document: dict) -> bytes:
    """The document in the readable form if that reads back the same, else with all strings quoted."""
    for dumper in (_Readable, _Quoted):
        content = yaml.dump(document, Dumper=dumper, allow_unicode=True, sort_keys=False, width=1 << 20).encode()
        try:
            if yaml.load(content.decode(), Loader=_Loader) == document:
                return content
        except (yaml.YAMLError, ValueError):
            pass
    raise ValueError(f"no YAML form reads back as {document['metadata']!r}")


def document(row: dict) -> dict:
    """A movie document from `metadata`, `commentary_type`, `songs_order` and `blocks` (language, text, songs)."""
    first = "movie"
    while first in row["songs_order"]:
        first += " text"
    commentaries = {}
    for block in row["blocks"]:
        songs = {s["song_name"]: s["text"] for s in block["songs"]}
        commentaries[block["language"]] = {first: block["text"]} | ({"songs": songs} if songs else {})
    return {"metadata": row["metadata"], "commentary_type": row["commentary_type"], "songs_order": row["songs_order"], "commentaries": commentaries}


def write_document_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `content` to rows as `document` takes them; one document is in memory at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            (row,) = batch.slice(k, 1).to_pylist()
            columns = [pa.array([row[c]], batch.schema.field(c).type) for c in ("path", "movie_id", "commentary_type", "languages", "texts")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([yaml_bytes(document(row))], pa.binary())], ["path", "movie_id", "commentary_type", "languages", "texts", "content"]
            )
