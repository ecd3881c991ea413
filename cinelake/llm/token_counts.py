"""Token counts that follow edits without encoding a text again.

Every document keeps a segment tree over its pre-tokens: leaves of a few dozen
pre-tokens with their start and their number of tokens, and above them the
sums.  An edit is a replaced span.  Encoding restarts at the leaf before the
span, because a pre-token looks at most two characters past its own end, and
stops as soon as a new pre-token begins where an old leaf began behind the
span; from there on, the text splits as it did before.  The new count goes
into the leaves in between and into the sums above them.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.pretokens import PreTokens, shared_table, splitter

LEAF = 64
#: How far past its end a pre-token's pattern looks.
LOOK_AHEAD = 2
EDIT = "struct<start:int,deleted:int,inserted:string>"


@dataclass
class SegmentTree:
    """Leaf starts in code points, and token sums: node i has the children 2i and 2i + 1, leaves come last."""

    starts: list[int]
    sums: list[int]

    @classmethod
    def of(cls, text: str, table: PreTokens) -> SegmentTree:
        starts, counts, at = [0], [0], 0
        for k, piece in enumerate(table.split(text)):
            if k and k % LEAF == 0:
                starts.append(at)
                counts.append(0)
            counts[-1] += len(table[piece]) // 4
            at += len(piece)
        size = 1 << (len(starts) - 1).bit_length()
        sums = [0] * size + counts + [0] * (size - len(counts))
        for node in range(size - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls(starts, sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def _put(self, leaf: int, count: int) -> None:
        node = len(self.sums) // 2 + leaf
        change = count - self.sums[node]
        while node and change:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, start: int, deleted: int, inserted: str, table: PreTokens) -> tuple[str, int]:
        """The edited text, and how many of its characters were encoded again.

        A span that reaches past the text ends with it.  Texts with a special
        token's string are encoded as a whole.
        """
        start = min(max(start, 0), len(text))
        end = min(start + max(deleted, 0), len(text))
        new = text[:start] + inserted + text[end:]
        if table.has_special(text) or table.has_special(new):  # these may begin far before the edit
            whole = self.of(new, table)
            self.starts, self.sums = whole.starts, whole.sums
            return new, len(new)
        shift = len(inserted) - (end - start)
        leaf = bisect_right(self.starts, max(start - LOOK_AHEAD, 0)) - 1
        leaf = bisect_left(self.starts, self.starts[leaf])  # leaves emptied by earlier edits share a start
        begin = at = self.starts[leaf]
        count, after = 0, len(self.starts)
        for match in splitter(new).finditer(new, begin):
            at = match.start()
            if at - shift >= end:
                old = bisect_left(self.starts, at - shift)
                if old < len(self.starts) and old > leaf and self.starts[old] == at - shift:
                    after = old
                    break
            count += len(table[match.group()]) // 4
            at = match.end()
        self._put(leaf, count)
        for k in range(leaf + 1, after):
            self._put(k, 0)
            self.starts[k] = at
        for k in range(after, len(self.starts)):
            self.starts[k] += shift
        return new, at - begin


def _file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_trees(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add `leaf_starts` and `token_sums` to rows with a `text`; the sum at index 1 is the text's token count.

    NULL counts as empty and has no token.
    """
    path = _file(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_table(path)
        for batch in batches:
            trees = [SegmentTree.of(t.as_py() or "", table) for t in batch.column("text")]
            batch = batch.append_column("leaf_starts", pa.array([t.starts for t in trees], pa.list_(pa.int32())))
            yield batch.append_column("token_sums", pa.array([t.sums for t in trees], pa.list_(pa.int32())))

    documents = documents.drop("leaf_starts", "token_sums")
    numbers = T.ArrayType(T.IntegerType())
    added = [T.StructField("leaf_starts", numbers), T.StructField("token_sums", numbers)]
    return documents.mapInArrow(run, T.StructType([*documents.schema, *added]))


def apply_edits(trees: DataFrame, edits: str = "edits", tokenizer_dir: str | None = None) -> DataFrame:
    """Apply an array of edits (start, deleted, inserted), in its order, to rows made by `with_trees`.

    The text and its tree are replaced and `reencoded` tells how many
    characters were encoded again.  A NULL array changes nothing.
    """
    path = _file(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_table(path)
        for batch in batches:
            texts, starts, sums, encoded = [], [], [], []
            for text, own, total, changes in zip(*(batch.column(c) for c in ("text", "leaf_starts", "token_sums", edits))):
                text, tree, again = text.as_py() or "", SegmentTree(own.as_py(), total.as_py()), 0
                for e in changes.as_py() or []:
                    text, n = tree.edit(text, e["start"], e["deleted"], e["inserted"] or "", table)
                    again += n
                texts.append(text)
                starts.append(tree.starts)
                sums.append(tree.sums)
                encoded.append(again)
            made = {"text": pa.array(texts, pa.string()), "leaf_starts": pa.array(starts, pa.list_(pa.int32())), "token_sums": pa.array(sums, pa.list_(pa.int32()))}
            columns = [made.get(name, batch.column(name)) for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(encoded, pa.int64())], [*batch.schema.names, "reencoded"])

    trees = trees.drop("reencoded")
    return trees.mapInArrow(run, T.StructType([*trees.schema, T.StructField("reencoded", T.LongType())]))


def edited_counts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document with `edits`: tokens before and after them, and the characters encoded again."""
    trees = with_trees(documents.select("doc_id", "text", F.col("edits").cast(f"array<{EDIT}>")), tokenizer_dir)
    trees = trees.withColumn("n_tokens", F.col("token_sums")[1].cast("long"))
    return apply_edits(trees, tokenizer_dir=tokenizer_dir).select(
        "doc_id", "n_tokens", F.col("token_sums")[1].cast("long").alias("n_tokens_edited"), F.length("text").cast("long").alias("n_chars_edited"), "reencoded"
    )
