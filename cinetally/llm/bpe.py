"""Byte-level BPE encoding and decoding of whole texts.

Most texts are short and are encoded where they lie. A text of more than ``chunk_chars``
characters is cut into overlapping chunks, which are dealt over the cluster, so one huge
document doesn't hold up a task:

* Each chunk is split into pre-tokens from its own start, which may lie inside a word.
* In the overlap, the pre-tokens of a chunk and of the next one start to agree soon after the
  next one's start. The chunk ends at the first common boundary where letters or digits end; no
  pre-token reaches across such a boundary, whatever stands around it.
* The chunk also tells how many tokens the next one makes before that boundary. They are
  dropped when a document's tokens are put together.

Chunks overlap until a run of letters or digits has ended, so the boundaries always meet. The next chunk
starts at most half a chunk before that, so long runs, as in scripts without spaces, are not read again
and again.

Defined results for odd rows: a null text counts as empty and gives an empty list of ids; rows
that repeat each give a row; columns beside the text pass through, but for one named like the added
one, which is replaced.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabularies expect a text to be split before pairs are merged.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 50_000
#: Pre-tokens always part here, wherever the splitting began.
WORD_END = regex.compile(r"\p{L}(?=[^\p{L}\s]|[ \n])|\p{N}(?=[^\p{N}\s]|[ \n])")
#: A pre-token is only certain if this many characters after it are known ("'" or "'ll").
LOOKAHEAD = 3
CHUNKS = "array<struct<body:string,next_start:int>>"


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def cut_chunks(text: str, chunk_chars: int) -> Iterator[tuple[str, int | None]]:
    """Chunks of a text, each with where the next one starts inside it (None: it is the last)."""
    start = 0
    while True:
        following = start + chunk_chars
        word_end = WORD_END.search(text, following + 1)
        if following >= len(text) or word_end is None:
            yield text[start:], None
            return
        following = max(following, word_end.end() - max(chunk_chars // 2, 1))
        yield text[start : word_end.end() + LOOKAHEAD], following - start
        start = following


def meeting_point(body: str, next_start: int, pattern: regex.Pattern) -> int:
    """Where the pre-tokens of a chunk and of the next one first agree, after letters or digits."""
    following = {m.end() for m in pattern.finditer(body, next_start)}
    for m in pattern.finditer(body):
        end = m.end()
        if end in following and WORD_END.match(body, end - 1):
            return end
    raise ValueError("a chunk ended before its pre-tokens met those of the next one")


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate([*parts, np.zeros(0, np.uint32)]).view(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


class Tokenizer:
    """A vocabulary of ranks, ready for use in Spark expressions.

    ``ranks_file`` is a ``.tiktoken`` file that Spark's driver can read; its content is sent
    to the executors once.
    """

    def __init__(self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_file, "rb") as handle:
            self._ranks = spark.sparkContext.broadcast(handle.read())
        self._pattern = pattern

    def _encode_short(self, text: Column) -> Column:
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoding = _encoding(ranks.value, pattern)
            return _lists([encoding.encode_to_numpy(t.as_py(), disallowed_special=()) for t in texts])

        return encode(text)

    def _encode_chunk(self, body: Column, next_start: Column) -> Column:
        """The tokens of a chunk up to where it ends, and how many the next one has before that."""
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf("struct<ids:array<int>,next_skip:int>")
        def encode(bodies: pa.Array, starts: pa.Array) -> pa.Array:
            encoding, split = _encoding(ranks.value, pattern), regex.compile(pattern)
            ids, skips = [], []
            for body, start in zip(bodies.to_pylist(), starts.to_pylist(), strict=True):
                end = len(body) if start is None else meeting_point(body, start, split)
                ids.append(encoding.encode_to_numpy(body[:end], disallowed_special=()))
                skips.append(0 if start is None else len(encoding.encode_ordinary(body[start:end])))
            return pa.StructArray.from_arrays(
                [_lists(ids), pa.array(skips, pa.int32())], ["ids", "next_skip"]
            )

        return encode(body, next_start)

    def encode(
        self,
        docs: DataFrame,
        text_col: str = "text",
        ids_col: str = "token_ids",
        chunk_chars: int = CHUNK_CHARS,
    ) -> DataFrame:
        """Add ``ids_col``, the token ids of the whole text, as ``array<int>``."""
        docs = docs.drop(ids_col)
        text = F.coalesce(F.col(text_col), F.lit(""))
        is_long = F.char_length(text) > chunk_chars
        short = docs.where(~is_long).withColumn(ids_col, self._encode_short(text))

        @F.arrow_udf(CHUNKS)
        def chunks(texts: pa.Array) -> pa.Array:
            rows = [
                [{"body": b, "next_start": n} for b, n in cut_chunks(t.as_py(), chunk_chars)]
                for t in texts
            ]
            kind = pa.struct([("body", pa.string()), ("next_start", pa.int32())])
            return pa.array(rows, pa.list_(kind))

        # The first chunk carries the document's columns, so they are sent once.
        row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
        dealt = (
            docs.where(is_long)
            .select(F.monotonically_increasing_id().alias("doc"), row.alias("row"), chunks(text).alias("chunks"))
            .select(
                F.explode(
                    F.transform(
                        "chunks",
                        lambda c, i: F.struct(
                            F.col("doc").alias("doc"),
                            i.alias("n"),
                            c["body"].alias("body"),
                            c["next_start"].alias("next_start"),
                            F.when(i == 0, F.col("row")).alias("row"),
                        ),
                    )
                ).alias("chunk")
            )
            .select("chunk.*")
            .repartition("doc", "n")
        )
        encoded = dealt.withColumn("encoded", self._encode_chunk(F.col("body"), F.col("next_start")))
        joined = (
            encoded.groupBy("doc")
            .agg(
                F.first("row", ignorenulls=True).alias("row"),
                F.sort_array(F.collect_list(F.struct("n", "encoded"))).alias("parts"),
            )
            .select(
                "row.*",
                F.flatten(
                    F.transform(
                        "parts",
                        lambda p, i: F.slice(
                            p["encoded"]["ids"],
                            F.when(i == 0, 1).otherwise(
                                F.get(F.col("parts"), i - 1)["encoded"]["next_skip"] + 1
                            ),
                            F.greatest(F.size(p["encoded"]["ids"]), F.lit(1)),
                        ),
                    )
                ).alias(ids_col),
            )
        )
        return short.unionByName(joined)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for, joined as they are (null: null)."""
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            encoding = _encoding(ranks.value, pattern)
            # One list at a time: Python's numbers take many times the space of Arrow's.
            return pa.array([encoding.decode_bytes(x.as_py()) if x.is_valid else None for x in lists], pa.binary())

        return decode(ids)
