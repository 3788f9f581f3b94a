"""Framed socket text: ``---<name>+++<text>`` records written back to back.

Each connection's stream arrives as chunks whose edges fall anywhere, even
inside a delimiter.  The stream is cut at every '---' (left to right, without
overlaps); pieces holding '+++' become records: the name before the first '+++'
and the text after it, unchanged.

Nothing here concatenates a connection into one string.  One pass over the text
leaves a few numbers per chunk; prefix scans over those say how many dashes each
chunk inherits from an unfinished delimiter and which piece it begins in.  The
chunk is then split on its own, and a piece is put together from its parts.
Piece sizes, not connection sizes, bound every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scan import prefix_scan

DELIM = "---"
SEP_REGEX = "\\+\\+\\+"


def _chunk_edges(chunks: DataFrame) -> DataFrame:
    """Per non-empty chunk: ``owed`` (0-2), the dashes before it that may still begin a
    delimiter; ``left`` (0-2), the same at its end; ``cuts``, the delimiters that end in
    it; ``piece``, the number of the piece it begins in."""
    length, rest = F.length("body"), F.ltrim("body", F.lit("-"))
    c = chunks.where(length > 0).select(
        "conn_id", "chunk_id", length.alias("len"), (length - F.length(rest)).alias("lead"),
        (length - F.length(F.rtrim("body", F.lit("-")))).alias("trail"),
        (F.size(F.split(rest, DELIM)) - 1).alias("inner_cuts")).checkpoint()  # every scan reads its input twice
    c = prefix_scan(c, "conn_id", "chunk_id", "len", "start")
    solid = F.col("trail") < F.col("len")
    c = c.withColumn("run_start", F.when(solid, F.col("start") + F.col("len") - F.col("trail")))
    c = prefix_scan(c, "conn_id", "chunk_id", "run_start", "open_run", how="max")
    owed = ((F.col("start") - F.coalesce("open_run", F.lit(0))) % 3).cast("int")
    c = c.withColumn("owed", owed).withColumn(
        "cuts", F.floor((F.col("owed") + F.col("lead")) / 3) + F.col("inner_cuts"))
    c = prefix_scan(c, "conn_id", "chunk_id", "cuts", "piece")
    left = F.when(solid, F.col("trail") % 3).otherwise((F.col("owed") + F.col("len")) % 3)
    return c.select("conn_id", "chunk_id", "owed", left.cast("int").alias("left"), "cuts", "piece")


def split_pieces(chunks: DataFrame) -> DataFrame:
    """Every piece of every connection's stream, cut at '---'.

    Returns (conn_id, piece, text, received_at, last): piece is the 0-based piece
    number (piece 0 precedes the first delimiter), received_at that of the chunk
    holding the piece's first character (of an empty piece: null, or that of a chunk
    where the next delimiter begins), last marks each connection's final piece
    (unfinished while the stream is open)."""
    edges = _chunk_edges(chunks).checkpoint()
    # Dashes that may begin a delimiter are passed on to the next chunk.
    own = F.expr("concat(repeat('-', owed), body)")
    parts = (chunks.join(edges, ["conn_id", "chunk_id"])
             .select("conn_id", "chunk_id", "received_at", "piece", "cuts", "left",
                     F.posexplode(F.split(F.substring(own, F.lit(1), F.length(own) - F.col("left")), DELIM))
                     .alias("i", "part"))
             .select("conn_id", (F.col("piece") + F.col("i")).alias("piece"), "chunk_id", "part",
                     F.when((F.col("part") != "") | ((F.col("i") == F.col("cuts")) & (F.col("left") > 0)),
                            F.struct("chunk_id", "received_at")).alias("first"),
                     F.lit(False).alias("last")))
    # What the last chunk passes on ends the stream's last piece.
    ends = (edges.groupBy("conn_id")
            .agg(F.max(F.struct("chunk_id", "left", (F.col("piece") + F.col("cuts")).alias("piece"))).alias("e"))
            .select("conn_id", "e.piece", (F.col("e.chunk_id") + 1).alias("chunk_id"),
                    F.expr("repeat('-', e.left)").alias("part"),
                    F.lit(None).cast(parts.schema["first"].dataType).alias("first"), F.lit(True).alias("last")))
    return (parts.unionByName(ends).groupBy("conn_id", "piece")
            .agg(F.array_sort(F.collect_list(F.struct("chunk_id", "part"))).alias("parts"),
                 F.min("first").alias("first"), F.max("last").alias("last"))
            .select("conn_id", "piece", F.array_join("parts.part", "").alias("text"),
                    F.col("first.received_at").alias("received_at"), "last"))


def records_from_pieces(pieces: DataFrame) -> DataFrame:
    """Kept pieces (holding '+++') as records numbered 1.. per connection in piece order."""
    kept = pieces.where(F.col("text").contains("+++")).withColumn("_one", F.lit(1)).checkpoint()
    kept = prefix_scan(kept, "conn_id", "piece", "_one", "record_no", inclusive=True)
    name_text = F.split(F.col("text"), SEP_REGEX, 2)
    return kept.select("conn_id", F.col("record_no").cast("bigint").alias("record_no"),
                       "received_at", name_text[0].alias("user_name"),
                       name_text[1].alias("text"), "piece")


def load_framed_posts(chunks: DataFrame) -> DataFrame:
    """(conn_id, record_no, received_at, user_name, text) for every record of every
    connection, the stream taken as complete."""
    return records_from_pieces(split_pieces(chunks)).drop("piece")


def dropped_pieces(pieces: DataFrame) -> DataFrame:
    """Per connection, how many pieces hold no '+++', the one before the first '---' included."""
    return pieces.groupBy("conn_id").agg(F.count_if(~F.col("text").contains("+++")).alias("dropped_pieces"))
