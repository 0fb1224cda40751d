"""Remove passages of several lines that repeat across documents.

A text is cut into lines, and lines into sentences, which are treated as lines
from then on.  A rolling hash over the hashes of the lines decides where a text
is cut into chunks, so a shared passage is cut alike wherever it stands.  A
match of chunks is extended line by line: each line also makes a chunk with the
line after it, which finds the rest of a passage, and passages that hold no
whole chunk.  Where two lines have fewer than 30 characters, the chunks that
begin and end there take in as many more lines as they need.

Chunks meet by a 64-bit hash, and then their texts are compared, so no text is
removed for a chance match.  What an earlier document holds too is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpulse.session import saved

LEAST_CHARACTERS = 30
CHUNK_LINES = 8  # on average
_MARK = "\x1e"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _lines(text: Column) -> Column:
    """The text in pieces that end with a line break or a full stop; a pattern cuts the few texts that hold the mark, at more cost."""
    marked = F.replace(F.replace(text, F.lit("\n"), F.lit("\n" + _MARK)), F.lit(". "), F.lit(". " + _MARK))
    return F.when(F.contains(text, F.lit(_MARK)), F.split(text, r"(?<=\n)|(?<=\. )")).otherwise(F.split(marked, _MARK))


def _passage(lines: Column, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(lines, start + 1, end - start + 1), "")


def _digest(lines: Column, start: Column, end: Column) -> Column:
    return F.xxhash64(_passage(lines, start, end))


def _rolled_chunks(lines: Column) -> Column:
    """Chunks (start, end) of three lines or more; one begins where the rolling hash of a line and the one before it is a multiple of ``CHUNK_LINES``."""
    def begins(hashes: Column) -> Column:
        def rolling(i: Column) -> Column:
            return F.shiftleft(F.get(hashes, i - 1), 1).bitwiseXOR(F.shiftright(F.get(hashes, i), 3))

        inner = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: (i > 0) & (F.pmod(rolling(i), F.lit(CHUNK_LINES)) == 0))
        return F.concat(F.array(F.lit(0)), inner, F.array(F.size(hashes)))

    def spans(starts: Column) -> Column:
        found = F.transform(starts, lambda start, i: F.struct(start.alias("start"), (F.get(starts, i + 1) - 1).alias("end")))
        return F.filter(found, lambda c: (c.end - c.start >= 2) & (F.char_length(_passage(lines, c.start, c.end)) >= LEAST_CHARACTERS))

    full = F.filter(lines, lambda line: line != "")  # only the last line can be empty
    return _let(_let(F.transform(full, lambda line: F.xxhash64(line)), begins), spans)


def _lines_needed(lengths: Column) -> Column:
    """How many lines, from the first of ``lengths`` on, make a chunk; null if all of them don't."""
    def enough(x: Column) -> Column:
        return (x.lines >= 2) & (x.characters >= LEAST_CHARACTERS)

    def add(x: Column, length: Column) -> Column:
        more = F.struct((x.lines + 1).alias("lines"), (x.characters + length).alias("characters"))
        return F.when(enough(x) | (length == 0), x).otherwise(more)

    return F.aggregate(lengths, F.struct(F.lit(0).alias("lines"), F.lit(0).alias("characters")), add, lambda x: F.when(enough(x), x.lines))


def _chunks(text: Column) -> Column:
    """Chunks (start, end, digest) of a text; lines count from 0, the last one included."""
    most = F.lit(LEAST_CHARACTERS)  # only the last line can be empty

    def spans(lengths: Column) -> Column:
        def pair(i: Column) -> Column:
            return (F.get(lengths, i + 1) > 0) & (F.get(lengths, i) + F.get(lengths, i + 1) >= LEAST_CHARACTERS)

        def span(start: Column, end: Column) -> Column:
            return F.struct(start.alias("start"), end.alias("end"))

        places = F.sequence(F.lit(0), F.size(lengths) - 1)
        ahead = F.transform(places, lambda i: F.when(pair(i), span(i, i + 1)).otherwise(
            span(i, i + _lines_needed(F.slice(lengths, i + 1, most)) - 1)))
        back = F.transform(F.filter(places, lambda i: (i > 0) & ~pair(i - 1)), lambda i: span(
            i + 1 - _lines_needed(F.reverse(F.slice(lengths, F.greatest(i + 1 - most, F.lit(0)) + 1, F.least(i + 1, most)))), i))
        return F.filter(F.concat(ahead, back), lambda c: c.start.isNotNull() & c.end.isNotNull())

    def named(lines: Column) -> Column:
        found = F.concat(_rolled_chunks(lines), _let(F.transform(lines, lambda line: F.char_length(line)), spans))
        return F.transform(found, lambda c: F.struct(c.start.alias("start"), c.end.alias("end"), _digest(lines, c.start, c.end).alias("digest")))

    return _let(_lines(text), named)


def remove_repeated_chunks(documents: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` of all ``documents`` (doc_id, text), ``text`` cleaned and ``removed_lines``, the number of lines taken out.

    The first document with a passage is the one with the smallest doc_id;
    repeats within it stay, and so does all text without a doc_id.  How much of
    a document repeats doesn't matter: a copy loses all that it shares.  Null and
    empty texts stay as they are, and so do passages of one line or of fewer than
    30 characters.
    """
    others = [name for name in carry if name != "doc_id"]
    texts = documents.select(F.struct("doc_id").alias("key"), "text", *([F.struct(*others).alias("others")] if others else []))
    chunks = documents.where("doc_id is not null").select("doc_id", F.inline(_chunks(F.col("text"))))
    place = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("end").cast("long"))
    repeated = saved(chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min_by(place, "doc_id").alias("place"))
                     .where("first < last").select("digest", "first", "place"))
    copies = (chunks.join(_first_passages(texts, repeated), "digest").where("doc_id > first").groupBy(F.struct("doc_id").alias("key"))
              .agg(F.collect_list(F.struct("start", "end", "passage")).alias("copies")))
    cleaned = texts.join(copies, "key", "left").withColumn("cleaned", _cleaned(F.col("text"), F.col("copies")))
    return cleaned.select(*[F.col("key.doc_id") if name == "doc_id" else F.col("others")[name].alias(name) for name in carry],
                          F.coalesce("cleaned.text", "text").alias("text"), F.coalesce("cleaned.removed", F.lit(0)).alias("removed_lines"))


def _first_passages(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Each of the ``repeated`` chunks with its text in the first document that holds it."""
    wanted = repeated.groupBy(F.struct(F.col("first").alias("doc_id")).alias("key")).agg(F.collect_list(F.struct("digest", "first", "place")).alias("wanted"))

    def read(lines: Column) -> Column:
        def one(c: Column) -> Column:
            start, end = F.shiftright(c.place, 32).cast("int"), c.place.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
            return F.struct(c.digest.alias("digest"), c.first.alias("first"), F.when(end < F.size(lines), _passage(lines, start, end)).alias("passage"))
        return F.transform("wanted", one)

    # Rows can share a doc_id; the one that holds the chunk has its hash.
    return (texts.join(wanted, "key").select("key", F.inline(_let(_lines(F.col("text")), read))).where(F.xxhash64("passage") == F.col("digest"))
            .groupBy("key", "digest", "first").agg(F.min("passage").alias("passage")).drop("key"))


def _cleaned(text: Column, copies: Column) -> Column:
    """The text without the lines of ``copies``, put together from the runs of lines between them."""
    def clean(lines: Column, gone: Column) -> Column:
        bounds = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
        kept = _let(bounds, lambda b: F.transform(F.sequence(F.lit(1), F.size(b) - 1), lambda k: _passage(lines, F.get(b, k - 1) + 1, F.get(b, k) - 1)))
        return F.struct(F.array_join(kept, "").alias("text"), F.size(gone).alias("removed"))

    def gone(lines: Column) -> Column:
        own = F.filter(copies, lambda c: (c.end < F.size(lines)) & (_passage(lines, c.start, c.end) == c.passage))
        return F.array_sort(F.array_distinct(F.flatten(F.transform(own, lambda c: F.sequence(c.start, c.end)))))

    return F.when(copies.isNotNull(), _let(_lines(text), lambda lines: _let(gone(lines), lambda gone: clean(lines, gone))))
