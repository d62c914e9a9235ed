"""Passages of many words that recur across documents, found by chunks of whole lines.

A chunk begins at every line and reaches, down or up, just as far as it takes to
have enough words. Only its own lines decide where it ends, so the same passage is
cut into the same chunks wherever it stands, and every line of a passage is in one
of them. Chunks whose hash recurs are compared in full, and all but the first place
lose their lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlens.llm.tables import KEY, row_key, store

#: A word is a run of characters other than white space, or one character of a script written without spaces.
WORD = "[぀-ヿ㐀-鿿]|[^\\s぀-ヿ㐀-鿿]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once; inside a lambda it would be worked out for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _words(line: Column) -> Column:
    """The number of words; only tabs, and lines where many characters take several bytes, need the slow pattern."""
    by_pattern = F.contains(line, F.lit("\t")) | (2 * F.octet_length(line) > 3 * F.length(line))
    return F.when(by_pattern, F.regexp_count(line, F.lit(WORD))).otherwise(F.size(F.array_remove(F.split(line, " "), "")))


def _hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def _reach(words: Column, least_words: int) -> Column:
    """How many lines from each one on it takes to have ``least_words``; null where the text ends before."""
    one = 1 << 32  # sums stand above the count of lines

    def reach(n: Column, i: Column) -> Column:
        total = F.aggregate(F.slice(words, i + 1, least_words), F.lit(0).cast("long"), lambda total, n: F.when(
            total >= least_words * one, total).otherwise(total + n * one + 1))
        return F.when(n >= least_words, F.lit(1).cast("long")).otherwise(
            _let(total, lambda total: F.when(total >= least_words * one, total % one)))

    return F.transform(words, reach)


def _chunks(text: Column, least_words: int) -> Column:
    """The text's chunks as (first line, number of lines, hash)."""
    base = least_words + 1  # no chunk has more lines than words, so one number holds its first line and its length

    def places(words: Column) -> Column:
        down = F.transform(_reach(words, least_words), lambda n, i: i * base + n)
        up = F.transform(_reach(F.reverse(words), least_words), lambda n, i: (F.size(words) - i - n) * base + n)
        return F.filter(F.array_union(down, up), lambda c: c.isNotNull())

    def chunk(hashes: Column, first: Column, n: Column) -> Column:
        return F.struct(first.alias("first"), n.alias("lines"), F.when(n == 1, F.get(hashes, first)).otherwise(
            F.xxhash64(F.slice(hashes, first + 1, n))).alias("chunk"))

    # A blank line counts as a word, so that no chunk has more lines than words
    words = F.transform(_lines(text), lambda line: F.greatest(_words(line), F.lit(1)).cast("long"))
    return _let(_hashes(_lines(text)), lambda hashes: F.transform(_let(words, places), lambda c: chunk(
        hashes, F.floor(c / base).cast("int"), (c % base).cast("int"))))


def _numbers(chunks: Column) -> Column:
    """The numbers of all lines in some chunks."""
    return F.array_distinct(F.flatten(F.transform(
        chunks, lambda c: F.sequence(c["first"], c["first"] + c["lines"] - 1))))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least_words: int = 50) -> DataFrame:
    """Remove every run of whole lines with ``least_words`` or more that stands earlier in the corpus too.

    The first place, by id and then by line, keeps its lines; rows with a null id
    come first. Returns all rows and columns with the shorter texts and two more
    columns, ``lines_removed`` and ``chunks_removed``, the number of unbroken
    stretches that those lines form. A blank line counts as one word, but runs of
    blank lines, null and empty texts stay as they are; a text can become empty.
    Rows that are equal in id and text count as one document and get the same result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.drop("lines_removed", "chunks_removed")
    keyed = docs.select("*", *row_key(id_col, text))

    places = store(keyed.filter(F.length(F.trim(text)) > 0)
                   .select(F.col(id_col).alias("_id"), *KEY, F.explode(_chunks(text, least_words)).alias("c"))
                   .select("_id", *KEY, "c.*"), "chunks")
    earliest = (places.groupBy("chunk")
                .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_id", *KEY, "first")).alias("keep"))
                .filter("n > 1").select("chunk", "keep"))
    found = places.join(earliest, "chunk").groupBy(*KEY).agg(F.collect_set(F.struct(
        "first", "lines", "chunk", (F.struct("_id", *KEY, "first") != F.col("keep")).alias("again"))).alias("_found"))

    # Full comparison: a line's hash must stand for one string only, and a chunk's for one row of line hashes.
    dealt = keyed.repartition(*KEY)

    def hashed(lines: Column) -> Column:
        alone = F.transform(_numbers(F.col("_found")), lambda i: F.struct(
            F.xxhash64(F.get(lines, i)).alias("hash"), F.get(lines, i).alias("of")))
        rows = _let(_hashes(lines), lambda hashes: F.transform(
            F.filter("_found", lambda c: c["lines"] > 1), lambda c: F.struct(c["chunk"].alias("hash"), F.array_join(
                F.slice(hashes, c["first"] + 1, c["lines"]).cast("array<string>"), " ").alias("of"))))
        return F.concat(alone, rows)

    unlike = (dealt.select(*KEY, F.col(text_col).alias("_text")).join(found.hint("shuffle_hash"), KEY)
              .select(F.explode(_let(_lines(F.col("_text")), hashed)).alias("h")).select("h.*").distinct()
              .groupBy("hash").count().filter("count > 1").agg(F.collect_list("hash").alias("_unlike")))

    def gone(lines: Column) -> Column:
        def same(c: Column) -> Column:
            hashes = _hashes(F.slice(lines, c["first"] + 1, c["lines"]))
            return (F.size("_unlike") == 0) | ~F.arrays_overlap(F.concat(hashes, F.array(c["chunk"])), "_unlike")

        def blank(c: Column) -> Column:
            return (c["lines"] == least_words) & F.forall(
                F.slice(lines, c["first"] + 1, c["lines"]), lambda line: ~line.rlike("\\S"))

        return _numbers(F.filter("_found", lambda c: c["again"] & same(c) & ~blank(c)))

    def cut(lines: Column) -> Column:
        return _let(gone(lines), lambda numbers: F.struct(
            F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers),
                                     lambda i: F.get(lines, i)), "\n").alias("text"),
            F.size(numbers).alias("lines"),
            F.size(F.array_except(numbers, F.transform(numbers, lambda i: i + 1))).alias("chunks")))

    later = F.exists("_found", lambda c: c["again"])
    rest = (dealt.join(found.filter(later).hint("shuffle_hash"), KEY, "left").crossJoin(F.broadcast(unlike))
            .withColumn("_cut", F.when(F.col("_found").isNotNull(), _let(_lines(text), cut))))
    return rest.select(
        *(F.when(F.col("_cut.lines") > 0, F.col("_cut.text")).otherwise(F.col(c)).alias(c) if c == text_col else c
          for c in docs.columns),
        F.coalesce("_cut.lines", F.lit(0)).alias("lines_removed"),
        F.coalesce("_cut.chunks", F.lit(0)).alias("chunks_removed"))
