"""Rules that reject documents of repeated or borrowed lines.

A document fails on its own if it is too short or repeats itself; and it fails
if little is left of it without the lines that many documents of its host share.
All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.shared import free_name, table, written

SPACES = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of a document's words
LINE_DOCUMENTS, LINE_PERCENT = 10, 1  # a host's line may stand in more documents than neither
SALTS = 32
SYMBOL = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def every_salt() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))


def measured(docs: DataFrame, host: str, *kept: str) -> DataFrame:
    """The columns ``kept``, what is measured of each row's ``text``, and its lines.

    ``n_repeat_words`` counts the words inside windows of five words that the
    text holds at least twice.  Windows are sorted with their places within the
    row, so equal ones are neighbours and no text leaves its task.  ``lines`` has
    for each line with a word its ``place`` in the text, its characters in
    words, ``size``, and two hashes, under different seeds, of the host with the
    line.  There case, digits and spaces don't count.
    """
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR))
    dense = without(text, " \t\r\f\v")
    entries = F.transform(F.split(F.regexp_replace(F.lower(dense), "[0-9]+", "0"), "\n"), lambda line, i: F.struct(
        i.alias("place"), F.length(line).cast("long").alias("size"),
        F.xxhash64(F.lit(0), F.col(host), line).alias("a"), F.xxhash64(F.lit(1), F.col(host), line).alias("b")))
    rows = docs.select(
        *kept, F.col(host).alias("host"), F.xxhash64(text).alias("body"), F.filter(entries, lambda e: e["size"] > 0).alias("lines"),
        F.length(without(dense, "\n")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size(filled) - F.size(F.array_distinct(filled))).cast("long").alias("n_dup_lines"),
        F.transform(words_of(text), lambda word: F.xxhash64(word)).alias("steps"),
    ).withColumn("n_words", F.size("steps").cast("long"))
    # Each step reads the one before by place, so Spark computes that one first and once.
    windows = F.transform("steps", lambda word, i: F.xxhash64(word, *[F.get("steps", i + k) for k in range(1, WINDOW)]))
    rows = rows.withColumn("steps", F.slice(windows, 1, F.greatest(F.size("steps") - (WINDOW - 1), F.lit(0))))
    repeats = F.size("steps") > F.size(F.array_distinct("steps"))
    rows = rows.withColumn("steps", F.when(repeats, F.sort_array(F.transform("steps", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    twice = F.transform("steps", lambda x, i: F.when((x["w"] == F.get("steps", i + 1)["w"]) | (x["w"] == F.get("steps", i - 1)["w"]), x["i"]))
    rows = rows.withColumn("steps", F.sort_array(F.array_compact(twice)))
    covered = F.transform("steps", lambda place, i: F.least(F.lit(WINDOW), F.get("steps", i + 1) - place).cast("long"))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("steps")


def common_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``a, b`` of the lines that too many documents of their host hold.

    That is more than ``LINE_DOCUMENTS`` and more than ``LINE_PERCENT`` percent
    of the host's documents.  Copies of one text count as one document, so a
    text isn't lost for having been copied.  Distinct texts are found first and
    counted then, so a line that stands everywhere is spread by its texts.
    """
    hosts = rows.select("host", "body").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    hosts = hosts.select(F.col("host").alias("of"), "documents", every_salt().alias("part"))
    found = lines.select("host", "a", "b", "body").distinct().groupBy("host", "a", "b").agg(F.count("*").alias("n"))
    found = found.where(F.col("n") > LINE_DOCUMENTS).withColumn("salt", F.pmod("a", F.lit(SALTS)))
    return found.join(hosts, F.col("host").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("part"))).where(
        100 * F.col("n") > LINE_PERCENT * F.col("documents")).select("a", "b")


def judged(docs: DataFrame, *kept: str, host: str = "source") -> DataFrame:
    """The columns ``kept`` of every row with its measures and verdicts.

    ``base_failed`` tells whether the document is too short or repeats itself.
    ``borrowed`` holds the places of lines that too many documents of its host
    share, and ``borrowed_chars`` the characters of their words.  ``passes`` is
    false for a document that fails alone or that borrowed more than half of its
    characters.

    A null text has no words and fails.  Rows without a host share one.  Each
    row gets its own verdict, whatever its id; copies of a text in one host get
    equal ones.  A common line's rows are dealt over ``SALTS`` parts.
    """
    rows = written(measured(docs, host, *kept).withColumn("row", F.monotonically_increasing_id()), "quality-lines")
    lines = rows.select("row", "host", "body", F.explode("lines").alias("line")).select("row", "host", "body", "line.*")
    common = common_lines(rows, lines).select("a", "b", every_salt().alias("salt"))
    found = lines.withColumn("salt", F.pmod("row", F.lit(SALTS))).join(common, ["a", "b", "salt"]).groupBy("row").agg(
        F.sum("size").alias("borrowed_chars"), F.collect_set("place").alias("borrowed"))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        rows.join(found, "row", "left").withColumn("borrowed_chars", F.coalesce("borrowed_chars", F.lit(0)))
        .select(*kept, *MEASURES, "borrowed_chars", F.coalesce("borrowed", F.array().cast("array<int>")).alias("borrowed"), base_failed.alias("base_failed"),
                (~base_failed & (2 * F.col("borrowed_chars") <= F.col("word_chars"))).alias("passes"))
    )


def without_common_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` that pass, their ``text`` without the lines that their host repeats."""
    key = free_name(docs, "row_key")
    whole = written(docs.withColumn(key, F.monotonically_increasing_id()), "quality-texts")
    verdicts = judged(whole, key, host=host).where("passes").select(F.col(key).alias("passed"), "borrowed")
    rows = whole.join(verdicts, F.col(key) == F.col("passed")).withColumn(key, F.split("text", "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size(key) - 1), F.col("borrowed"))
    kept = F.when(F.size("borrowed") > 0, F.array_join(F.transform(places, lambda i: F.get(key, i)), "\n")).otherwise(F.col("text"))
    return rows.withColumn("text", kept).select(*docs.columns)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the rules."""
    verdicts = judged(table(spark, folder, "documents"), "doc_id")
    return verdicts.withColumnRenamed("passes", "kept").drop("borrowed")
