"""Social-post archives: JSON lines read with a declared schema.

Input is a table of raw archive lines ``line_id, file_path, line_no, line``
(as read from ``yyyy/MM/dd/HH/*.json.bz2`` files).  Hidden files, whose
name starts with '.' or '_', are partial uploads and are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fields a post job reads; everything else in a record is pruned.
POST_SCHEMA = (
    "id_str string, created_at string, text string, lang string, "
    "favorite_count bigint, retweet_count bigint, "
    "entities struct<hashtags: array<struct<text: string>>>, "
    "user struct<id_str: string, favourites_count: bigint, followers_count: bigint, "
    "friends_count: bigint, verified: boolean, follow_request_sent: boolean>"
)

ARCHIVE_SUFFIX = ".json.bz2"


def file_name(path: Column) -> Column:
    """Last part of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def is_hidden(path: Column) -> Column:
    name = file_name(path)
    return name.startswith(".") | name.startswith("_")


def visible_lines(lines: DataFrame) -> DataFrame:
    """Lines of files that are not hidden."""
    return lines.where(~is_hidden(F.col("file_path")))


def list_archive_files(lines: DataFrame) -> DataFrame:
    """Archive files a post job reads (visible ``*.json.bz2``), with line counts."""
    names = file_name(F.col("file_path"))
    wanted = lines.where(~is_hidden(F.col("file_path")) & names.endswith(ARCHIVE_SUFFIX))
    return wanted.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))


def object_keys(line: Column) -> Column:
    """The top-level keys of a line that is exactly one JSON object, else NULL.

    The JSON functions stop at the end of the first value, so text after it
    would pass.  Inside an array and inside an object such text is an error
    (or a second element).  Raw control characters are allowed between values
    but not in strings, which only the strict parser tells apart.
    """
    alone = (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"line":'), line, F.lit("}"))).isNotNull()
    strict = ~line.rlike(r"[\x00-\x1F]") | F.try_parse_json(line).isNotNull()
    return F.when(alone & strict, F.json_object_keys(line))


def parse_posts(lines: DataFrame) -> DataFrame:
    """Parse each visible line into ``post`` (struct), ``is_delete`` and ``corrupt_record``.

    A line counts as a record when it is a JSON object; any other line is
    kept whole in ``corrupt_record`` with NULL fields.  Whether a key is
    present is read from the object's own key list, because a parsed struct
    cannot tell a missing key from a null value.
    """
    # The keys are a column of their own, so that a line is not parsed again for each column that reads them.
    keys = F.col("_keys")
    ok = keys.isNotNull()
    return (visible_lines(lines)
            .withColumn("_keys", object_keys(F.col("line")))
            .withColumns({"post": F.when(ok, F.from_json(F.col("line"), POST_SCHEMA)),
                          "is_delete": F.when(ok, F.array_contains(keys, "delete")),
                          "has_lang": F.when(ok, F.array_contains(keys, "lang")),
                          "corrupt_record": F.when(~ok, F.col("line"))})
            .drop("_keys"))


def read_post_archive(lines: DataFrame) -> DataFrame:
    """One row per visible line: top-level strings, delete flag, corrupt line."""
    parsed = parse_posts(lines)
    return parsed.select("line_id", "file_path",
                         F.col("post.id_str").alias("id_str"),
                         F.col("post.created_at").alias("created_at"),
                         F.col("post.text").alias("text"),
                         F.col("post.lang").alias("lang"),
                         "is_delete", "corrupt_record")
