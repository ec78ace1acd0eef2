"""Jobs on plain files: text to count, and click exports in CSV.  The folder
holds the files themselves, not feeds as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import aggregates


def text_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word in the text files of ``folder``: ``word, cnt``.
    Lines split at single spaces."""
    return aggregates.word_count(spark.read.text(folder), "value")


def declare_csv_clicks(spark: SparkSession, folder: str, table: str = "csv_clicks") -> DataFrame:
    """Declare the headerless CSV files of ``folder`` as view ``table``:
    ``user_name, url, ts, malformed``.

    ``malformed`` is the whole line where that isn't three fields, the last of them
    an integer, and null for good lines.  Fields may be quoted, and an empty one is
    null."""
    spark.read.schema("user_name string, url string, ts string, malformed string") \
        .csv(folder, sep=",", quote='"', escape='"', header=False, mode="PERMISSIVE", columnNameOfCorruptRecord="malformed",
             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).createOrReplaceTempView(f"{table}_as_text")
    spark.sql(f"""SELECT user_name, url, try_cast(ts AS BIGINT) AS ts,
                         CASE WHEN malformed IS NOT NULL OR try_cast(ts AS BIGINT) IS NULL
                              THEN coalesce(malformed, concat_ws(',', coalesce(user_name, ''), coalesce(url, ''), coalesce(ts, '')))
                         END AS malformed
                  FROM {table}_as_text""").createOrReplaceTempView(table)
    return spark.table(table)


def csv_user_clicks(spark: SparkSession, folder: str, user: str, rejects: str | None = None,
                    table: str = "csv_clicks") -> DataFrame:
    """One user's clicks in the CSV files of ``folder``: ``user_name, url``.
    Malformed lines are written to the folder ``rejects``, if one is given."""
    lines = declare_csv_clicks(spark, folder, table)
    if rejects:
        lines.where("malformed IS NOT NULL").select("malformed").write.text(rejects)
    return spark.sql(f"SELECT user_name, url FROM {table} WHERE malformed IS NULL AND user_name = :user", args={"user": user})
