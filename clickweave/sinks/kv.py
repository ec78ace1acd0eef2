"""Key-value hash sinks: field upserts into a named hash.

Writers send one row per field and batch with a ``version`` (the arrival
order of the value), so a replayed or out-of-order write never overwrites
a newer value.  :class:`FolderHashStore` keeps the hash as versioned
Parquet rows in a shared folder; :class:`RedisHashStore` writes to a Redis
server when the ``redis`` client is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FolderHashStore:
    """A hash per sub-folder of ``path``; reading keeps, per field, the value
    with the greatest version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def upsert(self, hash_name: str, rows: DataFrame) -> None:
        rows.select("field", "value", F.col("version").cast("long")) \
            .write.mode("append").parquet(f"{self.path}/{hash_name}")

    def read(self, hash_name: str) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.path}/{hash_name}")
        return rows.groupBy("field").agg(F.max_by("value", "version").alias("value"))


class RedisHashStore:
    """HSET into a Redis server, one pipeline per task.  Each field also
    stores its version under ``<hash>:version`` and a write is applied only
    when it is newer (a server-side script keeps the check atomic)."""

    _SCRIPT = ("local v = redis.call('HGET', KEYS[2], ARGV[1]) "
               "if (not v) or tonumber(v) < tonumber(ARGV[3]) then "
               "redis.call('HSET', KEYS[1], ARGV[1], ARGV[2]) "
               "redis.call('HSET', KEYS[2], ARGV[1], ARGV[3]) end")

    def __init__(self, spark: SparkSession, url: str):
        self.spark, self.url = spark, url

    def upsert(self, hash_name: str, rows: DataFrame) -> None:
        url, script = self.url, self._SCRIPT

        def write(part):
            import redis
            client = redis.Redis.from_url(url)
            run = client.register_script(script)
            pipe = client.pipeline()
            for r in part:
                run(keys=[hash_name, f"{hash_name}:version"],
                    args=[r.field, r.value, r.version], client=pipe)
            pipe.execute()
        rows.foreachPartition(write)

    def read(self, hash_name: str) -> DataFrame:
        import redis
        items = redis.Redis.from_url(self.url).hgetall(hash_name)
        data = [(k.decode(), v.decode()) for k, v in items.items()]
        return self.spark.createDataFrame(data, "field string, value string")


def open_store(spark: SparkSession, address: str):
    """A store for ``address``: ``redis://host:port/db`` or a folder."""
    if address.startswith("redis://"):
        return RedisHashStore(spark, address)
    return FolderHashStore(spark, address)
