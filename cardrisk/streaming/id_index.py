"""An index that finds transaction and user ids by any part of them.

Each id is posted under the three characters that begin at each of its places (fewer at
its end), in lower case. The postings are sorted, so a search reads the few row groups
that hold three characters of its text and compares only the ids posted there. A text of
one or two characters is the beginning of such a posting and is found the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.streaming import state
from cardrisk.streaming.feed import follow_feed

PART = 3
POSTING = "part string, id_type string, id string, batch bigint"
USERS = "user_id string, transaction_count bigint"


def _postings(ids: DataFrame) -> DataFrame:
    """The postings of ``ids`` (id_type, id), sorted; a part that very many ids hold is spread over tasks."""
    text = F.lower("id")
    parts = F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: text.substr(at, F.lit(PART)))
    found = ids.filter("id <> ''").select(F.explode(F.array_distinct(parts)).alias("part"), "id_type", "id")
    return found.repartitionByRange("part", "id").sortWithinPartitions("part", "id")


def follow_ids(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Postings of all ids and the transactions of each user, brought up to date with the feed first."""
    root = follow_feed(spark, base_dir)
    done = state.read_or_empty(spark, f"{root}/user_counts", f"{USERS}, batch bigint").agg(F.max("batch")).first()[0]
    last = state.last_batch(spark, root)
    if last is not None and (done is None or done < last):
        changes = state.changes_since(spark, root, done)
        users = state.signed(changes).filter("user_id IS NOT NULL").groupBy("user_id").agg(F.sum("sign").alias("transaction_count"))
        fresh = users.select("user_id")
        if done is not None:
            fresh = fresh.join(spark.read.schema(USERS).parquet(f"{root}/user_counts/batch={done}"), "user_id", "left_anti")
        ids = fresh.select(F.lit("user").alias("id_type"), F.col("user_id").alias("id")).unionByName(
            changes.filter("before IS NULL").select(F.lit("transaction").alias("id_type"), F.col("after.txn_id").cast("string").alias("id"))
        )
        _postings(ids).write.mode("overwrite").parquet(f"{root}/id_postings/batch={last}")
        # Written last: the postings of a batch count once its users do.
        state.add_totals(root, "user_counts", users, last, done, ["user_id"], "transaction_count")
    postings = state.read_or_empty(spark, f"{root}/id_postings", POSTING)
    counts = spark.createDataFrame([], USERS) if last is None else spark.read.schema(USERS).parquet(f"{root}/user_counts/batch={last}")
    return postings, counts


def find_ids(postings: DataFrame, user_counts: DataFrame, texts: list[str]) -> DataFrame:
    """The ids that hold each of ``texts``, in any case, with their current transactions. Empty texts find nothing."""
    wanted = [text for text in dict.fromkeys(texts) if text]
    if not wanted:
        return postings.limit(0).select(F.lit("").alias("search_text"), "id_type", "id", F.lit(0).cast("bigint").alias("transaction_count"))
    lower = lambda text: F.lower(F.lit(text))
    # Ids begin alike and differ at their ends, so the end of a text is posted least often.
    posted = lambda text: F.col("part").startswith(F.right(lower(text), F.lit(PART)))
    near = posted(wanted[0])
    for text in wanted[1:]:
        near = near | posted(text)
    held = F.array(*[F.when(posted(text) & F.contains(F.lower("id"), lower(text)), F.lit(text)) for text in wanted])
    found = postings.filter(near).select(F.explode(F.array_compact(held)).alias("search_text"), "id_type", "id").distinct()
    users = found.filter("id_type = 'user'").join(user_counts.withColumnRenamed("user_id", "id"), "id")
    once = found.filter("id_type = 'transaction'").withColumn("transaction_count", F.lit(1).cast("bigint"))
    return once.unionByName(users).select("search_text", "id_type", "id", "transaction_count")


def id_search_index(spark: SparkSession, base_dir: str, texts: tuple[str, ...] = ("000012", "SER_00", "_0")) -> DataFrame:
    """Transaction and user ids that hold one of the texts anywhere, found by the index."""
    return find_ids(*follow_ids(spark, base_dir), list(texts))
